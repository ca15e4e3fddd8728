"""Temperature-based source mixing, implemented with SQL expressions only.

A source's weight is its token share raised to an exponent and then normalised: 1 preserves the corpus
distribution and 0 weights all sources equally. Whole documents are then sampled to match the weights.
Each source is read in epochs, with a new block permutation per epoch, until its token budget is reached.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from barcast.llm.tables import join_lookup, checkpoint_table
from barcast.llm.words import WORD_PATTERN
from barcast.operators.slices import running_sum

# One pass over the sources evaluates every midpoint that the next six bisection steps could need.
BISECTIONS_PER_PASS = 6
BISECTION_PASSES = 5
FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    ``target_entropy`` is the target entropy of the source weights, in nats. By default it is interpolated
    by the fraction ``evenness`` from the corpus entropy towards that of uniform weights. The achieved
    entropy is lower if a source would otherwise be read more than ``max_epochs`` times. ``budget`` is in
    tokens and defaults to the corpus token count.
    """

    evenness: float = 0.75
    target_entropy: float | None = None
    max_epochs: float = 2.0
    budget: int | None = None
    block_documents: int = 64
    seed: int = 0


def word_count() -> Column:
    """Count the words in ``text``; used as the default token count of a document."""
    return zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Resample ``docs`` to match the mixture, adding ``epoch``, source ``weight`` and ``position``.

    Each source ends within half a document of its budget, and the repeat counts of its documents differ
    by at most one. Sorting by ``position`` gives the read order. The documents are not shuffled: each
    source's cutoff is computed from token counts and then applied as a row-level filter.

    A null source is treated as a separate source. Null or empty texts have no tokens and are sampled with
    their block; sources with no tokens are dropped. Long texts are never truncated. Rows sharing a
    ``doc_id``, including null, are sampled together. Sources of equal size get equal weights. Existing
    columns with the three output names are replaced, all others pass through, and empty input returns an
    empty result.
    """
    keys = xxhash64("source").alias("source_key"), xxhash64(
        lit(config.seed), "doc_id"
    ).alias("doc_key")
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    ).alias("tokens")
    doc_sizes = checkpoint_table(docs.select(*keys, token_count), "document-sizes")
    totals = doc_sizes.groupBy("source_key").agg(
        count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )
    plan = temperature_weights(totals, config).selectExpr(
        "source_key",
        "weight",
        "epochs",
        f"ceil(documents / {config.block_documents}) AS blocks",
        "budget div tokens AS last_epoch",
        "budget % tokens AS last_tokens",
    )
    plan = checkpoint_table(plan, "source-budgets")
    plan = checkpoint_table(
        plan.join(
            _last_epoch_cutoffs(doc_sizes, plan, config.seed), "source_key", "left"
        ),
        "source-plan",
    )

    sampled_docs = (
        join_lookup(
            docs.select(struct("*").alias("document"), *keys), plan, "source_key"
        )
        .withColumn("epoch", explode(sequence(lit(0).cast("long"), "last_epoch")))
        .withColumn("block_rank", _block_rank("epoch", config.seed))
        .filter(
            "epoch < last_epoch OR block_rank < stop_block OR (block_rank = stop_block AND doc_key <= stop_doc)"
        )
    )
    position = try_divide(
        col("epoch") + col("block_rank") / 2.0**64 + 0.5, "epochs"
    ).alias("position")
    passthrough_cols = (
        col("document")[name].alias(name)
        for name in docs.drop("epoch", "weight", "position").columns
    )
    return sampled_docs.select(*passthrough_cols, "epoch", "weight", position)


def temperature_weights(
    totals: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight``, ``budget`` and ``epochs`` to the sources in ``totals`` with ``tokens > 0``.

    Raises ``ValueError`` if no weighting can meet the budget within ``max_epochs``.
    """
    sources = checkpoint_table(totals.filter("tokens > 0"), "source-totals")
    exponent, norm, budget = 1.0, 1.0, 0
    for baseline in _evaluate_exponents(sources, [1.0]):
        budget = baseline.tokens if config.budget is None else config.budget
        if budget > config.max_epochs * baseline.tokens:
            raise ValueError(
                f"{budget} tokens cannot be drawn in {config.max_epochs} epochs of {baseline.tokens}"
            )
        best = _bisect_exponent(sources, baseline, budget, config)
        exponent, norm = best.exponent, best.norm
    return (
        sources.withColumns(
            {"exponent": lit(exponent), "weight": F.pow("tokens", exponent) / norm}
        )
        .withColumn("budget", F.round(col("weight") * budget).cast("long"))
        .withColumn("epochs", expr("budget / tokens"))
    )


def _bisect_exponent(
    sources: DataFrame, baseline: Row, budget: int, config: MixtureConfig
) -> Row:
    """Find the lowest exponent within the entropy and epoch limits; both metrics decrease as it increases."""
    target = config.target_entropy
    if target is None:
        target = baseline.entropy + config.evenness * (
            log(baseline.sources) - baseline.entropy
        )

    def is_feasible(summary: Row) -> bool:
        return (
            summary.entropy <= target + FLOAT_TOLERANCE
            and summary.most_per_token * budget <= config.max_epochs + FLOAT_TOLERANCE
        )

    best, width, num_intervals = baseline, 1.0, 2**BISECTIONS_PER_PASS
    for _ in range(BISECTION_PASSES):
        width /= num_intervals
        candidates = sorted(
            {
                max(best.exponent - step * width, 0.0)
                for step in range(1, num_intervals + 1)
            }
        )
        best = next(filter(is_feasible, _evaluate_exponents(sources, candidates)), best)
    return best


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Return weight statistics for each exponent in ascending order, or an empty list if there are no sources."""
    exploded = sources.select("tokens", explode(lit(exponents)).alias("exponent"))
    summaries = (
        exploded.withColumn("mass", F.pow("tokens", "exponent"))
        .groupBy("exponent")
        .agg(
            expr("count(*) AS sources"),
            expr("sum(tokens) AS tokens"),
            expr("sum(mass) AS norm"),
            expr("ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass) AS entropy"),
            expr("max(mass / tokens) / sum(mass) AS most_per_token"),
        )
    )
    return sorted(summaries.collect())


def _block_rank(epoch_col: str, seed: int) -> Column:
    """Return a hash sort key that permutes a source's blocks for the given epoch."""
    return xxhash64(lit(seed), "source_key", epoch_col, pmod("doc_key", "blocks"))


def _last_epoch_cutoffs(doc_sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Return the block where each source's last epoch ends and the last document sampled from it, if any."""
    ranked = join_lookup(doc_sizes, plan, "source_key").withColumn(
        "block_rank", _block_rank("last_epoch", seed)
    )
    blocks = ranked.groupBy("source_key", "block_rank", "last_tokens").agg(
        F.sum("tokens").alias("tokens")
    )
    blocks = running_sum(
        checkpoint_table(blocks, "block-sizes"),
        ["source_key"],
        ["block_rank"],
        "tokens",
        "spent",
    )
    last_blocks = blocks.filter(
        "spent - tokens < last_tokens AND last_tokens <= spent"
    ).selectExpr(
        "source_key",
        "block_rank AS stop_block",
        "last_tokens - (spent - tokens) AS unspent",
    )
    candidates = (
        join_lookup(ranked, checkpoint_table(last_blocks, "last-blocks"), "source_key")
        .filter("block_rank = stop_block")
        .groupBy("source_key", "stop_block", "unspent", "doc_key")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "spent",
            F.sum("tokens").over(Window.partitionBy("source_key").orderBy("doc_key")),
        )
    )
    stop_doc = expr("max(if(spent - tokens / 2 <= unspent, doc_key, null)) AS stop_doc")
    return candidates.groupBy("source_key", "stop_block").agg(stop_doc)
