"""Quality rules with cutoffs certified on labelled documents, implemented with SQL expressions only.

Each rule rejects a document whose signal exceeds a cutoff. All cutoffs tighten together across a fixed
sequence of strictness levels. For each stratum, an exact binomial test on a labelled holdout certifies
the levels with an acceptable false rejection rate ("Learn then Test", Angelopoulos et al., 2021). A
Bonferroni correction is applied across strata, with fixed-sequence testing of the levels within each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log, log1p, tau

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    explode,
    expr,
    factorial,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    ln,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from barcast.llm.labelled import binary_labels
from barcast.llm.tables import join_lookup, checkpoint_table
from barcast.llm.words import WORD_PATTERN

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_STRICTNESS_LEVEL = 100


@dataclass(frozen=True)
class QualityRule:
    """An SQL expression over ``text_signals``, with its cutoff at level 0 and at the strictest level."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return (
            self.lenient - (self.lenient - self.strict) * level / MAX_STRICTNESS_LEVEL
        )

    def first_rejecting_level(self) -> Column:
        steps = (
            (self.lenient - zeroifnull(expr(self.signal)))
            * MAX_STRICTNESS_LEVEL
            / (self.lenient - self.strict)
        )
        return least(greatest(floor(steps) + 1, lit(0)), lit(MAX_STRICTNESS_LEVEL + 1))


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.05),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.3),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.7, 0.1),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.7, 0.15),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 25.0, 10.0),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the false rejection rate must lie in (0, 1) and the confidence in (0.5, 1)"
            )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the ``text_signals``, ``kept`` flag, applied ``level`` and ``failed_rules`` for each row of ``docs``.

    ``labels`` (doc_id, quality) is the holdout set. ``bound`` applies to documents that pass the fixed base
    rules, which null and empty texts fail. Long texts are never truncated. A null stratum is treated as a
    separate stratum. A stratum with too few labels to certify any level gets a null level, and only the
    base rules apply to it. A signal equal to its cutoff passes. Duplicate rows are each evaluated but count
    once in the holdout, other columns are ignored, and empty input returns an empty result.
    """
    signals = checkpoint_table(text_signals(docs, stratum_col), "signals")
    levels = certify_levels(signals, labels, bound, rules).select(
        xxhash64("stratum").alias("key"), "level"
    )
    signals_with_levels = join_lookup(
        signals.withColumn("key", xxhash64("stratum")),
        checkpoint_table(levels, "levels"),
        "key",
        "left",
    )
    failures = (
        when(rule.first_rejecting_level() <= col("level"), rule.name) for rule in rules
    )
    return signals_with_levels.withColumn(
        "failed_rules", concat_ws(",", *failures)
    ).selectExpr(
        *signals.drop("stratum", "n_lines", "n_capitals", "n_digits").columns,
        "NOT base_failed AND failed_rules = '' AS kept",
        "stratum",
        "level",
        "failed_rules",
    )


def text_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute the counts used by the rules, plus ``base_failed``: fewer than 50 words, or over half repeated.

    A duplicate line contains at least one word and equals an earlier line. A repeated word belongs to a
    word trigram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        "doc_id",
        col(stratum_col).alias("stratum"),
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
    }
    signals = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return signals.withColumn("base_failed", expr(base_failed))


def certify_levels(
    signals: DataFrame,
    labels: DataFrame,
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return each stratum's certified ``level`` with the fewest holdout errors, plus its test statistics and cutoffs.

    Strata with no certified level are omitted. The bound holds for all certified levels simultaneously, so
    selecting among them needs no further correction. Ties go to the strictest level.
    """
    never_rejected = lit(MAX_STRICTNESS_LEVEL + 1)
    rejected_from = least(
        never_rejected, *(rule.first_rejecting_level() for rule in rules)
    ).alias("rejected_from")
    holdout = (
        signals.filter("NOT base_failed")
        .select("doc_id", "stratum", rejected_from)
        .distinct()
    )
    histogram = holdout.join(binary_labels(labels, "quality"), "doc_id").groupBy(
        "stratum", "rejected_from", "label"
    )
    histogram = checkpoint_table(histogram.count(), "holdout")
    alpha_per_stratum = (1 - bound.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    level_stats = (
        histogram.withColumn(
            "level", explode(sequence(lit(0), lit(MAX_STRICTNESS_LEVEL)))
        )
        .groupBy("stratum", "level")
        .agg(
            expr("sum(label * count) AS good"),
            expr(
                "sum(if(label = 1 AND rejected_from <= level, count, 0)) AS good_rejected"
            ),
            expr("sum(if(label = 0 AND rejected_from > level, count, 0)) AS bad_kept"),
        )
        .withColumn(
            "p_value",
            binomial_p_value(
                col("good_rejected"), col("good"), bound.max_false_rejection
            ),
        )
    )
    stratum_window = Window.partitionBy("stratum")
    certified = level_stats.withColumn(
        "worst", F.max("p_value").over(stratum_window.orderBy("level"))
    ).filter(col("worst") <= alpha_per_stratum)
    rank_window = stratum_window.orderBy(
        expr("good_rejected + bad_kept"), desc("level")
    )
    best_levels = certified.withColumn("rank", row_number().over(rank_window)).filter(
        "rank = 1"
    )
    cutoffs = (rule.cutoff(col("level")).alias(f"max_{rule.name}") for rule in rules)
    return best_levels.select(*level_stats.columns, *cutoffs)


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact lower-tail binomial p-value, or 1 unless ``failures`` is below the expected count.

    Terms more than ten standard deviations below the largest are negligible at double precision, so the
    cost is O(sqrt(failures)).
    """
    log_binom_coeff = (
        _log_factorial(trials)
        - _log_factorial(failures)
        - _log_factorial(trials - failures)
    )
    largest_term = exp(
        log_binom_coeff + failures * log(rate) + (trials - failures) * log1p(-rate)
    )
    min_failures = greatest(failures - ceil(10 * sqrt(failures)) - 10, lit(0))
    tail_ratio = aggregate(
        sequence(min_failures, failures),
        lit(0.0),
        lambda acc, k: 1 + acc * k / (trials - k + 1) * ((1 - rate) / rate),
    )
    return when(failures < rate * trials, largest_term * tail_ratio).otherwise(1.0)


def _log_factorial(count: Column) -> Column:
    # For n >= 21, Stirling's series is accurate to double precision.
    n = count.cast("double")
    series = (
        n * ln(n)
        - n
        + ln(tau * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return when(count <= 20, ln(factorial(count.cast("int")))).otherwise(
        series - 1 / (1680 * n**7)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, so no shuffle or hashing is needed."""
    # Inside a lambda, slice() would copy the whole word array for every trigram.
    trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda i: struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram.words == get(sorted_trigrams, i - 1).words) | (
                trigram.words == get(sorted_trigrams, i + 1).words
            )

        positions = transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda dup: array(dup.at, dup.at + 1, dup.at + 2),
        )
        return size(array_distinct(flatten(positions)))

    return when(
        size(words) > 3, _evaluate_once(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; referencing it directly in a lambda recomputes it per element."""
    return transform(array(value), func)[0]
