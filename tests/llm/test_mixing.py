import re
from collections import Counter
from math import ceil, floor, log

import pytest

from barcast.llm import queries
from barcast.llm.mixing import MixtureConfig, mix_sources, temperature_weights
from barcast.runtime.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKEN_COUNTS = {"large": 90_000, "medium": 9_000, "twin": 9_000, "small": 900}


def weights(spark, token_counts, config):
    return index_by_id(
        temperature_weights(
            create_local_df(
                spark, list(token_counts.items()), "source string, tokens long"
            ),
            config,
        )
    )


def test_exponent_meets_target_entropy(spark):
    rows = weights(
        spark,
        {**TOKEN_COUNTS, "empty": 0},
        MixtureConfig(target_entropy=1.1, max_epochs=100),
    )
    assert -sum(row.weight * log(row.weight) for row in rows.values()) == pytest.approx(
        1.1, abs=1e-7
    )
    raw_weights = {
        source: tokens ** rows["large"].exponent
        for source, tokens in TOKEN_COUNTS.items()
    }
    expected = {
        source: weight / sum(raw_weights.values())
        for source, weight in raw_weights.items()
    }
    assert {source: row.weight for source, row in rows.items()} == pytest.approx(
        expected
    )


def test_max_epochs_takes_precedence_over_evenness(spark):
    assert weights(spark, TOKEN_COUNTS, MixtureConfig(evenness=1, max_epochs=3))[
        "small"
    ].epochs == pytest.approx(3, abs=1e-3)
    assert (
        weights(spark, TOKEN_COUNTS, MixtureConfig(evenness=1, max_epochs=1))[
            "small"
        ].exponent
        == 1
    )
    assert (
        weights(spark, TOKEN_COUNTS, MixtureConfig(evenness=1, max_epochs=99))[
            "small"
        ].weight
        == 0.25
    )
    with pytest.raises(ValueError):
        weights(spark, TOKEN_COUNTS, MixtureConfig(budget=10**6))


def test_samples_each_source_evenly_to_budget_regardless_of_partitioning(
    spark, as_if_large
):
    sources = ["hot"] * 900 + ["warm"] * 200 + [None] * 40
    docs = documents(
        spark,
        [
            (generate_text(doc_id, 5 + doc_id % 16), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    config = MixtureConfig(max_epochs=4, block_documents=8)
    token_counts = Counter()
    for doc_id, source in enumerate(sources):
        token_counts[source] += 5 + doc_id % 16
    samples = mix_sources(docs, config).collect()
    sample_counts = Counter(row.doc_id for row in samples)
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    for source, allocation in weights(spark, token_counts, config).items():
        assert (
            abs(
                sum(len(row.text.split()) for row in samples if row.source == source)
                - allocation.budget
            )
            <= 10
        )
        distinct_counts = {
            sample_counts[doc_id]
            for doc_id, doc_source in enumerate(sources)
            if doc_source == source
        }
        assert distinct_counts == {floor(allocation.epochs), ceil(allocation.epochs)}
    assert (
        Counter(
            row.doc_id for row in mix_sources(docs.repartition(5), config).collect()
        )
        == sample_counts
    )


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, None, "silent"), ("two words", None, None)]
    )
    docs = with_conflicting_columns(docs.union(docs.where("doc_id = 3")))
    samples = mix_sources(docs, MixtureConfig(evenness=0)).collect()
    assert sorted(row.doc_id for row in samples) == [0, 1, 2, 3, 3, 4, 5, 6, 8]
    assert {(row.epoch, row.tokens, row.document) for row in samples} == {
        (0, "extra", "extra")
    }
    assert mix_sources(documents(spark, [])).collect() == []


def test_source_mixture_preserves_corpus_size_without_python_udfs(
    spark, corpus_folder, written_plans
):
    samples = queries.source_mixture(spark, corpus_folder).collect()
    total_words = sum(
        len(row.text.split())
        for row in queries.read_table(spark, corpus_folder, "documents").collect()
    )
    assert sum(row.n_tokens for row in samples) == pytest.approx(total_words, rel=0.02)
    assert written_plans and not re.search(
        "Python|Pandas|Arrow", "".join(written_plans)
    )
