import re
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from barcast.llm import queries, queries_sql
from barcast.llm.quality_rules import (
    FalseRejectionBound,
    QualityRule,
    apply_quality_rules,
    binomial_p_value,
    certify_levels,
)
from barcast.runtime.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    index_by_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)


def test_quality_rules_match_sql_signals_and_keep_good_documents(
    spark, corpus_folder, written_plans
):
    result_df = queries.quality_rules(spark, corpus_folder)
    docs, labels_df = (
        queries.read_table(spark, corpus_folder, name)
        for name in ("documents", "labels")
    )
    assert_matches_sql(result_df, queries_sql.TEXT_SIGNALS, documents=docs)
    calibrated_df = result_df.join(labels_df, "doc_id").where(
        "NOT base_failed AND level IS NOT NULL"
    )
    pass_rates = dict(
        calibrated_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05
    assert written_plans and not re.search(
        "Python|Pandas|Arrow", "".join(written_plans)
    )


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "l\n \nl\n \nl\r\n#|<",
        (generate_text(1, 80), None, None),
    ]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 8"))
    result_df = apply_quality_rules(
        with_conflicting_columns(docs), labels(spark, "quality", [None, 1, 0] * 4)
    )
    assert result_df.count() == len(texts) + 1
    assert_matches_sql(
        result_df.distinct(), queries_sql.TEXT_SIGNALS, documents=docs.distinct()
    )
    rows = index_by_id(result_df.distinct())
    assert (
        rows[7].n_repeat_words,
        rows[8].n_repeat_words,
        rows[9].n_dup_lines,
        rows[9].n_symbols,
    ) == (4, 6, 1, 3)
    assert {doc_id for doc_id, row in rows.items() if row.kept} == {6, 10}
    assert {row.level for row in rows.values()} == {None}


def test_handles_empty_tables(spark):
    assert (
        apply_quality_rules(documents(spark, []), labels(spark, "quality", [])).count()
        == 0
    )


def test_thresholds_are_calibrated_per_stratum(spark):
    def generate_symbol_text(seed):
        return generate_text(seed, 60) + " x" + "#" * 24

    prose = [(generate_text(seed, 60), None, "web") for seed in range(100)]
    code = [(generate_symbol_text(seed), "code", "web") for seed in range(100)]
    unlabelled = [
        (generate_symbol_text(0), lang, "web") for lang in (None, "code", "unseen")
    ]
    rows = index_by_id(
        apply_quality_rules(
            documents(spark, prose + code + unlabelled),
            labels(spark, "quality", [1] * 200),
        )
    )
    assert [
        (rows[doc_id].kept, rows[doc_id].failed_rules) for doc_id in (200, 201, 202)
    ] == [
        (False, "symbols"),
        (True, ""),
        (True, ""),
    ]


def test_false_rejection_bound_holds_jointly_across_strata(spark):
    # Signals are uniform, so threshold c has a true rejection rate of 1 - c; the many negatives favour strict thresholds.
    samples = np.random.default_rng(0).random(30 * 2400)
    rows = [
        (doc_id, doc_id % 30, False, float(signal))
        for doc_id, signal in enumerate(samples)
    ]
    signals_df = create_local_df(
        spark, rows, "doc_id long, stratum int, base_failed boolean, signal double"
    )
    labels_df = labels(
        spark, "quality", [int(doc_id < len(rows) // 6) for doc_id in range(len(rows))]
    )
    certified_levels = certify_levels(
        signals_df,
        labels_df,
        FalseRejectionBound(0.2, 0.95),
        [QualityRule("noise", "signal", 1.0, 0.5)],
    ).collect()
    assert len(certified_levels) == 30
    assert all(
        0.08 < 1 - row.max_noise <= 0.2 and row.p_value <= 0.05 / 30
        for row in certified_levels
    )


def test_binomial_tails_are_exact(spark):
    cases = [(0, 1), (0, 86), (1, 21), (3, 100), (22, 700), (180, 4000), (199, 4000)]
    counts_df = create_local_df(
        spark, [*cases, (5, 100), (0, 0)], "failures long, trials long"
    )
    actual = [
        row[0]
        for row in counts_df.select(
            binomial_p_value(col("failures"), col("trials"), 0.05)
        ).collect()
    ]
    exact = [
        Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    assert actual == pytest.approx([*map(float, exact), 1, 1], rel=1e-9)
