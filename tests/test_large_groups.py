"""Results stay exact under data skew, and no single task processes an entire skewed group."""

from collections import Counter
from itertools import accumulate, product
from math import ceil, exp, log
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from barcast.operators.hot_keys import join_with_skew_handling
from barcast.operators.metrics import bounded_auc, classification_metrics
from barcast.operators.quantiles import get_values_at_ranks
from barcast.operators.slices import (
    SLICE_ID_COLUMN,
    running_max,
    running_sum,
    with_slice_id,
)
from barcast.queries import feed, feed_sql
from barcast.runtime.literals import create_local_df
from tests.building import bars, update
from tests.comparing import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")

SCORED_SCHEMA = "name string, label long, raw_score double"


def pairwise_auc(rows):
    positives, negatives = (
        [score for _, label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    return (
        fmean(
            (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
        )
        if positives and negatives
        else None
    )


def test_skewed_group_is_distributed_across_slices(spark):
    df = spark.range(8000).selectExpr("if(id < 7000, 0, id) AS name", "id")
    slice_sizes = Counter(
        row[SLICE_ID_COLUMN] for row in with_slice_id(df, ["name"], ["id"]).collect()
    )
    assert len(slice_sizes) == 8
    assert max(slice_sizes.values()) < 2000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_keeps_hot_keys_distributed(spark, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN 8 WHEN 2 THEN null ELSE id END AS key"
    )
    skewed_df = spark.range(0, 8000, numPartitions=16).selectExpr(key_expr, "id")
    lookup_df = spark.range(7, 8000, 3).selectExpr("id AS key", "-id AS found")

    joined_df = join_with_skew_handling(skewed_df, lookup_df, ["key"], how)

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max(Counter(joined_df.select(spark_partition_id()).collect()).values()) < 500


@pytest.mark.parametrize(
    ("running", "step"), [(running_sum, lambda acc, x: acc + x), (running_max, max)]
)
def test_running_aggregates_carry_across_slices(spark, running, step):
    rng = Random(5)
    sizes = {"a": 3, "hot": 500, "z": 40}
    groups = {
        name: [rng.randint(-50, i) for i in range(size)] for name, size in sizes.items()
    }
    rows = [
        (name, i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]

    result_df = running(
        create_local_df(spark, rows, "name string, at long, value long"),
        ["name"],
        ["at"],
        "value",
        "so_far",
    )

    expected = [
        running_value
        for values in groups.values()
        for running_value in accumulate(values, step)
    ]
    assert [row.so_far for row in sorted(result_df.collect())] == expected


def test_order_statistics_are_exact(spark):
    rng = Random(6)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-300, 300) for _ in range(300)],
        "one cell": [1 + rng.random() / 1e9 for _ in range(300)],
        "ties": [
            rng.choice([-1.0, -0.0, 0.0, 5e-324, float("inf")]) for _ in range(100)
        ],
        "single": [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]

    def get_decile_ranks(count):
        return [F.ceil(count * k / 10) for k in range(1, 11)]

    deciles_df = get_values_at_ranks(
        create_local_df(spark, rows, "name string, value double"),
        ["name"],
        get_decile_ranks,
    )

    assert dict(deciles_df.collect()) == {
        name: [sorted(values)[ceil(len(values) * k / 10) - 1] for k in range(1, 11)]
        for name, values in groups.items()
    }


def test_nan_ranks_last(spark):
    df = create_local_df(
        spark,
        [("a", float("nan")), ("a", 2.0), ("a", -1.0)],
        "name string, value double",
    )
    assert get_values_at_ranks(df, ["name"], lambda count: [count - 1]).collect() == [
        ("a", [2.0])
    ]


def test_classification_metrics_match_hand_calculated_values(spark):
    examples = ((1, 0.9), (1, 0.5), (0, 0.5), (0, 0.6), (0, 0.1))
    rows = [("m", label, log(prob / (1 - prob))) for label, prob in examples]
    [row] = classification_metrics(
        create_local_df(spark, rows, SCORED_SCHEMA), ["name"]
    ).collect()
    assert (
        row.test_rows,
        row.accuracy,
        row.auc,
        row.naive_accuracy,
        row.lift,
    ) == approx((5, 0.6, 0.75, 0.6, 0))
    assert exp(-5 * row.log_loss) == approx(0.9 * 0.5 * 0.5 * 0.4 * 0.9)


@pytest.fixture
def score_groups():
    rng = Random(8)

    def make_group(name, size, score_func):
        return [
            (name, label, score_func(label)) for label in rng.choices((0, 1), k=size)
        ]

    return {
        "wide": make_group("wide", 600, lambda label: rng.gauss(label / 2, 1)),
        "tied": make_group("tied", 200, lambda label: float(rng.randint(0, 2 + label))),
        "narrow": make_group(
            "narrow", 200, lambda label: 0.3 + rng.gauss(label, 1) / 1e9
        ),
        "one class": [("one class", 1, 0.2)],
    }


@pytest.mark.parametrize(
    ("measure", "error"), [(classification_metrics, 1e-12), (bounded_auc, 0.005)]
)
def test_auc_matches_pairwise_definition(spark, score_groups, measure, error):
    scored_df = create_local_df(
        spark, [row for rows in score_groups.values() for row in rows], SCORED_SCHEMA
    )
    auc_by_group = dict(measure(scored_df, ["name"]).select("name", "auc").collect())
    assert auc_by_group == approx(
        {name: pairwise_auc(rows) for name, rows in score_groups.items()}, abs=error
    )


@pytest.mark.parametrize(
    "name", ["union_panels", "price_revisions", "live_quote_returns"]
)
def test_feed_queries_match_sql_with_hot_keys(spark, make_source, name):
    rng = Random(9)
    updates = [
        update(
            update_id,
            asset_id=1 if update_id % 20 else 2,
            offset=rng.choice([2, 2, 2, 3, 3, 3, rng.randint(-4, 12)]),
            close=rng.choice([None, 0, 10, 10, 11]),
            hours=rng.choice([30, rng.randrange(60)]),
            kind=rng.choice(["live", "live", "eod"]),
        )
        for update_id in range(4000)
    ]
    source = make_source(
        price_feed=updates + updates[:50], asset_prices=bars(1, [8, 9], step=2)
    )
    expected = run_sql(getattr(feed_sql, name.upper()), source)
    assert_same_rows(getattr(feed, name)(spark, source.path), expected)
