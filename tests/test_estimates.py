"""Tests that approximate results stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
from pytest import approx

from barcast.operators.correlation import pairwise_correlations
from barcast.queries.dataset import approx_feature_bins
from barcast.queries.dataset_sql import FEATURE_MATRIX
from barcast.queries.evaluation import approx_monthly_auc
from barcast.queries.evaluation_sql import EXACT_MONTHLY_AUC
from barcast.queries.feed import approx_active_assets, approx_busiest_assets
from barcast.runtime.literals import create_local_df
from barcast.schemas import FEATURES
from tests.building import update
from tests.comparing import assert_same_rows, run_sql


def test_approx_active_assets_within_tolerance(spark, make_source):
    rng = Random(1)
    updates_per_day = Counter({0: 9000, 1: 3, 6: 6000, 7: 1, 8: 40, 30: 2})
    feed = [
        update(0, rng.randrange(20_000), 0, "?", 24 * day + 23.9)
        for day in updates_per_day.elements()
    ]
    assets_by_date = defaultdict(set)
    for row in feed:
        assets_by_date[row["sent_at"].date()].add(row["asset_id"])

    rows = approx_active_assets(
        spark, make_source(price_feed=[*feed, update(1, None, 0, 1, 24 * 3)]).path
    ).collect()

    assert sorted(row.sent_date for row in rows) == sorted(assets_by_date)
    for sent_date, assets_day, assets_week in rows:
        weekly_asset_ids = set().union(
            *(assets_by_date.get(sent_date - timedelta(lag), ()) for lag in range(7))
        )
        assert (assets_day, assets_week) == approx(
            (len(assets_by_date[sent_date]), len(weekly_asset_ids)), rel=0.05
        )


def test_approx_busiest_assets_when_cardinality_exceeds_sketch_capacity(
    spark, make_source
):
    counts = Counter(
        {**dict.fromkeys(range(100, 30_100), 1), 1: 15_000, 2: 140, 3: 115, 4: 89}
    )
    asset_ids = [*counts.elements(), None, None]
    Random(2).shuffle(asset_ids)
    source = make_source(
        price_feed=[update(0, asset_id, 0, None) for asset_id in asset_ids]
    )

    rows = {
        row.asset_id: row for row in approx_busiest_assets(spark, source.path).collect()
    }

    assert {1, 2} <= rows.keys() <= {1, 2, 3}
    for asset_id, estimated_rows, total_rows in rows.values():
        assert total_rows == counts.total()
        assert estimated_rows == approx(counts[asset_id], abs=0.001 * total_rows)
    assert approx_busiest_assets(spark, make_source().path).isEmpty()


def test_approx_feature_bins_within_rank_tolerance(spark, awkward):
    train_pdf = run_sql(FEATURE_MATRIX, awkward).to_pandas().query("side == 'train'")
    bins_pdf = (
        approx_feature_bins(spark, awkward.path).toPandas().sort_values("edge_no")
    )
    assert set(bins_pdf.feature) == set(FEATURES)
    for feature, edges in bins_pdf.groupby("feature"):
        values = np.sort(train_pdf[feature].dropna())
        target_ranks = edges.edge_no / 255 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert list(edges.edge_no) == list(range(1, 255))
        assert edges.edge.is_monotonic_increasing and set(edges.value_count) == {
            len(values)
        }
        assert (
            values.searchsorted(edges.edge - 1e-9) <= target_ranks + tolerance
        ).all()
        assert (
            values.searchsorted(edges.edge + 1e-9) >= target_ranks - tolerance
        ).all()


def test_approx_monthly_auc_within_tolerance(spark, awkward):
    assert_same_rows(
        approx_monthly_auc(spark, awkward.path),
        run_sql(EXACT_MONTHLY_AUC, awkward),
        tolerance=0.005,
    )


def test_correlations_handle_large_offsets_nulls_and_constants(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(4)
    columns = ("plain", "offset", "sparse", "constant_where_sparse", "absent")
    rows = []
    for i in range(400):
        plain = rng.gauss(0, 1)
        sparse = rng.gauss(0, 1) if i % 50 == 0 else None
        rows.append(
            (
                plain,
                1e6 + plain + rng.gauss(0, 1),
                sparse,
                rng.random() if sparse is None else 0.1,
                None,
            )
        )

    result = pairwise_correlations(
        create_local_df(spark, rows, " double, ".join(columns) + " double"), columns
    ).collect()

    input_pdf = pd.DataFrame(rows, columns=columns, dtype=float)
    assert len(result) == 10
    for a, b, pair_rows, correlation in result:
        non_null_pdf = input_pdf[[a, b]].dropna()
        assert pair_rows == len(non_null_pdf)
        assert correlation == (
            approx(non_null_pdf[a].corr(non_null_pdf[b]), abs=1e-9)
            if non_null_pdf.nunique().min() > 1
            else None
        )
