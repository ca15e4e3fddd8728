"""An incremental refresh avoids repeated scans and recomputation, and still matches a full rebuild."""

from random import Random

from barcast.operators.bar_sets import with_membership
from barcast.operators.dataset import dataset_changes
from barcast.plans.dataset import build_dataset, refresh
from barcast.queries.dataset import refresh_dataset
from barcast.queries.dataset_sql import REFRESH_DATASET
from barcast.schemas import ASSET_PRICES, ASSETS, BAR_KEY, DATASET
from tests.building import asset, bars, random_walk, update
from tests.comparing import assert_same_rows, run_sql


def test_with_membership_scans_keys_once(make_source, cost):
    keys_df = make_source(asset_prices=bars(1, range(1000))).read(ASSET_PRICES)
    prices_df = make_source(asset_prices=bars(1, [5])).read(ASSET_PRICES)
    assert (
        cost(lambda: with_membership(prices_df, keys_df, "found").collect()).rows_read
        < 1100
    )


def test_refresh_limits_scans_when_most_assets_change(make_source, output, cost):
    rng = Random(4)
    prices = [
        bar for asset_id in range(10) for bar in bars(asset_id, random_walk(rng, 200))
    ]
    updates = [
        update(i, i, offset, 90)
        for i, offset in enumerate([1, 0, -20, -48, -49, -50, -120, -199])
    ]
    source = make_source(
        assets=map(asset, range(10)), asset_prices=prices, price_feed=updates
    )
    build_dataset(source, output)

    assert cost(refresh, source, output).rows_read < 9 * len(prices)
    assert_same_rows(
        output.read(DATASET), run_sql(REFRESH_DATASET, source).drop_columns("is_new")
    )


def test_refresh_matches_rebuild_with_dirty_data_and_gaps_across_scanned_and_pruned_months(
    spark, make_source
):
    revised_bars = bars(1, random_walk(Random(5), 420))
    # The updates affect dates in March and December, so February and November are also read.
    last_offset_before_gap = {2: -400, 3: -310, 4: -290, 5: -150, 6: -45}
    bars_before_gap = [
        bar
        for asset_id, end in last_offset_before_gap.items()
        for bar in bars(asset_id, range(100, 260), end=end)
    ]
    bars_after_gap = [
        bar
        for asset_id in (*last_offset_before_gap, 7)
        for bar in bars(asset_id, [200 + asset_id, 210, None, 220], end=-7)
    ]
    # The malformed updates are synthetic test data.
    invalid = [
        update(3, None, -10, 5),
        update(4, 2, -10, "$9"),
        update(5, 3, -10, 5, trading_date=None),
    ]
    source = make_source(
        assets=[asset(1), asset(2), asset(3, None), asset(4, "Energy")],
        asset_prices=revised_bars
        + revised_bars[-30:]
        + bars_before_gap
        + bars_after_gap * 2,
        price_feed=[update(1, 1, -10, 90), update(2, 1, -290, None)] * 2 + invalid,
    )
    assert_same_rows(
        refresh_dataset(spark, source.path), run_sql(REFRESH_DATASET, source)
    )


def test_empty_revisions_and_null_asset_ids_produce_no_changes(make_source, output):
    source = make_source(
        asset_prices=bars(1, range(100, 160)) + bars(None, range(100, 160))
    )
    build_dataset(source, output)
    readers = (output.table(DATASET).read, source.table(ASSET_PRICES).read)
    keys_df = source.read(ASSET_PRICES)
    for revised_df in keys_df.limit(0), keys_df.filter("asset_id IS NULL"):
        assert dataset_changes(
            *readers, source.read(ASSETS), revised_df.select(*BAR_KEY)
        ).isEmpty()
