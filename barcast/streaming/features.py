"""Streaming jobs that update indicators and daily returns as bars arrive and are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag

from barcast.operators.bars import (
    asset_window,
    deduplicate_bars,
    get_latest_bars,
    trading_dates,
    with_asset_columns,
)
from barcast.operators.cross_section import daily_means, daily_returns, daily_totals
from barcast.operators.feed import (
    with_null_version,
    upsert_bars,
    parse_updates,
    get_latest_updates,
)
from barcast.operators.indicators import (
    INDICATOR_LOOKBACK_BARS,
    with_daily_return,
    with_indicators,
)
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    ASSET_PRICES,
    ASSETS,
    BAR_KEY,
    DATE,
    FEATURE_INPUTS,
    INDICATORS,
    LONG,
    TEXT,
    TIMESTAMP,
    Table,
    double_fields,
    struct,
)
from barcast.sources.locations import Folder, Source
from barcast.streaming.history import BarHistory
from barcast.streaming.job import StreamJob

VERSIONED_BAR_FIELDS = {
    "asset_id": LONG,
    "trading_date": DATE,
    "sent_at": TIMESTAMP,
    "update_id": LONG,
}

INDICATOR_BARS = Table(
    "indicator_bars",
    struct(**VERSIONED_BAR_FIELDS, **double_fields(*FEATURE_INPUTS)),
    ("asset_id",),
)
NEWEST_INDICATORS = Table(
    "newest_indicators",
    struct(
        asset_id=LONG,
        trading_date=DATE,
        **double_fields("close_price", "volume", *INDICATORS),
    ),
    ("asset_id",),
)
BAR_RETURNS = Table(
    "bar_returns",
    struct(
        **VERSIONED_BAR_FIELDS, sector=TEXT, **double_fields("close_price", "return_1d")
    ),
    BAR_KEY,
    dated_by="trading_date",
)
SECTOR_RETURNS = Table(
    "sector_returns",
    struct(
        trading_date=DATE,
        sector=TEXT,
        bars=LONG,
        with_return=LONG,
        **double_fields("sector_return_1d", "market_return_1d"),
    ),
    ("trading_date",),
)


class IndicatorStream(StreamJob):
    """Maintains ``newest_indicators`` for each asset, seeded from the source's prices.

    Bars are never deleted, so a bar outside an asset's latest 50 can never re-enter the lookback window.
    Only those 50 are retained, and each batch updates only the assets it contains.
    """

    name = "indicators"

    def __init__(self, tables: Folder, source: Source):
        super().__init__(tables)
        self.bars = tables.table(INDICATOR_BARS)
        self.indicators = tables.table(NEWEST_INDICATORS)
        initial_bars_df = deduplicate_bars(source.read(ASSET_PRICES), FEATURE_INPUTS)
        self.bars.seed(
            with_null_version(get_latest_bars(initial_bars_df, INDICATOR_LOOKBACK_BARS))
        )
        self.indicators.seed(get_latest_bars(with_indicators(self.bars.read())))

    def apply(self, batch_df: DataFrame) -> None:
        updates_df = materialize(
            get_latest_updates(parse_updates(batch_df), FEATURE_INPUTS), "updates"
        )
        bars_df = upsert_bars(self.bars.read(updates_df.select("asset_id")), updates_df)
        lookback_df = self.bars.upsert(
            get_latest_bars(bars_df, INDICATOR_LOOKBACK_BARS)
        )
        self.indicators.upsert(get_latest_bars(with_indicators(lookback_df)))


class SectorReturnStream(StreamJob):
    """Maintains daily sector and market returns in ``sector_returns``, seeded from the source's prices.

    A revised bar changes its own return and the next bar's. Totals for those dates are recomputed rather
    than adjusted incrementally, so an extreme outlier leaves no rounding error once it is corrected.
    """

    name = "sector-returns"

    def __init__(self, tables: Folder, source: Source):
        super().__init__(tables)
        self.assets = source.read(ASSETS)
        self.returns = BarHistory(
            tables,
            BAR_RETURNS,
            with_null_version(daily_returns(source.read(ASSET_PRICES), self.assets)),
        )
        self.means = tables.table(SECTOR_RETURNS)
        self.means.seed(_compute_sector_means(self.returns.bars.read()))

    def apply(self, batch_df: DataFrame) -> None:
        updates_df = materialize(
            get_latest_updates(parse_updates(batch_df), ["close_price"]), "updates"
        )
        bars_df = with_daily_return(
            upsert_bars(self.returns.around(updates_df), updates_df)
        )
        flagged_df = bars_df.withColumn(
            "moved", col("revised") | lag("revised").over(asset_window())
        )
        dates = trading_dates(
            self.returns.upsert(
                with_asset_columns(flagged_df.filter("moved"), self.assets, "sector")
            )
        )
        returns_df = self.returns.bars.read(months=dates).filter(
            col("trading_date").isin(dates)
        )
        self.means.upsert(_compute_sector_means(returns_df))


def _compute_sector_means(returns_df: DataFrame) -> DataFrame:
    return daily_means(daily_totals(returns_df)).filter("sector IS NOT NULL")
