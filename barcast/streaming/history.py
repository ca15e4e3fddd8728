"""Per-stream price history, partitioned by month so that each batch reads only the months it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.types import ArrayType

from barcast.operators.bars import trading_dates
from barcast.schemas import DATE, LONG, Table, struct
from barcast.sources.locations import Folder

ADJACENT_MONTHS_EXPR = """array(
    month,
    array_max(filter(months, other -> other < month)),
    array_min(filter(months, other -> other > month)))"""


class BarHistory:
    """Bars partitioned by month, with an index of the months in which each asset has data.

    The index locates a bar's neighbours across gaps of any length in an asset's history.
    It is written after the bars, so it can only be missing months from a batch that will be replayed.
    """

    def __init__(self, tables: Folder, bars_table: Table, initial_bars_df: DataFrame):
        months_table = Table(
            f"{bars_table.name}_months",
            struct(asset_id=LONG, months=ArrayType(DATE)),
            ("asset_id",),
        )
        self.bars = tables.table(bars_table)
        self.months = tables.table(months_table)
        self.bars.seed(initial_bars_df)
        self.months.seed(_collect_months_by_asset(_months_of(self.bars.read())))

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return bars for the given assets, including at least each key's bar and the previous and next bars."""
        asset_ids_df = keys_df.select("asset_id")
        month_index_df = _months_of(keys_df).join(
            self.months.read(asset_ids_df), "asset_id", "left"
        )
        months = trading_dates(
            month_index_df.selectExpr(
                f"explode(array_compact({ADJACENT_MONTHS_EXPR})) AS trading_date"
            )
        )
        return self.bars.read(asset_ids_df, months)

    def upsert(self, bars_df: DataFrame) -> DataFrame:
        """Upsert bars, update the month index and return the written rows."""
        upserted_df = self.bars.upsert(bars_df)
        existing_months_df = self.months.read(
            upserted_df.select("asset_id")
        ).selectExpr("asset_id", "explode(months) AS month")
        self.months.upsert(
            _collect_months_by_asset(existing_months_df.union(_months_of(upserted_df)))
        )
        return upserted_df


def _months_of(bars_df: DataFrame) -> DataFrame:
    return bars_df.selectExpr(
        "asset_id", "trunc(trading_date, 'month') AS month"
    ).distinct()


def _collect_months_by_asset(months_df: DataFrame) -> DataFrame:
    return months_df.groupBy("asset_id").agg(collect_set("month").alias("months"))
