"""Build and incrementally refresh the labelled training dataset."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Observation
from pyspark.sql.functions import expr

from barcast.errors import SourceError
from barcast.functions.numeric import finite
from barcast.operators.dataset import dataset_changes, is_trainable, labelled_bars
from barcast.plans.feed import merge_updates
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.literals import create_local_df
from barcast.schemas import (
    ASSET_PRICES,
    ASSETS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DATASET,
    LONG,
    PRICE_FEED,
    Table,
    struct,
)
from barcast.sources.locations import Folder, Source

log = logging.getLogger(__name__)

# Checkpoint: the last price history commit that the stored dataset is known to reflect.
LAST_PROCESSED_COMMIT = Table("absorbed_write", struct(number=LONG), key=())


@dataclass(frozen=True)
class BuildReport:
    assets_loaded: int
    bars_loaded: int
    repeated_rows: int
    rows_dropped: int
    rows_written: int
    first_date: date | None
    last_date: date | None
    distinct_assets: int


def build_dataset(source: Source, output: Folder) -> BuildReport:
    """Compute features and labels over the full price history and overwrite the stored dataset."""
    assets = source.read(ASSETS)
    prices = source.read(ASSET_PRICES)
    pre_filter_metrics = Observation()
    bars = labelled_bars(prices, assets, measure_means=True).observe(
        pre_filter_metrics, expr("count(*) AS bars")
    )
    dataset = output.table(DATASET)
    checkpoint = output.table(LAST_PROCESSED_COMMIT)
    if checkpoint.exists():
        checkpoint.overwrite(checkpoint.read().limit(0))
    dataset.overwrite(bars.filter(is_trainable()))

    summary = dataset.read().selectExpr(
        "count(*) AS rows_written",
        "min(trading_date) AS first_date",
        "max(trading_date) AS last_date",
        "count(DISTINCT asset_id) AS distinct_assets",
    )
    assets_loaded, price_row_count, [output_stats] = run_concurrently(
        output.spark, assets.count, prices.count, summary.collect
    )
    bars_loaded = pre_filter_metrics.get["bars"]
    report = BuildReport(
        assets_loaded=assets_loaded,
        bars_loaded=bars_loaded,
        repeated_rows=price_row_count - bars_loaded,
        rows_dropped=bars_loaded - output_stats.rows_written,
        **output_stats.asDict(),
    )
    log.info("built %s: %s", dataset.path, report)
    return report


def refresh(source: Source, tables: Folder) -> None:
    """Merge the source's feed into ``tables`` and upsert only the dataset rows affected by revised bars.

    This covers all bars updated since the checkpoint, whether merged by this run, a stream or an
    interrupted refresh. Changes to the asset list require a full rebuild. The first refresh copies
    the source's price rows, including duplicates. No refresh shuffles the price history.
    """
    dataset = tables.table(DATASET)
    checkpoint = tables.table(LAST_PROCESSED_COMMIT)
    if not dataset.exists():
        raise SourceError(f"no dataset to refresh in {tables.path}; build one first")
    history = tables.table(ASSET_PRICES)
    history.seed(
        source.read(ASSET_PRICES).select(*BAR_KEY, *map(finite, BAR_VALUE_COLUMNS)),
        gather=False,
    )
    merge_updates(source.read(PRICE_FEED), tables)

    latest_commit = history.last_write()
    unprocessed = history.written_after(
        max((row.number for row in checkpoint.read().collect()), default=0)
    )
    revised_keys = unprocessed.filter("update_id IS NOT NULL").select(*BAR_KEY)
    if revised_count := revised_keys.distinct().count():
        changes = dataset_changes(
            dataset.read, history.read, source.read(ASSETS), revised_keys
        )
        dataset.upsert(changes, delete_when=~is_trainable())
    checkpoint.overwrite(
        create_local_df(tables.spark, [(latest_commit,)], LAST_PROCESSED_COMMIT.schema)
    )
    log.info("refreshed %s after %d revised bars", dataset.path, revised_count)
