"""Extract the asset list and price history from a source into a folder."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Observation
from pyspark.sql.functions import expr, row_number

from barcast.operators.bars import asset_window, deduplicate_bars_with_counts
from barcast.runtime.concurrency import run_concurrently
from barcast.schemas import ASSET_PRICES, ASSETS, BAR_KEY, LONG
from barcast.sources.locations import Folder, Source

log = logging.getLogger(__name__)

# Keep the source table's name so that every other job can use the output folder as its source.
EXTRACTED_PRICES = replace(
    ASSET_PRICES.extended(ASSET_PRICES.name, bar_no=LONG, source_rows=LONG),
    sorted_by=BAR_KEY,
)


@dataclass(frozen=True)
class ExtractReport:
    assets_copied: int
    price_rows_read: int
    bars_written: int


def extract(source: Source, output: Folder) -> ExtractReport:
    """Overwrite the previous extract, deduplicating bars and sorting them by asset and date within each file.

    A table changes only once its write completes, so a restart neither skips nor duplicates rows.
    """
    asset_metrics = Observation()
    bar_metrics = Observation()
    assets = source.read(ASSETS).observe(
        asset_metrics, expr("count(*) AS assets_copied")
    )
    bars = (
        deduplicate_bars_with_counts(source.read(ASSET_PRICES))
        .withColumn("bar_no", row_number().over(asset_window()).cast("long"))
        .observe(
            bar_metrics,
            expr("zeroifnull(sum(source_rows)) AS price_rows_read"),
            expr("count(*) AS bars_written"),
        )
    )
    run_concurrently(
        output.spark,
        lambda: output.table(ASSETS).overwrite(assets),
        lambda: output.table(EXTRACTED_PRICES).overwrite(bars),
    )
    report = ExtractReport(**asset_metrics.get, **bar_metrics.get)
    log.info("extracted to %s: %s", output.path, report)
    return report
