"""Default parameters and inputs shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bars import LOOKBACK_DAYS, filter_to_lookback
from barcast.operators.latest import compute_latest_features
from barcast.operators.matrix import build_matrix_from_prices
from barcast.operators.published import with_factor_count
from barcast.runtime.workspace import new_scratch_path
from barcast.schemas import ASSET_PRICES, ASSETS, INSIGHTS
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Folder, Source

# Use fixed dates instead of the system clock so that query results are reproducible.
AS_OF = date(2024, 12, 31)
FEED_AS_OF = date(2025, 3, 31)
BACKFILL_DATE_RANGE = (date(2024, 12, 2), date(2024, 12, 6))

CURRENT_MODEL = "baseline_v2"
PREVIOUS_MODEL = "baseline_v1"
RETRAINED_MODEL = "retrained"


def output_folder(spark: SparkSession, label: str) -> Folder:
    """Return a new scratch folder for the output tables of a single query run."""
    return Folder(spark, new_scratch_path(spark, label))


def read_matrix(source: Source, *extra_cols: str) -> DataFrame:
    """Build the model matrix from the source's full price history."""
    return build_matrix_from_prices(
        source.read(ASSET_PRICES), source.read(ASSETS), *extra_cols
    )


def read_latest_features(
    source: Source, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each asset's latest features for a scoring run on ``as_of``, including unscorable assets."""
    return compute_latest_features(
        filter_to_lookback(source.read(ASSET_PRICES), as_of, lookback_days),
        source.read(ASSETS),
    )


def create_seeded_store(source: Source) -> InsightStore:
    """Create a store seeded with a copy of the source's insights and factors."""
    store = InsightStore(output_folder(source.spark, "insights"))
    store.seed(source)
    return store


def list_store_insights(store: InsightStore, source: Source) -> DataFrame:
    """Return every insight in a store with its factor count; ``stored_id`` is set if it is also in the source."""
    source_ids = source.read(INSIGHTS).selectExpr("id", "id AS stored_id")
    insights = with_factor_count(store.insights.read(), store.factors.read()).join(
        source_ids, "id", "left"
    )
    return insights.select(
        "stored_id",
        "asset_id",
        "insight_type",
        "event_date",
        "title",
        "confidence",
        "model_version",
        "factor_rows",
    )
