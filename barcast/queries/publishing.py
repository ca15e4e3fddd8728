"""Queries that publish insights to copies of the stored tables and report on published insights."""

from __future__ import annotations

import logging
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barcast.errors import PublishError
from barcast.models.training import FULL_SIZE, Boosting
from barcast.operators.bars import deduplicate_bars
from barcast.operators.moves import VOLATILITY_MULTIPLE, notes
from barcast.operators.published import (
    compute_coverage_by_date,
    compute_hit_rates,
    build_insight_cards,
    with_factor_count,
    join_parent_insights,
)
from barcast.plans.delivery import deliver_requests, load_database
from barcast.plans.explain import explain_moves
from barcast.plans.publish import backfill, publish
from barcast.plans.repair import repair
from barcast.plans.requests import apply_requests, check_requests
from barcast.plans.retrain import retrain
from barcast.queries.common import (
    AS_OF,
    CURRENT_MODEL,
    BACKFILL_DATE_RANGE,
    RETRAINED_MODEL,
    create_seeded_store,
    output_folder,
    list_store_insights,
)
from barcast.runtime import filesystem
from barcast.runtime.workspace import new_temp_folder
from barcast.schemas import (
    ASSET_PRICES,
    ASSETS,
    FACTOR_SCHEMA,
    INSIGHT_FACTORS,
    INSIGHT_KEY,
    INSIGHT_REQUESTS,
    INSIGHTS,
)
from barcast.sources import serving
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Source, open_source

log = logging.getLogger(__name__)


def publish_insights(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Run the daily publish job and return the written insights joined with their factors."""
    source = open_source(spark, data_dir)
    store = create_seeded_store(source)
    published_df = publish(source, source, store, version, as_of).published
    return join_parent_insights(
        store.factors.read(), _read_published_insights(store, published_df), "inner"
    ).selectExpr(
        *INSIGHT_KEY,
        "insight_id",
        "action",
        "title",
        "summary",
        "confidence",
        "model_version",
        *FACTOR_SCHEMA.names,
    )


def resume_publish(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Inject a failure between the daily job's insight and factor writes, rerun it, and return all insights."""
    source = open_source(spark, data_dir)
    store = create_seeded_store(source)
    try:
        publish(source, source, _FaultInjectingStore(store.folder), version, as_of)
    except PublishError as error:
        log.warning("the first run failed: %s (%s)", error, error.__cause__)
    publish(source, source, store, version, as_of)
    return list_store_insights(store, source)


def retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Boosting = FULL_SIZE,
) -> DataFrame:
    """Build the dataset, train and save a model, publish its predictions, and return the insight written per asset."""
    source = open_source(spark, data_dir)
    store = create_seeded_store(source)
    published_df = retrain(
        source, store.folder, RETRAINED_MODEL, as_of, settings
    ).published
    insights_df = _read_published_insights(
        store, published_df, "prob_up", "factors.factor_name AS factor_names"
    )
    return with_factor_count(insights_df, store.factors.read()).select(
        *INSIGHT_KEY,
        "action",
        "model_version",
        "factor_rows",
        "prob_up",
        "confidence",
        "title",
        "factor_names",
    )


def backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = BACKFILL_DATE_RANGE,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Backfill missed daily runs, using only bars up to each run date, and return the resulting insights."""
    source = open_source(spark, data_dir)
    store = create_seeded_store(source)
    insights_df = _read_published_insights(
        store,
        backfill(source, source, store, version, *date_range).published,
        "as_of",
        "runs",
    )
    return with_factor_count(insights_df, store.factors.read()).select(
        *INSIGHT_KEY, "as_of", "runs", "title", "confidence", "action", "factor_rows"
    )


def explain_past_moves(
    spark: SparkSession, data_dir: str, volatility_multiple: float = VOLATILITY_MULTIPLE
) -> DataFrame:
    """Annotate unusually large price moves and return their return components with note and factor counts."""
    source = open_source(spark, data_dir)
    store = create_seeded_store(source)
    moves_df = explain_moves(source, store, volatility_multiple).drop("symbol")
    grouped_notes = with_factor_count(
        notes(store.insights.read()), store.factors.read()
    ).groupBy(*INSIGHT_KEY)
    counts_df = grouped_notes.agg(
        count("*").alias("notes"), F.sum("factor_rows").alias("factor_rows")
    )
    return moves_df.join(counts_df, list(INSIGHT_KEY), "left")


def upsert_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending requests and return the resulting insights with their upsert action."""
    source = open_source(spark, data_dir)
    store = InsightStore(output_folder(spark, "insights"))
    store.insights.seed(source.read(INSIGHTS))
    published_df = apply_requests(source.read(INSIGHT_REQUESTS), store, factors=False)
    return (
        store.insights.read()
        .join(published_df.select("id", "action"), "id", "left")
        .selectExpr(
            "id",
            "if(action = 'inserted', null, id) AS stored_id",
            *INSIGHTS.columns[1:],
            "coalesce(action, 'kept') AS action",
        )
    )


def replace_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending requests and return the resulting factors with their parent insight and origin."""
    source = open_source(spark, data_dir)
    store = create_seeded_store(source)
    published_df = apply_requests(source.read(INSIGHT_REQUESTS), store)
    insights_df = store.insights.read().join(
        published_df.select("id", "action"), "id", "left"
    )
    return join_parent_insights(store.factors.read(), insights_df).selectExpr(
        "insight_id",
        "if(action = 'inserted', null, insight_id) AS stored_id",
        *INSIGHT_KEY,
        *FACTOR_SCHEMA.names,
        "if(action IS NULL, 'kept', 'new') AS origin",
    )


def publish_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid requests and return each run's counts and whether all of its requests failed."""
    return check_requests(
        open_source(spark, data_dir).read(INSIGHT_REQUESTS),
        output_folder(spark, "requests"),
    )


def publish_to_database(
    spark: SparkSession, data_dir: str, database: serving.ServingDatabase | None = None
) -> DataFrame:
    """Write the pending requests to the serving database and return delivery and failure counts per asset.

    If no database is given, use a new SQLite file seeded with the stored insights and factors.
    """
    source = open_source(spark, data_dir)
    requests_df = source.read(INSIGHT_REQUESTS)
    return deliver_requests(
        requests_df,
        database or _copy_to_sqlite(source),
        output_folder(spark, "requests"),
    )


def repair_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the factors with duplicate and orphaned rows removed, and return a repair report per insight."""
    return repair(open_source(spark, data_dir), output_folder(spark, "insights"))


def published_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit rate of published predictions against realized price moves, per model version and month."""
    source = open_source(spark, data_dir)
    return compute_hit_rates(
        source.read(INSIGHTS),
        deduplicate_bars(source.read(ASSET_PRICES), ["close_price"]),
    )


def publish_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per trading day, the share of assets with a prediction and the count of consecutive days with none."""
    source = open_source(spark, data_dir)
    return compute_coverage_by_date(source.read(INSIGHTS), source.read(ASSET_PRICES))


def latest_insight_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display record per asset with its latest published prediction and factors."""
    return build_insight_cards(
        *map(open_source(spark, data_dir).read, (ASSETS, INSIGHTS, INSIGHT_FACTORS))
    )


class _FaultInjectingStore(InsightStore):
    """Insight store that fails after writing insights and before writing factors."""

    def replace_factors(self, published_df: DataFrame) -> None:
        raise InterruptedError("stopped on purpose before the factors were written")


def _read_published_insights(
    store: InsightStore, published_df: DataFrame, *extra_exprs: str
) -> DataFrame:
    return store.insights.read().join(
        published_df.selectExpr("id", "action", *extra_exprs), "id"
    )


def _copy_to_sqlite(source: Source) -> serving.ServingDatabase:
    spark = source.spark
    folder_uri = urlparse(
        filesystem.qualify_path(spark, new_temp_folder(spark, "serving"))
    )
    if folder_uri.scheme != "file":
        raise PublishError(
            "SQLite needs the checkpoint folder on a mounted file system; pass a database"
        )
    database = serving.open_sqlite(f"{folder_uri.path}/insights.db")
    load_database(source, database)
    return database
