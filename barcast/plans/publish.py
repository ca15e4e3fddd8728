"""Daily job: score each asset's latest bar, explain the prediction and publish the insight."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import ArrayType

from barcast.errors import PublishError
from barcast.models.ensemble import Ensemble
from barcast.models.scoring import with_scores
from barcast.models.store import load_model
from barcast.operators.bars import LOOKBACK_DAYS, filter_to_lookback
from barcast.operators.insights import build_insight_drafts, with_prediction
from barcast.operators.latest import (
    compute_features_by_run,
    compute_latest_features,
    find_unscorable_assets,
    filter_scorable,
)
from barcast.operators.requests import with_rejection_reason
from barcast.operators.versions import get_latest_by_key
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    ASSET_PRICES,
    ASSETS,
    BAR_KEY,
    DATE,
    INSIGHT_KEY,
    LONG,
    TEXT,
    Table,
    struct,
)
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Folder, Source

log = logging.getLogger(__name__)

MAX_LOGGED_SYMBOLS = 100

UNSCORED_ASSETS = Table(
    "unscored_assets",
    struct(
        as_of=DATE,
        asset_id=LONG,
        symbol=TEXT,
        trading_date=DATE,
        bars=LONG,
        missing_features=ArrayType(TEXT),
    ),
    ("asset_id",),
)
FAILED_INSIGHTS = Table(
    "failed_insights",
    struct(asset_id=LONG, event_date=DATE, symbol=TEXT, reason=TEXT),
    INSIGHT_KEY,
)


@dataclass(frozen=True)
class PublishReport:
    """Result of a publish run. ``published`` holds the written insights with their id, action and prob_up."""

    succeeded: int
    failed: int
    published: DataFrame = field(repr=False)


def publish(
    source: Source,
    model_source: Source,
    store: InsightStore,
    version: str,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> PublishReport:
    """Publish one insight with its factors for every asset that can be scored on ``as_of``.

    Assets with missing features are listed in ``unscored_assets``. Invalid insights are written to
    ``failed_insights`` without blocking the rest. Raises PublishError if all insights fail.
    """
    model = load_model(model_source, version)
    recent_prices = filter_to_lookback(source.read(ASSET_PRICES), as_of, lookback_days)
    features = compute_latest_features(recent_prices, source.read(ASSETS))
    report, _ = run_concurrently(
        store.folder.spark,
        lambda: _publish_rows(filter_scorable(features), model, store),
        lambda: _report_unscored(find_unscorable_assets(features), as_of, store.folder),
    )
    return report


def backfill(
    source: Source,
    model_source: Source,
    store: InsightStore,
    version: str,
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> PublishReport:
    """Backfill the daily runs from ``start_date`` through ``end_date`` at roughly the cost of a single run.

    Each published row also includes the number of ``runs`` that would have written it and the last run's ``as_of``.
    """
    model = load_model(model_source, version)
    features = compute_features_by_run(
        source.read(ASSET_PRICES),
        source.read(ASSETS),
        start_date,
        end_date,
        lookback_days,
    )
    latest_features = get_latest_by_key(
        features, BAR_KEY, ["as_of"], count("*").alias("runs")
    )
    return _publish_rows(latest_features, model, store, "as_of", "runs")


def _publish_rows(
    features: DataFrame, model: Ensemble, store: InsightStore, *extra_cols: str
) -> PublishReport:
    predictions = with_prediction(with_scores(features, model))
    drafts = with_rejection_reason(
        build_insight_drafts(
            predictions,
            model.version,
            model.top_weights(),
            "symbol",
            "prob_up",
            *extra_cols,
        )
    )
    metrics = Observation()
    count_exprs = expr("count_if(reason IS NULL) AS succeeded"), expr(
        "count(reason) AS failed"
    )
    drafts = materialize(drafts.observe(metrics, *count_exprs), "drafts")
    succeeded = metrics.get["succeeded"]
    failed = metrics.get["failed"]

    if failed:
        store.folder.table(FAILED_INSIGHTS).upsert(drafts.filter("reason IS NOT NULL"))
        if not succeeded:
            raise PublishError(
                f"all {failed} insights failed; see {FAILED_INSIGHTS.name}"
            )
    try:
        published = store.upsert(drafts.filter("reason IS NULL"))
    except Exception as error:
        raise PublishError(
            f"writing to {store.folder.path} failed; run again to complete it"
        ) from error
    log.info(
        "published to %s: %d succeeded, %d failed", store.folder.path, succeeded, failed
    )
    return PublishReport(succeeded, failed, published)


def _report_unscored(unscored: DataFrame, as_of: date, folder: Folder) -> None:
    table = folder.table(UNSCORED_ASSETS)
    table.overwrite(unscored.withColumn("as_of", lit(as_of)))
    names = table.read().selectExpr("coalesce(symbol, string(asset_id)) AS name")
    names_to_log = [row.name for row in names.orderBy("name").take(MAX_LOGGED_SYMBOLS)]
    if names_to_log:
        log.info(
            "%d assets lack features, all listed in %s: %s",
            names.count(),
            table.path,
            ", ".join(names_to_log),
        )
