"""Apply pending insight requests to the stored insight and factor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcast.operators.bars import trading_dates
from barcast.operators.requests import (
    REJECTED_REQUESTS,
    rejected_requests,
    summarize_run_outcomes,
    get_latest_valid_requests,
)
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    DATE,
    INSIGHT_KEY,
    LONG,
    REQUEST_VERSION_SCHEMA,
    Table,
    struct,
)
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Folder

# Tracks the last request applied to each prediction.
APPLIED_REQUESTS = Table(
    "applied_requests",
    struct(asset_id=LONG, event_date=DATE),
    INSIGHT_KEY,
    REQUEST_VERSION_SCHEMA,
    dated_by="event_date",
)


def quarantine_requests(requests: DataFrame, tables: Folder) -> DataFrame:
    """Upsert invalid requests into the quarantine table with their rejection reason, and return them."""
    return tables.table(REJECTED_REQUESTS).upsert(rejected_requests(requests))


def check_requests(requests: DataFrame, tables: Folder) -> DataFrame:
    """Quarantine invalid requests and return each run's outcome without publishing."""
    quarantine_requests(requests, tables)
    return summarize_run_outcomes(requests)


def apply_requests(
    requests: DataFrame, store: InsightStore, factors: bool = True
) -> DataFrame:
    """Publish the latest valid requests, quarantine invalid ones, and return the published rows.

    Requests older than one already applied for the same key are skipped, and reapplying a request is
    idempotent, so requests can arrive out of order and an interrupted call can be retried. If
    ``factors`` is False, the factor table is neither read nor written.
    """
    latest, _ = run_concurrently(
        store.folder.spark,
        lambda: materialize(
            get_latest_valid_requests(
                requests if factors else requests.drop("factors")
            ),
            "winners",
        ),
        lambda: quarantine_requests(requests, store.folder),
    )
    applied_table = store.folder.table(APPLIED_REQUESTS)
    if applied_table.exists():
        version_expr = f"struct({', '.join(REQUEST_VERSION_SCHEMA.names)})"
        existing = applied_table.read(
            latest.select(*INSIGHT_KEY), trading_dates(latest, "event_date")
        )
        joined = latest.join(
            existing.selectExpr(*INSIGHT_KEY, f"{version_expr} AS applied"),
            list(INSIGHT_KEY),
            "left",
        )
        latest = materialize(
            joined.filter(f"applied IS NULL OR {version_expr} >= applied").drop(
                "applied"
            ),
            "due",
        )
    published = (
        store.upsert(latest) if factors else store.upsert_without_factors(latest)
    )
    applied_table.upsert(published)
    return published
