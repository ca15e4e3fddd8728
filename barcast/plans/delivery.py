"""Deliver insights to the relational serving database."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barcast.errors import PublishError
from barcast.operators.requests import get_latest_valid_requests
from barcast.plans.requests import quarantine_requests
from barcast.runtime.concurrency import run_concurrently
from barcast.schemas import INSIGHT_FACTORS, INSIGHTS
from barcast.sources.locations import Folder, Source
from barcast.sources.serving import ServingDatabase, bulk_load, deliver_drafts

log = logging.getLogger(__name__)


def load_database(source: Source, database: ServingDatabase) -> None:
    """Bulk load the source's insights, then their factors, into a new serving database."""
    for table in (INSIGHTS, INSIGHT_FACTORS):
        bulk_load(database, table, source.read(table))


def deliver_insights(published: DataFrame, database: ServingDatabase) -> DataFrame:
    """Deliver a daily run's published insights and return delivered and failed counts per asset.

    Raises PublishError if every delivery fails, so a broken stored procedure does not go unnoticed.
    """
    return _count_outcomes_by_asset(deliver_drafts(database, published))


def deliver_requests(
    requests: DataFrame, database: ServingDatabase, tables: Folder
) -> DataFrame:
    """Deliver the latest valid requests and return delivered and failed counts per asset.

    Invalid requests are quarantined and count as failures. Raises PublishError if all requests fail.
    """
    delivery_results, invalid_requests = run_concurrently(
        tables.spark,
        lambda: deliver_drafts(database, get_latest_valid_requests(requests)),
        lambda: quarantine_requests(requests, tables),
    )
    validation_errors = invalid_requests.selectExpr("asset_id", "reason AS error")
    return _count_outcomes_by_asset(
        delivery_results.unionByName(validation_errors, allowMissingColumns=True)
    )


def _count_outcomes_by_asset(delivery_results: DataFrame) -> DataFrame:
    agg_exprs = (
        expr("count(insight_id) AS delivered"),
        expr("zeroifnull(sum(factor_rows)) AS factor_rows"),
        expr("count(error) AS failed"),
        expr("min(error) AS first_error"),
    )
    totals = delivery_results.agg(*agg_exprs).collect()[0]
    log.info(
        "delivered %d insights with %d factors, %d failed",
        totals.delivered,
        totals.factor_rows,
        totals.failed,
    )
    if totals.failed and not totals.delivered:
        raise PublishError(
            f"all {totals.failed} deliveries failed, for example with {totals.first_error}"
        )
    return delivery_results.groupBy("asset_id").agg(*agg_exprs)
