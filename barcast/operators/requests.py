"""Validate and deduplicate insight publish requests, and match them to stored insights for upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, md5

from barcast.operators.versions import get_latest_by_key
from barcast.schemas import (
    INSIGHT_KEY,
    INSIGHT_REQUESTS,
    PREDICTIVE,
    REQUEST_VERSION_SCHEMA,
    TEXT,
)

# The first matching condition determines the rejection reason. NaN is greater than 1 in Spark.
VALIDATION_CHECKS = {
    "no_asset": "asset_id IS NULL",
    "no_date": "event_date IS NULL",
    "bad_confidence": "(confidence BETWEEN 0 AND 1) IS NOT TRUE",
}

REJECTED_REQUESTS = INSIGHT_REQUESTS.extended("rejected_requests", reason=TEXT)


def with_rejection_reason(requests: DataFrame) -> DataFrame:
    """Add the rejection ``reason``, which is null for valid requests."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in VALIDATION_CHECKS.items()
    )
    return requests.selectExpr("*", f"CASE {when_clauses} END AS reason")


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    return with_rejection_reason(requests).filter("reason IS NULL").drop("reason")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with their rejection reason, deduplicated by request id."""
    return (
        with_rejection_reason(requests)
        .filter("reason IS NOT NULL")
        .dropDuplicates(["request_id"])
    )


def get_latest_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the latest valid request per asset and date, breaking ties by highest id."""
    return get_latest_by_key(
        filter_valid_requests(requests), INSIGHT_KEY, REQUEST_VERSION_SCHEMA.names
    )


def summarize_run_outcomes(requests: DataFrame) -> DataFrame:
    """Count valid and rejected requests per run, and flag runs in which every request failed."""
    deduplicated = (
        with_rejection_reason(requests)
        .select("request_id", "run_name", "reason")
        .distinct()
    )
    run_counts = deduplicated.groupBy("run_name").agg(
        expr("count_if(reason IS NULL) AS success"),
        expr("count(reason) AS failed"),
        *(
            expr(f"count_if(reason = '{reason}') AS {reason}")
            for reason in VALIDATION_CHECKS
        ),
    )
    return run_counts.selectExpr("*", "success = 0 AND failed > 0 AS run_failed")


def predictions(insights: DataFrame) -> DataFrame:
    """Filter to predictive insights, the only type that is unique by asset and date."""
    return insights.filter(col("insight_type") == PREDICTIVE)


def deterministic_insight_id(insight_type: str) -> Column:
    """Derive a new insight's id from its type, asset and date, so that reruns produce the same id."""
    return md5(concat_ws("|", lit(insight_type), *INSIGHT_KEY))


def with_insight_id(
    drafts: DataFrame, stored_insights: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Resolve the ``id`` of each draft (one per asset and date) and add its upsert ``action``.

    A draft that matches ``stored_insights`` reuses the stored id. A new draft keeps its proposed id,
    or gets a random UUID if that id collides with ``used_ids``.
    """
    joined = drafts.join(
        stored_insights.selectExpr(*INSIGHT_KEY, "id AS stored_id"),
        list(INSIGHT_KEY),
        "left",
    )
    return joined.join(
        used_ids.selectExpr("id", "true AS taken"), "id", "left"
    ).selectExpr(
        *drafts.drop("id").columns,
        "coalesce(stored_id, if(taken, uuid(), id)) AS id",
        "if(stored_id IS NULL, 'inserted', 'updated') AS action",
    )
