"""Publish a historical insight for each unusually large price move that does not have one yet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from barcast.operators.moves import (
    ATTRIBUTION_MODEL_VERSION,
    VOLATILITY_MULTIPLE,
    build_historical_drafts,
    notes,
    detect_unusual_moves,
)
from barcast.operators.requests import deterministic_insight_id
from barcast.runtime.workspace import materialize
from barcast.schemas import ASSET_PRICES, ASSETS, HISTORICAL, INSIGHT_KEY
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Source

log = logging.getLogger(__name__)


def explain_moves(
    source: Source, store: InsightStore, multiple: float = VOLATILITY_MULTIPLE
) -> DataFrame:
    """Insert missing historical insights and their factors.

    Returns every unusual move, with ``action`` set to 'inserted' or 'kept'. Existing rows are not
    modified. Insights are written first, then factors are added to any of this job's insights that
    have none, which also recovers a run that was interrupted between the two writes.
    """
    join_keys = list(INSIGHT_KEY)
    existing = (
        notes(store.insights.read())
        .select(*join_keys)
        .distinct()
        .withColumn("action", lit("kept"))
    )
    moves = detect_unusual_moves(
        source.read(ASSET_PRICES), source.read(ASSETS), multiple
    ).join(existing, join_keys, "left")
    moves = materialize(moves.fillna("inserted", "action"), "moves")

    drafts = build_historical_drafts(moves.filter("action = 'inserted'")).withColumn(
        "id", deterministic_insight_id(HISTORICAL)
    )
    used_ids = store.insights.read(among=drafts.select("id")).selectExpr(
        "id", "true AS taken"
    )
    inserted = store.insights.upsert(
        drafts.join(used_ids, "id", "left").withColumn(
            "id", expr("if(taken, uuid(), id)")
        )
    )

    job_insights = (
        notes(store.insights.read())
        .filter(col("model_version") == ATTRIBUTION_MODEL_VERSION)
        .select("id", *join_keys)
    )
    ids_with_factors = (
        store.factors.read(among=job_insights.selectExpr("id AS insight_id"))
        .selectExpr("insight_id AS id")
        .distinct()
    )
    store.replace_factors(
        job_insights.join(ids_with_factors, "id", "left_anti").join(
            build_historical_drafts(moves), join_keys
        )
    )
    log.info(
        "added %d notes on unusual moves to %s", inserted.count(), store.folder.path
    )
    return moves
