"""Folder-backed store for the published insights table and its factors table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from barcast.operators.requests import (
    deterministic_insight_id,
    predictions,
    with_insight_id,
)
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import INSIGHT_FACTORS, INSIGHT_KEY, INSIGHTS, PREDICTIVE
from barcast.sources.locations import Folder, Source


class InsightStore:
    """Store for insights and factors. Both tables start empty unless they already exist or are seeded."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.insights = folder.table(INSIGHTS)
        self.factors = folder.table(INSIGHT_FACTORS)

    def seed(self, source: Source) -> None:
        """Start from a copy of another place's tables; a table that already exists is left alone."""
        run_concurrently(
            self.folder.spark,
            lambda: self.insights.seed(source.read(INSIGHTS)),
            lambda: self.factors.seed(source.read(INSIGHT_FACTORS)),
        )

    def upsert(self, drafts_df: DataFrame) -> DataFrame:
        """Upsert valid drafts, one per asset and date, and return them with their ``id`` and ``action``.

        Insights are written first to avoid orphaned factors. If the job fails between the writes,
        a retry matches those insights by key and writes their factors.
        """
        published_df = self.upsert_without_factors(drafts_df)
        self.replace_factors(published_df)
        return published_df

    def upsert_without_factors(self, drafts_df: DataFrame) -> DataFrame:
        """Upsert only the insights, without requiring a factors table. Evaluates ``drafts_df`` three times.

        Only stored insights that match the drafts' keys or ids are joined.
        """
        predictive_df = drafts_df.withColumns(
            {
                "insight_type": lit(PREDICTIVE),
                "id": deterministic_insight_id(PREDICTIVE),
            }
        )
        key_matches_df, id_matches_df = run_concurrently(
            self.folder.spark,
            lambda: self.insights.read(among=predictive_df.select(*INSIGHT_KEY)),
            lambda: self.insights.read(among=predictive_df.select("id")),
        )
        published_df = materialize(
            with_insight_id(predictive_df, predictions(key_matches_df), id_matches_df),
            "published",
        )
        self.insights.upsert(published_df)
        return published_df

    def replace_factors(self, published_df: DataFrame) -> None:
        """Replace each insight's stored factors with its ``factors`` array; a null or empty array deletes them."""
        exploded_df = published_df.selectExpr(
            "id AS insight_id", "explode_outer(factors) AS factor"
        )
        self.factors.upsert(
            exploded_df.selectExpr("*", "factor.*"), delete_when=isnull("factor")
        )
