"""Streaming jobs that generate, publish and evaluate predictions."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, isnotnull, lit

from barcast.models.ensemble import Ensemble
from barcast.models.scoring import with_scores
from barcast.operators.bars import (
    LOOKBACK_DAYS,
    deduplicate_bars,
    trading_dates,
    with_asset_columns,
)
from barcast.operators.cross_section import (
    benchmark_table,
    daily_totals,
    with_benchmarks,
)
from barcast.operators.feed import (
    with_null_version,
    upsert_bars,
    parse_updates,
    get_latest_updates,
)
from barcast.operators.indicators import with_daily_return, with_next_return
from barcast.operators.insights import with_prediction
from barcast.operators.latest import compute_latest_asset_features, filter_scorable
from barcast.operators.published import with_direction, with_outcome
from barcast.operators.requests import get_latest_valid_requests
from barcast.plans.requests import apply_requests
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    ASSET_PRICES,
    ASSETS,
    BAR_KEY,
    DATE,
    DOUBLE,
    FEATURE_INPUTS,
    FLAG,
    INSIGHT_KEY,
    LONG,
    ASSET_FEATURES,
    REQUEST_VERSION_SCHEMA,
    TEXT,
    UPDATE_VERSION_SCHEMA,
    Table,
    double_fields,
    struct,
)
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Folder, Source
from barcast.streaming.features import VERSIONED_BAR_FIELDS
from barcast.streaming.history import BarHistory
from barcast.streaming.job import StreamJob

LOOKBACK_BARS = Table(
    "lookback_bars",
    struct(
        **VERSIONED_BAR_FIELDS,
        sector=TEXT,
        **double_fields(*FEATURE_INPUTS, "return_1d"),
    ),
    ("asset_id",),
)
OWN_FEATURE_ROWS = Table(
    "own_features",
    struct(
        asset_id=LONG,
        trading_date=DATE,
        symbol=TEXT,
        sector=TEXT,
        **double_fields(*ASSET_FEATURES),
    ),
    ("asset_id",),
)
LIVE_PREDICTIONS = Table(
    "live_predictions",
    struct(
        asset_id=LONG,
        symbol=TEXT,
        trading_date=DATE,
        prob_up=DOUBLE,
        direction=TEXT,
        confidence=DOUBLE,
        volume_filled=FLAG,
    ),
    ("asset_id",),
)
CLOSES = Table(
    "closes",
    struct(asset_id=LONG, trading_date=DATE, close_price=DOUBLE),
    BAR_KEY,
    UPDATE_VERSION_SCHEMA,
    dated_by="trading_date",
)
PREDICTED_DIRECTIONS = Table(
    "calls",
    struct(asset_id=LONG, event_date=DATE, direction=TEXT),
    INSIGHT_KEY,
    REQUEST_VERSION_SCHEMA,
    dated_by="event_date",
)
OUTCOMES = Table(
    "prediction_outcomes",
    struct(
        asset_id=LONG,
        event_date=DATE,
        request_id=LONG,
        direction=TEXT,
        next_date=DATE,
        next_return=DOUBLE,
        correct=FLAG,
    ),
    INSIGHT_KEY,
    dated_by="event_date",
)


class PredictionStream(StreamJob):
    """Maintains ``live_predictions`` as of a fixed date or, by default, the UTC date when each batch runs.

    Any quote changes that day's market mean, which is a feature of every asset. Each batch therefore
    rescores all assets, but recomputes window features only for the assets it contains. On startup and
    whenever the date changes, bars older than the lookback window are evicted.
    """

    name = "predictions"

    def __init__(
        self,
        tables: Folder,
        source: Source,
        model: Ensemble,
        as_of: date | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        super().__init__(tables)
        self.model = model
        self.as_of = as_of
        self.lookback_days = lookback_days
        self.assets = source.read(ASSETS)
        self.bars, self.own, self.predictions = map(
            tables.table, (LOOKBACK_BARS, OWN_FEATURE_ROWS, LIVE_PREDICTIONS)
        )
        self.day = self._today()
        if self.bars.exists():
            self._start_day(self.bars.read())
        else:
            self._start_day(
                with_null_version(
                    deduplicate_bars(
                        self._still_relevant(source.read(ASSET_PRICES)), FEATURE_INPUTS
                    )
                )
            )
        self._score()

    def apply(self, batch_df: DataFrame) -> None:
        if self.day != (today := self._today()):
            self.day = today
            self._start_day(self.bars.read())
        updates_df = materialize(
            get_latest_updates(
                self._still_relevant(parse_updates(batch_df)), FEATURE_INPUTS
            ),
            "updates",
        )
        upserted_df = self.bars.upsert(
            self._with_returns(
                upsert_bars(self.bars.read(updates_df.select("asset_id")), updates_df)
            )
        )
        self.own.upsert(self._own_features(upserted_df))
        self._score()

    def _start_day(self, bars_df: DataFrame) -> None:
        self.bars.overwrite(self._with_returns(self._still_relevant(bars_df)))
        self.own.overwrite(self._own_features(self.bars.read()))

    def _score(self) -> None:
        features_df = with_benchmarks(
            self.own.read(), benchmark_table(daily_totals(self.bars.read()))
        )
        self.predictions.overwrite(
            with_prediction(with_scores(filter_scorable(features_df), self.model))
        )

    def _with_returns(self, bars_df: DataFrame) -> DataFrame:
        return with_asset_columns(
            with_daily_return(bars_df.drop("sector", "return_1d")),
            self.assets,
            "sector",
        )

    def _own_features(self, bars_df: DataFrame) -> DataFrame:
        as_of_bars_df = bars_df.filter(col("trading_date") <= self.day).select(
            *BAR_KEY, *FEATURE_INPUTS
        )
        return compute_latest_asset_features(as_of_bars_df, self.assets)

    def _still_relevant(self, df: DataFrame) -> DataFrame:
        return df.filter(
            col("trading_date") >= date_sub(lit(self.day), self.lookback_days)
        )

    def _today(self) -> date:
        return self.as_of or datetime.now(UTC).date()


class RequestStream(StreamJob):
    """Applies insight requests to ``insights`` and ``insight_factors``, quarantining invalid ones."""

    name = "requests"

    def apply(self, batch_df: DataFrame) -> None:
        apply_requests(batch_df, InsightStore(self.tables))


class OutcomeStream(StreamJob):
    """Maintains ``prediction_outcomes``, re-evaluating the latest valid request per key as prices are revised.

    A stream-stream join cannot retract an emitted result, so both inputs are stored as tables. They are
    unioned with ``combine`` and run as one query, so the outcomes table has a single writer.
    """

    name = "outcomes"

    def __init__(self, tables: Folder, source: Source):
        super().__init__(tables)
        self.closes = BarHistory(
            tables, CLOSES, deduplicate_bars(source.read(ASSET_PRICES), ["close_price"])
        )
        self.calls = tables.table(PREDICTED_DIRECTIONS)
        self.outcomes = tables.table(OUTCOMES)

    @staticmethod
    def combine(requests_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        """Union both inputs into one stream in which each row is either a ``request`` or a price ``update``."""
        updates_df = feed_df.selectExpr("struct(*) AS update")
        return requests_df.selectExpr("struct(*) AS request").unionByName(
            updates_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        requests_df, feed_df = (
            batch_df.filter(isnotnull(column)).select(f"{column}.*")
            for column in ("request", "update")
        )
        predictions_df, closes_df = run_concurrently(
            self.tables.spark,
            lambda: self.calls.upsert(
                with_direction(
                    get_latest_valid_requests(requests_df.drop("summary", "factors"))
                )
            ),
            lambda: self.closes.upsert(
                get_latest_updates(parse_updates(feed_df), ["close_price"])
            ),
        )

        # A close price affects the prediction outcomes for its own date and for the previous bar.
        updated_keys_df = closes_df.select(*BAR_KEY).union(
            predictions_df.select(*INSIGHT_KEY)
        )
        bars_df = materialize(self.closes.around(updated_keys_df), "closes")
        revised_keys_df = closes_df.selectExpr("asset_id", "trading_date AS next_date")
        previous_bars_df = with_next_return(bars_df).join(
            revised_keys_df, revised_keys_df.columns
        )
        affected_keys_df = materialize(
            updated_keys_df.union(previous_bars_df.select(*BAR_KEY)).toDF(*INSIGHT_KEY),
            "due",
        )
        self.outcomes.upsert(
            with_outcome(
                self.calls.read(
                    affected_keys_df, trading_dates(affected_keys_df, "event_date")
                ),
                bars_df,
            )
        )
