"""Streaming jobs that ingest the price feed and monitor its health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barcast.operators.bars import trading_dates
from barcast.operators.feed import (
    FAULT_CONDITIONS,
    flag_update_faults,
    hourly_health,
    parse_updates,
)
from barcast.plans.feed import merge_updates
from barcast.schemas import DATE, FLAG, LONG, TEXT, TIMESTAMP, Table, struct
from barcast.streaming.job import StreamJob

FEED_HEALTH = Table(
    "feed_health",
    struct(
        hour_start=TIMESTAMP,
        feed_kind=TEXT,
        updates=LONG,
        **dict.fromkeys(FAULT_CONDITIONS, LONG),
    ),
    ("hour_start", "feed_kind"),
)
SEEN_UPDATES = Table(
    "seen_updates",
    struct(
        update_id=LONG,
        sent_date=DATE,
        hour_start=TIMESTAMP,
        feed_kind=TEXT,
        **dict.fromkeys(FAULT_CONDITIONS, FLAG),
    ),
    ("sent_date", "update_id"),
    dated_by="sent_date",
    sorted_by=("sent_date",),
)


class BarStream(StreamJob):
    """Upserts each bar's latest update into ``asset_prices`` and quarantines invalid updates."""

    name = "bars"

    def apply(self, batch_df: DataFrame) -> None:
        merge_updates(batch_df, self.tables)


class HealthStream(StreamJob):
    """Maintains update and fault counts in ``feed_health``, grouped by the hour sent.

    The query itself is stateless. A duplicate may arrive at any time but always has the same hour as the
    original, so the counts for each hour in a batch are recomputed from ``seen_updates``.
    """

    name = "feed-health"

    def apply(self, batch_df: DataFrame) -> None:
        seen_table = self.tables.table(SEEN_UPDATES)
        upserted_df = seen_table.upsert(flag_update_faults(parse_updates(batch_df)))
        sent_dates = trading_dates(upserted_df, "sent_date")
        affected_hours_df = seen_table.read(
            upserted_df.select("hour_start"), sent_dates
        ).filter(col("sent_date").isin(sent_dates))
        self.tables.table(FEED_HEALTH).upsert(hourly_health(affected_hours_df))
