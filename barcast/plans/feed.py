"""Ingest the price feed: parse it into typed rows, or merge it into the stored price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barcast.operators.bars import trading_dates
from barcast.operators.feed import (
    REJECTED_UPDATES,
    get_latest_and_invalid_updates,
    merge_bars,
    parse_updates,
    rejected_updates,
    get_valid_updates,
)
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    ASSET_PRICES,
    BAR_KEY,
    LONG,
    PRICE_FEED,
    TEXT,
    TIMESTAMP,
    UPDATE_VERSION_SCHEMA,
    Table,
    struct,
)
from barcast.sources.locations import Folder, Source

PRICE_UPDATES = Table(
    "price_updates",
    StructType(
        [
            *struct(update_id=LONG, sent_at=TIMESTAMP, feed_kind=TEXT),
            *ASSET_PRICES.schema,
        ]
    ),
    PRICE_FEED.key,
)

# The initial load of the price history also records the merge action for each bar.
MERGED_PRICES = ASSET_PRICES.extended(ASSET_PRICES.name, action=TEXT)


def parse_feed(source: Source, output: Folder) -> None:
    """Write valid updates as typed rows, and invalid updates as raw rows with their rejection reason."""
    parsed = parse_updates(source.read(PRICE_FEED))
    run_concurrently(
        output.spark,
        lambda: output.table(PRICE_UPDATES).overwrite(get_valid_updates(parsed)),
        lambda: output.table(REJECTED_UPDATES).overwrite(rejected_updates(parsed)),
    )


def merge_feed(source: Source, tables: Folder) -> None:
    """Merge the source's feed into the history in ``tables``, seeding it from the source's prices if absent."""
    if tables.table(ASSET_PRICES).exists():
        merge_updates(source.read(PRICE_FEED), tables)
        return
    updates = materialize(
        get_latest_and_invalid_updates(parse_updates(source.read(PRICE_FEED))),
        "updates",
    )
    merged = merge_bars(source.read(ASSET_PRICES), updates.filter("reason IS NULL"))
    run_concurrently(
        tables.spark,
        lambda: tables.table(MERGED_PRICES).overwrite(merged),
        lambda: tables.table(REJECTED_UPDATES).upsert(rejected_updates(updates)),
    )


def merge_updates(feed: DataFrame, tables: Folder) -> None:
    """Upsert each bar's latest valid update, unless a newer one is stored, and quarantine invalid updates.

    Stored bars record the version of their source update, so merges are idempotent and order-independent.
    """
    history = tables.table(ASSET_PRICES)
    updates = materialize(
        get_latest_and_invalid_updates(parse_updates(feed)), "updates"
    )

    def upsert_valid_updates() -> None:
        latest = updates.filter("reason IS NULL")
        version_expr = f"struct({', '.join(UPDATE_VERSION_SCHEMA.names)})"
        if history.exists():
            existing = history.read(
                latest.select(*BAR_KEY), trading_dates(latest)
            ).filter("update_id IS NOT NULL")
            joined = latest.join(
                existing.selectExpr(*BAR_KEY, f"{version_expr} AS stored"),
                list(BAR_KEY),
                "left",
            )
            latest = joined.filter(f"stored IS NULL OR {version_expr} > stored")
        history.upsert(latest)

    run_concurrently(
        tables.spark,
        upsert_valid_updates,
        lambda: tables.table(REJECTED_UPDATES).upsert(rejected_updates(updates)),
    )
