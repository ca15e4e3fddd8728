"""Parse the raw price feed and resolve each bar to its latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    desc,
    expr,
    inline,
    row_number,
    struct,
)

from barcast.functions.dates import utc_date, utc_hour
from barcast.functions.numeric import finite
from barcast.functions.parsing import parse_date, parse_number
from barcast.operators.versions import get_latest_by_key
from barcast.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PRICE_FEED,
    TEXT,
    UPDATE_VERSION_SCHEMA,
)

UPDATE_ORDER = tuple(UPDATE_VERSION_SCHEMA.names)
ENVELOPE_COLUMNS = ("update_id", "sent_at", "feed_kind", "asset_id")
TEXT_FIELDS = ("trading_date", *BAR_VALUE_COLUMNS)

FAULT_CONDITIONS = {
    "invalid": "reason IS NOT NULL",
    "no_volume": "reason IS NULL AND volume IS NULL",
    "backdated": "reason IS NULL AND trading_date < sent_date",
}

REJECTED_UPDATES = PRICE_FEED.extended("rejected_updates", reason=TEXT)


def parse_updates(feed: DataFrame) -> DataFrame:
    """Parse and validate every feed row, including duplicates. Supports batch and streaming input.

    ``reason`` is null for a valid update. Otherwise it names the first failed check, the malformed
    fields are null, and ``original`` holds the raw text.
    """
    fields = [parse_date("trading_date"), *map(parse_number, BAR_VALUE_COLUMNS)]
    parsed_struct = struct(
        *(field.alias(name) for field, name in zip(fields, TEXT_FIELDS, strict=True))
    )
    # Unlike a projection, a generator is not inlined into downstream filters, so the text is parsed once.
    typed_df = feed.select(
        *ENVELOPE_COLUMNS,
        struct(*TEXT_FIELDS).alias("text"),
        inline(array(parsed_struct)),
    )
    bad_number_sql = " OR ".join(
        f"abs({name}) >= double('infinity')" for name in BAR_VALUE_COLUMNS
    )
    validated_df = typed_df.selectExpr(
        "*",
        f"""CASE WHEN asset_id IS NULL THEN 'no_asset'
                 WHEN trading_date IS NULL THEN 'bad_date'
                 WHEN {bad_number_sql} THEN 'bad_number' END AS reason""",
    )
    original = expr("if(reason IS NULL, null, text) AS original")
    return validated_df.select(
        *ENVELOPE_COLUMNS,
        "trading_date",
        *map(finite, BAR_VALUE_COLUMNS),
        "reason",
        original,
    )


def get_valid_updates(
    parsed_df: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return deduplicated valid updates with the given value columns."""
    return (
        parsed_df.filter("reason IS NULL")
        .selectExpr(*ENVELOPE_COLUMNS, "trading_date", *value_cols)
        .distinct()
    )


def rejected_updates(parsed_df: DataFrame) -> DataFrame:
    """Return deduplicated invalid updates with their raw text and rejection reason."""
    return (
        parsed_df.filter("reason IS NOT NULL")
        .selectExpr(*ENVELOPE_COLUMNS, "original.*", "reason")
        .distinct()
    )


def get_latest_updates(
    parsed_df: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest valid update per bar, including its nulls. Ties go to the highest update ID."""
    versions = parsed_df.filter("reason IS NULL").selectExpr(
        *BAR_KEY, *value_cols, *UPDATE_ORDER
    )
    return get_latest_by_key(versions, BAR_KEY, UPDATE_ORDER)


def get_latest_and_invalid_updates(parsed_df: DataFrame) -> DataFrame:
    """Return the merge input in one pass: each bar's latest valid update plus deduplicated invalid updates.

    Spark applies the limit in every task before the shuffle, so a hot bar key adds no extra cost.
    """
    keyed_df = parsed_df.withColumn(
        "_invalid_id", expr("if(reason IS NULL, null, update_id)")
    )
    newest_first = Window.partitionBy(*BAR_KEY, "_invalid_id").orderBy(
        *map(desc, UPDATE_ORDER)
    )
    return (
        keyed_df.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .select(parsed_df.columns)
    )


def merge_bars(prices: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge the latest updates into the stored bars, recording each bar's version and merge ``action``."""
    values_sql = f"struct({', '.join(BAR_VALUE_COLUMNS)})"
    # Deduplicating by bar key rather than by asset leaves the rows partitioned on the join key.
    stored_bars = prices.select(
        *BAR_KEY, *map(finite, BAR_VALUE_COLUMNS)
    ).dropDuplicates(list(BAR_KEY))
    before_df = stored_bars.selectExpr(*BAR_KEY, f"{values_sql} AS before")
    after_df = latest_updates.selectExpr(
        *BAR_KEY, f"{values_sql} AS after", *UPDATE_ORDER
    )
    return before_df.join(after_df, list(BAR_KEY), "full").selectExpr(
        *BAR_KEY,
        *(f"coalesce(after, before).{name} AS {name}" for name in BAR_VALUE_COLUMNS),
        *UPDATE_ORDER,
        """CASE WHEN after IS NULL THEN 'kept'
                WHEN before IS NULL THEN 'inserted'
                WHEN before = after THEN 'unchanged'
                ELSE 'updated' END AS action""",
    )


def with_null_version(bars: DataFrame) -> DataFrame:
    """Add null version columns so that any update supersedes these bars."""
    return bars.selectExpr(
        "*", "timestamp(null) AS sent_at", "bigint(null) AS update_id"
    )


def upsert_bars(existing_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into versioned bars, partitioned by asset; ``revised`` flags bars that have an update."""
    existing_df = existing_bars.selectExpr(*updates.columns, "false AS revised")
    combined_df = existing_df.unionByName(
        updates.selectExpr("*", "true AS revised")
    ).repartition("asset_id")
    return get_latest_by_key(
        combined_df, BAR_KEY, UPDATE_ORDER, F.max("revised").alias("any_revised")
    ).selectExpr(*updates.columns, "any_revised AS revised")


def flag_update_faults(parsed_df: DataFrame) -> DataFrame:
    """Return deduplicated updates with their UTC send date and hour and a flag per ``FAULT_CONDITIONS`` entry."""
    dated_df = parsed_df.withColumns(
        {"sent_date": utc_date("sent_at"), "hour_start": utc_hour("sent_at")}
    )
    flags = (f"{condition} AS {name}" for name, condition in FAULT_CONDITIONS.items())
    return dated_df.selectExpr(
        "update_id", "sent_date", "hour_start", "feed_kind", *flags
    ).distinct()


def hourly_health(flagged_df: DataFrame) -> DataFrame:
    """Count updates and each type of fault per send hour and feed kind."""
    hourly_groups = flagged_df.groupBy("hour_start", "feed_kind")
    return hourly_groups.agg(
        count("*").alias("updates"),
        *(count_if(name).alias(name) for name in FAULT_CONDITIONS),
    )
