"""Test bars for membership in a large key set without shuffling their non-key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barcast.runtime.workspace import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
BYTES_PER_ASSET, BYTES_PER_WORD = 72, 12

# Null dates map to a sentinel outside the valid date range.
DAY_NUMBER = f"coalesce(bigint(unix_date(trading_date)), {2**32})"
WORD = f"int(shiftright({DAY_NUMBER}, 6))"
BIT = f"shiftleft(1L, int({DAY_NUMBER} & 63))"


def with_membership(bars: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each bar's asset and date are in ``keys`` (null-safe).

    The keys are aggregated into one date bitmap per asset and materialized, so they are read only once.
    The bitmaps are broadcast if they fit in ``MAX_BROADCAST_BYTES``; otherwise a regular join is used.
    """
    words = keys.groupBy(expr("asset_id AS _asset"), expr(f"{WORD} AS word")).agg(
        expr(f"bit_or({BIT}) AS bits")
    )
    words_by_asset = words.groupBy("_asset").agg(
        expr("map_from_entries(collect_list(struct(word, bits))) AS _days")
    )
    bitmaps = materialize(words_by_asset, "bar-set")
    row_size_expr = f"{BYTES_PER_ASSET} + zeroifnull(octet_length(string(_asset))) + {BYTES_PER_WORD} * size(_days)"
    if (
        bitmaps.selectExpr(f"zeroifnull(sum({row_size_expr}))").collect()[0][0]
        <= MAX_BROADCAST_BYTES
    ):
        bitmaps = broadcast(bitmaps)
    joined = bars.join(bitmaps, expr("asset_id <=> _asset"), "left")
    return joined.selectExpr(
        *bars.columns,
        f"((try_element_at(_days, {WORD}) & {BIT}) != 0) IS TRUE AS {name}",
    )
