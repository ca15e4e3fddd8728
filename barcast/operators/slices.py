"""Window operations on skewed groups that may be too large for one task.

A window processes each group in a single task, which fails when one asset dominates the feed. These
helpers instead range-partition the rows into slices of similar size. Windows run per group and slice,
and values carried over from preceding slices come from a summary with one row per group and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from barcast.runtime.workspace import materialize

SLICE_ID_COLUMN = "_slice"


def with_slice_id(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition on ``by`` and ``order``, and add a slice id that is non-decreasing in that ordering.

    Rows that tie on both share a partition, so drop or aggregate duplicates first. Range boundaries are
    resampled on every evaluation, so ``materialize`` any dependent result before reusing it.
    """
    return rows.repartitionByRange(*by, *order).withColumn(
        SLICE_ID_COLUMN, spark_partition_id()
    )


def within_slice_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return an ordered window over a group's rows within one slice."""
    return Window.partitionBy(*by, SLICE_ID_COLUMN).orderBy(*order)


def across_slices_window(by: Sequence[str]) -> WindowSpec:
    """Return an ordered window over a group's summary rows, with at most one row per slice."""
    return Window.partitionBy(*by).orderBy(SLICE_ID_COLUMN)


def preceding_slices_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's summary rows for all preceding slices."""
    return across_slices_window(by).rowsBetween(Window.unboundedPreceding, -1)


def join_carry_values(
    rows: DataFrame, carry_values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to the values carried over from neighbouring slices.

    ``carry_values`` must contain only groups that span a slice boundary. Each boundary splits at most
    one group, so it has at most two rows per slice and is safe to broadcast.
    """
    return rows.join(broadcast(carry_values), [*by, SLICE_ID_COLUMN], "left")


def running_sum(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], of: str, name: str
) -> DataFrame:
    """Add the cumulative sum of a non-null column per group, including the current row."""
    return _with_running_aggregate(
        rows,
        by,
        order,
        of,
        name,
        F.sum,
        lambda partial, carry: partial + zeroifnull(carry),
    )


def running_max(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], of: str, name: str
) -> DataFrame:
    """Add the cumulative maximum of a column per group, including the current row and ignoring nulls."""
    return _with_running_aggregate(rows, by, order, of, name, F.max, greatest)


def _with_running_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    of: str,
    name: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    cumulative_window = within_slice_window(by, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partials = materialize(
        with_slice_id(rows, by, order).withColumn(
            name, agg_fn(of).over(cumulative_window)
        ),
        "slices",
    )
    summaries = partials.groupBy(*by, SLICE_ID_COLUMN).agg(agg_fn(of).alias(of))
    carry_values = summaries.select(
        *by,
        SLICE_ID_COLUMN,
        agg_fn(of).over(preceding_slices_window(by)).alias("_carry"),
    )
    joined = join_carry_values(partials, carry_values.filter("_carry IS NOT NULL"), by)
    return joined.withColumn(name, combine_fn(col(name), col("_carry"))).select(
        *rows.columns, name
    )
