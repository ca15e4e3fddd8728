"""Exact order statistics of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr

from barcast.operators.slices import running_sum

# Maps values to order-preserving log-scale buckets, with bucket 0 reserved for zero. Each bucket is
# about 1% wide, and fewer than 400,000 buckets cover every double, with NaN in the highest.
HISTOGRAM_BUCKET_SQL = "if(value = 0, 0, int(if(value < 0, -1, 1) * ceil(128 * (least(ln(abs(value)), 710) + 746))))"


def get_values_at_ranks(
    df: DataFrame, by: Sequence[str], ranks_fn: Callable[[Column], list[Column]]
) -> DataFrame:
    """Return each group's non-null ``value``s at the given ranks as the ascending array ``picked``.

    ``ranks_fn`` maps a group's count to 1-based ranks. A histogram locates the bucket containing
    each rank, and only the values in those buckets are sorted. One row per group and rank is
    broadcast, so the groups must be a small fixed set, such as the features, without null keys.
    """
    bucketed = df.filter("value IS NOT NULL").selectExpr(
        *by, "value", f"{HISTOGRAM_BUCKET_SQL} AS cell"
    )
    bucket_key = [*by, "cell"]

    group_window = Window.partitionBy(*by)
    histogram = bucketed.groupBy(*bucket_key).count()
    bucket_offsets = histogram.select(
        "*",
        F.sum("count").over(group_window).alias("total"),
        (F.sum("count").over(group_window.orderBy("cell")) - col("count")).alias(
            "before"
        ),
    ).withColumn("ranks", array(*ranks_fn(col("total"))))
    local_ranks_expr = "filter(transform(ranks, rank -> rank - before), rank -> rank BETWEEN 1 AND count) AS ranks"
    target_buckets = bucket_offsets.selectExpr(*bucket_key, local_ranks_expr).filter(
        "size(ranks) > 0"
    )

    candidates = (
        bucketed.join(broadcast(target_buckets), bucket_key)
        .groupBy(*bucket_key, "ranks", "value")
        .count()
    )
    cumulative_counts = running_sum(
        candidates, bucket_key, ["value"], of="count", name="through"
    )
    matches = cumulative_counts.withColumn("rank", explode("ranks")).filter(
        "rank > through - count AND rank <= through"
    )
    return matches.groupBy(*by).agg(expr("sort_array(collect_list(value)) AS picked"))
