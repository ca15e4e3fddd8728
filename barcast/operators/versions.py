"""Resolve multiple versions of a record by deduplicating on key and applying upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull, rank

from barcast.operators.bar_sets import with_membership
from barcast.operators.hot_keys import join_with_skew_handling
from barcast.schemas import Table


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order``, along with any extra aggregates.

    Map-side aggregation keeps one row per key in each task before the shuffle, so neither duplicates
    nor keys with many versions cause skew.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest_row = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _newest"
    )
    aggregated = df.groupBy(*key).agg(latest_row, *extra_aggs)
    return aggregated.selectExpr(*key, "_newest.*", *aggregated.columns[len(key) + 1 :])


def apply_changes(
    base: DataFrame, changes: DataFrame, table: Table, overlapping: bool = True
) -> DataFrame:
    """Apply upserts to ``base``. Each change row has a ``_commit`` number and a ``_deleted`` flag.

    Only changed keys are resolved; other rows pass through a join that Spark broadcasts while the
    changes are small. If ``overlapping`` is false, each key must appear in at most one upsert.
    """
    key = table.key
    if table.hot_keys:
        latest_commits = changes.groupBy(*key).agg(F.max("_commit").alias("_last"))
        if overlapping:
            changes = join_with_skew_handling(
                changes, latest_commits, key, "inner"
            ).filter("_commit = _last")
        unchanged = join_with_skew_handling(base, latest_commits, key, "left_anti")
        return unchanged.unionByName(
            changes.filter("NOT _deleted").select(base.columns)
        ).select(base.columns)

    join_condition = [base[name].eqNullSafe(changes[name]) for name in key]
    if table.wide_bars:
        unchanged = (
            with_membership(base, changes, "_changed")
            .filter("NOT _changed")
            .drop("_changed")
        )
    else:
        unchanged = base.join(changes, join_condition, "left_anti")
    if table.version.fields:
        existing_versions = base.filter(isnotnull(table.version.names[-1])).join(
            changes, join_condition, "left_semi"
        )
        latest_versions = get_latest_by_key(
            existing_versions.union(changes.select(base.columns)),
            key,
            table.version.names,
        )
        return unchanged.unionByName(latest_versions)
    if overlapping:
        commit_window = Window.partitionBy(*key).orderBy(desc("_commit"))
        changes = changes.withColumn("_age", rank().over(commit_window)).filter(
            "_age = 1"
        )
    return unchanged.union(changes.filter("NOT _deleted").select(base.columns))
