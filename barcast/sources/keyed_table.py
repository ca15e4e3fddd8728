"""Parquet tables with atomic overwrites and upserts.

Plain Parquet has no upsert, and overwriting it in place loses the table if the job fails. Here every
write goes to a new subfolder, which becomes visible only once an empty commit marker of the same name
exists::

    closes/00000001-full-3f9a1c2e/month=2024-12/       full snapshot
    closes/00000002-changes-81d07b44/month=2025-01/    upserted rows
    closes/00000003-months-5c20e7aa/month=2025-01/     compacted partitions of the changed months
    closes/_commits/...                                commit markers

The table is its latest snapshot with later commits applied, so an upsert writes only the changed rows.
Files are never deleted: a DataFrame keeps showing the table as it was when ``read`` was called. A table
supports any number of readers but only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from barcast.errors import SourceError
from barcast.operators.key_filter import build_key_filter
from barcast.operators.versions import apply_changes
from barcast.runtime import filesystem
from barcast.schemas import FLAG, LONG, Table
from barcast.sources.conform import conform_to_schema

FULL = "full"
CHANGES = "changes"
MONTHS = "months"
TEXT_IDS_SUFFIX = "-text-ids"
COMPACTION_THRESHOLD = 32


class _CommitPartition(NamedTuple):
    """One month partition of a commit. An empty ``month`` denotes an entire unpartitioned commit."""

    commit: str
    month: str


class KeyedTable:
    """A table stored in its own folder. After ``compact_after`` upserts, the affected months are compacted.

    Until its first full snapshot, the table consists of the rows from ``initial`` with changes applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        initial: Callable[[], DataFrame | None] = lambda: None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self.table = table
        self.initial = initial
        self.compact_after = compact_after
        self._full = replace(table, schema=StructType([*table.schema, *table.version]))
        self._changes = self._full.extended(table.name, _commit=LONG, _deleted=FLAG)
        self._months_of: dict[str, set[str]] = {}

    def exists(self) -> bool:
        return bool(self._commits())

    def last_write(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max(map(_parse_commit_number, self._commits()), default=0)

    def read(
        self, among: DataFrame | None = None, months: Iterable[date] | None = None
    ) -> DataFrame:
        """Return the current rows with their version columns. Months without pending changes skip the merge.

        ``among`` filters to matching rows before any shuffle; its columns must be immutable for a given key.
        ``months`` prunes the scan to the month partitions containing those dates.
        """
        commits = self._commits()
        partitions, initial_df = self._pieces(commits), self._initial_rows(commits)
        if among is not None:
            filter_schema = StructType(
                [self.table.schema[name] for name in among.columns]
            )
            among = conform_to_schema(among, replace(self.table, schema=filter_schema))
        key_filter = build_key_filter(among)
        if months is not None:
            target_months = {f"{day.year:04d}-{day.month:02d}" for day in months}
            partitions = [
                part
                for part in partitions
                if part.month.partition("=")[2] in {"", *target_months}
            ]

        def apply_filters(df: DataFrame) -> DataFrame:
            return key_filter(
                df if months is None else df.filter(self._month().isin(target_months))
            )

        change_parts = [part for part in partitions if CHANGES in part.commit]
        changed_months = {"", *(part.month for part in change_parts)}
        unchanged_parts = [
            part
            for part in partitions
            if change_parts and part.month not in changed_months
        ]
        if initial_df is None:
            df = apply_filters(
                self._scan(
                    set(partitions) - {*change_parts, *unchanged_parts},
                    self._full,
                    commits,
                )
            )
        else:
            df = self._in_full_layout(
                apply_filters(initial_df).distinct()
                if self.table.version.fields
                else apply_filters(initial_df)
            )
        if change_parts:
            changes_df = apply_filters(self._scan(change_parts, self._changes, commits))
            df = apply_changes(
                df,
                changes_df,
                self.table,
                overlapping=len({part.commit for part in change_parts}) > 1,
            )
        return (
            df.union(apply_filters(self._scan(unchanged_parts, self._full, commits)))
            if unchanged_parts
            else df
        )

    def written_after(self, commit_number: int) -> DataFrame:
        """Return the unmerged rows of the active commits after ``commit_number``."""
        commits = self._commits()
        return self._scan(
            [
                part
                for part in self._pieces(commits)
                if _parse_commit_number(part.commit) > commit_number
            ],
            self._full,
            commits,
        )

    def overwrite(self, df: DataFrame, gather: bool = True) -> None:
        """Replace the whole table. Rows without version columns rank below every version.

        ``gather`` rebalances by month first, at the cost of a shuffle. Otherwise each task writes a file per month.
        """
        df = self._in_full_layout(df)
        self._commit(self._gathered(df) if gather else df, self.last_write() + 1, FULL)

    def seed(self, df: DataFrame, gather: bool = True) -> None:
        """Write the initial snapshot unless the table already exists."""
        if not self.exists():
            self.overwrite(df, gather)

    def upsert(self, df: DataFrame, delete_when: Column | None = None) -> DataFrame:
        """Replace the stored rows for every key in ``df`` and return the written rows.

        A row matching ``delete_when`` deletes its key and is not inserted. Versioned tables do not
        support deletes and expect one row per key.
        """
        if delete_when is not None and self.table.version.fields:
            raise ValueError(
                f"table {self.table.name} is versioned and cannot delete rows"
            )
        commits = self._commits()
        if commits and commits[-1].endswith(TEXT_IDS_SUFFIX) != self.table.has_text_ids(
            df.schema
        ):
            raise SourceError(
                f"table {self.table.name} cannot hold both numbers and text as asset ids"
            )
        commit_number = _parse_commit_number(commits[-1]) + 1 if commits else 1
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        changes_df = df.withColumns(
            {"_commit": expr(f"{commit_number}L"), "_deleted": is_deleted}
        )
        new_commits = [
            self._commit(
                conform_to_schema(changes_df, self._changes), commit_number, CHANGES
            )
        ]
        if (
            sum(
                CHANGES in name
                for name in [*commits, *new_commits][-self.compact_after :]
            )
            == self.compact_after
        ):
            self._fold_changes()
        return self._scan(self._pieces(new_commits), self._full, new_commits)

    def compact(self) -> str:
        """Compact all commits into one snapshot and return its path, which is readable as plain Parquet."""
        commits = self._commits()
        if not commits or FULL not in commits[-1]:
            self.overwrite(self.read())
        return f"{self.path}/{self._commits()[-1]}"

    def superseded(self) -> list[str]:
        """List the subfolders that no new reader will use, for a retention policy to remove."""
        active_commits = {part.commit for part in self._pieces(self._commits())}
        latest_number = self.last_write()
        commit_dirs = [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if name[0].isdigit()
        ]
        return [
            f"{self.path}/{name}"
            for name in commit_dirs
            if _parse_commit_number(name) < latest_number and name not in active_commits
        ]

    def _fold_changes(self) -> None:
        commits = self._commits()
        partitions = self._pieces(commits)
        if self._initial_rows(commits) is not None or not all(
            part.month for part in partitions
        ):
            self.compact()
            return
        change_parts = {part for part in partitions if CHANGES in part.commit}
        changed_months = {part.month for part in change_parts}
        base_df = self._scan(
            {part for part in partitions if part.month in changed_months}
            - change_parts,
            self._full,
            commits,
        )
        merged_df = apply_changes(
            base_df, self._scan(change_parts, self._changes, commits), self.table
        )
        self._commit(
            self._gathered(merged_df),
            _parse_commit_number(commits[-1]) + 1,
            MONTHS,
            changed_months,
        )

    def _initial_rows(self, commits: list[str]) -> DataFrame | None:
        return None if commits and FULL in commits[0] else self.initial()

    def _in_full_layout(self, df: DataFrame) -> DataFrame:
        missing_columns = {
            name: lit(None)
            for name in self.table.version.names
            if name not in df.columns
        }
        return conform_to_schema(
            df.withColumns(missing_columns) if missing_columns else df, self._full
        )

    def _month(self) -> Column:
        return expr(f"left(string({self.table.dated_by}), 7)")

    def _gathered(self, df: DataFrame) -> DataFrame:
        if not self.table.dated_by:
            return df
        return (
            df.withColumn("month", self._month())
            .hint("rebalance", "month")
            .drop("month")
        )

    def _scan(
        self, partitions: Iterable[_CommitPartition], table: Table, commits: list[str]
    ) -> DataFrame:
        schema = table.with_text_ids(
            bool(commits) and commits[-1].endswith(TEXT_IDS_SUFFIX)
        ).schema
        if paths := [
            f"{self.path}/{commit}/{month}" for commit, month in sorted(partitions)
        ]:
            return self.spark.read.schema(schema).parquet(*paths)
        null_exprs = (
            f"cast(null AS {column.dataType.simpleString()}) AS {column.name}"
            for column in schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def _commit(
        self,
        df: DataFrame,
        commit_number: int,
        commit_type: str,
        replaced_months: Iterable[str] = (),
    ) -> str:
        name = f"{commit_number:08d}-{commit_type}-{uuid4().hex[:8]}{TEXT_IDS_SUFFIX if self.table.has_text_ids(df.schema) else ''}"
        partition_columns = {"month": self._month()} if self.table.dated_by else {}
        if sort_columns := [*partition_columns, *self.table.sorted_by]:
            df = df.withColumns(partition_columns).sortWithinPartitions(*sort_columns)
        df.write.partitionBy(*partition_columns).parquet(f"{self.path}/{name}")
        for month in replaced_months:
            # Create the partition folder even if all of the month's rows were deleted.
            filesystem.touch(self.spark, f"{self.path}/{name}/{month}/_replaced")
        filesystem.touch(self.spark, f"{self.path}/_commits/{name}")
        return name

    def _commits(self) -> list[str]:
        """List the latest full snapshot and all later commits."""
        names = filesystem.list_names(self.spark, f"{self.path}/_commits")
        return names[
            max((i for i, name in enumerate(names) if FULL in name), default=0) :
        ]

    def _pieces(self, commits: list[str]) -> list[_CommitPartition]:
        partitions, replaced_months, seen_compaction = [], set(), False
        for name in reversed(commits):
            if seen_compaction and CHANGES in name:
                continue
            if name not in self._months_of:
                entries = (
                    filesystem.list_names(self.spark, f"{self.path}/{name}")
                    if self.table.dated_by
                    else ["all"]
                )
                self._months_of[name] = {
                    entry if "=" in entry else ""
                    for entry in entries
                    if entry[0] not in "_."
                }
            partitions += [
                _CommitPartition(name, month)
                for month in self._months_of[name] - replaced_months
            ]
            if MONTHS in name:
                replaced_months, seen_compaction = (
                    replaced_months | self._months_of[name],
                    True,
                )
        return partitions


def _parse_commit_number(commit: str) -> int:
    return int(commit.partition("-")[0])
