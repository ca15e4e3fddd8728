"""Table sources backed by a folder or a JDBC database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import NumericType

from barcast.errors import SourceError
from barcast.runtime import filesystem
from barcast.schemas import LONG, Table
from barcast.sources.conform import conform_to_schema
from barcast.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class Folder:
    """Tables under one path: ``NAME.parquet`` for raw input, or ``NAME/`` for job output."""

    spark: SparkSession
    path: str

    def table(self, table: Table) -> KeyedTable:
        """Return the writable table. Its initial rows come from the raw input, which is never modified."""
        return KeyedTable(
            self.spark,
            f"{self.path}/{table.name}",
            table,
            lambda: self._read_delivered(table),
        )

    def delivered(self, table: Table) -> str:
        """Return the path of the table's raw Parquet input."""
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns, including any changes committed by jobs."""
        keyed_table = self.table(table)
        df = (
            keyed_table.read().selectExpr(*table.columns)
            if keyed_table.exists()
            else self._read_delivered(table)
        )
        if df is None:
            raise SourceError(f"no table {table.name} in {self.path}")
        return df

    def _read_delivered(self, table: Table) -> DataFrame | None:
        path = self.delivered(table)
        return (
            conform_to_schema(self.spark.read.parquet(path), table)
            if filesystem.exists(self.spark, path)
            else None
        )


@dataclass(frozen=True)
class JdbcSource:
    """Tables in a JDBC database. ``options``, such as user and password, are passed to Spark's JDBC reader."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    fetch_size: int = 10_000

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns in parallel, range-partitioned by a numeric id or text key.

        Unlike offset pagination, ranges neither overlap nor skip rows. Filters and projections
        applied to the result are pushed down to the database.
        """
        unpartitioned_df = self._reader().option("dbtable", table.name).load()
        long_columns = [
            column.name for column in table.schema if column.dataType == LONG
        ]
        for column in unpartitioned_df.schema:
            if column.name.lower() in long_columns and isinstance(
                column.dataType, NumericType
            ):
                return conform_to_schema(self._by_number(table, column.name), table)
        for column in unpartitioned_df.schema:
            # Databases cannot sort CLOB columns.
            if (
                column.name.lower() in table.key[:1]
                and column.metadata.get("jdbcClientType") != "CLOB"
            ):
                return conform_to_schema(self._by_text(table, column.name), table)
        return conform_to_schema(unpartitioned_df, table)

    def _by_number(self, table: Table, column: str) -> DataFrame:
        bounds_query = f'SELECT MIN("{column}") AS lowest, MAX("{column}") AS highest FROM {table.name}'
        lower_bound, upper_bound = (
            int(bound or 0) for bound in self._ask(bounds_query)[0]
        )
        partition_options = {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return (
            self._reader()
            .options(
                dbtable=table.name, numPartitions=self.connections, **partition_options
            )
            .load()
        )

    def _by_text(self, table: Table, column: str) -> DataFrame:
        """Partition the read by a text key. The database selects and sorts the bounds, as only it knows its collation."""
        [(count,)] = self._ask(f'SELECT COUNT("{column}") AS keyed FROM {table.name}')
        keys_query = f'SELECT "{column}" AS bound FROM {table.name} WHERE "{column}" IS NOT NULL ORDER BY 1'
        bounds_query = " UNION ".join(
            f"SELECT bound FROM ({keys_query} OFFSET {count * i // self.connections} ROWS FETCH FIRST 1 ROW ONLY) picked"
            for i in range(self.connections)
        )
        bound_rows = self._ask(f"SELECT bound FROM ({bounds_query}) bounds ORDER BY 1")[
            1:
        ]
        bounds = ["'" + str(bound).replace("'", "''") + "'" for (bound,) in bound_rows]
        # Each predicate excludes all earlier ranges, so every row is read exactly once regardless of the bounds.
        conditions = [f'"{column}" < {bound}' for bound in bounds] + [
            f'"{column}" IS NOT NULL'
        ]
        predicates = [
            " AND NOT ".join([condition, *conditions[:i]])
            for i, condition in enumerate(conditions)
        ]
        return self._reader().jdbc(
            self.url, table.name, predicates=[*predicates, f'"{column}" IS NULL']
        )

    def _ask(self, query: str) -> list[Row]:
        return self._reader().option("query", query).load().collect()

    def _reader(self) -> DataFrameReader:
        reader_options = {"url": self.url, "fetchsize": self.fetch_size, **self.options}
        return self.spark.read.format("jdbc").options(**reader_options)


Source = Folder | JdbcSource


def open_source(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Source:
    """Return a ``JdbcSource`` for a ``jdbc:`` URL, otherwise a ``Folder``."""
    if location.startswith("jdbc:"):
        return JdbcSource(spark, location, options or {})
    return Folder(spark, location)
