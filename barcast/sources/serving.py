"""Publish insights to the relational database that serves the application.

Spark's JDBC writer can only append, but insights must go through the database's upsert procedure, which
returns the id that the factor rows reference. Each task therefore opens its own DB-API connections.
"""

from __future__ import annotations

import os
import sqlite3
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barcast.errors import PublishError
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    FACTOR_SCHEMA,
    INSIGHT_FACTORS,
    INSIGHT_KEY,
    LONG,
    PREDICTIVE,
    TEXT,
    Table,
    struct,
)

# The arguments of the serving database's upsert procedure, which prefixes each name with p_.
UPSERT_PROCEDURE = "upsert_predictive_insight"
UPSERT_ARGUMENTS = (
    "asset_id",
    "event_date",
    "title",
    "summary",
    "confidence",
    "model_version",
)

INSIGHTS_PER_COMMIT = 2000
RETRY_BACKOFF_SECONDS = (0.2, 1, 5)
SQLITE_BUSY_TIMEOUT_SECONDS = 600
SQLITE_CACHE_KIB = 131_072

# asset_id has no declared type, so SQLite stores numeric and text ids without coercion.
SQLITE_DDL = f"""
    CREATE TABLE IF NOT EXISTS insights (
        id TEXT PRIMARY KEY, asset_id, insight_type TEXT NOT NULL, event_date TEXT,
        title TEXT, summary TEXT, confidence REAL, model_version TEXT);
    CREATE UNIQUE INDEX IF NOT EXISTS one_prediction_per_day
        ON insights (asset_id, event_date) WHERE insight_type = '{PREDICTIVE}';
    CREATE TABLE IF NOT EXISTS insight_factors (
        insight_id TEXT NOT NULL, factor_type TEXT, factor_name TEXT, factor_value TEXT,
        weight REAL, explanation TEXT);
    CREATE INDEX IF NOT EXISTS factors_of_insight ON insight_factors (insight_id);
"""

# New ids have a timestamp prefix, so a transaction writes to a few index pages rather than one per insight.
SQLITE_NEW_ID = "printf('%012x', CAST(julianday('now') * 86400000 AS INTEGER)) || lower(hex(randomblob(10)))"
SQLITE_UPSERT = f"""
    INSERT INTO insights (id, insight_type, {", ".join(UPSERT_ARGUMENTS)})
    VALUES ({SQLITE_NEW_ID}, '{PREDICTIVE}', ?, ?, ?, ?, ?, ?)
    ON CONFLICT (asset_id, event_date) WHERE insight_type = '{PREDICTIVE}' DO UPDATE SET
        title = excluded.title, summary = excluded.summary,
        confidence = excluded.confidence, model_version = excluded.model_version
    RETURNING id
"""


@dataclass(frozen=True)
class ServingDatabase:
    """A database with the ``insights`` and ``insight_factors`` tables.

    ``connect`` runs on the executors and opens a connection in autocommit mode. ``upsert`` takes the
    ``UPSERT_ARGUMENTS`` and returns the insight's id. At most ``connections`` tasks write concurrently.
    """

    connect: Callable[[], Any]
    upsert: str
    placeholder: str
    connections: int = 8


def postgres(connection_string: str, connections: int = 8) -> ServingDatabase:
    """Configure access to a PostgreSQL database that has the upsert procedure. Executors need psycopg."""
    try:
        import psycopg
    except ImportError as error:
        raise PublishError(
            "delivering to PostgreSQL needs the psycopg package"
        ) from error
    upsert_sql = f"SELECT {UPSERT_PROCEDURE}({', '.join(f'p_{name} => %s' for name in UPSERT_ARGUMENTS)})"
    return ServingDatabase(
        partial(psycopg.connect, connection_string, autocommit=True),
        upsert_sql,
        "%s",
        connections,
    )


def open_sqlite(path: str, connections: int = 4) -> ServingDatabase:
    """Open or create a SQLite database. The file must be accessible to all executors.

    SQLite has no stored procedures, so the equivalent upsert statement is executed directly.
    """
    db_path = os.path.abspath(path)

    def connect() -> sqlite3.Connection:
        connection = sqlite3.connect(
            db_path, timeout=SQLITE_BUSY_TIMEOUT_SECONDS, isolation_level=None
        )
        connection.execute(f"PRAGMA cache_size = -{SQLITE_CACHE_KIB}")
        # Otherwise each savepoint copies its modified pages to a temporary file.
        connection.execute("PRAGMA temp_store = MEMORY")
        return connection

    with closing(connect()) as connection:
        connection.executescript(SQLITE_DDL)
    return ServingDatabase(connect, SQLITE_UPSERT, "?", connections)


def open_database(location: str) -> ServingDatabase:
    """Open a serving database from a PostgreSQL URL or a SQLite file path."""
    return (
        postgres(location)
        if location.startswith(("postgresql://", "postgres://"))
        else open_sqlite(location)
    )


def deliver_drafts(database: ServingDatabase, drafts_df: DataFrame) -> DataFrame:
    """Publish drafts, one per asset and date, and return a receipt for each.

    An insight and its factors are written atomically, and a rejected insight does not affect the others.
    Lock timeouts, deadlocks and lost connections are treated as transient: they are retried, and fail the
    task if they persist. The upserts are idempotent, so task retries are safe.
    """
    receipt_schema = struct(
        asset_id=drafts_df.schema["asset_id"].dataType,
        insight_id=TEXT,
        factor_rows=LONG,
        error=TEXT,
    )

    def deliver_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            (draft for batch in batches for draft in batch.to_pylist()),
            INSIGHTS_PER_COMMIT,
        ):
            yield pa.RecordBatch.from_pylist(
                _deliver_batch(database, chunk), to_arrow_schema(receipt_schema)
            )

    payload_df = _cast_dates_to_string(
        drafts_df.selectExpr(*UPSERT_ARGUMENTS, "array_compact(factors) AS factors")
    )
    index_ordered_df = payload_df.repartition(
        database.connections, *INSIGHT_KEY
    ).sortWithinPartitions(*INSIGHT_KEY)
    return materialize(
        index_ordered_df.mapInArrow(deliver_partition, receipt_schema), "receipts"
    )


def bulk_load(database: ServingDatabase, table: Table, df: DataFrame) -> None:
    """Bulk load an empty table of a new serving database from the executors.

    Rows are hash-partitioned by content, and each partition is recorded in the transaction that loads
    it, so task retries do not insert duplicates.
    """
    placeholder = database.placeholder

    def load_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = f"{table.name}:{TaskContext.get().partitionId()}"
        with closing(database.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute("BEGIN")
            cursor.execute(
                f"INSERT INTO loaded_pieces VALUES ({placeholder}) ON CONFLICT DO NOTHING",
                [partition_id],
            )
            is_first_attempt = cursor.rowcount == 1
            for batch in batches:
                if is_first_attempt:
                    records = zip(*map(_to_python_values, batch.columns), strict=True)
                    expanded_records = (
                        values for *values, count in records for _ in range(count)
                    )
                    cursor.executemany(
                        _build_insert_statement(table, placeholder), expanded_records
                    )
            cursor.execute("COMMIT")
        yield from ()

    with closing(database.connect()) as connection:
        connection.cursor().execute(
            "CREATE TABLE IF NOT EXISTS loaded_pieces (piece TEXT PRIMARY KEY)"
        )
    counts_df = _cast_dates_to_string(df).groupBy(*table.columns).count()
    partitioned_df = counts_df.repartition(
        database.connections, *table.columns
    ).sortWithinPartitions(*table.key)
    partitioned_df.mapInArrow(load_partition, "unused int").collect()


def _deliver_batch(database: ServingDatabase, drafts: Sequence[dict]) -> list[dict]:
    """Write drafts in one transaction, with retries. Closing the connection rolls back a failed attempt."""
    retry_delays = list(RETRY_BACKOFF_SECONDS)
    while True:
        with closing(database.connect()) as connection:
            try:
                connection.cursor().execute("BEGIN")
                receipts = [
                    _deliver_draft(database, connection, draft) for draft in drafts
                ]
                connection.cursor().execute("COMMIT")
                return receipts
            except connection.OperationalError:
                if not retry_delays:
                    raise
        time.sleep(retry_delays.pop(0))


def _deliver_draft(database: ServingDatabase, connection: Any, draft: dict) -> dict:
    receipt = {"asset_id": draft["asset_id"]}
    cursor = connection.cursor()
    cursor.execute("SAVEPOINT insight")
    try:
        cursor.execute(database.upsert, [draft[name] for name in UPSERT_ARGUMENTS])
        [(insight_id,)] = cursor.fetchall()
        factors = [
            (insight_id, *(factor[name] for name in FACTOR_SCHEMA.names))
            for factor in draft["factors"] or ()
        ]
        cursor.execute(
            f"DELETE FROM insight_factors WHERE insight_id = {database.placeholder}",
            [insight_id],
        )
        cursor.executemany(
            _build_insert_statement(INSIGHT_FACTORS, database.placeholder), factors
        )
        receipt.update(insight_id=str(insight_id), factor_rows=len(factors))
    except connection.OperationalError:
        raise
    except connection.DatabaseError as error:
        cursor.execute("ROLLBACK TO SAVEPOINT insight")
        receipt.update(error=f"{type(error).__name__}: {error}")
    cursor.execute("RELEASE SAVEPOINT insight")
    return receipt


def _to_python_values(column: pa.Array) -> list:
    """Convert a string or numeric array to Python values, avoiding the per-value Arrow scalars of to_pylist()."""
    values = np.full(len(column), None)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = (
        column.drop_null().to_numpy(zero_copy_only=False)
    )
    return values.tolist()


def _build_insert_statement(table: Table, placeholder: str) -> str:
    placeholders = ", ".join([placeholder] * len(table.columns))
    return (
        f"INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES ({placeholders})"
    )


def _cast_dates_to_string(df: DataFrame) -> DataFrame:
    """Cast date columns to ISO strings, the only date format that every database accepts."""
    return df.selectExpr(
        *(
            f"string({name}) AS {name}" if dtype == "date" else name
            for name, dtype in df.dtypes
        )
    )
