"""Synthetic test documents and helpers for comparing results with reference SQL."""

import random

import duckdb

from barcast.runtime.literals import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "label score features words count size key level block group epoch tokens document copy n_tokens".split()

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed, num_words):
    """Generate a text of ``num_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünï çödé 😀 İ x \x00",
    "x" * 30_000,
    generate_text(0, 40_000),
]


def documents(spark, texts, lang="en", source="web"):
    """Build a documents DataFrame with IDs starting at 0. Each item is a text or a (text, lang, source) tuple."""
    rows = [text if isinstance(text, tuple) else (text, lang, source) for text in texts]
    return create_local_df(
        spark,
        [(doc_id, *row, len(row[0] or "")) for doc_id, row in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )


def labels(spark, column, values):
    return create_local_df(spark, list(enumerate(values)), f"doc_id long, {column} int")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def index_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def assert_matches_sql(result_df, sql, **tables):
    """Assert that the result matches the DuckDB query, comparing only the columns that the query returns."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(sql)
        assert sorted(
            map(tuple, result_df.select(expected.columns).collect())
        ) == sorted(expected.fetchall())
