"""Schema enforcement: conform source data to a table's declared columns and types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StructField

from barcast.errors import SourceError
from barcast.functions.parsing import parse_number
from barcast.schemas import DATE, DOUBLE, Table

# Allow an optional time component, but reject the partial dates and trailing text that a cast would accept.
STORED_DATE_PATTERN = r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}[0-9:.]*(?:Z|[+-][0-9:]+)?)? *\z"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns and cast any with mismatched types, such as decimal prices.

    Missing columns raise immediately and unparseable values fail at execution time; neither becomes
    null. Numeric strings are parsed with the same rules as the feed. Correctly typed columns and
    string asset ids are not cast, which preserves predicate pushdown.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    missing_columns = [name for name in table.columns if name not in actual_types]
    if missing_columns:
        raise SourceError(
            f"table {table.name} lacks the columns {', '.join(missing_columns)}"
        )
    casts = {
        field.name: _cast_column(
            table, field, from_text=actual_types[field.name] == "string"
        )
        for field in table.with_text_ids(table.has_text_ids(df.schema)).schema
        if actual_types[field.name] != field.dataType.simpleString()
    }
    selected_df = df.selectExpr(*table.columns)
    return selected_df.withColumns(casts) if casts else selected_df


def _cast_column(table: Table, field: StructField, from_text: bool) -> Column:
    raw_col = col(field.name)
    error_expr = raise_error(
        concat(
            lit(f"unreadable value in {table.name}.{field.name}: "),
            raw_col.cast("string"),
        )
    )
    if from_text and field.dataType == DOUBLE:
        parsed_col = parse_number(field.name)
        return when(F.abs(parsed_col) >= float("inf"), error_expr).otherwise(parsed_col)
    cast_col = raw_col.try_cast(field.dataType)
    if from_text and field.dataType == DATE:
        cast_col = when(raw_col.rlike(STORED_DATE_PATTERN), cast_col)
    return when(raw_col.isNotNull(), coalesce(cast_col, error_expr))
