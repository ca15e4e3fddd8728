"""Strict parsing of vendor-supplied strings.

Spark's casts are too permissive for price data: they accept ``9f``, ``Infinity`` and ``2025-1-7``. Strings
are therefore validated against a regex before casting. Only spaces are allowed as padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

ISO_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parse_date(name: str) -> Column:
    """Parse the named string column as a date, returning null unless it is a valid yyyy-MM-dd date."""
    return expr(
        f"if(`{name}` RLIKE r'{ISO_DATE_PATTERN}', try_cast(`{name}` AS date), null)"
    )


def parse_number(name: str) -> Column:
    """Parse the named string column as a double.

    Missing values (null, empty, or case-insensitive NaN) become null. Malformed strings become NaN and
    decimals that overflow a double become infinity, so a non-finite result indicates a parse failure.
    """
    return expr(
        f"""CASE WHEN `{name}` RLIKE r'{DECIMAL_PATTERN}' THEN try_cast(`{name}` AS double)
                 WHEN lower(trim(`{name}`)) NOT IN ('', 'nan') THEN double('nan') END"""
    )
