"""Text templates and formatting for insights and factors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    format_string,
    isnotnull,
    lit,
    printf,
    when,
)

# Decimal patterns for format_number. Unlike format_string, it rounds half to even and keeps the sign
# of a negative value that rounds to zero. A % sign multiplies the value by 100.
FOUR_PLACES = "0.0000"
WHOLE_PERCENT = "0%"
SIGNED_PERCENT = "+0.00%;-0.00%"
UNSIGNED_PERCENT = "0.00%"


class FeatureTemplate(NamedTuple):
    """Sentence template and number format for a feature.

    If ``otherwise`` is set, it is used for non-positive values and both sentences show the absolute value.
    """

    sentence: str
    pattern: str
    otherwise: str | None = None


# These sentences are published verbatim. Unlisted features fall back to "name = value".
FEATURE_TEMPLATES = {
    "market_return_1d": FeatureTemplate(
        "Overall market moved %s today.", SIGNED_PERCENT
    ),
    "sector_return_1d": FeatureTemplate(
        "This stock's sector averaged %s today.", SIGNED_PERCENT
    ),
    "relative_return_vs_market": FeatureTemplate(
        "Stock outperformed the market by %s today.",
        UNSIGNED_PERCENT,
        "Stock underperformed the market by %s today.",
    ),
    "relative_return_vs_sector": FeatureTemplate(
        "Stock outperformed its sector by %s today.",
        UNSIGNED_PERCENT,
        "Stock underperformed its sector by %s today.",
    ),
    "volatility_20d": FeatureTemplate("20-day volatility is at %s.", FOUR_PLACES),
    "volatility_5d": FeatureTemplate("5-day volatility is at %s.", FOUR_PLACES),
    "volume_vs_avg": FeatureTemplate(
        "Volume is %s vs its 20-day average.", "+0.0%;-0.0%"
    ),
    "rsi_14": FeatureTemplate("RSI(14) is at %s.", "0"),
    "return_1d": FeatureTemplate("Closed %s today.", SIGNED_PERCENT),
    "return_5d": FeatureTemplate("Up %s over the last 5 days.", SIGNED_PERCENT),
}

# Templates for the published title and summary; the arguments are symbol, direction and confidence.
TITLE_TEMPLATE = "%s: model leans %s for tomorrow (%s)"
SUMMARY_TEMPLATE = (
    "Model predicts %s is more likely to move %s tomorrow (%s confidence), based on today's "
    "price/volume patterns and market conditions. This is a statistical estimate from historical "
    "patterns, not financial advice."
)


def format_decimal(value: Column, pattern: str) -> Column:
    """Format a number as a string using one of the decimal patterns above."""
    return call_function("format_number", value, lit(pattern))


def describe_feature(feature: str) -> Column:
    """Return a plain-language description of a feature column's value, or null if the value is null."""
    value = col(feature)
    sentence, pattern, otherwise = FEATURE_TEMPLATES.get(
        feature, FeatureTemplate(f"{feature} = %s", FOUR_PLACES)
    )
    if otherwise is None:
        return when(
            isnotnull(value), format_string(sentence, format_decimal(value, pattern))
        )
    template = when(value > 0, sentence).when(value <= 0, otherwise)
    return printf(template, format_decimal(F.abs(value), pattern))


def format_prediction(template: str) -> Column:
    """Render ``TITLE_TEMPLATE`` or ``SUMMARY_TEMPLATE`` from the symbol, direction and confidence columns."""
    percent = format_decimal(col("confidence"), WHOLE_PERCENT)
    return format_string(template, "symbol", "direction", percent)


def parse_direction(title: Column) -> Column:
    """Extract the direction from a published title: 'up', 'down' or null."""
    return when(title.contains(" leans up "), "up").when(
        title.contains(" leans down "), "down"
    )
