"""Numeric expressions that return null for undefined results, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, exp, expr, least, lit, log1p, signum, try_divide


def finite(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return expr(f"if(abs(`{name}`) < double('infinity'), `{name}`, null) AS `{name}`")


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return the relative change from ``old`` to ``new``, or null if either is null or ``old`` is zero."""
    return try_divide(new, old) - 1


def clip(value: Column | str, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return signum(value) * least(F.abs(value), lit(limit))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return (value + F.abs(value)) / 2 + log1p(exp(-F.abs(value)))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the binary cross-entropy (natural log) from log-odds and a 0/1 label."""
    return softplus(log_odds * (1 - 2 * label))


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows where the condition is true, ignoring nulls."""
    return avg(condition.cast("double"))
