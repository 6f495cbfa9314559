"""Numeric expressions that handle missing values, division by zero and extreme inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, so that aggregates skip it instead of propagating it."""
    return F.when(~F.isnan(value), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function. Extreme log-odds saturate to exactly 0 or 1."""
    return 1 / (1 + F.exp(-log_odds))


def round_for_comparison(value: Column) -> Column:
    """Round a value for ranking, so that floating-point summation order does not break ties."""
    return F.round(value, COMPARISON_DECIMALS)


def uniform_hash(*values: Column) -> Column:
    """Hash the values to a uniform number in [0, 1] that is deterministic across retries."""
    return F.xxhash64(*values) / 2.0**64 + 0.5
