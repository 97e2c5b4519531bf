"""Aggregation helpers that apply the conventions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def decimal_total(column: Column | str) -> Column:
    """Compute the `total` of an integer message field as a decimal to avoid overflow."""
    return total(
        (F.col(column) if isinstance(column, str) else column).cast("decimal(28,0)")
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns without rounding, returning null if the denominator is 0."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]
