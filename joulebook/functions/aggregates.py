"""Aggregate functions that handle nulls and constant columns differently from Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    count,
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def row_count(name: str = "n_rows") -> Column:
    """Count the rows in the group."""
    return count(lit(1)).alias(name)


def nullable_mean(value: Column | str, skip_nulls: bool = False) -> Column:
    """Compute the mean, returning null if any value is null unless ``skip_nulls`` is set."""
    return avg(value) if skip_nulls else when(bool_and(isnotnull(value)), avg(value))


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson's r over rows where both values are non-null; null if either column is constant on those rows.

    Constant columns are detected by comparing min and max, since floating-point error can give them a tiny
    positive variance.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    is_defined = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & r.isNotNull()
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), r)))
