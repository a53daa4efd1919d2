"""Union DataFrames and reshape between wide and long formats."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import NumericType


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns into name/value rows, casting values to double and keeping nulls."""
    return df.unpivot(
        list(keep),
        [expr(f"double(`{column}`) AS `{column}`") for column in columns],
        name_col,
        value_col,
    )


def year_pivot_aggregates(
    value_col: str, years: Sequence[int], prefix: str
) -> list[Column]:
    """Build aggregates that pivot a value into one column per year, holding its maximum or null if there is none.

    Unlike ``pivot``, these share a single shuffle with the group's other aggregates.
    """
    return [
        F.max(when(col("year") == year, col(value_col))).alias(f"{prefix}_{year}")
        for year in years
    ]
