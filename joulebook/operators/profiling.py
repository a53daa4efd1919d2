"""Data profiling: summary statistics, group profiles, correlations and type inference for raw text columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bround,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)

from joulebook.functions.aggregates import nullable_mean, correlation, row_count
from joulebook.functions.numbers import bucketize, constant
from joulebook.functions.text import as_integer, as_number
from joulebook.operators.distributions import (
    QUARTILES,
    Distribution,
    compute_approx_summary,
)
from joulebook.operators.joins import fill_missing_groups
from joulebook.operators.moments import Moments, measure
from joulebook.operators.ordering import rank_groups, unpartitioned_window
from joulebook.operators.reshaping import get_numeric_columns, unpivot_columns
from joulebook.schema import AREA_COL, EUI_COL, NOT_AVAILABLE, PROPERTY_TYPE_COL
from joulebook.sources.tables import create_small_df

# Upper bounds, in square feet, of the three lower floor-area bands.
SIZE_CUTS = (53900, 80000, 135575)
# Round to this many decimals before ranking so that floating-point summation order cannot break a tie.
RANK_DECIMALS = 9


def _build_column_index(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return create_small_df(
        rows.sparkSession, enumerate(columns, 1), "column_no int, column_name string"
    )


def glimpse(
    rows: DataFrame, columns: Sequence[str], order: str, n_examples: int = 5
) -> DataFrame:
    """Preview each column's position, type, row count, null count and first values, one row per column and example."""
    dtypes = dict(rows.dtypes)
    numeric_cols = get_numeric_columns(rows)
    counts_df = rows.select(
        struct(row_count(), array(*map(count, columns)).alias("n_filled"))
    )
    head_df = (
        rows.orderBy(order)
        .limit(n_examples)
        .withColumn("example_no", row_number().over(unpartitioned_window(order)))
    )
    stack_args = [
        f"'{name}', {position}, '{dtypes[name]}', "
        + (
            f"double(`{name}`), string(NULL)"
            if name in numeric_cols
            else f"double(NULL), string(`{name}`)"
        )
        for position, name in enumerate(columns, 1)
    ]
    examples_df = head_df.selectExpr(
        "example_no",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, column_no, data_type, example_number, example_text)",
    )
    return examples_df.withColumn("sizes", counts_df.scalar()).selectExpr(
        "column_name",
        "example_no",
        "column_no",
        "data_type",
        "sizes.n_rows",
        "sizes.n_rows - element_at(sizes.n_filled, column_no) AS n_null",
        "example_number",
        "example_text",
    )


def summarize_columns(rows: DataFrame, rank_error: float | None = None) -> DataFrame:
    """Compute counts, min, max, mean and quartiles per numeric column. Exact unless ``rank_error`` is given."""
    columns = get_numeric_columns(rows)
    long_df = unpivot_columns(rows, columns, "column_name", "value")
    if rank_error is None:
        summary_df = Distribution(long_df, "value", ["column_name"]).summary()
    else:
        summary_df = compute_approx_summary(
            long_df, "value", ["column_name"], rank_error
        )
    all_columns_df = fill_missing_groups(
        _build_column_index(rows, columns),
        summary_df,
        ["column_name"],
        ["n_values", "n_null"],
    )
    return all_columns_df.select(
        "column_name", "n_values", "n_null", "min", "q1", "median", "mean", "q3", "max"
    )


def profile_eui(
    rows: DataFrame, group: Column | str, skip_nulls: bool = False
) -> DataFrame:
    """Compute the row count and mean EUI per group, plus the mean rounded half-even to one decimal."""
    means_df = rows.groupBy(group).agg(
        row_count(), nullable_mean(EUI_COL, skip_nulls).alias("mean_eui")
    )
    return means_df.withColumn("mean_eui_rounded", bround("mean_eui", 1))


def type_profile(rows: DataFrame) -> DataFrame:
    """Profile EUI per property type, ranked by descending row count."""
    return rank_groups(
        profile_eui(rows, PROPERTY_TYPE_COL),
        desc("n_rows"),
        PROPERTY_TYPE_COL,
        "type_rank",
    )


def size_profile(rows: DataFrame, cuts: Sequence[float] = SIZE_CUTS) -> DataFrame:
    """Profile EUI per floor-area band. Upper bounds are inclusive, and a null area maps to a null band."""
    return profile_eui(rows, bucketize(col(AREA_COL), cuts).alias("size_band"))


def profile_size_quartiles(rows: DataFrame) -> DataFrame:
    """Profile EUI per floor-area quartile, including the upper bounds of the three lower quartiles."""
    area_summary = Distribution(rows, AREA_COL).summary().first()
    cuts = [area_summary[name] for name in QUARTILES] if area_summary.n_values else []
    return size_profile(rows, cuts).select(
        col("size_band").alias("size_quartile"),
        try_element_at(constant(cuts, "array<double>"), "size_band").alias("upper_cut"),
        "n_rows",
        "mean_eui",
        "mean_eui_rounded",
    )


def type_box_plots(rows: DataFrame) -> DataFrame:
    """Compute EUI box plot statistics per property type, ranked by ascending median."""
    box_stats_df = Distribution(rows, EUI_COL, [PROPERTY_TYPE_COL]).box_plot()
    renamed_df = box_stats_df.selectExpr(
        PROPERTY_TYPE_COL,
        "n_values AS n_rows",
        "q1",
        "median AS median_eui",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_below + n_above AS n_outliers",
    )
    return rank_groups(
        renamed_df,
        F.round("median_eui", RANK_DECIMALS).asc_nulls_last(),
        PROPERTY_TYPE_COL,
        "median_rank",
    )


def correlations(rows: DataFrame) -> DataFrame:
    """Compute Pearson's r for every ordered pair of numeric columns in a single pass.

    ``r_pairwise`` uses the ``n_pairs`` rows where both values are non-null. ``r`` is the same value, but null if
    either column contains a null.
    """
    moments = measure(rows, get_numeric_columns(rows))
    pair_stats = {}
    for a, b in combinations_with_replacement(moments.columns, 2):
        pair_moments = moments.where(moments.filled(a) & moments.filled(b))
        r = _pearson(pair_moments, a, b)
        pair_stats[a, b] = pair_stats[b, a] = (
            pair_moments.n_rows,
            r if pair_moments.n_rows == moments.n_rows else None,
            r,
        )
    return create_small_df(
        rows.sparkSession,
        [(*pair, *stats) for pair, stats in pair_stats.items()],
        "feature_a string, feature_b string, n_pairs bigint, r double, r_pairwise double",
    )


def _pearson(moments: Moments, col_a: str, col_b: str) -> float | None:
    i = moments.columns.index(col_a)
    j = moments.columns.index(col_b)
    if not moments.varies()[[i, j]].all():
        return None
    scatter = moments.pooled_scatter()
    return float(np.clip(scatter[i, j] / np.sqrt(scatter[i, i] * scatter[j, j]), -1, 1))


def target_correlations(
    rows: DataFrame, target: str = EUI_COL, skip_nulls: bool = False
) -> DataFrame:
    """Rank the numeric columns, including the target itself, by absolute correlation with the target.

    A column is excluded if r is undefined: it or the target is constant or, unless ``skip_nulls``, contains a null.
    """
    long_df = unpivot_columns(
        rows, get_numeric_columns(rows), "feature", "value", keep=[target]
    )
    correlations_df = long_df.groupBy("feature").agg(
        correlation(col("value"), col(target)).alias("r"),
        bool_and(isnotnull("value") & isnotnull(target)).alias("complete"),
    )
    valid_df = correlations_df.where(
        isnotnull("r") & (col("complete") | lit(skip_nulls))
    )
    rank_window = unpartitioned_window(
        F.round(F.abs("r"), RANK_DECIMALS).desc(), "feature"
    )
    return valid_df.select(
        "feature", "r", row_number().over(rank_window).alias("feature_rank")
    )


def profile_numeric_fields(
    rows: DataFrame, fields: Sequence[str], by: str
) -> DataFrame:
    """Count null, not-available, numeric and unparseable values per group and text field, with the numeric range."""
    long_df = rows.unpivot(by, list(fields), "field_name", "text").withColumn(
        "number", as_number(col("text"))
    )
    return long_df.groupBy(by, "field_name").agg(
        count_if(isnull("text")).alias("n_null"),
        count_if(col("text") == NOT_AVAILABLE).alias("n_not_available"),
        count("number").alias("n_number"),
        count_if((col("text") != NOT_AVAILABLE) & isnull("number")).alias("n_junk"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def infer_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer each text column's narrowest type (``bigint``, ``double`` or ``string``), with the supporting counts."""
    text = col("text")
    value_type = (
        when(text.isNull() | (text == ""), "missing")
        .when(as_integer(text, "bigint").isNotNull(), "integer")
        .when(as_number(text).isNotNull(), "decimal")
        .otherwise("text")
    )
    value_types = ("missing", "integer", "decimal", "text")
    classified_df = rows.unpivot([], list(columns), "column_name", "text").select(
        "column_name", value_type.alias("kind")
    )
    counts_df = classified_df.groupBy("column_name").agg(
        *(count_if(col("kind") == t).alias(f"n_{t}") for t in value_types)
    )
    inferred_type = expr(
        "CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'"
        " WHEN n_integer > 0 THEN 'bigint' ELSE 'string' END"
    )
    count_cols = counts_df.columns[1:]
    all_columns_df = fill_missing_groups(
        _build_column_index(rows, columns), counts_df, ["column_name"], count_cols
    )
    return all_columns_df.select(
        "column_no", "column_name", inferred_type.alias("inferred_type"), *count_cols
    )
