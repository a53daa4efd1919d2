"""Exact quartiles and box plots for groups of any size, plus sketch-based approximate quartiles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    try_divide,
    when,
)

from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import split_into_blocks, with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_IQR_MULTIPLIER = 1.5
# Values within this distance of a fence count as inliers, so rounding error cannot make them outliers.
FENCE_TOLERANCE = 1e-9
_SKETCHES_PER_MERGE = 1024


class Distribution:
    """The exact distribution of one column within each group, or over all rows if there are no ``keys``.

    Spark's ``percentile`` holds every distinct value of a group in a single task's memory. This class instead
    pre-aggregates value counts before the shuffle and partitions them into ordered blocks. The input is scanned once.
    """

    def __init__(self, df: DataFrame, value: str, keys: Sequence[str] = ()):
        self.rows = df
        self.value = value
        self.keys = list(keys)
        counts_df = df.groupBy(*keys, col(value).cast("double").alias("_value")).agg(
            count(value).alias("_n"), count_if(isnull(value)).alias("_n_null")
        )
        self.counts = split_into_blocks(counts_df, keys, "_value")

    def value_counts(self) -> DataFrame:
        """Return each distinct non-null ``value`` and its row count ``n``, per group."""
        return self.counts.where("_n > 0").select(
            *self.keys, expr("_value AS value"), expr("_n AS n")
        )

    def summary(self) -> DataFrame:
        """Compute ``n_values``, ``n_null``, ``min``, ``q1``, ``median``, ``q3``, ``max`` and ``mean`` per group."""
        positions = [
            _place(quantile, rounding)
            for quantile in (0, *QUARTILES.values(), 1)
            for rounding in ("floor", "ceil")
        ]
        contains_quantile = expr(
            " OR ".join(
                f"(_n_before <= {position} AND {position} < _n_before + _n)"
                for position in positions
            )
        )
        weighted_df = self.counts.withColumn("_sum", expr("_value * _n"))
        ranked_df = with_running_totals(
            weighted_df,
            self.keys,
            "_value",
            ["_n", "_n_null", "_sum"],
            wanted=contains_quantile | expr("_n_total = 0"),
        )
        return ranked_df.groupBy(*self.keys).agg(
            expr("coalesce(max(_n_total), 0) AS n_values"),
            expr("coalesce(max(_n_null_total), 0) AS n_null"),
            expr("min(_value) AS min"),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            expr("max(_value) AS max"),
            expr("try_divide(max(_sum_total), max(_n_total)) AS mean"),
        )

    def box_plot(self) -> DataFrame:
        """Return the summary plus the whiskers and the outlier counts below and above the Tukey fences."""
        summary_df = self.summary()
        stat_cols = [name for name in summary_df.columns if name not in self.keys]
        flagged_df = self._attach(self.counts, summary_df, ["_value"]).withColumn(
            "side", _outlier_side(col("_value"))
        )
        box_stats_df = flagged_df.groupBy(*self.keys).agg(
            *(expr(f"first({name}) AS {name}") for name in stat_cols),
            expr("min(_value) FILTER (WHERE side IS NULL) AS whisker_low"),
            expr("max(_value) FILTER (WHERE side IS NULL) AS whisker_high"),
            expr("sum(_n) FILTER (WHERE side = 'low') AS n_below"),
            expr("sum(_n) FILTER (WHERE side = 'high') AS n_above"),
        )
        return box_stats_df.fillna(0, ["n_values", "n_null", "n_below", "n_above"])

    def percentile_ranks(self, row_key: str) -> DataFrame:
        """Add each input row's group size ``n_values`` and its ``percentile`` rank, with ties counting as half."""
        cumulative_df = with_running_totals(
            self.counts, self.keys, "_value", ["_n"]
        ).where("_n > 0")
        percentile_sql = "100 * (_n_before + _n / 2) / _n_total AS percentile"
        lookup_df = cumulative_df.selectExpr(
            *self.keys, "_value", "_n_total AS n_values", percentile_sql
        )
        keyed_df = self.rows.withColumn("_value", col(self.value).cast("double"))
        return lookup_join(
            keyed_df, lookup_df, [*self.keys, "_value"], spread_by=[row_key]
        ).drop("_value")

    def sides(self, row_key: str) -> DataFrame:
        """Add each input row's outlier ``side`` and the group ``fence`` it crosses. Both are null for inliers."""
        quartiles_df = self.summary().select(*self.keys, "q1", "q3")
        flagged_df = self._attach(self.rows, quartiles_df, [row_key]).withColumn(
            "side", _outlier_side(col(self.value))
        )
        lower_fence, upper_fence = _tukey_fences()
        fence = when(col("side") == "low", lower_fence).when(
            col("side") == "high", upper_fence
        )
        return flagged_df.withColumn("fence", fence).drop("q1", "q3")

    def outliers(self, row_key: str) -> DataFrame:
        """Return the rows from ``sides`` that fall outside the Tukey fences."""
        return self.sides(row_key).where("side IS NOT NULL")

    def _attach(
        self, df: DataFrame, stats_df: DataFrame, spread_by: Sequence[str]
    ) -> DataFrame:
        if self.keys:
            return lookup_join(df, stats_df, self.keys, spread_by)
        stats_row = stats_df.first()
        return df.withColumns(
            {
                name: lit(stats_row[name]).cast(data_type)
                for name, data_type in stats_df.dtypes
            }
        )


def _place(quantile: float, rounding: str = "double") -> str:
    """Return SQL for the zero-based position of a quantile among the sorted values."""
    return f"{rounding}((_n_total - 1) * {quantile}D)"


def _interpolate_quantile(quantile: float) -> Column:
    """Interpolate linearly between the values on either side of the quantile's position (Hyndman and Fan's type 7)."""
    lower, upper = (
        f"min(_value) FILTER (WHERE _n_before + _n > {_place(quantile, rounding)})"
        for rounding in ("floor", "ceil")
    )
    return expr(
        f"{lower} + max({_place(quantile)} - {_place(quantile, 'floor')}) * ({upper} - {lower})"
    )


def _tukey_fences() -> tuple[Column, Column]:
    return expr(f"q1 - {FENCE_IQR_MULTIPLIER}D * (q3 - q1)"), expr(
        f"q3 + {FENCE_IQR_MULTIPLIER}D * (q3 - q1)"
    )


def _outlier_side(value: Column) -> Column:
    lower_fence, upper_fence = _tukey_fences()
    return when(value < lower_fence - FENCE_TOLERANCE, "low").when(
        value > upper_fence + FENCE_TOLERANCE, "high"
    )


def compute_approx_summary(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    rank_error: float = 0.001,
    fan_in: int = _SKETCHES_PER_MERGE,
) -> DataFrame:
    """Compute the columns of ``Distribution.summary`` in one pass, with quartile ranks accurate to ``rank_error``.

    Each task builds a KLL sketch per group (Karnin, Lang and Liberty, 2016). Sketches are merged in two stages, first
    across ``fan_in`` tasks and then across those results, so even with a million tasks no merge takes more than about
    a thousand sketches.
    """
    # A sketch of size k has rank error up to 3/k with 99% confidence. Target a quarter of the allowed error for margin.
    value_col = col(value).cast("double")
    sketch_size = math.ceil(12 / rank_error)
    salted_groups = df.withColumn(
        "_salt", expr(f"spark_partition_id() DIV {fan_in}")
    ).groupBy(*keys, "_salt")
    partial_df = salted_groups.agg(
        count(value_col).alias("n_values"),
        count_if(value_col.isNull()).alias("n_null"),
        *(
            agg_func(value_col).alias(agg_func.__name__)
            for agg_func in (F.min, F.max, F.sum)
        ),
        kll_sketch_agg_double(value_col, sketch_size).alias("sketch"),
    )
    merged_df = partial_df.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_values", "n_null")),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        try_divide(F.sum("sum"), F.sum("n_values")).alias("mean"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    quartiles = when(
        col("n_values") > 0,
        kll_sketch_get_quantile_double("sketch", lit([*QUARTILES.values()])),
    )
    quartile_cols = (
        get(quartiles, index).alias(name) for index, name in enumerate(QUARTILES)
    )
    return merged_df.select(
        *keys, "n_values", "n_null", "min", *quartile_cols, "max", "mean"
    )
