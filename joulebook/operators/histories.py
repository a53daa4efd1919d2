"""Track each property's EUI over time and impute missing values."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, when

from joulebook.functions.aggregates import row_count
from joulebook.functions.numbers import relative_change
from joulebook.operators.cleaning import EUI_CUTOFF, ROW_ORDER
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import first_per_key
from joulebook.operators.reshaping import year_pivot_aggregates
from joulebook.schema import AREA_COL, EUI_COL, REPORTING_YEARS, PROPERTY_TYPE_COL
from joulebook.sources.workspace import materialize, store


def pivot_eui_by_year(
    panel: DataFrame, years: Sequence[int] = REPORTING_YEARS
) -> DataFrame:
    """Pivot to one row per property with an EUI column per year. Rows with a null ID are grouped as one property."""
    return (
        panel.where(col("year").isin(*years))
        .groupBy("property_id")
        .agg(row_count(), *year_pivot_aggregates(EUI_COL, years, "eui"))
    )


def compute_change_from_baseline(panel: DataFrame) -> DataFrame:
    """Compute each reading's relative change from its property's earliest one, skipping rows with a null ID or year."""
    readings_df = panel.select("row_id", "property_id", "year", EUI_COL).where(
        "property_id IS NOT NULL AND year IS NOT NULL"
    )
    baselines_df = first_per_key(
        readings_df, ["property_id"], ["year", "row_id"]
    ).select(
        "property_id",
        col("year").alias("baseline_year"),
        col(EUI_COL).alias("baseline_eui"),
    )
    joined_df = lookup_join(
        readings_df, baselines_df, ["property_id"], spread_by=["row_id"]
    )
    return joined_df.withColumn(
        "eui_change", relative_change(col(EUI_COL), col("baseline_eui"))
    )


def impute_eui_by_type(deduplicated_df: DataFrame) -> DataFrame:
    """Impute EUI for deduplicated, normalized filings that lack a valid one.

    Uses the mean of the filing's property type, falling back to the overall mean.
    """
    valid_eui = when(col(EUI_COL) < EUI_CUTOFF, col(EUI_COL)).alias(EUI_COL)
    readings_df = store(
        deduplicated_df.select("src_row", PROPERTY_TYPE_COL, AREA_COL, valid_eui),
        "readings",
    )
    type_totals_df = materialize(
        readings_df.groupBy(PROPERTY_TYPE_COL)
        .agg(F.sum(EUI_COL).alias("total"), count(EUI_COL).alias("n"))
        .where("n > 0")
    )
    overall_mean = type_totals_df.select(F.sum("total") / F.sum("n")).scalar()
    type_means_df = type_totals_df.select(
        PROPERTY_TYPE_COL, expr("total / n AS type_mean")
    )
    imputed_eui = coalesce("type_mean", overall_mean)
    return lookup_join(
        readings_df.where(isnull(EUI_COL)),
        type_means_df,
        [PROPERTY_TYPE_COL],
        spread_by=ROW_ORDER,
    ).select(
        "src_row",
        PROPERTY_TYPE_COL,
        when(isnull("type_mean"), "overall").otherwise("type").alias("basis"),
        imputed_eui.alias("estimated_eui"),
        (imputed_eui * col(AREA_COL)).alias("estimated_energy_use"),
    )


def compute_reporting_continuity(
    panel: DataFrame, years: Sequence[int] = REPORTING_YEARS
) -> DataFrame:
    """Count the properties that joined, stayed or left in each year after the first, with the change in mean EUI.

    The panel's mean EUI moves both because buildings change and because the set of reporting buildings changes. The
    like-for-like change covers only properties present in both years, which separates the two effects.
    """
    wide_df = pivot_eui_by_year(panel.where("property_id IS NOT NULL"), years)
    stack_args = ", ".join(
        f"{year}, eui_{previous_year}, eui_{year}"
        for previous_year, year in pairwise(years)
    )
    year_pairs_df = wide_df.selectExpr(
        f"stack({len(years) - 1}, {stack_args}) AS (year, before, now)"
    )
    return year_pairs_df.groupBy("year").agg(
        expr("count_if(before IS NULL AND now IS NOT NULL) AS n_joined"),
        expr("count(now - before) AS n_stayed"),
        expr("count_if(before IS NOT NULL AND now IS NULL) AS n_left"),
        expr("avg(now) - avg(before) AS overall_change"),
        expr("avg(now - before) AS like_for_like_change"),
    )
