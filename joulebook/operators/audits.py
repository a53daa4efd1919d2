"""Data quality audits: which filings cleaning rejects and why, and which readings look anomalous."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    sha2,
    to_json,
    try_divide,
    unhex,
    when,
)

from joulebook.functions.aggregates import row_count
from joulebook.functions.numbers import relative_change
from joulebook.functions.text import as_number
from joulebook.operators import cleaning
from joulebook.operators.cleaning import (
    EUI_CUTOFF,
    FILING_KEY,
    HIGHEST_MEDIAN_EUI,
    RAW_EUI,
    ROW_ORDER,
)
from joulebook.operators.distributions import Distribution
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import top_with_ties
from joulebook.operators.reshaping import year_pivot_aggregates
from joulebook.schema import (
    AREA_COL,
    EUI_COL,
    FEED_FIELDS,
    REPORTING_YEARS,
    PROPERTY_TYPE_COL,
)

N_EXTREME_READINGS = 20
# A misplaced decimal point scales a reading by 10x or more, while real changes in a building stay below 5x.
SCALE_ERROR_FACTOR = 5.0


def get_rejected_filings(filings: DataFrame) -> DataFrame:
    """Return the filings excluded from the panel, with all columns and the first failed rule as ``reason``.

    Full rows are joined on the unique ``src_row``, so a heavily duplicated property does not skew the join.
    """
    first_rows_df = (
        filings.groupBy(*FILING_KEY)
        .agg(F.min("src_row").alias("_first_row"))
        .select("_first_row")
    )
    flagged_df = filings.join(
        first_rows_df, col("src_row") == col("_first_row"), "left"
    )
    rules = {"repeat": isnull("_first_row")} | cleaning.all_rules()
    return (
        flagged_df.withColumn("reason", cleaning.first_failed_rule(rules))
        .where("reason IS NOT NULL")
        .drop("_first_row")
    )


def count_filings_by_stage(filings: DataFrame) -> DataFrame:
    """Count the filings remaining after each cleaning stage, per feed."""
    stages_passed = (
        when(~cleaning.passes_rules(cleaning.reporting_rules()), 0)
        .when(~cleaning.passes_rules(cleaning.fuel_rules()), 1)
        .when(~cleaning.passes_rules(cleaning.reading_rules()), 2)
        .otherwise(3)
    )
    properties_df = filings.groupBy(*FILING_KEY).agg(
        row_count("n_raw"), min_by(stages_passed, "src_row").alias("passed")
    )
    return properties_df.groupBy("src_year").agg(
        F.sum("n_raw").alias("n_raw"),
        row_count("n_first"),
        count_if(col("passed") >= 1).alias("n_usable"),
        count_if(col("passed") >= 2).alias("n_with_fuels"),
        count_if(col("passed") >= 3).alias("n_clean"),
    )


def repeats(filings: DataFrame) -> DataFrame:
    """Return properties with duplicate filings in a feed, flagging those where deduplication loses the EUI reading.

    Exact duplicates are aggregated first, which spreads the versions of a heavily duplicated property across all
    tasks. Only a SHA-256 digest of each filing is shuffled.
    """
    digest = unhex(sha2(to_json(array(*FEED_FIELDS)), 256))
    has_eui = as_number(col(RAW_EUI)).isNotNull().alias("has_eui")
    versions_df = filings.groupBy(*FILING_KEY, digest.alias("digest"), has_eui).agg(
        row_count("n_copies"),
        F.min("src_row").alias("first_row"),
        F.max("src_row").alias("last_row"),
    )
    first_row_with_eui = expr("min(first_row) FILTER (WHERE has_eui)")
    properties_df = versions_df.groupBy(*FILING_KEY).agg(
        F.sum("n_copies").alias("n_filings"),
        row_count("n_versions"),
        F.min("first_row").alias("first_src_row"),
        F.max("last_row").alias("last_src_row"),
        coalesce(first_row_with_eui > F.min("first_row"), lit(False)).alias(
            "hides_eui"
        ),
    )
    return properties_df.where("n_filings > 1")


def eui_summary(screened: DataFrame, cutoff: float = EUI_CUTOFF) -> DataFrame:
    """Summarize the EUI of screened filings in one row: counts, quartiles, whiskers and readings the cutoff removes."""
    distribution = Distribution(screened, EUI_COL)
    cut_count_df = (
        distribution.value_counts()
        .where(col("value") >= cutoff)
        .selectExpr("coalesce(sum(n), 0)")
    )
    return distribution.box_plot().select(
        expr("n_values + n_null AS n_rows"),
        "n_null",
        cut_count_df.scalar().alias("n_cut"),
        expr("min AS min_eui"),
        "q1",
        expr("median AS median_eui"),
        expr("mean AS mean_eui"),
        "q3",
        expr("max AS max_eui"),
        "whisker_low",
        "whisker_high",
        expr("n_below + n_above AS n_outliers"),
    )


def extreme_histories(
    screened: DataFrame, n_readings: int = N_EXTREME_READINGS
) -> DataFrame:
    """Pivot EUI by year for the properties with the highest readings, to expose data entry errors.

    ``screened`` is scanned three times, so pass a materialized table.
    """
    readings_df = screened.select("property_id", "year", EUI_COL).dropna(
        subset=[EUI_COL]
    )
    top_properties_df = (
        top_with_ties(readings_df, EUI_COL, n_readings, "rank")
        .groupBy("property_id")
        .agg(row_count("n_extreme"))
    )
    history_df = lookup_join(
        readings_df, top_properties_df, ["property_id"], spread_by=["year", EUI_COL]
    ).where("n_extreme IS NOT NULL")
    return history_df.groupBy("property_id", "n_extreme").agg(
        F.max(EUI_COL).alias("max_eui"),
        *year_pivot_aggregates(EUI_COL, REPORTING_YEARS, "eui"),
    )


def find_scale_errors(
    screened: DataFrame, factor: float = SCALE_ERROR_FACTOR
) -> DataFrame:
    """Return readings at least ``factor`` times their property's lowest positive EUI, flagging those the cutoff removes.

    This extends the ``extreme_histories`` check to every property, so it also finds errors below the cutoff.
    """
    readings_df = screened.where(f"property_id IS NOT NULL AND {EUI_COL} > 0").select(
        "src_row", "property_id", "year", EUI_COL
    )
    ranges_df = readings_df.groupBy("property_id").agg(
        F.min(EUI_COL).alias("lowest_eui"), F.max(EUI_COL).alias("highest_eui")
    )
    suspect_properties_df = ranges_df.where(
        col("highest_eui") / col("lowest_eui") >= factor
    ).drop("highest_eui")
    joined_df = lookup_join(
        readings_df, suspect_properties_df, ["property_id"], spread_by=ROW_ORDER
    )
    ratios_df = joined_df.withColumns(
        {
            "ratio": col(EUI_COL) / col("lowest_eui"),
            "is_cut": col(EUI_COL) >= EUI_CUTOFF,
        }
    )
    return ratios_df.where(col("ratio") >= factor)


def compute_cutoff_sensitivity(
    screened: DataFrame, multiples: Sequence[float] = (1.0, 1.5, 2.0, 3.0, 5.0)
) -> DataFrame:
    """Count the readings removed and average the rest, per property type and candidate cutoff.

    Each candidate cutoff is a multiple of the highest median EUI.
    """

    def build_cutoff_stats_sql(multiple: float) -> str:
        cutoff = f"{multiple * HIGHEST_MEDIAN_EUI!r}D"
        return (
            f"named_struct('multiple', {multiple!r}D, 'cutoff', {cutoff}, 'n_cut', count_if({EUI_COL} >= {cutoff}),"
            f" 'mean_eui_kept', avg({EUI_COL}) FILTER (WHERE {EUI_COL} < {cutoff}))"
        )

    cutoff_stats = expr(
        f"array({', '.join(map(build_cutoff_stats_sql, multiples))}) AS effects"
    )
    type_stats_df = (
        screened.dropna(subset=[EUI_COL])
        .groupBy(PROPERTY_TYPE_COL)
        .agg(row_count("n_readings"), cutoff_stats)
    )
    return type_stats_df.select(PROPERTY_TYPE_COL, "n_readings", inline("effects"))


def find_energy_imbalances(screened: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return filings whose EUI differs from energy use divided by floor area by more than the relative ``tolerance``."""
    implied_eui = try_divide("site_energy_use", AREA_COL).alias("implied_eui")
    valid_df = screened.where(f"{AREA_COL} > 0 AND site_energy_use > 0")
    comparison_df = valid_df.select(
        "src_row", "property_id", "year", EUI_COL, implied_eui
    )
    gaps_df = comparison_df.withColumn(
        "gap", relative_change(col(EUI_COL), col("implied_eui"))
    )
    return gaps_df.where(F.abs("gap") > tolerance)
