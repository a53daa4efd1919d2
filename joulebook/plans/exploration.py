"""Exploratory analysis of a saved panel: EUI histories, summary statistics, profiles, correlations and box plots."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.jobs.exploration import explore_records
from joulebook.operators import histories, profiling
from joulebook.operators.distributions import Distribution, compute_approx_summary
from joulebook.operators.ordering import top_with_ties
from joulebook.plans.inputs import read_modelling_rows
from joulebook.schema import EUI_COL, MODEL_COLUMNS, PROPERTY_TYPE_COL
from joulebook.sources.csv_files import parse_panel_records
from joulebook.sources.tables import read_table
from joulebook.sources.workspace import new_folder

_READING = ("row_id", "property_id", "year", PROPERTY_TYPE_COL, EUI_COL)
_AS_VALUES = {stat: f"{stat}_value" for stat in ("min", "median", "mean", "max")}


def explore_saved_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the exploration job on the saved CSV panel: summaries, type and size profiles, and correlations with EUI."""
    records_df = parse_panel_records(read_table(spark, data_dir, "panel_files"))
    return explore_records(records_df, output or new_folder(spark, "exploration"))


def eui_by_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot EUI to one row per property and one column per year."""
    return histories.pivot_eui_by_year(read_table(spark, data_dir, "energy_panel"))


def top_eui_with_ties(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the ``count`` highest EUI readings in the cleaned panel, including ties at the cutoff."""
    return top_with_ties(
        read_table(spark, data_dir, "energy_panel").select(*_READING),
        EUI_COL,
        count,
        "eui_rank",
    )


def eui_change_from_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's relative change from the property's first reading, to track progress and detect jumps."""
    return histories.compute_change_from_baseline(
        read_table(spark, data_dir, "energy_panel")
    )


def reporting_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts of new, retained and churned properties, with overall and like-for-like mean EUI change."""
    return histories.compute_reporting_continuity(
        read_table(spark, data_dir, "energy_panel")
    )


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's percentile rank within its property type and year, from 0 (lowest EUI) to 100."""
    readings_df = read_table(spark, data_dir, "energy_panel").select(*_READING)
    ranked_df = Distribution(
        readings_df, EUI_COL, [PROPERTY_TYPE_COL, "year"]
    ).percentile_ranks("row_id")
    return ranked_df.withColumnRenamed("n_values", "n_peers")


def model_frame_glimpse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data type, null count and first five values of each modelling column."""
    return profiling.glimpse(
        read_modelling_rows(spark, data_dir), MODEL_COLUMNS, order="row_id"
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, quartiles, mean and null count of each numeric modelling column."""
    modelling_df = read_modelling_rows(spark, data_dir).select(*MODEL_COLUMNS)
    return profiling.summarize_columns(modelling_df).withColumnsRenamed(_AS_VALUES)


def approx_numeric_summary(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Summarize all numeric modelling columns in a single aggregation, using approximate quartiles."""
    modelling_df = read_modelling_rows(spark, data_dir).select(*MODEL_COLUMNS)
    return profiling.summarize_columns(modelling_df, rank_error).withColumnsRenamed(
        _AS_VALUES
    )


def approx_type_benchmarks(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate EUI quartiles per property type and year, as benchmarks for building owners."""
    summary_df = compute_approx_summary(
        read_table(spark, data_dir, "energy_panel"),
        EUI_COL,
        [PROPERTY_TYPE_COL, "year"],
        rank_error,
    )
    return summary_df.selectExpr(
        PROPERTY_TYPE_COL,
        "year",
        "n_values AS n_rows",
        "min AS min_eui",
        "q1",
        "median AS median_eui",
        "q3",
        "max AS max_eui",
    )


def size_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean EUI for each of four fixed floor area bands."""
    return profiling.size_profile(read_modelling_rows(spark, data_dir))


def size_quartile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean EUI per floor area quartile, with boundaries derived from the data."""
    return profiling.profile_size_quartiles(read_modelling_rows(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric modelling columns."""
    return profiling.correlations(
        read_modelling_rows(spark, data_dir).select(*MODEL_COLUMNS)
    )


def target_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric predictors by absolute correlation with EUI."""
    return profiling.target_correlations(
        read_modelling_rows(spark, data_dir).select(*MODEL_COLUMNS)
    )


def type_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EUI box plot statistics per property type, ranked by median."""
    return profiling.type_box_plots(read_modelling_rows(spark, data_dir))


def type_boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that are EUI outliers within their property type."""
    return Distribution(
        read_modelling_rows(spark, data_dir).select(*_READING),
        EUI_COL,
        [PROPERTY_TYPE_COL],
    ).outliers("row_id")
