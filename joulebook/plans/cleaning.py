"""Queries that clean raw filings, audit rejected records and merge new filings into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from joulebook.jobs.merging import MERGE_ACTION_COL, FirstFilingStore, PanelStore
from joulebook.jobs.panel import clean_filings
from joulebook.jobs.planning import set_targets
from joulebook.operators import audits, cleaning, histories, profiling
from joulebook.operators.joins import lookup_join
from joulebook.operators.sampling import in_modelling_years
from joulebook.schema import (
    EUI_COL,
    FEED_FIELDS,
    NUMERIC_FEED_FIELDS,
    PROPERTY_TYPE_COL,
    VALIDATION_YEAR,
)
from joulebook.sources.tables import read_table, table_path, write_table
from joulebook.sources.workspace import materialize, new_folder


def _firsts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_filings(read_table(spark, data_dir, "filings"))


def _read_first_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_and_normalize(read_table(spark, data_dir, "filings"))


def _read_screened_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        cleaning.filter_usable_filings(_read_first_filings(spark, data_dir)).select(
            "src_row", "property_id", "year", EUI_COL
        )
    )


def build_clean_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the typed 23-column panel from raw filings and station weather, and write it partitioned by year."""
    filings_path = table_path(data_dir, "filings")
    stations_path = table_path(data_dir, "station_weather")
    return clean_filings(
        spark, filings_path, stations_path, output or new_folder(spark, "clean-panel")
    )


def type_profile_from_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main report from raw filings: mean EUI and filing count per property type in the modelling years."""
    panel_df = cleaning.remove_outliers(
        cleaning.filter_usable_filings(
            cleaning.recode_filing_types(_read_first_filings(spark, data_dir))
        )
    )
    return profiling.type_profile(panel_df.where(in_modelling_years()))


def first_filing_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's first filing per feed, with the panel's column names and the raw string values."""
    return (
        _firsts(spark, data_dir)
        .select("src_row", "src_year", *FEED_FIELDS)
        .withColumnsRenamed(FEED_FIELDS)
    )


def normalize_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw filings to the panel's column names and types, standardize place names and fill in defaults."""
    return cleaning.normalize_raw_filings(read_table(spark, data_dir, "filings"))


def lump_rare_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first filing's raw property type, that type's frequency and the recoded type used in the panel."""
    first_filings_df = _firsts(spark, data_dir)
    with_counts_df = lookup_join(
        first_filings_df,
        cleaning.type_counts(first_filings_df),
        [PROPERTY_TYPE_COL],
        spread_by=cleaning.ROW_ORDER,
    )
    recoded_type = cleaning.recode_property_type(
        col(PROPERTY_TYPE_COL), col("type_count")
    )
    return with_counts_df.select(
        "src_row",
        col(PROPERTY_TYPE_COL).alias("raw_type"),
        "type_count",
        recoded_type.alias(PROPERTY_TYPE_COL),
    )


def filings_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw property type with its first-filing count and recoded type. Useful for spotting new spellings."""
    counts_df = cleaning.type_counts(_firsts(spark, data_dir))
    recoded_type = cleaning.recode_property_type(
        col(PROPERTY_TYPE_COL), col("type_count")
    )
    return counts_df.select(
        col(PROPERTY_TYPE_COL).alias("raw_type"),
        "type_count",
        recoded_type.alias(PROPERTY_TYPE_COL),
    )


def rejected_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected filings to a quarantine table and return each with the first cleaning rule it fails."""
    rejected_df = audits.get_rejected_filings(read_table(spark, data_dir, "filings"))
    quarantine_df = write_table(rejected_df, output or new_folder(spark, "quarantine"))
    return quarantine_df.select("src_row", "src_year", "property_id", "reason")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings remaining after each cleaning stage, per feed."""
    return audits.count_filings_by_stage(read_table(spark, data_dir, "filings"))


def measure_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, not-available, numeric and unparseable values per feed and numeric field, before casting."""
    return profiling.profile_numeric_fields(
        read_table(spark, data_dir, "filings"), NUMERIC_FEED_FIELDS, by="src_year"
    )


def repeated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List properties with duplicate filings in a feed, and whether keeping only the first loses a reading."""
    return audits.repeats(read_table(spark, data_dir, "filings"))


def eui_summary_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the EUI distribution of usable filings before outlier removal, to show why the cutoff is needed."""
    return audits.eui_summary(
        cleaning.filter_usable_filings(_read_first_filings(spark, data_dir))
    )


def audit_extreme_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly EUI of the properties with the 20 highest readings before outlier removal."""
    return audits.extreme_histories(_read_screened_readings(spark, data_dir))


def audit_scale_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings many times higher than another for the same property, including those below the outlier cutoff."""
    return audits.find_scale_errors(_read_screened_readings(spark, data_dir))


def audit_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usable filings whose EUI is inconsistent with their reported energy use and floor area."""
    return audits.find_energy_imbalances(
        cleaning.filter_usable_filings(_read_first_filings(spark, data_dir))
    )


def cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how stricter and looser outlier cutoffs affect the rows removed and mean EUI per property type."""
    return audits.compute_cutoff_sensitivity(
        cleaning.filter_usable_filings(
            cleaning.recode_filing_types(_read_first_filings(spark, data_dir))
        )
    )


def fill_missing_eui_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute EUI and energy use for first filings without a usable reading, using the property type's mean."""
    return histories.impute_eui_by_type(_read_first_filings(spark, data_dir))


def set_reduction_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each property's EUI target from its type's median, with the resulting savings and priority."""
    filings_path = table_path(data_dir, "filings")
    stations_path = table_path(data_dir, "station_weather")
    return set_targets(
        spark, filings_path, stations_path, output or new_folder(spark, "targets")
    )


def add_feed_year(
    spark: SparkSession, data_dir: str, new_feed: int = VALIDATION_YEAR
) -> DataFrame:
    """Build the panel from the earlier feeds, merge in the new feed and return each row with its merge action."""
    filings_df = read_table(spark, data_dir, "filings")
    stations_df = read_table(spark, data_dir, "station_weather")
    store = PanelStore(spark, new_folder(spark, "panel-store"))
    store.merge(filings_df.where(col("src_year") < new_feed), stations_df)
    store.merge(filings_df.where(col("src_year") >= new_feed), stations_df)
    return store.read()


def merge_late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated on-time filings, upsert the late arrivals and return each row with its merge action.

    A filing is late if it is received after the end (UTC) of the year following its feed year.
    """
    filings_df = read_table(spark, data_dir, "filings")
    is_late = expr("year(convert_timezone('UTC', received_at)) > src_year + 1L")
    store = FirstFilingStore(spark, new_folder(spark, "first-filings"))
    store.merge(filings_df.where(~is_late))
    store.merge(filings_df.where(is_late))
    return store.read().select("src_year", "src_row", MERGE_ACTION_COL, *FEED_FIELDS)
