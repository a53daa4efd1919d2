"""Compute yearly weather aggregates and join them to filings and panel rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from joulebook.functions.text import leading_year
from joulebook.operators import weather
from joulebook.schema import WEATHER_COLUMNS
from joulebook.sources.csv_files import write_csv
from joulebook.sources.tables import read_table
from joulebook.sources.workspace import new_folder


def attach_yearly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each filing to the weather for its reporting year, averaged across stations."""
    filing_years_df = read_table(spark, data_dir, "filings").select(
        "src_row", leading_year(col("year_ending")).alias("year")
    )
    return weather.with_yearly_weather(
        filing_years_df, read_table(spark, data_dir, "station_weather")
    )


def annual_degree_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily readings into degree days and mean temperatures per station and year, and write them as CSV."""
    station_years_df = weather.compute_degree_days(
        weather.get_latest_readings(read_table(spark, data_dir, "daily_weather"))
    )
    return write_csv(station_years_df, output or new_folder(spark, "weather-csv"))


def regional_weather(
    spark: SparkSession, data_dir: str, min_days: int = weather.MIN_COVERED_DAYS
) -> DataFrame:
    """Average yearly weather across stations with at least ``min_days`` days of readings in that year.

    Used to cross-check the manually maintained weather file.
    """
    station_years_df = weather.compute_degree_days(
        weather.get_latest_readings(read_table(spark, data_dir, "daily_weather"))
    )
    return weather.compute_yearly_means(
        station_years_df.where(col("n_days") >= min_days)
    )


def attach_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each panel row to its postcode's weather, falling back to regional weather if no station covers it."""
    panel_df = read_table(spark, data_dir, "energy_panel")
    readings_df = read_table(spark, data_dir, "daily_weather")
    enriched_df = weather.with_local_weather(panel_df, readings_df)
    return enriched_df.select(
        "row_id", "year", "postcode", "n_stations", *WEATHER_COLUMNS
    )
