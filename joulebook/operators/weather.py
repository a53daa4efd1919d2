"""Aggregate daily station readings into yearly degree days and join yearly weather to filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    substring,
    year,
)

from joulebook.functions.aggregates import nullable_mean, row_count
from joulebook.operators.joins import lookup_join
from joulebook.schema import WEATHER_COLUMNS

DEGREE_DAY_BASE = 65.0
# Minimum number of measured days for a station-year to count towards its postcode's weather.
MIN_COVERED_DAYS = 330
POSTCODE_DIGITS = 5
# A filing's year is parsed from four characters, so no year outside this range can match. This bounds the broadcast size.
_VALID_YEAR_RANGE = (-999, 9999)


def compute_yearly_means(stations_df: DataFrame) -> DataFrame:
    """Compute the station row count and each measure's mean per year. A mean is null if any of its inputs is null."""
    return stations_df.groupBy("year").agg(
        row_count("n_station_rows"),
        *(nullable_mean(m).alias(m) for m in WEATHER_COLUMNS),
    )


def with_yearly_weather(df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add ``n_station_rows`` and the regional mean weather, joined on ``year``. Supports streaming input."""
    means_df = compute_yearly_means(
        stations_df.where(col("year").between(*_VALID_YEAR_RANGE))
    )
    joined_df = df.join(broadcast(means_df), "year", "left")
    return joined_df.select(
        *df.columns,
        coalesce("n_station_rows", lit(0)).alias("n_station_rows"),
        *WEATHER_COLUMNS,
    )


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Deduplicate by station and day, keeping the latest correction's temperatures. Supports streaming input."""
    return readings_df.groupBy("station_id", "obs_date").agg(
        max_by("max_temp", "reading_id").alias("max_temp"),
        max_by("min_temp", "reading_id").alias("min_temp"),
    )


def compute_degree_days(daily_df: DataFrame) -> DataFrame:
    """Compute degree days and mean temperatures per station and year, skipping days missing either temperature."""
    degrees_above_base = (col("max_temp") + col("min_temp")) / 2 - DEGREE_DAY_BASE
    complete_days_df = daily_df.dropna(subset=["max_temp", "min_temp"])
    return complete_days_df.groupBy("station_id", year("obs_date").alias("year")).agg(
        row_count("n_days"),
        F.sum(greatest(degrees_above_base, lit(0.0))).alias("cdd"),
        F.sum(greatest(-degrees_above_base, lit(0.0))).alias("hdd"),
        avg("max_temp").alias("mean_max_temp"),
        avg("min_temp").alias("mean_min_temp"),
    )


def compute_postcode_weather(
    readings_df: DataFrame, min_days: int = MIN_COVERED_DAYS
) -> DataFrame:
    """Average weather per postcode and year over stations with enough measured days, using each one's latest postcode."""
    station_postcodes_df = (
        readings_df.groupBy("station_id")
        .agg(max_by("postcode", "reading_id").alias("postcode"))
        .dropna()
    )
    station_years_df = compute_degree_days(get_latest_readings(readings_df)).where(
        col("n_days") >= min_days
    )
    joined_df = station_years_df.join(station_postcodes_df, "station_id")
    return joined_df.groupBy("postcode", "year").agg(
        row_count("n_stations"), *(avg(m).alias(m) for m in WEATHER_COLUMNS)
    )


def with_local_weather(panel_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Replace regional weather with postcode-level weather where available, and add the station count ``n_stations``."""
    local_weather_df = compute_postcode_weather(readings_df).withColumnsRenamed(
        {name: f"_local_{name}" for name in ("postcode", *WEATHER_COLUMNS)}
    )
    keyed_df = panel_df.withColumn(
        "_local_postcode", substring("postcode", 1, POSTCODE_DIGITS)
    )
    joined_df = lookup_join(
        keyed_df, local_weather_df, ["_local_postcode", "year"], spread_by=["row_id"]
    )
    coalesced_df = joined_df.withColumns(
        {name: coalesce(f"_local_{name}", name) for name in WEATHER_COLUMNS}
    )
    return coalesced_df.select(
        *panel_df.columns, coalesce("n_stations", lit(0)).alias("n_stations")
    )
