"""Aggregate yearly weather per station from a stream of daily readings that may be late, duplicated or corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, year

from joulebook.operators.joins import broadcast_if_small
from joulebook.operators.weather import compute_degree_days, get_latest_readings
from joulebook.schema import WEATHER_COLUMNS, to_ddl
from joulebook.sources.changelog import DELETED_COL, ChangeLog
from joulebook.streaming import sinks

_STATION_YEAR_KEY = ["station_id", "year"]
_DAILY_SCHEMA = "station_id bigint, obs_date date, max_temp double, min_temp double"
_YEARLY_SCHEMA = to_ddl(
    {"station_id": "bigint", "year": "int", "n_days": "bigint"}
    | dict.fromkeys(WEATHER_COLUMNS, "double")
)


def maintain_degree_days(readings: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the latest reading per station and day in ``days``, and yearly weather per station in ``years``.

    Each micro-batch reads and recomputes only the affected station-years. A station-year is deleted when
    corrections leave it with no measured days.
    """
    spark = readings.sparkSession
    daily_table = ChangeLog(
        spark,
        f"{output_dir}/days",
        _DAILY_SCHEMA,
        ["station_id", "obs_date"],
        ["station_id", "year(obs_date)"],
    )
    yearly_table = ChangeLog(
        spark, f"{output_dir}/years", _YEARLY_SCHEMA, _STATION_YEAR_KEY
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        sinks.commit_batch(daily_table, updates_df, batch_id)
        if yearly_table.has(batch_id):
            return
        affected_keys_df = (
            daily_table.changes(batch_id)
            .select("station_id", year("obs_date").alias("year"))
            .distinct()
        )
        daily_df = daily_table.read(near=daily_table.changes(batch_id)).withColumn(
            "year", year("obs_date")
        )
        affected_days_df = daily_df.join(
            broadcast_if_small(affected_keys_df), _STATION_YEAR_KEY, "left_semi"
        )
        recomputed_df = affected_keys_df.join(
            compute_degree_days(affected_days_df), _STATION_YEAR_KEY, "left"
        )
        yearly_table.commit(
            batch_id, recomputed_df.withColumn(DELETED_COL, isnull("n_days"))
        )

    sinks.for_each_batch(get_latest_readings(readings), output_dir, process_batch)
    return yearly_table.read()
