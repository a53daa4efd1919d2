"""Run each streaming query over a dataset directory and return its output table.

Rerunning with the same ``output`` resumes from the checkpoint and processes only new files. Without ``output``, the
query starts from scratch in the shared workspace directory.
"""

from pyspark.sql import DataFrame, SparkSession

from joulebook.jobs.stages import Run
from joulebook.models.linear import LinearModel, fit_linear
from joulebook.operators.sampling import in_validation_year
from joulebook.plans.inputs import read_holdout
from joulebook.schema import FEED_FIELDS
from joulebook.sources.tables import read_table, stream_table
from joulebook.sources.workspace import new_folder
from joulebook.streaming import filings, panel, weather


def stream_feed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest feed pages incrementally and return the records of every parseable fetch."""
    pages_stream = stream_table(spark, data_dir, "feed_pages")
    records_df = filings.ingest_pages(
        pages_stream, output or new_folder(spark, "feed-stream")
    )
    return records_df.select(
        "fetch_id", "record_no", "src_year", "page_no", *FEED_FIELDS
    )


def stream_first_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each property's first filing per feed, handling out-of-order arrivals."""
    filings_stream = stream_table(spark, data_dir, "filings")
    return filings.track_first_filings(
        filings_stream, output or new_folder(spark, "first-stream")
    )


def stream_screen_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming filings, joining valid ones to yearly weather and quarantining the rest."""
    filings_stream = stream_table(spark, data_dir, "filings")
    station_weather_df = read_table(spark, data_dir, "station_weather")
    return filings.screen_filings(
        filings_stream, station_weather_df, output or new_folder(spark, "screen-stream")
    )


def stream_clean_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the clean panel incrementally as filings arrive, avoiding a full rebuild."""
    filings_stream = stream_table(spark, data_dir, "filings")
    station_weather_df = read_table(spark, data_dir, "station_weather")
    return filings.maintain_panel(
        filings_stream, station_weather_df, output or new_folder(spark, "panel-stream")
    )


def stream_type_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running EUI statistics per property type and year."""
    panel_stream = stream_table(spark, data_dir, "energy_panel")
    return panel.track_type_profile(
        panel_stream, output or new_folder(spark, "profile-stream")
    )


def stream_degree_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain yearly weather aggregates per station, handling late, duplicate and corrected readings."""
    readings_stream = stream_table(spark, data_dir, "daily_weather")
    return weather.maintain_degree_days(
        readings_stream, output or new_folder(spark, "weather-stream")
    )


def _prepare_scoring_stream(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, LinearModel, str]:
    """Return the stream of validation-year rows, the regression model and ``folder``.

    The model is saved in ``folder`` and is never refitted on restart.
    """
    run = Run(spark, folder, inputs=[])
    model = run.model(
        "model", LinearModel, lambda: fit_linear(read_holdout(spark, data_dir).train)
    )
    return (
        stream_table(spark, data_dir, "energy_panel").where(in_validation_year()),
        model,
        folder,
    )


def stream_score_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming validation-year rows with a saved regression model."""
    return panel.score_rows(
        *_prepare_scoring_stream(
            spark, data_dir, output or new_folder(spark, "score-stream")
        )
    )


def stream_error_by_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor a saved regression model's error and bias per property type on incoming validation-year rows."""
    return panel.track_errors(
        *_prepare_scoring_stream(
            spark, data_dir, output or new_folder(spark, "error-stream")
        )
    )
