"""Ingest and validate JSON feeds and CSV panels, and export CSV for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.jobs.panel import hand_off_panel
from joulebook.operators.profiling import infer_types
from joulebook.schema import PANEL_COLUMNS
from joulebook.sources import csv_files, feed_pages
from joulebook.sources.tables import read_table, table_path
from joulebook.sources.workspace import new_folder


def read_feed_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the records from each page's latest parseable fetch as strings, with their position in the feed."""
    fetches_df = read_table(spark, data_dir, "feed_pages")
    return feed_pages.load_feed_records(
        fetches_df, output or new_folder(spark, "fetches")
    )


def feed_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch as used, superseded or unreadable, and flag pages that must be refetched."""
    return feed_pages.classify_fetches(read_table(spark, data_dir, "feed_pages"))


def feed_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field presence and completeness for each yearly feed to detect schema drift."""
    return feed_pages.compute_field_coverage(read_table(spark, data_dir, "feed_pages"))


def read_panel_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a saved CSV panel as typed rows, quarantining records with the wrong number of fields."""
    records_df = csv_files.parse_panel_records(
        read_table(spark, data_dir, "panel_files")
    )
    return csv_files.load_panel(
        records_df, output or new_folder(spark, "panel-records")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values, with counts that show why a column is not numeric."""
    records_df = csv_files.parse_panel_records(
        read_table(spark, data_dir, "panel_files")
    )
    return infer_types(
        csv_files.filter_well_formed_records(records_df), list(PANEL_COLUMNS)
    )


def export_panel_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the panel as CSV and return the written rows, unchanged except that the string ``NA`` becomes null."""
    return csv_files.write_csv(
        read_table(spark, data_dir, "energy_panel"),
        output or new_folder(spark, "panel-csv"),
    )


def hand_off_one_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the panel as a single sorted ``panel.csv`` and read it back in parallel with record numbers."""
    output_dir = output or new_folder(spark, "hand-off")
    return hand_off_panel(
        spark, table_path(data_dir, "energy_panel"), f"{output_dir}/panel.csv"
    )
