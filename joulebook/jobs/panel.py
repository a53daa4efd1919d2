"""ETL jobs: build the clean panel from feed pages or a table of raw filings, and import or export it as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from joulebook.operators import audits, cleaning
from joulebook.schema import CSV_HEADERS, PANEL_COLUMNS, to_ddl, require_columns
from joulebook.sources.csv_files import (
    load_panel,
    read_panel_records,
    read_numbered_csv,
    read_weather_csv,
    write_csv,
    write_single_csv,
)
from joulebook.sources.feed_pages import FEED_ORDER, load_feed_records, read_page_files
from joulebook.sources.tables import read_validated_parquet, write_reports, write_table


def build_panel(
    spark: SparkSession, pages: str, weather_csv: str, output: str
) -> DataFrame:
    """Build the clean panel from downloaded feed pages and the yearly weather file, and save it as CSV.

    ``pages`` is a directory of JSON files or, if it ends in ``.parquet``, a table of fetched pages. Each of these
    directories in ``output`` is fully overwritten, so a rerun leaves no partial or duplicate data:

    - ``fetches``: the parsed pages, with unparseable pages quarantined
    - ``first_filings``: the first record per feed and property, typed and flagged as usable or not
    - ``eui_summary`` and ``extreme_properties``: audits of the usable filings before outlier removal
    - ``panel`` and ``panel_csv``: the panel, as Parquet and as CSV

    Returns the panel with each record's position in its feed.
    """
    is_parquet = pages.rstrip("/").endswith(".parquet")
    fetches_df = (
        read_validated_parquet(spark, pages, "feed_pages")
        if is_parquet
        else read_page_files(spark, pages)
    )
    stations_df = read_weather_csv(spark, weather_csv)

    first_filings_df = cleaning.deduplicate_and_normalize(
        load_feed_records(fetches_df, f"{output}/fetches"),
        FEED_ORDER,
        keep=["src_year"],
    )
    stored_df = write_table(first_filings_df, f"{output}/first_filings")
    reports = {
        "eui_summary": audits.eui_summary,
        "extreme_properties": audits.extreme_histories,
    }
    write_reports(cleaning.filter_usable_filings(stored_df), reports, output)

    panel_df = cleaning.finalize_panel(
        cleaning.filter_usable_filings(
            cleaning.recode_filing_types(stored_df, FEED_ORDER)
        ),
        stations_df,
    )
    panel_df = write_table(panel_df, f"{output}/panel")
    write_csv(panel_df.select(*PANEL_COLUMNS), f"{output}/panel_csv")
    return panel_df


def clean_filings(
    spark: SparkSession, filings: str, station_weather: str, output: str
) -> DataFrame:
    """Clean a table of raw filings and overwrite ``output`` with the resulting panel, partitioned by year."""
    raw_df = read_validated_parquet(spark, filings, "filings")
    stations_df = read_validated_parquet(spark, station_weather, "station_weather")
    return write_table(
        cleaning.clean_panel(raw_df, stations_df), output, partition_by="year"
    )


def hand_off_panel(spark: SparkSession, panel: str, csv_file: str) -> DataFrame:
    """Export a saved panel to ``csv_file``, overwriting it, for tools that require a single CSV file.

    Rows are ordered by ``row_id``, or by ``src_row`` for a panel cleaned from filings. Returns the contents of the
    written file, with each row's ``record_no``.
    """
    panel_df = spark.read.parquet(panel)
    order_col = "row_id" if "row_id" in panel_df.columns else "src_row"
    panel_df = require_columns(
        panel_df, [order_col, *PANEL_COLUMNS], f"The panel at {panel}"
    ).select(order_col, *PANEL_COLUMNS)
    write_single_csv(panel_df.withColumnsRenamed(CSV_HEADERS), order_col, csv_file)
    return read_numbered_csv(spark, csv_file, to_ddl(PANEL_COLUMNS))


def import_panel(spark: SparkSession, panel_folder: str, output: str) -> DataFrame:
    """Convert a folder of CSV panel files into the input table for the modelling jobs.

    Writes ``records`` (with malformed records quarantined) and ``energy_panel.parquet`` (with a ``row_id`` column)
    to ``output``.
    """
    panel_df = load_panel(read_panel_records(spark, panel_folder), f"{output}/records")
    # Ids are assigned over a plain scan of stored files, so they are deterministic across task retries.
    indexed_df = panel_df.select(
        monotonically_increasing_id().alias("row_id"), *PANEL_COLUMNS
    )
    return write_table(indexed_df, f"{output}/energy_panel.parquet")
