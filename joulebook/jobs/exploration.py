"""Exploratory data analysis job: profile the modelling years of a panel saved as CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from joulebook.operators import profiling
from joulebook.operators.reshaping import stack, unpivot_columns
from joulebook.operators.sampling import in_modelling_years
from joulebook.schema import AREA_COL, EUI_COL, MODEL_COLUMNS, PROPERTY_TYPE_COL
from joulebook.sources.csv_files import load_panel, read_panel_records
from joulebook.sources.tables import write_reports

REPORTS = {
    "summary": lambda df: profiling.summarize_columns(df.select(EUI_COL, AREA_COL)),
    "types": profiling.type_profile,
    "sizes": profiling.size_profile,
    "correlations": profiling.target_correlations,
    "type_box_plots": profiling.type_box_plots,
}


def explore_panel(spark: SparkSession, panel_folder: str, output: str) -> DataFrame:
    """Compute summary statistics, profiles and correlations for the modelling years of a folder of CSV panel files."""
    return explore_records(read_panel_records(spark, panel_folder), output)


def explore_records(records_df: DataFrame, output: str) -> DataFrame:
    """Write the report tables for CSV panel records and return their statistics as one long-format table.

    Writes ``records`` (typed, with malformed records quarantined), ``summary``, ``types``, ``sizes``,
    ``correlations`` and ``type_box_plots`` to ``output``.
    """
    modelling_df = (
        load_panel(records_df, f"{output}/records")
        .where(in_modelling_years())
        .select(*MODEL_COLUMNS)
    )
    tables = write_reports(modelling_df, REPORTS, output)
    summary_stats = ["min", "q1", "median", "mean", "q3", "max", "nulls"]
    return stack(
        [
            _build_report_section(
                "summary", tables["summary"], col("column_name"), summary_stats
            ),
            _build_report_section(
                "type", tables["types"], col(PROPERTY_TYPE_COL), ["rows", "mean_eui"]
            ),
            _build_report_section(
                "size",
                tables["sizes"],
                col("size_band").cast("string"),
                ["rows", "mean_eui"],
            ),
            _build_report_section(
                "correlation", tables["correlations"], col("feature"), ["r"]
            ),
        ]
    )


def _build_report_section(
    name: str, report_df: DataFrame, item: Column, statistics: list[str]
) -> DataFrame:
    renamed_df = report_df.withColumnsRenamed({"n_rows": "rows", "n_null": "nulls"})
    labelled_df = renamed_df.withColumns({"section": lit(name), "item": item})
    return unpivot_columns(
        labelled_df, statistics, "statistic", "amount", keep=["section", "item"]
    )
