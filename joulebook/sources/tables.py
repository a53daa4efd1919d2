"""Read and write Parquet tables, and create small DataFrames from Python values."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joulebook.concurrency import run_concurrently
from joulebook.schema import (
    ARRIVAL_TIME_COLUMNS,
    TABLE_SCHEMAS,
    to_ddl,
    require_columns,
)
from joulebook.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset directory. It may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_validated_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` and validate that it has the required columns of the named table."""
    return require_columns(
        spark.read.parquet(path), TABLE_SCHEMAS[name], f"{name} at {path}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset directory."""
    return read_validated_parquet(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table from a dataset directory as a streaming file source."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, "{" + name + "}")
    columns = TABLE_SCHEMAS[name] | (
        {ARRIVAL_TIME_COLUMNS[name]: "timestamp"}
        if name in ARRIVAL_TIME_COLUMNS
        else {}
    )
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. Fail if the directory contains anything other than a table.

    With ``partition_by``, all partitions are written in one pass, and each can be read as a standalone table.
    """
    files.require_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_reports(
    rows: DataFrame, reports: Mapping[str, Callable], output_dir: str
) -> dict[str, DataFrame]:
    """Compute reports concurrently from the same DataFrame, writing each to ``output_dir/<name>``."""

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, write_table(reports[name](rows), f"{output_dir}/{name}")

    return dict(
        run_concurrently(
            rows.sparkSession, (partial(write_report, name) for name in reports)
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of labels, parameters or fitted values. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
