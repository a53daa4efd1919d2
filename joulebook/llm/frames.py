"""Column and DataFrame helpers shared by the operators. Everything here runs in the JVM."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from joulebook.sources import files

WHITESPACE = " \t\n\x0b\x0c\r"
_ROW_COL = "row"
_SMALL_FILE_BYTES = 128 << 20


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and repairing malformed UTF-8."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def bytes_or_empty(col_name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(col_name).cast("string"), lit("")).cast("binary")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key. Its 128-bit text hash distinguishes rows with null or duplicate ids."""
    # Keep the fields nullable to match a key read back from Parquet. A cast would lose the join's partitioning.
    low, high = (
        when(isnotnull(text_col), xxhash64(lit(seed), bytes_or_empty(text_col)))
        for seed in (0, 1)
    )
    return struct(col(id_col).alias("id"), low.alias("low"), high.alias("high"))


def wrap(
    df: DataFrame, without: str | None = None, **working_cols: Column
) -> DataFrame:
    """Nest the input columns, except ``without``, in a struct so they cannot collide with ``working_cols``.

    Use ``unwrap_rows`` to restore them.
    """
    row_struct = struct("*").dropFields(without) if without else struct("*")
    return df.select(
        row_struct.alias(_ROW_COL),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unwrap_rows(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Restore the columns nested by ``wrap`` and append ``output_cols``, which replace columns of the same name."""
    input_cols = [
        name
        for name in df.schema[_ROW_COL].dataType.names
        if name.lower() not in output_cols
    ]
    # Rename after the select, or an output expression could resolve to an input column instead of a working column.
    return df.select(
        *(col(_ROW_COL)[name] for name in input_cols), *output_cols.values()
    ).toDF(*input_cols, *output_cols)


def repartition_small_input(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition an input of a few small files, whose scan would leave cores idle. Return other inputs unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(paths) >= parallelism or any(
        files.size(spark, unquote(path)) > _SMALL_FILE_BYTES for path in paths
    ):
        return df
    return df.repartition(parallelism, id_col).sortWithinPartitions(id_col)


def get_valid_labels(labels_df: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``id``. Nulls and other values are ignored; conflicts resolve to 0."""
    typed_df = labels_df.select(
        col(id_col).alias("id"), col(label_col).try_cast("int").alias("label")
    )
    return (
        typed_df.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
