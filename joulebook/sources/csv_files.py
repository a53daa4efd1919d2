"""Read and write the CSV dialect used by statistics tools: a header, ``NA`` for null, and quotes escaped by doubling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructType

from joulebook.functions.text import cast_text
from joulebook.schema import PANEL_COLUMNS, TABLE_SCHEMAS, to_ddl
from joulebook.sources import files
from joulebook.sources.csv_records import split_records
from joulebook.sources.single_file import write_lines
from joulebook.sources.tables import write_table

NULL_TEXT = "NA"
CORRUPT_RECORD_COL = "broken_record"

_FIELD_OPTIONS = {"escape": '"', "nullValue": NULL_TEXT}
_DIALECT = {"header": True, "encoding": "UTF-8", **_FIELD_OPTIONS}
# By default the parser would treat a NUL character next to a quote as an escape character.
_STRICT_OPTIONS = {"mode": "FAILFAST", "charToEscapeQuoteEscaping": '"'}
_RAW_SCHEMA = to_ddl(dict.fromkeys([*PANEL_COLUMNS, CORRUPT_RECORD_COL], "string"))
_RAW_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": CORRUPT_RECORD_COL}
# Matches everything up to the next line ending outside quotes.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` as CSV files, each with a header, and return the data read back."""
    files.require_replaceable(rows.sparkSession, folder)
    options = {
        **_DIALECT,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    rows.write.options(**options).csv(folder, mode="overwrite")
    return rows.sparkSession.read.options(**options).csv(
        folder, rows.schema, multiLine=True, mode="FAILFAST"
    )


def write_single_csv(rows: DataFrame, sort_col: str, path: str) -> None:
    """Overwrite the file at ``path`` with ``rows`` sorted by ``sort_col``, which is not written. Strings are quoted."""

    def format_field(name: str, is_string: bool) -> Column:
        value = col(f"`{name}`").cast("string")
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return coalesce(quoted if is_string else value, lit(NULL_TEXT))

    schema = rows.drop(sort_col).schema
    line = concat_ws(
        ",",
        *(
            format_field(field.name, isinstance(field.dataType, StringType))
            for field in schema
        ),
    )
    header = ",".join('"' + name.replace('"', '""') + '"' for name in schema.names)
    write_lines(
        rows.select(sort_col, line).toDF("place", "line"), ["place"], header, path
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the maximum partition size. Spark's built-in reader cannot split multiline CSV."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if files.exists(spark, path) and files.size(spark, path) <= max_partition_bytes:
        return False
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .where(col("length") > max_partition_bytes)
        .isEmpty()
    )


def _infer_schema(records: DataFrame) -> StructType:
    """Infer a schema, taking column names from the first file's header and types from all data records."""
    spark = records.sparkSession

    def parse_schema(df: DataFrame, **options) -> StructType:
        dataset = getattr(df.select("record")._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(
            spark.read.options(**_FIELD_OPTIONS, **options)._jreader.csv(dataset), spark
        ).schema

    schema = parse_schema(
        records.where("record_no = 0").orderBy("path").limit(1), header=True
    )
    for field, inferred_field in zip(
        schema, parse_schema(records.where("record_no > 0"), inferSchema=True)
    ):
        field.dataType = inferred_field.dataType
    return schema


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Like ``read_csv``, but add each row's 1-based ``record_no`` within its file. A file can be split across tasks."""
    records = split_records(spark, path)
    schema = _infer_schema(records) if schema is None else schema
    fields = from_csv(
        "record",
        schema if isinstance(schema, str) else schema.toDDL(),
        _FIELD_OPTIONS | _STRICT_OPTIONS,
    )
    return records.where("record_no > 0").select("record_no", inline(array(fields)))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header. Without a schema, names come from the header and types are inferred from all rows."""
    if _has_large_file(spark, path):
        numbered = read_numbered_csv(spark, path, schema)
        return numbered.toDF("_place", *numbered.columns[1:]).drop("_place")
    return spark.read.options(**_DIALECT, **_STRICT_OPTIONS).csv(
        path, schema, inferSchema=schema is None, multiLine=True
    )


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a yearly weather file.

    The manually maintained file is read by position, regardless of its header: year, station, both degree days and both
    mean temperatures. A file derived from daily readings has a ``station_id`` column and is read by column name.
    """
    column_types = TABLE_SCHEMAS["station_weather"]
    raw_df = spark.read.options(**_DIALECT).csv(path)
    if "station_id" not in raw_df.columns:
        return read_csv(spark, path, to_ddl(column_types))
    renamed_df = raw_df.withColumnRenamed("station_id", "station")
    return renamed_df.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    )


def read_panel_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of a saved CSV panel as string columns.

    A record with too few or too many fields has its raw text in ``broken_record``.
    """
    if _has_large_file(spark, folder):
        records = split_records(spark, folder).where("record_no > 0")
        return _parse_text_fields(
            records.withColumn("file_name", substring_index("path", "/", -1)),
            "file_name",
        )
    records = spark.read.options(**_RAW_OPTIONS).csv(
        folder, _RAW_SCHEMA, header=True, multiLine=True
    )
    return _decode_nulls(records.select(col("_metadata.file_name"), *records.columns))


def parse_panel_records(files_df: DataFrame) -> DataFrame:
    """Like ``read_panel_records``, but for files stored in a table as ``file_id`` and ``csv_text``."""
    lines = regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 0)
    records = files_df.select(
        "file_id", posexplode(lines).alias("position", "record")
    ).where("position > 0")
    return _parse_text_fields(records, "file_id")


def _parse_text_fields(records: DataFrame, source_col: str) -> DataFrame:
    fields = from_csv("record", _RAW_SCHEMA, _RAW_OPTIONS)
    return _decode_nulls(records.select(source_col, inline(array(fields))))


def _decode_nulls(records: DataFrame) -> DataFrame:
    """Convert ``NA`` to null, and restore empty fields, which Spark reads as null, to empty strings."""
    return records.withColumns(
        {
            name: expr(f"nullif(coalesce({name}, ''), '{NULL_TEXT}')")
            for name in PANEL_COLUMNS
        }
    )


def filter_well_formed_records(records: DataFrame) -> DataFrame:
    """Return the records whose field count matches the panel schema."""
    return records.where(isnull(CORRUPT_RECORD_COL)).drop(CORRUPT_RECORD_COL)


def load_panel(records: DataFrame, folder: str) -> DataFrame:
    """Cast well-formed records to the panel schema. A value that cannot be cast becomes null and its row is kept.

    The CSV is parsed once and staged in ``folder``. Corrupt records are quarantined in its ``state=broken`` partition.
    """
    typed = records.withColumns(
        {name: cast_text(col(name), dtype) for name, dtype in PANEL_COLUMNS.items()}
    )
    staged = typed.withColumn(
        "state", when(isnull(CORRUPT_RECORD_COL), "whole").otherwise("broken")
    )
    return (
        write_table(staged, folder, "state")
        .where("state = 'whole'")
        .drop(CORRUPT_RECORD_COL, "state")
    )
