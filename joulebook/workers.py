"""Run this package's Python code on the executors, in Arrow batches."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

import joulebook
from joulebook.sources import files
from joulebook.sources.workspace import new_folder

type Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 1 << 20
# Estimated row size excluding string and binary values. This also caps the number of rows per slice.
_ROW_BYTES = 256
_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors, so it does not need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(joulebook.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from a spark-submit archive that the executors already have.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{new_folder(spark, package_dir.name)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.to_uri(spark, path))
        _shipped_contexts.add(sc)


def slice_batch(batch: pa.RecordBatch, n_bytes: int = _SLICE_BYTES) -> Batches:
    """Split a batch into non-empty slices with about ``n_bytes`` of string or binary data each."""
    row_sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // n_bytes, prepend=-1)
    )
    return (
        batch.slice(start, length)
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        )
    )


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_row_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise function in an Arrow UDF that converts only one slice at a time to Python objects."""
    ship_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for batch_slice in slice_batch(
            pa.record_batch(list(columns), [""] * len(columns))
        ):
            values = (column.to_pylist() for column in batch_slice.columns)
            results.append(pa.array(list(map(function, *values)), arrow_type))
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, spark_type)


def map_arrow_partitions(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, shipping this package first and releasing memory after each partition."""
    ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def coalesce_batches(batches: Batches, n_rows: int) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of about ``n_rows`` rows."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
