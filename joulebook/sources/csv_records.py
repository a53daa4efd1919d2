"""Split CSV files of any size into numbered records in parallel, even when quoted fields contain newlines.

A line starts a record if and only if an even number of quotes precedes it in its file. Each chunk of lines reports its
quote count, and its record count for both even and odd starting parity. Cumulative sums over these counts then give
each chunk its starting parity and record offset. Only records that span a chunk boundary are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    raise_error,
    rtrim,
    when,
)

from joulebook.operators.joins import lookup_join
from joulebook.sources.workspace import store
from joulebook.workers import Batches, map_arrow_partitions

_POSITION_COLUMNS = ["path", "block", "first_line"]
_CHUNK_SCHEMA = (
    "path string, block long, first_line long, n_quotes long, records_if_even long, records_if_odd long,"
    " lines array<binary>"
)
_FRAGMENT_SCHEMA = (
    "path string, block long, first_line long, record_no long, record binary"
)


def _scan(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative quote count before each line and after the last, and a mask of the non-empty lines."""
    quote_counts = np.append(0, np.cumsum(pc.count_substring(lines, '"').to_numpy()))
    return quote_counts, ~pc.is_in(lines, pa.array([b"", b"\r"], lines.type)).to_numpy(
        zero_copy_only=False
    )


def _build_line_chunks(batches: Batches) -> Batches:
    for batch in batches:
        split_keys = [
            batch["path"].dictionary_encode().indices.to_numpy(),
            batch["block"].to_numpy(),
        ]
        starts = np.flatnonzero(np.diff(split_keys, prepend=-1).any(axis=0))
        for start, size in zip(starts, np.diff(starts, append=len(batch)), strict=True):
            quote_counts, is_nonempty = _scan(lines := batch["line"].slice(start, size))
            counts = [
                quote_counts[-1],
                *np.bincount(quote_counts[:-1][is_nonempty] % 2, minlength=2),
            ]
            position = batch.select(_POSITION_COLUMNS).slice(start, 1)
            columns = [
                *position.columns,
                *zip(counts),
                pa.ListArray.from_arrays([0, size], lines),
            ]
            yield pa.record_batch(
                columns,
                [
                    *_POSITION_COLUMNS,
                    "n_quotes",
                    "records_if_even",
                    "records_if_odd",
                    "lines",
                ],
            )


def _pieces(batches: Batches, whole: bool) -> Batches:
    """Yield each chunk's complete records if ``whole``, otherwise the fragments of records that span its boundaries."""
    for batch in batches:
        for chunk, lines in zip(
            batch.drop_columns("lines").to_pylist(), batch["lines"], strict=True
        ):
            quote_counts, is_nonempty = _scan(lines.values)
            in_quotes = (quote_counts + chunk["quotes_before"]) % 2 == 1
            indices = np.flatnonzero(is_nonempty | in_quotes[:-1])
            record_nos, starts = np.unique(
                chunk["records_before"] + np.cumsum(~in_quotes[indices]) - 1,
                return_index=True,
            )
            is_complete = ~in_quotes[indices[starts]]
            is_complete[-1:] &= ~in_quotes[-1]
            records = pa.ListArray.from_arrays(
                np.append(starts, len(indices)), lines.values.take(indices)
            )
            records, record_nos = (
                pc.binary_join(records.filter(is_complete == whole), b"\n"),
                record_nos[is_complete == whole],
            )
            position = {
                name: pa.repeat(chunk[name], len(record_nos))
                for name in _POSITION_COLUMNS
            }
            yield pa.record_batch(
                position | {"record_no": record_nos, "record": records}
            )


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """Split UTF-8 CSV files into rows of ``path``, ``record_no`` and ``record`` text. A file's header is record 0.

    Quotes must enclose entire fields and be doubled inside them. An unclosed quote raises an error. Blank lines
    between records are skipped. The files are read once, so the result does not depend on how Spark splits them.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS first_line",
        "binary(value) AS line",
    )
    chunks = store(
        map_arrow_partitions(lines, _build_line_chunks, _CHUNK_SCHEMA),
        "csv-lines",
        bulky=True,
    )

    # Each window partition is small: one narrow row for every few megabytes of the file.
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("block", "first_line")
    quote_error = raise_error(concat(lit("A quote is never closed in "), "path"))
    running_quotes = when(
        F.sum("n_quotes").over(file_window) % 2 == 0,
        F.sum("n_quotes").over(running_window),
    ).otherwise(quote_error)
    chunk_stats = chunks.drop("lines").withColumn(
        "quotes_before", running_quotes - col("n_quotes")
    )
    n_records = expr("if(quotes_before % 2 = 0, records_if_even, records_if_odd)")
    offsets = chunk_stats.select(
        *_POSITION_COLUMNS,
        "quotes_before",
        (F.sum(n_records).over(running_window) - n_records).alias("records_before"),
    )

    indexed_chunks = lookup_join(chunks, offsets, _POSITION_COLUMNS, _POSITION_COLUMNS)
    has_fragment = expr("quotes_before % 2 = 1 OR n_quotes % 2 = 1")
    fragments = map_arrow_partitions(
        indexed_chunks.where(has_fragment),
        partial(_pieces, whole=False),
        _FRAGMENT_SCHEMA,
    )
    sorted_fragments = expr(
        "sort_array(collect_list(struct(block, first_line, string(record) AS text)))"
    )
    reassembled = fragments.groupBy("path", "record_no").agg(
        array_join(sorted_fragments["text"], "\n")
    )
    records = map_arrow_partitions(
        indexed_chunks, partial(_pieces, whole=True), _FRAGMENT_SCHEMA
    )
    records = records.selectExpr("path", "record_no", "string(record) AS record").union(
        reassembled
    )
    return records.withColumn("record", rtrim("record", lit("\r")))
