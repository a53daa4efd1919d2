"""Encode panel rows as tree model features and convert them between Spark and NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from joulebook.models.design import TypeValues
from joulebook.models.nodes import ROW_DTYPE
from joulebook.schema import (
    AREA_COL,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    SCORE_COL,
    PROPERTY_TYPE_COL,
)
from joulebook.workers import Batches, flatten_binary_array, map_arrow_partitions

# Columns holding the predictors as doubles, with the property type stored as its numeric code.
FEATURE_COLUMNS = tuple(f"_{name}" for name in PREDICTORS)
# Sorting by these predictors co-locates rows that reach the same nodes.
SIMILARITY_COLUMNS = (PROPERTY_TYPE_COL, SCORE_COL, AREA_COL)
# Blocks are copied several times by Arrow and the shuffle, so keep each to about a megabyte.
BLOCK_ROWS = 1 << 13
ROW_BYTES = np.dtype((np.void, ROW_DTYPE.itemsize))
_ROWS_AT_ONCE = 1 << 18


def numeric_feature_columns() -> dict[str, Column]:
    """Return expressions for the numeric ``FEATURE_COLUMNS``, which only need a cast to double."""
    return {f"_{name}": col(name).cast("double") for name in NUMERIC_PREDICTORS}


def with_feature_columns(df: DataFrame, type_codes: TypeValues) -> DataFrame:
    """Add the ``VALUES`` of rows that have no null predictor. An unseen type counts as the first."""
    type_column = {f"_{PROPERTY_TYPE_COL}": coalesce(f"_{PROPERTY_TYPE_COL}", lit(0.0))}
    return type_codes.attach(df, f"_{PROPERTY_TYPE_COL}").withColumns(
        numeric_feature_columns() | type_column
    )


def partition_by_similarity(df: DataFrame, n_rows: int) -> DataFrame:
    """Range-partition about ``n_rows`` rows by similarity and ``key``, so each partition nearly fills one row array.

    Routing an array through the top trees costs one scan per split that any of its rows reaches. Unclustered rows
    reach every split, and the number of splits grows with the training set.
    """
    n_partitions = max(
        9 * n_rows // (8 * _ROWS_AT_ONCE) + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartitionByRange(
        n_partitions, *(f"_{name}" for name in SIMILARITY_COLUMNS), "key"
    )


def rows_from_features(features: Sequence[pa.Array]) -> np.ndarray:
    """Build a row array from the ``FEATURE_COLUMNS`` arrays, leaving all other fields zero."""
    rows = np.zeros(len(features[0]), ROW_DTYPE)
    for index, column in enumerate(features):
        rows["values"][:, index] = column.to_numpy(zero_copy_only=False)
    return rows


def dense_rank_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's zero-based dense rank. Only distinct values are sorted."""
    encoded = pa.array(values).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks.astype(np.min_scalar_type(len(distinct))).take(
        encoded.indices.to_numpy()
    )


def _batch_to_rows(batch: pa.RecordBatch) -> np.ndarray:
    if "block" in batch.schema.names:
        return flatten_binary_array(batch["block"])[0].view(ROW_DTYPE)
    rows = rows_from_features(batch.select(FEATURE_COLUMNS).columns)
    for name in set(batch.schema.names) - set(FEATURE_COLUMNS):
        rows[name] = batch[name].to_numpy()
    return rows


def iter_row_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Coalesce Arrow batches into a few large row arrays.

    Batches hold either ``FEATURE_COLUMNS`` plus any other ``ROW_DTYPE`` fields, or blocks from ``pack_row_blocks``.
    """
    buffer = np.empty(_ROWS_AT_ONCE, ROW_BYTES)
    n_buffered = 0
    for batch in filter(len, batches):
        pending = _batch_to_rows(batch).view(ROW_BYTES)
        while len(pending):
            chunk, pending = np.split(pending, [len(buffer) - n_buffered])
            buffer[n_buffered : n_buffered + len(chunk)] = chunk
            if (n_buffered := n_buffered + len(chunk)) == len(buffer):
                yield buffer.view(ROW_DTYPE)
                buffer, n_buffered = np.empty_like(buffer), 0
    if n_buffered:
        yield buffer[:n_buffered].view(ROW_DTYPE)


def pack_row_blocks(df: DataFrame) -> DataFrame:
    """Pack up to ``BLOCK_ROWS`` rows into each binary ``block`` value, which Spark can move without decoding."""

    def pack_partition(batches: Batches) -> Batches:
        for rows in iter_row_arrays(batches):
            for start in range(0, len(rows), BLOCK_ROWS):
                yield pa.record_batch(
                    {"block": [rows[start : start + BLOCK_ROWS].tobytes()]}
                )

    return map_arrow_partitions(df, pack_partition, "block binary")
