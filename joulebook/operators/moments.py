"""Sufficient statistics for correlations and least squares: counts, means and cross-products.

One aggregation reduces the rows to *cells* (per-group statistics), about as many as a model has coefficients. Any set
of cells can then be pooled, so a single pass serves every pair of columns and every cross-validation fold. Products
use mean-centered values, which keeps them numerically stable when a column's variance is tiny relative to its mean.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema

from joulebook.sources.workspace import store
from joulebook.workers import Batches, coalesce_batches, map_arrow_partitions

# Grouping key that holds a bitmask of the columns that are null in a cell.
NULLS = "_nulls"
_STATISTICS = "_statistics"
_ROWS_AT_ONCE = 1 << 18
_CELLS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Moments:
    """Per-cell statistics of ``columns``. A column that is null in a cell is represented as NaN."""

    columns: tuple[str, ...]
    keys: dict[str, np.ndarray]
    count: np.ndarray
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    def where(self, selector: np.ndarray) -> "Moments":
        """Select cells by boolean mask or index array."""
        keys = {name: values[selector] for name, values in self.keys.items()}
        arrays = (self.count, self.mean, self.low, self.high, self.scatter)
        return Moments(self.columns, keys, *(array[selector] for array in arrays))

    def filled(self, column: str) -> np.ndarray:
        """Return a boolean mask of the cells in which the column is not null."""
        return ~np.isnan(self.mean[:, self.columns.index(column)])

    @property
    def n_rows(self) -> int:
        return int(self.count.sum())

    def varies(self) -> np.ndarray:
        """Return a boolean mask of the non-constant columns."""
        return self.low.min(axis=0, initial=np.inf) < self.high.max(
            axis=0, initial=-np.inf
        )

    def pooled_mean(self) -> np.ndarray:
        """Return the mean of each column over all cells. The result is exact for constant columns."""
        return np.where(
            self.varies(),
            (self.count[:, None] * self.mean).sum(axis=0) / self.n_rows,
            self.low[0],
        )

    def pooled_scatter(self) -> np.ndarray:
        """Return the scatter matrix around the pooled means (Chan, Golub and LeVeque, 1979)."""
        mean_deltas = self.mean - self.pooled_mean()
        return self.scatter.sum(axis=0) + np.einsum(
            "c,ci,cj->ij", self.count, mean_deltas, mean_deltas
        )

    def merged(self, key_name: str, group_labels: np.ndarray) -> "Moments":
        """Pool cells that share a group label. The sorted labels become the only key, named ``key_name``."""
        sort_order = np.argsort(group_labels, kind="stable")
        cells = self.where(sort_order)
        unique_labels, starts, sizes = np.unique(
            group_labels[sort_order], return_index=True, return_counts=True
        )
        count = np.add.reduceat(cells.count, starts)
        low = np.minimum.reduceat(cells.low, starts)
        high = np.maximum.reduceat(cells.high, starts)
        mean = np.where(
            low < high,
            np.add.reduceat(cells.count[:, None] * cells.mean, starts) / count[:, None],
            low,
        )
        mean_deltas = cells.mean - mean.repeat(sizes, axis=0)
        scatter = np.add.reduceat(
            cells.scatter
            + np.einsum("c,ci,cj->cij", cells.count, mean_deltas, mean_deltas),
            starts,
        )
        return Moments(
            self.columns, {key_name: unique_labels}, count, mean, low, high, scatter
        )


@dataclass(frozen=True)
class CellTable:
    """DataFrame-backed ``Moments``, for when the cells may not fit in driver memory."""

    table: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
    ) -> "CellTable":
        """Compute the moments of numeric columns, with one cell per combination of ``keys`` and ``NULLS`` bitmask.

        Each task aggregates its rows with one matrix product per cell, and the partial results are then merged.
        Spark's built-in covariance aggregate is many times slower once a query has dozens of them.
        """
        null_mask_sql = " + ".join(
            [
                "0L",
                *(
                    f"if(`{name}` IS NULL, {1 << bit}L, 0L)"
                    for bit, name in enumerate(columns)
                ),
            ]
        )
        cast_exprs = (
            f"double(`{name}`) AS _{index}" for index, name in enumerate(columns)
        )
        values_df = df.selectExpr(*keys, f"{null_mask_sql} AS {NULLS}", *cast_exprs)
        group_cols = [*keys, NULLS]

        def compute_partial_cells(batches: Batches) -> Batches:
            return (
                _compute_cells(table, group_cols)
                for table in coalesce_batches(batches, _ROWS_AT_ONCE)
            )

        return cls(
            _aggregate_moments(values_df, compute_partial_cells, group_cols, columns),
            tuple(columns),
        )

    def where(self, condition: Column) -> "CellTable":
        return replace(self, table=self.table.where(condition))

    def stored(self) -> "CellTable":
        return replace(self, table=store(self.table, "moments"))

    def pooled(self, keys: Sequence[str]) -> "CellTable":
        """Roll up to one cell per combination of ``keys``, a subset of the current keys."""
        return replace(
            self,
            table=_aggregate_moments(
                self.table.select(*keys, _STATISTICS), iter, keys, self.columns
            ),
        )

    def count(self) -> Column:
        return col(_STATISTICS)[0]

    def mean(self, column: str) -> Column:
        return col(_STATISTICS)[1 + self.columns.index(column)]

    def summed_scatter(self) -> np.ndarray:
        """Return the within-cell scatter matrix, summed over all cells."""
        n_cols = len(self.columns)
        entries_df = self.table.select(
            posexplode(F.slice(_STATISTICS, 2 + 3 * n_cols, n_cols * n_cols))
        )
        return np.reshape(
            [
                total
                for _, total in sorted(entries_df.groupBy("pos").sum("col").collect())
            ],
            (n_cols, n_cols),
        )

    def collect(self, limit: int | None = None) -> Moments | None:
        """Collect the cells to the driver, sorted by key. Returns None if there are more than ``limit``."""
        cells = (self.table if limit is None else self.table.limit(limit + 1)).toArrow()
        keys = self.table.columns[:-1]
        if limit is not None and len(cells) > limit:
            return None
        return _unpack_cells(
            cells.sort_by([(name, "ascending") for name in keys]), self.columns, keys
        )


def measure(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> Moments:
    """Compute and collect the moments of numeric columns, grouped by low-cardinality ``keys``."""
    return CellTable.of(df, columns, keys).collect()


def _aggregate_moments(
    df: DataFrame, to_cells: Callable, names: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge cells by the key columns in ``names``, first within each partition and then across partitions."""
    schema = df.select(*names, F.array(lit(0.0)).alias(_STATISTICS)).schema.toNullable()
    merge_cells = partial(
        _merge_cells, names=names, columns=columns, schema=to_arrow_schema(schema)
    )
    partial_df = map_arrow_partitions(
        df, lambda batches: merge_cells(to_cells(batches)), schema
    )
    return map_arrow_partitions(partial_df.repartition(*names), merge_cells, schema)


def _group_row_indices(
    table: pa.Table, names: Sequence[str]
) -> tuple[pa.Table, pa.ListArray]:
    """Group by the columns in ``names`` and return the distinct keys and each group's row indices."""
    indexed_table = table.select(names).append_column(
        "_row", pa.array(np.arange(len(table)))
    )
    groups = indexed_table.group_by(names, use_threads=False).aggregate(
        [("_row", "list")]
    )
    return groups.select(names), groups["_row_list"].combine_chunks()


def _pack_cells(keys: pa.Table, statistics: Sequence[np.ndarray]) -> pa.RecordBatch:
    cells = keys.append_column(
        _STATISTICS, pa.array(list(statistics), pa.list_(pa.float64()))
    )
    return cells.combine_chunks().to_batches()[0]


def _unpack_cells(
    cells: pa.Table, columns: Sequence[str], keys: Sequence[str] = ()
) -> Moments:
    n_cols = len(columns)
    statistics = (
        cells[_STATISTICS]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + (3 + n_cols) * n_cols)
    )
    count = statistics[:, 0].astype(np.int64)
    column_stats = statistics[:, 1:].reshape(len(cells), 3 + n_cols, n_cols)
    key_values = {key: np.array(cells[key].to_pylist(), dtype=object) for key in keys}
    return Moments(
        tuple(columns),
        key_values,
        count,
        *column_stats[:, :3].swapaxes(0, 1),
        column_stats[:, 3:],
    )


def _compute_cells(table: pa.Table, names: Sequence[str]) -> pa.RecordBatch:
    (keys, group_indices), statistics = _group_row_indices(table, names), []
    values = np.array(
        [column.to_numpy() for column in table.drop_columns(names).columns]
    )
    for row_indices in group_indices:
        group_values = values.take(row_indices.values.to_numpy(), axis=1)
        low = group_values.min(axis=1)
        high = group_values.max(axis=1)
        mean = np.where(low < high, group_values.mean(axis=1), low)
        deviations = np.where((low < high)[:, None], group_values - mean[:, None], 0)
        statistics.append(
            np.concatenate(
                [
                    [len(row_indices)],
                    mean,
                    low,
                    high,
                    (deviations @ deviations.T).ravel(),
                ]
            )
        )
    return _pack_cells(keys, statistics)


def _merge_cells(
    batches: Batches, names: Sequence[str], columns: Sequence[str], schema: pa.Schema
) -> Batches:
    merged_batches = []
    for table in coalesce_batches(batches, _CELLS_PER_BATCH):
        table = pa.Table.from_batches(
            batch.cast(schema) for batch in (*merged_batches, *table.to_batches())
        )
        keys, group_indices = _group_row_indices(table, names)
        ordered_cells = _unpack_cells(table, columns).where(
            group_indices.flatten().to_numpy()
        )
        cells = ordered_cells.merged(
            "cell", group_indices.value_parent_indices().to_numpy()
        )
        stat_arrays = [
            cells.count,
            cells.mean,
            cells.low,
            cells.high,
            cells.scatter.reshape(len(keys), -1),
        ]
        merged_batches = [_pack_cells(keys, np.column_stack(stat_arrays))]
    yield from merged_batches
