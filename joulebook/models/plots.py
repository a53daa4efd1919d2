"""Group the subtrees of many trees so that they share one copy of each row.

Trees in a forest partition the same rows in similar ways, so their subtrees overlap. A *subtree group* (``plot``) is a
set of overlapping subtrees whose combined rows fit in one task. Each row is shuffled once per group that needs it,
which amounts to a few copies for a hundred trees. The grouping does not affect the fitted trees.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from joulebook.models.nodes import LEAF, ROW_DTYPE, ColumnCache, LevelwiseRouter
from joulebook.models.routing import Router
from joulebook.models.rows import (
    BLOCK_ROWS,
    ROW_BYTES,
    partition_by_similarity,
    iter_row_arrays,
)
from joulebook.schema import PREDICTORS
from joulebook.workers import Batches, flatten_binary_array, map_arrow_partitions

NO_SUBTREE_GROUP = -1
_NUM_REFERENCE_TREES = 4
_MAX_VISITS_PER_CHUNK = 1 << 21
# Sampling this many rows per task estimates the task's size to within a few percent.
_PROBE_ROWS = 1 << 12


class SubtreeGroups(NamedTuple):
    """Top tree nodes (``trunks``) and their group IDs (``plot``). Split nodes and final leaves have no group."""

    trunks: np.ndarray
    plot: np.ndarray

    @property
    def size(self) -> int:
        return int(self.plot.max()) + 1

    @property
    def n_trees(self) -> int:
        return int(self.trunks["name"][-1] >> 32) + 1

    def tops(self, group_id: int) -> np.ndarray:
        """Return the top tree leaves that are the roots of a group's subtrees."""
        return self.trunks[(self.plot == group_id) & (self.trunks["predictor"] == LEAF)]


def _iter_leaf_assignments(
    trunks: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row chunk's start offset and its leaf indices, with shape ``(n_trees, n_chunk_rows)``."""
    router = LevelwiseRouter(trunks)
    chunk_size = max(_MAX_VISITS_PER_CHUNK // ((trunks["name"][-1] >> 32) + 1), 1)
    return (
        (start, router.leaves_from_roots(rows[start : start + chunk_size]))
        for start in range(0, len(rows), chunk_size)
    )


def _count_keys(key_chunks: Iterator[np.ndarray]) -> pa.RecordBatch:
    keys, counts = map(
        np.concatenate,
        zip(
            *(np.unique(chunk, return_counts=True) for chunk in key_chunks), strict=True
        ),
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    return pa.record_batch(
        {"key": keys, "n": np.bincount(inverse, counts).astype(np.int64)}
    )


def _count_leaf_overlaps(batches: Batches, trunks: Broadcast) -> Batches:
    """Count the rows that each leaf shares with each leaf of the reference trees (the first few trees)."""
    for rows in iter_row_arrays(batches):
        leaf_chunks = (
            leaves for _, leaves in _iter_leaf_assignments(trunks.value, rows)
        )
        yield _count_keys(
            leaves << 32 | ref_leaves
            for leaves in leaf_chunks
            for ref_leaves in leaves[:_NUM_REFERENCE_TREES]
        )


def _order_subtrees_by_overlap(
    df: DataFrame, trunks: Broadcast, branches: np.ndarray
) -> np.ndarray:
    """Sort subtrees by the left-to-right position of the leaf they overlap most in each reference tree."""
    counts_df = (
        map_arrow_partitions(
            df, partial(_count_leaf_overlaps, trunks=trunks), "key long, n long"
        )
        .groupBy("key")
        .sum("n")
    )
    tree_indices, node_numbers = np.divmod(trunks.value["name"], 1 << 32)
    overlaps_df = counts_df.selectExpr(
        "shiftright(key, 32) AS branch", "key & 4294967295 AS leaf", "`sum(n)` AS n"
    )
    ref_tree = sum(
        (col("leaf") >= start).cast("int")
        for start in np.searchsorted(tree_indices, range(_NUM_REFERENCE_TREES)).tolist()
    )
    # Safe to collect to the driver: only a few values per subtree.
    best_matches = (
        overlaps_df.groupBy("branch", ref_tree)
        .agg(max_by("leaf", struct("n", "leaf")).alias("leaf"))
        .toArrow()
    )
    sort_keys = np.zeros((_NUM_REFERENCE_TREES, len(tree_indices)))
    ref_leaves = best_matches["leaf"].to_numpy()
    sort_keys[tree_indices[ref_leaves], best_matches["branch"].to_numpy()] = np.frexp(
        node_numbers[ref_leaves]
    )[0]
    return branches[np.lexsort(sort_keys[::-1, branches])]


def _count_rows_per_range(
    batches: Batches, trunks: Broadcast, branches: Broadcast, width: int
) -> Batches:
    """Count rows per subtree, and duplicates at the smallest range covering two consecutive occurrences of a row."""
    for rows in iter_row_arrays(batches):
        router = Router(trunks.value, ColumnCache(rows))
        counts = np.zeros(2 * width, np.int64)
        last_range_ids = np.zeros(len(rows), np.int32)
        for range_id, node_id in enumerate(branches.value.tolist(), width):
            if len(row_indices := router.members([node_id])):
                duplicate_counts = np.bincount(
                    np.frexp(last_range_ids.take(row_indices) ^ range_id)[1]
                )
                counts[range_id >> np.arange(len(duplicate_counts))] += duplicate_counts
                counts[range_id], last_range_ids[row_indices] = (
                    len(row_indices),
                    range_id,
                )
        nonzero_ids = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"key": nonzero_ids, "n": counts[nonzero_ids]})


def plan_subtree_groups(
    df: DataFrame,
    trunks: np.ndarray,
    max_subtree_weight: int,
    max_group_rows: int,
    max_group_weight: int,
    blocks: DataFrame | None = None,
) -> SubtreeGroups:
    """Assign top tree leaves of at most ``max_subtree_weight`` to groups, based on measured row counts.

    Subtrees are sorted so that neighbours overlap, then bisected until each range has at most ``max_group_rows``
    distinct rows and ``max_group_weight`` total weight. Ranges are numbered like tree nodes, and a single pass counts
    the distinct rows of all of them (Hui, 1992). That pass reads ``blocks`` (from ``pack_row_blocks``) if provided.
    Groups are ordered by descending weight so that long tasks start early and do not become stragglers.
    """
    sc = df.sparkSession.sparkContext
    group_ids = np.full(len(trunks), NO_SUBTREE_GROUP)
    if not len(
        subtrees := np.flatnonzero(
            (trunks["predictor"] == LEAF) & (trunks["weight"] <= max_subtree_weight)
        )
    ):
        return SubtreeGroups(trunks, group_ids)
    top_trees_bc = sc.broadcast(trunks)
    # A sample of a few thousand rows per subtree is enough to estimate overlap.
    sample_df = df.where(
        pmod(xxhash64("key"), lit(max_subtree_weight // 4096 + 1)) == 0
    )
    subtrees, width = (
        _order_subtrees_by_overlap(sample_df, top_trees_bc, subtrees),
        1 << (len(subtrees) - 1).bit_length(),
    )
    node_ranges, (sizes, weights) = np.zeros(len(trunks), np.int64), np.zeros(
        (2, 2 * width)
    )
    node_ranges[subtrees] = width + np.arange(len(subtrees))
    subtree_ids_bc = sc.broadcast(trunks["name"][subtrees])
    count_rows = partial(
        _count_rows_per_range, trunks=top_trees_bc, branches=subtree_ids_bc, width=width
    )
    counts_df = map_arrow_partitions(
        df if blocks is None else blocks, count_rows, "key long, n long"
    )
    range_ids, counts = map(
        np.asarray, counts_df.groupBy("key").sum("n").toArrow().columns
    )
    sizes[range_ids], weights[node_ranges[subtrees]] = (
        np.where(range_ids < width, -counts, counts),
        trunks["weight"][subtrees],
    )
    for level_start in (width >> np.arange(1, width.bit_length())).tolist():
        for totals in (sizes, weights):
            totals[level_start : 2 * level_start] += (
                totals[2 * level_start : 4 * level_start].reshape(-1, 2).sum(axis=1)
            )

    within_limits = (sizes <= max_group_rows) & (weights <= max_group_weight)
    widest_ranges = node_ranges[subtrees]
    while (can_merge := (widest_ranges > 1) & within_limits[widest_ranges >> 1]).any():
        widest_ranges >>= can_merge
    group_ranges, inverse = np.unique(widest_ranges, return_inverse=True)
    group_ids[subtrees] = np.argsort(np.argsort(-weights[group_ranges], kind="stable"))[
        inverse
    ]
    return SubtreeGroups(trunks, group_ids)


def deal_rows(df: DataFrame, plots: Broadcast) -> DataFrame:
    """Copy each row once to every group whose subtrees it reaches, as ``(plot, size, block)`` records."""

    def route_to_groups(batches: Batches) -> Batches:
        top_trees, group_ids = plots.value
        order = np.argsort(group_ids, kind="stable")
        _, *node_ids_by_group = np.split(
            top_trees["name"][order],
            np.searchsorted(group_ids[order], range(plots.value.size)),
        )
        for rows in iter_row_arrays(batches):
            router = Router(top_trees, ColumnCache(rows))
            for group_id, node_ids in enumerate(node_ids_by_group):
                row_indices = router.members(node_ids.tolist())
                for start in range(0, len(row_indices), BLOCK_ROWS):
                    block = rows.view(ROW_BYTES).take(
                        row_indices[start : start + BLOCK_ROWS]
                    )
                    yield pa.record_batch(
                        {
                            "plot": np.int32([group_id]),
                            "size": [len(block)],
                            "block": [block.tobytes()],
                        }
                    )

    return map_arrow_partitions(
        df, route_to_groups, "plot int, size long, block binary"
    )


def estimate_tasks_per_group(
    df: DataFrame, plots: Broadcast, rows_per_task: int
) -> np.ndarray:
    """Estimate from a sample how many tasks of about ``rows_per_task`` rows each group needs.

    A group gets zero tasks only if it is guaranteed to be empty.
    """
    stride = min(n_rows := df.count(), rows_per_task) // _PROBE_ROWS + 1
    sample_df = partition_by_similarity(
        df.where(pmod(xxhash64("key"), lit(stride)) == 0), n_rows // stride
    )
    group_ids, sample_counts = map(
        np.asarray,
        deal_rows(sample_df, plots).groupBy("plot").sum("size").toArrow().columns,
    )
    estimated_sizes = np.full(plots.value.size, stride - 1)
    estimated_sizes[group_ids] += sample_counts * stride
    return -(-estimated_sizes // rows_per_task)


def rows_in(blocks: pa.ChunkedArray, predictors: Sequence[str] = ()) -> np.ndarray:
    """Unpack blocks from ``deal_rows``, sorting by ``predictors`` and then by key so that read order has no effect."""
    chunks = [
        flatten_binary_array(arrow_chunk)[0].view(ROW_DTYPE)
        for arrow_chunk in blocks.chunks
    ]
    order = np.argsort(
        np.concatenate([chunk["key"] for chunk in chunks]), kind="stable"
    )
    for predictor_index in map(PREDICTORS.index, reversed(predictors)):
        order = order[
            np.argsort(
                np.concatenate(
                    [chunk["values"][:, predictor_index] for chunk in chunks]
                )[order],
                kind="stable",
            )
        ]
    rows = np.empty(len(order), ROW_DTYPE)
    positions = np.empty_like(order)
    positions[order] = np.arange(len(order))
    for chunk, chunk_positions in zip(
        chunks, np.split(positions, np.cumsum(list(map(len, chunks)))[:-1]), strict=True
    ):
        rows.view(ROW_BYTES)[chunk_positions] = chunk.view(ROW_BYTES)
    return rows
