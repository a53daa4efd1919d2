"""Connected components by iterative local contraction.

Each task runs union-find on its own edges. A node seen by several tasks then connects the roots they assigned to it,
and those edges form the next, smaller graph. No task has to hold an entire component, however large.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from joulebook.operators.joins import salted_lookup_join
from joulebook.sources.workspace import store
from joulebook.workers import Batches, coalesce_batches, map_arrow_partitions

_EDGES_PER_BATCH = 1 << 20


class DisjointSets:
    """Vectorized union-find over the integers in ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)
        self._pending: list[np.ndarray] = []
        self._n_pending = 0

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        self._pending.append(np.stack([a, b]))
        self._n_pending += len(a)
        if self._n_pending >= _EDGES_PER_BATCH:
            self.roots()

    def roots(self) -> np.ndarray:
        """Apply any pending unions and return the root of every element."""
        edges = np.concatenate([np.empty((2, 0), np.intp), *self._pending], axis=1)
        self._pending, self._n_pending = [], 0
        while edges.size:
            edges = self._parent[edges]
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(self._parent, np.maximum(*edges), np.minimum(*edges))
            while not np.array_equal(
                grandparent := self._parent[self._parent], self._parent
            ):
                self._parent = grandparent
        return self._parent


def _find_local_roots(batches: Batches) -> Batches:
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        a, b, rank_a, rank_b = (column.to_numpy() for column in edges.columns)
        nodes, first_idx, endpoint_idx = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([rank_a, rank_b])[first_idx], kind="stable"
        )
        union_find = DisjointSets(len(nodes))
        union_find.link(*np.argsort(rank_order)[endpoint_idx].reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes[rank_order], "root": nodes[rank_order][union_find.roots()]}
        )


def connected_components(
    edges_df: DataFrame, links_per_task: int = _EDGES_PER_BATCH // 4
) -> DataFrame:
    """Label each ``node`` of the edge list ``(a, b)`` with the ``root`` of its connected component.

    Nodes are ranked by hash and the lowest-ranked becomes the root, so even a path graph converges in few rounds.
    The first round contracts edges within their existing partitions. After that, high-degree nodes have low ranks,
    so edges are partitioned by their higher-ranked endpoint, with the partition count scaled to the edge count.
    """
    levels, n_partitions = [], None
    while n_partitions != 0:
        ranked_df = edges_df.select(
            "a",
            "b",
            *(xxhash64(endpoint).alias(f"rank_{endpoint}") for endpoint in "ab"),
        )
        if n_partitions:
            partition_id = pmod(greatest("rank_a", "rank_b"), lit(n_partitions))
            ranked_df = ranked_df.repartitionById(
                n_partitions, partition_id.cast("int")
            )
        local_roots_df = map_arrow_partitions(
            ranked_df, _find_local_roots, "node long, root long"
        )
        merged_df = local_roots_df.groupBy("node").agg(
            min_by("root", xxhash64("root")), collect_set("root")
        )
        merged_df = store(merged_df.toDF("node", "root", "roots"), "components")
        levels.append(merged_df.select("node", "root"))
        edges_df = merged_df.selectExpr("root AS a", "explode(roots) AS b").where(
            "a != b"
        )
        n_partitions = -(-edges_df.count() // links_per_task)

    labels_df = levels.pop()
    for level_df in reversed(levels):
        root_labels_df = labels_df.select(
            col("node").alias("root"), col("root").alias("top")
        )
        labels_df = salted_lookup_join(level_df, root_labels_df, ["root"], ["node"])
        labels_df = store(
            labels_df.select("node", coalesce("top", "root").alias("root")),
            "components",
        )
    return labels_df
