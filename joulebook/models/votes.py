"""Per-tree predictions (votes) of a forest, pre-aggregated within the task that computes them.

Votes are quantized to integers over the training label range, so their sum does not depend on summation order.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

from joulebook.models.branches import Bundle, batch_nodes
from joulebook.models.nodes import ColumnCache
from joulebook.models.ranks import RankedRows
from joulebook.models.routing import Router

_QUANTIZATION_STEPS = 2.0**46
# Maximum number of votes that can be summed without overflowing a 64-bit integer.
MAX_VOTES = (1 << 17) - 1


class Subtrees(NamedTuple):
    """The ``nodes`` of subtrees rooted at leaves of the top trees (``trunks``). ``tops`` holds the subtree root IDs."""

    trunks: np.ndarray
    tops: np.ndarray
    nodes: np.ndarray


def compute_subtree_votes(
    nodes: np.ndarray,
    batch: Bundle,
    ranked_rows: RankedRows,
    label_range: Sequence[float],
) -> np.ndarray:
    """Return the quantized prediction for each row in the batch, from the subtree it was routed to."""
    leaf_values = nodes["value"][ranked_rows.leaves(nodes, batch)]
    return np.rint(
        leaf_values / (label_range[1] - label_range[0] or 1) * _QUANTIZATION_STEPS
    ).astype(np.int64)


def summed_votes(
    subtree_groups: Iterable[Subtrees], rows: np.ndarray, label_range: Sequence[float]
) -> np.ndarray:
    """For each row, sum the votes of the subtrees it is routed to."""
    sums = np.zeros(len(rows), np.int64)
    columns = ColumnCache(rows)
    ranked_rows = RankedRows(rows)
    current_top_nodes = None
    for top_nodes, root_ids, nodes in subtree_groups:
        if top_nodes is not current_top_nodes:
            router = Router(top_nodes, columns)
            current_top_nodes = top_nodes
        for batch in batch_nodes(router.reaching(root_ids)):
            np.add.at(
                sums,
                batch.members,
                compute_subtree_votes(nodes, batch, ranked_rows, label_range),
            )
    return sums


def mean_vote(
    vote_sum: Column, n_trees: Column, label_range: Sequence[float]
) -> Column:
    """Convert a sum of quantized votes to the mean predicted EUI, or null if there are no votes."""
    min_label, max_label = label_range
    mean = min_label + vote_sum / n_trees / _QUANTIZATION_STEPS * (
        max_label - min_label
    )
    return when(n_trees > 0, greatest(least(mean, lit(max_label)), lit(min_label)))
