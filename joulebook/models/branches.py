"""Grow subtrees whose rows fit in a single task, using an exhaustive search over each node's split thresholds.

Splittable nodes from many subtrees are processed together, in frontiers (``Front``) of similarly sized nodes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from joulebook.models import nodes as tree_nodes
from joulebook.models.fronts import (
    COMBINATION,
    PLACE,
    PackedCodes,
    Front,
    HeavyPathHistograms,
    HistogramBuilder,
    sort_with_indices,
)
from joulebook.models.nodes import (
    LEAF,
    TOLERANCE,
    TYPE_PREDICTOR_INDEX,
    ColumnCache,
    TreeEnsemble,
    SplitCandidates,
    combine_low_cardinality_columns,
)

_MEMBERS_PER_BATCH = 1 << 18
_MEMBERS_PER_STEP = 1 << 16
# Low-cardinality predictors share one histogram if their values form at most this many combinations.
_MAX_COMBINATIONS = 12
# Nodes below this size are queued separately, so histograms for a step's larger nodes can be built without sorting.
_SMALL_NODE_SIZE = 24
# Forest nodes of at least this size use ``HeavyPathHistograms`` until they are a quarter of it or few rows remain overall.
_LARGE_NODE = 1 << 10
_MIN_HEAVY_PATH_FRACTION = 1 / 8


class Bundle(NamedTuple):
    """A batch of subtree roots and their row indices: the first ``sizes[0]`` of ``members`` belong to node ``names[0]``."""

    names: np.ndarray
    sizes: np.ndarray
    members: np.ndarray

    def where(self, mask: np.ndarray) -> "Bundle":
        sizes = np.add.reduceat(mask, np.cumsum(self.sizes) - self.sizes, dtype=int)
        return Bundle(self.names, sizes, self.members.compress(mask))

    def per_branch(self) -> Iterator[tuple[int, np.ndarray]]:
        return zip(
            self.names.tolist(),
            np.split(self.members, np.cumsum(self.sizes)[:-1]),
            strict=True,
        )


def batch_nodes(node_rows: Iterable[tuple[int, np.ndarray]]) -> Iterator[Bundle]:
    """Group nodes and their row indices into batches of about ``_MEMBERS_PER_BATCH`` rows."""
    node_rows = iter(node_rows)
    for first in node_rows:
        batch, n_rows = [first], len(first[1])
        while n_rows < _MEMBERS_PER_BATCH and (next_node := next(node_rows, None)):
            batch.append(next_node)
            n_rows += len(next_node[1])
        node_ids, row_ids = zip(*batch, strict=True)
        yield Bundle(
            np.array(node_ids),
            np.array(list(map(len, row_ids))),
            np.concatenate(row_ids),
        )


def _pop_next_frontier(stack: list[Front], target_rows: int) -> Front:
    """Pop whole nodes totaling about ``target_rows`` rows off the stack and return them as one frontier."""
    popped, capacity = [], target_rows
    while stack and capacity > target_rows // 2:
        frontier = stack.pop()
        if len(frontier.codes) > capacity and len(frontier.nodes) > 1:
            frontier, rest = frontier.cut(
                max(np.searchsorted(np.cumsum(frontier.sizes), capacity), 1)
            )
            stack.append(rest)
        popped.append(frontier)
        capacity -= len(frontier.codes)
    return (
        popped[0]
        if len(popped) == 1
        else Front(*map(np.concatenate, zip(*popped, strict=True)))
    )


class SubtreeBuilder:
    """Grows subtrees of a tree ensemble on one set of rows, whose predictor values are rank-encoded once.

    Until a node's rows are partitioned, its threshold is stored as the lowest rank that goes right. In a forest, each
    subtree's rows are presorted by the *leading* (highest-cardinality) predictor, and splits preserve that order.
    Means used as predictions are summed in the original row order. With pruning, any node of a single tree can become
    a leaf, so single trees use neither presorting nor heavy paths.
    """

    def __init__(self, grove: TreeEnsemble, rows: np.ndarray):
        self._grove = grove
        self._columns = ColumnCache(rows)
        self._labels = rows["label"].copy()
        self._distinct = [np.unique(values) for values in rows["values"].T]
        # Rank 0 never goes right. For types, that is only true of the first type overall, which these rows may lack.
        self._distinct[TYPE_PREDICTOR_INDEX] = np.union1d(
            self._distinct[TYPE_PREDICTOR_INDEX], [0]
        )
        counts = np.array(list(map(len, self._distinct)))
        self._offsets, self._values = counts.cumsum() - counts, np.hstack(
            self._distinct
        )
        ranked = np.empty((len(counts), len(rows)), np.min_scalar_type(counts.max()))
        for ranks, distinct, values in zip(
            ranked, self._distinct, rows["values"].T, strict=True
        ):
            ranks[:] = np.searchsorted(distinct, values)

        low_cardinality, combination, ranks = combine_low_cardinality_columns(
            dict(enumerate(ranked)), _MAX_COMBINATIONS, [TYPE_PREDICTOR_INDEX]
        )
        self._codes = PackedCodes([*ranked, combination, np.arange(len(rows))])
        self._leading = None if grove.seed is None else int(counts.argmax())
        self._is_sparse = 2 * np.count_nonzero(ranked, axis=1) < len(rows)
        self._ranks_in_combinations = dict(zip(low_cardinality, ranks, strict=True))
        self._others = [
            predictor
            for predictor in range(len(counts))
            if predictor not in low_cardinality
        ]
        cuts = [
            (index, rank)
            for index, predictor in enumerate(low_cardinality)
            for rank in range(1, counts[predictor])
        ]
        index, self._cut_rank = np.array(cuts, int).reshape(-1, 2).T
        self._cut_predictor, self._cut_sides = (
            np.array(low_cardinality, int)[index],
            (ranks[index] >= self._cut_rank[:, None]) * 1.0,
        )

    def weights(self, batch: Bundle) -> np.ndarray:
        """Return each row's bootstrap count for its tree. If none is sampled from a tiny input, each training row counts once."""
        parts = []
        for node_id, row_ids in batch.per_branch():
            counts = self._grove.weights(tree := node_id >> 32, self._columns, row_ids)
            parts.append(
                counts
                if counts.any()
                else self._columns["fold"][row_ids] != self._grove.trees["fold"][tree]
            )
        return np.concatenate(parts, dtype=float)

    def _gains(
        self, sums: np.ndarray, total_weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each split leaves enough weight on both sides, and its gain, given the ``sums`` of one side."""
        side_weight = sums.real.copy()
        other_weight = total_weight - side_weight
        is_valid = np.minimum(side_weight, other_weight) >= self._grove.min_side
        return (
            is_valid,
            tree_nodes.split_gain(side_weight, other_weight, sums.imag) * is_valid,
        )

    def _joint_offers(
        self, histograms: HistogramBuilder | HeavyPathHistograms, mask: np.ndarray
    ) -> SplitCandidates:
        """Return all valid splits on the low-cardinality predictors in ``mask``, computed from their joint histogram."""
        mask = mask[self._cut_predictor]
        nodes = mask.any(axis=0).nonzero()[0]
        sums = (
            self._cut_sides
            @ histograms.by_combination.take(nodes, axis=0).T.copy().view(float)
        ).view(complex)
        is_valid, gain = self._gains(sums, histograms.nodes["weight"][nodes])
        indices = np.flatnonzero(is_valid & mask.take(nodes, axis=1))
        cut, node = np.divmod(indices, len(nodes))
        return SplitCandidates(
            nodes.take(node),
            self._cut_predictor[cut],
            self._cut_rank[cut],
            gain.take(indices),
        )

    def _offers(
        self,
        histograms: HistogramBuilder | HeavyPathHistograms,
        predictor: int,
        mask: np.ndarray,
    ) -> SplitCandidates:
        """Return the best splits on one predictor for each node in ``mask``, or all valid one-vs-rest splits for types."""
        (nodes, keys, sums), n_ranks = (
            histograms.by_rank(predictor, mask),
            self._codes.counts[predictor],
        )
        bounds = keys.searchsorted(np.arange(len(nodes) + 1) * n_ranks)
        nonempty = (bounds[1:] > bounds[:-1]).nonzero()[0]
        starts = bounds[nonempty]
        ends = bounds[nonempty + 1]
        nonempty = nodes[nonempty]
        total_weight = histograms.nodes["weight"][nonempty].repeat(
            counts := ends - starts
        )
        if predictor == TYPE_PREDICTOR_INDEX:
            is_valid, gain = self._gains(sums[1:] - sums[:-1], total_weight)
            first_types = self._grove.trees["first_type"][
                histograms.nodes["name"][nonempty] >> 32
            ]
            is_valid &= self._distinct[predictor].take(
                keys % n_ranks
            ) > first_types.repeat(counts)
        else:
            is_valid, gain = self._gains(
                sums.take(ends).repeat(counts) - sums[:-1], total_weight
            )
            is_valid &= gain >= (
                np.maximum.reduceat(gain, starts) * (1 - TOLERANCE)
            ).repeat(counts)
        node, rank = np.divmod(keys.take(best := is_valid.nonzero()[0]), n_ranks)
        value = (
            self._distinct[predictor].take(rank)
            if predictor == TYPE_PREDICTOR_INDEX
            else rank
        )
        return SplitCandidates(
            nodes.take(node), np.full(len(best), predictor), value, gain.take(best)
        )

    def _try(
        self, histograms: HistogramBuilder | HeavyPathHistograms, mask: np.ndarray
    ) -> tuple[list[SplitCandidates], np.ndarray]:
        """Return split candidates for the predictors in ``mask``, and a mask of the nodes with no valid threshold split.

        A predictor with no valid split for a node is cleared from that node's ``hopeful`` mask.
        """
        candidates = [self._joint_offers(histograms, mask)]
        unsplittable = np.ones(len(histograms.nodes), bool)
        unsplittable[candidates[0].node] = False
        for predictor in filter(mask.any(axis=1).item, self._others):
            candidates.append(
                splits := self._offers(histograms, predictor, mask[predictor])
            )
            histograms.hopeful[:, predictor] &= ~mask[predictor]
            histograms.hopeful[splits.node, predictor] = True
            if predictor != TYPE_PREDICTOR_INDEX:
                unsplittable[splits.node] = False
        return candidates, unsplittable

    def _split(self, histograms: HistogramBuilder | HeavyPathHistograms) -> None:
        """Choose each node's split, trying the unsampled predictors only if the sampled ones give no threshold split."""
        ensemble = self._grove
        predictors = np.arange(len(self._distinct))[:, None]
        sampled = (predictors == TYPE_PREDICTOR_INDEX) | ensemble.draws(
            histograms.nodes["name"], ensemble.column_of(predictors, 1)
        )
        candidates, unsplittable = self._try(histograms, sampled & histograms.hopeful.T)
        if (fallback := ~sampled & histograms.hopeful.T & unsplittable).any():
            candidates += self._try(histograms, fallback)[0]
        ensemble.accept_best(histograms.nodes, candidates)

    def _divide(self, frontier: Front) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition each node's rows by its split and convert the chosen ranks to thresholds.

        Returns the row positions of all left children followed by all right children, then the left and right sizes.
        """
        nodes = frontier.nodes
        sizes = frontier.sizes
        value = frontier.nodes["value"]
        predictor = nodes["predictor"].astype(int)
        is_type = nodes["predictor"] == TYPE_PREDICTOR_INDEX
        ranks = self._codes.unshifted(frontier.codes, predictor, sizes)
        shift = self._codes.shift[predictor]
        split_rank = np.where(
            is_type,
            self._distinct[TYPE_PREDICTOR_INDEX].searchsorted(value),
            value.astype(int),
        )
        is_right = ranks >= (split_rank := (split_rank << shift).repeat(sizes))
        if is_type.any():
            is_right &= (ranks == split_rank) | ~is_type.repeat(sizes)
        left_rows = (~is_right).nonzero()[0]
        right_rows = is_right.nonzero()[0]
        starts = sizes.cumsum() - sizes
        right_starts = np.searchsorted(right_rows, starts)
        max_left = (
            np.maximum.reduceat(ranks.take(left_rows), starts - right_starts) >> shift
        )
        min_right = np.minimum.reduceat(ranks.take(right_rows), right_starts) >> shift
        boundary_values = (
            self._values[self._offsets[predictor] + rank]
            for rank in (max_left, min_right)
        )
        nodes["value"] = np.where(
            is_type, value, tree_nodes.midpoint_threshold(*boundary_values)
        )
        n_right = np.diff(right_starts, append=len(right_rows))
        return np.append(left_rows, right_rows), sizes - n_right, n_right

    def _children(self, frontier: Front) -> Front:
        (order, *sizes), left_ids = self._divide(frontier), tree_nodes.left_child(
            frontier.nodes["name"]
        )
        nodes = tree_nodes.create_leaves(np.append(left_ids, left_ids + 1))
        predictor_mask = np.vstack([frontier.hopeful] * 2)
        return Front(
            nodes, predictor_mask, np.append(*sizes), *frontier.members_at(order)
        ).measured()

    def _tops(self, batch: Bundle, weights: np.ndarray) -> Front:
        (node_ids, sizes, row_ids), weights = batch.where(
            weights > 0
        ), weights.compress(weights > 0)
        if self._leading is not None:
            order = sort_with_indices(
                self._codes.keys(self._codes.of_rows, self._leading, sizes, row_ids)
            )[1]
            row_ids = row_ids.take(order)
            weights = weights.take(order)
        nodes = tree_nodes.create_leaves(node_ids)
        predictor_mask = np.ones((len(node_ids), len(self._distinct)), bool)
        return Front(
            nodes,
            predictor_mask,
            sizes,
            self._codes.of_rows.take(row_ids),
            self._labels.take(row_ids),
            weights + 0j,
        )

    def _leaves(self, frontier: Front, mask: np.ndarray) -> np.ndarray:
        """Return the nodes in ``mask``, with their statistics summed in the original row order."""
        if self._leading is None or not mask.any():
            return tree_nodes.filter_nodes(frontier.nodes, mask)
        frontier = frontier.where(mask)
        order = sort_with_indices(
            self._codes.keys(frontier.codes, PLACE, frontier.sizes)
        )[1]
        return Front(*frontier[:3], *frontier.members_at(order)).measured().nodes

    def _grow_level(self, frontier: Front, output: list[np.ndarray]) -> Iterator[Front]:
        """Split the nodes where possible, append them to ``output``, and yield their children."""
        self._split(
            HistogramBuilder(frontier, self._codes, self._leading, self._is_sparse)
        )
        is_split = frontier.nodes["predictor"] != LEAF
        output += [
            self._leaves(frontier, ~is_split),
            (frontier := frontier.where(is_split)).nodes,
        ]
        yield self._children(frontier)

    def _mark(self, paths: HeavyPathHistograms, index: int) -> None:
        """Mark the left and right sides of a node's split, and convert its chosen rank to a threshold."""
        node = paths.nodes[index]
        predictor = int(node["predictor"])
        value = node["value"]
        field = predictor if predictor in self._others else COMBINATION
        (ranks, weights), distinct = (
            paths.cells_of(index, field),
            self._distinct[predictor],
        )
        ranks = self._ranks_in_combinations.get(predictor, ranks)
        paths.mark(
            index,
            field,
            (
                distinct[ranks] == value
                if predictor == TYPE_PREDICTOR_INDEX
                else ranks >= int(value)
            ),
        )
        if predictor != TYPE_PREDICTOR_INDEX:
            is_right = (ranks := ranks.compress(weights > 0)) >= int(value)
            node["value"] = tree_nodes.midpoint_threshold(
                distinct[ranks[~is_right].max()], distinct[ranks[is_right].min()]
            )

    def _grow_stems(self, frontier: Front, output: list[np.ndarray]) -> Iterator[Front]:
        """Append each node and its heavy path (chain of heavier children) to ``output``, and yield the remaining children."""
        paths = HeavyPathHistograms(frontier, self._codes, self._leading, self._others)
        while paths.sizes.any():
            self._split(paths)
            is_split = paths.nodes["predictor"] != LEAF
            if paths.sizes[~is_split].any():
                finished = paths.release(~is_split)
                output.append(self._leaves(finished, finished.sizes > 0))
            for index in is_split.nonzero()[0].tolist():
                self._mark(paths, index)
            output.append(tree_nodes.filter_nodes(paths.nodes, is_split))
            yield paths.shed()
            is_active = (
                self._grove.may_split(paths.nodes)
                & paths.is_precise
                & (4 * paths.sizes >= _LARGE_NODE)
            )
            is_active &= paths.sizes[is_active].sum() >= _MIN_HEAVY_PATH_FRACTION * len(
                frontier.codes
            )
            if paths.sizes[~is_active].any():
                yield paths.release(~is_active)

    def grow(self, batch: Bundle, weights: np.ndarray) -> np.ndarray:
        """Grow a batch of subtrees with the given row ``weights`` and return all their nodes."""
        output, small, medium, large = [], [], [], []
        frontiers = [self._tops(batch, weights).measured()]
        large_size = np.inf if self._leading is None else _LARGE_NODE
        while True:
            for frontier in frontiers:
                can_split = self._grove.may_split(frontier.nodes)
                is_large = frontier.sizes >= large_size
                is_small = ~is_large & (frontier.sizes < _SMALL_NODE_SIZE)
                output.append(self._leaves(frontier, ~can_split))
                for stack, size_mask in (
                    (small, is_small),
                    (medium, ~is_small & ~is_large),
                    (large, is_large),
                ):
                    if (mask := can_split & size_mask).any():
                        stack.append(frontier.where(mask))
            full = [
                pending
                for pending in (small, medium)
                if sum(len(frontier.codes) for frontier in pending) >= _MEMBERS_PER_STEP
            ]
            if large and not full:
                frontiers = self._grow_stems(
                    _pop_next_frontier(large, _MEMBERS_PER_BATCH), output
                )
            elif stack := full[0] if full else medium or small:
                frontiers = self._grow_level(
                    _pop_next_frontier(stack, _MEMBERS_PER_STEP), output
                )
            else:
                return tree_nodes.concat_nodes(output)
