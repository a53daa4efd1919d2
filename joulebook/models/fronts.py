"""The frontier of open nodes that a task splits together, and two ways to build their per-predictor histograms.

A node's *samples* are the rows drawn for it. Each has a label and a bit-packed *code* holding the ranks of all its
feature values, so memory access is sequential. Its *amount* is a complex number, with the weight as the real part and
the weighted residual from the node's mean as the imaginary part, so that one operation moves or sums both.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from joulebook.models import nodes as tree_nodes
from joulebook.models.nodes import LEAF, MIN_INHERITED_ERROR_RATIO

# The code fields that follow the ranks: the combined value of the low-cardinality predictors, and the row index.
COMBINATION, PLACE = -2, -1
# Use a dense histogram over all of a predictor's values, instead of sorting, if it has at most this many bins per sample.
_CELLS_PER_MEMBER = 8
_ALL = slice(None)


class Front(NamedTuple):
    """A frontier of nodes, with each node's remaining candidate predictors (``hopeful``) and its samples."""

    nodes: np.ndarray
    hopeful: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    labels: np.ndarray
    amounts: np.ndarray

    def members_at(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        return (
            values.take(indices) for values in (self.codes, self.labels, self.amounts)
        )

    def where(self, node_mask: np.ndarray) -> "Front":
        if node_mask.all():
            return self
        sample_indices = node_mask.repeat(self.sizes).nonzero()[0]
        per_node = (
            values.compress(node_mask, axis=0) for values in (self.hopeful, self.sizes)
        )
        return Front(
            tree_nodes.filter_nodes(self.nodes, node_mask),
            *per_node,
            *self.members_at(sample_indices),
        )

    def cut(self, n_nodes: int) -> tuple["Front", "Front"]:
        ends = [n_nodes] * 3 + [self.sizes[:n_nodes].sum()] * 3
        halves = (
            (values[:end], values[end:]) for values, end in zip(self, ends, strict=True)
        )
        return tuple(map(Front._make, zip(*halves, strict=True)))

    def measured(self) -> "Front":
        """Compute the node statistics and the weighted residuals in ``amounts``, in place."""
        nodes = self.nodes
        starts = self.sizes.cumsum() - self.sizes
        weights = self.amounts.real.copy()
        nodes["weight"] = total_weight = np.add.reduceat(weights, starts)
        nodes["value"] = nodes["mean"] = mean = (
            np.add.reduceat(weights * self.labels, starts) / total_weight
        )
        residuals = mean.repeat(self.sizes)
        np.subtract(self.labels, residuals, out=residuals)
        self.amounts.imag = weighted_residuals = np.multiply(
            weights, residuals, out=weights
        )
        nodes["sse"] = np.add.reduceat(
            np.multiply(weighted_residuals, residuals, out=residuals), starts
        )
        return self


class SplitHistogram(NamedTuple):
    """The sorted ``keys`` present in some ``nodes``, and the exclusive prefix ``sums`` of amounts plus the total."""

    nodes: np.ndarray
    keys: np.ndarray
    sums: np.ndarray


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Packing the index into the key is faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def _encode_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal values, and the run ID of each element."""
    starts = _find_run_boundaries(values)[:-1]
    run_ids = np.zeros(len(values), np.intp)
    run_ids[starts[1:]] = 1
    return values.take(starts), run_ids.cumsum(out=run_ids)


def _prefix_sums(amounts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``amounts``, followed by the total."""
    sums = np.empty(len(amounts) + 1, complex)
    sums[0] = 0
    amounts.cumsum(out=sums[1:])
    return sums


class PackedCodes:
    """Integer columns packed as bit fields into a few 64-bit words per row."""

    def __init__(self, columns: Iterable[np.ndarray]):
        words, fields, used_bits = [], [], 64
        for column in columns:
            if used_bits + (n_bits := int(column.max()).bit_length()) > 63:
                words = [*words, np.zeros(len(column), np.int64)]
                used_bits = 0
            words[-1] |= column.astype(np.int64) << used_bits
            fields.append(
                (
                    len(words) - 1,
                    used_bits,
                    (1 << n_bits) - 1 << used_bits,
                    int(column.max()) + 1,
                )
            )
            used_bits += n_bits
        self._n_words, (self._word, self.shift, self._mask, self.counts) = (
            len(words),
            np.array(fields).T,
        )
        self.of_rows = np.stack(words, axis=1).view((np.void, 8 * len(words))).ravel()

    def _words(self, codes: np.ndarray, field: int) -> np.ndarray:
        return codes.view(np.int64)[self._word[field] :: self._n_words]

    def is_set(self, codes: np.ndarray, field: int) -> np.ndarray:
        return self._words(codes, field) & self._mask[field] != 0

    def keys(
        self,
        codes: np.ndarray,
        field: int,
        sizes: np.ndarray,
        selection: np.ndarray | slice = _ALL,
    ) -> np.ndarray:
        """Return the field of the selected codes, offset by its ``counts`` per preceding node, given node ``sizes``."""
        keys = self._words(codes, field)[selection] & self._mask[field]
        keys >>= self.shift[field]
        if len(sizes) > 1:
            keys += (np.arange(len(sizes)) * self.counts[field]).repeat(sizes)
        return keys

    def unshifted(
        self, codes: np.ndarray, fields: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Extract one field per node from its samples' codes, leaving the values shifted left by ``shift`` bits."""
        word_indices = self._word[fields].repeat(sizes) + np.arange(
            0, len(codes) * self._n_words, self._n_words
        )
        return codes.view(np.int64).take(word_indices) & self._mask[fields].repeat(
            sizes
        )


class HistogramBuilder:
    """Builds histograms from a frontier's samples, which are already sorted by ``sort_predictor`` if one is given."""

    def __init__(
        self,
        frontier: Front,
        codes: PackedCodes,
        sort_predictor: int | None,
        is_sparse: np.ndarray,
    ):
        self.nodes = frontier.nodes
        self.hopeful = frontier.hopeful
        self._front = frontier
        self._codes = codes
        self._leading = sort_predictor
        self._is_sparse = is_sparse

    @cached_property
    def by_combination(self) -> np.ndarray:
        """The amounts summed by combination, with one row per node."""
        frontier = self._front
        histogram = np.zeros(
            (len(self.nodes), self._codes.counts[COMBINATION]), complex
        )
        np.add.at(
            histogram.ravel(),
            self._codes.keys(frontier.codes, COMBINATION, frontier.sizes),
            frontier.amounts,
        )
        return histogram

    def by_rank(self, predictor: int, node_mask: np.ndarray) -> SplitHistogram:
        """Return the predictor's histogram for the selected nodes. Rank 0 is omitted if most rows have it."""
        frontier = self._front
        node_indices = node_mask.nonzero()[0]
        sizes = frontier.sizes[node_indices]
        selection = _ALL if node_mask.all() else node_mask.repeat(frontier.sizes)
        if self._is_sparse[predictor]:
            selection = (
                self._codes.is_set(frontier.codes, predictor)
                & node_mask.repeat(frontier.sizes)
            ).nonzero()[0]
            ends = frontier.sizes.cumsum()[node_indices]
            sizes = selection.searchsorted(ends) - selection.searchsorted(ends - sizes)
        keys = self._codes.keys(frontier.codes, predictor, sizes, selection)
        amounts = frontier.amounts[selection]
        if predictor != self._leading:
            if (
                n_bins := len(node_indices) * self._codes.counts[predictor]
            ) <= _CELLS_PER_MEMBER * len(keys):
                np.add.at(histogram := np.zeros(n_bins, complex), keys, amounts)
                nonempty_bins = (histogram.real > 0).nonzero()[0]
                return SplitHistogram(
                    node_indices,
                    nonempty_bins,
                    _prefix_sums(histogram.take(nonempty_bins)),
                )
            keys, order = sort_with_indices(keys)
            amounts = amounts.take(order)
        boundaries = _find_run_boundaries(keys)
        return SplitHistogram(
            node_indices,
            keys.take(boundaries[:-1]),
            _prefix_sums(amounts).take(boundaries),
        )


class _FieldHistogram(NamedTuple):
    """A field's bin ``keys`` and ``sums``, the per-node bin offsets (``edges``), and each sample's bin (``cells``)."""

    keys: np.ndarray
    sums: np.ndarray
    edges: np.ndarray
    cells: np.ndarray


class HeavyPathHistograms:
    """Histograms of large nodes, built once and then updated by subtraction along the path of heavier children.

    Most splits separate only a few rows. The heavier child therefore reuses its parent's slot, samples and histograms,
    and only the lighter child's samples are removed. A released node's slot has no samples or candidate predictors.
    """

    def __init__(
        self,
        frontier: Front,
        codes: PackedCodes,
        sort_predictor: int | None,
        predictors: Iterable[int],
    ):
        self.nodes = frontier.nodes.copy()
        self.hopeful = frontier.hopeful.copy()
        self.sizes = frontier.sizes.copy()
        self._front = frontier
        self._codes = codes
        self._edges = np.append(0, frontier.sizes.cumsum())
        self._staying = np.ones(len(frontier.codes), bool)
        self._leaving = np.zeros(len(frontier.codes), bool)
        self._right_leaves = np.zeros(len(frontier.nodes), bool)
        self._tables = {
            field: self._table(field, field == sort_predictor)
            for field in (COMBINATION, *predictors)
        }

    def _table(self, field: int, is_sorted: bool) -> _FieldHistogram:
        frontier = self._front
        key_offsets = np.arange(len(self.nodes) + 1) * self._codes.counts[field]
        sample_bins = self._codes.keys(frontier.codes, field, frontier.sizes)
        if field == COMBINATION or 4 * key_offsets[-1] <= len(sample_bins):
            keys = np.arange(key_offsets[-1])
        elif is_sorted:
            keys, sample_bins = _encode_runs(sample_bins)
        else:
            # Give every node a bin for rank 0, so that only samples with a non-zero rank need sorting.
            nonzero_indices = self._codes.is_set(frontier.codes, field).nonzero()[0]
            keys, order = sort_with_indices(
                np.append(key_offsets[:-1], sample_bins.take(nonzero_indices))
            )
            bin_ids = np.empty_like(order)
            keys, bin_ids[order] = _encode_runs(keys)
            sample_bins = bin_ids[: len(self.nodes)].repeat(frontier.sizes)
            sample_bins[nonzero_indices] = bin_ids[len(self.nodes) :]
        np.add.at(sums := np.zeros(len(keys), complex), sample_bins, frontier.amounts)
        return _FieldHistogram(
            keys,
            sums,
            keys.searchsorted(key_offsets),
            sample_bins.astype(np.min_scalar_type(len(keys))),
        )

    @property
    def _shifts(self) -> np.ndarray:
        """Each node's current mean minus the mean that its residuals were computed from."""
        totals = self._tables[COMBINATION].sums.reshape(len(self.nodes), -1).sum(axis=1)
        return totals.imag / totals.real

    @property
    def is_precise(self) -> np.ndarray:
        return self.nodes["sse"] > MIN_INHERITED_ERROR_RATIO * self._front.nodes["sse"]

    @property
    def by_combination(self) -> np.ndarray:
        """The amounts summed by combination, with one row per node."""
        histogram = self._tables[COMBINATION].sums.reshape(len(self.nodes), -1)
        return histogram - 1j * (histogram.real * self._shifts[:, None])

    def by_rank(self, predictor: int, node_mask: np.ndarray) -> SplitHistogram:
        """Return the predictor's histogram for the selected nodes."""
        keys, sums, offsets, _ = self._tables[predictor]
        nonempty_bins = (
            node_mask.repeat(offsets[1:] - offsets[:-1]) & (sums.real > 0)
        ).nonzero()[0]
        amounts = sums.take(nonempty_bins)
        offsets = nonempty_bins.searchsorted(offsets)
        amounts.imag -= amounts.real * self._shifts.repeat(offsets[1:] - offsets[:-1])
        return SplitHistogram(
            np.arange(len(node_mask)), keys.take(nonempty_bins), _prefix_sums(amounts)
        )

    def cells_of(self, node_index: int, field: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the value and weight of each of a node's bins."""
        keys, sums, offsets, _ = self._tables[field]
        node_bins = slice(offsets[node_index], offsets[node_index + 1])
        return (
            keys[node_bins] - node_index * self._codes.counts[field],
            sums.real[node_bins],
        )

    def mark(self, node_index: int, field: int, goes_right: np.ndarray) -> None:
        """Record which of a node's bins, as returned by ``cells_of``, its split sends to the right child."""
        _, sums, offsets, sample_bins = self._tables[field]
        node_bins = slice(offsets[node_index], offsets[node_index + 1])
        node_samples = slice(self._edges[node_index], self._edges[node_index + 1])
        self._right_leaves[node_index] = is_right_lighter = (
            2 * sums.real[node_bins][goes_right].sum()
            < self.nodes["weight"][node_index]
        )
        in_lighter_child = np.empty(node_bins.stop, bool)
        in_lighter_child[node_bins] = goes_right == is_right_lighter
        self._leaving[node_samples] = in_lighter_child.take(sample_bins[node_samples])

    def _take_out(
        self, node_mask: np.ndarray, sample_mask: np.ndarray, names: np.ndarray
    ) -> tuple[Front, np.ndarray]:
        sample_indices = (sample_mask & self._staying).nonzero()[0]
        sizes = np.diff(sample_indices.searchsorted(self._edges))
        self._staying[sample_indices] = False
        self.sizes -= sizes
        nodes = tree_nodes.create_leaves(names)
        return (
            Front(
                nodes,
                self.hopeful[node_mask],
                sizes[node_mask],
                *self._front.members_at(sample_indices),
            ),
            sample_indices,
        )

    def shed(self) -> Front:
        """Replace each node that has a marked split with its heavier child, and return the lighter children."""
        is_split = self.nodes["predictor"] != LEAF
        parents = self.nodes[is_split]
        is_right_lighter = self._right_leaves[is_split]
        left_ids = tree_nodes.left_child(parents["name"])
        lighter_frontier, sample_indices = self._take_out(
            is_split, self._leaving, left_ids + is_right_lighter
        )
        for histogram in self._tables.values():
            np.subtract.at(
                histogram.sums,
                histogram.cells.take(sample_indices).astype(np.intp),
                lighter_frontier.amounts,
            )
        # Clear the rounding error left in emptied bins, which would break ties between predictors with equivalent splits.
        combination_sums = self._tables[COMBINATION].sums
        combination_sums[combination_sums.real == 0] = 0

        heavier_nodes = tree_nodes.create_leaves(left_ids + ~is_right_lighter)
        lighter_nodes = lighter_frontier.measured().nodes
        heavier_nodes["weight"] = parents["weight"] - lighter_nodes["weight"]
        heavier_nodes["mean"] = (self._front.nodes["mean"] + self._shifts)[is_split]
        heavier_nodes["sse"] = parents["sse"] - parents["gain"] - lighter_nodes["sse"]
        self.nodes[is_split] = heavier_nodes
        return lighter_frontier

    def release(self, node_mask: np.ndarray) -> Front:
        """Stop tracking the selected nodes, and return them with recomputed statistics."""
        node_mask = node_mask & (self.sizes > 0)
        frontier, _ = self._take_out(
            node_mask,
            node_mask.repeat(self._front.sizes),
            self.nodes["name"][node_mask],
        )
        self.hopeful[node_mask] = False
        return frontier.measured()
