"""Tree node layouts, split selection and row traversal.

A node ID (the ``name`` field) is the tree's index in the ensemble times 2**32, plus the node's number within the tree.
The root is number 1, and the children of node k are 2k and 2k + 1. Node arrays are sorted by ID.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from joulebook.schema import PREDICTORS, PROPERTY_TYPE_COL

ROOT = 1
LEAF = -1
MAX_DEPTH = 30
NO_FOLD = -(2**63)
TYPE_PREDICTOR_INDEX = PREDICTORS.index(PROPERTY_TYPE_COL)
# Gains within this relative tolerance are ties, so floating-point summation order never decides a split.
TOLERANCE = 1e-9
# A node's histograms may be derived from an ancestor's by subtraction while it retains at least this fraction of the
# ancestor's squared error. Below that, rounding error could matter, so they are recomputed from the node's own rows.
MIN_INHERITED_ERROR_RATIO = 1 / 64

# ``values`` is the feature vector, with the property type stored as its numeric code.
ROW_DTYPE = np.dtype(
    [
        ("values", "<f8", len(PREDICTORS)),
        ("label", "<f8"),
        ("key", "<i8"),
        ("fold", "<i8"),
    ]
)
# Per-tree settings: ``fold`` is held out, ``first_type`` is the reference category (no indicator column), and a node
# is split only if its squared error exceeds ``min_error``.
TREE_DTYPE = np.dtype(
    [
        ("number", "<i8"),
        ("mtry", "<f8"),
        ("fold", "<i8"),
        ("first_type", "<f8"),
        ("min_error", "<f8"),
    ]
)
# The node fields needed for scoring, and the full set used in training. ``value`` is a threshold, the property type
# code of a one-vs-rest split, or a leaf's mean. ``gain`` is the split's reduction in squared error.
SPLIT_DTYPE = np.dtype([("name", "<i8"), ("value", "<f8"), ("predictor", "i1")])
NODE_DTYPE = np.dtype(
    [
        *SPLIT_DTYPE.descr,
        ("mean", "<f8"),
        ("weight", "<f8"),
        ("sse", "<f8"),
        ("gain", "<f8"),
    ]
)

_NODE_NUMBER_MASK = (1 << 32) - 1
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2.0**64
)
# Lookup tables indexed by the top bits of a hash: the Poisson count, and whether the remaining bits can change it.
_TOP_BITS = 12
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_THRESHOLDS, np.arange((1 << _TOP_BITS) + 1) * 2.0 ** (64 - _TOP_BITS)
).astype(float)
_POISSON_LOOKUP_AMBIGUOUS = np.diff(_POISSON_LOOKUP) > 0
# NumPy copies structured records field by field, but copies raw bytes in one operation.
_RAW_NODE_DTYPE = np.dtype((np.void, NODE_DTYPE.itemsize))
# Small enough for a batch to stay in the CPU cache for the whole traversal.
_TRAVERSAL_BATCH_SIZE = 1 << 13
_LEVELS_PER_PASS = 4


def _splitmix64(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash values with SplitMix64 (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + salt
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize non-negative integers into their sorted unique values and inverse indices."""
    if (size := int(values.max(initial=0)) + 1) > 16 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.zeros(size, bool)
    index_lookup = np.empty(size, np.intp)
    is_present[values] = True
    unique_values = np.flatnonzero(is_present)
    index_lookup[unique_values] = np.arange(len(unique_values))
    return unique_values, index_lookup.take(values)


def combine_low_cardinality_columns(
    codes: Mapping[int, np.ndarray], max_combinations: int, excluded: Sequence[int] = ()
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Combine encoded columns, lowest cardinality first, into at most ``max_combinations`` composite codes.

    Returns the selected column keys, each row's composite code, and a table of original codes by column and composite code.
    """
    cardinalities = {
        name: int(column.max()) + 1
        for name, column in codes.items()
        if name not in excluded
    }
    selected = []
    combined_codes = np.zeros(len(codes[min(codes)]), np.intp)
    decode_table = np.empty((0, 1), int)
    for name in sorted(
        (name for name in cardinalities if cardinalities[name] <= max_combinations),
        key=cardinalities.get,
    ):
        unique_codes, inverse = numbered(
            combined_codes * cardinalities[name] + codes[name]
        )
        if len(unique_codes) <= max_combinations:
            selected = [*selected, name]
            combined_codes = inverse
            decode_table = np.vstack(
                [
                    decode_table[:, unique_codes // cardinalities[name]],
                    unique_codes % cardinalities[name],
                ]
            )
    return (
        selected,
        combined_codes.astype(np.min_scalar_type(max_combinations)),
        decode_table,
    )


class ColumnCache(dict):
    """Lazy cache of contiguous columns from a row array, keyed by field name or predictor index."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.n_rows = rows, len(rows)

    def __missing__(self, name: str | int) -> np.ndarray:
        self[name] = np.ascontiguousarray(
            self.rows[name] if isinstance(name, str) else self.rows["values"][:, name]
        )
        return self[name]


class SplitCandidates(NamedTuple):
    """Candidate splits as parallel arrays of node index, predictor, split value and gain."""

    node: np.ndarray
    predictor: np.ndarray
    value: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees that are trained together, and their shared hyperparameters.

    With a ``seed``, each tree uses a bootstrap sample and each node considers ``mtry`` random columns. Sampling
    depends only on the seed, the tree number, and the row key or node number.
    """

    trees: np.ndarray
    n_types: int
    min_split: int
    min_side: int = 1
    max_depth: int = MAX_DEPTH
    seed: int | None = None

    @property
    def n_columns(self) -> int:
        return len(PREDICTORS) - 1 + max(self.n_types - 1, 0)

    def column_of(self, predictor: np.ndarray, value: np.ndarray | float) -> np.ndarray:
        """Return the zero-based design matrix column that each split uses."""
        numeric_column = predictor + (predictor > TYPE_PREDICTOR_INDEX) * (
            self.n_columns - len(PREDICTORS)
        )
        return np.where(
            predictor == TYPE_PREDICTOR_INDEX,
            TYPE_PREDICTOR_INDEX + value - 1,
            numeric_column,
        ).astype(int)

    @cached_property
    def _salts(self) -> np.ndarray:
        return _splitmix64(self.trees["number"], self.seed % 2**64)

    def weights(
        self, tree_index: int, rows: np.ndarray | ColumnCache, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return a tree's sample weights for the given rows. Poisson bootstrapping keeps tasks independent."""
        if self.seed is None:
            counts = np.ones(len(row_indices))
        else:
            hashes = _splitmix64(rows["key"][row_indices], self._salts[tree_index])
            top_bits = (hashes >> 64 - _TOP_BITS).view(np.int64)
            counts = _POISSON_LOOKUP.take(top_bits)
            ambiguous = np.flatnonzero(_POISSON_LOOKUP_AMBIGUOUS.take(top_bits))
            counts[ambiguous] = np.searchsorted(_POISSON_THRESHOLDS, hashes[ambiguous])
        fold = self.trees["fold"][tree_index]
        return (
            counts if fold == NO_FOLD else counts * (rows["fold"][row_indices] != fold)
        )

    @cached_property
    def _orders(self) -> tuple[np.ndarray, np.ndarray]:
        permutation = np.random.default_rng(self.seed % 2**64).permutation(
            self.n_columns
        )
        return permutation, np.flatnonzero(
            np.gcd(np.arange(self.n_columns), self.n_columns) == 1
        )

    def turns(self, names: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return each column's rank in its node's search order: a random stride through a permutation, if seeded."""
        if self.seed is None:
            return np.broadcast_arrays(names, columns)[1]
        permutation, strides = self._orders
        hashes = (
            _splitmix64(names & _NODE_NUMBER_MASK, ~self._salts[names >> 32]) >> 1
        ).astype(np.int64)
        positions = columns * strides[hashes % len(strides)] + (hashes >> 21)
        return (
            permutation[positions % self.n_columns] + (hashes >> 42)
        ) % self.n_columns

    def draws(self, names: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return whether each column is among the ``mtry`` columns sampled for its node."""
        return self.turns(names, columns) < self.trees["mtry"][names >> 32]

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        below_max_depth = (nodes["name"] & _NODE_NUMBER_MASK) < 2**self.max_depth
        min_error = self.trees["min_error"][nodes["name"] >> 32]
        return (
            below_max_depth
            & (nodes["weight"] >= self.min_split)
            & (nodes["sse"] > min_error)
        )

    def accept_best(
        self, nodes: np.ndarray, candidates: Sequence[SplitCandidates]
    ) -> None:
        """Apply each node's best split among its first ``mtry`` columns, falling back to the next splittable column.

        Updates ``nodes`` in place. Ties are broken by column search order, then by the lower threshold.
        """
        if not candidates:
            return
        node_indices, predictor, value, gain = map(
            np.concatenate, zip(*candidates, strict=True)
        )

        def min_per_node(values: np.ndarray) -> np.ndarray:
            minimums = np.full(len(nodes), np.inf)
            np.minimum.at(minimums, node_indices, values.astype(float))
            return minimums[node_indices]

        names = nodes["name"][node_indices]
        column_rank = self.turns(names, self.column_of(predictor, value))
        gain = np.where(
            (column_rank < self.trees["mtry"][names >> 32])
            | (column_rank == min_per_node(column_rank)),
            gain,
            -1,
        )
        noise_floor = (nodes["weight"] * (TOLERANCE * nodes["mean"]) ** 2)[node_indices]
        is_best = (gain >= -min_per_node(-gain) * (1 - TOLERANCE)) & (
            gain > noise_floor
        )
        for tiebreaker in (column_rank, value):
            is_best &= tiebreaker == min_per_node(np.where(is_best, tiebreaker, np.inf))
        for field_name, values in (
            ("predictor", predictor),
            ("value", value),
            ("gain", gain),
        ):
            nodes[field_name][node_indices[is_best]] = values[is_best]


def split_gain(
    side_weight: np.ndarray, other_weight: np.ndarray, residual_sum: np.ndarray
) -> np.ndarray:
    """Compute a split's reduction in squared error from both sides' weights and one side's sum of residuals."""
    return (
        residual_sum
        * residual_sum
        * (side_weight + other_weight)
        / np.maximum(side_weight * other_weight, 1)
    )


def midpoint_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of adjacent values, or the lower value if no double lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


def create_leaves(names: Sequence[int]) -> np.ndarray:
    """Create leaf nodes with the given IDs and zeroed statistics."""
    nodes = np.zeros(len(names), NODE_DTYPE)
    nodes["name"], nodes["predictor"] = names, LEAF
    return nodes


def left_child(names: np.ndarray | int) -> np.ndarray | int:
    """Return the left child's ID. The right child's ID is one higher."""
    return names + (names & _NODE_NUMBER_MASK)


def get_ancestors(names: np.ndarray) -> np.ndarray:
    """Return the distinct IDs of all ancestors of the given nodes."""
    ancestor_numbers = (names & _NODE_NUMBER_MASK)[:, None] >> np.arange(
        1, MAX_DEPTH + 1
    )
    return np.unique(
        ((names & ~_NODE_NUMBER_MASK)[:, None] | ancestor_numbers)[ancestor_numbers > 0]
    )


def concat_nodes(node_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays and sort the result by node ID."""
    nodes = np.concatenate([array.view(_RAW_NODE_DTYPE) for array in node_arrays])
    return nodes.take(np.argsort(nodes.view(NODE_DTYPE)["name"])).view(NODE_DTYPE)


def filter_nodes(nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return nodes.view(_RAW_NODE_DTYPE).compress(mask).view(NODE_DTYPE)


def get_routing_fields(nodes: np.ndarray) -> np.ndarray:
    return nodes[list(SPLIT_DTYPE.names)].astype(SPLIT_DTYPE)


class LevelwiseRouter:
    """Routes rows through trees one level at a time, which is efficient for many small nodes.

    A row goes to the right child if its value exceeds the threshold or its property type matches the split. Leaves
    point to themselves, so finished rows only need to be filtered out every few levels.
    """

    def __init__(self, nodes: np.ndarray):
        self._names = np.ascontiguousarray(nodes["name"])
        self._is_split = nodes["predictor"] != LEAF
        self._predictor = nodes["predictor"] * self._is_split
        self._value = np.full(len(nodes), np.nan)
        self._left, split_indices = np.arange(len(nodes)), np.flatnonzero(
            self._is_split
        )
        self._left[split_indices] = np.searchsorted(
            self._names, left_child(self._names[split_indices])
        )
        self._value[split_indices] = nodes["value"][split_indices]

    def _step(
        self, node_indices: np.ndarray, flat_values: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        predictor = self._predictor.take(node_indices)
        split_value = self._value.take(node_indices)
        feature_value = flat_values.take(row_offsets + predictor)
        goes_right = feature_value > split_value
        if (is_type_split := predictor == TYPE_PREDICTOR_INDEX).any():
            goes_right = goes_right & ~is_type_split | is_type_split & (
                feature_value == split_value
            )
        return self._left.take(node_indices) + goes_right

    def leaves(
        self,
        names: np.ndarray,
        sizes: np.ndarray,
        rows: np.ndarray,
        row_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the leaf index for each of ``row_indices``. ``sizes`` gives how many start at each node in ``names``."""
        leaf_indices = np.searchsorted(self._names, names).repeat(sizes)
        flat_values = rows.view(float)
        for start in range(0, len(row_indices), _TRAVERSAL_BATCH_SIZE):
            active = np.arange(
                start, min(start + _TRAVERSAL_BATCH_SIZE, len(row_indices))
            )
            node_indices = leaf_indices[active]
            row_offsets = row_indices[active] * (ROW_DTYPE.itemsize // 8)
            while len(remaining := np.flatnonzero(self._is_split.take(node_indices))):
                if len(remaining) < len(node_indices):
                    node_indices = node_indices.take(remaining)
                    active = active.take(remaining)
                    row_offsets = row_offsets.take(remaining)
                for _ in range(_LEVELS_PER_PASS):
                    node_indices = self._step(node_indices, flat_values, row_offsets)
                leaf_indices[active] = node_indices
        return leaf_indices

    def leaves_from_roots(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in every tree, with shape ``(n_trees, n_rows)``."""
        roots = self._names[self._names & _NODE_NUMBER_MASK == ROOT]
        leaf_indices = self.leaves(
            roots, len(rows), rows, np.tile(np.arange(len(rows)), len(roots))
        )
        return leaf_indices.reshape(len(roots), len(rows))
