"""Find the rows that reach individual top tree nodes, which are few and large.

A node's rows are represented as a bitset. Trees in a forest often share their upper splits, so split results are also
cached as bitsets, and descending one level costs one operation per 64 rows. Similar rows are stored together, so most
splits fall outside their min/max range and need no evaluation.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from joulebook.models.nodes import ROOT, TYPE_PREDICTOR_INDEX, ColumnCache

_MAX_CACHED_BITSETS = 256


def _put_in_lru_cache(cache: dict, key: object, bitset: np.ndarray) -> np.ndarray:
    """Cache and return a bitset, evicting the least recently used entry if the cache is full."""
    cache[key] = bitset
    if len(cache) > _MAX_CACHED_BITSETS:
        del cache[next(iter(cache))]
    return bitset


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    words = np.zeros(-(-len(mask) // 64), np.uint64)
    words.view(np.uint8)[: -(-len(mask) // 8)] = np.packbits(mask)
    return words


class Router:
    """Routes one row array through the top trees, evaluating only the paths to the requested nodes."""

    def __init__(self, trunks: np.ndarray, columns: ColumnCache):
        self._trunks = trunks
        self._names = np.ascontiguousarray(trunks["name"])
        self._columns = columns
        self._everyone = _pack_bits(np.ones(columns.n_rows, bool))
        self._answers = {}
        self._reached = {}
        self._empty = set()
        self._ranges = {}

    def _common_side(self, predictor: int, value: float) -> bool | None:
        """Return True if all rows go right, False if all go left, or None if their min/max range is inconclusive."""
        if predictor not in self._ranges:
            column = self._columns[predictor]
            self._ranges[predictor] = float(column.min(initial=np.inf)), float(
                column.max(initial=-np.inf)
            )
        low, high = self._ranges[predictor]
        if predictor == TYPE_PREDICTOR_INDEX:
            all_right = low == value == high
            all_left = value < low or high < value
        else:
            all_right, all_left = value < low, high <= value
        return all_right if all_right or all_left else None

    def _going_right(self, predictor: int, value: float) -> np.ndarray:
        if (bitset := self._answers.pop((predictor, value), None)) is None:
            column = self._columns[predictor]
            bitset = _pack_bits(
                column == value if predictor == TYPE_PREDICTOR_INDEX else column > value
            )
        return _put_in_lru_cache(self._answers, (predictor, value), bitset)

    def _side_of(
        self, bitset: np.ndarray, predictor: int, value: float, is_right: bool
    ) -> np.ndarray | None:
        """Filter a bitset to the rows on one side of a split, or return None if there are none."""
        if (all_right := self._common_side(predictor, value)) is not None:
            return bitset if all_right == is_right else None
        right_bitset = self._going_right(predictor, value)
        bitset = bitset & (right_bitset if is_right else ~right_bitset)
        return bitset if bitset.max() else None

    def _inside(self, node_id: int) -> np.ndarray | None:
        """Return the bitset of rows that reach a node, or None if there are none."""
        if (node_number := node_id % (1 << 32)) == ROOT:
            return self._everyone
        if node_id in self._empty:
            return None
        if (bitset := self._reached.pop(node_id, None)) is None:
            if (
                bitset := self._inside(
                    parent_id := node_id - node_number + node_number // 2
                )
            ) is not None:
                _, value, predictor, *_ = self._trunks[
                    self._names.searchsorted(parent_id)
                ].item()
                bitset = self._side_of(bitset, predictor, value, node_number % 2 == 1)
            if bitset is None:
                self._empty.add(node_id)
                return None
        return _put_in_lru_cache(self._reached, node_id, bitset)

    def members(self, names: Iterable[int]) -> np.ndarray:
        """Return the indices of the rows that reach any of the given nodes."""
        union = None
        for bitset in map(self._inside, names):
            if bitset is not None:
                union = bitset if union is None else union | bitset
        if union is None or not len(word_indices := (union > 0).nonzero()[0]):
            return np.empty(0, np.intp)
        row_indices = (
            np.unpackbits(union[word_indices[0] : word_indices[-1] + 1].view(np.uint8))
            .view(bool)
            .nonzero()[0]
        )
        return np.add(row_indices, 64 * word_indices[0], out=row_indices)

    def reaching(self, names: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(node_id, row_indices)`` for each of the given nodes, skipping empty ones."""
        return (
            (node_id, row_indices)
            for node_id in sorted(map(int, names))
            if len(row_indices := self.members([node_id]))
        )
