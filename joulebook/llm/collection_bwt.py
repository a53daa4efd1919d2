"""External-memory Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the column-wise construction of Bauer, Cox, Rosone and Sciortino (2012). Each round inserts one more suffix
of every string, from right to left. The partial result is stored in a file of records in suffix order, each holding the
symbol preceding a suffix and its LCP with the previous suffix. A round scans that file once and writes the next one,
so between rounds only the strings and a few integers per string are kept in memory.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

SYMBOLS = 256
BLOCK_RECORDS = 1 << 17
_SYMBOL_BITS = 8


class RoundFiles:
    """Per-round temporary files of one BWT build, in a new subdirectory. Each is read once and then deleted."""

    def __init__(self, parent_uri: str):
        self._system, parent = FileSystem.from_uri(
            parent_uri.replace("s3a://", "s3://", 1)
        )
        self._folder = f"{parent}/bwt-{uuid.uuid4().hex}"
        self._round = 0

    def __enter__(self) -> "RoundFiles":
        self._system.create_dir(self._folder)
        return self

    def __exit__(self, *_) -> None:
        self._system.delete_dir(self._folder)

    def latest(self):
        """Open an input stream over the latest round's output."""
        return (
            self._system.open_input_stream(f"{self._folder}/{self._round}")
            if self._round
            else io.BytesIO()
        )

    @contextmanager
    def next_round(self) -> Iterator[tuple]:
        """Yield the input and output streams for the next round."""
        with self.latest() as source, self._system.open_output_stream(
            f"{self._folder}/{self._round + 1}"
        ) as target:
            yield source, target
        if self._round:
            self._system.delete_file(f"{self._folder}/{self._round}")
        self._round += 1


class _SuffixBatch(NamedTuple):
    """Sorted suffixes to insert in one round: string indices, positions, and LCPs with the previous and next suffix."""

    strings: np.ndarray
    positions: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _range_min_lcp(
    records: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each range. The last record is a sentinel, used as the result for empty ranges."""
    sizes = ends - starts
    minima = records[np.where(sizes > 0, starts, -1)]
    multi_record = np.flatnonzero(sizes > 1)
    # Order the ranges right to left so that reduceat does not scan the gaps between them.
    order = np.sort(starts[multi_record] << 32 | multi_record)[::-1] & 0xFFFFFFFF
    minima[order] = np.minimum.reduceat(
        records, np.column_stack([starts[order], ends[order]]).ravel()
    )[::2]
    return (minima >> _SYMBOL_BITS).astype(np.int64)


class _SuffixExtender:
    """Scans a round's records to compute the position and LCPs of each inserted suffix extended one symbol left.

    Suffixes with the same first symbol sort by their remainders, so an extension's rank among them is the number of
    earlier records with that symbol. Its LCP with a neighbour is one more than the minimum LCP between their two
    records.
    """

    def __init__(self, n_suffixes: int):
        self._ranks, self._above, self._below = np.zeros((3, n_suffixes), np.int64)
        # Per-symbol state: running count, minimum LCP since its last occurrence (-1 if unseen), and the index of
        # the inserted suffix at that occurrence (-1 if it was a suffix from an earlier round).
        self._counts = np.zeros(SYMBOLS, np.int64)
        self._since, self._waiting = np.full((2, SYMBOLS), -1)

    def watch(
        self,
        records: np.ndarray,
        is_new: np.ndarray,
        new_offsets: np.ndarray,
        first_suffix: int,
    ) -> None:
        """Process a block and its sentinel. ``new_offsets`` locates the inserted suffixes from ``first_suffix`` on."""
        symbols = records[:-1].astype(np.uint8)
        size = len(records) - 1
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, np.arange(SYMBOLS, dtype=np.uint8), sorter=order),
            size,
        )
        present = np.flatnonzero(np.diff(bounds))
        new_idx = np.flatnonzero(is_new.take(order, mode="wrap"))
        current = order[new_idx]
        suffixes = first_suffix + np.argsort(symbols[new_offsets], kind="stable")
        new_symbols = symbols[current].astype(np.intp)
        is_first = new_idx == bounds[new_symbols]
        is_last = new_idx + 1 == bounds[new_symbols + 1]
        previous = np.where(is_first, -1, order[new_idx - 1])
        following = order[new_idx + ~is_last]

        first_pos = order[bounds[present]]
        last_pos = order[bounds[present + 1] - 1]
        starts = (
            np.concatenate([previous, current, np.full(len(present), -1), last_pos]) + 1
        )
        ends = (
            np.concatenate(
                [current, following, first_pos, np.full(len(present), size - 1)]
            )
            + 1
        )
        prev_lcp, next_lcp, head_lcp, tail_lcp = np.split(
            _range_min_lcp(records, starts, ends),
            [len(new_idx), 2 * len(new_idx), -len(present)],
        )

        self._ranks[suffixes] = (
            self._counts[new_symbols] + new_idx - bounds[new_symbols]
        )
        self._above[suffixes] = (
            np.where(is_first, np.minimum(prev_lcp, self._since[new_symbols]), prev_lcp)
            + 1
        )
        self._below[suffixes] = np.where(is_last, 0, next_lcp + 1)
        pending = self._waiting[present]
        self._below[pending[pending >= 0]] = (
            np.minimum(head_lcp, self._since[present])[pending >= 0] + 1
        )

        self._counts += np.diff(bounds)
        self._since = np.minimum(self._since, int(records.min()) >> _SYMBOL_BITS)
        self._since[present], self._waiting[present] = tail_lcp, -1
        self._waiting[new_symbols[is_last]] = suffixes[is_last]

    def extensions(
        self, string_ids: np.ndarray, symbols: np.ndarray, max_lcp: int
    ) -> _SuffixBatch:
        """Return the next round's suffixes. Positions are not yet offset by the empty suffixes, which sort first."""
        order = np.argsort(symbols, kind="stable")
        positions = (np.cumsum(self._counts) - self._counts)[symbols] + self._ranks
        capped_lcps = (
            np.minimum(lcps[order], max_lcp) for lcps in (self._above, self._below)
        )
        return _SuffixBatch(string_ids[order], positions[order], *capped_lcps)


def _insert_suffixes(
    files: RoundFiles,
    n_records: int,
    batch: _SuffixBatch,
    symbols: np.ndarray,
    record_dtype: np.dtype,
) -> _SuffixExtender:
    """Merge a batch of suffixes into the record file. ``n_records`` is the record count after the merge."""
    extender = _SuffixExtender(len(symbols))
    successors = batch.positions + 1
    with files.next_round() as (source, target):
        for start in range(0, n_records, BLOCK_RECORDS):
            end = min(start + BLOCK_RECORDS, n_records)
            inserted = slice(*np.searchsorted(batch.positions, [start, end]))
            new_offsets = batch.positions[inserted] - start
            is_old = np.ones(end - start, bool)
            is_old[new_offsets] = False
            records = np.empty(end - start + 1, record_dtype)
            old_bytes = source.read(
                (end - start - len(new_offsets)) * record_dtype.itemsize
            )
            records[:-1][is_old], records[-1] = (
                np.frombuffer(old_bytes, record_dtype),
                np.iinfo(record_dtype).max,
            )
            records[new_offsets] = (
                batch.above[inserted] << _SYMBOL_BITS | symbols[inserted]
            )
            successor_slice = slice(*np.searchsorted(successors, [start, end]))
            successor_offsets = successors[successor_slice] - start
            records[successor_offsets] = (
                batch.below[successor_slice] << _SYMBOL_BITS
                | records[successor_offsets] % SYMBOLS
            )
            target.write(records[:-1].data)
            extender.watch(records, ~is_old, new_offsets, inserted.start)
    return extender


class BurrowsWheelerTransform(NamedTuple):
    """The preceding byte and the LCP with the previous suffix, for each suffix in sorted order.

    Empty suffixes sort first. ``wholes`` holds the positions of the full strings, which have no preceding byte.
    """

    preceding: np.ndarray
    common: np.ndarray
    wholes: np.ndarray


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, max_lcp: int, folder_uri: str
) -> BurrowsWheelerTransform:
    """Build the BWT of the strings ``data[offsets[i]:offsets[i + 1]]``, with LCP values capped at ``max_lcp``.

    A string is only added in the round of its last column, which keeps the file small for as long as possible.
    """
    lengths = np.diff(offsets)
    record_dtype = np.min_scalar_type(max_lcp << _SYMBOL_BITS)
    batch = _SuffixBatch(*np.zeros((4, 0), np.int64))
    n_records = 0
    with RoundFiles(folder_uri) as files:
        for column in range(lengths.max(), -1, -1):
            new_strings = np.flatnonzero(lengths == column)
            n_strings, zero_lcps = len(batch.strings) + len(new_strings), np.zeros(
                len(new_strings), np.int64
            )
            empty_suffixes = _SuffixBatch(
                new_strings,
                np.arange(len(batch.strings), n_strings),
                zero_lcps,
                zero_lcps,
            )
            batch = _SuffixBatch(
                *map(
                    np.concatenate,
                    zip(
                        empty_suffixes,
                        batch._replace(positions=batch.positions + n_strings),
                    ),
                )
            )
            symbols = (
                data[offsets[batch.strings] + column - 1]
                if column
                else np.zeros(n_strings, np.uint8)
            )
            n_records += n_strings
            extender = _insert_suffixes(files, n_records, batch, symbols, record_dtype)
            if column:
                batch = extender.extensions(batch.strings, symbols, max_lcp)
        with files.latest() as source:
            records = np.frombuffer(source.read(), record_dtype)
    return BurrowsWheelerTransform(
        records.astype(np.uint8),
        records >> _SYMBOL_BITS,
        batch.positions[np.argsort(batch.strings)],
    )


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int, folder_uri: str
) -> np.ndarray:
    """Flag each byte that starts a ``width``-byte window which fits within its string and also occurs elsewhere."""
    bwt, lcp, positions = build_bwt(data, offsets, width, folder_uri)
    has_duplicate = np.maximum(lcp, np.append(lcp[1:], lcp.dtype.type(0))) >= width
    # Sorting the BWT maps each suffix to the next shorter one (inverse LF mapping), traversing strings left to right.
    symbols = bwt + np.uint16(1)
    symbols[positions] = 0
    next_suffix = np.argsort(symbols, kind="stable")
    lengths = np.diff(offsets)
    is_repeated = np.zeros(len(data), bool)
    for column in range(lengths.max() - width + 1):
        in_bounds = lengths >= column + width
        is_repeated[offsets[:-1][in_bounds] + column] = has_duplicate[
            positions[in_bounds]
        ]
        positions = next_suffix[positions]
    return is_repeated
