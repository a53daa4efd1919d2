"""Split texts into passages so that identical windows, at any position, fall in passages with the same key.

A window's anchor (its minimizer) is the substring whose leading bytes have the lowest hash, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's bytes. A passage covers consecutive windows
with equal anchors and is keyed by the anchor's hash.
"""

from typing import NamedTuple

import numpy as np

WORD_BYTES = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE_MASK = np.uint64((1 << 24) - 1)
_WINDOWS_AT_ONCE = 1 << 15


class Passages(NamedTuple):
    """Parallel arrays of each passage's source row, start offset, size, key, and whether its anchor repeats in it."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    recurs: np.ndarray


def _find_anchor_changes(
    words: np.ndarray, n_windows: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor position differs from the previous window's, and those anchor positions."""
    windows, anchors, prev_anchor = [], [], -1
    positions = np.arange(_WINDOWS_AT_ONCE + n_candidates, dtype=np.uint64)
    for start in range(0, n_windows, _WINDOWS_AT_ONCE):
        min_hashes = (
            words[start : min(start + _WINDOWS_AT_ONCE, n_windows) + n_candidates - 1]
            * _MIX
        )
        min_hashes &= ~_PLACE_MASK
        min_hashes |= positions[: len(min_hashes)]
        span = 1
        while step := min(span, n_candidates - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        change_idx = np.flatnonzero(
            np.append(
                start + int(min_hashes[0] & _PLACE_MASK) != prev_anchor,
                min_hashes[1:] != min_hashes[:-1],
            )
        )
        windows.append(start + change_idx)
        anchors.append(start + (min_hashes[change_idx] & _PLACE_MASK).astype(np.int64))
        prev_anchor = start + int(min_hashes[-1] & _PLACE_MASK)
    return np.concatenate(windows), np.concatenate(anchors)


def _compute_anchor_keys(
    words: np.ndarray, anchors: np.ndarray, anchor_bytes: int
) -> np.ndarray:
    keys = np.zeros(len(anchors), np.uint64)
    for offset in (
        *range(0, anchor_bytes - WORD_BYTES, WORD_BYTES),
        anchor_bytes - WORD_BYTES,
    ):
        keys = (keys ^ keys >> 29 ^ words[anchors + offset]) * _MIX
    return keys.view(np.int64)


def split_passages(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> Passages:
    """Assign each window of the texts ``data[offsets[i]:offsets[i + 1]]`` to one passage of at most ``width`` windows."""
    if len(data) < width:
        return Passages(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
    anchor_changes, anchors = _find_anchor_changes(
        words, len(data) - width + 1, width - anchor_bytes + 1
    )
    keys = _compute_anchor_keys(words, anchors, anchor_bytes)

    # Split runs of windows where the key changes, and where windows start or stop crossing a text boundary.
    has_full_window = np.diff(offsets) >= width
    key_changes = anchor_changes[np.append(True, keys[1:] != keys[:-1])]
    boundaries = np.sort(
        np.concatenate(
            [
                key_changes,
                offsets[:-1][has_full_window],
                offsets[1:][has_full_window] - width + 1,
            ]
        )
    )
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    is_within_text = boundaries[:-1] + width <= offsets[rows + 1]
    rows = rows[is_within_text]
    run_starts = boundaries[:-1][is_within_text]
    run_ends = boundaries[1:][is_within_text]
    anchor_idx = np.searchsorted(anchor_changes, run_starts, side="right") - 1
    has_repeated_anchor = np.searchsorted(anchor_changes, run_ends) - 1 > anchor_idx

    # Split runs that exceed the maximum number of windows per passage, which only happens in periodic text.
    n_parts = -(-(run_ends - run_starts) // width)
    run_idx = np.repeat(np.arange(len(rows)), n_parts)
    starts = run_starts[run_idx] + width * (
        np.arange(len(run_idx)) - (np.cumsum(n_parts) - n_parts)[run_idx]
    )
    sizes = np.minimum(run_ends[run_idx] - starts, width) + width - 1
    return Passages(
        rows[run_idx],
        starts - offsets[rows[run_idx]],
        sizes,
        keys[anchor_idx][run_idx],
        has_repeated_anchor[run_idx],
    )
