"""Word shingle sets for a batch of texts, with collision-free shingle ids and hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of non-negative integers as a single integer, without collisions."""
    radix = int(second.max(initial=0)) + 1
    if (int(first.max(initial=0)) + 1) * radix >> 62:
        first = pa.array(first).dictionary_encode().indices.to_numpy()
    return first.astype(np.int64) * radix + second


class ShingleSets:
    """The distinct shingles of ``length`` words in each text, after ASCII-only lowercasing.

    A text with fewer words has one shingle, and a text with no words has none. ``sizes`` holds the size of each set.
    """

    def __init__(self, texts: pa.Array, length: int):
        # Trim first because that allocates a new array, and Arrow misaligns the bytes when it lowercases a slice.
        normalized = pc.ascii_lower(
            pc.ascii_trim_whitespace(
                texts.cast(pa.large_binary()).view(pa.large_string())
            )
        )
        self._words = pc.ascii_split_whitespace(normalized)
        self._length = length
        encoded_words = self._words.flatten().dictionary_encode()
        offsets = self._words.offsets.to_numpy()
        self._vocabulary = encoded_words.dictionary
        # Pad each text with word id 0 so that a short text still forms a full shingle.
        self._padded = np.insert(
            encoded_words.indices.to_numpy() + 1, np.repeat(offsets[1:], length - 1), 0
        )
        counts = np.maximum(np.diff(offsets) - length + 1, 1) * (
            pc.binary_length(normalized).to_numpy() > 0
        )
        starts = _ranges(offsets[:-1] + (length - 1) * np.arange(len(texts)), counts)

        shingles = self._padded[starts]
        for word_offset in range(1, length):
            shingles = _encode_pairs(shingles, self._padded[starts + word_offset])
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        self._origins = np.zeros(shingle_ids.max(initial=0) + 1, np.int64)
        self._origins[shingle_ids] = starts
        packed_keys = np.sort(
            np.repeat(np.arange(len(texts)) << 32, counts) | shingle_ids
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        self._members = packed_keys.astype(np.uint32)
        self.sizes = np.bincount(packed_keys >> 32, minlength=len(texts))
        self._firsts = np.cumsum(self.sizes) - self.sizes

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each text's words, ignoring differences in ASCII case and whitespace."""
        joined = pc.binary_join(self._words, pa.scalar(" ", pa.large_string())).view(
            pa.large_binary()
        )
        return list(map(xxh3_128_digest, joined.to_pylist()))

    def hashes(self) -> np.ndarray:
        """Return the 32-bit shingle hashes of all sets, concatenated. Unlike ids, hashes are stable across batches."""
        if not len(self._members):
            return np.empty(0, np.uint32)
        words = self._vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.append(
            np.uint64(0),
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
        )
        hashes = np.zeros(len(self._origins), np.uint64)
        for word_offset in range(self._length):
            hashes = (
                hashes
                ^ hashes >> 29
                ^ word_hashes[self._padded[self._origins + word_offset]]
            ) * _HASH_MULTIPLIER
        return (hashes >> 32).astype(np.uint32)[self._members]

    @cached_property
    def _marks(self) -> np.ndarray:
        return np.zeros(len(self._origins), np.uint8)

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of set ``index`` with each of ``other_indices``. No set may be empty."""
        shingle_ids = self._members[self._firsts[index] :][: self.sizes[index]]
        sizes = self.sizes[other_indices]
        self._marks[shingle_ids] = 1
        is_shared = self._marks[
            self._members[_ranges(self._firsts[other_indices], sizes)]
        ]
        self._marks[shingle_ids] = 0
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
