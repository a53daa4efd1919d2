"""Tokenizer file loading, the token id storage format, and a per-word token id cache."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from joulebook.sources import files
from joulebook.workers import flatten_binary_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Token ids are stored in a binary column so a training loader can map them into memory: np.frombuffer(value, ID_TYPE).
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
_CACHED_BYTES = 64 << 20
# Per-entry overhead beyond the key and value objects: its share of the dict's hash table, plus allocator padding.
_CACHE_ENTRY_BYTES = 56


def byte_alphabet() -> dict[int, int]:
    """Map each code point in a byte-level vocabulary file to its byte. Unprintable bytes use code points from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(unprintable, 256))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{folder or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from a URI or a local path on the submitting machine. Executors do not need a copy."""
    return (
        files.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )


class WordCache:
    """Caches the token ids from ``encode_word`` in at most ``max_bytes`` of memory. Cache size does not affect results."""

    def __init__(
        self, encode_word: Callable[[str], bytes], max_bytes: int = _CACHED_BYTES
    ):
        self._encode_word = encode_word
        self._known = {}
        self._free_bytes = max_bytes

    def ids_of(self, word: str) -> bytes:
        if (ids := self._known.get(word)) is None:
            ids = self._encode_word(word)
            # No eviction: the words seen first tend to be the most frequent, so a full cache keeps them.
            if (
                size := getsizeof(word) + getsizeof(ids) + _CACHE_ENTRY_BYTES
            ) <= self._free_bytes:
                self._known[word] = ids
                self._free_bytes -= size
        return ids

    def ids_of_texts(self, words: pa.Array, bounds: np.ndarray) -> Iterator[bytes]:
        """Return the token ids of each text ``words[bounds[i]:bounds[i + 1]]``. Only distinct words become Python objects."""
        dict_array = words.dictionary_encode()
        ids = pa.array(
            list(
                map(self.ids_of, dict_array.dictionary.to_numpy(zero_copy_only=False))
            ),
            pa.large_binary(),
        )
        data, offsets = flatten_binary_array(ids.take(dict_array.indices))
        return (data[start:end].tobytes() for start, end in pairwise(offsets[bounds]))
