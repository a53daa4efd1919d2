"""Byte-pair encoding by dynamic programming over prefixes, with the same ids as merging pair by pair.

A sequence of tokens is a BPE encoding exactly if every two neighbours are compatible: encoding just those two gives
them back. So each prefix of a text has one last token. It is the one among the tokens ending there that is compatible
with the last token of the prefix before it, and the encoding is read off backwards from the end.
"""

import json
import math
import re
import sys
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from tokenizers import Regex, normalizers

from joulebook.llm.frames import text_or_empty, unwrap_rows, wrap
from joulebook.llm.vocabularies import (
    ID_BYTES,
    ID_TYPE,
    WordCache,
    byte_alphabet,
    read_tokenizer,
)
from joulebook.workers import (
    flatten_binary_array,
    slice_batch,
    make_row_udf,
    ship_package,
)

# Pieces, which are encoded apart: contractions, then runs of letters, numbers, other marks or white space.
PIECES = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_TEXT_BYTES_AT_ONCE = 3 << 20
_CACHED_BYTES = 96 << 20
_CACHED_PAIRS = 1 << 18


@cache
def _build_character_classes() -> dict[str, str]:
    """Letters, numbers and white space as ranges, in the Unicode version of the tokenizers library."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = {}
    for name, pattern in (("L", r"\P{L}+"), ("N", r"\P{N}+"), ("S", r"\S+")):
        members = normalizers.Replace(Regex(pattern), "").normalize_str(everything)
        points = np.fromiter(map(ord, members), np.int64)
        runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
        classes[name] = "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
    return classes


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each space or line feed that follows something else than white space. No piece spans that.

    Returns the parts of all texts, and at which part each text starts and ends.
    """
    data, offsets = flatten_binary_array(texts)
    gaps = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last, before_last = data[gaps - 1], data[gaps - 2]
    # In UTF-8, all white space beyond ASCII has one of these as its last byte but one.
    doubtful = (last <= ord(" ")) | (
        (last >= 0x80) & np.isin(before_last, [0x80, 0x81, 0x9A, 0xC2])
    )
    cuts = np.sort(np.concatenate([offsets, gaps[~doubtful]]), kind="stable")
    words = pa.Array.from_buffers(
        pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )
    return words, np.searchsorted(cuts, offsets)


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    options = [
        definition["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += (
        token[name]
        for token in definition["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    options += (
        re.search(r"\s", token["content"]) for token in definition["added_tokens"]
    )
    if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or any(options):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class BytePairCodec:
    """Encoder and decoder for the text of a byte-level tokenizer file. Ids are little-endian 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        _validate_byte_level_bpe(definition)
        ids = definition["model"]["vocab"]
        alphabet = byte_alphabet()
        self._classes = _build_character_classes()
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._spellings = {n: text.encode() for text, n in self._special.items()}
        for text, token in ids.items():
            if token not in self._spellings:
                self._spellings[token] = text.translate(alphabet).encode("latin-1")

        # How each token comes about: the rank of its merge and its two parts. Single bytes have rank -1.
        self._origins = {ids[chr(letter)]: (-1, None, None) for letter in alphabet}
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(definition["model"]["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = ids[parts[0]], ids[parts[1]]
            # A merge whose parts never stand side by side makes a token that no text is encoded to.
            if (
                left in self._origins
                and right in self._origins
                and self.compatible(left, right)
            ):
                self._origins[ids["".join(parts)]] = (rank, left, right)
                self._ranks[left, right] = rank
        self._words = WordCache(self._encode_word, _CACHED_BYTES)

    def compatible(self, left: int, right: int) -> bool:
        """Undo the two tokens' merges, last first, and see whether one across their border would have come sooner."""
        limit = math.inf
        while self._ranks.get((left, right), limit) >= limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                limit, left = left_rank, left_end
            elif right_rank >= 0:
                # Of equal merges the leftmost comes first, so one across the border also wins a tie.
                limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    @cached_property
    def _compatible(self):
        return lru_cache(_CACHED_PAIRS)(self.compatible)

    @cached_property
    def _suffixes(self) -> ahocorasick.Automaton:
        """An automaton that lists, for each prefix of its input, the tokens that are suffixes of it."""
        automaton = ahocorasick.Automaton()
        for token in self._origins:
            automaton.add_word(
                self._spellings[token].decode("latin-1"),
                (token, len(self._spellings[token])),
            )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _split_special(self):
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(self._special, key=len, reverse=True))) or '(?!)'})"
        ).split

    @cached_property
    def _find_pieces(self):
        return re.compile(PIECES.format(**self._classes)).findall

    @cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array(
            [self._spellings.get(n, b"") for n in range(max(self._spellings) + 2)],
            pa.large_binary(),
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        """Store the last token of every prefix, then follow them back from the whole piece."""
        last = [None] * len(piece)
        compatible = self._compatible
        for end, match in self._suffixes.iter(piece.decode("latin-1")):
            if last[end] is None:
                token, size = match
                if size > end or compatible(last[end - size][0], token):
                    last[end] = match
        tokens, end = [], len(piece) - 1
        while end >= 0:
            token, size = last[end]
            tokens.append(token)
            end -= size
        return tokens[::-1]

    def _encode_word(self, word: str) -> bytes:
        if word in self._special:
            return pack("<I", self._special[word])
        parts = self._split_special(word)
        if len(parts) > 1 or len(parts := self._find_pieces(word)) != 1:
            return b"".join(map(self._words.ids_of, parts))
        tokens = self.encode_piece(word.encode())
        return pack(f"<{len(tokens)}I", *tokens)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text. The spelling of a special token becomes that token; none is added."""
        return self._words.ids_of_texts(*_split_words(texts))

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included. Unknown ids are skipped and broken characters replaced."""
        tokens = np.minimum(
            np.frombuffer(ids, ID_TYPE, len(ids) // ID_BYTES),
            len(self._spelling_table) - 1,
        )
        return (
            flatten_binary_array(self._spelling_table.take(tokens))[0]
            .tobytes()
            .decode(errors="replace")
        )


def _get_shared_codec(rows: DataFrame, tokenizer_path: str):
    """One codec per Python worker, whose size the vocabulary fixes."""
    ship_package(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_tokenizer(rows.sparkSession, tokenizer_path))
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` (binary: little-endian 32-bit ids) and ``n_tokens``.

    With ``round_trip``, the same pass also decodes the ids again into ``decoded_text``. A null or empty text has no
    tokens. Rows are encoded on their own, in time linear in their length.
    """
    codec = _get_shared_codec(docs, tokenizer_path)

    @arrow_udf("ids binary, text string")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_batch(
                pa.record_batch({"text": texts}), _TEXT_BYTES_AT_ONCE
            ):
                ids = list(codec.value.encode(rows["text"]))
                decoded = pa.array(
                    [codec.value.decode(own) if round_trip else None for own in ids],
                    pa.string(),
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), decoded], ["ids", "text"]
                )

    # Left deterministic, the call would be repeated inside any Python function that is applied to the ids.
    rows = wrap(
        docs, result=encode_batches.asNondeterministic()(text_or_empty(text_col))
    )
    outputs = {
        "token_ids": col("result.ids"),
        "n_tokens": expr(f"octet_length(result.ids) DIV {ID_BYTES}"),
    }
    return unwrap_rows(
        rows, **outputs, **({"decoded_text": col("result.text")} if round_trip else {})
    )


def decode(
    rows: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, the text of the ids that ``encode`` gives. Null ids give the empty text."""
    codec = _get_shared_codec(rows, tokenizer_path)
    to_text = make_row_udf(
        rows.sparkSession, lambda ids: codec.value.decode(ids or b""), "string"
    )
    return unwrap_rows(wrap(rows, text=to_text(ids_col)), decoded_text=col("text"))
