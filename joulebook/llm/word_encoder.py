"""Encode text to token ids with the tokenizers library, caching the result for each distinct word."""

import re
from collections.abc import Iterator
from functools import cached_property
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from joulebook.llm.vocabularies import WordCache, byte_alphabet

# Latin-1 letters followed by optional punctuation, excluding the apostrophe.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")
_BYTE_TO_CHAR = {byte: code_point for code_point, byte in byte_alphabet().items()}


class TextEncoder:
    """Encodes text using a tokenizer file, without special tokens. Token ids are little-endian 32-bit integers.

    If the vocabulary has an end-of-word suffix, words are encoded separately, cached and concatenated. Otherwise each
    text is passed to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        self._words = WordCache(self._word)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merge(self):
        return self._tokenizer.model.tokenize

    def _in_full(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _merged(self, letters: str) -> bytes:
        byte_chars = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
        )
        ids = [token.id for token in self._merge(byte_chars)]
        return pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _only_lowers_plain_words(self) -> bool:
        """Whether plain words can skip normalization and pre-tokenization, which take twice as long as BPE merging."""
        letters = "".join(filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
        punctuation = "".join(
            char
            for char in map(chr, range(0x41))
            if _PLAIN_WORD_PATTERN.fullmatch(f"a{char}")
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            _PLAIN_WORD_PATTERN.fullmatch(f"a{content}") for content in added_tokens
        ):
            return False
        return self._in_full(letters + punctuation) == self._merged(
            letters.lower()
        ) + self._in_full(punctuation)

    def _word(self, word: str) -> bytes:
        if not (
            match := self._only_lowers_plain_words
            and _PLAIN_WORD_PATTERN.fullmatch(word)
        ):
            return self._in_full(word)
        if (letters := match[1].lower()) == word:
            return self._merged(word)
        return self._words.ids_of(letters) + self._words.ids_of(match[2])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the token ids of each text."""
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return map(self._in_full, texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        return self._words.ids_of_texts(
            word_lists.flatten(), word_lists.offsets.to_numpy()
        )
