import json
import random
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from joulebook.llm import bpe, queries
from joulebook.llm.vocabularies import ID_TYPE, byte_alphabet, tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, write_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec(library):
    return bpe.BytePairCodec(library.to_str())


def encode_with_codec(codec: bpe.BytePairCodec, text: str) -> bytes:
    return list(codec.encode(pa.array(["before ", "", text, " after"])))[2]


def encode_with_library(library: Tokenizer, text: str) -> bytes:
    return np.array(
        library.encode(text, add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "'s",
    "'LL",
    "'",
    "12",
    "<|endoftext|>",
    "<|",
    "aaaaa",
    "՘",
]


@settings(max_examples=500, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(max_size=8)
        | st.text("etaoin", max_size=20)
    )
)
def test_encode_matches_library_and_round_trips(library, codec, parts):
    text = "".join(parts)
    assert encode_with_codec(codec, text) == encode_with_library(library, text)
    assert codec.decode(encode_with_codec(codec, text)) == text


def test_encode_matches_library_for_long_runs_and_unicode_planes(library, codec):
    chars = [
        chr(code_point)
        for code_point in range(0, 0x32000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    for text in (
        "a" * 50_001,
        " " * 20_000 + "x" + "\n" * 9999,
        "=-" * 9000,
        "'s ".join(chars),
    ):
        assert encode_with_codec(codec, text) == encode_with_library(library, text)


def test_encode_matches_library_for_mixed_whitespace(library, codec):
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    text = "".join(
        f"a{char}{sep}{char}{sep}{sep}b" for char in whitespace_chars for sep in " \n"
    )
    assert encode_with_codec(codec, text) == encode_with_library(library, text)


def test_decode_matches_library_for_partial_characters_and_unknown_ids(library, codec):
    for ids in np.random.default_rng(0).choice(
        [*range(94, 256), 50256, 50257, 999_999], (300, 6)
    ):
        assert codec.decode(ids.astype(ID_TYPE).tobytes()) == library.decode(
            ids.tolist(), skip_special_tokens=False
        )


@pytest.mark.parametrize("seed", range(5))
def test_encode_matches_library_for_random_merges_with_ties_and_unreachable_tokens(
    library, seed
):
    rng = random.Random(seed)
    config = json.loads(library.to_str())
    vocabulary = {chr(code_point): i for i, code_point in enumerate(byte_alphabet())}
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        if (token := "".join(pair := rng.choices(tokens, k=2))) not in tokens and len(
            token
        ) < 6:
            vocabulary[token] = len(vocabulary)
            tokens.append(token)
            merges.append(pair)
    config["model"].update(vocab=vocabulary, merges=merges)
    tokenizer_json = json.dumps(config | {"added_tokens": []})
    small_codec = bpe.BytePairCodec(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    assert all(
        encode_with_codec(small_codec, text) == encode_with_library(reference, text)
        for text in map("".join, product("ab", repeat=9))
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(
            Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER)).to_str()
        )


def test_token_round_trip_hashes_ids_and_decoded_text_for_edge_cases(
    spark, library, tmp_path
):
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids = encode_with_library(library, text or "")
        expected[
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        ] += 1
    actual_df = queries.token_round_trip(
        spark, write_documents(tmp_path, make_edge_case_rows())
    )
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_empty_input_returns_no_rows(spark):
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_cache_eviction_does_not_change_ids(library, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_BYTES", 500)
    small_cache_codec = bpe.BytePairCodec(library.to_str())
    for text in ("one two, three four", "four five one", "one two, three four"):
        assert encode_with_codec(small_cache_codec, text) == encode_with_library(
            library, text
        )
