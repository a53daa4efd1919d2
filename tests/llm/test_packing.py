import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from joulebook.llm import queries
from joulebook.llm.packing import (
    PackingSettings,
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    pack_sequences,
)
from joulebook.llm.vocabularies import ID_TYPE, WordCache, tokenizer_path
from joulebook.llm.word_encoder import TextEncoder
from joulebook.sources.tables import create_small_df
from tests.llm.corpora import documents, make_edge_case_rows, prose, write_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(library):
    return TextEncoder(library.to_str())


EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "ΟΣ",
    "İ",
    "ß",
    "É",
    "'s",
    "'S",
    "42",
    ".",
    ",",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(max_size=4)
        | st.text("etaoinETÄé", max_size=12)
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, parts):
    [ids] = encoder.encode(pa.array(["".join(parts)]))
    assert (
        np.frombuffer(ids, ID_TYPE).tolist()
        == library.encode("".join(parts), add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=5),
    st.integers(0, 90),
)
def test_subset_sum_finds_largest_total_within_capacity(available, capacity):
    selected = solve_subset_sum(sorted(available), available, capacity)
    totals = (
        np.dot(counts, list(available))
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(available)


def get_packed_lengths(lengths: list[int], **options) -> list[list[int]]:
    sequences = pack_documents(
        ((n, bytes(4 * length)) for n, length in enumerate(lengths)),
        PackingSettings(**options),
    )
    return [[piece.length for piece in sequence] for sequence in sequences]


def test_subset_sum_packs_tighter_than_greedy_longest_first():
    sequences = get_packed_lengths([5, 4, 3, 3, 3, 2], capacity=10, max_slack=None)
    assert sorted(map(sorted, sequences)) == [[2, 3, 5], [3, 3, 4]]


def test_pieces_that_do_not_fit_together_are_split_only_if_allowed():
    assert get_packed_lengths([1100] * 100, max_slack=None) == [[1100]] * 100
    assert list(map(sum, get_packed_lengths([1100] * 100))) == [2048] * 53 + [
        110_000 - 53 * 2048
    ]
    assert (
        sum(map(sum, get_packed_lengths([1100, 4096, 1] * 30, pool_tokens=5000)))
        == 30 * 5197
    )


def test_packs_every_token_exactly_once_into_nearly_full_sequences(
    spark, library, tmp_path
):
    rng = random.Random(0)
    texts = [prose(rng, int(rng.lognormvariate(5, 1))) for _ in range(1200)]
    texts += ["a " * 2047, "a " * 2048, *(text for _, text in make_edge_case_rows())]
    pieces = (
        queries.packed_pieces(spark, write_documents(tmp_path, list(enumerate(texts))))
        .coalesce(1)
        .collect()
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*library.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        doc_pieces = sorted(by_document[doc_id])
        assert [*(piece.start for piece in doc_pieces), len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        assert all(
            (p.ids_crc32, p.doc_tokens)
            == (crc32(ids[p.start : p.start + p.length]), len(ids))
            for p in doc_pieces
        )
    sequence_lengths = []
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) == 2048
    assert (
        sum(length < 2040 for length in sequence_lengths)
        <= spark.sparkContext.defaultParallelism
    )


def test_packs_rows_with_null_or_duplicate_ids(spark):
    path = tokenizer_path(queries.WORD_TOKENIZER)
    pieces = pack_sequences(
        documents(spark, [(None, None), (1, "a b"), (1, "a b")]), path
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (None, 1): 1,
        (1, 3): 2,
    }
    assert pack_sequences(documents(spark, []), path).collect() == []


def test_assembled_sequences_are_padded_unless_length_is_power_of_two(spark):
    placements = [(0, 1, [7, 8]), (0, 0, [6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, ID_TYPE).tobytes())
        for sequence_id, offset, ids in placements
    ]
    pieces_df = create_small_df(
        spark, rows, "sequence_id long, offset long, length long, token_ids binary"
    )
    sequences = sorted(assemble_sequences(pieces_df, capacity=6, pad_id=9).collect())
    assert [np.frombuffer(row.token_ids, ID_TYPE).tolist() for row in sequences] == [
        [6, 7, 8, 9, 9, 9],
        [1, 2, 3, 4],
    ]


def test_word_cache_stays_within_memory_limit():
    max_bytes = 2 << 20
    tracemalloc.start()
    cache = WordCache(str.encode, max_bytes)
    assert all(cache.ids_of(f"wörd{n}") == f"wörd{n}".encode() for n in range(100_000))
    used_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert max_bytes / 2 < used_bytes <= max_bytes
