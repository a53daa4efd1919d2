"""Test MinHash near-duplicate groups against an all-pairs comparison of shingle sets."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from joulebook.llm import queries, queries_sql
from joulebook.llm.group_linking import components_within_groups
from joulebook.llm.minhash import MinHashSettings, near_duplicate_groups
from joulebook.llm.shingle_sets import ShingleSets
from joulebook.sources.tables import create_small_df
from tests.llm.corpora import documents, make_edge_case_rows, prose

FOUR_WORD_SETTINGS = MinHashSettings(shingle_words=4)


def make_shingles(text: str | None, length: int = 4) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_dedup(rows: list[tuple]) -> Counter:
    sets, labels = [make_shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= 80 * (len(sets[i]) + len(sets[j]) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows, strict=True)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return Counter(
        (
            doc_id,
            len(shingles),
            min_id_by_label.get(label),
            doc_id == min_id_by_label.get(label),
        )
        for (doc_id, _), shingles, label in zip(rows, sets, labels, strict=True)
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"new{rng.random()}"
    return " ".join(words)


@given(
    st.lists(
        st.text("aAbÉé\x00\x1c\xa0  \t\n\x0b", max_size=40), min_size=1, max_size=6
    ),
    st.integers(1, 5),
)
def test_shingle_sets_have_exact_sizes_and_overlaps(texts, length):
    sets = ShingleSets(pa.array(["skipped", *texts])[1:], length)
    expected = [make_shingles(text, length) for text in texts]
    assert sets.sizes.tolist() == list(map(len, expected))
    assert len(sets.hashes()) == sets.sizes.sum()
    for i in (non_empty := np.flatnonzero(sets.sizes)):
        assert sets.overlaps(i, non_empty).tolist() == [
            len(expected[i] & expected[j]) for j in non_empty
        ]


def test_minhashes_are_independent_of_other_texts_in_batch():
    long_text = make_numbered_words(0, 150_000)
    short_text = make_numbered_words(7, 9)
    batch_minhashes = FOUR_WORD_SETTINGS.minima(
        ShingleSets(
            pa.array([make_numbered_words(5, 900), "", long_text, short_text]), 4
        )
    )
    for minhashes, text in zip(
        batch_minhashes[2:], [long_text, short_text], strict=True
    ):
        assert (
            minhashes == FOUR_WORD_SETTINGS.minima(ShingleSets(pa.array([text]), 4))
        ).all()


@pytest.mark.parametrize(
    ("bits", "size", "shift"),
    [(1, 90, 10), (2, 90, 10), (2, 9, 1), (2, 1, 1), (8, 90, 45)],
)
def test_corrected_estimates_are_unbiased_with_binomial_variance(bits, size, shift):
    settings = replace(FOUR_WORD_SETTINGS, bits=bits)
    similarity = (size - shift) / (size + shift)
    texts = [
        make_numbered_words(1000 * pair + offset, 1000 * pair + offset + size + 3)
        for pair in range(600)
        for offset in (0, shift)
    ]
    minhashes = settings.minima(ShingleSets(pa.array(texts), 4))
    signatures = settings.signatures(minhashes)
    band_keys = settings.band_keys(minhashes)
    estimates = [
        settings.estimate(left, right[..., None])
        for left, right in zip(signatures[::2], signatures[1::2])
    ]

    match_prob = similarity + (1 - similarity) / 2**bits
    expected_std = np.sqrt(match_prob * (1 - match_prob) / settings.n_minima) / (
        1 - 0.5**bits
    )
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.008)
    assert np.std(estimates) == pytest.approx(expected_std, rel=0.12)
    assert np.mean(band_keys[::2] == band_keys[1::2]) == pytest.approx(
        similarity**settings.band_rows, abs=0.01
    )


@pytest.mark.parametrize(
    "tiles",
    [{}, {"tile_signatures": 4, "tile_shingles": 600}],
    ids=["one tile", "many tiles"],
)
def test_groups_match_brute_force(spread_spark, tiles):
    rng = random.Random(4)
    base_text = prose(rng, 200)
    texts = [
        base_text.upper(),
        *[base_text] * 20,
        *(edited(rng, base_text, rng.randint(1, 8)) for _ in range(70)),
    ]
    texts += [make_numbered_words(5 * step, 5 * step + 60) for step in range(25)]
    # Sharing 80 of 100 shingles exactly meets the Jaccard threshold; 79 of 100 falls below it.
    texts += [
        make_numbered_words(1000, 1103),
        make_numbered_words(1000, 1083),
        make_numbered_words(2000, 2103),
        make_numbered_words(2000, 2082),
    ]
    texts += [
        "a b",
        "A\n b ",
        "a b c",
        "x x x x",
        "x x x x x x",
        *(prose(rng, 40) for _ in range(30)),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, base_text), *make_edge_case_rows(20_000)]
    actual = near_duplicate_groups(
        documents(spread_spark, rows), replace(FOUR_WORD_SETTINGS, **tiles)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)


def test_large_group_finds_all_components_with_few_comparisons(spread_spark):
    n_comparisons = spread_spark.sparkContext.accumulator(0)

    def make_matcher(members: pa.Table):
        positions = members["place"].to_numpy()

        def find_matches(idx: int, candidates: np.ndarray) -> np.ndarray:
            n_comparisons.add(len(candidates))
            return candidates[abs(positions[candidates] - positions[idx]) <= 1]

        return find_matches

    positions = [0] * 3000 + [1, 2, 3, 4, 10, 11, 20]
    members_df = create_small_df(
        spread_spark, enumerate(positions), "node long, place long"
    )
    group_columns = {
        "group": 7,
        "weight": 1,
        "group_size": len(positions),
        "group_weight": len(positions),
    }
    members_df = members_df.withColumns(
        {name: lit(value) for name, value in group_columns.items()}
    )
    roots = components_within_groups(
        members_df, ["place"], make_matcher, tile_weight=100
    ).collect()
    assert sorted(Counter(row.root for row in roots).values()) == [2, 3004]
    assert n_comparisons.value < 20 * len(positions)


def test_query_and_reference_sql_match_brute_force_on_full_table(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    expected = brute_force_dedup(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))
    )
    assert (
        Counter(map(tuple, queries.minhash_groups(spark, small_dir).collect()))
        == expected
    )
    assert (
        Counter(
            duckdb.from_arrow(table)
            .query("documents", queries_sql.MINHASH_GROUPS)
            .fetchall()
        )
        == expected
    )
    assert not all(is_kept for *_, is_kept in expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
