import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from joulebook.llm import anchors, collection_bwt, queries
from joulebook.llm.substring_dedup import SubstringDedupSettings, remove_repeats
from joulebook.workers import flatten_binary_array
from tests.llm.corpora import documents, make_edge_case_rows, prose, write_documents


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    """Return a Counter with one (ID, size, removed byte count, removed span count, remaining bytes) entry per row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + width]
        for _, data in texts
        for start in range(len(data) - width + 1)
    )
    results = Counter()
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), int)
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                removed_mask[start : start + width] = 1
        kept_bytes = np.frombuffer(data, np.uint8)[removed_mask == 0].tobytes()
        results[
            doc_id,
            len(data),
            removed_mask.sum(),
            np.sum(np.diff(removed_mask, prepend=0) == 1),
            kept_bytes,
        ] += 1
    return results


@pytest.mark.parametrize("block_records", [7, 64, collection_bwt.BLOCK_RECORDS])
@pytest.mark.parametrize(
    ("alphabet", "limit"), [(b"a", 300), (b"ab", 6), (b"\x00ab\xff", 300)]
)
def test_bwt_matches_naive_suffix_sort(
    tmp_path, monkeypatch, block_records, alphabet, limit
):
    monkeypatch.setattr(collection_bwt, "BLOCK_RECORDS", block_records)
    rng = random.Random(block_records)
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(0, 25))) for _ in range(15)
    ] * 2
    bwt = collection_bwt.build_bwt(
        *flatten_binary_array(pa.array(strings)), limit, tmp_path.as_uri()
    )

    suffixes = sorted(
        (s[start:], -len(s), n, start)
        for n, s in enumerate(strings)
        for start in range(len(s) + 1)
    )
    texts = [suffix[0] for suffix in suffixes]
    assert bwt.preceding.tolist() == [
        strings[n][start - 1] if start else 0 for *_, n, start in suffixes
    ]
    assert bwt.common.tolist() == [
        min(len(commonprefix(pair)), limit) for pair in zip([b"", *texts], texts)
    ]
    assert [suffixes[position][2:] for position in bwt.wholes] == [
        (n, 0) for n in range(len(strings))
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("anchor_bytes", [8, 11, 20])
def test_each_window_belongs_to_one_passage_with_content_defined_key(
    monkeypatch, anchor_bytes
):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 50)
    rng = random.Random(0)
    parts = [
        b"a" * 30,
        b"abc" * 15,
        *(rng.randbytes(rng.randint(1, 30)) for _ in range(5)),
    ]
    texts = [b"".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(60)]
    key_by_window, window_positions = {}, []
    for row, start, size, key, _ in zip(
        *anchors.split_passages(
            *flatten_binary_array(pa.array(texts)), 20, anchor_bytes
        )
    ):
        assert 20 <= size < 40
        for offset in range(start, start + size - 19):
            assert (
                key_by_window.setdefault(texts[row][offset : offset + 20], key) == key
            )
            window_positions.append((row, offset))
    assert window_positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 19)
    ]


def test_dedup_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    passage = rng.randbytes(300).hex()
    original = prose(rng, 300)
    texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        f"[{passage[300:500]}]",
        "x" * 200,
    ]
    texts += [
        "y" * 201,
        "é" * 900,
        f"{original}\n{original[:250]}",
        original.replace("the", "THE", 3),
    ]
    texts += [
        passage[100:250],
        passage[250:400],
        *(prose(rng, 50) + original[:400] for _ in range(20)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(30_000)]
    expected = Counter(
        (*row[:4], sha256(row[4]).hexdigest())
        for row in brute_force_dedup(rows, 200).elements()
    )
    assert (
        Counter(
            map(
                tuple,
                queries.removed_repeats(
                    spark, write_documents(tmp_path, rows)
                ).collect(),
            )
        )
        == expected
    )


def test_splitting_skewed_anchors_and_collections_preserves_results(spread_spark):
    rng = random.Random(2)

    def random_padding() -> str:
        return "".join(rng.choices("abc", k=rng.randint(0, 14)))

    rows = [
        (n, f"{random_padding()}a common short line{random_padding()}")
        for n in range(300)
    ] + [(-1, "ab" * 60), (-2, "z" * 25)]
    actual = remove_repeats(
        documents(spread_spark, rows),
        SubstringDedupSettings(24, collection_bytes=600, crowd=5),
    ).collect()
    assert Counter(
        (*row[:3], len(row.spans), bytes(row.kept_bytes)) for row in actual
    ) == brute_force_dedup(rows, 24)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
