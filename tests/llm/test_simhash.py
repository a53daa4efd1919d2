import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from joulebook.llm import queries, simhash
from joulebook.llm.components import connected_components
from joulebook.sources.tables import create_small_df
from tests.llm.corpora import documents, make_edge_case_rows, prose, write_documents


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def cluster_by_hamming_distance(fingerprints: set[int]) -> set[frozenset]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= 4
        ),
    )


def make_chained_fingerprints() -> list[int]:
    """Generate fingerprint chains with steps of 1-6 bits, a dense Hamming ball, and both popcount extremes."""
    rng = random.Random(0)
    fingerprints = {0, 15, 511, 2**64 - 1, 2**64 - 16}
    for value in (rng.getrandbits(64) for _ in range(20)):
        for _ in range(25):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    fingerprints |= {
        value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(250)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_fingerprints_and_clusters_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    original = prose(rng, 600)
    texts = (
        [prose(rng, 30) for _ in range(20)]
        + [original] * 20
        + ["one", "ONE", "two words", "a a a a a b"]
    )
    texts += [f"{original} Changed {n}" for n in range(15)]
    rows = [*enumerate(texts), *make_edge_case_rows(70_000)]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = Counter()
    for cluster in cluster_by_hamming_distance(
        {value for _, value in doc_fingerprints}
    ):
        members = [member for member in doc_fingerprints if member[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members
        )
    assert (
        Counter(
            map(
                tuple,
                queries.simhash_groups(
                    spark, write_documents(tmp_path, rows)
                ).collect(),
            )
        )
        == expected
    )
    assert len({value for _, value, min_doc_id in expected if min_doc_id == 20}) > 1


@pytest.mark.parametrize("tile_size", [40, simhash.TILE_SIZE])
def test_tiling_preserves_connected_components(spark, tile_size):
    fingerprints = make_chained_fingerprints()
    edges = simhash.close_links(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), 4, tile_size
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(set(fingerprints))


def test_dense_cluster_emits_only_spanning_tree_edges():
    fingerprints = np.array([1 << bit for bit in range(64)], np.uint64)
    assert len(simhash.link_tiles(fingerprints, fingerprints, 4)[0]) == 63


def test_connected_components_merge_long_chains_and_stars_across_partitions(
    spread_spark,
):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(-1, -2), (-2, -1), (-7, -7)]
    )
    random.Random(0).shuffle(edges)
    labels = connected_components(
        create_small_df(spread_spark, edges, "a long, b long"), links_per_task=10
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert (len(labels), len({root for _, root in labels})) == (len(nodes), 4)
    assert find_connected_components(nodes, labels) == find_connected_components(
        nodes, edges
    )


def test_dedup_keeps_one_full_row_per_cluster(spark):
    rows = [
        (3, "same text"),
        (2, "Same  text"),
        (2, "Same  text"),
        (None, "same text"),
        (None, "alone"),
    ]
    docs_df = documents(spark, [*rows, (8, None), (9, "")])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(2, "Same  text"), (None, "alone"), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_dedup_breaks_id_and_text_ties_on_remaining_columns(spark):
    rows = [
        (1, "the same words in both", source) for source in ("web", "books", "news")
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string, source string")
    assert [row.source for row in simhash.drop_near_duplicates(docs_df).collect()] == [
        "books"
    ]
