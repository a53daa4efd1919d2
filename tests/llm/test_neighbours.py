import numpy as np
import pyarrow.parquet as pq
import pytest

from joulebook.llm import queries
from joulebook.llm.neighbours import (
    CUTOFF_DTYPE,
    CodeSettings,
    Shard,
    build_index,
    search,
)
from joulebook.sources.tables import create_small_df
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>").coalesce(2)
    )


def compute_recall(results: list, vectors: np.ndarray) -> float:
    """Return recall@10, asserting that the scores are exact and correctly ranked."""
    hits = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        hits += [
            true_id in {row.vec_id for row in rows}
            for true_id in np.argsort(distances, kind="stable")[:10]
        ]
    return np.mean(hits)


def test_estimates_are_unbiased_and_error_bounds_prune_most_vectors():
    vectors = np.random.default_rng(0).normal(3, 1, (4001, 48))
    settings = CodeSettings()
    [(estimate, error)] = Shard.encode(
        np.arange(4000), vectors[1:], settings
    ).estimates(vectors[:1], settings)
    exact = np.square(vectors[1:] - vectors[0]).sum(axis=1)
    assert np.mean(np.abs(estimate - exact) <= error) > 0.99
    assert abs(np.mean(estimate - exact)) < 0.05 * error.mean()
    assert np.mean(estimate - error <= np.sort(exact)[9]) < 0.05


def test_shard_search_applies_cutoff_and_skips_distant_queries():
    vectors = np.array([[1.0, 0], [0, 1], [0, -1], [-1, 0], [0.5, 0]])
    settings = CodeSettings()
    shard = Shard.encode(np.arange(5), vectors, settings)
    cutoffs = np.array([(1.0, 2), (50.0, 9)], CUTOFF_DTYPE)
    [(query_ids, ids, distances)] = shard.search(
        np.array([7, 8]), np.array([[0.0, 0], [100, 0]]), cutoffs, 10, settings
    )
    assert (set(query_ids), list(ids), list(distances)) == ({7}, [4, 0, 1], [0.5, 1, 1])


def test_query_finds_true_nearest_neighbours(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    results = queries.nearest_embeddings(spark, data_dir).collect()
    assert compute_recall(results, np.array(table["embedding"].to_pylist())) >= 0.98


def test_multi_shard_search_with_clustered_and_duplicate_vectors(spread_spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 20))[rng.integers(12, size=3000)] * 5 + rng.normal(
        size=(3000, 20)
    )
    vectors[::3] = vectors[0]
    df = embeddings(spread_spark, enumerate(vectors.tolist()))
    settings = CodeSettings(block_values=9000)
    results = search(
        build_index(df, settings), df.where("vec_id % 100 = 0"), settings=settings
    ).collect()
    assert compute_recall(results, vectors) >= 0.98
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [np.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    df = embeddings(spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)])
    assert sorted(search(build_index(df), df).collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 4.0),
    ]


def test_empty_index_returns_no_rows(spark):
    assert (
        search(
            build_index(embeddings(spark, [])), embeddings(spark, [(1, [1.0])])
        ).collect()
        == []
    )
