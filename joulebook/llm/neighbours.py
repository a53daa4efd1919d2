"""Nearest-neighbour search using randomly rotated one-bit quantisation (Gao and Long, 2024).

Each vector is centred and randomly rotated, and the signs of its coordinates form its binary code. With two scalars
per vector, the code gives an unbiased estimate of any inner product and a bound on its error. The exact distance is
computed only for vectors that this bound cannot rule out of the top k.

Vectors are sharded by coarse centroid. A query first probes its nearest shard, which sets a *cutoff*: its k-th
smallest distance. The other shards are probed in rounds of increasing size, and return only results that improve on
the current cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    count,
    dense_rank,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from joulebook.operators.joins import lookup_join
from joulebook.operators.sampling import sample_exactly
from joulebook.sources.workspace import store
from joulebook.workers import Batches, map_arrow_partitions, ship_package

QUERY_BITS = 5
# A cutoff is a distance plus a tie-breaker id: at an equal distance, only smaller ids qualify.
CUTOFF_DTYPE = np.dtype([("score", "<f8"), ("id", "<i8")])
_SAMPLES_PER_CENTROID = 16
_KMEANS_ITERATIONS = 4
_SHARDS_PER_TASK = 16
_PROBE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class CodeSettings:
    """Settings for vector quantisation and search.

    A code has one bit per dimension, and at least ``min_bits`` bits. ``confidence`` is the width of the error bound
    in standard deviations. Each index shard and each query block holds about ``block_values`` vector components. The
    coarse centroids are fitted on a sample of at most ``sample_values`` components, and only guide the search.
    """

    min_bits: int = 256
    confidence: float = 3.0
    block_values: int = 1 << 19
    sample_values: int = 1 << 21
    seed: int = 0


@lru_cache(maxsize=4)
def _build_rotation_matrix(size: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a matrix with orthonormal rows that rotates a vector zero-padded to a multiple of 64 dimensions."""
    n_bits = -(-max(size, min_bits) // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((n_bits, size)))[
        0
    ].T


def _normalize_residuals(
    vectors: np.ndarray, centroid: np.ndarray, settings: CodeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised, rotated residuals from the centroid, and their original norms."""
    residuals = vectors - centroid
    norms = np.linalg.norm(residuals, axis=1)
    unit_vectors = residuals / np.where(norms > 0, norms, 1)[:, None]
    return (
        unit_vectors
        @ _build_rotation_matrix(len(centroid), settings.min_bits, settings.seed),
        norms,
    )


@dataclass(frozen=True)
class Shard:
    """Quantised vectors, sorted by id. ``codes`` has one row per 64-bit word and one column per vector.

    ``norms`` holds distances from the centroid, and ``alignments`` the cosine similarity of each residual to its code.
    """

    ids: np.ndarray
    centre: np.ndarray
    codes: np.ndarray
    norms: np.ndarray
    alignments: np.ndarray
    vectors: np.ndarray

    @classmethod
    def encode(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: CodeSettings
    ) -> "Shard":
        centroid = vectors.mean(axis=0)
        rotated, norms = _normalize_residuals(vectors, centroid, settings)
        alignments = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]), 1
        )
        return cls(
            ids,
            centroid,
            np.packbits(rotated > 0, axis=1).view(np.uint64).T,
            norms,
            alignments,
            vectors,
        )

    @classmethod
    def from_row(cls, row: dict) -> "Shard":
        ids = np.frombuffer(row["ids"], np.int64)
        codes = np.frombuffer(row["codes"], np.uint64).reshape(-1, len(ids))
        centroid, norms, alignments = (
            np.frombuffer(row[name]) for name in ("centre", "norms", "alignments")
        )
        return cls(
            ids,
            centroid,
            codes,
            norms,
            alignments,
            np.frombuffer(row["vectors"]).reshape(len(ids), -1),
        )

    def estimates(self, queries: np.ndarray, settings: CodeSettings):
        """For each query, yield the estimated squared distances to all vectors and their error bounds."""
        n_bits = 64 * len(self.codes)
        popcounts = np.bitwise_count(self.codes).sum(axis=0, dtype=np.int64)
        cosine_error = settings.confidence * np.sqrt(
            np.maximum(self.alignments**-2 - 1, 0) / (n_bits - 1)
        )
        bit_planes = np.arange(QUERY_BITS)[:, None]
        for rotated, norm in zip(
            *_normalize_residuals(queries, self.centre, settings), strict=True
        ):
            # Quantise the query to a few bits per coordinate, so its dot product with a code needs only popcounts.
            low = rotated.min()
            step = np.ptp(rotated) / (2**QUERY_BITS - 1) or 1.0
            levels = np.rint((rotated - low) / step).astype(np.int64)
            packed = np.packbits((levels >> bit_planes) & 1, axis=1).view(np.uint64)
            plane_counts = np.bitwise_count(packed[:, :, None] & self.codes).sum(
                axis=1, dtype=np.int64
            )
            dot_products = low * popcounts + step * (plane_counts << bit_planes).sum(
                axis=0
            )
            cosines = (
                (2 * dot_products - low * n_bits - step * levels.sum())
                / np.sqrt(n_bits)
                / self.alignments
            )
            scale = 2 * norm * self.norms
            yield norm**2 + self.norms**2 - scale * cosines, scale * cosine_error

    def _distances(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(self.vectors[indices] - query).sum(axis=1))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        cutoffs: np.ndarray,
        k: int,
        settings: CodeSettings,
    ):
        """Yield (query ids, neighbour ids, exact distances) for each query's top ``k`` within its cutoff.

        Vectors with the query's own id are excluded.
        """
        radii = cutoffs["score"] * (1 + 1e-9)
        in_range = np.flatnonzero(
            np.linalg.norm(queries - self.centre, axis=1)
            <= radii + self.norms.max() * (1 + 1e-9)
        )
        for query_idx, (estimate, error) in zip(
            in_range, self.estimates(queries[in_range], settings), strict=True
        ):
            query = queries[query_idx]
            cutoff = cutoffs[query_idx]
            candidates = np.flatnonzero(
                (self.ids != query_ids[query_idx])
                & (estimate - error <= radii[query_idx] ** 2)
            )
            if len(candidates) > k:
                approx_top_k = candidates[np.argpartition(estimate[candidates], k)[:k]]
                upper_bound = self._distances(query, approx_top_k).max() ** 2 * (
                    1 + 1e-9
                )
                candidates = np.union1d(
                    approx_top_k,
                    candidates[(estimate - error)[candidates] <= upper_bound],
                )
            distances = self._distances(query, candidates)
            nearest = np.argsort(distances, kind="stable")[:k]
            ids = self.ids[candidates[nearest]]
            distances = distances[nearest]
            within_cutoff = (distances < cutoff["score"]) | (
                (distances == cutoff["score"]) & (ids < cutoff["id"])
            )
            yield np.full(within_cutoff.sum(), query_ids[query_idx]), ids[
                within_cutoff
            ], distances[within_cutoff]


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("id")
    return block["id"].to_numpy(), block[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(block), -1)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    ship_package(df.sparkSession)
    vectors = df.select(
        col(id_col).cast("long"), col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    vectors = vectors.where("id IS NOT NULL").withColumn(
        "size", F.size("vector").cast("long")
    )
    # NaN sorts above infinity, so the min and max are enough to check that all components are finite.
    min_value = array_min("vector")
    max_value = array_max("vector")
    has_no_nulls = F.size(array_compact("vector")) == col("size")
    return vectors.where(
        has_no_nulls
        & (min_value > -np.inf)
        & (max_value < np.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def _group_into_blocks(
    vectors: DataFrame, keys: Sequence[str], settings: CodeSettings
) -> GroupedData:
    """Group vectors by ``keys`` and a hash of the id, which also spreads duplicate vectors across blocks."""
    block_counts = vectors.groupBy(*keys).agg(
        ceil(F.sum("size") / settings.block_values).alias("n_blocks")
    )
    bucketed = lookup_join(vectors, block_counts, keys, ["id"]).withColumn(
        "block", pmod(xxhash64("id"), "n_blocks")
    )
    return bucketed.drop("n_blocks").groupBy(*keys, "block")


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_centroids(
    vectors: DataFrame, settings: CodeSettings
) -> dict[int, dict[int, np.ndarray]]:
    """Fit about one k-means centroid per shard, keyed by vector dimension and then by 1-based cell id."""
    n_vectors, n_values, max_size = vectors.agg(
        count("id"), F.sum("size"), F.max("size")
    ).first()
    if not n_vectors or n_values <= settings.block_values:
        return {}
    n_samples = min(
        _SAMPLES_PER_CENTROID * -(-n_values // settings.block_values),
        settings.sample_values // max_size + 1,
    )
    sample = sample_exactly(vectors, n_samples, "id", settings.seed).toArrow()
    centroids_by_size = {}
    for size in set(sample["size"].to_pylist()):
        _, points = _unpack_block(sample.filter(sample["size"].to_numpy() == size))
        centroids = points[::_SAMPLES_PER_CENTROID]
        for _ in range(_KMEANS_ITERATIONS):
            cells = _find_nearest_centroids(points, centroids)
            centroids = np.array(
                [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
            )
        centroids_by_size[size] = dict(enumerate(centroids, 1))
    return centroids_by_size


def _assign_cell(
    spark: SparkSession, centroids_by_size: Mapping[int, Mapping[int, np.ndarray]]
) -> Column:
    """Return the cell id of each vector's nearest centroid, or 0 if there are no centroids of its dimension."""
    if not centroids_by_size:
        return lit(0).cast("long")
    tables = {
        size: (np.array([*by_cell]), np.array([*by_cell.values()]))
        for size, by_cell in centroids_by_size.items()
    }

    @arrow_udf("long")
    def nearest_cell(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        cells = np.zeros(len(vectors), np.int64)
        for size, (cell_ids, centroids) in tables.items():
            points = (
                vectors.filter(sizes == size).flatten().to_numpy().reshape(-1, size)
            )
            cells[sizes == size] = cell_ids[_find_nearest_centroids(points, centroids)]
        return pa.array(cells)

    return nearest_cell("vector")


def build_index(
    df: DataFrame,
    settings: CodeSettings = CodeSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantise all valid vectors into an index with one row per ``Shard``, keyed by ``size``, ``cell`` and ``block``.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros, or has a null or non-finite value.
    """

    def encode_block(block: pa.Table) -> pa.Table:
        arrays = {
            name: [values.tobytes()]
            for name, values in vars(
                Shard.encode(*_unpack_block(block), settings)
            ).items()
        }
        return pa.table(
            {name: block[name][:1] for name in ("size", "cell", "block")} | arrays
        )

    vectors = _filter_valid_vectors(df, id_col, vector_col)
    with_cells = vectors.withColumn(
        "cell", _assign_cell(df.sparkSession, _fit_centroids(vectors, settings))
    )
    schema = ", ".join(
        [
            "size long, cell long, block long",
            *(f"{field.name} binary" for field in fields(Shard)),
        ]
    )
    return _group_into_blocks(with_cells, ["size", "cell"], settings).applyInArrow(
        encode_block, schema
    )


def _build_query_blocks(
    queries: DataFrame, top_k: DataFrame | None, k: int, settings: CodeSettings
) -> DataFrame:
    """Pack queries into blocks by ``size`` and ``cell``, with their cutoffs from the current ``top_k`` neighbours."""

    def pack_block(block: pa.Table) -> pa.Table:
        (ids, vectors), cutoffs = _unpack_block(block := block.sort_by("id")), np.zeros(
            len(block), CUTOFF_DTYPE
        )
        cutoffs["score"], cutoffs["id"] = block["bar"].fill_null(np.inf), block[
            "bar_id"
        ].fill_null(2**63 - 1)
        arrays = {
            "query_ids": [ids.tobytes()],
            "queries": [vectors.tobytes()],
            "bars": [cutoffs.tobytes()],
        }
        return pa.table({name: block[name][:1] for name in ("size", "cell")} | arrays)

    if top_k is None:
        with_cutoffs = queries.selectExpr(
            "*", "double(NULL) AS bar", "bigint(NULL) AS bar_id"
        )
    else:
        cutoffs = top_k.where(col("rank") == k).selectExpr(
            "query_id AS id", "score AS bar", "id AS bar_id"
        )
        with_cutoffs = queries.join(cutoffs.hint("merge"), "id", "left")
    schema = "size long, cell long, query_ids binary, queries binary, bars binary"
    return _group_into_blocks(with_cutoffs, ["size", "cell"], settings).applyInArrow(
        pack_block, schema
    )


def _search_blocks(batches: Batches, k: int, settings: CodeSettings) -> Batches:
    for batch in batches:
        for row_idx in range(len(batch)):
            [row] = batch.slice(row_idx, 1).to_pylist()
            query_ids = np.frombuffer(row["query_ids"], np.int64)
            cutoffs = np.frombuffer(row["bars"], CUTOFF_DTYPE)
            queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
            if results := list(
                Shard.from_row(row).search(query_ids, queries, cutoffs, k, settings)
            ):
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*results, strict=True))),
                    ["query_id", "id", "score"],
                )


def _update_top_k(
    top_k: DataFrame | None, probes: DataFrame, k: int, settings: CodeSettings
) -> DataFrame:
    """Search each (query block, shard) pair in ``probes``, merge the results into ``top_k`` and recompute ``rank``."""
    search_blocks = partial(_search_blocks, k=k, settings=settings)
    candidates = map_arrow_partitions(
        probes, search_blocks, "query_id long, id long, score double"
    )
    candidates = candidates if top_k is None else candidates.union(top_k.drop("rank"))
    window = Window.partitionBy("query_id").orderBy("score", "id")
    nearest = candidates.withColumn("place", dense_rank().over(window)).where(
        col("place") <= k
    )
    nearest = nearest.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    return store(nearest.withColumn("rank", row_number().over(window)), "neighbours")


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: CodeSettings = CodeSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in an index that was built with the same settings.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's id and ``score``, the exact Euclidean distance in double
    precision. Ties are broken by the smaller id. A query is compared only with vectors of the same dimension, and
    never with its own id. Invalid queries produce no rows. If ids are not unique, each pair of ids appears once, with
    the smallest distance found.
    """
    spark = queries.sparkSession
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col)
    index, top_k = store(index, "vector-index"), None
    # Take one shard per fitted cell. The sample size bounds the number of cells, so the collect stays small.
    first_shards = index.where("cell > 0 AND block = 0")
    centroids_by_size = {}
    for size, cell, centroid in sorted(
        first_shards.select("size", "cell", "centre").collect()
    ):
        centroids_by_size.setdefault(size, {})[cell] = np.frombuffer(centroid)
    if centroids_by_size:
        blocks = _build_query_blocks(
            valid_queries.withColumn("cell", _assign_cell(spark, centroids_by_size)),
            None,
            k,
            settings,
        )
        blocks = blocks.repartition(
            spark.sparkContext.defaultParallelism, "size", "cell"
        )
        top_k = _update_top_k(
            None, blocks.join(first_shards.hint("merge"), ["size", "cell"]), k, settings
        )

    n_shards, start = max(index.count(), 1), 0
    index = index.withColumn(
        "turn", pmod(xxhash64("size", "cell", "block"), lit(n_shards))
    ).drop("cell")
    while start < n_shards:
        end = min(max(start, 1) * _PROBE_GROWTH_FACTOR, n_shards)
        n_tasks = min(
            max(
                (end - start) // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
            ),
            end - start,
        )
        # Shards are most of the data, so they are shuffled only once. Query blocks are replicated to every task.
        shards = index.where(col("turn").between(start, end - 1)).withColumn(
            "task", expr(f"int(turn % {n_tasks})")
        )
        blocks = _build_query_blocks(
            valid_queries.withColumn("cell", _assign_cell(spark, {})),
            top_k,
            k,
            settings,
        )
        blocks = blocks.withColumn("task", expr(f"explode(sequence(0, {n_tasks - 1}))"))
        probes = blocks.repartition(4 * n_tasks, "size", "task").join(
            shards.hint("merge"), ["size", "task"]
        )
        top_k = _update_top_k(top_k, probes, k, settings)
        start = end
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")
