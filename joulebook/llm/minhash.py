"""Near-duplicate detection with b-bit MinHash (Li and König, 2010), with every match verified on the full shingle sets.

Exact duplicates are collapsed first. Distinct texts that agree on an LSH band share a bucket, where their similarity
is estimated from a few bits of each MinHash value. Texts connected by candidate pairs form a *candidate component*.
Only those texts are then shuffled, once per text rather than once per pair, and compared exactly.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joulebook.llm.frames import bytes_or_empty, row_key
from joulebook.llm.group_linking import components_within_groups
from joulebook.llm.shingle_sets import ShingleSets
from joulebook.operators.joins import salted_lookup_join
from joulebook.operators.ordering import first_per_key
from joulebook.sources.workspace import Scratch, store
from joulebook.workers import (
    Batches,
    flatten_binary_array,
    slice_batch,
    map_arrow_partitions,
)

_SKETCH_SCHEMA = "digest binary, n_shingles long, signature binary, bands array<bigint>"
# Small enough for a batch to stay in the CPU cache across all permutations.
_HASHES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A signature keeps ``bits`` bits of each of ``n_minima`` MinHash values. A pair is compared exactly if it agrees on
    a band of ``band_rows`` values and its estimated similarity is at most ``margin`` standard errors below the
    threshold. With the defaults, the false negative rate is about five per million for pairs exactly at the
    threshold, and negligible above it.

    A task compares two tiles of ``tile_signatures`` signatures, or of ``tile_shingles`` shingles, at a time.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    n_minima: int = 384
    bits: int = 2
    band_rows: int = 7
    margin: float = 5.0
    seed: int = 0
    tile_signatures: int = 1 << 12
    tile_shingles: int = 1 << 18

    def __post_init__(self):
        if self.n_minima % 64:
            raise ValueError(
                "Signatures are packed into words, so the minima must be a multiple of 64"
            )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.n_minima, dtype=np.uint64
            )
            | 1
        )

    def minima(self, sets: ShingleSets) -> np.ndarray:
        """Return each set's minimum hash under each permutation (a multiplication by an odd number)."""
        hashes = sets.hashes()
        set_ids = np.repeat(np.arange(len(sets.sizes), dtype=np.int32), sets.sizes)
        minima = np.full((len(sets.sizes), self.n_minima), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            batch = hashes[start : start + _HASHES_PER_BATCH]
            batch_set_ids = set_ids[start : start + _HASHES_PER_BATCH]
            set_offsets = np.flatnonzero(np.diff(batch_set_ids, prepend=-1))
            permuted = np.empty_like(batch)
            batch_minima = np.empty((self.n_minima, len(set_offsets)), np.uint32)
            for multiplier, row in zip(
                self._multipliers.astype(np.uint32), batch_minima, strict=True
            ):
                np.minimum.reduceat(
                    np.multiply(batch, multiplier, out=permuted), set_offsets, out=row
                )
            minima[batch_set_ids[set_offsets]] = np.minimum(
                minima[batch_set_ids[set_offsets]], batch_minima.T
            )
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key for each LSH band of each set."""
        n_bands = self.n_minima // self.band_rows
        terms = (minima * self._multipliers)[:, : n_bands * self.band_rows]
        return terms.reshape(-1, n_bands, self.band_rows).sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words, with shape (n_sets, bits, n_minima / 64)."""
        # The lowest bits of a product barely depend on the multiplier, so XOR the upper half into them.
        low_bits = (minima ^ minima >> 16).astype(np.uint16)
        return np.stack(
            [
                np.packbits(low_bits >> bit & 1, axis=1).view(np.uint64)
                for bit in range(self.bits)
            ],
            axis=1,
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of a signature to each candidate, correcting for random collisions.

        The last axis of ``candidates`` indexes the sets.
        """
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature[..., None])
        ).sum(axis=0, dtype=np.uint32)
        return 1 - mismatches / (self.n_minima * (1 - 0.5**self.bits))

    @cached_property
    def lowest_estimate(self) -> float:
        collision_prob = 0.5**self.bits
        threshold = self.threshold_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - self.margin * math.sqrt(
            match_prob * (1 - match_prob) / self.n_minima
        ) / (1 - collision_prob)


def _compute_sketches(
    batches: Batches, settings: MinHashSettings, schema: pa.Schema
) -> Batches:
    for rows in (rows for batch in batches for rows in slice_batch(batch)):
        sets = ShingleSets(rows["text"], settings.shingle_words)
        minima = settings.minima(sets)
        signatures = [sig.tobytes() for sig in settings.signatures(minima)]
        bands = list(settings.band_keys(minima))
        yield pa.record_batch(
            [rows["key"], sets.digests(), sets.sizes, signatures, bands], schema=schema
        )


def _make_signature_comparator(
    members: pa.Table, settings: MinHashSettings
) -> Callable:
    words = flatten_binary_array(members["signature"].combine_chunks())[0].view(
        np.uint64
    )
    signatures = np.ascontiguousarray(
        words.reshape(len(members), settings.bits, -1).transpose(1, 2, 0)
    )

    def filter_by_estimate(index: int, candidates: np.ndarray) -> np.ndarray:
        estimates = settings.estimate(
            signatures[..., index], signatures.take(candidates, axis=2)
        )
        return candidates[estimates >= settings.lowest_estimate]

    return filter_by_estimate


def _make_jaccard_comparator(members: pa.Table, settings: MinHashSettings) -> Callable:
    filter_by_estimate = _make_signature_comparator(members, settings)
    sets = ShingleSets(members["text"].combine_chunks(), settings.shingle_words)

    def filter_by_jaccard(index: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates := filter_by_estimate(index, candidates)):
            return candidates
        overlap = sets.overlaps(index, candidates)
        return candidates[
            100 * overlap
            >= settings.threshold_percent
            * (sets.sizes[index] + sets.sizes[candidates] - overlap)
        ]

    return filter_by_jaccard


def _find_candidate_components(
    distinct_sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that shares a bucket with a candidate near-duplicate."""
    entries = distinct_sketches.select("node", explode("bands").alias("group"))
    buckets = entries.groupBy("group").agg(count("node"), bit_xor(xxhash64("node")))
    # Near-duplicates collide in most of their bands, so deduplicate buckets that have the same members.
    shared_buckets = (
        buckets.toDF("group", "group_size", "roll")
        .where("group_size > 1")
        .groupBy("group_size", "roll")
    )
    shared_buckets = store(
        shared_buckets.agg(F.min("group").alias("group")).drop("roll"), "shared-buckets"
    )
    members = salted_lookup_join(
        entries, shared_buckets, ["group"], ["node"], counted_in="group_size"
    ).where("group_size > 1")
    members = members.join(
        distinct_sketches.select("node", "signature").hint("merge"), "node"
    )
    members = store(
        members.withColumns({"weight": lit(1), "group_weight": col("group_size")}),
        "bucket-members",
    )
    make_comparator = partial(_make_signature_comparator, settings=settings)
    return components_within_groups(
        members, ["signature"], make_comparator, settings.tile_signatures
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the ``root`` of each ``node`` that matches another in its candidate component by exact Jaccard similarity."""
    totals = candidates.groupBy("group").agg(
        count("node").alias("group_size"), F.sum("weight").alias("group_weight")
    )
    members = salted_lookup_join(
        candidates, totals, ["group"], ["node"], counted_in="group_size"
    )
    members = store(
        first_per_key(texts.join(members.hint("merge"), "key"), ["key"], ["node"]),
        "neighbourhood-texts",
    )
    make_comparator = partial(_make_jaccard_comparator, settings=settings)
    return components_within_groups(
        members, ["signature", "text"], make_comparator, settings.tile_shingles
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of pairs whose shingle sets meet the Jaccard threshold.

    Returns, for each input row, its id, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept`` (whether the row has that id). Texts without words, including nulls, never match. ``component_id`` is null
    only if all ids in the component are null, and duplicate rows get the same result. Texts are never truncated.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key(id_col, text_col), bytes_or_empty(text_col)).toDF(
        "key", "text"
    )
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_SKETCH_SCHEMA)])
    sketches = map_arrow_partitions(
        texts,
        partial(_compute_sketches, settings=settings, schema=to_arrow_schema(schema)),
        schema,
    )
    sketches = store(
        sketches.withColumn("node", monotonically_increasing_id()), "minhash-sketches"
    )
    exact_groups = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node"), F.min("key.id"), count("node"))
    )
    exact_groups = store(
        exact_groups.toDF("digest", "node", "first_id", "n_copies"), "distinct-texts"
    )
    distinct_sketches = sketches.join(
        exact_groups.select("node").hint("merge"), "node", "left_semi"
    )

    candidate_scratch = Scratch(spark)
    with Scratch(spark):
        candidate_sketches = _find_candidate_components(
            distinct_sketches, settings
        ).join(sketches.hint("merge"), "node")
        candidates = candidate_sketches.selectExpr(
            "root AS group", "node", "key", "n_shingles AS weight", "signature"
        )
        candidates = candidate_scratch.store(candidates, "neighbourhoods")
    node_roots = exact_groups.join(
        _verify_candidates(texts, candidates, settings).hint("merge"), "node", "left"
    )
    node_roots = store(
        node_roots.withColumn("root", coalesce("root", "node")), "text-groups"
    )
    candidate_scratch.release()

    components = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("node").alias("n_texts")
    )
    digest_components = salted_lookup_join(
        node_roots, components, ["root"], ["node"], counted_in="n_texts"
    )
    digest_components = digest_components.select("digest", "n_copies", "component_id")
    rows = salted_lookup_join(
        sketches, digest_components, ["digest"], ["node"], counted_in="n_copies"
    )
    component_id = coalesce("component_id", "key.id")
    result = rows.select(
        "key.id", "n_shingles", component_id, equal_null("key.id", component_id)
    )
    return result.toDF(id_col, "n_shingles", "component_id", "kept")
