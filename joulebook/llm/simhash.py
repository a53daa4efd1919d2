"""Near-duplicate detection with SimHash (Charikar, 2002), using exact Hamming distance search over pairs of tiles.

The Hamming distance between two fingerprints is at least the difference between their popcounts. Distinct fingerprints
are therefore partitioned into tiles by popcount, and only tiles with popcounts within the radius are compared. Within
a tile pair, the same bound is applied to the four 16-bit quarters, pruning all but about one comparison in twelve.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from joulebook.functions.numbers import constant
from joulebook.llm.components import DisjointSets, connected_components
from joulebook.llm.frames import bytes_or_empty, row_key, unwrap_rows, wrap
from joulebook.operators.joins import salted_lookup_join
from joulebook.operators.ordering import first_per_key
from joulebook.sources.workspace import store
from joulebook.workers import Batches, map_arrow_partitions, make_row_udf

FINGERPRINT_BITS = 64
HASH_SEED = 42
TILE_SIZE = 1 << 16
_SHINGLES_PER_BATCH = (1 << 16) - 1
_COMPARISONS_PER_BATCH = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the word shingles.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8")[0])


def _quarter_popcounts(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of per-quarter popcounts, and each fingerprint's index into them."""
    packed, bucket_ids = np.unique(
        np.bitwise_count(tile.view(np.uint16)).view(np.uint32), return_inverse=True
    )
    return packed.view(np.int8).reshape(-1, 4), bucket_ids


def link_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the pairs within ``radius`` across two tiles, with at most one edge per fingerprint."""
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_ids, right_ids = np.split(node_ids, [len(left)])
    (left_counts, left_buckets), (right_counts, right_buckets) = _quarter_popcounts(
        left
    ), _quarter_popcounts(right)
    union_find = DisjointSets(len(nodes))
    for bucket, counts in enumerate(left_counts):
        within_radius = np.abs(right_counts - counts).sum(axis=1) <= radius
        rows = np.flatnonzero(left_buckets == bucket)
        columns = np.flatnonzero(within_radius[right_buckets])
        if not len(columns):
            continue
        candidates = right[columns]
        step = max(1, _COMPARISONS_PER_BATCH // len(columns))
        for start in range(0, len(rows), step):
            distances = np.bitwise_count(
                left[rows[start : start + step], None] ^ candidates
            )
            row, column = np.divmod(np.flatnonzero(distances <= radius), len(columns))
            if len(row):
                union_find.link(left_ids[rows[start + row]], right_ids[columns[column]])
    roots = nodes[union_find.roots()]
    return nodes[nodes != roots], roots[nodes != roots]


def _link_tile_pairs(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"], strict=True):
            a, b = link_tiles(
                *(tile.values.to_numpy().view(np.uint64) for tile in pair), radius
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def close_links(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all distinct ``fingerprint`` values within Hamming distance ``radius``.

    A popcount with more than ``tile_size`` fingerprints is hash-partitioned into several tiles of about that size.
    """
    popcounts = fingerprints.select(
        "fingerprint", bit_count("fingerprint").alias("ones")
    )
    sizes = dict(popcounts.groupBy("ones").count().collect())
    n_tiles = [
        -(-sizes.get(popcount, 0) // tile_size)
        for popcount in range(FINGERPRINT_BITS + 1)
    ]
    tile_count = partial(get, constant(n_tiles, "array<int>"))
    tiles = popcounts.groupBy(
        "ones", pmod(F.hash("fingerprint"), tile_count(col("ones"))).alias("part")
    )
    tiles = store(tiles.agg(collect_list("fingerprint").alias("members")), "tiles")

    # Pair tiles by key first, so the fingerprint arrays are shuffled only for the pairs that are compared.
    ones_range = sequence("ones", least(col("ones") + radius, lit(FINGERPRINT_BITS)))
    pairs = tiles.select("ones", "part", explode(ones_range).alias("other_ones")).where(
        tile_count(col("other_ones")) > 0
    )
    first_part = when(col("other_ones") == col("ones"), col("part")).otherwise(0)
    pairs = pairs.withColumn(
        "other_part", explode(sequence(first_part, tile_count(col("other_ones")) - 1))
    )
    for side, join_keys in (
        ("left", ["ones", "part"]),
        ("right", ["other_ones", "other_part"]),
    ):
        pairs = pairs.repartition(max(sum(n_tiles), 1), *join_keys).join(
            tiles.toDF(*join_keys, side).hint("merge"), join_keys
        )
    return map_arrow_partitions(
        pairs.select("left", "right"),
        partial(_link_tile_pairs, radius=radius),
        "a long, b long",
    )


def _classes(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    tile_size: int,
    id_col: str,
    text_col: str,
) -> tuple:
    """Return three DataFrames mapping row ``key`` to ``fingerprint``, fingerprint to ``root``, and root to ``first`` key."""
    simhash_udf = make_row_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    hashes = docs.select(
        row_key(id_col, text_col).alias("key"),
        simhash_udf(bytes_or_empty(text_col)).alias("fingerprint"),
    )
    hashes = store(hashes, "fingerprints")
    min_key = F.min(struct(col("key.id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    distinct = store(
        hashes.groupBy("fingerprint").agg(min_key), "distinct-fingerprints"
    )

    # Materialize the edges: two Python steps in one task would double an executor's workers for all later jobs.
    edges = store(close_links(distinct, radius, tile_size), "close-links")
    roots = connected_components(edges).toDF("fingerprint", "root")
    components = distinct.join(roots.hint("merge"), "fingerprint", "left")
    components = store(
        components.withColumn("root", coalesce("root", "fingerprint")),
        "fingerprint-groups",
    )
    return (
        hashes,
        components,
        components.groupBy("root").agg(F.min("first")["key"].alias("first")),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tile_size: int = TILE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group. Null texts and texts
    with no words have fingerprint 0 and are linked like any other. ``component_id`` is null only if every id in the
    group is null. Fingerprints are deduplicated first, so exact duplicates add no comparisons. Long texts are never
    truncated.
    """
    hashes, components, canonical_keys = _classes(
        docs, shingle_words, radius, tile_size, id_col, text_col
    )
    labeled = salted_lookup_join(
        components.drop("first"), canonical_keys, ["root"], ["fingerprint"]
    )
    rows = salted_lookup_join(hashes, labeled.drop("root"), ["fingerprint"], ["key"])
    return rows.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tile_size: int = TILE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row from each of the ``near_duplicate_groups``: the one with the smallest id.

    Ties are broken by a digest of the text, then by the other columns cast to strings.
    """
    *_, canonical_keys = _classes(
        docs, shingle_words, radius, tile_size, id_col, text_col
    )
    keys = canonical_keys.select(col("first").alias("key")).hint("merge")
    canonical_rows = wrap(docs, key=row_key(id_col, text_col)).join(
        keys, "key", "left_semi"
    )
    return unwrap_rows(
        first_per_key(
            canonical_rows, ["key"], [col("row").dropFields(text_col).cast("string")]
        )
    )
