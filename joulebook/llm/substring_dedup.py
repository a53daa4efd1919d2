"""Exact substring deduplication (Lee et al., 2022): remove every long byte string that occurs more than once in a corpus.

A corpus is too large, and its documents too long, for a single column-wise Burrows-Wheeler transform (BWT). It is
therefore split into short passages and partitioned by anchor, so all occurrences of a string land in the same small
collection. Tasks build the BWT of each collection and find the repeats from its longest common prefixes.

The BWT is expensive, so it runs only on unresolved passages. A passage with a unique anchor cannot contain a repeat.
Identical passages, detected by a 128-bit digest, are repeats in full; one copy is included for others to match against.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from joulebook.llm.anchors import WORD_BYTES, split_passages
from joulebook.llm.collection_bwt import find_repeated_windows
from joulebook.llm.frames import bytes_or_empty, row_key
from joulebook.operators.joins import salted_lookup_join
from joulebook.operators.ordering import first_per_key
from joulebook.sources import files
from joulebook.sources.workspace import get_shared_folder, store
from joulebook.workers import (
    Batches,
    flatten_binary_array,
    map_arrow_partitions,
    make_row_udf,
)

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept_bytes binary"
_ANCHORS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SubstringDedupSettings:
    """``width`` is the minimum repeat length in bytes. The other settings limit work per task without affecting results.

    A task processes ``collection_bytes`` at a time. A skewed anchor with more than ``crowd`` distinct passages, such as
    one in a very common line, is split: its passages are repartitioned using each full window as its own anchor.
    """

    width: int = 200
    collection_bytes: int = 8 << 20
    crowd: int = 2048

    def __post_init__(self):
        if self.width < WORD_BYTES:
            raise ValueError(f"Repeats must have at least {WORD_BYTES} bytes")


def _schema_with_owner(texts: DataFrame, fields_ddl: str) -> StructType:
    return StructType([texts.schema["owner"], *StructType.fromDDL(fields_ddl)])


def _slices(
    table: pa.Table | pa.RecordBatch, target_bytes: int, starts: np.ndarray
) -> Iterator:
    """Split a table into chunks with about ``target_bytes`` of ``data``, each beginning at a row in ``starts``."""
    lengths = pc.binary_length(table["data"]).to_numpy().astype(np.int64)
    _, first_indices = np.unique(
        (np.cumsum(lengths) - lengths)[starts] // target_bytes, return_index=True
    )
    for start, end in zip(
        starts[first_indices], [*starts[first_indices[1:]], len(table)]
    ):
        yield table.slice(start, end - start)


def _list_passages(batches: Batches, width: int, anchor_bytes: int) -> Batches:
    for batch in batches:
        for chunk in _slices(
            batch,
            _ANCHORS_PER_BATCH * min(width - anchor_bytes + 1, 16),
            np.arange(len(batch)),
        ):
            data, offsets = flatten_binary_array(chunk["data"])
            parts = split_passages(data, offsets, width, anchor_bytes)
            _, first_indices, key_ids, counts = np.unique(
                parts.keys, return_index=True, return_inverse=True, return_counts=True
            )
            passages = _slice_bytes(
                data.tobytes(),
                (offsets[parts.rows] + parts.starts).tolist(),
                parts.sizes.tolist(),
            )
            columns = {
                "owner": chunk["owner"].take(parts.rows),
                "start": parts.starts.astype(np.int32),
                "size": parts.sizes.astype(np.int32),
                "key": parts.keys,
                "digest": pa.array(list(map(xxh3_128_digest, passages)), pa.binary()),
                "shared": parts.recurs | (counts[key_ids] > 1),
                "first": first_indices[key_ids] == np.arange(len(key_ids)),
            }
            yield pa.record_batch(columns)


def _slice_bytes(data: bytes, starts: list[int], sizes: list[int]) -> list[bytes]:
    return [
        data[start : start + size] for start, size in zip(starts, sizes, strict=True)
    ]


def _find_shared_passages(texts: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return the ``owner``, ``start``, ``size``, ``key`` and ``digest`` of passages whose key occurs more than once."""
    schema = _schema_with_owner(
        texts,
        "start int, size int, key long, digest binary, shared boolean, first boolean",
    )
    passages = map_arrow_partitions(
        texts, partial(_list_passages, width=width, anchor_bytes=anchor_bytes), schema
    )
    # Only each key's first passage in a batch needs counting. The rest are known to be shared, so salt them to avoid skew.
    salt = when(col("first"), 0).otherwise(F.hash("owner", "start"))
    counted = passages.withColumn(
        "met", count("*").over(Window.partitionBy("key", salt))
    )
    return counted.where("shared OR met > 1").drop("shared", "first", "met")


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts with zstd before a join. The fast shuffle codec alone would leave them about 50% larger."""
    compress_udf = make_row_udf(
        texts.sparkSession, partial(zstandard.compress, level=1), "binary"
    )
    return texts.select("owner", compress_udf("data").alias("packed"))


def _fetch_unresolved_passages(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Fetch the ``data`` of all distinct passages of keys with a non-duplicated passage. ``crowd`` is the count per key."""
    key_stats = distinct.groupBy("key").agg(
        count("*").alias("crowd"), F.min("copies").alias("fewest")
    )
    to_fetch = salted_lookup_join(
        distinct, key_stats.where("fewest = 1"), ["key"], ["digest"]
    )
    to_fetch = to_fetch.where("crowd IS NOT NULL").groupBy("place.owner")
    to_fetch = to_fetch.agg(
        collect_list(struct("place.start", "size", "key", "digest", "crowd")).alias(
            "places"
        )
    )
    sources = first_per_key(
        _compress_texts(texts).join(to_fetch.hint("merge"), "owner"),
        ["owner"],
        ["owner"],
    )
    slice_udf = make_row_udf(texts.sparkSession, _decompress_and_slice, "array<binary>")
    sliced = sources.withColumn(
        "data", slice_udf("packed", "places.start", "places.size")
    )
    passages = sliced.select(inline(arrays_zip("places", "data")))
    return passages.select(
        "places.key", "places.crowd", col("places.digest").alias("owner"), "data"
    )


def _decompress_and_slice(
    packed: bytes, starts: list[int], sizes: list[int]
) -> list[bytes]:
    return _slice_bytes(zstandard.decompress(packed), starts, sizes)


def _batch_by_key(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``target_bytes``, keeping rows with the same key together."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        keys = table["key"].to_numpy()
        *complete, pending = _slices(
            table, target_bytes, np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        )
        yield from complete
    if pending:
        yield pending


def _trim_unique_windows(
    passages: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Trim leading and trailing windows that a longer anchor proves unique. Returns rows, starts and trimmed passages."""
    data, offsets = flatten_binary_array(passages)
    parts = split_passages(data, offsets, width, max(width - width // 10, WORD_BYTES))
    _, key_ids, counts = np.unique(parts.keys, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(parts.recurs | (counts[key_ids] > 1))
    rows, first_indices, sizes = np.unique(
        parts.rows[shared], return_index=True, return_counts=True
    )
    starts = parts.starts[shared[first_indices]]
    ends = (parts.starts + parts.sizes)[shared[first_indices + sizes - 1]]
    trimmed = _slice_bytes(
        data.tobytes(), (offsets[rows] + starts).tolist(), (ends - starts).tolist()
    )
    return rows, starts, pa.array(trimmed, pa.binary())


def _mark_repeats(
    batches: Batches, settings: SubstringDedupSettings, folder_uri: str
) -> Batches:
    for collection in _batch_by_key(batches, settings.collection_bytes):
        rows, starts, strings = _trim_unique_windows(
            collection["data"].combine_chunks(), settings.width
        )
        if not len(rows):
            continue
        data, offsets = flatten_binary_array(strings)
        is_repeated = find_repeated_windows(data, offsets, settings.width, folder_uri)
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        string_ids = np.searchsorted(offsets, run_starts, side="right") - 1
        shift = starts[string_ids] - offsets[string_ids]
        spans = {
            "start": run_starts + shift,
            "end": run_ends + shift + settings.width - 1,
        }
        owners = collection["owner"].combine_chunks().take(rows[string_ids])
        yield pa.record_batch(
            {"owner": owners}
            | {name: values.astype(np.int32) for name, values in spans.items()}
        )


def _collect_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("owner").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )


def _find_repeated_spans(
    texts: DataFrame, anchor_bytes: int, settings: SubstringDedupSettings
) -> DataFrame:
    """Return possibly overlapping spans (``owner``, ``start``, ``end``) that cover the repeats in the ``data`` column."""
    spark = texts.sparkSession
    passages = store(
        _find_shared_passages(texts, settings.width, anchor_bytes), "passages"
    )
    distinct = passages.groupBy("key", "digest", "size")
    distinct = distinct.agg(
        count("*").alias("copies"), F.min(struct("owner", "start")).alias("place")
    )
    distinct = store(distinct, "distinct-passages")
    repeats = distinct.where("copies > 1").selectExpr(
        "digest AS owner", "0 AS start", "size AS end"
    )

    unresolved = store(_fetch_unresolved_passages(texts, distinct), "open-passages")
    skewed = unresolved.where(col("crowd") > settings.crowd).select("owner", "data")
    if anchor_bytes < settings.width and not skewed.isEmpty():
        repeats = repeats.unionByName(
            _find_repeated_spans(skewed, settings.width, settings)
        )
        unresolved = unresolved.where(col("crowd") <= settings.crowd)

    mark_repeats = partial(
        _mark_repeats,
        settings=settings,
        folder_uri=files.to_uri(spark, get_shared_folder(spark)),
    )
    partitioned = unresolved.repartition("key").sortWithinPartitions("key")
    bwt_repeats = map_arrow_partitions(
        partitioned, mark_repeats, "owner binary, start int, end int"
    )
    passage_spans = store(
        _collect_spans(repeats.unionByName(bwt_repeats)).toDF("digest", "spans"),
        "passage-repeats",
    )

    joined = salted_lookup_join(
        passages.select("owner", "start", "digest"),
        passage_spans,
        ["digest"],
        ["owner", "start"],
    )
    joined = joined.withColumn("span", explode("spans"))
    return joined.selectExpr(
        "owner", "start + span.start AS start", "start + span.end AS end"
    )


def remove_spans(
    packed: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[int, int, list, bytes]:
    """Remove sorted spans from a compressed text, merging overlapping or adjacent ones.

    Returns the original size, the number of bytes removed, the merged spans and the remaining bytes.
    """
    data, merged = zstandard.decompress(packed), []
    for start, end in zip(starts or [], ends or [], strict=True):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    bounds = [0, *(offset for span in merged for offset in span), len(data)]
    kept_bytes = b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return len(data), len(data) - len(kept_bytes), merged, kept_bytes


def remove_repeats(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a window of ``settings.width`` bytes that also occurs elsewhere in the corpus.

    Returns each row's id, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and ``kept_bytes``, which may
    contain partial UTF-8 characters. All occurrences are removed, including overlapping ones, so no tie-breaking is
    needed. Windows never cross document boundaries. Null is treated as empty text. Every row is a separate document
    regardless of its id, so duplicate rows count as repeats. Long texts are searched in full, as many short passages.
    """
    texts = docs.select(
        row_key(id_col, text_col).alias("owner"), bytes_or_empty(text_col).alias("data")
    )
    spans = _collect_spans(
        _find_repeated_spans(texts, max(settings.width // 3, WORD_BYTES), settings)
    )
    remove_udf = make_row_udf(docs.sparkSession, remove_spans, _RESULT_SCHEMA)
    rows = _compress_texts(texts).join(spans.hint("merge"), "owner", "left")
    rows = rows.withColumn("result", remove_udf("packed", "spans.start", "spans.end"))
    return rows.select(col("owner.id").alias(id_col), "result.*")
