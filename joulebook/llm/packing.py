"""Pack tokenised documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is split into as many full sequences as possible, and the remainder is added to a pool. Each further
sequence is filled with the pooled pieces whose total length is closest to its capacity, found by a bitset subset sum.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain, count
from struct import pack
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from joulebook.llm.frames import text_or_empty
from joulebook.llm.vocabularies import ID_BYTES, read_tokenizer
from joulebook.llm.word_encoder import TextEncoder
from joulebook.workers import Batches, slice_batch, map_arrow_partitions

_PIECE_SCHEMA = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
_SEQUENCES_PER_PARTITION = 1 << 32
_TEXT_BYTES_PER_BATCH = 2 << 20
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    ``end_id`` is appended to every document. A task packs its pool whenever it reaches ``pool_tokens`` tokens. A
    sequence with more than ``max_slack`` unused positions is topped up by splitting pieces; if ``max_slack`` is None,
    pooled pieces are never split.
    """

    capacity: int = 2048
    end_id: int = 1
    pool_tokens: int = 1 << 22
    max_slack: int | None = 8


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc: object
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(
            self.doc, self.start + start, len(ids) // ID_BYTES, ids, self.doc_tokens
        )


def solve_subset_sum(
    lengths: Sequence[int], available: Mapping[int, int], target: int
) -> Counter:
    """Return how many pieces of each length to take to get closest to ``target`` without exceeding it.

    ``lengths`` must be sorted in ascending order. Bit s of the bitset is set if some subset sums to s. Longer pieces
    are tried first, which saves the short ones for later sequences.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for index in reversed(range(bisect_right(lengths, target))):
        length = lengths[index]
        remaining = min(available[length], target // length)
        group_size = 1
        # Binary splitting: groups of 1, 2, 4, ... pieces can be combined into any count.
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def pack_pool(pool: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield sequences that start with the longest remaining piece and are filled to minimise slack."""
    by_length = defaultdict(list)
    for piece in pool:
        by_length[piece.length].append(piece)
    lengths = sorted(by_length)
    available = {length: len(pieces) for length, pieces in by_length.items()}
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(
            lengths, available, capacity - longest
        )
        for _ in range(
            min(len(by_length[length]) // n for length, n in pattern.items())
        ):
            yield [by_length[length].pop() for length in pattern.elements()]
        for length in pattern:
            available[length] = len(by_length[length])
            if not available[length]:
                lengths.remove(length)


def _count_sequence_tokens(sequence: Sequence[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def top_up_sequences(
    sequences: Iterable[list[Piece]], settings: PackingSettings
) -> Iterator[list[Piece]]:
    """Fill sequences that exceed ``max_slack`` from the shortest sequences, splitting at most one piece for each."""
    sorted_sequences = sorted(sequences, key=_count_sequence_tokens, reverse=True)
    for sequence in sorted_sequences:
        slack = settings.capacity - _count_sequence_tokens(sequence)
        while (
            settings.max_slack is not None
            and slack > settings.max_slack
            and sorted_sequences[-1] is not sequence
        ):
            piece = sorted_sequences[-1].pop()
            sequence.append(piece.part(0, slack))
            if piece.length > slack:
                sorted_sequences[-1].append(piece.part(slack, piece.length))
            if not sorted_sequences[-1]:
                sorted_sequences.pop()
            slack -= sequence[-1].length
        yield sequence


def pack_documents(
    documents: Iterable[tuple[object, bytes]], settings: PackingSettings
) -> Iterator[list[Piece]]:
    """Pack a stream of (document id, token ids) into sequences, holding only one pool in memory at a time."""
    pool, pooled_tokens = [], 0
    for doc_id, token_ids in documents:
        document = Piece(
            doc_id, 0, len(token_ids) // ID_BYTES, token_ids, len(token_ids) // ID_BYTES
        )
        for start in range(0, document.length, settings.capacity):
            piece = document.part(start, start + settings.capacity)
            if piece.length == settings.capacity:
                yield [piece]
            else:
                pool.append(piece)
                pooled_tokens += piece.length
        if pooled_tokens >= settings.pool_tokens:
            yield from top_up_sequences(pack_pool(pool, settings.capacity), settings)
            pool, pooled_tokens = [], 0
    yield from top_up_sequences(pack_pool(pool, settings.capacity), settings)


def _assign_piece_offsets(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in zip(count(first_sequence_id), sequences):
        offset = 0
        for piece in sequence:
            yield *piece, sequence_id, offset
            offset += piece.length


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings = PackingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and assign every token to exactly one piece of one sequence.

    Returns one row per piece: the document's id, ``start``, ``length``, ``token_ids`` (binary: little-endian 32-bit
    ids), ``doc_tokens``, ``sequence_id`` and ``offset``. A null or empty text produces only the end token, and every
    row is packed regardless of its id. Pieces of equal length are interchangeable and are assigned by row order.

    No shuffle is needed: each partition packs its own sequences, with ids starting at its index times 2**32. A
    retried task therefore replaces whole sequences, and is deterministic if its rows arrive in the same order.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        TextEncoder(read_tokenizer(spark, tokenizer_path))
    )
    texts = docs.select(id_col, text_or_empty(text_col), spark_partition_id()).toDF(
        "id", "text", "partition"
    )
    schema = StructType(
        [
            StructField(id_col, texts.schema["id"].dataType),
            *StructType.fromDDL(_PIECE_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    end_token = pack("<I", settings.end_id)

    def tokenize_batches(batches: Batches) -> Iterator[tuple[int, object, bytes]]:
        for batch in batches:
            for rows in slice_batch(batch, _TEXT_BYTES_PER_BATCH):
                key_columns = (rows[name].to_pylist() for name in ("partition", "id"))
                yield from zip(
                    *key_columns, encoder.value.encode(rows["text"]), strict=True
                )

    def pack_partition(batches: Batches) -> Batches:
        if (first_doc := next(documents := tokenize_batches(batches), None)) is None:
            return
        sequences = pack_documents(
            (
                (doc_id, ids + end_token)
                for _, doc_id, ids in chain([first_doc], documents)
            ),
            settings,
        )
        first_sequence_id = first_doc[0] * _SEQUENCES_PER_PARTITION
        for rows in batched(
            _assign_piece_offsets(sequences, first_sequence_id), _PIECES_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    return map_arrow_partitions(texts, pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingSettings.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into ``token_ids``, with ``n_tokens`` as the unpadded length.

    A sequence is padded to ``capacity`` unless its length is a power of two, which a data loader can batch as is.
    """
    parts = sort_array(collect_list(struct("offset", "token_ids")))["token_ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    token_ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        token_ids, (padded_length * ID_BYTES).cast("int"), lit(pack("<I", pad_id))
    )
    return sequences.select("sequence_id", "n_tokens", padded_ids.alias("token_ids"))
