"""Repair chat logs at minimum edit cost, so that user and assistant turns alternate after an optional system turn.

Turns are globally sorted and split into *chunks* of consecutive turns from one conversation. Most chunks hold a
complete conversation. The rest exchange one byte per turn and a few integers per chunk to resolve each chunk's entry
state and the cost vector that follows it. Every chunk is then repaired independently.
"""

from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    spark_partition_id,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from joulebook.functions.numbers import constant
from joulebook.llm import role_edits
from joulebook.llm.frames import text_or_empty
from joulebook.llm.min_plus import normalize_costs
from joulebook.llm.rank_convergence import CHUNKS_PER_TASK, propagate_in_chunks
from joulebook.llm.role_edits import (
    BLANK,
    DUPLICATE,
    ROLE_NAMES,
    START,
    TRUNCATED,
    EditCosts,
    decode_fault,
    decode_role,
)
from joulebook.operators.joins import null_safe_join, salted_lookup_join
from joulebook.operators.ordering import with_row_number
from joulebook.sources.workspace import store
from joulebook.workers import (
    Batches,
    flatten_binary_array,
    slice_batch,
    map_arrow_partitions,
)

CHUNK_TURNS = 4096
REPAIR_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_CHUNK_BYTES = 4 << 20
_CODES_PER_BATCH = 1 << 16
_SUMMARIES_PER_BATCH = 1024
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_IS_VALID_TRANSITION = np.array(
    [
        [first + second in _VALID_ROLE_TRANSITIONS for second in "sua?"]
        for first in "sua?"
    ]
)
# Range partitioning collects sampled sort keys, so break ties on a text prefix and hash instead of the full text.
_SORT_PREFIX_LENGTH = 64

_CHUNK_SCHEMA = "whole boolean, codes binary, turns array<struct<turn: bigint, role: string, text: string>>"
_REPAIR_SCHEMA = (
    f"chunk long, {', '.join(f'{name} long' for name in REPAIR_COUNT_COLUMNS)}, audit string,"
    " turns array<struct<turn: bigint, role: string, text: string, edit: string>>,"
    " first_turn long, last_turn long, first_role tinyint, last_role tinyint"
)
_REPORT_SCHEMA = f"{', '.join(f'{name} long' for name in REPAIR_COUNT_COLUMNS)}, audit string, repaired_sha256 string"


class RepairedChunks(NamedTuple):
    """Repaired chunks, split into known complete conversations and partial ones that may need reassembly."""

    whole: DataFrame
    parts: DataFrame


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _codes(rows: pa.RecordBatch, conv_idx: np.ndarray) -> np.ndarray:
    """Encode each turn's role class and first matching fault. Duplicates are only detected within ``rows``."""
    initials = pa.array([name[0] for name in ROLE_NAMES], rows["role"].type)
    role = (
        pc.index_in(pc.utf8_slice_codeunits(rows["role"], 0, 1), initials)
        .fill_null(role_edits.OTHER)
        .to_numpy()
    )
    last_char = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(rows["text"]), -1
    ).to_numpy(zero_copy_only=False)
    dedup_keys = np.stack(
        [conv_idx, _dictionary_encode(rows["role"]), _dictionary_encode(rows["text"])],
        axis=1,
    )
    is_duplicate = np.ones(len(rows), bool)
    is_duplicate[np.unique(dedup_keys, axis=0, return_index=True)[1]] = False
    is_truncated = np.logical_and.reduce(
        [last_char != terminator for terminator in _SENTENCE_ENDS]
    )
    return role_edits.encode_turn(
        role,
        np.select(
            [last_char == "", is_duplicate, is_truncated], [BLANK, DUPLICATE, TRUNCATED]
        ),
    )


def _split_into_chunks(
    batches: Batches, chunk_turns: int, schema: pa.Schema
) -> Batches:
    """Split sorted turns into chunks. A slice's first and last chunks may continue elsewhere, so are never ``whole``."""
    for rows in (
        rows for batch in batches for rows in slice_batch(batch, _CHUNK_BYTES)
    ):
        conv_idx = _dictionary_encode(rows["chain"])
        starts = np.flatnonzero(
            (np.arange(len(rows)) - np.searchsorted(conv_idx, conv_idx)) % chunk_turns
            == 0
        )
        chunk_conv = conv_idx[starts]
        codes = np.split(_codes(rows, conv_idx), starts[1:])
        is_whole = (
            (np.bincount(chunk_conv)[chunk_conv] == 1)
            & (chunk_conv > 0)
            & (chunk_conv < chunk_conv[-1])
        )
        turns = pa.ListArray.from_arrays(
            np.append(starts, len(rows)), rows.drop_columns("chain").to_struct_array()
        )
        yield pa.record_batch(
            [rows["chain"].take(starts), is_whole, list(map(bytes, codes)), turns],
            schema=schema,
        )


def _map_chunks(rows: DataFrame, function, columns: str, **settings) -> DataFrame:
    """Map ``function`` over Arrow batches. The output is the conversation id, in its input type, plus ``columns``."""
    schema = StructType(
        [
            StructField("chain", rows.schema["chain"].dataType),
            *StructType.fromDDL(columns),
        ]
    )
    return map_arrow_partitions(
        rows, partial(function, schema=to_arrow_schema(schema), **settings), schema
    )


def _mark_duplicate_turns(batches: Batches, schema: pa.Schema) -> Batches:
    for batch in batches:
        chunk_codes = [
            np.frombuffer(codes, np.uint8).copy()
            for codes in batch["codes"].to_pylist()
        ]
        for codes, duplicate_idx in zip(
            chunk_codes, batch["repeats"].to_pylist(), strict=True
        ):
            codes[duplicate_idx or []] = role_edits.encode_turn(
                decode_role(codes[duplicate_idx or []]), DUPLICATE
            )
        yield pa.record_batch(
            [
                batch["chain"],
                batch["chunk"],
                [codes.tobytes() for codes in chunk_codes],
            ],
            schema=schema,
        )


def _mark_cross_chunk_duplicates(chunks_df: DataFrame) -> DataFrame:
    """Return each chunk's ``codes``, marking turns that already appear in an earlier chunk as duplicates."""
    turns_df = chunks_df.select(
        "chain", "chunk", "codes", posexplode("turns").alias("place", "turn")
    )
    code = conv(F.hex(substring("codes", col("place") + 1, 1)), 16, 10).cast("int")
    content_hash = unhex(sha2(concat(sha2("turn.role", 256), "turn.text"), 256)).alias(
        "content"
    )
    candidates_df = store(
        turns_df.where(code < 4 * DUPLICATE).select(
            "chain", content_hash, "chunk", "place"
        ),
        "turn-digests",
    )
    first_seen_df = candidates_df.groupBy("chain", "content").agg(
        F.min("chunk").alias("first"), count("chunk").alias("n")
    )
    joined_df = salted_lookup_join(
        candidates_df,
        first_seen_df.where("n > 1"),
        ["chain", "content"],
        ["chunk"],
        counted_in="n",
    )
    duplicates_df = (
        joined_df.where("chunk > first")
        .groupBy("chunk")
        .agg(collect_list("place").alias("repeats"))
    )
    codes_df = chunks_df.select("chain", "chunk", "codes").join(
        duplicates_df.hint("merge"), "chunk", "left"
    )
    return store(
        _map_chunks(codes_df, _mark_duplicate_turns, "chunk long, codes binary"),
        "turn-codes",
    )


def _compute_entry_costs(chunk: dict, after: list[int], costs: EditCosts) -> list[int]:
    codes = np.frombuffer(chunk["codes"], np.uint8)
    costs_to_go = costs.costs_ahead(codes, np.array([0, len(codes)]), after)
    return normalize_costs(costs.step_back(codes[:1], costs_to_go[:1])[0]).tolist()


def _cost_transfer_matrix(chunk: dict, costs: EditCosts) -> np.ndarray:
    return costs.least_prices(np.frombuffer(chunk["codes"], np.uint8)).T


def _compute_exit_state(chunk: dict, entry: list[int], costs: EditCosts) -> list[int]:
    codes = np.frombuffer(chunk["codes"], np.uint8)
    *_, exit_states = costs.trace(
        codes, np.array([0, len(codes)]), chunk["after"], np.argmin(entry)
    )
    return role_edits.ONE_HOT_STATE_COSTS[exit_states[-1]].tolist()


def _state_transfer_matrix(chunk: dict, costs: EditCosts) -> np.ndarray:
    return costs.routes(np.frombuffer(chunk["codes"], np.uint8), chunk["after"])


def _resolve_chunk_boundaries(
    chunks_df: DataFrame, costs: EditCosts, chunks_per_task: int
) -> DataFrame:
    """Return each ``chunk`` with its final ``codes``, the cost vector ``after`` it and its ``entry`` state."""
    reverse_order = {"place": -col("place")}
    backward_df = with_row_number(
        _mark_cross_chunk_duplicates(chunks_df), ["chunk"], "place"
    ).withColumns(reverse_order)
    step_fn = partial(_compute_entry_costs, costs=costs)
    transfer_fn = partial(_cost_transfer_matrix, costs=costs)
    costs_df = propagate_in_chunks(
        backward_df, step_fn, costs.closing, chunks_per_task, transfer_fn
    )
    forward_df = costs_df.withColumnRenamed("entering", "after").withColumns(
        reverse_order
    )
    step_fn = partial(_compute_exit_state, costs=costs)
    transfer_fn = partial(_state_transfer_matrix, costs=costs)
    states_df = propagate_in_chunks(
        forward_df,
        step_fn,
        role_edits.ONE_HOT_STATE_COSTS[START].tolist(),
        chunks_per_task,
        transfer_fn,
    )
    return states_df.selectExpr(
        "chunk", "codes", "after", "array_position(entering, 0) - 1 AS entry"
    )


def _apply_edits(
    turns: pa.Array,
    offsets: np.ndarray,
    states: np.ndarray,
    moves: np.ndarray,
    n_appended: np.ndarray,
):
    """Return each chunk's turns with ``moves`` applied. ``n_appended`` counts the turns inserted after each turn."""
    # Each turn has four output slots: an insertion before it, the turn itself, and user and assistant insertions after.
    slot_mask = np.stack(
        [
            role_edits.includes_edit(moves, "I"),
            ~role_edits.includes_edit(moves, "D"),
            n_appended > 1,
            n_appended > 0,
        ],
        axis=1,
    )
    turn_idx, slot = np.nonzero(slot_mask)
    state = np.where(
        (slot == 1) & slot_mask[turn_idx, 0],
        role_edits.STATE_AFTER_EXPECTED_ROLE[states[turn_idx]],
        states[turn_idx],
    )
    expected_role = np.select(
        [slot == 2, slot == 3],
        [role_edits.USER, role_edits.ASSISTANT],
        role_edits.EXPECTED_ROLE[state],
    )
    edit = np.select(
        [slot != 1, role_edits.includes_edit(moves, "R")[turn_idx]], ["I", "R"], "K"
    )
    turn_number, role, text = (
        field.take(pa.array(turn_idx, mask=slot != 1)) for field in turns.flatten()
    )
    role = pc.if_else(
        edit == "K", role, pa.array(ROLE_NAMES, role.type).take(expected_role)
    )
    fields = [turn_number, role, text.fill_null(""), pa.array(edit, role.type)]
    edited_turns = pa.StructArray.from_arrays(fields, ["turn", "role", "text", "edit"])
    return pa.ListArray.from_arrays(np.searchsorted(turn_idx, offsets), edited_turns)


def _repair_chunks(batches: Batches, costs: EditCosts, schema: pa.Schema) -> Batches:
    for chunks in (
        chunks for batch in batches for chunks in slice_batch(batch, _CODES_PER_BATCH)
    ):
        (codes, offsets), turns = (
            flatten_binary_array(chunks["codes"]),
            chunks["turns"].flatten(),
        )
        first_idx, last_idx, after = (
            offsets[:-1],
            offsets[1:] - 1,
            chunks["after"].flatten().to_numpy().reshape(-1, 4),
        )
        states, moves, move_costs, exit_states = costs.trace(
            codes, offsets, after, chunks["entry"].to_numpy()
        )
        closing_costs = np.zeros(len(codes), int)
        conv_ends = last_idx[chunks["is_last"].to_numpy(zero_copy_only=False)]
        closing_costs[conv_ends] = np.take(costs.closing, exit_states[conv_ends])
        n_appended = closing_costs // costs.insert
        edit_ops = pc.binary_join_element_wise(
            pa.array(role_edits.MOVES).take(moves),
            pc.binary_repeat("I", n_appended),
            "",
        )

        has_previous, roles, turn_numbers = (
            np.ones(len(codes), bool),
            decode_role(codes),
            turns.field("turn"),
        )
        has_previous[first_idx] = False
        gaps = np.append(
            0,
            pc.subtract(turn_numbers[1:], turn_numbers[:-1]).fill_null(0).to_numpy()
            - 1,
        )
        turn_metrics = [
            np.maximum(gaps, 0) * has_previous,
            *(decode_fault(codes) == fault for fault in (BLANK, DUPLICATE, TRUNCATED)),
            ~_IS_VALID_TRANSITION[np.roll(roles, 1), roles] & has_previous,
            move_costs + closing_costs,
        ]
        yield pa.record_batch(
            [
                chunks["chain"],
                chunks["chunk"],
                *(
                    np.add.reduceat(values, first_idx, dtype=np.int64)
                    for values in turn_metrics
                ),
                pc.binary_join(pa.ListArray.from_arrays(offsets, edit_ops), ""),
                _apply_edits(turns, offsets, states, moves, n_appended),
                *(
                    values.take(indices)
                    for values in (turn_numbers, roles)
                    for indices in (first_idx, last_idx)
                ),
            ],
            schema=schema,
        )


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    chunk_turns: int = CHUNK_TURNS,
    chunks_per_task: int = CHUNKS_PER_TASK,
) -> RepairedChunks:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Pass the result to ``get_repaired_turns`` or ``build_repair_report``.

    Each turn is classified by its first matching fault: *blank*, *duplicate* (same role and text as an earlier turn)
    or *truncated* (not ending in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. Other turns are
    kept, relabelled with the expected role, or deleted, and empty turns may be inserted. Ties between minimum-cost
    repairs go to the lexicographically smallest string of edit initials. Roles are identified by their first letter.

    Null roles and texts are treated as empty strings. Null turn numbers sort first, and equal turn numbers are ordered
    by role and then text, so a repeated row counts as a duplicate. Rows with a null id form a single conversation.
    Other columns are ignored. Conversations and texts have no length limit, and chunk and task sizes do not affect
    the result.
    """
    df = turns_df.select(
        "conv_id",
        col("turn").cast("long"),
        text_or_empty("role"),
        text_or_empty("text"),
    )
    sort_keys = [
        "chain",
        "turn",
        "role",
        substring("text", 1, _SORT_PREFIX_LENGTH),
        xxhash64("text"),
    ]
    # Add the source partition id as a tiebreaker so that even identical rows can be spread across partitions.
    df = df.toDF("chain", "turn", "role", "text").withColumn(
        "origin", spark_partition_id()
    )
    sorted_df = (
        df.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    chunks_df = _map_chunks(
        sorted_df, _split_into_chunks, _CHUNK_SCHEMA, chunk_turns=chunk_turns
    )
    chunks_df = chunks_df.withColumn("chunk", monotonically_increasing_id())
    chunks_df = store(chunks_df, "turn-chunks", partition_by="whole", bulky=True)

    default_boundaries = {
        "after": constant(costs.closing, "array<bigint>"),
        "entry": lit(START),
        "is_last": lit(True),
    }
    parts_df = chunks_df.where("NOT whole")
    last_chunks_df = (
        parts_df.groupBy("chain")
        .agg(F.max("chunk").alias("chunk"))
        .select("chunk", lit(True).alias("is_last"))
    )
    boundaries_df = (
        _resolve_chunk_boundaries(parts_df, costs, chunks_per_task)
        .join(last_chunks_df.hint("merge"), "chunk", "left")
        .fillna(False, ["is_last"])
    )
    repair = partial(
        _map_chunks, function=_repair_chunks, columns=_REPAIR_SCHEMA, costs=costs
    )
    resolved_parts_df = parts_df.drop("codes").join(
        boundaries_df.hint("merge"), "chunk"
    )
    return RepairedChunks(
        repair(chunks_df.where("whole").withColumns(default_boundaries)),
        repair(resolved_parts_df),
    )


def get_repaired_turns(repairs: RepairedChunks) -> DataFrame:
    """Return one row per repaired turn, with its ``edit``: K (kept), R (relabelled) or I (inserted).

    ``chunk`` and ``place`` define the turn order. ``turn`` is the original turn number, or null for an inserted turn.
    """
    exploded_df = repairs.whole.union(repairs.parts).select(
        "chain", "chunk", posexplode("turns").alias("place", "edited")
    )
    return exploded_df.selectExpr("chain AS conv_id", "chunk", "place", "edited.*")


def _summarize_conversations(batches: Batches, schema: pa.Schema) -> Batches:
    """Aggregate each conversation's chunks in one pass, including gaps and illegal transitions between chunks."""

    def summarize(conv_id, chunks) -> dict:
        totals, audit, digest, prev_chunk, separator = (
            dict.fromkeys(REPAIR_COUNT_COLUMNS, 0),
            [],
            sha256(),
            None,
            b"",
        )
        for chunk in chunks:
            totals = {name: total + chunk[name] for name, total in totals.items()}
            if prev_chunk:
                totals["illegal"] += not _IS_VALID_TRANSITION[
                    prev_chunk["last_role"], chunk["first_role"]
                ]
            if prev_chunk and prev_chunk["last_turn"] is not None:
                totals["gaps"] += max(
                    chunk["first_turn"] - prev_chunk["last_turn"] - 1, 0
                )
            if chunk["transcript"]:
                digest.update(separator + chunk["transcript"])
                separator = b"\n"
            audit.append(chunk["audit"])
            prev_chunk = chunk
        return {
            "chain": conv_id,
            **totals,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }

    chunks = (
        chunk
        for batch in batches
        for rows in slice_batch(batch)
        for chunk in rows.to_pylist()
    )
    for summaries in batched(
        (summarize(*group) for group in groupby(chunks, itemgetter("chain"))),
        _SUMMARIES_PER_BATCH,
    ):
        yield pa.RecordBatch.from_pylist(summaries, schema)


def build_repair_report(
    repairs: RepairedChunks, expected: DataFrame | None = None
) -> DataFrame:
    """Report the ``REPAIR_COUNT_COLUMNS``, edit initials (``audit``) and repaired transcript hash per ``conv_id``.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns. The
    transcript has one ``role:text`` line per turn. Hashing is sequential, so all chunks of a conversation stream
    through a single task. If ``expected`` is given, the report covers exactly its ids, with zero counts for those
    that have no turns.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    whole_df, parts_df = (
        df.withColumn("transcript", array_join(lines, "\n").cast("binary"))
        for df in repairs
    )
    chunks_df = whole_df.drop("turns").union(
        parts_df.drop("turns").repartition("chain").sortWithinPartitions("chunk")
    )
    report_df = _map_chunks(
        chunks_df, _summarize_conversations, _REPORT_SCHEMA
    ).withColumnRenamed("chain", "conv_id")
    if expected is None:
        return report_df
    defaults = dict.fromkeys(REPAIR_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    return null_safe_join(
        expected.select("conv_id").distinct(),
        report_df.hint("merge"),
        ["conv_id"],
        "left",
    ).fillna(defaults)
