"""Run a sequential recurrence in parallel by rank convergence (Maleki, Musuvathi and Mytkowicz, 2014).

A chain is split into chunks, each starting from a guessed input. A fix-up pass reruns the chunks whose input differs
from their predecessor's output. A Viterbi recurrence quickly becomes independent of its initial value, so most chains
converge in one or two passes. A chain that stays dependent on it would advance by only one task per pass, so its chunks
get new guesses from prefix products of their cost matrices, which the next pass verifies.

This is applied at two levels: across the *lanes* that NumPy vectorizes within a task, and across the chunks of a table.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, expr, isnotnull, when
from pyspark.sql.pandas.types import to_arrow_schema

from joulebook.functions.numbers import constant
from joulebook.llm.min_plus import MATRIX_TYPE, prefix_products
from joulebook.sources.workspace import store
from joulebook.workers import Batches, slice_batch, map_arrow_partitions

# Maps a matrix of input values, one per row, and their positions to the output values at those positions.
type Step = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Maps a chunk's columns and input value to its output value.
type ChunkRun = Callable[[dict, list[int]], list[int]]
# Maps a chunk's columns to its transfer matrix, whose min-plus product with any input cost vector gives the output.
type ChunkTransfer = Callable[[dict], np.ndarray]

LANE_LENGTH = 32
CHUNKS_PER_TASK = 1024
_PASSES_BEFORE_PRODUCTS = 3


def propagate_in_lanes(
    step: Step, is_start: np.ndarray, values: np.ndarray, lane_length: int = LANE_LENGTH
) -> np.ndarray:
    """Compute the input value at each position of a set of concatenated chains.

    ``values`` has one row per position: the known value where ``is_start`` marks the start of a chain, else a guess.
    """
    inputs, size = values.copy(), len(values)
    lane_starts = np.arange(0, size, lane_length)
    boundaries = lane_starts[1:][~is_start[lane_starts[1:]]]
    stale_starts, is_fix_up = lane_starts, False
    while len(stale_starts):
        positions = stale_starts
        for _ in range(lane_length - 1):
            positions = positions[positions + 1 < size] + 1
            outputs = step(inputs[positions - 1], positions - 1)
            new_inputs = np.where(is_start[positions, None], values[positions], outputs)
            has_converged = is_fix_up & (new_inputs == inputs[positions]).all(axis=1)
            inputs[positions] = new_inputs
            if not len(positions := positions[~has_converged]):
                break
        lane_outputs = step(inputs[boundaries - 1], boundaries - 1)
        stale_starts = boundaries[(lane_outputs != inputs[boundaries]).any(axis=1)]
        is_fix_up = True
        inputs[boundaries] = lane_outputs
    return inputs


def _run_chunks(batches: Batches, run: ChunkRun, schema: pa.Schema) -> Batches:
    """Run the chunks whose input has changed. Within a task, each output feeds directly into the next chunk."""
    previous = {"place": None}
    for batch_slice in (
        batch_slice for batch in batches for batch_slice in slice_batch(batch)
    ):
        chunks = batch_slice.to_pylist()
        for chunk in chunks:
            is_consecutive = (
                previous["place"] == chunk["place"] - 1
                and previous["chain"] == chunk["chain"]
            )
            input_value = previous["leaving"] if is_consecutive else chunk["handed"]
            if input_value != chunk.get("entering"):
                chunk.update(entering=input_value, leaving=run(chunk, input_value))
            previous = chunk
        yield pa.RecordBatch.from_pylist(chunks, schema)


def _compute_transfer_matrices(batches: Batches, transfer: ChunkTransfer) -> Batches:
    """Yield each chunk's transfer matrix. A chain's first chunk maps any input to its known output, isolating chains."""
    for batch_slice in (
        batch_slice for batch in batches for batch_slice in slice_batch(batch)
    ):
        matrices = [
            (
                transfer(chunk).tolist()
                if chunk["follows"]
                else [chunk["leaving"]] * len(chunk["leaving"])
            )
            for chunk in batch_slice.to_pylist()
        ]
        yield pa.record_batch({"place": batch_slice["place"], "matrix": matrices})


def _join_predecessor_values(
    state: DataFrame, outputs: DataFrame, start: Column
) -> DataFrame:
    """Add ``follows``, whether a chunk has a predecessor in its chain, and ``handed``, its output or else ``start``."""
    predecessors = outputs.selectExpr(
        "place + 1 AS place", "chain AS from_chain", "leaving AS from_value"
    )
    has_predecessor = isnotnull("from_value") & equal_null("chain", "from_chain")
    input_value = (
        when(has_predecessor, col("from_value")).otherwise(start).alias("handed")
    )
    return state.join(predecessors.hint("merge"), "place", "left").select(
        *state.columns, has_predecessor.alias("follows"), input_value
    )


def propagate_in_chunks(
    chunks: DataFrame,
    run: ChunkRun,
    start: Sequence[int],
    chunks_per_task: int = CHUNKS_PER_TASK,
    transfer: ChunkTransfer | None = None,
) -> DataFrame:
    """Add each chunk's input value as ``entering``. The chunks of a ``chain`` are numbered consecutively in ``place``.

    Every chain begins with ``start``, which is also the initial guess. Each pass is materialized, and each task takes
    at most ``chunks_per_task`` consecutive chunks, regardless of chain length. If the values are cost vectors
    normalized by ``normalize_costs``, providing ``transfer`` limits the number of passes to four.
    """
    initial_guess = constant(list(start), "array<bigint>")
    schema = chunks.withColumns(
        {"entering": initial_guess, "leaving": initial_guess}
    ).schema.toNullable()
    run_chunks = partial(_run_chunks, run=run, schema=to_arrow_schema(schema))
    with_inputs = chunks.withColumn("handed", initial_guess)
    for n_passes in count(1):
        sorted_chunks = with_inputs.repartition(
            expr(f"place DIV {chunks_per_task}")
        ).sortWithinPartitions("place")
        state = store(
            map_arrow_partitions(sorted_chunks, run_chunks, schema), "chunk-values"
        )
        with_inputs = _join_predecessor_values(state, state, initial_guess)
        if with_inputs.where("handed != entering").isEmpty():
            return state.drop("leaving")
        if transfer and n_passes == _PASSES_BEFORE_PRODUCTS:
            matrices = map_arrow_partitions(
                with_inputs,
                partial(_compute_transfer_matrices, transfer=transfer),
                f"place long, matrix {MATRIX_TYPE}",
            )
            outputs = prefix_products(matrices, chunks_per_task).selectExpr(
                "place", "matrix[0] AS leaving"
            )
            with_inputs = _join_predecessor_values(
                state,
                state.drop("leaving").join(outputs.hint("merge"), "place"),
                initial_guess,
            )
