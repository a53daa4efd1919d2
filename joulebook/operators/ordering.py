"""Deduplication, ranking and running totals that avoid sending an entire group to a single task.

A plain window function processes each group in one task. Here rows are range-partitioned, sorted and split into
*blocks*, so a large group spans many blocks. Each block is processed independently and then offset by the totals of
the preceding blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
)

from joulebook.functions.numbers import constant
from joulebook.operators.joins import broadcast_if_small, null_safe_join
from joulebook.sources.workspace import materialize

BLOCK = "_block"
BLOCK_ROWS = 1 << 16
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def unpartitioned_window(*order: Column | str) -> WindowSpec:
    """Return a single-partition window. Use only on bounded tables, e.g. one row per column, model or trial."""
    return Window.orderBy(*order)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys form their own group.

    Spark also applies the group limit before the shuffle, so a hot key sends at most one row from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def top_with_ties(df: DataFrame, value: str, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows by value, including ties, with their rank. Null values are excluded.

    Only the top ``k`` values are collected to the driver. The smallest becomes a filter that is pushed down to the scan.
    """
    top_values_df = (
        df.select(col(value).cast("double")).dropna().orderBy(desc(value)).limit(k)
    )
    top_values = [row[0] for row in top_values_df.collect()]
    top_df = df.where(col(value) >= top_values[-1]) if top_values else df.limit(0)
    return top_df.withColumn(
        rank_col,
        array_position(constant(top_values, "array<double>"), col(value)).cast("int"),
    )


def _sort_and_materialize(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding an ``_id`` that increases in sort order.

    Spark resamples the partition boundaries on every evaluation, so the result is materialized before it is reused.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number using one shuffle. The sort order should have no ties."""
    sorted_df = _sort_and_materialize(df, order)
    n_partitions = sorted_df.rdd.getNumPartitions()
    partition_id = expr(f"int(_id DIV {_IDS_PER_PARTITION})")
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if n_partitions > 1
        else {}
    )
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in range(n_partitions)), initial=1)
    )
    row_number = (
        get(constant(offsets, "array<bigint>"), partition_id)
        + col("_id") % _IDS_PER_PARTITION
    )
    return sorted_df.withColumn(name, row_number).drop("_id")


def rank_groups(groups_df: DataFrame, by: Column, key: str, name: str) -> DataFrame:
    """Add a 1-based rank to a table with one row per group, breaking ties by ``key`` with nulls last."""
    return with_row_number(groups_df, [by, asc_nulls_last(key)], name).withColumn(
        name, col(name).cast("int")
    )


def split_into_blocks(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Sort and split rows into consecutive blocks of at most ``BLOCK_ROWS`` rows, for ``with_running_totals``."""
    return (
        _sort_and_materialize(df, [*keys, order])
        .withColumn(BLOCK, expr(f"_id DIV {BLOCK_ROWS}"))
        .drop("_id")
    )


def with_running_totals(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: Sequence[str],
    wanted: Column | None = None,
) -> DataFrame:
    """Add running totals per key. The input must come from ``split_into_blocks`` and be unique on key and ``order``.

    Adds ``<measure>_before`` (the sum over preceding rows), ``<measure>_total`` and ``<order>_before`` (the previous
    row's value).

    ``wanted`` is a predicate on the measures and totals, e.g. to select the row where a count reaches half its total.
    It is first applied to block-level aggregates to prune whole blocks, so most rows are not shuffled again.
    """
    if blocks_df.where(f"{BLOCK} > 0").isEmpty():
        # A single block needs no offsets.
        totals_df = _with_window_totals(blocks_df, [*keys, BLOCK], order, measures)
    else:
        block_sums_df = blocks_df.groupBy(*keys, BLOCK).agg(
            F.max(order).alias(order), *(F.sum(m).alias(m) for m in measures)
        )
        block_totals_df = _with_window_totals(block_sums_df, keys, order, measures)
        block_totals_df = materialize(
            block_totals_df if wanted is None else block_totals_df.where(wanted)
        )
        totals_df = _accumulate_with_offsets(
            blocks_df, block_totals_df, keys, order, measures
        )
    return (totals_df if wanted is None else totals_df.where(wanted)).drop(BLOCK)


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order: str, measures: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {f"{order}_before": F.max(order).over(preceding_window)}
    for measure in measures:
        columns[f"{measure}_before"] = coalesce(
            F.sum(measure).over(preceding_window), lit(0)
        )
        columns[f"{measure}_total"] = F.sum(measure).over(full_window)
    return df.withColumns(columns)


def _accumulate_with_offsets(
    blocks_df: DataFrame,
    block_totals_df: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: Sequence[str],
) -> DataFrame:
    """Compute running totals within each block in ``block_totals_df``, offset by the totals of preceding blocks."""
    offset_cols = [
        name for name in block_totals_df.columns if name not in blocks_df.columns
    ]
    offsets_df = block_totals_df.select(
        *keys, BLOCK, *(col(name).alias(f"_carried_{name}") for name in offset_cols)
    )
    totals_df = _with_window_totals(
        null_safe_join(blocks_df, broadcast_if_small(offsets_df), [*keys, BLOCK]),
        [*keys, BLOCK],
        order,
        measures,
    )
    columns = {
        f"{order}_before": coalesce(f"{order}_before", f"_carried_{order}_before")
    }
    for measure in measures:
        columns[f"{measure}_before"] = expr(
            f"{measure}_before + _carried_{measure}_before"
        )
        columns[f"{measure}_total"] = col(f"_carried_{measure}_total")
    return totals_df.withColumns(columns).drop(
        *(f"_carried_{name}" for name in offset_cols)
    )
