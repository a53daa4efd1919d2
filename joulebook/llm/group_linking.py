"""Find connected components within groups of any size from a pairwise predicate, without materialising the pairs.

Each group is partitioned into *tiles* that fit in a task. Within a tile, members that are already connected are not
compared again, so a thousand near-duplicates cost a thousand comparisons. A few *hub* members are replicated to every
tile of their group to connect the tiles. Members still outside the group's largest component are then compared with
all others, one tile pair at a time. No link is missed, and only these unlinked members make the cost superlinear.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from joulebook.llm.components import connected_components
from joulebook.operators.joins import salted_lookup_join
from joulebook.sources.workspace import store
from joulebook.workers import Batches, slice_batch, map_arrow_partitions

# Takes a table of members and returns a function that filters candidate row indices to those linked to a given row.
type Comparison = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]

_TILE_PAIR_KEY = ("group", "first_tile", "second_tile")
_MAX_HUBS = 16


def _find_tile_pair_starts(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    keys = np.array([table[name].to_numpy() for name in _TILE_PAIR_KEY])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _batch_by_tile_pair(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables that hold one large tile pair or many small ones."""
    buffer = []
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
        last_start = _find_tile_pair_starts(chunk)[-1]
        if (
            last_start
            or buffer
            and any(buffer[-1][name][0] != chunk[name][0] for name in _TILE_PAIR_KEY)
        ):
            yield pa.Table.from_batches([*buffer, chunk[:last_start]])
            buffer = []
        buffer.append(chunk[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _link_within_tile_pairs(batches: Batches, comparison: Comparison) -> Batches:
    for table in _batch_by_tile_pair(batches):
        find_matches, labels, links = (
            comparison(table),
            table["label"].to_numpy().copy(),
            [],
        )
        in_first_tile = table["tile"].to_numpy() == table["first_tile"].to_numpy()
        in_second_tile = table["tile"].to_numpy() == table["second_tile"].to_numpy()
        for start, end in pairwise(
            [*_find_tile_pair_starts(table).tolist(), len(table)]
        ):
            for i in range(start, start + np.count_nonzero(in_first_tile[start:end])):
                remaining_labels = labels[i + 1 : end]
                is_unlinked = remaining_labels != labels[i]
                if not is_unlinked.any():
                    break
                matches = find_matches(
                    i, np.flatnonzero(is_unlinked & in_second_tile[i + 1 : end]) + i + 1
                )
                if len(matches):
                    matched_labels = np.unique(labels[matches])
                    links += [(labels[i], label) for label in matched_labels]
                    remaining_labels[np.isin(remaining_labels, matched_labels)] = (
                        labels[i]
                    )
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _find_links(tiled_df: DataFrame, comparison: Comparison) -> DataFrame:
    """Return at most one link per row, between its ``label`` and another label in the same tile pair."""
    # Comparison costs far more than I/O, so set the partition count explicitly to prevent size-based coalescing.
    n_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tiled_df.repartition(
        n_partitions, *_TILE_PAIR_KEY
    ).sortWithinPartitions(*_TILE_PAIR_KEY, "tile")
    return map_arrow_partitions(
        sorted_df,
        partial(_link_within_tile_pairs, comparison=comparison),
        "a long, b long",
    )


def _count_tiles(n_members: Column, weight: Column, tile_weight: int) -> Column:
    return least(n_members, ceil(weight / tile_weight))


def _assign_tiles_with_hubs(members_df: DataFrame, n_tiles: Column) -> DataFrame:
    n_hubs = greatest(lit(2), least(lit(_MAX_HUBS), col("group_size") / n_tiles / 4))
    is_hub = pmod(xxhash64("group", "node"), col("group_size")) < n_hubs
    tiles = when(is_hub, sequence(lit(0), n_tiles - 1)).otherwise(
        array(pmod(xxhash64("node"), n_tiles))
    )
    tiled_df = members_df.withColumn("tile", explode(tiles)).withColumnRenamed(
        "node", "label"
    )
    return tiled_df.withColumns({"first_tile": col("tile"), "second_tile": col("tile")})


def _assign_unlinked_to_tile_pairs(
    labelled_df: DataFrame, tile_weight: int
) -> DataFrame | None:
    """Pair each tile of unlinked members with every tile of its group. Return None if all groups are connected."""
    components_df = labelled_df.groupBy("group", "label").agg(
        count("node").alias("n"), F.sum("weight").alias("weight")
    )
    groups_df = components_df.groupBy("group").agg(
        F.max(struct("weight", "n", "label")), F.sum("n"), F.sum("weight")
    )
    disconnected_df = (
        groups_df.toDF("group", "core", "n", "weight")
        .where("n > core.n")
        .select(
            "group",
            "n",
            col("core.label").alias("core"),
            _count_tiles(
                expr("n - core.n"), expr("weight - core.weight"), tile_weight
            ).alias("loose_tiles"),
            _count_tiles(col("core.n"), col("core.weight"), tile_weight).alias(
                "core_tiles"
            ),
        )
    )
    if (disconnected_df := store(disconnected_df, "divided-groups")).isEmpty():
        return None
    joined_df = salted_lookup_join(
        labelled_df, disconnected_df, ["group"], ["node"], counted_in="n"
    ).where("n IS NOT NULL")
    tile_expr = "if(label = core, loose_tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), loose_tiles))"
    paired_tile_expr = (
        "explode(sequence(0, loose_tiles + if(label = core, 0, core_tiles) - 1))"
    )
    tiled_df = joined_df.withColumn("tile", expr(tile_expr)).withColumn(
        "met", expr(paired_tile_expr)
    )
    return tiled_df.withColumns(
        {"first_tile": least("tile", "met"), "second_tile": greatest("tile", "met")}
    )


def components_within_groups(
    members_df: DataFrame,
    payload_cols: list[str],
    comparison: Comparison,
    tile_weight: int,
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is linked to another member of one of its groups.

    ``members_df`` must have ``group``, ``node``, ``weight``, the totals ``group_size`` and ``group_weight``, and the
    ``payload_cols`` that ``comparison`` needs. A task holds two tiles at a time, each weighing about ``tile_weight``.
    """
    columns = [*_TILE_PAIR_KEY, "tile", "label", *payload_cols]
    n_tiles = _count_tiles(col("group_size"), col("group_weight"), 2 * tile_weight)
    roots_df = connected_components(
        _find_links(
            _assign_tiles_with_hubs(members_df, n_tiles).select(columns), comparison
        )
    )

    large_groups_df = members_df.where(col("group_weight") > 2 * tile_weight).join(
        roots_df.hint("merge"), "node", "left"
    )
    if (
        tiled_df := _assign_unlinked_to_tile_pairs(
            large_groups_df.withColumn("label", coalesce("root", "node")), tile_weight
        )
    ) is None:
        return roots_df
    return connected_components(
        _find_links(tiled_df.select(columns), comparison).union(roots_df)
    )
