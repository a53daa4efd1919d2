"""Min-plus (tropical) products of cost matrices: costs are summed along a path and the minimum over paths is taken.

Entry (i, j) is the cost of the transition from state i to state j. Only relative costs matter, so every result is
normalised to have a minimum entry of zero.
"""

from itertools import accumulate

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    expr,
    inline,
    max_by,
    sort_array,
    struct,
)

from joulebook.sources.workspace import store
from joulebook.workers import make_row_udf

INFINITE_COST = 1 << 40
MATRIX_TYPE = "array<array<bigint>>"


def normalize_costs(costs: np.ndarray) -> np.ndarray:
    """Subtract the minimum cost from every finite entry. Infinite costs stay infinite."""
    return np.where(costs < INFINITE_COST, costs - costs.min(), INFINITE_COST)


def min_plus_product(matrices: ArrayLike) -> np.ndarray:
    """Return the ordered min-plus product of one or more matrices, computed by pairwise tree reduction."""
    matrices = np.asarray(matrices)
    while len(matrices) > 1:
        pair_products = (matrices[:-1:2, :, :, None] + matrices[1::2, None]).min(
            axis=2, initial=INFINITE_COST
        )
        matrices = np.concatenate([pair_products, matrices[2 * len(pair_products) :]])
    return normalize_costs(matrices[0])


def _accumulate_product(before: list | None, matrix: list) -> list:
    return matrix if before is None else min_plus_product([before, matrix]).tolist()


def _local_prefix_products(matrices: list) -> list:
    return list(accumulate(matrices, _accumulate_product))


def prefix_products(matrices: DataFrame, block_size: int) -> DataFrame:
    """Return the inclusive prefix product of ``matrix`` at each consecutive index in ``place``.

    This is a parallel prefix scan: blocks of at least two matrices are scanned independently, then the block totals
    are scanned recursively.
    """
    spark = matrices.sparkSession
    block_size = max(block_size, 2)
    sorted_matrices = sort_array(collect_list(struct("place", "matrix"))).alias("own")
    blocks_df = matrices.groupBy(expr(f"place DIV {block_size}").alias("block")).agg(
        sorted_matrices
    )
    local_prefixes = make_row_udf(
        spark, _local_prefix_products, f"array<{MATRIX_TYPE}>"
    )("own.matrix").alias("matrix")
    local_df = blocks_df.select("block", "own.place", local_prefixes).select(
        "block", inline(arrays_zip("place", "matrix"))
    )
    local_df = store(local_df, "block-products")
    block_totals_df = (
        local_df.groupBy("block").agg(max_by("matrix", "place")).toDF("place", "matrix")
    )
    if block_totals_df.count() <= 1:
        return local_df.drop("block")
    block_offsets_df = prefix_products(block_totals_df, block_size).selectExpr(
        "place + 1 AS block", "matrix AS before"
    )
    global_prefix = make_row_udf(spark, _accumulate_product, MATRIX_TYPE)(
        "before", "matrix"
    ).alias("matrix")
    return local_df.join(block_offsets_df.hint("merge"), "block", "left").select(
        "place", global_prefix
    )
