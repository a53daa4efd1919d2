"""Train any number of trees, of any size, from one stored copy of the rows (based on Panda et al., 2009).

Nodes too large for one task form the *top trees* (``trunks``), which are split using histograms aggregated per
partition. Their leaves are assigned to *subtree groups* (``plots``), and one task fits all subtrees in a group from a
single read of its rows. Both phases evaluate every threshold and use the same selection rule, so task size affects
the execution plan but not the fitted trees.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, raise_error, var_pop, when
from pyspark.sql.types import StructType

from joulebook.functions.aggregates import row_count
from joulebook.models import nodes as tree_nodes
from joulebook.models.branches import SubtreeBuilder, Bundle, batch_nodes
from joulebook.models.design import TypeValues, type_codes
from joulebook.models.nodes import NO_FOLD, ROOT, TREE_DTYPE, ColumnCache, TreeEnsemble
from joulebook.models.plots import (
    NO_SUBTREE_GROUP,
    SubtreeGroups,
    deal_rows,
    plan_subtree_groups,
    rows_in,
)
from joulebook.models.routing import Router
from joulebook.models.rows import (
    SIMILARITY_COLUMNS,
    FEATURE_COLUMNS,
    pack_row_blocks,
    iter_row_arrays,
    with_feature_columns,
)
from joulebook.models.trunks import compute_initial_bin_edges, grow_top_trees, bin_rows
from joulebook.operators.evaluation import compute_error_metrics
from joulebook.operators.joins import fill_missing_groups
from joulebook.operators.sampling import is_complete
from joulebook.schema import EUI_COL, MODEL_COLUMNS, PROPERTY_TYPE_COL
from joulebook.sources.tables import create_small_df
from joulebook.sources.workspace import materialize, store
from joulebook.workers import Batches, map_arrow_partitions

TASK_ROWS_SETTING = "spark.joulebook.treeRowsPerTask"
DEFAULT_TASK_ROWS = 1 << 19
BATCH_TREES_SETTING = "spark.joulebook.treesPerBatch"
DEFAULT_BATCH_TREES = 2000
# Maximum fraction of a task's rows in one subtree, which leaves room for overlapping subtrees.
_SUBTREE_FRACTION = 1 / 4
# Maximum work per task, in rows times trees. This amounts to a few minutes of runtime.
_MAX_GROUP_WEIGHT = 1 << 26
# Maximum total number of top tree nodes in a batch of trees, which bounds the broadcast size.
_MAX_TOP_TREE_NODES = 1 << 23
# Expected top tree nodes per subtree's worth of rows. Unbalanced trees have more, in which case the batch is truncated.
_NODES_PER_SUBTREE = 4


class FittedSubtrees(NamedTuple):
    """The fitted ``nodes`` for a ``bundle`` of subtrees, and the sample ``weights`` of its rows."""

    bundle: Bundle
    nodes: np.ndarray
    weights: np.ndarray


# Callback that builds result batches from a group ID, the group's rows, and its lazily fitted subtrees.
type Harvest = Callable[[int, np.ndarray, Iterator[FittedSubtrees]], Batches]


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows that one task holds in memory while training or scoring trees."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


@dataclass(frozen=True)
class TrainingSet:
    """Stored training rows with the ``ROW_DTYPE`` fields, plus per-fold statistics.

    The ``label`` is the EUI minus the minimum EUI, so that a constant EUI has a squared error of exactly zero.
    A training set can be shared by multiple fits, including concurrent ones.
    """

    codes: TypeValues
    rows: DataFrame
    folds: Sequence[Row]
    n_stored: int
    _storing: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def prepare(
        cls, df: DataFrame, key_col: str = "row_id", predict_only_fold: int = NO_FOLD
    ) -> "TrainingSet":
        """Encode and store rows that have a unique integer ``key_col``, all predictors, the EUI and, for tuning, a ``fold``.

        Rows in ``predict_only_fold`` are stored for prediction only.
        """
        spark = df.sparkSession
        stored_df = store(_select_validated_columns(df, key_col), "training-rows")
        codes = type_codes(stored_df.where(col("fold") != predict_only_fold))
        encoded_df = with_feature_columns(stored_df, codes)
        agg_funcs = {"low": F.min, "high": F.max, "mean": avg, "variance": var_pop}
        label_aggs = (
            agg_func(EUI_COL).alias(name) for name, agg_func in agg_funcs.items()
        )
        type_aggs = F.min(f"_{PROPERTY_TYPE_COL}").alias("first_type"), F.max(
            f"_{PROPERTY_TYPE_COL}"
        ).alias("last_type")
        fold_stats = sorted(
            encoded_df.groupBy("fold")
            .agg(row_count(), *label_aggs, *type_aggs)
            .collect()
        )
        n_stored, fold_stats = sum(stats.n_rows for stats in fold_stats), [
            stats for stats in fold_stats if stats.fold != predict_only_fold
        ]

        label = col(EUI_COL) - min((stats.low for stats in fold_stats), default=0.0)
        encoded_df = encoded_df.select(
            "key", "fold", label.alias("label"), *FEATURE_COLUMNS
        )
        if n_stored > get_rows_per_task(spark):
            # Co-locate similar rows so that each task emits histograms for only a few top tree nodes.
            n_tasks = max(
                n_stored // get_rows_per_task(spark),
                spark.sparkContext.defaultParallelism,
            )
            sort_cols = *(f"_{name}" for name in SIMILARITY_COLUMNS), "key"
            encoded_df = store(
                encoded_df.repartitionByRange(n_tasks, *sort_cols).sortWithinPartitions(
                    *sort_cols
                ),
                "sorted-rows",
            )
        return cls(codes, encoded_df, fold_stats, n_stored)

    @property
    def n_rows(self) -> int:
        return sum(stats.n_rows for stats in self.folds)

    @property
    def n_types(self) -> int:
        return int(max((stats.last_type + 1 for stats in self.folds), default=0))

    @property
    def label_range(self) -> tuple[float, float]:
        """The minimum and maximum EUI."""
        return min((stats.low for stats in self.folds), default=0.0), max(
            (stats.high for stats in self.folds), default=0.0
        )

    @property
    def trees_at_once(self) -> int:
        configured_limit = int(
            self.rows.sparkSession.conf.get(
                BATCH_TREES_SETTING, str(DEFAULT_BATCH_TREES)
            )
        )
        expected_nodes = _NODES_PER_SUBTREE * (self.n_rows // self._branch_weight + 1)
        return max(min(_MAX_TOP_TREE_NODES // expected_nodes, configured_limit), 1)

    @property
    def _fits_a_task(self) -> bool:
        return self.n_stored <= get_rows_per_task(self.rows.sparkSession)

    @property
    def _branch_weight(self) -> int:
        return math.ceil(get_rows_per_task(self.rows.sparkSession) * _SUBTREE_FRACTION)

    @cached_property
    def _edges(self) -> list[np.ndarray]:
        return compute_initial_bin_edges(self.rows)

    @cached_property
    def _blocks(self) -> DataFrame:
        """Full rows packed into binary blocks, the cheapest format to read."""
        return store(pack_row_blocks(self.rows), "packed-rows", bulky=True)

    @cached_property
    def _bins(self) -> DataFrame:
        """Binned rows, computed once and reused across the dozens of passes that build the top trees."""
        return store(bin_rows(self._blocks, self._edges), "binned-rows", bulky=True)

    def testable_folds(self) -> list[int]:
        """Return the folds that can be held out without leaving the training data empty."""
        return [stats.fold for stats in self.folds] if len(self.folds) > 1 else []

    def _without(self, fold: int) -> tuple[float, float, float]:
        """Return the lowest property type code, mean EUI and sum of squared errors of the rows outside ``fold``."""
        train_stats = [stats for stats in self.folds if stats.fold != fold]
        mean = np.average(
            [stats.mean for stats in train_stats],
            weights=[stats.n_rows for stats in train_stats],
        )
        sse = sum(
            stats.n_rows * (stats.variance + (stats.mean - mean) ** 2)
            for stats in train_stats
        )
        return min(stats.first_type for stats in train_stats), mean, sse

    def trees(
        self,
        folds: Sequence[int],
        n_trees: int = 1,
        mtry_values: Sequence = (math.inf,),
        cp: float = 0,
    ) -> np.ndarray:
        """Configure ``n_trees`` trees per held-out fold and ``mtry``. Splitting stops at ``cp`` times the root's SSE."""
        root_stats = {fold: self._without(fold) for fold in folds if self.n_rows}
        grid = product(root_stats.items(), range(n_trees), mtry_values)
        return np.array(
            [
                (n, mtry, fold, first_type, cp * sse)
                for (fold, (first_type, _, sse)), n, mtry in grid
            ],
            TREE_DTYPE,
        )

    def _plan(self, grove: TreeEnsemble) -> SubtreeGroups:
        spark = self.rows.sparkSession
        n_trees = len(grove.trees)
        parallelism = spark.sparkContext.defaultParallelism
        total_weight = n_trees * self.n_rows
        if self._fits_a_task:
            n_groups = min(
                max(parallelism, math.ceil(total_weight / _MAX_GROUP_WEIGHT)), n_trees
            )
            tree_indices = np.arange(n_trees)
            return SubtreeGroups(
                tree_nodes.create_leaves(tree_indices << 32 | ROOT),
                tree_indices * n_groups // n_trees,
            )
        mean_label = self._without(NO_FOLD)[1] - self.label_range[0]
        with self._storing:
            binned_df = self._bins
        top_trees = grow_top_trees(
            binned_df,
            grove,
            self._edges,
            mean_label,
            self._branch_weight,
            _MAX_TOP_TREE_NODES,
        )
        max_group_weight = min(
            (int(top_trees["name"][-1] >> 32) + 1) * self.n_rows // parallelism,
            _MAX_GROUP_WEIGHT,
        )
        return plan_subtree_groups(
            self.rows,
            top_trees,
            self._branch_weight,
            get_rows_per_task(spark),
            max_group_weight,
            self._blocks,
        )

    def grow(
        self, grove: TreeEnsemble, process_group: Harvest, schema: StructType | str
    ) -> tuple[SubtreeGroups, DataFrame]:
        """Train up to ``trees_at_once`` trees and return their subtree groups and the output of ``process_group``.

        Only the first ``n_trees`` trees (see the returned plan) are trained, which is fewer than requested if the top
        trees exceed the node limit. Large leaves that cannot be split have no group and are processed without a shuffle.
        """
        plan = self._plan(grove)
        plan_bc = self.rows.sparkSession.sparkContext.broadcast(plan)

        def iter_bundles(group_id: int, rows: np.ndarray) -> Iterator[Bundle]:
            return batch_nodes(
                Router(plan_bc.value.trunks, ColumnCache(rows)).reaching(
                    plan_bc.value.tops(group_id)["name"]
                )
            )

        def fit_group(batches: Batches) -> Batches:
            if not (blocks := list(batches)):
                return
            group_id = blocks[0]["plot"][0].as_py()
            rows = rows_in(pa.Table.from_batches(blocks)["block"])
            blocks.clear()
            builder = SubtreeBuilder(grove, rows)
            weighted_bundles = (
                (bundle, builder.weights(bundle))
                for bundle in iter_bundles(group_id, rows)
            )
            yield from process_group(
                group_id,
                rows,
                (
                    FittedSubtrees(bundle, builder.grow(bundle, weights), weights)
                    for bundle, weights in weighted_bundles
                ),
            )

        def process_final_leaves(batches: Batches) -> Batches:
            def to_fitted_subtrees(bundle: Bundle, rows: np.ndarray) -> FittedSubtrees:
                weights = [
                    grove.weights(node_id >> 32, rows, row_indices)
                    for node_id, row_indices in bundle.per_branch()
                ]
                return FittedSubtrees(
                    bundle,
                    plan_bc.value.tops(NO_SUBTREE_GROUP),
                    np.concatenate(weights),
                )

            for rows in iter_row_arrays(batches):
                yield from process_group(
                    NO_SUBTREE_GROUP,
                    rows,
                    (
                        to_fitted_subtrees(bundle, rows)
                        for bundle in iter_bundles(NO_SUBTREE_GROUP, rows)
                    ),
                )

        source_df = self.rows if self._fits_a_task else self._blocks
        partitioned_df = deal_rows(source_df, plan_bc).repartitionById(
            max(plan.size, 1), "plot"
        )
        results_df = map_arrow_partitions(partitioned_df, fit_group, schema)
        if len(plan.tops(NO_SUBTREE_GROUP)):
            results_df = results_df.union(
                map_arrow_partitions(source_df, process_final_leaves, schema)
            )
        return plan, results_df

    def fold_errors(
        self, scored_df: DataFrame, param_name: str, param_values: Sequence
    ) -> DataFrame:
        """Compute error metrics per parameter value and ``fold`` from held-out rows with ``actual`` and ``predicted``."""
        metrics_df = materialize(compute_error_metrics(scored_df, [param_name, "fold"]))
        grid_df = create_small_df(
            scored_df.sparkSession,
            zip(param_values),
            f"{param_name} {dict(scored_df.dtypes)[param_name]}",
        )
        return fill_missing_groups(grid_df, metrics_df, [param_name]).withColumn(
            "n_rows", lit(self.n_rows).cast("bigint")
        )


def _select_validated_columns(df: DataFrame, key_col: str) -> DataFrame:
    """Select the training columns. A null predictor or EUI raises an error when the row is evaluated."""
    null_error = raise_error(
        lit("Rows with a null predictor or a null EUI must be set aside before fitting")
    )
    fold = col("fold") if "fold" in df.columns else lit(1)
    validated_fold = when(is_complete() & isnotnull(EUI_COL), fold).otherwise(
        null_error
    )
    keyed_df = df.select(
        col(key_col).cast("long").alias("key"),
        validated_fold.cast("int").alias("fold"),
        *MODEL_COLUMNS,
    )
    return keyed_df.withColumn(EUI_COL, col(EUI_COL).cast("double"))
