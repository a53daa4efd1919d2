"""Random forests for EUI (Breiman, 2001).

Each tree is fitted on a row-level bootstrap sample and grown to small leaves, so a forest is larger than its training
data. It is therefore stored as a DataFrame of *parts*, each holding a few megabytes of serialized subtrees.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from joulebook.functions.numbers import constant
from joulebook.functions.text import replace_text
from joulebook.models.design import TypeValues, design_columns
from joulebook.models.nodes import (
    LEAF,
    MAX_DEPTH,
    NO_FOLD,
    SPLIT_DTYPE,
    TreeEnsemble,
    get_routing_fields,
)
from joulebook.models.plots import (
    NO_SUBTREE_GROUP,
    SubtreeGroups,
    deal_rows,
    rows_in,
    estimate_tasks_per_group,
)
from joulebook.models.rows import (
    SIMILARITY_COLUMNS,
    FEATURE_COLUMNS,
    partition_by_similarity,
    numeric_feature_columns,
    iter_row_arrays,
    with_feature_columns,
)
from joulebook.models.training import FittedSubtrees, TrainingSet, get_rows_per_task
from joulebook.models.votes import MAX_VOTES, Subtrees, mean_vote, summed_votes
from joulebook.operators.joins import get_broadcast_limit
from joulebook.operators.ordering import unpartitioned_window
from joulebook.operators.sampling import DEFAULT_SEED
from joulebook.schema import PREDICTORS, PROPERTY_TYPE_COL
from joulebook.sources import files
from joulebook.sources.progress import ProgressCheckpoint
from joulebook.sources.workspace import (
    LARGE_ROW_OPTIONS,
    materialize,
    new_folder,
    create_scratch_folder,
    store,
)
from joulebook.workers import Batches, map_arrow_partitions, ship_package

# A part holds the ``nodes`` of the subtrees rooted at ``tops``, and their error reduction per design column. ``plot``
# is the subtree group ID. The ungrouped part holds its batch's upper tree levels and their nodes' groups (``plots``).
_PART = pa.schema(
    {
        "batch": pa.int64(),
        "plot": pa.int32(),
        "part": pa.int64(),
        "n_bytes": pa.int64(),
        "tops": pa.binary(),
        "nodes": pa.binary(),
        "plots": pa.binary(),
        "gains": pa.map_(pa.int32(), pa.float64()),
    }
)
_PART_KEY = ("batch", "plot", "part")
# A forest larger than this many broadcast-sized chunks is scored by shuffling the rows instead of broadcasting it.
_MAX_PIECES = 8


@dataclass(frozen=True)
class RandomForestSettings:
    """Random forest hyperparameters, applied the same way regardless of input size.

    Each split samples ``mtry`` columns, or all if there are fewer, and evaluates every threshold of each. A node
    becomes a leaf if it has at most ``node_size`` rows or reaches ``max_depth``, which cannot exceed 30.
    """

    ntrees: int = 100
    mtry: int = 20
    node_size: int = 5
    max_depth: int = MAX_DEPTH
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.max_depth > MAX_DEPTH or self.ntrees > MAX_VOTES:
            raise ValueError(
                f"A forest has at most {MAX_VOTES} trees of {MAX_DEPTH} levels"
            )

    def grove(self, trees: np.ndarray, n_types: int) -> TreeEnsemble:
        return TreeEnsemble(
            trees, n_types, self.node_size + 1, max_depth=self.max_depth, seed=self.seed
        )


DEFAULT_FOREST = RandomForestSettings()


def _deserialize_subtrees(trunks: np.ndarray, part: Row | dict) -> Subtrees:
    return Subtrees(
        trunks,
        np.frombuffer(part["tops"], np.int64),
        np.frombuffer(part["nodes"], SPLIT_DTYPE),
    )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest that averages its trees. If fitted on empty input, it has no trees and predicts null."""

    codes: TypeValues
    parts: DataFrame
    ntrees: int
    label_range: Sequence[float]

    def predict(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """Add a column with the mean of the trees' predictions.

        A forest that fits in a few chunks is broadcast one chunk at a time, which avoids a shuffle. For a larger
        forest, the rows are shuffled to the model, once per subtree group rather than once per tree.
        """
        if not self.ntrees:
            return df.withColumn(name, lit(None).cast("double"))
        ship_package(df.sparkSession)
        features_df = with_feature_columns(df, self.codes)
        chunks = self._pieces(get_broadcast_limit(df.sparkSession))
        scored_df = (
            self._visit_rows(features_df, chunks)
            if chunks
            else self._receive_rows(features_df)
        )
        prediction = mean_vote(col("_votes"), lit(self.ntrees), self.label_range)
        return scored_df.withColumn(name, prediction).drop("_votes", *FEATURE_COLUMNS)

    def _pieces(self, max_bytes: int) -> list[DataFrame] | None:
        """Split the parts into consecutive chunks of at most ``max_bytes``, or return None if too large to broadcast."""
        if self.parts.agg(F.sum("n_bytes")).first()[0] > _MAX_PIECES * max_bytes:
            return None
        start_keys, remaining_bytes = [], 0
        for *key, n_bytes in sorted(self.parts.select(*_PART_KEY, "n_bytes").collect()):
            if n_bytes > max_bytes:
                return None
            if n_bytes > remaining_bytes:
                start_keys, remaining_bytes = [
                    *start_keys,
                    array(*(lit(value).cast("long") for value in key)),
                ], max_bytes
            remaining_bytes -= n_bytes
        chunk_no = sum(
            (array(*_PART_KEY) >= start_key).cast("int") for start_key in start_keys
        )
        return [
            self.parts.where(chunk_no == index + 1) for index in range(len(start_keys))
        ]

    def _with_votes(self, df: DataFrame, branches: Broadcast) -> DataFrame:
        label_range = self.label_range

        @arrow_udf("long")
        def vote(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            return _predict_locally(batches, branches.value, label_range)

        return df.withColumn("_votes", col("_votes") + vote(*FEATURE_COLUMNS))

    def _visit_rows(self, df: DataFrame, chunks: Sequence[DataFrame]) -> DataFrame:
        """Add ``_votes`` map-side. Sums are checkpointed between chunks, so a worker holds one chunk at a time."""
        spark = df.sparkSession
        trunks_by_batch = {}
        broadcasts = []

        def add_chunk_votes(
            acc_df: DataFrame | None, chunk_index: int
        ) -> tuple[DataFrame, int]:
            if broadcasts:
                broadcasts.pop().destroy()
            parts = (
                chunks[chunk_index]
                .select("batch", "plot", "tops", "nodes")
                .toArrow()
                .to_pylist()
            )
            trunks_by_batch.update(
                {
                    part["batch"]: np.frombuffer(part["nodes"], SPLIT_DTYPE)
                    for part in parts
                    if part["plot"] == NO_SUBTREE_GROUP
                }
            )
            broadcasts.append(
                spark.sparkContext.broadcast(
                    [
                        _deserialize_subtrees(trunks_by_batch[part["batch"]], part)
                        for part in parts
                    ]
                )
            )
            return (
                self._with_votes(
                    df.withColumn("_votes", lit(0)) if acc_df is None else acc_df,
                    broadcasts[0],
                ),
                1,
            )

        if len(chunks) == 1:
            return add_chunk_votes(None, 0)[0]
        return ProgressCheckpoint(
            create_scratch_folder(spark, "running-votes")
        ).accumulate(spark, len(chunks), add_chunk_votes)

    def _receive_rows(self, df: DataFrame) -> DataFrame:
        """Add ``_votes`` by shuffling the rows to their subtree groups, one batch of trees at a time."""
        keyed_df = df.drop(*numeric_feature_columns()).withColumn(
            "_key", monotonically_increasing_id()
        )
        spark = df.sparkSession
        keyed_df = store(keyed_df, "rows-to-score")
        features_df = keyed_df.withColumns(numeric_feature_columns()).select(
            col("_key").alias("key"), *FEATURE_COLUMNS
        )

        def add_batch_votes(
            acc_df: DataFrame | None, batch: int
        ) -> tuple[DataFrame, int]:
            votes_df = self._ask_batch(
                features_df, self.parts.where(col("batch") == batch)
            )
            votes_df = votes_df if acc_df is None else votes_df.union(acc_df)
            return votes_df.groupBy("key").agg(F.sum("_votes").alias("_votes")), 1

        n_batches = self.parts.where(col("plot") == NO_SUBTREE_GROUP).count()
        votes_df = ProgressCheckpoint(
            create_scratch_folder(spark, "running-votes")
        ).accumulate(spark, n_batches, add_batch_votes)
        return keyed_df.join(
            votes_df.withColumnRenamed("key", "_key").hint("merge"), "_key"
        ).drop("_key")

    def _ask_batch(self, features_df: DataFrame, parts: DataFrame) -> DataFrame:
        """Return partial sums of ``_votes`` by ``key``, one per subtree group. Skewed groups are replicated."""
        spark = features_df.sparkSession
        trunk_part = parts.where(col("plot") == NO_SUBTREE_GROUP).first()
        trunks = np.frombuffer(trunk_part.nodes, SPLIT_DTYPE)
        groups_bc = spark.sparkContext.broadcast(
            SubtreeGroups(trunks, np.frombuffer(trunk_part.plots, np.int64))
        )
        partition_offsets = np.append(
            0,
            estimate_tasks_per_group(
                features_df, groups_bc, get_rows_per_task(spark)
            ).cumsum(),
        ).tolist()
        start, end = (
            get(constant(partition_offsets, "array<int>"), col("plot") + offset)
            for offset in (0, 1)
        )
        blocks_df = deal_rows(
            partition_by_similarity(features_df, features_df.count()), groups_bc
        )
        blocks_df = blocks_df.withColumn(
            "copy", start + pmod(F.hash("block"), end - start)
        )
        replica_ids = when(start < end, sequence(start, end - 1))
        parts = parts.select(
            "plot", "tops", "nodes", "part", explode(replica_ids).alias("copy")
        )
        colocated_df = blocks_df.unionByName(
            parts, allowMissingColumns=True
        ).repartitionById(max(partition_offsets[-1], 1), "copy")
        score_partition = partial(
            _predict_by_partition, plots=groups_bc, label_range=self.label_range
        )
        votes_df = map_arrow_partitions(
            colocated_df.sortWithinPartitions("plot", "copy", "part"),
            score_partition,
            "key long, _votes long",
        )
        if not trunk_part.tops:
            return votes_df
        ungrouped_bc = spark.sparkContext.broadcast(
            [_deserialize_subtrees(trunks, trunk_part)]
        )
        return votes_df.union(
            self._with_votes(
                features_df.withColumn("_votes", lit(0)), ungrouped_bc
            ).select("key", "_votes")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each design column's share of the squared error reduction, also min-max scaled from 0 to 100."""
        gains_df = (
            self.parts.select(explode("gains").alias("column_no", "gain"))
            .groupBy("column_no")
            .sum("gain")
        )
        columns_df = design_columns(spark, self.codes).join(
            gains_df.toDF("column_no", "gain"), "column_no", "left"
        )
        columns_df = materialize(columns_df.fillna(0.0, ["gain"]))
        gain = col("gain")
        total_gain, min_gain, max_gain = columns_df.agg(
            F.sum(gain), F.min(gain), F.max(gain)
        ).first()
        return columns_df.select(
            col("column_name").alias("feature"),
            "column_no",
            (gain / (total_gain or 1)).alias("error_share"),
            (try_divide(gain - min_gain, lit(max_gain - min_gain)) * 100).alias(
                "overall"
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.parts.write.options(**LARGE_ROW_OPTIONS).parquet(
            f"{folder}/parts", mode="overwrite"
        )
        design = {"predictors": PREDICTORS, "type_codes": self.codes.save(folder)}
        metadata = design | {"ntrees": self.ntrees, "label_range": self.label_range}
        files.write_text(spark, f"{folder}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        codes = TypeValues.load(spark, folder, metadata["type_codes"])
        return cls(
            codes,
            _read_model_parts(spark, f"{folder}/parts"),
            metadata["ntrees"],
            metadata["label_range"],
        )


def _predict_locally(
    batches: Iterator[Sequence[pa.Array]],
    parts: Sequence[Subtrees],
    label_range: Sequence[float],
) -> Iterator[pa.Array]:
    """Score many batches of ``FEATURE_COLUMNS`` at once, because each scoring pass scans all nodes."""
    for rows in iter_row_arrays(
        pa.record_batch(list(arrays), list(FEATURE_COLUMNS)) for arrays in batches
    ):
        yield pa.array(summed_votes(parts, rows, label_range))


def _predict_by_partition(
    batches: Batches, plots: Broadcast, label_range: Sequence[float]
) -> Batches:
    """For each subtree group replica, buffer the row blocks (which sort first), then stream the parts to score them."""
    records = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    for _, replica_records in groupby(records, itemgetter("plot", "copy")):
        blocks = []
        while (record := next(replica_records))["block"]:
            blocks.append(record["block"])
        rows = rows_in(pa.chunked_array([blocks], pa.binary()), SIMILARITY_COLUMNS)
        subtrees = (
            _deserialize_subtrees(plots.value.trunks, part)
            for part in chain([record], replica_records)
        )
        yield pa.record_batch(
            {
                "key": rows["key"].copy(),
                "_votes": summed_votes(subtrees, rows, label_range),
            }
        )


def _read_model_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_PART)).parquet(folder)


def _serialize_model_part(
    grove: TreeEnsemble, key: Sequence[int], tops: np.ndarray, nodes: np.ndarray
) -> dict:
    splits = nodes[nodes["predictor"] != LEAF]
    gains = np.bincount(
        grove.column_of(splits["predictor"].astype(int), splits["value"]) + 1,
        splits["gain"],
    )
    nonzero_gains = [(column, gains[column]) for column in np.flatnonzero(gains)]
    payload = {
        "tops": tops.tobytes(),
        "nodes": get_routing_fields(nodes).tobytes(),
        "gains": nonzero_gains,
    }
    return (
        dict(zip(_PART_KEY, key, strict=True))
        | payload
        | {"n_bytes": tops.nbytes + len(payload["nodes"])}
    )


def _to_model_part_batches(
    plot: int,
    _: np.ndarray,
    crops: Iterator[FittedSubtrees],
    grove: TreeEnsemble,
    batch: int,
) -> Batches:
    for part_no, subtrees in enumerate(crops if plot != NO_SUBTREE_GROUP else ()):
        yield pa.RecordBatch.from_pylist(
            [
                _serialize_model_part(
                    grove, (batch, plot, part_no), subtrees.bundle.names, subtrees.nodes
                )
            ],
            _PART,
        )


def fit_forest(
    data: DataFrame | TrainingSet,
    settings: RandomForestSettings = DEFAULT_FOREST,
    key: str = "row_id",
) -> Forest:
    """Grow a forest on rows that have no null predictor, or on a training set prepared from such rows."""
    training_set = (
        data
        if isinstance(data, TrainingSet)
        else TrainingSet.prepare(data.drop("fold"), key)
    )
    spark = training_set.rows.sparkSession
    trees = training_set.trees([NO_FOLD], settings.ntrees, [settings.mtry])
    folder = new_folder(spark, "forest")
    parts_df = spark.createDataFrame(_PART.empty_table())
    batch = 0
    start = 0
    while start < len(trees):
        ensemble = settings.grove(
            trees[start : start + training_set.trees_at_once], training_set.n_types
        )
        groups, subtrees_df = training_set.grow(
            ensemble,
            partial(_to_model_part_batches, grove=ensemble, batch=batch),
            parts_df.schema,
        )
        trunk_part = _serialize_model_part(
            ensemble,
            (batch, NO_SUBTREE_GROUP, 0),
            groups.tops(NO_SUBTREE_GROUP)["name"],
            groups.trunks,
        )
        trunk_part = spark.createDataFrame(
            pa.Table.from_pylist([trunk_part | {"plots": groups.plot.tobytes()}], _PART)
        )
        subtrees_df.union(trunk_part).write.options(**LARGE_ROW_OPTIONS).parquet(
            folder, mode="append"
        )
        parts_df = _read_model_parts(spark, folder)
        batch = batch + 1
        start = start + groups.n_trees
    return Forest(training_set.codes, parts_df, len(trees), training_set.label_range)


def top_features(importances_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the most important design columns, including ties, with indicators labelled like ``Type = Office``."""
    ranked_df = importances_df.where("overall IS NOT NULL").select(
        "feature",
        replace_text(col("feature"), {PROPERTY_TYPE_COL: "Type = "}).alias("label"),
        "overall",
        rank().over(unpartitioned_window(desc("overall"))).alias("feature_rank"),
    )
    return ranked_df.where(col("feature_rank") <= count)
