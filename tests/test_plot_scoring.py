"""Tests for scoring with a forest that is too large to broadcast."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import collect_set, spark_partition_id

from joulebook.models import forest
from joulebook.models.nodes import ROOT, create_leaves, get_routing_fields
from joulebook.models.plots import SubtreeGroups, deal_rows, estimate_tasks_per_group
from joulebook.models.votes import Subtrees, summed_votes
from joulebook.operators.joins import BROADCAST_LIMIT_SETTING
from joulebook.schema import AREA_COL, EUI_COL, PREDICTORS, SCORE_COL, PROPERTY_TYPE_COL
from joulebook.sources.workspace import store
from tests.building import column, make_large_panel_df, with_settings
from tests.test_tree_tasks import (
    to_record_batches,
    make_ensemble_spec,
    grow_trees_locally,
    make_mixed_cardinality_rows,
)


def test_subtree_group_scores_rows_in_predictor_order_and_preserves_votes_per_key(
    monkeypatch,
):
    rows = make_mixed_cardinality_rows(500)
    scored_batches = []
    tree = Subtrees(
        create_leaves([ROOT]),
        np.array([ROOT]),
        get_routing_fields(grow_trees_locally(make_ensemble_spec(1), rows)),
    )
    empty_record = {"plot": 0, "copy": 0, "block": None, "tops": None, "nodes": None}
    records = [empty_record | {"block": half.tobytes()} for half in np.split(rows, 2)]
    records.append(
        empty_record | {"tops": tree.tops.tobytes(), "nodes": tree.nodes.tobytes()}
    )
    monkeypatch.setattr(
        forest,
        "summed_votes",
        lambda *args: scored_batches.append(args[1]) or summed_votes(*args),
    )
    subtree_groups = SimpleNamespace(value=SubtreeGroups(tree.trunks, np.zeros(1, int)))
    [votes] = forest._predict_by_partition(
        [pa.RecordBatch.from_pylist(records)], subtree_groups, (0, 400)
    )

    assert (
        votes.sort_by("key")["_votes"].to_pylist()
        == summed_votes([tree], rows, (0, 400)).tolist()
    )
    sort_keys = scored_batches[0]["values"][
        :, [PREDICTORS.index(name) for name in (PROPERTY_TYPE_COL, SCORE_COL, AREA_COL)]
    ].tolist()
    assert sort_keys == sorted(sort_keys)


def test_rows_are_partitioned_by_predictor_values_before_routing(spark, monkeypatch):
    session = spark.newSession()
    scores_per_partition = []
    df = make_large_panel_df(
        session, 2000, **{SCORE_COL: "id % 100", EUI_COL: "200D - id % 100"}
    )
    model = forest.fit_forest(df, forest.RandomForestSettings(ntrees=2))
    broadcast_predictions = column(model.predict(df), "predicted", "row_id")

    def spy_deal_rows(input_df, subtree_groups):
        partitions_df = input_df.groupBy(spark_partition_id()).agg(
            collect_set(f"_{SCORE_COL}").alias("scores")
        )
        scores_per_partition.extend(
            len(partition.scores) for partition in partitions_df.collect()
        )
        return deal_rows(input_df, subtree_groups)

    monkeypatch.setattr(forest, "deal_rows", spy_deal_rows)
    monkeypatch.setattr("joulebook.models.rows._ROWS_AT_ONCE", 200)
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    assert column(model.predict(df), "predicted", "row_id") == broadcast_predictions
    assert max(scores_per_partition) < 20
    assert model.predict(df.where("row_id < 0")).isEmpty()


def test_task_counts_are_estimated_from_sample_and_unsampled_group_gets_one_task(
    spark, monkeypatch
):
    rows = make_mixed_cardinality_rows(60_000)
    top_nodes = create_leaves([1, 2, 3])
    sample_sizes = []
    rows["values"][-1, 0], top_nodes["predictor"][0], top_nodes["value"][0] = 9, 0, 5
    df = spark.createDataFrame(pa.Table.from_batches(to_record_batches(rows)))
    subtree_groups = spark.sparkContext.broadcast(
        SubtreeGroups(top_nodes, np.array([-1, 0, 1]))
    )

    def spy_deal_rows(sample_df, *args):
        sample_sizes.append(sample_df.count())
        return deal_rows(sample_df, *args)

    monkeypatch.setattr("joulebook.models.plots.deal_rows", spy_deal_rows)
    assert estimate_tasks_per_group(df, subtree_groups, 40_000).tolist() == [2, 1]
    assert sample_sizes[0] < len(rows) / 8
    assert estimate_tasks_per_group(
        df.where("key < 100"), subtree_groups, 40
    ).tolist() == [3, 0]
    assert estimate_tasks_per_group(
        df.where("key < 0"), subtree_groups, 40
    ).tolist() == [0, 0]


def test_subtree_group_without_rows_emits_no_votes():
    nodes = get_routing_fields(
        grow_trees_locally(make_ensemble_spec(1), make_mixed_cardinality_rows(50))
    )
    record = {
        "plot": 0,
        "copy": 0,
        "block": None,
        "tops": np.array([ROOT]).tobytes(),
        "nodes": nodes.tobytes(),
    }
    subtree_groups = SimpleNamespace(
        value=SubtreeGroups(create_leaves([ROOT]), np.zeros(1, int))
    )
    assert not any(
        map(
            len,
            forest._predict_by_partition(
                [pa.RecordBatch.from_pylist([record])], subtree_groups, (0, 400)
            ),
        )
    )


def test_scoring_input_is_materialized_without_duplicate_predictor_columns(
    spark, monkeypatch
):
    df = make_large_panel_df(
        with_settings(spark, {BROADCAST_LIMIT_SETTING: 0}), 20, **{EUI_COL: "70D"}
    )
    stored_columns = []
    monkeypatch.setattr(
        forest,
        "store",
        lambda *args: stored_columns.append(args[0].columns) or store(*args),
    )
    assert (
        column(
            forest.fit_forest(df, forest.RandomForestSettings(ntrees=1)).predict(df),
            "predicted",
        )
        == [70] * 20
    )
    assert stored_columns == [[*df.columns, f"_{PROPERTY_TYPE_COL}", "_key"]]
