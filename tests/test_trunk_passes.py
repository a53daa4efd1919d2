"""Work shared across top-tree training passes, or across trees, is computed only once."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from joulebook.models import training, trunks
from joulebook.models.forest import RandomForestSettings, fit_forest
from joulebook.models.nodes import (
    LEAF,
    NO_FOLD,
    TYPE_PREDICTOR_INDEX,
    ColumnCache,
    LevelwiseRouter,
)
from joulebook.models.routing import Router
from joulebook.schema import EUI_COL, SCORE_COL
from joulebook.sources.workspace import store
from tests.building import column, make_large_panel_df, with_task_row_limit
from tests.comparing import work_done
from tests.test_tree_tasks import (
    to_record_batches,
    make_ensemble_spec,
    grow_trees_locally,
    make_mixed_cardinality_rows,
)


def test_precomputed_bins_are_compact_and_give_same_histograms_without_rebinning(
    spark, monkeypatch
):
    rows = make_mixed_cardinality_rows(20_000)
    ensemble = make_ensemble_spec(2, max_depth=2)
    rows["fold"], ensemble.trees["fold"] = rows["key"] % 3 + 7, 8
    nodes = grow_trees_locally(ensemble, rows)
    edges = [np.unique(values[:100]) for values in rows["values"].T]
    searches = {
        node["name"].item(): (node, None)
        for node in nodes[nodes["predictor"] == LEAF, None]
    }
    state = SimpleNamespace(value=(ensemble, nodes, searches))
    df = spark.createDataFrame(pa.Table.from_batches(to_record_batches(rows))).coalesce(
        1
    )
    binned = trunks.bin_rows(df, edges).toArrow()
    expected = list(
        trunks._build_partition_histograms(to_record_batches(rows), edges, state)
    )

    monkeypatch.delattr(trunks, "_joint_bins")
    assert (
        list(trunks._build_partition_histograms(binned.to_batches(), edges, state))
        == expected
    )
    assert sum(map(len, expected)) == 8
    assert binned.nbytes < rows.nbytes / 2


def test_router_skips_comparisons_for_splits_outside_the_value_range(monkeypatch):
    rows = make_mixed_cardinality_rows(2000)
    compared_predictors = set()
    original_going_right = Router._going_right
    nodes = grow_trees_locally(make_ensemble_spec(9, max_depth=8), rows)
    rows["values"][:, [TYPE_PREDICTOR_INDEX, 4]] = (
        3,
        nodes["value"][nodes["predictor"] == 4][0],
    )
    rows["values"][:, 2] = np.where(rows["key"] % 2, 500, np.nan)
    monkeypatch.setattr(
        Router,
        "_going_right",
        lambda *args: compared_predictors.add(args[1]) or original_going_right(*args),
    )
    leaf_ids = np.zeros((9, len(rows)), int)
    for node_id, node_rows in Router(nodes, ColumnCache(rows)).reaching(
        nodes["name"][nodes["predictor"] == LEAF]
    ):
        leaf_ids[node_id >> 32, node_rows] += node_id
    assert np.array_equal(
        leaf_ids, nodes["name"][LevelwiseRouter(nodes).leaves_from_roots(rows)]
    )
    assert compared_predictors & {TYPE_PREDICTOR_INDEX, 2, 4} == {2}


def test_subtree_groups_are_sized_and_populated_without_decoding_rows_again(spark):
    panel_df = make_large_panel_df(
        with_task_row_limit(spark, 20_000),
        24_000,
        **{SCORE_COL: "id % 8", EUI_COL: "50D + id % 8"},
    )
    training_set = training.TrainingSet.prepare(panel_df)
    ensemble = RandomForestSettings().grove(
        training_set.trees([NO_FOLD]), training_set.n_types
    )
    assert not training_set._bins.isEmpty()
    with work_done(spark) as metrics:
        _, sizes_df = training_set.grow(
            ensemble,
            lambda _, group_rows, subtrees: [pa.record_batch({"n": [len(group_rows)]})],
            "n long",
        )
        assert sum(group.n for group in sizes_df.collect()) == 24_000
    assert metrics["rows_read"] < 1.1 * 24_000
