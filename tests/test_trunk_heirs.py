"""The heavier child of a top-tree node uses histogram subtraction, saving work without changing the tree."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from joulebook.models import trunks
from joulebook.models.nodes import (
    LEAF,
    NO_FOLD,
    ROW_DTYPE,
    TREE_DTYPE,
    TYPE_PREDICTOR_INDEX,
    TreeEnsemble,
)
from joulebook.sources.workspace import get_shared_folder
from tests.test_tree_tasks import (
    to_record_batches,
    make_ensemble_spec,
    grow_trees_locally,
    make_mixed_cardinality_rows,
)


def grow_and_verify_top_levels(
    spark, grove: TreeEnsemble, rows: np.ndarray, weight_limit: int
) -> np.ndarray:
    """Grow top trees on Spark, asserting they match the large nodes of locally grown trees and leave no scratch table."""
    df = spark.createDataFrame(pa.Table.from_batches(to_record_batches(rows))).coalesce(
        1
    )
    edges = [
        np.quantile(values, np.linspace(0, 1, 128), method="lower")
        for values in rows["values"].T
    ]
    initial_scratch_dirs = set(Path(get_shared_folder(spark)).glob("scratch-*"))
    nodes = trunks.grow_top_trees(
        df, grove, edges, rows["label"].mean(), weight_limit, 1000
    )
    local_nodes = grow_trees_locally(grove, rows)
    splits = nodes[nodes["predictor"] != LEAF]
    expected = local_nodes[
        (local_nodes["predictor"] != LEAF) & (local_nodes["weight"] > weight_limit)
    ]
    exact_fields = ["name", "predictor", "value", "weight"]
    assert splits[exact_fields].tolist() == expected[exact_fields].tolist()
    for field in ("mean", "sse", "gain"):
        assert splits[field] == pytest.approx(expected[field], rel=1e-9)
    assert len(nodes) == 2 * len(splits) + len(grove.trees)
    assert set(Path(get_shared_folder(spark)).glob("scratch-*")) == initial_scratch_dirs
    return nodes


def test_only_rows_of_the_lighter_child_are_reaggregated(spark, monkeypatch):
    rows = np.zeros(800, ROW_DTYPE)
    aggregated_weights = []
    original_one_pass = trunks._one_pass
    rows["key"] = np.arange(len(rows))
    rows["values"][:, TYPE_PREDICTOR_INDEX] = rows["key"] % 8
    rows["label"] = (rows["key"] % 8) ** 2 + rows["key"] % 61

    def spy_one_pass(df, n_tasks, edges, state, *args):
        aggregated_weights.extend(
            search.node["weight"].item() for search in state.value[-1].values()
        )
        return original_one_pass(df, n_tasks, edges, state, *args)

    monkeypatch.setattr(trunks, "_one_pass", spy_one_pass)
    nodes = grow_and_verify_top_levels(
        spark,
        TreeEnsemble(
            np.array([(0, np.inf, NO_FOLD, 0, 0)], TREE_DTYPE), 8, min_split=6
        ),
        rows,
        300,
    )
    assert np.count_nonzero(nodes["predictor"] != LEAF) == 5
    assert sum(aggregated_weights) == 4 * 100


def test_histogram_subtraction_is_exact_with_extreme_outliers_and_deferred_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(trunks, "_NODES_PER_PASS", 3)
    rows = make_mixed_cardinality_rows(1000)
    rows["label"][rows["values"][:, 4] > 95] = 1e11
    grow_and_verify_top_levels(spark, make_ensemble_spec(4, max_depth=3), rows, 400)
