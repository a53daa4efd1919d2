"""Within a task, the heavier child of a large node reuses its parent's histograms, saving work without changing the tree."""

import numpy as np
import pytest

from joulebook.models.fronts import Front, HeavyPathHistograms
from joulebook.models.nodes import (
    NO_FOLD,
    ROW_DTYPE,
    TREE_DTYPE,
    TYPE_PREDICTOR_INDEX,
    TreeEnsemble,
    get_routing_fields,
)
from tests.test_tree_tasks import (
    make_ensemble_spec,
    grow_trees_locally,
    make_mixed_cardinality_rows,
)

LARGE_NODE_PATCH_TARGET = "joulebook.models.branches._LARGE_NODE"
LABEL_GENERATORS = {
    "smooth": lambda rows: rows["label"],
    "tied": lambda rows: rows["label"] // 100,
    "huge outliers": lambda rows: np.where(rows["key"] % 97 == 0, 1e6, rows["label"]),
    "mostly zero": lambda rows: rows["label"]
    * (rows["values"][:, TYPE_PREDICTOR_INDEX] == 3),
    "mostly constant": lambda rows: np.where(
        rows["values"][:, 4] > 90, rows["label"], 0.1
    ),
}


@pytest.mark.parametrize("labels", LABEL_GENERATORS)
def test_histogram_reuse_gives_bitwise_identical_splits_and_means(monkeypatch, labels):
    rows = make_mixed_cardinality_rows(3000)
    rows["values"][:400] = rows["values"][0]
    rows["label"] = LABEL_GENERATORS[labels](rows)
    monkeypatch.setattr(LARGE_NODE_PATCH_TARGET, np.inf)
    without_reuse = grow_trees_locally(make_ensemble_spec(4), rows)
    monkeypatch.setattr(LARGE_NODE_PATCH_TARGET, 32)
    with_reuse = grow_trees_locally(make_ensemble_spec(4), rows)
    assert (
        get_routing_fields(with_reuse).tobytes()
        == get_routing_fields(without_reuse).tobytes()
    )
    assert with_reuse["gain"] == pytest.approx(without_reuse["gain"])


def test_rows_are_not_reaggregated_for_each_property_type_split(monkeypatch):
    rows = np.zeros(30_000, ROW_DTYPE)
    aggregated_weights = []
    original_measured = Front.measured
    rows["key"] = np.arange(len(rows))
    rows["label"] = rows["values"][:, TYPE_PREDICTOR_INDEX] = rows["key"] % 30
    monkeypatch.setattr(
        Front,
        "measured",
        lambda frontier: aggregated_weights.append(frontier.amounts.real.sum())
        or original_measured(frontier),
    )
    nodes = grow_trees_locally(
        TreeEnsemble(
            np.array([(0, 20, NO_FOLD, 0, 0)], TREE_DTYPE), 30, min_split=6, seed=1
        ),
        rows,
    )
    assert nodes["weight"].sum() > 15 * len(rows)
    assert sum(aggregated_weights) < 5 * len(rows)


def test_emptied_joint_bins_have_no_residual_rounding_error(monkeypatch):
    joint_histograms = []
    original_shed = HeavyPathHistograms.shed
    monkeypatch.setattr(
        HeavyPathHistograms,
        "shed",
        lambda self: joint_histograms.append(self.by_combination)
        or original_shed(self),
    )
    rows = make_mixed_cardinality_rows(6000)
    rows["label"] += 300 * (rows["values"][:, 0] == 0)
    grow_trees_locally(make_ensemble_spec(2), rows)
    empty_bins = np.concatenate(
        [histogram[histogram.real == 0] for histogram in joint_histograms]
    )
    assert len(empty_bins) and not empty_bins.any()
