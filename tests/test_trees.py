"""Tests for regression trees against a brute-force reference that evaluates every threshold."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from joulebook.models.nodes import split_gain, create_leaves
from joulebook.models.trunks import compute_gain_bounds
from joulebook.plans.inputs import read_holdout
from joulebook.plans.trees import tree_segment_rules
from joulebook.schema import EUI_COL
from tests.building import (
    column,
    build_design_matrix,
    write_dataset,
)


def squared_error(labels: np.ndarray) -> float:
    return float(((labels - labels.mean()) ** 2).sum())


def reference_pruned_cost(
    values: np.ndarray, labels: np.ndarray, leaf_penalty: float
) -> float:
    """Return the cost-complexity of the pruned greedy tree, evaluating every threshold."""
    leaf_cost = squared_error(labels) + leaf_penalty
    n = len(labels)
    best_gain, left_mask = 0, None
    for feature in values.T if n >= 20 else ():
        order = np.argsort(feature)
        sizes = np.arange(1, n)
        sums = np.cumsum(labels[order] - labels.mean())[:-1]
        gains = (
            sums**2
            * n
            / (sizes * (n - sizes))
            * ((np.diff(feature[order]) > 0) & (sizes >= 7) & (n - sizes >= 7))
        )
        if gains.max() > best_gain:
            best_gain, left_mask = (
                gains.max(),
                feature <= feature[order][gains.argmax()],
            )
    if left_mask is None:
        return leaf_cost
    return min(
        leaf_cost,
        sum(
            reference_pruned_cost(values[mask], labels[mask], leaf_penalty)
            for mask in (left_mask, ~left_mask)
        ),
    )


def build_reference_tree(
    values: np.ndarray, labels: np.ndarray, node_id: int = 1
) -> dict[int, tuple]:
    """Build a tree by exhaustive split search, mapping each node ID to its labels, design column and threshold."""
    splits = []
    for col_idx, feature in enumerate(values.T if len(labels) >= 20 else ()):
        distinct = np.unique(feature)
        for threshold in (distinct[1:] + distinct[:-1]) / 2:
            child_labels = labels[feature <= threshold], labels[feature > threshold]
            if min(map(len, child_labels)) >= 7:
                splits.append(
                    (
                        squared_error(labels) - sum(map(squared_error, child_labels)),
                        col_idx,
                        threshold,
                    )
                )
    if (best_gain := max(splits, default=[0])[0]) < 1e-9:
        return {node_id: (labels, None, None)}
    col_idx, threshold = min(
        split[1:] for split in splits if split[0] >= best_gain * (1 - 1e-9)
    )
    left_mask = values[:, col_idx] <= threshold
    descendants = build_reference_tree(
        values[left_mask], labels[left_mask], 2 * node_id
    ) | build_reference_tree(values[~left_mask], labels[~left_mask], 2 * node_id + 1)
    return {node_id: (labels, col_idx, threshold)} | descendants


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    return read_holdout(spark, data_dir)


def assert_nodes_match_rows(nodes_df: DataFrame, rows: list[dict]):
    nodes = {node.node_id: node for node in nodes_df.collect()}
    labels = np.array([row[EUI_COL] for row in rows])
    node_masks = {1: np.ones(len(rows), bool)}
    for node_id, node in sorted(nodes.items()):
        node_labels = labels[node_masks[node_id]]
        assert (node.n_rows, node.mean_eui, node.sse) == pytest.approx(
            (len(node_labels), node_labels.mean(), squared_error(node_labels)), abs=1e-6
        )
        assert node.n_rows >= (20 if node.feature else 7)
        if node.feature:
            left_mask = (
                build_design_matrix(rows, [node.feature])[:, 0] <= node.threshold
            )
            node_masks[2 * node_id], node_masks[2 * node_id + 1] = (
                node_masks[node_id] & left_mask,
                node_masks[node_id] & ~left_mask,
            )
    assert set(node_masks) == set(nodes)


@given(
    *(
        st.lists(st.integers(0, 800), min_size=min_size, max_size=12)
        for min_size in (0, 1, 0)
    )
)
def test_split_gain_within_a_bin_never_exceeds_its_upper_bound(
    before_bin, in_bin, after_bin
):
    labels = np.array(before_bin + in_bin + after_bin, float)
    bin_end = len(before_bin + in_bin)
    deviations = labels - labels.mean()
    left_sizes = np.arange(len(before_bin), bin_end + 1)
    bin_deviations = deviations[len(before_bin) : bin_end]
    prefix_sums = np.append(0, np.cumsum(deviations))
    bin_stats = {
        "low": 0,
        "high": 1,
        "weight": len(bin_deviations),
        "excess": bin_deviations.sum(),
        "squares": bin_deviations @ bin_deviations,
    }
    bin_stats |= {
        "weight_before": len(before_bin),
        "excess_before": prefix_sums[len(before_bin)],
    }
    [bound] = compute_gain_bounds(
        np.rec.fromrecords([tuple(bin_stats.values())], names=list(bin_stats)),
        len(labels),
    )
    assert (
        split_gain(left_sizes, len(labels) - left_sizes, prefix_sums[left_sizes]).max()
        <= bound + 1e-6
    )
