"""Task-level tree training and scoring must give exact results with bounded work and memory."""

import tracemalloc
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from joulebook.models import trunks
from joulebook.models.branches import SubtreeBuilder, Bundle, batch_nodes
from joulebook.models.nodes import (
    LEAF,
    NO_FOLD,
    ROOT,
    ROW_DTYPE,
    TREE_DTYPE,
    TYPE_PREDICTOR_INDEX,
    ColumnCache,
    LevelwiseRouter,
    TreeEnsemble,
    left_child,
    create_leaves,
)
from joulebook.models.plots import (
    SubtreeGroups,
    deal_rows,
    plan_subtree_groups,
    rows_in,
)
from joulebook.models.routing import Router
from joulebook.models.rows import FEATURE_COLUMNS, pack_row_blocks, iter_row_arrays


def make_mixed_cardinality_rows(n_rows: int) -> np.ndarray:
    """Generate rows with low- and high-cardinality predictors, some sparse and some derived from the first."""
    rng = np.random.default_rng(0)
    rows = np.zeros(n_rows, ROW_DTYPE)
    values = rng.integers(
        [3, 6, 130, 9, 100, 10**6, 500, 2, 1, 1, 1, 1], size=(n_rows, 12)
    )
    values[:, [3, 6]] *= rng.random((n_rows, 2)) < 0.1
    values[:, 8:] = (values[:, :1] + np.arange(4)) % 3
    rows["key"], rows["values"] = np.arange(n_rows), values
    rows["label"] = values @ [
        5,
        20,
        0.1,
        2,
        1,
        1e-5,
        0.01,
        3,
        1,
        1,
        1,
        1,
    ] + rng.uniform(0, 30, n_rows)
    return rows


def make_ensemble_spec(n_trees: int, **tree_params) -> TreeEnsemble:
    return TreeEnsemble(
        np.array([(n, 8, NO_FOLD, 0, 0) for n in range(n_trees)], TREE_DTYPE),
        6,
        min_split=6,
        seed=1,
        **tree_params,
    )


def grow_trees_locally(grove: TreeEnsemble, rows: np.ndarray) -> np.ndarray:
    [node_batch] = batch_nodes(
        (tree << 32 | ROOT, np.arange(len(rows))) for tree in range(len(grove.trees))
    )
    builder = SubtreeBuilder(grove, rows)
    return builder.grow(node_batch, builder.weights(node_batch))


def measure_peak_bytes(function: Callable, *args) -> int:
    tracemalloc.start()
    try:
        function(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_every_forest_split_is_optimal_among_sampled_features(monkeypatch):
    monkeypatch.setattr("joulebook.models.branches._MEMBERS_PER_STEP", 100)
    rows = make_mixed_cardinality_rows(400)
    ensemble = make_ensemble_spec(3)
    nodes = {node["name"]: node for node in grow_trees_locally(ensemble, rows)}
    design = np.hstack(
        [
            rows["values"][:, :1],
            rows["values"][:, [1]] == np.arange(1, 6),
            rows["values"][:, 2:],
        ]
    )
    queue = [
        (tree << 32 | ROOT, ensemble.weights(tree, rows, np.arange(400)))
        for tree in range(3)
    ]

    def weighted_sse(weight: np.ndarray) -> float:
        return weight @ (rows["label"] - np.average(rows["label"], weights=weight)) ** 2

    for node_id, weight in queue:
        node, draw_ranks = nodes.pop(node_id), ensemble.turns(
            np.array([node_id]), np.arange(ensemble.n_columns)
        )
        splittable_cols = [
            col_idx
            for col_idx in np.argsort(draw_ranks)
            if np.ptp(design[weight > 0, col_idx])
        ] * int(weight.sum() > 5)
        assert (node["predictor"] != LEAF) == bool(splittable_cols)
        splits = []
        for col_idx in [
            col_idx for col_idx in splittable_cols if draw_ranks[col_idx] < 8
        ] or splittable_cols[:1]:
            distinct = np.unique(design[weight > 0, col_idx])
            for threshold in (distinct[1:] + distinct[:-1]) / 2:
                right_weight = weight * (design[:, col_idx] > threshold)
                splits.append(
                    (
                        weighted_sse(weight)
                        - weighted_sse(right_weight)
                        - weighted_sse(weight - right_weight),
                        col_idx,
                        threshold,
                        right_weight,
                    )
                )
        if splits:
            best_gain = max(split[0] for split in splits)
            gain, col_idx, threshold, right_weight = next(
                split for split in splits if split[0] >= best_gain * (1 - 1e-9)
            )
            assert ensemble.column_of(int(node["predictor"]), node["value"]) == col_idx
            assert (
                node["predictor"] == TYPE_PREDICTOR_INDEX or node["value"] == threshold
            )
            assert node["gain"] == pytest.approx(gain)
            queue += [
                (left_child(node_id), weight - right_weight),
                (left_child(node_id) + 1, right_weight),
            ]
    assert not nodes


def test_growing_many_subtrees_uses_bounded_memory_per_row():
    rows = make_mixed_cardinality_rows(20_000)
    ensemble = make_ensemble_spec(50, max_depth=3)
    node_batch = Bundle(
        np.arange(50) << 32 | ROOT,
        np.full(50, len(rows)),
        np.tile(np.arange(len(rows)), 50),
    )
    builder = SubtreeBuilder(ensemble, rows)
    assert measure_peak_bytes(
        builder.grow, node_batch, builder.weights(node_batch)
    ) < 65 * len(node_batch.members)


def to_record_batches(rows: np.ndarray) -> list[pa.RecordBatch]:
    columns = {name: rows[name] for name in ("key", "fold", "label")} | dict(
        zip(FEATURE_COLUMNS, rows["values"].T, strict=True)
    )
    return pa.table(columns).to_batches(10_000)


def test_top_tree_node_histograms_cover_all_predictors_in_few_scans(monkeypatch):
    rows = make_mixed_cardinality_rows(100_000)
    ensemble = make_ensemble_spec(1)
    scanned_counts = []
    bincount = np.bincount
    edges = [
        np.quantile(values, np.linspace(0, 1, 128), method="lower")
        for values in rows["values"].T
    ]
    state = SimpleNamespace(
        value=(ensemble, create_leaves([]), {ROOT: (create_leaves([ROOT]), None)})
    )
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: scanned_counts.append(len(indices))
        or bincount(indices, *args),
    )
    [batch] = trunks._build_partition_histograms(to_record_batches(rows), edges, state)
    histograms = trunks._merge_table_histograms(pa.table(batch))
    weight = ensemble.weights(0, rows, np.arange(len(rows)))
    assert sum(scanned_counts) < 18 * np.count_nonzero(weight)
    assert (
        bincount(histograms["cell"] >> 32, histograms["weight"]).tolist()
        == [weight.sum()] * 12
    )
    for bin_id, low, high, *sums in histograms[::5].tolist():
        weight_in_bin = (
            weight
            * (low <= rows["values"][:, bin_id >> 32])
            * (rows["values"][:, bin_id >> 32] <= high)
        )
        assert sums == pytest.approx(
            [(weight_in_bin * rows["label"] ** power).sum() for power in range(3)]
        )


def test_subtree_groups_receive_exactly_their_rows_and_are_ordered_heaviest_first(
    spark,
):
    rows = make_mixed_cardinality_rows(3000)
    nodes = grow_trees_locally(make_ensemble_spec(9, max_depth=5), rows)
    df = spark.createDataFrame(pa.Table.from_batches(to_record_batches(rows)))
    groups = plan_subtree_groups(df, nodes, 2000, 2500, 5000)
    weights = [groups.tops(group_id)["weight"].sum() for group_id in range(groups.size)]
    assert len(weights) > 5 and weights == sorted(weights, reverse=True)

    row_group_ids = groups.plot[LevelwiseRouter(nodes).leaves_from_roots(rows)]
    group_blocks = deal_rows(df, spark.sparkContext.broadcast(groups)).toArrow()
    for group_id in range(groups.size):
        blocks = group_blocks["block"].filter(
            group_blocks["plot"].to_numpy() == group_id
        )
        assert (
            rows_in(blocks).tobytes()
            == rows[(row_group_ids == group_id).any(axis=0)].tobytes()
        )


def test_levelwise_routing_has_low_memory_overhead_and_matches_bitmask_routing():
    rows = make_mixed_cardinality_rows(100_001)
    nodes = grow_trees_locally(make_ensemble_spec(5), rows[:300])
    row_indices = np.tile(np.arange(len(rows)), 5)
    routing_args = (np.arange(5) << 32 | ROOT, len(rows), rows, row_indices)
    assert measure_peak_bytes(LevelwiseRouter(nodes).leaves, *routing_args) < 12 * len(
        row_indices
    )

    leaf_ids = np.zeros((5, len(rows)), int)
    for node_id, node_rows in Router(nodes, ColumnCache(rows)).reaching(
        nodes["name"][nodes["predictor"] == LEAF]
    ):
        leaf_ids[node_id >> 32, node_rows] += node_id
    assert np.array_equal(
        leaf_ids.ravel(), nodes["name"][LevelwiseRouter(nodes).leaves(*routing_args)]
    )


def test_rows_are_shuffled_in_small_blocks_and_copied_once_on_read_and_on_concatenation(
    spark,
):
    rows = make_mixed_cardinality_rows(270_000)
    batches = to_record_batches(rows[::-1])
    single_group_bc = spark.sparkContext.broadcast(
        SubtreeGroups(create_leaves([ROOT]), np.zeros(1, int))
    )
    assert (
        b"".join(chunk.tobytes() for chunk in iter_row_arrays(batches))
        == rows[::-1].tobytes()
    )
    assert measure_peak_bytes(next, iter_row_arrays(batches)) < 1.1 * rows.nbytes

    group_blocks = deal_rows(
        spark.createDataFrame(pa.Table.from_batches(batches[-4:])).coalesce(1),
        single_group_bc,
    ).toArrow()
    assert group_blocks["size"].to_numpy().max() * ROW_DTYPE.itemsize <= 1 << 20
    assert rows_in(group_blocks["block"]).tobytes() == rows[:40_000].tobytes()
    assert (
        measure_peak_bytes(rows_in, group_blocks["block"]) < 1.3 * rows[:40_000].nbytes
    )


def test_rows_pack_into_few_spark_records_and_round_trip_unchanged(spark):
    rows = make_mixed_cardinality_rows(20_000)
    packed = pack_row_blocks(
        spark.createDataFrame(pa.Table.from_batches(to_record_batches(rows))).coalesce(
            1
        )
    ).toArrow()
    [unpacked] = iter_row_arrays(packed.to_batches())
    assert len(packed) == 3
    assert unpacked.tobytes() == rows.tobytes()
