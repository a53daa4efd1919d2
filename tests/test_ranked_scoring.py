"""Rank-encoded forest scoring must route rows to the same leaves as scoring on raw feature values."""

import numpy as np
import pyarrow as pa
import pytest

from joulebook.models import forest
from joulebook.models.branches import batch_nodes
from joulebook.models.nodes import (
    LEAF,
    ROOT,
    TYPE_PREDICTOR_INDEX,
    LevelwiseRouter,
    create_leaves,
)
from joulebook.models.ranks import RankedRows
from joulebook.models.rows import FEATURE_COLUMNS
from joulebook.models.votes import Subtrees, summed_votes
from joulebook.schema import SCORE_COL
from tests.building import column, make_df, make_panel_rows
from tests.test_tree_tasks import (
    to_record_batches,
    make_ensemble_spec,
    grow_trees_locally,
    make_mixed_cardinality_rows,
)


@pytest.mark.parametrize("types", [range(8), [3], [0, 5]])
def test_rank_routing_matches_value_routing_for_threshold_infinite_and_nan_values(
    types,
):
    rng = np.random.default_rng(1)
    rows = make_mixed_cardinality_rows(9000)
    nodes = grow_trees_locally(make_ensemble_spec(3), rows[:500])
    values = rows["values"]
    for predictor in range(values.shape[1]):
        edge_cases = np.append(
            nodes["value"][nodes["predictor"] == predictor],
            [np.nan, np.inf, -np.inf, -0.0] * 9,
        )
        values[:, predictor] = np.where(
            rng.random(9000) < 0.3, rng.choice(edge_cases, 9000), values[:, predictor]
        )
    values[:, TYPE_PREDICTOR_INDEX] = rng.choice(types, 9000)
    for subset in (rows, rows[:1]):
        [node_batch] = batch_nodes(
            (tree << 32 | ROOT, np.arange(len(subset))) for tree in range(3)
        )
        leaves = RankedRows(subset).leaves(nodes, node_batch)
        assert np.array_equal(
            leaves, LevelwiseRouter(nodes).leaves_from_roots(subset).ravel()
        )
        assert set(nodes["predictor"][leaves]) == {LEAF}


def test_rows_are_ranked_once_for_all_forest_parts(monkeypatch):
    rows = make_mixed_cardinality_rows(300)
    ranked_counts = []
    tree = Subtrees(
        create_leaves([ROOT]),
        np.array([ROOT]),
        grow_trees_locally(make_ensemble_spec(1), rows),
    )
    single_tree_votes = summed_votes([tree], rows, (0, 400))
    monkeypatch.setattr(
        "joulebook.models.votes.RankedRows",
        lambda batch: ranked_counts.append(len(batch)) or RankedRows(batch),
    )
    assert np.array_equal(
        summed_votes([tree] * 3, rows, (0, 400)), 3 * single_tree_votes
    )
    assert ranked_counts == [300]


def test_broadcast_forest_scores_small_batches_in_one_pass(monkeypatch):
    rows = make_mixed_cardinality_rows(45_000)
    scored_counts = []
    parts = [
        Subtrees(
            create_leaves([ROOT]),
            np.array([ROOT]),
            grow_trees_locally(make_ensemble_spec(1), rows[:300]),
        )
    ]
    monkeypatch.setattr(
        forest,
        "summed_votes",
        lambda *args: scored_counts.append(len(args[1])) or summed_votes(*args),
    )
    votes = forest._predict_locally(
        (batch.select(FEATURE_COLUMNS).columns for batch in to_record_batches(rows)),
        parts,
        (0, 400),
    )
    assert (
        pa.concat_arrays(list(votes)).to_pylist()
        == summed_votes(parts, rows, (0, 400)).tolist()
    )
    assert scored_counts == [len(rows)]


def test_chained_predictions_stay_aligned_with_rows_across_arrow_batches(spark):
    session = spark.newSession()
    panel_df = make_df(session, "energy_panel", make_panel_rows(200)).coalesce(1)
    model = forest.fit_forest(panel_df, forest.RandomForestSettings(ntrees=2))
    score_update = {SCORE_COL: panel_df[SCORE_COL] + 30}
    expected = [
        column(model.predict(df), "predicted", "row_id")
        for df in (panel_df, panel_df.withColumns(score_update))
    ]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    predictions = (
        model.predict(model.predict(panel_df, "now").withColumns(score_update), "after")
        .toArrow()
        .sort_by("row_id")
    )
    assert [predictions[name].to_pylist() for name in ("now", "after")] == expected
