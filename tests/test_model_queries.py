"""The named tree and forest queries on awkward tables: null predictors, unseen types, and one very common reading."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from joulebook.plans.inputs_sql import IS_COMPLETE, PANEL_SETS
from joulebook.schema import EUI_COL, SCORE_COL, PROPERTY_TYPE_COL
from tests.comparing import QUERIES, SQL_STATEMENTS, run_sql

QUERY_NAMES = (
    "grow_pruned_tree",
    "score_with_tree",
    "score_with_forest",
    "forest_top_features",
    "six_model_predictions",
    "validate_forest_by_type",
    "filings_to_validated_model",
    "prediction_trend_band",
    "six_model_chart_figures",
    "forest_validation_chart",
)


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERY_NAMES,
                pool.map(
                    lambda name: QUERIES[name](spark, awkward_dir).toPandas(),
                    QUERY_NAMES,
                ),
                strict=True,
            )
        )


@pytest.fixture(scope="module")
def sets(awkward_dir):
    names = ("train", "test", "validation")
    return {
        name: run_sql(f"WITH {PANEL_SETS} FROM {name}", awkward_dir).to_pandas()
        for name in names
    }


def test_scored_training_rows_match_leaf_counts_and_means(results, sets):
    nodes = results["grow_pruned_tree"].set_index("node_id")
    scored = results["score_with_tree"]
    leaves = nodes[nodes.feature.isna()]
    actual_by_leaf = scored[scored.set_name == "train"].groupby("leaf_id").actual
    assert sorted(scored.row_id) == sorted(
        [*sets["train"].row_id, *sets["test"].row_id]
    )
    assert dict(actual_by_leaf.size()) == dict(leaves.n_rows)
    assert dict(actual_by_leaf.mean()) == pytest.approx(dict(leaves.mean_eui))


def test_forest_scores_all_holdout_rows_and_beats_mean_baseline(results, sets):
    scored = results["score_with_forest"]
    train_labels = sets["train"][EUI_COL]
    assert scored.predicted.between(train_labels.min(), train_labels.max()).all()
    for name, rows in scored.groupby("set_name"):
        assert sorted(rows.row_id) == sorted(sets[name].row_id)
    assert np.mean((scored.predicted - scored.actual) ** 2) < np.mean(
        (train_labels.mean() - scored.actual) ** 2
    )
    assert (
        results["forest_top_features"].set_index("feature").feature_rank[SCORE_COL] == 1
    )


def test_tree_and_forest_predictions_are_consistent_across_queries(results):
    combined = results["six_model_predictions"].set_index("row_id")
    for model, query in (
        ("cart", "score_with_tree"),
        ("random_forest", "score_with_forest"),
    ):
        standalone = results[query].set_index("row_id").predicted
        assert list(combined[model]) == pytest.approx(list(standalone[combined.index]))
    assert list(combined[combined.type_average.isna()][PROPERTY_TYPE_COL]) == [
        "Only tested"
    ]


def test_validation_by_type_aggregates_forest_predictions(results, sets):
    scored = sets["validation"].merge(results["score_with_forest"], on="row_id")
    report = results["validate_forest_by_type"].set_index(PROPERTY_TYPE_COL)
    assert "Only new" in report.index
    assert dict(report.mean_predicted) == pytest.approx(
        dict(scored.groupby(PROPERTY_TYPE_COL).predicted.mean())
    )


def test_filings_pipeline_predicts_every_complete_row_of_latest_year(
    results, awkward_dir
):
    expected = run_sql(
        f"FROM ({SQL_STATEMENTS['build_clean_panel']}) WHERE year = 2019 AND {IS_COMPLETE}",
        awkward_dir,
    )
    scored = results["filings_to_validated_model"]
    assert sorted(scored.src_row) == sorted(expected["src_row"].to_pylist())
    assert scored.predicted.notna().all()


def test_confidence_band_contains_each_trend_and_naive_trend_is_flat(results, sets):
    points = results["prediction_trend_band"]
    assert len(points) == 4 * 80
    assert points.smoothed.between(points.band_low, points.band_high).all()
    assert list(points[points.model == "Naive Model"].smoothed) == pytest.approx(
        [sets["train"][EUI_COL].mean()] * 80
    )


def assert_trend_and_band_match_points(chart_data):
    points = chart_data[
        (chart_data.layer == "point")
        & chart_data.x.between(0, 700)
        & chart_data.y.between(0, 700)
    ]
    trend = chart_data[chart_data.layer == "trend"].sort_values("item_id")
    x = points.x.to_numpy()
    y = points.y.to_numpy()
    assert list(trend.x) == pytest.approx(np.linspace(x.min(), x.max(), 80))
    smoother_matrix = []
    for offsets in x - trend.x.to_numpy()[:, None]:
        weights = (
            np.maximum(
                1
                - np.abs(offsets / np.sort(np.abs(offsets))[int(0.75 * len(x)) - 1])
                ** 3,
                0,
            )
            ** 3
        )
        basis = np.vander(offsets, 2, increasing=True).T
        smoother_matrix.append(
            np.linalg.solve(basis * weights @ basis.T, basis * weights)[0]
        )
    margin = (
        1.96
        * np.sqrt(np.mean((y - np.interp(x, trend.x, trend.y)) ** 2))
        * np.linalg.norm(smoother_matrix, axis=1)
    )
    assert list(trend.y) == pytest.approx(np.dot(smoother_matrix, y))
    assert list(trend.band_high - trend.y) == pytest.approx(margin, rel=1e-3, abs=1e-6)
    assert list(trend.y - trend.band_low) == pytest.approx(margin, rel=1e-3, abs=1e-6)


def test_comparison_chart_flags_outliers_and_smooths_all_six_models(results):
    chart_data = results["six_model_chart_figures"]
    assert sorted(chart_data.model_no.unique()) == [1, 2, 3, 4, 5, 6]
    for _, model_data in chart_data.groupby("model"):
        points = model_data[model_data.layer == "point"]
        q1, q3 = points.residual.quantile([0.25, 0.75])
        outlier_masks = [
            points.residual < q1 - 1.5 * (q3 - q1),
            points.residual > q3 + 1.5 * (q3 - q1),
        ]
        assert list(points.side) == list(
            np.select(outlier_masks, ["low", "high"], "inside")
        )
        assert list(points.in_chart) == list(
            points.x.between(0, 700) & points.y.between(0, 700)
        )
        assert_trend_and_band_match_points(model_data)


def test_validation_chart_has_point_trend_and_density_layers(results, sets):
    chart_data = results["forest_validation_chart"]
    expected_counts = {
        "point": len(sets["validation"]),
        "trend": 80,
        "actual_density": 512,
        "predicted_density": 512,
    }
    assert dict(chart_data.groupby("layer").size()) == expected_counts
    assert_trend_and_band_match_points(chart_data)
