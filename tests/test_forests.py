"""Tests for random forests: holdout accuracy, reproducibility and downstream analyses."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from joulebook.models import uses
from joulebook.models.branches import SubtreeBuilder, batch_nodes
from joulebook.models.design import LISTED_TYPES_SETTING
from joulebook.models.forest import (
    Forest,
    RandomForestSettings,
    fit_forest,
    top_features,
)
from joulebook.models.nodes import (
    LEAF,
    NO_FOLD,
    ROOT,
    ROW_DTYPE,
    TREE_DTYPE,
    TreeEnsemble,
)
from joulebook.models.plots import deal_rows
from joulebook.models.training import (
    BATCH_TREES_SETTING,
    TASK_ROWS_SETTING,
    TrainingSet,
)
from joulebook.operators.evaluation import score
from joulebook.operators.joins import BROADCAST_LIMIT_SETTING
from joulebook.operators.sampling import Holdout
from joulebook.plans import trees
from joulebook.plans.inputs import read_holdout
from joulebook.schema import AREA_COL, EUI_COL, SCORE_COL, PROPERTY_TYPE_COL
from joulebook.sources.tables import create_small_df
from tests.building import (
    YEARLY_WEATHER,
    column,
    get_design_columns,
    make_filings_from_panel,
    make_df,
    make_large_panel_df,
    make_panel_rows,
    make_station_rows,
    with_settings,
    with_task_row_limit,
    write_dataset,
)
from tests.comparing import work_done

SMALL_FOREST = RandomForestSettings(ntrees=10, max_depth=5)


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    return read_holdout(spark, data_dir)


@pytest.fixture(scope="module")
def forest(holdout):
    return fit_forest(holdout.train)


def test_holdout_rmse_is_less_than_half_of_mean_baseline(holdout, forest):
    train_labels = holdout.train.toPandas()[EUI_COL]
    scored = score(holdout.test_and_validation(), forest).toPandas()
    assert scored.predicted.between(train_labels.min(), train_labels.max()).all()
    for _, rows in scored.groupby("set_name"):
        assert (rows.residual**2).mean() < 0.5**2 * (
            (rows.actual - train_labels.mean()) ** 2
        ).mean()


def test_feature_importances_are_normalized_and_score_ranks_first(
    spark, holdout, forest
):
    importances_df = forest.importances(spark)
    rows = importances_df.toPandas()
    assert list(rows.sort_values("column_no").feature) == get_design_columns(
        holdout.train.collect()
    )
    assert rows.error_share.sum() == pytest.approx(1)
    assert (rows.error_share.min() >= 0, rows.overall.min(), rows.overall.max()) == (
        True,
        0,
        100,
    )
    assert (
        top_features(importances_df).where("feature_rank = 1").first().feature
        == SCORE_COL
    )


def test_top_features_keep_ties_and_relabel_indicators(spark):
    importances = [
        (PROPERTY_TYPE_COL + "Office", 100.0),
        ("year", 40.0),
        ("cdd", 40.0),
        ("hdd", 0.0),
        ("unknown", None),
    ]
    top_df = top_features(
        create_small_df(spark, importances, "feature string, overall double"), count=2
    )
    assert {row.label: row.feature_rank for row in top_df.collect()} == {
        "Type = Office": 1,
        "year": 2,
        "cdd": 2,
    }


def test_trees_bootstrap_rows_sample_mtry_features_and_split_down_to_min_size():
    rng = np.random.default_rng(0)
    rows = np.zeros(2000, ROW_DTYPE)
    rows["key"] = np.arange(2000)
    rows["values"] = rng.integers(100, size=(2000, 12))
    rows["label"] = rows["values"].sum(axis=1) + rng.normal(size=2000)
    ensemble = TreeEnsemble(
        np.array([(n, 5, NO_FOLD, 0, 0) for n in range(20)], TREE_DTYPE),
        n_types=300,
        min_split=6,
        seed=1,
    )
    [node_batch] = batch_nodes(
        (tree << 32 | ROOT, np.arange(2000)) for tree in range(20)
    )
    weights = SubtreeBuilder(ensemble, rows).weights(node_batch)
    assert (weights.mean(), np.mean(weights == 0)) == pytest.approx(
        (1, 1 / np.e), abs=0.02
    )
    feature_mask = ensemble.draws(
        np.arange(1, 30_000), np.arange(ensemble.n_columns)[:, None]
    )
    assert set(feature_mask.sum(axis=0)) == {5}
    assert feature_mask.mean(axis=1) == pytest.approx(5 / ensemble.n_columns, rel=0.25)
    nodes = SubtreeBuilder(ensemble, rows).grow(node_batch, weights)
    impure_leaves = nodes[(nodes["predictor"] == LEAF) & (nodes["sse"] > 1e-9)]
    assert impure_leaves["weight"][impure_leaves["name"] % 2**32 < 2**30].max() == 5


def test_rows_with_identical_predictors_are_sampled_independently(spark):
    eui_expr = "if(id % 10 = 0, 405, 85) + id % 11 - 5D"
    panel_df = make_large_panel_df(
        spark,
        20_000,
        **{PROPERTY_TYPE_COL: "if(id % 10 = 0, 'Plant', 'Office')", EUI_COL: eui_expr},
    )
    scored = score(panel_df, fit_forest(panel_df)).toPandas()
    assert dict(scored.groupby(PROPERTY_TYPE_COL).predicted.mean()) == pytest.approx(
        {"Office": 85, "Plant": 405}, abs=0.1
    )
    assert np.sqrt(np.mean(scored.residual**2)) == pytest.approx(np.sqrt(10), abs=0.02)


def test_oob_error_approximates_test_error_and_forest_beats_single_tree(
    spark, data_dir, holdout, forest
):
    rows = trees.forest_out_of_bag(spark, data_dir).toPandas().sort_values("row_id")
    train, test = (rows[rows.set_name == name] for name in ("train", "test"))
    assert 36 <= train.n_trees.mean() <= 37.6
    assert set(test.n_trees) == {100}
    assert list(test.predicted) == pytest.approx(
        column(forest.predict(holdout.test), "predicted", "row_id")
    )
    tree_predictions = (
        trees.score_with_tree(spark, data_dir).where("set_name = 'test'").toPandas()
    )
    oob_rmse, test_rmse, tree_rmse = (
        np.sqrt(np.mean((scored.predicted - scored.actual) ** 2))
        for scored in (train, test, tree_predictions)
    )
    assert test_rmse < tree_rmse
    assert oob_rmse == pytest.approx(test_rmse, rel=0.3)


def test_training_partitions_fit_task_limit_with_bounded_row_replication(spark):
    column_exprs = {
        name: f"pmod(hash(id, '{name}'), 100)"
        for name in (SCORE_COL, AREA_COL, "year_built")
    }
    column_exprs[EUI_COL] = f"3 * {column_exprs[SCORE_COL]} + {column_exprs[AREA_COL]}"
    panel_df = make_large_panel_df(
        with_task_row_limit(spark, 10_000), 40_000, **column_exprs
    )
    training_set = TrainingSet.prepare(panel_df)
    settings = RandomForestSettings(max_depth=6)
    ensemble = settings.grove(
        training_set.trees([NO_FOLD], 100, [9]), training_set.n_types
    )
    partitions, _ = training_set.grow(ensemble, lambda *_: iter(()), "unused int")
    partition_sizes = column(
        deal_rows(training_set.rows, spark.sparkContext.broadcast(partitions))
        .groupBy("plot")
        .sum(),
        "sum(size)",
    )
    assert len(partition_sizes) == partitions.size > 4
    assert max(partition_sizes) <= 10_000
    assert sum(partition_sizes) < 8 * 40_000


def test_chunked_broadcast_scoring_avoids_row_shuffle_and_matches_shuffle_scoring(
    spark,
):
    session = with_settings(spark, {BATCH_TREES_SETTING: 12})
    panel_df = make_df(session, "energy_panel", make_panel_rows(3000))
    forest = fit_forest(
        panel_df.where("row_id <= 500"), RandomForestSettings(ntrees=24)
    )
    expected = sorted(forest.predict(panel_df).collect())
    model_bytes = forest.parts.agg(F.sum("n_bytes")).first()[0]

    session.conf.set(BROADCAST_LIMIT_SETTING, str(model_bytes // 3))
    with work_done(session) as metrics:
        assert sorted(forest.predict(panel_df).collect()) == expected
    assert metrics["bytes_shuffled"] < len(expected)
    session.conf.set(BROADCAST_LIMIT_SETTING, str(model_bytes // 20))
    session.conf.set(TASK_ROWS_SETTING, "1000")
    assert sorted(forest.predict(panel_df).collect()) == expected


def test_property_type_lookup_table_produces_same_forest(spark, tmp_path):
    def get_model_outputs(session) -> list:
        panel_df = make_df(session, "energy_panel", make_panel_rows(200))
        fit_forest(
            panel_df.where(col(PROPERTY_TYPE_COL) != "Office"), SMALL_FOREST
        ).save(session, str(tmp_path))
        forest = Forest.load(session, str(tmp_path))
        return [
            *sorted(forest.predict(panel_df).collect()),
            *column(forest.importances(session), "feature", "column_no"),
        ]

    assert get_model_outputs(
        with_settings(spark, {LISTED_TYPES_SETTING: 2})
    ) == get_model_outputs(spark)


def test_retrofit_savings_recover_known_effect_per_score_point(spark):
    rows = make_panel_rows(1500)
    for row in rows:
        gas = (100 - 0.5 * row[SCORE_COL]) * row[AREA_COL]
        electricity = 30 * row[AREA_COL]
        row.update(
            natural_gas_use=gas,
            electricity_use=electricity,
            total_ghg_emissions=2 * gas + 3 * electricity,
        )
    latest_rows = [row for row in rows if row["year"] == 2019]
    (
        latest_rows[0][AREA_COL],
        latest_rows[1]["natural_gas_use"],
        rows[0]["electricity_use"],
    ) = (0.0, None, None)
    holdout = Holdout(
        make_df(spark, "energy_panel", rows), make_df(spark, "holdout_index", [])
    )
    savings = (
        uses.retrofit_savings(holdout, RandomForestSettings(ntrees=16))
        .toPandas()
        .sort_values("row_id")
    )

    gas, electricity = (savings[savings.fuel == fuel] for fuel in uses.FUEL_USES)
    assert (
        list(gas.target_score)
        == list(electricity.target_score)
        == [max(row[SCORE_COL], 50) for row in latest_rows[1:]]
    )
    saving_per_area = gas.energy_saving / [row[AREA_COL] for row in latest_rows[1:]]
    assert list(saving_per_area) == pytest.approx(
        [0.5 * max(50 - row[SCORE_COL], 0) for row in latest_rows[1:]], abs=0.6
    )
    assert list(gas.emission_saving) == pytest.approx(list(2 * gas.energy_saving))
    assert list(electricity.energy_saving) == pytest.approx([0] * len(gas), abs=1e-3)


def test_retrofit_savings_are_null_without_training_rows(spark):
    latest_df = make_df(
        spark, "energy_panel", [make_panel_rows(1)[0] | {"year": 2019, SCORE_COL: 20}]
    )
    savings = uses.retrofit_savings(
        Holdout(latest_df, make_df(spark, "holdout_index", []))
    ).collect()
    assert [row[3:] for row in savings] == [(50, None, None, None, None)] * 2


def test_local_weather_reduces_rmse_when_eui_depends_on_it(spark):
    weather_offsets = np.random.default_rng(0).normal(0, 40, 900)
    rows = [
        row | {"cdd": row["cdd"] + 10 * x, EUI_COL: row[EUI_COL] + x}
        for row, x in zip(make_panel_rows(900), weather_offsets)
    ]
    report = uses.compare_weather_models(
        make_df(spark, "local_panel", rows), RandomForestSettings(ntrees=16)
    ).toPandas()
    local, regional = (
        report[report.weather == name].set_index("model")
        for name in ("local", "regional")
    )
    assert (local.rmse < 0.8 * regional.rmse).all()
    assert (
        local.weather_share["Random Forest"]
        > 3 * regional.weather_share["Random Forest"]
    )
    assert set(report.n_train + report.n_validation) == {900}


def test_forest_depends_on_seed_but_not_on_partitioning_or_row_order(
    spark, spread_spark
):
    def fit_and_predict(session, rows, settings):
        panel_df = make_df(session, "energy_panel", rows)
        return column(
            fit_forest(panel_df.where("year < 2019"), settings).predict(panel_df),
            "predicted",
            "row_id",
        )

    rows = make_panel_rows(2500)
    rows += [rows[i % 5] | {"row_id": -i, EUI_COL: 60 + i / 7} for i in range(500)]
    baseline = fit_and_predict(spark, rows, SMALL_FOREST)
    assert fit_and_predict(spread_spark, rows[::-1], SMALL_FOREST) == baseline
    assert fit_and_predict(spark, rows, replace(SMALL_FOREST, seed=93)) != baseline


def test_multi_batch_forest_predictions_match_after_save_and_load(spark, tmp_path):
    panel_df = make_df(
        with_settings(spark, {BATCH_TREES_SETTING: 6}),
        "energy_panel",
        make_panel_rows(200),
    )
    forest = fit_forest(panel_df, SMALL_FOREST)
    forest.save(spark, str(tmp_path))
    predicted = column(forest.predict(panel_df), "predicted", "row_id")
    assert set(column(forest.parts, "batch")) == {0, 1}
    assert np.mean(predicted) == pytest.approx(
        np.mean(column(panel_df, EUI_COL)), rel=0.02
    )
    assert (
        column(
            Forest.load(spark, str(tmp_path)).predict(panel_df), "predicted", "row_id"
        )
        == predicted
    )


@pytest.mark.parametrize(("count", "predicted"), [(0, None), (1, 0.1), (40, 0.1)])
def test_constant_target_gives_constant_predictions_and_no_top_features(
    spark, count, predicted
):
    forest = fit_forest(
        make_df(
            spark,
            "energy_panel",
            [row | {EUI_COL: 0.1} for row in make_panel_rows(count)],
        ),
        SMALL_FOREST,
    )
    assert (
        column(
            forest.predict(make_df(spark, "energy_panel", make_panel_rows(2, seed=9))),
            "predicted",
        )
        == [predicted] * 2
    )
    assert top_features(forest.importances(spark)).isEmpty()


def test_mtry_and_ntrees_searches_cover_full_grids_on_same_folds(spark, small_dir):
    by_mtry = {
        row.mtry: row for row in trees.tune_forest_mtry(spark, small_dir).collect()
    }
    by_ntrees = {
        row.ntrees: row for row in trees.tune_forest_ntrees(spark, small_dir).collect()
    }
    assert (sorted(by_mtry), sorted(by_ntrees)) == (
        list(range(5, 21)),
        [100, 250, 500, 750, 1000],
    )
    assert by_ntrees[100].rmse == pytest.approx(by_mtry[20].rmse)
    for cv_results in (by_mtry.values(), by_ntrees.values()):
        assert len({row.rmse for row in cv_results}) == len(cv_results)
        assert [row.rmse for row in cv_results if row.is_best] == [
            min(row.rmse for row in cv_results)
        ]
        assert {row.n_rows for row in cv_results} == {
            read_holdout(spark, small_dir).train.count()
        }


def test_missing_eui_is_imputed_from_clean_filings(spark, tmp_path):
    rows = make_panel_rows(800)
    masked_eui_by_id = {row["row_id"]: row[EUI_COL] for row in rows[::10]}
    filings = [
        (
            filing | {"site_eui_kbtu_ft": "Not Available"}
            if filing["src_row"] in masked_eui_by_id
            else filing
        )
        for filing in make_filings_from_panel(rows)
    ]
    filings[0]["year_built"] = None
    filings[10]["default_values"] = "Yes"
    estimates = trees.predict_missing_eui(
        spark,
        write_dataset(tmp_path, filings=filings, station_weather=make_station_rows()),
    ).toPandas()

    assert set(estimates.src_row) == set(masked_eui_by_id) - {1}
    actual = estimates.src_row.map(masked_eui_by_id)
    assert (estimates.predicted - actual).abs().mean() < 0.4 * (
        actual - actual.mean()
    ).abs().mean()


def test_warming_increases_forecast_when_eui_depends_on_cdd(spark):
    rows = [
        row | {EUI_COL: row["cdd"] / 10, "property_id": row["row_id"] // 2}
        for row in make_panel_rows(300)
    ]
    panel_df = make_df(
        spark, "energy_panel", [*rows, rows[0] | {"row_id": -1, "property_id": None}]
    )
    forecast = uses.forecast_warming_impact(
        panel_df,
        fit_forest(panel_df, replace(SMALL_FOREST, mtry=5)),
        panel_df,
        steps=[0.0, 4.0],
    ).toPandas()

    latest_year_by_property = {
        row["property_id"]: row["year"]
        for row in sorted(rows, key=lambda row: row["year"])
    }
    assert len(forecast) == 2 * len(latest_year_by_property)
    assert (
        forecast.base_year == forecast.property_id.map(latest_year_by_property)
    ).all()
    baseline = forecast[forecast.warming_f == 0]
    warming_scenario = forecast[
        (forecast.warming_f == 4) & (forecast.base_year == 2017)
    ]
    assert (baseline.eui_change == 0).all()
    assert not baseline.beyond_training_weather.any()
    assert (
        warming_scenario.cdd == YEARLY_WEATHER[2017][0] + 4 * uses.COOLING_DAYS
    ).all()
    assert warming_scenario.beyond_training_weather.all()
    assert warming_scenario.eui_change.mean() > 5
