import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr
from joulebook.models.design import LISTED_TYPES_SETTING, design_entries
from joulebook.models.linear import (
    LeastSquares,
    LinearModel,
    cross_validate_linear,
    fit_linear,
)
from joulebook.operators import evaluation
from joulebook.operators.joins import BROADCAST_LIMIT_SETTING
from joulebook.schema import (
    AREA_COL,
    EUI_COL,
    SCORE_COL,
    PROPERTY_TYPE_COL,
    WEATHER_COLUMNS,
)
from joulebook.sources.tables import create_small_df
from tests.building import (
    column,
    build_design_matrix,
    make_df,
    make_large_panel_df,
    make_panel_rows,
    with_settings,
)
from tests.comparing import assert_same_rows


def get_coefficients(model: LinearModel) -> dict[str, float]:
    terms = (
        model.terms(SparkSession.active())
        .where("term_no > 0 AND NOT aliased")
        .orderBy("term_no")
        .toArrow()
    )
    return dict(
        zip(terms["term"].to_pylist(), terms["coefficient"].to_pylist(), strict=True)
    )


def aliased(model: LinearModel) -> list[str]:
    return column(
        model.terms(SparkSession.active()).where("aliased"), "term", "term_no"
    )


@pytest.fixture(params=["listed", "tabled"])
def either_spark(request, spark) -> SparkSession:
    """Return a session that either holds property types in memory or forces the high-cardinality, table-backed path."""
    return (
        spark
        if request.param == "listed"
        else with_settings(spark, {LISTED_TYPES_SETTING: 1})
    )


def assert_least_squares(model: LinearModel, rows: list[dict]):
    features = build_design_matrix(rows, list(get_coefficients(model)))
    labels = np.array([row[EUI_COL] for row in rows])
    scale = features.std(axis=0)
    expected = (
        np.linalg.lstsq(
            (features - features.mean(axis=0)) / scale, labels - labels.mean()
        )[0]
        / scale
    )
    assert list(get_coefficients(model).values()) == pytest.approx(expected, rel=1e-7)
    assert model.intercept == pytest.approx(
        labels.mean() - features.mean(axis=0) @ expected, rel=1e-7
    )


def test_three_years_of_data_alias_all_but_one_weather_column(either_spark):
    rows = [row for row in make_panel_rows(400) if row["year"] < 2019]
    model = fit_linear(make_df(either_spark, "energy_panel", rows))
    assert aliased(model) == ["hdd", "mean_max_temp", "mean_min_temp"]
    assert [*get_coefficients(model)][1:4] == [
        PROPERTY_TYPE_COL + name
        for name in ("Multifamily Housing", "Office", "Éco-Lab's (R&D)")
    ]
    assert_least_squares(model, rows)


def test_no_terms_are_aliased_when_weather_varies_by_row(spark):
    rng = np.random.default_rng(0)
    rows = [
        row | {name: row[name] + rng.normal() for name in WEATHER_COLUMNS}
        for row in make_panel_rows(200)
    ]
    model = fit_linear(make_df(spark, "energy_panel", rows))
    assert aliased(model) == []
    assert_least_squares(model, rows)


def test_constant_collinear_and_confounded_columns_are_aliased(either_spark):
    rows = [
        row
        | {
            "number_of_buildings": 3,
            "parking_gfa": row["property_gfa"] * 0.1,
            PROPERTY_TYPE_COL: f"Built for {row['year']}",
        }
        for row in make_panel_rows(200)
    ]
    model = fit_linear(make_df(either_spark, "energy_panel", rows))
    assert aliased(model) == [
        PROPERTY_TYPE_COL + "Built for 2019",
        "number_of_buildings",
        "parking_gfa",
        *WEATHER_COLUMNS,
    ]
    assert_least_squares(model, rows)


def test_underdetermined_system_is_fitted_exactly(either_spark):
    df = make_df(either_spark, "energy_panel", make_panel_rows(5))
    model = fit_linear(df)
    assert len(get_coefficients(model)) == 4
    assert column(evaluation.score(df, model), "residual") == pytest.approx(
        [0] * 5, abs=1e-7
    )


def test_weather_collinearity_is_detected_with_millions_of_rows_in_one_partition(spark):
    df = make_df(
        spark,
        "energy_panel",
        [row for row in make_panel_rows(200) if row["year"] < 2019],
    )
    replicated_model = fit_linear(
        df.coalesce(1).selectExpr("*", "explode(sequence(1, 14000))")
    )
    assert get_coefficients(replicated_model) == pytest.approx(
        get_coefficients(fit_linear(df)), rel=1e-7
    )


def test_model_save_and_load_round_trip(spark, tmp_path):
    model = fit_linear(make_df(spark, "energy_panel", make_panel_rows(100)))
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model


@pytest.mark.parametrize("name", [PROPERTY_TYPE_COL, "year_built", "cdd"])
def test_null_predictor_raises(either_spark, name):
    rows = make_panel_rows(30)
    rows[3][name] = None
    with pytest.raises(ValueError, match="null predictor"):
        fit_linear(make_df(either_spark, "energy_panel", rows))


def test_thousands_of_types_are_encoded_and_fitted(spark):
    score_expr = "pmod(hash(id), 100)"
    df = make_large_panel_df(
        spark,
        20_000,
        **{
            PROPERTY_TYPE_COL: "format_string('T%04d', id % 5000)",
            SCORE_COL: score_expr,
            EUI_COL: f"id % 5000 / 10 - 2 * {score_expr}",
        },
    )
    effects = {
        f"{PROPERTY_TYPE_COL}T{type_index:04}": type_index / 10
        for type_index in range(1, 5000)
    }
    assert get_coefficients(fit_linear(df)) == pytest.approx(effects | {SCORE_COL: -2})
    entries = design_entries(df, df.where("row_id = 4321"), ["row_id"]).collect()
    positions = {row.column_name: row.column_no for row in entries}
    assert (
        positions["year"],
        positions[f"{PROPERTY_TYPE_COL}T4321"],
        positions["mean_min_temp"],
    ) == (1, 4322, 5010)


def test_high_cardinality_types_stay_distributed_and_match_numpy(spark):
    type_expr = "format_string('T%05d', id % 100000)"
    score_expr = "pmod(hash(id), 100)"
    area_expr = "pmod(hash(id, 1), 1000)"
    eui_expr = f"id % 100000 / 100 - 2 * {score_expr} + {area_expr} / 50 + pmod(hash(id, 2), 9)"
    df = make_large_panel_df(
        spark,
        300_000,
        **{
            PROPERTY_TYPE_COL: type_expr,
            SCORE_COL: score_expr,
            AREA_COL: area_expr,
            EUI_COL: eui_expr,
        },
    )
    stats = LeastSquares.measure(df)
    model = stats.solve()
    assert (len(stats.moments.count), model.effects.listed) == (1, {})

    values = np.array(df.select(SCORE_COL, AREA_COL, EUI_COL).toArrow()).reshape(
        3, 100_000, 3
    )
    demeaned = (values - values.mean(axis=0)).reshape(-1, 3)
    slopes = np.linalg.lstsq(demeaned[:, :2], demeaned[:, 2])[0]
    intercepts = values.mean(axis=0) @ [*-slopes, 1]
    actual = [model.intercept, *get_coefficients(model).values()]
    np.testing.assert_allclose(
        actual, [intercepts[0], *intercepts[1:] - intercepts[0], *slopes], atol=1e-8
    )


def test_table_backed_types_match_in_memory_types_across_cv_save_and_predict(
    spark, tmp_path
):
    rows = [
        (
            row | {PROPERTY_TYPE_COL: f"Rare {row['row_id'] % 40}"}
            if row["row_id"] < 60
            else row
        )
        for row in make_panel_rows(200)
    ]

    def run_pipeline(session: SparkSession) -> list:
        df = make_df(session, "energy_panel", rows).withColumn(
            "fold", expr("int(row_id % 3)")
        )
        errors_df, refit_model = cross_validate_linear(df.where("row_id != 30"))
        refit_model.save(session, str(tmp_path))
        return [
            errors_df.toArrow(),
            LinearModel.load(session, str(tmp_path)).predict(df).toArrow(),
        ]

    table_backed_session = with_settings(
        spark, {LISTED_TYPES_SETTING: 10, BROADCAST_LIMIT_SETTING: 0}
    )
    for actual, expected in zip(
        run_pipeline(table_backed_session), run_pipeline(spark), strict=True
    ):
        assert_same_rows(actual, expected)


def test_shifting_a_predictor_changes_only_the_intercept(spark):
    rows = [row | {AREA_COL: row[AREA_COL] / 2**16} for row in make_panel_rows(300)]
    model = fit_linear(make_df(spark, "energy_panel", rows))
    shifted_model = fit_linear(
        make_df(
            spark,
            "energy_panel",
            [row | {AREA_COL: row[AREA_COL] + 1e7} for row in rows],
        )
    )
    assert get_coefficients(shifted_model) == pytest.approx(
        get_coefficients(model), rel=1e-6
    )
    assert shifted_model.intercept == pytest.approx(
        model.intercept - 1e7 * get_coefficients(model)[AREA_COL], rel=1e-6
    )


def test_error_metrics_match_known_values_and_skip_null_predictions(spark):
    scored_df = create_small_df(
        spark,
        [(10, 12), (20, 18), (30, 36), (40, 44), (999, None)],
        "actual double, predicted double",
    )
    assert column(evaluation.with_residual(scored_df), "residual", "actual") == [
        2,
        -2,
        6,
        4,
        None,
    ]
    assert tuple(evaluation.compute_error_metrics(scored_df).first()) == pytest.approx(
        (5, 4, 2.5, 3.872983, 3.5, 0.962667), abs=1e-6
    )


@pytest.mark.parametrize(("larger_is_simpler", "best"), [(False, 250), (True, 500)])
def test_tuning_averages_folds_and_breaks_ties_toward_simpler_model(
    spark, larger_is_simpler, best
):
    fold_errors = [
        (100, 5.5),
        (100, 5.5),
        (250, 1.0),
        (250, 9.0),
        (500, 5.0),
        (500, 5.0),
        (750, None),
    ]
    errors_df = create_small_df(spark, fold_errors, "size int, rmse double").selectExpr(
        "*", "9 AS n_rows", "0 AS mae", "0 AS rsquared"
    )
    assert (
        evaluation.get_best_param_value(
            evaluation.build_tuning_curve(errors_df, "size", larger_is_simpler), "size"
        )
        == best
    )
