"""Fit, cross-validate and apply the mean baselines and the least-squares regression models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from joulebook.models import baselines, uses
from joulebook.models.linear import (
    LinearModel,
    backtest_linear,
    cross_validate_linear,
    fit_linear,
)
from joulebook.operators.evaluation import score
from joulebook.operators.sampling import (
    in_validation_year,
    is_complete,
    label_periods,
    assign_systematic_folds,
)
from joulebook.plans.inputs import read_holdout
from joulebook.schema import EUI_COL, PREDICTORS, SCORE_COL, PROPERTY_TYPE_COL
from joulebook.sources.tables import read_table, write_table
from joulebook.sources.workspace import new_folder


def naive_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training mean for every test row, as a baseline for the other models."""
    holdout = read_holdout(spark, data_dir, keep_incomplete=True)
    predictions_df = baselines.predict_by_overall_mean(holdout.train, holdout.test)
    return predictions_df.selectExpr("row_id", f"{EUI_COL} AS actual", "predicted")


def type_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row's EUI as the training mean of its property type."""
    holdout = read_holdout(spark, data_dir, keep_incomplete=True)
    predictions_df = baselines.predict_by_group_mean(holdout.train, holdout.test)
    return predictions_df.selectExpr(
        "row_id", PROPERTY_TYPE_COL, "n_train", f"{EUI_COL} AS actual", "predicted"
    )


def fit_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress EUI on the ENERGY STAR score and return the coefficients with the training and test RMSE."""
    holdout = read_holdout(spark, data_dir)
    model = fit_linear(holdout.train, [SCORE_COL])
    if SCORE_COL not in model.slopes:
        # The slope is undefined with fewer than two distinct scores, so report an empty model.
        model = LinearModel(model.predictors)
    set_names = ("train", "test")
    return score(holdout.train_and_test(), model).select(
        *(expr(f"count_if(set_name = '{name}') AS n_{name}") for name in set_names),
        lit(model.intercept).cast("double").alias("intercept"),
        lit(model.slopes.get(SCORE_COL)).cast("double").alias("slope"),
        *(
            expr(
                f"sqrt(avg(residual * residual) FILTER (WHERE set_name = '{name}')) AS {name}_rmse"
            )
            for name in set_names
        ),
    )


def fit_multiple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress EUI on all twelve predictors and return the coefficients, flagging terms collinear with earlier ones."""
    return fit_linear(read_holdout(spark, data_dir).train).terms(spark)


def score_with_saved_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the multiple regression, then write its predictions for every validation-year row."""
    holdout = read_holdout(spark, data_dir)
    output_dir = output or new_folder(spark, "regression")
    fit_linear(holdout.train).save(spark, f"{output_dir}/model")
    loaded_model = LinearModel.load(spark, f"{output_dir}/model")
    predictions_df = uses.predict_with_status(
        holdout.panel.where(in_validation_year()), loaded_model
    )
    return write_table(
        predictions_df.select("row_id", "property_id", "status", "predicted"),
        f"{output_dir}/predictions",
    )


def _cross_validate(
    spark: SparkSession, data_dir: str, predictors: Sequence[str], n_folds: int
) -> DataFrame:
    train_df = read_holdout(spark, data_dir).train.select(
        "row_id", *predictors, EUI_COL
    )
    metrics_df, refit_model = cross_validate_linear(
        assign_systematic_folds(train_df, n_folds), predictors
    )
    refit_model.save(spark, new_folder(spark, "regression"))
    return metrics_df


def cross_validate_score_regression(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Return per-fold and overall metrics for the score regression, and save a refit on all training rows."""
    return _cross_validate(spark, data_dir, [SCORE_COL], n_folds)


def cross_validate_multiple_regression(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Return per-fold and overall metrics for the multiple regression, and save a refit on all training rows."""
    return _cross_validate(spark, data_dir, PREDICTORS, n_folds)


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the multiple regression with an expanding window, evaluating each year on a fit to all prior years."""
    return backtest_linear(
        label_periods(read_table(spark, data_dir, "energy_panel")).where(is_complete())
    )


def flag_suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: validation rows whose regression residual is an outlier for the property type."""
    holdout = read_holdout(spark, data_dir)
    outliers_df = uses.suspect_readings(holdout.validation, fit_linear(holdout.train))
    return outliers_df.select(
        "row_id",
        "property_id",
        PROPERTY_TYPE_COL,
        "actual",
        "predicted",
        "residual",
        "verdict",
    )


def fuel_intensity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate separate regressions for gas and electricity use per square foot."""
    return uses.evaluate_fuel_models(read_holdout(spark, data_dir))


def forecast_emissions_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each property's validation-year emissions from predicted fuel use and prior years' emission factors."""
    return uses.forecast_emissions(read_holdout(spark, data_dir))
