"""Compare the closed-form models and compute the data for their diagnostic plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulebook.models.baselines import fit_closed_form
from joulebook.models.linear import fit_linear
from joulebook.operators import evaluation, smoothing
from joulebook.operators.distributions import Distribution
from joulebook.plans.inputs import read_holdout
from joulebook.sources.workspace import materialize


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual value, prediction and residual per test row for each of the four closed-form models."""
    holdout = read_holdout(spark, data_dir)
    return evaluation.residuals(
        evaluation.with_model_predictions(holdout.test, fit_closed_form(holdout.train))
    )


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four closed-form models on the test set, and the best model on the validation year."""
    holdout = read_holdout(spark, data_dir)
    models = fit_closed_form(holdout.train)
    test_metrics_df = materialize(
        evaluation.compute_model_metrics(
            evaluation.with_model_predictions(holdout.test, models)
        )
    )
    best_name = evaluation.select_best_model(test_metrics_df)
    validation_metrics_df = evaluation.compute_model_metrics(
        evaluation.with_model_predictions(
            holdout.validation, {best_name: models[best_name]}
        )
    )
    return evaluation.build_leaderboard(test_metrics_df, validation_metrics_df)


def validation_rmse_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each closed-form model's RMSE per property type on the validation year."""
    holdout = read_holdout(spark, data_dir)
    return evaluation.compute_model_errors_by_type(
        evaluation.with_model_predictions(
            holdout.validation, fit_closed_form(holdout.train)
        )
    )


def residual_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each closed-form model's test residuals."""
    return evaluation.residual_box_plots(residual_table(spark, data_dir))


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows with outlier residuals for each closed-form model."""
    outliers_df = Distribution(
        residual_table(spark, data_dir), "residual", ["model"]
    ).outliers("row_id")
    return outliers_df.select(
        "row_id", "model", "actual", "predicted", "residual", "side"
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's actual vs. predicted plot, with their absolute error."""
    points_df = smoothing.on_chart(residual_table(spark, data_dir))
    return points_df.withColumn("abs_residual", F.abs("residual")).drop("residual")


def prediction_trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local regression of predicted on actual EUI per model to show where it over- or underpredicts."""
    return smoothing.local_trend(residual_table(spark, data_dir))


def prediction_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spline of predicted on actual EUI per model, with a 95% confidence band."""
    return smoothing.spline_trend(residual_table(spark, data_dir))


def marginal_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the densities of actual EUI and the multiple regression's predictions for the validation year."""
    holdout = read_holdout(spark, data_dir)
    return smoothing.densities(
        evaluation.score(holdout.validation, fit_linear(holdout.train))
    )
