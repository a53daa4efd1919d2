"""Validation jobs: fit the random forest and evaluate it on a held-out year. Both jobs resume if interrupted."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from joulebook.jobs.modelling import start_run
from joulebook.jobs.stages import Run
from joulebook.models.forest import (
    DEFAULT_FOREST,
    Forest,
    RandomForestSettings,
    fit_forest,
)
from joulebook.operators import cleaning, evaluation, sampling, smoothing
from joulebook.operators.reshaping import stack
from joulebook.operators.sampling import DEFAULT_SEED
from joulebook.schema import MODEL_COLUMNS, PROPERTY_TYPE_COL
from joulebook.sources.tables import read_validated_parquet


def validate_forest(
    spark: SparkSession,
    panel: str,
    output: str,
    holdout_index: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: RandomForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit a random forest on the training set, score the held-out year and report the error per property type.

    Writes the ``forest`` model and the ``residuals``, ``trend``, ``densities`` and ``errors_by_type`` tables to
    ``output``. Returns ``errors_by_type``.
    """
    settings = replace(settings, seed=seed)
    run, holdout = start_run(spark, panel, holdout_index, output, seed, forest=settings)
    forest = run.model("forest", Forest, lambda: fit_forest(holdout.train, settings))
    model_col = lit(evaluation.MODEL_NAMES["random_forest"]).alias("model")
    columns = (
        "row_id",
        PROPERTY_TYPE_COL,
        model_col,
        "actual",
        "predicted",
        "residual",
    )
    scored_df = run.table(
        "residuals",
        lambda: evaluation.score(holdout.validation, forest).select(*columns),
    )
    run.table("trend", lambda: smoothing.local_trend_with_band(scored_df))
    run.table("densities", lambda: smoothing.densities(scored_df))
    return run.table("errors_by_type", lambda: evaluation.errors_by_type(scored_df))


def model_from_filings(
    spark: SparkSession,
    filings: str,
    station_weather: str,
    output: str,
    seed: int = DEFAULT_SEED,
    settings: RandomForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Clean raw filings, split the panel, fit the forest and score the held-out year, all in one run.

    Writes the ``forest`` model and the ``panel``, ``incomplete_rows``, ``split``, ``predictions`` and ``metrics``
    tables to ``output``. Returns the predictions for the held-out year.
    """
    settings = replace(settings, seed=seed)
    run = Run(spark, output, [filings, station_weather], forest=settings)
    raw_df = read_validated_parquet(spark, filings, "filings")
    stations_df = read_validated_parquet(spark, station_weather, "station_weather")

    panel_df = run.table("panel", lambda: cleaning.clean_panel(raw_df, stations_df))
    run.table("incomplete_rows", lambda: panel_df.where(~sampling.is_complete()))
    complete_df = panel_df.where(sampling.is_complete()).select(
        "src_row", "property_id", *MODEL_COLUMNS
    )
    modelling_df = complete_df.where(sampling.in_modelling_years())
    split_df = run.table(
        "split", lambda: sampling.split_by_strata(modelling_df, "src_row", seed)
    )
    train_df = split_df.where("set_name = 'train'")
    forest = run.model(
        "forest", Forest, lambda: fit_forest(train_df, settings, key="src_row")
    )

    validation_df = complete_df.where(sampling.in_validation_year()).withColumn(
        "set_name", lit("validation")
    )
    holdout_df = stack(
        [split_df.where("set_name = 'test'").drop("stratum"), validation_df]
    )
    columns = ("src_row", "property_id", PROPERTY_TYPE_COL, "actual", "predicted")
    predictions_df = run.table(
        "predictions",
        lambda: evaluation.score(holdout_df, forest).select("set_name", *columns),
    )
    run.table(
        "metrics",
        lambda: evaluation.compute_error_metrics(predictions_df, ["set_name"]),
    )
    return predictions_df.where("set_name = 'validation'").select(*columns)
