"""Fit, tune and apply regression trees and random forests, as individual steps and as end-to-end jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from joulebook.concurrency import run_concurrently
from joulebook.jobs import charts, modelling, planning, validation
from joulebook.jobs.stages import Run
from joulebook.models import forest as forests
from joulebook.models import forest_trials, uses
from joulebook.models.baselines import fit_closed_form
from joulebook.models.forest import DEFAULT_FOREST, Forest
from joulebook.models.splits import best_splits
from joulebook.models.training import TrainingSet
from joulebook.models.tree import DEFAULT_CP, fit_tree, tune_tree
from joulebook.operators import cleaning, evaluation
from joulebook.operators.sampling import DEFAULT_SEED, is_complete, assign_random_folds
from joulebook.operators.weather import with_yearly_weather
from joulebook.plans.inputs import read_holdout
from joulebook.schema import EUI_COL, MODEL_COLUMNS, PROPERTY_TYPE_COL
from joulebook.sources.progress import ProgressCheckpoint
from joulebook.sources.tables import read_table, table_path, write_table
from joulebook.sources.workspace import new_folder, store


def _read_training_folds(
    spark: SparkSession, data_dir: str, n_folds: int, seed: int
) -> DataFrame:
    train_df = store(
        read_holdout(spark, data_dir).train.select("row_id", *MODEL_COLUMNS), "train"
    )
    return assign_random_folds(train_df, n_folds, seed=seed)


def _fit_default_forest(
    train_data: DataFrame | TrainingSet, seed: int, key: str = "row_id"
) -> Forest:
    return forests.fit_forest(train_data, replace(DEFAULT_FOREST, seed=seed), key)


def best_single_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split threshold for EUI, as evaluated at the root of a regression tree."""
    return best_splits(read_holdout(spark, data_dir).train)


def grow_pruned_tree(
    spark: SparkSession, data_dir: str, cp: float = DEFAULT_CP
) -> DataFrame:
    """Fit a regression tree for EUI, pruned with complexity parameter ``cp``, and return its nodes."""
    return fit_tree(read_holdout(spark, data_dir).train, cp).nodes(spark)


def tune_tree_cp(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Return the 10-fold tuning curve for the complexity parameter, and save the tree refitted at the best value."""
    curve_df, best_tree = tune_tree(_read_training_folds(spark, data_dir, 10, seed))
    best_tree.save(spark, output or new_folder(spark, "tree"))
    return curve_df


def score_with_tree(
    spark: SparkSession, data_dir: str, cp: float = DEFAULT_CP
) -> DataFrame:
    """Assign each training and test row to a leaf of the pruned tree and predict that leaf's mean EUI."""
    holdout = read_holdout(spark, data_dir)
    leaf_assignments_df = fit_tree(holdout.train, cp).assign_leaves(
        holdout.train_and_test()
    )
    return leaf_assignments_df.selectExpr(
        "row_id",
        "set_name",
        f"{EUI_COL} AS actual",
        "leaf_id",
        "leaf_mean AS predicted",
    )


def tree_segment_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment buildings with the tuned tree and return each segment's feature ranges, mean EUI and test error."""
    return planning.segment_buildings(
        spark, *_get_job_paths(data_dir, output or new_folder(spark, "segments"))
    )


def _get_checkpoint(
    spark: SparkSession, data_dir: str, output: str | None, name: str, **settings
) -> ProgressCheckpoint | None:
    input_paths = [
        table_path(data_dir, table) for table in ("energy_panel", "holdout_index")
    ]
    return (
        Run(spark, output, input_paths, **settings).progress(name) if output else None
    )


def tune_forest_mtry(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Return the 5-fold tuning curve for ``mtry`` (candidate features per split), using all training rows.

    Rerunning with the same ``output`` resumes an interrupted search after its last completed batch of trees.
    """
    settings = replace(DEFAULT_FOREST, seed=seed)
    checkpoint = _get_checkpoint(spark, data_dir, output, "mtry", forest=settings)
    return forest_trials.search_mtry(
        _read_training_folds(spark, data_dir, 5, seed),
        settings=settings,
        progress=checkpoint,
    )


def tune_forest_ntrees(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    mtry: int = DEFAULT_FOREST.mtry,
    output: str | None = None,
) -> DataFrame:
    """Return the 5-fold tuning curve for the number of trees, using all training rows.

    Rerunning with the same ``output`` resumes an interrupted search after its last completed batch of trees.
    """
    settings = replace(DEFAULT_FOREST, seed=seed, mtry=mtry)
    checkpoint = _get_checkpoint(spark, data_dir, output, "ntrees", forest=settings)
    curve_df = forest_trials.search_ntrees(
        _read_training_folds(spark, data_dir, 5, seed),
        settings=settings,
        progress=checkpoint,
    )
    return curve_df.select(
        "ntrees", lit(mtry).alias("mtry"), "n_rows", "rmse", "is_best"
    )


def score_with_forest(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit, save and reload a forest, then write its predictions for the test and validation sets."""
    holdout = read_holdout(spark, data_dir)
    output_dir = output or new_folder(spark, "forest")
    _fit_default_forest(holdout.train, seed).save(spark, f"{output_dir}/model")
    eval_df = holdout.test_and_validation().select("row_id", "set_name", *MODEL_COLUMNS)
    scored_df = evaluation.score(eval_df, Forest.load(spark, f"{output_dir}/model"))
    return write_table(
        scored_df.select("row_id", "set_name", "actual", "predicted"),
        f"{output_dir}/predictions",
    )


def forest_out_of_bag(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a full forest's out-of-bag predictions for every training and test row."""
    train_test_df = (
        read_holdout(spark, data_dir)
        .train_and_test()
        .select("row_id", "set_name", *MODEL_COLUMNS)
    )
    is_test = col("set_name") == "test"
    settings = replace(DEFAULT_FOREST, seed=seed)
    predictions_df = forest_trials.predict_out_of_bag(train_test_df, is_test, settings)
    return predictions_df.selectExpr(
        "row_id", "set_name", f"{EUI_COL} AS actual", "n_trees", "predicted"
    )


def forest_validation_chart(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Build the forest's validation chart: points, trend line with 95% band, and both marginal densities."""
    holdout = read_holdout(spark, data_dir)
    scored_df = evaluation.score(
        holdout.validation.select("row_id", *MODEL_COLUMNS),
        _fit_default_forest(holdout.train, seed),
    )
    model_name = evaluation.MODEL_NAMES["random_forest"]
    return charts.validation_chart(
        scored_df, model_name, output or new_folder(spark, "validation-chart")
    )


def local_weather_gain(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare postcode-level and regional weather as predictors of EUI, for both the regression and the forest."""
    return uses.compare_weather_models(
        read_table(spark, data_dir, "local_panel"), replace(DEFAULT_FOREST, seed=seed)
    )


def estimate_retrofit_savings(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Use forests to estimate each property's gas, electricity and emissions savings from reaching the median score."""
    return uses.retrofit_savings(
        read_holdout(spark, data_dir), replace(DEFAULT_FOREST, seed=seed)
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the forest's feature importance per design matrix column, as a share and scaled from 0 to 100."""
    return _fit_default_forest(read_holdout(spark, data_dir).train, seed).importances(
        spark
    )


def forest_top_features(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the forest's ten most important features with display labels."""
    return forests.top_features(forest_feature_importance(spark, data_dir, seed))


def six_model_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each test row's actual EUI and the predictions of all six models. The tree and forest are not tuned."""
    holdout = read_holdout(spark, data_dir)
    train_df = store(holdout.train.select("row_id", *MODEL_COLUMNS), "train")

    def fit_tree_and_forest() -> list:
        training_set = TrainingSet.prepare(train_df)
        return run_concurrently(
            spark,
            [
                lambda: fit_tree(training_set),
                lambda: _fit_default_forest(training_set, seed),
            ],
        )

    closed_form_models, (tree, forest) = run_concurrently(
        spark, [lambda: fit_closed_form(train_df), fit_tree_and_forest]
    )
    models = closed_form_models | {"cart": tree, "random_forest": forest}
    predictions_df = evaluation.with_model_predictions(
        holdout.test.select("row_id", *MODEL_COLUMNS), models
    )
    return predictions_df.select("row_id", PROPERTY_TYPE_COL, "actual", *models)


def six_model_residual_boxplots(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute box plot statistics for the test residuals of all six models."""
    return evaluation.residual_box_plots(
        evaluation.residuals(six_model_predictions(spark, data_dir, seed))
    )


def six_model_chart_figures(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Build the test set charts for all six models: points, residual outliers, and trend lines with 95% bands."""
    predictions_df = six_model_predictions(spark, data_dir, seed)
    return charts.comparison_chart(
        predictions_df, output or new_folder(spark, "comparison-chart")
    )


def predict_missing_eui(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Impute missing EUI in the deduplicated filings, using a forest trained on the clean filings.

    The estimates are written to a separate table from the reported values.
    """
    deduplicated_df = cleaning.recode_filing_types(
        cleaning.deduplicate_and_normalize(read_table(spark, data_dir, "filings"))
    )
    enriched_df = with_yearly_weather(
        deduplicated_df, read_table(spark, data_dir, "station_weather")
    )
    complete_df = store(
        enriched_df.select("src_row", "usable", "property_id", *MODEL_COLUMNS), "firsts"
    ).where(is_complete())
    forest = _fit_default_forest(
        cleaning.remove_outliers(cleaning.filter_usable_filings(complete_df)),
        seed,
        key="src_row",
    )
    estimates_df = forest.predict(complete_df.where(isnull(EUI_COL))).select(
        "src_row", "property_id", "year", PROPERTY_TYPE_COL, "predicted"
    )
    return write_table(estimates_df, output or new_folder(spark, "estimates"))


def warming_scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    year: int = uses.FORECAST_YEAR,
) -> DataFrame:
    """Use the forest to forecast each property's EUI in ``year`` under 0, 1, 2 and 4 degrees F of warming."""
    holdout = read_holdout(spark, data_dir)
    return uses.forecast_warming_impact(
        holdout.panel,
        _fit_default_forest(holdout.train, seed),
        holdout.train,
        year=year,
    )


def _get_job_paths(data_dir: str, output: str) -> tuple[str, str, str]:
    return (
        table_path(data_dir, "energy_panel"),
        output,
        table_path(data_dir, "holdout_index"),
    )


def tune_and_refit_forest(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Tune the forest on a sample, cross-validate and refit it on all training rows, and return every trial."""
    return modelling.tune_forest(
        spark,
        *_get_job_paths(data_dir, output or new_folder(spark, "forest-tuning")),
        seed,
    )


def compare_six_models(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Run the modelling job and return its leaderboard: six models on the test set, plus the forest on validation."""
    return modelling.compare_models(
        spark,
        *_get_job_paths(data_dir, output or new_folder(spark, "comparison")),
        seed,
    )


def validate_forest_by_type(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Compute the forest's error per property type on the validation year."""
    return validation.validate_forest(
        spark,
        *_get_job_paths(data_dir, output or new_folder(spark, "validation")),
        seed,
    )


def filings_to_validated_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Build the panel from raw filings, split it, fit a forest and score every validation-year row."""
    filings_path = table_path(data_dir, "filings")
    station_weather_path = table_path(data_dir, "station_weather")
    return validation.model_from_filings(
        spark,
        filings_path,
        station_weather_path,
        output or new_folder(spark, "filings-to-model"),
        seed,
    )


def model_saved_clean_panel(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Run the cleaning and modelling jobs in sequence: save the clean panel, then tune, fit and compare six models."""
    filings_path = table_path(data_dir, "filings")
    station_weather_path = table_path(data_dir, "station_weather")
    output_dir = output or new_folder(spark, "filings-to-comparison")
    return modelling.compare_from_filings(
        spark, filings_path, station_weather_path, output_dir, seed
    )
