"""Planning jobs: set energy reduction targets per property and segment buildings by energy use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from joulebook.functions.aggregates import row_count
from joulebook.jobs.modelling import start_run
from joulebook.jobs.stages import Run
from joulebook.models.nodes import TOLERANCE
from joulebook.models.tree import RegressionTree, tune_tree
from joulebook.operators import cleaning, targets
from joulebook.operators.joins import fill_missing_groups
from joulebook.operators.sampling import DEFAULT_SEED, assign_systematic_folds
from joulebook.schema import EUI_COL
from joulebook.sources.tables import read_validated_parquet


def set_targets(
    spark: SparkSession, filings: str, station_weather: str, output: str
) -> DataFrame:
    """Clean raw filings and compute each property's EUI target, savings and priority.

    Writes the ``panel`` and ``targets`` tables to ``output``. Returns ``targets``, computed from the saved panel.
    """
    run = Run(spark, output, [filings, station_weather])
    raw_df = read_validated_parquet(spark, filings, "filings")
    stations_df = read_validated_parquet(spark, station_weather, "station_weather")
    panel_df = run.table("panel", lambda: cleaning.clean_panel(raw_df, stations_df))
    return run.table("targets", lambda: targets.compute_reduction_targets(panel_df))


def segment_buildings(
    spark: SparkSession,
    panel: str,
    output: str,
    holdout_index: str | None = None,
    seed: int = DEFAULT_SEED,
    n_folds: int = 10,
) -> DataFrame:
    """Tune and refit a regression tree, and report the feature ranges and test error of each leaf.

    Writes the ``tree`` model, its ``tree_tuning`` curve and the ``segments`` table to ``output``. Returns ``segments``.
    """
    run, holdout = start_run(spark, panel, holdout_index, output, seed, folds=n_folds)

    def tune() -> tuple[DataFrame, RegressionTree]:
        return tune_tree(
            assign_systematic_folds(holdout.train, n_folds), tolerance=TOLERANCE
        )

    def describe_segments() -> DataFrame:
        rmse = expr(f"sqrt(avg(pow(leaf_mean - {EUI_COL}, 2))) AS test_rmse")
        leaf_errors_df = (
            tree.assign_leaves(holdout.test)
            .groupBy("leaf_id")
            .agg(row_count("n_test"), rmse)
        )
        return fill_missing_groups(
            tree.rules(spark), leaf_errors_df, ["leaf_id"], ["n_test"]
        )

    tree = run.validated_model("tree", RegressionTree, tune)
    return run.table("segments", describe_segments)
