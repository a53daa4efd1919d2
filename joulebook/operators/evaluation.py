"""Evaluate and compare model predictions.

A residual is predicted minus actual. R squared is the squared correlation of the two, not one minus the fraction
of unexplained variance. Null predictions are skipped.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    col,
    desc,
    expr,
    first,
    format_string,
    inline,
    lit,
    row_number,
    stddev_samp,
    struct,
)

from joulebook.functions.aggregates import correlation, row_count
from joulebook.functions.numbers import level_index, percent_text, relative_change
from joulebook.operators.distributions import Distribution
from joulebook.operators.joins import fill_missing_groups
from joulebook.operators.ordering import rank_groups, unpartitioned_window
from joulebook.operators.reshaping import stack, unpivot_columns
from joulebook.schema import EUI_COL, PROPERTY_TYPE_COL
from joulebook.sources.tables import create_small_df

# Maps each model's prediction column to its display name in charts, ordered from simplest to most complex.
MODEL_NAMES = {
    "naive": "Naive Model",
    "type_average": "Property Type Averages",
    "linear_regression": "Linear Regression",
    "multiple_regression": "Multiple Linear Regression",
    "cart": "CART",
    "random_forest": "Random Forest",
}
# The leaderboard uses more descriptive names for two of the models.
LEADERBOARD_NAMES = MODEL_NAMES | {
    "type_average": "Property Type EUI Averages",
    "linear_regression": "LR - ENERGY STAR Score",
}
METRICS = ("rmse", "mae", "rsquared")


class Model(Protocol):
    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Return ``df`` with the predicted EUI in a new column."""


def with_model_predictions(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add ``actual`` and one prediction column per model."""
    for name, model in models.items():
        df = model.predict(df, name)
    return df.withColumn("actual", col(EUI_COL))


def with_residual(scored_df: DataFrame) -> DataFrame:
    """Add ``residual`` to a DataFrame that has ``actual`` and ``predicted`` columns."""
    return scored_df.withColumn("residual", expr("predicted - actual"))


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add ``actual``, ``predicted`` and ``residual`` for a single model."""
    return with_residual(with_model_predictions(df, {"predicted": model}))


def _get_model_columns(predictions_df: DataFrame) -> dict[str, str]:
    return {
        column: name
        for column, name in MODEL_NAMES.items()
        if column in predictions_df.columns
    }


def model_complexity_rank() -> Column:
    """Return the one-based rank of each row's ``model``, from simplest to most complex."""
    return level_index(col("model"), list(MODEL_NAMES.values()))


def residuals(
    predictions_df: DataFrame, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Unpivot wide-format predictions into one residual per input row and model. Null predictions are kept."""
    model_names = _get_model_columns(predictions_df)
    renamed_df = predictions_df.withColumnsRenamed(model_names)
    long_df = unpivot_columns(
        renamed_df,
        list(model_names.values()),
        "model",
        "predicted",
        keep=[*keep, "actual"],
    )
    return with_residual(
        long_df.select(
            *keep,
            "model",
            model_complexity_rank().alias("model_no"),
            "actual",
            "predicted",
        )
    )


def compute_error_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_scored``, ``bias``, ``rmse``, ``mae`` and ``rsquared`` per group. Supports streaming."""
    return (
        with_residual(scored_df)
        .groupBy(*keys)
        .agg(
            row_count(),
            expr("count(residual) AS n_scored"),
            expr("avg(residual) AS bias"),
            expr("sqrt(avg(residual * residual)) AS rmse"),
            expr("avg(abs(residual)) AS mae"),
            F.pow(correlation(col("predicted"), col("actual")), 2).alias("rsquared"),
        )
    )


def with_fold_summary(metrics_df: DataFrame) -> DataFrame:
    """Append two rows to the per-fold metrics: their unweighted ``mean`` and their sample ``sd``."""
    folds_df = metrics_df.select(col("fold").cast("string"), "n_rows", *METRICS)

    def build_summary_struct(label: str, agg_func) -> Column:
        total_rows = expr("coalesce(sum(n_rows), 0) AS n_rows")
        return struct(
            lit(label).alias("fold"),
            total_rows,
            *(agg_func(metric).alias(metric) for metric in METRICS),
        )

    summary_df = folds_df.agg(
        array(
            build_summary_struct("mean", avg), build_summary_struct("sd", stddev_samp)
        ).alias("rows")
    )
    return stack([folds_df, summary_df.select(inline("rows"))])


def build_tuning_curve(
    metrics_df: DataFrame,
    parameter: str,
    larger_is_simpler: bool = False,
    tolerance: float = 0,
) -> DataFrame:
    """Average the per-fold metrics by parameter value and ``n_rows``.

    ``is_best`` flags the lowest RMSE, breaking ties in favor of the simpler model. RMSEs within a relative
    ``tolerance`` of the lowest count as ties.
    """
    curve_df = metrics_df.groupBy(parameter, "n_rows").agg(
        expr("avg(rmse) AS rmse"),
        expr("stddev_samp(rmse) AS rmse_sd"),
        expr("avg(mae) AS mae"),
        expr("avg(rsquared) AS rsquared"),
    )
    min_rmse = F.min("rmse").over(unpartitioned_window(asc_nulls_last("rmse")))
    curve_df = curve_df.withColumn("is_best", col("rmse") <= min_rmse * (1 + tolerance))
    ranking_window = unpartitioned_window(
        desc("is_best"), desc(parameter) if larger_is_simpler else asc(parameter)
    )
    return curve_df.withColumn("is_best", row_number().over(ranking_window) == 1)


def get_best_param_value(curve_df: DataFrame, parameter: str):
    """Return the parameter value flagged as best in a tuning curve."""
    return curve_df.where("is_best").first()[parameter]


def compute_model_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute metrics per model from wide-format predictions, keyed by ``column``. Includes models with no scored rows."""
    prediction_cols = list(_get_model_columns(predictions_df))
    models_df = create_small_df(
        predictions_df.sparkSession,
        [
            (column, list(MODEL_NAMES).index(column) + 1, LEADERBOARD_NAMES[column])
            for column in prediction_cols
        ],
        "column string, model_no int, model string",
    )
    metrics_df = compute_error_metrics(
        unpivot_columns(
            predictions_df, prediction_cols, "column", "predicted", ["actual"]
        ),
        ["column"],
    )
    return fill_missing_groups(
        models_df, metrics_df, ["column"], ["n_rows", "n_scored"]
    )


def select_best_model(metrics_df: DataFrame) -> str:
    """Return the prediction column of the model with the lowest RMSE, breaking ties in favor of the simpler model."""
    return metrics_df.orderBy(asc_nulls_last("rmse"), "model_no").first()["column"]


def build_leaderboard(
    test_metrics_df: DataFrame, validation_metrics_df: DataFrame
) -> DataFrame:
    """Union the test and validation ``compute_model_metrics`` results, comparing each RMSE to the naive test RMSE."""
    leaderboard_df = stack(
        [
            test_metrics_df.withColumn(
                "method", format_string("Method #%d", "model_no")
            ),
            validation_metrics_df.withColumn("method", lit("Validation")),
        ]
    )
    rmse_change = relative_change(
        col("rmse"), first("rmse").over(unpartitioned_window("method"))
    )
    comparison_df = leaderboard_df.select(
        "method",
        "model",
        "n_scored",
        "rsquared",
        "mae",
        "rmse",
        rmse_change.alias("rmse_change"),
    )
    return comparison_df.withColumn(
        "rmse_improvement", percent_text(col("rmse_change"))
    )


def errors_by_type(scored_df: DataFrame) -> DataFrame:
    """Compute one model's mean actual, mean prediction and RMSE (two decimals) per property type, most frequent first."""
    type_stats_df = scored_df.groupBy(PROPERTY_TYPE_COL).agg(
        row_count(),
        expr("avg(actual) AS mean_actual"),
        expr("avg(predicted) AS mean_predicted"),
        expr("bround(sqrt(avg(residual * residual)), 2) AS rmse"),
    )
    return rank_groups(type_stats_df, desc("n_rows"), PROPERTY_TYPE_COL, "type_rank")


def compute_model_errors_by_type(predictions_df: DataFrame) -> DataFrame:
    """Compute RMSE per model and property type from wide-format predictions, ranking the most frequent type first."""
    error_exprs = [
        f"named_struct('model', '{name}', 'n_scored', count({column}), 'rmse', sqrt(avg(pow({column} - actual, 2))))"
        for column, name in _get_model_columns(predictions_df).items()
    ]
    type_stats_df = predictions_df.groupBy(PROPERTY_TYPE_COL).agg(
        row_count(), expr(f"array({', '.join(error_exprs)}) AS errors")
    )
    ranked_df = rank_groups(
        type_stats_df, desc("n_rows"), PROPERTY_TYPE_COL, "type_rank"
    ).select("*", inline("errors"))
    return ranked_df.selectExpr(
        "model",
        PROPERTY_TYPE_COL,
        "n_rows",
        "n_scored",
        "rmse",
        "bround(rmse, 2) AS rmse_rounded",
        "type_rank",
    )


def residual_box_plots(long_residuals: DataFrame) -> DataFrame:
    """Compute box plot statistics per model from the output of ``residuals``, ignoring null residuals."""
    box_stats_df = Distribution(
        long_residuals.where("residual IS NOT NULL"), "residual", ["model", "model_no"]
    ).box_plot()
    quartile_exprs = ("q1", "median AS median_residual", "q3")
    return box_stats_df.selectExpr(
        "model",
        "model_no",
        "n_values AS n_rows",
        *quartile_exprs,
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    )
