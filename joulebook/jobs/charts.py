"""Build chart data: write one table per component and return the plotted layers as one table with a ``layer`` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from joulebook.operators import evaluation, smoothing
from joulebook.operators.distributions import Distribution
from joulebook.sources.tables import write_reports, write_table
from joulebook.sources.workspace import store

_BAND_COLUMNS = ("band_low", "band_high")


def _build_point_layer(points_df: DataFrame, *extra_cols: str) -> DataFrame:
    return points_df.selectExpr(
        "'point' AS layer",
        "row_id AS item_id",
        "actual AS x",
        "predicted AS y",
        *extra_cols,
    )


def _build_trend_layer(trend_df: DataFrame, *extra_cols: str) -> DataFrame:
    return trend_df.selectExpr(
        "'trend' AS layer",
        "bigint(point_no) AS item_id",
        "x",
        "smoothed AS y",
        *_BAND_COLUMNS,
        *extra_cols,
    )


def comparison_chart(predictions_df: DataFrame, output_dir: str) -> DataFrame:
    """Build actual vs. predicted chart data, with trend and outliers, for each model in wide-format predictions.

    Writes the ``points``, ``trends`` and ``residual_box_plots`` tables to ``output_dir``.
    """
    residuals_df = store(
        evaluation.residuals(predictions_df).where("predicted IS NOT NULL"), "residuals"
    )
    flagged_df = (
        Distribution(residuals_df, "residual", ["model"])
        .sides("row_id")
        .fillna("inside", ["side"])
    )
    points_df = write_table(
        flagged_df.withColumn("in_chart", smoothing.is_on_chart()),
        f"{output_dir}/points",
    )
    reports = {
        "trends": smoothing.local_trend_with_band,
        "residual_box_plots": evaluation.residual_box_plots,
    }
    trends_df = _build_trend_layer(
        write_reports(points_df, reports, output_dir)["trends"], "model"
    )
    layers_df = _build_point_layer(
        points_df, "model", "residual", "side", "in_chart"
    ).unionByName(trends_df, allowMissingColumns=True)
    model_rank = evaluation.model_complexity_rank().alias("model_no")
    return layers_df.select(
        "model",
        "layer",
        "item_id",
        model_rank,
        "x",
        "y",
        "residual",
        "side",
        "in_chart",
        *_BAND_COLUMNS,
    )


def validation_chart(
    scored_df: DataFrame, model_name: str, output_dir: str
) -> DataFrame:
    """Build actual vs. predicted chart data for one model, with its trend and the marginal densities of both axes.

    Writes the ``points``, ``trend`` and ``densities`` tables to ``output_dir``.
    """
    labelled_df = scored_df.select(
        "row_id", lit(model_name).alias("model"), "actual", "predicted"
    )
    points_df = write_table(labelled_df, f"{output_dir}/points")
    curves = write_reports(
        points_df,
        {"trend": smoothing.local_trend_with_band, "densities": smoothing.densities},
        output_dir,
    )
    densities_df = curves["densities"].selectExpr(
        "series || '_density' AS layer",
        "bigint(point_no) AS item_id",
        "x",
        "density AS y",
    )
    return (
        _build_point_layer(points_df)
        .unionByName(densities_df)
        .unionByName(_build_trend_layer(curves["trend"]), True)
    )
