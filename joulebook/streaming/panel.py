"""Streaming jobs for panel rows: running statistics, model scoring and model monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from joulebook.functions.aggregates import row_count
from joulebook.operators.evaluation import METRICS, Model, compute_error_metrics, score
from joulebook.operators.sampling import is_complete
from joulebook.schema import EUI_COL, PROPERTY_TYPE_COL
from joulebook.streaming import sinks


def track_type_profile(panel: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the row count and the mean, minimum and maximum EUI per property type and year."""
    profile_df = panel.groupBy(PROPERTY_TYPE_COL, "year").agg(
        row_count(),
        avg(EUI_COL).alias("mean_eui"),
        F.min(EUI_COL).alias("min_eui"),
        F.max(EUI_COL).alias("max_eui"),
    )
    return sinks.upsert_aggregate(profile_df, [PROPERTY_TYPE_COL, "year"], output_dir)


def score_rows(panel: DataFrame, model: Model, output_dir: str) -> DataFrame:
    """Append a prediction for each complete row to ``predictions``, and the remaining rows to ``incomplete``."""
    scored_df = score(panel.where(is_complete()), model).select(
        "row_id", "property_id", "actual", "predicted", "residual"
    )
    return sinks.append(
        {"predictions": scored_df, "incomplete": panel.where(~is_complete())},
        output_dir,
    )["predictions"]


def track_errors(panel: DataFrame, model: Model, output_dir: str) -> DataFrame:
    """Maintain the model's running bias and error metrics per property type, using only complete rows."""
    metrics_df = compute_error_metrics(
        score(panel.where(is_complete()), model), [PROPERTY_TYPE_COL]
    )
    return sinks.upsert_aggregate(
        metrics_df.select(PROPERTY_TYPE_COL, "n_rows", "bias", *METRICS),
        [PROPERTY_TYPE_COL],
        output_dir,
    )
