"""Dataset readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.operators.sampling import Holdout, in_modelling_years
from joulebook.sources.tables import read_table


def read_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel rows of the modelling years, null predictors or not."""
    return read_table(spark, data_dir, "energy_panel").where(in_modelling_years())


def read_holdout(
    spark: SparkSession, data_dir: str, keep_incomplete: bool = False
) -> Holdout:
    """Read the panel and split it using the saved index of test rows."""
    panel_df = read_table(spark, data_dir, "energy_panel")
    index_df = read_table(spark, data_dir, "holdout_index")
    return Holdout(panel_df, index_df, keep_incomplete)
