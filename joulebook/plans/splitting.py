"""Split the panel into the sets, samples and folds used to train and evaluate models."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.models.design import design_entries
from joulebook.operators import sampling
from joulebook.operators.sampling import DEFAULT_SEED, TUNING_SAMPLE_SIZE
from joulebook.plans.inputs import read_holdout, read_modelling_rows
from joulebook.schema import EUI_COL, MODEL_COLUMNS
from joulebook.sources.tables import read_table, write_table
from joulebook.sources.workspace import new_folder


def temporal_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out the last year for validation and write the model columns, partitioned by set."""
    labelled_df = sampling.label_periods(read_table(spark, data_dir, "energy_panel"))
    split_df = labelled_df.select("row_id", "set_name", "property_id", *MODEL_COLUMNS)
    return write_table(
        split_df, output or new_folder(spark, "periods"), partition_by="set_name"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reproducibly assign exactly 20% (rounded up) of each EUI quartile in the modelling years to the test set."""
    return sampling.split_by_strata(
        read_modelling_rows(spark, data_dir).select("row_id", EUI_COL), seed=seed
    )


def apply_holdout_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the modelling rows using the saved holdout index and write them, partitioned by set."""
    labelled_df = read_holdout(spark, data_dir, keep_incomplete=True).train_and_test()
    split_df = labelled_df.select("row_id", "set_name", *MODEL_COLUMNS)
    return write_table(
        split_df, output or new_folder(spark, "sets"), partition_by="set_name"
    )


def split_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per property type and set, flagging test or validation types that are unseen in training."""
    return read_holdout(spark, data_dir).type_coverage()


def tuning_sample(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    size: int = TUNING_SAMPLE_SIZE,
) -> DataFrame:
    """Draw a reproducible, exact-size sample of training rows to reduce the cost of hyperparameter tuning."""
    train_df = read_holdout(spark, data_dir).train.select("row_id", *MODEL_COLUMNS)
    return sampling.sample_exactly(train_df, size, seed=seed)


def assign_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign training rows to folds for 5-fold and 10-fold cross-validation, stratified by EUI quartile."""
    shuffled_df = sampling.shuffle_within_strata(
        read_holdout(spark, data_dir).train.select("row_id", EUI_COL),
        "folds",
        seed=seed,
    )
    return shuffled_df.select(
        "row_id",
        "stratum",
        *(sampling.round_robin_fold(n).alias(f"fold_of_{n}") for n in (5, 10)),
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero design matrix entries of all three sets.

    The property type encoding is fitted on the training rows only.
    """
    holdout = read_holdout(spark, data_dir)
    entries_df = design_entries(
        holdout.train, holdout.all_sets(), keep=["row_id", "set_name"]
    )
    return entries_df.select("row_id", "column_no", "column_name", "set_name", "amount")
