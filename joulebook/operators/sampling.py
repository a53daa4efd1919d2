"""Reproducible splits, samples and folds of exact size.

Randomness comes from a seeded hash of each row's key, so results are independent of row order and file layout and
are deterministic across task retries.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    lit,
    try_element_at,
    when,
    xxhash64,
)

from joulebook.functions.numbers import bucketize, constant
from joulebook.operators.distributions import QUARTILES, Distribution
from joulebook.operators.joins import anti_join, semi_join
from joulebook.operators.ordering import with_row_number
from joulebook.schema import (
    EUI_COL,
    MODEL_COLUMNS,
    MODELLING_YEARS,
    PREDICTORS,
    PROPERTY_TYPE_COL,
    VALIDATION_YEAR,
    require_columns,
)
from joulebook.sources.workspace import materialize

DEFAULT_SEED = 92
TEST_SHARE = Fraction(1, 5)
TUNING_SAMPLE_SIZE = 2000
_STRATA = range(1, len(QUARTILES) + 2)


def in_modelling_years() -> Column:
    """Return a predicate for rows in the years used to train and test models."""
    return col("year").isin(*MODELLING_YEARS)


def in_validation_year() -> Column:
    """Return a predicate for rows in the out-of-time validation year, which is never used for training."""
    return col("year") == VALIDATION_YEAR


def is_complete() -> Column:
    """Return a predicate for rows with no null predictors."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in PREDICTORS))


def label_periods(panel_df: DataFrame) -> DataFrame:
    """Filter to the modelling and validation years and label each row's period in ``set_name``."""
    filtered_df = panel_df.where(in_modelling_years() | in_validation_year())
    return filtered_df.withColumn(
        "set_name", when(in_validation_year(), "validation").otherwise("modelling")
    )


@dataclass(frozen=True)
class Holdout:
    """A train/test/validation split of a panel, defined by a saved index of test row IDs.

    Modelling-year rows in the index form the test set, and the rest form the training set. The validation year is
    held out regardless of the index. Rows with a null predictor are excluded unless ``keep_incomplete`` is set.
    """

    panel: DataFrame
    index: DataFrame
    keep_incomplete: bool = False

    def __post_init__(self):
        require_columns(self.panel, ["row_id", *MODEL_COLUMNS], "The panel")

    def _rows(self, period_filter: Column) -> DataFrame:
        return self.panel.where(
            period_filter if self.keep_incomplete else period_filter & is_complete()
        )

    @property
    def train(self) -> DataFrame:
        return anti_join(self._rows(in_modelling_years()), self.index, "row_id")

    @property
    def test(self) -> DataFrame:
        return semi_join(self._rows(in_modelling_years()), self.index, "row_id")

    @property
    def validation(self) -> DataFrame:
        return self._rows(in_validation_year())

    @property
    def incomplete(self) -> DataFrame:
        """The rows of the modelling and validation years that have a null predictor."""
        return self.panel.where(
            (in_modelling_years() | in_validation_year()) & ~is_complete()
        )

    def train_and_test(self) -> DataFrame:
        """Return the training and test rows labelled with ``set_name``, using a single join."""
        test_ids_df = (
            self.index.select("row_id").distinct().withColumn("set_name", lit("test"))
        )
        return (
            self._rows(in_modelling_years())
            .join(test_ids_df, "row_id", "left")
            .fillna("train", ["set_name"])
        )

    def test_and_validation(self) -> DataFrame:
        """Return the test and validation rows labelled with ``set_name``."""
        return _with_set_name(self.test, "test").unionByName(
            _with_set_name(self.validation, "validation")
        )

    def all_sets(self) -> DataFrame:
        """Return the training, test and validation rows labelled with ``set_name``."""
        return self.train_and_test().unionByName(
            _with_set_name(self.validation, "validation")
        )

    def type_coverage(self) -> DataFrame:
        """Count rows per property type and set, flagging types found in test or validation but not in training."""
        set_names = ("train", "test", "validation", "incomplete")
        all_sets_df = replace(self, keep_incomplete=True).all_sets()
        labelled_df = all_sets_df.select(
            PROPERTY_TYPE_COL,
            when(is_complete(), col("set_name"))
            .otherwise("incomplete")
            .alias("set_name"),
        )
        counts_df = labelled_df.groupBy(PROPERTY_TYPE_COL).agg(
            *(
                count_if(col("set_name") == name).alias(f"n_{name}")
                for name in set_names
            )
        )
        return counts_df.withColumn(
            "unseen_in_training", expr("n_train = 0 AND n_test + n_validation > 0")
        )


def _with_set_name(df: DataFrame, set_name: str) -> DataFrame:
    return df.withColumn("set_name", lit(set_name))


def _seeded_random(key: str, seed: int, salt: str) -> Column:
    """Hash the key to a deterministic pseudorandom number. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def sample_exactly(
    df: DataFrame, size: int, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer, by taking the lowest key hashes.

    With a plain limit, every task would send its own lowest rows to a single partition. Hashes far above the expected
    cutoff are therefore filtered out at the scan, falling back to a plain limit if too few rows remain.
    """
    key_hash = _seeded_random(key, seed, "sample")
    n_rows = df.count()
    prefilter_fraction = (size + 8 * sqrt(size) + 20) / max(n_rows, 1)
    if prefilter_fraction < 1:
        sample_df = materialize(
            df.where(key_hash < int(prefilter_fraction * 2**64) - 2**63)
            .orderBy(key_hash, key)
            .limit(size)
        )
        if sample_df.count() == size:
            return sample_df
    return materialize(df.orderBy(key_hash, key).limit(size))


def with_strata(df: DataFrame, value_col: str = EUI_COL) -> DataFrame:
    """Add ``stratum``, the value's quartile. Duplicate cut points and those equal to the minimum are dropped."""
    summary = Distribution(df, value_col).summary().first()
    cuts = {summary[name] for name in QUARTILES} - {summary["min"]}
    return df.withColumn("stratum", bucketize(col(value_col), sorted(cuts)))


def shuffle_within_strata(
    df: DataFrame, salt: str, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``stratum`` and ``position``, a global row number ordered by stratum and randomly within each stratum."""
    return with_row_number(
        with_strata(df),
        [asc_nulls_last("stratum"), _seeded_random(key, seed, salt), key],
        "position",
    )


def split_by_strata(
    df: DataFrame,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
    test_share: Fraction = TEST_SHARE,
) -> DataFrame:
    """Add ``stratum`` and ``set_name``, assigning exactly ``test_share`` of each EUI quartile, rounded up, to ``test``."""
    shuffled_df = shuffle_within_strata(df, "split", key, seed)
    counts_by_stratum = dict(shuffled_df.groupBy("stratum").count().collect())
    sizes = [counts_by_stratum.get(stratum, 0) for stratum in _STRATA]
    last_test_positions = [
        end - size + ceil(size * test_share)
        for end, size in zip(accumulate(sizes), sizes, strict=True)
    ]
    is_test = col("position") <= try_element_at(
        constant(last_test_positions, "array<bigint>"), "stratum"
    )
    return shuffled_df.withColumn(
        "set_name", when(is_test, "test").otherwise("train")
    ).drop("position")


def round_robin_fold(n_folds: int) -> Column:
    """Return the 1-based fold number, assigned round-robin by ``position``."""
    return ((col("position") - 1) % n_folds + 1).cast("int")


def assign_random_folds(
    df: DataFrame, n_folds: int, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified random ``fold``. Fold sizes differ by at most one, overall and within each EUI quartile."""
    return (
        shuffle_within_strata(df, "folds", key, seed)
        .withColumn("fold", round_robin_fold(n_folds))
        .drop("stratum", "position")
    )


def assign_systematic_folds(
    df: DataFrame, n_folds: int, key: str = "row_id"
) -> DataFrame:
    """Add a ``fold`` assigned round-robin in EUI order, which balances the folds without randomness."""
    return (
        with_row_number(df, [EUI_COL, key], "position")
        .withColumn("fold", round_robin_fold(n_folds))
        .drop("position")
    )
