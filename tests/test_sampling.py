from collections import Counter
from math import ceil

import numpy as np
import pytest
from pyspark.sql.functions import desc

from joulebook.operators import sampling
from joulebook.plans import splitting
from joulebook.plans.inputs import read_holdout
from joulebook.schema import EUI_COL
from joulebook.sources.tables import create_small_df
from tests.building import column


def readings(spark, values):
    return create_small_df(
        spark, enumerate(map(float, values)), f"row_id bigint, {EUI_COL} double"
    )


def get_test_split_ids(df, **options) -> list[int]:
    return column(
        sampling.split_by_strata(df, **options).where("set_name = 'test'"), "row_id"
    )


def test_split_holds_out_a_fifth_of_each_quartile_rounded_up(spread_spark):
    split = sampling.split_by_strata(readings(spread_spark, range(1, 102))).collect()
    assert Counter(row.stratum for row in split) == {1: 26, 2: 25, 3: 25, 4: 25}
    assert Counter(row.stratum for row in split if row.set_name == "test") == {
        1: 6,
        2: 5,
        3: 5,
        4: 5,
    }


@pytest.mark.parametrize(
    ("values", "strata"),
    [
        ([5] * 6, {1: 6}),
        ([1] * 8 + [2, 3], {1: 10}),
        ([0] + [1] * 8 + [2], {1: 9, 2: 1}),
        ([1, 9], {1: 1, 4: 1}),
        ([], {}),
    ],
)
def test_duplicate_or_minimum_cut_points_add_no_stratum(spark, values, strata):
    split = sampling.split_by_strata(readings(spark, values)).collect()
    assert Counter(row.stratum for row in split) == strata
    assert sum(row.set_name == "test" for row in split) == sum(
        ceil(size / 5) for size in strata.values()
    )


def test_split_depends_on_seed_but_not_on_ordering_or_partitioning(spark, spread_spark):
    values = [i % 17 for i in range(200)]
    baseline_ids = get_test_split_ids(readings(spark, values))
    assert (
        get_test_split_ids(
            readings(spread_spark, values).orderBy(desc("row_id")).repartition(7)
        )
        == baseline_ids
    )
    assert get_test_split_ids(readings(spark, values), seed=93) != baseline_ids


def test_split_is_uncorrelated_with_row_order(spark, data_dir):
    split = splitting.stratified_split(spark, data_dir).toPandas()
    assert split.row_id.is_unique
    assert abs(np.corrcoef(split.row_id, split.set_name == "test")[0, 1]) < 0.05


def test_folds_are_balanced_within_every_stratum(spread_spark, awkward_dir):
    folds = splitting.assign_folds(spread_spark, awkward_dir).toPandas()
    assert sorted(folds.row_id) == column(
        read_holdout(spread_spark, awkward_dir).train, "row_id"
    )
    for n_folds in (5, 10):
        for _, stratum in folds.groupby("stratum"):
            assert (
                np.ptp(
                    np.bincount(stratum[f"fold_of_{n_folds}"] - 1, minlength=n_folds)
                )
                <= 1
            )


def test_tuning_sample_has_exact_size_and_is_representative_of_training_set(
    spark, data_dir
):
    sample = splitting.tuning_sample(spark, data_dir).toPandas()
    train = read_holdout(spark, data_dir).train.toPandas()
    assert sample.row_id.nunique() == len(sample) == 2000
    assert set(sample.row_id) <= set(train.row_id)
    for name in (EUI_COL, "year"):
        assert abs(sample[name].mean() - train[name].mean()) < 3 * train[
            name
        ].std() / np.sqrt(2000)


def test_samples_are_nested_and_capped_at_table_size(spark):
    df = readings(spark, range(500))
    small_ids, large_ids = (
        set(column(sampling.sample_exactly(df, size), "row_id")) for size in (20, 480)
    )
    assert (len(small_ids), len(large_ids)) == (20, 480)
    assert small_ids < large_ids
    assert (
        set(column(sampling.sample_exactly(df.repartition(3), 20), "row_id"))
        == small_ids
    )
    assert set(column(sampling.sample_exactly(df, 20, seed=1), "row_id")) != small_ids
    assert sampling.sample_exactly(df, 2000).count() == 500
