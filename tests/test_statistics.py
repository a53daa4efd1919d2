"""Tests for quartiles, moments and chart curves against NumPy and SQL reference results."""

import math

import numpy as np
import pytest

from joulebook.operators import moments, ordering, profiling
from joulebook.operators.distributions import (
    QUARTILES,
    Distribution,
    compute_approx_summary,
)
from joulebook.plans import evaluation, exploration
from joulebook.plans.evaluation_sql import UNBINNED_DENSITIES
from joulebook.schema import EUI_COL, MODELLING_YEARS, PROPERTY_TYPE_COL
from joulebook.sources.tables import create_small_df
from tests.comparing import assert_same_rows, run_sql


def test_box_plot_matches_hand_computed_values(spark):
    distribution = Distribution(
        create_small_df(spark, enumerate([1, 2, 4, 8, 16, 100, None]), "id int, x int"),
        "x",
    )
    box = distribution.box_plot().first()
    assert (box.q1, box["median"], box.q3, box.whisker_low, box.whisker_high) == (
        2.5,
        6,
        14,
        1,
        16,
    )
    assert (box.n_values, box.n_null, box.n_below, box.n_above) == (6, 1, 0, 1)
    assert distribution.outliers("id").collect() == [(5, 100, "high", 31.25)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_small_df(
        spark, enumerate([0.1, 0.1, 0.2, 0.3, 0.6 + 1e-10]), "id int, x double"
    )
    assert Distribution(df, "x").outliers("id").isEmpty()


@pytest.mark.parametrize("block_rows", [1, 32])
def test_quartiles_are_exact_when_a_group_spans_many_blocks(
    spread_spark, monkeypatch, block_rows
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.normal(size=1002),
        None: rng.integers(0, 4, 57) * 1.0,
        "lone": [3.0],
        "pair": [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("blank", None),
        ("hot", None),
    ]
    summary = {
        row.k: row
        for row in Distribution(
            create_small_df(spread_spark, rows, "k string, x double"), "x", ["k"]
        )
        .summary()
        .collect()
    }
    for key, values in groups.items():
        assert [summary[key][name] for name in QUARTILES] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75])
        )
    assert (
        summary["blank"].n_values,
        summary["blank"].n_null,
        summary["blank"].q1,
    ) == (0, 1, None)


def assert_within_rank_error(values, estimates):
    values = np.sort(values)
    for quantile, estimate in zip(QUARTILES.values(), estimates, strict=True):
        min_rank = math.floor((quantile - 0.001) * len(values))
        max_rank = math.ceil((quantile + 0.001) * len(values)) + 1
        assert (
            values[max(min_rank, 1) - 1]
            <= estimate
            <= values[min(max_rank, len(values)) - 1]
        )


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    panel = run_sql("FROM energy_panel", data_dir).to_pandas()
    summary = exploration.approx_numeric_summary(spark, data_dir).collect()
    assert len(summary) == 12
    for row in summary:
        values = panel[panel.year.isin(MODELLING_YEARS)][row.column_name].dropna()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_within_rank_error(values, [row.q1, row.median_value, row.q3])


def test_skewed_group_is_within_rank_error_after_two_level_merge(spark):
    value_expr = "if(id % 10 = 1, NULL, exp(id / 1e5)) AS x"
    df = spark.range(0, 1_000_000, numPartitions=24).selectExpr(
        "nullif(least(id % 10, 2), 2) AS k", value_expr
    )
    summary = {
        row.k: row for row in compute_approx_summary(df, "x", ["k"], fan_in=5).collect()
    }
    ids = np.arange(1_000_000)
    for key, group_ids in ((0, ids[ids % 10 == 0]), (None, ids[ids % 10 >= 2])):
        assert (summary[key].n_values, summary[key].mean) == pytest.approx(
            (len(group_ids), np.exp(group_ids / 1e5).mean())
        )
        assert_within_rank_error(
            np.exp(group_ids / 1e5), [summary[key][name] for name in QUARTILES]
        )
    assert tuple(summary[1]) == (1, 0, 100_000, *[None] * 6)


def test_approx_benchmarks_cover_every_type_and_year(spark, awkward_dir):
    groups = run_sql(
        f"SELECT {PROPERTY_TYPE_COL}, year, list({EUI_COL}) AS eui FROM energy_panel GROUP BY ALL",
        awkward_dir,
    ).to_pylist()
    benchmarks = {
        (row[PROPERTY_TYPE_COL], row.year): row
        for row in exploration.approx_type_benchmarks(spark, awkward_dir).collect()
    }
    assert len(benchmarks) == len(groups)
    for group in groups:
        row = benchmarks[group[PROPERTY_TYPE_COL], group["year"]]
        assert (row.n_rows, row.min_eui, row.max_eui) == (
            len(group["eui"]),
            min(group["eui"]),
            max(group["eui"]),
        )
        assert_within_rank_error(group["eui"], [row.q1, row.median_eui, row.q3])


def test_pooled_and_merged_group_moments_match_overall_moments(spark):
    values = np.random.default_rng(1).normal([5, 1000, -2], [1, 80, 3], (60, 3))
    df = create_small_df(
        spark,
        [(i % 7, *row) for i, row in enumerate(values)],
        "k int, a double, cdd double, b double",
    )
    moments_by_key = moments.measure(df, ["a", "cdd", "b"], ["k"])
    for group_moments in (
        moments_by_key,
        moments_by_key.merged("parity", moments_by_key.keys["k"] % 2),
    ):
        assert group_moments.pooled_mean() == pytest.approx(values.mean(axis=0))
        assert group_moments.pooled_scatter() == pytest.approx(
            np.cov(values.T, ddof=0) * 60
        )


def test_correlation_is_numerically_stable_for_large_mean_and_small_variance(spark):
    ids = np.arange(1_000_000)
    offsets = {"a": 1e6, "b": 1e7, "c": 1e8}
    shifted_exprs = (
        f"{offset}D + id % 100 / 10 AS {name}" for name, offset in offsets.items()
    )
    correlations_df = profiling.correlations(
        spark.range(len(ids)).selectExpr("id % 100 + id % 29 AS y", *shifted_exprs)
    )
    r = dict(
        correlations_df.where("feature_a = 'y'").select("feature_b", "r").collect()
    )
    for name, offset in offsets.items():
        assert r[name] == pytest.approx(
            np.corrcoef(ids % 100 + ids % 29, offset + ids % 100 / 10)[0, 1], abs=1e-9
        )


def test_target_correlations_include_columns_with_nulls_only_with_skip_nulls(spark):
    df = create_small_df(
        spark,
        [(1.0, 5, 3.0), (2.0, 5, 1.0), (4.0, 5, None)],
        f"{EUI_COL} double, fixed int, gappy double",
    )
    assert [row.feature for row in profiling.target_correlations(df).collect()] == [
        EUI_COL
    ]
    assert {
        row.feature
        for row in profiling.target_correlations(df, skip_nulls=True).collect()
    } == {EUI_COL, "gappy"}


def pairs(spark, **models):
    rows = [
        (model, float(x), float(y))
        for model, (xs, ys) in models.items()
        for x, y in zip(xs, ys, strict=True)
    ]
    return create_small_df(spark, rows, "model string, actual double, predicted double")


def test_densities_are_close_to_unbinned_kde(spark, data_dir):
    actual = evaluation.marginal_densities(spark, data_dir).toArrow()
    expected = run_sql(UNBINNED_DENSITIES, data_dir)
    assert_same_rows(actual.drop_columns("density"), expected.drop_columns("density"))
    joined = actual.to_pandas().merge(expected.to_pandas(), on=["series", "point_no"])
    for _, series in joined.groupby("series"):
        assert (
            series.density_x - series.density_y
        ).abs().max() < 0.001 * series.density_y.max()
