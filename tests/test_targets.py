"""Tests for reduction targets against hand-computed values."""

import pytest

from joulebook.operators.targets import compute_reduction_targets
from joulebook.schema import AREA_COL, EUI_COL, PROPERTY_TYPE_COL
from joulebook.sources.tables import create_small_df

PANEL_SCHEMA = f"src_row long, property_id long, year int, {PROPERTY_TYPE_COL} string, {EUI_COL} double, {AREA_COL} double"


def targets(spark, rows: list[tuple]) -> list[tuple]:
    targets_df = compute_reduction_targets(
        create_small_df(spark, rows, f"{PANEL_SCHEMA}, total_ghg_emissions double")
    ).orderBy("priority")
    return [
        tuple(row)
        for row in targets_df.drop("year", PROPERTY_TYPE_COL, EUI_COL).collect()
    ]


def test_targets_use_property_type_median_and_are_ranked_by_savings(spread_spark):
    rows = [
        (1, 1, 2017, "Office", 900, 10, 1),
        (3, 1, 2018, "Office", 700, 10, 1),
        (2, 1, 2018, "Office", 100, 10, 50),
        (4, 1, 2019, "Office", 300, 0, 1),
        (5, 2, 2016, "Office", 60, 10, 9),
        # Property 3 saves marginally more than property 1, but not enough to rank ahead of it.
        (6, 3, 2016, None, 50.00001, 10, None),
        (7, 4, 2016, None, 30, 10, 9),
        (8, 5, 2016, None, 10, 10, 9),
        (9, None, 2016, None, 500, 10, 9),
        (10, 6, None, None, 500, 10, 9),
    ]
    expected = [
        (1, 80, 200, 10, 1, 0.5),
        (3, 30, 200.0001, None, 2, 1),
        (2, 60, 0, 0, 3, 1),
        (4, 30, 0, 0, 4, 1),
        (5, 10, 0, 0, 5, 1),
    ]
    assert targets(spread_spark, rows) == [pytest.approx(row) for row in expected]


def test_cumulative_share_is_null_when_total_savings_are_zero(spark):
    assert targets(spark, [(1, 7, 2018, "Hotel", 80, 10, 4)]) == [
        (7, 80, 0, 0, 1, None)
    ]
