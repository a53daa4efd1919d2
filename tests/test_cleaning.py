"""Tests for the individual cleaning rules that transform raw filings into the panel."""

import pytest

from joulebook.operators import audits, cleaning
from joulebook.plans import cleaning as queries
from joulebook.schema import EUI_COL, PANEL_COLUMNS, PROPERTY_TYPE_COL
from tests.building import (
    FRENCH_PROPERTY_TYPE,
    column,
    make_filing,
    make_df,
    make_station_rows,
)


def run_cleaning(spark, filings, stations=None) -> dict:
    panel_df = cleaning.clean_panel(
        make_df(spark, "filings", filings),
        make_df(spark, "station_weather", stations or make_station_rows()),
    )
    assert panel_df.dtypes == [("src_row", "bigint"), *PANEL_COLUMNS.items()]
    return {row.src_row: row for row in panel_df.collect()}


def make_filings_with_values(field: str, values: list, start: int = 0) -> list[dict]:
    return [
        make_filing(src_row, **{field: value})
        for src_row, value in enumerate(values, start)
    ]


def test_eui_cutoff_is_numeric_and_has_no_lower_bound(spark):
    panel = run_cleaning(
        spark,
        make_filings_with_values(
            "site_eui_kbtu_ft", ["-1", "0", "90", "805.3", "805.4", "10000", "junk"]
        ),
    )
    assert sorted(row[EUI_COL] for row in panel.values()) == [-1, 0, 90, 805.3]


def test_flag_filter_drops_nulls_and_is_case_sensitive(spark):
    flags = ["No", "yes", "Yes", None]
    assert set(
        run_cleaning(
            spark,
            make_filings_with_values("temporary_values", flags)
            + make_filings_with_values("default_values", flags, 10),
        )
    ) == {0, 1, 10, 11}


def test_handles_missing_values_in_gas_parking_and_leed(spark):
    values = ["5", "Not Available", None]
    panel = run_cleaning(
        spark,
        make_filings_with_values("natural_gas_use_kbtu", values)
        + make_filings_with_values("parking_gross_floor_area", values, 10)
        + make_filings_with_values("leed_us_project_id", values, 20),
    )
    assert [panel[0].natural_gas_use, panel[1].natural_gas_use, 2 in panel] == [
        5,
        None,
        False,
    ]
    assert [panel[src_row].parking_gfa for src_row in (10, 11, 12)] == [5, 0, 0]
    assert [panel[src_row].leed_project for src_row in (20, 21, 22)] == [1, 0, 0]


@pytest.mark.parametrize(
    ("count", "shown"),
    [(10, ["Other"] * 3), (11, ["Hotel", "Multifamily Housing", None])],
)
def test_property_types_with_at_most_ten_filings_become_other_before_translation(
    spark, count, shown
):
    panel = run_cleaning(
        spark,
        make_filings_with_values(
            PROPERTY_TYPE_COL, ["Hotel", FRENCH_PROPERTY_TYPE, None] * count
        ),
    )
    assert [panel[src_row][PROPERTY_TYPE_COL] for src_row in range(3)] == shown


def test_property_types_are_counted_after_dedup_and_before_quality_filters(spark):
    mostly_invalid = [
        make_filing(
            src_row,
            primary_property_type="Hotel",
            default_values="Yes" if src_row else "No",
        )
        for src_row in range(11)
    ]
    duplicates = [
        make_filing(src_row, primary_property_type="Museum", property_id="500")
        for src_row in range(20, 40)
    ]
    assert {
        src_row: row[PROPERTY_TYPE_COL]
        for src_row, row in run_cleaning(spark, mostly_invalid + duplicates).items()
    } == {0: "Hotel", 20: "Other"}


def test_dedup_selects_first_filing_per_feed_even_if_invalid(spark):
    filings = [
        make_filing(2, property_id="9"),
        make_filing(1, property_id="9", site_eui_kbtu_ft=None),
        make_filing(3, 2018, property_id="9"),
    ]
    assert set(run_cleaning(spark, filings)) == {3}
    assert column(
        audits.get_rejected_filings(make_df(spark, "filings", filings)),
        "reason",
        "src_row",
    ) == ["no_eui", "repeat"]
    assert audits.repeats(make_df(spark, "filings", filings)).collect() == [
        (2017, "9", 2, 2, 1, 2, True)
    ]


def test_weather_joins_on_reported_year_and_means_propagate_nulls(spark):
    stations = [{"year": 2016, "cdd": 10.0, "hdd": 1.0}] * 2 + [
        {"year": 2016, "cdd": 40.0}
    ]
    panel = run_cleaning(
        spark,
        make_filings_with_values("year_ending", ["2016-06-30", "2017-12-31", None]),
        stations,
    )
    assert [(panel[src_row].cdd, panel[src_row].hdd) for src_row in range(3)] == [
        (20, None),
        (None, None),
        (None, None),
    ]


def test_missing_required_columns_raise_error(spark):
    with pytest.raises(ValueError, match="lacks the columns: borough, default_values"):
        cleaning.first_filings(
            make_df(spark, "filings", [make_filing(1)]).drop(
                "default_values", "borough"
            )
        )


def test_rerun_overwrites_panel_partitioned_by_year(
    spark, small_dir, awkward_dir, tmp_path
):
    queries.build_clean_panel(spark, small_dir, str(tmp_path))
    valid_src_rows = column(
        queries.build_clean_panel(spark, awkward_dir, str(tmp_path)), "src_row"
    )
    assert sorted(
        valid_src_rows + column(queries.rejected_filings(spark, awkward_dir), "src_row")
    ) == list(range(1, 401))
    assert (tmp_path / "year=2017").is_dir()
