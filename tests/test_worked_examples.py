"""Test queries against results computed by hand or with NumPy, so that none is validated only against its SQL statement."""

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from joulebook.schema import (
    AREA_COL,
    EUI_COL,
    NUMERIC_PREDICTORS,
    SCORE_COL,
    PROPERTY_TYPE_COL,
)
from tests.building import (
    csv_text,
    get_design_columns,
    build_design_matrix,
    make_filing,
    make_panel_rows,
    write_dataset,
)
from tests.comparing import QUERIES

ROWS = make_panel_rows(400)
MODELLING_ROWS = [row for row in ROWS if row["year"] < 2019]
TRAIN, TEST = (
    [row for row in MODELLING_ROWS if (row["row_id"] % 5 == 0) == is_holdout]
    for is_holdout in (False, True)
)
VALIDATION_ROWS = [row for row in ROWS if row["year"] == 2019]
DESIGN_COLUMNS = get_design_columns(ROWS)


def compute_ols_residuals(
    train_rows: list[dict],
    eval_rows: list[dict],
    columns: list[str] = DESIGN_COLUMNS[:-3],
    label=lambda row: row[EUI_COL],
):
    """Fit OLS on ``train_rows`` and return the residuals (predicted minus actual) for ``eval_rows``.

    By default, the three weather columns determined by the year are excluded.
    """
    x_train = build_design_matrix(train_rows, columns)
    x_eval = build_design_matrix(eval_rows, columns)
    labels = np.array([*map(label, train_rows)])
    means = x_train.mean(axis=0)
    stds = x_train.std(axis=0)
    coefficients = np.linalg.lstsq((x_train - means) / stds, labels - labels.mean())[0]
    return (
        labels.mean()
        + (x_eval - means) / stds @ coefficients
        - [*map(label, eval_rows)]
    )


def approx_rmse_and_mae(residuals: np.ndarray):
    return pytest.approx((np.sqrt(np.mean(residuals**2)), np.mean(np.abs(residuals))))


@pytest.fixture(scope="module")
def on_panel(spark, tmp_path_factory):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("panel"), energy_panel=ROWS, holdout_index=TEST
    )
    return lambda query_name: QUERIES[query_name](spark, data_dir).collect()


@pytest.fixture
def on_tables(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_dataset(tmp_path / query_name, **tables)
    ).collect()


@pytest.mark.parametrize(
    ("model", "columns"), [("score", [SCORE_COL]), ("multiple", DESIGN_COLUMNS[:-3])]
)
def test_cross_validation(on_panel, model, columns):
    sorted_rows = sorted(TRAIN, key=lambda row: (row[EUI_COL], row["row_id"]))
    actual = {row.fold: row for row in on_panel(f"cross_validate_{model}_regression")}
    for fold in range(10):
        residuals = compute_ols_residuals(
            [row for n, row in enumerate(sorted_rows) if n % 10 != fold],
            sorted_rows[fold::10],
            columns,
        )
        assert (
            actual[str(fold + 1)].rmse,
            actual[str(fold + 1)].mae,
        ) == approx_rmse_and_mae(residuals)
    fold_rmses = [actual[str(fold)].rmse for fold in range(1, 11)]
    assert (actual["mean"].rmse, actual["sd"].rmse) == pytest.approx(
        (np.mean(fold_rmses), np.std(fold_rmses, ddof=1))
    )


def test_backtest(on_panel):
    actual = {row.year: (row.rmse, row.mae) for row in on_panel("backtest_by_year")}
    for year, columns in (
        (2017, DESIGN_COLUMNS[1:-4]),
        (2018, DESIGN_COLUMNS[:-4]),
        (2019, DESIGN_COLUMNS[:-3]),
    ):
        train_rows = [row for row in ROWS if row["year"] < year]
        eval_rows = [row for row in ROWS if row["year"] == year]
        assert actual.pop(year) == approx_rmse_and_mae(
            compute_ols_residuals(train_rows, eval_rows, columns)
        )
    assert not actual


def test_correlation_matrix(on_panel):
    expected = (
        pd.DataFrame(MODELLING_ROWS)[[*NUMERIC_PREDICTORS, EUI_COL]]
        .corr()
        .stack()
        .to_dict()
    )
    assert {row[:2]: row.r for row in on_panel("correlation_matrix")} == pytest.approx(
        expected
    )


def test_design_matrix(on_panel):
    matrix = np.zeros((len(ROWS), len(DESIGN_COLUMNS)))
    for entry in on_panel("design_matrix"):
        assert entry.column_name == DESIGN_COLUMNS[entry.column_no - 1]
        matrix[entry.row_id - 1, entry.column_no - 1] += entry.amount
    assert np.array_equal(matrix, build_design_matrix(ROWS, DESIGN_COLUMNS))


def test_best_single_splits(on_panel):
    labels = np.array([row[EUI_COL] for row in TRAIN])
    expected = {}
    for feature, values in zip(
        DESIGN_COLUMNS, build_design_matrix(TRAIN, DESIGN_COLUMNS).T, strict=True
    ):
        left_masks = [
            values <= threshold
            for threshold in set(values)
            if 7 <= np.sum(values <= threshold) <= len(values) - 7
        ]
        split_sses = (
            labels[mask].var() * mask.sum() + labels[~mask].var() * np.sum(~mask)
            for mask in left_masks
        )
        expected[feature] = labels.var() * len(labels) - min(split_sses)
    assert {
        row.feature: row.sse_drop for row in on_panel("best_single_splits")
    } == pytest.approx(expected)


def test_fuel_intensity_models_and_emissions_forecast(on_panel):
    metrics = {
        (row.fuel, row.set_name): (row.rmse, row.mae)
        for row in on_panel("fuel_intensity_models")
    }
    fuel_cols = {"gas": "natural_gas_use", "electricity": "electricity_use"}
    predicted_usage = []
    for fuel, usage_col in fuel_cols.items():
        for set_name, rows in (("test", TEST), ("validation", VALIDATION_ROWS)):
            residuals = compute_ols_residuals(
                TRAIN,
                rows,
                label=lambda row, usage_col=usage_col: row[usage_col] / row[AREA_COL],
            )
            assert metrics[fuel, set_name] == approx_rmse_and_mae(residuals)
        predicted_usage.append(
            [
                max(row[usage_col] + residual * row[AREA_COL], 0)
                for row, residual in zip(VALIDATION_ROWS, residuals, strict=True)
            ]
        )
    emission_factors = np.linalg.lstsq(
        build_design_matrix(TRAIN, fuel_cols.values()),
        [row["total_ghg_emissions"] for row in TRAIN],
    )[0]
    forecast = sorted(on_panel("forecast_emissions_by_fuel"))
    assert [row.predicted_emissions for row in forecast] == pytest.approx(
        emission_factors @ predicted_usage
    )


def test_flags_residual_outliers_by_property_type(on_panel):
    residuals_pdf = pd.DataFrame(VALIDATION_ROWS).assign(
        residual=compute_ols_residuals(TRAIN, VALIDATION_ROWS)
    )
    expected = {}
    for _, peers in residuals_pdf.groupby(PROPERTY_TYPE_COL):
        q1, q3 = peers.residual.quantile([0.25, 0.75])
        expected |= dict.fromkeys(
            peers.row_id[peers.residual < q1 - 1.5 * (q3 - q1)], "reading_too_high"
        )
        expected |= dict.fromkeys(
            peers.row_id[peers.residual > q3 + 1.5 * (q3 - q1)], "reading_too_low"
        )
    assert {
        row.row_id: row.verdict for row in on_panel("flag_suspect_readings")
    } == expected


def test_flags_mistyped_reading(on_tables):
    mistyped_row = next(
        row for row in VALIDATION_ROWS if row[PROPERTY_TYPE_COL] == "Office"
    ) | {"row_id": 0, EUI_COL: 790.0}
    assert (0, "reading_too_high") in [
        (row.row_id, row.verdict)
        for row in on_tables(
            "flag_suspect_readings", energy_panel=[*ROWS, mistyped_row]
        )
    ]


def test_model_frame_glimpse(on_panel):
    actual = {
        (row.column_name, row.example_no): row
        for row in on_panel("model_frame_glimpse")
    }
    assert (len(actual), {(row.n_rows, row.n_null) for row in actual.values()}) == (
        13 * 5,
        {(len(MODELLING_ROWS), 0)},
    )
    assert [actual[SCORE_COL, n].example_number for n in range(1, 6)] == [
        row[SCORE_COL] for row in MODELLING_ROWS[:5]
    ]
    assert [actual[PROPERTY_TYPE_COL, n].example_text for n in range(1, 6)] == [
        row[PROPERTY_TYPE_COL] for row in MODELLING_ROWS[:5]
    ]


def test_peer_percentiles_and_reporting_continuity(on_tables):
    readings = [
        (1, 2016, 10.0),
        (2, 2016, 30.0),
        (3, 2016, 30.0),
        (4, 2016, 50.0),
        (1, 2017, 16.0),
        (5, 2017, 64.0),
    ]
    rows = [
        {"row_id": n, "property_id": property_id, "year": year, EUI_COL: eui}
        for n, (property_id, year, eui) in enumerate(readings)
    ]
    percentiles = {
        row.row_id: row.percentile
        for row in on_tables("peer_percentiles", energy_panel=rows)
    }
    assert percentiles == {0: 12.5, 1: 50, 2: 50, 3: 87.5, 4: 25, 5: 75}
    continuity_rows = sorted(on_tables("reporting_continuity", energy_panel=rows))
    assert continuity_rows[:2] == [
        (2017, 1, 1, 3, 10.0, 6.0),
        (2018, 0, 0, 2, None, None),
    ]


def test_filing_audits(on_tables):
    eui_by_year = {2016: "80.5", 2017: "84", 2018: "402.5", 2019: "8050"}
    filings = [
        make_filing(year, year, property_id="1", site_eui_kbtu_ft=eui)
        for year, eui in eui_by_year.items()
    ]
    scale_errors = {
        row.year: (row.ratio, row.is_cut)
        for row in on_tables("audit_scale_slips", filings=filings)
    }
    assert scale_errors == {2018: (5, False), 2019: (100, True)}
    assert {
        row.year: row.gap for row in on_tables("audit_energy_balance", filings=filings)
    } == {2018: 4, 2019: 99}
    sensitivity_rows = on_tables(
        "cutoff_sensitivity", filings=[*filings, make_filing(5, site_eui_kbtu_ft="633")]
    )
    assert [(row.n_cut, row.mean_eui_kept) for row in sorted(sensitivity_rows)] == [
        (2, 189)
    ] * 2 + [(1, 300)] * 3


def test_local_weather_requires_minimum_station_coverage(on_tables):
    station_days = [(1, "01234", day) for day in range(330)] + [
        (2, "04321", day) for day in range(329)
    ]
    readings = [
        {
            "reading_id": n,
            "station_id": station_id,
            "postcode": postcode,
            "obs_date": date(2017, 1, 1) + timedelta(day),
        }
        | {"max_temp": 80.0, "min_temp": 60.0}
        for n, (station_id, postcode, day) in enumerate(station_days)
    ]
    rows = [
        {"row_id": n, "year": 2017, "postcode": postcode, "cdd": 7.0}
        for n, postcode in enumerate(["01234-77", "04321"])
    ]
    actual = sorted(
        on_tables("attach_local_weather", energy_panel=rows, daily_weather=readings)
    )
    assert [(row.n_stations, row.cdd, row.hdd) for row in actual] == [
        (1, 5 * 330, 0),
        (0, 7, None),
    ]


def test_field_coverage_uses_latest_parseable_fetch(on_tables):
    records = [
        {"city": "Not Available", "extra": 1},
        {"city": "Lake City"},
        {"city": None},
        {},
    ]
    bodies = ['[{"outdated": 1}]', json.dumps(records), "["]
    fetches = [
        {"fetch_id": n, "src_year": 2017, "page_no": 1, "body": body}
        for n, body in enumerate(bodies)
    ]
    actual = {
        row.field_name: row[2:]
        for row in on_tables("feed_field_coverage", feed_pages=fetches)
    }
    assert (len(actual), actual["city"], actual["extra"]) == (
        22,
        (True, 4, 3, 2, 1),
        (False, 4, 1, 1, 0),
    )
    assert actual["borough"] == (True, 4, 0, 0, 0)


def test_infers_csv_column_types(on_tables):
    rows = [
        {"year": 2017, EUI_COL: 80, "natural_gas_use": 5},
        {EUI_COL: "1e2", "natural_gas_use": "Not Available"},
    ]
    panel_files = [{"file_id": 1, "csv_text": csv_text(rows)}]
    actual = {
        row.column_name: row[2:]
        for row in on_tables("infer_csv_types", panel_files=panel_files)
    }
    assert [
        actual[col_name] for col_name in ("year", EUI_COL, "natural_gas_use", "city")
    ] == [
        ("bigint", 1, 1, 0, 0),
        ("double", 0, 1, 1, 0),
        ("string", 0, 1, 0, 1),
        ("string", 2, 0, 0, 0),
    ]
