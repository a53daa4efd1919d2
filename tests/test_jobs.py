"""End-to-end job tests on real files, including interruption and restart."""

import json

import pytest

from joulebook import cli
from joulebook.jobs import panel, validation
from joulebook.models.forest import RandomForestSettings
from joulebook.schema import (
    EUI_COL,
    FEED_FIELDS,
    PANEL_COLUMNS,
    PROPERTY_TYPE_COL,
    to_ddl,
)
from joulebook.sources.csv_files import read_csv, write_csv
from joulebook.sources.tables import table_path
from tests.building import (
    column,
    make_filings_from_panel,
    make_df,
    append_table_file,
    make_panel_rows,
    make_station_rows,
    write_dataset,
)
from tests.comparing import QUERIES, SQL_STATEMENTS, assert_same_rows, run_sql

SMALL_FOREST = RandomForestSettings(ntrees=8, max_depth=5)


def stop(*arguments, **options):
    raise InterruptedError


def test_cli_builds_model_ready_panel_from_json_files(spark, tmp_path, capsys):
    filings = make_filings_from_panel(make_panel_rows(120))
    filings[0]["site_eui_kbtu_ft"] = "12000"
    for filing in filings:
        page_path = (
            tmp_path
            / "pages"
            / str(filing["src_year"])
            / f"page-{filing['src_row']}-fetch-1.json"
        )
        page_path.parent.mkdir(parents=True, exist_ok=True)
        page_path.write_text(
            json.dumps([{field: filing[field] for field in FEED_FIELDS}] * 2)
        )
    write_csv(
        make_df(spark, "station_weather", make_station_rows()), f"{tmp_path}/weather"
    )

    for _ in range(2):
        cli.main(
            [
                "build-panel",
                f"{tmp_path}/pages",
                f"{tmp_path}/weather",
                f"{tmp_path}/built",
            ]
        )
    cli.main(["import-panel", f"{tmp_path}/built/panel_csv", f"{tmp_path}/data"])
    cli.main(["explore-panel", f"{tmp_path}/built/panel_csv", f"{tmp_path}/report"])
    cli.main(
        [
            "query",
            "stratified_split",
            f"{tmp_path}/data",
            "--seed",
            "3",
            "--save",
            f"{tmp_path}/split",
        ]
    )

    expected = run_sql(
        SQL_STATEMENTS["build_clean_panel"],
        write_dataset(
            tmp_path / "flat", filings=filings, station_weather=make_station_rows()
        ),
    )
    imported_df = spark.read.parquet(f"{tmp_path}/data/energy_panel.parquet")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/built/panel_csv", to_ddl(PANEL_COLUMNS)),
        expected.drop_columns("src_row"),
    )
    assert_same_rows(imported_df.drop("row_id"), expected.drop_columns("src_row"))
    assert len(set(column(imported_df, "row_id"))) == 119
    assert spark.read.parquet(f"{tmp_path}/built/eui_summary").first().n_cut == 1
    assert (
        max(
            column(
                spark.read.parquet(f"{tmp_path}/built/extreme_properties"), "max_eui"
            )
        )
        == 12000
    )
    n_modelled = spark.read.parquet(f"{tmp_path}/split").count()
    assert (
        sum(column(spark.read.parquet(f"{tmp_path}/report/type_box_plots"), "n_rows"))
        == n_modelled
    )
    assert "set_name" in capsys.readouterr().out


def test_cli_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in QUERIES)


def test_validation_selects_holdout_rows_and_reports_unseen_types(spark, tmp_path):
    rows = make_panel_rows(500)
    rows += [
        row | {"row_id": -row["row_id"], PROPERTY_TYPE_COL: "Zoo"}
        for row in rows[:20]
        if row["year"] == 2019
    ]
    append_table_file(tmp_path, "energy_panel", rows)
    report = validation.validate_forest(
        spark,
        table_path(tmp_path, "energy_panel"),
        f"{tmp_path}/out",
        settings=SMALL_FOREST,
    ).toPandas()

    residuals = spark.read.parquet(f"{tmp_path}/out/residuals").toPandas()
    assert sorted(residuals.row_id) == sorted(
        row["row_id"] for row in rows if row["year"] == 2019
    )
    by_type = report.set_index(PROPERTY_TYPE_COL).sort_values("type_rank")
    assert by_type.n_rows.is_monotonic_decreasing
    assert "Zoo" in by_type.index
    assert dict(by_type.rmse) == pytest.approx(
        dict(
            (residuals.residual**2).groupby(residuals[PROPERTY_TYPE_COL]).mean() ** 0.5
        ),
        abs=0.005,
    )
    assert [
        spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in ("trend", "densities")
    ] == [80, 1024]


def test_resumed_run_from_filings_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    rows = make_panel_rows(400)
    data_dir = write_dataset(
        tmp_path / "data",
        filings=make_filings_from_panel(rows),
        station_weather=make_station_rows(),
    )

    def run_job(output_name: str):
        input_paths = table_path(data_dir, "filings"), table_path(
            data_dir, "station_weather"
        )
        return validation.model_from_filings(
            spark, *input_paths, str(tmp_path / output_name), settings=SMALL_FOREST
        )

    uninterrupted_df = run_job("unbroken")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(validation, "fit_forest", stop)
        run_job("stopped")
    monkeypatch.setattr(validation.cleaning, "clean_panel", stop)
    assert_same_rows(run_job("stopped"), uninterrupted_df)
    assert column(uninterrupted_df, "actual", "src_row") == [
        row[EUI_COL] for row in rows if row["year"] == 2019
    ]
    assert (
        min(
            column(
                spark.read.parquet(str(tmp_path / "stopped" / "metrics")), "rsquared"
            )
        )
        > 0.7
    )


def test_build_panel_accepts_weather_derived_from_daily_readings(
    spark, small_dir, tmp_path
):
    weather = QUERIES["annual_degree_days"](
        spark, small_dir, f"{tmp_path}/weather"
    ).toPandas()
    panel_df = panel.build_panel(
        spark,
        table_path(small_dir, "feed_pages"),
        f"{tmp_path}/weather",
        f"{tmp_path}/built",
    )
    cdd_by_year = dict(panel_df.select("year", "cdd").dropna().distinct().collect())
    assert cdd_by_year
    assert cdd_by_year == pytest.approx(
        {year: weather[weather.year == year].cdd.mean() for year in cdd_by_year}
    )
