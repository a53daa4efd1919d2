"""Tests for JSON feed pages, CSV files and the shared folder. All corrupted input here is synthetic."""

import json
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from joulebook.schema import PANEL_COLUMNS
from joulebook.sources import csv_files, feed_pages, files, workspace
from joulebook.sources.tables import read_table, create_small_df, write_table
from tests.building import make_dirty_tables, column, csv_text, make_df, make_panel_rows
from tests.comparing import assert_same_rows


def fetches(spark, bodies):
    rows = [
        {"fetch_id": i, "src_year": 2017, "page_no": i, "body": body}
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, "feed_pages", rows)


def count_records(body):
    def reject_constant(name):
        raise ValueError(name)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return (
        len(value)
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


@pytest.mark.parametrize(
    "record_type",
    [
        feed_pages.FEED_RECORD_SCHEMA,
        feed_pages.MINIMAL_RECORD_SCHEMA,
        "map<string, string>",
    ],
)
def test_fetch_parses_iff_body_is_a_strict_json_array_of_objects(spark, record_type):
    page = '[{"property_id": "1\\n", "city": 12, "x": {"y": [1, null, "\\u00e9"]}}, {}, {"borough": null}]'
    rng = random.Random(0)
    corrupted_bodies = [
        page[:offset] + rng.choice([*'",]}[{\\:0 \n', ""]) + page[offset + n_deleted :]
        for offset in range(len(page) + 1)
        for n_deleted in (0, 0, 1, 1, 3, 200)
    ]
    bodies = [
        None,
        "",
        "null",
        " [ ] ",
        "{}",
        "[null]",
        "[[]]",
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
    ]
    bodies += [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{}],[{"property_id": "0"}]] x',
        "<html></html>",
        *corrupted_bodies,
    ]
    parsed_df = feed_pages.parse_fetches(fetches(spark, bodies), record_type)
    record_counts = parsed_df.selectExpr("body", "array_size(records) AS n").collect()
    assert [row.body for row in record_counts if row.n != count_records(row.body)] == []


def test_page_files_load_latest_valid_fetch_in_feed_order(spark, tmp_path):
    (tmp_path / "pages" / "2018").mkdir(parents=True)
    bodies = {
        "page-10-fetch-1": '[{"property_id": "old"}]',
        "page-10-fetch-2": '[\n {"city": "\\u00c9vrane ", "property_id": 7},\n {"site": {"city": "Nested"}}\n]',
        "page-10-fetch-3": '[{"property_id": "cut',
        "page-9-fetch-4": '[{"property_id": "007"}]',
        "page-8-fetch-5": "",
    }
    for name, body in bodies.items():
        (tmp_path / "pages" / "2018" / f"{name}.json").write_text(body)
    records_df = feed_pages.load_feed_records(
        feed_pages.read_page_files(spark, str(tmp_path / "pages")),
        str(tmp_path / "out"),
    )
    sorted_df = records_df.orderBy(*feed_pages.FEED_ORDER)
    assert sorted_df.select(
        "src_year", *feed_pages.FEED_ORDER, "property_id", "city"
    ).collect() == [
        (2018, 9, 1, "007", None),
        (2018, 10, 1, "7", "Évrane "),
        (2018, 10, 2, None, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "state=unreadable"))
    assert column(quarantined_df, "body", "fetch_id") == [
        bodies["page-10-fetch-3"],
        bodies["page-8-fetch-5"],
    ]


def test_invalid_page_file_name_raises(spark, tmp_path):
    (tmp_path / "download.json").write_text("[]")
    with pytest.raises(PySparkException, match="Misnamed page"):
        feed_pages.read_page_files(spark, str(tmp_path)).collect()


def test_csv_round_trip_preserves_special_characters_and_double_precision(
    spark, tmp_path
):
    texts = [
        'a "b", c',
        "line\nfeed",
        "dos\r\nline",
        "lone\rreturn",
        "",
        " ",
        " pad ",
        "007",
    ]
    texts += ["\\", '\\"', '"', '""', "#x", "é\t😀", None]
    doubles = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, None, 123456789.12345679]
    df = create_small_df(
        spark,
        [(text, i, doubles[i % 5], text) for i, text in enumerate(texts)],
        "a string, n int, x double, z string",
    )
    csv_files.write_csv(df.limit(3), str(tmp_path))
    assert (
        sorted(csv_files.write_csv(df, str(tmp_path)).collect(), key=lambda row: row.n)
        == df.collect()
    )
    assert all(
        part.read_text().startswith("a,n,x,z\n") for part in tmp_path.glob("*.csv")
    )


def test_csv_writes_null_as_na_and_infers_schema_on_read(spark, tmp_path):
    df = create_small_df(
        spark, [(1, 2.5, "NA"), (None, None, 'say "hi"')], "n int, x double, t string"
    ).coalesce(1)
    csv_files.write_csv(df, str(tmp_path))
    assert (
        next(tmp_path.glob("*.csv")).read_text()
        == 'n,x,t\n1,2.5,NA\nNA,NA,"say ""hi"""\n'
    )
    inferred_df = csv_files.read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == df.dtypes
    assert inferred_df.collect() == [(1, 2.5, None), (None, None, 'say "hi"')]


def test_weather_csv_is_read_by_position_regardless_of_header(spark, tmp_path):
    (tmp_path / "weather.csv").write_bytes(
        b"\xef\xbb\xbfyear,station,CDD,HDD,MeanMaxTemp,MeanMinTemp\r\n2016,Hill,1500,NA,64.5,49\r\n"
    )
    (row,) = csv_files.read_weather_csv(spark, str(tmp_path / "weather.csv")).collect()
    assert (row.year, row.cdd, row.hdd, row.mean_min_temp) == (2016, 1500, None, 49)


def test_panel_from_csv_files_matches_panel_from_csv_text_column(spark, tmp_path):
    panel_files = make_dirty_tables()["panel_files"]
    (tmp_path / "csv").mkdir()
    for file in panel_files:
        (tmp_path / "csv" / f"{file['file_id']}.csv").write_bytes(
            file["csv_text"].encode()
        )
    from_files_df = csv_files.load_panel(
        csv_files.read_panel_records(spark, str(tmp_path / "csv")), str(tmp_path / "a")
    )
    from_text_df = csv_files.load_panel(
        csv_files.parse_panel_records(make_df(spark, "panel_files", panel_files)),
        str(tmp_path / "b"),
    )
    assert_same_rows(
        from_files_df.select(*PANEL_COLUMNS), from_text_df.select(*PANEL_COLUMNS)
    )
    assert [
        spark.read.parquet(str(tmp_path / name / "state=broken")).count()
        for name in "ab"
    ] == [2, 2]


def test_long_quoted_field_is_not_truncated(spark):
    name = 'Wing "A", floor 2\r\n' * 20_000
    panel_files = [
        {
            "file_id": 1,
            "csv_text": csv_text([make_panel_rows(1)[0] | {"property_name": name}]),
        }
    ]
    assert column(
        csv_files.parse_panel_records(make_df(spark, "panel_files", panel_files)),
        "property_name",
    ) == [name]


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "holdout_index.parquet"))
    with pytest.raises(ValueError, match="lacks the columns: row_id"):
        read_table(spark, str(tmp_path), "holdout_index")


@pytest.mark.parametrize("write", [write_table, csv_files.write_csv])
def test_write_overwrites_incomplete_output_but_not_unrelated_files(
    spark, tmp_path, write
):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    assert write(spark.range(3), str(tmp_path)).count() == 3
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_intermediate_results_are_written_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert workspace.new_folder(spark, "x").startswith(shared_folder)
    assert workspace.new_folder(spark, "x") != workspace.new_folder(spark, "x")
    materialized_df = workspace.materialize(spark.range(3))
    assert shared_folder in spark.sparkContext.getCheckpointDir()
    assert files.list_names(spark, spark.sparkContext.getCheckpointDir())
    assert materialized_df.count() == 3


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
