"""Streaming results must match batch results regardless of arrival order or when the stream is interrupted."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from joulebook.plans import streams
from joulebook.sources.tables import stream_table
from joulebook.streaming.weather import maintain_degree_days
from tests.building import make_dirty_tables, column, append_table_file, write_dataset
from tests.comparing import QUERIES, SQL_STATEMENTS, assert_same_rows, run_sql

STREAMED_TABLES = {
    "stream_feed_records": "feed_pages",
    "stream_first_filings": "filings",
    "stream_screen_filings": "filings",
    "stream_clean_panel": "filings",
    "stream_type_profile": "energy_panel",
    "stream_degree_days": "daily_weather",
    "stream_score_panel": "energy_panel",
    "stream_error_by_type": "energy_panel",
}


def simulate_crash_before_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after a micro-batch is written but before it is committed."""
    for commits_dir in output_dir.glob("_progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_in_waves(spark, name, folder):
    tables = make_dirty_tables()
    source_table = STREAMED_TABLES[name]
    rows = tables.pop(source_table)
    random.Random(0).shuffle(rows)
    # The deployed model is fitted on the first run, so only panel rows for the new year may arrive late.
    late_rows = [row for row in rows if row.get("year", 2019) == 2019][::2]
    data_dir = write_dataset(
        folder / "data",
        **tables,
        **{source_table: [row for row in rows if row not in late_rows]},
    )
    QUERIES[name](spark, data_dir, str(folder / "output"))
    simulate_crash_before_commit(folder / "output")
    append_table_file(folder / "data", source_table, late_rows)
    return (
        QUERIES[name](spark, data_dir, str(folder / "output")).toArrow(),
        data_dir,
        folder / "output",
    )


@pytest.fixture(scope="module")
def runs(spread_spark, tmp_path_factory):
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            run_in_waves, spread_spark, name, tmp_path_factory.mktemp(name)
        )
        for name in STREAMED_TABLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_late_rows_and_replay(runs, name):
    result, data_dir, _ = runs[name].result()
    assert_same_rows(result, run_sql(SQL_STATEMENTS[name], data_dir))


@pytest.mark.parametrize(
    ("name", "table", "key", "expected"),
    [
        (
            "stream_feed_records",
            "quarantine",
            "fetch_id",
            f"FROM ({SQL_STATEMENTS['feed_fetch_status']}) WHERE n_records IS NULL",
        ),
        (
            "stream_screen_filings",
            "quarantine",
            "src_row",
            f"FROM filings ANTI JOIN ({SQL_STATEMENTS['stream_screen_filings']}) USING (src_row)",
        ),
        (
            "stream_score_panel",
            "incomplete",
            "row_id",
            f"FROM ({SQL_STATEMENTS['score_with_saved_regression']}) WHERE predicted IS NULL",
        ),
    ],
    ids=["fetches", "filings", "panel rows"],
)
def test_invalid_records_are_quarantined_exactly_once(
    spark, runs, name, table, key, expected
):
    _, data_dir, output_dir = runs[name].result()
    quarantined_keys = column(spark.read.parquet(str(output_dir / table)), key)
    assert quarantined_keys
    assert quarantined_keys == sorted(run_sql(expected, data_dir)[key].to_pylist())


def test_correction_supersedes_late_original_and_can_remove_a_station_year(
    spread_spark, tmp_path
):
    base_reading = {"obs_date": date(2017, 7, 1), "min_temp": 70.0}
    batches = [
        [
            base_reading | {"reading_id": 1, "station_id": 1, "max_temp": 90.0},
            base_reading | {"reading_id": 4, "station_id": 2, "max_temp": 80.0},
        ],
        [
            base_reading | {"reading_id": 2, "station_id": 1, "max_temp": None},
            base_reading | {"reading_id": 3, "station_id": 2, "max_temp": 99.0},
        ],
    ]
    for batch in batches:
        append_table_file(tmp_path, "daily_weather", batch)
        degree_days_df = maintain_degree_days(
            stream_table(spread_spark, str(tmp_path), "daily_weather"),
            str(tmp_path / "output"),
        )
    assert degree_days_df.collect() == [(2, 2017, 1, 10.0, 0.0, 80.0, 70.0)]


def test_restart_without_new_files_is_idempotent(spark, small_dir, tmp_path):
    first_result = streams.stream_type_profile(
        spark, small_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        streams.stream_type_profile(spark, small_dir, str(tmp_path)), first_result
    )
    assert not spark.streams.active
