"""Tests for the change log and the incremental merges built on it."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit

from joulebook.jobs.merging import MERGE_ACTION_COL, FirstFilingStore, PanelStore
from joulebook.operators.cleaning import clean_panel
from joulebook.schema import TABLE_SCHEMAS, PROPERTY_TYPE_COL
from joulebook.sources import files
from joulebook.sources.changelog import BUCKET_BYTES_SETTING, ChangeLog
from joulebook.sources.tables import create_small_df
from joulebook.sources.workspace import get_shared_folder
from tests.building import make_filing, make_df, make_station_rows, with_settings
from tests.comparing import assert_same_rows, work_done


def changes(spark, rows):
    return create_small_df(spark, rows, "k string, v int, _deleted boolean")


def test_read_returns_latest_version_per_key_across_compactions(spark, tmp_path):
    table, expected, snapshots = (
        ChangeLog(spark, str(tmp_path), "k string, v int", ["k"], max_layers=2),
        {},
        [],
    )
    batches = [
        {"a": 1, None: 1, "b": 1},
        {"a": None, None: 2},
        {},
        {"a": 3, "b": None},
        {"never": None, None: 4},
    ]
    for batch in batches:
        snapshots.append(expected)
        table.commit(
            table.next_version(),
            changes(
                spark, [(key, value, value is None) for key, value in batch.items()]
            ),
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert dict(table.read().collect()) == expected
    assert [
        dict(table.read(before=version).collect()) for version in range(5)
    ] == snapshots
    assert not [path for path in table.read().inputFiles() if "/changes/0/" in path]


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), "k string, v int", ["k"])
    changes(spark, [("partial", 1, False)]).write.parquet(
        str(tmp_path / "changes" / "0")
    )
    assert (table.read().count(), table.next_version()) == (0, 0)
    table.commit(0, changes(spark, [("whole", 2, False)]))
    assert table.read().collect() == [("whole", 2)]


def test_merge_deduplicates_late_filings_by_feed_order_and_is_idempotent(
    spark, tmp_path
):
    store = FirstFilingStore(spark, str(tmp_path))
    store.merge(
        make_df(
            spark,
            "filings",
            [make_filing(5, property_id=None), make_filing(6, property_id="b")],
        )
    )
    late_df = make_df(
        spark,
        "filings",
        [
            make_filing(1, property_id=None),
            make_filing(9, property_id="b"),
            make_filing(7, property_id="c"),
        ],
    )
    store.merge(late_df)
    assert {row.src_row: row[MERGE_ACTION_COL] for row in store.read().collect()} == {
        1: "replaced",
        6: "kept",
        7: "inserted",
    }
    store.merge(late_df)
    assert {row.src_row: row[MERGE_ACTION_COL] for row in store.read().collect()} == {
        1: "kept",
        6: "kept",
        7: "kept",
    }


def test_small_batch_prunes_other_buckets_and_compacts_only_small_layers(
    spark, tmp_path
):
    session = with_settings(spark, {BUCKET_BYTES_SETTING: 4000})
    store = FirstFilingStore(session, str(tmp_path))
    store.table.max_layers = 3
    store.merge(
        make_df(
            session,
            "filings",
            [make_filing(100 + i, 2016 + i % 4) for i in range(2000)],
        )
    )
    late_batches = [
        make_df(session, "filings", [make_filing(src_row, 2016, property_id="100")])
        for src_row in (3, 2, 1)
    ]
    target_bucket = (
        session.read.parquet(str(tmp_path / "buckets" / "0"))
        .where("src_row = 100")
        .first()
        .bucket
    )
    bucket_files = tmp_path.glob("buckets/0/*/*.parquet")
    other_files = {
        path: path.read_bytes()
        for path in bucket_files
        if path.parent.name != f"bucket={target_bucket}"
    }
    # Corrupt the files in all other buckets so that reading any of them fails.
    for path in other_files:
        path.write_bytes(b"corrupted")
    for batch_df in late_batches:
        store.merge(batch_df)
    for path, content in other_files.items():
        path.write_bytes(content)

    assert len({path.parent for path in other_files}) >= 15
    assert (
        session.read.parquet(
            str(tmp_path / "merged" / "3"), recursiveFileLookup=True
        ).count()
        == 1
    )
    assert sorted(row.src_row for row in store.read().collect()) == [
        1,
        *range(101, 2100),
    ]


def test_key_lookup_scans_small_fraction_of_large_year(spark, tmp_path):
    n_rows = 2_000_000
    keys = ["src_year", "property_id"]
    df = spark.range(n_rows).selectExpr(
        "2018 AS src_year", "string(id) AS property_id", "id AS src_row"
    )
    table = ChangeLog(
        spark, str(tmp_path), df.schema.toNullable().toDDL(), keys, locate_by=keys
    )
    table.commit(0, df)
    batch_df = create_small_df(
        spark,
        [(2018, str(n * 2222)) for n in range(1000)],
        "src_year long, property_id string",
    )
    with work_done(spark) as metrics:
        actual = table.read(near=batch_df).collect()
    assert sorted(row.src_row for row in actual) == list(range(0, n_rows, 2222))
    assert len(actual) < metrics["rows_read"] < 0.1 * n_rows


def test_multi_scan_key_lookup_across_all_buckets_still_skips_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("joulebook.sources.changelog._ADDRESSES_PER_SCAN", 64)
    session = with_settings(spark, {BUCKET_BYTES_SETTING: 1 << 19})
    n_rows = 400_000
    table = ChangeLog(session, str(tmp_path), "id long", ["id"], locate_by=["id"])
    table.commit(0, session.range(n_rows))
    lookup_keys = list(range(0, n_rows, 2000))
    with work_done(session) as metrics:
        actual = table.read(
            near=create_small_df(session, zip(lookup_keys), "id long")
        ).collect()
    assert sorted(row.id for row in actual) == lookup_keys
    assert len(actual) < metrics["rows_read"] < 0.1 * n_rows
    assert table.read(near=session.range(0)).isEmpty()


@pytest.mark.parametrize(
    ("per_scan", "scans"),
    [(2, 1), (100, 1), (3, 9)],
    ids=["by bucket", "one scan", "three"],
)
def test_key_lookup_never_returns_stale_or_deleted_rows(
    spark, tmp_path, monkeypatch, per_scan, scans
):
    monkeypatch.setattr("joulebook.sources.changelog._ADDRESSES_PER_SCAN", per_scan)
    monkeypatch.setattr("joulebook.sources.changelog._MAX_SCANS", scans)
    session, rng, expected = (
        with_settings(spark, {BUCKET_BYTES_SETTING: 3000}),
        random.Random(1),
        {},
    )
    table = ChangeLog(
        session, str(tmp_path), "k string, v int", ["k"], locate_by=["k"], max_layers=3
    )
    lookup_keys = [None, "unknown", *map(str, range(6))]
    for version, size in enumerate([3000, 8, 8, 8, 8]):
        batch = {
            key: rng.choice([None, version])
            for key in rng.sample([None, *map(str, range(size))], size - 2)
        }
        table.commit(
            version,
            changes(
                session, [(key, v, v is None) for key, v in batch.items()]
            ).coalesce(1),
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        actual = table.read(
            near=create_small_df(session, zip(lookup_keys), "k string")
        ).collect()
        assert (
            {(key, expected[key]) for key in lookup_keys if key in expected}
            <= set(actual)
            < set(expected.items())
        )
    assert dict(table.read().collect()) == expected


def test_stored_rows_are_relabelled_when_type_crosses_rare_threshold_in_either_direction(
    spark, tmp_path
):
    stations_df = make_df(spark, "station_weather", make_station_rows())
    store = PanelStore(spark, str(tmp_path))
    all_filings = []

    def merge_and_verify(filings: list[dict]) -> dict:
        all_filings.extend(filings)
        store.merge(make_df(spark, "filings", filings), stations_df)
        assert_same_rows(
            store.read().drop(MERGE_ACTION_COL),
            clean_panel(make_df(spark, "filings", all_filings), stations_df),
        )
        return {
            row.src_row: (row[MERGE_ACTION_COL], row[PROPERTY_TYPE_COL])
            for row in store.read().collect()
        }

    assert merge_and_verify(
        [make_filing(src_row, primary_property_type=None) for src_row in range(10, 20)]
    )[10] == ("inserted", "Other")
    rejected_eleventh_filing = make_filing(
        20, 2019, primary_property_type=None, default_values="Yes"
    )
    assert merge_and_verify([rejected_eleventh_filing])[10] == ("updated", None)
    after_invalid_replacement = merge_and_verify(
        [make_filing(1, property_id="19", site_eui_kbtu_ft="9000")]
    )
    assert after_invalid_replacement == dict.fromkeys(
        range(10, 19), ("updated", "Other")
    )


def test_relabelling_scans_few_rows_skips_superseded_rows_and_cleans_up_temp_tables(
    spark, tmp_path
):
    session = with_settings(spark, {BUCKET_BYTES_SETTING: 1 << 18})
    n_filler_rows = 50_000
    stations_df = make_df(session, "station_weather", make_station_rows())
    store = PanelStore(session, str(tmp_path))
    column_exprs = {
        name: lit(make_filing(0)[name]).cast(dtype)
        for name, dtype in TABLE_SCHEMAS["filings"].items()
    }
    # Use distinct labels that sort on both sides of the rare one, so dictionary and min/max filters cannot skip a file.
    column_exprs |= {
        "src_row": col("id"),
        "property_id": col("id").cast("string"),
        PROPERTY_TYPE_COL: expr("md5(string(id))"),
    }
    filler_df = (
        session.range(1000, 1000 + n_filler_rows).withColumns(column_exprs).drop("id")
    )

    def make_batch(*filings: dict):
        return make_df(session, "filings", list(filings)).select(*column_exprs)

    batches = [
        make_batch(
            *(
                make_filing(src_row, primary_property_type="Rink")
                for src_row in range(10, 20)
            )
        ),
        filler_df.union(
            make_batch(
                make_filing(1, property_id="10"),
                make_filing(2, property_id="11", default_values="Yes"),
            )
        ),
        make_batch(
            make_filing(3, property_id="12"),
            *(
                make_filing(src_row, primary_property_type="Rink")
                for src_row in range(20, 24)
            ),
        ),
    ]
    for batch_df in batches[:-1]:
        store.merge(batch_df, stations_df)
    tables_before = set(files.list_names(session, get_shared_folder(session)))
    with work_done(session) as metrics:
        store.merge(batches[-1], stations_df)

    assert set(files.list_names(session, get_shared_folder(session))) <= tables_before
    assert 0 < metrics["rows_read"] < 0.1 * n_filler_rows
    assert sorted(
        row.src_row
        for row in store.read().where(f"{MERGE_ACTION_COL} = 'updated'").collect()
    ) == list(range(13, 20))
    expected_df = clean_panel(
        batches[0].union(batches[1]).union(batches[2]), stations_df
    )
    assert_same_rows(
        *(
            df.where("src_row < 1100")
            for df in (store.read().drop(MERGE_ACTION_COL), expected_df)
        )
    )


def test_retrying_interrupted_merge_does_not_double_count(spark, tmp_path, monkeypatch):
    stations_df = make_df(spark, "station_weather", make_station_rows())
    store = PanelStore(spark, str(tmp_path))
    initial_filings = [make_filing(src_row) for src_row in range(4)]
    new_filings = [make_filing(src_row, 2019) for src_row in range(4, 10)]
    store.merge(make_df(spark, "filings", initial_filings), stations_df)

    def fail_commit(version, df):
        raise InterruptedError

    monkeypatch.setattr(store.panel, "commit", fail_commit)
    with pytest.raises(InterruptedError):
        store.merge(make_df(spark, "filings", new_filings), stations_df)
    assert store.read().count() == 4

    restarted_store = PanelStore(spark, str(tmp_path))
    restarted_store.merge(make_df(spark, "filings", new_filings), stations_df)
    assert_same_rows(
        restarted_store.read().drop(MERGE_ACTION_COL),
        clean_panel(
            make_df(spark, "filings", initial_filings + new_filings), stations_df
        ),
    )
