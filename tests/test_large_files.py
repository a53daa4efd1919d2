"""Tests for single large CSV files and directory trees of many small files. All malformed text is synthetic."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, spark_partition_id

from joulebook.schema import PANEL_COLUMNS
from joulebook.sources import csv_files, files, single_file
from joulebook.sources.csv_records import split_records
from joulebook.sources.file_trees import read_files
from joulebook.sources.tables import create_small_df
from joulebook.sources.workspace import Scratch, store
from tests.building import make_dirty_tables, with_settings
from tests.comparing import assert_same_rows

SCHEMA = "name string, x double, note string"
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "#",
    "é😀",
    "007",
    '"name","x","note"\n',
]
CSV_FRAGMENTS += ["\ufeff", "\x00", "\uffff", "\t"]


def with_max_partition_bytes(spark, n_bytes: int):
    return with_settings(spark, {"spark.sql.files.maxPartitionBytes": n_bytes})


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(0)
    doubles = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, None]
    texts = [
        None,
        *("".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 5))) for _ in range(40)),
    ]
    rows = [
        (rng.choice(texts), rng.choice(doubles), rng.choice(texts)) for _ in range(40)
    ]
    return [
        *rows,
        ("a line without any quote\n" * 12, 1.0, ""),
        rows[0],
        rows[0],
        (None, None, None),
    ]


@pytest.fixture(scope="module")
def hadoop_only(spark) -> str:
    """Return a URI prefix that makes local paths accessible only through the Hadoop FileSystem API."""
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.elsewhere.linkFallback", "file:///"
    )
    return "viewfs://elsewhere"


def write(spark, records: list[tuple], path: str) -> None:
    indexed_records = [(10 * index, *record) for index, record in enumerate(records)][
        ::-1
    ]
    csv_files.write_single_csv(
        create_small_df(spark, indexed_records, f"line long, {SCHEMA}"), "line", path
    )


@pytest.fixture(scope="module")
def one_file(spread_spark, records, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("hand off") / "panel.csv"
    path.write_text("an earlier file\n" * 1000)
    write(spread_spark, records, str(path))
    return path


def test_single_csv_is_sorted_and_overwrites_existing_file(one_file, records):
    assert list(one_file.parent.iterdir()) == [one_file]
    with one_file.open(newline="", encoding="utf-8") as file:
        header, *lines = csv.reader(file)
    parsed = [
        [
            None if text == "NA" else cast(text)
            for cast, text in zip((str, float, str), line)
        ]
        for line in lines
    ]
    assert [header, *map(tuple, parsed)] == [["name", "x", "note"], *records]


def test_single_writer_filesystem_produces_identical_bytes(
    spark, one_file, records, hadoop_only, tmp_path
):
    write(spark, records, f"{hadoop_only}{tmp_path}/panel.csv")
    assert (tmp_path / "panel.csv").read_bytes() == one_file.read_bytes()


def test_filesystem_with_concat_support_produces_identical_bytes(
    spread_spark, one_file, records, tmp_path, monkeypatch
):
    hadoop = spread_spark._jvm.org.apache.hadoop.fs
    fs = hadoop.RawLocalFileSystem()
    fs.initialize(fs.getUri(), spread_spark._jsc.hadoopConfiguration())
    monkeypatch.setattr(files, "resolve", lambda _, path: (fs, hadoop.Path(path)))
    monkeypatch.setattr(single_file, "_mounted_path", lambda *_: None)
    monkeypatch.setattr(single_file, "_assemble_by_stream", None)
    (tmp_path / "panel.csv").write_text("an earlier file")
    write(spread_spark, records, str(tmp_path / "panel.csv"))
    assert (tmp_path / "panel.csv").read_bytes() == one_file.read_bytes()


@pytest.mark.parametrize("split_bytes", [37, 200, 1 << 20])
def test_rows_are_independent_of_split_boundaries(
    spark, one_file, records, split_bytes
):
    session = with_max_partition_bytes(spark, split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert (
        session.read.text(str(one_file)).rdd.getNumPartitions()
        >= one_file.stat().st_size / split_bytes
    )
    df = csv_files.read_numbered_csv(session, str(one_file), SCHEMA)
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(df.collect()) == [
        (number, *record) for number, record in enumerate(records, 1)
    ]


def test_large_file_is_read_in_parallel_with_same_inferred_schema(spark, tmp_path):
    lines = (
        f'{n},"Wing ""{n}"",\nrear",{n if n < 4999 else 0.5},NA\n'
        + "\n" * (n % 100 == 0)
        for n in range(5000)
    )
    (tmp_path / "large.csv").write_text(
        "\ufeffrecord_no,name,x,blank\n" + "".join(lines).rstrip()
    )
    split_df = csv_files.read_csv(
        with_max_partition_bytes(spark, 20_000), str(tmp_path)
    )
    assert split_df.select(spark_partition_id()).distinct().count() >= 6
    assert_same_rows(split_df, csv_files.read_csv(spark, str(tmp_path)))


def test_split_panel_files_yield_same_valid_and_corrupt_records(spark, tmp_path):
    for file in make_dirty_tables()["panel_files"]:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["csv_text"].encode())
    split_session = with_max_partition_bytes(
        spark, max(path.stat().st_size for path in tmp_path.iterdir()) // 2
    )
    split_df, unsplit_df = (
        csv_files.read_panel_records(session, str(tmp_path))
        for session in (split_session, spark)
    )
    columns = ["file_name", *PANEL_COLUMNS, isnull(csv_files.CORRUPT_RECORD_COL)]
    assert_same_rows(split_df.select(columns), unsplit_df.select(columns))


def test_unclosed_quote_raises(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"open\n2,x\n')
    with pytest.raises(PySparkException, match="never closed"):
        split_records(spark, str(tmp_path)).collect()


def test_overwriting_directory_with_file_raises(spark, records, tmp_path):
    with pytest.raises(IsADirectoryError):
        write(spark, records, str(tmp_path))


@pytest.mark.parametrize("by_executors", [True, False])
def test_read_files_includes_empty_files_without_calling_input_files(
    spark, tmp_path, monkeypatch, hadoop_only, by_executors
):
    expected = {
        "top.json": b"1",
        "a b+c%/empty.json": b"",
        "a b+c%/deep/é.json": "é".encode(),
        "d/x.json": b"2",
    }
    for name, content in (
        expected | dict.fromkeys(["d/notes.txt", "_drafts/y.json", "d/.z.json"], b"3")
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    actual = read_files(
        spark, f"{'' if by_executors else hadoop_only}{tmp_path}", "*.json"
    ).collect()
    assert sorted(
        (row.path.partition(f"{tmp_path}/")[2], row.content) for row in actual
    ) == sorted(expected.items())


def test_scratch_cleans_up_only_tables_stored_in_its_scope(spark):
    retained_df = store(spark.range(2), "kept")
    with Scratch(spark):
        [path] = store(spark.range(3).coalesce(1), "passing").inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert retained_df.count() == store(retained_df, "later").count() == 2
