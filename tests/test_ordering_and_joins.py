"""Tests for the ordering and join operators, which must stay exact and keep partitions balanced under key skew."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from joulebook.operators import joins, ordering
from joulebook.sources.tables import read_table, create_small_df
from tests.building import column


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_share(df) -> float:
    sizes = column(
        df.select("*", spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    return max(sizes) / sum(sizes)


@pytest.fixture(params=["spark", "spread_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_first_per_key_keeps_whole_rows_and_limits_before_the_shuffle(spark):
    df = create_small_df(
        spark,
        [("a", 2, "late"), ("a", 1, None), (None, 4, "x"), (None, 3, "y")],
        "k string, n int, v string",
    )
    deduplicated_df = ordering.first_per_key(df, ["k"], ["n"])
    assert set(deduplicated_df.collect()) == {("a", 1, None), (None, 3, "y")}
    assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)


@pytest.mark.parametrize(
    ("k", "ranks"), [(1, [1]), (2, [1, 2, 2]), (3, [1, 2, 2]), (9, [1, 2, 2, 4])]
)
def test_top_k_keeps_ties_and_excludes_nulls(spark, k, ranks):
    df = create_small_df(spark, [(7.0,), (None,), (9.0,), (5.0,), (7.0,)], "x double")
    assert column(ordering.top_with_ties(df, "x", k, "rank"), "rank") == ranks


def test_top_k_pushes_filter_down_to_scan(spark, small_dir):
    top_df = ordering.top_with_ties(
        read_table(spark, small_dir, "energy_panel"), "site_eui", 3, "rank"
    )
    assert "GreaterThanOrEqual(site_eui" in get_executed_plan(top_df)
    assert "Exchange" not in get_executed_plan(top_df)


def test_row_numbers_are_consecutive_across_blocks(session):
    rows = [
        (row_id, random.Random(row_id).choice([5, 5, row_id])) for row_id in range(300)
    ]
    numbered_df = ordering.with_row_number(
        create_small_df(session, rows, "id int, x int"), [desc("x"), "id"], "n"
    )
    assert column(numbered_df, "id", "n") == [
        row_id for row_id, _ in sorted(rows, key=lambda row: (-row[1], row[0]))
    ]
    assert column(numbered_df, "n") == list(range(1, 301))


def test_running_totals_accumulate_across_blocks(spread_spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 16)
    rows = [
        (key, value * 2, value % 3)
        for key, size in (("hot", 200), (None, 30), ("lone", 1))
        for value in range(size)
    ]
    blocks_df = ordering.split_into_blocks(
        create_small_df(spread_spark, rows, "k string, x int, n int"), ["k"], "x"
    )
    assert get_max_partition_share(blocks_df) < 0.3
    assert max(column(blocks_df.groupBy(ordering.BLOCK).count(), "count")) == 16

    totals = ordering.with_running_totals(blocks_df, ["k"], "x", ["n"]).collect()
    assert len(totals) == len(rows)
    for row in totals:
        group = [(x, n) for key, x, n in rows if key == row.k]
        assert row.n_before == sum(n for x, n in group if x < row.x)
        assert row.n_total == sum(n for _, n in group)
        assert row.x_before == (row.x - 2 if row.x else None)


def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(session):
    df = create_small_df(
        session,
        enumerate(["a"] * 50 + [None] * 20 + ["missing"] * 9 + ["b"]),
        "id int, k string",
    )
    lookup_df = create_small_df(
        session, [("a", 1), (None, 2), ("b", 3), ("unused", 4)], "k string, v int"
    )
    joined_df = joins.lookup_join(df, lookup_df, ["k"], spread_by=["id"])
    assert joined_df.columns == ["id", "k", "v"]
    assert column(joined_df, "v", "id") == [1] * 50 + [2] * 20 + [None] * 9 + [3]


def test_lookup_join_broadcasts_small_table_and_avoids_shuffle(spark):
    joined_df = joins.lookup_join(
        spark.range(100).withColumn("k", col("id") % 3),
        spark.range(3).toDF("k"),
        ["k"],
        ["id"],
    )
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(spread_spark):
    df = spread_spark.range(6000).withColumn("k", expr("if(id % 10 = 0, id, -1)"))
    lookup_df = df.groupBy("k").agg(F.max("id").alias("v"))
    joined_df = joins.lookup_join(df, lookup_df, ["k"], spread_by=["id"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert get_max_partition_share(joined_df.where("v IS NOT NULL")) < 0.3


def test_fits_broadcast_accounts_for_string_length(spark):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, "1000")
    assert joins.fits_broadcast(
        create_small_df(session, [("x" * 100,), (None,)], "k string")
    )
    assert not joins.fits_broadcast(
        create_small_df(session, [("x" * 1000,)], "k string")
    )


def test_semi_join_and_anti_join_are_complementary(spark):
    df = spark.range(5)
    keys_df = create_small_df(spark, [(1,), (1,), (3,), (99,)], "id bigint")
    assert column(joins.semi_join(df, keys_df, "id"), "id") == [1, 3]
    assert column(joins.anti_join(df, keys_df, "id"), "id") == [0, 2, 4]
