"""Skew-resistant joins. Lookup joins are null-safe, so null keys match each other."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from joulebook.functions.aggregates import row_count
from joulebook.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.joulebook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
# With this value as N, a key is hot when it holds more than 1/N of the rows, so fewer than N keys can be hot.
HOT_KEY_SALT_BUCKETS = 10_000
_FIELD_BYTES = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (equal_null(key, right_key) for key, right_key in right_key_names.items()),
    )
    return left.join(
        right.withColumnsRenamed(right_key_names), join_condition, how
    ).drop(*right_key_names.values())


def _estimate_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return SQL for a conservative (high) estimate of a value's in-memory size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"{_FIELD_BYTES}L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        elements_size_sql = f"aggregate({value_sql}, 0L, (total, item) -> total + {_estimate_size_sql('item', data_type.elementType)})"
        return f"{_FIELD_BYTES}L + coalesce({elements_size_sql}, 0)"
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return " + ".join(
        [
            f"{_FIELD_BYTES}L",
            *(
                _estimate_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                for field in fields
            ),
        ]
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within ``spark.joulebook.broadcastLimitBytes``. Triggers a scan."""
    row_size_sql = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"sum({row_size_sql})").first()[0] or 0
    ) <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits within the broadcast limit."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to a lookup table that has one row, or a small fixed number of rows, per key.

    The lookup table is materialized once and its size estimated. If small, it is broadcast to avoid shuffling ``df``.
    Otherwise hot keys are salted by the ``spread_by`` columns, which must distinguish the rows within a key.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, "left")
    return salted_lookup_join(df, lookup_df, keys, spread_by)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    counted_in: str | None = None,
) -> DataFrame:
    """Run ``lookup_join`` as a salted sort-merge join, for lookup tables that grow with the data.

    The keys of ``df`` are scanned an extra time to count them, unless ``counted_in`` names a column of ``lookup_df``
    that already holds the counts.
    """
    key_counts_df = (
        lookup_df.select(*keys, counted_in)
        if counted_in
        else df.groupBy(*keys).agg(row_count())
    )
    hot_keys_df = broadcast_if_small(
        _find_hot_keys(key_counts_df.toDF(*keys, "_rows"), keys)
    )
    n_buckets = coalesce("_slices", lit(1))
    salted_df = null_safe_join(df, hot_keys_df, keys, "left").withColumn(
        "_salt", pmod(F.hash(*spread_by), n_buckets)
    )
    replicated_df = null_safe_join(lookup_df, hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return null_safe_join(
        salted_df.drop("_slices"),
        replicated_df.drop("_slices").hint("merge"),
        [*keys, "_salt"],
        "left",
    ).drop("_salt")


def _find_hot_keys(key_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key with the number of salt buckets needed to bring its rows per bucket down to the threshold."""
    rows_per_bucket = ceil(
        key_counts_df.agg(F.sum("_rows")).scalar() / HOT_KEY_SALT_BUCKETS
    )
    bucket_counts_df = key_counts_df.select(
        *keys, ceil(col("_rows") / rows_per_bucket).cast("int").alias("_slices")
    )
    return materialize(bucket_counts_df.where("_slices > 1"))


def fill_missing_groups(
    groups_df: DataFrame,
    results_df: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group in the small ``groups_df``. Groups with no data get 0 in ``count_cols``, null elsewhere.

    ``results_df`` must be grouped by ``keys`` whose values all appear in ``groups_df``, which bounds the broadcast size.
    """
    return groups_df.join(broadcast(results_df), list(keys), "left").fillna(
        0, list(count_cols)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``, which may contain duplicates."""
    return df.join(keys_df.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key does not appear in ``keys_df``."""
    return df.join(keys_df.select(key).distinct(), key, "left_anti")
