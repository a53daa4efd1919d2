"""Compare query results against the reference DuckDB SQL in each query's companion ``_sql`` module."""

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from joulebook.plans.catalog import discover_queries
from joulebook.schema import TABLE_SCHEMAS

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
_DECIMALS = {"mean_eui_rounded": 1, "rmse_rounded": 2}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement).arrow())


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(name: str, actual_row: dict, expected_row: dict) -> bool:
    actual = actual_row[name]
    expected = expected_row[name]
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if name in _DECIMALS:
        # A mean within floating-point error of a rounding midpoint may round either way.
        unrounded = expected_row[name.removesuffix("_rounded")]
        decimals = _DECIMALS[name]
        return (
            actual == round(actual, decimals)
            and abs(actual - unrounded) <= 0.5 * 10**-decimals + 1e-9
        )
    return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance, as summation order varies."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(name, actual_row, expected_row)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect ``rows_read`` and ``bytes_shuffled`` metrics for the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage in map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
