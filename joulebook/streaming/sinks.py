"""Streaming sinks that process all available data, with exactly-once semantics across restarts.

Each call processes the files added since the last call with the same output directory, then returns. Call it
again from a scheduler or a loop to process new files.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from joulebook.sources.changelog import ChangeLog


def _run_available_now(
    writers: Mapping[str, DataStreamWriter], output_dir: str
) -> None:
    queries = []
    try:
        for name, writer in writers.items():
            writer.option(
                "checkpointLocation", f"{output_dir}/_progress/{name}"
            ).trigger(availableNow=True)
            queries.append(writer.start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append(streams: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Append each stream to the Parquet table at ``output_dir/<name>`` and return the tables by name."""
    paths = {name: f"{output_dir}/{name}" for name in streams}
    writers = {
        name: df.writeStream.format("parquet").option("path", paths[name])
        for name, df in streams.items()
    }
    _run_available_now(writers, output_dir)
    return {
        name: df.sparkSession.read.schema(df.schema).parquet(paths[name])
        for name, df in streams.items()
    }


def for_each_batch(
    stream_df: DataFrame, output_dir: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    _run_available_now(
        {"batches": stream_df.writeStream.outputMode("update").foreachBatch(handler)},
        output_dir,
    )


def commit_batch(table: ChangeLog, updates_df: DataFrame, batch_id: int) -> None:
    """Idempotently commit the rows of a streaming aggregate that were updated in a micro-batch."""
    if table.has(batch_id):
        # A replayed batch must still be evaluated, or the state store would not advance.
        updates_df.write.format("noop").mode("append").save()
    else:
        table.commit(batch_id, updates_df)


def upsert_aggregate(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table with one row per key, and return that table."""
    table = ChangeLog(
        agg_df.sparkSession,
        f"{output_dir}/result",
        agg_df.schema.toNullable().toDDL(),
        keys,
    )
    for_each_batch(
        agg_df,
        output_dir,
        lambda updates_df, batch_id: commit_batch(table, updates_df, batch_id),
    )
    return table.read()
