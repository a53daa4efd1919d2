"""Write sorted lines to a single file of any size."""

import os
import shutil
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from joulebook.sources import files
from joulebook.sources.tables import create_small_df
from joulebook.sources.workspace import Scratch
from joulebook.workers import Batches, map_arrow_partitions

_BUFFER_BYTES = 8 << 20


def _mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local path, or None if ``path`` is not on a mounted file system or has a Hadoop checksum file."""
    uri = urlsplit(files.to_uri(spark, path))
    folder, name = os.path.split(local_path := unquote(uri.path))
    return (
        local_path
        if uri.scheme == "file" and not os.path.exists(f"{folder}/.{name}.crc")
        else None
    )


def _copy_parts(batches: Batches, source: str, target: str) -> Batches:
    for batch in batches:
        for part in batch.to_pylist():
            with open(f"{source}/{part['name']}", "rb") as source_file, open(
                target, "r+b"
            ) as target_file:
                target_file.seek(part["offset"])
                shutil.copyfileobj(source_file, target_file, _BUFFER_BYTES)
                target_file.flush()
                os.fsync(target_file.fileno())
        yield pa.record_batch({"n_parts": [len(batch)]})


def _concat_in_place(
    spark: SparkSession, head: bytes, folder: str, names: Sequence[str], path: str
) -> None:
    """Copy part files to their offsets in a temporary file in parallel, then rename it. The tasks are idempotent."""
    offsets = accumulate(
        (files.size(spark, f"{folder}/{name}") for name in names), initial=len(head)
    )
    temp_path = f"{_mounted_path(spark, path)}.{uuid.uuid4().hex}.draft"
    os.makedirs(os.path.dirname(temp_path), exist_ok=True)
    with open(temp_path, "xb") as file:
        file.write(head)
    parts = create_small_df(
        spark, zip(names, offsets), "name string, offset long"
    ).repartition(max(len(names), 1))
    copy_parts = partial(
        _copy_parts, source=_mounted_path(spark, folder), target=temp_path
    )
    map_arrow_partitions(parts, copy_parts, "n_parts long").collect()
    os.replace(temp_path, _mounted_path(spark, path))


def _concat_by_blocks(
    spark: SparkSession, head: bytes, folder: str, names: Sequence[str], path: str
) -> None:
    """Merge part files into a temporary file with ``FileSystem.concat``, then rename it. On HDFS this moves no data."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    new_array = spark.sparkContext._gateway.new_array
    for name, content in (("head", head), ("draft", b"")):
        files.write_bytes(spark, f"{folder}/{name}", content)
    nonempty_paths = [
        f"{folder}/{name}"
        for name in ("head", *names)
        if files.size(spark, f"{folder}/{name}")
    ]
    parts = new_array(hadoop.Path, len(nonempty_paths))
    options = new_array(hadoop.Options.Rename, 1)
    parts[:], options[0] = [
        hadoop.Path(part) for part in nonempty_paths
    ], hadoop.Options.Rename.OVERWRITE
    (fs, target_path), temp_path = files.resolve(spark, path), hadoop.Path(
        f"{folder}/draft"
    )
    fs.concat(temp_path, parts)
    fs.mkdirs(target_path.getParent())
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target_path, options
    )


def _assemble_by_stream(
    spark: SparkSession, head: bytes, folder: str, names: Sequence[str], path: str
) -> None:
    target_fs, target_path = files.resolve(spark, path)
    output_stream = target_fs.create(target_path, True)
    try:
        output_stream.write(head)
        for source_fs, part_path in (
            files.resolve(spark, f"{folder}/{name}") for name in names
        ):
            input_stream = source_fs.open(part_path)
            input_stream.transferTo(output_stream)
            input_stream.close()
    finally:
        output_stream.close()


def _select_concat_strategy(spark: SparkSession, folder: str, path: str) -> Callable:
    if _mounted_path(spark, folder) and _mounted_path(spark, path):
        return _concat_in_place
    (source_fs, _), (target_fs, target_path) = files.resolve(
        spark, folder
    ), files.resolve(spark, path)
    if source_fs.getUri().equals(target_fs.getUri()) and target_fs.hasPathCapability(
        target_path, "fs.capability.paths.concat"
    ):
        return _concat_by_blocks
    return _assemble_by_stream


def write_lines(lines: DataFrame, order: Sequence[str], header: str, path: str) -> None:
    """Overwrite the file at ``path`` with a header followed by the ``line`` column, sorted by ``order``.

    Tasks write sorted, range-partitioned part files to the shared scratch folder. On a mounted file system they also
    concatenate the parts in parallel, and within HDFS the parts are concatenated at block level. Other file systems
    allow only one writer per file, so the parts are streamed into it sequentially.
    """
    spark = lines.sparkSession
    if files.exists(spark, path) and not files.is_file(spark, path):
        raise IsADirectoryError(path)
    with Scratch(spark) as scratch:
        folder = scratch.new_folder("parts")
        lines.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "line"
        ).write.text(folder, "none", "\n")
        names = [
            name for name in files.list_names(spark, folder) if name.startswith("part-")
        ]
        names.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
        _select_concat_strategy(spark, folder, path)(
            spark, f"{header}\n".encode(), folder, names, path
        )
