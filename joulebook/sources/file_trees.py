"""Read a directory tree of many small files, including empty ones, with the listing distributed across executors."""

from fnmatch import fnmatchcase
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from joulebook.operators.reshaping import stack
from joulebook.sources import files
from joulebook.sources.tables import create_small_df
from joulebook.sources.workspace import store
from joulebook.workers import Batches, map_arrow_partitions

_BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 128 << 10
_LISTING_BATCH_SIZE = 1 << 14


def _list_folders(batches: Batches, system: FileSystem, pattern: str) -> Batches:
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        visible = (
            info
            for info in system.get_file_info(FileSelector(folder))
            if info.base_name[0] not in "_."
        )
        matches = (
            (info.path, info.size)
            for info in visible
            if not info.is_file or fnmatchcase(info.base_name, pattern)
        )
        for entries in batched(matches, _LISTING_BATCH_SIZE):
            paths, sizes = zip(*entries, strict=True)
            yield pa.record_batch({"path": paths, "size": pa.array(sizes, pa.int64())})


def _read_files(batches: Batches, system: FileSystem) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with system.open_input_stream(path) as file:
            yield pa.record_batch({"path": [path], "content": [file.read()]})


def _list_files_recursively(
    spark: SparkSession, system: FileSystem, root: str, pattern: str
) -> DataFrame:
    """List one directory level per job, then read the files with a partition count based on their total size."""
    folders = create_small_df(spark, [(root,)], "path string")
    listings = []
    total_cost = 0
    list_folders = partial(_list_folders, system=system, pattern=pattern)
    parallelism = spark.sparkContext.defaultParallelism
    while True:
        listings.append(
            entries := store(
                map_arrow_partitions(folders, list_folders, "path string, size long"),
                "file-listing",
            )
        )
        n_folders, level_cost = entries.agg(
            count_if(isnull("size")), F.sum(col("size") + _FILE_OPEN_COST_BYTES)
        ).first()
        total_cost += level_cost or 0
        if not n_folders:
            break
        folders = entries.where("size IS NULL").repartition(
            min(n_folders, 4 * parallelism)
        )
    files_df = (
        stack(listings)
        .where("size IS NOT NULL")
        .repartition(max(total_cost // _BYTES_PER_TASK, parallelism), "path")
    )
    return map_arrow_partitions(
        files_df, partial(_read_files, system=system), "path string, content binary"
    )


def _scan(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read with ``binaryFile``. It skips empty files, so those are added from its listing, which stays in the JVM."""
    scanned = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scanned._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    all_paths = uris.selectExpr(
        "url_decode(replace(replace(value, '+', '%2B'), ':///', ':/')) AS path"
    )
    nonempty = scanned.where("length > 0").select("path", "content")
    return nonempty.union(
        all_paths.join(nonempty.select("path"), "path", "left_anti").withColumn(
            "content", lit(b"")
        )
    )


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each file under ``folder`` whose name matches a glob such as ``*.json``.

    Names that start with an underscore or a dot are skipped. Falls back to Spark's file listing if only Hadoop can open
    the location, or if ``folder`` is itself a glob.
    """
    try:
        system, root = FileSystem.from_uri(files.to_uri(spark, folder))
        is_reachable = system.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        is_reachable = False
    return (
        _list_files_recursively(spark, system, root, pattern)
        if is_reachable
        else _scan(spark, folder, pattern)
    )
