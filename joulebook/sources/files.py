"""File utilities for any file system that Spark can access. None of them delete files."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Entries Spark writes directly under a table's folder: part files, partitions, markers, staging folders and checksums.
_TABLE_ENTRY = re.compile(
    r"\.?(part-.+|\w+=.*|_SUCCESS|_temporary|__magic.*|spark-staging-.+)(\.crc)?"
)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything besides one table, as an overwrite would delete it."""
    if unexpected := [
        name for name in list_names(spark, folder) if not _TABLE_ENTRY.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{folder} is not replaced, because {min(unexpected)} is no part of a table"
        )


def signature(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Return a hash that changes when a data file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    listing = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a model's coefficients or a marker."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
