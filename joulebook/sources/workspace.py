"""Shared storage for checkpoints and intermediate results that must survive executor loss."""

import tempfile
import uuid
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from joulebook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark decodes thousands of rows of a Parquet row group at once, so megabyte-sized rows need small row groups.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_active_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="joulebook-")
    shared_dir = shared_dir.rstrip("/")
    checkpoint_dir = sc.getCheckpointDir()
    if (
        not checkpoint_dir
        or f"{urlsplit(shared_dir).path}/" not in f"{checkpoint_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _make_unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{_make_unique_name(purpose)}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active ``Scratch``, or under the shared directory if none is active."""
    scratch = _active_scratch.get()
    return scratch.new_folder(purpose) if scratch else new_folder(spark, purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating the lineage and freezing the partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None, bulky: bool = False
) -> DataFrame:
    rows.write.options(**LARGE_ROW_OPTIONS if bulky else {}).parquet(
        path, compression="zstd", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(
    rows: DataFrame, purpose: str, partition_by: str | None = None, bulky: bool = False
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning and predicate pushdown.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, purpose), partition_by, bulky
    )


class Scratch:
    """A temporary directory for intermediate tables.

    As a context manager, it receives all ``store`` writes made inside the block and is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")

    def new_folder(self, purpose: str) -> str:
        return f"{self._folder}/{_make_unique_name(purpose)}"

    def store(self, rows: DataFrame, purpose: str, bulky: bool = False) -> DataFrame:
        return _write_and_reload(rows, self.new_folder(purpose), bulky=bulky)

    def release(self) -> None:
        """Delete the directory. Tables stored in it can no longer be read."""
        fs, path = files.resolve(self._spark, self._folder)
        fs.delete(path, True)

    def __enter__(self) -> "Scratch":
        self._token = _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _active_scratch.reset(self._token)
        self.release()
