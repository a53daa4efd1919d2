"""A merge-on-read keyed table on plain Parquet that supports upserts and deletes without a full rewrite."""

import json
from collections.abc import Collection, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from joulebook.concurrency import run_concurrently
from joulebook.operators.joins import null_safe_join
from joulebook.operators.ordering import first_per_key
from joulebook.operators.reshaping import stack
from joulebook.sources import files
from joulebook.sources.tables import create_small_df
from joulebook.sources.workspace import materialize

DELETED_COL = "_deleted"
VERSION_COL = "_version"
MAX_LAYERS = 20
BUCKET_BYTES_SETTING = "spark.joulebook.bucketBytes"
DEFAULT_BUCKET_BYTES = 8 << 20

_KEY_HASH_COL = "_address"
_KEY_HASH_BITS = 62
_BUCKET_COL = "bucket"
# Parquet stores the min/max key hash of each page. With small pages, a key lookup reads only a few hundred rows.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "128",
    "parquet.page.size.row.check.min": "128",
}
# Each scan filters on this many consecutive key hashes; a much longer predicate would not compile. A batch that needs
# more scans than the limit, or than there are buckets, falls back to bucket pruning only.
_ADDRESSES_PER_SCAN = 1024
_MAX_SCANS = 256


class _Layer(NamedTuple):
    """A folder with at most one row per key, bucketed by the leading ``bits`` bits of the key hash."""

    folder: str
    n_bytes: int
    bits: int = 0
    empty_buckets: Sequence[int] = ()

    def paths(self, key_hashes: Collection[int] | None) -> list[str]:
        if key_hashes is None or not self.bits:
            return [self.folder]
        buckets = {
            key_hash >> (_KEY_HASH_BITS - self.bits) for key_hash in key_hashes
        }.difference(self.empty_buckets)
        return [f"{self.folder}/{_BUCKET_COL}={bucket}" for bucket in sorted(buckets)]


def _build_in_predicate(key_hashes: Sequence[int]) -> str:
    return f"{_KEY_HASH_COL} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes) or 'NULL'})"


def _build_pushdown_predicate(key_hashes: Sequence[int]) -> str:
    """Build a balanced OR tree for Parquet page skipping. A long IN list would be pushed down only as its min/max."""
    if len(key_hashes) <= 8:
        return _build_in_predicate(key_hashes)
    mid = len(key_hashes) // 2
    return f"({_build_pushdown_predicate(key_hashes[:mid])} OR {_build_pushdown_predicate(key_hashes[mid:])})"


class ChangeLog:
    """A versioned table in which each commit adds a *layer* of changed rows. Reads return the latest row per key.

    A row's *key hash* is the hash of ``locate_by``, which must be determined by its keys. Layers are sorted by key hash
    and split into buckets of about ``spark.joulebook.bucketBytes``. Reading ``near`` a batch opens only the matching
    buckets, and reads only the pages whose min/max range covers one of its key hashes. The ``search_by`` columns get
    Bloom filters, so filtering ``revisions`` on a few values skips the row groups that contain none of them.

    At ``max_layers``, the newest layers are compacted with any older ones that are not much larger, so a row is
    rewritten only a few times as the table grows. Cleanup of replaced folders is left to the storage retention policy.

    A version is visible only once its commit marker exists, so readers never see a partial write and a rerun simply
    overwrites it. Only one writer at a time is supported, and ``locate_by`` must not change for the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        locate_by: Sequence[str] = (),
        search_by: Sequence[str] = (),
        max_layers: int = MAX_LAYERS,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.max_layers = max_layers
        self.locate_by = locate_by
        self.stored_schema = f"{schema}, {DELETED_COL} boolean, {VERSION_COL} bigint"
        self._options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in search_by
        }
        self._options |= {"parquet.bloom.filter.adaptive.enabled": "true"} | (
            _SMALL_PAGE_OPTIONS if locate_by else {}
        )

    def _address(self) -> Column:
        string_cols = (expr(f"string({expression})") for expression in self.locate_by)
        return shiftrightunsigned(xxhash64(*string_cols), 64 - _KEY_HASH_BITS)

    def _latest(self, before: int | None = None) -> int:
        versions = (
            int(name)
            for name in files.list_names(self.spark, f"{self.folder}/_done")
            if name.isdigit()
        )
        return max(
            (version for version in versions if before is None or version < before),
            default=-1,
        )

    def _layers(self, before: int | None) -> list[_Layer]:
        """Return the layers that make up the table, oldest first."""
        if (version := self._latest(before)) < 0:
            return []
        return [
            _Layer(*entry)
            for entry in json.loads(
                files.read_text(self.spark, f"{self.folder}/_layers/{version}")
            )
        ]

    def _bits_for(self, n_bytes: int) -> int:
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        return (n_bytes // bucket_bytes).bit_length() if self.locate_by else 0

    def _write(self, name: str, df: DataFrame, bits: int = 0) -> _Layer:
        path = f"{self.folder}/{name}"
        options = self._options
        if self.locate_by:
            df = df.withColumn(_KEY_HASH_COL, self._address()).sortWithinPartitions(
                _KEY_HASH_COL
            )
        if not bits:
            df.write.options(**options).parquet(path, "overwrite")
            return _Layer(name, files.size(self.spark, path))
        df = df.withColumn(
            _BUCKET_COL, shiftright(_KEY_HASH_COL, _KEY_HASH_BITS - bits).cast("int")
        )
        df = df.repartitionById(1 << bits, _BUCKET_COL).sortWithinPartitions(
            _BUCKET_COL, _KEY_HASH_COL
        )
        df.write.options(**options).parquet(path, "overwrite", partitionBy=_BUCKET_COL)
        written_names = set(files.list_names(self.spark, path))
        empty_buckets = [
            bucket
            for bucket in range(1 << bits)
            if f"{_BUCKET_COL}={bucket}" not in written_names
        ]
        return _Layer(name, files.size(self.spark, path), bits, empty_buckets)

    def _load(
        self, layers: Sequence[_Layer], key_hashes: Collection[int] | None = None
    ) -> DataFrame:
        schema = f"{self.stored_schema}, {_KEY_HASH_COL} bigint"
        if not (
            paths := [
                f"{self.folder}/{path}"
                for layer in layers
                for path in layer.paths(key_hashes)
            ]
        ):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _merged(
        self,
        layers: Sequence[_Layer],
        key_hashes: Collection[int] | None = None,
        predicate: str = "true",
    ) -> DataFrame:
        """Return the latest row per key matching ``predicate`` in the buckets of ``key_hashes``, tombstones included."""
        base, changes = (
            self._load(group, key_hashes).where(predicate).drop(_KEY_HASH_COL)
            for group in (layers[:1], layers[1:])
        )
        if len(layers) < 2:
            return base
        # Only the changes are sorted by key. As long as they are small, the large base layer is not shuffled.
        unchanged = null_safe_join(
            base, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(
            first_per_key(changes, self.keys, [desc(VERSION_COL)])
        )

    def _compacted(self, layers: list[_Layer], version: int) -> list[_Layer]:
        start = max(len(layers) - 2, 0)
        while start and layers[start - 1].n_bytes <= 2 * sum(
            layer.n_bytes for layer in layers[start:]
        ):
            start -= 1
        df = self._merged(layers[start:])
        bits = self._bits_for(sum(layer.n_bytes for layer in layers[start:]))
        # Keep tombstones as long as an older layer may still contain their keys.
        return [
            *layers[:start],
            self._write(
                f"merged/{version}", df if start else df.where(~col(DELETED_COL)), bits
            ),
        ]

    def has(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.folder}/_done/{version}")

    def next_version(self) -> int:
        return self._latest() + 1

    def commit(self, version: int, changes: DataFrame) -> None:
        """Commit a version. ``changes`` must have at most one row per key, with ``_deleted`` set on rows to delete."""
        layers = self._layers(version)
        if len(layers) >= self.max_layers:
            layers = self._compacted(layers, version)
        flagged = (
            changes
            if DELETED_COL in changes.columns
            else changes.withColumn(DELETED_COL, lit(False))
        )
        new_layer = self._write(
            f"changes/{version}",
            flagged.withColumn(VERSION_COL, lit(version).cast("bigint")),
        )
        if bits := self._bits_for(new_layer.n_bytes):
            new_layer = self._write(f"buckets/{version}", self._load([new_layer]), bits)
        files.write_text(
            self.spark,
            f"{self.folder}/_layers/{version}",
            json.dumps([*layers, new_layer]),
        )
        files.write_text(self.spark, f"{self.folder}/_done/{version}", "")

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the given version."""
        return self._load([_Layer(f"changes/{version}", 0)]).drop(
            VERSION_COL, _KEY_HASH_COL
        )

    def revisions(self, before: int | None = None) -> DataFrame:
        """Return the table's rows with their ``_version``, including superseded rows still present in its layers.

        Layers are not merged, so a filter on any column is pushed down to the files of every layer.
        """
        return (
            self._load(self._layers(before))
            .where(~col(DELETED_COL))
            .drop(DELETED_COL, _KEY_HASH_COL)
        )

    def _scan(self, layers: Sequence[_Layer], key_hashes: Sequence[int]) -> DataFrame:
        # The IN list becomes a hash set lookup, which short-circuits the long predicate for a page's other rows.
        predicate = f"{_build_in_predicate(key_hashes)} AND {_build_pushdown_predicate(key_hashes)}"
        return materialize(
            self._load(layers, key_hashes).where(predicate).drop(_KEY_HASH_COL)
        )

    def _near(self, layers: Sequence[_Layer], batch: DataFrame) -> DataFrame:
        bits = max(layer.bits for layer in layers)
        limit = _ADDRESSES_PER_SCAN * min(1 << bits, _MAX_SCANS)
        key_hashes = sorted(
            batch.select(self._address())
            .distinct()
            .limit(limit + 1)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        if len(key_hashes) <= limit:
            chunks = list(batched(key_hashes, _ADDRESSES_PER_SCAN)) or [()]
            matched_dfs = run_concurrently(
                self.spark, (partial(self._scan, layers, chunk) for chunk in chunks)
            )
            return first_per_key(stack(matched_dfs), self.keys, [desc(VERSION_COL)])
        # Collect at most one key hash per bucket of the most finely bucketed layer.
        shift = _KEY_HASH_BITS - bits
        buckets = [
            row[0]
            for row in batch.select(shiftright(self._address(), shift))
            .distinct()
            .collect()
        ]
        bucket_predicate = (
            f"shiftright({_KEY_HASH_COL}, {shift}) IN ({', '.join(map(str, buckets))})"
        )
        return self._merged(
            layers, [bucket << shift for bucket in buckets], bucket_predicate
        )

    def versioned(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the table with the ``_version`` that last changed each row, optionally as it was before a version.

        With ``near``, rows whose key hash does not occur in that batch may be omitted.
        """
        layers = self._layers(before)
        should_prune = near is not None and self._bits_for(
            sum(layer.n_bytes for layer in layers)
        )
        df = self._near(layers, near) if should_prune else self._merged(layers)
        return df.where(~col(DELETED_COL)).drop(DELETED_COL)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the same rows as ``versioned``, without the ``_version`` column."""
        return self.versioned(before, near).drop(VERSION_COL)
