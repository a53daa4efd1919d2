"""Checkpoint a table that is built batch by batch, in constant space, so that an interrupted job can resume."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from joulebook.sources import files

_SLOTS = ("even", "odd")

# Takes the accumulated table, if any, and its item count. Returns the updated table and the number of items added.
type AddBatch = Callable[[DataFrame | None, int], tuple[DataFrame, int]]


@dataclass(frozen=True)
class ProgressCheckpoint:
    """A double-buffered checkpoint folder. Writes alternate between two slots, so one of them is always complete.

    A slot's marker is cleared before the slot is overwritten and rewritten afterwards. The marker stores ``record``,
    which identifies the inputs and settings, and is valid only while those are unchanged.
    """

    folder: str
    record: str = ""

    def _items_in(self, spark: SparkSession, slot: str, n_items: int) -> int:
        marker = f"{self.folder}/_{slot}"
        try:
            record, n_total, n_done = json.loads(
                files.read_text(spark, marker) if files.exists(spark, marker) else ""
            )
        except json.JSONDecodeError:
            return 0
        return n_done if (record, n_total) == (self.record, n_items) else 0

    def accumulate(
        self, spark: SparkSession, n_items: int, add_batch: AddBatch
    ) -> DataFrame:
        """Process one or more items in batches sized by ``add_batch``, checkpointing after each batch."""
        n_done, slot = max(
            (self._items_in(spark, slot, n_items), slot) for slot in _SLOTS
        )
        df = spark.read.parquet(f"{self.folder}/{slot}") if n_done else None
        while n_done < n_items:
            df, n_added = add_batch(df, n_done)
            n_done, slot = n_done + n_added, _SLOTS[slot == _SLOTS[0]]
            files.write_text(spark, f"{self.folder}/_{slot}", "")
            df.write.parquet(f"{self.folder}/{slot}", mode="overwrite")
            files.write_text(
                spark,
                f"{self.folder}/_{slot}",
                json.dumps([self.record, n_items, n_done]),
            )
            df = spark.read.schema(df.schema).parquet(f"{self.folder}/{slot}")
        return df
