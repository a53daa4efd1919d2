"""Incrementally upsert new and late-arriving filings into stored tables, writing only changed rows.

Conflicts are resolved by feed order, not arrival order: a filing replaces the stored one for the same feed and
property if its ``src_row`` is lower, so merges are idempotent. A merge looks up only the feeds and properties in
its batch, so the data read scales with the batch size rather than the store size. Temporary tables are deleted
after each merge, so a stream of merges does not accumulate copies of its batches.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, isnull, lit, when

from joulebook.concurrency import run_concurrently
from joulebook.operators import cleaning
from joulebook.operators.cleaning import FILING_KEY, ROW_ORDER
from joulebook.operators.joins import broadcast_if_small, null_safe_join, lookup_join
from joulebook.operators.ordering import first_per_key
from joulebook.operators.reshaping import stack
from joulebook.operators.weather import with_yearly_weather
from joulebook.schema import PANEL_COLUMNS, TABLE_SCHEMAS, PROPERTY_TYPE_COL, to_ddl
from joulebook.sources.changelog import DELETED_COL, VERSION_COL, ChangeLog
from joulebook.sources.tables import read_validated_parquet
from joulebook.sources.workspace import Scratch, materialize

MERGE_ACTION_COL = "merge_action"
# The panel casts the property id and recodes the property type, so the store also keeps both raw values.
_PANEL_KEY = ("src_year", "filed_id")
_FILING_COLUMN_TYPES = {"src_year": "int", "filed_id": "string", "filed_type": "string"}
_MAX_LISTED_TYPES = 100


def _get_new_first_filings(
    filings: DataFrame, table: ChangeLog, version: int, scratch: Scratch
) -> DataFrame:
    """Return the filings that are now first for their key, with the ``old_row`` and ``old_type`` they replace.

    Full filing rows are shuffled and written only once. The store is looked up by key alone, and only stored
    filings that match an incoming key are joined back.
    """
    incoming_df = scratch.store(
        cleaning.first_filings(filings).select(*TABLE_SCHEMAS["filings"]), "arrivals"
    )
    stored_df = table.read(before=version, near=incoming_df)
    existing_df = stored_df.select(
        *FILING_KEY,
        col("src_row").alias("old_row"),
        col(PROPERTY_TYPE_COL).alias("old_type"),
    )
    if version:
        incoming_keys_df = broadcast_if_small(incoming_df.select(*FILING_KEY))
        existing_df = broadcast_if_small(
            materialize(
                null_safe_join(existing_df, incoming_keys_df, FILING_KEY, "left_semi")
            )
        )
    new_filings_df = null_safe_join(incoming_df, existing_df, FILING_KEY, "left").where(
        "old_row IS NULL OR src_row < old_row"
    )
    return new_filings_df.withColumn(
        MERGE_ACTION_COL, when(isnull("old_row"), "inserted").otherwise("replaced")
    )


def _read_last_merge_result(table: ChangeLog) -> DataFrame:
    is_latest_version = col(VERSION_COL) == table.next_version() - 1
    return table.versioned().withColumn(
        MERGE_ACTION_COL,
        when(is_latest_version, col(MERGE_ACTION_COL)).otherwise("kept"),
    )


class FirstFilingStore:
    """Versioned table holding the first filing, with all its columns, for each feed and property."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ChangeLog(
            spark,
            path,
            to_ddl(TABLE_SCHEMAS["filings"] | {MERGE_ACTION_COL: "string"}),
            FILING_KEY,
            FILING_KEY,
        )

    def merge(self, filings: DataFrame) -> None:
        """Upsert filings as the next version."""
        version = self.table.next_version()
        with Scratch(filings.sparkSession) as scratch:
            if version:
                new_filings_df = _get_new_first_filings(
                    filings, self.table, version, scratch
                )
            else:
                new_filings_df = cleaning.first_filings(filings).withColumn(
                    MERGE_ACTION_COL, lit("inserted")
                )
            self.table.commit(
                version,
                new_filings_df.select(*TABLE_SCHEMAS["filings"], MERGE_ACTION_COL),
            )

    def read(self) -> DataFrame:
        """Return the stored filings, each marked ``inserted``, ``replaced`` or ``kept`` by the last merge."""
        return _read_last_merge_result(self.table).select(
            *TABLE_SCHEMAS["filings"], MERGE_ACTION_COL
        )


class PanelStore:
    """Incrementally maintained clean panel, equivalent after each merge to a full rebuild from all merged filings.

    Whether a property type is rare depends on all first filings, including rejected ones. The store therefore also
    tracks each first filing's type and the count per type, and relabels stored rows when a count crosses the threshold.
    """

    def __init__(self, spark: SparkSession, path: str):
        first_filings_schema = f"src_year int, property_id string, src_row bigint, {PROPERTY_TYPE_COL} string"
        counts_schema = "filed_type string, type_count bigint"
        panel_schema = to_ddl(
            _FILING_COLUMN_TYPES
            | {MERGE_ACTION_COL: "string", "src_row": "bigint"}
            | PANEL_COLUMNS
        )
        self.firsts = ChangeLog(
            spark, f"{path}/first_filings", first_filings_schema, FILING_KEY, FILING_KEY
        )
        self.counts = ChangeLog(
            spark, f"{path}/type_counts", counts_schema, ["filed_type"], ["filed_type"]
        )
        self.panel = ChangeLog(
            spark, f"{path}/panel", panel_schema, _PANEL_KEY, search_by=["filed_type"]
        )

    def merge(
        self, filings: DataFrame, stations_df: DataFrame, version: int | None = None
    ) -> None:
        """Merge filings as ``version`` (by default the next one). Does nothing if that version is already committed.

        The panel is committed last, and changes are computed against the state of all three tables before this
        version, so an interrupted merge is retried from the same snapshot.
        """
        version = self.panel.next_version() if version is None else version
        if not self.panel.has(version):
            with Scratch(filings.sparkSession) as scratch:
                self._commit(
                    _get_new_first_filings(filings, self.firsts, version, scratch),
                    stations_df,
                    version,
                )

    def _commit(
        self, new_filings_df: DataFrame, stations_df: DataFrame, version: int
    ) -> None:
        new_filings_df = new_filings_df.withColumns(
            {"filed_id": col("property_id"), "filed_type": col(PROPERTY_TYPE_COL)}
        )
        counts_df = materialize(self._recount(new_filings_df, version))

        steps = [
            partial(self._cleaned, new_filings_df, counts_df, stations_df),
            partial(
                self.firsts.commit,
                version,
                new_filings_df.select(*FILING_KEY, "src_row", PROPERTY_TYPE_COL),
            ),
            partial(
                self.counts.commit,
                version,
                counts_df.select("filed_type", "type_count"),
            ),
        ]
        cleaned_df, *_ = run_concurrently(new_filings_df.sparkSession, steps)
        upserts_df = stack([cleaned_df, self._relabelled(counts_df, version)])
        invalid_replacements_df = new_filings_df.where(
            isnotnull("old_row") & ~cleaning.passes_rules(cleaning.all_rules())
        )
        deletes_df = invalid_replacements_df.select(
            *_PANEL_KEY, lit(True).alias(DELETED_COL)
        )
        self.panel.commit(
            version,
            upserts_df.unionByName(deletes_df, allowMissingColumns=True).fillna(
                False, [DELETED_COL]
            ),
        )

    def _recount(self, new_filings_df: DataFrame, version: int) -> DataFrame:
        """Return the new count and the old and new labels for each type that gains or loses a first filing."""
        increments_df = new_filings_df.selectExpr("filed_type", "1 AS change")
        decrements_df = new_filings_df.where("old_row IS NOT NULL").selectExpr(
            "old_type AS filed_type", "-1 AS change"
        )
        deltas_df = (
            stack([increments_df, decrements_df])
            .groupBy("filed_type")
            .agg(F.sum("change").alias("change"))
        )
        old_count = coalesce("type_count", lit(0))
        new_count = old_count + col("change")
        return null_safe_join(
            deltas_df,
            self.counts.read(before=version, near=deltas_df),
            ["filed_type"],
            "left",
        ).select(
            "filed_type",
            new_count.alias("type_count"),
            (old_count > 0).alias("was_filed"),
            cleaning.recode_property_type(col("filed_type"), old_count).alias(
                "old_label"
            ),
            cleaning.recode_property_type(col("filed_type"), new_count).alias("label"),
        )

    def _cleaned(
        self, new_filings_df: DataFrame, counts_df: DataFrame, stations_df: DataFrame
    ) -> DataFrame:
        valid_df = new_filings_df.where(cleaning.passes_rules(cleaning.all_rules()))
        labelled_df = lookup_join(
            valid_df,
            counts_df.select("filed_type", "label"),
            ["filed_type"],
            spread_by=ROW_ORDER,
        )
        normalized_df = cleaning.normalize_raw_filings(
            labelled_df.withColumn(PROPERTY_TYPE_COL, col("label")),
            keep=[*_FILING_COLUMN_TYPES, MERGE_ACTION_COL, *ROW_ORDER],
        )
        return with_yearly_weather(normalized_df, stations_df).drop("n_station_rows")

    def _relabelled(self, counts_df: DataFrame, version: int) -> DataFrame:
        """Return the stored rows whose type crossed the rare-type threshold, with their new labels.

        Parquet dictionaries and Bloom filters skip files that contain none of these types. A matching row is kept
        only if its filing is still the first as of this version.
        """
        changed_types_df = counts_df.where(
            "was_filed AND NOT label <=> old_label"
        ).select("filed_type", "label")
        if version == 0 or not (
            changed_types := changed_types_df.take(_MAX_LISTED_TYPES + 1)
        ):
            return self.panel.read(before=0)
        revisions_df = self.panel.revisions(before=version)
        if len(changed_types) <= _MAX_LISTED_TYPES:
            revisions_df = revisions_df.where(
                reduce(
                    or_,
                    (
                        col("filed_type").eqNullSafe(row.filed_type)
                        for row in changed_types
                    ),
                )
            )
        matched_df = null_safe_join(
            revisions_df, broadcast_if_small(changed_types_df), ["filed_type"]
        )
        matched_df = materialize(
            first_per_key(matched_df, _PANEL_KEY, [desc(VERSION_COL)]).drop(VERSION_COL)
        )
        first_filings_df = self.firsts.read(
            before=version + 1, near=matched_df.select(*_PANEL_KEY).toDF(*FILING_KEY)
        )
        first_filings_df = first_filings_df.select(*FILING_KEY, "src_row").toDF(
            *_PANEL_KEY, "src_row"
        )
        current_df = null_safe_join(
            matched_df, first_filings_df, first_filings_df.columns, "left_semi"
        )
        return current_df.withColumns(
            {PROPERTY_TYPE_COL: col("label"), MERGE_ACTION_COL: lit("updated")}
        ).drop("label")

    def read(self) -> DataFrame:
        """Return the panel with the last merge's action: ``inserted``, ``replaced``, ``updated`` (relabelled) or ``kept``."""
        return _read_last_merge_result(self.panel).select(
            "src_row", MERGE_ACTION_COL, *PANEL_COLUMNS
        )


def merge_filings(
    spark: SparkSession, filings: str, station_weather: str, store: str
) -> DataFrame:
    """Merge a new feed or late-arriving filings into the clean panel at ``store``, creating it if needed."""
    panel_store = PanelStore(spark, store)
    panel_store.merge(
        read_validated_parquet(spark, filings, "filings"),
        read_validated_parquet(spark, station_weather, "station_weather"),
    )
    return panel_store.read()
