"""Encode predictors as the numeric *design columns* that every model is fitted on.

Predictors keep their order and are not scaled. The property type is dummy-encoded in place as 0/1 indicators. The first
type in sorted order is the reference category and has no indicator; unseen types are encoded the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from joulebook.functions.aggregates import row_count
from joulebook.functions.numbers import lookup_label_index
from joulebook.operators.joins import (
    fits_broadcast,
    null_safe_join,
    lookup_join,
    salted_lookup_join,
)
from joulebook.operators.ordering import with_row_number
from joulebook.schema import PREDICTORS, PROPERTY_TYPE_COL
from joulebook.sources.tables import create_small_df
from joulebook.sources.workspace import store

LISTED_TYPES_SETTING = "spark.joulebook.maxListedTypes"
DEFAULT_LISTED_TYPES = 2000


def max_listed_types(spark: SparkSession) -> int:
    """Return the maximum number of property types a model holds in memory. Above this, values stay in a DataFrame."""
    return int(spark.conf.get(LISTED_TYPES_SETTING, str(DEFAULT_LISTED_TYPES)))


@dataclass(frozen=True)
class TypeValues:
    """A lookup from each property type seen in training to a number, such as its effect or its ordinal code.

    Small lookups are held in ``listed`` and inlined into an expression. Large ones are a ``table`` of the type, its
    ``value`` and its training row count ``n_rows``, which lets a join identify skewed keys without a second scan.
    """

    listed: dict[str, float] = field(default_factory=dict)
    table: DataFrame | None = None

    def of_listed(self) -> Column:
        """Return an expression that looks up each row's property type in ``listed``, giving null if it is absent."""
        return (
            lookup_label_index(col(PROPERTY_TYPE_COL), self.listed)
            if self.listed
            else lit(None).cast("double")
        )

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the value for each row's property type, or null for an unseen type. Supports streaming DataFrames."""
        if self.table is None:
            return df.withColumn(output_col, self.of_listed())
        df = df.drop(output_col)
        lookup_df = self.table.select(PROPERTY_TYPE_COL, "value", "n_rows").toDF(
            PROPERTY_TYPE_COL, output_col, "_type_rows"
        )
        if fits_broadcast(lookup_df):
            return null_safe_join(
                df, broadcast(lookup_df), [PROPERTY_TYPE_COL], "left"
            ).drop("_type_rows")
        return salted_lookup_join(
            df, lookup_df, [PROPERTY_TYPE_COL], df.columns, counted_in="_type_rows"
        ).drop("_type_rows")

    def in_order(self, spark: SparkSession) -> DataFrame:
        """Return each property type with its ``value`` and its 1-based position in sorted order, ``type_no``."""
        if self.table is not None:
            return with_row_number(self.table, [PROPERTY_TYPE_COL], "type_no")
        rows = (
            (*entry, type_no)
            for type_no, entry in enumerate(sorted(self.listed.items()), 1)
        )
        return create_small_df(
            spark, rows, f"{PROPERTY_TYPE_COL} string, value double, type_no bigint"
        )

    def types_with(self, values: Sequence[float]) -> dict[float, str]:
        """Return a reverse lookup from value to property type for a small set of distinct values."""
        if self.table is None:
            return {value: name for name, value in self.listed.items()}
        values_df = create_small_df(
            self.table.sparkSession, zip(set(values)), "value double"
        )
        return dict(
            self.table.join(values_df, "value", "left_semi")
            .select("value", PROPERTY_TYPE_COL)
            .collect()
        )

    def count(self) -> int:
        return len(self.listed) if self.table is None else self.table.count()

    def save(self, model_dir: str) -> dict[str, float] | None:
        """Write the lookup table, if any, to the model directory. Return the ``listed`` argument for ``load``."""
        if self.table is None:
            return self.listed
        self.table.write.parquet(f"{model_dir}/types", mode="overwrite")
        return None

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, listed: dict[str, float] | None
    ) -> "TypeValues":
        return (
            cls(table=spark.read.parquet(f"{model_dir}/types"))
            if listed is None
            else cls(listed)
        )


def type_codes(df: DataFrame) -> TypeValues:
    """Assign each property type in ``df`` a 0-based ordinal code in sorted order."""
    counts_df = df.groupBy(PROPERTY_TYPE_COL).agg(row_count())
    limit = max_listed_types(df.sparkSession)
    if len(type_counts := counts_df.take(limit + 1)) <= limit:
        return TypeValues(
            {name: float(code) for code, (name, _) in enumerate(sorted(type_counts))}
        )
    codes_df = with_row_number(counts_df, [PROPERTY_TYPE_COL], "type_no").selectExpr(
        PROPERTY_TYPE_COL, "type_no - 1D AS value", "n_rows"
    )
    return TypeValues(table=store(codes_df, "type-codes"))


def design_columns(
    spark: SparkSession, type_values: TypeValues, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Return each design column's 1-based ``column_no`` and ``column_name``, plus the ``value`` for indicators."""
    n_leading = (
        predictors.index(PROPERTY_TYPE_COL)
        if PROPERTY_TYPE_COL in predictors
        else len(predictors)
    )
    offsets = [1] * n_leading + [max(type_values.count() - 1, 0)] * (
        len(predictors) - n_leading
    )
    numeric_columns = [
        (index + offsets[index], name, None)
        for index, name in enumerate(predictors)
        if name != PROPERTY_TYPE_COL
    ]
    indicators_df = type_values.in_order(spark).where("type_no > 1")
    return create_small_df(
        spark, numeric_columns, "column_no int, column_name string, value double"
    ).union(
        indicators_df.selectExpr(
            f"int(type_no + {n_leading - 1})",
            f"'{PROPERTY_TYPE_COL}' || {PROPERTY_TYPE_COL}",
            "value",
        )
    )


def design_entries(
    train_df: DataFrame, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the sparse design matrix of ``df``: ``column_no``, ``column_name`` and ``amount`` per non-zero value.

    The property types in ``train_df`` are indexed and joined as a DataFrame, so their cardinality is not limited.
    """
    types_df = with_row_number(
        train_df.select(PROPERTY_TYPE_COL).distinct(), [PROPERTY_TYPE_COL], "_type_no"
    ).where("_type_no > 1")
    n_indicators = types_df.count()
    type_index = PREDICTORS.index(PROPERTY_TYPE_COL)

    def build_entry_sql(index: int, name: str) -> str:
        if name == PROPERTY_TYPE_COL:
            return f"int(_type_no + {index - 1}), '{PROPERTY_TYPE_COL}' || {PROPERTY_TYPE_COL}, 1D"
        return f"{index + (n_indicators if index > type_index else 1)}, '{name}', double({name})"

    stack_args = ", ".join(
        build_entry_sql(*indexed_predictor)
        for indexed_predictor in enumerate(PREDICTORS)
    )
    entries_df = lookup_join(
        df, types_df, [PROPERTY_TYPE_COL], spread_by=keep
    ).selectExpr(
        *keep,
        f"stack({len(PREDICTORS)}, {stack_args}) AS (column_no, column_name, amount)",
    )
    return entries_df.where("column_no IS NOT NULL AND amount != 0")
