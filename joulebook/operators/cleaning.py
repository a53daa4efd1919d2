"""Clean raw filings into the typed panel.

Step order affects the result. Deduplication runs first, so an invalid first filing masks a valid later one. Property
types are counted next, before any quality filter. Only then are filings filtered and joined with weather data.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from joulebook.functions.aggregates import row_count
from joulebook.functions.text import (
    as_number,
    cast_text,
    is_reported,
    leading_year,
    replace_text,
    title_case,
)
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import first_per_key
from joulebook.operators.weather import with_yearly_weather
from joulebook.schema import (
    EUI_COL,
    FEED_FIELDS,
    FILING_COLUMNS,
    PROPERTY_TYPE_COL,
    require_columns,
)

FILING_KEY = ("src_year", "property_id")
ROW_ORDER = ("src_row",)
RAW_EUI = "site_eui_kbtu_ft"

# Median EUI of fast food restaurants, the most energy-intensive use. Readings of at least twice this count as errors.
HIGHEST_MEDIAN_EUI = 402.7
EUI_CUTOFF = 2 * HIGHEST_MEDIAN_EUI
RARE_TYPE_COUNT = 10
RARE_TYPE_LABEL = "Other"
# Maps French property type labels to their English names.
TYPE_TRANSLATIONS = {"Immeuble à logements multiples": "Multifamily Housing"}


def _require_fields(filings: DataFrame, order: Sequence[str]) -> DataFrame:
    return require_columns(
        filings, ["src_year", *order, *FEED_FIELDS], "The table of filings"
    )


def first_filings(filings: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Deduplicate filings, keeping the first row per property and feed. Raises if a feed field is missing."""
    return first_per_key(_require_fields(filings, order), FILING_KEY, order)


def reporting_rules() -> dict[str, Column]:
    """Return rejection rules for filings that lack a key metric or do not declare their values as measured."""
    return {
        "no_eui": ~is_reported(col(RAW_EUI)),
        "no_floor_area": ~is_reported(col("property_gfa_calculated")),
        "temporary_values": expr(
            "temporary_values IS NULL OR temporary_values = 'Yes'"
        ),
        "default_values": expr("default_values IS NULL OR default_values = 'Yes'"),
        "no_score": ~is_reported(col("energy_star_score")),
        "no_emissions": ~is_reported(col("total_ghg_emissions_metric")),
    }


def fuel_rules() -> dict[str, Column]:
    """Reasons that concern the fuels. "Not Available" passes: many buildings simply use no gas."""
    return {
        "no_gas": isnull("natural_gas_use_kbtu"),
        "no_electricity": isnull("electricity_use_grid_purchase"),
    }


def reading_rules(cutoff: float = EUI_CUTOFF) -> dict[str, Column]:
    """Return rejection rules for an EUI that is non-numeric or too high. There is no lower bound."""
    eui = as_number(col(RAW_EUI))
    return {"eui_not_number": eui.isNull(), "eui_too_high": eui >= cutoff}


def all_rules() -> dict[str, Column]:
    """Return all row-level rejection rules in evaluation order."""
    return reporting_rules() | fuel_rules() | reading_rules()


def passes_rules(rules: dict[str, Column]) -> Column:
    """Return a boolean column that is true when a filing violates none of the rules."""
    return ~reduce(operator.or_, rules.values())


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule a filing violates, or null if it passes all of them."""
    return coalesce(
        *(when(is_violated, reason) for reason, is_violated in rules.items())
    )


def type_counts(filings: DataFrame) -> DataFrame:
    """Count filings per raw property type, treating null as its own type."""
    return filings.groupBy(PROPERTY_TYPE_COL).agg(row_count("type_count"))


def recode_property_type(
    filed_type: Column, type_count: Column, rare_count: int = RARE_TYPE_COUNT
) -> Column:
    """Map a raw property type to its panel label. Rare labels are grouped first, so only frequent ones are translated."""
    return when(
        type_count > rare_count, replace_text(filed_type, TYPE_TRANSLATIONS)
    ).otherwise(RARE_TYPE_LABEL)


def recode_filing_types(
    deduplicated_df: DataFrame,
    order: Sequence[str] = ROW_ORDER,
    rare_count: int = RARE_TYPE_COUNT,
) -> DataFrame:
    """Recode the property types of deduplicated filings.

    Rare labels are excluded from the lookup table because their cardinality grows with the data.
    """
    frequent_types_df = type_counts(deduplicated_df).where(
        col("type_count") > rare_count
    )
    joined_df = lookup_join(
        deduplicated_df, frequent_types_df, [PROPERTY_TYPE_COL], spread_by=order
    )
    return joined_df.withColumn(
        PROPERTY_TYPE_COL,
        recode_property_type(col(PROPERTY_TYPE_COL), col("type_count"), rare_count),
    ).drop("type_count")


def normalize_raw_filings(
    filings: DataFrame, keep: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Rename and cast columns to the panel schema, normalize place names and fill defaults. No rows are dropped."""
    raw_cols = {column: col(field) for field, column in FEED_FIELDS.items()}
    overrides = {
        "year": leading_year(raw_cols["year_ending"]),
        "borough": title_case(raw_cols["borough"]),
        "city": title_case(raw_cols["city"]),
        "parking_gfa": coalesce(as_number(raw_cols["parking_gfa"]), lit(0.0)),
        "leed_project": is_reported(raw_cols["leed_project"]).cast("int"),
    }
    typed_cols = (
        (
            overrides[name]
            if name in overrides
            else cast_text(raw_cols[name], data_type)
        ).alias(name)
        for name, data_type in FILING_COLUMNS.items()
    )
    return filings.select(*keep, *typed_cols)


def deduplicate_and_normalize(
    filings: DataFrame, order: Sequence[str] = ROW_ORDER, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and normalize filings, flagging those that pass the reporting and fuel rules as ``usable``.

    The flag is computed before the shuffle so that columns used only by the rules can be pruned.
    """
    flagged_df = _require_fields(filings, order).withColumn(
        "usable", passes_rules(reporting_rules() | fuel_rules())
    )
    return normalize_raw_filings(
        first_filings(flagged_df, order), ["usable", *keep, *order]
    )


def filter_usable_filings(deduplicated_df: DataFrame) -> DataFrame:
    """Keep the rows that ``deduplicate_and_normalize`` flagged as usable.

    Their EUI may still be null or too high; the audits report on these cases.
    """
    return deduplicated_df.where("usable").drop("usable")


def remove_outliers(df: DataFrame, cutoff: float = EUI_CUTOFF) -> DataFrame:
    """Keep the rows whose EUI is non-null and below the cutoff."""
    return df.where(col(EUI_COL) < cutoff)


def finalize_panel(screened: DataFrame, stations: DataFrame) -> DataFrame:
    """Remove outliers from screened filings and join the yearly weather data."""
    return with_yearly_weather(remove_outliers(screened), stations).drop(
        "n_station_rows"
    )


def clean_panel(filings: DataFrame, stations: DataFrame) -> DataFrame:
    """Run the full cleaning pipeline, returning ``src_row`` and the 23 panel columns for each valid filing."""
    return finalize_panel(
        filter_usable_filings(recode_filing_types(deduplicate_and_normalize(filings))),
        stations,
    )
