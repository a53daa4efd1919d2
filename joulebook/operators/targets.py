"""Reduction targets: the savings from lowering each property's EUI to the median for its property type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, least, lit, struct

from joulebook.operators.distributions import Distribution
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import (
    first_per_key,
    split_into_blocks,
    with_running_totals,
)
from joulebook.schema import AREA_COL, EUI_COL, PROPERTY_TYPE_COL
from joulebook.sources.workspace import store

_READING_COLUMNS = ("property_id", "year", PROPERTY_TYPE_COL, EUI_COL)


def latest_readings(panel_df: DataFrame) -> DataFrame:
    """Return each property's latest reading with a positive EUI and area, breaking ties by lowest ``src_row``."""
    valid_df = panel_df.where(
        f"property_id IS NOT NULL AND year IS NOT NULL AND {EUI_COL} > 0 AND {AREA_COL} > 0"
    )
    readings_df = valid_df.select(
        *_READING_COLUMNS, AREA_COL, "total_ghg_emissions", "src_row"
    )
    return first_per_key(readings_df, ["property_id"], [desc("year"), "src_row"]).drop(
        "src_row"
    )


def with_savings(readings_df: DataFrame) -> DataFrame:
    """Add ``target_eui``, the EUI capped at its property type's median, and the resulting energy and emission savings."""
    medians_df = (
        Distribution(readings_df, EUI_COL, [PROPERTY_TYPE_COL])
        .summary()
        .select(PROPERTY_TYPE_COL, "median")
    )
    targets_df = lookup_join(
        readings_df, medians_df, [PROPERTY_TYPE_COL], ["property_id"]
    ).withColumn("target_eui", least(EUI_COL, "median"))
    return targets_df.selectExpr(
        *_READING_COLUMNS,
        "target_eui",
        f"({EUI_COL} - target_eui) * {AREA_COL} AS energy_saving",
        f"total_ghg_emissions * ({EUI_COL} - target_eui) / {EUI_COL} AS emission_saving",
    )


def with_priority(savings_df: DataFrame) -> DataFrame:
    """Add ``priority`` (1 for the largest energy saving) and the ``cumulative_share`` of total savings in that order.

    Savings are compared to three decimals, with ties broken by lowest property ID. The share is null if total savings
    are zero.
    """
    sort_key = struct((-F.round("energy_saving", 3) + 0.0).alias("loss"), "property_id")
    blocks_df = split_into_blocks(
        savings_df.withColumns({"order": sort_key, "n": lit(1)}), [], "order"
    )
    return with_running_totals(
        blocks_df, [], "order", ["n", "energy_saving"]
    ).selectExpr(
        *savings_df.columns,
        "n_before + 1 AS priority",
        "try_divide(energy_saving_before + energy_saving, energy_saving_total) AS cumulative_share",
    )


def compute_reduction_targets(panel_df: DataFrame) -> DataFrame:
    """Compute the target EUI, savings and priority for each property in a clean panel."""
    return with_priority(
        with_savings(store(latest_readings(panel_df), "latest-readings"))
    )
