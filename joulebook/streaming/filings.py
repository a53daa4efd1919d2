"""Streaming jobs for feed pages and filings. Late data is never dropped, so results do not depend on arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from joulebook.functions.aggregates import row_count
from joulebook.jobs.merging import MERGE_ACTION_COL, PanelStore
from joulebook.operators import cleaning
from joulebook.operators.cleaning import FILING_KEY, RAW_EUI
from joulebook.operators.weather import with_yearly_weather
from joulebook.schema import (
    AREA_COL,
    EUI_COL,
    SCORE_COL,
    PROPERTY_TYPE_COL,
    WEATHER_COLUMNS,
)
from joulebook.sources.feed_pages import (
    MINIMAL_RECORD_SCHEMA,
    is_readable,
    explode_page_records,
    parse_fetches,
)
from joulebook.streaming import sinks


def ingest_pages(fetches: DataFrame, output_dir: str) -> DataFrame:
    """Append the parsed records of each valid fetch to ``records``, and malformed fetches to ``quarantine``."""
    malformed_df = (
        parse_fetches(fetches, MINIMAL_RECORD_SCHEMA)
        .where(~is_readable())
        .drop("records")
    )
    return sinks.append(
        {
            "records": explode_page_records(parse_fetches(fetches)),
            "quarantine": malformed_df,
        },
        output_dir,
    )["records"]


def track_first_filings(filings: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the filing count per feed and property, with the period, type and EUI of the first in feed order."""
    first_filing = min_by(
        struct("src_row", "year_ending", PROPERTY_TYPE_COL, RAW_EUI), "src_row"
    )
    agg_df = filings.groupBy(*FILING_KEY).agg(
        row_count("n_filings"), first_filing.alias("first")
    )
    return sinks.upsert_aggregate(
        agg_df.select(*FILING_KEY, "n_filings", "first.*"), FILING_KEY, output_dir
    )


def screen_filings(
    filings: DataFrame, stations: DataFrame, output_dir: str
) -> DataFrame:
    """Apply row-level validation: valid filings go to ``passed`` with weather, others to ``quarantine`` with a reason."""
    rules = cleaning.all_rules()
    enriched_df = with_yearly_weather(
        cleaning.normalize_raw_filings(filings.where(cleaning.passes_rules(rules))),
        stations,
    )
    valid_df = enriched_df.select(
        "src_row", "property_id", "year", SCORE_COL, EUI_COL, AREA_COL, *WEATHER_COLUMNS
    )
    invalid_df = filings.withColumn("reason", cleaning.first_failed_rule(rules)).where(
        "reason IS NOT NULL"
    )
    return sinks.append({"passed": valid_df, "quarantine": invalid_df}, output_dir)[
        "passed"
    ]


def maintain_panel(
    filings: DataFrame, stations: DataFrame, output_dir: str
) -> DataFrame:
    """Merge each micro-batch into the cleaned panel so that it matches a full rebuild from all filings so far."""
    store = PanelStore(filings.sparkSession, output_dir)
    sinks.for_each_batch(
        filings,
        output_dir,
        lambda batch_df, batch_id: store.merge(batch_df, stations, batch_id),
    )
    return store.read().drop(MERGE_ACTION_COL)
