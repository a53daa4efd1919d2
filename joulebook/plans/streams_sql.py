"""DuckDB reference SQL for the output tables of ``streams`` after all input has been processed."""

from joulebook.plans.cleaning_sql import (
    BUILD_CLEAN_PANEL,
    VALIDATED_FILINGS,
    NORMALIZE_FILINGS,
)
from joulebook.plans.ingest_sql import PARSED_FETCHES
from joulebook.plans.inputs_sql import (
    ERROR_METRICS,
    TRAINED_REGRESSION,
    WEATHER_BY_YEAR,
)
from joulebook.plans.weather_sql import ANNUAL_DEGREE_DAYS
from joulebook.schema import FEED_FIELDS, WEATHER_COLUMNS

STREAM_FEED_RECORDS = f"""
WITH {PARSED_FETCHES} SELECT fetch_id, record_no, src_year, page_no, {", ".join(FEED_FIELDS)} FROM records"""

STREAM_FIRST_FILINGS = """
SELECT src_year, property_id, count(*) OVER same AS n_filings, src_row, year_ending, primary_property_type,
       site_eui_kbtu_ft
FROM filings WINDOW same AS (PARTITION BY src_year, property_id) QUALIFY src_row = min(src_row) OVER same"""

STREAM_SCREEN_FILINGS = f"""
WITH {VALIDATED_FILINGS}, {WEATHER_BY_YEAR}
SELECT src_row, property_id, year, energy_star_score, site_eui, property_gfa, {", ".join(WEATHER_COLUMNS)}
FROM ({NORMALIZE_FILINGS}) LEFT JOIN weather USING (year)
WHERE src_row IN (SELECT src_row FROM judged WHERE fault = 'none')"""

STREAM_CLEAN_PANEL = BUILD_CLEAN_PANEL

STREAM_TYPE_PROFILE = """
SELECT primary_property_type, year, count(*) AS n_rows,
       avg(site_eui) AS mean_eui, min(site_eui) AS min_eui, max(site_eui) AS max_eui
FROM energy_panel GROUP BY primary_property_type, year"""

STREAM_DEGREE_DAYS = ANNUAL_DEGREE_DAYS

STREAM_SCORE_PANEL = f"""
WITH {TRAINED_REGRESSION}
SELECT row_id, property_id, actual, predicted, residual FROM scored WHERE set_name = 'validation'"""

STREAM_ERROR_BY_TYPE = f"""
WITH {TRAINED_REGRESSION}
SELECT primary_property_type, count(*) AS n_rows, avg(residual) AS bias, {ERROR_METRICS}
FROM scored WHERE set_name = 'validation' GROUP BY primary_property_type"""
