"""DuckDB reference SQL for the queries in ``cleaning``."""

from joulebook.plans.inputs_sql import (
    FILING_YEAR,
    WEATHER_BY_YEAR,
    each,
    tukey_fences_sql,
    number,
    cast_sql,
)
from joulebook.schema import (
    FEED_FIELDS,
    NUMERIC_FEED_FIELDS,
    PANEL_COLUMNS,
    REPORTING_YEARS,
)

_FIELDS = ", ".join(FEED_FIELDS)
_PANEL_COLUMN_LIST = ", ".join(PANEL_COLUMNS)
_EUI = number("site_eui_kbtu_ft")


def _title_case_sql(column: str) -> str:
    tokens = rf"regexp_extract_all({column}, '[\pL\pM\pN_]+(?:[''’.]\pL[\pL\pM\pN_]*)*|(?s:.)')"
    return f"if({column} = '', '', array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || lower(w[2:])), ''))"


def _recode_type_sql(count_col: str) -> str:
    translated = "replace(primary_property_type, 'Immeuble à logements multiples', 'Multifamily Housing')"
    return f"CASE WHEN {count_col} <= 10 THEN 'Other' ELSE {translated} END"


_TYPED_COLUMNS = f"""
    src_row, {cast_sql("property_id", "bigint")} AS property_id, property_name,
    building_identification AS bin_number, {FILING_YEAR} AS year,
    {_title_case_sql("borough")} AS borough, {_title_case_sql("city")} AS city, postcode, primary_property_type,
    {cast_sql("year_built", "int")} AS year_built,
    {cast_sql("number_of_buildings", "int")} AS number_of_buildings,
    {cast_sql("energy_star_score", "int")} AS energy_star_score,
    {_EUI} AS site_eui,
    {number("site_energy_use_kbtu")} AS site_energy_use,
    {number("natural_gas_use_kbtu")} AS natural_gas_use,
    {number("electricity_use_grid_purchase")} AS electricity_use,
    {number("total_ghg_emissions_metric")} AS total_ghg_emissions,
    {number("property_gfa_calculated")} AS property_gfa,
    coalesce({number("parking_gross_floor_area")}, 0) AS parking_gfa,
    CASE WHEN leed_us_project_id != 'Not Available' THEN 1 ELSE 0 END AS leed_project"""

VALIDATED_FILINGS = f"""
judged AS (
    SELECT *, src_row = min(src_row) OVER (PARTITION BY src_year, property_id) AS is_first,
           CASE WHEN coalesce(site_eui_kbtu_ft, 'Not Available') = 'Not Available' THEN 'no_eui'
                WHEN coalesce(property_gfa_calculated, 'Not Available') = 'Not Available' THEN 'no_floor_area'
                WHEN coalesce(temporary_values, 'Yes') = 'Yes' THEN 'temporary_values'
                WHEN coalesce(default_values, 'Yes') = 'Yes' THEN 'default_values'
                WHEN coalesce(energy_star_score, 'Not Available') = 'Not Available' THEN 'no_score'
                WHEN coalesce(total_ghg_emissions_metric, 'Not Available') = 'Not Available' THEN 'no_emissions'
                WHEN natural_gas_use_kbtu IS NULL THEN 'no_gas'
                WHEN electricity_use_grid_purchase IS NULL THEN 'no_electricity'
                WHEN {_EUI} IS NULL THEN 'eui_not_number'
                WHEN {_EUI} >= 805.4 THEN 'eui_too_high' ELSE 'none' END AS fault
    FROM filings),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY primary_property_type) AS type_count,
           count(*) FILTER (WHERE src_year < 2019) OVER (PARTITION BY primary_property_type) AS earlier_count
    FROM judged WHERE is_first),
screened AS (
    SELECT {_TYPED_COLUMNS}
    FROM (SELECT * REPLACE ({_recode_type_sql("type_count")} AS primary_property_type) FROM firsts)
    WHERE fault IN ('none', 'eui_not_number', 'eui_too_high'))"""

BUILD_CLEAN_PANEL = f"""
WITH {VALIDATED_FILINGS}, {WEATHER_BY_YEAR}
SELECT src_row, {_PANEL_COLUMN_LIST} FROM screened LEFT JOIN weather USING (year) WHERE site_eui < 805.4"""

TYPE_PROFILE_FROM_FILINGS = f"""
WITH {VALIDATED_FILINGS}
SELECT primary_property_type, count(*) AS n_rows, avg(site_eui) AS mean_eui,
       round_even(mean_eui, 1) AS mean_eui_rounded,
       CAST(row_number() OVER (ORDER BY count(*) DESC, primary_property_type) AS INT) AS type_rank
FROM screened WHERE site_eui < 805.4 AND year BETWEEN 2016 AND 2018 GROUP BY primary_property_type"""

_RENAMED_FIELDS = ", ".join(
    f"{field} AS {alias}" for field, alias in FEED_FIELDS.items()
)
FIRST_FILING_PER_FEED = (
    f"WITH {VALIDATED_FILINGS} SELECT src_row, src_year, {_RENAMED_FIELDS} FROM firsts"
)

NORMALIZE_FILINGS = f"SELECT {_TYPED_COLUMNS} FROM filings"

LUMP_RARE_TYPES = f"""
WITH {VALIDATED_FILINGS}
SELECT src_row, primary_property_type AS raw_type, type_count, {_recode_type_sql("type_count")} AS primary_property_type
FROM firsts"""

FILINGS_PER_TYPE = f"SELECT DISTINCT * EXCLUDE (src_row) FROM ({LUMP_RARE_TYPES})"

REJECTED_FILINGS = f"""
WITH {VALIDATED_FILINGS}
SELECT src_row, src_year, property_id, if(is_first, fault, 'repeat') AS reason FROM judged WHERE reason != 'none'"""

CLEANING_FUNNEL = f"""
WITH {VALIDATED_FILINGS}
SELECT src_year, count(*) AS n_raw, count(*) FILTER (WHERE is_first) AS n_first,
       count(*) FILTER (WHERE is_first AND fault SIMILAR TO 'no_gas|no_electricity|eui_.*|none') AS n_usable,
       count(*) FILTER (WHERE is_first AND fault SIMILAR TO 'eui_.*|none') AS n_with_fuels,
       count(*) FILTER (WHERE is_first AND fault = 'none') AS n_clean
FROM judged GROUP BY src_year"""

MEASURE_VALUE_PROFILE = f"""
WITH cells AS (
    {each("SELECT src_year, '{0}' AS field_name, {0} AS cell FROM filings", NUMERIC_FEED_FIELDS, " UNION ALL ")})
SELECT src_year, field_name, count(*) - count(cell) AS n_null,
       count(*) FILTER (WHERE cell = 'Not Available') AS n_not_available, count({number("cell")}) AS n_number,
       count(cell) - n_not_available - n_number AS n_junk,
       min({number("cell")}) AS min_number, max({number("cell")}) AS max_number
FROM cells GROUP BY src_year, field_name"""

REPEATED_FILINGS = f"""
SELECT src_year, property_id, count(*) AS n_filings, count(DISTINCT [{_FIELDS}]) AS n_versions,
       min(src_row) AS first_src_row, max(src_row) AS last_src_row,
       arg_min({_EUI} IS NULL, src_row) AND count({_EUI}) > 0 AS hides_eui
FROM filings GROUP BY src_year, property_id HAVING count(*) > 1"""

EUI_SUMMARY_BEFORE_CUTOFF = f"""
WITH {VALIDATED_FILINGS}
SELECT count(*) AS n_rows, count(*) - count(site_eui) AS n_null, count(*) FILTER (WHERE site_eui >= 805.4) AS n_cut,
       min(site_eui) AS min_eui, min(q1) AS q1, min(q2) AS median_eui, avg(site_eui) AS mean_eui, min(q3) AS q3,
       max(site_eui) AS max_eui, min(site_eui) FILTER (WHERE side IS NULL) AS whisker_low,
       max(site_eui) FILTER (WHERE side IS NULL) AS whisker_high, count(side) AS n_outliers
FROM ({tukey_fences_sql("screened", "site_eui")})"""

AUDIT_EXTREME_PROPERTIES = f"""
WITH {VALIDATED_FILINGS},
ranked AS (SELECT *, rank() OVER (ORDER BY site_eui DESC) AS place FROM screened WHERE site_eui IS NOT NULL)
SELECT property_id, count(*) FILTER (WHERE place <= 20) AS n_extreme, max(site_eui) AS max_eui,
       {each("max(site_eui) FILTER (WHERE year = {0}) AS eui_{0}", REPORTING_YEARS)}
FROM ranked GROUP BY property_id HAVING n_extreme > 0"""

AUDIT_SCALE_SLIPS = f"""
WITH {VALIDATED_FILINGS}
SELECT src_row, property_id, year, site_eui, min(site_eui) OVER (PARTITION BY property_id) AS lowest_eui,
       site_eui / lowest_eui AS ratio, site_eui >= 805.4 AS is_cut
FROM screened WHERE property_id IS NOT NULL AND site_eui > 0 QUALIFY ratio >= 5"""

AUDIT_ENERGY_BALANCE = f"""
WITH {VALIDATED_FILINGS}
SELECT src_row, property_id, year, site_eui, site_energy_use / property_gfa AS implied_eui,
       (site_eui - implied_eui) / implied_eui AS gap
FROM screened WHERE property_gfa > 0 AND site_energy_use > 0 AND abs(gap) > 0.05"""

CUTOFF_SENSITIVITY = f"""
WITH {VALIDATED_FILINGS}
SELECT primary_property_type, count(*) AS n_readings, multiple, multiple * 402.7 AS cutoff,
       count(*) FILTER (WHERE site_eui >= multiple * 402.7) AS n_cut,
       avg(site_eui) FILTER (WHERE site_eui < multiple * 402.7) AS mean_eui_kept
FROM (SELECT *, unnest(CAST([1, 1.5, 2, 3, 5] AS DOUBLE[])) AS multiple FROM screened WHERE site_eui IS NOT NULL)
GROUP BY primary_property_type, multiple"""

FILL_MISSING_EUI_BY_TYPE = f"""
WITH {VALIDATED_FILINGS},
means AS (
    SELECT *, avg(known) OVER (PARTITION BY primary_property_type) AS of_type, avg(known) OVER () AS overall
    FROM (SELECT *, CASE WHEN {_EUI} < 805.4 THEN {_EUI} END AS known FROM firsts))
SELECT src_row, primary_property_type, if(of_type IS NULL, 'overall', 'type') AS basis,
       coalesce(of_type, overall) AS estimated_eui,
       estimated_eui * {number("property_gfa_calculated")} AS estimated_energy_use
FROM means WHERE known IS NULL"""

ADD_FEED_YEAR = f"""
WITH {VALIDATED_FILINGS},
actions AS (
    SELECT src_row, CASE WHEN src_year >= 2019 THEN 'inserted'
                         WHEN ({_recode_type_sql("type_count")}) IS DISTINCT FROM ({_recode_type_sql("earlier_count")}) THEN 'updated'
                         ELSE 'kept' END AS merge_action
    FROM firsts)
SELECT * FROM actions JOIN ({BUILD_CLEAN_PANEL}) USING (src_row)"""

MERGE_LATE_FILINGS = f"""
SELECT src_year, src_row,
       CASE WHEN NOT late THEN 'kept' WHEN bool_and(late) OVER same THEN 'inserted' ELSE 'replaced' END AS merge_action,
       {_FIELDS}
FROM (SELECT *, year(make_timestamp(epoch_us(received_at))) > src_year + 1 AS late FROM filings)
WINDOW same AS (PARTITION BY src_year, property_id) QUALIFY src_row = min(src_row) OVER same"""

SET_REDUCTION_TARGETS = f"""
WITH latest AS (
    SELECT * FROM ({BUILD_CLEAN_PANEL})
    WHERE property_id IS NOT NULL AND year IS NOT NULL AND site_eui > 0 AND property_gfa > 0
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY year DESC, src_row) = 1),
savings AS (
    SELECT property_id, year, primary_property_type, site_eui, target_eui,
           (site_eui - target_eui) * property_gfa AS energy_saving,
           total_ghg_emissions * (site_eui - target_eui) / site_eui AS emission_saving
    FROM (SELECT *, least(site_eui, median(site_eui) OVER (PARTITION BY primary_property_type)) AS target_eui
          FROM latest))
SELECT *, row_number() OVER ranking AS priority,
       sum(energy_saving) OVER ranking / nullif(sum(energy_saving) OVER (), 0) AS cumulative_share
FROM savings WINDOW ranking AS (ORDER BY round(energy_saving, 3) DESC, property_id)"""
