"""DuckDB reference SQL for the queries in ``exploration``."""

from joulebook.plans.ingest_sql import READ_PANEL_CSV
from joulebook.plans.inputs_sql import SIZE_BAND, each, tukey_fences_sql, pearson_sql
from joulebook.schema import (
    EUI_COL,
    MODEL_COLUMNS,
    NUMERIC_PREDICTORS,
    PANEL_COLUMNS,
    REPORTING_YEARS,
)

_NUMERIC_COLUMNS = [*NUMERIC_PREDICTORS, EUI_COL]


def _modelling_ctes(source: str = "energy_panel") -> str:
    unpivot_template = "SELECT row_id, site_eui, '{0}' AS column_name, CAST({0} AS DOUBLE) AS x FROM used"
    return f"""
    used AS (SELECT * FROM {source} WHERE year BETWEEN 2016 AND 2018),
    names AS (SELECT unnest({_NUMERIC_COLUMNS}) AS column_name),
    cells AS ({each(unpivot_template, _NUMERIC_COLUMNS, " UNION ALL ")})"""


_SUMMARY = """
SELECT column_name, count(x) AS n_values, count(row_id) - count(x) AS n_null, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, avg(x) AS mean_value,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name"""

_CORRELATIONS = f"""
SELECT column_name AS feature, {pearson_sql("x", "site_eui")} AS r FROM cells
GROUP BY column_name HAVING count(x + site_eui) = count(*) AND r IS NOT NULL"""

EXPLORE_SAVED_PANEL = f"""
WITH {_modelling_ctes(f"(SELECT row_number() OVER () AS row_id, * FROM ({READ_PANEL_CSV}))")},
grouped AS (
    SELECT 'type' AS section, primary_property_type AS item, site_eui FROM used
    UNION ALL SELECT 'size', CAST({SIZE_BAND} AS VARCHAR), site_eui FROM used)
SELECT 'summary' AS section, column_name AS item,
       unnest(['min', 'q1', 'median', 'mean', 'q3', 'max', 'nulls']) AS statistic,
       unnest([min_value, q1, median_value, mean_value, q3, max_value, n_null]) AS amount
FROM ({_SUMMARY}) WHERE column_name IN ('site_eui', 'property_gfa')
UNION ALL
SELECT section, item, unnest(['rows', 'mean_eui']),
       unnest([count(*), if(count(site_eui) = count(*), avg(site_eui), NULL)])
FROM grouped GROUP BY section, item
UNION ALL
SELECT 'correlation', feature, 'r', r FROM ({_CORRELATIONS})"""

EUI_BY_YEAR_WIDE = f"""
SELECT property_id, count(*) AS n_rows, {each("max(site_eui) FILTER (WHERE year = {0}) AS eui_{0}", REPORTING_YEARS)}
FROM energy_panel WHERE year BETWEEN 2016 AND 2019 GROUP BY property_id"""

TOP_EUI_WITH_TIES = """
SELECT row_id, property_id, year, primary_property_type, site_eui,
       CAST(rank() OVER (ORDER BY site_eui DESC) AS INT) AS eui_rank
FROM energy_panel QUALIFY eui_rank <= 20"""

EUI_CHANGE_FROM_FIRST_YEAR = """
SELECT row_id, property_id, year, site_eui, first_value(year) OVER history AS baseline_year,
       first_value(site_eui) OVER history AS baseline_eui,
       (site_eui - baseline_eui) / nullif(baseline_eui, 0) AS eui_change
FROM energy_panel WHERE property_id IS NOT NULL AND year IS NOT NULL
WINDOW history AS (PARTITION BY property_id ORDER BY year, row_id)"""

REPORTING_CONTINUITY = """
WITH yearly AS (
    SELECT property_id, year, max(site_eui) AS eui FROM energy_panel
    WHERE property_id IS NOT NULL AND year BETWEEN 2016 AND 2019 GROUP BY ALL),
steps AS (
    SELECT * FROM (SELECT property_id, year + 1 AS year, eui AS earlier FROM yearly)
    FULL JOIN yearly USING (property_id, year))
SELECT year, count(eui) - count(eui - earlier) AS n_joined, count(eui - earlier) AS n_stayed,
       count(earlier) - n_stayed AS n_left, avg(eui) - avg(earlier) AS overall_change,
       avg(eui - earlier) AS like_for_like_change
FROM (SELECT DISTINCT unnest([2017, 2018, 2019]) AS year FROM yearly) LEFT JOIN steps USING (year) GROUP BY year"""

PEER_PERCENTILES = """
SELECT row_id, property_id, year, primary_property_type, site_eui, count(*) OVER peers AS n_peers,
       50 * (rank() OVER rising - 1 + count(*) OVER rising) / n_peers AS percentile
FROM energy_panel WINDOW peers AS (PARTITION BY primary_property_type, year), rising AS (peers ORDER BY site_eui)"""

_EXAMPLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, CAST(row_number() OVER (ORDER BY row_id) AS INT) AS example_no,
               {position} AS column_no, '{PANEL_COLUMNS[name]}' AS data_type, count(*) OVER () AS n_rows,
               n_rows - count({name}) OVER () AS n_null,
               CAST({name if name in _NUMERIC_COLUMNS else "NULL"} AS DOUBLE) AS example_number,
               CAST({"NULL" if name in _NUMERIC_COLUMNS else name} AS VARCHAR) AS example_text
        FROM used"""
    for position, name in enumerate(MODEL_COLUMNS, 1)
)
MODEL_FRAME_GLIMPSE = (
    f"WITH {_modelling_ctes()} SELECT * FROM ({_EXAMPLES}) WHERE example_no <= 5"
)

NUMERIC_SUMMARY = f"WITH {_modelling_ctes()} {_SUMMARY}"

_PROFILE = "count(*) AS n_rows, avg(site_eui) AS mean_eui, round_even(avg(site_eui), 1) AS mean_eui_rounded"
SIZE_BAND_PROFILE = f"WITH {_modelling_ctes()} SELECT {SIZE_BAND} AS size_band, {_PROFILE} FROM used GROUP BY size_band"

SIZE_QUARTILE_PROFILE = f"""
WITH {_modelling_ctes()},
banded AS (
    SELECT site_eui, cuts, 1 + {each("CAST(cuts[{0}] < property_gfa AS INT)", [1, 2, 3], " + ")} AS size_quartile
    FROM (SELECT *, (SELECT quantile_cont(property_gfa, [0.25, 0.5, 0.75]) FROM used) AS cuts FROM used))
SELECT size_quartile, min(cuts[size_quartile]) AS upper_cut, {_PROFILE} FROM banded GROUP BY size_quartile"""

CORRELATION_MATRIX = f"""
WITH {_modelling_ctes()},
pairs AS (
    SELECT row_id, a.column_name AS feature_a, b.column_name AS feature_b, a.x, b.x AS y
    FROM cells a JOIN cells b USING (row_id))
SELECT feature_a, feature_b, count(x + y) AS n_pairs, if(n_pairs = count(row_id), {pearson_sql("x", "y")}, NULL) AS r,
       {pearson_sql("x", "y")} AS r_pairwise
FROM (SELECT column_name AS feature_a, unnest({_NUMERIC_COLUMNS}) AS feature_b FROM names)
LEFT JOIN pairs USING (feature_a, feature_b) GROUP BY feature_a, feature_b"""

TARGET_CORRELATION_RANK = f"""
WITH {_modelling_ctes()}
SELECT *, CAST(row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature) AS INT) AS feature_rank
FROM ({_CORRELATIONS})"""

_EUI_WITH_FENCES = tukey_fences_sql("used", "site_eui", "primary_property_type")
TYPE_BOXPLOTS = f"""
WITH {_modelling_ctes()}
SELECT primary_property_type, count(*) AS n_rows, q1, q2 AS median_eui, q3,
       min(site_eui) FILTER (WHERE side IS NULL) AS whisker_low,
       max(site_eui) FILTER (WHERE side IS NULL) AS whisker_high,
       count(side) AS n_outliers,
       CAST(row_number() OVER (ORDER BY round(q2, 9), primary_property_type) AS INT) AS median_rank
FROM ({_EUI_WITH_FENCES}) GROUP BY primary_property_type, q1, q2, q3"""

TYPE_BOXPLOT_OUTLIERS = f"""
WITH {_modelling_ctes()}
SELECT row_id, property_id, year, primary_property_type, site_eui, side, if(side = 'low', low, high) AS fence
FROM ({_EUI_WITH_FENCES}) WHERE side IS NOT NULL"""
