"""DuckDB reference SQL for the exhaustive split search in ``trees``."""

from joulebook.plans.inputs_sql import DESIGN_TERMS, PANEL_SETS, TERM_VALUE

BEST_SINGLE_SPLITS = f"""
WITH {PANEL_SETS}, fitted AS (SELECT 1 AS fit, * FROM train), {DESIGN_TERMS},
sides AS (
    SELECT term AS feature, (x + min(x) OVER above) / 2 AS threshold,
           count(*) OVER up_to AS n_left, count(*) OVER above AS n_right,
           avg(site_eui) OVER up_to AS mean_left, avg(site_eui) OVER above AS mean_right,
           (SELECT count(*) * var_pop(site_eui) FROM train)
               - n_left * var_pop(site_eui) OVER up_to - n_right * var_pop(site_eui) OVER above AS sse_drop
    FROM (SELECT term, {TERM_VALUE} AS x, site_eui FROM fitted JOIN terms USING (fit))
    WINDOW up_to AS (PARTITION BY term ORDER BY x),
           above AS (PARTITION BY term ORDER BY x RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP))
SELECT * FROM sides WHERE n_left >= 7 AND n_right >= 7 AND n_left + n_right >= 20
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(sse_drop, 6) DESC, threshold) = 1"""
