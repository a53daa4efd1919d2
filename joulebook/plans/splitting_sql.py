"""DuckDB reference SQL for the queries in ``splitting`` that do not use random sampling."""

from joulebook.plans.inputs_sql import (
    IS_COMPLETE,
    DESIGN_TERMS,
    PANEL_SETS,
    PREDICTOR_LIST,
    TERM_VALUE,
    each,
)

TEMPORAL_HOLDOUT = f"""
SELECT row_id, if(year = 2019, 'validation', 'modelling') AS set_name, property_id, {PREDICTOR_LIST}, site_eui
FROM energy_panel WHERE year BETWEEN 2016 AND 2019"""

APPLY_HOLDOUT_INDEX = f"WITH {PANEL_SETS} SELECT row_id, set_name, {PREDICTOR_LIST}, site_eui FROM modelling"

SPLIT_TYPE_COVERAGE = f"""
WITH {PANEL_SETS}
SELECT primary_property_type,
       {each("count(*) FILTER (WHERE row_id IN (SELECT row_id FROM {0})) AS n_{0}", ["train", "test", "validation"])},
       count(*) FILTER (WHERE NOT ({IS_COMPLETE})) AS n_incomplete,
       n_train = 0 AND n_test + n_validation > 0 AS unseen_in_training
FROM energy_panel WHERE year BETWEEN 2016 AND 2019 GROUP BY primary_property_type"""

# The placeholder row with a NULL type keeps the numeric columns in the design matrix when the training set is empty.
DESIGN_MATRIX = f"""
WITH {PANEL_SETS}, fitted AS (SELECT 1 AS fit, primary_property_type FROM train UNION SELECT 1, NULL), {DESIGN_TERMS}
SELECT row_id, term_no AS column_no, term AS column_name, set_name, {TERM_VALUE} AS amount
FROM (SELECT 1 AS fit, * FROM (FROM train UNION ALL FROM test UNION ALL FROM validation)) JOIN terms USING (fit)
WHERE amount != 0"""
