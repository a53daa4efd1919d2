"""DuckDB reference SQL for the queries in ``regression``."""

from joulebook.plans.inputs_sql import (
    IS_COMPLETE,
    ERROR_METRICS,
    LEAST_SQUARES,
    PANEL_SETS,
    TRAINED_REGRESSION,
    each,
    tukey_fences_sql,
    predict_sql,
)

NAIVE_MEAN_MODEL = f"""
WITH {PANEL_SETS}
SELECT row_id, site_eui AS actual, (SELECT avg(site_eui) FROM modelling WHERE set_name = 'train') AS predicted
FROM modelling WHERE set_name = 'test'"""

TYPE_MEAN_MODEL = f"""
WITH {PANEL_SETS}
SELECT row_id, primary_property_type, count(*) FILTER (WHERE set_name = 'train') OVER same AS n_train,
       site_eui AS actual, avg(site_eui) FILTER (WHERE set_name = 'train') OVER same AS predicted
FROM modelling WINDOW same AS (PARTITION BY primary_property_type) QUALIFY set_name = 'test'"""

SCORE_LINE = each(
    "if(count(DISTINCT energy_star_score) > 1, regr_{0}(site_eui, energy_star_score), NULL) AS {0}",
    ["intercept", "slope"],
)
_SCORE_LINE_RMSE = "(SELECT sqrt(avg(pow(intercept + slope * energy_star_score - site_eui, 2))) FROM {0}) AS {0}_rmse"
FIT_SCORE_REGRESSION = f"""
WITH {PANEL_SETS}
SELECT {each("(SELECT count(*) FROM {0}) AS n_{0}", ["train", "test"])}, *, {each(_SCORE_LINE_RMSE, ["train", "test"])}
FROM (SELECT {SCORE_LINE} FROM train)"""

FIT_MULTIPLE_REGRESSION = f"""
WITH {TRAINED_REGRESSION}
SELECT term, term_no, coefficient, coefficient IS NULL AS aliased FROM coefficients
UNION ALL SELECT '(Intercept)', 0, intercept, false FROM intercepts"""

SCORE_WITH_SAVED_REGRESSION = f"""
WITH {TRAINED_REGRESSION}
SELECT row_id, property_id,
       CASE WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
            WHEN primary_property_type IN (SELECT primary_property_type FROM train) THEN 'scored'
            ELSE 'unseen_type' END AS status,
       predicted
FROM energy_panel LEFT JOIN (SELECT row_id, predicted FROM scored) USING (row_id) WHERE year = 2019"""

_FOLDS = """
folded AS (SELECT (row_number() OVER (ORDER BY site_eui, row_id) - 1) % 10 + 1 AS fit, * FROM train),
fitted AS (SELECT unnest(list_filter(range(1, 11), lambda k: k != fit)) AS fit, site_eui AS y, * EXCLUDE (fit)
    FROM folded)"""

_FOLD_REPORT = f"""
errors AS (SELECT CAST(fit AS VARCHAR) AS fold, count(*) AS n_rows, {ERROR_METRICS} FROM held_out GROUP BY fit)
SELECT * FROM errors
UNION ALL SELECT 'mean', (SELECT count(*) FROM train), avg(rmse), avg(mae), avg(rsquared) FROM errors
UNION ALL SELECT 'sd', (SELECT count(*) FROM train), stddev_samp(rmse), stddev_samp(mae), stddev_samp(rsquared)
FROM errors"""

CROSS_VALIDATE_SCORE_REGRESSION = f"""
WITH {PANEL_SETS}, {_FOLDS},
held_out AS (
    SELECT fit, site_eui AS actual, coalesce(intercept + slope * energy_star_score, mean) AS predicted
    FROM folded LEFT JOIN (SELECT fit, {SCORE_LINE}, avg(site_eui) AS mean FROM fitted GROUP BY fit) USING (fit)),
{_FOLD_REPORT}"""

CROSS_VALIDATE_MULTIPLE_REGRESSION = f"""
WITH RECURSIVE {PANEL_SETS}, {_FOLDS}, {LEAST_SQUARES},
held_out AS (SELECT fit, site_eui AS actual, predicted FROM folded JOIN ({predict_sql("folded")}) USING (fit, row_id)),
{_FOLD_REPORT}"""

BACKTEST_BY_YEAR = f"""
WITH RECURSIVE used AS (SELECT year AS fit, * FROM energy_panel WHERE year BETWEEN 2016 AND 2019 AND {IS_COMPLETE}),
fitted AS (SELECT unnest(range(year + 1, 2020)) AS fit, site_eui AS y, * EXCLUDE (fit) FROM used),
{LEAST_SQUARES},
scored AS (SELECT year, site_eui AS actual, predicted FROM used JOIN ({predict_sql("used")}) USING (fit, row_id))
SELECT year, (SELECT count(*) FROM used WHERE used.year < scored.year) AS n_train, count(*) AS n_scored,
       avg(predicted - actual) AS bias, {ERROR_METRICS}
FROM scored WHERE predicted IS NOT NULL GROUP BY year"""

FLAG_SUSPECT_READINGS = f"""
WITH {TRAINED_REGRESSION}
SELECT row_id, property_id, primary_property_type, actual, predicted, residual,
       if(side = 'low', 'reading_too_high', 'reading_too_low') AS verdict
FROM ({tukey_fences_sql("(FROM scored WHERE set_name = 'validation')", "residual", "primary_property_type")})
WHERE side IS NOT NULL"""

FUEL_INTENSITY_MODELS = f"""
WITH RECURSIVE {PANEL_SETS},
fuels AS (
    SELECT unnest(['gas', 'electricity']) AS fit, unnest([natural_gas_use, electricity_use]) / property_gfa AS y, *
    FROM (FROM train UNION ALL FROM test UNION ALL FROM validation) WHERE property_gfa > 0),
fitted AS (SELECT * FROM fuels WHERE set_name = 'train' AND y IS NOT NULL),
{LEAST_SQUARES},
scored AS (
    SELECT fit AS fuel, set_name, y AS actual, predicted
    FROM fuels JOIN ({predict_sql("fuels")}) USING (fit, row_id) WHERE y IS NOT NULL),
wanted(fuel, set_name) AS
   (VALUES ('gas', 'test'), ('gas', 'validation'), ('electricity', 'test'), ('electricity', 'validation'))
SELECT fuel, set_name, (SELECT count(*) FROM fitted WHERE fit = fuel) AS n_train, count(predicted) AS n_scored,
       {ERROR_METRICS}
FROM wanted LEFT JOIN scored USING (fuel, set_name) GROUP BY fuel, set_name"""

FORECAST_EMISSIONS_BY_FUEL = f"""
WITH RECURSIVE {PANEL_SETS},
fuels AS (
    SELECT unnest(['gas', 'electricity']) AS fit, unnest([natural_gas_use, electricity_use]) / property_gfa AS y, *
    FROM (FROM train UNION ALL FROM validation) WHERE property_gfa > 0),
fitted AS (SELECT * FROM fuels WHERE set_name = 'train' AND y IS NOT NULL),
{LEAST_SQUARES},
modelled AS (
    SELECT row_id, {each("max(if(predicted < 0, 0, predicted)) FILTER (fit = '{0}') AS {0}", ["gas", "electricity"])}
    FROM ({predict_sql("fuels")}) GROUP BY row_id),
products AS (
    SELECT sum(g * g) AS gg, sum(g * e) AS ge, sum(e * e) AS ee, sum(g * t) AS gt, sum(e * t) AS et,
           if(gg * ee - ge * ge > 1e-12 * gg * ee, gg * ee - ge * ge, NULL) AS determinant
    FROM (SELECT natural_gas_use AS g, electricity_use AS e, total_ghg_emissions AS t FROM train)
    WHERE g + e + t IS NOT NULL)
SELECT row_id, property_id, gas * property_gfa AS predicted_gas, electricity * property_gfa AS predicted_electricity,
       (SELECT (ee * gt - ge * et) / determinant FROM products) AS gas_factor,
       (SELECT (gg * et - ge * gt) / determinant FROM products) AS electricity_factor,
       predicted_gas * (SELECT (ee * gt - ge * et) / determinant FROM products)
           + predicted_electricity * (SELECT (gg * et - ge * gt) / determinant FROM products) AS predicted_emissions,
       total_ghg_emissions AS reported_emissions
FROM validation LEFT JOIN modelled USING (row_id) WHERE property_gfa > 0"""
