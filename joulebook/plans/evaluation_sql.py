"""What the queries of ``evaluation`` return, stated for DuckDB."""

from joulebook.plans.inputs_sql import (
    ERROR_METRICS,
    RMSE,
    TRAINED_REGRESSION,
    tukey_fences_sql,
)
from joulebook.plans.regression_sql import SCORE_LINE

_BASELINE_MODEL_CTES = f"""
{TRAINED_REGRESSION},
line AS (SELECT 1 AS fit, {SCORE_LINE}, avg(site_eui) AS overall FROM train),
type_means AS (SELECT primary_property_type, avg(site_eui) AS of_type FROM train GROUP BY ALL),
predictions AS (
    SELECT row_id, set_name, primary_property_type, actual, unnest([1, 2, 3, 4]) AS model_no,
           unnest(['Naive Model', 'Property Type Averages', 'Linear Regression', 'Multiple Linear Regression'])
              AS model,
           unnest([overall, of_type, coalesce(intercept + slope * energy_star_score, overall), predicted]) AS predicted
    FROM scored JOIN line USING (fit) LEFT JOIN type_means USING (primary_property_type)),
residuals AS (
    SELECT row_id, model, model_no, actual, predicted, predicted - actual AS residual
    FROM predictions WHERE set_name = 'test')"""
_IN_CHART_RANGE = "actual BETWEEN 0 AND 700 AND predicted BETWEEN 0 AND 700"

RESIDUAL_TABLE = f"WITH {_BASELINE_MODEL_CTES} SELECT * FROM residuals"

BASELINE_LEADERBOARD = f"""
WITH {_BASELINE_MODEL_CTES},
errors AS (
    SELECT set_name, model_no, count(predicted) AS n_scored, {ERROR_METRICS}
    FROM (SELECT model_no, unnest(['test', 'validation']) AS set_name FROM range(1, 5) AS models(model_no))
    LEFT JOIN predictions USING (set_name, model_no) GROUP BY set_name, model_no),
board AS (
    SELECT *, (SELECT rmse FROM errors WHERE set_name = 'test' AND model_no = 1) AS naive FROM errors
    WHERE set_name = 'test'
       OR model_no = (SELECT model_no FROM errors WHERE set_name = 'test' ORDER BY rmse, model_no LIMIT 1))
SELECT if(set_name = 'test', 'Method #' || model_no, 'Validation') AS method,
       ['Naive Model', 'Property Type EUI Averages', 'LR - ENERGY STAR Score', 'Multiple Linear Regression'][model_no]
          AS model,
       n_scored, rsquared, mae, rmse, (rmse - naive) / nullif(naive, 0) AS rmse_change,
       replace(printf('%.1f%%', round_even(100 * rmse_change, 1)), '-0.0%', '0.0%') AS rmse_improvement
FROM board"""

VALIDATION_RMSE_BY_TYPE = f"""
WITH {_BASELINE_MODEL_CTES}
SELECT model, primary_property_type, count(*) AS n_rows, count(predicted) AS n_scored, {RMSE} AS rmse,
       round_even(rmse, 2) AS rmse_rounded,
       CAST(row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, primary_property_type) AS INT) AS type_rank
FROM predictions WHERE set_name = 'validation' GROUP BY model, primary_property_type"""

_RESIDUALS_WITH_FENCES = tukey_fences_sql(
    "(FROM residuals WHERE residual IS NOT NULL)", "residual", "model"
)
RESIDUAL_BOXPLOTS = f"""
WITH {_BASELINE_MODEL_CTES}
SELECT model, model_no, count(*) AS n_rows, q1, q2 AS median_residual, q3,
       min(residual) FILTER (WHERE side IS NULL) AS whisker_low,
       max(residual) FILTER (WHERE side IS NULL) AS whisker_high,
       count(*) FILTER (WHERE side = 'low') AS n_below, count(*) FILTER (WHERE side = 'high') AS n_above
FROM ({_RESIDUALS_WITH_FENCES}) GROUP BY model, model_no, q1, q2, q3"""

RESIDUAL_OUTLIERS = f"""
WITH {_BASELINE_MODEL_CTES} SELECT row_id, model, actual, predicted, residual, side FROM ({_RESIDUALS_WITH_FENCES}) WHERE side IS NOT NULL"""

ACTUAL_VS_PREDICTED = f"""
WITH {_BASELINE_MODEL_CTES} SELECT * EXCLUDE (residual), abs(residual) AS abs_residual FROM residuals WHERE {_IN_CHART_RANGE}"""

PREDICTION_TREND_CURVE = f"""
WITH {_BASELINE_MODEL_CTES},
pairs AS (SELECT * FROM residuals WHERE {_IN_CHART_RANGE}),
grid AS (
    SELECT model, CAST(point_no AS INT) AS point_no, n_pairs, low + (high - low) * (point_no - 1) / 79 AS x
    FROM (SELECT model, count(*) AS n_pairs, min(actual) AS low, max(actual) AS high, unnest(range(1, 81)) AS point_no
          FROM pairs GROUP BY model HAVING n_pairs >= 10)),
distances AS (
    SELECT *, abs(actual - x) AS d, row_number() OVER (PARTITION BY model, point_no ORDER BY abs(actual - x)) AS place
    FROM pairs JOIN grid USING (model)),
weighted AS (
    SELECT *, if(d < h, pow(1 - pow(d / h, 3), 3), 0) AS w
    FROM (SELECT *, max(d) FILTER (WHERE place = floor(0.75 * n_pairs)) OVER (PARTITION BY model, point_no) AS h
          FROM distances)),
around AS (
    SELECT *, sum(w * actual) OVER point / sum(w) OVER point AS mean_x,
           sum(w * predicted) OVER point / sum(w) OVER point AS mean_y
    FROM weighted WINDOW point AS (PARTITION BY model, point_no))
SELECT model, point_no, n_pairs, x,
       CASE WHEN min(actual) FILTER (WHERE w > 0) < max(actual) FILTER (WHERE w > 0)
            THEN min(mean_y) + (x - min(mean_x)) * sum(w * (actual - mean_x) * (predicted - mean_y))
                                                 / sum(w * pow(actual - mean_x, 2)) END AS smoothed
FROM around GROUP BY model, point_no, n_pairs, x"""

# The query bins its values first, so it agrees with this only to a small share of the peak.
UNBINNED_DENSITIES = f"""
WITH {TRAINED_REGRESSION},
observed AS (
    SELECT unnest(['actual', 'predicted']) AS series, unnest([actual, predicted]) AS v
    FROM scored WHERE set_name = 'validation' AND {_IN_CHART_RANGE}),
spreads AS (
    SELECT series, count(*) AS n_pairs, stddev_samp(v) AS s, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
           unnest(range(1, 513)) AS point_no
    FROM observed GROUP BY series HAVING min(v) < max(v)),
grid AS (
    SELECT series, CAST(point_no AS INT) AS point_no, n_pairs, 700 * (point_no - 1) / 511 AS x,
           0.9 * if(iqr = 0, s, least(s, iqr / 1.34)) * pow(n_pairs, -0.2) AS bandwidth
    FROM spreads)
SELECT grid.*, avg(exp(-pow((x - v) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM grid JOIN observed USING (series) GROUP BY ALL"""
