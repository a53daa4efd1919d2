"""Building blocks of the DuckDB statements in the ``*_sql`` modules.

Those statements say what each query returns in the plainest way, with no regard for scale. The tests compare the
queries with them. They read the tables of a data set as views of the same names.
"""

from collections.abc import Iterable

from joulebook.schema import NUMERIC_PREDICTORS, PREDICTORS, WEATHER_COLUMNS


def each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Repeat a piece of SQL once per name, which takes the place of ``{0}``."""
    return separator.join(template.format(name) for name in names)


def number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def cast_sql(text: str, data_type: str) -> str:
    if data_type in ("int", "bigint"):
        return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS {data_type}) END"
    return number(text) if data_type == "double" else text


def pearson_sql(x: str, y: str) -> str:
    both = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {both} > 1 AND count(DISTINCT {y}) {both} > 1 THEN corr({x}, {y}) END"


def tukey_fences_sql(source: str, value: str, keys: str = "1") -> str:
    """The rows of ``source`` with their group's quartiles and fences, and the ``side`` on which they fall outside."""
    return f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
           CASE WHEN {value} < low - 1e-9 THEN 'low' WHEN {value} > high + 1e-9 THEN 'high' END AS side
    FROM (SELECT *, quantile_cont({value}, 0.25) OVER same AS q1, quantile_cont({value}, 0.5) OVER same AS q2,
                 quantile_cont({value}, 0.75) OVER same AS q3
          FROM {source} WINDOW same AS (PARTITION BY {keys}))"""


PREDICTOR_LIST = ", ".join(PREDICTORS)
IS_COMPLETE = each("{0} IS NOT NULL", PREDICTORS, " AND ")
FILING_YEAR = cast_sql("year_ending[1:4]", "int")
SIZE_BAND = """CASE WHEN property_gfa <= 53900 THEN 1 WHEN property_gfa <= 80000 THEN 2
                    WHEN property_gfa <= 135575 THEN 3 WHEN property_gfa > 135575 THEN 4 END"""
RMSE = "sqrt(avg(pow(predicted - actual, 2)))"
_RSQUARED = f"pow({pearson_sql('predicted', 'actual')}, 2)"
ERROR_METRICS = (
    f"{RMSE} AS rmse, avg(abs(predicted - actual)) AS mae, {_RSQUARED} AS rsquared"
)

WEATHER_BY_YEAR = f"""
weather AS (
    SELECT year, count(*) AS n_station_rows, {each("CASE WHEN count({0}) = count(*) THEN avg({0}) END AS {0}", WEATHER_COLUMNS)}
    FROM station_weather GROUP BY year)"""

PANEL_SETS = f"""
modelling AS (
    SELECT *, CASE WHEN row_id IN (SELECT row_id FROM holdout_index) THEN 'test' ELSE 'train' END AS set_name
    FROM energy_panel WHERE year BETWEEN 2016 AND 2018),
train AS (SELECT * FROM modelling WHERE set_name = 'train' AND {IS_COMPLETE}),
test AS (SELECT * FROM modelling WHERE set_name = 'test' AND {IS_COMPLETE}),
validation AS (SELECT *, 'validation' AS set_name FROM energy_panel WHERE year = 2019 AND {IS_COMPLETE})"""

# From ``fitted(fit, row_id, y, <predictors>)``: the design columns of each fit.
DESIGN_TERMS = f"""
terms AS (
    SELECT fit, term, CAST(row_number() OVER (PARTITION BY fit ORDER BY place, term) AS INT) AS term_no
    FROM (SELECT DISTINCT fit, unnest({list(NUMERIC_PREDICTORS)}) AS term,
                 unnest({[PREDICTORS.index(name) for name in NUMERIC_PREDICTORS]}) AS place
          FROM fitted
          UNION
          SELECT fit, 'primary_property_type' || primary_property_type, 1 FROM fitted
          QUALIFY primary_property_type > min(primary_property_type) OVER (PARTITION BY fit)))"""

TERM_VALUE = f"""CASE term {each("WHEN '{0}' THEN CAST({0} AS DOUBLE)", NUMERIC_PREDICTORS, " ")}
                 ELSE CAST(term = 'primary_property_type' || primary_property_type AS DOUBLE) END"""

# Least squares by Gauss-Jordan elimination of the centred normal equations, in which column 0 is the label.
LEAST_SQUARES = f"""
{DESIGN_TERMS},
centred AS (
    SELECT *, CASE WHEN min(x) OVER same < max(x) OVER same THEN x - avg(x) OVER same ELSE 0 END AS deviation
    FROM (SELECT fit, row_id, term_no, {TERM_VALUE} AS x FROM fitted JOIN terms USING (fit)
          UNION ALL SELECT fit, row_id, 0, y FROM fitted)
    WINDOW same AS (PARTITION BY fit, term_no)),
means AS (SELECT fit, term_no, avg(x) AS mean FROM centred GROUP BY ALL),
eliminated(step, fit, i, j, original, s, kept) AS (
    SELECT 1, fit, a.term_no, b.term_no, sum(a.deviation * b.deviation), sum(a.deviation * b.deviation), false
    FROM centred a JOIN centred b USING (fit, row_id) GROUP BY fit, a.term_no, b.term_no
    UNION ALL
    SELECT step + 1, fit, i, j, original,
           CASE WHEN lead IS NULL THEN s WHEN i = step THEN s / lead ELSE s - in_column * in_row / lead END,
           kept OR (i = step AND lead IS NOT NULL)
    FROM (SELECT *,
                 max(s) FILTER (WHERE i = step AND j = step AND s > 0 AND s >= 1e-9 * original)
                     OVER (PARTITION BY fit) AS lead,
                 max(s) FILTER (WHERE i = step) OVER (PARTITION BY fit, j) AS in_row,
                 max(s) FILTER (WHERE j = step) OVER (PARTITION BY fit, i) AS in_column
          FROM eliminated)
    WHERE step <= (SELECT max(term_no) FROM terms)),
coefficients AS (
    SELECT fit, term, term_no, CASE WHEN kept THEN s END AS coefficient
    FROM terms JOIN (SELECT *, i AS term_no FROM eliminated) USING (fit, term_no)
    WHERE j = 0 AND step > (SELECT max(term_no) FROM terms)),
intercepts AS (
    SELECT fit, sum(CASE WHEN term_no = 0 THEN mean ELSE -mean * coefficient END) AS intercept
    FROM means LEFT JOIN coefficients USING (fit, term_no) GROUP BY fit)"""


def predict_sql(source: str) -> str:
    """The ``predicted`` value of each ``fit`` and ``row_id`` in ``source``, given ``LEAST_SQUARES``."""
    return f"""
    SELECT fit, row_id, min(intercept) + coalesce(sum(coefficient * {TERM_VALUE} ORDER BY term_no), 0) AS predicted
    FROM {source} LEFT JOIN intercepts USING (fit) LEFT JOIN coefficients USING (fit) GROUP BY fit, row_id"""


TRAINED_REGRESSION = f"""
RECURSIVE {PANEL_SETS},
fitted AS (SELECT 1 AS fit, site_eui AS y, * FROM train),
{LEAST_SQUARES},
unseen AS (SELECT 1 AS fit, * FROM test UNION ALL SELECT 1, * FROM validation),
scored AS (
    SELECT *, site_eui AS actual, predicted - site_eui AS residual
    FROM unseen JOIN ({predict_sql("unseen")}) USING (fit, row_id))"""
