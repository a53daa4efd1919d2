"""DuckDB reference SQL for the queries in ``weather``."""

from joulebook.plans.inputs_sql import FILING_YEAR, WEATHER_BY_YEAR, each
from joulebook.schema import WEATHER_COLUMNS

ATTACH_YEARLY_WEATHER = f"""
WITH {WEATHER_BY_YEAR}
SELECT src_row, year, coalesce(n_station_rows, 0) AS n_station_rows, {", ".join(WEATHER_COLUMNS)}
FROM (SELECT src_row, {FILING_YEAR} AS year FROM filings) LEFT JOIN weather USING (year)"""

ANNUAL_DEGREE_DAYS = """
WITH days AS (
    SELECT *, (max_temp + min_temp) / 2 AS mean FROM daily_weather
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY reading_id DESC) = 1)
SELECT station_id, CAST(year(obs_date) AS INT) AS year, count(*) AS n_days,
       sum(greatest(mean - 65, 0)) AS cdd, sum(greatest(65 - mean, 0)) AS hdd,
       avg(max_temp) AS mean_max_temp, avg(min_temp) AS mean_min_temp
FROM days WHERE mean IS NOT NULL GROUP BY ALL"""

REGIONAL_WEATHER = f"""
SELECT year, count(*) AS n_station_rows, {each("avg({0}) AS {0}", WEATHER_COLUMNS)}
FROM ({ANNUAL_DEGREE_DAYS}) WHERE n_days >= 330 GROUP BY year"""

ATTACH_LOCAL_WEATHER = f"""
WITH places AS (SELECT station_id, arg_max_null(postcode, reading_id) AS postcode FROM daily_weather GROUP BY ALL),
covered AS (SELECT * FROM ({ANNUAL_DEGREE_DAYS}) JOIN places USING (station_id) WHERE n_days >= 330)
SELECT row_id, p.year, p.postcode, count(station_id) AS n_stations,
       {each("if(n_stations > 0, avg(c.{0}), min(p.{0})) AS {0}", WEATHER_COLUMNS)}
FROM energy_panel p LEFT JOIN covered c ON c.year = p.year AND c.postcode = p.postcode[1:5]
GROUP BY row_id, p.year, p.postcode"""
