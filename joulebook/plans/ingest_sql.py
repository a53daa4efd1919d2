"""DuckDB reference SQL for the queries in ``ingest``."""

from joulebook.plans.inputs_sql import each, number, cast_sql
from joulebook.schema import FEED_FIELDS, PANEL_COLUMNS

PARSED_FETCHES = f"""
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN
                   CASE WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
                        THEN json_extract(body, '$[*]') END END AS objects
    FROM feed_pages),
fetches AS (
    SELECT *, max(fetch_id) FILTER (WHERE objects IS NOT NULL) OVER (PARTITION BY src_year, page_no) AS used_id
    FROM parsed),
objects AS (
    SELECT src_year, page_no, CAST(generate_subscripts(objects, 1) AS INT) AS record_no, fetch_id,
           fetch_id = used_id AS used, unnest(objects) AS record
    FROM fetches),
records AS (SELECT * EXCLUDE (record), {each("record ->> '{0}' AS {0}", FEED_FIELDS)} FROM objects)"""

READ_FEED_PAGES = (
    f"WITH {PARSED_FETCHES} SELECT * EXCLUDE (used) FROM records WHERE used"
)

FEED_FETCH_STATUS = f"""
WITH {PARSED_FETCHES}
SELECT fetch_id, src_year, page_no,
       CASE WHEN objects IS NULL THEN 'unreadable' WHEN fetch_id = used_id THEN 'used' ELSE 'superseded' END AS status,
       CAST(len(objects) AS INT) AS n_records, used_id IS NULL AS page_lost
FROM fetches"""

FEED_FIELD_COVERAGE = f"""
WITH {PARSED_FETCHES},
fields AS (SELECT DISTINCT src_year, unnest(json_keys(record) || {list(FEED_FIELDS)}) AS field_name
    FROM objects WHERE used)
SELECT src_year, field_name, list_contains({list(FEED_FIELDS)}, field_name) AS is_needed, count(*) AS n_records,
       count(*) FILTER (WHERE list_contains(json_keys(record), field_name)) AS n_present,
       count(record ->> ('/' || field_name)) AS n_filled,
       count(*) FILTER (WHERE (record ->> ('/' || field_name)) = 'Not Available') AS n_not_available
FROM fields JOIN objects USING (src_year) WHERE used GROUP BY src_year, field_name"""

CSV_RECORDS = r"""
lines AS (SELECT file_id, unnest(regexp_extract_all(csv_text, '(?:[^"\n]|"[^"]*")+')[2:]) AS line FROM panel_files),
csv_records AS (
    SELECT file_id, list_transform(
               regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:[^",]|"[^"]*")*),', 1),
               lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, 'NA')) AS fields
    FROM lines WHERE len(fields) = 23)"""

_TYPED_FIELDS = ", ".join(
    f"{cast_sql(f'fields[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(PANEL_COLUMNS.items(), 1)
)
READ_PANEL_CSV = f"WITH {CSV_RECORDS} SELECT file_id, {_TYPED_FIELDS} FROM csv_records"

INFER_CSV_TYPES = f"""
WITH {CSV_RECORDS},
cells AS (SELECT generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell FROM csv_records),
kinds AS (
    SELECT column_no, CASE WHEN coalesce(cell, '') = '' THEN 'missing'
                           WHEN {cast_sql("cell", "bigint")} IS NOT NULL THEN 'integer'
                           WHEN {number("cell")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind
    FROM cells)
SELECT CAST(column_no AS INT) AS column_no, {list(PANEL_COLUMNS)}[column_no] AS column_name,
       CASE WHEN bool_or(kind = 'text') OR coalesce(bool_and(kind = 'missing'), true) THEN 'string'
            WHEN bool_or(kind = 'decimal') THEN 'double' ELSE 'bigint' END AS inferred_type,
       {each("count(*) FILTER (WHERE kind = '{0}') AS n_{0}", ["missing", "integer", "decimal", "text"])}
FROM range(1, 24) AS places(column_no) LEFT JOIN kinds USING (column_no) GROUP BY column_no"""

_TEXT_COLUMNS = [
    name for name, data_type in PANEL_COLUMNS.items() if data_type == "string"
]
EXPORT_PANEL_CSV = f"""SELECT * REPLACE ({each("nullif({0}, 'NA') AS {0}", _TEXT_COLUMNS)}) FROM energy_panel"""

HAND_OFF_ONE_CSV = f"""
SELECT row_number() OVER (ORDER BY row_id) AS record_no, * EXCLUDE (row_id) FROM ({EXPORT_PANEL_CSV})"""
