"""Test data builders. All rows, names and corrupted text are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from joulebook.models.training import TASK_ROWS_SETTING
from joulebook.schema import (
    ARRIVAL_TIME_COLUMNS,
    FEED_FIELDS,
    MODEL_COLUMNS,
    NUMERIC_FEED_FIELDS,
    PANEL_COLUMNS,
    PREDICTORS,
    TABLE_SCHEMAS,
    PROPERTY_TYPE_COL,
    WEATHER_COLUMNS,
)

FRENCH_PROPERTY_TYPE = "Immeuble à logements multiples"
YEARLY_WEATHER = {
    2016: (1500.0, 4100.0, 64.8, 49.6),
    2017: (1290.5, 4220.0, 63.6, 49.2),
    2018: (1450.0, 4670.5, 62.6, 48.7),
    2019: (1300.0, 4640.0, 62.4, 47.9),
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_NUMBERS = [
    None,
    "Not Available",
    "not available",
    "",
    "NaN",
    "1,240.5",
    " 12 ",
    "-3",
    "1e2",
    "1e999",
    "7d",
    "9000",
]
_EDGE_CASE_TEXTS = [
    'The "Annex", rear',
    "two\nlines",
    "back\\slash\\",
    " padded ",
    "",
    "NA",
    "Café\t№ 5",
    None,
]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = TABLE_SCHEMAS[name] | (
        {ARRIVAL_TIME_COLUMNS[name]: "timestamp"}
        if name in ARRIVAL_TIME_COLUMNS
        else {}
    )
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_table_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table in a dataset directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset with each table split across two files and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, [])[::2])
        append_table_file(data_dir, name, tables.get(name, [])[1::2])
    return str(data_dir)


def make_filing(src_row: int, src_year: int = 2017, **overrides) -> dict:
    """Build a filing that passes every validation rule by default, then apply ``overrides``."""
    return {
        "src_row": src_row,
        "src_year": src_year,
        "property_id": str(src_row),
        "property_name": f"Property {src_row}",
        "building_identification": "1001;1002",
        "year_ending": f"{src_year}-12-31T00:00:00.000",
        "borough": "NORTH SIDE",
        "city": "lake city",
        "postcode": "01234",
        "primary_property_type": "Office",
        "year_built": "1950",
        "number_of_buildings": "1",
        "energy_star_score": "60",
        "site_eui_kbtu_ft": "80.5",
        "site_energy_use_kbtu": "4025000",
        "natural_gas_use_kbtu": "2000000",
        "electricity_use_grid_purchase": "2025000",
        "total_ghg_emissions_metric": "310.2",
        "property_gfa_calculated": "50000",
        "parking_gross_floor_area": "Not Available",
        "leed_us_project_id": "Not Available",
        "default_values": "No",
        "temporary_values": "No",
        "received_at": datetime(src_year + 1, 5, 1, tzinfo=UTC),
    } | overrides


def make_station_rows() -> list[dict]:
    return [
        {"year": year, "station": station}
        | {
            name: value + offset
            for name, value in zip(WEATHER_COLUMNS, values, strict=True)
        }
        for year, values in YEARLY_WEATHER.items()
        for station, offset in (("Harbour", -1.0), ("Airfield", 1.0))
    ]


def make_panel_rows(count: int, seed: int = 1) -> list[dict]:
    """Generate complete panel rows whose EUI depends on the interaction of property type and score, plus noise."""
    rng = random.Random(seed)
    intensity_by_type = {
        "Multifamily Housing": 1.0,
        "Office": 1.5,
        "Hotel": 2.2,
        "Éco-Lab's (R&D)": 3.0,
    }
    rows = []
    for row_id in range(1, count + 1):
        year = rng.choice(list(YEARLY_WEATHER))
        score = rng.randint(1, 100)
        (property_type,) = rng.choices(list(intensity_by_type), [10, 5, 3, 1])
        eui = round(
            20 + intensity_by_type[property_type] * (110 - score) + rng.gauss(0, 8), 1
        )
        area = rng.randint(200, 2000) * 100.0
        rows.append(
            {
                "row_id": row_id,
                "property_id": rng.randint(1, count // 3 + 1),
                "property_name": f"Property {row_id}",
                "year": year,
                "postcode": rng.choice(["01234", "01234-77", "04321", "09999"]),
                "primary_property_type": property_type,
                "year_built": rng.randint(1900, 2015),
                "number_of_buildings": rng.choice([1, 1, 1, 2, 5]),
                "energy_star_score": score,
                "site_eui": eui,
                "natural_gas_use": eui * area * rng.uniform(0.3, 0.6),
                "electricity_use": eui * area * rng.uniform(0.3, 0.4),
                "total_ghg_emissions": eui * area * (4 + row_id % 7 / 10) * 1e-5,
                "property_gfa": area,
                "parking_gfa": rng.choice([0.0, 0.0, 0.0, 2500.0, 8000.0]),
                "leed_project": int(rng.random() < 0.1),
            }
            | dict(zip(WEATHER_COLUMNS, YEARLY_WEATHER[year], strict=True))
        )
    return rows


def make_large_panel_df(
    spark: SparkSession, count: int, **expressions: str
) -> DataFrame:
    """Generate panel rows with constant values, except for columns given as SQL expressions over ``id``."""
    defaults = {
        name: repr(make_panel_rows(1)[0][name]) + "D" * (name != PROPERTY_TYPE_COL)
        for name in MODEL_COLUMNS
    }
    columns = (f"{sql} AS {name}" for name, sql in (defaults | expressions).items())
    return spark.range(count).selectExpr("id AS row_id", *columns)


def with_settings(spark: SparkSession, settings: dict) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def with_task_row_limit(spark: SparkSession, max_rows: int) -> SparkSession:
    """Return a new session that limits each tree-training task to ``max_rows`` rows."""
    return with_settings(spark, {TASK_ROWS_SETTING: max_rows})


def make_filings_from_panel(rows: list[dict]) -> list[dict]:
    """Build one valid filing per panel row, using its row ID as both ``src_row`` and ``property_id``."""
    field_mapping = {
        field: name
        for field, name in FEED_FIELDS.items()
        if name in MODEL_COLUMNS and name != "leed_project"
    }
    return [
        make_filing(
            row["row_id"],
            row["year"],
            **{field: str(row[name]) for field, name in field_mapping.items()},
        )
        for row in rows
    ]


def get_design_columns(rows: list[dict]) -> list[str]:
    """Return the ordered design matrix column names for the given panel rows."""
    indicators = [
        PROPERTY_TYPE_COL + name
        for name in sorted({row[PROPERTY_TYPE_COL] for row in rows})[1:]
    ]
    return [
        name
        for predictor in PREDICTORS
        for name in (indicators if predictor == PROPERTY_TYPE_COL else [predictor])
    ]


def build_design_matrix(rows: list[dict], columns: list[str]) -> np.ndarray:
    """Build a design matrix with the given columns from panel rows."""
    return np.array(
        [
            [
                row.get(name, name == PROPERTY_TYPE_COL + row[PROPERTY_TYPE_COL])
                for name in columns
            ]
            for row in rows
        ],
        dtype=float,
    )


def make_dirty_filings(count: int = 400) -> list[dict]:
    """Generate shuffled filings with invalid values, nulls, duplicates and late arrivals. One hot key has a third of them."""
    rng = random.Random(2)
    property_types = ["Office"] * 8 + [
        FRENCH_PROPERTY_TYPE,
        FRENCH_PROPERTY_TYPE,
        None,
        None,
        "office ",
        "Hotel",
    ]
    rows = []
    for src_row in range(1, count + 1):
        year = rng.choice(list(YEARLY_WEATHER))
        row = make_filing(
            src_row,
            year,
            property_id=(
                "7"
                if src_row % 3 == 0
                else rng.choice([None, "x1", " 8", *map(str, range(150))])
            ),
            property_name=rng.choice(_EDGE_CASE_TEXTS),
            city=rng.choice(
                ["PORT-ROYAL", "pedlar's wend", " évrane  bay", "st. orvane", "", None]
            ),
            primary_property_type=rng.choice([*property_types, f"One-off {src_row}"]),
            site_eui_kbtu_ft=rng.choice(
                [f"{rng.uniform(20, 200):.1f}"] * 8 + ["805.3", "805.4", "9000", "0"]
            ),
            received_at=datetime(year + 2, 1, 1, tzinfo=UTC)
            + timedelta(hours=rng.choice([-4000, -3, -3, 0, 3])),
        )
        for field in (*NUMERIC_FEED_FIELDS, "leed_us_project_id", "year_ending"):
            if rng.random() < 0.08:
                row[field] = rng.choice(_EDGE_CASE_NUMBERS)
        for flag in ("default_values", "temporary_values"):
            row[flag] = rng.choice(["No"] * 25 + ["Yes", "yes", None])
        rows.append(rows[-1] | {"src_row": src_row} if src_row % 20 == 0 else row)
    rng.shuffle(rows)
    return rows


def make_dirty_readings() -> list[dict]:
    """Generate daily readings with duplicates, corrections and gaps. Station 4's only day is corrected to null."""
    rng = random.Random(3)
    station_days = [
        (station, date(2017, 1, 1) + timedelta(day))
        for station in (1, 2, 3)
        for day in range(400 - 30 * station)
    ]
    rows = [
        {
            "reading_id": reading_id,
            "station_id": station,
            "postcode": "01234" if station < 3 else None,
            "obs_date": day,
            "max_temp": None if rng.random() < 0.01 else round(rng.uniform(40, 95), 1),
            "min_temp": round(rng.uniform(20, 70), 1),
        }
        for reading_id, (station, day) in enumerate(
            station_days + rng.sample(station_days, 60)
        )
    ]
    station_4_reading = {
        "station_id": 4,
        "obs_date": date(2018, 3, 1),
        "min_temp": 30.0,
    }
    return [
        station_4_reading | {"reading_id": -2, "max_temp": 50.0},
        *rows,
        *rng.sample(rows, 40),
        station_4_reading | {"reading_id": -1},
    ]


def make_dirty_fetches() -> list[dict]:
    """Generate feed page fetches, including refetched pages and deliberately malformed bodies."""
    rng = random.Random(4)
    records = [
        {key: row[key] for key in FEED_FIELDS if row[key] or rng.random() < 0.5}
        for row in make_dirty_filings(150)
    ]
    extra_fields = {
        "site": {"city": "Nested"},
        "year_built": 1987,
        "occupancy": "Not Available",
    }
    bodies = [
        json.dumps(
            [
                record | extra_fields if i % 4 == 0 else record
                for record in records[i::15]
            ]
        )
        for i in range(15)
    ]
    bodies += [
        None,
        "",
        "[]",
        bodies[0][:-9],
        '{"error": true}',
        "<html></html>",
        bodies[1] + " x",
        "[1]",
        bodies[5],
    ]
    fetches = [
        {"src_year": 2016 + i % 3, "page_no": i % 18, "body": body}
        for i, body in enumerate(bodies)
    ]
    return [fetch | {"fetch_id": fetch_id} for fetch_id, fetch in enumerate(fetches)]


def csv_text(rows: list[dict], line_end: str = "\n") -> str:
    def format_field(value) -> str:
        return "NA" if value is None else '"' + str(value).replace('"', '""') + '"'

    lines = [
        list(PANEL_COLUMNS),
        *([row.get(name) for name in PANEL_COLUMNS] for row in rows),
    ]
    return line_end.join(",".join(map(format_field, line)) for line in lines)


def make_dirty_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    panel = make_panel_rows(360)
    for row in panel:
        row["property_name"] = rng.choice(_EDGE_CASE_TEXTS)
        if row["row_id"] % 3 == 0:
            row.update(property_id=7, site_eui=88.8)
        for name in (
            "property_id",
            "year",
            "primary_property_type",
            "number_of_buildings",
            "natural_gas_use",
            "postcode",
        ):
            if rng.random() < 0.03:
                row[name] = None
    panel[0].update(
        year=2019,
        primary_property_type="Only new",
        property_gfa=0.0,
        **_get_yearly_weather(2019),
    )
    panel[1].update(site_eui=0.0, property_gfa=None)
    panel[3].update(site_eui=790.0, property_gfa=53900.0)
    panel[4].update(
        year=2017,
        primary_property_type="Only tested",
        site_eui=-4.0,
        **_get_yearly_weather(2017),
    )
    csv_rows = [
        row | {"natural_gas_use": "Not Available"} if row["row_id"] % 9 == 0 else row
        for row in panel[:90]
    ]
    csv_contents = [
        csv_text(csv_rows[:40]) + "\n",
        "\ufeff" + csv_text(csv_rows[40:], "\r\n"),
        csv_text([]),
        csv_text(csv_rows[:5]) + ",1\n1,2\n",
    ]
    return {
        "filings": make_dirty_filings(),
        "feed_pages": make_dirty_fetches(),
        "station_weather": [
            *make_station_rows()[2:],
            make_station_rows()[2],
            {"year": 2018, "station": "Hill", "cdd": 900.0},
        ],
        "daily_weather": make_dirty_readings(),
        "energy_panel": panel,
        "local_panel": panel,
        "holdout_index": [
            {"row_id": row_id} for row_id in [*range(0, 400, 5), *[5] * 40]
        ],
        "panel_files": [
            {"file_id": file_id, "csv_text": text}
            for file_id, text in enumerate([*csv_contents, csv_contents[0]])
        ],
    }


def _get_yearly_weather(year: int) -> dict[str, float]:
    return dict(zip(WEATHER_COLUMNS, YEARLY_WEATHER[year], strict=True))


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` or by the column itself."""
    return [row[name] for row in df.orderBy(order_by or name).collect()]
