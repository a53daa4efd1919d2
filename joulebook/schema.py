"""Column names and schemas for the feeds, the weather tables and the panel."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

NOT_AVAILABLE = "Not Available"

PROPERTY_TYPE_COL = "primary_property_type"
SCORE_COL = "energy_star_score"
AREA_COL = "property_gfa"
EUI_COL = "site_eui"

# Source fields selected from each yearly feed, mapped to their normalized column names.
FEED_FIELDS = {
    "property_id": "property_id",
    "property_name": "property_name",
    "building_identification": "bin_number",
    "year_ending": "year_ending",
    "borough": "borough",
    "city": "city",
    "postcode": "postcode",
    "primary_property_type": "primary_property_type",
    "year_built": "year_built",
    "number_of_buildings": "number_of_buildings",
    "energy_star_score": "energy_star_score",
    "site_eui_kbtu_ft": "site_eui",
    "site_energy_use_kbtu": "site_energy_use",
    "natural_gas_use_kbtu": "natural_gas_use",
    "electricity_use_grid_purchase": "electricity_use",
    "total_ghg_emissions_metric": "total_ghg_emissions",
    "property_gfa_calculated": "property_gfa",
    "parking_gross_floor_area": "parking_gfa",
    "leed_us_project_id": "leed_project",
    "default_values": "default_values",
    "temporary_values": "temporary_values",
}
NUMERIC_FEED_FIELDS = (
    "year_built",
    "number_of_buildings",
    "energy_star_score",
    "site_eui_kbtu_ft",
    "site_energy_use_kbtu",
    "natural_gas_use_kbtu",
    "electricity_use_grid_purchase",
    "total_ghg_emissions_metric",
    "property_gfa_calculated",
    "parking_gross_floor_area",
)

FILING_COLUMNS = {
    "property_id": "bigint",
    "property_name": "string",
    "bin_number": "string",
    "year": "int",
    "borough": "string",
    "city": "string",
    "postcode": "string",
    "primary_property_type": "string",
    "year_built": "int",
    "number_of_buildings": "int",
    "energy_star_score": "int",
    "site_eui": "double",
    "site_energy_use": "double",
    "natural_gas_use": "double",
    "electricity_use": "double",
    "total_ghg_emissions": "double",
    "property_gfa": "double",
    "parking_gfa": "double",
    "leed_project": "int",
}
WEATHER_COLUMNS = ("cdd", "hdd", "mean_max_temp", "mean_min_temp")
PANEL_COLUMNS = FILING_COLUMNS | dict.fromkeys(WEATHER_COLUMNS, "double")
# Panel columns whose CSV header differs from the column name.
CSV_HEADERS = {
    "cdd": "CDD",
    "hdd": "HDD",
    "mean_max_temp": "MeanMaxTemp",
    "mean_min_temp": "MeanMinTemp",
}

# Order matters: a regression drops any predictor that is collinear with earlier ones.
PREDICTORS = (
    "year",
    PROPERTY_TYPE_COL,
    "year_built",
    "number_of_buildings",
    SCORE_COL,
    AREA_COL,
    "parking_gfa",
    "leed_project",
    *WEATHER_COLUMNS,
)
NUMERIC_PREDICTORS = tuple(name for name in PREDICTORS if name != PROPERTY_TYPE_COL)
MODEL_COLUMNS = (*PREDICTORS, EUI_COL)

MODELLING_YEARS = (2016, 2017, 2018)
VALIDATION_YEAR = 2019
REPORTING_YEARS = (*MODELLING_YEARS, VALIDATION_YEAR)

# Required columns and types for each table in a dataset directory.
TABLE_SCHEMAS = {
    "filings": {"src_row": "bigint", "src_year": "int"}
    | dict.fromkeys(FEED_FIELDS, "string"),
    "feed_pages": {
        "fetch_id": "bigint",
        "src_year": "int",
        "page_no": "bigint",
        "body": "string",
    },
    "station_weather": {"year": "int", "station": "string"}
    | dict.fromkeys(WEATHER_COLUMNS, "double"),
    "daily_weather": {
        "reading_id": "bigint",
        "station_id": "bigint",
        "postcode": "string",
        "obs_date": "date",
        "max_temp": "double",
        "min_temp": "double",
    },
    "energy_panel": {"row_id": "bigint"} | PANEL_COLUMNS,
    "local_panel": {"row_id": "bigint"} | PANEL_COLUMNS,
    "holdout_index": {"row_id": "bigint"},
    "panel_files": {"file_id": "bigint", "csv_text": "string"},
}
# Ingestion timestamp column per table. No result depends on it, but streams include it in their quarantine tables.
ARRIVAL_TIME_COLUMNS = {
    "filings": "received_at",
    "feed_pages": "fetched_at",
    "daily_weather": "received_at",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing all missing required columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{source_name} lacks the columns: {', '.join(missing)}")
    return df
