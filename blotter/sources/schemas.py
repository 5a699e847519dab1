"""Table schemas and mappings from column names to source file headers."""

from collections.abc import Iterable

# Column name to CSV header for the incident extracts. The older extract's "AREA " header has a trailing space.
INCIDENT_HEADERS = {
    "dr_no": "DR_NO",
    "date_rptd": "Date Rptd",
    "date_occ": "DATE OCC",
    "time_occ": "TIME OCC",
    "area_no": "AREA ",
    "area_name": "AREA NAME",
    "rpt_dist_no": "Rpt Dist No",
    "crm_cd": "Crm Cd",
    "crm_cd_desc": "Crm Cd Desc",
    "mocodes": "Mocodes",
    "vict_age": "Vict Age",
    "premis_desc": "Premis Desc",
    "weapon_desc": "Weapon Desc",
    "status_desc": "Status Desc",
    "address": "LOCATION",
    "lat": "LAT",
    "lon": "LON",
    "area": "AREA",
    "cross_street": "Cross Street",
}

# Column name to CSV header for the income and station files.
INCOME_HEADERS = {
    "zip_code": "Zip Code",
    "community": "Community",
    "estimated_median_income": "Estimated Median Income",
}
STATION_HEADERS = {"division": "DIVISION", "x": "X", "y": "Y", "prec": "PREC"}

# Columns of the current extract, in file order. The change feed includes the same columns.
CURRENT_COLUMNS = (
    "dr_no",
    "date_rptd",
    "date_occ",
    "time_occ",
    "area",
    "area_name",
    "rpt_dist_no",
    "crm_cd",
    "crm_cd_desc",
    "premis_desc",
    "mocodes",
    "vict_age",
    "weapon_desc",
    "status_desc",
    "address",
    "cross_street",
    "lat",
    "lon",
)

# Census properties used by the analyses, with their types. The names are uppercase in the GeoJSON source.
BLOCK_PROPERTIES = {
    "ctcb20": "string",
    "zcta20": "string",
    "pop20": "bigint",
    "housing20": "bigint",
    "comm": "string",
    "city": "string",
}

POLYGON_TYPE = "array<array<array<double>>>"


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


INCIDENT_SCHEMA = text_schema(INCIDENT_HEADERS)
INCOME_SCHEMA = text_schema(INCOME_HEADERS)
STATION_SCHEMA = text_schema(STATION_HEADERS)
CHANGE_SCHEMA = f"update_id bigint, op string, changed_at timestamp_ntz, published_at timestamp_ntz, {text_schema(CURRENT_COLUMNS)}"
BLOCK_SCHEMA = (
    "feature_id bigint, "
    f"properties struct<{', '.join(f'{name}: {data_type}' for name, data_type in BLOCK_PROPERTIES.items())}>, "
    f"geometry struct<type: string, coordinates: array<{POLYGON_TYPE}>>"
)
CSV_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
DOCUMENT_SCHEMA = "file_id bigint, geojson string"
