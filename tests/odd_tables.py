"""Small raw tables with skewed keys, duplicates, ties, malformed text and points on boundaries, poles and the antimeridian.

All values, including the corrupt ones, are synthetic test data.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.sources.schemas import (
    CURRENT_COLUMNS,
    INCIDENT_HEADERS,
    INCOME_HEADERS,
    STATION_HEADERS,
)
from tests.rows import make_change_record, square

WEST, SOUTH, SIDE, GRID = -136.96, 34.02, 0.005, 7

_INVALID_DATES = [
    None,
    "",
    " ",
    "soon",
    "2023-02-30",
    "0000-01-01",
    "2024-1-5",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00",
]
_EDGE_CASE_DATES = [
    "03/27/2024 12:05:00 am",
    "2024 mar 27 12:00:00 PM",
    "02/30/2024 01:00:00 PM",
    "\t2024-03-10T02:30:00.5\n",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "-1",
    "+845",
    " 0845\t",
    "460",
    "1160",
    "2099",
    "2400",
    "12:30",
    "830.0",
    "2147483648",
    "８４５",
]
_EDGE_CASE_COORDINATES = [
    (None, "-136.95"),
    ("", ""),
    ("0", "-0.0"),
    ("NaN", "-136.95"),
    ("34,03", "-136.95"),
    ("1e999", "1d"),
    (" 3.4035e1 ", "-136.950"),
    ("-136.95", "34.03"),
    ("34.", ".5"),
    ("-0.0", "12"),
    ("12.0001", "179.9999"),
    ("12.0002", "-179.9998"),
    ("12", "180"),
    ("88.5", "10.003"),
]
_PREMISES = [
    "STREET",
    "STREET",
    "street",
    "STREET ",
    'PARK, "BIG"',
    "C:\\YARD",
    "Καφενείο",
    "two\nlines",
    "",
    None,
]
_ADDRESSES = [
    "1 ELM ST",
    " 1  elm st ",
    "2 Côte RD",
    "2 CÔTE RD",
    "3 OAK AV",
    "3 OAK\tAV",
    "  ",
    None,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the edge-case rows for each raw table, keyed by table name."""
    rng = random.Random(7)
    reports = [_make_report(rng, index) for index in range(1100)]
    reports += [
        dict(
            reports[3], dr_no="500", lat="34.031", lon="-136.951", date_occ="2024-02-03"
        )
    ] * 500
    reports += [{}, *rng.sample(reports, 40)]
    rng.shuffle(reports)
    return {
        "crime_archive": reports[:900],
        "crime_recent": reports[900:],
        "crime_updates": _make_change_feed(rng),
        "crime_csv_lines": _make_csv_lines(),
        "census_blocks": _make_blocks(rng),
        "census_files": _make_geojson_documents(),
        "zip_income": _make_incomes(),
        "police_stations": _make_stations(),
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every raw table as Parquet. Tables missing from ``tables`` are written empty."""

    def make_string_fields(names) -> list[tuple]:
        return [(name, pa.string()) for name in names]

    timestamp_type = pa.timestamp("us")
    count_fields = [("pop20", pa.int64()), ("housing20", pa.int64())]
    property_fields = [
        *make_string_fields(["ctcb20", "zcta20"]),
        *count_fields,
        *make_string_fields(["comm", "city"]),
    ]
    coordinates_type = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
    fields_by_table = {
        "crime_archive": make_string_fields(
            name for name in INCIDENT_HEADERS if name not in ("area", "cross_street")
        ),
        "crime_recent": make_string_fields(CURRENT_COLUMNS),
        "crime_updates": [
            ("update_id", pa.int64()),
            ("op", pa.string()),
            ("changed_at", timestamp_type),
            ("published_at", timestamp_type),
            *make_string_fields(CURRENT_COLUMNS),
        ],
        "crime_csv_lines": [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("line_no", pa.int32()),
            ("line_text", pa.string()),
        ],
        "census_blocks": [
            ("feature_id", pa.int64()),
            ("properties", pa.struct(property_fields)),
            (
                "geometry",
                pa.struct([("type", pa.string()), ("coordinates", coordinates_type)]),
            ),
        ],
        "census_files": [("file_id", pa.int64()), ("geojson", pa.string())],
        "zip_income": make_string_fields(INCOME_HEADERS),
        "police_stations": make_string_fields(STATION_HEADERS),
    }
    for name, fields in fields_by_table.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_report(rng: random.Random, index: int) -> dict:
    def maybe_inject_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    occurred_on = rng.choice([date(2023, 12, 1), date(2024, 12, 1)]) + timedelta(
        rng.randrange(100)
    )
    # Steps of 0.001 degrees put many points exactly on the edges and corners of blocks and grid cells.
    coordinates = [
        f"{origin + round(rng.triangular(-2, 38)) / 1000:.4f}"
        for origin in (SOUTH, WEST)
    ]
    lat, lon = maybe_inject_edge_case(coordinates, _EDGE_CASE_COORDINATES)
    mo_codes = rng.choices(
        ["0344", "1822", "0416", "2000", "a", "é"], k=rng.randrange(6)
    )
    report = {
        "dr_no": maybe_inject_edge_case(
            str(1000 + index * 7),
            [None, "", "500", "x9", str(1000 + rng.randrange(50) * 7)],
        ),
        "date_occ": maybe_inject_edge_case(
            f"{occurred_on} 00:00:00", _INVALID_DATES + _EDGE_CASE_DATES
        ),
        "date_rptd": maybe_inject_edge_case(
            str(occurred_on + timedelta(rng.choice([-1, 0, 0, 1, 3, 40]))),
            _INVALID_DATES,
        ),
        "time_occ": maybe_inject_edge_case(
            f"{rng.randrange(24):02}{rng.choice([0, 29, 30, 59]):02}", _EDGE_CASE_TIMES
        ),
        "area_name": rng.choice(
            ["NORTH", "NORTH", "SOUTH", "south", "TWIN B", "", None]
        ),
        "rpt_dist_no": rng.choice(["01", "1", "02", "03", "04", "05", "06", None]),
        "crm_cd": rng.choice(["110", "110", "220", "", None]),
        "mocodes": maybe_inject_edge_case(
            " ".join(mo_codes), [None, "  ", " 0344  0344 "]
        ),
        "premis_desc": rng.choice(_PREMISES),
        "weapon_desc": maybe_inject_edge_case(None, ['"', "KNIFE, SMALL"]),
        "status_desc": rng.choice(["OPEN", "OPEN", "CLOSED", None]),
        "address": rng.choice(_ADDRESSES),
        "lat": lat,
        "lon": lon,
    }
    if index % 20 == 0:
        report.update(
            date_occ="2024-01-09", crm_cd="110", lat="34.0330", lon="-136.9440"
        )
    if index == 1:
        report.update(mocodes=" ".join(f"{code:04}" for code in range(300, 420)))
    return report


def _make_change_feed(rng: random.Random) -> list[dict]:
    feed = []
    for update_id in rng.sample(range(1, 1000), 300):
        report = _make_report(rng, update_id)
        del report["dr_no"]
        dr_no = rng.choice(
            ["500", str(1000 + rng.randrange(40) * 7), f"9{rng.randrange(40)}"]
        )
        op = rng.choice(["insert", "insert", "update", "update", "delete", "DELETE"])
        hours = rng.choice([0, 2, 4.5, 4.5002, 8, 168, 170, 172.5001, 400])
        delay_hours = rng.choice([0, 0, 24, 24.001, 300])
        feed.append(
            make_change_record(
                update_id,
                dr_no,
                op,
                hours,
                delay_hours,
                **({} if op == "delete" else report),
            )
        )
    return feed + rng.choices(feed, k=40)


def _make_blocks(rng: random.Random) -> list[dict]:
    multipolygons = [
        [[square(WEST + x * SIDE, SOUTH + y * SIDE, SIDE)]]
        for y in range(GRID)
        for x in range(GRID)
        if not (x == 4 and y < 5)
    ]
    hole = square(WEST + 0.011, SOUTH + 0.016, 0.003)
    multipolygons[20][0].append(hole)
    multipolygons[2].append([hole])
    multipolygons[8] = [[multipolygons[8][0][0][::-1]]]
    multipolygons[14][0].append(square(WEST + 0.011, SOUTH + 0.011, 0.003)[::-1])
    unclosed_triangle = [
        [WEST + 0.01, SOUTH + 0.01],
        [WEST + 0.03, SOUTH + 0.02],
        [WEST + 0.021, SOUTH + 0.001],
    ]
    multipolygons += [multipolygons[9]] * 20
    multipolygons += [
        [[unclosed_triangle]],
        [[square(-20, -10, 60)]],
        [[square(-137.2, 34.3, 1e-5)]],
        [],
        [[]],
        None,
    ]
    rng.shuffle(multipolygons)
    rows = []
    for index, multipolygon in enumerate(multipolygons):
        properties = {
            "ctcb20": rng.choice([f"B{index}", f"B{index}", "B1", None]),
            "zcta20": rng.choice(
                [
                    "001",
                    "001",
                    "001",
                    "002",
                    "003",
                    "004",
                    "005",
                    "006",
                    "1",
                    " 002",
                    "",
                    None,
                ]
            ),
            "pop20": rng.choice([0, 1, 8, 40, 333, -50, None]),
            "housing20": rng.choice([0, 3, 17, -1, None]),
            "comm": rng.choice(["Elm", "Côte", "", None]),
            "city": rng.choice(["Upton", None]),
        }
        geometry = (
            None
            if multipolygon is None
            else {"type": "MultiPolygon", "coordinates": multipolygon}
        )
        nullable_properties = properties if index != 5 else None
        rows.append(
            {
                "feature_id": 11 * index - 50,
                "properties": nullable_properties,
                "geometry": geometry,
            }
        )
    return rows


def _make_geojson_documents() -> list[dict]:
    def make_feature_collection(*feature_properties) -> str:
        geometry = {"type": "Polygon", "coordinates": [square(1, 2)]}
        features = [
            {"type": "Feature", "properties": properties, "geometry": geometry}
            for properties in feature_properties
        ]
        return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)

    valid_document = make_feature_collection(
        {"CTCB20": "B7", "ZCTA20": "999", "POP20": 1}
    )
    documents = [
        make_feature_collection(
            {"CTCB20": "B1", "ZCTA20": "002", "POP20": 10, "COMM": "Côte"},
            {"CTCB20": "B2", "POP20": "007"},
        ),
        make_feature_collection(
            {"CTCB20": "B1", "ZCTA20": "003", "POP20": "12"},
            {"CTCB20": "B1", "ZCTA20": "777", "POP20": 13},
        ),
        make_feature_collection(
            {
                "CTCB20": 5,
                "ZCTA20": 2,
                "POP20": 12.0,
                "HOUSING20": " 4",
                "pop20": 3,
                "CITY": {"CITY": "x"},
            },
            None,
        ),
        make_feature_collection(
            {
                "CTCB20": "NEW",
                "ZCTA20": "001",
                "POP20": -4,
                "HOUSING20": 2**63,
                "OK": True,
                "TAGS": [],
                "a.b": None,
            }
        ),
        '{"features": [null, 7, {"properties": [1], "geometry": {"type": 4}}, {"properties": {"P\\u004fP20": 1e2}}]}',
        make_feature_collection(),
        valid_document[:-20],
        valid_document + " and more",
        valid_document + "]",
        f"[{valid_document}]",
        '{"features": {"properties": {"CTCB20": "B3"}}}',
        '{"error": "timed out"}',
        "",
    ]
    return [
        {"file_id": file_id, "geojson": document}
        for file_id, document in enumerate(documents, 1)
    ]


def _make_csv_lines() -> list[dict]:
    lines_by_file = {
        "plain": [
            "DR_NO,DATE OCC,TIME OCC,Premis Desc,LAT,LON",
            '1,2024-01-01, 845,"PARK, ""BIG""",34.1,',
            "2,x",
            "",
        ],
        "marked": [
            '\ufeff"lon",dr_no,LAT ,DR_NO,,"Premis Desc"',
            '1,2,3,4,5,""',
            '1,2,3,4,5,"""",7',
            "lon,dr_no",
            ",",
        ],
        "torn": [
            "DR_NO,LAT",
            '1,"open',
            '1,a"b',
            '"1"x,2',
            ' "1",2',
            " ",
            '"' + 'long "" ' * 20_000 + '",2',
        ],
        "broken header": ['DR_NO,"LAT', "1,2"],
        "empty header": ["\ufeff", "1,2"],
    }
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    lines.append(("no header", 2, "1,2"))
    return [
        dict(line_id=index, file_name=file_name, line_no=line_no, line_text=text)
        for index, (file_name, line_no, text) in enumerate(lines)
    ]


def _make_incomes() -> list[dict]:
    zip_incomes = [("001", "$60,751")] * 12 + [
        ("ZIP 002", "-$1,000.50"),
        ("0 0 2", "$250,000+"),
        ("003", "---"),
        ("004", "1.2.3"),
        ("004", "$12.125"),
        ("005", None),
        ("1", "$60,751"),
        ("888", "$5"),
        ("００６", "$7"),
        ("TOTAL", "$9"),
        (None, "$1"),
    ]
    return [
        {
            "zip_code": zip_code,
            "community": 'Elm; "Old"\nTown',
            "estimated_median_income": income,
        }
        for zip_code, income in zip_incomes
    ]


def _make_stations() -> list[dict]:
    sites = [
        ("NORTH", "34.05137", "-136.95411"),
        ("NORTH", "34.05137", "-136.95411"),
        ("NORTH", "34.04873", "-136.92729"),
        ("SOUTH", " 34.025 ", "-136.955"),
        ("TWIN B", "34.02231", "-136.93057"),
        ("TWIN A", "34.02231", "-136.93057"),
        (None, "34.02231", "-136.93057"),
        (None, "34.03719", "-136.94283"),
        ("", "34.04091", "-136.96173"),
        ("DATE LINE", "12.01", "180.02"),
        ("OVER THE POLE", "92", "-170"),
        ("AIR", None, "-136.95"),
        ("BOAT", "34.03", "afloat"),
    ]
    return [{"division": division, "y": lat, "x": lon} for division, lat, lon in sites]
