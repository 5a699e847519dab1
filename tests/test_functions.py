"""Tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    arithmetic,
    clock,
    csv_fields,
    dates,
    geo,
    grids,
    polygons,
    text,
)
from blotter.plans.literals import create_literal_table
from blotter.reports.street_share import make_period_rule
from tests.rows import miles, square

MORNING = "Πρωί"
AFTERNOON = "Απόγευμα"
EVENING = "Βράδυ"
NIGHT = "Νύχτα"


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_literal_table(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_maps(spark, function, cases, data_type="string"):
    results = evaluate(
        spark,
        function(F.col("value")),
        [(value,) for value in cases],
        f"value {data_type}",
    )
    assert dict(zip(cases, results, strict=True)) == cases


def test_parses_integers(spark):
    valid = {
        "0845": 845,
        "\t-1\r\n": -1,
        "+7": 7,
        "2147483647": 2**31 - 1,
        "0" * 30 + "5": 5,
    }
    invalid = [
        None,
        "",
        "830.0",
        "12:30",
        "2147483648",
        "８",
        "1 2",
        "\x0b5",
        "5\u2028",
        "-",
    ]
    assert_maps(spark, text.parse_int, valid | dict.fromkeys(invalid))


def test_parses_numbers(spark):
    valid = {
        "34.050": 34.05,
        " .5\n": 0.5,
        "5.": 5.0,
        "+1E2": 100.0,
        "-3e-1": -0.3,
        "1" + "0" * 30: 1e30,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "34,05",
        "1d",
        "0x1p3",
        "1e",
    ]
    assert_maps(spark, text.parse_number, valid | dict.fromkeys(invalid))


def test_normalizes_negative_zero(spark):
    assert_maps(
        spark, lambda value: text.parse_number(value).cast("string"), {"-0.0": "0.0"}
    )


def test_parses_money_and_zip_codes(spark):
    invalid = ["---", "1.2.3", ".", "", None, "9" * 400]
    assert_maps(
        spark,
        text.parse_money,
        {"-$1,000.50": 1000.5, "$250,000+": 250000.0} | dict.fromkeys(invalid),
    )
    assert_maps(
        spark,
        text.digits_only,
        {"012 345": "012345", "ZIP １２3": "3", "TOTAL": "", None: None},
    )


def test_normalizes_address_keys(spark):
    assert_maps(
        spark,
        text.address_key,
        {"  1   côte st ": "1 CôTE ST", "a\tb": "A\tB", "  ": None, None: None},
    )


def test_parses_iso_dates(spark):
    leap_day = date(2024, 2, 29)
    valid = dict.fromkeys(
        ["2024-02-29", " 2024-02-29 23:59:59\n", "2024-02-29T00:00:00.1234567891"],
        leap_day,
    )
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-29",
        "2024-02-29 24:00:00",
        "2024-02-29T10:00",
        "2024-02-29 10:00:00Z",
    ]
    assert_maps(
        spark,
        dates.iso_date,
        valid | dict.fromkeys([*invalid, "02/29/2024 01:00:00 AM", "", None]),
    )


def test_timestamps_ignore_time_zone_and_fractional_seconds(spark):
    assert_maps(
        spark,
        dates.iso_timestamp,
        {"2024-03-10T02:30:59.999": datetime(2024, 3, 10, 2, 30, 59)},
    )


def test_parses_twelve_hour_timestamps(spark):
    slash_cases = {
        "03/27/2021 12:00:00 am": datetime(2021, 3, 27),
        "03/27/2021 04:05:00 PM": datetime(2021, 3, 27, 16, 5),
    }
    invalid = [
        "27/03/2021 04:05:00 PM",
        "03/27/2021 13:05:00 PM",
        "03/27/2021 00:05:00 AM",
        "3/27/2021 04:05:00 PM",
    ]
    assert_maps(spark, dates.slash_timestamp, slash_cases | dict.fromkeys(invalid))
    month_name_cases = {
        "2021 dEC 27 12:30:00 PM": datetime(2021, 12, 27, 12, 30),
        "2021 Feb 30 01:00:00 AM": None,
    }
    assert_maps(
        spark,
        dates.named_timestamp,
        month_name_cases | {"2021 March 27 01:00:00 AM": None},
    )


def test_period_boundaries(spark):
    times_by_label = {
        NIGHT: [-1, 0, 459, 2100, 2359, 2400],
        MORNING: [500, 1159],
        AFTERNOON: [1200, 1659],
        EVENING: [1700, 2059],
        None: [None, 460, 499, 1160, 1199, 1660, 1699, 2060, 2099],
    }
    assert_maps(
        spark,
        clock.period_of,
        {value: label for label, values in times_by_label.items() for value in values},
        "int",
    )


def test_python_period_rule_matches_column_expression(spark):
    rule = make_period_rule(clock.PERIODS)
    assert_maps(
        spark,
        clock.period_of,
        {value: rule(value) for value in [None, *range(-10, 2500)]},
        "int",
    )


def test_minute_of_day(spark):
    assert_maps(
        spark,
        clock.minute_of_day,
        {0: 0, 845: 525, 2359: 1439, 860: None, 2400: None, -1: None},
        "int",
    )


def test_amount_per_capita_rounds_half_up(spark):
    rows = [(0.25, 2), (5.35, 2), (1.15, 10), (8.7, 60), (1e30, 4), (None, 3), (5.0, 0)]
    results = evaluate(
        spark,
        arithmetic.amount_per_capita("amount", "heads"),
        rows,
        "amount double, heads bigint",
    )
    assert results == [0.13, 2.68, 0.12, 0.15, 2.5e29, None, None]


def test_great_circle_distance_matches_vector_formula(spark):
    rng = random.Random(1)
    pairs = [tuple(rng.uniform(-200, 200) for _ in range(4)) for _ in range(300)]
    pairs += [(34.0, -118.0, 34.0, -118.0), (0.0, 0.0, 0.0, 1.0)]
    pairs += [(10.0, 20.0, -10.0, -160.0), (100.0, 5.0, 80.0, 185.0)]
    results = evaluate(
        spark,
        geo.great_circle_miles(*"abcd"),
        pairs,
        "a double, b double, c double, d double",
    )
    assert results == pytest.approx([miles(*pair) for pair in pairs], abs=1e-3)
    assert results[-4:-2] == pytest.approx([0, 69.094094])


def test_map_cells_use_exact_decimal_value(spark):
    cases = {
        "34.035": 6807,
        "34.0349999999999999999": 6806,
        "-136.955": -27391,
        "-0.0001": -1,
        " 3.4035e1\t": 6807,
    }
    assert_maps(
        spark, lambda value: grids.map_cell(text.parse_number(value), value), cases
    )


def test_area_ignores_ring_orientation_and_closure(spark):
    multipolygon = [[square(100, 50, 4)[::-1], square(101, 51)], [square(0, 0, 2)[:-1]]]
    assert (
        spark.range(1)
        .select(polygons.multipolygon_area(F.lit(multipolygon)))
        .first()[0]
        == 19
    )


def test_parses_quoted_csv_fields(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    cases = dict(zip(buffer.getvalue().splitlines(), records, strict=True))
    malformed = dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', 'a,"b"""c"', '"""'])
    assert_maps(
        spark,
        lambda line: F.transform(
            csv_fields.split_raw_fields(line), csv_fields.unquoted
        ),
        cases | malformed,
    )
