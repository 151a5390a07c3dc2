"""Example-based and property-based tests for column expressions."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarline.functions import geometry, globe, ids, times
from tarline.functions.names import DEFAULT_NAMING, NamingConvention, matches_glob
from tests.building import line


def evaluate(spark, column_fn, texts) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return df.select(column_fn(F.col("text"))).toArrow()[0].to_pylist()


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_prediction_number(spark):
    valid = {
        "way/12": 12,
        "relation/12": 12,
        "way/007": 7,
        "a/b/9": 9,
        f"way/{2**63 - 1}": 2**63 - 1,
    }
    invalid = [
        "12",
        "way/",
        "way/-3",
        "way/1.5",
        "way/12\n",
        "way/١٢",
        f"way/{2**63}",
        "",
        None,
    ]
    assert_cases(spark, ids.prediction_number, valid | dict.fromkeys(invalid))


def test_export_number(spark):
    valid = {
        "12": 12,
        "12.0": 12,
        "12.5": 13,
        "-12.5": -13,
        "12.49999999999999999999": 12,
        " 012 ": 12,
        "+.5": 1,
        "0" * 50 + "7": 7,
    }
    invalid = [
        "w12",
        "way/12",
        "1 2",
        "\t12",
        "NaN",
        ".",
        "",
        f"{2**63}",
        "9" * 50,
        None,
    ]
    assert_cases(spark, ids.export_number, valid | dict.fromkeys(invalid))


def test_country_tokens(spark):
    cases = {
        "ken": ["KEN"],
        "KEN1": ["KEN"],
        "KEN,KEN": ["KEN"],
        "[TZA, KEN]": ["TZA", "KEN"],
        "KENYA": ["KENYA"],
        "-99": [],
        None: None,
    }
    assert_cases(spark, ids.country_tokens, cases)


def test_export_country(spark):
    valid = {
        "export_ken_roads_lines_shp.SHP": "KEN",
        "export_usa_west_roads_lines_x.kml": "USA_WEST",
    }
    invalid = [
        "export_ken_roads_lines.shp",
        "export__roads_lines_x.shp",
        "Export_ken_roads_lines_x.shp",
        "export_ken_roads_lines_x.csv",
    ]
    assert_cases(spark, DEFAULT_NAMING.export_country, valid | dict.fromkeys(invalid))


def test_parses_published_file_names(spark):
    names = [
        "pub_USA_roadsurface_lines_02.gpkg",
        "pub_ken_roadsurface_lines.gpkg.zip",
        "stats.csv",
    ]
    assert evaluate(spark, DEFAULT_NAMING.published_country, names) == [
        "usa",
        "ken",
        None,
    ]
    assert evaluate(spark, DEFAULT_NAMING.published_piece, names) == ["02", None, None]


def test_custom_naming_convention(spark):
    naming = NamingConvention(
        export_prefix="in-", export_pattern=r"^in-(\w+)-", published_template="out-%s"
    )
    assert_cases(
        spark,
        lambda name: naming.published_stem(naming.export_country(name)),
        {"in-Ken-1.shp": "out-ken"},
    )


@pytest.mark.parametrize(
    ("glob", "fitting", "others"),
    [
        ("ab_*b.x", ["ab_b.x", "ab_\nb.x"], ["abXb.x", "ab_b.x.tmp", "Ab_b.x"]),
        ("ab*ba", ["abba"], ["aba"]),
        ("a_?*%", ["a_1%", "a_123%"], ["a_%", "ab1%", "a_12"]),
    ],
)
def test_matches_glob(spark, glob, fitting, others):
    cases = dict.fromkeys(fitting, True) | dict.fromkeys(others, False)
    assert_cases(spark, lambda name: matches_glob(name, glob), cases)


def test_parses_catalog_timestamps(spark):
    valid = {
        "2024-1-2T3:4:5": "2024-01-02T03:04:05",
        "2024-01-02T03:04:05.000": "2024-01-02T03:04:05",
        "2024-03-10T02:30:00.5": "2024-03-10T02:30:00.500000",
    }
    invalid = [
        "2024-01-02T03:04:05Z",
        "2024-01-02 03:04:05",
        "2024-01-02",
        "2024-01-02T03:04:05.1234567",
        "2024-02-30T00:00:00",
        "2024-01-02T24:00:00",
        "2024-01-02T23:59:60",
        "0000-01-01T00:00:00",
    ]
    assert_cases(
        spark,
        lambda text: times.iso_time(times.parse_catalog_time(text)),
        valid | dict.fromkeys(invalid),
    )
    assert_cases(
        spark,
        lambda text: times.month_start(times.parse_catalog_time(text)),
        {"2024-03-31T23:59:59": datetime(2024, 3, 1)},
    )


def test_geometry_status(spark):
    valid = [
        "linestring(1 2,3 4)",
        " LINESTRING\tZ ( 1 2 3 ,\n4 5 6 ) ",
        "MULTILINESTRING ((1e2 .5, +3. -4))",
    ]
    invalid = [
        "",
        "POINT (1 2)",
        "POINT EMPTY",
        "LINESTRING (1 2)",
        "LINESTRING (1 2, 3 4",
        "LINESTRING (1 2, 3 4) x",
        "LINESTRING (1 2, 3 4 5)",
        "LINESTRING M (1 2 3, 4 5 6)",
        "LINESTRING (1e999 2, 3 4)",
        "LINESTRING (nan 2, 3 4)",
        "MULTILINESTRING (1 2, 3 4)",
    ]
    cases = {
        None: "missing",
        "LINESTRING EMPTY": "empty",
        "multilinestring z empty": "empty",
    }
    assert_cases(
        spark,
        geometry.status,
        cases | dict.fromkeys(valid, "ok") | dict.fromkeys(invalid, "rejected"),
    )


def test_normalized_geometry(spark):
    cases = {
        "linestring(+1.50 .25,-0.0000004 100)": "LINESTRING (1.5 0.25, 0 100)",
        "LINESTRING (0.0000005 0.0000015, -2.5e-6 1E3)": (
            "LINESTRING (0 0.000002, -0.000002 1000)"
        ),
        "LINESTRING (9.9999995 1e12, 1e30 0.00000050000000000000001)": (
            f"LINESTRING (10 {10**12}, {10**30} 0.000001)"
        ),
        "LINESTRING (9.9999995 -0.00000250, 0.0000005001 123456789012345.5)": (
            "LINESTRING (10 -0.000002, 0.000001 123456789012345.5)"
        ),
        "LINESTRING (1 2 3.0, 4 5 6)": "LINESTRING Z (1 2 3, 4 5 6)",
        "MULTILINESTRING((1 2,3 4) , (5 6,7 8))": "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))",
        "multilinestring z empty": "MULTILINESTRING EMPTY",
        "POINT (1 2)": None,
    }
    assert_cases(spark, geometry.normalized, cases)
    assert_cases(spark, geometry.normalized, {wkt: wkt for wkt in cases.values()})


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(*[st.decimals(-200, 200, places=places) for places in (0, 7, 8, 17)]),
        min_size=40,
        max_size=80,
    )
)
def test_rounding_matches_decimal_half_even(spark, numbers):
    rounded = [
        f"{(number.quantize(Decimal('1e-6'), ROUND_HALF_EVEN) + 0).normalize():f}"
        for number in numbers
    ]
    for format_spec in ("f", "e"):
        cases = {
            line((format(number, format_spec), 1), (2, 3)): line((expected, 1), (2, 3))
            for number, expected in zip(numbers, rounded)
        }
        assert_cases(spark, geometry.normalized, cases)


def test_long_linestrings_are_not_truncated(spark):
    long_wkt = line(*[(x, 0.5) for x in range(100_000)])
    assert evaluate(spark, geometry.normalized, [long_wkt, long_wkt[:-1]]) == [
        long_wkt,
        None,
    ]
    assert evaluate(
        spark, lambda wkt: F.size(geometry.y_coordinates(wkt)), [long_wkt]
    ) == [100_000]


def test_length_skips_gaps_and_rejects_out_of_range_coordinates(spark):
    wkts = [
        "MULTILINESTRING Z ((0 0 9, 1 0 0), (50 10 0, 50 12 0))",
        "LINESTRING (179.5 0, -179.5 0)",
        "LINESTRING (0 0, 181 0)",
    ]
    lengths = evaluate(
        spark, lambda wkt: globe.length_m(geometry.coordinates(wkt)), wkts
    )
    metres_per_degree = 6_371_008.8 * math.pi / 180
    assert lengths == [
        pytest.approx(3 * metres_per_degree),
        pytest.approx(metres_per_degree),
        None,
    ]


def test_tile_boundary_maps_to_higher_index(spark):
    assert_cases(
        spark,
        lambda x: globe.tile_x(x.cast("double"), 6),
        {"-180": 0, "0": 32, "179.99999999999997": 63},
    )
    assert_cases(
        spark,
        lambda y: globe.tile_y(y.cast("double"), 6),
        {"85": 0, "0": 32, "0.001": 31, "-85": 63},
    )
