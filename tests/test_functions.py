"""Test column expressions against known values."""

import hashlib
import math

import pytest
from pyspark.sql.functions import lit

from gantryflow.functions import clock, geo, plates


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def _point(lon, lat):
    return geo.make_point(lit(lon), lit(lat))


def test_slot_floors_positive_and_negative_values(evaluate):
    assert evaluate(
        *(clock.slot(lit(value), 60) for value in (-61, -60, -1, 0, 59, 60))
    ) == (-2, -1, -1, 0, 0, 1)


def test_time_formatting_uses_given_timezone_not_session_timezone(evaluate):
    new_york_dst_gap = lit(1_741_487_400)
    shanghai_end_of_day = lit(1_741_535_999)
    assert evaluate(
        clock.format_second(new_york_dst_gap),
        clock.format_minute(new_york_dst_gap, "Asia/Kolkata"),
        clock.format_second(shanghai_end_of_day, "Asia/Shanghai"),
        clock.to_local_date(shanghai_end_of_day + 1, "Asia/Shanghai").cast("string"),
    ) == (
        "2025-03-09:02:30:00",
        "2025-03-09:08:00",
        "2025-03-09:23:59:59",
        "2025-03-10",
    )


def test_geohash_encodes_known_points_and_boundaries(evaluate):
    just_below_zero = math.nextafter(0.0, -1)
    points = [
        (10.40744, 57.64911),
        (0.0, 0.0),
        (just_below_zero, just_below_zero),
        (180.0, 90.0),
        (-180.0, -90.0),
    ]
    geohashes = evaluate(*(geo.geohash(_point(*point)) for point in points))
    assert geohashes == ("u4pruy", "s00000", "7zzzzz", "zzzzzz", "000000")
    assert evaluate(geo.geohash(_point(*points[0]), 11)) == ("u4pruydqqvj",)


def test_distance_across_antimeridian_and_between_antipodes(evaluate):
    pairs = [((179.5, 0.0), (-179.5, 0.0)), ((0.0, 8.0), (180.0, -8.0))]
    distances = evaluate(*(geo.distance_km(_point(*a), _point(*b)) for a, b in pairs))
    assert distances == pytest.approx((6371 * math.pi / 180, 6371 * math.pi))


def test_parse_position_accepts_only_decimal_degrees_in_range(evaluate):
    expected_by_input = {
        " 1.5 ": 1.5,
        "-180": -180.0,
        ".5": 0.5,
        "180.01": None,
        "NaN": None,
        "1.5d": None,
        "1\n": None,
        "": None,
    }
    assert evaluate(
        *(geo.parse_position(lit(text), lit("0"))["lon"] for text in expected_by_input)
    ) == tuple(expected_by_input.values())


def test_normalize_plate(evaluate):
    assert evaluate(plates.normalize_plate(lit(" 汀ａｂ－c·１-éß\t"))) == (
        "汀ABC1éß\t",
    )


def test_pseudonyms_match_between_python_and_sql(spark, evaluate):
    # Dummy salt with special characters to catch quoting and escaping bugs.
    salt = "it's \\ ${x} {盐}"
    plates.register_pseudonymize_function(spark, salt)
    expected = tuple(
        hashlib.md5((text + salt).encode()).hexdigest().upper()
        for text in ("汀A1", "null")
    )
    assert (
        evaluate(
            *(
                plates.pseudonymize_plate(lit(text).cast("string"), salt)
                for text in ("汀A1", None)
            )
        )
        == expected
    )
    assert tuple(spark.sql("SELECT hashMd5('汀A1'), hashMd5(NULL)").first()) == expected
