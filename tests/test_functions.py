"""Tests for column expressions and date ranges against hand-computed values."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, sort_array

from cabflow.dates import DateRange
from cabflow.functions import (
    clock,
    geo,
    kinematics,
    kinematics_numpy,
    point_lists,
    ranges,
)
from cabflow.functions.arrays import record, sorted_quantile
from cabflow.sources.datasets import widen_floats
from tests import made_up


@pytest.fixture
def value_of(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def test_step_metrics(value_of):
    start = record(lat=14.03297, lon=100.786)
    end = record(lat=14.03347, lon=100.78609)
    elapsed = clock.parse_second_of_day(lit("05:21:21")) - clock.parse_second_of_day(
        lit("00:02:49")
    )
    assert value_of(
        kinematics.distance_km(start, end),
        kinematics.distance_km(start, start),
        kinematics.minutes(elapsed),
        kinematics.speed_kmh(lit(209.57), lit(390.3)),
        kinematics.speed_kmh(lit(1.0), lit(0.0)),
        kinematics.acceleration_ms2(lit(0.0), lit(21.6), lit(1.0)),
    ) == pytest.approx((0.06, 0.0, 318.53, 32.22, 0.0, 0.1), abs=1e-12)


def test_round2_rounds_half_to_even(value_of):
    assert value_of(*(kinematics.round2(lit(x)) for x in (0.125, 0.375))) == (
        0.12,
        0.38,
    )


def test_numpy_distances_match_spark(spark):
    lat, lon = np.round(
        np.random.default_rng(1).normal([[13.7], [100.6]], 0.002, (2, 5000)), 5
    )
    pairs = np.column_stack([lat[:-1], lon[:-1], lat[1:], lon[1:]])
    a, b = (record(lat=col(f"_{n}"), lon=col(f"_{n + 1}")) for n in (1, 3))
    spark_rows = (
        spark.createDataFrame(pairs).select(kinematics.distance_km(a, b)).collect()
    )
    assert [row[0] for row in spark_rows] == kinematics_numpy.Positions(
        lat, lon
    ).steps_km().tolist()


def test_iqr_fences_remove_outliers(value_of):
    values = lit([1.0, 2.0, 2.0, 76.0, 132.0, 3.0, 5.0, 7.0])
    q1, q3 = (
        sorted_quantile(sort_array(values), quantile) for quantile in (0.25, 0.75)
    )
    inliers = F.filter(values, lambda value: ranges.is_within_fences(value, q1, q3))
    assert value_of(q1, q3, inliers) == (2, 24.25, [1, 2, 2, 3, 5, 7])


def test_band_upper_bound_is_inclusive(value_of):
    bands = ["<15", "<=15", "15-200", ">200", " >= 200 "]
    actual = value_of(
        *(ranges.matching_bands(lit(minutes), bands) for minutes in (15.0, 200.0))
    )
    assert actual == (["<=15"], ["15-200", " >= 200 "])


@pytest.mark.parametrize(
    "band", ["", "15", "200-15", "<", "<15 OR true", "1-2-3", "=>3"]
)
def test_invalid_bands_are_rejected(spark, band):
    with pytest.raises(ValueError, match="duration band"):
        ranges.in_band(lit(1), band)


def test_mercator_projection_and_inverse(value_of):
    y = geo.mercator_y(lit(85.0511287798066))
    half_circumference = math.pi * 6378137
    assert value_of(
        geo.mercator_x(lit(180.0)), y, geo.mercator_y_to_lat(y)
    ) == pytest.approx((half_circumference, half_circumference, 85.0511287798066))


def test_cell_number_round_trips_negative_indices(value_of):
    x, y = (lit(n).cast("bigint") for n in (-3, -7))
    assert value_of(*geo.decode_cell_number(geo.cell_number(x, y))) == (-3, -7)


def test_wall_clock_times_ignore_session_time_zone(spark, value_of):
    # This time falls in New York's daylight saving gap, so it does not exist there.
    time = lit("2023-03-12 02:30:05").cast("timestamp_ntz")
    day = lit(date(2023, 3, 12))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert value_of(
            clock.format_time_of_day(clock.second_of_day(time)),
            clock.seconds_between(clock.timestamp_from_day_second(day, lit(5)), time),
            clock.timestamp_from_day_second(day, lit(9005)) == time,
            clock.day_text(time),
            clock.weekday_name(day),
        ) == ("02:30:05", 9000, True, "20230312", "Sun")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_flags(value_of):
    (flags,) = value_of(clock.hour_flags(lit("01:59:59"), lit("03:00:00")))
    assert flags == [0, 1, 1, 1] + [0] * 20


def test_very_long_point_lists_are_parsed(value_of):
    text = lit(made_up.move(0, [(13.7, 100.6)] * 50_000, step=1)["point_list"])
    is_valid = point_lists.is_valid_point_list(text, is_stay=lit(False))
    assert value_of(is_valid, size(point_lists.parse_move_points(text))) == (
        True,
        50_000,
    )


def test_widen_floats_preserves_decimal_value(spark):
    float_df = spark.range(1).select(lit(13.80699).cast("float").alias("lat"))
    assert widen_floats(float_df).first().lat == 13.80699


def test_date_range_is_inclusive():
    date_range = DateRange.parse("20221201", "20230101")
    assert (len(date_range.days()), date_range.months()) == (32, ["202212", "202301"])


@pytest.mark.parametrize("start", ["20230202", "20230230", "2023011", "2023-01-01", ""])
def test_invalid_date_ranges_are_rejected(start):
    with pytest.raises(ValueError):
        DateRange.parse(start, "20230201")
