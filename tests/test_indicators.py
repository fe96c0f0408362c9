"""Test the indicators on small synthetic inputs with hand-computed expected values."""

from datetime import timedelta

import pytest

from cabflow.plans.hotspots.zones import Density, ride_zones, stay_zones
from cabflow.plans.indicators import flows, moves, speeds, standing
from cabflow.plans.inputs import CAPITAL
from cabflow.plans.trips import run_log
from tests.made_up import DAY, LAT, LON, make_df, move, stay

PATH = [(LAT, LON), (13.71, LON), (13.72, LON)]
HOUR = 3600


def make_moves_df(spark, busy_km, vacant_km=()):
    rows = [move(0, PATH, total_distance=float(km)) for km in busy_km]
    rows += [move(0, PATH, total_distance=float(km), passenger=0) for km in vacant_km]
    return make_df(spark, "trip_archive", [*rows, move(0, PATH[:2]), stay(0, HOUR)])


def make_speed_points_df(spark, *daily_values):
    rows = [
        (DAY - timedelta(n), 0, LAT, LON, v, v)
        for n, values in enumerate(daily_values)
        for v in values
    ]
    schema = "trip_date date, hour int, lat double, lon double, speed int, acc int"
    return spark.createDataFrame(rows, schema).selectExpr(
        "trip_date", "hour", "lat", "lon", "double(speed)", "double(acc)"
    )


def test_trips_per_day_are_summarised_by_weekday_and_overall(spark):
    monday = DAY - timedelta(1)
    counts = {("a", DAY): 1, ("b", DAY): 2, ("c", DAY): 6, ("a", monday): 3}
    rows = [
        move(0, PATH, id=i, trip_date=day)
        for (i, day), n in counts.items()
        for _ in range(n)
    ]
    rows += [
        move(0, PATH, passenger=0),
        move(0, PATH[:2], id="one step"),
        stay(0, HOUR),
    ]
    result = moves.total_trip_summary(make_df(spark, "trip_archive", rows)).collect()
    assert sorted(row[1:] for row in result) == [
        ("Busy", "All", 4, 1, 1.75, 2.5, 3.75, 6),
        ("Busy", "Mon", 1, 3, 3, 3, 3, 3),
        ("Busy", "Tue", 3, 1, 1.5, 2, 4, 6),
        ("Vacant", "All", 1, 1, 1, 1, 1, 1),
        ("Vacant", "Tue", 1, 1, 1, 1, 1, 1),
    ]


def test_histogram_includes_last_edge_and_drops_larger_values(spark):
    # Q1 = 2 and Q3 = 6 give an upper IQR fence of 12, so the last bin edge is 10.
    trips_df = make_moves_df(spark, [0, 2, 3, 4, 6, 10, 11], vacant_km=[1.99, 5])
    result = moves.trip_histograms(trips_df, ["distance"]).collect()
    assert sorted(row[2:] for row in result) == [
        *(
            ("Busy", start, count)
            for start, count in {0: 1, 2: 2, 4: 1, 6: 1, 8: 1}.items()
        ),
        ("Vacant", 0, 1),
        ("Vacant", 4, 1),
    ]


def test_histogram_is_empty_for_zero_iqr_or_small_upper_fence(spark):
    assert moves.trip_histograms(
        make_moves_df(spark, [1, 5, 5, 5, 9]), ["distance"]
    ).isEmpty()
    # The upper IQR fence is 2.5, so 0 is the only bin edge.
    assert moves.trip_histograms(
        make_moves_df(spark, [0, 0, 0.5, 1, 1]), ["distance"]
    ).isEmpty()


def test_quartile_groups_include_lower_bound_and_exclude_upper_fence(spark):
    # The quartiles are 2, 4 and 6, so 12 is exactly on the upper IQR fence.
    trips_df = make_moves_df(spark, [0, 1, 2, 4, 5, 6, 10, 12], vacant_km=[3])
    result = moves.trip_quartile_groups(trips_df, ["distance"]).collect()
    assert sorted(row[2:] for row in result) == [
        ("Group1", "Busy", 2, 0, 0.25, 0.5, 0.75, 1),
        ("Group2", "Busy", 1, 2, 2, 2, 2, 2),
        ("Group2", "Vacant", 1, 3, 3, 3, 3, 3),
        ("Group3", "Busy", 2, 4, 4.25, 4.5, 4.75, 5),
        ("Group4", "Busy", 2, 6, 7, 8, 9, 10),
    ]


def test_speeding_threshold_is_computed_per_day_after_outlier_removal(spark):
    # 120 is on the upper IQR fence. The 95th percentile of the other eight is 60 + 0.65 * 40.
    points_df = make_speed_points_df(
        spark, [0, 10, 20, 30, 40, 50, 60, 100, 120], [10, 50, 50, 50, 90]
    )
    (fastest,) = speeds.speeding_area(points_df).collect()
    assert (fastest.trip_date, fastest.speed, fastest.threshold) == (
        DAY,
        100,
        pytest.approx(86),
    )
    above_median_df = speeds.speeding_area(
        make_speed_points_df(spark, [1, 2, 3, 4, 5]), percent=50
    )
    assert sorted(row[-2:] for row in above_median_df.collect()) == [(4, 3), (5, 3)]


def test_harsh_acceleration_excludes_outliers_from_both_tails(spark):
    # Q1 = -2 and Q3 = 2 give IQR fences of -8 and 8. The remaining values have tail cutoffs -5.5 and 4.1.
    result_df = speeds.harsh_acceleration_area(
        make_speed_points_df(spark, [-8, -7, -2, -1, 0, 1, 2, 5, 9])
    )
    assert sorted(row[-2:] for row in result_df.collect()) == [(-7, "low"), (5, "high")]


def test_od_matrix_includes_zero_counts_and_marginal_totals(spark):
    def make_ride(origin, destination, province=CAPITAL):
        names = (CAPITAL, origin, province, destination)
        return dict(zip(flows.DISTRICT_PAIR, names), partition_month="202301")

    rides = [
        make_ride("A", "A"),
        make_ride("A", "C"),
        make_ride("A", "C"),
        make_ride("B", "C"),
        make_ride("B", "D", "Far"),
    ]
    result = flows.od_heatmap(make_df(spark, "od_archive", rides), CAPITAL).collect()
    assert sorted(row[1:] for row in result) == [
        ("A", "A", 1, 3, 1),
        ("A", "C", 2, 3, 3),
        ("B", "A", 0, 1, 1),
        ("B", "C", 1, 1, 3),
    ]


def test_stay_is_counted_in_every_overlapping_hour(spark):
    rows = [
        stay(HOUR - 1, 2 * HOUR),
        stay(HOUR, HOUR),
        stay(0, 1, trip_date=DAY - timedelta(7)),
    ]
    result = standing.stay_hourly_volume(make_df(spark, "trip_archive", rows)).collect()
    volume = {(row.weekday, row.hour): (row.dates, row.median_stays) for row in result}
    assert len(result) == 168 and volume["Mon", 0] == (0, None)
    assert [volume["Tue", hour] for hour in range(4)] == [
        (2, 1),
        (2, 1),
        (2, 0.5),
        (2, 0),
    ]


def test_noise_is_ranked_in_stay_zones_but_not_ride_zones(spark):
    # Both hours have two clusters, and the second also has a noise point.
    points = [(hour, lat) for hour in (0, 1) for lat in (13.7, 13.7, 13.8, 13.8)] + [
        (1, 13.9)
    ]
    stays_df = make_df(
        spark, "trip_archive", [stay(h * HOUR, h * HOUR + 60, lat) for h, lat in points]
    )
    base_ride = {
        "origin_province": CAPITAL,
        "origin_district": "A",
        "destination_district": "",
    }
    base_ride |= {"origin_lon": LON, "partition_month": "202301"}
    rides = [
        base_ride | {"origin_hour": hour, "origin_lat": lat} for hour, lat in points
    ]

    def collect_weights(zones_df):
        return dict(zones_df.select("feature_id", "weight").collect())

    expected = {"00-000": 1, "00-001": 0.5, "01-000": 1, "01-001": 0.5}
    density = Density(100, 2)
    ride_zones_df = ride_zones(
        make_df(spark, "od_archive", rides), CAPITAL, density, ["origin"]
    )
    assert collect_weights(ride_zones_df) == expected
    stay_zones_df = stay_zones(stays_df, CAPITAL, {"<15": density})
    assert collect_weights(stay_zones_df) == pytest.approx(expected | {"01-001": 2 / 3})


def test_run_stats_require_exact_config_match(spark):
    executor_config = {"executor_instances": 3, "executor_cores": 2}
    log_entries = [("4g", 1, 2.0), ("4g", 7, 9.0), ("4g", 7, 8.0), ("4G", 30, 1.0)]
    runs = [
        executor_config
        | {"executor_memory": memory, "total_date": days, "process_time": minutes}
        for memory, days, minutes in log_entries
    ]
    stats_df = run_log.run_stats_by_config(
        make_df(spark, "run_stats", runs), [(3, 2, "4g")]
    )
    result = stats_df.select(
        run_log.config_label(), "workers", "total_date", "process_time"
    ).collect()
    assert result == [("3 x 2 cores, 4g", 6, 7, 9), ("3 x 2 cores, 4g", 6, 1, 2)]
    assert run_log.run_lengths(stats_df).collect() == [(7,), (1,)]
