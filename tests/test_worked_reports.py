"""Report tests on three adjacent areas, using synthetic rows and hand-computed results."""

from datetime import timedelta

import pytest

from cabflow.plans.archive import queries as archive
from cabflow.plans.hotspots import queries as hotspots
from cabflow.plans.indicators import queries as indicators
from cabflow.plans.inputs import CAPITAL
from cabflow.plans.network import queries as network
from cabflow.plans.tracks import queries as tracks
from cabflow.plans.trips import queries as trips
from cabflow.sources import schemas
from tests.made_up import DAY, LAT, LON, area, box, move, ping, stay, write_dataset

# Pings 0, 1 and 2 km north fall in these areas; pings further north match no area.
STRIP_AREAS = [
    area(0, ("Old Town", "Centre", CAPITAL), box(100.5, 13.695, 100.7, 13.705)),
    area(1, ("Market", "Centre", CAPITAL), box(100.5, 13.705, 100.7, 13.715)),
    area(2, ("Hill", "North", CAPITAL), box(100.5, 13.715, 100.7, 13.725)),
]
OLD_TOWN, MARKET, HILL, OUTSIDE = ((LAT + n / 100, LON) for n in range(4))


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that sorts result rows (nulls first) and wraps floats in ``approx``."""

    def run_query(query, **tables):
        rows = query(
            spark, write_dataset(tmp_path, admin_areas=STRIP_AREAS, **tables)
        ).collect()
        rows.sort(key=lambda row: [(value is not None, value) for value in row])
        return [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in r)
            for r in rows
        ]

    return run_query


def ride(origin, destination, minutes=10.0, km=2.0, start=8 * 3600, speed=30.0):
    metrics = {"total_time": minutes, "total_distance": km, "overall_speed": speed}
    return move(start, [origin, origin, destination], **metrics)


def ride_ends(
    vehicle_id="a",
    origin=("Old Town", "Centre"),
    to=("Hill", "North"),
    hour=8,
    at=OLD_TOWN,
):
    od_values = (hour, *at, *origin, CAPITAL, hour, *HILL, *to, CAPITAL)
    return dict(zip(schemas.RIDES, (vehicle_id, DAY, 1, *od_values, "202301")))


def northbound_path(*offsets_km):
    return [(ping(0, km)["lat"], LON) for km in offsets_km]


def test_nearest_taxi_excludes_self_and_must_be_vacant_in_last_two_minutes(report):
    rows = [ping(0), ping(5, light=0), ping(19), ping(20, light=None)]
    rows += [ping(3, 0.5, vehicle_id="B"), ping(5, 0.5, vehicle_id="b")]
    rows += [ping(3 - 1 / 60, vehicle_id="early"), ping(5 + 1 / 60, vehicle_id="late")]
    rows += [ping(4, light=0, vehicle_id="busy"), ping(19, 1.01, vehicle_id="far")]
    assert report(tracks.nearest_vacant_taxi, probe_data=rows) == [
        ("a", DAY, 2, "B", 500.3772),
        ("a", DAY, 4, None, None),
    ]


def test_pickups_are_detected_before_dropping_pings_outside_all_areas(report):
    rows = [
        ping(0, 0, 1),
        ping(1, 1, 0),
        ping(2, 2, 1),
        ping(3, 3, None),
        ping(60, 2, 0),
    ]
    rows += [ping(5, 0, vehicle_id="b"), ping(6, 1, vehicle_id="b")]
    assert report(tracks.supply_and_demand, probe_data=rows) == [
        (CAPITAL, "Centre", DAY, 0, 2, 1, 0, 0.5),
        (CAPITAL, "North", DAY, 0, 1, 0, 1, 0),
        (CAPITAL, "North", DAY, 1, 0, 0, 0, None),
    ]


def test_district_visit_spans_sub_districts_and_includes_incoming_step(report):
    rows = [
        ping(*p) for p in [(0, 0), (1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (300, 0)]
    ]
    assert [row[2:] for row in report(tracks.district_visits, probe_data=rows)] == [
        (1, CAPITAL, "Centre", "00:00:00", "00:01:00", 3, 1),
        (2, CAPITAL, "North", "00:02:00", "00:02:00", 1, 1),
        (3, "", "", "00:03:00", "00:04:00", 2, 2),
        (4, CAPITAL, "Centre", "05:00:00", "05:00:00", 1, 4),
    ]


def test_day_summary_includes_duplicates_and_excludes_invalid_pings(report):
    # The step speeds are 60, 0 and 30 km/h.
    rows = [
        ping(0),
        ping(1, 1),
        ping(1, 1),
        ping(3, 2),
        ping(4, lat=0.0),
        ping(9, vehicle_id="b"),
    ]
    assert report(tracks.vehicle_day_summary, probe_data=rows) == [
        ("a", DAY, "00:00:00", "00:03:00", 4, 2, 30, 13.7089925, LON),
        ("b", DAY, "00:09:00", "00:09:00", 1, 0, None, LAT, LON),
    ]


def test_quality_report_counts_ping_under_every_failed_check(report):
    rows = [
        ping(0, speed=200.0, heading=359, lat=90.0),
        *[ping(1, speed=float("nan"))] * 2,
        ping(2, vehicle_id=None, lat=0.0, lon=181.0),
        ping(3, vehicle_id="A", lon=181.0, gpsvalid=None, heading=360),
        ping(4, light=2, speed=-1.0),
    ]
    expected = [(DAY, 6, 2, 1, 1, 1, 1, 3, 1, 1, 1)]
    assert report(tracks.ping_quality_report, probe_data=rows) == expected


def test_grid_counts_floor_coordinates_and_aggregate_across_dates(report):
    # A cell is 0.00449 degrees wide at the equator. Latitude 60 projects to 8,399,738 metres.
    rows = [ping(0, lat=0.001, lon=0.004), ping(1440, light=0, lat=0.004, lon=0.001)]
    rows += [
        ping(1, lat=60.0, lon=0.005),
        ping(2, lat=90.0),
        ping(60, lat=-0.001, lon=-0.001),
    ]
    assert report(tracks.mercator_grid_counts, probe_data=rows) == [
        (0, 0, 0, 2, 1, 1),
        (0, 1, 16799, 1, 1, 1),
        (1, -1, -1, 1, 1, 1),
    ]


def test_stay_labels_exclude_ping_that_only_shares_a_timestamp(report):
    rows = [ping(*p) for p in [(0, 0), (9, 0.1), (9, 1), (10, 2), (20, 2)]]
    assert [row[2:] for row in report(trips.ping_stay_labels, probe_data=rows)] == [
        (1, "00:00:00", 1, 0),
        (2, "00:09:00", 1, 540),
        (3, "00:09:00", None, None),
        (4, "00:10:00", 2, 0),
        (5, "00:20:00", 2, 600),
    ]


def test_larger_radius_extends_stays_and_longer_duration_threshold_drops_them(report):
    # The second taxi's day ends after exactly eight minutes, which is too short at the end of a day.
    rows = [ping(*p) for p in [(0, 0), (8, 0.05), (12, 0.12), (20, 0.25), (21, 2)]]
    rows += [ping(0, vehicle_id="b"), ping(8, vehicle_id="b")]
    assert report(trips.stay_threshold_sweep, probe_data=rows) == [
        (0.1, 5, 2, 2, 4, 16, 8),
        (0.1, 8, 1, 1, 2, 8, 8),
        (0.1, 15, 0, 0, 0, 0, None),
        (0.15, 5, 2, 2, 5, 20, 10),
        (0.15, 8, 1, 1, 3, 12, 12),
        (0.15, 15, 0, 0, 0, 0, None),
        (0.3, 5, 2, 2, 6, 28, 14),
        (0.3, 8, 1, 1, 4, 20, 20),
        (0.3, 15, 1, 1, 4, 20, 20),
    ]


def test_audit_counts_each_violation_type_and_allows_adjacent_episodes(report):
    rows = [stay(0, 600), move(600, [OLD_TOWN, HILL], trip_sequence=2)]
    rows += [
        stay(0, 3600, id="b"),
        stay(60, 120, id="b", point_list=None),
        stay(300, 400, id="b", trip_sequence=4),
        stay(3600, 3700, id="b", trip_sequence=6, point_list="[[13.7,100"),
    ]
    assert report(archive.audit_trip_archive, trip_archive=rows) == [
        ("a", DAY, 2, 0, 0, 0, 0, True),
        ("b", DAY, 4, 1, 3, 2, 2, False),
    ]


def test_travel_time_percentiles_interpolate_over_valid_rides(report):
    rows = [
        ride(OLD_TOWN, HILL),
        *[ride(MARKET, HILL, 20, 3)] * 2,
        ride(OLD_TOWN, HILL, 40, 8),
    ]
    rows += [
        ride(OLD_TOWN, HILL, 0),
        ride(OLD_TOWN, HILL, speed=200.01),
        ride(MARKET, OUTSIDE),
    ]
    rows += [ride(OLD_TOWN, MARKET, 5, 1, start=10 * 3600 - 1, speed=200)]
    assert report(indicators.travel_time_matrix, trip_archive=rows) == [
        (CAPITAL, "Centre", CAPITAL, "Centre", 9, 1, 5, 5, 1),
        (CAPITAL, "Centre", CAPITAL, "North", 8, 4, 20, 34, 3),
    ]


def test_shortest_path_can_use_two_edges_and_edges_require_three_rides(report):
    durations_by_edge = {(OLD_TOWN, MARKET): [4, 5, 30], (MARKET, HILL): [2, 3, 4, 5]}
    durations_by_edge |= {(OLD_TOWN, HILL): [10, 10, 10], (HILL, OLD_TOWN): [1, 1]}
    rows = [
        ride(*edge, minutes)
        for edge, durations in durations_by_edge.items()
        for minutes in durations
    ]
    assert report(network.travel_time_reach, trip_archive=rows) == [
        (CAPITAL, "Centre", "Market", CAPITAL, "North", "Hill", 3.5, 3.5),
        (CAPITAL, "Centre", "Old Town", CAPITAL, "Centre", "Market", 5, 5),
        (CAPITAL, "Centre", "Old Town", CAPITAL, "North", "Hill", 8.5, 10),
    ]


def test_detour_requires_50_percent_over_median_and_five_rides_between_distinct_areas(
    report,
):
    distances_by_od = {
        (OLD_TOWN, HILL): [2, 2, 4, 4, 6, 6.5],
        (HILL, OLD_TOWN): [1, 1, 1, 9],
    }
    distances_by_od |= {
        (MARKET, MARKET): [1, 1, 1, 1, 9],
        (MARKET, OUTSIDE): [1, 1, 1, 1, 9],
    }
    rows = [
        ride(*od_pair, km=km)
        for od_pair, distances in distances_by_od.items()
        for km in distances
    ]
    assert report(indicators.route_detours, trip_archive=rows) == [
        ("a", DAY, 1, 6.5, 4, 6, 1.625)
    ]


def test_flow_rollup_aggregates_each_level_and_groups_null_names_separately(report):
    unnamed_area = (None, "North")
    rows = [ride_ends(to=unnamed_area)] * 2 + [
        ride_ends("b", ("Market", "Centre"), unnamed_area)
    ]
    rows += [ride_ends("a", unnamed_area, ("Old Town", "Centre"))]
    assert [row[1:] for row in report(indicators.od_flow_rollup, od_archive=rows)] == [
        ("district", CAPITAL, "Centre", None, CAPITAL, "North", None, 3, 2, 1),
        ("district", CAPITAL, "North", None, CAPITAL, "Centre", None, 1, 1, 3),
        ("province", CAPITAL, None, None, CAPITAL, None, None, 4, 2, 4),
        ("sub_district", CAPITAL, "Centre", "Market", CAPITAL, "North", None, 1, 1, 0),
        (
            "sub_district",
            CAPITAL,
            "Centre",
            "Old Town",
            CAPITAL,
            "North",
            None,
            2,
            1,
            1,
        ),
        (
            "sub_district",
            CAPITAL,
            "North",
            None,
            CAPITAL,
            "Centre",
            "Old Town",
            1,
            1,
            2,
        ),
    ]


def test_hourly_speeds_are_compared_with_district_free_flow_speed(report):
    # Speeds in km/h from the third point: 24 and 30; after 01:00, 36, 60, 0, 60 (no area) and 210.
    rows = [move(3360, northbound_path(-0.4, -0.4, 0, 0.5, 1.1, 2.1, 2.1, 3.1, -0.4))]
    assert report(indicators.district_speed_profile, trip_archive=rows) == [
        (CAPITAL, "Centre", 0, 2, 27, 29.1, 34.2, 27 / 34.2),
        (CAPITAL, "Centre", 1, 1, 36, 36, 34.2, 36 / 34.2),
        (CAPITAL, "North", 1, 2, 30, 51, 51, 30 / 51),
    ]


def test_iqr_filter_drops_outliers_and_keeps_nothing_when_iqr_is_zero(report):
    # Speeds of 24, 30, 30, 36 and 120 km/h give IQR bounds of 21 and 45.
    rows = [
        move(0, northbound_path(0, 0.4, 0.9, 1.4, 2, 4)),
        move(0, northbound_path(0, 0.5, 1), id="b"),
    ]
    assert report(indicators.move_speed_without_outliers, trip_archive=rows) == [
        ("a", DAY, 1, 5, 4, 30),
        ("b", DAY, 1, 2, 0, None),
    ]


def test_stay_is_counted_in_every_matching_band_and_overlapping_hour(report):
    rows = [
        stay(0, 840),
        stay(3000, 3900),
        stay(0, 12_000),
        stay(0, 60_000, province=""),
    ]
    assert [
        row[2:] for row in report(indicators.stay_duration_bands, trip_archive=rows)
    ] == [
        ("15-200", 1, 200, [1] * 4 + [0] * 20),
        ("<15", 1, 14, [1] + [0] * 23),
        ("<=15", 2, 29, [2, 1] + [0] * 22),
    ]


def test_hot_spots_link_across_consecutive_hours_but_not_gaps_or_midnight(report):
    # Each step north is 115 metres. The 24 pickups at 10:00 are one below the minimum cluster size.
    pickup_groups = [
        (0, 0, 25),
        (7, 0, 25),
        (8, 1, 30),
        (9, 2, 30),
        (10, 2, 24),
        (11, 2, 25),
        (23, 0, 25),
    ]
    rows = [
        ride_ends(hour=hour, at=(LAT + steps / 1000, LON))
        for hour, steps, num_pickups in pickup_groups
        for _ in range(num_pickups)
    ]
    assert [
        row[1:] for row in report(hotspots.hot_spot_lifetimes, od_archive=rows)
    ] == [
        ("00-000", 0, 0, 1, 25, 0),
        ("07-000", 7, 9, 3, 85, 8),
        ("11-000", 11, 11, 1, 25, 11),
        ("23-000", 23, 23, 1, 25, 23),
    ]


def test_catchments_follow_densest_neighbour_including_diagonals_and_break_ties_west(
    report,
):
    pickups_by_cell = {(0, 0): 1, (1, 1): 2, (2, 1): 3, (3, 1): 3, (5, 1): 1}
    cell_size_deg = 0.0022458
    rows = [
        ride_ends(at=((y + 0.5) * cell_size_deg, (x + 0.5) * cell_size_deg))
        for (x, y), count in pickups_by_cell.items()
        for _ in range(count)
    ]
    assert report(hotspots.pickup_catchments, od_archive=rows) == [
        (0, 0, 1, 2, 1, 2, 9),
        (1, 1, 2, 2, 1, 1, 9),
        (2, 1, 3, 2, 1, 0, 9),
        (3, 1, 3, 2, 1, 1, 9),
        (5, 1, 1, 5, 1, 0, 1),
    ]


def test_frequent_place_requires_three_stays_by_same_vehicle(report):
    rows = [
        stay(0, 600),
        stay(0, 600),
        stay(0, 900, 13.7006, trip_date=DAY + timedelta(1)),
    ]
    rows += [stay(0, 600, *HILL)] * 2 + [stay(0, 600, *HILL, id="b")]
    expected = [("a", 0, 3, 2, 35, 13.7002, LON)]
    assert report(hotspots.vehicle_frequent_places, trip_archive=rows) == expected
