"""Regression tests for shuffles, pruning and pushdown in the physical plans of the core jobs."""

import re
from datetime import date

import pytest

from cabflow.dates import DateRange
from cabflow.operators import stored_trips
from cabflow.operators.trips import build_trips
from cabflow.plans import inputs
from cabflow.plans.hotspots import queries as hotspots
from cabflow.plans.indicators import queries as indicators
from cabflow.plans.tracks import driving, places, supply
from cabflow.plans.trips.jobs import filter_by_date_range
from cabflow.runtime import working_data


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(spark, plan_of, monkeypatch):
    """Yield a function that returns the plan of each checkpoint, then the plan of the result."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    with working_data():
        yield lambda result_df: [*plans, plan_of(result_df)]


@pytest.fixture(scope="module")
def by_month(spark, small, tmp_path_factory):
    """Return the path to a copy of the archives partitioned by month."""
    output_dir = tmp_path_factory.mktemp("by_month")
    for name in ("trip_archive.parquet", "od_archive.parquet"):
        df = spark.read.parquet(f"{small}/{name}")
        df.write.partitionBy("partition_month").parquet(f"{output_dir}/{name}")
    return str(output_dir)


@pytest.fixture(scope="module")
def areas(spark, small):
    return inputs.load_area_index(spark, small)


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_build_trips_shuffles_once_and_reads_five_columns(spark, small, areas, plan_of):
    plan = plan_of(build_trips(inputs.pings(spark, small), areas))
    assert all(
        steps(plan, name) == 1 for name in ("Exchange", "MapInArrow", "ArrowEvalPython")
    )
    read_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert read_columns == ["vehicle_id", "lat", "lon", "date_time", "for_hire_light"]


def test_speeding_runs_and_district_visits_shuffle_once(spark, small, areas, plan_of):
    pings_df = inputs.pings(spark, small)
    assert steps(plan_of(driving.speeding_runs(pings_df)), "Exchange") == 1
    assert steps(plan_of(places.district_visits(pings_df, areas)), "Exchange") == 1


def test_rides_and_speeds_avoid_shuffle_and_validate_point_lists_once(
    spark, small, areas, plan_of
):
    trips_df = inputs.trips(spark, small)
    for df in (
        stored_trips.rides_with_areas(trips_df, areas),
        stored_trips.speed_points(trips_df),
    ):
        plan = plan_of(df)
        assert steps(plan, "Exchange") == 0 and "EqualTo(mobility_type,MOVE)" in plan
        assert sum("RLIKE" in line for line in plan.splitlines()) == 1


def test_area_filter_does_not_duplicate_lookup_udf(spark, small, areas, plan_of):
    plan = plan_of(supply.supply_and_demand(inputs.pings(spark, small), areas))
    assert steps(plan, "ArrowEvalPython") == 1


def test_date_range_filter_prunes_partitions_and_is_pushed_down(
    spark, small, tmp_path, plan_of
):
    inputs.pings(spark, small).write.partitionBy("partition_month").parquet(
        str(tmp_path / "t")
    )
    day = date(2023, 2, 1)
    stored_df = spark.read.parquet(str(tmp_path / "t"))
    plan = plan_of(filter_by_date_range(stored_df, "date_time", DateRange(day, day)))
    assert re.search(r"PartitionFilters: .*partition_month.*202302", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_time.*LessThan\(date_time", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        indicators.total_trip_summary,
        indicators.od_heatmap,
        indicators.stay_hourly_volume,
        hotspots.od_density_map,
        hotspots.stay_hot_spot_bands,
    ],
)
def test_month_filter_prunes_partitions_in_every_scan(spark, by_month, plans_of, query):
    plans = "".join(plans_of(query(spark, by_month, month="202211")))
    pruned_scans = re.findall(
        r"PartitionFilters: .*partition_month#\d+ = 202211", plans
    )
    assert len(pruned_scans) == steps(plans, "Scan parquet") > 0


def test_speeding_area_scans_one_day_and_checkpoints_five_columns(
    spark, by_month, plans_of
):
    date_range = DateRange(date(2022, 12, 1), date(2022, 12, 1))
    first, *later = plans_of(
        indicators.speeding_area(spark, by_month, date_range, percent=10)
    )
    assert re.search(r"PartitionFilters: .*202212", first)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(trip_date,2022-12-01", first
    )
    assert (
        "Output [5]: [trip_date" in later[-1]
        and steps("".join(later), "Scan parquet") == 0
    )


def test_sampling_shuffles_only_counts_and_sampled_cells(spark, small, plans_of):
    count_plan, sample_plan = plans_of(indicators.sample_speed_points(spark, small))
    assert not re.search(r"Exchange\nInput .*\bacc#", count_plan)
    nodes_bottom_up = re.findall(
        r"^\(\d+\) (BroadcastHashJoin|Exchange(?=\n.*\bacc#))", sample_plan, re.M
    )
    assert nodes_bottom_up[0] == "BroadcastHashJoin" and "Exchange" in nodes_bottom_up
