"""Tests that Python worker memory stays bounded regardless of how many rows Spark sends at once."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence

from cabflow.dates import DateRange
from cabflow.functions import vectorized
from cabflow.operators import outlines
from cabflow.operators.dbscan import dbscan
from cabflow.operators.regions import AreaIndex
from cabflow.operators.trips import build_trips
from cabflow.plans.trips import jobs, refresh, segments
from tests.made_up import AREAS, DAY, make_df, ping

MAX_BYTES = 16 << 20
MAX_BATCH_BYTES = 6 << 20
TAXIS, MINUTES = 600, 500


@pytest.fixture
def one_frugal_task(spark, monkeypatch):
    """Use one shuffle partition and fail the task if its kernel's peak memory exceeds MAX_BYTES."""
    dataframe_cls = type(spark.range(0))
    conf_key = "spark.sql.shuffle.partitions"
    map_in_arrow = dataframe_cls.mapInArrow
    original_partitions = spark.conf.get(conf_key)

    def map_with_memory_limit(df, func, schema):
        def run_with_memory_limit(batches):
            # Exclude the input and the imports triggered by a worker's first array from the peak.
            batches = iter(list(batches))
            pa.array([0])
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_bytes = tracemalloc.get_traced_memory()[1]
            finally:
                tracemalloc.stop()
            if peak_bytes > MAX_BYTES:
                raise MemoryError(f"A kernel took {peak_bytes} bytes")

        return map_in_arrow(df, run_with_memory_limit, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_memory_limit)
    spark.conf.set(conf_key, 1)
    yield
    spark.conf.set(conf_key, original_partitions)


@pytest.fixture
def small_batches(spark, one_frugal_task, monkeypatch):
    """Also fail the task if an input Arrow batch exceeds MAX_BATCH_BYTES."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > MAX_BATCH_BYTES:
            raise MemoryError(f"A worker was sent {batch.nbytes} bytes")
        return batch

    def map_with_batch_limit(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_batch_limit)


@pytest.fixture
def fleet(spark, one_frugal_task):
    """Return pings for taxis that move 1 km every 50 minutes and are otherwise stationary."""
    track_df = make_df(
        spark, "probe_data", [ping(minute, minute // 50) for minute in range(MINUTES)]
    )
    vehicle_ids = sequence(lit(1), lit(TAXIS)).cast("array<string>")
    return track_df.withColumn("vehicle_id", explode(vehicle_ids))


@pytest.fixture(scope="module")
def areas(spark):
    return AreaIndex.of(make_df(spark, "admin_areas", AREAS))


def test_store_and_count_trips_memory_is_bounded(fleet, areas, warehouse):
    counts = jobs.store_and_count_trips(fleet, areas, warehouse, DateRange(DAY, DAY))
    assert counts == (TAXIS * MINUTES, TAXIS * 19, 1)


def test_recompute_trips_memory_is_bounded(fleet, areas, warehouse):
    warehouse.pings.replace(fleet.withColumn("delivery", lit("late")))
    refresh.recompute_trips(warehouse, refresh.AffectedVehicleDays(fleet), areas)
    assert warehouse.trips.read().count() == TAXIS * 19


def test_ping_stay_labels_memory_is_bounded(fleet):
    counts_df = segments.ping_stay_labels(fleet).groupBy("stay_number").count()
    assert dict(counts_df.collect()) == dict.fromkeys(range(1, 11), TAXIS * 50)


def test_convex_hull_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    num_zones, zone_size = 400, 400
    lon, lat = np.divmod(np.arange(num_zones * zone_size) % zone_size, 20.0)
    vertices = pa.StructArray.from_arrays([lon, lat], ["lon", "lat"])
    batch = pa.ListArray.from_arrays(np.arange(num_zones + 1) * zone_size, vertices)
    tracemalloc.start()
    try:
        hulls = outlines._compute_hull(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    square = [{"lon": x, "lat": y} for x, y in ((0, 0), (19, 0), (19, 19), (0, 19))]
    assert hulls.to_pylist() == [square] * num_zones and peak_bytes < batch.nbytes


def test_dbscan_memory_is_bounded(spark, one_frugal_task):
    points_df = spark.range(150_000).selectExpr(
        "id DIV 500 AS stand", "13.7D + id % 500 / 1e6 AS lat", "100.6D AS lon"
    )
    counts_df = dbscan(points_df, ["stand"], 150, 25).groupBy("role", "cluster").count()
    assert counts_df.collect() == [("core", 0, 150_000)]


def test_build_trips_memory_is_bounded(fleet, areas):
    counts_df = (
        build_trips(fleet, areas).groupBy("mobility_type", "total_points").count()
    )
    assert sorted(counts_df.collect()) == [
        ("MOVE", 2, TAXIS * 9),
        ("STAY", 50, TAXIS * 10),
    ]


def test_threshold_sweep_memory_is_bounded(fleet):
    sweep_df = segments.stay_threshold_sweep(fleet, (0.1, 0.3), (5, 60))
    actual = sweep_df.select("max_duration", "stays").collect()
    assert sorted(actual) == [(5, TAXIS * 10)] * 2 + [(60, 0)] * 2


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_kernel_receives_complete_arrays_across_batch_boundaries(spark, batch_rows):
    def identity_kernel(batch):
        return {"owner": np.arange(len(batch)), "seen": batch["numbers"]}

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = [
        (size % 2 or None, list(range(size)))
        for size in (70, 0, 1, 8, 9, 9, 16, 17, 0, 33)
    ]
    df = session.createDataFrame(rows, "key int, numbers array<int>").coalesce(1)
    result_df = vectorized.flat_map(
        df, ["key"], identity_kernel, {"seen": "array<int>"}, long_array="numbers"
    )
    assert result_df.collect() == rows


def test_refresh_trips_batch_size_is_bounded(fleet, small_batches, areas, warehouse):
    warehouse.pings.replace(fleet.withColumn("delivery", lit("late")))
    report_df = refresh.refresh_trips(warehouse, fleet, areas)
    counts_df = report_df.groupBy("episodes_before", "episodes_after").count()
    assert counts_df.collect() == [(0, 19, TAXIS)]


def test_ping_stay_labels_batch_size_is_bounded(fleet, small_batches):
    minute = col("point_index") - 1
    is_correct = col("stay_number") == floor(minute / 50) + 1
    is_correct &= col("seconds_into_stay") == minute % 50 * 60
    counts_df = segments.ping_stay_labels(fleet).groupBy(is_correct).count()
    assert counts_df.collect() == [(True, TAXIS * MINUTES)]


def test_dbscan_batch_size_is_bounded(spark, small_batches):
    points_df = spark.range(150_000).selectExpr(
        "id % 3 AS stand", "13.7D + id / 1e9 AS lat", "100.6D AS lon"
    )
    counts_df = (
        dbscan(points_df, ["stand"], 150, 25)
        .groupBy("stand", "role", "cluster")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (stand, "core", 0, 50_000) for stand in range(3)
    ]


def test_store_trips_batch_size_is_bounded(fleet, small_batches, areas, warehouse):
    jobs.store_trips(fleet, areas, warehouse, DateRange(DAY, DAY))
    counts_df = warehouse.trips.read().groupBy("mobility_type", "total_points").count()
    assert sorted(counts_df.collect()) == [
        ("MOVE", 2, TAXIS * 9),
        ("STAY", 50, TAXIS * 10),
    ]


def test_threshold_sweep_batch_size_is_bounded(fleet, small_batches):
    sweep_df = segments.stay_threshold_sweep(fleet, (0.1, 0.15, 0.3), (5, 8, 15))
    actual = sweep_df.select(
        "stays", "vehicle_days", "stay_pings", "median_minutes"
    ).collect()
    assert actual == [(TAXIS * 10, TAXIS, TAXIS * MINUTES, 49)] * 9
