"""Streaming jobs that maintain the trip table and the ride origin-destination matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cabflow.operators import stored_trips
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.plans.indicators.flows import DISTRICT_PAIR
from cabflow.sources.tables import Layout
from cabflow.sources.warehouse import Warehouse
from cabflow.streaming.jobs import StreamingJob, make_upsert_sink
from cabflow.streaming.live_trips import LiveTrips


def trip_episodes(
    pings: DataFrame,
    warehouse: Warehouse,
    areas: AreaIndex,
    rule: StayRule = StayRule(),
) -> StreamingJob:
    """Write incoming pings and maintain their episodes in the ``live_trips`` table."""
    live_trips = LiveTrips(warehouse, areas, rule)
    return StreamingJob.of(
        "trip_episodes", pings, live_trips.add, warehouse, live_trips.table
    )


def ride_matrix(
    trips: DataFrame, warehouse: Warehouse, areas: AreaIndex
) -> StreamingJob:
    """Maintain monthly ride counts, km and minutes per district pair from finalized episodes."""
    keys = ["partition_month", *DISTRICT_PAIR]
    totals = (
        stored_trips.rides_with_areas(trips, areas)
        .groupBy(*keys)
        .agg(
            count("*").alias("rides"),
            F.sum("total_distance").alias("total_km"),
            F.sum("total_time").alias("total_minutes"),
        )
    )
    table = warehouse.side_table(
        "ride_matrix", Layout(dict(totals.dtypes), ["partition_month"])
    )
    return StreamingJob.of(
        "ride_matrix", totals, make_upsert_sink(table, keys), warehouse, table
    )


def uncounted_rides(trips: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Quarantine rides that :func:`ride_matrix` cannot count because their points are malformed."""
    table = warehouse.side_table(
        "uncounted_rides", Layout(dict(trips.dtypes), ["batch"])
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df.withColumn("batch", lit(batch_id)))

    malformed_rides = stored_trips.unreadable(trips.where(stored_trips.is_ride()))
    return StreamingJob.of(
        "uncounted_rides", malformed_rides, write_batch, warehouse, table
    )
