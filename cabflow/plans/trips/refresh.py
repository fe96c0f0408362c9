"""Incrementally recompute the trips of vehicle-days whose pings have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cabflow.operators.joins import broadcast_if_small
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.operators.tracks import VEHICLE_DAY_KEYS, vehicle_day_columns
from cabflow.operators.trips import build_trips
from cabflow.runtime import materialize, working_data
from cabflow.sources.lookups import PingLookup
from cabflow.sources.tables import Partition, day_partitions
from cabflow.sources.warehouse import Warehouse


class AffectedVehicleDays:
    """The vehicle-day keys and partitions affected by new or changed pings."""

    def __init__(self, changed_pings: DataFrame) -> None:
        valid_pings = changed_pings.where(col("vehicle_id").isNotNull())
        self.keys = materialize(valid_pings.select(*vehicle_day_columns()).distinct())
        vehicles_by_date = dict(self.keys.groupBy("trip_date").count().collect())
        self.partitions: list[Partition] = day_partitions(sorted(vehicles_by_date))
        self._lookup = broadcast_if_small(self.keys, sum(vehicles_by_date.values()))

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to an affected vehicle-day."""
        return df.join(self._lookup, VEHICLE_DAY_KEYS, "semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to an affected vehicle-day."""
        return df.join(self._lookup, VEHICLE_DAY_KEYS, "anti")


def recompute_trips(
    warehouse: Warehouse,
    affected: AffectedVehicleDays,
    areas: AreaIndex,
    rule: StayRule = StayRule(),
) -> None:
    """Rebuild and overwrite the episodes of the affected vehicle-days from their stored pings."""
    requests = affected.keys.toDF("vehicle_id", "date")
    with working_data():
        new_trips = build_trips(
            PingLookup(warehouse.pings).fetch(requests), areas, rule
        )
        warehouse.trips.rewrite(
            affected.partitions,
            lambda existing: affected.outside(existing)
            .select(*new_trips.columns)
            .unionByName(new_trips),
        )


def refresh_trips(
    warehouse: Warehouse,
    changed_pings: DataFrame,
    areas: AreaIndex,
    rule: StayRule = StayRule(),
) -> DataFrame:
    """Update the trip table after pings have been merged into the ping table.

    Returns:
        The episode count and total km of each affected vehicle-day, before and after the refresh.
    """
    affected = AffectedVehicleDays(changed_pings)

    def with_totals(vehicle_days: DataFrame, suffix: str) -> DataFrame:
        stored_trips = affected.among(warehouse.trips.read(affected.partitions))
        totals = stored_trips.groupBy(*VEHICLE_DAY_KEYS).agg(
            count("*").alias(f"episodes_{suffix}"),
            F.sum("total_distance").alias(f"distance_{suffix}"),
        )
        return vehicle_days.join(totals, VEHICLE_DAY_KEYS, "left").fillna(0)

    totals_before = materialize(with_totals(affected.keys, "before"))
    recompute_trips(warehouse, affected, areas, rule)
    return with_totals(totals_before, "after").select(
        *VEHICLE_DAY_KEYS,
        "episodes_before",
        "episodes_after",
        "distance_before",
        "distance_after",
    )
