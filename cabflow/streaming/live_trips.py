"""Incremental trip table maintenance that recomputes only what a late ping can affect.

A *restart point* is a ping from which a vehicle-day can be segmented as if it began there. Each
vehicle-day buffers a *tail*: its pings since the latest restart point. New pings are appended to
the tail, and only the tail is re-segmented into episodes. Finalized episodes are written once, and
open ones are overwritten.

A ping late enough to invalidate that restart point rewinds its vehicle to the last restart point
it cannot affect. Only that vehicle's pings from there on are fetched from the ping table, and its
later episodes are retracted. A vehicle-day is fully recomputed if another job has written pings
for that day, or if a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cabflow.functions.clock import day_text, second_of_day
from cabflow.operators.joins import broadcast_if_small
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.operators.tracks import VEHICLE_DAY_KEYS, is_usable, vehicle_day_columns
from cabflow.operators.trips import build_trips_with_restarts
from cabflow.runtime import materialize
from cabflow.sources import schemas
from cabflow.sources.lookups import PingLookup
from cabflow.sources.tables import Layout, Partition
from cabflow.sources.warehouse import Warehouse
from cabflow.streaming.live_table import OPEN_PARTITION, LiveTripTable

_PING_COLUMNS = ("vehicle_id", "date_time", "lat", "lon", "for_hire_light")

# A tail ping, the number of finalized episodes before the tail, the last second its restart point
# depends on, and the version of the day's pings from other jobs when the tail was computed.
_TAIL_COLUMNS = {
    **{name: schemas.PINGS[name] for name in _PING_COLUMNS},
    "earlier": "int",
    "settled": "int",
    "basis": "string",
}

_STREAM_DELIVERY_PREFIX = "pings-"

# The start of a day does not depend on any ping.
_INITIAL_DAY_STATE = {"earlier": 0, "from_second": 0, "settled": -1}


class LiveTrips:
    """Maintains the episodes in ``table`` and the tails needed to update them incrementally."""

    def __init__(self, warehouse: Warehouse, areas: AreaIndex, rule: StayRule) -> None:
        self.table = LiveTripTable.of(warehouse)
        self._tails = warehouse.side_table(
            "live_tails", Layout.daily(_TAIL_COLUMNS, "date_time")
        )
        self._pings = warehouse.pings
        self._areas = areas
        self._rule = rule

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch of pings and update the episodes of the affected vehicle-days."""
        new_pings = _key_by_vehicle_day(batch_df)
        delivery = f"{_STREAM_DELIVERY_PREFIX}{batch_id}"
        days = self._tails.partitions_of(new_pings)
        existing_partitions = self._pings.partitions(days)
        self._pings.replace(batch_df.withColumn("delivery", lit(delivery)))
        if not days:
            return
        self._tails.recover()
        self.table.recover()

        tails = self._tails.read(days).select("*", *vehicle_day_columns())
        is_replay = any(leaf[-1] == delivery for leaf in existing_partitions)
        day_states = materialize(
            _get_affected_day_states(
                new_pings, tails, self._basis(existing_partitions), is_replay
            )
        )
        state_count, recompute_count = day_states.agg(
            count("*"), count_if("redo")
        ).first()
        incremental_states = broadcast_if_small(
            day_states.where("NOT redo"), state_count
        )
        pings = new_pings.union(_key_by_vehicle_day(tails)).join(
            incremental_states, VEHICLE_DAY_KEYS, "semi"
        )
        if recompute_count:
            rewound_states = materialize(
                self._rewound(day_states.where("redo"), recompute_count, days)
            )
            requests = rewound_states.withColumnsRenamed(
                {"id": "vehicle_id", "trip_date": "date"}
            )
            pings = pings.union(
                _key_by_vehicle_day(PingLookup(self._pings).fetch(requests))
            )
            day_states = day_states.where("NOT redo").unionByName(
                rewound_states.drop("from_second")
            )
        self._revise(
            materialize(pings.select(*_PING_COLUMNS)),
            day_states,
            state_count,
            days,
            batch_id,
        )

    def _basis(self, delivery_partitions: list[Partition]) -> Column:
        """Return the version of other jobs' pings for each ``trip_date``, or null if none exist."""
        external_partitions = [
            leaf
            for leaf in delivery_partitions
            if not leaf[-1].startswith(_STREAM_DELIVERY_PREFIX)
        ]
        external_version = lit(None).cast("string")
        for day in {leaf[1] for leaf in external_partitions}:
            version = self._pings.version(
                [leaf for leaf in external_partitions if leaf[1] == day]
            )
            external_version = when(
                day_text(col("trip_date")) == day, version
            ).otherwise(external_version)
        return external_version

    def _rewound(
        self, day_states: DataFrame, state_count: int, days: list[Partition]
    ) -> DataFrame:
        """Rewind vehicle-days to the last restart point that their new pings cannot affect."""
        late_states = day_states.where("NOT from_start")
        latest_restarts = (
            self.table.restarts(late_states, days)
            .join(broadcast_if_small(late_states, state_count), VEHICLE_DAY_KEYS)
            .where(col("settled_second") < col("first"))
            .groupBy(*VEHICLE_DAY_KEYS)
            .agg(
                F.max("trip_sequence").alias("earlier"),
                F.max("restart_second").alias("from_second"),
                F.max("settled_second").alias("settled"),
            )
        )
        return (
            day_states.drop(*_INITIAL_DAY_STATE)
            .join(latest_restarts, VEHICLE_DAY_KEYS, "left")
            .fillna(_INITIAL_DAY_STATE)
        )

    def _revise(
        self,
        pings: DataFrame,
        day_states: DataFrame,
        state_count: int,
        days: list[Partition],
        batch_id: int,
    ) -> None:
        """Rebuild episodes and tails from ``pings``, offsetting sequence numbers by ``earlier``."""
        sequence_offsets = broadcast_if_small(
            day_states.select(*VEHICLE_DAY_KEYS, "earlier"), state_count
        )
        episodes = (
            build_trips_with_restarts(pings, self._areas, self._rule)
            .join(sequence_offsets, VEHICLE_DAY_KEYS)
            .withColumn(
                "lot", when(col("is_final"), str(batch_id)).otherwise(OPEN_PARTITION)
            )
            .withColumn("trip_sequence", col("trip_sequence") + col("earlier"))
            .select(*schemas.TRIPS, "restart_second", "settled_second", "lot")
        )
        retractions = day_states.where("redo").select(
            *VEHICLE_DAY_KEYS,
            col("earlier").alias("retracts_after"),
            lit(str(batch_id)).alias("lot"),
        )

        def upsert_episodes(existing_df: DataFrame) -> DataFrame:
            updates = episodes.unionByName(retractions, allowMissingColumns=True)
            return existing_df.join(
                sequence_offsets, VEHICLE_DAY_KEYS, "anti"
            ).unionByName(updates, allowMissingColumns=True)

        target_partitions = [
            (*day, subpartition)
            for day in days
            for subpartition in (OPEN_PARTITION, str(batch_id))
        ]
        self.table.rewrite(target_partitions, upsert_episodes)

        grouped_restarts = self.table.restarts_of_batch(batch_id, days).groupBy(
            *VEHICLE_DAY_KEYS
        )
        latest_restarts = grouped_restarts.agg(
            F.max("trip_sequence").alias("final"),
            F.max("restart_second").alias("tail_second"),
            F.max("settled_second").alias("now_settled"),
        )
        updated_states = day_states.join(
            latest_restarts, VEHICLE_DAY_KEYS, "left"
        ).select(
            *VEHICLE_DAY_KEYS,
            coalesce("final", "earlier").alias("earlier"),
            coalesce("now_settled", "settled").alias("settled"),
            coalesce("tail_second", lit(0)).alias("tail_second"),
            "basis",
        )
        tails = (
            _key_by_vehicle_day(pings)
            .join(
                broadcast_if_small(materialize(updated_states), state_count),
                VEHICLE_DAY_KEYS,
            )
            .where(second_of_day(col("date_time")) >= col("tail_second"))
            .select(*_TAIL_COLUMNS)
        )

        def upsert_tails(existing_df: DataFrame) -> DataFrame:
            unchanged_tails = existing_df.select("*", *vehicle_day_columns()).join(
                sequence_offsets, VEHICLE_DAY_KEYS, "anti"
            )
            return unchanged_tails.select(*_TAIL_COLUMNS).union(tails)

        self._tails.rewrite(days, upsert_tails)


def _key_by_vehicle_day(pings: DataFrame) -> DataFrame:
    return pings.where(is_usable()).select(*vehicle_day_columns(), *_PING_COLUMNS)


def _get_affected_day_states(
    new_pings: DataFrame, tails: DataFrame, external_version: Column, is_replay: bool
) -> DataFrame:
    """Return each affected vehicle-day's state, with ``redo`` set if its tail is not sufficient."""
    ping_second = second_of_day(col("date_time"))
    previous_states = tails.groupBy(*VEHICLE_DAY_KEYS).agg(
        F.max("earlier").alias("earlier"),
        coalesce(F.max("settled"), F.max(ping_second)).alias("settled"),
        F.max("basis").alias("basis"),
    )
    needs_full_recompute = lit(is_replay) | ~external_version.eqNullSafe(col("basis"))
    needs_recompute = needs_full_recompute | (col("first") <= col("settled"))
    return (
        new_pings.groupBy(*VEHICLE_DAY_KEYS)
        .agg(F.min(ping_second).alias("first"))
        .join(previous_states, VEHICLE_DAY_KEYS, "left")
        .fillna({name: _INITIAL_DAY_STATE[name] for name in ("earlier", "settled")})
        .withColumns(
            {
                "from_start": needs_full_recompute,
                "redo": needs_recompute,
                "basis": external_version,
            }
        )
    )
