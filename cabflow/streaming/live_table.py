"""The live trip table, in which finalized episodes are append-only.

Each day is sub-partitioned by ``lot``: one partition per batch for the episodes it finalized, and
one for open episodes. When a late ping invalidates finalized episodes, its batch writes a
*retraction* alongside their replacements: a tombstone row that deletes the vehicle-day's episodes
after a given sequence number in all earlier batch partitions. Retractions are applied on read
(merge-on-read), so other vehicles' files are not rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from cabflow.operators.tracks import VEHICLE_DAY_KEYS
from cabflow.sources import schemas
from cabflow.sources.lookups import apply_data_skipping_filter
from cabflow.sources.tables import WHOLE_TABLE, Layout, Partition, Table
from cabflow.sources.warehouse import Warehouse

OPEN_PARTITION = "open"

# An episode ending at a restart point records it. Retractions have only keys and `retracts_after`.
_LIVE_TRIP_COLUMNS = {
    **schemas.TRIPS,
    "restart_second": "int",
    "settled_second": "int",
    "retracts_after": "int",
}


class LiveTripTable(Table):
    """A table with the same read schema as the trip table. Partitions are months or days."""

    @classmethod
    def of(cls, warehouse: Warehouse) -> LiveTripTable:
        """Return the warehouse's ``live_trips`` table."""
        layout = Layout.daily(_LIVE_TRIP_COLUMNS, "trip_date", "lot").clustered(
            "id", "trip_sequence"
        )
        return cls(warehouse.spark, f"{warehouse.folder}/live_trips", layout)

    def read(self, partitions: Sequence[Partition] = WHOLE_TABLE) -> DataFrame:
        """Read the current episodes, with retractions applied."""
        return _drop_retracted(self._scan(partitions)).select(*schemas.TRIPS)

    def restarts(self, vehicles: DataFrame, days: Sequence[Partition]) -> DataFrame:
        """Return valid restart points on ``days`` for at least each ``id`` in ``vehicles``."""
        return _select_restart_points(
            _drop_retracted(
                apply_data_skipping_filter(self._scan(days), "id", vehicles)
            )
        )

    def restarts_of_batch(self, batch_id: int, days: Sequence[Partition]) -> DataFrame:
        """Return the latest batch's restart points on ``days``. None can be retracted yet."""
        return _select_restart_points(
            self._scan([(*day, str(batch_id)) for day in days])
        )

    def compact(self, days: Sequence[Partition]) -> None:
        """Compact each day's finalized batch partitions into one, dropping retracted episodes.

        The streaming job must be stopped during compaction and can resume afterwards.
        """
        for day in self.partitions(days, depth=2):
            batch_partitions = [
                leaf for leaf in self.partitions([day]) if leaf[-1] != OPEN_PARTITION
            ]
            latest_batch_id = lit(
                max((int(leaf[-1]) for leaf in batch_partitions), default=0)
            )
            self.rewrite(
                batch_partitions,
                lambda df, batch_id=latest_batch_id: _drop_retracted(df).withColumn(
                    "lot", batch_id
                ),
            )


def _select_restart_points(episodes: DataFrame) -> DataFrame:
    restart_columns = ("trip_sequence", "restart_second", "settled_second")
    return episodes.where(isnotnull("restart_second")).select(
        *VEHICLE_DAY_KEYS, *restart_columns
    )


def _drop_retracted(df: DataFrame) -> DataFrame:
    batch_id = col("lot").try_cast("bigint")
    retractions = df.where(isnotnull("retracts_after")).select(
        *(col(key).alias(f"of_{key}") for key in VEHICLE_DAY_KEYS),
        col("retracts_after").alias("after"),
        batch_id.alias("since"),
    )
    join_conditions = [col(key) == col(f"of_{key}") for key in VEHICLE_DAY_KEYS]
    join_conditions += [col("trip_sequence") > col("after"), batch_id < col("since")]
    return df.where(isnull("retracts_after")).join(retractions, join_conditions, "anti")
