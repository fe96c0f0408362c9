"""Point lookups of vehicle-days without a full table scan.

Ping files are sorted by vehicle and time, in small row groups and pages. A lookup has three steps:
partition pruning lists only the requested days and vehicle buckets, predicate pushdown lets Parquet
statistics and dictionaries skip other vehicles' row groups and pages, and a semi-join selects the
exact rows. The first two steps are optimizations; only the semi-join determines the result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cabflow.functions.clock import timestamp_from_day_second
from cabflow.operators.joins import broadcast_if_small
from cabflow.runtime import materialize
from cabflow.sources import schemas
from cabflow.sources.tables import Layout, Table, day_partitions
from cabflow.sources.warehouse import Warehouse

# The partition layout depends on the bucket count, so it must not change for an existing table.
_VEHICLE_BUCKETS = 16

# Maximum IN-list size. A longer list matches nearly every row group and only adds task overhead.
_LISTED_IDS = 10_000


@dataclass(frozen=True)
class PingLookup:
    """Lookups by vehicle and date in a ping table, such as ``warehouse.pings``."""

    table: Table

    @classmethod
    def bucketed(cls, warehouse: Warehouse) -> PingLookup:
        """Use a dedicated table bucketed by vehicle, so a lookup opens 1/16 of a day's files."""
        layout = Layout.daily(schemas.PINGS, "date_time").clustered(
            "vehicle_id", "date_time"
        )
        layout = layout.with_buckets("vehicle_id", _VEHICLE_BUCKETS)
        return cls(warehouse.side_table("pings_by_vehicle", layout))

    def store(self, pings: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite every day partition that ``pings`` cover, without filtering or deduplicating.

        Args:
            days: additional days to overwrite. Those with no rows in ``pings`` are left empty.
        """
        overwrite_partitions = day_partitions(days)
        if self.table.partitions(depth=1):
            overwrite_partitions += self.table.partitions_of(pings, depth=2)
        self.table.replace(
            pings.withColumn("delivery", lit("whole-day")), overwrite_partitions
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return the stored pings of the requested vehicle-days. Ids must match exactly.

        Requests are deduplicated. Those with a null key or no stored pings return no rows.

        Args:
            requests: ``vehicle_id`` and ``date``. An optional ``from_second`` column excludes
                pings before that second of the day.
        """
        from_second = (
            col("from_second") if "from_second" in requests.columns else lit(0)
        )
        unique_requests = materialize(
            requests.groupBy("vehicle_id", col("date").cast("date").alias("date"))
            .agg(F.min(coalesce(from_second, lit(0))).alias("second"))
            .withColumn("since", timestamp_from_day_second(col("date"), col("second")))
            .dropna()
        )
        partitions = self.table.partitions_of(
            unique_requests.withColumnRenamed("date", "date_time"),
            depth=len(self.table.layout.derived),
        )
        ping_time = col("date_time")
        join_condition = [
            col("vehicle_id") == col("wanted_id"),
            ping_time.cast("date") == col("date"),
            ping_time >= col("since"),
        ]
        keys = unique_requests.withColumnRenamed("vehicle_id", "wanted_id")
        candidates = apply_data_skipping_filter(
            self.table.read(partitions), "vehicle_id", unique_requests
        )
        return candidates.join(
            broadcast_if_small(keys, keys.count()), join_condition, "semi"
        )


def apply_data_skipping_filter(
    df: DataFrame, column: str, keys: DataFrame
) -> DataFrame:
    """Push down an IN filter on ``column`` so a clustered table scan skips ids not in ``keys``.

    The filter is omitted if there are too many ids, so callers must still join on the keys.
    """
    ids = [row[0] for row in keys.select(column).distinct().take(_LISTED_IDS + 1)]
    return df.where(col(column).isin(ids)) if len(ids) <= _LISTED_IDS else df
