"""Upsert late-arriving, duplicate and corrected pings into the ping table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, max_by, struct, when

from cabflow.operators.joins import broadcast_if_small
from cabflow.runtime import cached, materialize
from cabflow.sources import deliveries, schemas
from cabflow.sources.tables import Layout, Table, day_partitions
from cabflow.sources.warehouse import Warehouse

PING_KEY = ["vehicle_id", "date_time"]

_MERGE_DELIVERY_ID = "merged"


def unmerged_lines(warehouse: Warehouse) -> Table:
    """Return the table of lines rejected during an upsert, with the rejection reason."""
    columns = {**schemas.DELIVERED_LINES, "verdict": "string"}
    layout = Layout(
        columns, ["block"], {"block": lambda: floor(col("line_id") / 10**9)}
    )
    return warehouse.side_table("unmerged_lines", layout)


def upsert_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Idempotently upsert delivered lines by vehicle and timestamp.

    Lines are deduplicated by key, keeping the highest ``line_id``, which replaces all stored pings
    with that key. Only the day partitions affected by the delivery are read and rewritten.

    Returns:
        The upserted pings, with an ``outcome`` of ``inserted`` or ``replaced``.
    """
    missing_vehicle_id = deliveries.is_accepted() & col("vehicle_id").isNull()
    status = when(missing_vehicle_id, "no_vehicle").otherwise(col("verdict"))
    with cached(deliveries.parse_lines(lines).withColumn("verdict", status)) as parsed:
        unmerged_lines(warehouse).upsert(
            parsed.where(~deliveries.is_accepted()), ["line_id"]
        )
        latest = max_by(struct(*schemas.PINGS), "line_id").alias("ping")
        updates = parsed.where(deliveries.is_accepted()).groupBy(*PING_KEY).agg(latest)
        updates = materialize(updates.select("ping.*"))

    day_counts = dict(updates.groupBy(col("date_time").cast("date")).count().collect())
    partitions = day_partitions(sorted(day_counts))
    warehouse.pings.recover()
    # Most delivered lines belong to new day partitions, which have no rows to replace.
    existing_partitions = set(warehouse.pings.partitions(partitions, depth=2))
    existing_days = [
        day
        for day, partition in zip(sorted(day_counts), partitions)
        if partition in existing_partitions
    ]
    late_pings = updates.where(col("date_time").cast("date").isin(existing_days))
    late_count = sum(day_counts[day] for day in existing_days)
    late_keys = broadcast_if_small(late_pings.select(*PING_KEY), late_count)
    matched_keys = (
        warehouse.pings.read(partitions)
        .join(late_keys, PING_KEY, "semi")
        .select(*PING_KEY)
    )
    replaced = broadcast_if_small(
        matched_keys.distinct().withColumn("outcome", lit("replaced")), late_count
    )
    changes = materialize(
        updates.join(replaced, PING_KEY, "left").fillna({"outcome": "inserted"})
    )

    def merge(target: DataFrame) -> DataFrame:
        source = updates.withColumn("delivery", lit(_MERGE_DELIVERY_ID))
        return (
            target.join(late_keys, PING_KEY, "anti")
            .select(*source.columns)
            .unionByName(source)
        )

    warehouse.pings.rewrite(partitions, merge)
    return changes.select(*schemas.PINGS, "outcome")


def read_merged_pings(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Read the ping table after :func:`upsert_lines`, labelled as in :func:`with_outcomes`.

    Upserted pings have their own delivery partitions, so only those are joined to ``changes``.
    """
    partitions = warehouse.pings.partitions()
    merged = warehouse.pings.read(
        [leaf for leaf in partitions if leaf[-1] == _MERGE_DELIVERY_ID]
    )
    unchanged = warehouse.pings.read(
        [leaf for leaf in partitions if leaf[-1] != _MERGE_DELIVERY_ID]
    )
    return with_outcomes(merged, changes).union(
        unchanged.select(*schemas.PINGS, lit("kept"))
    )


def with_outcomes(pings: DataFrame, changes: DataFrame) -> DataFrame:
    """Label merged pings with their outcome from :func:`upsert_lines`, defaulting to ``kept``."""
    outcomes = broadcast_if_small(changes.select(*PING_KEY, "outcome"), changes.count())
    labelled = pings.join(outcomes, PING_KEY, "left").fillna({"outcome": "kept"})
    return labelled.select(*schemas.PINGS, "outcome")
