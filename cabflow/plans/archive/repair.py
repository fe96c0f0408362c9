"""Detect and repair trip table corruption caused by reruns and truncated writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, greatest

from cabflow.operators.joins import measured
from cabflow.operators.sequences import Sequences, max_before
from cabflow.operators.stored_trips import is_readable
from cabflow.operators.tracks import VEHICLE_DAY_KEYS
from cabflow.runtime import materialize
from cabflow.sources.tables import Table, day_partitions
from cabflow.sources.warehouse import Warehouse

EPISODE_KEY = [*VEHICLE_DAY_KEYS, "trip_sequence"]


def audit_trips(trips: DataFrame) -> DataFrame:
    """Count duplicate and missing sequence numbers, bad point lists and overlaps per vehicle-day.

    An episode overlaps if it starts before any earlier episode has ended.
    """
    episodes = trips.select(
        *EPISODE_KEY, "start_time", "end_time", is_readable(trips).alias("ok")
    )
    ordered_episodes = Sequences.of(
        episodes, VEHICLE_DAY_KEYS, ["start_time", "end_time"]
    )
    distinct_count = count_distinct("trip_sequence")
    error_counts = {
        "repeated_numbers": F.count("*") - distinct_count,
        "missing_numbers": F.max("trip_sequence") - distinct_count,
        "bad_lists": count_if(~col("ok")),
        "overlapping": count_if(col("start_time") < col("busy_until")),
    }
    return (
        ordered_episodes.scan(busy_until=max_before(col("end_time")))
        .rows.groupBy(*VEHICLE_DAY_KEYS)
        .agg(
            F.count("*").alias("episodes"),
            *(count.alias(name) for name, count in error_counts.items()),
        )
        .withColumn("is_sound", greatest(*error_counts) == 0)
    )


def get_compaction_tables(
    warehouse: Warehouse, trips: DataFrame
) -> tuple[Table, Table]:
    """Return the clean and quarantine tables that :func:`compact_trips` writes."""
    return tuple(
        warehouse.table_like(name, trips)
        for name in ("clean_trips", "conflicting_trips")
    )


def compact_trips(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write deduplicated rows to the clean table and quarantine conflicting vehicle-days.

    A vehicle-day is in conflict if distinct rows share a sequence number. The correct version
    cannot be determined, so all its rows are quarantined. Vehicle-days quarantined by earlier runs
    are retained.

    Returns:
        Per-date counts of rows read, removed as duplicates, kept and quarantined.
    """
    deduplicated = materialize(
        trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
    )
    conflicts = measured(
        _find_duplicate_keys(deduplicated).select(*VEHICLE_DAY_KEYS).distinct()
    )
    report = deduplicated.groupBy("trip_date").agg(
        F.sum("copies").alias("rows_read"),
        F.sum(col("copies") - 1).alias("repeats_removed"),
    )
    partitions = day_partitions(
        row.trip_date for row in report.select("trip_date").collect()
    )

    clean, quarantine = get_compaction_tables(warehouse, trips)
    quarantine.upsert(
        deduplicated.join(conflicts, VEHICLE_DAY_KEYS, "semi"), VEHICLE_DAY_KEYS
    )
    clean.replace(deduplicated.join(conflicts, VEHICLE_DAY_KEYS, "anti"), partitions)
    clean_trips = clean.read(partitions)
    if not _find_duplicate_keys(clean_trips).isEmpty():
        raise RuntimeError(f"{EPISODE_KEY} does not identify the rows of {clean.path}")

    clean_counts = clean_trips.groupBy("trip_date").agg(
        F.count("*").alias("rows_clean")
    )
    quarantine_counts = (
        quarantine.read(partitions)
        .join(conflicts, VEHICLE_DAY_KEYS, "semi")
        .groupBy("trip_date")
        .agg(
            F.count("*").alias("rows_quarantined"),
            count_distinct("id").alias("vehicles_in_conflict"),
        )
    )
    return (
        report.join(clean_counts, "trip_date", "left")
        .join(quarantine_counts, "trip_date", "left")
        .fillna(0)
    )


def _find_duplicate_keys(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*EPISODE_KEY).count().where(col("count") > 1)
