"""Streaming ingestion jobs: file loading, deduplication and late ping detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from cabflow.functions.clock import seconds_between
from cabflow.operators.joins import join_null_safe, measured
from cabflow.operators.sequences import Sequences, max_before
from cabflow.plans.ingest.loading import write_parsed_lines
from cabflow.runtime import cached
from cabflow.sources import deliveries, schemas
from cabflow.sources.tables import Layout
from cabflow.sources.warehouse import Warehouse
from cabflow.streaming.jobs import StreamingJob

_LATE_PING_COLUMNS = {
    "line_id": "bigint",
    "vehicle_id": "string",
    "date_time": "timestamp_ntz",
    "seconds_behind": "bigint",
}

# Each vehicle's latest event time, and its value before the last batch containing that vehicle.
_LATEST_TIME_COLUMNS = {
    "vehicle_id": "string",
    "newest": "timestamp_ntz",
    "newest_before": "timestamp_ntz",
    "batch": "bigint",
}


def ingest_files(
    inbox: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamingJob:
    """Load the CSV files that land in ``inbox`` into the ping table, as a batch load would."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("delivery", lit(f"files-{batch_id}"))) as lines:
            write_parsed_lines(lines, warehouse)

    raw_lines = deliveries.stream_lines(warehouse.spark, inbox, files_per_batch)
    parsed_lines = deliveries.parse_lines(raw_lines)
    return StreamingJob.of(
        "ingest_files", parsed_lines, write_batch, warehouse, warehouse.pings
    )


def dedupe_pings(pings: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Deduplicate pings across batches, however far apart the duplicates arrive.

    Duplicates share a timestamp, so a batch is compared only with the matching hourly partitions.
    Hashes are compared first, and only pings with a repeated hash are compared on all columns.
    """
    layout = Layout.hourly(schemas.PINGS, "date_time", "batch")
    table = warehouse.side_table("distinct_pings", layout)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours = table.partitions_of(batch_df, depth=3)
        prior_partitions = [
            leaf for leaf in table.partitions(within=hours) if int(leaf[-1]) < batch_id
        ]
        batch_pings, existing_pings = (
            df.withColumn("hash", xxhash64(*schemas.PINGS))
            for df in (batch_df, table.read(prior_partitions))
        )
        # Nearly all hashes are unique, so partial aggregation before the shuffle would not help.
        hashes = (
            batch_pings.select("hash")
            .union(existing_pings.select("hash"))
            .repartition("hash")
        )
        duplicate_hashes = measured(
            hashes.groupBy("hash").count().where("count > 1").select("hash")
        )
        candidates, existing_matches = (
            df.join(duplicate_hashes, "hash", "semi")
            for df in (batch_pings, existing_pings)
        )
        first_occurrences = join_null_safe(
            candidates.distinct(), existing_matches, list(schemas.PINGS), "anti"
        )
        new_pings = batch_pings.join(duplicate_hashes, "hash", "anti").unionByName(
            first_occurrences
        )
        table.replace(new_pings.withColumn("batch", lit(batch_id)))

    return StreamingJob.of(
        "dedupe_pings", pings.select(*schemas.PINGS), write_batch, warehouse, table
    )


def flag_late_pings(
    lines: DataFrame, warehouse: Warehouse, max_seconds: int = 600
) -> StreamingJob:
    """Record pings that lag their vehicle's latest event time so far by over ``max_seconds``.

    Batches must arrive in ``line_id`` order. The flagged pings identify the days to recompute.
    """
    table = warehouse.side_table("late_pings", Layout(_LATE_PING_COLUMNS, ["batch"]))
    state_table = warehouse.side_table(
        "newest_times", Layout.bucketed(_LATEST_TIME_COLUMNS, "vehicle_id")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.recover()
        previous_max_time = when(col("batch") < batch_id, col("newest")).otherwise(
            col("newest_before")
        )
        previous_state = state_table.read().select(
            "vehicle_id", previous_max_time.alias("newest_before")
        )
        with cached(batch_df):
            updated_state = measured(
                batch_df.groupBy("vehicle_id")
                .agg(F.max("date_time").alias("newest"))
                .join(previous_state, "vehicle_id", "left")
                .withColumn("newest", greatest("newest", "newest_before"))
                .withColumn("batch", lit(batch_id))
            )
            ordered_pings = Sequences.of(batch_df, ["vehicle_id"], ["line_id"])
            running_max_time = greatest("newest_before", "newest_in_batch")
            table.replace(
                ordered_pings.scan(newest_in_batch=max_before(col("date_time")))
                .rows.join(updated_state, "vehicle_id")
                .withColumn(
                    "seconds_behind",
                    seconds_between(col("date_time"), running_max_time),
                )
                .where(col("seconds_behind") > max_seconds)
            )
        state_table.upsert(updated_state, ["vehicle_id"])

    is_valid = deliveries.is_accepted() & col("vehicle_id").isNotNull()
    pings = (
        deliveries.parse_lines(lines)
        .where(is_valid)
        .select("line_id", "vehicle_id", "date_time")
    )
    return StreamingJob.of("flag_late_pings", pings, write_batch, warehouse, table)
