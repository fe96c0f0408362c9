"""The streaming job wrapper, and shared sources and sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabflow.runtime import materialize, working_data
from cabflow.sources.schemas import to_ddl
from cabflow.sources.tables import Layout, Table
from cabflow.sources.warehouse import Warehouse

# Sentinel batch ID for rows merged from completed batches. It never matches a real batch ID.
_MERGED_BATCH_ID = -1


@dataclass(frozen=True)
class StreamingJob:
    """A configured stream writer and its target table."""

    writer: DataStreamWriter
    table: Table

    @classmethod
    def of(
        cls,
        name: str,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], None],
        warehouse: Warehouse,
        table: Table,
    ) -> StreamingJob:
        """Create a job that passes each batch of new or updated rows, and its ID, to ``sink``."""

        def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with working_data():
                sink(batch_df, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(
            write_batch_with_cleanup
        )
        checkpoint_path = f"{warehouse.folder}/_streams/{name}"
        return cls(writer.option("checkpointLocation", checkpoint_path), table)

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, resuming from its checkpoint. It runs until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def make_upsert_sink(
    table: Table, keys: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Return a sink that upserts the updated rows of a streaming aggregation by ``keys``."""
    return lambda batch_df, _: table.upsert(batch_df, keys)


def hourly_partials_layout(partials: DataFrame, time_column: str) -> Layout:
    """Return the partials layout for :func:`make_incremental_agg_sink`, partitioned by hour."""
    return Layout.hourly(dict(partials.dtypes) | {"batch": "bigint"}, time_column)


def make_incremental_agg_sink(
    compute_partials: Callable[[DataFrame], DataFrame],
    partials_table: Table,
    merge_partials: Callable[[DataFrame], DataFrame],
    compute_totals: Callable[[DataFrame], DataFrame],
    totals_table: Table,
    keys: Sequence[str],
) -> Callable[[DataFrame, int], None]:
    """Return a windowed aggregation sink that handles arbitrarily late rows without a state store.

    Each batch is pre-aggregated into ``partials_table``, which uses :func:`hourly_partials_layout`.
    In the affected hours, the current batch's rows are kept separate so that a replay overwrites
    them, while those of all earlier batches are merged. After any number of batches, an hour thus
    has one directory and at most two rows per key, from which ``totals_table`` is updated.

    Args:
        merge_partials: combines the partial aggregates of several batches into one row per key.
        compute_totals: computes the final aggregates from the merged partials.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_partials = materialize(
            compute_partials(batch_df).withColumn("batch", lit(batch_id))
        )
        hours = partials_table.partitions_of(batch_partials)

        def combine_with_existing(existing_df: DataFrame) -> DataFrame:
            prior_partials = merge_partials(existing_df.where(col("batch") != batch_id))
            return prior_partials.withColumn(
                "batch", lit(_MERGED_BATCH_ID)
            ).unionByName(batch_partials)

        partials_table.recover()
        if partials_table.partitions(hours):
            partials_table.rewrite(hours, combine_with_existing)
        else:
            partials_table.replace(batch_partials)
        totals_table.upsert(
            compute_totals(merge_partials(partials_table.read(hours))), keys
        )

    return write_batch


def stream_parquet(
    spark: SparkSession,
    folder: str,
    columns: dict[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a stream."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
