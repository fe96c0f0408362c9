"""Log and summarize trip job runs for cluster sizing."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, lit, struct

from cabflow.dates import DateRange, format_day
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.plans.trips.jobs import store_and_count_trips
from cabflow.sources import schemas
from cabflow.sources.warehouse import Warehouse

# Cluster configuration: (executor count, cores per executor, memory per executor).
Config = tuple[int, int, str]

_RESOURCE_COLUMNS = ["executor_instances", "executor_cores", "executor_memory"]


def run_trips(
    pings: DataFrame,
    areas: AreaIndex,
    warehouse: Warehouse,
    days: DateRange,
    rule: StayRule = StayRule(),
) -> dict[str, object]:
    """Write the trips for a date range and return the run metrics for :func:`log_run`."""
    start_time = time.monotonic()
    counts = store_and_count_trips(pings, areas, warehouse, days, rule)
    elapsed_minutes = (time.monotonic() - start_time) / 60
    now = datetime.now()
    conf = warehouse.spark.conf
    return {
        "process_ts": now.isoformat(),
        "name": "trip",
        "start_date": format_day(days.first),
        "end_date": format_day(days.last),
        "total_date": counts.dates,
        "input_record": counts.pings,
        "output_record": counts.episodes,
        "executor_instances": conf.get("spark.executor.instances", None),
        "executor_cores": conf.get("spark.executor.cores", None),
        "executor_memory": conf.get("spark.executor.memory", None),
        "process_time": round(elapsed_minutes, 2),
        "partition_month": f"{now:%Y%m}",
    }


def log_run(warehouse: Warehouse, entry: dict[str, object]) -> DataFrame:
    """Append the entry to the run log unless it already exists, and return its stored row."""
    values = {
        name: lit(entry[name]).cast(dtype) for name, dtype in schemas.RUN_LOG.items()
    }
    matches_entry = (col("process_ts") == values["process_ts"]) & (
        col("name") == values["name"]
    )
    partitions = [(entry["partition_month"],)]
    if warehouse.run_log.read(partitions).where(matches_entry).isEmpty():
        warehouse.run_log.append(warehouse.spark.range(1).withColumns(values))
    return warehouse.run_log.read(partitions).where(matches_entry)


def run_stats_by_config(runs: DataFrame, configs: Sequence[Config]) -> DataFrame:
    """Return the maximum record counts and run time per number of days and configuration.

    Args:
        configs: cluster configurations to include. The memory string must match exactly.
    """
    matches_config = lit(False)
    for config in configs:
        config_fields = (
            lit(value).alias(name) for name, value in zip(_RESOURCE_COLUMNS, config)
        )
        matches_config |= struct(*_RESOURCE_COLUMNS) == struct(*config_fields)
    metrics = ("input_record", "output_record", "process_time")
    return (
        runs.where(matches_config)
        .groupBy("total_date", *_RESOURCE_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in metrics))
        .withColumn("workers", col("executor_instances") * col("executor_cores"))
        .orderBy("workers", *_RESOURCE_COLUMNS, desc("total_date"))
    )


def run_lengths(stats: DataFrame) -> DataFrame:
    """Return the distinct numbers of days covered by the runs, in descending order."""
    return stats.select("total_date").distinct().orderBy(desc("total_date"))


def config_label() -> Column:
    """Format a run's cluster configuration as a chart label, such as ``3 x 2 cores, 4g``."""
    return format_string("%d x %d cores, %s", *_RESOURCE_COLUMNS).alias("config")
