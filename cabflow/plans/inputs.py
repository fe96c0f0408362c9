"""Read entry point inputs from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabflow.dates import check_month
from cabflow.operators.regions import AreaIndex
from cabflow.sources.datasets import read_table

# Default province for city-level reports.
CAPITAL = "Velmora"


def pings(spark: SparkSession, dataset: str, month: str | None = None) -> DataFrame:
    """Read the stored GPS pings, optionally filtered to one ``yyyyMM`` month."""
    return _filter_by_month(read_table(spark, dataset, "probe_data"), month)


def trips(
    spark: SparkSession, dataset: str, month: str | None = None, spread: bool = False
) -> DataFrame:
    """Read the archived STAY and MOVE episodes, optionally filtered to one ``yyyyMM`` month."""
    return _filter_by_month(read_table(spark, dataset, "trip_archive", spread), month)


def rides(
    spark: SparkSession, dataset: str, month: str | None = None, spread: bool = False
) -> DataFrame:
    """Read the archived origins and destinations of occupied rides, optionally for one month."""
    return _filter_by_month(read_table(spark, dataset, "od_archive", spread), month)


def load_area_index(spark: SparkSession, dataset: str) -> AreaIndex:
    """Build a lookup index from the current boundaries."""
    return AreaIndex.of(read_table(spark, dataset, "admin_areas"))


def _filter_by_month(df: DataFrame, month: str | None) -> DataFrame:
    return (
        df if month is None else df.where(col("partition_month") == check_month(month))
    )
