"""Entry points for maintaining a dataset's trip archive.

Jobs that write tables use the given warehouse, or create one in the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans.archive import repair, upgrade
from cabflow.plans.inputs import trips
from cabflow.runtime import entry_point
from cabflow.sources.warehouse import Warehouse


@entry_point
def audit_trip_archive(spark: SparkSession, dataset: str) -> DataFrame:
    """Check every vehicle-day for sequence number errors, overlaps and malformed point lists."""
    return repair.audit_trips(trips(spark, dataset))


@entry_point
def compact_trip_archive(
    spark: SparkSession, dataset: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove duplicate rows left by reruns, and quarantine vehicle-days with conflicting versions."""
    return repair.compact_trips(
        trips(spark, dataset), warehouse or Warehouse.new(spark)
    )


@entry_point
def migrate_point_lists(
    spark: SparkSession, dataset: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert the archive's JSON point lists into the typed arrays of the trip table."""
    archive = trips(spark, dataset, spread=True)
    return upgrade.migrate_point_lists(archive, warehouse or Warehouse.new(spark))


@entry_point
def simplify_routes(spark: SparkSession, dataset: str) -> DataFrame:
    """Simplify the point lists of moves for map display, with a tolerance of 50 m."""
    return upgrade.simplify_routes(trips(spark, dataset, spread=True))
