"""Entry points that set up tables, boundaries and lookups from a dataset directory."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from cabflow.functions.arrays import record
from cabflow.plans.ingest.areas import load_areas
from cabflow.runtime import entry_point, new_output_path
from cabflow.sources import deliveries, schemas
from cabflow.sources.datasets import read_table
from cabflow.sources.lookups import PingLookup
from cabflow.sources.warehouse import LAYOUTS, Warehouse

# Maps each warehouse table to the dataset table that provides its schema.
_SEED_TABLES = {
    "probe_data": "probe_data",
    "trip_point": "trip_archive",
    "od_occupied": "od_archive",
    "spark_stat": "run_stats",
}


@entry_point
def init_tables(
    spark: SparkSession,
    dataset: str,
    folder: str | None = None,
    database: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create the five month-partitioned tables if missing, and list their declared columns.

    Schemas are taken from the dataset's files, except that ``point_list`` gets a structured type.

    Args:
        folder: the warehouse location; defaults to a new directory.
        database: the catalog database to register the tables in; defaults to a new database.
        names: table name overrides, keyed by default name.
    """
    warehouse = Warehouse(
        spark, folder or new_output_path(spark, "warehouse"), names or {}
    )
    for table, source in _SEED_TABLES.items():
        columns = dict(spark.read.parquet(f"{dataset}/{source}.parquet").dtypes)
        if "point_list" in columns:
            columns["point_list"] = schemas.POINT_LIST
        warehouse.declare(table, columns)
    database = database or f"cabflow_{uuid.uuid4().hex}"
    warehouse.register(database)

    column_metadata = [
        record(
            table_name=warehouse.names.get(table, table),
            column_name=column.name,
            data_type=column.dataType,
            is_partition=column.isPartition,
        )
        for table in LAYOUTS
        for column in spark.catalog.listColumns(warehouse.sql_name(database, table))
        if column.name in warehouse.table(table).layout.columns
    ]
    return spark.range(1).select(inline(array(*column_metadata)))


@entry_point
def load_boundaries(
    spark: SparkSession, dataset: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the dataset's GeoJSON features into the area table, quarantining invalid ones."""
    features = read_table(spark, dataset, "area_features")
    return load_areas(features, warehouse or Warehouse.new(spark))


@entry_point
def fetch_vehicle_days(
    spark: SparkSession,
    dataset: str,
    requests: DataFrame | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write all pings to a bucketed lookup table and fetch the requested vehicle-days from it.

    Args:
        requests: ``vehicle_id`` and ``date`` pairs; defaults to those affected by late deliveries.
    """
    lookup = PingLookup.bucketed(warehouse or Warehouse.new(spark))
    lookup.store(read_table(spark, dataset, "probe_data"))
    if requests is None:
        lines = read_table(spark, dataset, "probe_lines")
        late_lines = deliveries.parse_lines(
            lines.where(col("file_name").endswith(".late.csv"))
        )
        requests = late_lines.where(deliveries.is_accepted()).withColumnRenamed(
            "date_time", "date"
        )
    return lookup.fetch(requests)
