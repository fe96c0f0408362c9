"""Tests for table overwrites, upserts, crash recovery and table creation."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from cabflow.plans.ingest.queries import init_tables
from cabflow.runtime import new_output_path
from cabflow.sources import schemas
from cabflow.sources.tables import Layout, Table, day_partitions
from cabflow.sources.warehouse import Warehouse
from tests.made_up import make_df, ping

JANUARY = date(2023, 1, 31)
FEBRUARY = date(2023, 2, 1)
MARCH = date(2023, 3, 1)
COLUMNS = {"day": "date", "key": "string", "n": "int"}
STORED_ROWS = [
    (JANUARY, "a", 1),
    (JANUARY, None, 2),
    (FEBRUARY, "a", 3),
    (MARCH, "a", 4),
]


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, schemas.to_ddl(COLUMNS))


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.side_table("numbers", Layout.daily(COLUMNS, "day"))
    table.replace(rows(*STORED_ROWS))
    return table


def numbers(table):
    return sorted(row.n for row in table.read().collect())


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.trips.read().collect() == []
    assert dict(warehouse.trips.read().dtypes) == schemas.TRIPS


def test_replace_clears_target_partitions_without_new_rows(table, rows):
    table.replace(rows((JANUARY, "b", 5)), day_partitions([JANUARY, FEBRUARY]))
    assert numbers(table) == [4, 5]


def test_upsert_is_null_safe_and_idempotent(table, rows):
    march_files = table.read(day_partitions([MARCH])).inputFiles()
    for _ in range(2):
        table.upsert(rows((JANUARY, None, 20), (FEBRUARY, "b", 30)), ["day", "key"])
        assert numbers(table) == [1, 3, 4, 20, 30]
    assert table.read(day_partitions([MARCH])).inputFiles() == march_files
    assert not list(Path(table.path, "_journal").iterdir())


def test_interrupted_rewrite_is_recovered_exactly_once(table, rows, monkeypatch):
    def delete_partition_and_fail(self, changed_df, partitions):
        for file in Path(table.path, "partition_month=202301").rglob("*.parquet"):
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_overwrite", delete_partition_and_fail)
        table.rewrite(
            day_partitions([JANUARY]), lambda df: df.withColumn("n", col("n") * 10)
        )
    assert numbers(table) == [3, 4]

    table.upsert(rows((JANUARY, "a", 5)), ["day", "key"])
    table.recover()
    assert numbers(table) == [3, 4, 5, 20]


def test_rerunning_init_tables_preserves_existing_rows(spark, small, tmp_path):
    warehouse_dir = os.path.relpath(tmp_path)
    table_names = {"probe_data": "pings"}
    actual_columns = init_tables(
        spark, small, warehouse_dir, "fleet", table_names
    ).collect()
    expected_schemas = {
        "pings": schemas.PINGS,
        "trip_point": schemas.TRIPS,
        "od_occupied": schemas.RIDES,
        "speed_acc": schemas.SPEED_POINTS,
        "spark_stat": schemas.ARCHIVED_RUN_LOG,
    }
    assert sorted(actual_columns) == sorted(
        (table, column, data_type, column == "partition_month")
        for table, columns in expected_schemas.items()
        for column, data_type in columns.items()
    )

    pings_df = make_df(spark, "probe_data", [ping(0)]).withColumn(
        "delivery", lit("test")
    )
    Warehouse(spark, warehouse_dir, table_names).pings.replace(pings_df)
    assert (
        init_tables(spark, small, warehouse_dir, "fleet", table_names).collect()
        == actual_columns
    )
    assert spark.sql("SELECT vehicle_id FROM fleet.pings").collect() == [("a",)]


def test_new_output_path_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(new_output_path(session, "output")).parent == tmp_path
