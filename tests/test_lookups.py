"""Test ping lookup storage and fetching pings by vehicle and date."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cabflow import cli
from cabflow.plans.ingest.queries import fetch_vehicle_days
from cabflow.sources import lookups
from cabflow.sources.lookups import PingLookup
from cabflow.sources.tables import day_partitions
from tests import made_up
from tests.compare import assert_same_rows, run_sql_definition
from tests.effort import rows_scanned
from tests.made_up import DAY, make_arrow_table, make_df, ping

NEXT_DAY = DAY + timedelta(1)
REQUEST_SCHEMA = "vehicle_id string, date date"


def test_fetch_for_late_deliveries_matches_sql_definition(spark, medium):
    expected = run_sql_definition(medium, "late_vehicle_day_pings")
    assert expected.num_rows > 0
    assert_same_rows(fetch_vehicle_days(spark, medium).toArrow(), expected)


def test_fetch_from_empty_tables_returns_no_rows(spark, tmp_path):
    assert fetch_vehicle_days(spark, made_up.write_dataset(tmp_path)).isEmpty()


@pytest.mark.parametrize("listed_ids", [0, 100], ids=["joined only", "also filtered"])
def test_fetch_matches_ids_exactly_and_deduplicates_requests_but_not_pings(
    spark, warehouse, monkeypatch, tight_limits, listed_ids
):
    matching = [ping(0), ping(0), ping(1439.99, lat=0.0), ping(1440, vehicle_id="é ")]
    non_matching = [
        ping(1440),
        *(ping(1, vehicle_id=name) for name in ("A", "é ", None)),
    ]
    lookup = PingLookup.bucketed(warehouse)
    lookup.store(make_df(spark, "probe_data", matching + non_matching))
    assert lookup.table.read().count() == 8

    monkeypatch.setattr(lookups, "_LISTED_IDS", listed_ids)
    requests = [
        ("a", DAY),
        ("a", DAY),
        ("é ", NEXT_DAY),
        ("é", DAY),
        (None, DAY),
        ("a", None),
    ]
    result_df = lookup.fetch(
        spark.createDataFrame([*requests, ("a", DAY - timedelta(90))], REQUEST_SCHEMA)
    )
    assert_same_rows(result_df.toArrow(), make_arrow_table("probe_data", matching))


def test_store_overwrites_all_buckets_of_target_days_only(spark, warehouse):
    lookup = PingLookup.bucketed(warehouse)
    later_pings = [ping(1440), ping(2880)]
    lookup.store(
        make_df(
            spark,
            "probe_data",
            [ping(0, vehicle_id=name) for name in "abc"] + later_pings,
        )
    )
    lookup.store(make_df(spark, "probe_data", [ping(5)]), days=[NEXT_DAY])
    assert_same_rows(
        lookup.table.read().toArrow(),
        make_arrow_table("probe_data", [ping(5), later_pings[1]]),
    )


def test_lookup_prunes_files_even_in_small_day_partition(spark, warehouse):
    lookup = PingLookup.bucketed(warehouse)
    rows = [ping(0, vehicle_id=str(n)) for n in range(100)] + [
        ping(m) for m in range(50)
    ]
    lookup.store(make_df(spark, "probe_data", rows))
    ids_per_file = [
        pq.ParquetFile(file).read()["vehicle_id"]
        for file in lookup.table.read().inputFiles()
    ]
    assert (
        sum(len(ids) * len(ids.unique()) for ids in ids_per_file) / 101 < len(rows) / 8
    )

    result_df = lookup.fetch(spark.createDataFrame([("7", DAY)], REQUEST_SCHEMA))
    assert len(result_df.collect()) == len(result_df.inputFiles()) == 1


def test_ping_table_scan_skips_other_vehicles_before_and_after_rewrite(
    spark, warehouse, tmp_path
):
    rows = [
        ping(minute, vehicle_id=str(n)) for minute in range(100) for n in range(300)
    ]
    warehouse.pings.replace(
        make_df(spark, "probe_data", rows).withColumn("delivery", lit("day"))
    )
    requests_df = spark.createDataFrame([("7", DAY), ("250", DAY)], REQUEST_SCHEMA)
    for _ in range(2):
        result_df = PingLookup(warehouse.pings).fetch(requests_df)
        assert len(result_df.collect()) == 200 and rows_scanned(result_df) <= 4 * 1024
        warehouse.pings.rewrite(
            day_partitions([DAY]), lambda df: df.orderBy("date_time")
        )

    options = [
        "--vehicle",
        "7",
        "--days",
        "20230131",
        "20230201",
        "--to",
        f"{tmp_path}/out",
    ]
    cli.main(["fetch", warehouse.folder, *options])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100
