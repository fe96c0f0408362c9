"""Tests for checksums and concurrent writes in versioned tables. All corruption is simulated."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cabflow import cli
from cabflow.sources.versions import ConflictError, VersionedTables
from tests.effort import jobs_started


def stage_partition(tables, spark, partition, row_count=3, table="numbers", **options):
    draft = tables.draft(f"write {partition}", **options)
    draft.replace(table, spark.range(row_count), lit(partition), [partition])
    return draft


def get_partition_file(snapshot, partition) -> Path:
    """Return the partition's only Parquet file after deleting its local .crc checksum file."""
    (file,) = Path(snapshot.root.path, snapshot.folders("numbers")[partition]).glob(
        "*.parquet"
    )
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    return file


def test_audit_detects_missing_truncated_modified_and_duplicated_files(
    spark, warehouse
):
    tables = VersionedTables(spark, f"{warehouse.folder}/published")
    assert tables.audit().isEmpty()
    for partition in ("reordered", "lost", "cut", "altered", "doubled"):
        snapshot = stage_partition(tables, spark, partition).commit()
    cli.main(["audit", warehouse.folder])

    pq.write_table(
        pa.table({"id": [2, 0, 1]}), get_partition_file(snapshot, "reordered")
    )
    get_partition_file(snapshot, "lost").unlink()
    get_partition_file(snapshot, "cut").write_bytes(
        get_partition_file(snapshot, "cut").read_bytes()[:-20]
    )
    pq.write_table(pa.table({"id": [0, 1, 3]}), get_partition_file(snapshot, "altered"))
    duplicated_file = get_partition_file(snapshot, "doubled")
    duplicated_file.with_name("copy.parquet").write_bytes(duplicated_file.read_bytes())
    assert sorted(row[2:] for row in tables.audit().collect()) == [
        ([1, 2, 3, 4, 5], 3, 3, True),
        ([2, 3, 4, 5], 3, 0, False),
        ([3, 4, 5], 3, 0, False),
        ([4, 5], 3, 3, False),
        ([5], 3, 6, False),
    ]
    with pytest.raises(SystemExit, match=duplicated_file.parent.parent.name):
        cli.main(["audit", warehouse.folder])


def test_write_checksums_edge_case_values_without_extra_jobs(spark, tmp_path):
    df = spark.range(50).selectExpr(
        "nullif(id % 3, 0) AS n",
        "array(double('NaN'), -0D, NULL)[int(id % 3)] AS x",
        "array(struct(string(id) AS a, date(NULL) AS b)) AS nested",
        "map('é', id) AS pairs",
    )
    tables = VersionedTables(spark, f"{tmp_path}/sealed")
    partition = lit("a/b")
    with jobs_started(spark) as baseline_jobs:
        baseline_df = df.withColumn("part", partition).hint("rebalance", "part")
        baseline_df.write.partitionBy("part").parquet(f"{tmp_path}/plain")
    draft = tables.draft("odd values")
    with jobs_started(spark) as checksummed_jobs:
        draft.replace("values", df, partition)
    draft.replace("ordered", df, partition, order_by=["n"])
    draft.commit()
    assert len(checksummed_jobs) == len(baseline_jobs)
    assert [row[3:] for row in tables.audit().collect()] == [(50, 50, True)] * 2


def test_write_without_checksum_is_readable_but_unverified(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    snapshot = stage_partition(tables, spark, "a").commit()
    manifest_path = snapshot.root / "_versions" / "00000001.json"
    manifest = json.loads(manifest_path.read_text())
    del manifest["tables"]["numbers"]["seals"]
    manifest_path.write_text(json.dumps(manifest))
    assert stage_partition(tables, spark, "b").commit().read("numbers").count() == 6
    audit_rows = sorted(row[2:] for row in tables.audit().collect())
    assert audit_rows == [([1, 2], None, 3, None), ([2], 3, 3, True)]


def test_version_with_deleted_data_cannot_be_restored(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    first, second = (
        stage_partition(tables, spark, "a", count).commit() for count in (3, 4)
    )
    assert second.tables["numbers"].seals.keys() == second.tables["numbers"].writes()
    (first.root / "numbers" / min(first.tables["numbers"].writes())).remove()
    with pytest.raises(LookupError):
        tables.restore(1)
    assert sorted(row[2:] for row in tables.audit().collect())[0] == ([1], 3, 0, False)
    assert [row[2:] for row in tables.audit(since=2).collect()] == [([2], 4, 4, True)]


def test_concurrent_writes_to_disjoint_partitions_commit_sequentially(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    writes = [("a", 1), ("b", 2), ("c", 4), ("a", 8), ("b", 0)]
    a, b, c, *conflicting = (
        stage_partition(tables, spark, *write, independent=True) for write in writes
    )
    schema_mismatch = tables.draft("texts", independent=True)
    schema_mismatch.replace("numbers", spark.sql("SELECT 'x' AS id"), lit("d"))
    dependent = stage_partition(tables, spark, "e")

    assert [draft.commit().version for draft in (b, a, c)] == [1, 2, 3]
    for draft in (*conflicting, schema_mismatch, dependent):
        with pytest.raises(ConflictError):
            draft.commit()
    assert [tables.snapshot(n).read("numbers").count() for n in tables.versions()] == [
        2,
        3,
        7,
    ]
    assert [row.is_intact for row in tables.audit(since=3).collect()] == [True] * 3
