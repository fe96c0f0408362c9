"""Test file and boundary ingestion, and upserts of late-arriving pings."""

import gzip
import json

import pytest
from pyspark.sql.functions import lit

from cabflow.dates import DateRange
from cabflow.plans.ingest import areas, late_pings, loading
from cabflow.sources import deliveries
from cabflow.sources.boundaries import read_feature_collection
from cabflow.sources.datasets import read_table
from cabflow.sources.tables import Table
from tests import made_up
from tests.compare import assert_same_rows, run_sql_definition
from tests.made_up import csv_line, make_df, ping

FIRST_DAY = csv_line(ping(1))
SECOND_DAY = csv_line(ping(1441))


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    lines = [FIRST_DAY, FIRST_DAY, "", SECOND_DAY, *made_up.MALFORMED_LINES]
    (folder / "20230131.csv").write_text("\r\n".join(lines))
    (folder / "20230201.[a b+%].csv").write_text(",,,,2023-02-01 00:00:00,,,,\n")
    (folder / "20230201.csv.gz").write_bytes(gzip.compress(SECOND_DAY.encode()))
    (folder / "20230201.tmp").write_text(SECOND_DAY)
    return folder


def test_line_validation_matches_sql_definition(spark, awkward):
    parsed_df = deliveries.parse_lines(read_table(spark, awkward, "probe_lines"))
    expected = run_sql_definition(awkward, "judged_lines").select(
        ["line_id", "verdict"]
    )
    assert_same_rows(parsed_df.select("line_id", "verdict").toArrow(), expected)


def test_files_are_loaded_once_and_recorded_in_load_log(inbox, warehouse):
    january = DateRange.parse("20230101", "20230131")
    assert loading.load_files(str(inbox), warehouse, january) == ["20230131.csv"]
    assert len(loading.load_files(str(inbox), warehouse)) == 2
    assert loading.load_files(str(inbox), warehouse) == []

    malformed_count = len(made_up.MALFORMED_LINES)
    assert sorted(loading.summarize_loaded_files(warehouse).collect()) == [
        ("20230131.csv", malformed_count + 3, malformed_count, 1, 2),
        ("20230201.[a b+%].csv", 1, 0, 0, 1),
        ("20230201.csv.gz", 1, 0, 0, 1),
    ]
    stored = [
        row.asDict() for row in warehouse.pings.read().orderBy("date_time").collect()
    ]
    null_ping = dict.fromkeys(stored[0]) | {
        k: ping(1440)[k] for k in ("date_time", "partition_month")
    }
    assert stored == [ping(1), ping(1), null_ping, ping(1441)]
    rejected = loading.rejected_lines(warehouse).read().collect()
    assert {row.line for row in rejected} == {SECOND_DAY, *made_up.MALFORMED_LINES}
    assert {row.file_name for row in rejected} == {"20230131.csv"}


@pytest.mark.parametrize("landings", [["ab"], ["a", "b"]])
def test_files_with_same_name_in_different_folders_are_both_loaded(
    warehouse, tmp_path, landings
):
    inbox = tmp_path / "in box"
    for folders in landings:
        for folder in folders:
            (inbox / folder).mkdir(parents=True)
            (inbox / folder / "20230131.csv").write_text(
                csv_line(ping(1, vehicle_id=folder))
            )
        loaded = loading.load_files(str(inbox), warehouse)
        assert loaded == [f"{folder}/20230131.csv" for folder in folders]
    assert sorted(row.vehicle_id for row in warehouse.pings.read().collect()) == [
        "a",
        "b",
    ]
    assert loading.summarize_loaded_files(warehouse).collect() == [
        ("20230131.csv", 2, 0, 0, 2)
    ]


def test_retry_after_failed_load_log_write_creates_no_duplicates(
    inbox, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "append")
        loading.load_files(str(inbox), warehouse)
    assert len(loading.load_files(str(inbox), warehouse)) == 3
    assert warehouse.pings.read().count() == 4


def test_files_are_batched_by_size_not_count(spark, warehouse, tmp_path):
    inbox = tmp_path / "backlog"
    inbox.mkdir()
    for i, line_count in enumerate([1] * 40 + [30, 200, 20, 20]):
        (inbox / f"20230131.{i:02d}.csv").write_text(f"{FIRST_DAY}\n" * line_count)
    batch_bytes = 50 * (len(FIRST_DAY) + 1)
    files = deliveries.list_files(spark, str(inbox))
    assert list(map(len, loading.batch_files(files, batch_bytes))) == [40, 1, 1, 2]
    assert (
        len(loading.load_files(str(inbox), warehouse, lot_bytes=5 * batch_bytes)) == 44
    )
    assert warehouse.pings.read().count() == 310


def test_upsert_replaces_all_pings_for_key_with_latest_line(spark, warehouse):
    existing = [
        ping(1),
        ping(1, 5),
        ping(2),
        ping(2),
        ping(3, vehicle_id=None),
        ping(1500),
    ]
    warehouse.pings.replace(
        make_df(spark, "probe_data", existing).withColumn("delivery", lit("x"))
    )
    updates = [ping(1, 6), ping(1, light=None), ping(4), ping(3, 1, vehicle_id=None)]
    lines = [
        {"line_id": line_id, "file_name": "20230131.late.csv", "line": csv_line(row)}
        for line_id, row in enumerate(updates)
    ]
    expected = made_up.make_arrow_table("probe_data", [*existing[2:], *updates[1:3]])

    for outcomes in (["replaced", "inserted"], ["replaced", "replaced"]):
        changes_df = late_pings.upsert_lines(
            make_df(spark, "probe_lines", lines), warehouse
        )
        assert [
            row.outcome for row in changes_df.orderBy("date_time").collect()
        ] == outcomes
        assert_same_rows(warehouse.pings.read().toArrow(), expected)
    rejected_df = (
        late_pings.unmerged_lines(warehouse).read().select("line_id", "verdict")
    )
    assert rejected_df.collect() == [(3, "no_vehicle")]


def test_invalid_features_are_rejected_with_reason(spark, awkward, warehouse):
    loaded_df = areas.load_areas(read_table(spark, awkward, "area_features"), warehouse)
    assert [row.sub_district for row in sorted(loaded_df.collect())] == [
        'Ré "new"',
        "Mid",
        None,
    ]
    rejected = sorted(areas.rejected_features(warehouse).read().collect())
    assert [row.feature for row in rejected] == made_up.INVALID_FEATURES
    assert [row.problem for row in rejected[1:4]] == [
        "not complete JSON",
        "name missing",
        "ring open, short or not numeric",
    ]


def test_feature_collection_is_indexed_in_file_order(spark, tmp_path):
    features = [
        json.loads(made_up.feature("Polygon", [made_up.box(n, 0, 9, 1)]))
        for n in range(3)
    ]
    path = tmp_path / "areas.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    rows = sorted(read_feature_collection(spark, str(path)).collect())
    assert [(index, json.loads(text)) for index, text in rows] == list(
        enumerate(features)
    )
