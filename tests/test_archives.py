"""Tests for reading and loading tar archive members. All pings are synthetic."""

import bz2
import gzip
import io
import random
import tarfile

import pytest

from cabflow import cli
from cabflow.dates import DateRange
from cabflow.plans.ingest import loading
from cabflow.plans.ingest.unpacking import load_archives
from cabflow.sources import archives
from cabflow.sources.archives import DecompressedArchives
from cabflow.sources.tables import Table
from cabflow.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import csv_line, ping

FIRST_DAY, SECOND_DAY = (csv_line(ping(minute)).encode() for minute in (1, 1441))
TWO_DAY_MEMBERS = [
    ("m/20230131.csv.out", FIRST_DAY),
    ("m/20230201.csv.out", SECOND_DAY),
]


def build_tar(members, tar_format=tarfile.PAX_FORMAT, **attributes) -> bytes:
    """Build a tar archive from (name, content) pairs. ``None`` content creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", format=tar_format) as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name).replace(**attributes)
            entry.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            entry.size = len(content or b"")
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def lines_by_member(decompressed: DecompressedArchives) -> list[tuple[str, str]]:
    text_members_df = decompressed.members.where("member NOT LIKE '%.tar'")
    return sorted(
        decompressed.lines(text_members_df).select("member", "line").collect()
    )


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 60_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("lines_per_chunk", [1, 256])
def test_members_match_extracted_content_for_all_tar_formats(
    spark, inbox, monkeypatch, lines_per_chunk
):
    long_path = "folder é/" * 12 + "long name.csv"
    members = [
        ("./a", None),
        ("./a/unended", b"one\r\ntwo\rthree"),
        ("replaced", b"old\n"),
        ("empty", b""),
        ("inner.tar", build_tar([("nested", b"not a member\n")])),
        (long_path, "\N{BYTE ORDER MARK}vier\n\nfünf\n".encode()),
        ("line\nbreak", b"x" * 511 + b"\n"),
        ("replaced", b"new " * 128),
    ]
    # This uid is binary-encoded, which puts line feed bytes into every header.
    (inbox / "gnu.tar").write_bytes(
        build_tar(members, tarfile.GNU_FORMAT, uid=0x0A0A0A0A)
    )
    (inbox / "pax [1].tar.gz").write_bytes(gzip.compress(build_tar(members, mtime=1.5)))
    (inbox / "ustar.tar.bz2").write_bytes(
        bz2.compress(build_tar(members, tarfile.USTAR_FORMAT))
    )
    (inbox / "nothing.tar").write_bytes(build_tar([]))

    monkeypatch.setattr(archives, "_LINES_PER_CHUNK", lines_per_chunk)
    decompressed = DecompressedArchives.open(spark, *map(str, inbox.iterdir()))
    expected = [("a/unended", line) for line in ("one", "two", "three")]
    expected += [(long_path, "vier"), (long_path, "fünf"), ("line\nbreak", "x" * 511)]
    assert lines_by_member(decompressed) == sorted(
        3 * [*expected, ("replaced", "new " * 128)]
    )
    assert decompressed.members.count() == 3 * 6


def test_single_archive_is_split_across_tasks(spark, inbox, small_splits, tight_limits):
    rng = random.Random(0)
    files = {
        f"{n}.csv": [rng.randbytes(20).hex() for _ in range(3000 * n)] for n in range(6)
    }
    tar_bytes = build_tar(
        (name, "\n".join(lines).encode()) for name, lines in files.items()
    )
    (inbox / "month.tar.bz2").write_bytes(bz2.compress(tar_bytes, compresslevel=1))
    decompressed = DecompressedArchives.open(spark, str(inbox / "month.tar.bz2"))
    split_sizes = [
        size for _, size in decompressed.chunks.groupBy("split").sum("size").collect()
    ]
    assert max(split_sizes) < len(tar_bytes) / 8
    assert lines_by_member(decompressed) == sorted(
        (n, line) for n in files for line in files[n]
    )


def test_truncated_or_corrupt_archive_is_rejected(spark, inbox):
    tar_bytes = build_tar(TWO_DAY_MEMBERS)
    # Synthetic corruption: truncated mid-member, truncated between members, bad header, not a tar.
    for i, content in enumerate(
        [
            tar_bytes[:1550],
            tar_bytes[:1024],
            tar_bytes[:1281] + b"x" + tar_bytes[1282:],
            FIRST_DAY * 50,
        ]
    ):
        (inbox / f"{i}.tar").write_bytes(content)
        with pytest.raises(ValueError, match=f"{i}.tar is not a whole tar archive"):
            DecompressedArchives.open(spark, str(inbox / f"{i}.tar"))


def test_loading_archive_matches_loading_extracted_files(
    spark, inbox, warehouse, tmp_path
):
    malformed = "\r\n".join(made_up.MALFORMED_LINES).encode()
    members = [
        *TWO_DAY_MEMBERS,
        ("m/20230131.late.csv", b"\n".join([FIRST_DAY, SECOND_DAY, malformed])),
    ]
    members += [(f"m/{name}", FIRST_DAY) for name in ("20230131.tmp", "._20230131.csv")]
    (inbox / "202301.tar.bz2").write_bytes(bz2.compress(build_tar(members)))
    with tarfile.open(inbox / "202301.tar.bz2") as archive:
        archive.extractall(tmp_path / "extracted", filter="data")

    cli.main(["ingest", warehouse.folder, "--inbox", str(inbox)])
    reference_warehouse = Warehouse(spark, str(tmp_path / "plain"))
    loading.load_files(str(tmp_path / "extracted"), reference_warehouse)
    assert warehouse.pings.read().count() == 3
    for actual_df, expected_df in zip(
        *map(loaded_tables, (warehouse, reference_warehouse))
    ):
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def loaded_tables(warehouse):
    rejected_df = loading.rejected_lines(warehouse).read()
    return (
        warehouse.pings.read(),
        rejected_df,
        loading.summarize_loaded_files(warehouse),
    )


def test_archive_is_opened_only_when_members_are_pending(inbox, warehouse, monkeypatch):
    (inbox / "a.tar").write_bytes(
        build_tar([*TWO_DAY_MEMBERS, ("m/20230202.csv", b"\n")])
    )
    (inbox / "notes.tar").write_bytes(build_tar([("read me", b"no pings")]))
    january = DateRange.parse("20230101", "20230131")
    assert load_archives(str(inbox), warehouse, january) == ["a.tar/m/20230131.csv.out"]
    with monkeypatch.context() as patch:
        patch.delattr(DecompressedArchives, "open")
        assert load_archives(str(inbox), warehouse, january) == []
    assert len(load_archives(str(inbox), warehouse)) == 2
    with monkeypatch.context() as patch:
        patch.delattr(DecompressedArchives, "open")
        assert load_archives(str(inbox), warehouse) == []

    (inbox / "a.tar").write_bytes(
        build_tar([*TWO_DAY_MEMBERS, ("20230131.csv", (FIRST_DAY + b"\n") * 200)])
    )
    assert load_archives(str(inbox), warehouse) == ["a.tar/20230131.csv"]
    assert warehouse.pings.read().count() == 202


def test_retry_after_failure_before_load_is_recorded_adds_no_duplicates(
    inbox, warehouse, monkeypatch
):
    (inbox / "a.tar").write_bytes(build_tar(TWO_DAY_MEMBERS))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "append")
        load_archives(str(inbox), warehouse)
    assert (
        len(load_archives(str(inbox), warehouse)) == warehouse.pings.read().count() == 2
    )


def test_compressed_member_raises_instead_of_loading_as_malformed_lines(
    inbox, warehouse
):
    gzip_member = ("20230131.csv.gz", gzip.compress(FIRST_DAY))
    (inbox / "a.tar").write_bytes(build_tar([*TWO_DAY_MEMBERS, gzip_member]))
    with pytest.raises(ValueError, match="a.tar/20230131.csv.gz is compressed"):
        load_archives(str(inbox), warehouse)
    assert warehouse.pings.read().isEmpty()
