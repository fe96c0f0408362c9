"""Tests for loading boundaries from shapefiles. All files, including corrupt ones, are synthetic."""

import struct

import pytest

from cabflow import cli
from cabflow.operators.regions import AreaIndex
from cabflow.plans.ingest.areas import area_table, load_shapefile, rejected_features
from cabflow.sources.shapefiles import read_shapefile
from tests.made_up import box

FIELDS = ("ADM1_EN", "Shape_Area", "adm3_en", "ADM2_EN")
NAMES = ("North", "1.5", "Mid", "Centre")
NULL_SHAPE = struct.pack("<i", 0)


def encode_polygon(*rings, kind=5) -> bytes:
    points = [point for ring in rings for point in ring]
    ring_offsets = [sum(map(len, rings[:n])) for n in range(len(rings))]
    header = struct.pack(
        f"<i32x{2 + len(rings)}i", kind, len(rings), len(points), *ring_offsets
    )
    z_values = bytes(16 + 8 * len(points)) if kind == 15 else b""
    return header + b"".join(struct.pack("<2d", *point) for point in points) + z_values


def write(
    folder, shapes, names=None, kind=5, fields=FIELDS, encoding="utf-8", deleted=()
) -> str:
    """Write a shapefile with shapes in reverse order and gaps between them, as edits can cause."""
    header = struct.pack(">i28x", 9994) + struct.pack("<i64x", kind)
    body = b""
    index = b""
    for shape in reversed(shapes):
        index = struct.pack(">2i", 50 + len(body) // 2, len(shape) // 2) + index
        body += struct.pack(">2i", 0, len(shape) // 2) + shape + bytes(6)
    rows = [NAMES] * len(shapes) if names is None else names
    dbf = struct.pack(
        "<4xIHH20x", len(rows), 33 + 32 * len(fields), 1 + 20 * len(fields)
    )
    dbf += (
        b"".join(struct.pack("<11sc4xB15x", n.encode(), b"C", 20) for n in fields)
        + b"\r"
    )
    for row_index, row in enumerate(rows):
        dbf += b"*" if row_index in deleted else b" "
        dbf += b"".join(name.encode(encoding).ljust(20) for name in row[: len(fields)])
    for extension, content in {
        "shp": header + body,
        "SHX": header + index,
        "dbf": dbf,
    }.items():
        (folder / f"adm [v1.2].{extension}").write_bytes(content)
    return str(folder / "adm [v1.2].shp")


def test_loads_valid_records_as_lookup_areas_and_rejects_invalid_ones(
    spark, warehouse, tmp_path
):
    land = box(0, 0, 9, 8.1)[::-1]
    lake = box(2, 2, 4, 4)
    island = box(-3, 1 / 3, -1, 1)
    shapes = [
        encode_polygon(land, lake, kind=15),
        NULL_SHAPE,
        encode_polygon(island),
        encode_polygon(island),
    ]
    shapes += [
        encode_polygon(land),
        encode_polygon(land)[:-16],
        encode_polygon(land[:-1]),
    ]
    names = [
        (" L'Île ", "x", "Côte", "Est"),
        NAMES,
        *[("North", "", "", "")] * 2,
        *[NAMES] * 3,
    ]
    path = write(tmp_path, shapes, names, kind=15, deleted=[4])
    cli.main(["boundaries", warehouse.folder, "--shapefile", path])

    areas_df = area_table(warehouse).read()
    actual = [
        (*a[:4], [list(map(list, ring)) for ring in a.rings], a[5:])
        for a in areas_df.collect()
    ]
    assert sorted(actual) == [
        (0, "Côte", "Est", " L'Île", [land, lake], (0, 0, 9, 8.1)),
        (2, None, "", "North", [island], (-3, 1 / 3, -1, 1)),
        (3, None, "", "North", [island], (-3, 1 / 3, -1, 1)),
    ]
    assert dict(rejected_features(warehouse).read().drop("feature").collect()) == {
        1: "not a polygon",
        4: "marked as deleted",
        5: "not a polygon",
        6: "ring open, short or not numeric",
    }
    points_df = spark.createDataFrame(
        [(1.0, 1.0), (3.0, 3.0)], "lat double, lon double"
    )
    located_df = AreaIndex.of(areas_df).locate(points_df).select("lat", "district")
    assert sorted(located_df.collect()) == [(1, "Est"), (3, "")]


def test_decodes_names_with_declared_code_page(spark, tmp_path):
    path = write(
        tmp_path,
        [encode_polygon(box(0, 0, 1, 1))],
        [("เหนือ", *NAMES[1:])],
        encoding="cp874",
    )
    (tmp_path / "adm [v1.2].cpg").write_text("874\n")
    assert read_shapefile(spark, path).first().province == "เหนือ"


@pytest.mark.parametrize(
    ("shapes", "options", "complaint"),
    [
        (
            [encode_polygon(box(0, 0, 1, 1))],
            {"fields": FIELDS[:3]},
            "lacks the name field ADM2_EN",
        ),
        ([struct.pack("<i2d", 1, 0, 0)], {"kind": 1}, "no polygons"),
        ([NULL_SHAPE], {}, "no polygons"),
        ([], {}, "no polygons"),
        ([NULL_SHAPE], {"names": [NAMES] * 2}, "names for 2"),
    ],
)
def test_invalid_shapefile_is_rejected_before_any_write(
    warehouse, tmp_path, shapes, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        load_shapefile(write(tmp_path, shapes, **options), warehouse)
    assert not (tmp_path / "warehouse").exists()


def test_error_identifies_missing_sidecar_file(warehouse, tmp_path):
    (tmp_path / "alone.shp").write_bytes(b"")
    with pytest.raises(FileNotFoundError, match="shx"):
        load_shapefile(str(tmp_path / "alone.shp"), warehouse)
