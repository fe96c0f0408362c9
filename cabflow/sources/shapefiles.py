"""Read administrative boundaries from a polygon shapefile.

A shapefile stores geometries in a ``.shp`` file, their offsets in a ``.shx`` and their attributes
in a ``.dbf``. The driver reads only the headers, to fail fast on invalid files. Executors parse the
records into rows, which are joined on the record index. The format limits each file to 2 GB.
"""

from __future__ import annotations

import codecs
import logging
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    lower,
    nullif,
    substring_index,
    when,
)

from cabflow.sources import schemas
from cabflow.sources.boundaries import (
    NAME_PROPERTIES,
    bounding_box,
    ring_validation_error,
)
from cabflow.sources.files import Location, without_wildcards

log = logging.getLogger(__name__)

# Format constants: the magic number, the file and record header sizes in bytes, and the shape types
# Polygon, PolygonZ and PolygonM, whose records share the same leading fields.
_FILE_CODE = 9994
_FILE_HEADER, _RECORD_HEADER = 100, 8
_POLYGON_TYPES = (5, 15, 25)

# Polygon record header: shape type, bounding box, number of parts, number of points.
_POLYGON_HEADER_FORMAT = "<i32xii"

# dBASE header: record count, header size, record size. Field descriptors (name, width) follow it.
_DBF_HEADER = struct.Struct("<4xIHH20x")
_DBF_FIELD_DESCRIPTOR = struct.Struct("<11s5xB15x")
_END_OF_FIELDS, _DELETED = b"\r", b"*"

_RECORDS_PER_BATCH = 256


@dataclass(frozen=True)
class _DbfLayout:
    """Record offsets in a ``.dbf`` file, and the byte range of each name field within a record."""

    starts: range
    fields: dict[str, slice]
    encoding: str


def read_shapefile(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's area columns and bounding box, with any validation error in ``problem``.

    ``region_idx`` is the zero-based record index, and ``rings`` holds the polygon parts as stored.
    Names are right-trimmed, and a blank sub-district becomes null. Names are decoded with the
    ``.cpg`` file's encoding, defaulting to UTF-8. Other fields and Z and M values are ignored.

    Args:
        path: Path to the ``.shp`` file.

    Raises:
        ValueError: If the files are not a polygon shapefile, or a name field is missing.
    """
    files = _find_sidecar_files(spark, path)
    shape_count = _count_shapes(files["shp"], files["shx"])
    dbf_layout = _read_dbf_layout(files["dbf"], _resolve_encoding(files.get("cpg")))
    if len(dbf_layout.starts) != shape_count:
        raise ValueError(
            f"{path} has {shape_count} shapes, but names for {len(dbf_layout.starts)}"
        )
    if "prj" in files and files["prj"].read_bytes(4) == b"PROJ":
        log.warning("%s is projected, but look-ups need longitude and latitude", path)

    records_df = _read_binary_files(files["shp"], files["shx"]).mapInArrow(
        _split_records, "region_idx bigint, record binary"
    )
    rings = arrow_udf(_decode_polygons, schemas.RINGS)("record").alias("rings")
    shapes_df = records_df.repartition("region_idx").select("region_idx", rings)
    columns = {"region_idx": "bigint", "deleted": "boolean"} | dict.fromkeys(
        dbf_layout.fields, "string"
    )
    names_df = _read_binary_files(files["dbf"]).mapInArrow(
        partial(_read_names, dbf_layout), schemas.to_ddl(columns)
    )
    validation_error = when(col("deleted"), "marked as deleted").otherwise(
        ring_validation_error(col("rings"))
    )
    return (
        names_df.join(shapes_df, "region_idx")
        .withColumn("sub_district", nullif("sub_district", lit("")))
        .withColumns({"problem": validation_error, **bounding_box(col("rings"))})
        .select(*schemas.BOUNDED_AREAS, "problem")
    )


def _find_sidecar_files(spark: SparkSession, path: str) -> dict[str, Location]:
    """Find the files with the same directory and stem as ``path``, keyed by lowercase extension."""
    directory, _, filename = Location(spark, path).absolute.rpartition("/")
    directory, stem = Location(spark, directory), filename.rpartition(".")[0]
    name_parts = {child: child.rpartition(".") for child in directory.children()}
    files = {
        ext.lower(): directory / child
        for child, (child_stem, _, ext) in name_parts.items()
        if child_stem == stem
    }
    if missing := [ext for ext in ("shp", "shx", "dbf") if ext not in files]:
        raise FileNotFoundError(f"The shapefile {path} has no .{missing[0]} file")
    return files


def _count_shapes(shp_file: Location, shx_file: Location) -> int:
    header = shp_file.read_bytes(_FILE_HEADER)
    if len(header) < _FILE_HEADER or int.from_bytes(header[:4], "big") != _FILE_CODE:
        raise ValueError(f"{shp_file.path} is not a shapefile")
    if int.from_bytes(header[32:36], "little") not in _POLYGON_TYPES:
        raise ValueError(f"{shp_file.path} holds no polygons")
    return (shx_file.size() - _FILE_HEADER) // _RECORD_HEADER


def _resolve_encoding(cpg_file: Location | None) -> str:
    """Return the Python codec name for a code page such as ``874``, ``ANSI 1252`` or ``88591``."""
    name = (cpg_file.read_text().strip() if cpg_file else "") or "utf-8"
    name = re.sub(r"^(?:ISO ?)?8859-?", "iso8859-", name)
    return codecs.lookup(re.sub(r"^(?:ANSI |OEM )?(?=\d+$)", "cp", name)).name


def _read_dbf_layout(dbf_file: Location, encoding: str) -> _DbfLayout:
    if dbf_file.size() < _DBF_HEADER.size:
        raise ValueError(f"{dbf_file.path} is cut off")
    record_count, header_size, record_size = _DBF_HEADER.unpack(
        dbf_file.read_bytes(_DBF_HEADER.size)
    )
    if dbf_file.size() < header_size + record_count * record_size:
        raise ValueError(f"{dbf_file.path} is cut off")
    header = dbf_file.read_bytes(header_size)
    fields = {}
    field_start = len(_DELETED)
    for offset in range(
        _DBF_HEADER.size,
        header_size - _DBF_FIELD_DESCRIPTOR.size,
        _DBF_FIELD_DESCRIPTOR.size,
    ):
        if header.startswith(_END_OF_FIELDS, offset):
            break
        name, width = _DBF_FIELD_DESCRIPTOR.unpack_from(header, offset)
        fields[name.partition(b"\0")[0].decode("latin-1").upper()] = slice(
            field_start, field_start + width
        )
        field_start += width
    if missing := [field for field in NAME_PROPERTIES.values() if field not in fields]:
        raise ValueError(f"{dbf_file.path} lacks the name field {', '.join(missing)}")
    name_fields = {column: fields[field] for column, field in NAME_PROPERTIES.items()}
    return _DbfLayout(
        range(header_size, header_size + record_count * record_size, record_size),
        name_fields,
        encoding,
    )


def _read_binary_files(*files: Location) -> DataFrame:
    """Read each file's extension (``kind``) and ``content`` into a single partition."""
    reader = files[0].spark.read.format("binaryFile")
    extension = lower(substring_index("path", ".", -1)).alias("kind")
    files_df = reader.load([without_wildcards(file.path) for file in files])
    return files_df.select(extension, "content").coalesce(1)


def _buffers_by_kind(batches: Iterator[pa.RecordBatch]) -> dict[str, memoryview]:
    files = (file for batch in batches for file in zip(batch["kind"], batch["content"]))
    return {ext.as_py(): memoryview(content.as_buffer()) for ext, content in files}


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the ``.shp`` into records. The ``.shx`` gives offsets and lengths in 16-bit words."""
    buffers = _buffers_by_kind(batches)
    record_count = (len(buffers["shx"]) - _FILE_HEADER) // _RECORD_HEADER
    shx_index = 2 * np.frombuffer(
        buffers["shx"], ">u4", 2 * record_count, _FILE_HEADER
    ).astype(np.int64)
    offsets = shx_index[::2] + _RECORD_HEADER
    sizes = shx_index[1::2]
    for batch_start in range(0, record_count, _RECORDS_PER_BATCH):
        indices = np.arange(
            batch_start, min(batch_start + _RECORDS_PER_BATCH, record_count)
        )
        records = [
            bytes(buffers["shp"][offsets[i] : offsets[i] + sizes[i]]) for i in indices
        ]
        yield pa.record_batch(
            {"region_idx": indices, "record": pa.array(records, pa.binary())}
        )


def _decode_polygons(records: pa.Array) -> pa.Array:
    polygon_type = pa.list_(
        pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()}))
    )
    polygons = [pa.nulls(0, polygon_type)]
    for record in records:
        if (rings := _decode_rings(record.as_py())) is None:
            polygons.append(pa.nulls(1, polygon_type))
        else:
            polygons.append(pa.ListArray.from_arrays([0, len(rings)], rings))
    return pa.concat_arrays(polygons)


def _decode_rings(record: bytes) -> pa.ListArray | None:
    """Decode a record's rings, or return None for a null shape, non-polygon or corrupt record."""
    parts_offset = struct.calcsize(_POLYGON_HEADER_FORMAT)
    if len(record) < parts_offset:
        return None
    shape_type, num_parts, num_points = struct.unpack_from(
        _POLYGON_HEADER_FORMAT, record
    )
    points_offset = parts_offset + 4 * num_parts
    is_complete = min(
        num_parts, num_points
    ) >= 0 and points_offset + 16 * num_points <= len(record)
    if shape_type not in _POLYGON_TYPES or not is_complete:
        return None
    ring_offsets = np.append(
        np.frombuffer(record, "<i4", num_parts, parts_offset), num_points
    )
    if ring_offsets[0] != 0 or (np.diff(ring_offsets) < 0).any():
        return None
    lon, lat = (
        np.frombuffer(record, "<f8", 2 * num_points, points_offset)
        .reshape(-1, 2)
        .T.copy()
    )
    vertices = pa.StructArray.from_arrays([lon, lat], ["lon", "lat"])
    return pa.ListArray.from_arrays(ring_offsets.astype(np.int32), vertices)


def _read_names(
    dbf_layout: _DbfLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    content = _buffers_by_kind(batches)["dbf"]
    for batch_start in range(0, len(dbf_layout.starts), _RECORDS_PER_BATCH):
        offsets = dbf_layout.starts[batch_start : batch_start + _RECORDS_PER_BATCH]
        records = [bytes(content[offset : offset + offsets.step]) for offset in offsets]
        columns = {
            "region_idx": np.arange(batch_start, batch_start + len(records)),
            "deleted": [record.startswith(_DELETED) for record in records],
        }
        for name, field_slice in dbf_layout.fields.items():
            values = (
                record[field_slice].decode(dbf_layout.encoding, "replace")
                for record in records
            )
            columns[name] = [value.rstrip(" \0") for value in values]
        yield pa.record_batch(columns)
