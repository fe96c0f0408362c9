"""Checksums for verifying that stored rows match what was written.

Each write records its row count and the sum of its row hashes, both computed during the write.
Neither depends on row order or file layout, so they remain valid after a copy to another file
system. They detect accidental corruption but do not protect against deliberate tampering.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, split_part, xxhash64

from cabflow.sources.files import Location
from cabflow.sources.schemas import to_ddl

CHECKSUM_TYPE = "decimal(38, 0)"


def row_hash(columns: Mapping[str, str]) -> Column:
    """Hash the given columns along with their null flags, since Spark's hash skips nulls."""
    values = (
        col(name).cast("string") if "map<" in dtype else name
        for name, dtype in columns.items()
    )
    return xxhash64(*values, *map(isnull, columns))


def checksum_aggregates(columns: Mapping[str, str]) -> dict[str, Column]:
    """Return the ``rows`` (row count) and ``checksum`` aggregate expressions."""
    return {
        "rows": count("*"),
        "checksum": F.sum(row_hash(columns).cast(CHECKSUM_TYPE)),
    }


def compute_checksums_by(
    df: DataFrame, columns: Mapping[str, str], *keys: Column | str
) -> DataFrame:
    """Compute ``rows`` and ``checksum`` per group. Only partial aggregates are shuffled."""
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in checksum_aggregates(columns).items())
    )


def read_checksums(
    table_dir: Location, write_ids: Iterable[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute the current row count and checksum of each ``write`` of a table in a single scan.

    Missing or corrupt files are treated as lost data, and a write with no readable rows is omitted
    from the result. Each write is a subdirectory with one level of partition directories.
    """
    existing_ids = sorted(set(write_ids).intersection(table_dir.children()))
    reader = table_dir.spark.read.schema(to_ddl(columns))
    reader = reader.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    stored_df = reader.parquet(
        *(f"{table_dir.path}/{write_id}" for write_id in existing_ids)
    )
    write_id = split_part(
        stored_df.metadataColumn("_metadata").file_path, lit("/"), lit(-3)
    )
    return compute_checksums_by(stored_df, columns, write_id.alias("write"))
