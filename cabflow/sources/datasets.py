"""Read datasets: folders with one ``<name>.parquet`` file or directory per input table."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabflow.sources import schemas
from cabflow.sources.files import Location

DATASET_TABLES = {
    "probe_data": schemas.PINGS,
    "probe_lines": schemas.DELIVERED_LINES,
    "trip_archive": schemas.ARCHIVED_TRIPS,
    "od_archive": schemas.RIDES,
    "admin_areas": schemas.AREAS,
    "area_features": schemas.AREA_FEATURES,
    "run_stats": schemas.ARCHIVED_RUN_LOG,
}

# Parquet files can only be split at row group boundaries, and row groups are rarely smaller.
_ROW_GROUP_BYTES = 32 << 20


def read_table(
    spark: SparkSession, folder: str, name: str, repartition: bool = False
) -> DataFrame:
    """Read one table of a dataset with its declared schema.

    Args:
        repartition: whether to apply :func:`repartition_if_small`.
    """
    df = spark.read.schema(schemas.to_ddl(DATASET_TABLES[name])).parquet(
        f"{folder}/{name}.parquet"
    )
    return repartition_if_small(df) if repartition else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose files yield fewer input splits than there are cores.

    Intended for jobs that do expensive per-row work before their first shuffle.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = (Location(spark, unquote(uri)).size() for uri in files[:num_cores])
    num_splits = sum(size // _ROW_GROUP_BYTES + 1 for size in file_sizes)
    return df.repartition(num_cores) if 0 < num_splits < num_cores else df


def widen_floats(df: DataFrame) -> DataFrame:
    """Convert the float columns of a legacy table back to the doubles they were written from.

    Casting via string preserves 13.80699, whereas a direct cast would give 13.806989669799805.
    """
    float_cols = [name for name, dtype in df.dtypes if dtype == "float"]
    return df.withColumns(
        {name: col(name).cast("string").cast("double") for name in float_cols}
    )
