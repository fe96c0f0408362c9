"""Load a version of the administrative boundaries into the area table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, to_json

from cabflow.runtime import cached
from cabflow.sources import schemas
from cabflow.sources.boundaries import NAME_PROPERTIES, parse_features
from cabflow.sources.shapefiles import read_shapefile
from cabflow.sources.tables import WHOLE_TABLE, Layout, Table
from cabflow.sources.warehouse import Warehouse


def area_table(warehouse: Warehouse) -> Table:
    """Return the table holding the current boundaries."""
    return warehouse.side_table("admin_areas", Layout(schemas.BOUNDED_AREAS))


def rejected_features(warehouse: Warehouse) -> Table:
    """Return the table of invalid features from the latest load, each with its ``problem``."""
    columns = {**schemas.AREA_FEATURES, "problem": "string"}
    return warehouse.side_table("rejected_features", Layout(columns))


def load_areas(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the area table with the valid GeoJSON features and return the stored areas."""
    with cached(parse_features(features)) as parsed:
        return _write_areas(parsed, warehouse)


def load_shapefile(path: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the area table with the polygons of a shapefile and return the stored areas.

    Records that are not valid polygons are quarantined with their names. If the file has no valid
    polygons or lacks a name field, ``ValueError`` is raised and the area table is left unchanged.
    """
    with cached(read_shapefile(warehouse.spark, path)) as records:
        if records.where(isnull("problem")).isEmpty():
            raise ValueError(f"{path} holds no polygons")
        names_json = to_json(struct(*NAME_PROPERTIES))
        features = records.withColumns(
            {"feature_idx": col("region_idx"), "feature": names_json}
        )
        return _write_areas(features, warehouse)


def _write_areas(areas: DataFrame, warehouse: Warehouse) -> DataFrame:
    is_valid = col("problem").isNull()
    rejected_features(warehouse).replace(areas.where(~is_valid), WHOLE_TABLE)
    area_table(warehouse).replace(areas.where(is_valid), WHOLE_TABLE)
    return area_table(warehouse).read()
