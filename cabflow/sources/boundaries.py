"""Read and validate administrative boundaries from GeoJSON features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from cabflow.functions.arrays import evaluate_once

# The feature properties that hold the names of the three administrative levels.
NAME_PROPERTIES = {
    "sub_district": "ADM3_EN",
    "district": "ADM2_EN",
    "province": "ADM1_EN",
}


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON file into rows of ``feature_idx`` (file order) and raw ``feature`` JSON."""
    collection = spark.read.schema("features array<string>").json(path, multiLine=True)
    features = collection.select(posexplode("features").alias("feature_idx", "feature"))
    return features.withColumn("feature_idx", col("feature_idx").cast("bigint"))


def parse_features(features: DataFrame) -> DataFrame:
    """Add the area columns, a bounding box and any validation error (``problem``) to features.

    A valid feature is well-formed JSON, has district and province names, and is a Polygon or
    MultiPolygon with at least one ring. Each ring must be closed and have at least four positions.
    """
    json, rings = col("_json"), col("rings")
    geometry_type = try_variant_get(json, "$.geometry.type", "string")
    coordinates = when(
        geometry_type == "Polygon", _extract_coordinates(json, depth=3)
    ).when(
        geometry_type == "MultiPolygon", flatten(_extract_coordinates(json, depth=4))
    )
    name_cols = {
        name: try_variant_get(json, f"$.properties.{key}", "string")
        for name, key in NAME_PROPERTIES.items()
    }
    validation_error = (
        when(json.isNull(), "not complete JSON")
        .when(col("district").isNull() | col("province").isNull(), "name missing")
        .otherwise(ring_validation_error(rings))
    )
    parsed_rings = transform(coordinates, lambda ring: transform(ring, _vertex))
    return (
        features.withColumn("_json", evaluate_once(_parse_json_strict(col("feature"))))
        .withColumn("rings", evaluate_once(parsed_rings))
        .withColumns({"region_idx": col("feature_idx"), **name_cols})
        .withColumns({"problem": validation_error, **bounding_box(rings)})
        .drop("_json")
    )


def ring_validation_error(rings: Column) -> Column:
    """Return an error message for invalid rings, or null if all are closed with 4+ points."""
    return (
        when(rings.isNull(), "not a polygon")
        .when(size(rings) == 0, "no rings")
        .when(~forall(rings, _is_closed_ring), "ring open, short or not numeric")
    )


def bounding_box(rings: Column) -> dict[str, Column]:
    """Return the minimum and maximum longitude and latitude over all vertices."""
    vertices = flatten(rings)
    return {
        f"{prefix}_{axis}": agg_func(vertices[axis])
        for prefix, agg_func in (("min", array_min), ("max", array_max))
        for axis in ("lon", "lat")
    }


def _parse_json_strict(text: Column) -> Column:
    """Parse JSON, using a sentinel field to detect trailing content that the parser ignores."""
    wrapped = try_parse_json(concat(lit('{"value":'), text, lit(',"whole":true}')))
    is_complete = try_variant_get(wrapped, "$.whole", "boolean")
    return when(is_complete, try_variant_get(wrapped, "$.value", "variant"))


def _extract_coordinates(json: Column, depth: int) -> Column:
    array_type = "array<" * depth + "double" + ">" * depth
    return try_variant_get(json, "$.geometry.coordinates", array_type)


def _vertex(position: Column) -> Column:
    return struct(get(position, 0).alias("lon"), get(position, 1).alias("lat"))


def _is_closed_ring(ring: Column) -> Column:
    is_finite = forall(ring, lambda v: F.abs(v["lon"]) + F.abs(v["lat"]) < float("inf"))
    is_closed = get(ring, 0) == get(ring, size(ring) - 1)
    return coalesce((size(ring) >= 4) & is_finite & is_closed, lit(False))
