"""Convex hulls of hourly zones, and their export as GeoJSON."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, lag, lead, when

from cabflow.operators.outlines import convex_hulls, hull_area, hull_to_geojson
from cabflow.plans.hotspots.zones import explode_zone_points
from cabflow.runtime import materialize
from cabflow.sources.tables import Layout, Table


def zone_hulls(zones: DataFrame) -> DataFrame:
    """Return one row per zone with its ``points``, its convex ``hull`` and the hull's ``area``."""
    zone_keys = [*zones.drop("lat", "lon", "points", "weight").columns, "weight"]
    return convex_hulls(zones, zone_keys).withColumn("area", hull_area(col("hull")))


def export_zones(zones: DataFrame, output_dir: str) -> DataFrame:
    """Write monthly maps for a single layer, and return one GeoJSON ``feature`` per zone.

    Writes one FeatureCollection file per month to ``<output_dir>/outlines``, and the clustered
    points with their feature IDs to ``<output_dir>/points``.
    """
    zones = materialize(zones)
    month_col = "partition_month"
    points = explode_zone_points(zones)
    layout = Layout(dict(points.dtypes), [month_col])
    Table(zones.sparkSession, f"{output_dir}/points", layout).replace(points)

    feature = hull_to_geojson(col("hull"), col("feature_id"))
    features = materialize(
        zone_hulls(zones).withColumn("feature", feature).drop("hull", "area")
    )

    # Write one feature per line, so a whole month never has to be held in memory.
    month_window = Window.partitionBy(month_col).orderBy("hour", "cluster")
    is_first, is_last = (
        offset_fn("hour").over(month_window).isNull() for offset_fn in (lag, lead)
    )
    line = concat(
        when(is_first, '{"type":"FeatureCollection","features":[').otherwise(""),
        "feature",
        when(is_last, "]}").otherwise(","),
    )
    lines = features.withColumn("line", line).sortWithinPartitions(
        month_col, "hour", "cluster"
    )
    writer = (
        lines.select(month_col, "line").write.partitionBy(month_col).mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").text(f"{output_dir}/outlines")
    return features
