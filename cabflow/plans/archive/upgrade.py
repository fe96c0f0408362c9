"""Upgrades for stored trips: point list migration, area retagging and route simplification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, size, transform, when

from cabflow.functions.arrays import array_max_abs
from cabflow.functions.geo import is_projectable_latitude
from cabflow.operators import stored_trips
from cabflow.operators.outlines import simplify_line_indexes
from cabflow.operators.regions import AREA_NAME_COLUMNS, AreaIndex
from cabflow.plans.archive.repair import EPISODE_KEY
from cabflow.runtime import materialize
from cabflow.sources.tables import Table
from cabflow.sources.warehouse import Warehouse


def migrate_point_lists(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Migrate trips with JSON point lists to the typed trip table and quarantine unreadable rows.

    Returns:
        Every stored row in the input's day partitions, with its ``points`` and its ``status``:
        ``ok``, ``missing`` or ``unreadable``.
    """
    partitions = warehouse.trips.partitions_of(trips)
    quarantine = warehouse.table_like("unreadable_trips", trips)
    quarantine.replace(stored_trips.unreadable(trips), partitions)
    typed_trips = stored_trips.with_points(trips).withColumn(
        "point_list", col("points")
    )
    warehouse.trips.replace(typed_trips, partitions)

    episode_cols = [*EPISODE_KEY, "mobility_type"]
    reason = when(col("point_list").isNull(), "missing").otherwise("unreadable")
    migrated = warehouse.trips.read(partitions).select(
        *episode_cols, lit("ok"), "point_list"
    )
    quarantined = quarantine.read(partitions).select(*episode_cols, reason, lit(None))
    return migrated.union(quarantined).toDF(*episode_cols, "status", "points")


def retag_stays(table: Table, areas: AreaIndex) -> DataFrame:
    """Update the area names of a trip table's readable stays from a new version of the boundaries.

    Only partitions with changes are rewritten, so a rerun writes nothing.

    Returns:
        The stays whose area names changed, with the ``old_`` and ``new_`` names.
    """

    def with_new_area_names(trips: DataFrame) -> DataFrame:
        centroid = stored_trips.centroid(trips)
        trips_with_coords = trips.withColumn("centroid", centroid).withColumns(
            {f"new_{axis}": col("centroid")[axis] for axis in ("lat", "lon")}
        )
        name_cols = {
            f"new_{name}": when(col("centroid").isNull(), col(name)).otherwise(
                col(f"new_{name}")
            )
            for name in AREA_NAME_COLUMNS
        }
        return areas.locate(trips_with_coords, "new_").withColumns(name_cols)

    new_cols = {name: col(f"new_{name}") for name in AREA_NAME_COLUMNS}
    old_cols = (col(name).alias(f"old_{name}") for name in AREA_NAME_COLUMNS)
    table.recover()
    changed_stays = with_new_area_names(
        table.read().where(stored_trips.is_stay())
    ).where(array(*AREA_NAME_COLUMNS) != array(*new_cols.values()))
    changes = materialize(
        changed_stays.select(*EPISODE_KEY, *old_cols, *new_cols.values())
    )
    table.rewrite(
        table.partitions_of(changes),
        lambda df: with_new_area_names(df).withColumns(new_cols),
    )
    return changes


def simplify_routes(trips: DataFrame, tolerance_metres: float = 50) -> DataFrame:
    """Simplify each readable move, dropping only points within the tolerance of the new line."""
    points = col("points")
    moves = stored_trips.with_points(trips.where(stored_trips.is_move()))
    return (
        moves.where(is_projectable_latitude(array_max_abs(points["lat"])))
        .withColumn("kept", simplify_line_indexes(points, tolerance_metres))
        .select(
            *EPISODE_KEY,
            size(points).alias("points_before"),
            size("kept").alias("points_after"),
            transform("kept", lambda index: points[index]).alias("points"),
        )
    )
