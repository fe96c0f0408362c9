"""Entry points for hot spot analysis of a dataset. Radii are in Web Mercator metres.

Each query reads the full history unless ``month`` (``yyyyMM``) is given.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans.hotspots import maps, places, zones
from cabflow.plans.hotspots.zones import Density
from cabflow.plans.inputs import CAPITAL, pings, rides, trips
from cabflow.runtime import entry_point, new_output_path

PICKUP_DENSITY = Density(eps=150, min_samples=25)
SERVICE_MAP_DENSITY = Density(eps=100, min_samples=40)
STAY_MAP_DENSITY = Density(eps=100, min_samples=50)

SHORT_STOP_BAND = "<15"
SHORT_STOP_DENSITY = Density(eps=100, min_samples=30)

# Longer stays are counted in more hourly buckets, so they need a higher min_samples.
DENSITY_BY_BAND = {
    "<=15": Density(eps=100, min_samples=30),
    "15-200": Density(eps=100, min_samples=130),
    ">200": Density(eps=100, min_samples=300),
}


@entry_point
def od_density_map(
    spark: SparkSession,
    dataset: str,
    month: str | None = None,
    province: str = CAPITAL,
    density: Density = PICKUP_DENSITY,
    end: str = "origin",
) -> DataFrame:
    """Find hourly dense zones for one ``end`` of the rides to or from a province."""
    return zones.explode_zone_points(
        _zones_for_ride_end(rides(spark, dataset, month), province, density, end)
    )


@entry_point
def dropoff_density_map(
    spark: SparkSession,
    dataset: str,
    month: str | None = None,
    province: str = CAPITAL,
    density: Density = PICKUP_DENSITY,
) -> DataFrame:
    """Find hourly dense drop-off zones, using the same defaults as the pickup map."""
    return od_density_map(spark, dataset, month, province, density, end="destination")


@entry_point
def od_density_layers(
    spark: SparkSession,
    dataset: str,
    month: str | None = None,
    province: str = CAPITAL,
    density: Density = SERVICE_MAP_DENSITY,
) -> DataFrame:
    """Find the hourly pickup and drop-off zones as two layers of one service map."""
    return zones.explode_zone_points(
        zones.ride_zones(rides(spark, dataset, month), province, density)
    )


@entry_point
def od_cluster_hulls(
    spark: SparkSession,
    dataset: str,
    month: str | None = None,
    province: str = CAPITAL,
    density: Density = PICKUP_DENSITY,
    end: str = "origin",
) -> DataFrame:
    """Compute the convex hull of each zone in :func:`od_density_map`."""
    return maps.zone_hulls(
        _zones_for_ride_end(rides(spark, dataset, month), province, density, end)
    )


@entry_point
def hot_spot_lifetimes(
    spark: SparkSession,
    dataset: str,
    month: str | None = None,
    province: str = CAPITAL,
    density: Density = PICKUP_DENSITY,
) -> DataFrame:
    """Track pickup zones across hours and return each hot spot's first, peak and last hour."""
    pickup_zones = _zones_for_ride_end(
        rides(spark, dataset, month), province, density, "origin"
    )
    return zones.zone_lifetimes(pickup_zones, density.eps)


@entry_point
def stay_hot_spots(
    spark: SparkSession,
    dataset: str,
    province: str = CAPITAL,
    duration: str = SHORT_STOP_BAND,
    eps: float = SHORT_STOP_DENSITY.eps,
    min_samples: int = SHORT_STOP_DENSITY.min_samples,
    month: str | None = None,
) -> DataFrame:
    """Find where taxis make stops of one duration band, for each hour of the day."""
    bands = {duration: Density(eps, min_samples)}
    return stay_hot_spot_bands(spark, dataset, month, province, bands).drop("band")


@entry_point
def stay_hot_spot_bands(
    spark: SparkSession,
    dataset: str,
    month: str | None = None,
    province: str = CAPITAL,
    bands: Mapping[str, Density] = DENSITY_BY_BAND,
) -> DataFrame:
    """Find a province's hourly stay hot spots per duration band (default: short, medium, long)."""
    return zones.explode_zone_points(
        zones.stay_zones(trips(spark, dataset, month), province, bands)
    )


@entry_point
def stay_cluster_geojson(
    spark: SparkSession,
    dataset: str,
    folder: str | None = None,
    month: str | None = None,
    province: str = CAPITAL,
    density: Density = STAY_MAP_DENSITY,
) -> DataFrame:
    """Export the outlines of a province's hourly stay hot spots as GeoJSON."""
    stay_zones = zones.stay_zones(
        trips(spark, dataset, month), province, {zones.ANY_DURATION: density}
    )
    return maps.export_zones(
        stay_zones.drop("band"), folder or new_output_path(spark, "stay-map")
    )


@entry_point
def density_clusters(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Label each stay as a DBSCAN core, border or noise point, per month and hour."""
    return places.label_stays(
        trips(spark, dataset, month), Density(eps=1000, min_samples=10)
    )


@entry_point
def vehicle_frequent_places(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Find each taxi's frequently visited places, such as its garage and regular stands."""
    density = Density(eps=100, min_samples=3)
    return places.vehicle_frequent_places(trips(spark, dataset, month), density)


@entry_point
def approx_standing_clusters(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Cluster all stationary pings together to approximate waiting and congestion zones."""
    density = Density(eps=500, min_samples=50)
    return places.approx_standing_clusters(
        pings(spark, dataset, month), density, slack_metres=50
    )


@entry_point
def pickup_catchments(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Segment the map into catchment areas around pickup density peaks."""
    return places.pickup_catchments(rides(spark, dataset, month))


@entry_point
def plan_taxi_stands(
    spark: SparkSession, dataset: str, month: str | None = None, province: str = CAPITAL
) -> DataFrame:
    """Propose 20 taxi stand sites close to a province's pickup locations."""
    return places.plan_taxi_stands(rides(spark, dataset, month), province)


def _zones_for_ride_end(
    rides_df: DataFrame, province: str, density: Density, end: str
) -> DataFrame:
    return zones.ride_zones(rides_df, province, density, ends=[end]).drop("layer")
