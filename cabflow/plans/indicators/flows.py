"""Origin-destination (OD) flows and travel times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from cabflow.functions.geo import grid_cell, is_projectable_position
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH
from cabflow.functions.ranges import exceeds
from cabflow.operators.joins import join_null_safe, measured
from cabflow.operators.quantiles import Distribution
from cabflow.operators.stored_trips import RIDE_ENDS
from cabflow.runtime import materialize

AREA_LEVELS = ["province", "district", "sub_district"]
ORIGIN, DESTINATION = ([f"{end}_{level}" for level in AREA_LEVELS] for end in RIDE_ENDS)
DISTRICT_PAIR = ORIGIN[:2] + DESTINATION[:2]

# 2 ** 14 HyperLogLog registers give a distinct-count standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def both_ends_located() -> Column:
    """Return whether both the origin and the destination were matched to an area."""
    return (col("origin_province") != "") & (col("destination_province") != "")


def crosses_areas() -> Column:
    """Return whether the origin and destination differ at any area level (null-safe)."""
    return array(*ORIGIN) != array(*DESTINATION)


def has_plausible_duration() -> Column:
    """Return whether a move has a positive duration and a plausible overall speed."""
    return (col("total_time") > 0) & (col("overall_speed") <= MAX_PLAUSIBLE_KMH)


def ride_cells(rides: DataFrame, cell_metres: float) -> DataFrame:
    """Return grid cells (``origin_x`` to ``destination_y``) for rides with projectable ends."""
    coords = {end: (col(f"{end}_lat"), col(f"{end}_lon")) for end in RIDE_ENDS}
    projectable = rides.where(
        is_projectable_position(*coords["origin"])
        & is_projectable_position(*coords["destination"])
    )
    return projectable.select(
        *(c for end in coords for c in grid_cell(*coords[end], cell_metres, end))
    )


def od_heatmap(rides: DataFrame, province: str) -> DataFrame:
    """Build the monthly OD matrix of a province's districts, zero-filled and with marginal totals.

    The dense matrix is built from aggregated counts, so its size depends on the number of districts
    rather than the number of rides.
    """
    month_col = "partition_month"
    origin_col = "origin_district"
    destination_col = "destination_district"
    within_province = (col("origin_province") == province) & (
        col("destination_province") == province
    )
    counts = (
        rides.where(within_province)
        .groupBy(month_col, origin_col, destination_col)
        .count()
    )
    origin_totals = counts.groupBy(month_col, origin_col).agg(
        F.sum("count").alias("origin_total")
    )
    destination_totals = counts.groupBy(month_col, destination_col).agg(
        F.sum("count").alias("destination_total")
    )
    matrix = origin_totals.join(destination_totals, month_col).join(
        counts, [month_col, origin_col, destination_col], "left"
    )
    total_count = coalesce("count", lit(0)).alias("total_count")
    return matrix.select(
        month_col,
        origin_col,
        destination_col,
        total_count,
        "origin_total",
        "destination_total",
    )


def pivot_od_heatmap(heatmap: DataFrame) -> DataFrame:
    """Pivot :func:`od_heatmap` to one row per origin and one column per destination."""
    by_origin = heatmap.groupBy("partition_month", "origin_district", "origin_total")
    return by_origin.pivot("destination_district").sum("total_count")


def od_flow_rollup(rides: DataFrame) -> DataFrame:
    """Count monthly rides, distinct vehicles and return rides per OD pair at each area level."""
    rollup_cols = {
        name: when(col("depth") >= depth, col(name))
        for area_cols in (ORIGIN, DESTINATION)
        for depth, name in enumerate(area_cols)
    }
    flows = (
        rides.select("*", posexplode(lit(AREA_LEVELS)).alias("depth", "level"))
        .withColumns(rollup_cols)
        .groupBy("partition_month", "level", *rollup_cols)
        .agg(count("*").alias("rides"), count_distinct("id").alias("vehicles"))
    )
    endpoints = (array(*ORIGIN), array(*DESTINATION))
    undirected_pair_window = Window.partitionBy(
        "partition_month", "level", least(*endpoints), greatest(*endpoints)
    )
    outbound_rides = when(crosses_areas(), col("rides")).otherwise(0)
    return flows.withColumn(
        "return_rides", F.sum("rides").over(undirected_pair_window) - outbound_rides
    )


def top_destinations(rides: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top destination districts per pickup district and hour, with their ride share."""
    pickup_keys = [*ORIGIN[:2], "origin_hour"]
    destination_keys = DESTINATION[:2]
    pickup_window = Window.partitionBy(*pickup_keys)
    ranked = (
        rides.where(both_ends_located())
        .groupBy(*pickup_keys, *destination_keys)
        .agg(count("*").alias("rides"))
        .select(
            *pickup_keys,
            row_number()
            .over(pickup_window.orderBy(desc("rides"), *destination_keys))
            .alias("place"),
            *destination_keys,
            "rides",
            (col("rides") / F.sum("rides").over(pickup_window)).alias("share"),
        )
    )
    return ranked.where(col("place") <= top_n)


def travel_time_matrix(rides_with_areas: DataFrame) -> DataFrame:
    """Compute median and p90 minutes, and median km, per district pair and departure hour."""
    keys = [*DISTRICT_PAIR, "origin_hour"]
    unpivoted = rides_with_areas.where(
        both_ends_located() & has_plausible_duration()
    ).unpivot(keys, ["total_time", "total_distance"], "measure", "value")
    summary = Distribution.of(unpivoted, [*keys, "measure"], "value").quantiles(
        p50=0.5, p90=0.9
    )

    def get_quantile(measure: str, quantile: str) -> Column:
        return F.max(when(col("measure") == measure, col(quantile)))

    return summary.groupBy(*keys).agg(
        F.max("size").alias("rides"),
        get_quantile("total_time", "p50").alias("median_minutes"),
        get_quantile("total_time", "p90").alias("p90_minutes"),
        get_quantile("total_distance", "p50").alias("median_km"),
    )


def route_detours(
    rides_with_areas: DataFrame, ratio: float = 1.5, min_rides: int = 5
) -> DataFrame:
    """Return rides whose distance exceeds ``ratio`` times the median of their sub-district pair."""
    od_keys = ORIGIN + DESTINATION
    ride_cols = ["id", "trip_date", "trip_sequence", "total_distance"]
    cross_area_rides = rides_with_areas.where(both_ends_located() & crosses_areas())
    rides = materialize(cross_area_rides.select(*ride_cols, *od_keys))
    medians = Distribution.of(rides, od_keys, "total_distance").quantiles(usual_km=0.5)
    distance_km = col("total_distance")
    median_km = col("usual_km")
    return (
        join_null_safe(
            rides, measured(medians.where(col("size") >= min_rides)), od_keys
        )
        .where(exceeds(distance_km, median_km * ratio))
        .withColumns(
            {"group_rides": col("size"), "detour_ratio": distance_km / median_km}
        )
        .select(*ride_cols, median_km, "group_rides", "detour_ratio")
    )


def approx_active_vehicles(rides: DataFrame) -> DataFrame:
    """Count pickups and estimate distinct taxis per district and day.

    Rows with a null date cover the whole month. The monthly estimate merges the daily HyperLogLog
    sketches, so the rides are scanned only once.
    """
    district_cols = [
        col(name).alias(name.removeprefix("origin_")) for name in ORIGIN[:2]
    ]
    daily_sketches = rides.groupBy("partition_month", *district_cols, "trip_date").agg(
        count("*").alias("pickups"),
        hll_sketch_agg(xxhash64("id"), _HLL_PRECISION_BITS).alias("sketch"),
    )
    return (
        daily_sketches.withColumn("trip_date", explode(array("trip_date", lit(None))))
        .groupBy("partition_month", "province", "district", "trip_date")
        .agg(
            F.sum("pickups").alias("pickups"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"),
        )
    )


def approx_top_corridors(
    rides: DataFrame, min_share: float = 0.002, cell_metres: float = 500
) -> DataFrame:
    """Return the grid cell pairs that account for at least ``min_share`` of all rides.

    A frequent-items sketch with 2 / ``min_share`` counters selects the candidates. Only those are
    counted individually; all other rides form one group, which avoids shuffling the rare pairs.
    """
    cells = ride_cells(rides, cell_metres)
    hashed = cells.withColumn("corridor", xxhash64(*cells.columns))
    candidates = hashed.freqItems(["corridor"], min_share / 2).first()[0]
    is_candidate = col("corridor").isin(*candidates)
    corridor_keys = (
        when(is_candidate, col(name)).alias(name) for name in cells.columns
    )
    counts = materialize(hashed.groupBy(*corridor_keys).agg(count("*").alias("rides")))
    total_rides = counts.agg(F.sum("rides")).first()[0] or 0
    return counts.dropna().where(~exceeds(lit(min_share * total_rides), col("rides")))
