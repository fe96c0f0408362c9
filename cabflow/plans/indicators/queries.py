"""Entry points for service indicators computed from a dataset's trip and ride archives.

Each query reads the full history unless ``month`` (``yyyyMM``) is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabflow.dates import DateRange
from cabflow.operators.stored_trips import rides_with_areas, speed_points
from cabflow.plans.indicators import flows, moves, queues, speeds, standing
from cabflow.plans.inputs import CAPITAL, load_area_index, rides, trips
from cabflow.plans.monthly_report import MonthlyReports, ReportOptions, list_months
from cabflow.plans.trips.jobs import filter_by_date_range
from cabflow.runtime import entry_point, materialize, new_output_path
from cabflow.sources.datasets import read_table

# Stay duration in minutes: short stops (exclusive and inclusive bound), waits, and parking.
DURATION_BANDS = ("<15", "<=15", "15-200", ">200")


@entry_point
def trips_per_day(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Count busy and vacant trips per taxi and day."""
    return moves.trips_per_day(trips(spark, dataset, month))


@entry_point
def total_trip_summary(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Summarise daily busy and vacant trip counts per taxi, overall and by weekday."""
    return moves.total_trip_summary(trips(spark, dataset, month))


@entry_point
def trip_histograms(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Build monthly histograms of distance, duration and speed for busy and vacant trips."""
    return moves.trip_histograms(trips(spark, dataset, month))


@entry_point
def trip_quartile_groups(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Compare busy and vacant trips within the quartile groups of each measure."""
    return moves.trip_quartile_groups(trips(spark, dataset, month))


@entry_point
def vehicle_utilisation(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Aggregate occupied driving, vacant driving and stationary time per taxi and month."""
    return moves.vehicle_utilisation(trips(spark, dataset, month))


@entry_point
def passenger_search(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Measure the search distance and time between each drop-off and the next pickup."""
    return moves.passenger_search(trips(spark, dataset, month))


@entry_point
def stays_per_hour(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Count the stays that overlap each hour of each date."""
    return standing.stays_per_hour(trips(spark, dataset, month))


@entry_point
def stay_hourly_volume(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Compute the typical number of stationary taxis per weekday and hour."""
    return standing.stay_hourly_volume(trips(spark, dataset, month))


@entry_point
def stay_duration_bands(
    spark: SparkSession,
    dataset: str,
    month: str | None = None,
    province: str = CAPITAL,
    bands: Sequence[str] = DURATION_BANDS,
) -> DataFrame:
    """Profile the capital's stays by district, duration band and hour."""
    return standing.stay_duration_bands(
        trips(spark, dataset, month), province, list(bands)
    )


@entry_point
def overnight_stays(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Merge stays that were split at midnight to recover full parking durations."""
    return standing.overnight_stays(trips(spark, dataset, month))


@entry_point
def peak_standing_taxis(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Find peak concurrent stationary taxis per district and day, to size stands and parking."""
    return standing.peak_standing_taxis(trips(spark, dataset, month))


@entry_point
def stay_queue_lengths(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Count the taxis already stopped within 150 m when each stay begins."""
    return queues.stay_queue_lengths(trips(spark, dataset, month))


@entry_point
def od_heatmap(
    spark: SparkSession, dataset: str, month: str | None = None, province: str = CAPITAL
) -> DataFrame:
    """Build the monthly origin-destination matrix of a province's districts."""
    return flows.od_heatmap(rides(spark, dataset, month), province)


@entry_point
def od_flow_rollup(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Count rides and vehicles between provinces, districts and sub-districts."""
    return flows.od_flow_rollup(rides(spark, dataset, month, spread=True))


@entry_point
def top_destinations(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """List the top three destination districts per pickup district and hour."""
    return flows.top_destinations(rides(spark, dataset, month))


@entry_point
def travel_time_matrix(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Compute median and p90 travel times per district pair and departure hour."""
    enriched_rides = rides_with_areas(
        trips(spark, dataset, month, spread=True), load_area_index(spark, dataset)
    )
    return flows.travel_time_matrix(enriched_rides)


@entry_point
def route_detours(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Find rides whose distance exceeds 1.5 times the median of their sub-district pair."""
    enriched_rides = rides_with_areas(
        trips(spark, dataset, month, spread=True), load_area_index(spark, dataset)
    )
    return flows.route_detours(enriched_rides)


@entry_point
def approx_active_vehicles(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Estimate the number of distinct taxis serving each district per day and per month."""
    return flows.approx_active_vehicles(rides(spark, dataset, month))


@entry_point
def approx_top_corridors(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Find the pairs of 500 m grid cells that account for at least 0.2% of rides."""
    return flows.approx_top_corridors(rides(spark, dataset, month))


@entry_point
def speeding_area(
    spark: SparkSession, dataset: str, days: DateRange | None = None, percent: float = 5
) -> DataFrame:
    """Find each day's fastest ``percent`` of non-outlier points, optionally within ``days``."""
    return speeds.speeding_area(
        _load_map_measure(spark, dataset, days, "speed"), percent
    )


@entry_point
def harsh_acceleration_area(
    spark: SparkSession, dataset: str, days: DateRange | None = None, percent: float = 5
) -> DataFrame:
    """Find each day's harshest non-outlier braking and acceleration, optionally within ``days``."""
    return speeds.harsh_acceleration_area(
        _load_map_measure(spark, dataset, days, "acc"), percent
    )


@entry_point
def move_speed_without_outliers(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Compute each move's mean speed, excluding outlier steps."""
    return speeds.move_speed_without_outliers(trips(spark, dataset, month, spread=True))


@entry_point
def district_speed_profile(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Measure congestion as each district's hourly speed relative to its free-flow speed."""
    points = _load_speed_points(spark, dataset, month)
    return speeds.district_speed_profile(points, load_area_index(spark, dataset))


@entry_point
def approx_speed_quantiles(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Estimate monthly speed and acceleration percentiles."""
    return speeds.approx_speed_quantiles(_load_speed_points(spark, dataset, month))


@entry_point
def sample_speed_points(
    spark: SparkSession, dataset: str, month: str | None = None
) -> DataFrame:
    """Sample 500 speed points per month and hour, so a whole month can be plotted on a map."""
    return speeds.sample_speed_points(_load_speed_points(spark, dataset, month))


@entry_point
def publish_monthly_report(
    spark: SparkSession,
    dataset: str,
    months: Sequence[str] | None = None,
    options: ReportOptions = ReportOptions(),
    folder: str | None = None,
) -> DataFrame:
    """Write all indicators for ``months`` (default: all) and return their control totals."""
    trips_df = trips(spark, dataset)
    rides_df = rides(spark, dataset)
    months = list_months(trips_df, rides_df) if months is None else months
    report_store = MonthlyReports(spark, folder or new_output_path(spark, "reports"))
    run_stats = read_table(spark, dataset, "run_stats")
    return report_store.publish(trips_df, rides_df, run_stats, months, options).summary(
        months
    )


def _load_speed_points(
    spark: SparkSession, dataset: str, month: str | None
) -> DataFrame:
    return speed_points(trips(spark, dataset, month, spread=True))


def _load_map_measure(
    spark: SparkSession, dataset: str, days: DateRange | None, measure: str
) -> DataFrame:
    """Load one speed point measure with time and position, materialized as it is read twice."""
    trips_df = trips(spark, dataset, spread=True)
    points = speed_points(
        filter_by_date_range(trips_df, "trip_date", days) if days else trips_df
    )
    return materialize(points.select("trip_date", "hour", "lat", "lon", measure))
