"""The monthly service report: eleven persisted indicator tables and derived tables for charts.

The indicators form one set of versioned tables, partitioned by month. All months in a run are
computed together, so backfilling a year takes no more Spark jobs than a single month. Republishing
a month atomically overwrites its partition in every table and leaves other months unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit

from cabflow.dates import DateRange, check_month
from cabflow.functions.clock import format_month
from cabflow.operators.stored_trips import RIDE_ENDS, speed_points
from cabflow.plans.hotspots import maps, zones
from cabflow.plans.hotspots.queries import (
    DENSITY_BY_BAND,
    SERVICE_MAP_DENSITY,
    SHORT_STOP_DENSITY,
    SHORT_STOP_BAND,
)
from cabflow.plans.indicators import flows, moves, speeds, standing
from cabflow.plans.inputs import CAPITAL
from cabflow.plans.trips import run_log
from cabflow.plans.trips.jobs import filter_by_date_range
from cabflow.plans.trips.publishing import PublishedTrips
from cabflow.plans.trips.queries import COMPARED_CONFIGS
from cabflow.runtime import store, working_data
from cabflow.sources.datasets import repartition_if_small
from cabflow.sources.versions import Snapshot, VersionedTables
from cabflow.sources.warehouse import Warehouse

MONTH_COLUMN = "partition_month"

# Maps each indicator to the SQL expression that is summed for its control total.
INDICATORS = {
    "total_trip_summary": "median",
    "trip_histograms": "trips",
    "trip_quartile_groups": "median",
    "od_heatmap": "total_count",
    "od_density_layers": "weight",
    "speeding_area": "speed",
    "harsh_acceleration_area": "abs(acc)",
    "stay_hourly_volume": "median_stays",
    "stay_hot_spots": "weight",
    "stay_hot_spot_bands": "weight",
    "run_stats_by_config": "process_time",
}

# Maps are displayed hour by hour. Also sorting by position lets a busy hour span several files.
_MAP_SORT_COLUMNS = ("hour", "lat", "lon")


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for the contents of a report.

    Attributes:
        province: the province covered by the ride matrix, ride zones and hot spots.
        ride_ends: the ride zone layers to include: ``origin``, ``destination`` or both.
        ride_density: density clustering parameters for pickup and drop-off zones.
        stop_duration: the stay duration band for ``stay_hot_spots``, in minutes, such as ``<15``.
        stop_density: density clustering parameters for ``stay_hot_spots``.
        stay_bands: density clustering parameters for each band of ``stay_hot_spot_bands``.
        days: the date range of the speed maps; defaults to the whole month.
        percent: the percentage of points in each distribution tail shown on the speed maps.
        configs: the cluster sizes whose run times are compared.
    """

    province: str = CAPITAL
    ride_ends: Sequence[str] = RIDE_ENDS
    ride_density: zones.Density = SERVICE_MAP_DENSITY
    stop_duration: str = SHORT_STOP_BAND
    stop_density: zones.Density = SHORT_STOP_DENSITY
    stay_bands: Mapping[str, zones.Density] = field(
        default_factory=DENSITY_BY_BAND.copy
    )
    days: DateRange | None = None
    percent: float = 5
    configs: Sequence[run_log.Config] = COMPARED_CONFIGS


class MonthlyReports(VersionedTables):
    """Versioned storage for the published reports in a folder."""

    @classmethod
    def of(cls, warehouse: Warehouse) -> MonthlyReports:
        """Return the store for the warehouse's ``reports`` folder."""
        return cls(warehouse.spark, f"{warehouse.folder}/reports")

    def publish(
        self,
        trips: DataFrame,
        rides: DataFrame,
        runs: DataFrame,
        months: Iterable[str],
        options: ReportOptions = ReportOptions(),
    ) -> ReportSnapshot:
        """Compute and commit reports for the ``yyyyMM`` months, using only their trips and rides.

        The commit is atomic: readers see the previous version until all indicators are written,
        even if the job fails or is killed. An indicator with no rows is published as an empty table
        with its schema. Every report compares all logged ``runs``, regardless of their month.
        """
        months = sorted(set(map(check_month, months)))
        if not months:
            return self.reports()
        draft = self.draft(f"publish {', '.join(months)}", independent=True)
        month_filter = col(MONTH_COLUMN).isin(months)
        with working_data():
            indicators = _indicators(
                trips.where(month_filter),
                rides.where(month_filter),
                runs,
                months,
                options,
            )
            for name, df in indicators:
                sort_columns = (
                    _MAP_SORT_COLUMNS
                    if set(_MAP_SORT_COLUMNS) <= set(df.columns)
                    else ()
                )
                draft.replace(
                    name,
                    store(df) if sort_columns else df,
                    col(MONTH_COLUMN),
                    months,
                    sort_columns,
                )
        return ReportSnapshot(draft.commit())

    def reports(self, version: int | None = None) -> ReportSnapshot:
        """Return a snapshot of the reports at ``version``, or at the current version by default."""
        return ReportSnapshot(self.snapshot(version))


@dataclass(frozen=True)
class ReportSnapshot:
    """A view of all monthly reports pinned to one version, unaffected by later commits."""

    snapshot: Snapshot

    def read(self, indicator: str, months: Iterable[str]) -> DataFrame:
        """Read one of the :data:`INDICATORS` for one or more published months."""
        months = set(map(check_month, months))
        if missing := months.difference(self.snapshot.partitions(indicator)):
            raise LookupError(f"No {indicator} has been published for {min(missing)}")
        return self.snapshot.read(indicator, months)

    def summary(self, months: Sequence[str]) -> DataFrame:
        """Return ``stored_rows`` and the control ``total`` per published month and indicator."""
        zero_totals = (
            self.snapshot.root.spark.range(1)
            .select(
                explode(lit(list(months)).cast("array<string>")).alias(MONTH_COLUMN)
            )
            .withColumn("indicator", explode(lit(list(INDICATORS))))
            .withColumns({"rows": lit(0), "value": lit(0.0)})
        )
        indicator_dfs = (
            self.read(name, months).select(
                MONTH_COLUMN, lit(name), lit(1), expr(f"double({value_expr})")
            )
            for name, value_expr in INDICATORS.items()
            if months
        )
        return (
            reduce(DataFrame.union, indicator_dfs, zero_totals)
            .groupBy(MONTH_COLUMN, "indicator")
            .agg(F.sum("rows").alias("stored_rows"), F.sum("value").alias("total"))
        )

    def chart_tables(self, month: str) -> Iterator[tuple[str, DataFrame]]:
        """Yield ``(name, DataFrame)`` for a published month's chart matrices, hulls and labels."""

        def read_indicator(indicator: str) -> DataFrame:
            return self.read(indicator, [month])

        yield "ride_matrix", flows.pivot_od_heatmap(read_indicator("od_heatmap"))
        yield "standing_by_hour", standing.pivot_weekday_by_hour(
            read_indicator("stay_hourly_volume")
        )
        for name, indicator in (
            ("service", "od_density_layers"),
            ("stay", "stay_hot_spot_bands"),
        ):
            points = read_indicator(indicator)
            point_counts = points.groupBy(*points.columns).agg(
                count("*").alias("points")
            )
            yield f"{name}_zones", point_counts.orderBy("hour", "cluster")
            yield f"{name}_outlines", maps.zone_hulls(point_counts).orderBy(
                "hour", "cluster"
            )
        runs = read_indicator("run_stats_by_config").select(run_log.config_label(), "*")
        yield "run_times", runs.orderBy("workers", "config", desc("total_date"))
        yield "run_lengths", run_log.run_lengths(runs)


def refresh_reports(
    warehouse: Warehouse, options: ReportOptions = ReportOptions()
) -> list[str]:
    """Incrementally refresh the reports from the published trips and return the recomputed months.

    All indicators use one snapshot of the current trips, regardless of concurrent commits. A month
    is recomputed if any of its daily partitions, the options or its stored report changed since its
    last refresh, so withdrawing a vehicle or restoring a version recomputes only affected months.
    """
    source = PublishedTrips(warehouse).snapshot()
    report_store = MonthlyReports.of(warehouse)
    progress = warehouse.progress("reports")
    tables = ("trip_point", "od_occupied")
    days_by_month = {
        m: list(days)
        for m, days in groupby(source.partitions(tables[0]), lambda day: day[:6])
    }

    def get_refresh_state(month: str, snapshot: Snapshot) -> tuple:
        input_folders = [
            source.folders(table).get(day)
            for table in tables
            for day in days_by_month[month]
        ]
        return (
            input_folders,
            options,
            [snapshot.folders(name).get(month) for name in INDICATORS],
        )

    old_snapshot = report_store.snapshot()
    stale_months = [
        month
        for month in days_by_month
        if not progress.is_done(month, get_refresh_state(month, old_snapshot))
    ]
    if stale_months:
        trips, rides = (
            source.read(table, chain(*map(days_by_month.get, stale_months)))
            for table in tables
        )
        new_snapshot = report_store.publish(
            trips, rides, warehouse.run_log.read(), stale_months, options
        ).snapshot
        for month in stale_months:
            progress.mark_done(month, get_refresh_state(month, new_snapshot))
    return stale_months


def list_months(trips: DataFrame, rides: DataFrame) -> list[str]:
    """Return the sorted months that have at least one trip or ride."""
    months = (
        trips.select(MONTH_COLUMN).union(rides.select(MONTH_COLUMN)).dropna().distinct()
    )
    return sorted(row[MONTH_COLUMN] for row in months.collect())


def _indicators(
    trips: DataFrame,
    rides: DataFrame,
    runs: DataFrame,
    months: list[str],
    options: ReportOptions,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, DataFrame)`` for each of the :data:`INDICATORS`, with its month column."""
    province = options.province
    yield "total_trip_summary", moves.total_trip_summary(trips)
    yield "trip_histograms", moves.trip_histograms(trips)
    yield "trip_quartile_groups", moves.trip_quartile_groups(trips)

    yield "od_heatmap", flows.od_heatmap(rides, province)
    service_zones = zones.ride_zones(
        rides, province, options.ride_density, options.ride_ends
    )
    yield "od_density_layers", zones.explode_zone_points(service_zones)

    speed_map_trips = repartition_if_small(
        filter_by_date_range(trips, "trip_date", options.days)
        if options.days
        else trips
    )
    points = store(
        speed_points(speed_map_trips).select(
            "trip_date", "hour", "lat", "lon", "speed", "acc"
        )
    )
    month_column = {MONTH_COLUMN: format_month(col("trip_date"))}
    yield "speeding_area", speeds.speeding_area(points, options.percent).withColumns(
        month_column
    )
    harsh_acceleration = speeds.harsh_acceleration_area(points, options.percent)
    yield "harsh_acceleration_area", harsh_acceleration.withColumns(month_column)

    yield "stay_hourly_volume", standing.stay_hourly_volume(trips)
    stop_zones = zones.stay_zones(
        trips, province, {options.stop_duration: options.stop_density}
    )
    yield "stay_hot_spots", zones.explode_zone_points(stop_zones).drop("band")
    zones_by_band = zones.stay_zones(trips, province, options.stay_bands)
    yield "stay_hot_spot_bands", zones.explode_zone_points(zones_by_band)

    run_stats = run_log.run_stats_by_config(runs, options.configs)
    yield "run_stats_by_config", run_stats.withColumn(
        MONTH_COLUMN, explode(lit(months))
    )
