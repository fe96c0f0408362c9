"""Command-line interface for the batch jobs. Each command operates on one warehouse directory."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabflow.dates import DateRange, check_month
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.operators.stored_trips import RIDE_ENDS
from cabflow.plans.hotspots.zones import Density
from cabflow.plans.ingest.areas import area_table, load_areas, load_shapefile
from cabflow.plans.ingest.loading import load_files
from cabflow.plans.ingest.unpacking import load_archives
from cabflow.plans.monthly_report import MonthlyReports, ReportOptions, refresh_reports
from cabflow.plans.trips import all_stages, jobs, run_log
from cabflow.plans.trips.publishing import PublishedTrips
from cabflow.runtime import build_session, working_data
from cabflow.sources.boundaries import read_feature_collection
from cabflow.sources.lookups import PingLookup
from cabflow.sources.tables import day_partitions
from cabflow.sources.warehouse import Warehouse
from cabflow.streaming.live_table import LiveTripTable

log = logging.getLogger(__name__)


def init(warehouse: Warehouse, options: Namespace) -> None:
    """Create any missing tables and register them in the SQL catalog."""
    warehouse.register(options.database)


def boundaries(warehouse: Warehouse, options: Namespace) -> None:
    """Load the administrative areas from a GeoJSON file or a shapefile."""
    if options.shapefile:
        load_shapefile(options.shapefile, warehouse)
    else:
        load_areas(read_feature_collection(warehouse.spark, options.geojson), warehouse)


def ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest new CSV files from the inbox, including those inside tar archives."""
    load_files(options.inbox, warehouse, options.days)
    load_archives(options.inbox, warehouse, options.days)


def trips(warehouse: Warehouse, options: Namespace) -> None:
    """Segment the pings in a date range into stays and moves, and log the run."""
    pings = warehouse.pings.read(day_partitions(options.days.days()))
    entry = run_log.run_trips(
        pings, _areas(warehouse), warehouse, options.days, options.rule
    )
    run_log.log_run(warehouse, entry)


def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill trips one day at a time, resuming an interrupted run."""
    pings = warehouse.pings.read(day_partitions(options.days.days()))
    for day in jobs.backfill_trips(
        pings, _areas(warehouse), warehouse, options.days, options.rule
    ):
        log.info("Backfilled %s", day)


def rides(warehouse: Warehouse, options: Namespace) -> None:
    """Build the origin-destination table for a month."""
    episodes = warehouse.trips.read([(options.month,)])
    jobs.store_rides(episodes, _areas(warehouse), warehouse, [options.month])


def speeds(warehouse: Warehouse, options: Namespace) -> None:
    """Build the speed and acceleration table for a date range."""
    episodes = warehouse.trips.read(day_partitions(options.days.days()))
    jobs.store_speeds(episodes, warehouse, options.days)


def run(warehouse: Warehouse, options: Namespace) -> None:
    """Run all pipeline stages on the inbox files and archives, resuming an interrupted run."""
    areas = _areas(warehouse)
    load_archives(options.inbox, warehouse, options.days)
    for stage in all_stages.run_stages(
        options.inbox, warehouse, areas, options.days, options.rule
    ):
        log.info("Finished %s", stage)


def report(warehouse: Warehouse, options: Namespace) -> None:
    """Publish a month's indicators to the warehouse and optionally export the chart tables."""
    episodes, rides_df = (
        t.read([(options.month,)]) for t in (warehouse.trips, warehouse.rides)
    )
    reports = MonthlyReports.of(warehouse).publish(
        episodes, rides_df, warehouse.run_log.read(), [options.month], options.report
    )
    for row in sorted(reports.summary([options.month]).collect()):
        log.info("Published %d rows of %s", row.stored_rows, row.indicator)
    if options.output:
        for name, df in reports.chart_tables(options.month):
            df.write.parquet(f"{options.output}/{name}")


def fetch(warehouse: Warehouse, options: Namespace) -> None:
    """Export pings for the given vehicles and days without a full table scan."""
    PingLookup(warehouse.pings).fetch(
        _build_requests_df(warehouse, options)
    ).write.parquet(options.to)


def publish(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the trips, rides and speeds for a date range as a single new version."""
    days = options.days.days()
    episodes = warehouse.trips.read(day_partitions(days))
    PublishedTrips(warehouse).publish_days(episodes, _areas(warehouse), days)


def revise(warehouse: Warehouse, options: Namespace) -> None:
    """Republish only the vehicle-days whose trips have changed within a published date range."""
    days = options.days.days()
    episodes = warehouse.trips.read(day_partitions(days))
    PublishedTrips(warehouse).revise_days(episodes, _areas(warehouse), days)


def history(warehouse: Warehouse, options: Namespace) -> None:
    """Export the published trips, rides and speeds for the given vehicles and days."""
    requests = _build_requests_df(warehouse, options).toDF("id", "trip_date")
    for table_name, df in PublishedTrips(warehouse).fetch(requests).items():
        df.write.parquet(f"{options.to}/{table_name}")


def audit(warehouse: Warehouse, options: Namespace) -> None:
    """Check the file integrity of the current published tables and reports; fail on corruption."""
    corrupted_writes = []
    for store in (PublishedTrips(warehouse), MonthlyReports.of(warehouse)):
        corrupted_df = store.audit(since=store.snapshot().version).where(
            "NOT is_intact"
        )
        corrupted_writes += [
            f"{row.table_name}/{row.write}" for row in corrupted_df.collect()
        ]
    if corrupted_writes:
        raise SystemExit(f"Damaged: {', '.join(sorted(corrupted_writes))}")


def withdraw(warehouse: Warehouse, options: Namespace) -> None:
    """Publish a new version with the given vehicles removed."""
    PublishedTrips(warehouse).remove_ids(options.vehicle)


def restore(warehouse: Warehouse, options: Namespace) -> None:
    """Republish the contents of an earlier version."""
    PublishedTrips(warehouse).restore(options.version)


def versions(warehouse: Warehouse, options: Namespace) -> None:
    """List the published versions."""
    published = PublishedTrips(warehouse)
    for version in published.versions():
        print(version, published.snapshot(version).note)


def changes(warehouse: Warehouse, options: Namespace) -> None:
    """Export the vehicle-days whose published rows differ from those of an earlier version."""
    PublishedTrips(warehouse).changes(options.version).write.parquet(options.to)


def refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the reports for months whose published trips have changed."""
    for month in refresh_reports(warehouse, options.report):
        log.info("Refreshed the report of %s", month)


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact small live trip batches for a date range. The streaming job must be stopped."""
    LiveTripTable.of(warehouse).compact(day_partitions(options.days.days()))


_OPTIONS = {
    "database": {"required": True, "help": "the catalog database"},
    "geojson": {"help": "a FeatureCollection of sub-districts"},
    "shapefile": {"help": "the .shp file of sub-districts"},
    "vehicle": {
        "required": True,
        "action": "append",
        "help": "an id; may be given many times",
    },
    "version": {
        "required": True,
        "type": int,
        "help": "the number of a published version",
    },
    "to": {"required": True, "help": "a new folder for the rows"},
    "inbox": {"required": True, "help": "the folder of delivered files"},
    "days": {"nargs": 2, "metavar": ("FIRST", "LAST"), "help": "both as yyyyMMdd"},
    "month": {"required": True, "type": check_month, "help": "as yyyyMM"},
    "province": {"required": True, "help": "the province that the maps cover"},
    "output": {"help": "a new folder for the matrices and outlines that charts need"},
    "max-distance": {
        "type": float,
        "default": StayRule.max_distance,
        "help": "of a stay, in km",
    },
    "max-duration": {
        "type": float,
        "default": StayRule.max_duration,
        "help": "in minutes",
    },
    "percent": {
        "type": float,
        "default": ReportOptions.percent,
        "help": "in a tail of speeds",
    },
    "density": {
        "nargs": 2,
        "metavar": ("METRES", "POINTS"),
        "help": "of a zone of rides",
    },
    "end": {"choices": RIDE_ENDS, "help": "the one end of rides to find zones of"},
    "stops": {
        "nargs": 3,
        "metavar": ("MINUTES", "METRES", "POINTS"),
        "help": "the durations of short stops, and the density of their hot spots",
    },
    "band": {
        "nargs": 3,
        "action": "append",
        "metavar": ("MINUTES", "METRES", "POINTS"),
        "help": "stay durations such as 15-200, and the density of their hot spots",
    },
    "config": {
        "nargs": 3,
        "action": "append",
        "metavar": ("EXECUTORS", "CORES", "MEMORY"),
        "help": "a cluster size whose run times are compared",
    },
}

_REPORT_SETTINGS = ["province", "percent", "end", "density", "stops", "band", "config"]

_COMMANDS = {
    init: ["database"],
    boundaries: ["geojson", "shapefile"],
    ingest: ["inbox", "days"],
    trips: ["days", "max-distance", "max-duration"],
    backfill: ["days", "max-distance", "max-duration"],
    rides: ["month"],
    speeds: ["days"],
    run: ["inbox", "days", "max-distance", "max-duration"],
    report: ["month", "days", "output", *_REPORT_SETTINGS],
    fetch: ["vehicle", "days", "to"],
    publish: ["days"],
    revise: ["days"],
    history: ["vehicle", "days", "to"],
    audit: [],
    withdraw: ["vehicle"],
    restore: ["version"],
    versions: [],
    changes: ["version", "to"],
    refresh: _REPORT_SETTINGS,
    compact: ["days"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cabflow").setLevel(logging.INFO)
    spark = build_session(f"cabflow {options.job.__name__}")
    with working_data():
        options.job(Warehouse(spark, options.warehouse), options)


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="cabflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, days=None)
        subparser.add_argument("warehouse", help="the folder of the stored tables")
        for name in option_names:
            requires_days = name == "days" and job not in (ingest, run, report)
            subparser.add_argument(
                f"--{name}", **{"required": requires_days, **_OPTIONS[name]}
            )

    options = parser.parse_args(argv)
    if options.job is boundaries and bool(options.geojson) == bool(options.shapefile):
        parser.error("Give either --geojson or --shapefile")
    try:
        options.days = options.days and DateRange.parse(*options.days)
        if "max_distance" in options:
            options.rule = StayRule(options.max_distance, options.max_duration)
        if options.job in (report, refresh):
            options.report = _build_report_options(options)
    except ValueError as error:
        parser.error(str(error))
    return options


def _build_report_options(options: Namespace) -> ReportOptions:
    def parse_density(metres: str, min_points: str) -> Density:
        return Density(float(metres), int(min_points))

    defaults = ReportOptions()
    configs = [
        (int(count), int(cores), memory)
        for count, cores, memory in options.config or ()
    ]
    bands = {
        band: parse_density(*density_args) for band, *density_args in options.band or ()
    }
    return ReportOptions(
        province=options.province,
        ride_ends=[options.end] if options.end else defaults.ride_ends,
        ride_density=(
            parse_density(*options.density)
            if options.density
            else defaults.ride_density
        ),
        stop_duration=options.stops[0] if options.stops else defaults.stop_duration,
        stop_density=(
            parse_density(*options.stops[1:])
            if options.stops
            else defaults.stop_density
        ),
        stay_bands=bands or defaults.stay_bands,
        days=options.days,
        percent=options.percent,
        configs=configs or defaults.configs,
    )


def _build_requests_df(warehouse: Warehouse, options: Namespace) -> DataFrame:
    vehicle_days = [
        (vehicle, day) for vehicle in options.vehicle for day in options.days.days()
    ]
    return warehouse.spark.createDataFrame(vehicle_days, "vehicle_id string, date date")


def _areas(warehouse: Warehouse) -> AreaIndex:
    areas_df = area_table(warehouse).read()
    if areas_df.isEmpty():
        raise SystemExit(
            "The warehouse has no areas yet; run the 'boundaries' command first"
        )
    return AreaIndex.of(areas_df)
