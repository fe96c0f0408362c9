"""Test publishing of the monthly indicators."""

import shutil
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabflow.dates import DateRange
from cabflow.plans.hotspots.zones import Density
from cabflow.plans.indicators.queries import publish_monthly_report
from cabflow.plans.monthly_report import INDICATORS, MonthlyReports, ReportOptions
from cabflow.sources.versions import Transaction

MONTHS = ["202210", "202211", "202212"]
MAP_INDICATORS = [
    name
    for name in INDICATORS
    if name.endswith(("_area", "_layers", "_spots", "_bands"))
]


@pytest.fixture(scope="module")
def published(spark, medium, tmp_path_factory):
    """Publish all months and return the output folder and a summary keyed by (month, indicator)."""
    folder = tmp_path_factory.mktemp("reports")
    rows = publish_monthly_report(spark, medium, folder=str(folder)).collect()
    return folder, {row[:2]: row[2:] for row in rows}


def files(folder: Path, indicator: str = "*", month: str = "*") -> list[Path]:
    return sorted(folder.glob(f"{indicator}/*/part={month}/*.parquet"))


@pytest.mark.parametrize("indicator", MAP_INDICATORS)
def test_map_indicators_are_written_sorted_by_hour(published, indicator):
    for month in MONTHS:
        parts = (
            pq.ParquetFile(file).read()
            for file in files(published[0], indicator, month)
        )
        hours = [hour for part in parts for hour in part["hour"].to_pylist()]
        assert hours == sorted(hours)


def test_rerun_overwrites_only_target_month(spark, medium, published, tmp_path):
    folder = Path(shutil.copytree(published[0], tmp_path / "reports"))
    other_month_files = files(folder, month="20221[02]")
    options = ReportOptions(
        ride_ends=["destination"],
        ride_density=Density(200, 3),
        stop_density=Density(200, 3),
        stay_bands={">60": Density(200, 3)},
        days=DateRange.parse("20221130", "20221130"),
        percent=20,
        configs=[],
    )
    rows = publish_monthly_report(
        spark, medium, ["202211"], options, str(folder)
    ).collect()
    summary = {row.indicator: row[2:] for row in rows}

    def read_distinct_values(indicator, column):
        stored_df = (
            MonthlyReports(spark, str(folder)).reports().read(indicator, ["202211"])
        )
        return {str(row[0]) for row in stored_df.select(column).collect()}

    assert len(rows) == len(INDICATORS)
    assert files(folder, month="20221[02]") == other_month_files
    old_snapshot, new_snapshot = map(
        MonthlyReports(spark, str(folder)).snapshot, (1, 2)
    )
    for name, month in product(INDICATORS, ("202210", "202212")):
        assert (
            old_snapshot.tables[name].folders[month]
            == new_snapshot.tables[name].folders[month]
        )
    assert read_distinct_values("od_density_layers", "layer") == {"destination"}
    assert read_distinct_values("stay_hot_spot_bands", "band") == {">60"}
    assert read_distinct_values("speeding_area", "trip_date") == {"2022-11-30"}
    for indicator in ("speeding_area", "stay_hot_spots"):
        assert summary[indicator][0] > published[1]["202211", indicator][0]
    assert (
        summary["run_stats_by_config"]
        == (0, 0)
        != published[1]["202211", "run_stats_by_config"]
    )


def current_files_by_indicator(spark, folder: Path) -> dict[str, list[str]]:
    """Return the data files currently visible to readers for each indicator."""
    reports = MonthlyReports(spark, str(folder)).reports()
    return {
        name: sorted(reports.read(name, MONTHS).inputFiles()) for name in INDICATORS
    }


def test_invalid_option_leaves_previous_report_intact(
    spark, medium, published, tmp_path
):
    folder = Path(shutil.copytree(published[0], tmp_path / "reports"))
    files_before = current_files_by_indicator(spark, folder)
    with pytest.raises(ValueError, match="middle"):
        options = ReportOptions(ride_ends=["middle"])
        publish_monthly_report(spark, medium, ["202211"], options, str(folder))
    assert current_files_by_indicator(spark, folder) == files_before


def test_failure_between_table_writes_leaves_previous_report_intact(
    spark, medium, published, tmp_path, monkeypatch
):
    folder = Path(shutil.copytree(published[0], tmp_path / "reports"))
    original_replace = Transaction.replace
    files_before = current_files_by_indicator(spark, folder)

    def replace_then_fail(*args):
        original_replace(*args)
        raise InterruptedError

    monkeypatch.setattr(Transaction, "replace", replace_then_fail)
    with pytest.raises(InterruptedError):
        publish_monthly_report(spark, medium, ["202211"], folder=str(folder))
    assert current_files_by_indicator(spark, folder) == files_before
    assert len(MonthlyReports(spark, str(folder)).unused_folders()) == 1
    with pytest.raises(LookupError, match="202301"):
        MonthlyReports(spark, str(folder)).reports().read("od_heatmap", ["202301"])


def test_empty_month_list_publishes_nothing(spark, medium, tmp_path):
    summary_df = publish_monthly_report(spark, medium, [], folder=str(tmp_path))
    assert summary_df.dtypes[2:] == [("stored_rows", "bigint"), ("total", "double")]
    assert summary_df.isEmpty() and not files(tmp_path)
