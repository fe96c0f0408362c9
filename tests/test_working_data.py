"""Tests for temp data cleanup in the shared folder, observed metrics and broadcast size estimates."""

import inspect
from importlib import import_module
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabflow import plans
from cabflow.operators.joins import measured
from cabflow.operators.tallies import ObservedMetrics
from cabflow.plans.indicators.queries import speeding_area
from cabflow.plans.tracks.queries import step_metrics
from cabflow.runtime import (
    MAX_BROADCAST_ROWS,
    entry_point,
    materialize,
    get_shared_folder,
    store,
    working_data,
)


@pytest.fixture
def new_files(spark):
    """Return a function that lists data files added to the shared folder since the test started."""
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("part-*"))
    return lambda: {
        file.as_uri() for file in set(shared_dir.rglob("part-*")) - files_before
    }


@pytest.mark.parametrize("query", [speeding_area, step_metrics])
def test_entry_point_keeps_only_result_files(
    spark, awkward, tight_limits, new_files, query
):
    result_df = query(spark, awkward)
    assert new_files() == set(result_df.inputFiles()) and result_df.count() > 0


def test_every_query_is_an_entry_point():
    for file in Path(plans.__file__).parent.glob("*/queries.py"):
        module = import_module(f"cabflow.plans.{file.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                assert hasattr(function, "__wrapped__"), name


def test_temp_data_is_removed_when_job_fails_or_result_does_not_use_it(
    spark, new_files
):
    @entry_point
    def run_job(divisor):
        return spark.range(materialize(store(spark.range(6))).count() // divisor)

    assert run_job(2).count() == 3
    with pytest.raises(ZeroDivisionError):
        run_job(0)
    assert not new_files()


def test_entry_point_detects_temp_data_referenced_in_subquery(spark):
    @entry_point
    def run_job(persist_fn):
        return spark.range(1).select(
            persist_fn(spark.range(6)).agg(F.max("id")).scalar().alias("most")
        )

    assert run_job(store).collect() == run_job(materialize).collect() == [(5,)]


def test_entry_point_skips_result_copy_inside_working_data_context(spark, new_files):
    with working_data():
        result_df = entry_point(materialize)(spark.range(6))
        assert result_df.count() == 6 and not result_df.inputFiles()
    assert not new_files()


def test_observed_metrics_are_recomputed_when_task_is_double_counted(
    spark, monkeypatch
):
    metrics = ObservedMetrics(spark.range(0, 10, numPartitions=2), total=F.sum("id"))
    metrics.rows.groupBy(col("id") % 2).count().collect()
    assert sorted(metrics._observation.get["_tasks"]) == [
        0,
        1,
    ] and metrics.result() == {"total": 45}
    # Mock the metrics that Spark reports after rerunning the second task.
    monkeypatch.setattr(Observation, "get", {"_tasks": [0, 1, 1], "total": 80})
    assert metrics.result() == {"total": 45}


@pytest.mark.parametrize(
    ("value", "strategy"),
    [
        ("'short'", "broadcast"),
        ("string(NULL)", "broadcast"),
        ("repeat('x', 2000)", "merge"),
        ("struct(array_repeat(id, 1000))", "merge"),
    ],
)
def test_wide_rows_are_not_broadcast_despite_low_row_count(spark, value, strategy):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS, 100)
    hinted_df = measured(session.range(10).selectExpr("id", f"{value} AS value"))
    assert (
        f"strategy={strategy}" in hinted_df._jdf.queryExecution().analyzed().toString()
    )
