"""Helpers for collecting Spark execution metrics in tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def rows_scanned(executed_df: DataFrame) -> int:
    """Count the rows output by an executed DataFrame's Parquet scans, before any filter."""

    def count_scanned_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_scanned_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_scanned_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_scanned_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_scanned_rows(executed_df._jdf.queryExecution().executedPlan())


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
