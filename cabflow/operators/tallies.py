"""Row metrics collected with Spark's Observation API, which avoids an extra scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

# In each task, monotonically_increasing_id() starts at a multiple of this value.
_IDS_PER_TASK = 1 << 33


class ObservedMetrics:
    """Aggregates computed as a side effect of the first action on :attr:`rows`.

    That action must consume all rows. Spark merges the metrics of all tasks, including those rerun
    after an executor loss, so each task records its partition ID to detect double counting.
    """

    def __init__(self, rows: DataFrame, /, **aggregates: Column) -> None:
        self._source = rows
        self._observation = Observation()
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        is_first_row = monotonically_increasing_id() % _IDS_PER_TASK == 0
        tagged_rows = rows.withColumn("_task", when(is_first_row, spark_partition_id()))
        partition_ids = collect_list("_task").alias("_tasks")
        self.rows = tagged_rows.observe(
            self._observation, partition_ids, *self._aggregates
        ).drop("_task")

    def result(self, copy: DataFrame | None = None) -> dict[str, object]:
        """Return the metrics after the action, recomputing them if a task ran twice or none ran.

        Args:
            copy: a cheaper source of the same rows, used if the metrics must be recomputed.
        """
        # The observation is empty if the optimizer has pruned its branch of the plan.
        metrics = (
            self._observation.get if self._observation._jo.getRow().length() else {}
        )
        partition_ids = metrics.pop("_tasks", None)
        if partition_ids and len(partition_ids) == len(set(partition_ids)):
            return metrics
        return (
            (self._source if copy is None else copy)
            .agg(*self._aggregates)
            .first()
            .asDict()
        )
