"""Spark session configuration, size limits and scratch storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from cabflow.sources.files import Location

MAX_GROUP_ROWS = "spark.cabflow.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.cabflow.maxBroadcastRows"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Arguments = ParamSpec("_Arguments")


class _ScratchScopeState(threading.local):
    """Thread-local stack of open scratch scopes, outermost first, each listing its folders."""

    blocks: tuple[list[Location], ...] = ()

    def __reduce__(self) -> tuple:
        # Closures serialized for tasks may reference this module, but no scopes are open there.
        return type(self), ()


_scratch_state = _ScratchScopeState()


def build_session(
    name: str = "cabflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key before the key is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "2000000"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting. It then gets a temporary folder, which goes
    when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="cabflow-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs that were not given an output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the innermost :func:`working_data` scope exits."""
    folder = new_output_path(spark, prefix)
    _register_scratch_folder(spark, folder)
    return folder


@contextmanager
def working_data() -> Iterator[None]:
    """Open a scratch scope that deletes its :func:`materialize` and :func:`store` output on exit.

    To keep a result, write it to a table or pass it to :func:`store_in_outer_scope`.
    """
    scratch_folders: list[Location] = []
    try:
        with _use_scratch_scopes((*_scratch_state.blocks, scratch_folders)):
            yield
    finally:
        for folder in scratch_folders:
            folder.remove()


def entry_point(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a job to clean up its scratch data in the shared folder, even on failure.

    A result that still depends on scratch data is stored first. Callers can avoid that copy by
    running the job and consuming its result inside their own :func:`working_data` scope, which
    then owns the job's scratch data.
    """

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        if _scratch_state.blocks:
            return job(*args, **kwargs)
        with working_data():
            result = job(*args, **kwargs)
            return (
                store_in_outer_scope(result)
                if _may_read_folders(result, _scratch_state.blocks[-1])
                else result
            )

    return wrapper


def store_in_outer_scope(rows: DataFrame) -> DataFrame:
    """:func:`store` ``rows`` so that they outlive the innermost :func:`working_data` scope."""
    with _use_scratch_scopes(_scratch_state.blocks[:-1]):
        return store(rows)


def store(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as compressed Parquet in the shared folder and clean up their shuffle files.

    Prefer this to :func:`materialize` for large rows. It also allows column pruning and predicate
    pushdown on read.
    """
    spark = rows.sparkSession
    folder = working_folder(spark, "stage")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    # A checkpoint inherits its columns' constraints, which can make Spark 4.1 fail when it is
    # later unioned with its own source. Columns produced by a generator have no constraints.
    checkpointed = rows.selectExpr("inline(array(struct(*)))").checkpoint()
    if _scratch_state.blocks:
        _register_scratch_folder(
            rows.sparkSession,
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )
    return checkpointed


def materialize_with_size_stats(rows: DataFrame) -> DataFrame:
    """:func:`materialize` ``rows`` with accurate size statistics, for iterative self-joins.

    A checkpoint inherits its plan's size estimate, and each self-join squares that estimate until
    planning takes minutes. Caching first replaces the estimate with the measured size.
    """
    with cached(rows):
        rows.count()
        return materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_scratch_scopes(scopes: tuple[list[Location], ...]) -> Iterator[None]:
    previous_scopes, _scratch_state.blocks = _scratch_state.blocks, scopes
    try:
        yield
    finally:
        _scratch_state.blocks = previous_scopes


def _may_read_folders(rows: DataFrame, folders: list[Location]) -> bool:
    """Check whether the plan may read any of the folders.

    Plans that contain a checkpoint or subquery are conservatively assumed to read them.
    """
    if not folders:
        return False
    plan = rows._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    leaf_types = {leaves.apply(i).nodeName() for i in range(leaves.size())}
    if "LogicalRDD" in leaf_types or plan.subqueriesAll().nonEmpty():
        return True
    folder_names = {folder.path.rpartition("/")[2] for folder in folders}
    return any(folder_names.intersection(file.split("/")) for file in rows.inputFiles())


def _register_scratch_folder(spark: SparkSession, folder: str) -> None:
    if scopes := _scratch_state.blocks:
        scopes[-1].append(Location(spark, folder))
