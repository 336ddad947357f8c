"""Utilities for materializing intermediate results and managing job parallelism."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tradeloom.errors import InputError
from tradeloom.paths import TemporaryFolder

MEGABYTE = 1 << 20
TASK_BYTES = 64 * MEGABYTE
# Spark reports an unknown size as Long.MaxValue; real sizes are far below this threshold.
_UNKNOWN_SIZE = 1 << 62

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which all executors can access."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a checkpoint subfolder that is removed when the application or ``scratch_scope`` exits."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), f"tradeloom-{label}")
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove all scratch folders created in the block, including those of concurrent steps."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    df: DataFrame, label: str = "rows", read_with: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back, so it is computed only once.

    The result survives executor loss, supports column pruning and predicate pushdown, and gives
    the planner accurate size statistics. Pass ``read_with`` to read it in a different session.
    """
    spark = read_with or df.sparkSession
    path = str(create_scratch_folder(spark, label))
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def writer_with_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrameWriter:
    """Return a writer for ``df`` that uses ``defaults`` for any config keys the session has not set.

    The write runs in a cloned session, so the config of concurrent steps is unaffected. Unlike a
    new session, a clone keeps the listeners, without which an ``Observation`` never completes.
    """
    spark = df.sparkSession
    view_name = f"tradeloom_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        cloned_session = spark._jsparkSession.cloneSession()
        for key, value in defaults.items():
            cloned_session.conf().set(key, spark.conf.get(key, value))
        return DataFrame(cloned_session.table(view_name), spark).write
    finally:
        spark.catalog.dropTempView(view_name)


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of the inputs to ``df``, or None if unknown. Does not trigger a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_SIZE else None


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from input size, capped at the shuffle partition count but at least one per core."""
    spark = df.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (input_bytes := estimate_input_bytes(df)) is not None:
        num_tasks = min(num_tasks, math.ceil(input_bytes / TASK_BYTES))
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
