"""Session defaults, scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.files import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One warehouse run generates several hundred classes; the default cache of 100 would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column operation makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "scratch_folders"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("ledgerhouse").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the shared checkpoint directory. By default it lasts until the application ends."""
    folder = TemporaryFolder(
        spark, get_checkpoint_root(spark), f"ledgerhouse-{purpose}"
    )
    _scoped_scratch_folders.get([]).append(folder)
    return str(folder)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Release the scratch folders created in this context when it exits."""
    folders: list[TemporaryFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.release()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    The result survives executor loss and has its lineage truncated. Parquet also enables column
    pruning in later reads and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _create_local_checkpoint_root()


@cache
def _create_local_checkpoint_root() -> str:
    return Path(tempfile.mkdtemp(prefix="ledgerhouse-")).as_uri()
