"""Spark session configuration and helpers for the jobs' shared working folder."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarline import storage

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A release has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
BATCH_BYTES = 6_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_exit_stack = ExitStack()
atexit.register(_exit_stack.close)
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def session_builder(app_name: str = "tarline") -> SparkSession.Builder:
    """Return a session builder with the settings that the jobs are tuned for."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Prefix a schemeless path with the cluster's default file system so tasks can resolve it."""
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS", "file:///"
    )
    if storage.has_scheme(path) or default_fs.startswith("file:"):
        return path
    return storage.join(default_fs, path.lstrip("/"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return qualify_path(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_session_folder()


@cache
def _get_local_session_folder() -> str:
    return tempfile.mkdtemp(prefix="tarline-")


@cache
def _get_intermediate_folder(shared: str) -> str:
    return _exit_stack.enter_context(storage.temporary_folder(shared))


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return storage.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def intermediate_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for intermediate data that is deleted on exit."""
    return storage.join(
        _get_intermediate_folder(get_shared_folder(spark)), uuid.uuid4().hex
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back to avoid recomputation.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the planner accurate size statistics and allows column pruning. The files are deleted
    on exit.
    """
    spark = df.sparkSession
    path = intermediate_path(spark)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, with a size known to the planner."""
    columns = [list(values) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, raising if any fails."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        path = new_temp_path(spark, "tarline") + ".zip"
        with storage.create_file(path) as stream, zipfile.ZipFile(
            stream, "w"
        ) as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and cap Arrow batches at ``BATCH_BYTES`` unless a limit is already set.

    Each batch is copied several times in transit to Python, and Spark's default suits small rows.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
