"""Shared scratch storage, lineage truncation and concurrent Spark actions.

Intermediate results are stored under ``spark.checkpoint.dir``, which every executor can access,
so they survive executor loss.
"""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from courtbook.functions.expressions import named_exprs
from courtbook.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 12
HUGE_METHOD_LIMIT = 8_000
SMALL_INPUT_BYTES_PER_CORE = 128 << 20

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_conf_lock = threading.Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}


def is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared scratch storage. It is deleted when the application exits."""
    return _new_scratch_location(spark, purpose).path


def _new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    scope = _scratch_scope.get()
    folder = Location(
        spark, f"{scope or get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary(until_exit=scope is None)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Intended for long-running jobs."""
    with Location(spark, get_checkpoint_folder(spark)).temporary_child() as folder:
        token = _scratch_scope.set(folder.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, optionally in a different session."""
    spark = spark or rows.sparkSession
    folder = _new_scratch_location(spark, "step")
    rows.write.parquet(f"{folder.path}/rows")
    materialized = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _materialized_locations[materialized] = folder
    return materialized


def release(materialized: DataFrame) -> None:
    """Delete the files behind a `materialize` result, which must no longer be in use. No-op for other DataFrames."""
    if folder := _materialized_locations.pop(materialized, None):
        folder.discard()


def materialize_measured(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *named_exprs(**metrics)))
    return materialized, observation.get


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use all cores, ahead of expensive per-row work.

    A scan with at least one file or full-size split per core is returned unchanged.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    # Transfer the file paths from the JVM only when there are few of them.
    files = rows._jdf.inputFiles()
    if not 0 < len(files) < n_cores:
        return rows
    if (
        sum(Location.of_uri(spark, file).size() for file in files)
        > n_cores * SMALL_INPUT_BYTES_PER_CORE
    ):
        return rows
    return rows.repartition(n_cores)


@contextmanager
def switched_on(
    spark: SparkSession, setting: str, value: str = "true"
) -> Iterator[None]:
    """Override a session config, restoring it when the last thread using the override exits its context."""
    with _conf_lock:
        original_value, ref_count = _conf_overrides.get(
            (spark, setting), (spark.conf.get(setting), 0)
        )
        _conf_overrides[spark, setting] = original_value, ref_count + 1
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_lock:
            _, ref_count = _conf_overrides.pop((spark, setting))
            if ref_count > 1:
                _conf_overrides[spark, setting] = original_value, ref_count - 1
            else:
                spark.conf.set(setting, original_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Avoid whole-stage codegen methods that are too large to JIT-compile. Use for actions on wide DataFrames."""
    return switched_on(
        spark, "spark.sql.codegen.hugeMethodLimit", str(HUGE_METHOD_LIMIT)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_SETTING))


def compute_partition_count(spark: SparkSession, n_rows: int, rows_each: int) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed ``rows_each`` rows."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / rows_each))


def try_map_concurrently(
    spark: SparkSession, action: Callable, items: Iterable
) -> list[Future]:
    """Run an action on all items concurrently and return the completed futures, including failed ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        return [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run an action on all items concurrently. Once all finish, return the results or raise the first failure."""
    return [future.result() for future in try_map_concurrently(spark, action, items)]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
