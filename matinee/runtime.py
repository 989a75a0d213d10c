"""Utilities for shared temporary storage, caching, task sizing and concurrent actions."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee import filesystem
from matinee.kernels.stored import can_open

T = TypeVar("T")
_WORK_FOLDER: ContextVar[str | None] = ContextVar("work_folder", default=None)
_SETTINGS_LOCK = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="matinee-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def is_shared_root_python_readable(spark: SparkSession) -> bool:
    """Return whether Python workers can read files under the :func:`shared_root`."""
    return can_open(filesystem.uri(spark, shared_root(spark)))


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root, or under the folder set by :func:`working_in`."""
    default_folder = f"{shared_root(spark)}/matinee"
    return f"{_WORK_FOLDER.get() or default_folder}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_in(folder: str) -> Iterator[None]:
    """Use ``folder`` as the parent of temporary paths created within this context."""
    token = _WORK_FOLDER.set(folder)
    try:
        yield
    finally:
        _WORK_FOLDER.reset(token)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete this context's temporary folders on exit, so long-running jobs do not leak storage."""
    folder = make_temp_path(spark, "scratch")
    try:
        with working_in(folder):
            yield
    finally:
        filesystem.remove_own_folder(spark, folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage, keeps non-deterministic columns stable after executor loss, and
    gives the planner accurate size statistics.
    """
    return save_new(rows, make_temp_path(rows.sparkSession, purpose))


def materialize_compact(rows: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`materialize`, but use zstd for id columns too large for dictionary encoding."""
    return save_new(
        rows, make_temp_path(rows.sparkSession, purpose), compression="zstd"
    )


def save_new(
    rows: DataFrame,
    path: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and read them back, using ``spark`` if given."""
    rows.write.parquet(path, compression=compression)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    The context holds a global lock, so keep it short.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def materialize_in_new_session(
    rows: DataFrame, purpose: str, settings: dict[str, str]
) -> DataFrame:
    """Like :func:`materialize`, but downstream queries run in a new session with ``settings``."""
    spark = rows.sparkSession
    path = make_temp_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this context, allowing AQE to coalesce the cached partitions."""
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with default_settings(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession, work: float, least: float, most: float) -> int:
    """Return the number of tasks to split ``work`` across.

    No task gets more than ``most`` units. Idle cores are used as long as each task still gets
    about ``least`` units.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(work / least))
    return max(1, parallelism, math.ceil(work / most))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 12
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Wait for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
