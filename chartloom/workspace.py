"""Intermediate results on shared storage, where they outlive any executor."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chartloom import filesystem
from chartloom.session import overridden

Store = Callable[[DataFrame, str], DataFrame]

_RUN_NAME = f"chartloom-{uuid.uuid4().hex}"
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_SETUP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writer options for tables of long values: little disk, and row groups that a task can hold.
LARGE_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 1024**2)}


@cache
def _local_scratch_dir() -> str:
    folder = tempfile.mkdtemp(prefix="chartloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def _shared_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    with _SETUP_LOCK:
        return _local_scratch_dir()


def _run_dir(spark: SparkSession) -> str:
    return f"{_shared_dir(spark).rstrip('/')}/{_RUN_NAME}"


def _new_path(folder: str, purpose: str) -> str:
    return f"{folder}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_run_path(spark: SparkSession, purpose: str) -> str:
    """A new path inside this run's own folder below ``spark.checkpoint.dir``."""
    return _new_path(_run_dir(spark), purpose)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Like ``lasting_folder``, but ending with the ``scratch_scope`` that it is asked for in."""
    return _new_path(_SCOPE.get() or _run_dir(spark), purpose)


def release_scratch(spark: SparkSession) -> None:
    """Delete the folder that this run made. Results that were read from it become unusable."""
    filesystem.delete_directory(spark, _run_dir(spark))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new scratch path, whose content is deleted when the block ends."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        filesystem.delete_directory(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Delete all scratch tables that are made inside the block when it ends."""
    with temporary_folder(spark, purpose) as folder:
        outer = _SCOPE.set(folder)
        try:
            yield
        finally:
            _SCOPE.reset(outer)


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job in a ``scratch_scope``. Its result must be read from the tables that it writes."""

    @wraps(job)
    def run_and_tidy(spark: SparkSession, *arguments, **options) -> DataFrame:
        with scratch_scope(spark, job.__name__):
            return job(spark, *arguments, **options)

    return run_and_tidy


def _materialize(df: DataFrame, path: str, **writer_options: str) -> DataFrame:
    df.write.options(**writer_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str, **writer_options: str) -> DataFrame:
    """Compute ``df`` once into a scratch table and continue from there.

    This cuts the lineage and gives the optimizer the real size of the result.
    """
    return _materialize(
        df, new_scratch_path(df.sparkSession, purpose), **writer_options
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """A ``materialize`` for work of many large steps, whose tables end with the block.

    Inside the block, a step's shuffle files go as soon as its table is written, so that local
    disks need room for the largest step rather than for all of them.
    """
    with temporary_folder(spark, purpose) as folder, overridden(
        spark, {_SHUFFLE_CLEANUP: True}
    ):
        yield lambda df, name: _materialize(
            df, _new_path(folder, name), **LARGE_WRITE_OPTIONS
        )


@contextmanager
def materialized_briefly(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``materialize`` for the length of a block, so that a long-lived stream leaves no litter."""
    with temporary_folder(df.sparkSession, purpose) as path:
        yield _materialize(df, path)


class IterationCheckpoint:
    """The state of an iteration: a scratch table that is deleted once its successor is written."""

    def __init__(self, **writer_options: str):
        self._writer_options = writer_options
        self._scope = _SCOPE.get()
        self._path: str | None = None

    def replace(self, df: DataFrame, purpose: str) -> DataFrame:
        """``materialize`` the next state. Frames that read the previous one become unusable."""
        folder = self._scope or _run_dir(df.sparkSession)
        previous, self._path = self._path, _new_path(folder, purpose)
        stored = _materialize(df, self._path, **self._writer_options)
        if previous:
            filesystem.delete_directory(df.sparkSession, previous)
        return stored


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Submit independent actions at once, so that one's last tasks don't idle the cluster.

    Returns their results in order. If any fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        running = [pool.submit(copy_context().run, target) for target in targets]
    return [action.result() for action in running]
