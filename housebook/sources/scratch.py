"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts the lineage, outlives any executor, is read column by column, and has a size
that can be measured before it is joined.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from housebook.sources.folders import ManagedFolder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_current_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="housebook-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> ManagedFolder:
    folder = ManagedFolder(spark, parent, "housebook")
    folder.remove_on_exit()
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when its ``temporary_files`` block or the application exits."""
    folder = _current_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return folder.path_of(f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary_files(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit, even if the block raises.

    DataFrames backed by that data must not be used after the block.
    """
    folder = ManagedFolder(spark, get_shared_folder(spark), "housebook")
    token = _current_folder.set(folder)
    try:
        yield
    finally:
        _current_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to scratch and return a DataFrame backed by those files."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark, "rows")
    with temporary_files(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
