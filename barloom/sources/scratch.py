"""Intermediate results, materialized on the shared storage configured by `spark.checkpoint.dir`.

A materialized table survives executor loss and truncates the lineage. Unlike a cache, it supports
column pruning on read and uses no cluster memory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.files import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. If none is set, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` exits, or otherwise on process exit."""
    folder = TempFolder(
        spark, f"{get_checkpoint_root(spark).rstrip('/')}/barloom-{uuid.uuid4().hex}"
    )
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so they don't accumulate in a long-running stream."""
    scoped_folders: list[TempFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage once and return a scan of the result."""
    location = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate scratch tables it created."""
    location = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        df = build_df()
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
