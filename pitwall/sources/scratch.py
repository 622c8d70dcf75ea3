"""Intermediate tables, stored in the shared directory configured by `spark.checkpoint.dir`.

Like a checkpoint, a materialized table survives executor loss and truncates lineage. Unlike one, it
supports column pruning and has accurate size statistics, so Spark can decide what to broadcast.

Jobs also materialize an aggregate before joining it back on a potentially skewed key: Spark splits a
skewed join only if both sides come directly from a shuffle, which an aggregate doesn't.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import run_concurrently
from pitwall.sources.files import TemporaryFolder

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory. It is removed on exit."""
    shared_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        folder = TemporaryFolder(spark, shared_dir)
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.uri
    return _application_folders[cache_key]


def _current_folder(spark: SparkSession) -> str:
    return _scope.get() or application_folder(spark)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope` or the application ends."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running streams."""
    folder = TemporaryFolder(spark, _current_folder(spark))
    token = _scope.set(folder.uri)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


class IterationScratch:
    """Scratch space for a loop in which each iteration reads only the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last: TemporaryFolder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, then delete the previous iteration's tables."""
        folder = TemporaryFolder(self._spark, _current_folder(self._spark))
        token = _scope.set(folder.uri)
        try:
            yield
        finally:
            _scope.reset(token)
        if self._last:
            self._last.remove()
        self._last = folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a DataFrame that reads the written result."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    # Dictionary encoding would double the cost of writing a table that is read only a few times.
    write_options = {
        "parquet.enable.dictionary": False,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    rows.write.options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)
