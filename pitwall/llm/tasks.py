"""Helpers for running this package's Python code in Spark tasks on size-limited batches of text."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import pitwall
from pitwall.sources.files import Folder
from pitwall.sources.scratch import application_folder

_SLICE_BYTES = 2 * 2**20
_SLICE_ROWS = 4096

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including replacements for lost ones."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(pitwall.__file__).parent
        # If the package is not a directory, it came from a `--py-files` archive, which Spark already distributes.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for path in package_dir.rglob("*.py"):
                    archive.writestr(
                        path.relative_to(package_dir.parent).as_posix(),
                        path.read_bytes(),
                    )
            folder = Folder(spark, application_folder(spark))
            folder.publish("pitwall-tasks.zip", buffer.getvalue())
            sc.addPyFile(f"{folder.uri}/pitwall-tasks.zip")
        _shipped_app_ids.add(sc.applicationId)


def slice_texts(texts: pa.Array, scale: int = 1) -> Iterator[slice]:
    """Yield slices within the byte and row limits, multiplied by `scale`. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        limit = np.searchsorted(
            end_offsets,
            (end_offsets[start - 1] if start else 0) + scale * _SLICE_BYTES,
            "right",
        )
        stop = min(max(int(limit), start + 1), start + scale * _SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields plain lists of columns in `schema` order."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    scale: int = 1,
) -> DataFrame:
    """Apply `func` to batches sliced so that `text_col` is small enough to expand in memory."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in slice_texts(batch[text_col], scale):
                yield func(batch[row_slice])

    return map_partitions(df, process_slices, schema)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def rows_to_columns(rows: Sequence[Sequence], num_columns: int) -> list[Sequence]:
    return list(zip(*rows)) or [()] * num_columns
