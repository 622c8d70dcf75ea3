"""Split rows into ordered batches, and replay a stored table as a file stream source."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.files import Folder
from pitwall.sources.scratch import scratch_path

_BATCH_COLUMN = "portion"


def deliver(df: DataFrame, order_col: str, n_batches: int = 3) -> Iterator[str]:
    """Replay `df` into a new inbox directory in similarly sized batches, by ascending `order_col`.

    Yields the inbox path after each batch. Each batch is a directory of files that is moved in
    atomically, so a stream never sees a later row before an earlier one.
    """
    folder = _stage_batches(df, order_col, n_batches)
    folder.make("inbox")
    for batch_id in range(n_batches):
        if folder.exists(_staging_path(batch_id)):
            folder.move(_staging_path(batch_id), f"inbox/{batch_id}")
        yield f"{folder.uri}/inbox"


def split_into_batches(
    df: DataFrame, order_col: str, n_batches: int
) -> list[DataFrame]:
    """Split `df` into up to `n_batches` similarly sized batches by ascending `order_col`. Ties share a batch."""
    folder = _stage_batches(df, order_col, n_batches)
    reader = df.sparkSession.read.schema(df.schema)
    staged_paths = filter(folder.exists, map(_staging_path, range(n_batches)))
    return [reader.parquet(f"{folder.uri}/{path}") for path in staged_paths]


def _staging_path(number: int) -> str:
    return f"staged/{_BATCH_COLUMN}={number}"


def _stage_batches(df: DataFrame, order_col: str, n_batches: int) -> Folder:
    """Write each batch to its `_staging_path` in a new scratch directory."""
    percentiles = [step / n_batches for step in range(1, n_batches + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(order_col, percentiles, 32 * n_batches)
    ).first()[0]
    folder = Folder(df.sparkSession, scratch_path(df.sparkSession, "replay"))
    if upper_bounds is None:
        # An empty file still triggers a micro-batch, which lets the stream create its tables.
        df.write.parquet(f"{folder.uri}/{_staging_path(0)}")
    else:
        split_points = F.from_json(F.lit(str(upper_bounds[:-1])), "array<bigint>")
        batch_id = F.size(
            F.filter(split_points, lambda bound: F.col(order_col) > bound)
        )
        df.withColumn(_BATCH_COLUMN, batch_id).write.partitionBy(_BATCH_COLUMN).parquet(
            f"{folder.uri}/staged"
        )
    return folder
