"""Run file source streams and apply each micro-batch exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.schema import declared_schema
from pitwall.sources.replay import split_into_batches
from pitwall.sources.scratch import scratch_scope
from pitwall.sources.store import COMMITS_DIR, Store, Write

# Computes the writes for a micro-batch from its rows and the table state after the previous batch.
BatchStep = Callable[[DataFrame, Store], Mapping[str, Write]]

# By default, Spark silently skips files modified more than a week before the newest file.
_UNLIMITED_FILE_AGE = "36500d"


class OutOfOrderError(RuntimeError):
    """Raised when an order-sensitive stream receives a row at or below its high-water mark."""


class BatchChunk(NamedTuple):
    """A chunk of a micro-batch with the min and max of its ordering column (both None if it is empty)."""

    rows: DataFrame
    first: int | None
    last: int | None


@dataclass(frozen=True)
class StreamRunner:
    """Configures and starts streaming queries.

    With a trigger `interval` such as "10 seconds", a query runs until stopped; otherwise it processes the
    available data and terminates. Restarting with the same `checkpoint_dir` resumes from the checkpoint.
    A table partition is compacted once `compact_every` commits have added small files to it. Compaction
    covers a small fraction of the partitions at a time and never rewrites a whole growing table.

    Two settings limit the work per commit without affecting results. Unordered streams read
    `max_files_per_batch` files at a time. Ordered streams cannot, because file order does not imply row
    order, so they read all available data and commit about `max_rows_per_commit` rows at a time.
    """

    spark: SparkSession
    checkpoint_dir: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    max_rows_per_commit: int = 50_000_000
    compact_every: int = 100

    def read(self, input_dir: str, name: str, ordered: bool = False) -> DataFrame:
        """Stream Parquet files recursively from `input_dir`, using the declared schema of `name`."""
        reader = self.spark.readStream.schema(declared_schema(name)).option(
            "recursiveFileLookup", True
        )
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if self.max_files_per_batch and not ordered:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(str(input_dir))

    def commits(self, store_dir: str) -> DataFrame:
        """Stream one row per commit to a database or store, including commits from other applications."""
        reader = self.spark.readStream.option("pathGlobFilter", "*.json").option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        return reader.text(f"{store_dir}/{COMMITS_DIR}")

    def in_order(self, batch: DataFrame, order_col: str) -> Iterator[BatchChunk]:
        """Split a micro-batch of an ordered stream into chunks to commit, in ascending `order_col` order."""
        row_count, first, last = batch.agg(
            F.count("*"), F.min(order_col), F.max(order_col)
        ).first()
        if row_count <= self.max_rows_per_commit:
            yield BatchChunk(batch, first, last)
            return
        for chunk in split_into_batches(
            batch, order_col, math.ceil(row_count / self.max_rows_per_commit)
        ):
            yield BatchChunk(
                chunk, *chunk.agg(F.min(order_col), F.max(order_col)).first()
            )

    def for_each_batch(
        self,
        stream: DataFrame,
        output_dir: str,
        handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a stream that writes to a store. After a restart, `handler` may receive a replayed micro-batch."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                handler(batch, batch_id)
            Store(self.spark, output_dir).compact_some(self.compact_every)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", str(self.checkpoint_dir))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def maintain(
        self,
        stream: DataFrame,
        output_dir: str,
        step: BatchStep,
        order_col: str | None = None,
    ) -> StreamingQuery:
        """Incrementally update the tables in `output_dir`. Each commit records its batch ID for idempotency.

        If `order_col` is set, rows must arrive in ascending order of that column, or `OutOfOrderError` is raised.
        """

        def commit_once(batch: DataFrame, batch_id: int) -> None:
            store = Store(batch.sparkSession, output_dir)
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if store.state.setdefault("query_id", query_id) != query_id:
                raise RuntimeError(
                    f"{output_dir} belongs to a stream with another checkpoint"
                )
            if order_col:
                self._commit_in_order(batch, batch_id, store, step, order_col)
            elif batch_id > store.state.get("batch_id", -1):
                store.commit(step(batch, store), {"batch_id": batch_id})
            else:
                # This micro-batch is already committed, but must still be consumed to update Spark's state store.
                batch.write.format("noop").mode("append").save()

        return self.for_each_batch(stream, output_dir, commit_once)

    def _commit_in_order(
        self,
        batch: DataFrame,
        batch_id: int,
        store: Store,
        step: BatchStep,
        order_col: str,
    ) -> None:
        high_water_mark = store.state.get("reached")
        if high_water_mark is not None and batch_id == store.state["batch_id"]:
            batch = batch.filter(F.col(order_col) > high_water_mark)
        for chunk, first, last in self.in_order(batch, order_col):
            if None not in (first, high_water_mark) and first <= high_water_mark:
                raise OutOfOrderError(
                    f"{order_col} {first} arrived after {order_col} {high_water_mark} had been handled"
                )
            high_water_mark = high_water_mark if last is None else last
            with scratch_scope(chunk.sparkSession):
                store.commit(
                    step(chunk, store),
                    {"batch_id": batch_id, "reached": high_water_mark},
                )
