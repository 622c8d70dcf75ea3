"""Measure the rows that Spark reads, shuffles and writes, using stage metrics from the status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    read: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    collected_bytes: int = 0
    written: int = 0
    # Maximum number of shuffle records read by a single task.
    busiest_task: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield a `WorkMetrics` that is populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = WorkMetrics()

    def iter_stages_after(stage_id):
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while (
            stages_desc.hasNext() and (stage := stages_desc.next()).stageId() > stage_id
        ):
            yield stage

    baseline_stage_id = next((stage.stageId() for stage in iter_stages_after(-1)), -1)
    yield metrics
    for stage in iter_stages_after(baseline_stage_id):
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.collected_bytes += stage.resultSize()
        metrics.written += stage.outputRecords()
        if stage.shuffleReadRecords() > metrics.busiest_task:
            tasks = (
                context.statusStore()
                .taskList(stage.stageId(), stage.attemptId(), 10_000)
                .iterator()
            )
            while tasks.hasNext():
                records_read = (
                    tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead()
                )
                metrics.busiest_task = max(metrics.busiest_task, records_read)
