"""Spark session defaults, and the `spark.pitwall.*` settings that limit the work per task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting. Settings affect the query plan but never the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs below this size are neither sliced nor prefiltered before a shuffle.
SMALL_BYTES = Setting("spark.pitwall.smallBytes", 8 * 2**20)
# Maximum rows of one group per window task; 0 derives the limit from the input size.
SLICE_ROWS = Setting("spark.pitwall.sliceRows", 0)
# Maximum number of 8-byte keys or Bloom filter words to broadcast to avoid shuffling a large table.
BROADCAST_KEYS = Setting("spark.pitwall.broadcastKeys", 2_000_000)
# Maximum number of graph edges, or conflicting unique key claims, that one task holds in memory.
SERIAL_CLAIMS = Setting("spark.pitwall.serialClaims", 500_000)
# Maximum rows per data file or key range. Limits how much a single lap change or compaction rewrites.
PIECE_ROWS = Setting("spark.pitwall.pieceRows", 4_000_000)
# Maximum number of entrants in a race for which pairwise comparisons are summed directly.
DIRECT_FIELD = Setting("spark.pitwall.directField", 256)

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A write job compiles more than the default 100 classes, and streaming jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark renders the plan for its listeners after every AQE step, and the default format is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression slows plan building down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They also work with any other session or time zone."""
    builder = SparkSession.builder.appName("pitwall").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an action on independent items concurrently, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of Spark's local properties, because jobs modify them.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
