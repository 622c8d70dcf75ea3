"""Streams that write to the database.

Each micro-batch runs the batch job. Its receipts are committed together with its rows and ID
high-water marks, so replaying a micro-batch after a restart is idempotent. Requests must arrive
in `seq` order: an out-of-order request fails the stream, unless it is only a redelivery.
Running the batch job on the out-of-order requests accepts them as late and lets the stream resume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall import jobs
from pitwall.operators.rules import filter_requests
from pitwall.schema import CATALOG_CHANGES, DRIVER, FEED
from pitwall.sources.database import Database
from pitwall.sources.scratch import scratch_scope
from pitwall.streaming.runner import OutOfOrderError, StreamRunner


def ingest_laps(
    runner: StreamRunner, feed_dir: str, database_dir: str
) -> StreamingQuery:
    """Validate, deduplicate, assign IDs to and store raw laps as they arrive. Invalid rows are quarantined."""
    return _start_write_stream(
        runner,
        runner.read(feed_dir, FEED, ordered=True),
        FEED,
        database_dir,
        jobs.ingest_laps,
    )


def register_drivers(
    runner: StreamRunner, changes_dir: str, database_dir: str
) -> StreamingQuery:
    """Register drivers as requests arrive. Each request sees the teams and countries added before it."""
    registrations = filter_requests(
        runner.read(changes_dir, CATALOG_CHANGES, ordered=True), "register", [DRIVER]
    )
    return _start_write_stream(
        runner, registrations, CATALOG_CHANGES, database_dir, jobs.register_drivers
    )


def _start_write_stream(
    runner: StreamRunner,
    requests: DataFrame,
    log_name: str,
    database_dir: str,
    job: Callable[[Database, DataFrame], DataFrame],
) -> StreamingQuery:
    state_key = f"last_streamed_{log_name}"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        db = Database(batch_df.sparkSession, database_dir)
        for chunk_df, first_seq, last_seq in runner.in_order(batch_df, "seq"):
            committed_seq = db.store.state.get(state_key)
            if None not in (first_seq, committed_seq) and first_seq <= committed_seq:
                if (
                    late_row := db.pending(
                        log_name, chunk_df.filter(F.col("seq") <= committed_seq)
                    )
                    .select("seq")
                    .first()
                ):
                    raise OutOfOrderError(
                        f"{log_name} request {late_row.seq} arrived after {committed_seq} was handled"
                    )
            db.remember(
                state_key,
                max(
                    (seq for seq in (committed_seq, last_seq) if seq is not None),
                    default=None,
                ),
            )
            with scratch_scope(db.spark):
                job(db, chunk_df)

    return runner.for_each_batch(requests, database_dir, process_batch)
