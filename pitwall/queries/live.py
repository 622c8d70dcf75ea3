"""Backfill the streaming jobs from historical data and return their final output tables.

Stored rows are replayed in several batches. The stream stops after each batch and resumes from its
checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall import jobs
from pitwall.operators.leaderboards import driver_details
from pitwall.operators.rules import ACCEPTED
from pitwall.plans.joins import union_by_name
from pitwall.queries import definitions as terms
from pitwall.queries.amendments import (
    AMENDED_LAPS_SQL,
    RULED_LAPS_SQL,
    UNDELETED_LAPS_SQL,
)
from pitwall.schema import CATALOG_CHANGES, FEED, LAP
from pitwall.sources.database import Database, open_tables, receipts_table_name
from pitwall.sources.months import LAP_MONTH
from pitwall.sources.replay import deliver
from pitwall.sources.scratch import scratch_path
from pitwall.sources.store import Store
from pitwall.streaming import live, retractions, writes
from pitwall.streaming.filing import FILED_UNDER
from pitwall.streaming.runner import StreamRunner


def _backfill(
    spark: SparkSession,
    start_stream: Callable[..., StreamingQuery],
    source_batches: Iterable[Iterable[str]],
    *stream_args: object,
) -> None:
    runner = StreamRunner(spark, scratch_path(spark, "checkpoint"))
    for input_dirs in zip(*source_batches):
        start_stream(runner, *input_dirs, *stream_args).awaitTermination()


def _run_lap_stream(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[..., StreamingQuery],
    *stream_args: str,
) -> Store:
    tables = open_tables(spark, data_dir)
    output_dir = scratch_path(spark, "live")
    _backfill(
        spark,
        start_stream,
        [deliver(tables["lap"], "id_lap")],
        *stream_args,
        output_dir,
    )
    return Store(spark, output_dir)


def _run_log_stream(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[..., StreamingQuery],
    log_name: str,
) -> Database:
    db_dir = Database.sandbox(spark, data_dir).folder
    _backfill(
        spark,
        start_stream,
        [deliver(open_tables(spark, data_dir)[log_name], "seq")],
        db_dir,
    )
    return Database(spark, db_dir)


def stream_ingest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's streaming ingest outcome (stored or rejected) and the inserted lap, if any."""
    db = _run_log_stream(spark, data_dir, writes.ingest_laps, FEED)
    receipts_df = db[receipts_table_name(FEED)].withColumnRenamed("row_id", "id_lap")
    inserted_df = receipts_df.join(db.store.get(LAP.name, db["lap"]), "id_lap")
    return union_by_name(
        [inserted_df, receipts_df.filter("id_lap IS NULL")]
    ).selectExpr(
        "seq",
        f"if(outcome = '{ACCEPTED}', 'stored', 'rejected') AS outcome",
        "id_lap",
        "date_time",
        "laptime_ms",
        "lap_info",
    )


STREAM_INGEST_LAPS_SQL = f"""
WITH {terms.new_laps()}
SELECT seq, if(id_lap IS NULL, 'rejected', 'stored') AS outcome,
    id_lap, date_time, laptime_ms, lap_info
FROM (SELECT seq FROM feed) LEFT JOIN new_laps USING (seq)"""


def stream_register_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers inserted by the registration stream, with their team and country."""
    db = _run_log_stream(spark, data_dir, writes.register_drivers, CATALOG_CHANGES)
    receipts_df = db[receipts_table_name(CATALOG_CHANGES)].selectExpr(
        "seq", "row_id AS id_driver"
    )
    name_columns = [
        F.rtrim(name).alias(name)
        for name in ("driver_name", "team_name", "country_name")
    ]
    return receipts_df.join(driver_details(db), "id_driver").select(
        "seq", "id_driver", *name_columns
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers per track from the streaming leaderboard."""
    leaderboard_df = _run_lap_stream(spark, data_dir, live.leaderboard, data_dir)[
        live.LEADERBOARD
    ]
    return leaderboard_df.select(
        "id_track",
        "board_position",
        "id_driver",
        "driver_name",
        "id_lap",
        "best_ms",
        "gap_ms",
    )


STREAM_LEADERBOARD_SQL = f"""
SELECT id_track, (row_number() OVER board)::INT AS board_position, id_driver, driver_name, id_lap,
    laptime_ms AS best_ms, laptime_ms - min(laptime_ms) OVER board AS gap_ms
FROM (FROM lap WHERE {terms.IS_CLEAN_LAP}
      QUALIFY row_number() OVER (PARTITION BY id_track, id_driver
                                 ORDER BY laptime_ms, date_time, id_lap) = 1)
LEFT JOIN driver USING (id_driver)
WINDOW board AS (PARTITION BY id_track ORDER BY laptime_ms, date_time, id_lap)
QUALIFY board_position <= 10"""


def stream_race_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the lap stream by driver and track and return each session's totals."""
    sessions_df = _run_lap_stream(spark, data_dir, live.race_lengths)[live.RUNS].drop(
        FILED_UNDER
    )
    return sessions_df.withColumnsRenamed(
        {"first_at": "first_lap_at", "last_at": "last_lap_at"}
    )


_DRIVER_TRACK_WINDOW = (
    "WINDOW own AS (PARTITION BY id_driver, id_track ORDER BY date_time, id_lap)"
)
STREAM_RACE_LENGTHS_SQL = f"""
SELECT id_driver, id_track, min(date_time) AS first_lap_at, max(date_time) AS last_lap_at,
    count(*) AS n_laps, sum(laptime_ms)::BIGINT AS total_ms
FROM (SELECT *, count(*) FILTER (opens) OVER own AS run
      FROM (SELECT *, date_time - lag(date_time) OVER own > INTERVAL 30 MINUTES AS opens
            FROM lap {_DRIVER_TRACK_WINDOW}) {_DRIVER_TRACK_WINDOW})
GROUP BY id_driver, id_track, run"""


def stream_drivetrain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drivetrain's percentage of streamed laps per track and day."""
    return _run_lap_stream(spark, data_dir, live.drivetrain_share, data_dir)[
        live.SHARES
    ].drop(LAP_MONTH)


STREAM_DRIVETRAIN_SHARE_SQL = f"""
SELECT id_track, date_time::DATE AS lap_date, code AS drivetrain,
    count(*) FILTER (used) AS n_laps, {terms.percent("count(*) FILTER (used)", "count(*)")} AS percentage
FROM (SELECT *, rtrim(drivetrain, ' ') = code AS used
      FROM (SELECT *, unnest(['RWD', 'FWD', 'AWD']) AS code FROM lap JOIN car USING (id_car)))
GROUP BY id_track, lap_date, code"""


def stream_split_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for one-hour windows in which split failures suggest a track timing fault."""
    return _run_lap_stream(spark, data_dir, live.split_alerts)[live.WARNINGS].drop(
        LAP_MONTH
    )


STREAM_SPLIT_ALERTS_SQL = f"""
SELECT id_track, time_bucket(INTERVAL 15 MINUTES, date_time) - to_minutes(back) AS window_start,
    count({terms.SPLIT_RESIDUAL}) AS n_checked, count(*) FILTER ({terms.HAS_BAD_SPLITS}) AS n_failed
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM lap)
GROUP BY ALL HAVING n_failed >= 3 AND n_failed >= n_checked / 4"""


def stream_best_lap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all personal best and track record alerts emitted by the stream."""
    return _run_lap_stream(spark, data_dir, live.best_lap_alerts)[live.ANNOUNCEMENTS]


_PRECEDING_LAPS_FRAME = (
    "ORDER BY id_lap ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
STREAM_BEST_LAP_ALERTS_SQL = f"""
SELECT id_lap, id_driver, id_track, laptime_ms,
    min(laptime_ms) OVER (PARTITION BY id_driver, id_track {_PRECEDING_LAPS_FRAME}) AS previous_best_ms,
    coalesce(laptime_ms < min(laptime_ms) OVER (PARTITION BY id_track {_PRECEDING_LAPS_FRAME}), true)
        AS is_track_record
FROM lap WHERE {terms.IS_CLEAN_LAP} QUALIFY coalesce(laptime_ms < previous_best_ms, true)"""


def stream_rulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective ruling for each covered lap, streaming laps and rulings independently."""
    tables = open_tables(spark, data_dir)
    output_dir = scratch_path(spark, "live")
    source_batches = [
        deliver(tables["lap"], "id_lap"),
        deliver(tables["lap_ruling"], "seq"),
    ]
    _backfill(spark, live.ruled_statuses, source_batches, output_dir)
    return Store(spark, output_dir)[live.STATUSES].select(
        "id_lap", "ruling_seq", "lap_info"
    )


STREAM_RULINGS_SQL = f"""
WITH {terms.RULINGS_CTE} SELECT id_lap, seq AS ruling_seq, code AS lap_info FROM deciding"""


def stream_board_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers per track, streaming laps, rulings and deletions independently."""
    tables = open_tables(spark, data_dir)
    output_dir = scratch_path(spark, "live")
    sort_keys = {"lap": "id_lap", "lap_ruling": "seq", "lap_deletion": "seq"}
    source_batches = [
        deliver(tables[name], sort_key) for name, sort_key in sort_keys.items()
    ]
    _backfill(spark, retractions.ruled_leaderboard, source_batches, output_dir)
    return Store(spark, output_dir)[live.LEADERBOARD].drop("set_at")


STREAM_BOARD_RETRACTIONS_SQL = f"""
WITH ruled AS ({RULED_LAPS_SQL}), remaining AS ({terms.substitute_tables(UNDELETED_LAPS_SQL, lap="ruled")})
SELECT id_track, board_position, id_driver, id_lap, best_ms
FROM ({terms.substitute_tables(STREAM_LEADERBOARD_SQL, lap="remaining")})"""


def stream_database_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers per track, maintained from the change table as jobs modify stored laps.

    The stream processes the existing laps first, then catches up after the feed's corrections and inserts,
    and again after the rulings and deletions.
    """
    logs = open_tables(spark, data_dir)
    db = Database.sandbox(spark, data_dir)
    runner = StreamRunner(spark, scratch_path(spark, "checkpoint"))
    output_dir = scratch_path(spark, "live")

    def process_pending_changes() -> None:
        retractions.database_leaderboard(
            runner, db.folder, output_dir
        ).awaitTermination()

    process_pending_changes()
    jobs.correct_laps(db, db.pending(FEED, logs[FEED]))
    jobs.ingest_laps(db, logs[FEED])
    process_pending_changes()
    jobs.relabel_laps(db, logs["lap_ruling"])
    jobs.delete_laps(db, logs["lap_deletion"])
    process_pending_changes()
    return Store(spark, output_dir)[live.LEADERBOARD].drop("set_at")


STREAM_DATABASE_LEADERBOARD_SQL = f"""
WITH amended AS ({AMENDED_LAPS_SQL})
SELECT id_track, board_position, id_driver, id_lap, best_ms
FROM ({terms.substitute_tables(STREAM_LEADERBOARD_SQL, lap="amended")})"""
