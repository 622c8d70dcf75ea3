"""Queries that modify stored data: lap corrections and deletions, driver merges and catalog updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import jobs
from pitwall.queries import definitions as terms
from pitwall.queries.rulings import RELABEL_LAPS_SQL
from pitwall.sources.database import Database, open_tables
from pitwall.sources.scratch import scratch_path


def correct_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feed corrections and return the final times and driver aid settings of each resent lap."""
    return jobs.correct_laps(
        Database.sandbox(spark, data_dir), open_tables(spark, data_dir)["lap_feed"]
    )


_FEED_COLUMN_NAMES = {
    **{f"{name}_ms": name for name in ("laptime", "split1", "split2", "split3")},
    **{name: name for name in ("abs_setting", "traction_control_setting", "esp")},
}
CORRECT_LAPS_SQL = f"""
WITH {terms.FEED_CTE},
corrections AS (
    SELECT feed.*, lap AS stored, coalesce(
        {" OR ".join(f"(sent.{raw_col} IS NOT NULL AND feed.{col} IS NULL)" for col, raw_col in _FEED_COLUMN_NAMES.items())}
        OR feed.laptime_ms IS NULL OR feed.abs_setting = 0 OR feed.traction_control_setting = 0, false) AS bad
    FROM feed JOIN lap USING ({terms.LAP_KEY}))
SELECT stored.id_lap, {", ".join(f"if(bad, stored.{col}, c.{col}) AS {col}" for col in _FEED_COLUMN_NAMES)},
    stored.lap_info, if(bad, NULL, seq) AS correction_seq,
    count(*) FILTER (bad) OVER (PARTITION BY stored.id_lap) AS n_failed,
    NOT bad AND ({" OR ".join(f"c.{col} IS DISTINCT FROM stored.{col}" for col in _FEED_COLUMN_NAMES)}) AS changed
FROM corrections c QUALIFY row_number() OVER (PARTITION BY stored.id_lap ORDER BY bad, seq DESC) = 1"""


def delete_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged deletions and return the deleted laps and remaining lap counts per affected track and car."""
    return jobs.delete_laps(
        Database.sandbox(spark, data_dir), open_tables(spark, data_dir)["lap_deletion"]
    )


DELETE_LAPS_SQL = """
WITH covering AS (
    SELECT id_lap, seq FROM lap_deletion WHERE kind = 'lap'
    UNION ALL SELECT l.id_lap, seq FROM lap l JOIN lap_deletion USING (id_driver)
        WHERE kind = 'driver' AND date_time BETWEEN start_time AND end_time
    UNION ALL SELECT l.id_lap, seq FROM lap l JOIN lap_deletion USING (id_track)
        WHERE kind = 'track' AND date_time BETWEEN start_time AND end_time
    UNION ALL SELECT l.id_lap, seq FROM lap l JOIN lap_deletion USING (id_car)
        WHERE kind = 'car' AND date_time BETWEEN start_time AND end_time),
fates AS (
    SELECT unnest(['lap', 'track', 'car']) AS table_name, unnest([id_lap, id_track, id_car]) AS row_id, first
    FROM lap LEFT JOIN (SELECT id_lap, min(seq) AS first FROM covering GROUP BY id_lap) USING (id_lap))
SELECT table_name, row_id, if(count(first) = count(*), max(first), NULL) AS seq,
    count(first) AS n_deleted, count(*) - count(first) AS n_left
FROM fates GROUP BY table_name, row_id HAVING n_deleted > 0"""


def lap_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change data feed for four commits: feed corrections, new laps, rulings and deletions."""
    logs = open_tables(spark, data_dir)
    db = Database.sandbox(spark, data_dir)
    return jobs.amend_laps(
        db, logs["lap_feed"], logs["lap_ruling"], logs["lap_deletion"]
    )


LAP_COLUMNS = f"id_lap, {terms.LAP_KEY}, {', '.join(_FEED_COLUMN_NAMES)}, lap_info"
# Each query returns a snapshot of the `lap` table after applying one step.
CORRECTED_LAPS_SQL = f"""
SELECT id_lap, {terms.LAP_KEY},
    {", ".join(f"if(c.changed, c.{col}, l.{col}) AS {col}" for col in _FEED_COLUMN_NAMES)}, l.lap_info
FROM lap l LEFT JOIN ({CORRECT_LAPS_SQL}) c USING (id_lap)"""
FED_LAPS_SQL = (
    f"WITH {terms.new_laps()} FROM lap UNION ALL SELECT {LAP_COLUMNS} FROM new_laps"
)
RULED_LAPS_SQL = f"""
SELECT l.* REPLACE (r.lap_info AS lap_info) FROM lap l JOIN ({RELABEL_LAPS_SQL}) r USING (id_lap)"""
UNDELETED_LAPS_SQL = f"""
FROM lap WHERE id_lap NOT IN (SELECT row_id FROM ({DELETE_LAPS_SQL}) WHERE table_name = 'lap')"""

_COMMIT_STEPS = dict(
    enumerate([CORRECTED_LAPS_SQL, FED_LAPS_SQL, RULED_LAPS_SQL, UNDELETED_LAPS_SQL], 1)
)
_ANTI_JOIN_TEMPLATE = """SELECT {number} AS commit_no, id_lap,
    if(id_lap IN (SELECT id_lap FROM {other}), '{if_kept}', '{otherwise}') AS change_type, * EXCLUDE (id_lap)
    FROM (FROM {table} EXCEPT FROM {other})"""


def _change_rows_sql(commit_no: int, old: int, new: int) -> str:
    """Build SQL for a commit's change rows by diffing the lap snapshots after steps `old` and `new`."""
    diff_specs = [
        (new, old, "update_after", "insert"),
        (old, new, "update_before", "delete"),
    ]
    return " UNION ALL ".join(
        _ANTI_JOIN_TEMPLATE.format(
            number=commit_no,
            table=f"after_{left}",
            other=f"after_{right}",
            if_kept=matched_type,
            otherwise=unmatched_type,
        )
        for left, right, matched_type, unmatched_type in diff_specs
    )


_CHANGE_QUERIES = [_change_rows_sql(n, n - 1, n) for n in _COMMIT_STEPS]
_SNAPSHOT_CTES = f"""after_0 AS (FROM lap),
{", ".join(f"after_{n} AS ({terms.substitute_tables(step_sql, lap=f'after_{n - 1}')})" for n, step_sql in _COMMIT_STEPS.items())}"""
LAP_CHANGE_TABLE_SQL = f"WITH {_SNAPSHOT_CTES} {' UNION ALL '.join(_CHANGE_QUERIES)}"
AMENDED_LAPS_SQL = f"WITH {_SNAPSHOT_CTES} FROM after_{len(_COMMIT_STEPS)}"


def restore_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change rows of a fifth commit that reverts `lap_change_table` except for the corrections."""
    logs = open_tables(spark, data_dir)
    db = Database.sandbox(spark, data_dir)
    jobs.amend_laps(db, logs["lap_feed"], logs["lap_ruling"], logs["lap_deletion"])
    db.skip_lap_commits(len(_COMMIT_STEPS))
    jobs.restore_laps(db, commit_no=1)
    return db.lap_changes(after=len(_COMMIT_STEPS))


RESTORE_LAPS_SQL = f"WITH {_SNAPSHOT_CTES} {_change_rows_sql(len(_COMMIT_STEPS) + 1, old=len(_COMMIT_STEPS), new=1)}"


def revise_personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal bests table updated for all logged corrections, rulings and deletions."""
    logs = open_tables(spark, data_dir)
    db = Database.sandbox(spark, data_dir)
    bests_dir = scratch_path(spark, "bests")
    jobs.open_personal_bests(db, bests_dir)
    jobs.correct_laps(db, logs["lap_feed"])
    jobs.relabel_laps(db, logs["lap_ruling"])
    jobs.delete_laps(db, logs["lap_deletion"])
    return jobs.revise_personal_bests(db, bests_dir)


_PERSONAL_BESTS_TEMPLATE = f"""SELECT {terms.DRIVER_TRACK_CAR_KEY}, laptime_ms AS best_ms, date_time AS set_at
    FROM {{}} WHERE {terms.IS_CLEAN_LAP}
    QUALIFY row_number() OVER (PARTITION BY {terms.DRIVER_TRACK_CAR_KEY} ORDER BY laptime_ms, date_time) = 1"""
REVISE_PERSONAL_BESTS_SQL = f"""
WITH amended AS (
    SELECT {terms.LAP_KEY}, coalesce(c.laptime_ms, l.laptime_ms) AS laptime_ms, r.lap_info
    FROM lap l JOIN ({RELABEL_LAPS_SQL}) r USING (id_lap) LEFT JOIN ({CORRECT_LAPS_SQL}) c USING (id_lap)
    WHERE id_lap NOT IN (SELECT row_id FROM ({DELETE_LAPS_SQL}) WHERE table_name = 'lap'))
SELECT b.*, CASE WHEN a.best_ms IS NULL THEN 'inserted'
    WHEN a.best_ms = b.best_ms AND a.set_at = b.set_at THEN 'kept' ELSE 'updated' END AS outcome
FROM ({_PERSONAL_BESTS_TEMPLATE.format("amended")}) b LEFT JOIN ({_PERSONAL_BESTS_TEMPLATE.format("lap")}) a USING ({terms.DRIVER_TRACK_CAR_KEY})"""


def merge_duplicate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate drivers by normalized name and return the reassigned laps and deleted rows."""
    return jobs.merge_duplicate_drivers(Database.sandbox(spark, data_dir))


MERGE_DUPLICATE_DRIVERS_SQL = """
WITH members AS (
    SELECT *, min(id_driver) OVER (PARTITION BY name) AS id_survivor
    FROM (SELECT *, trim(regexp_replace(lower(driver_name), ' +', ' ', 'g'), ' ') AS name FROM driver)
    WHERE name != '' QUALIFY count(*) OVER (PARTITION BY name) > 1),
leaving AS (FROM members WHERE id_driver != id_survivor),
staying AS (FROM driver ANTI JOIN leaving USING (id_driver))
SELECT 'lap' AS table_name, id_lap AS row_id,
    if(id_lap = min(id_lap) OVER (PARTITION BY id_survivor, id_track, id_car, date_time), 'moved', 'removed')
        AS outcome,
    id_survivor
FROM lap JOIN members USING (id_driver) QUALIFY outcome = 'removed' OR id_driver != id_survivor
UNION ALL SELECT 'driver', id_driver, 'removed', id_survivor FROM leaving
UNION ALL SELECT 'team', id_team, 'removed', NULL
    FROM team SEMI JOIN leaving USING (id_team) ANTI JOIN staying USING (id_team)
UNION ALL SELECT 'nationality', id_nationality, 'removed', NULL
    FROM nationality SEMI JOIN leaving USING (id_nationality) ANTI JOIN staying USING (id_nationality)"""


def update_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged catalog edits and return each outcome with the row's state right after that edit."""
    edits_df = open_tables(spark, data_dir)["catalog_edit"]
    return jobs.update_catalog_rows(Database.sandbox(spark, data_dir), edits_df)
