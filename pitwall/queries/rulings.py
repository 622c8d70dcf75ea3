"""Queries that apply stewards' rulings and audit their effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import jobs
from pitwall.operators import rulings
from pitwall.queries import definitions as terms
from pitwall.sources.database import Database, open_tables


def relabel_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all rulings and return each stored lap's final status and effective ruling."""
    rulings_df = open_tables(spark, data_dir)["lap_ruling"]
    return jobs.relabel_laps(Database.sandbox(spark, data_dir), rulings_df)


RELABEL_LAPS_SQL = f"""
WITH {terms.RULINGS_CTE}
SELECT id_lap, if(d.seq IS NULL, l.lap_info, d.code) AS lap_info, d.seq AS ruling_seq
FROM lap l LEFT JOIN deciding d USING (id_lap)"""


def replay_laps_and_rulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and rulings in arrival order and return the status of every existing and new lap."""
    logs = open_tables(spark, data_dir)
    db = Database.sandbox(spark, data_dir)
    return jobs.replay_laps_and_rulings(db, logs["lap_feed"], logs["lap_ruling"])


REPLAY_LAPS_AND_RULINGS_SQL = f"""
WITH {terms.new_laps("received_at, seq")}, {terms.RULINGS_CTE},
final AS (
    SELECT {terms.LAP_KEY}, lap_info, TIMESTAMP '-infinity' AS stored_at FROM lap
    UNION ALL SELECT {terms.LAP_KEY}, lap_info, received_at FROM new_laps)
SELECT l.id_driver, id_track, id_car, date_time,
    if(r.seq IS NULL, l.lap_info, r.code) AS lap_info, r.seq AS ruling_seq
FROM final l LEFT JOIN (FROM rulings WHERE valid) r
    ON r.id_driver = l.id_driver AND date_time BETWEEN start_time AND end_time
    AND stored_at <= r.received_at
QUALIFY row_number() OVER (PARTITION BY l.id_driver, id_track, id_car, date_time
                           ORDER BY r.received_at DESC, r.seq DESC) = 1"""


def ruling_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ruling's outcome and the number of laps it covers, sets the final status of, and changes."""
    tables = open_tables(spark, data_dir)
    return rulings.ruling_impact(tables["lap"], tables["lap_ruling"])


RULING_IMPACT_SQL = f"""
WITH {terms.RULINGS_CTE}
SELECT seq, CASE WHEN n_covered = 0 THEN 'no_match' WHEN valid THEN 'applied' ELSE 'rejected' END
    AS outcome, n_covered, n_final, n_changed
FROM (SELECT seq, valid,
          (SELECT count(*) FROM covering c WHERE c.seq = r.seq) AS n_covered,
          (SELECT count(*) FROM deciding d WHERE d.seq = r.seq) AS n_final,
          (SELECT count(*) FROM deciding d
           WHERE d.seq = r.seq AND rtrim(d.lap_info, ' ') IS DISTINCT FROM d.code) AS n_changed
      FROM rulings r)"""


def ruling_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-overlapping time intervals per driver, each with its effective ruling."""
    return rulings.ruling_timeline(open_tables(spark, data_dir)["lap_ruling"])


RULING_TIMELINE_SQL = f"""
WITH {terms.RULINGS_CTE},
effective AS (FROM rulings WHERE valid AND start_time <= end_time),
moments AS (
    SELECT id_driver, start_time AS moment FROM effective
    UNION SELECT id_driver, end_time + INTERVAL 1 MICROSECOND FROM effective),
handovers AS (
    SELECT m.id_driver, moment, max(e.seq) AS ruling_seq
    FROM moments m LEFT JOIN effective e
        ON e.id_driver = m.id_driver AND moment BETWEEN start_time AND end_time
    GROUP BY m.id_driver, moment
    QUALIFY ruling_seq IS DISTINCT FROM lag(ruling_seq) OVER (PARTITION BY m.id_driver ORDER BY moment))
SELECT p.*, code AS lap_info
FROM (SELECT id_driver, moment AS from_time,
          lead(moment) OVER (PARTITION BY id_driver ORDER BY moment) - INTERVAL 1 MICROSECOND
              AS to_time,
          ruling_seq
      FROM handovers) p
JOIN effective ON seq = ruling_seq"""


def lap_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of all lap status changes made by rulings."""
    tables = open_tables(spark, data_dir)
    return rulings.lap_status_history(tables["lap"], tables["lap_ruling"])


LAP_STATUS_HISTORY_SQL = f"""
WITH {terms.RULINGS_CTE}
SELECT id_lap, seq AS ruling_seq,
    (row_number() OVER (PARTITION BY id_lap ORDER BY seq))::INT AS change_no,
    old_info, code AS new_info,
    coalesce(old_info = 'DSQ', false) AND {terms.HAS_BAD_SPLITS} AS overrides_split_check
FROM (SELECT *, lag(code, 1, rtrim(lap_info, ' ')) OVER (PARTITION BY id_lap ORDER BY seq) AS old_info
      FROM covering WHERE valid)
WHERE old_info IS DISTINCT FROM code"""
