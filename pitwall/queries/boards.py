"""Queries for leaderboards, starting grids, personal bests and track records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import jobs
from pitwall.operators import car_search, leaderboards
from pitwall.queries import definitions as terms
from pitwall.sources.database import open_tables
from pitwall.sources.scratch import scratch_path


def track_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's full leaderboard of best laps, with gaps, names, teams and flags."""
    return leaderboards.track_leaderboard(open_tables(spark, data_dir))


TRACK_LEADERBOARD_SQL = f"""
WITH bests AS (
    SELECT id_track, id_driver, id_lap, laptime_ms AS best_ms, id_car FROM lap WHERE {terms.IS_CLEAN_LAP}
    QUALIFY row_number() OVER (PARTITION BY id_track, id_driver
                               ORDER BY laptime_ms, date_time, id_lap) = 1)
SELECT id_track, id_driver, id_lap, best_ms, rank() OVER board AS board_position,
    best_ms - min(best_ms) OVER board AS gap_ms,
    best_ms - max(best_ms) OVER (board RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS interval_ms,
    driver_name, team_name, flag_url, car_name
FROM bests LEFT JOIN driver USING (id_driver) LEFT JOIN team USING (id_team)
    LEFT JOIN nationality USING (id_nationality) LEFT JOIN car USING (id_car)
WINDOW board AS (PARTITION BY id_track ORDER BY best_ms)"""


def leaderboard_after_rulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers whose best lap or position changes after the sector check and all rulings."""
    tables = open_tables(spark, data_dir)
    return leaderboards.leaderboard_after_rulings(tables["lap"], tables["lap_ruling"])


_LEADERBOARD_TEMPLATE = f"""SELECT id_track, id_driver, min(laptime_ms) AS best_ms,
        rank() OVER (PARTITION BY id_track ORDER BY min(laptime_ms)) AS place
    FROM {{}} WHERE {terms.IS_CLEAN_LAP} GROUP BY id_track, id_driver"""
LEADERBOARD_AFTER_RULINGS_SQL = f"""
WITH {terms.RULINGS_CTE},
ruled AS (
    SELECT id_track, id_driver, laptime_ms,
        CASE WHEN seq IS NOT NULL THEN code WHEN {terms.HAS_BAD_SPLITS} THEN 'DSQ' ELSE lap_info END
            AS lap_info
    FROM lap LEFT JOIN (SELECT id_lap, seq, code FROM deciding) USING (id_lap))
SELECT id_track, id_driver, a.best_ms AS old_best_ms, b.best_ms AS new_best_ms,
    a.place AS old_position, b.place AS new_position
FROM ({_LEADERBOARD_TEMPLATE.format("lap")}) a FULL JOIN ({_LEADERBOARD_TEMPLATE.format("ruled")}) b USING (id_track, id_driver)
WHERE a.best_ms IS DISTINCT FROM b.best_ms OR a.place IS DISTINCT FROM b.place"""


def class_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest matching cars per track for each logged car search."""
    tables = open_tables(spark, data_dir)
    calls_df = tables["lookup_call"]
    return car_search.class_leaderboards(
        calls_df, tables["car"], tables["car_engine"], tables["lap"]
    )


CLASS_LEADERBOARDS_SQL = f"""
WITH {terms.CAR_MATCHES_CTE}
SELECT seq, id_track, (row_number() OVER board)::INT AS class_position, id_car, best_ms,
    best_ms - min(best_ms) OVER board AS gap_ms
FROM matches
JOIN (SELECT id_car, id_track, min(laptime_ms) AS best_ms FROM lap WHERE {terms.IS_CLEAN_LAP} GROUP BY ALL)
    USING (id_car)
WINDOW board AS (PARTITION BY seq, id_track ORDER BY best_ms, id_car)
QUALIFY class_position <= 10"""


def qualifying_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the starting grid for each track and day from its qualifying laps."""
    return leaderboards.qualifying_order(open_tables(spark, data_dir)["lap"])


QUALIFYING_ORDER_SQL = """
WITH bests AS (
    SELECT id_track, date_time::DATE AS lap_date, id_driver, rtrim(lap_info, ' ') AS stage,
        laptime_ms AS best_ms, date_time
    FROM lap WHERE laptime_ms > 0 AND stage IN ('Q1', 'Q2', 'Q3')
    QUALIFY row_number() OVER (PARTITION BY id_track, lap_date, id_driver
                               ORDER BY stage DESC, laptime_ms, date_time) = 1)
SELECT * EXCLUDE date_time, row_number() OVER grid AS grid_position,
    best_ms - first_value(best_ms) OVER grid AS gap_ms
FROM bests
WINDOW grid AS (PARTITION BY id_track, lap_date ORDER BY stage DESC, best_ms, date_time, id_driver)"""


def upsert_personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert personal bests from the feed's new laps and return the resulting table."""
    tables = open_tables(spark, data_dir)
    return jobs.upsert_personal_bests(
        tables, tables["lap_feed"], scratch_path(spark, "bests")
    )


UPSERT_PERSONAL_BESTS_SQL = f"""
WITH {terms.new_laps()}
SELECT {terms.DRIVER_TRACK_CAR_KEY}, laptime_ms AS best_ms, date_time AS set_at,
    CASE WHEN seq IS NULL THEN 'kept'
         WHEN bool_or(seq IS NULL) OVER (PARTITION BY {terms.DRIVER_TRACK_CAR_KEY}) THEN 'updated'
         ELSE 'inserted' END AS outcome
FROM (FROM lap UNION ALL BY NAME FROM new_laps) WHERE {terms.IS_CLEAN_LAP}
QUALIFY row_number() OVER (PARTITION BY {terms.DRIVER_TRACK_CAR_KEY} ORDER BY laptime_ms, date_time) = 1"""


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's ideal lap (sum of best sectors) and its gain over their best lap."""
    return leaderboards.ideal_laps(open_tables(spark, data_dir)["lap"])


IDEAL_LAPS_SQL = f"""
SELECT {terms.DRIVER_TRACK_CAR_KEY}, best_ms, s1 + s2 + s3 AS ideal_ms, best_ms - ideal_ms AS gain_ms,
    min(s1) OVER track + min(s2) OVER track + min(s3) OVER track AS track_ideal_ms
FROM (SELECT {terms.DRIVER_TRACK_CAR_KEY}, min(laptime_ms) AS best_ms,
          min(split1_ms) AS s1, min(split2_ms) AS s2, min(split3_ms) AS s3
      FROM lap WHERE {terms.IS_CLEAN_LAP} AND abs({terms.SPLIT_RESIDUAL}) <= 6 GROUP BY ALL)
WINDOW track AS (PARTITION BY id_track)"""


def track_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lap that set a track record, with its margin and when it was superseded."""
    return leaderboards.track_record_history(open_tables(spark, data_dir)["lap"])


TRACK_RECORD_HISTORY_SQL = f"""
SELECT *, lag(record_ms) OVER history - record_ms AS gain_ms, lead(set_at) OVER history AS broken_at
FROM (SELECT id_lap, id_track, id_driver, date_time AS set_at, laptime_ms AS record_ms
      FROM lap WHERE {terms.IS_CLEAN_LAP}
      QUALIFY coalesce(laptime_ms < min(laptime_ms) OVER (
          PARTITION BY id_track ORDER BY date_time, laptime_ms, id_lap
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
WINDOW history AS (PARTITION BY id_track ORDER BY record_ms DESC)"""
