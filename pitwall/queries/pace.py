"""Pace analysis queries: lap gaps, sessions, stints, pit stops, driver form and driver aids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import pace, timing
from pitwall.queries import definitions as terms
from pitwall.sources.database import open_tables


def lap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between each lap and the driver's previous lap on the same track."""
    return timing.lap_gaps(open_tables(spark, data_dir)["lap"])


LAP_GAPS_SQL = f"""
SELECT id_lap, lag(id_lap) OVER own AS id_previous,
    {terms.gap_ms("date_time", "lag(date_time) OVER own")} AS gap_ms,
    gap_ms - laptime_ms AS idle_ms, laptime_ms - lag(laptime_ms) OVER own AS delta_ms
FROM lap WINDOW own AS (PARTITION BY id_driver, id_track ORDER BY date_time, id_lap)"""


def driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize laps and return each session's length, best lap time and lap time standard deviation."""
    return pace.driving_sessions(open_tables(spark, data_dir)["lap"])


_DRIVER_TRACK_CAR_WINDOW = (
    f"WINDOW own AS (PARTITION BY {terms.DRIVER_TRACK_CAR_KEY} ORDER BY date_time)"
)
_EXCEEDS_SESSION_GAP = "date_time - lag(date_time) OVER own > INTERVAL 30 MINUTES"
DRIVING_SESSIONS_SQL = f"""
SELECT {terms.DRIVER_TRACK_CAR_KEY}, min(date_time) AS first_lap_at, max(date_time) AS last_lap_at,
    count(*) AS n_laps, sum(laptime_ms)::BIGINT AS total_ms,
    min(laptime_ms) FILTER ({terms.IS_CLEAN_LAP}) AS best_ms,
    stddev_samp(laptime_ms) FILTER ({terms.IS_CLEAN_LAP}) AS stddev_ms
FROM (SELECT *, count(*) FILTER (opens) OVER own AS session
      FROM (SELECT *, {_EXCEEDS_SESSION_GAP} AS opens FROM lap {_DRIVER_TRACK_CAR_WINDOW}) {_DRIVER_TRACK_CAR_WINDOW})
GROUP BY {terms.DRIVER_TRACK_CAR_KEY}, session"""


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lap time and per-lap degradation for each stint between pit stops."""
    return pace.stint_pace(open_tables(spark, data_dir)["lap"])


STINT_PACE_SQL = f"""
WITH in_stints AS (
    SELECT *, count(*) FILTER (opens) OVER own AS stint, if({terms.IS_CLEAN_LAP}, laptime_ms, NULL) AS clean_ms
    FROM (SELECT *, {_EXCEEDS_SESSION_GAP} OR rtrim(lag(lap_info) OVER own, ' ') = 'PIT' AS opens
          FROM lap {_DRIVER_TRACK_CAR_WINDOW}) {_DRIVER_TRACK_CAR_WINDOW})
SELECT arg_min(id_lap, lap_no) AS id_first_lap, count(*) AS n_laps, count(clean_ms) AS n_clean,
    avg(clean_ms) AS mean_ms,
    if(abs(regr_slope(clean_ms, lap_no)) <= 0.000001, 0, regr_slope(clean_ms, lap_no)) AS slope_ms
FROM (SELECT *, row_number() OVER (PARTITION BY {terms.DRIVER_TRACK_CAR_KEY}, stint ORDER BY date_time) AS lap_no
      FROM in_stints)
GROUP BY {terms.DRIVER_TRACK_CAR_KEY}, stint HAVING n_clean >= 3"""


def pit_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median time lost per pit stop on each track."""
    return pace.pit_time_loss(open_tables(spark, data_dir)["lap"])


PIT_TIME_LOSS_SQL = f"""
SELECT id_track, count(*) AS n_stops, count(loss_ms) AS n_measured,
    median(loss_ms::DOUBLE) AS median_loss_ms
FROM (SELECT id_track, p.laptime_ms - (
          SELECT arg_max(laptime_ms, date_time) FROM lap c
          WHERE {terms.IS_CLEAN_LAP} AND c.id_driver = p.id_driver AND c.id_track = p.id_track
              AND c.id_car = p.id_car AND c.date_time < p.date_time
              AND c.date_time >= p.date_time - INTERVAL 30 MINUTES) AS loss_ms
      FROM lap p WHERE laptime_ms > 0 AND rtrim(lap_info, ' ') = 'PIT')
GROUP BY id_track"""


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's daily and rolling 30-day pace, normalized by each track's mean lap time."""
    return pace.driver_form(open_tables(spark, data_dir)["lap"])


DRIVER_FORM_SQL = f"""
SELECT DISTINCT ON (id_driver, lap_date) id_driver, lap_date,
    avg(pace) OVER (PARTITION BY id_driver, lap_date) AS day_pace,
    count(*) OVER recent AS n_laps_30d, avg(pace) OVER recent AS pace_30d
FROM (SELECT id_driver, date_time::DATE AS lap_date,
          laptime_ms / avg(laptime_ms) OVER (PARTITION BY id_track) AS pace
      FROM lap WHERE {terms.IS_CLEAN_LAP})
WINDOW recent AS (PARTITION BY id_driver ORDER BY lap_date RANGE INTERVAL 29 DAYS PRECEDING)"""


def driver_aid_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lap times by ABS, traction control and ESP setting, controlling for driver, track and car."""
    return pace.driver_aid_effect(open_tables(spark, data_dir)["lap"])


DRIVER_AID_EFFECT_SQL = f"""
WITH settings AS (
    SELECT *, unnest(['abs_setting', 'traction_control_setting', 'esp']) AS aid,
        unnest([abs_setting::INT, traction_control_setting::INT, esp::INT]) AS setting
    FROM lap WHERE {terms.IS_CLEAN_LAP})
SELECT aid, setting, count(*) AS n_laps, count(DISTINCT ({terms.DRIVER_TRACK_CAR_KEY})) AS n_groups,
    median(ratio) AS median_ratio
FROM (SELECT *, laptime_ms / min(laptime_ms) OVER alike AS ratio FROM settings WHERE setting IS NOT NULL
      WINDOW alike AS (PARTITION BY aid, {terms.DRIVER_TRACK_CAR_KEY})
      QUALIFY count(DISTINCT setting) OVER alike >= 2)
GROUP BY ALL"""
