"""Queries for car usage by track, mileage and reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import jobs
from pitwall.operators import fleet, summaries
from pitwall.queries import definitions as terms
from pitwall.sources.database import open_tables
from pitwall.sources.scratch import scratch_path


def export_lap_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized lap table for analysts and read it back from the export directory."""
    return jobs.export_lap_details(
        open_tables(spark, data_dir), scratch_path(spark, "export")
    )


EXPORT_LAP_DETAILS_SQL = """
SELECT id_lap, id_track, date_time, laptime_ms, lap_info, driver_name, team_name, country_name,
    track_name, car_name, manufacturer_name, drivetrain, engine_type, bhp,
    if(laptime_ms > 0, track_length::DOUBLE * 3600000 / laptime_ms, NULL) AS speed_kmh
FROM lap LEFT JOIN driver USING (id_driver) LEFT JOIN team USING (id_team)
    LEFT JOIN nationality USING (id_nationality) LEFT JOIN track USING (id_track)
    LEFT JOIN car USING (id_car) LEFT JOIN manufacturer USING (id_manufacturer)
    LEFT JOIN car_engine USING (id_engine)"""


def car_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of laps by drivetrain, engine type, turbo and manufacturer per track and month."""
    return fleet.car_mix_monthly(open_tables(spark, data_dir))


CAR_MIX_MONTHLY_SQL = f"""
WITH described AS (
    SELECT id_track, date_trunc('month', date_time)::DATE AS lap_month,
        unnest(['drivetrain', 'engine_type', 'turbo', 'manufacturer']) AS attribute_name,
        rtrim(unnest([drivetrain, engine_type, turbo::VARCHAR, manufacturer_name]), ' ')
            AS attribute_value
    FROM lap JOIN car USING (id_car) JOIN car_engine USING (id_engine)
        JOIN manufacturer USING (id_manufacturer)),
shares AS (
    SELECT *, {terms.percent("n_laps", "sum(n_laps) OVER whole")} AS percentage
    FROM (SELECT *, count(*) AS n_laps FROM described GROUP BY ALL)
    WINDOW whole AS (PARTITION BY id_track, lap_month, attribute_name))
SELECT *, (percentage - (
        SELECT max(if(b.attribute_value = a.attribute_value, b.percentage, 0)) FROM shares b
        WHERE b.id_track = a.id_track AND b.attribute_name = a.attribute_name
            AND b.lap_month = (a.lap_month - INTERVAL 1 MONTH)::DATE))::DECIMAL(15, 2) AS change_points
FROM shares a"""


def mileage_and_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distance, running time and retirements by manufacturer, engine and car, with a grand total."""
    tables = open_tables(spark, data_dir)
    return fleet.mileage_and_reliability(tables["lap"], tables["car"], tables["track"])


MILEAGE_AND_RELIABILITY_SQL = """
SELECT CASE grouping(id_manufacturer, id_engine, id_car)
        WHEN 0 THEN 'car' WHEN 1 THEN 'engine' WHEN 3 THEN 'manufacturer' ELSE 'total' END AS grain,
    id_manufacturer, id_engine, id_car, count(*) AS n_laps, count(DISTINCT id_driver) AS n_drivers,
    sum(laptime_ms)::BIGINT AS total_ms, count(*) FILTER (retired) AS n_retired,
    sum(if(retired, 0, track_length))::DECIMAL(24, 3) AS distance_km,
    distance_km::DOUBLE / nullif(n_retired, 0) AS km_per_retirement
FROM (SELECT *, rtrim(lap_info, ' ') IN ('DNF', 'RET') AS retired
      FROM lap JOIN car USING (id_car) JOIN track USING (id_track))
GROUP BY ROLLUP (id_manufacturer, id_engine, id_car) HAVING n_laps > 0"""


def popular_car_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (car, track) pairs that account for at least 0.1% of all laps."""
    return summaries.popular_car_tracks(open_tables(spark, data_dir)["lap"])


POPULAR_CAR_TRACKS_SQL = """
SELECT * FROM (SELECT id_car, id_track, count(*) AS n_laps, (SELECT count(*) FROM lap) AS n_total
               FROM lap GROUP BY id_car, id_track)
WHERE n_laps >= 0.001 * n_total"""
