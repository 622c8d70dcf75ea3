"""Lookup queries: race lengths, time gaps, drivetrain shares and car searches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitwall import jobs, sql
from pitwall.operators import car_search, fleet, timing
from pitwall.operators.car_search import CarSearch
from pitwall.operators.names import with_stored_track_names
from pitwall.queries import definitions as terms
from pitwall.sources.database import Database, has_lap_totals, open_tables

TURBO_V8 = CarSearch("V8", turbo=True, drivetrain="RWD", displacement=4000)
LIGHT_AWD_V8 = CarSearch(
    "V8", turbo=True, drivetrain="AWD", displacement=4000, max_weight=1500
)


def race_length(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 8),
    end: datetime = datetime(2024, 1, 22),
) -> DataFrame:
    """Return the total lap time per driver and track between `start` and `end`, inclusive."""
    return jobs.race_lengths(open_tables(spark, data_dir), start, end)


RACE_LENGTH_SQL = f"""
SELECT *, {terms.clock_time_sql("total_ms")} AS race_time
FROM (SELECT id_driver, track_name, sum(laptime_ms)::BIGINT AS total_ms
      FROM lap JOIN track USING (id_track)
      WHERE date_time BETWEEN TIMESTAMP '2024-01-08' AND TIMESTAMP '2024-01-22'
      GROUP BY ALL)"""


def race_length_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged request for a driver's total time on a track."""
    tables = open_tables(spark, data_dir)
    calls_df = with_stored_track_names(tables["lookup_call"], tables)
    return timing.run_race_length_queries(calls_df, tables["lap"], tables["track"])


RACE_LENGTH_REQUESTS_SQL = f"""
SELECT *, {terms.clock_time_sql("total_ms")} AS race_time
FROM (SELECT c.seq, sum(l.laptime_ms)::BIGINT AS total_ms
      FROM (SELECT DISTINCT * FROM lookup_call WHERE kind = 'race_length') c
      LEFT JOIN track t ON rtrim(t.track_name, ' ') = rtrim(c.track_name, ' ')
      LEFT JOIN lap l ON l.id_driver = c.id_driver AND l.id_track = t.id_track
          AND l.date_time BETWEEN c.start_time AND c.end_time
      GROUP BY ALL)"""


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged request for the difference between two timestamps."""
    return timing.time_gaps(open_tables(spark, data_dir)["lookup_call"])


TIME_GAPS_SQL = f"""
SELECT *, {terms.clock_time_sql("gap_ms")} AS gap_time
FROM (SELECT DISTINCT seq, {terms.gap_ms("time1", "time2")} AS gap_ms
      FROM lookup_call WHERE kind = 'time_gap')"""


def drivetrain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drivetrain's percentage of laps per track."""
    tables = open_tables(spark, data_dir)
    return fleet.drivetrain_share(tables["lap"], tables["car"], tables["track"])


DRIVETRAIN_SHARE_SQL = f"""
SELECT id_track, code AS drivetrain, n_laps, {terms.percent("n_laps", "n_all")} AS percentage
FROM (SELECT id_track, code, count(id_lap) AS n_all,
          count(*) FILTER (rtrim(drivetrain, ' ') = code) AS n_laps
      FROM (SELECT id_track, unnest(['RWD', 'FWD', 'AWD']) AS code FROM track)
      LEFT JOIN (FROM lap JOIN car USING (id_car)) USING (id_track)
      GROUP BY ALL)"""


def drivetrain_share_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged request for a drivetrain's share of a track's laps."""
    tables = open_tables(spark, data_dir)
    return fleet.run_drivetrain_share_queries(
        tables["lookup_call"], tables["lap"], tables["car"]
    )


DRIVETRAIN_SHARE_REQUESTS_SQL = f"""
SELECT seq, {terms.percent("n_laps", "n_all")} AS percentage
FROM (SELECT seq, sum(n) AS n_all, sum(if(code = rtrim(drivetrain, ' '), n, 0)) AS n_laps
      FROM (SELECT DISTINCT * FROM lookup_call WHERE kind = 'drivetrain_share')
      LEFT JOIN (SELECT id_track, rtrim(drivetrain, ' ') AS code, count(*) AS n
                 FROM lap JOIN car USING (id_car) GROUP BY ALL) USING (id_track)
      GROUP BY seq)"""


def filter_cars(
    spark: SparkSession, data_dir: str, search: CarSearch = TURBO_V8
) -> DataFrame:
    """Return the cars matching `search`, read back from the result table."""
    return jobs.filter_cars(Database.sandbox(spark, data_dir), search)


_TURBO_V8_CARS_SQL = """SELECT id_car FROM car JOIN car_engine USING (id_engine)
    WHERE (rtrim(engine_type, ' '), turbo, displacement) = ('V8', true, 4000)"""
_RWD_TURBO_V8_CARS_SQL = (
    f"{_TURBO_V8_CARS_SQL} AND rtrim(drivetrain, ' ') = 'RWD' AND curb_weight >= 0"
)
FILTER_CARS_SQL = f"{_RWD_TURBO_V8_CARS_SQL} AND bhp BETWEEN 0 AND 30000"


def materialize_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two searches and return the result table. The second search overwrites the first's results."""
    db = Database.sandbox(spark, data_dir)
    for search in (TURBO_V8, LIGHT_AWD_V8):
        jobs.filter_cars(db, search)
    return Database(spark, db.folder)[jobs.FILTERED_CARS]


MATERIALIZE_CARS_SQL = f"""{_TURBO_V8_CARS_SQL} AND rtrim(drivetrain, ' ') = 'AWD'
    AND curb_weight BETWEEN 0 AND 1500 AND bhp BETWEEN 0 AND 30000"""


def filter_cars_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars matching each logged search."""
    tables = open_tables(spark, data_dir)
    return car_search.run_car_searches(
        tables["lookup_call"], tables["car"], tables["car_engine"]
    )


FILTER_CARS_REQUESTS_SQL = f"WITH {terms.CAR_MATCHES_CTE} SELECT * FROM matches"


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logged race length, time gap and drivetrain share calls using SQL functions."""
    tables = open_tables(spark, data_dir)
    sql.register(
        spark,
        tables if has_lap_totals(tables) else _sandbox_with_totals(spark, data_dir),
    )
    return sql.evaluate_calls(tables["lookup_call"])


def _sandbox_with_totals(spark: SparkSession, data_dir: str) -> Database:
    db = Database.sandbox(spark, data_dir)
    db.keep_lap_totals()
    return db


SQL_FUNCTIONS_SQL = f"""
SELECT seq, 'race_length' AS kind, race_time AS answer FROM ({RACE_LENGTH_REQUESTS_SQL})
UNION ALL
SELECT seq, 'time_gap', gap_time FROM ({TIME_GAPS_SQL})
UNION ALL
SELECT seq, 'drivetrain_share', percentage::VARCHAR FROM ({DRIVETRAIN_SHARE_REQUESTS_SQL})"""


def sql_calls_across_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logged calls at three stages, registering the SQL functions only once.

    Stage 0 uses the initial data, stage 1 follows ingestion and deletions, and stage 2 follows catalog edits.
    """
    logs = open_tables(spark, data_dir)
    db = _sandbox_with_totals(spark, data_dir)
    sql.register(spark, db)

    def evaluate_stage(stage: int) -> DataFrame:
        results_df = sql.evaluate_numeric_calls(logs["lookup_call"])
        return results_df.selectExpr(
            "seq", f"{stage} AS stage", "kind", "total_ms", "percentage", "n_cars"
        )

    initial_results_df = evaluate_stage(0)
    jobs.ingest_laps(db, logs["lap_feed"])
    jobs.delete_laps(db, logs["lap_deletion"])
    updated_results_df = evaluate_stage(1)
    jobs.update_catalog_rows(db, logs["catalog_edit"])
    return initial_results_df.union(updated_results_df).union(evaluate_stage(2))


# Results for a single stage, computed from the table state at that stage.
ANSWERS_IN_NUMBERS_SQL = f"""
WITH {terms.CAR_MATCHES_CTE}
SELECT seq, kind, total_ms, percentage, if(kind = 'car_search', coalesce(n, 0), NULL) AS n_cars
FROM (SELECT DISTINCT seq, kind FROM lookup_call)
LEFT JOIN ({RACE_LENGTH_REQUESTS_SQL}) USING (seq)
LEFT JOIN ({DRIVETRAIN_SHARE_REQUESTS_SQL}) USING (seq)
LEFT JOIN (SELECT seq, count(*) AS n FROM matches GROUP BY seq) USING (seq)
WHERE kind IN ('race_length', 'drivetrain_share', 'car_search')"""


def sql_filter_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the car search SQL function with default bounds, explicit bounds and null arguments."""
    sql.register_car_search(spark, open_tables(spark, data_dir))
    calls = {
        "defaults": "'V8', true, 'RWD', 4000",
        "light": "'V8', true, 'RWD', 4000, max_weight => 1310",
        "strong": "'V8', true, 'RWD', 4000, min_bhp => 560, max_bhp => 32767",
        "no_type": "NULL, true, 'RWD', 4000",
        "null_bound": "'V8', true, 'RWD', 4000, min_weight => NULL",
    }
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS call_name, id_car FROM filter_cars({arguments})"
            for name, arguments in calls.items()
        )
    )


SQL_FILTER_CARS_SQL = f"""
SELECT 'defaults' AS call_name, id_car FROM ({FILTER_CARS_SQL})
UNION ALL SELECT 'light', id_car FROM ({FILTER_CARS_SQL} AND curb_weight <= 1310)
UNION ALL SELECT 'strong', id_car FROM ({_RWD_TURBO_V8_CARS_SQL} AND bhp >= 560)"""
