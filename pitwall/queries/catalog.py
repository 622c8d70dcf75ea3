"""Queries for catalog changes: drivers, teams, countries, manufacturers, tracks, engines and cars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators import engines, intake, names, roster, team_history
from pitwall.plans.joins import union_by_name
from pitwall.queries import definitions as terms
from pitwall.sources.database import Database, open_tables
from pitwall.sources.scratch import scratch_path


def _run_in_sandbox(
    job: Callable[[Database, DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(
        Database.sandbox(spark, data_dir),
        open_tables(spark, data_dir)["catalog_change"],
    )


def register_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver, team and country inserted or matched by each logged registration."""
    return _run_in_sandbox(jobs.register_drivers, spark, data_dir)


def replay_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay registrations and removals in order and return the remaining teams, countries and drivers."""
    return _run_in_sandbox(jobs.replay_roster, spark, data_dir)


def checked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generated id of each logged catalog insert, or the constraint it violates."""
    return _run_in_sandbox(jobs.insert_catalog_rows, spark, data_dir)


def replay_all_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all laps, rulings and catalog changes in arrival order and return each outcome."""
    logs = open_tables(spark, data_dir)
    db = Database.sandbox(spark, data_dir)
    return jobs.replay_all_writes(
        db, logs["lap_feed"], logs["lap_ruling"], logs["catalog_change"]
    )


def replay_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each request that depends on new rows, such as a lap in a newly inserted car.

    Requests are replayed in arrival order, interleaved with the catalog changes that insert those rows.
    """
    logs = open_tables(spark, data_dir)
    # The two catalog logs have independent sequences; map them to even and odd `seq` to avoid collisions.
    changes_df = union_by_name(
        logs[name].withColumn("seq", 2 * F.col("seq") + offset)
        for offset, name in enumerate(["catalog_change", "catalog_followup"])
    )
    db = Database.sandbox(spark, data_dir)
    empty_rulings_df = logs["lap_ruling"].limit(0)
    outcomes_df = jobs.replay_all_writes(
        db, logs["lap_followup"], empty_rulings_df, changes_df
    )
    return outcomes_df.filter("log = 'lap_feed' OR pmod(seq, 2) = 1").selectExpr(
        "if(log = 'lap_feed', 'lap_followup', 'catalog_followup') AS log",
        "if(log = 'lap_feed', seq, shiftright(seq, 1)) AS seq",
        "outcome",
        "row_id",
    )


def remove_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged driver removals and return the deleted drivers, teams and countries."""
    return _run_in_sandbox(jobs.remove_drivers, spark, data_dir)


REMOVE_DRIVERS_SQL = """
WITH leaving AS (
    FROM driver WHERE id_driver IN
        (SELECT id_driver FROM catalog_change WHERE verb = 'delete' AND entity = 'driver')),
staying AS (FROM driver ANTI JOIN leaving USING (id_driver))
SELECT 'driver' AS table_name, id_driver AS row_id, driver_name AS row_name,
    (SELECT count(*) FROM lap WHERE lap.id_driver = leaving.id_driver) AS n_laps_kept
FROM leaving
UNION ALL
SELECT 'team', id_team, team_name, NULL
FROM team SEMI JOIN leaving USING (id_team) ANTI JOIN staying USING (id_team)
UNION ALL
SELECT 'nationality', id_nationality, country_name, NULL
FROM nationality SEMI JOIN leaving USING (id_nationality) ANTI JOIN staying USING (id_nationality)"""


def returning_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removed drivers who re-register and count the laps that would be orphaned under their old id."""
    tables = open_tables(spark, data_dir)
    return roster.find_reregistered_drivers(tables["catalog_change"], tables)


RETURNING_DRIVERS_SQL = """
WITH removed AS (
    SELECT id_driver, rtrim(d.driver_name, ' ') AS driver_name, min(seq) AS removed_seq
    FROM driver d JOIN catalog_change USING (id_driver)
    WHERE verb = 'delete' AND entity = 'driver' GROUP BY ALL)
SELECT r.*, min(seq) AS returned_seq, (SELECT count(*) FROM lap WHERE id_driver = r.id_driver) AS n_laps
FROM removed r JOIN catalog_change c ON rtrim(c.driver_name, ' ') = r.driver_name AND seq > removed_seq
WHERE verb = 'register' AND entity = 'driver'
    AND list_max([length(rtrim(a, ' ')) FOR a IN [c.driver_name, country_name, team_name, flag_url]]) <= 255
GROUP BY r.id_driver, r.driver_name, removed_seq"""


def update_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team and country after applying the logged updates."""
    return _run_in_sandbox(jobs.update_drivers, spark, data_dir)


UPDATE_DRIVERS_SQL = """
WITH updates AS (
    SELECT DISTINCT seq, id_driver, id_team, id_nationality,
        coalesce(list_contains(assigned, 'id_team'), false) AS moves,
        coalesce(list_contains(assigned, 'id_nationality'), false) AS emigrates
    FROM catalog_change WHERE verb = 'update' AND entity = 'driver'),
states AS (
    SELECT * FROM updates
    WHERE (moves OR emigrates)
        AND (NOT moves OR id_team IS NULL OR id_team IN (SELECT id_team FROM team))
        AND (NOT emigrates OR id_nationality IS NULL
             OR id_nationality IN (SELECT id_nationality FROM nationality))
    UNION ALL SELECT NULL, id_driver, id_team, id_nationality, true, true FROM driver)
SELECT id_driver,
    last(id_team ORDER BY seq NULLS FIRST) FILTER (moves) AS id_team,
    last(id_nationality ORDER BY seq NULLS FIRST) FILTER (emigrates) AS id_nationality,
    count(seq) AS n_updates
FROM states SEMI JOIN driver USING (id_driver) GROUP BY id_driver"""


def delete_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged deletes and report whether each target row is missing, still referenced or deletable."""
    return _run_in_sandbox(jobs.delete_catalog_rows, spark, data_dir)


def version_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped engine versions created by the logged updates."""
    return _run_in_sandbox(jobs.version_engines, spark, data_dir)


_UPDATED_COLUMNS_SQL = ", ".join(
    f"if(list_contains(assigned, '{column}'), c.{column}, e.{column}) AS {column}"
    for column in ("bhp", "engine_signature", "engine_type", "displacement", "turbo")
)
VERSION_ENGINES_SQL = f"""
WITH drafts AS (
    SELECT DISTINCT seq, received_at, id_engine AS id_source, {_UPDATED_COLUMNS_SQL}
    FROM catalog_change c JOIN car_engine e USING (id_engine)
    WHERE verb = 'update' AND entity = 'car_engine'
        AND list_has_any(assigned, ['bhp', 'engine_type', 'displacement', 'turbo']))
SELECT seq, (SELECT max(id_engine) FROM car_engine) + row_number() OVER (ORDER BY seq) AS id_engine,
    id_source, bhp::SMALLINT AS bhp,
    concat(rtrim(engine_signature, ' '), ' MODIFIED ', strftime(received_at, '%b '),
        lpad(strftime(received_at, '%-d %Y '), 8, ' '),
        lpad(strftime(received_at, '%-I:%M%p'), 7, ' ')) AS engine_signature,
    rtrim(engine_type, ' ') AS engine_type, displacement::SMALLINT AS displacement, turbo
FROM drafts
WHERE bhp BETWEEN 1 AND 32767 AND displacement BETWEEN 1 AND 32767 AND turbo IS NOT NULL
    AND length(rtrim(engine_type, ' ')) <= 5
    AND length(coalesce(rtrim(engine_signature, ' '), '')) + 29 <= 255"""


def engine_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored engine's version lineage and its power gain over the root version."""
    tables = open_tables(spark, data_dir)
    return engines.version_history(tables["car_engine"], tables["car"])


ENGINE_VERSION_HISTORY_SQL = r"""
WITH RECURSIVE parents AS (
    SELECT e.id_engine, max(p.id_engine) AS id_parent
    FROM car_engine e JOIN car_engine p
        ON p.engine_signature = e.engine_signature[:-30] AND p.id_engine < e.id_engine
    WHERE regexp_matches(e.engine_signature,
        ' MODIFIED (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)'
        || ' [ 123]\d \d{4} [ 1]\d:[0-5]\d[AP]M$')
    GROUP BY ALL),
lines AS (
    SELECT id_engine, NULL::BIGINT AS id_parent, id_engine AS id_root, 0 AS depth, bhp AS root_bhp
    FROM car_engine ANTI JOIN parents USING (id_engine)
    UNION ALL
    SELECT p.id_engine, p.id_parent, l.id_root, l.depth + 1, l.root_bhp
    FROM parents p JOIN lines l ON l.id_engine = p.id_parent)
SELECT id_engine, id_parent, id_root, depth, bhp::INT - root_bhp AS bhp_gain,
    (SELECT count(*) FROM car WHERE car.id_engine = lines.id_engine) AS n_cars
FROM lines JOIN car_engine USING (id_engine)"""


def outdated_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cars that still reference a superseded engine version."""
    tables = open_tables(spark, data_dir)
    return engines.find_outdated_cars(tables["car_engine"], tables["car"])


OUTDATED_CARS_SQL = f"""
SELECT id_car, id_engine, id_newest, bhp_gain
FROM car JOIN (
    SELECT id_engine, max(id_engine) OVER line AS id_newest,
        arg_max(bhp_gain, id_engine) OVER line - bhp_gain AS bhp_gain
    FROM ({ENGINE_VERSION_HISTORY_SQL}) WINDOW line AS (PARTITION BY id_root)) USING (id_engine)
WHERE id_engine <> id_newest"""


def driver_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team and country history (SCD Type 2), totaling stored and new laps per period."""
    tables = open_tables(spark, data_dir)
    periods_df = jobs.record_team_history(
        tables, tables["catalog_change"], scratch_path(spark, "history")
    )
    laps_df = union_by_name(
        [
            tables["lap"],
            intake.new_laps(jobs.dry_run_ingest(tables, tables["lap_feed"])),
        ]
    )
    return team_history.with_period_lap_totals(periods_df, laps_df)


DRIVER_TEAM_HISTORY_SQL = f"""
WITH {terms.new_laps()},
moves AS (
    SELECT id_driver, NULL::TIMESTAMP AS since, NULL AS seq, [id_team] AS team, [id_nationality] AS country
    FROM driver
    UNION
    SELECT id_driver, received_at, seq, if('id_team' IN assigned, [id_team], NULL) AS sets_team,
        if('id_nationality' IN assigned, [id_nationality], NULL) AS sets_country
    FROM catalog_change SEMI JOIN driver USING (id_driver)
    WHERE verb = 'update' AND entity = 'driver'
        AND (sets_team[1] IS NULL OR sets_team[1] IN (SELECT id_team FROM team))
        AND (sets_country[1] IS NULL OR sets_country[1] IN (SELECT id_nationality FROM nationality))),
states AS (
    SELECT id_driver, since, (last_value(team IGNORE NULLS) OVER own)[1] AS id_team,
        (last_value(country IGNORE NULLS) OVER own)[1] AS id_nationality
    FROM moves WINDOW own AS (PARTITION BY id_driver ORDER BY since NULLS FIRST, seq)
    QUALIFY row_number() OVER (PARTITION BY id_driver, since ORDER BY seq DESC) = 1),
periods AS (
    SELECT id_driver, (row_number() OVER own)::INT AS period_no, id_team, id_nationality,
        since AS valid_from, lead(since) OVER own AS valid_to
    FROM (FROM states QUALIFY [id_team, id_nationality] IS DISTINCT FROM
          lag([id_team, id_nationality]) OVER (PARTITION BY id_driver ORDER BY since NULLS FIRST))
    WINDOW own AS (PARTITION BY id_driver ORDER BY since NULLS FIRST))
SELECT p.*, count(l.id_lap) AS n_laps, coalesce(sum(l.laptime_ms), 0)::BIGINT AS total_ms
FROM periods p LEFT JOIN (FROM lap UNION ALL BY NAME FROM new_laps) l ON l.id_driver = p.id_driver
    AND l.date_time >= coalesce(valid_from, '-infinity') AND l.date_time < coalesce(valid_to, 'infinity')
GROUP BY ALL"""


def name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored names and flag URLs that would collide under a case-insensitive collation."""
    return names.find_name_collisions(open_tables(spark, data_dir), "UTF8_LCASE")


_UNIQUE_TEXT_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, id_{table} AS row_id, {column} AS value
    FROM {table}"""
    for table, column in [
        *(
            (table, f"{table}_name")
            for table in ("team", "driver", "manufacturer", "track", "car")
        ),
        ("nationality", "country_name"),
        ("nationality", "flag_url"),
    ]
)
NAME_CLASHES_SQL = f"""
SELECT *, min(row_id) OVER (PARTITION BY column_name, lower(rtrim(value, ' '))) AS first_id
FROM ({_UNIQUE_TEXT_VALUES_SQL}) QUALIFY row_id > first_id"""
