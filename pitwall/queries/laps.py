"""Lap ingestion queries: loading, validation and per-row feed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators import intake
from pitwall.plans.joins import union_by_name
from pitwall.queries import definitions as terms
from pitwall.queries.amendments import UNDELETED_LAPS_SQL
from pitwall.schema import LAP, TABLES
from pitwall.sources.database import Database, open_tables, receipts_table_name
from pitwall.sources.scratch import scratch_path


def save_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight tables into a new database and return row counts, null counts and ID high-water marks."""
    db = Database.create(spark, data_dir, scratch_path(spark, "database"), totals=False)
    high_water_marks = db.high_water(*TABLES)
    return union_by_name(
        db[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"{' + '.join(f'count(*) - count({column})' for column in table.columns)} AS n_nulls",
            f"{high_water_marks[name]}L AS high_water",
        )
        for name, table in TABLES.items()
    )


SAVE_AND_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
        coalesce(sum(len(list_filter(cells, lambda cell: cell IS NULL))), 0)::BIGINT AS n_nulls,
        coalesce(greatest((SELECT max({key}) FROM {table}), (SELECT max({key}) FROM {child})), 0)
            AS high_water
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}))"""
    for table, key, child in [
        ("team", "id_team", "driver"),
        ("nationality", "id_nationality", "driver"),
        ("driver", "id_driver", "lap"),
        ("manufacturer", "id_manufacturer", "car"),
        ("track", "id_track", "lap"),
        ("car_engine", "id_engine", "car"),
        ("car", "id_car", "lap"),
        ("lap", "id_lap", "lap"),
    ]
)


def ingest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed with row-by-row insert semantics and return the inserted laps with their new IDs."""
    inserted_df = jobs.ingest_laps(
        Database.sandbox(spark, data_dir), open_tables(spark, data_dir)["lap_feed"]
    )
    return inserted_df.select(LAP.id, "seq", *(field.name for field in LAP.fields))


INGEST_LAPS_SQL = f"""
WITH {terms.new_laps()}
SELECT * EXCLUDE (sent, batch_id, received_at, fault) FROM new_laps"""


def ingest_indexed_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged deletions, ingest against the bucketed lap key index and return each feed row's outcome.

    Deletions also update the index, so a deleted lap can be reinserted.
    """
    logs = open_tables(spark, data_dir)
    db = Database.sandbox(spark, data_dir)
    db.index_lap_keys()
    jobs.delete_laps(db, logs["lap_deletion"])
    jobs.ingest_laps(db, logs["lap_feed"])
    return db[receipts_table_name("lap_feed")].select("seq", "outcome")


_INGEST_OUTCOMES_SQL = f"""WITH {terms.new_laps()}
    SELECT seq, coalesce(fault[1], if(seq IN (SELECT seq FROM new_laps), 'accepted', 'unique')) AS outcome
    FROM screened"""
INGEST_INDEXED_LAPS_SQL = f"""
WITH remaining AS ({UNDELETED_LAPS_SQL}) FROM ({terms.substitute_tables(_INGEST_OUTCOMES_SQL, lap="remaining")})"""


def ingest_lap_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed batch atomically and return its outcome. One invalid row fails the whole batch."""
    feed_df = open_tables(spark, data_dir)["lap_feed"]
    return jobs.ingest_lap_batches(Database.sandbox(spark, data_dir), feed_df)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID each feed row would be assigned if every row were inserted."""
    tables = open_tables(spark, data_dir)
    high_water_mark = tables["lap"].agg(F.max(LAP.id)).first()[0] or 0
    assigned_ids_df, _ = intake.assign_lap_ids(tables["lap_feed"], high_water_mark)
    return assigned_ids_df


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id_lap), 0) FROM lap) + row_number() OVER (ORDER BY seq) AS id_lap
FROM (SELECT DISTINCT seq FROM lap_feed)"""


def validate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's status after split validation, treating all laps as newly inserted."""
    return jobs.validate_splits(Database.sandbox(spark, data_dir))


VALIDATE_SPLITS_SQL = f"""
SELECT id_lap, {terms.SPLIT_RESIDUAL} AS residual_ms, {terms.HAS_BAD_SPLITS} AS invalidated,
    if({terms.HAS_BAD_SPLITS}, 'DSQ', lap_info) AS lap_info
FROM lap"""


def invalidated_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit messages for stored laps that fail split validation."""
    return jobs.write_split_audit(
        open_tables(spark, data_dir), scratch_path(spark, "audit")
    )


INVALIDATED_LAPS_SQL = f"""
SELECT id_lap, {terms.SPLIT_RESIDUAL} AS residual_ms,
    printf('lap_id: %d laptime invalidated', id_lap) AS message
FROM lap WHERE {terms.HAS_BAD_SPLITS}"""


def rejected_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected feed rows with the violated rule and the offending value."""
    tables = open_tables(spark, data_dir)
    rejected_df = jobs.write_rejected_laps(
        tables, tables["lap_feed"], scratch_path(spark, "quarantine")
    )
    return rejected_df.select(
        "seq", "batch_id", "rule_name", "column_name", "raw_value"
    )


REJECTED_LAPS_SQL = f"""
WITH {terms.new_laps()},
sent_values AS (
    UNPIVOT (SELECT DISTINCT seq, COLUMNS(* EXCLUDE seq)::VARCHAR FROM lap_feed)
    ON COLUMNS(* EXCLUDE seq) INTO NAME column_name VALUE raw_value)
SELECT seq, batch_id, rule_name, column_name, raw_value
FROM (SELECT seq, batch_id, coalesce(fault[1], 'unique') AS rule_name,
          coalesce(fault[2], 'lap_key') AS column_name
      FROM screened ANTI JOIN new_laps USING (seq))
LEFT JOIN sent_values USING (seq, column_name)"""


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, accepted, disqualified and late feed rows per day."""
    tables = open_tables(spark, data_dir)
    return intake.feed_quality_daily(
        tables["lap_feed"], jobs.dry_run_ingest(tables, tables["lap_feed"])
    )


FEED_QUALITY_DAILY_SQL = f"""
WITH {terms.new_laps()}
SELECT * FROM (SELECT received_at::DATE AS feed_date, count(*) AS n_delivered FROM lap_feed GROUP BY 1)
JOIN (SELECT received_at::DATE AS feed_date,
          count(fault) AS n_invalid,
          count(*) FILTER (fault IS NULL AND NOT accepted) AS n_duplicate,
          count(*) FILTER (accepted) AS n_accepted,
          count(*) FILTER (accepted AND {terms.HAS_BAD_SPLITS}) AS n_invalidated,
          count(*) FILTER (accepted AND received_at - INTERVAL 24 HOURS > date_time) AS n_late
      FROM (SELECT *, seq IN (SELECT seq FROM new_laps) AS accepted FROM screened)
      GROUP BY 1) USING (feed_date)"""


def resubmission_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resubmitted lap and the columns that differ from the retained record."""
    tables = open_tables(spark, data_dir)
    return intake.find_resubmission_conflicts(
        jobs.dry_run_ingest(tables, tables["lap_feed"]), tables["lap"]
    )


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(s.{column} IS DISTINCT FROM k.{column}, '{column}', NULL)"
    for column in """laptime_ms split1_ms split2_ms split3_ms
        abs_setting traction_control_setting esp lap_info""".split()
)
RESUBMISSION_CONFLICTS_SQL = f"""
WITH {terms.VALIDATED_FEED_CTE},
kept AS (
    SELECT * FROM (SELECT * REPLACE (rtrim(lap_info, ' ') AS lap_info) FROM lap
                   UNION ALL BY NAME SELECT * FROM screened WHERE fault IS NULL)
    QUALIFY row_number() OVER (PARTITION BY {terms.LAP_KEY} ORDER BY seq NULLS FIRST) = 1)
SELECT s.seq, k.id_lap AS kept_id_lap, k.seq AS kept_seq,
    concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS changed_columns
FROM screened s JOIN kept k USING ({terms.LAP_KEY})
WHERE s.fault IS NULL AND s.seq IS DISTINCT FROM k.seq"""
