"""Data quality queries: constraint violations and anomalies that constraints do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import integrity, stewarding
from pitwall.queries import definitions as terms
from pitwall.sources.database import open_tables

# Constraints checked by the reference SQL below: (table, column), plus a limit or parent table where needed.
_WIDTHS = [
    ("team", "team_name", 255),
    ("nationality", "country_name", 255),
    ("nationality", "flag_url", 255),
    ("driver", "driver_name", 255),
    ("manufacturer", "manufacturer_name", 255),
    ("track", "track_name", 255),
    ("car", "car_name", 255),
    ("car_engine", "engine_signature", 255),
    ("car_engine", "engine_type", 5),
    ("car", "drivetrain", 3),
]
_UNIQUE = [
    (table, column)
    for table, column, _ in _WIDTHS
    if column.endswith(("_name", "_url"))
]
_RANGES = [
    ("track", "track_length", "-9999999.999 AND 9999999.999"),
    ("car_engine", "bhp", "-32768 AND 32767"),
    ("car_engine", "displacement", "-32768 AND 32767"),
    ("car", "curb_weight", "-32768 AND 32767"),
]
_POSITIVE = [
    *_RANGES,
    ("lap", "abs_setting", "0 AND 255"),
    ("lap", "traction_control_setting", "0 AND 255"),
]
_CODES = [
    ("car", "drivetrain", "('RWD', 'FWD', 'AWD')"),
    ("lap", "lap_info", terms.STATUS_LIST),
]
_LINKS = [
    ("driver", "id_team", "team"),
    ("driver", "id_nationality", "nationality"),
    ("car", "id_manufacturer", "manufacturer"),
    ("car", "id_engine", "car_engine"),
    ("lap", "id_driver", "driver"),
    ("lap", "id_track", "track"),
    ("lap", "id_car", "car"),
]
_REQUIRED = [
    *(
        (table, column)
        for table, column, _ in _WIDTHS + _RANGES
        if column != "engine_signature"
    ),
    *((table, column) for table, column, _ in _LINKS if table != "driver"),
    ("car_engine", "turbo"),
    ("lap", "date_time"),
    ("lap", "laptime_ms"),
]
_OFFERS = f"WITH {terms.FEED_CTE}, {terms.CATALOG_INSERTS_CTE}"
_UNION = " UNION ALL "


def _incoming_rows_sql(table: str) -> str:
    return "feed" if table == "lap" else f"(FROM inserts WHERE entity = '{table}')"


def _raw_column_sql(table: str, column: str) -> str:
    return f"sent.{column.removesuffix('_ms')}" if table == "lap" else column


def _invalid_code_sql(column: str, codes: str) -> str:
    return f"length(rtrim({column}, ' ')) <= 3 AND rtrim({column}, ' ') NOT IN {codes}"


def _foreign_key_violation_sql(column: str, parent: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})"


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's strings to the lap schema and list the columns that fail to cast in each row."""
    return integrity.conform_types(open_tables(spark, data_dir)["lap_feed"])


_TEXTS = """date_time laptime_ms split1_ms split2_ms split3_ms
    abs_setting traction_control_setting esp lap_info""".split()
_MISFITS = ", ".join(
    f"if({_raw_column_sql('lap', c)} IS NOT NULL AND {c} IS NULL, '{c.removesuffix('_ms')}', NULL)"
    for c in sorted(_TEXTS)
)
CONFORM_TYPES_SQL = f"""
WITH {terms.FEED_CTE}
SELECT seq, {", ".join(_TEXTS)}, concat_ws(',', {_MISFITS}) AS bad_columns FROM feed"""


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in catalog inserts that exceed their column's length or numeric range."""
    return integrity.check_widths(open_tables(spark, data_dir)["catalog_change"])


CHECK_WIDTHS_SQL = _OFFERS + _UNION.join(
    f""" SELECT seq, '{column}' AS column_name, entity, '{violation_type}' AS problem
    FROM {_incoming_rows_sql(table)} WHERE {condition}"""
    for table, column, violation_type, condition in [
        *(
            (t, c, "width", f"length(rtrim({c}, ' ')) > {width}")
            for t, c, width in _WIDTHS
        ),
        *((t, c, "range", f"{c} NOT BETWEEN {bounds}") for t, c, bounds in _RANGES),
    ]
)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of incoming rows."""
    tables = open_tables(spark, data_dir)
    return integrity.check_required(tables["lap_feed"], tables["catalog_change"])


CHECK_REQUIRED_SQL = _OFFERS + _UNION.join(
    f""" SELECT '{table}' AS table_name, seq, '{column.removesuffix("_ms")}' AS column_name
    FROM {_incoming_rows_sql(table)} WHERE {_raw_column_sql(table, column)} IS NULL"""
    for table, column in _REQUIRED
)


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that are zero or negative in columns that must be positive."""
    tables = open_tables(spark, data_dir)
    return integrity.check_positive(tables["lap_feed"], tables["catalog_change"])


CHECK_POSITIVE_SQL = _OFFERS + _UNION.join(
    f""" SELECT '{table}' AS table_name, seq, '{column}' AS column_name,
        {column}::DECIMAL(14, 3) AS bad_value
    FROM {_incoming_rows_sql(table)} WHERE {column} <= 0 AND {column} BETWEEN {bounds}"""
    for table, column, bounds in _POSITIVE
)


def check_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown drivetrain and lap status codes in incoming rows."""
    tables = open_tables(spark, data_dir)
    return integrity.check_codes(tables["lap_feed"], tables["catalog_change"])


CHECK_CODES_SQL = _OFFERS + _UNION.join(
    f""" SELECT '{table}' AS table_name, seq, rtrim({column}, ' ') AS bad_code
    FROM {_incoming_rows_sql(table)} WHERE {_invalid_code_sql(column, codes)}"""
    for table, column, codes in _CODES
)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows whose foreign keys have no matching stored row."""
    tables = open_tables(spark, data_dir)
    return integrity.check_references(
        tables["lap_feed"], tables["catalog_change"], tables
    )


CHECK_REFERENCES_SQL = _OFFERS + _UNION.join(
    f""" SELECT '{table}' AS table_name, seq, '{column}' AS column_name, {column} AS missing_id
    FROM {_incoming_rows_sql(table)} WHERE {_foreign_key_violation_sql(column, parent)}"""
    for table, column, parent in _LINKS
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be null or duplicated if inserts kept their source IDs."""
    tables = open_tables(spark, data_dir)
    return integrity.check_primary_keys(tables["catalog_change"], tables)


CHECK_PRIMARY_KEYS_SQL = f"""
WITH {terms.CATALOG_INSERTS_CTE},
pooled AS (
    SELECT 'lap' AS table_name, id_lap AS row_id, true AS is_stored FROM lap
    UNION ALL {_UNION.join(f"SELECT '{t}', {key}, true FROM {t}" for _, key, t in _LINKS)}
    UNION ALL {_UNION.join(f"SELECT '{t}', {key}, false FROM {_incoming_rows_sql(t)}" for _, key, t in _LINKS)})
SELECT table_name, row_id,
    count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_offered
FROM pooled GROUP BY ALL HAVING row_id IS NULL OR count(*) > 1"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that duplicate the unique key of a stored row or an earlier incoming row."""
    tables = open_tables(spark, data_dir)
    return integrity.check_unique(tables["lap_feed"], tables["catalog_change"], tables)


# The `holders` CTE lists every stored and incoming unique key value with its `first_seq`.
_KEYS = [(t, c, f"rtrim({c}, ' ')") for t, c in _UNIQUE] + [
    (
        "lap",
        "lap_key",
        "id_driver || ' ' || id_track || ' ' || id_car || ' ' || date_time",
    )
]
_KEY_VALUES = _UNION.join(
    f"SELECT '{table}' AS table_name, {seq} AS seq, '{key}' AS key_name, {key_expr} AS value FROM {source}"
    for table, key, key_expr in _KEYS
    for source, seq in [(_incoming_rows_sql(table), "seq"), (table, "NULL")]
)
_HOLDERS = f"""holders AS (
    SELECT *, first_value(seq) OVER queue AS first_seq, row_number() OVER queue AS place
    FROM ({_KEY_VALUES}) WHERE length(value) <= 255
    WINDOW queue AS (PARTITION BY key_name, value ORDER BY seq NULLS FIRST))"""
CHECK_UNIQUE_SQL = f"""{_OFFERS}, {_HOLDERS}
SELECT table_name, seq, key_name, first_seq FROM holders WHERE place > 1 AND seq IS NOT NULL"""


def audit_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored and incoming rows that violate each declared constraint."""
    tables = open_tables(spark, data_dir)
    return integrity.audit_database(
        tables["lap_feed"], tables["catalog_change"], tables
    )


_AUDITED = [
    *(
        (t, "positive", c, f"{c} <= 0 AND {c} BETWEEN {bounds}")
        for t, c, bounds in _POSITIVE
    ),
    *((t, "code", c, _invalid_code_sql(c, codes)) for t, c, codes in _CODES),
    *(
        (t, "reference", c, _foreign_key_violation_sql(c, parent))
        for t, c, parent in _LINKS
    ),
]
_BREAKERS = [
    *(
        (t, rule, c, f"{t} WHERE {cond}", f"{_incoming_rows_sql(t)} WHERE {cond}")
        for t, rule, c, cond in _AUDITED
    ),
    *(
        (
            t,
            "required",
            c,
            f"{t} WHERE {c} IS NULL",
            f"{_incoming_rows_sql(t)} WHERE {_raw_column_sql(t, c)} IS NULL",
        )
        for t, c in _REQUIRED
    ),
    *(
        (
            t,
            "unique",
            key,
            f"{duplicates_sql} AND seq IS NULL",
            f"{duplicates_sql} AND seq IS NOT NULL",
        )
        for t, key, _ in _KEYS
        for duplicates_sql in [f"holders WHERE key_name = '{key}' AND place > 1"]
    ),
]
AUDIT_DATABASE_SQL = f"{_OFFERS}, {_HOLDERS}" + _UNION.join(
    f""" SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{column}' AS column_name,
        (SELECT count(*) FROM {stored_sql}) AS n_stored, (SELECT count(*) FROM {incoming_sql}) AS n_offered"""
    for table, rule, column, stored_sql, incoming_sql in _BREAKERS
)


def blocked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreign key references that block deletion of each catalog row."""
    return integrity.count_blocking_references(open_tables(spark, data_dir))


BLOCKED_DELETES_SQL = _UNION.join(f"""SELECT '{parent}' AS table_name, {key} AS row_id,
        (SELECT count(*) FROM {child} c WHERE c.{key} = p.{key}) AS n_children,
        EXISTS (FROM {child} c WHERE c.{key} = p.{key}) AS blocked
    FROM {parent} p""" for child, key, parent in _LINKS if parent != "driver")


def orphan_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orphaned laps and track records of each deleted driver."""
    tables = open_tables(spark, data_dir)
    return stewarding.summarize_orphan_laps(tables["lap"], tables["driver"])


ORPHAN_LAPS_SQL = f"""
SELECT id_driver, count(*) AS n_laps, sum(laptime_ms)::BIGINT AS total_ms,
    min(date_time) AS first_lap_at, max(date_time) AS last_lap_at,
    count(DISTINCT id_track) FILTER ({terms.IS_CLEAN_LAP} AND laptime_ms = record_ms) AS n_records
FROM (SELECT *, min(if({terms.IS_CLEAN_LAP}, laptime_ms, NULL)) OVER (PARTITION BY id_track) AS record_ms
      FROM lap) ANTI JOIN driver USING (id_driver)
GROUP BY id_driver"""


def overlapping_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find laps that overlap another lap of the same driver by more than one second."""
    return stewarding.find_overlapping_laps(open_tables(spark, data_dir)["lap"])


OVERLAPPING_LAPS_SQL = """
WITH spans AS (
    SELECT id_lap, id_driver, epoch_us(date_time) - 1000 * laptime_ms AS began,
        epoch_us(date_time) AS ended
    FROM lap)
SELECT a.id_lap, a.id_driver, count(*) AS n_overlaps
FROM spans a JOIN spans b ON a.id_driver = b.id_driver AND a.id_lap <> b.id_lap
WHERE least(a.ended, b.ended) - greatest(a.began, b.began) > 1000000
GROUP BY ALL"""


def suspicious_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged outlier laps that are much faster than the median for their driver, track and car."""
    return stewarding.find_suspicious_laps(open_tables(spark, data_dir)["lap"])


SUSPICIOUS_LAPS_SQL = f"""
WITH centred AS (
    SELECT *, median(laptime_ms::DOUBLE) OVER alike AS median_ms FROM lap WHERE {terms.IS_CLEAN_LAP}
    WINDOW alike AS (PARTITION BY {terms.DRIVER_TRACK_CAR_KEY}) QUALIFY count(*) OVER alike >= 5)
SELECT id_lap, median_ms, mad_ms, (median_ms - laptime_ms) / mad_ms AS score
FROM (SELECT *, median(abs(laptime_ms - median_ms)) OVER (PARTITION BY {terms.DRIVER_TRACK_CAR_KEY}) AS mad_ms
      FROM centred)
WHERE mad_ms > 0 AND score > 6"""


def similar_driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate drivers: pairs whose normalized names have an edit distance of at most one."""
    return stewarding.find_similar_driver_names(open_tables(spark, data_dir)["driver"])


SIMILAR_DRIVER_NAMES_SQL = """
WITH named AS (
    SELECT id_driver AS id, trim(regexp_replace(lower(driver_name), ' +', ' ', 'g'), ' ') AS name
    FROM driver),
shortened AS (
    SELECT id, place, substr(name, 1, place - 1) || substr(name, place + 1) AS name
    FROM (SELECT *, unnest(range(1, length(name) + 1)) AS place FROM named))
SELECT least(x, y) AS id_driver, greatest(x, y) AS id_other, min(distance) AS distance
FROM (SELECT a.id AS x, b.id AS y, 0 AS distance FROM named a JOIN named b USING (name)
      UNION ALL SELECT a.id, b.id, 1 FROM named a JOIN shortened b USING (name)
      UNION ALL SELECT a.id, b.id, 1 FROM shortened a JOIN shortened b USING (name, place))
WHERE x <> y GROUP BY ALL"""
