"""Data quality reports that identify rule violations in candidate and stored rows.

Each report evaluates a rule independently of any other violations in a row. Redelivered records are
deduplicated in the small result sets rather than in the large input logs. Names are compared as in
the write jobs: using the database's collation, if it has one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import rules
from pitwall.operators.names import normalize_by_collation
from pitwall.plans.joins import prefilter_by_keys, union_by_name
from pitwall.schema import CATALOG, DRIVER, LAP, LAP_KEY, TABLES, Table
from pitwall.sources.database import name_collation
from pitwall.sources.scratch import materialize, materialize_all
from pitwall.sources.tables import Tables

# Candidate DataFrames, each paired with the tables it may contain rows for.
_CandidateSets = Sequence[tuple[DataFrame, Sequence[Table]]]

_RULE_KEY = ["table_name", "rule_name", "column_name"]
_NAME_KEY = ["table_name", "key_name", "value"]
_LAP_KEY = ["table_name", "key_name", *LAP_KEY]


def conform_types(feed: DataFrame) -> DataFrame:
    """Cast the feed's strings to the lap schema, listing columns that fail the type check in `bad_columns`."""
    type_checks = rules.build_checks([LAP], ["type"])
    sorted_checks = sorted(type_checks, key=lambda check: check.field.sent_as)
    bad_columns_sql = ", ".join(
        f"if({check.broken}, '{check.field.sent_as}', NULL)" for check in sorted_checks
    )
    return rules.parse_lap_candidates(feed.distinct()).selectExpr(
        "seq",
        *(check.field.name for check in type_checks),
        f"concat_ws(',', {bad_columns_sql}) AS bad_columns",
    )


def check_widths(changes: DataFrame) -> DataFrame:
    """Report inserted strings that are too long ('width') and numbers that are too large ('range')."""
    type_checks = rules.build_checks(CATALOG, ["type"])
    text_columns = tuple(check.field.name for check in type_checks if check.field.width)
    problem_sql = f"if(column_name IN {text_columns}, 'width', 'range') AS problem"
    violations = rules.find_violations(
        rules.parse_catalog_candidates(changes), type_checks
    )
    return violations.selectExpr(
        "seq", "column_name", "table_name AS entity", problem_sql
    ).distinct()


def check_required(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Report nulls in required columns. Empty or malformed strings do not count as null."""
    return _find_candidate_violations(feed, changes, "required", "column_name")


def check_positive(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Report non-positive lengths, power, displacement, weight and aid settings."""
    bad_value_sql = "CAST(value AS DECIMAL(14, 3)) AS bad_value"
    return _find_candidate_violations(
        feed, changes, "positive", "column_name", bad_value_sql
    )


def check_codes(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Report drivetrains and lap statuses that are not among the allowed values."""
    return _find_candidate_violations(feed, changes, "code", "value AS bad_code")


def check_references(feed: DataFrame, changes: DataFrame, stored: Tables) -> DataFrame:
    """Report foreign keys in candidate rows that have no stored parent. Null foreign keys pass.

    Only distinct ids are looked up, which avoids a skewed shuffle of laps by track or car.
    """
    foreign_keys = _unpivot_foreign_keys(_build_candidate_sets(feed, changes))
    join_keys = ["parent", "row_id"]
    missing_ids = materialize(
        _find_dangling_references(foreign_keys.select(*join_keys).distinct(), stored)
    )
    violations = prefilter_by_keys(foreign_keys, missing_ids, join_keys).join(
        missing_ids, join_keys
    )
    return violations.selectExpr(
        "table_name", "seq", "column_name", "row_id AS missing_id"
    ).distinct()


def check_primary_keys(changes: DataFrame, stored: Tables) -> DataFrame:
    """Report primary keys that would be null or duplicated if inserts kept their sender-supplied ids."""
    inserts = rules.filter_requests(changes, "insert", CATALOG)
    candidate_ids = inserts.selectExpr(
        "seq", "entity AS table_name", f"{target_id_sql()} AS row_id"
    )
    return (
        union_by_name(
            [get_stored_ids(stored, TABLES.values()), candidate_ids.distinct()]
        )
        .groupBy("table_name", "row_id")
        .agg(
            F.expr("count_if(seq IS NULL) AS n_stored"),
            F.count("seq").alias("n_offered"),
        )
        .filter("row_id IS NULL OR n_stored + n_offered > 1")
    )


def check_unique(feed: DataFrame, changes: DataFrame, stored: Tables) -> DataFrame:
    """Report candidates whose unique key is already stored (null `first_seq`) or first appeared at `first_seq`."""
    lap_keys = materialize(_get_lap_keys(rules.parse_lap_candidates(feed)))
    stored_lap_keys = _get_lap_keys(
        rules.stored_rows_to_candidates(
            LAP, prefilter_by_keys(stored["lap"], lap_keys, LAP_KEY)
        )
    )
    stored_name_keys, name_keys = _get_normalized_name_keys(
        stored, rules.parse_catalog_candidates(changes)
    )
    return union_by_name(
        [
            _find_duplicates(lap_keys, stored_lap_keys, _LAP_KEY),
            _find_duplicates(name_keys, stored_name_keys, _NAME_KEY),
        ]
    ).distinct()


def count_blocking_references(stored: Tables) -> DataFrame:
    """Count the child rows that block deleting each catalog row. Drivers are excluded, as laps never block them."""
    parent_tables = [table for table in CATALOG if table is not DRIVER]
    child_references = [
        stored[table.name].selectExpr(
            f"'{fk.parent}' AS table_name", f"{fk.name} AS row_id"
        )
        for table in TABLES.values()
        for fk in table.links
        if fk.parent != DRIVER.name
    ]
    counts = union_by_name(child_references).groupBy("table_name", "row_id").count()
    return (
        get_stored_ids(stored, parent_tables)
        .join(counts, ["table_name", "row_id"], "left")
        .selectExpr("table_name", "row_id", "coalesce(count, 0) AS n_children")
        .withColumn("blocked", F.expr("n_children > 0"))
    )


def audit_database(feed: DataFrame, changes: DataFrame, stored: Tables) -> DataFrame:
    """Count the stored and candidate rows that violate each declared rule."""
    feed = feed.distinct()
    changes = changes.distinct()
    laps, catalog = materialize_all(
        rules.parse_lap_candidates(feed), rules.parse_catalog_candidates(changes)
    )
    candidate_sets = [(laps, [LAP]), (catalog, CATALOG)]
    stored_sets = [
        (rules.stored_rows_to_candidates(table, stored[table.name]), [table])
        for table in TABLES.values()
    ]

    invalid_counts = _count_by_key(
        _find_invalid_values(stored_sets),
        _find_invalid_values(candidate_sets),
        _RULE_KEY,
    )
    reference_counts = _count_by_key(
        _unpivot_foreign_keys(stored_sets),
        _unpivot_foreign_keys(candidate_sets),
        ["table_name", "column_name", "parent", "row_id"],
    )
    name_key_counts = _count_by_key(
        *_get_normalized_name_keys(stored, catalog), _NAME_KEY
    )
    lap_key_counts = _count_by_key(
        _get_lap_keys(rules.stored_rows_to_candidates(LAP, stored["lap"])),
        _get_lap_keys(laps),
        _LAP_KEY,
    )
    violation_counts = [
        _declared_rules(feed.sparkSession),
        invalid_counts,
        _find_dangling_references(reference_counts, stored).withColumn(
            "rule_name", F.lit("reference")
        ),
        _get_excess_duplicates(name_key_counts),
        _get_excess_duplicates(lap_key_counts),
    ]
    return (
        union_by_name(violation_counts)
        .groupBy(*_RULE_KEY)
        .agg(*(F.sum(c).alias(c) for c in ("n_stored", "n_offered")))
    )


def target_id_sql() -> str:
    """Return a SQL expression that selects the id column of a catalog change's target table."""
    return (
        f"CASE entity {' '.join(f'WHEN {t.name!r} THEN {t.id}' for t in CATALOG)} END"
    )


def get_stored_ids(stored: Tables, tables: Iterable[Table]) -> DataFrame:
    """Return `table_name` and `row_id` for every row in the given tables."""
    return union_by_name(
        stored[t.name].selectExpr(f"'{t.name}' AS table_name", f"{t.id} AS row_id")
        for t in tables
    )


def _build_candidate_sets(feed: DataFrame, changes: DataFrame) -> _CandidateSets:
    return [
        (rules.parse_lap_candidates(feed), [LAP]),
        (rules.parse_catalog_candidates(changes), CATALOG),
    ]


def _find_candidate_violations(
    feed: DataFrame, changes: DataFrame, rule: str, *detail_exprs: str
) -> DataFrame:
    violations = union_by_name(
        rules.find_violations(candidates, rules.build_checks(tables, [rule]))
        for candidates, tables in _build_candidate_sets(feed, changes)
    )
    return violations.selectExpr("table_name", "seq", *detail_exprs).distinct()


def _find_invalid_values(candidate_sets: _CandidateSets) -> DataFrame:
    """Find missing values, non-positive values and unknown codes, reported by stored column name."""
    violations = union_by_name(
        rules.find_violations(
            candidates, rules.build_checks(tables, ["required", "positive", "code"])
        )
        for candidates, tables in candidate_sets
    )
    return violations.withColumn("column_name", F.col("stored_name"))


def _count_by_key(
    stored: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count stored and candidate rows per key as `n_stored` and `n_offered`."""
    combined = stored.selectExpr(*keys, "true AS is_stored").union(
        candidates.selectExpr(*keys, "false")
    )
    return combined.groupBy(*keys).agg(
        F.expr("count_if(is_stored) AS n_stored"),
        F.expr("count_if(NOT is_stored) AS n_offered"),
    )


def _get_excess_duplicates(key_counts: DataFrame) -> DataFrame:
    """Count uniqueness violations, treating one row per key as valid and preferring a stored row."""
    return key_counts.selectExpr(
        "table_name",
        f"'{rules.UNIQUE}' AS rule_name",
        "key_name AS column_name",
        "greatest(n_stored - 1, 0) AS n_stored",
        "n_offered - if(n_stored = 0, 1, 0) AS n_offered",
    )


def _declared_rules(spark: SparkSession) -> DataFrame:
    """Return a zero-count row per rule so that the audit includes rules with no violations."""
    audited_rules = [rule for rule in rules.ROW_RULES if rule != "type"]
    rule_keys = [
        (c.table.name, c.rule, c.field.name)
        for c in rules.build_checks(TABLES.values(), audited_rules)
    ]
    rule_keys += [
        (t.name, rules.UNIQUE, key) for t in TABLES.values() for key in t.unique
    ]
    return spark.sql(
        f"""SELECT *, 0L AS n_stored, 0L AS n_offered
        FROM VALUES {", ".join(map(str, rule_keys))} AS declared(table_name, rule_name, column_name)"""
    )


def _unpivot_foreign_keys(candidate_sets: _CandidateSets) -> DataFrame:
    """Return one row per candidate and non-null foreign key: `column_name`, `parent` table and `row_id`."""
    unpivoted_dfs = []
    for candidates, tables in candidate_sets:
        stack_args = [
            f"'{fk.name}', '{fk.parent}', if(table_name = '{table.name}', {fk.name}, NULL)"
            for table in tables
            for fk in table.links
        ]
        if stack_args:
            stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, parent, row_id)"
            unpivoted_dfs.append(candidates.selectExpr("table_name", "seq", stack_sql))
    return union_by_name(unpivoted_dfs).filter("row_id IS NOT NULL")


def _find_dangling_references(foreign_keys: DataFrame, stored: Tables) -> DataFrame:
    parent_ids = get_stored_ids(stored, CATALOG).withColumnRenamed(
        "table_name", "parent"
    )
    return foreign_keys.join(parent_ids, ["parent", "row_id"], "left_anti")


def _get_lap_keys(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(
        "table_name", "seq", "'lap_key' AS key_name", *LAP_KEY
    ).dropna()


def _get_name_keys(candidates: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Unpivot each candidate's unique text columns into `key_name` and `value` rows."""
    stack_args = [
        f"'{key}', if(table_name = '{t.name}', {key}, NULL)"
        for t in tables
        for key in t.unique
    ]
    stack_sql = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key_name, value)"
    )
    return candidates.selectExpr("table_name", "seq", stack_sql).filter(
        "value IS NOT NULL"
    )


def _get_normalized_name_keys(stored: Tables, candidates: DataFrame) -> list[DataFrame]:
    """Return `_get_name_keys` for stored and candidate rows, normalized by the database's collation."""
    stored_keys = union_by_name(
        _get_name_keys(rules.stored_rows_to_candidates(t, stored[t.name]), [t])
        for t in CATALOG
        if t.unique
    )
    return normalize_by_collation(
        [stored_keys, _get_name_keys(candidates, CATALOG)],
        ["value"],
        name_collation(stored),
    )


def _find_duplicates(
    candidates: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    combined = union_by_name([candidates, stored.drop("seq")])
    first_seq = F.expr("if(count(seq) = count(*), min(seq), NULL) AS first_seq")
    duplicate_keys = (
        combined.groupBy(*keys).agg(first_seq, F.count("*").alias("n")).filter("n > 1")
    )
    duplicates = candidates.join(materialize(duplicate_keys), keys).filter(
        "seq IS DISTINCT FROM first_seq"
    )
    return duplicates.select("table_name", "seq", "key_name", "first_seq")
