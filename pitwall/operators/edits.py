"""Update catalog rows in place: names, flags, track lengths, and a car's engine and specification.

An update is subject to every rule of its table, but only the columns that it assigns are validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.conversion import from_value_sql
from pitwall.operators import rules
from pitwall.operators.integrity import target_id_sql
from pitwall.operators.names import normalize_by_collation
from pitwall.operators.roster import ROW_KEY
from pitwall.plans.handover import find_rejected_requests
from pitwall.plans.joins import union_by_name
from pitwall.plans.ordered import forward_fill, ordered_groups
from pitwall.schema import (
    CAR,
    CATALOG_EDITS,
    DRIVER,
    MANUFACTURER,
    NATIONALITY,
    TEAM,
    TRACK,
    Field,
    Table,
)
from pitwall.sources.database import Changes, name_collation
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

UPDATED = "updated"

# Engines get new versions instead, and a driver's team and country change through a transfer.
_EDITABLE_TABLES = (TEAM, NATIONALITY, DRIVER, MANUFACTURER, TRACK, CAR)
_EDITABLE_FIELDS = [
    (t, field)
    for t in _EDITABLE_TABLES
    for field in t.fields
    if field not in DRIVER.links
]


def update_rows(edits: DataFrame, stored: Tables) -> Changes:
    """Apply edits in `seq` order. A failed edit changes nothing, and neither releases nor reserves a unique value.

    The report has each edit's `outcome` and the target row's values after the edit. Only tables with at least
    one updated row are rewritten.
    """
    validated = materialize(_validate_edits(edits, stored))
    unique_values = _get_requested_unique_values(validated), _get_stored_unique_values(
        stored
    )
    conflicts = find_rejected_requests(
        *normalize_by_collation(unique_values, ["value"], name_collation(stored))
    )
    conflict_columns = conflicts.selectExpr("seq", "split(slot, ' ')[0] AS taken")
    outcomes = validated.join(conflict_columns, "seq", "left").withColumns(
        {
            "outcome": F.expr(f"if(taken IS NULL, outcome, '{rules.UNIQUE}')"),
            "rule_name": F.expr(f"if(taken IS NULL, rule_name, '{rules.UNIQUE}')"),
            "column_name": F.coalesce("taken", "column_name"),
        }
    )
    history = materialize(_with_post_edit_values(materialize(outcomes.drop("taken"))))

    updates = history.filter(F.col("outcome") == UPDATED)
    updated_tables = {
        name for (name,) in updates.select("table_name").distinct().collect()
    }
    name_columns = [table.name_column for table in _EDITABLE_TABLES]
    other_columns = [
        field.name for _, field in _EDITABLE_FIELDS if field.name not in name_columns
    ]
    row_name = f"coalesce({', '.join(name_columns)}) AS row_name"
    return Changes(
        report=history.selectExpr(
            "seq", "table_name AS entity", "row_id", "outcome", row_name, *other_columns
        ),
        replace={
            t.name: _apply_updates(stored[t.name], t, updates)
            for t in _EDITABLE_TABLES
            if t.name in updated_tables
        },
        receipts={CATALOG_EDITS: history},
        refused={CATALOG_EDITS: rules.refused(history)},
    )


def _sets(table: Table, field: Field) -> str:
    return f"(entity = '{table.name}' AND array_contains(assigned, '{field.name}')) IS TRUE"


def _validate_edits(edits: DataFrame, stored: Tables) -> DataFrame:
    """Deduplicate edits and validate them against every rule except uniqueness.

    Adds the target row (`stored`), flags for the assigned columns (`sets`) and the `outcome`.
    """
    candidates = edits.filter(
        F.col("entity").isin([table.name for table in _EDITABLE_TABLES])
    ).distinct()
    candidates = candidates.selectExpr(
        "seq",
        "entity AS table_name",
        f"{target_id_sql()} AS row_id",
        "struct(*) AS sent",
        f"struct({', '.join(f'{_sets(t, field)} AS {field.name}' for t, field in _EDITABLE_FIELDS)}) AS sets",
        *(
            f"{from_value_sql(field, field.name)} AS {field.name}"
            for _, field in _EDITABLE_FIELDS
        ),
    )
    assigned_checks = [
        rules.Check(
            c.table,
            c.rule,
            c.field,
            f"stored IS NOT NULL AND sets.{c.field.name} AND {c.broken}",
        )
        for c in rules.build_checks(_EDITABLE_TABLES)
        if (c.table, c.field) in _EDITABLE_FIELDS
    ]
    targets = union_by_name(
        stored[t.name].selectExpr(
            f"'{t.name}' AS table_name", f"{t.id} AS row_id", *_get_editable_columns(t)
        )
        for t in _EDITABLE_TABLES
    )
    targets = targets.select(
        *ROW_KEY,
        F.struct(*(field.name for _, field in _EDITABLE_FIELDS)).alias("stored"),
    )
    joined = rules.with_parent_exists_flags(
        candidates.join(targets, ROW_KEY, "left"), CAR.links, stored
    )
    outcome = f"""CASE WHEN stored IS NULL THEN '{rules.MISSING}'
        WHEN NOT ({" OR ".join(f"sets.{field.name}" for _, field in _EDITABLE_FIELDS)}) THEN '{rules.IGNORED}'
        ELSE coalesce(rule_name, '{UPDATED}') END"""
    return rules.with_first_violation(joined, assigned_checks).withColumn(
        "outcome", F.expr(outcome)
    )


def _get_editable_columns(table: Table) -> list[str]:
    return [field.name for owner, field in _EDITABLE_FIELDS if owner is table]


def _encode_slots_and_values(df: DataFrame, *columns: str) -> DataFrame:
    """Encode each row as a `slot` such as `flag_url 7` and a `value` such as `flag_url:it.svg`."""
    slot = "concat(key, ' ', row_id) AS slot"
    value = "concat(key, ':', rtrim(text)) AS value"
    return df.selectExpr(*columns, slot, value)


def _get_requested_unique_values(validated: DataFrame) -> DataFrame:
    keys = [
        f"'{key}', if(sets.{key}, {key}, NULL)"
        for table in _EDITABLE_TABLES
        for key in table.unique
    ]
    stack_sql = f"stack({len(keys)}, {', '.join(keys)}) AS (key, text)"
    requested = validated.filter(F.col("outcome") == UPDATED).selectExpr(
        "seq", "row_id", stack_sql
    )
    return _encode_slots_and_values(requested.filter("text IS NOT NULL"), "seq")


def _get_stored_unique_values(stored: Tables) -> DataFrame:
    return _encode_slots_and_values(
        union_by_name(
            stored[table.name].selectExpr(
                f"{table.id} AS row_id", f"'{key}' AS key", f"{key} AS text"
            )
            for table in _EDITABLE_TABLES
            for key in table.unique
        )
    )


def _with_post_edit_values(outcomes: DataFrame) -> DataFrame:
    """Set each column to the target's value after the edit: its latest update, or else the stored value."""
    columns = [field.name for _, field in _EDITABLE_FIELDS]
    # Every editable column is required, so an update never sets one to null.
    latest_values = {
        f"set_{c}": forward_fill(
            F.expr(f"if(outcome = '{UPDATED}' AND sets.{c}, {c}, NULL)")
        )
        for c in columns
    }
    history = ordered_groups(outcomes, ROW_KEY, ["seq"]).add(**latest_values).rows
    post_edit = history.withColumns(
        {name: F.coalesce(f"set_{name}", f"stored.{name}") for name in columns}
    )
    return post_edit.drop("sets", "stored", *latest_values)


def _apply_updates(df: DataFrame, table: Table, updates: DataFrame) -> DataFrame:
    updates_by_id = updates.filter(F.col("table_name") == table.name).groupBy(
        F.col("row_id").alias(table.id)
    )
    latest = updates_by_id.agg(
        F.max_by(F.struct(*_get_editable_columns(table)), "seq").alias("last")
    )
    values = {
        name: F.coalesce(f"last.{name}", name) for name in _get_editable_columns(table)
    }
    return df.join(latest, table.id, "left").withColumns(values)
