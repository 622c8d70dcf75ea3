"""Basic insert and delete operations for the seven catalog tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import rules
from pitwall.operators.integrity import count_blocking_references, target_id_sql
from pitwall.operators.names import claim_names
from pitwall.operators.roster import ROW_KEY, exclude_removed_rows
from pitwall.plans.joins import union_by_name
from pitwall.plans.ordered import min_before, ordered_groups, running_sum
from pitwall.schema import CAR, CATALOG, CATALOG_CHANGES, DRIVER, NATIONALITY, Table
from pitwall.sources.database import Changes
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

CATALOG_LINKS = [link for table in CATALOG for link in table.links]

_NAMED_TABLES = [table for table in CATALOG if table.name_column]
_RESTRICT_DELETE_TABLES = [table for table in CATALOG if table is not DRIVER]


def insert_rows(
    changes: DataFrame, tables: Tables, high_water: Mapping[str, int]
) -> Changes:
    """Insert rows in `seq` order, assigning new ids. Foreign keys must reference stored rows.

    The report gives each insert's `outcome` (the first violated rule or 'accepted') and its `new_id`.
    """
    candidates = rules.with_parent_exists_flags(
        rules.parse_catalog_candidates(changes.distinct()), CATALOG_LINKS, tables
    )
    validated = materialize(
        rules.with_first_violation(candidates, rules.build_checks(CATALOG))
    )
    name_claims, new_high_water = claim_names(
        get_requested_names(validated), tables, high_water
    )
    evaluated = materialize(evaluate_inserts(validated, name_claims))
    return Changes(
        report=evaluated.selectExpr(
            "seq", "table_name AS entity", "outcome", "row_id AS new_id"
        ),
        append=get_inserted_rows(evaluated),
        high_water=new_high_water,
        receipts={CATALOG_CHANGES: evaluated},
        refused={CATALOG_CHANGES: rules.refused(evaluated)},
    )


def get_requested_names(validated: DataFrame) -> DataFrame:
    """Return the names requested by valid inserts, in the schema that `claim_names` expects."""
    name_cases = " ".join(
        f"WHEN '{table.name}' THEN {table.name_column}" for table in _NAMED_TABLES
    )
    return rules.filter_valid(validated).selectExpr(
        "table_name",
        "seq",
        f"CASE table_name {name_cases} END AS name",
        f"if(table_name = '{NATIONALITY.name}', flag_url, NULL) AS flag",
    )


def evaluate_inserts(validated: DataFrame, name_claims: DataFrame) -> DataFrame:
    """Add the uniqueness check result, the `outcome` and the new `row_id` to validated inserts."""
    name_cases = " ".join(
        f"WHEN '{table.name}' THEN '{table.name_column}'" for table in _NAMED_TABLES
    )
    # If a request fails but no existing row has its name, the conflict is on `flag_url`.
    conflict_col_expr = (
        f"if(row_id IS NULL, 'flag_url', CASE table_name {name_cases} END)"
    )
    result_cols = {
        "rule_name": F.expr(f"if(NOT added, '{rules.UNIQUE}', rule_name)"),
        "column_name": F.expr(f"if(NOT added, {conflict_col_expr}, column_name)"),
        "row_id": F.expr("if(added, row_id, NULL)"),
    }
    joined = validated.join(name_claims.select("seq", "row_id", "added"), "seq", "left")
    return rules.with_outcome(joined.withColumns(result_cols))


def get_inserted_rows(evaluated: DataFrame) -> dict[str, DataFrame]:
    """Return the rows added by accepted inserts, keyed by table name."""
    return {
        table.name: rules.filter_valid(evaluated)
        .filter(F.col("table_name") == table.name)
        .selectExpr(f"row_id AS {table.id}", *(field.name for field in table.fields))
        for table in CATALOG
    }


def delete_rows(changes: DataFrame, tables: Tables) -> Changes:
    """Delete non-driver rows in `seq` order, unless they are still referenced.

    Deletes don't cascade, but deleting a car removes its references to its engine and manufacturer. The report
    gives each request's `outcome` and the number of rows referencing its target at that point.
    """
    reference_counts = materialize(
        count_blocking_references(tables).selectExpr(
            *ROW_KEY, "n_children AS n_at_start"
        )
    )
    requests = materialize(
        parse_delete_requests(changes, _RESTRICT_DELETE_TABLES).join(
            reference_counts, ROW_KEY, "left"
        )
    )

    deleted_cars = (
        requests.filter(f"table_name = '{CAR.name}' AND n_at_start = 0")
        .groupBy(F.col("row_id").alias("id_car"))
        .agg(F.min("seq").alias("seq"))
    )
    stack_args = ", ".join(f"'{link.parent}', {link.name}" for link in CAR.links)
    released_references = deleted_cars.join(tables["car"], "id_car").selectExpr(
        "seq", f"stack(2, {stack_args}) AS (table_name, row_id)"
    )
    timeline = (
        ordered_groups(union_by_name([requests, released_references]), ROW_KEY, ["seq"])
        .add(n_released=running_sum(F.expr("if(sent IS NULL, 1, 0)")))
        .add(deleted_at=min_before(F.expr("if(n_at_start = n_released, seq, NULL)")))
    )
    n_children_expr = "if(deleted_at IS NULL, n_at_start - n_released, NULL)"
    outcome_expr = f"""CASE WHEN {n_children_expr} > 0 THEN '{rules.BLOCKED}'
        WHEN {n_children_expr} = 0 THEN '{rules.DELETED}' ELSE '{rules.MISSING}' END"""
    evaluated = materialize(
        timeline.rows.filter("sent IS NOT NULL").selectExpr(
            "seq",
            "sent",
            *ROW_KEY,
            f"{outcome_expr} AS outcome",
            f"coalesce({n_children_expr}, 0) AS n_children",
        )
    )
    deleted = evaluated.filter(F.col("outcome") == rules.DELETED)
    return Changes(
        report=evaluated.selectExpr(
            "seq", "table_name AS entity", "row_id", "outcome", "n_children"
        ),
        replace={
            table.name: exclude_removed_rows(tables[table.name], table, deleted)
            for table in _RESTRICT_DELETE_TABLES
        },
        receipts={CATALOG_CHANGES: evaluated},
        refused={CATALOG_CHANGES: get_delete_rejections(evaluated)},
    )


def parse_delete_requests(
    changes: DataFrame, target_tables: Iterable[Table]
) -> DataFrame:
    """Return one row per delete request, with the `table_name` and `row_id` of its target."""
    return (
        rules.filter_requests(changes, "delete", target_tables)
        .distinct()
        .selectExpr(
            "seq",
            "struct(*) AS sent",
            "entity AS table_name",
            f"{target_id_sql()} AS row_id",
        )
    )


def get_delete_rejections(evaluated: DataFrame) -> DataFrame:
    """Return blocked deletes as rejections, since applying them would violate referential integrity."""
    id_cases = " ".join(
        f"WHEN '{table.name}' THEN '{table.id}'" for table in _RESTRICT_DELETE_TABLES
    )
    return evaluated.filter(F.col("outcome") == rules.BLOCKED).selectExpr(
        "seq",
        "sent",
        "table_name",
        "'reference' AS rule_name",
        f"CASE table_name {id_cases} END AS column_name",
    )
