"""Validate rows against row-level rules.

Rows submitted for storage are *candidates*. A candidate has `seq`, `table_name`, the struct `sent`
holding the raw request, and each value converted to its stored column name and type.
A value that fails conversion is null in its converted column but non-null in `sent`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.conversion import from_text_sql, from_value_sql
from pitwall.plans.joins import broadcast_if_small
from pitwall.plans.sizes import is_small
from pitwall.schema import CATALOG, LAP, Field, Table
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

# Listed in evaluation order. The unique rule compares rows with each other and runs after these.
ROW_RULES = ("type", "required", "positive", "code", "reference")
UNIQUE = "unique"

# Outcomes other than a rule violation: first for inserts and updates, then for deletes.
ACCEPTED = "accepted"
NO_MATCH = "no_match"
IGNORED = "ignored"
DELETED = "deleted"
BLOCKED = "blocked"
MISSING = "missing"


@dataclass(frozen=True)
class Check:
    """A rule applied to one column. `broken` is a SQL predicate matching the candidates that violate it."""

    table: Table
    rule: str
    field: Field
    broken: str


def build_checks(
    tables: Iterable[Table], rules: Sequence[str] = ROW_RULES
) -> list[Check]:
    """Build the checks declared for the given tables, ordered by rule and then by column."""
    fields = [(table, field) for table in tables for field in table.fields]
    return [
        Check(table, rule, field, f"table_name = '{table.name}' AND {condition}")
        for rule in rules
        for table, field in fields
        if (condition := _violation_sql(rule, field))
    ]


def _violation_sql(rule: str, field: Field) -> str | None:
    value_col = field.name
    raw_col = f"sent.{field.sent_as}"
    match rule:
        case "type" if not field.parent:
            return f"{raw_col} IS NOT NULL AND {value_col} IS NULL"
        case "required" if field.required:
            return f"{raw_col} IS NULL"
        case "positive" if field.positive:
            return f"{value_col} <= 0"
        case "code" if field.codes:
            return f"{value_col} NOT IN {field.codes}"
        case "reference" if field.parent:
            return (
                f"{value_col} IS NOT NULL AND {parent_exists_column(field)} IS NOT TRUE"
            )
    return None


def parent_exists_column(link: Field) -> str:
    """Return the name of the column that flags whether a foreign key's parent row exists."""
    return f"{link.name}_found"


def filter_requests(
    changes: DataFrame, verb: str, tables: Iterable[Table]
) -> DataFrame:
    """Filter catalog changes to those that apply `verb` to any of the given tables."""
    table_names = ", ".join(f"'{table.name}'" for table in tables)
    return changes.filter(f"verb = '{verb}' AND entity IN ({table_names})")


def parse_lap_candidates(feed: DataFrame) -> DataFrame:
    """Parse the text rows of the lap feed into candidates."""
    return _build_candidates(feed, f"'{LAP.name}'", LAP.fields, from_text_sql)


def parse_catalog_candidates(changes: DataFrame) -> DataFrame:
    """Parse catalog inserts into candidates. All seven tables share one pass over the change log."""
    fields = [field for table in CATALOG for field in table.fields]
    return _build_candidates(
        filter_requests(changes, "insert", CATALOG), "entity", fields, from_value_sql
    )


def stored_rows_to_candidates(table: Table, df: DataFrame) -> DataFrame:
    """Convert stored rows to candidates, so that the same checks can audit them."""
    requests = df.selectExpr(
        f"{table.id} AS seq", *(f"{f.name} AS {f.sent_as}" for f in table.fields)
    )
    return _build_candidates(requests, f"'{table.name}'", table.fields, from_value_sql)


def _build_candidates(
    requests: DataFrame,
    table_name_sql: str,
    fields: Iterable[Field],
    convert: Callable[[Field, str], str],
) -> DataFrame:
    converted = [f"{convert(field, field.sent_as)} AS {field.name}" for field in fields]
    return requests.selectExpr(
        "seq", f"{table_name_sql} AS table_name", "struct(*) AS sent", *converted
    )


def with_parent_exists_flags(
    df: DataFrame, links: Iterable[Field], stored: Tables
) -> DataFrame:
    """Add the `parent_exists_column` flag for each foreign key.

    A small parent table is broadcast. For a large one, only the distinct ids are looked up and the few
    missing ones are joined back, which avoids a shuffle skewed by a frequently referenced driver or car.
    """
    flagged = df
    for link in links:
        parent_ids = stored[link.parent].select(link.name)
        exists_col = parent_exists_column(link)
        if is_small(parent_ids):
            flagged = flagged.join(
                F.broadcast(parent_ids.withColumn(exists_col, F.lit(True))),
                link.name,
                "left",
            )
        else:
            missing_ids = materialize(
                df.select(link.name).distinct().join(parent_ids, link.name, "left_anti")
            )
            flagged = flagged.join(
                broadcast_if_small(missing_ids).withColumn(exists_col, F.lit(False)),
                link.name,
                "left",
            )
            flagged = flagged.fillna(True, [exists_col])
    return flagged


def with_first_violation(candidates: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the `rule_name` and `column_name` of each candidate's first failed check, or nulls if all pass."""
    cases = " ".join(
        f"WHEN {check.broken} THEN ('{check.rule}' AS rule_name, '{check.field.sent_as}' AS column_name)"
        for check in checks
    )
    exists_cols = [
        parent_exists_column(check.field)
        for check in checks
        if check.rule == "reference"
    ]
    validated = candidates.selectExpr("*", f"CASE {cases} END AS fault")
    return validated.select("*", "fault.*").drop("fault", *exists_cols)


def find_violations(candidates: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per candidate and failed check, with the converted value cast to a string."""
    violations_sql = ", ".join(
        f"""if({check.broken}, struct('{check.rule}' AS rule_name,
            '{check.field.sent_as}' AS column_name, '{check.field.name}' AS stored_name,
            CAST({check.field.name} AS STRING) AS value), NULL)""" for check in checks
    )
    check_results = candidates.selectExpr(
        "table_name", "seq", f"explode(array({violations_sql})) AS fault"
    )
    return check_results.filter("fault IS NOT NULL").select(
        "table_name", "seq", "fault.*"
    )


def refused(judged: DataFrame) -> DataFrame:
    return judged.filter("rule_name IS NOT NULL")


def filter_valid(judged: DataFrame) -> DataFrame:
    return judged.filter("rule_name IS NULL")


def with_outcome(judged: DataFrame) -> DataFrame:
    """Add `outcome`: the name of the violated rule, or 'accepted' if there is none."""
    return judged.withColumn("outcome", F.expr(f"coalesce(rule_name, '{ACCEPTED}')"))
