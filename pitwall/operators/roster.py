"""Register, transfer and remove drivers, and maintain their teams and countries.

A registration has three independent steps: insert the country if it is new, insert the team if
it is new, and insert the driver. A failed step neither blocks nor rolls back the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import rules
from pitwall.operators.names import claim_names, get_named_rows, normalize_by_collation
from pitwall.plans.joins import prefilter_by_keys, union_by_name
from pitwall.schema import CATALOG_CHANGES, DRIVER, NATIONALITY, TEAM, TEXT_WIDTH, Table
from pitwall.sources.database import Changes, name_collation
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

ROSTER_TABLES = (TEAM, NATIONALITY, DRIVER)
ROW_KEY = ["table_name", "row_id"]

_REGISTRATION_ARGUMENTS = ("driver_name", "country_name", "team_name", "flag_url")
_DRIVER_VIOLATION_SQL = f"""CASE WHEN too_long IS NOT NULL THEN 'type' WHEN driver_name IS NULL THEN 'required'
    WHEN id_driver IS NULL THEN '{rules.UNIQUE}' END"""
_PARENT_IDS_SQL = (
    "stack(2, 'team', id_team, 'nationality', id_nationality) AS (table_name, row_id)"
)


def register_drivers(
    changes: DataFrame, stored: Tables, high_water: Mapping[str, int]
) -> Changes:
    """Apply registrations in `seq` order. The report contains the resolved ids for each one."""
    requests = registrations(changes)
    claim_results, new_high_water = claim_names(
        build_registration_steps(requests), stored, high_water
    )
    results = with_registration_results(requests, claim_results)
    return Changes(
        report=results.select(
            "seq",
            "id_driver",
            "id_team",
            "id_nationality",
            "team_added",
            "country_added",
        ),
        append=get_registered_rows(results),
        high_water=new_high_water,
        receipts={CATALOG_CHANGES: build_registration_receipts(results)},
        refused={CATALOG_CHANGES: get_failed_steps(results)},
    )


def remove_drivers(changes: DataFrame, stored: Tables) -> Changes:
    """Remove drivers and any team or country that they leave empty. Their laps are retained.

    The report has one row per removed row.
    """
    requests = _parse_removal_requests(changes)
    removed_drivers = _get_removed_drivers(requests, stored)
    removed = materialize(
        union_by_name([removed_drivers, find_emptied_parents(removed_drivers, stored)])
    )
    names = union_by_name(
        stored[t.name].selectExpr(
            f"'{t.name}' AS table_name",
            f"{t.id} AS row_id",
            f"{t.name_column} AS row_name",
        )
        for t in ROSTER_TABLES
    )
    laps = prefilter_by_keys(
        stored["lap"].selectExpr("id_driver AS row_id"), removed_drivers, ["row_id"]
    )
    lap_counts = laps.groupBy(F.lit(DRIVER.name).alias("table_name"), "row_id").count()
    lap_count_sql = (
        f"if(table_name = '{DRIVER.name}', coalesce(count, 0), NULL) AS n_laps_kept"
    )
    report = removed.join(names, ROW_KEY).join(lap_counts, ROW_KEY, "left")
    return Changes(
        report=report.selectExpr(*ROW_KEY, "row_name", lap_count_sql),
        replace={
            table.name: exclude_removed_rows(stored[table.name], table, removed)
            for table in ROSTER_TABLES
        },
        receipts={CATALOG_CHANGES: _build_removal_receipts(requests, removed_drivers)},
    )


def replay_roster(
    changes: DataFrame, stored: Tables, high_water: Mapping[str, int]
) -> Changes:
    """Apply registrations and removals of stored drivers together, in `seq` order.

    No iteration is needed. Whether a driver is inserted depends only on when names were freed. A stored
    team or country is removed with its last stored driver unless a new one has joined by then. Those
    removals in turn determine which teams and countries are new. The report is the final roster.
    """
    registration_requests = materialize(registrations(changes))
    removal_requests = _parse_removal_requests(changes)
    name_dfs = build_registration_steps(registration_requests), get_named_rows(
        stored, ROSTER_TABLES
    )
    steps, stored_names = normalize_by_collation(
        name_dfs, ["name", "flag"], name_collation(stored)
    )
    is_driver = F.col("table_name") == DRIVER.name

    removed_drivers = _get_removed_drivers(removal_requests, stored)
    drivers, driver_high_water = claim_names(
        steps.filter(is_driver),
        stored,
        {DRIVER.name: high_water[DRIVER.name]},
        removed_drivers.join(stored_names, ROW_KEY),
    )
    new_memberships = steps.filter(~is_driver).join(
        drivers.filter("added"), "seq", "left_semi"
    )
    first_memberships = new_memberships.groupBy("table_name", "name").agg(
        F.min("seq").alias("joined_at")
    )
    removed_parents = materialize(
        find_emptied_parents(removed_drivers, stored)
        .join(stored_names, ROW_KEY)
        .join(first_memberships, ["table_name", "name"], "left")
        .filter("joined_at IS NULL OR joined_at > seq")
    )
    parent_high_water = {
        table.name: high_water[table.name] for table in (TEAM, NATIONALITY)
    }
    parents, parent_high_water = claim_names(
        steps.filter(~is_driver), stored, parent_high_water, removed_parents
    )

    results = with_registration_results(registration_requests, drivers.union(parents))
    added = get_registered_rows(results)
    removed = union_by_name([removed_drivers, removed_parents])
    final_tables = {
        t.name: exclude_removed_rows(stored[t.name], t, removed).union(added[t.name])
        for t in ROSTER_TABLES
    }
    link_columns = {DRIVER.name: ["id_team", "id_nationality"]}
    report = union_by_name(
        final_tables[t.name].selectExpr(
            f"'{t.name}' AS table_name",
            f"{t.id} AS row_id",
            f"rtrim({t.name_column}) AS row_name",
            *link_columns.get(t.name, []),
        )
        for t in ROSTER_TABLES
    )
    receipts = union_by_name(
        [
            build_registration_receipts(results),
            _build_removal_receipts(removal_requests, removed_drivers),
        ]
    )
    return Changes(
        report,
        replace=final_tables,
        high_water=driver_high_water | parent_high_water,
        receipts={CATALOG_CHANGES: receipts},
        refused={CATALOG_CHANGES: get_failed_steps(results)},
    )


def find_reregistered_drivers(changes: DataFrame, stored: Tables) -> DataFrame:
    """Find stored drivers who are removed and then register again under the same name.

    They get a new id, which would orphan the `n_laps` laps recorded under their old one.
    """
    removed_drivers = _get_removed_drivers(
        _parse_removal_requests(changes), stored
    ).join(get_named_rows(stored, [DRIVER]), ROW_KEY)
    removed_drivers = removed_drivers.selectExpr(
        "row_id AS id_driver", "name AS driver_name", "seq AS removed_seq"
    )
    reregistered = materialize(
        registrations(changes)
        .filter("too_long IS NULL")
        .join(removed_drivers, "driver_name")
        .filter("seq > removed_seq")
        .withColumnRenamed("seq", "returned_seq")
        .groupBy("id_driver")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("driver_name", "removed_seq", "returned_seq")
            )
        )
    )
    lap_counts = (
        prefilter_by_keys(stored["lap"], reregistered, ["id_driver"])
        .groupBy("id_driver")
        .count()
    )
    return reregistered.join(lap_counts, "id_driver", "left").selectExpr(
        *reregistered.columns, "ifnull(count, 0) AS n_laps"
    )


def update_drivers(changes: DataFrame, stored: Tables) -> Changes:
    """Merge transfers into the driver table. A transfer that references an unknown parent is rejected entirely.

    The report contains every driver's final foreign keys and number of successful updates.
    """
    validated = validate_transfers(changes, stored)
    merged = apply_transfers(stored["driver"], validated)
    return Changes(
        report=merged.select("id_driver", "id_team", "id_nationality", "n_updates"),
        replace={DRIVER.name: merged},
        receipts={CATALOG_CHANGES: validated},
        refused={CATALOG_CHANGES: rules.refused(validated)},
    )


def registrations(changes: DataFrame) -> DataFrame:
    """Return one row per registration. `too_long` names an overlong argument that invalidates the whole request."""
    cases = " ".join(
        f"WHEN length(rtrim({a})) > {TEXT_WIDTH} THEN '{a}'"
        for a in _REGISTRATION_ARGUMENTS
    )
    return (
        rules.filter_requests(changes, "register", [DRIVER])
        .distinct()
        .selectExpr(
            "seq",
            "struct(*) AS sent",
            f"CASE {cases} END AS too_long",
            *(
                f"rtrim({argument}) AS {argument}"
                for argument in _REGISTRATION_ARGUMENTS
            ),
        )
    )


def build_registration_steps(requests: DataFrame) -> DataFrame:
    """Unpivot registrations into name claims, in the schema that `claim_names` expects."""
    steps_sql = """stack(3,
        'nationality', country_name, flag_url,
        'team', team_name, NULL,
        'driver', driver_name, NULL) AS (table_name, name, flag)"""
    return (
        requests.filter("too_long IS NULL")
        .selectExpr("seq", steps_sql)
        .filter("name IS NOT NULL")
    )


def with_registration_results(
    requests: DataFrame, claim_results: DataFrame
) -> DataFrame:
    """Join each registration to the results of its steps."""
    step_results = claim_results.groupBy("seq").agg(
        F.expr(
            "max(row_id) FILTER (WHERE table_name = 'driver' AND added) AS id_driver"
        ),
        F.expr("max(row_id) FILTER (WHERE table_name = 'team') AS id_team"),
        F.expr(
            "max(row_id) FILTER (WHERE table_name = 'nationality') AS id_nationality"
        ),
        F.expr("bool_or(table_name = 'team' AND added) AS team_added"),
        F.expr("bool_or(table_name = 'nationality' AND added) AS country_added"),
    )
    results = requests.join(step_results, "seq", "left")
    return materialize(results.fillna(False, ["team_added", "country_added"]))


def get_registered_rows(results: DataFrame) -> dict[str, DataFrame]:
    """Return the rows inserted by registrations, keyed by table name."""
    conditions = ("team_added", "country_added", "id_driver IS NOT NULL")
    return {
        t.name: results.filter(condition).select(*t.columns)
        for t, condition in zip(ROSTER_TABLES, conditions)
    }


def build_registration_receipts(results: DataFrame) -> DataFrame:
    """Build a receipt for each registration, which counts as accepted if it inserted its driver."""
    outcome_sql = f"coalesce({_DRIVER_VIOLATION_SQL}, '{rules.ACCEPTED}') AS outcome"
    return results.selectExpr("seq", outcome_sql, "id_driver AS row_id")


def get_failed_steps(results: DataFrame) -> DataFrame:
    """Return one row per registration step whose insert failed. Team inserts cannot fail."""
    country_violation_sql = f"""CASE WHEN too_long IS NULL AND country_name IS NOT NULL
        AND id_nationality IS NULL THEN if(flag_url IS NULL, 'required', '{rules.UNIQUE}') END"""
    violations_sql = f"""stack(2,
        'nationality', {country_violation_sql}, 'flag_url',
        'driver', {_DRIVER_VIOLATION_SQL}, coalesce(too_long, 'driver_name')
        ) AS (table_name, rule_name, column_name)"""
    return rules.refused(results.selectExpr("seq", "sent", violations_sql))


def transfers(changes: DataFrame) -> DataFrame:
    """Return one candidate per driver update, with `sets_<link>` flags. Unassigned foreign keys are null."""
    columns = ["seq", "struct(*) AS sent", "entity AS table_name", "id_driver"]
    for link in DRIVER.links:
        is_assigned_sql = f"array_contains(assigned, '{link.name}') IS TRUE"
        columns += [
            f"{is_assigned_sql} AS sets_{link.name}",
            f"if({is_assigned_sql}, {link.name}, NULL) AS {link.name}",
        ]
    return (
        rules.filter_requests(changes, "update", [DRIVER])
        .distinct()
        .selectExpr(*columns)
    )


def validate_transfers(changes: DataFrame, stored: Tables) -> DataFrame:
    """Validate each driver update against the stored drivers, teams and countries, and add its `outcome`."""
    existing_drivers = stored["driver"].selectExpr(
        "id_driver", "true AS id_driver_found"
    )
    updates = rules.with_parent_exists_flags(transfers(changes), DRIVER.links, stored)
    return materialize(
        evaluate_transfers(updates.join(existing_drivers, "id_driver", "left"))
    )


def evaluate_transfers(updates: DataFrame) -> DataFrame:
    """Derive `outcome` from the id existence flags. An update that matches no driver violates no rule."""
    validated = rules.with_first_violation(
        updates, rules.build_checks([DRIVER], ["reference"])
    )
    outcome_sql = f"""CASE WHEN id_driver_found IS NOT TRUE THEN '{rules.NO_MATCH}'
        WHEN NOT (sets_id_team OR sets_id_nationality) THEN '{rules.IGNORED}'
        ELSE coalesce(rule_name, '{rules.ACCEPTED}') END"""
    return validated.withColumns(
        {
            "outcome": F.expr(outcome_sql),
            "rule_name": F.expr("if(id_driver_found, rule_name, NULL)"),
            "row_id": F.col("id_driver"),
        }
    )


def apply_transfers(drivers: DataFrame, validated: DataFrame) -> DataFrame:
    """Apply the latest accepted update to each of a driver's foreign keys, and add `n_updates`."""
    link_names = [link.name for link in DRIVER.links]
    latest_exprs = [
        F.expr(f"max(struct(seq, {n})) FILTER (WHERE sets_{n}) AS last_{n}")
        for n in link_names
    ]
    accepted = validated.filter(F.col("outcome") == rules.ACCEPTED)
    latest = accepted.groupBy("id_driver").agg(
        F.count("*").alias("n_updates"), *latest_exprs
    )
    updated_links = {
        n: F.expr(f"if(last_{n} IS NULL, {n}, last_{n}.{n})") for n in link_names
    }
    merged = drivers.join(latest, "id_driver", "left").withColumns(updated_links)
    return merged.fillna(0, ["n_updates"]).select(*DRIVER.columns, "n_updates")


def exclude_removed_rows(df: DataFrame, table: Table, removed: DataFrame) -> DataFrame:
    """Return the rows of a table that aren't listed by `table_name` and `row_id` in `removed`."""
    removed_ids = removed.filter(F.col("table_name") == table.name).selectExpr(
        f"row_id AS {table.id}"
    )
    return df.join(removed_ids, table.id, "left_anti")


def _parse_removal_requests(changes: DataFrame) -> DataFrame:
    requests = rules.filter_requests(changes, "delete", [DRIVER])
    return requests.selectExpr("seq", "entity AS table_name", "id_driver AS row_id")


def _get_removed_drivers(requests: DataFrame, stored: Tables) -> DataFrame:
    """Return the stored drivers being removed, each with the `seq` of their first delete request."""
    first_requests = requests.groupBy(*ROW_KEY).agg(F.min("seq").alias("seq"))
    stored_ids = stored["driver"].selectExpr("id_driver AS row_id")
    return materialize(first_requests.join(stored_ids, "row_id", "left_semi"))


def find_emptied_parents(removed_drivers: DataFrame, stored: Tables) -> DataFrame:
    """Find teams and countries whose stored drivers are all removed, with the `seq` of the last removal."""
    removal_seqs = removed_drivers.selectExpr("row_id AS id_driver", "seq")
    members = (
        stored["driver"]
        .join(removal_seqs, "id_driver", "left")
        .selectExpr("seq", _PARENT_IDS_SQL)
    )
    return (
        members.filter("row_id IS NOT NULL")
        .groupBy(*ROW_KEY)
        .agg(F.expr("if(count(seq) = count(*), max(seq), NULL) AS seq"))
        .filter("seq IS NOT NULL")
    )


def _build_removal_receipts(
    requests: DataFrame, removed_drivers: DataFrame
) -> DataFrame:
    deleted = removed_drivers.selectExpr("seq", f"'{rules.DELETED}' AS outcome")
    return (
        requests.distinct()
        .join(deleted, "seq", "left")
        .fillna(rules.MISSING, ["outcome"])
    )
