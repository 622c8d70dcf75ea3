"""Extract the dependencies between the requests in a backlog.

A request that fails validation on its own cannot affect other requests. The rest interact only through the
names they request (`wants`) and the rows they reference by id. Most stored rows are *anchored*, meaning that
they cannot be removed: no request targets them, or they are referenced by a stored lap or by a child that no
request transfers or deletes. References to anchored rows are filtered out, and name requests that no removal
can affect are resolved here, once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators import catalog, roster, rules
from pitwall.operators.engines import build_candidate_versions
from pitwall.operators.names import normalize_by_collation
from pitwall.operators.roster import ROW_KEY
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import prefilter_by_keys, union_by_name
from pitwall.schema import CAR, CATALOG, DRIVER, ENGINE, LAP, NATIONALITY, Table
from pitwall.sources.database import name_collation
from pitwall.sources.scratch import materialize, materialize_all
from pitwall.sources.tables import Tables

CHILD_TABLES = (DRIVER, CAR)
PARENT_TABLES = tuple(table for table in CATALOG if table not in CHILD_TABLES)
INSERT = "insert"
TRANSFER = "transfer"
DELETE = "delete"
DRIVE = "drive"

_IS_CHILD_SQL = f"table_name IN {tuple(table.name for table in CHILD_TABLES)}"
_LAP_REFERENCES_SQL = (
    "stack(2, 'track', id_track, 'car', id_car) AS (table_name, row_id)"
)
_NON_REFERENCE_RULES = [rule for rule in rules.ROW_RULES if rule != "reference"]
_DRIVER_PARENT_TABLES = [link.parent for link in DRIVER.links]
_REFERENCE_COLUMNS = ["seq", "kind", "topic", "table_name", "id", "is_subject"]


class Requests(NamedTuple):
    """A backlog's catalog `log`, candidate inserts (`offers`), deletes, transfers and `laps`.

    `seq` is each request's position in the backlog.
    """

    log: DataFrame
    offers: DataFrame
    deletes: DataFrame
    transfers: DataFrame
    laps: DataFrame


@dataclass(frozen=True)
class Dependencies:
    high_water: Mapping[str, int]
    # Name requests, which only conflict within a `topic`. A new engine version needs its `id_source` to exist.
    parent_wants: DataFrame
    child_wants: DataFrame
    # Name requests that are already resolved, and the `seq` of those that add a child to an unresolved parent.
    settled_wants: DataFrame
    sure_children: DataFrame
    # Stored rows whose name or flag is requested. `names` also includes the new rows that might be
    # removed.
    holders: DataFrame
    names: DataFrame
    # References from driver and car inserts, and from transfers, deletes and laps. A null `id` clears a foreign key.
    links: DataFrame
    orders: DataFrame
    # Foreign keys from stored children to parents that aren't anchored.
    stored_links: DataFrame
    # Pending ids (referenced ids that the backlog itself might assign), and the tables that have any.
    awaited: DataFrame
    awaited_tables: frozenset[str]
    # Values of engines that are inserted or derived from stored ones, and any updates to pending engines.
    engines: DataFrame
    new_engine_updates: DataFrame | None

    def provisional_id(self, seq_sql: str) -> Column:
        return _provisional_id(self.high_water, seq_sql)


def find_dependencies(
    requests: Requests,
    stored: Tables,
    stored_rows: DataFrame,
    high_water: Mapping[str, int],
) -> Dependencies:
    """Build a backlog's dependencies. `stored_rows` is the result of `get_named_rows` for the whole catalog."""
    inserts = rules.filter_valid(
        rules.with_first_violation(
            requests.offers, rules.build_checks(CATALOG, _NON_REFERENCE_RULES)
        )
    )
    stored_refs, lap_refs, candidate_versions = materialize_all(
        _get_stored_references(requests, stored),
        stored[LAP.name].selectExpr(_LAP_REFERENCES_SQL).distinct(),
        build_candidate_versions(requests.log, stored[ENGINE.name]),
    )
    versions = candidate_versions.filter(F.col("outcome") == rules.ACCEPTED)
    steps = roster.build_registration_steps(roster.registrations(requests.log))
    catalog_rows, name_requests, laps = materialize_all(
        _with_anchored_flag(
            stored_rows,
            union_by_name([lap_refs, stored_refs.filter("NOT may_change")]),
            requests.deletes,
        ),
        union_by_name(
            [
                catalog.get_requested_names(inserts),
                steps,
                versions.select("table_name", "seq", "id_source"),
            ]
        ),
        _find_laps_affecting_removals(requests, lap_refs),
    )
    catalog_rows, name_requests = normalize_by_collation(
        [catalog_rows, name_requests], ["name", "flag"], name_collation(stored)
    )
    name_requests = name_requests.selectExpr("*", conflict_group_sql())
    removable = catalog_rows.filter("NOT is_anchored")

    is_country = F.col("table_name") == NATIONALITY.name
    name_matches = catalog_rows.filter(~is_country).join(
        name_requests, ["table_name", "name"], "left_semi"
    )
    name_owners, references = materialize_all(
        union_by_name([name_matches, catalog_rows.filter(is_country)]).select(
            *ROW_KEY, "name", "flag"
        ),
        _filter_unresolved_references(
            _get_request_references(
                requests,
                inserts.join(name_requests.select("seq", "topic"), "seq"),
                laps,
            ),
            catalog_rows,
        ),
    )
    source_refs = candidate_versions.selectExpr("table_name", "id_source AS id")
    pending_ids = materialize(
        _find_pending_ids(
            union_by_name([references, source_refs]),
            union_by_name([name_requests, source_refs]),
            high_water,
        )
    )
    pending_tables = frozenset(
        name for (name,) in pending_ids.select("table_name").distinct().collect()
    )

    name_requests = materialize(
        _flag_unresolved_name_requests(
            name_requests, catalog_rows, references, pending_tables
        )
    )
    unresolved = name_requests.filter("is_open").drop("row_id", "is_open")
    # Each of these is read in every pass, so materialize them separately.
    reused_dfs = {
        "parent_wants": unresolved.filter(f"NOT {_IS_CHILD_SQL}"),
        "child_wants": unresolved.filter(_IS_CHILD_SQL),
        "links": references.filter(F.col("kind") == INSERT),
        "orders": references.filter(F.col("kind") != INSERT),
        "stored_links": stored_refs.join(removable, ROW_KEY, "left_semi").drop(
            "may_change"
        ),
    }
    resolved, *materialized = materialize_all(
        _resolve_independent_names(name_requests, name_owners, high_water),
        *reused_dfs.values(),
    )
    added_children = resolved.filter(f"added AND {_IS_CHILD_SQL}").select("seq")
    new_names = unresolved.withColumn(
        "row_id", _provisional_id(high_water, "seq")
    ).select(*name_owners.columns)
    new_engines = union_by_name(df.drop("sent") for df in (inserts, versions))
    new_engine_updates = candidate_versions.filter(
        F.col("id_source") > high_water[ENGINE.name]
    ).select("sent.*")
    return Dependencies(
        high_water,
        **dict(zip(reused_dfs, materialized)),
        settled_wants=resolved,
        sure_children=materialize(added_children.join(unresolved, "seq", "left_semi")),
        holders=name_owners,
        names=name_owners.union(new_names) if pending_tables else name_owners,
        awaited=pending_ids,
        awaited_tables=pending_tables,
        engines=new_engines.filter(F.col("table_name") == ENGINE.name).select(
            "seq", *ENGINE.columns[1:]
        ),
        new_engine_updates=(
            new_engine_updates if ENGINE.name in pending_tables else None
        ),
    )


def conflict_group_sql(name: str = "name", source: str = "id_source") -> str:
    """Return the SQL expression for a request's conflict group, `topic`.

    All countries share one group because their flags can also conflict. Engine versions are grouped by source.
    """
    case_sql = f"CASE table_name WHEN '{NATIONALITY.name}' THEN '' WHEN '{ENGINE.name}' THEN string({source})"
    return f"concat_ws(':', table_name, {case_sql} ELSE {name} END) AS topic"


def get_parent_references(df: DataFrame, child: Table) -> DataFrame:
    """Return one row per `child` row and foreign key, with the parent it references from `seq` onward."""
    parents = ", ".join(f"'{link.parent}', {link.name}" for link in child.links)
    stack_sql = f"stack({len(child.links)}, {parents}) AS (table_name, row_id)"
    other_columns = df.drop(*child.columns).columns
    return df.selectExpr(f"{child.id} AS child", *other_columns, stack_sql)


def _provisional_id(high_water: Mapping[str, int], seq_sql: str) -> Column:
    """Return a provisional id, above all stored ids, for the row inserted at the given `seq`."""
    return F.expr(f"{max(high_water[table.name] for table in CATALOG)}L + {seq_sql}")


def _get_stored_references(requests: Requests, stored: Tables) -> DataFrame:
    """Return the foreign keys of all stored children, flagged `may_change` if a request targets the child."""
    targets = union_by_name(
        [requests.deletes, requests.transfers.withColumnRenamed(DRIVER.id, "row_id")]
    )

    def get_table_references(child: Table) -> DataFrame:
        ids = targets.filter(F.col("table_name") == child.name).selectExpr(
            f"row_id AS {child.id}", "1 AS named"
        )
        df = stored[child.name].join(ids.distinct(), child.id, "left")
        return get_parent_references(
            df.selectExpr(
                *child.columns, "0L AS seq", "named IS NOT NULL AS may_change"
            ),
            child,
        )

    return union_by_name(map(get_table_references, CHILD_TABLES)).filter(
        "row_id IS NOT NULL"
    )


def _with_anchored_flag(
    df: DataFrame, permanent_refs: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Add `is_anchored`. Only a team or country can be removed without a delete, by losing its last driver."""
    flags = union_by_name(
        [
            permanent_refs.selectExpr(*ROW_KEY, "true AS is_held"),
            deletes.selectExpr(*ROW_KEY, "false AS is_held"),
        ]
    )
    flagged = df.join(
        flags.groupBy(*ROW_KEY).agg(F.max("is_held").alias("is_held")), ROW_KEY, "left"
    )
    anchored_by_default = ~F.col("table_name").isin(_DRIVER_PARENT_TABLES)
    return flagged.select(
        *df.columns, F.coalesce("is_held", anchored_by_default).alias("is_anchored")
    )


def _flag_unresolved_name_requests(
    name_requests: DataFrame,
    catalog_rows: DataFrame,
    references: DataFrame,
    pending_tables: frozenset[str],
) -> DataFrame:
    """Flag a name request as `is_open` if a removal may affect its topic, or its row's id or removal matters.

    Most registrations name an anchored country. They get its `row_id`, to keep them out of the shared topic.
    """
    tables = {
        *pending_tables,
        NATIONALITY.name,
        *(_DRIVER_PARENT_TABLES if DRIVER.name in pending_tables else ()),
    }
    removable_topics = catalog_rows.filter("NOT is_anchored").selectExpr(
        conflict_group_sql(source="row_id")
    )
    affected_topics = (
        union_by_name([removable_topics, references])
        .groupBy("topic")
        .agg(F.lit(True).alias("is_reached"))
    )
    countries = catalog_rows.filter(
        F.col("is_anchored") & (F.col("table_name") == NATIONALITY.name)
    )
    flagged = skew_join(
        name_requests,
        countries.select(*ROW_KEY, "name"),
        ["table_name", "name"],
        identity=["seq"],
    )
    flagged = skew_join(
        flagged, materialize(affected_topics), ["topic"], identity=["seq"]
    )
    has_dependency = F.col("is_reached").isNotNull() | F.col("table_name").isin(
        list(tables)
    )
    return flagged.withColumn(
        "is_open", F.col("row_id").isNull() & has_dependency
    ).drop("is_reached")


def _resolve_independent_names(
    name_requests: DataFrame, name_owners: DataFrame, high_water: Mapping[str, int]
) -> DataFrame:
    """Resolve each name unaffected by removals and flags to its stored row, or else to its first request."""
    independent = name_requests.filter("NOT is_open")
    join_keys = ["table_name", "name"]
    candidates = union_by_name(
        [
            independent.filter("row_id IS NULL"),
            name_owners.withColumnRenamed("row_id", "stored_id"),
        ]
    )
    first_per_name = candidates.groupBy(*join_keys).agg(
        F.min("stored_id").alias("stored_id"), F.min("seq").alias("first_seq")
    )
    resolved = skew_join(
        independent, materialize(first_per_name), join_keys, identity=["seq"]
    )
    row_id = F.coalesce(
        "row_id", "stored_id", _provisional_id(high_water, "coalesce(first_seq, seq)")
    )
    is_added = row_id == _provisional_id(high_water, "seq")
    return resolved.select(
        "table_name", "seq", row_id.alias("row_id"), is_added.alias("added")
    )


def _find_laps_affecting_removals(requests: Requests, lap_refs: DataFrame) -> DataFrame:
    """Return the new laps whose track or car could otherwise be deleted. No other lap can affect a removal."""
    deletable = materialize(
        requests.deletes.select(*ROW_KEY)
        .distinct()
        .join(lap_refs, ROW_KEY, "left_anti")
    )
    valid_laps = rules.filter_valid(
        rules.with_first_violation(
            requests.laps, rules.build_checks([LAP], _NON_REFERENCE_RULES)
        )
    )
    id_columns = ["seq", *(link.name for link in LAP.links)]
    prefiltered = prefilter_by_keys(
        valid_laps.selectExpr(*id_columns, _LAP_REFERENCES_SQL), deletable, ROW_KEY
    )
    return (
        skew_join(prefiltered, deletable, ROW_KEY, "inner", identity=["seq"])
        .select(*id_columns)
        .distinct()
    )


def _get_request_references(
    requests: Requests, inserts: DataFrame, laps: DataFrame
) -> DataFrame:
    """Return one row per id that a request requires to exist. One may be its subject; the rest are foreign keys."""

    def unpivot_references(
        df: DataFrame, kind: str, *reference_exprs: str
    ) -> DataFrame:
        stack_sql = f"stack({len(reference_exprs)}, {', '.join(reference_exprs)}) AS (named_in, id, is_subject, counts)"
        unpivoted = df.selectExpr("*", f"'{kind}' AS kind", stack_sql).filter("counts")
        return unpivoted.drop("sent").withColumn("table_name", F.col("named_in"))

    def build_foreign_key_exprs(table: Table, condition_template: str) -> list[str]:
        return [
            f"'{f.parent}', {f.name}, {f.parent == DRIVER.name}, {condition_template.format(f.name)}"
            for f in table.links
        ]

    transfers = requests.transfers.filter(f"{DRIVER.id} IS NOT NULL")
    child_inserts = [
        (table, inserts.filter(F.col("table_name") == table.name))
        for table in CHILD_TABLES
    ]
    references = [
        *(
            unpivot_references(
                df, INSERT, *build_foreign_key_exprs(table, "{} IS NOT NULL")
            )
            for table, df in child_inserts
        ),
        unpivot_references(
            transfers,
            TRANSFER,
            f"'{DRIVER.name}', {DRIVER.id}, true, true",
            *build_foreign_key_exprs(DRIVER, "sets_{}"),
        ),
        unpivot_references(
            requests.deletes, DELETE, "table_name, row_id, true, row_id IS NOT NULL"
        ),
        unpivot_references(laps, DRIVE, *build_foreign_key_exprs(LAP, "true")),
    ]
    return union_by_name(references).select(*_REFERENCE_COLUMNS)


def _filter_unresolved_references(
    references: DataFrame, catalog_rows: DataFrame
) -> DataFrame:
    """Add `is_stored` and drop references to anchored rows.

    Transfers are kept, because a transfer to an anchored row still releases the previous parent.
    """
    stored = catalog_rows.selectExpr(
        "table_name", "row_id AS id", "true AS is_stored", "is_anchored"
    )
    joined = skew_join(
        references, stored, ["table_name", "id"], identity=["seq"]
    ).fillna(False, ["is_stored"])
    unresolved = joined.filter(f"is_anchored IS NOT TRUE OR kind = '{TRANSFER}'")
    return unresolved.withColumn(
        "id", F.expr("if(is_anchored AND NOT is_subject, NULL, id)")
    ).drop("is_anchored")


def _find_pending_ids(
    references: DataFrame, inserts: DataFrame, high_water: Mapping[str, int]
) -> DataFrame:
    """Return the referenced ids that would be assigned if all `inserts` into their table succeeded."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {last_id}L" for name, last_id in high_water.items()
    )
    high_water_sql = f"CASE table_name {when_clauses} END"
    unassigned_ids = (
        references.filter(f"id > {high_water_sql}")
        .select("table_name", "id")
        .distinct()
    )
    return unassigned_ids.join(
        inserts.groupBy("table_name").count(), "table_name"
    ).filter(f"id <= {high_water_sql} + count")
