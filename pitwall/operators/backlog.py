"""Replay all three write logs in bulk, with the same result as running their requests sequentially.

`removals` first resolves when each catalog row is added and removed. All other outcomes are then derived
with joins: a row is visible to a request whose queue position falls within the row's validity interval.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import catalog, roster, rules
from pitwall.operators.dependencies import Requests, find_dependencies
from pitwall.operators.intake import insert_laps
from pitwall.operators.names import get_named_rows
from pitwall.operators.removals import (
    NEVER_REMOVED,
    Resolution,
    build_active_engine_versions,
    resolve_removals,
    with_removal_seq,
)
from pitwall.operators.roster import ROW_KEY
from pitwall.operators.rulings import interleave_rulings
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import (
    sparse_left_join,
    bloom_filter_by_keys,
    union_by_name,
    deduplicate_rows,
)
from pitwall.plans.numbering import assign_sequential_ids
from pitwall.plans.sizes import fits_broadcast
from pitwall.schema import (
    CATALOG,
    CATALOG_CHANGES,
    DRIVER,
    ENGINE,
    FEED,
    LAP,
    RULINGS,
    Field,
)
from pitwall.session import run_concurrently
from pitwall.sources.database import Changes, lap_keys, laps_in_pieces
from pitwall.sources.scratch import materialize, materialize_all
from pitwall.sources.tables import Tables

# Tie-break order for requests with the same arrival timestamp.
WRITE_LOGS = (CATALOG_CHANGES, FEED, RULINGS)

_IS_ALIVE = "born < seq AND seq < died"
_TRANSFER_LINKS = [Field(DRIVER.id, "bigint", parent=DRIVER.name), *DRIVER.links]


class _CatalogOutcomes(NamedTuple):
    """Catalog changes and their outcomes, grouped by request type."""

    inserts: DataFrame
    versions: DataFrame
    transfers: DataFrame
    deletes: DataFrame
    registrations: DataFrame


def merge_logs_into_queue(logs: Mapping[str, DataFrame]) -> tuple[DataFrame, int]:
    """Merge the logs into one queue with a 1-based `turn` in arrival order. Return the queue and its length."""
    deduplicated = {log: deduplicate_rows(logs[log], "seq") for log in WRITE_LOGS}
    requests = union_by_name(
        deduplicated[log].selectExpr(
            "received_at", f"{rank} AS rank", "seq", f"struct(*) AS {log}"
        )
        for rank, log in enumerate(WRITE_LOGS)
    )
    return assign_sequential_ids(requests, ["received_at", "rank", "seq"], "turn")


def replay_queue(
    queue: DataFrame, tables: Tables, high_water: Mapping[str, int]
) -> Changes:
    """Apply a contiguous batch of queued requests. The report has `log`, `seq`, `outcome` and `row_id`."""
    log, lap_candidates, stored_rows = materialize_all(
        _extract_log_with_queue_seq(queue, CATALOG_CHANGES),
        rules.parse_lap_candidates(_extract_log_with_queue_seq(queue, FEED)),
        get_named_rows(tables, CATALOG),
    )
    catalog_requests = (
        rules.parse_catalog_candidates(log),
        catalog.parse_delete_requests(log, CATALOG),
        roster.transfers(log),
    )
    requests = Requests(log, *materialize_all(*catalog_requests), lap_candidates)
    resolution = resolve_removals(
        find_dependencies(requests, tables, stored_rows, high_water)
    )
    # Existing rows are valid from queue position 0.
    added = resolution.served.filter("added").selectExpr(*ROW_KEY, "seq AS born")
    validity = materialize(
        with_removal_seq(
            stored_rows.selectExpr(*ROW_KEY, "0L AS born").union(added),
            resolution.removals,
        )
    )

    def apply_lap_changes() -> Changes:
        flagged = _with_active_parents(lap_candidates, LAP.links, validity)
        validated = materialize(
            rules.with_first_violation(flagged, rules.build_checks([LAP]))
        )
        inserts = insert_laps(validated, lap_keys(tables), high_water[LAP.name])
        return interleave_rulings(
            inserts, laps_in_pieces(tables), _extract_log_with_queue_seq(queue, RULINGS)
        )

    jobs = apply_lap_changes, lambda: _evaluate_catalog_changes(
        requests, tables, resolution, validity
    )
    lap_changes, outcomes = run_concurrently(
        queue.sparkSession, lambda job: job(), jobs
    )
    receipts, rejections = _build_receipts_and_rejections(outcomes)
    all_receipts = _restore_original_seq(
        {CATALOG_CHANGES: receipts, **lap_changes.receipts}, queue
    )
    all_rejections = _restore_original_seq(
        {CATALOG_CHANGES: rejections, **lap_changes.refused}, queue
    )
    appended, replaced = _build_catalog_writes(outcomes, tables, resolution, high_water)
    original_payload = F.col("sent").withField("seq", F.col("seq"))
    return Changes(
        report=union_by_name(
            rows.selectExpr(f"'{log}' AS log", "seq", "outcome", "row_id")
            for log, rows in all_receipts.items()
        ),
        append={**lap_changes.append, **appended},
        replace=replaced,
        rewritten_laps=lap_changes.rewritten_laps,
        high_water=resolution.high_water | lap_changes.high_water,
        receipts=all_receipts,
        refused={
            log: rows.withColumn("sent", original_payload)
            for log, rows in all_rejections.items()
        },
    )


def _evaluate_catalog_changes(
    requests: Requests, tables: Tables, resolution: Resolution, validity: DataFrame
) -> _CatalogOutcomes:
    flagged = _with_active_parents(requests.offers, catalog.CATALOG_LINKS, validity)
    engines = union_by_name(
        [tables[ENGINE.name].selectExpr("*", "0L AS born"), resolution.engines]
    )
    version_candidates = build_active_engine_versions(
        requests.log,
        engines.withColumn("row_id", F.col(ENGINE.id)),
        resolution.removals,
    )
    outcome_expr = f"""CASE WHEN seq = died THEN '{rules.DELETED}'
        WHEN born < seq AND seq < died THEN '{rules.BLOCKED}' ELSE '{rules.MISSING}' END"""
    evaluated = materialize_all(
        catalog.evaluate_inserts(
            rules.with_first_violation(flagged, rules.build_checks(CATALOG)),
            resolution.served,
        ),
        version_candidates.join(
            resolution.served.select("seq", "row_id"), "seq", "left"
        ),
        roster.evaluate_transfers(
            _with_active_parents(requests.transfers, _TRANSFER_LINKS, validity)
        ),
        requests.deletes.join(validity, ROW_KEY, "left").withColumn(
            "outcome", F.expr(outcome_expr)
        ),
    )
    return _CatalogOutcomes(
        *evaluated,
        roster.with_registration_results(
            roster.registrations(requests.log), resolution.served
        ),
    )


def _build_receipts_and_rejections(
    outcomes: _CatalogOutcomes,
) -> tuple[DataFrame, DataFrame]:
    *evaluated, deletes, registrations = outcomes
    rejections = [
        *map(rules.refused, evaluated),
        catalog.get_delete_rejections(deletes),
        roster.get_failed_steps(registrations),
    ]
    return union_by_name(
        [*evaluated, deletes, roster.build_registration_receipts(registrations)]
    ), union_by_name(rejections)


def _build_catalog_writes(
    outcomes: _CatalogOutcomes,
    tables: Tables,
    resolution: Resolution,
    high_water: Mapping[str, int],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return appends for tables with only inserts, and full overwrites for tables with updates or deletes."""
    engine_cols = [field.name for field in ENGINE.fields]
    versions = outcomes.versions.filter("row_id IS NOT NULL").selectExpr(
        f"row_id AS {ENGINE.id}", *engine_cols
    )
    new_rows = catalog.get_inserted_rows(outcomes.inserts), roster.get_registered_rows(
        outcomes.registrations
    )
    transfers = outcomes.transfers.filter(F.col("outcome") == rules.ACCEPTED)
    tables_to_overwrite = (
        union_by_name([resolution.removals, transfers])
        .select("table_name")
        .distinct()
        .collect()
    )
    appended, replaced = {}, {}
    for table in CATALOG:
        added = union_by_name(
            rows[table.name]
            for rows in (*new_rows, {ENGINE.name: versions})
            if table.name in rows
        )
        if (table.name,) in tables_to_overwrite:
            rows = roster.exclude_removed_rows(
                union_by_name([tables[table.name], added]), table, resolution.removals
            )
            replaced[table.name] = (
                roster.apply_transfers(rows, transfers) if table is DRIVER else rows
            )
        elif resolution.high_water[table.name] > high_water[table.name]:
            appended[table.name] = added
    return appended, replaced


def _restore_original_seq(
    rows_by_log: Mapping[str, DataFrame], queue: DataFrame
) -> dict[str, DataFrame]:
    """Replace each request's queue position with the original `seq` from its source log."""
    seq_mapping = queue.selectExpr("turn AS seq", "seq AS own")
    return {
        log: rows.join(seq_mapping, "seq").withColumn("seq", F.col("own"))
        for log, rows in rows_by_log.items()
    }


def _extract_log_with_queue_seq(queue: DataFrame, log: str) -> DataFrame:
    requests = queue.filter(f"{log} IS NOT NULL").select(f"{log}.*", "turn")
    return requests.withColumn("seq", F.col("turn")).drop("turn")


def _with_active_parents(
    rows: DataFrame, links: Sequence[Field], validity: DataFrame
) -> DataFrame:
    """Like `rules.with_parent_exists_flags`, but a parent exists only within its validity interval.

    If `validity` is too large to broadcast, only distinct foreign keys are looked up. Few of those are unknown,
    or added or removed during the backlog. Requests that reference them are checked separately, and the
    failures are joined back on `seq`.
    """
    if fits_broadcast(validity):
        for link in links:
            parent_validity = validity.filter(F.col("table_name") == link.parent)
            rows = rows.join(
                parent_validity.selectExpr(f"row_id AS {link.name}", "born", "died"),
                link.name,
                "left",
            )
            rows = rows.withColumn(
                rules.parent_exists_column(link), F.expr(_IS_ALIVE)
            ).drop("born", "died")
        return rows

    stack_args = ", ".join(f"'{link.parent}', {link.name}" for link in links)
    references = rows.selectExpr(
        "seq", f"stack({len(links)}, {stack_args}) AS (table_name, row_id)"
    ).dropna()
    keys_to_check = (
        references.select(*ROW_KEY).distinct().join(validity, ROW_KEY, "left")
    )
    keys_to_check = materialize(
        keys_to_check.filter(f"(born = 0 AND died = {NEVER_REMOVED}) IS NOT TRUE")
    )
    joined = skew_join(
        bloom_filter_by_keys(references, keys_to_check, ROW_KEY),
        keys_to_check,
        ROW_KEY,
        "inner",
        identity=["seq"],
    )
    failures = joined.filter(f"({_IS_ALIVE}) IS NOT TRUE").groupBy("seq")
    failures = materialize(failures.agg(F.collect_list("table_name").alias("lacks")))
    parent_exists_exprs = [
        f"array_contains(lacks, '{link.parent}') IS NOT TRUE AS {rules.parent_exists_column(link)}"
        for link in links
    ]
    return sparse_left_join(rows, failures, ["seq"]).selectExpr(
        *rows.columns, *parent_exists_exprs
    )
