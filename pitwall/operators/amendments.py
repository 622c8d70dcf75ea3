"""Correct, delete and reassign stored laps. Rulings are handled separately.

Each operator scans only a few columns to find the affected laps, and rewrites only the partitions containing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import rules
from pitwall.operators.intake import prune_laps_for_dedup
from pitwall.operators.roster import (
    ROSTER_TABLES,
    ROW_KEY,
    find_emptied_parents,
    exclude_removed_rows,
)
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import prefilter_by_keys, split_by_ranges, union_by_name
from pitwall.plans.layers import ranges_to_layers, resolve_top_layers, with_active_layer
from pitwall.plans.sizes import is_small
from pitwall.plans.stretches import covering_intervals, interval_predicate_sql
from pitwall.schema import CAR, CORRECTIONS, DELETIONS, DRIVER, LAP, LAP_KEY, TRACK
from pitwall.sources.database import (
    Changes,
    get_lap_counts,
    laps_in_pieces,
    prefilter_laps_by_driver,
)
from pitwall.sources.lap_changes import rewrite_laps
from pitwall.sources.months import LAP_MONTH, prefilter_laps_by_time
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

_CORRECTABLE_FIELDS = [
    field for field in LAP.fields if field.name not in (*LAP_KEY, "lap_info")
]
_RANGE_KINDS = (DRIVER, TRACK, CAR)
_TARGET_KEY = ["kind", "target"]


def correct_laps(feed: DataFrame, laps: DataFrame) -> Changes:
    """Update the times and aids of stored laps from feed rows with a matching key, in `seq` order.

    Any invalid value rejects the whole correction. The status is unchanged, as the sector check isn't rerun.
    Unmatched feed rows are ignored and get no receipt. The report has one row per matched lap.
    """
    value_cols = [field.name for field in _CORRECTABLE_FIELDS]
    checks = [
        check
        for check in rules.build_checks([LAP])
        if check.field in _CORRECTABLE_FIELDS
    ]
    candidates = rules.parse_lap_candidates(feed)
    # Most feed rows are new laps, so match on keys first and shuffle full rows only for the matches.
    keys = materialize(candidates.select(*LAP_KEY)).dropna()
    stored_laps = prune_laps_for_dedup(laps, keys).select(
        *LAP_KEY, LAP.id, F.struct(*value_cols, "lap_info").alias("stored")
    )
    matched_laps = materialize(stored_laps.join(keys, LAP_KEY, "left_semi"))
    validated = rules.with_first_violation(
        prefilter_by_keys(candidates, matched_laps, LAP_KEY).distinct(), checks
    )
    corrections = materialize(validated.join(matched_laps, LAP_KEY))

    latest_valid_expr = f"max(if(rule_name IS NULL, struct(seq, {', '.join(value_cols)}), NULL)) AS last"
    per_lap = corrections.groupBy(LAP.id, "date_time", "stored").agg(
        F.expr(latest_valid_expr), F.count("rule_name").alias("n_failed")
    )
    unchanged_expr = " AND ".join(
        f"last.{name} <=> stored.{name}" for name in value_cols
    )
    corrected = materialize(
        per_lap.selectExpr(
            LAP.id,
            *(
                f"if(last IS NULL, stored.{name}, last.{name}) AS {name}"
                for name in value_cols
            ),
            "stored.lap_info",
            "last.seq AS correction_seq",
            "n_failed",
            f"last IS NOT NULL AND NOT ({unchanged_expr}) AS changed",
            "date_time",
        )
    )
    return Changes(
        report=corrected.drop("date_time"),
        rewritten_laps=rewrite_laps(laps, corrected.filter("changed"), value_cols),
        receipts={
            CORRECTIONS: rules.with_outcome(corrections).withColumnRenamed(
                LAP.id, "row_id"
            )
        },
        refused={CORRECTIONS: rules.refused(corrections)},
    )


def delete_laps(log: DataFrame, tables: Tables) -> Changes:
    """Delete laps by id, or by driver, track or car within a time range, in `seq` order.

    Each receipt's `n_deleted` counts the laps that its request matched first. The report lists every deleted
    lap and every affected track and car; those with no laps left get the `seq` that deleted their last lap.
    """
    laps = laps_in_pieces(tables)
    requests = materialize(parse_deletion_requests(log))
    valid_requests = rules.filter_valid(requests)
    matched_laps = union_by_name(
        [
            _match_laps_by_id(valid_requests, laps),
            _match_laps_by_range(valid_requests, laps),
        ]
    )
    by_lap = matched_laps.groupBy(LAP.id, TRACK.id, CAR.id, "date_time")
    deleted_laps = materialize(by_lap.agg(F.min("seq").alias("seq")))

    deleted_counts = deleted_laps.groupBy("seq").agg(F.count("*").alias("n_deleted"))
    outcome_expr = f"coalesce(rule_name, if(n_deleted > 0, '{rules.DELETED}', '{rules.NO_MATCH}')) AS outcome"
    with_counts = requests.join(deleted_counts, "seq", "left").fillna(0, ["n_deleted"])
    receipts = with_counts.selectExpr(
        "*", outcome_expr, f"if(kind = '{LAP.name}', target, NULL) AS row_id"
    )
    lap_report = deleted_laps.selectExpr(
        f"'{LAP.name}' AS table_name",
        "id_lap AS row_id",
        "seq",
        "1L AS n_deleted",
        "0L AS n_left",
    )
    return Changes(
        report=lap_report.unionByName(
            _summarize_deletions(deleted_laps, get_lap_counts(tables))
        ),
        rewritten_laps=rewrite_laps(laps, deleted_laps, removed_if="true"),
        receipts={DELETIONS: receipts},
        refused={DELETIONS: rules.refused(requests)},
    )


def merge_duplicate_drivers(tables: Tables) -> Changes:
    """Merge drivers whose names differ only in case and spacing into the one with the lowest id.

    Laps are reassigned to the surviving driver and deduplicated by key, keeping the lowest lap id.
    Teams and countries that lose their last driver are also deleted. The report lists each moved or removed row.
    """
    normalized_name_expr = "trim(regexp_replace(lower(driver_name), ' +', ' ')) AS name"
    drivers = (
        tables[DRIVER.name]
        .selectExpr(DRIVER.id, normalized_name_expr)
        .filter("name != ''")
    )
    name_groups = drivers.groupBy("name").agg(
        F.min(DRIVER.id).alias("id_survivor"), F.count("*").alias("n")
    )
    id_mapping = materialize(
        drivers.join(materialize(name_groups.filter("n > 1")), "name").drop("name", "n")
    )

    laps = laps_in_pieces(tables)
    merged_key = ["id_survivor", *LAP_KEY[1:]]
    affected_laps = prefilter_laps_by_driver(
        tables, laps, id_mapping, [DRIVER.id]
    ).select(LAP.id, *LAP_KEY, LAP_MONTH)
    affected_laps = materialize(
        skew_join(affected_laps, id_mapping, [DRIVER.id], "inner", identity=[LAP.id])
    )
    lap_groups = affected_laps.groupBy(*merged_key).agg(
        F.min(LAP.id).alias("first_lap"), F.count("*").alias("n")
    )
    lap_changes = affected_laps.join(
        materialize(lap_groups.filter("n > 1")), merged_key, "left"
    )
    lap_changes = lap_changes.withColumn(
        "removed", F.expr("(id_lap > first_lap) IS TRUE")
    )
    lap_changes = materialize(lap_changes.filter("removed OR id_driver != id_survivor"))

    duplicate_drivers = id_mapping.filter("id_driver != id_survivor").selectExpr(
        f"'{DRIVER.name}' AS table_name",
        "id_driver AS row_id",
        "0L AS seq",
        "id_survivor",
    )
    removed = materialize(
        union_by_name(
            [duplicate_drivers, find_emptied_parents(duplicate_drivers, tables)]
        )
    )
    lap_report = lap_changes.selectExpr(
        f"'{LAP.name}' AS table_name", "id_lap AS row_id", "removed", "id_survivor"
    )
    outcome_expr = "if(removed IS FALSE, 'moved', 'removed') AS outcome"
    reassigned_laps = lap_changes.withColumn(DRIVER.id, F.col("id_survivor"))
    return Changes(
        report=union_by_name([lap_report, removed]).selectExpr(
            *ROW_KEY, outcome_expr, "id_survivor"
        ),
        replace={
            table.name: exclude_removed_rows(tables[table.name], table, removed)
            for table in ROSTER_TABLES
        },
        rewritten_laps=rewrite_laps(
            laps, reassigned_laps, [DRIVER.id], removed_if="removed"
        ),
    )


def parse_deletion_requests(log: DataFrame) -> DataFrame:
    """Return deduplicated requests with their `target` id and first missing required column, if any."""
    kinds = (LAP, *_RANGE_KINDS)
    target_expr = f"CASE kind {' '.join(f'WHEN {table.name!r} THEN {table.id}' for table in kinds)} END"
    missing_col_expr = f"""CASE WHEN {target_expr} IS NULL THEN concat('id_', kind) WHEN kind = '{LAP.name}' THEN NULL
        WHEN start_time IS NULL THEN 'start_time' WHEN end_time IS NULL THEN 'end_time' END"""
    requests = log.filter(
        F.col("kind").isin([table.name for table in kinds])
    ).distinct()
    return requests.selectExpr(
        "seq",
        "struct(*) AS sent",
        "kind",
        f"{target_expr} AS target",
        "start_time",
        "end_time",
        f"'{LAP.name}' AS table_name",
        f"if({missing_col_expr} IS NULL, NULL, 'required') AS rule_name",
        f"{missing_col_expr} AS column_name",
    )


def _match_laps_by_id(requests: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the laps requested by id. Ids roughly increase with time, so an id filter skips most data pages."""
    by_lap = requests.filter(F.col("kind") == LAP.name).groupBy(
        F.col("target").alias(LAP.id)
    )
    first_requests = by_lap.agg(F.min("seq").alias("seq"))
    if not is_small(laps):
        laps = laps.filter(
            interval_predicate_sql(
                LAP.id, covering_intervals(first_requests, LAP.id, LAP.id)
            )
        )
    return prefilter_by_keys(laps, first_requests, [LAP.id]).join(
        first_requests, LAP.id
    )


def _match_laps_by_range(requests: DataFrame, laps: DataFrame) -> DataFrame:
    """Return one row per lap and matching range kind, with the lowest matching `seq`."""
    ranges = requests.filter(F.col("kind") != LAP.name)
    # The bitwise complement reverses the sort order, so the earliest request takes precedence.
    intervals = materialize(
        resolve_top_layers(
            ranges_to_layers(ranges, _TARGET_KEY, "struct(~seq AS earliness, seq)"),
            _TARGET_KEY,
        )
    )
    stack_args = ", ".join(f"'{table.name}', {table.id}" for table in _RANGE_KINDS)
    lap_targets = prefilter_laps_by_time(
        laps, ranges, "start_time", "end_time"
    ).selectExpr(
        LAP.id,
        TRACK.id,
        CAR.id,
        "date_time",
        f"stack({len(_RANGE_KINDS)}, {stack_args}) AS (kind, target)",
    )
    candidates, _ = split_by_ranges(lap_targets, ranges, _TARGET_KEY, "date_time")
    joined = with_active_layer(
        candidates, intervals, _TARGET_KEY, "date_time", identity=LAP.id
    )
    return joined.filter("layer IS NOT NULL").withColumn("seq", F.col("layer.seq"))


def _summarize_deletions(deleted_laps: DataFrame, lap_counts: DataFrame) -> DataFrame:
    """Return the deleted and remaining lap counts for each affected track and car."""
    unpivot_expr = f"stack(2, '{TRACK.name}', {TRACK.id}, '{CAR.name}', {CAR.id}) AS (table_name, row_id)"
    deletions = deleted_laps.selectExpr("seq", unpivot_expr).groupBy(*ROW_KEY)
    deletions = deletions.agg(
        F.max("seq").alias("seq"), F.count("*").alias("n_deleted")
    )
    initial_counts = (
        lap_counts.selectExpr("n_laps", unpivot_expr)
        .groupBy(*ROW_KEY)
        .agg(F.sum("n_laps").alias("count"))
    )
    return deletions.join(initial_counts, ROW_KEY).selectExpr(
        *ROW_KEY,
        "if(count = n_deleted, seq, NULL) AS seq",
        "n_deleted",
        "count - n_deleted AS n_left",
    )
