"""Stewards' rulings: updates that set the status of a driver's laps within a time range.

A ruling covers the driver's laps on every track, regardless of status, and the latest covering
ruling takes precedence. Rulings can overlap and span decades, so they are first flattened into
disjoint periods, and each lap then joins to at most one period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import fails_split_check
from pitwall.operators import rules
from pitwall.plans.joins import sparse_left_join, split_by_ranges, union_by_name
from pitwall.plans.layers import (
    ONE_MICROSECOND,
    ranges_to_layers,
    resolve_underlying_layers,
    min_value_per_layer,
    resolve_top_layers,
    with_active_layer,
)
from pitwall.plans.ordered import (
    forward_fill,
    ordered_groups,
    previous_non_null,
    row_number,
)
from pitwall.plans.ranges import points_in_ranges, range_totals
from pitwall.schema import (
    BY_ARRIVAL_TIME,
    BY_SEQ,
    DISQUALIFIED,
    LAP,
    LAP_KEY,
    RULINGS,
    STATUSES,
)
from pitwall.session import run_concurrently
from pitwall.sources.database import Changes
from pitwall.sources.lap_changes import rewrite_laps
from pitwall.sources.months import prefilter_laps_by_time
from pitwall.sources.scratch import materialize

_DRIVER_KEY = ["id_driver"]
_LAP_ORDER = ("date_time", "id_lap")
_STATUS_COLUMNS = ["id_lap", "id_driver", "date_time", "lap_info"]


def read_rulings(ruling_log: DataFrame) -> DataFrame:
    """Return one row per `seq` with its status `code`, setting `rule_name` if the code is unknown.

    The code defaults to DSQ. An explicit null is valid and clears the status.
    """
    code_expr = f"if(info_given, rtrim(info), '{DISQUALIFIED}')"
    return ruling_log.distinct().selectExpr(
        "*",
        "struct(*) AS sent",
        f"{code_expr} AS code",
        f"'{LAP.name}' AS table_name",
        f"if({code_expr} NOT IN {STATUSES}, 'code', NULL) AS rule_name",
        "'info' AS column_name",
    )


def build_effective_periods(
    rulings: DataFrame, precedence: Sequence[str] = BY_SEQ
) -> DataFrame:
    """Build disjoint [`start`, `stop`) periods per driver, with the effective ruling in `layer`."""
    return materialize(
        resolve_top_layers(_build_ruling_layers(rulings, precedence), _DRIVER_KEY)
    )


def with_ruling(laps: DataFrame, periods: DataFrame) -> DataFrame:
    """Add each lap's effective `ruling` as a struct with `seq` and `code`, or null if none applies."""
    ranges = periods.withColumnsRenamed({"start": "start_time", "stop": "end_time"})
    candidate_laps, other_laps = split_by_ranges(laps, ranges, _DRIVER_KEY, "date_time")
    laps_with_layer = with_active_layer(
        candidate_laps, periods, _DRIVER_KEY, "date_time", identity="id_lap"
    )
    return union_by_name(
        [laps_with_layer.withColumnRenamed("layer", "ruling"), other_laps]
    )


def effective_status() -> Column:
    """Return the lap status after `with_ruling`. Avoids coalesce because a null code clears the status."""
    return F.expr("if(ruling IS NULL, lap_info, ruling.code)")


def relabel_laps(laps: DataFrame, ruling_log: DataFrame) -> Changes:
    """Apply rulings in `seq` order. Split validation is not rerun, so laps can be reinstated.

    Only the parts of the lap table that contain a status change are rewritten.
    """
    rulings = materialize(read_rulings(ruling_log))
    candidate_laps = _get_candidate_lap_statuses(laps, rulings)
    status_updates, outcomes = _resolve_statuses_and_outcomes(
        candidate_laps, rulings, BY_SEQ
    )
    return Changes(
        report=_apply_status_updates(laps, status_updates).select(
            "id_lap", "lap_info", "ruling_seq"
        ),
        rewritten_laps=rewrite_laps(
            laps, status_updates.filter("changed"), ["lap_info"]
        ),
        receipts={RULINGS: outcomes},
        refused={RULINGS: rules.refused(outcomes)},
    )


def interleave_rulings(
    inserts: Changes, laps: DataFrame, ruling_log: DataFrame
) -> Changes:
    """Merge concurrent rulings into a lap insert, applying each only to laps received before it.

    A lap received at the same instant as a ruling counts as earlier.
    """
    rulings = materialize(read_rulings(ruling_log))
    new_laps = inserts.append[LAP.name]
    new_lap_statuses = new_laps.selectExpr(*_STATUS_COLUMNS, "received_at AS stored_at")
    candidate_laps = _get_candidate_lap_statuses(laps, rulings).union(new_lap_statuses)
    status_updates, outcomes = _resolve_statuses_and_outcomes(
        candidate_laps, rulings, BY_ARRIVAL_TIME
    )
    return replace(
        inserts,
        report=_apply_status_updates(
            union_by_name([laps, new_laps]), status_updates
        ).select(*LAP_KEY, "lap_info", "ruling_seq"),
        append={
            **inserts.append,
            LAP.name: _apply_status_updates(
                new_laps, status_updates.filter("stored_at IS NOT NULL")
            ),
        },
        rewritten_laps=rewrite_laps(
            laps, status_updates.filter("changed AND stored_at IS NULL"), ["lap_info"]
        ),
        receipts={**inserts.receipts, RULINGS: outcomes},
        refused={**inserts.refused, RULINGS: rules.refused(outcomes)},
    )


def ruling_timeline(ruling_log: DataFrame) -> DataFrame:
    """Return each driver's maximal contiguous periods in which a single ruling is in effect."""
    periods = build_effective_periods(read_rulings(ruling_log)).selectExpr(
        "id_driver",
        "start",
        "stop",
        "layer.seq AS ruling_seq",
        "layer.code AS lap_info",
    )
    islands = (
        ordered_groups(periods, ["ruling_seq"], ["start"])
        .add(reached=previous_non_null(F.col("stop")))
        .add(from_time=forward_fill(F.expr("nullif(start, reached)")))
    )
    return (
        islands.rows.groupBy("ruling_seq", "id_driver", "lap_info", "from_time")
        .agg(F.expr(f"max(stop) - {ONE_MICROSECOND} AS to_time"))
        .select("id_driver", "from_time", "to_time", "ruling_seq", "lap_info")
    )


def ruling_impact(laps: DataFrame, ruling_log: DataFrame) -> DataFrame:
    """Count the laps that each ruling covers, sets the final status of, and changes."""
    rulings = materialize(read_rulings(ruling_log))
    statuses = laps.select("id_lap", "id_driver", "date_time", "lap_info")
    impact_counts = (
        with_ruling(statuses, build_effective_periods(rulings))
        .groupBy("ruling.seq")
        .agg(
            F.count("*").alias("n_final"),
            F.expr(
                "count_if(rtrim(lap_info) IS DISTINCT FROM ruling.code) AS n_changed"
            ),
        )
    )
    outcome_expr = f"""CASE WHEN n_covered = 0 THEN '{rules.NO_MATCH}'
        WHEN valid THEN 'applied' ELSE 'rejected' END AS outcome"""
    return (
        _count_covered_laps(laps, rulings)
        .join(impact_counts, "seq", "left")
        .selectExpr("seq", outcome_expr, "n_covered", "n_final", "n_changed")
        .fillna(0)
    )


def lap_status_history(laps: DataFrame, ruling_log: DataFrame) -> DataFrame:
    """Return every status change made by the rulings, numbered per lap.

    A ruling is joined to laps only where the previous ruling had a different code or there was none.
    Redundant rulings therefore add no join cost, however many laps they cover.
    """
    change_ranges = (
        resolve_underlying_layers(
            _build_ruling_layers(read_rulings(ruling_log), BY_SEQ), _DRIVER_KEY
        )
        .filter("beneath IS NULL OR beneath.code IS DISTINCT FROM layer.code")
        .selectExpr(
            "id_driver",
            "start AS start_time",
            f"stop - {ONE_MICROSECOND} AS end_time",
            "layer",
            "beneath",
        )
    )
    flagged_laps = laps.withColumn("bad_splits", fails_split_check())
    changes = (
        points_in_ranges(
            flagged_laps,
            materialize(change_ranges),
            _DRIVER_KEY,
            _LAP_ORDER,
            {},
            ["lap_info", "bad_splits"],
        )
        .selectExpr(
            "id_lap",
            "layer.seq AS ruling_seq",
            "if(beneath IS NULL, rtrim(lap_info), beneath.code) AS old_info",
            "layer.code AS new_info",
            "bad_splits",
        )
        .filter("old_info IS DISTINCT FROM new_info")
    )
    changes_by_lap = ordered_groups(materialize(changes), ["id_lap"], ["ruling_seq"])
    return changes_by_lap.add(change_no=row_number()).rows.selectExpr(
        "id_lap",
        "ruling_seq",
        "CAST(change_no AS INT) AS change_no",
        "old_info",
        "new_info",
        f"bad_splits AND old_info <=> '{DISQUALIFIED}' AS overrides_split_check",
    )


def _build_ruling_layers(rulings: DataFrame, precedence: Sequence[str]) -> DataFrame:
    return ranges_to_layers(
        rules.filter_valid(rulings),
        _DRIVER_KEY,
        f"struct({', '.join(precedence)}, code)",
    )


def _get_candidate_lap_statuses(laps: DataFrame, rulings: DataFrame) -> DataFrame:
    """Return the statuses of laps the rulings may cover. They predate the rulings, so `stored_at` is null."""
    driver_rulings = rulings.filter("id_driver IS NOT NULL")
    candidate_laps = (
        laps.limit(0)
        if driver_rulings.isEmpty()
        else prefilter_laps_by_time(laps, driver_rulings, "start_time", "end_time")
    )
    return candidate_laps.selectExpr(
        *_STATUS_COLUMNS, "CAST(NULL AS TIMESTAMP_NTZ) AS stored_at"
    )


def _resolve_statuses_and_outcomes(
    laps: DataFrame, rulings: DataFrame, precedence: Sequence[str]
) -> list[DataFrame]:
    steps = (
        lambda: _resolve_lap_statuses(laps, rulings, precedence),
        lambda: _evaluate_rulings(laps, rulings),
    )
    return run_concurrently(laps.sparkSession, lambda step: materialize(step()), steps)


def _resolve_lap_statuses(
    laps: DataFrame, rulings: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Return the new `lap_info`, `ruling_seq` and a `changed` flag for each lap with an effective ruling.

    If the latest covering ruling arrived before the lap, so did all the others.
    """
    periods = build_effective_periods(
        rulings, list(dict.fromkeys([*precedence, "received_at"]))
    )
    covered_laps = with_ruling(laps, periods).filter("ruling IS NOT NULL")
    return covered_laps.filter(
        "stored_at IS NULL OR stored_at <= ruling.received_at"
    ).selectExpr(
        "id_lap",
        "date_time",
        "stored_at",
        "ruling.code AS lap_info",
        "ruling.seq AS ruling_seq",
        "lap_info IS DISTINCT FROM ruling.code AS changed",
    )


def _evaluate_rulings(laps: DataFrame, rulings: DataFrame) -> DataFrame:
    """Return each ruling's `outcome`. An unknown code is rejected only if it covers an already stored lap."""
    invalid_layers = ranges_to_layers(
        rules.refused(rulings), _DRIVER_KEY, "struct(seq, received_at)"
    )
    candidate_laps, _ = split_by_ranges(
        laps, rules.refused(rulings), _DRIVER_KEY, "date_time"
    )
    # Nulls sort first inside a struct, so pre-existing laps (null `stored_at`) count as the earliest.
    arrivals = candidate_laps.selectExpr(
        "id_lap", "id_driver", "date_time AS start", "struct(stored_at) AS value"
    )
    earliest_arrivals = min_value_per_layer(
        invalid_layers, arrivals, _DRIVER_KEY, identity="id_lap"
    )
    matched_layers = earliest_arrivals.filter(
        "value.stored_at IS NULL OR value.stored_at <= layer.received_at"
    )
    outcome_expr = f"""CASE WHEN rule_name IS NULL THEN '{rules.ACCEPTED}'
        WHEN covers THEN rule_name ELSE '{rules.NO_MATCH}' END"""
    return rulings.join(
        matched_layers.selectExpr("layer.seq", "true AS covers"), "seq", "left"
    ).selectExpr(
        "seq",
        "sent",
        f"{outcome_expr} AS outcome",
        "CAST(NULL AS BIGINT) AS row_id",
        "table_name",
        "if(covers, rule_name, NULL) AS rule_name",
        "column_name",
    )


def _count_covered_laps(laps: DataFrame, rulings: DataFrame) -> DataFrame:
    ranges = rulings.selectExpr(
        "id_driver", "start_time", "end_time", "seq", "rule_name IS NULL AS valid"
    )
    lap_counts = range_totals(laps, ranges, _DRIVER_KEY, _LAP_ORDER, {})
    return lap_counts.selectExpr("seq", "valid", "n_points AS n_covered")


def _apply_status_updates(laps: DataFrame, status_updates: DataFrame) -> DataFrame:
    joined = sparse_left_join(
        laps,
        status_updates.selectExpr("id_lap", "lap_info AS code", "ruling_seq"),
        ["id_lap"],
    )
    return joined.withColumn(
        "lap_info", F.expr("if(ruling_seq IS NULL, lap_info, code)")
    )
