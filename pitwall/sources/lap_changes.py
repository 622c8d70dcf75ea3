"""Lap updates and deletes, and the change data capture (CDC) table that records each commit's lap changes.

A change row is a full lap row with a `change_type`: 'insert' for a new lap, 'delete' for the last state of a
deleted lap, and 'update_before' and 'update_after' for the before and after images of an update. Replaying
the rows in `commit_no` order brings any earlier snapshot of the lap table up to date.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.plans.joins import (
    broadcast_if_small,
    flag_candidate_keys,
    bloom_filter_by_keys,
    split_by_keys,
    union_by_name,
)
from pitwall.plans.sizes import fits_broadcast, is_small
from pitwall.schema import LAP
from pitwall.sources.months import (
    LAP_MONTH,
    LAP_PIECE,
    in_months,
    time_pruning_predicate,
)
from pitwall.sources.scratch import materialize

LAP_CHANGES = "lap_changes"
INSERT = "insert"
DELETE = "delete"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"
CHANGE_COLUMNS = [
    "commit_no",
    LAP.id,
    "change_type",
    *(field.name for field in LAP.fields),
]

_IS_NEW_STATE = f"change_type IN ('{INSERT}', '{UPDATE_AFTER}')"


class RewrittenLaps(NamedTuple):
    """Replacement rows for all laps in the given stored pieces, with the resulting change rows.

    If `pieces` is None, the rows replace the whole table. `columns` lists the changed columns, or all columns
    if laps may be deleted. If `grouped`, the rows are already grouped by piece and written without a shuffle.
    """

    rows: DataFrame
    pieces: Sequence[str] | None
    changes: DataFrame
    columns: Sequence[str]
    grouped: bool = False


def rewrite_laps(
    laps: DataFrame,
    edits: DataFrame,
    columns: Sequence[str] = (),
    removed_if: str | None = None,
) -> RewrittenLaps | None:
    """Apply `edits` and return the rewritten pieces of `laps`, or None if no lap changes.

    `edits` is a materialized table with id_lap, date_time and the new values of `columns`. A lap is deleted
    if its edit matches the `removed_if` condition.
    """
    new_values = [f"{column} AS _new_{column}" for column in columns]
    edits_by_id = edits.selectExpr(
        LAP.id, f"{removed_if or 'false'} AS _removed", *new_values
    )
    time_filter = time_pruning_predicate(laps, edits, "date_time", "date_time")
    is_changed = " OR ".join(
        [
            "_removed",
            *(f"{column} IS DISTINCT FROM _new_{column}" for column in columns),
        ]
    )
    # If joining the edits to all laps would need a shuffle, join them once to the Bloom-filtered candidates.
    # The result is materialized, and later replaces exactly those candidate laps in their pieces.
    use_bloom = not (is_small(laps) or fits_broadcast(edits_by_id))
    candidates = (
        bloom_filter_by_keys(laps.filter(time_filter), edits_by_id, [LAP.id])
        if use_bloom
        else laps.filter(time_filter)
    )
    matched = candidates.join(
        broadcast_if_small(edits_by_id), LAP.id, "left" if use_bloom else "inner"
    )
    matched = materialize(matched if use_bloom else matched.filter(is_changed))
    edited = matched.filter(f"_removed IS NOT NULL AND ({is_changed})")
    month_by_piece = dict(
        edited.selectExpr(LAP_PIECE, f"CAST({LAP_MONTH} AS STRING)")
        .distinct()
        .collect()
    )
    if not month_by_piece:
        return None

    def apply_edits(joined: DataFrame) -> DataFrame:
        updates = {
            column: F.expr(f"if(_removed IS NULL, {column}, _new_{column})")
            for column in columns
        }
        return (
            joined.filter("_removed IS NOT TRUE")
            .withColumns(updates)
            .select(*LAP.columns, LAP_MONTH)
        )

    in_pieces = in_months(set(month_by_piece.values())) & F.col(LAP_PIECE).isin(
        list(month_by_piece)
    )
    piece_laps = laps.filter(in_pieces)
    if use_bloom:
        is_candidate = (F.col("_passes") & time_filter).eqNullSafe(True)
        unchanged = flag_candidate_keys(
            piece_laps, edits_by_id, [LAP.id], "_passes"
        ).filter(~is_candidate)
        rewritten = union_by_name(
            [
                apply_edits(matched.filter(in_pieces)).hint("rebalance", LAP_MONTH),
                unchanged,
            ]
        )
    else:
        rewritten = apply_edits(piece_laps.join(edits_by_id, LAP.id, "left"))
    changes = [
        as_changes(edited.filter("NOT _removed"), UPDATE_BEFORE),
        as_changes(apply_edits(edited), UPDATE_AFTER),
        as_changes(edited.filter("_removed"), DELETE),
    ]
    df = rewritten.select(*LAP.columns)
    changed_columns = LAP.columns if removed_if else columns
    return RewrittenLaps(
        df,
        list(month_by_piece),
        union_by_name(changes),
        changed_columns,
        grouped=not is_small(piece_laps),
    )


def rewrite_all_laps(laps: DataFrame, column: str, value: Column) -> RewrittenLaps:
    """Set `column` to the expression `value` on all laps, for bulk jobs that touch most pieces anyway."""
    before = laps.filter(~value.eqNullSafe(F.col(column)))
    changes = [
        as_changes(before, UPDATE_BEFORE),
        as_changes(before.withColumn(column, value), UPDATE_AFTER),
    ]
    return RewrittenLaps(
        laps.withColumn(column, value), None, union_by_name(changes), [column]
    )


def as_changes(laps: DataFrame, change_type: str) -> DataFrame:
    return laps.select(F.lit(change_type).alias("change_type"), *LAP.columns)


def with_signed_count(changes: DataFrame) -> DataFrame:
    """Add `n_laps` for incremental sums: 1 for inserts and after images, -1 for deletes and before images."""
    return changes.withColumn("n_laps", F.expr(f"if({_IS_NEW_STATE}, 1L, -1L)"))


def latest_lap_states(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest lap state per `keys`, which must include id_lap, and whether it still `is_stored`."""
    value_columns = ", ".join(column for column in LAP.columns if column not in keys)
    latest = F.expr(
        f"max(struct(commit_no, {_IS_NEW_STATE} AS is_stored, {value_columns})) AS last"
    )
    return changes.groupBy(*keys).agg(latest).select(*keys, "last.*").drop("commit_no")


def net_changes(changes: DataFrame) -> DataFrame:
    """Collapse the change rows of consecutive commits into net changes, without `commit_no`.

    Laps that were inserted and then deleted, or that ended up unchanged, produce no rows.
    """
    state = f"struct(commit_no, {_IS_NEW_STATE} AS is_new, struct({', '.join(LAP.columns)}) AS lap)"
    first_last = changes.groupBy(LAP.id).agg(
        F.expr(f"min({state}) AS first"), F.expr(f"max({state}) AS last")
    )
    changed = first_last.selectExpr(
        "if(first.is_new, NULL, first.lap) AS old",
        "if(last.is_new, last.lap, NULL) AS new",
    ).filter("old IS DISTINCT FROM new")
    unpivot_sql = f"""stack(2,
        if(new IS NULL, '{DELETE}', '{UPDATE_BEFORE}'), old,
        if(old IS NULL, '{INSERT}', '{UPDATE_AFTER}'), new) AS (change_type, lap)"""
    states = changed.selectExpr(unpivot_sql).filter("lap IS NOT NULL")
    return states.select("change_type", "lap.*").select(*CHANGE_COLUMNS[1:])


def revert_lap_changes(changes: DataFrame, laps: DataFrame) -> DataFrame:
    """Return `laps` with the most recent `changes` rolled back. Almost no unchanged laps are shuffled."""
    net = materialize(net_changes(changes))
    upserted_ids = net.filter(_IS_NEW_STATE).select(LAP.id)
    candidates, unchanged = split_by_keys(laps, upserted_ids, [LAP.id])
    dfs = [
        unchanged,
        candidates.join(upserted_ids, LAP.id, "left_anti"),
        net.filter(f"NOT {_IS_NEW_STATE}"),
    ]
    return union_by_name(dfs).select(*LAP.columns)
