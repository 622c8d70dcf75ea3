"""Incremental top-k drivers per track, with a buffer of extra rows so vacated positions are cheap to fill.

A track's *shortlist* ends with a *cutoff* row: the lap of the first excluded driver, with a null driver ID.
The list holds every best lap faster than the cutoff, or all of the track's best laps if there is no cutoff.
Changes are ranked against the list alone, which is refilled from all best laps only if it cannot fill a leaderboard.
Based on Yi, Yu, Yang, Xia and Chen, "Efficient maintenance of materialized top-k views" (2003).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.timing import DRIVER_TRACK_KEY
from pitwall.plans.joins import broadcast_if_small, union_by_name
from pitwall.sources.scratch import materialize


def update_shortlists(
    shortlists: DataFrame,
    changed_bests: DataFrame,
    load_best_laps: Callable[[DataFrame], DataFrame],
    places: int,
    spare: int = 40,
) -> DataFrame:
    """Apply `changed_bests` to `shortlists`. The top `places` rows per track form the leaderboards.

    Each best lap row has `id_driver`, `id_track` and a `lap` sort key, which is null for a retraction. The full
    set of best laps may be passed as `shortlists`. `load_best_laps` must return at least the previous best laps
    for the given tracks.
    """

    def apply_changes(bests: DataFrame) -> DataFrame:
        unchanged = bests.join(
            changed_bests.select(*DRIVER_TRACK_KEY), DRIVER_TRACK_KEY, "left_anti"
        )
        upserts = changed_bests.filter("lap IS NOT NULL").withColumn(
            "is_cutoff", F.lit(False)
        )
        return _rank_and_truncate(
            union_by_name([unchanged, upserts]).fillna({"is_cutoff": False}),
            places + spare,
        )

    updated = materialize(apply_changes(shortlists))
    underfilled = updated.filter(f"is_cutoff AND board_position <= {places}").select(
        "id_track"
    )
    if underfilled.isEmpty():
        return updated
    refilled = apply_changes(load_best_laps(underfilled)).join(
        broadcast_if_small(underfilled), "id_track", "left_semi"
    )
    return materialize(
        union_by_name([updated.join(underfilled, "id_track", "left_anti"), refilled])
    )


def _rank_and_truncate(bests: DataFrame, limit: int) -> DataFrame:
    """Rank best laps per track up to the existing or new cutoff. Each task drops excess rows before the shuffle."""
    rank_window = Window.partitionBy("id_track").orderBy("lap", F.desc("is_cutoff"))
    ranked = bests.withColumn("board_position", F.row_number().over(rank_window))
    ranked = ranked.filter(f"board_position <= {limit + 1}")
    is_past_cutoff = F.bool_or("is_cutoff").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    truncated = ranked.withColumn("is_beyond", is_past_cutoff).filter(
        "is_beyond IS NOT TRUE"
    )
    return truncated.selectExpr(
        "id_track",
        "board_position",
        f"if(board_position > {limit}, NULL, id_driver) AS id_driver",
        "lap",
        f"is_cutoff OR board_position > {limit} AS is_cutoff",
    )
