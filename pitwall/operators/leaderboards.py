"""Best laps: leaderboards, starting grids, personal bests, ideal laps and track records.

Laps are aggregated to best times before ranking. Deleted drivers keep their positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import truncate_to_day
from pitwall.functions.laps import (
    QUALIFYING,
    SPLIT_TOLERANCE_MS,
    SPLITS,
    validated_status,
    clean_lap_time,
    is_clean,
    has_status,
    split_residual,
)
from pitwall.operators.rulings import (
    build_effective_periods,
    read_rulings,
    effective_status,
    with_ruling,
)
from pitwall.plans.heavy_hitters import skew_join, skew_join_all
from pitwall.plans.joins import union_by_name
from pitwall.plans.ordered import (
    following,
    group_min,
    forward_fill,
    min_before,
    ordered_groups,
    previous_non_null,
    row_number,
)
from pitwall.schema import DRIVER_TRACK_CAR_KEY
from pitwall.sources.database import laps_by_month, prefilter_laps_by_driver
from pitwall.sources.lap_changes import latest_lap_states
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

_LEADERBOARD_KEY = ["id_track", "id_driver"]
_OUTCOME_SQL = "if(was_built, 'updated', 'inserted') AS outcome"


def best_laps(
    laps: DataFrame, keys: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the fastest clean lap per key as `best_ms`, `set_at` and `extra_columns`. Ties go to the earliest."""
    lap_struct = F.expr(
        f"struct({', '.join(['laptime_ms AS best_ms', 'date_time AS set_at', *extra_columns])})"
    )
    return (
        laps.filter(is_clean())
        .groupBy(*keys)
        .agg(F.min(lap_struct).alias("best"))
        .select(*keys, "best.*")
    )


def track_leaderboard(stored: Tables) -> DataFrame:
    """Return each driver's best lap per track, with position, gaps and current names."""
    bests = materialize(
        best_laps(stored["lap"], _LEADERBOARD_KEY, ["id_lap", "id_car"])
    )
    best_ms = F.col("best_ms")
    leaderboard = (
        ordered_groups(bests, ["id_track"], ["best_ms", "id_driver"])
        .rank(
            "board_position",
            ["best_ms"],
            leader_ms=group_min(best_ms),
            above_ms=previous_non_null(best_ms),
        )
        .add(faster_ms=forward_fill(F.expr("nullif(above_ms, best_ms)")))
    )
    dimensions = {
        "id_driver": materialize(driver_details(stored)),
        "id_car": stored["car"],
    }
    return skew_join_all(
        leaderboard.rows, dimensions, _LEADERBOARD_KEY, drawn_from=bests
    ).selectExpr(
        *_LEADERBOARD_KEY,
        "id_lap",
        "best_ms",
        "board_position",
        "best_ms - leader_ms AS gap_ms",
        "best_ms - faster_ms AS interval_ms",
        "driver_name",
        "team_name",
        "flag_url",
        "car_name",
    )


def driver_details(stored: Tables) -> DataFrame:
    """Join each driver to their current team and nationality."""
    with_team = stored["driver"].join(stored["team"], "id_team", "left")
    return with_team.join(stored["nationality"], "id_nationality", "left")


def leaderboard_after_rulings(laps: DataFrame, ruling_log: DataFrame) -> DataFrame:
    """Return entries whose best time or position changes after applying sector validation, then rulings."""
    validated_laps = laps.select(
        "id_lap",
        *_LEADERBOARD_KEY,
        "date_time",
        "laptime_ms",
        clean_lap_time().alias("old_ms"),
        validated_status().alias("lap_info"),
    )
    laps_with_rulings = with_ruling(
        validated_laps, build_effective_periods(read_rulings(ruling_log))
    )
    bests = (
        laps_with_rulings.withColumn("lap_info", effective_status())
        .groupBy(*_LEADERBOARD_KEY)
        .agg(F.min("old_ms").alias("old"), F.min(clean_lap_time()).alias("new"))
        .unpivot(_LEADERBOARD_KEY, ["old", "new"], "board", "best_ms")
        .filter("best_ms IS NOT NULL")
    )
    leaderboards = ordered_groups(
        materialize(bests), ["board", "id_track"], ["best_ms", "id_driver"]
    )
    pivot_exprs = [
        F.expr(
            f"max({metric}) FILTER (WHERE board = '{version}') AS {version}_{metric}"
        )
        for metric in ("best_ms", "position")
        for version in ("old", "new")
    ]
    comparison = (
        leaderboards.rank("position", ["best_ms"])
        .rows.groupBy(*_LEADERBOARD_KEY)
        .agg(*pivot_exprs)
    )
    return comparison.filter(
        "NOT (old_best_ms <=> new_best_ms AND old_position <=> new_position)"
    )


def qualifying_order(laps: DataFrame) -> DataFrame:
    """Build the grid per track and day, ordered by stage reached, best time in that stage, then when it was set."""
    stage_rank_sql = f"array_position(reverse(array{QUALIFYING}), rtrim(lap_info))"
    attempt_sql = f"""struct({stage_rank_sql} AS stages_to_go, laptime_ms AS best_ms, date_time,
        rtrim(lap_info) AS stage)"""
    bests = (
        laps.filter(has_status(*QUALIFYING) & F.expr("laptime_ms > 0"))
        .groupBy(
            "id_track", truncate_to_day("date_time").alias("lap_date"), "id_driver"
        )
        .agg(F.expr(f"min({attempt_sql}) AS best"))
    )
    grid = ordered_groups(
        materialize(bests), ["id_track", "lap_date"], ["best", "id_driver"]
    )
    return grid.add(
        grid_position=row_number(), pole=group_min(F.col("best"))
    ).rows.selectExpr(
        "id_track",
        "lap_date",
        "id_driver",
        "best.stage",
        "best.best_ms",
        "grid_position",
        "best.best_ms - pole.best_ms AS gap_ms",
    )


def find_improved_bests(
    current_bests: DataFrame, candidate_bests: DataFrame
) -> DataFrame:
    """Return the `best_laps` rows that are new or beat the current best. Inserted entries always stay 'inserted'."""
    return (
        candidate_bests.join(
            _to_current_bests(current_bests), DRIVER_TRACK_CAR_KEY, "left"
        )
        .filter("standing IS NULL OR struct(best_ms, set_at) < standing")
        .selectExpr(*candidate_bests.columns, _OUTCOME_SQL)
    )


def recompute_affected_bests(
    current_bests: DataFrame, changes: DataFrame, stored: Tables
) -> DataFrame:
    """Return the personal bests altered by `changes`, given `current_bests` for their driver/track/car keys.

    Each row has the new time, which may be slower, or nulls if no clean lap remains. Stored laps are
    read only if a current best lap was itself changed, and only for those keys.
    """
    changed_laps = latest_lap_states(changes, [*DRIVER_TRACK_CAR_KEY, "id_lap"])
    lap_versions = changes.selectExpr(
        *DRIVER_TRACK_CAR_KEY, "laptime_ms AS best_ms", "date_time AS set_at"
    )
    invalidated_keys = materialize(
        current_bests.join(lap_versions, lap_versions.columns, "left_semi").select(
            *DRIVER_TRACK_CAR_KEY
        )
    )
    valid_bests = current_bests.join(
        invalidated_keys, DRIVER_TRACK_CAR_KEY, "left_anti"
    )
    candidate_dfs = [changed_laps.filter("is_stored"), bests_to_laps(valid_bests)]
    if not invalidated_keys.isEmpty():
        candidate_dfs.append(
            prefilter_laps_by_driver(
                stored, laps_by_month(stored), invalidated_keys, DRIVER_TRACK_CAR_KEY
            )
        )
    new_bests = best_laps(union_by_name(candidate_dfs), DRIVER_TRACK_CAR_KEY)
    return (
        changes.select(*DRIVER_TRACK_CAR_KEY)
        .distinct()
        .join(new_bests, DRIVER_TRACK_CAR_KEY, "left")
        .join(_to_current_bests(current_bests), DRIVER_TRACK_CAR_KEY, "left")
        .filter("NOT (best_ms <=> standing.best_ms AND set_at <=> standing.set_at)")
        .selectExpr(*new_bests.columns, _OUTCOME_SQL)
    )


def bests_to_laps(bests: DataFrame) -> DataFrame:
    """Rename `best_laps` columns to match the lap schema so that the rows can be re-aggregated."""
    return bests.withColumnsRenamed({"best_ms": "laptime_ms", "set_at": "date_time"})


def _to_current_bests(bests: DataFrame) -> DataFrame:
    best_sql = "struct(best_ms, set_at) AS standing"
    was_built_sql = "outcome != 'inserted' AS was_built"
    return bests.selectExpr(*DRIVER_TRACK_CAR_KEY, best_sql, was_built_sql)


def ideal_laps(laps: DataFrame) -> DataFrame:
    """Sum the best sectors per driver, track and car, using clean laps whose splits match the lap time."""
    valid_laps = laps.filter(
        is_clean() & (F.abs(split_residual()) <= SPLIT_TOLERANCE_MS)
    )
    ideal_ms = F.expr(" + ".join(f"min({split})" for split in SPLITS))
    driver_ideals = valid_laps.groupBy(*DRIVER_TRACK_CAR_KEY).agg(
        F.min("laptime_ms").alias("best_ms"), ideal_ms.alias("ideal_ms")
    )
    track_ideals = valid_laps.groupBy("id_track").agg(ideal_ms.alias("track_ideal_ms"))
    return skew_join(
        driver_ideals,
        materialize(track_ideals),
        ["id_track"],
        "inner",
        DRIVER_TRACK_CAR_KEY,
    ).selectExpr(
        *driver_ideals.columns, "best_ms - ideal_ms AS gain_ms", "track_ideal_ms"
    )


def track_record_history(laps: DataFrame) -> DataFrame:
    """Return every clean lap that was strictly faster than all earlier clean laps on its track.

    A record must beat the best time of all earlier hours. Few hours contain such a lap, so
    prefiltering by hour leaves very few laps to sort.
    """
    hour = F.window("date_time", "1 hour").getField("start").alias("hour")
    clean_laps = laps.filter(is_clean()).select("*", hour)
    prior_hours_window = (
        Window.partitionBy("id_track")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_hours = (
        clean_laps.groupBy("id_track", "hour")
        .agg(F.min("laptime_ms").alias("best_ms"))
        .withColumn("to_beat", F.min("best_ms").over(prior_hours_window))
        .filter("to_beat IS NULL OR best_ms < to_beat")
    )
    candidates = (
        clean_laps.join(materialize(record_hours), ["id_track", "hour"])
        .filter("to_beat IS NULL OR laptime_ms < to_beat")
        .selectExpr(
            "id_lap",
            *_LEADERBOARD_KEY,
            "date_time AS set_at",
            "laptime_ms AS record_ms",
        )
    )
    is_record = F.expr("to_beat IS NULL OR record_ms < to_beat")
    history = (
        ordered_groups(
            materialize(candidates), ["id_track"], ["set_at", "record_ms", "id_lap"]
        )
        .add(to_beat=min_before(F.col("record_ms")))
        .add(broken_at=following(F.when(is_record, F.col("set_at"))))
    )
    return history.rows.filter(is_record).selectExpr(
        *candidates.columns, "to_beat - record_ms AS gain_ms", "broken_at"
    )
