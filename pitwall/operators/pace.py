"""Driver pace analysis: sessions, stints, pit stops, form and driver aids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import truncate_to_day
from pitwall.functions.laps import PIT_STOP, clean_lap_time, is_clean, has_status
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.ordered import (
    exact_median,
    forward_fill,
    ordered_groups,
    previous_non_null,
    row_number,
)
from pitwall.plans.spans import sessionize
from pitwall.schema import DRIVER_TRACK_CAR_KEY
from pitwall.sources.scratch import materialize

# A gap longer than this between consecutive lap end times starts a new session.
SESSION_PAUSE_S = 30 * 60
AIDS = ("abs_setting", "traction_control_setting", "esp")

_SESSION_GAP_SQL = f"INTERVAL {SESSION_PAUSE_S} SECONDS"
_FLAT_SLOPE_THRESHOLD = 1e-6


def driving_sessions(laps: DataFrame) -> DataFrame:
    """Sessionize laps by driver, track and car, returning each session's best lap and standard deviation."""
    events = laps.withColumn("best_ms", clean_lap_time()).selectExpr(
        *DRIVER_TRACK_CAR_KEY,
        "date_time AS first_at",
        "date_time AS last_at",
        "1 AS n_laps",
        "laptime_ms AS total_ms",
        "best_ms",
        "if(best_ms IS NULL, 0, 1) AS n_clean",
        "best_ms AS clean_ms",
        "CAST(best_ms AS DECIMAL(14, 0)) * CAST(best_ms AS DECIMAL(14, 0)) AS squares",
    )
    sum_aggs = dict.fromkeys(
        ["n_laps", "total_ms", "n_clean", "clean_ms", "squares"], F.sum
    )
    sessions = sessionize(
        events, DRIVER_TRACK_CAR_KEY, SESSION_PAUSE_S, {**sum_aggs, "best_ms": F.min}
    )
    # Use exact integer arithmetic until the last step to avoid precision loss on near-equal lap times.
    variance_numerator_sql = "CAST(n_clean * squares - CAST(clean_ms AS DECIMAL(19, 0)) * clean_ms AS DOUBLE)"
    return sessions.selectExpr(
        *DRIVER_TRACK_CAR_KEY,
        "first_at AS first_lap_at",
        "last_at AS last_lap_at",
        "n_laps",
        "total_ms",
        "best_ms",
        f"if(n_clean > 1, sqrt({variance_numerator_sql} / n_clean / (n_clean - 1)), NULL) AS stddev_ms",
    )


def stint_pace(laps: DataFrame, min_clean_laps: int = 3) -> DataFrame:
    """Compute the mean lap time and its trend per stint. A stint ends at a pit stop or a session gap."""
    lap_times = laps.select(
        *DRIVER_TRACK_CAR_KEY,
        "date_time",
        "id_lap",
        clean_lap_time().alias("clean_ms"),
        has_status(PIT_STOP).alias("pitted"),
    )
    same_stint_sql = (
        f"NOT before.pitted AND date_time <= before.date_time + {_SESSION_GAP_SQL}"
    )
    stint_laps = (
        ordered_groups(lap_times, DRIVER_TRACK_CAR_KEY, ["date_time", "id_lap"])
        .add(
            place=row_number(),
            before=previous_non_null(F.struct("date_time", "pitted")),
        )
        .add(
            opener=forward_fill(
                F.expr(f"if({same_stint_sql}, NULL, struct(id_lap, place))")
            )
        )
    )
    stints = stint_laps.rows.groupBy(
        *DRIVER_TRACK_CAR_KEY, F.col("opener.id_lap").alias("id_first_lap")
    ).agg(
        F.count("*").alias("n_laps"),
        F.count("clean_ms").alias("n_clean"),
        F.avg("clean_ms").alias("mean_ms"),
        F.expr("regr_slope(clean_ms, place - opener.place) AS slope"),
    )
    return stints.filter(f"n_clean >= {min_clean_laps}").selectExpr(
        "id_first_lap",
        "n_laps",
        "n_clean",
        "mean_ms",
        f"if(abs(slope) <= {_FLAT_SLOPE_THRESHOLD}, 0D, slope) AS slope_ms",
    )


def pit_time_loss(laps: DataFrame) -> DataFrame:
    """Compute the median pit lap time loss per track, relative to the last clean lap within the session gap."""
    is_pit_stop = has_status(PIT_STOP) & F.expr("laptime_ms > 0")
    pit_or_clean_laps = laps.withColumn("clean", is_clean()).filter(
        is_pit_stop | F.col("clean")
    )
    clean_lap = F.expr("if(clean, struct(date_time, laptime_ms), NULL)")
    ordered_laps = ordered_groups(
        pit_or_clean_laps, DRIVER_TRACK_CAR_KEY, ["date_time", "clean", "id_lap"]
    )
    loss_sql = f"if(date_time <= baseline.date_time + {_SESSION_GAP_SQL}, laptime_ms - baseline.laptime_ms, NULL)"
    pit_stops = materialize(
        ordered_laps.add(baseline=previous_non_null(clean_lap))
        .rows.filter("NOT clean")
        .selectExpr("id_track", f"{loss_sql} AS loss_ms")
    )
    counts = pit_stops.groupBy("id_track").agg(
        F.count("*").alias("n_stops"), F.count("loss_ms").alias("n_measured")
    )
    medians = exact_median(pit_stops, ["id_track"], "loss_ms", "median_loss_ms")
    return counts.join(medians, "id_track", "left")


def driver_form(laps: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each driver's pace relative to the track means, daily and over a rolling `window_days` window."""
    clean_laps = laps.filter(is_clean())
    track_means = materialize(
        clean_laps.groupBy("id_track").agg(F.avg("laptime_ms").alias("mean_ms"))
    )
    daily_totals = (
        skew_join(clean_laps, track_means, ["id_track"], "inner", identity=["id_lap"])
        .groupBy("id_driver", truncate_to_day("date_time").alias("lap_date"))
        .agg(F.count("*").alias("n_laps"), F.expr("sum(laptime_ms / mean_ms) AS paces"))
    )
    # Each driver has at most one row per day, which bounds the window partition size.
    rolling_window = (
        Window.partitionBy("id_driver")
        .orderBy(F.unix_date("lap_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_lap_count = F.sum("n_laps").over(rolling_window)
    return daily_totals.select(
        "id_driver",
        "lap_date",
        F.expr("paces / n_laps AS day_pace"),
        rolling_lap_count.alias(f"n_laps_{window_days}d"),
        (F.sum("paces").over(rolling_window) / rolling_lap_count).alias(
            f"pace_{window_days}d"
        ),
    )


def driver_aid_effect(laps: DataFrame) -> DataFrame:
    """Compute the median ratio of lap time to the driver/track/car best, per aid and setting.

    Only driver/track/car combinations that used more than one setting of the aid are included.
    """
    stack_args_sql = ", ".join(f"'{aid}', CAST({aid} AS INT)" for aid in AIDS)
    aid_settings = (
        laps.filter(is_clean())
        .selectExpr(
            *DRIVER_TRACK_CAR_KEY,
            "laptime_ms",
            f"stack({len(AIDS)}, {stack_args_sql}) AS (aid, setting)",
        )
        .filter("setting IS NOT NULL")
    )
    multi_setting_bests = (
        aid_settings.groupBy("aid", *DRIVER_TRACK_CAR_KEY)
        .agg(
            F.expr("if(min(setting) < max(setting), min(laptime_ms), NULL) AS best_ms")
        )
        .filter("best_ms IS NOT NULL")
    )
    laps_with_best = aid_settings.join(
        materialize(multi_setting_bests), ["aid", *DRIVER_TRACK_CAR_KEY]
    )
    ratios = materialize(
        laps_with_best.withColumn("ratio", F.expr("laptime_ms / best_ms"))
    )
    counts = ratios.groupBy("aid", "setting").agg(
        F.count("*").alias("n_laps"),
        F.count_distinct(*DRIVER_TRACK_CAR_KEY).alias("n_groups"),
    )
    medians = exact_median(ratios, ["aid", "setting"], "ratio", "median_ratio")
    return counts.join(medians, ["aid", "setting"])
