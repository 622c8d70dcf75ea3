"""Aggregates over the full lap table. Tasks build small sketches, and only those are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import truncate_to_month
from pitwall.functions.laps import is_clean
from pitwall.plans.heavy_hitters import skew_join
from pitwall.sources.scratch import materialize

# A quantile's rank error is at most the group's lap count divided by this value.
_QUANTILE_ACCURACY = 1000
_PERCENTILE_STEPS = 200
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def laptime_quantiles(laps: DataFrame, cars: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 of clean lap times per track and drivetrain, plus an 'ALL' rollup."""
    drivetrains = cars.selectExpr("id_car", "rtrim(drivetrain) AS drivetrain")
    return (
        skew_join(
            laps.filter(is_clean()),
            drivetrains,
            ["id_car"],
            "inner",
            identity=["id_lap"],
        )
        .selectExpr(
            "id_track", "laptime_ms", "explode(array(drivetrain, 'ALL')) AS drivetrain"
        )
        .groupBy("id_track", "drivetrain")
        .agg(
            F.count("*").alias("n_laps"),
            F.percentile_approx(
                "laptime_ms", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
            ).alias("ms"),
        )
        .selectExpr(
            "id_track",
            "drivetrain",
            "n_laps",
            "ms[0] AS p05_ms",
            "ms[1] AS p50_ms",
            "ms[2] AS p95_ms",
        )
    )


def best_lap_percentile(laps: DataFrame) -> DataFrame:
    """Estimate the fraction of a track's clean laps slower than each driver's best, to within 0.5%."""
    clean_laps = laps.filter(is_clean())
    percentiles_sql = ", ".join(
        f"{(step + 0.5) / _PERCENTILE_STEPS}D" for step in range(_PERCENTILE_STEPS)
    )
    track_quantiles = clean_laps.groupBy("id_track").agg(
        F.expr(
            f"percentile_approx(laptime_ms, array({percentiles_sql}), {_QUANTILE_ACCURACY}) AS ladder"
        )
    )
    best_times = clean_laps.groupBy("id_driver", "id_track").agg(
        F.min("laptime_ms").alias("best_ms")
    )
    share_slower_expr = f"size(filter(ladder, rung -> rung > best_ms)) / {_PERCENTILE_STEPS} AS share_slower"
    return skew_join(
        best_times, materialize(track_quantiles), ["id_track"], "inner"
    ).selectExpr(*best_times.columns, share_slower_expr)


def active_drivers(laps: DataFrame) -> DataFrame:
    """Estimate distinct drivers per track and month, merging HyperLogLog sketches for the subtotals."""
    grain = F.expr(
        "array('track_month', 'track', 'month', 'total')[int(grouping_id())] AS grain"
    )
    return (
        laps.groupBy("id_track", truncate_to_month("date_time").alias("lap_month"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("id_driver", _REGISTER_BITS).alias("sketch"),
        )
        .cube("id_track", "lap_month")
        .agg(
            grain,
            F.sum("n").alias("n_laps"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_drivers"),
        )
        .filter("n_laps > 0")
        .select("grain", "id_track", "lap_month", "n_laps", "n_drivers")
    )


def popular_car_tracks(laps: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return the car and track pairs that account for at least 1/`support_denominator` of all laps.

    Counts are partially aggregated before the shuffle, so exact results cost little more than a sketch.
    """
    return (
        laps.groupBy("id_car", "id_track")
        .agg(
            F.count("*").alias("n_laps"),
            F.lit(laps.count()).cast("bigint").alias("n_total"),
        )
        .filter(f"n_laps * {support_denominator} >= n_total")
    )
