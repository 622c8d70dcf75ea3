"""Data quality checks for anomalies that pass table validation but need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import clean_lap_time, is_clean, started_at
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import pairs_within_groups
from pitwall.plans.ordered import ordered_groups, row_number, running_sum
from pitwall.plans.sizes import repartition_for_fanout
from pitwall.schema import DRIVER_TRACK_CAR_KEY
from pitwall.sources.scratch import materialize


def summarize_orphan_laps(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Summarize each deleted driver's orphan laps and count the track records they still hold."""
    track_records = laps.groupBy("id_track").agg(
        F.min(clean_lap_time()).alias("record_ms")
    )
    driver_track_stats = laps.groupBy("id_driver", "id_track").agg(
        F.count("*").alias("n_laps"),
        F.sum("laptime_ms").alias("total_ms"),
        F.min("date_time").alias("first_lap_at"),
        F.max("date_time").alias("last_lap_at"),
        F.min(clean_lap_time()).alias("best_ms"),
    )
    orphan_stats = driver_track_stats.join(drivers, "id_driver", "left_anti")
    return (
        skew_join(orphan_stats, materialize(track_records), ["id_track"], "inner")
        .groupBy("id_driver")
        .agg(
            F.sum("n_laps").alias("n_laps"),
            F.sum("total_ms").alias("total_ms"),
            F.min("first_lap_at").alias("first_lap_at"),
            F.max("last_lap_at").alias("last_lap_at"),
            F.expr("count_if(best_ms = record_ms) AS n_records"),
        )
    )


def find_overlapping_laps(laps: DataFrame, tolerance_ms: int = 1000) -> DataFrame:
    """Return laps that overlap others by the same driver by more than `tolerance_ms`, with overlap counts.

    After trimming the tolerance from each lap's end, a lap overlaps those that start before it ends,
    minus those that end before it starts. Two running counts compute this without a self-join.
    """
    events = (
        laps.filter(f"laptime_ms > {tolerance_ms}")
        .withColumn("start", started_at())
        .selectExpr(
            "id_lap",
            "id_driver",
            f"stack(2, start, 1, date_time - INTERVAL {tolerance_ms} MILLISECONDS, 0) AS (at, starts)",
        )
    )
    running_counts = ordered_groups(
        events, ["id_driver"], ["at", "starts", "id_lap"]
    ).add(n_events=row_number(), n_started=running_sum(F.col("starts")))
    return (
        running_counts.rows.groupBy("id_lap", "id_driver")
        .agg(
            F.expr(
                "sum(if(starts = 1, n_started - n_events, n_started)) - 1 AS n_overlaps"
            )
        )
        .filter("n_overlaps > 0")
    )


def find_suspicious_laps(
    laps: DataFrame, min_score: float = 6.0, min_laps: int = 5
) -> DataFrame:
    """Return clean laps that are much faster than the median for their driver, track and car.

    The score is measured in median absolute deviations (MAD), which are robust to outliers.
    """
    clean_laps = laps.filter(is_clean()).select(
        "id_lap", *DRIVER_TRACK_CAR_KEY, "laptime_ms"
    )
    with_median = ordered_groups(
        clean_laps, DRIVER_TRACK_CAR_KEY, ["laptime_ms", "id_lap"]
    ).median("median_ms", "n_laps")
    deviations = with_median.rows.filter(f"n_laps >= {min_laps}").selectExpr(
        *clean_laps.columns, "median_ms", "abs(laptime_ms - median_ms) AS distance"
    )
    ordered_deviations = ordered_groups(
        materialize(deviations), DRIVER_TRACK_CAR_KEY, ["distance", "id_lap"]
    )
    score_expr = "try_divide(median_ms - laptime_ms, mad_ms) AS score"
    scored_laps = ordered_deviations.median("mad_ms", "n_laps").rows.selectExpr(
        "id_lap", "median_ms", "mad_ms", score_expr
    )
    return scored_laps.filter(F.col("score") > min_score)


def find_similar_driver_names(drivers: DataFrame) -> DataFrame:
    """Return pairs of drivers whose names are within edit distance 1 after normalizing case and spacing.

    Two distinct names are one edit apart if and only if they match the same single-wildcard pattern, where
    the wildcard matches one character in each name or none in the shorter one. The pattern hash is used
    as a blocking key, so nearly every candidate pair is a match.
    """
    normalized_name = "trim(regexp_replace(lower(driver_name), ' +', ' '))"
    driver_names = materialize(
        drivers.selectExpr("id_driver", f"{normalized_name} AS name")
    )
    patterns = (
        repartition_for_fanout(driver_names.select("name").distinct())
        .selectExpr("name", "explode(sequence(0, length(name))) AS blank")
        .selectExpr(
            "name",
            "blank",
            "explode(if(blank < length(name), array(0, 1), array(0))) AS fill",
        )
        .selectExpr(
            "name",
            "xxhash64(blank, left(name, blank), substr(name, blank + fill + 1)) AS pattern",
        )
    )
    shared_patterns = patterns.groupBy("pattern").count().filter("count > 1")
    candidates = patterns.join(materialize(shared_patterns), "pattern", "left_semi")
    fuzzy_matches = (
        pairs_within_groups(materialize(candidates), ["pattern"], "name")
        .filter("levenshtein(first, second, 1) = 1")
        .select("first", "second")
        .distinct()
        .join(driver_names.toDF("a", "first"), "first")
        .join(driver_names.toDF("b", "second"), "second")
        .selectExpr(
            "least(a, b) AS id_driver", "greatest(a, b) AS id_other", "1 AS distance"
        )
    )
    exact_matches = pairs_within_groups(driver_names, ["name"], "id_driver").selectExpr(
        "first", "second", "0"
    )
    return fuzzy_matches.union(exact_matches)
