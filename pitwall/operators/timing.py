"""Race lengths and time gaps, each as exact milliseconds and as a formatted clock time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import clock_reading, millis_between
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.ordered import ordered_groups, previous_non_null
from pitwall.plans.ranges import range_totals
from pitwall.sources.scratch import materialize

DRIVER_TRACK_KEY = ["id_driver", "id_track"]
LAP_ORDER = ("date_time", "id_lap")


def instant(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A plain `lit` would interpret the value in the process time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def race_lengths(
    laps: DataFrame, tracks: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Sum lap times per driver and track for laps that ended in the range, regardless of status."""
    laps_in_range = laps.filter(
        F.col("date_time").between(instant(start), instant(end))
    )
    totals = laps_in_range.groupBy(*DRIVER_TRACK_KEY).agg(
        F.sum("laptime_ms").alias("total_ms")
    )
    track_names = tracks.select("id_track", "track_name")
    joined = skew_join(
        totals,
        track_names,
        ["id_track"],
        "inner",
        DRIVER_TRACK_KEY,
        drawn_from=laps_in_range,
    )
    return joined.select(
        "id_driver",
        "track_name",
        "total_ms",
        clock_reading("total_ms").alias("race_time"),
    )


def parse_race_length_requests(calls: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the race length requests with each track name resolved to its id, or null if unknown."""
    track_names = tracks.selectExpr("id_track", "rtrim(track_name) AS track_name")
    requests = calls.filter("kind = 'race_length'").selectExpr(
        "seq", "id_driver", "rtrim(track_name) AS track_name", "start_time", "end_time"
    )
    return skew_join(requests, track_names, ["track_name"], identity=["seq"]).drop(
        "track_name"
    )


def run_race_length_queries(
    calls: DataFrame, laps: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return the total lap time for each request, or null (not zero) if no laps match."""
    requests = materialize(parse_race_length_requests(calls, tracks).distinct())
    totals = range_totals(
        laps, requests, DRIVER_TRACK_KEY, LAP_ORDER, {"ms": F.col("laptime_ms")}
    )
    results = totals.selectExpr("seq", "if(n_points > 0, ms, NULL) AS total_ms")
    return results.withColumn("race_time", clock_reading("total_ms"))


def time_gaps(calls: DataFrame) -> DataFrame:
    """Compute `time1` minus `time2` for each time gap request."""
    return (
        calls.filter("kind = 'time_gap'")
        .select("seq", millis_between("time1", "time2").alias("gap_ms"))
        .distinct()
        .withColumn("gap_time", clock_reading("gap_ms"))
    )


def lap_gaps(laps: DataFrame) -> DataFrame:
    """Compute the time since the driver's previous lap on the track. Idle time indicates breaks or missing laps."""
    lap_struct = F.struct("id_lap", "date_time", "laptime_ms")
    with_previous = (
        ordered_groups(laps, DRIVER_TRACK_KEY, LAP_ORDER)
        .add(before=previous_non_null(lap_struct))
        .rows
    )
    return with_previous.withColumn(
        "gap_ms", millis_between("date_time", "before.date_time")
    ).selectExpr(
        "id_lap",
        "before.id_lap AS id_previous",
        "gap_ms",
        "gap_ms - laptime_ms AS idle_ms",
        "laptime_ms - before.laptime_ms AS delta_ms",
    )
