"""Car usage by track, mileage and reliability. Laps of every status are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import truncate_to_month
from pitwall.functions.laps import RETIRED_STATUSES, has_status
from pitwall.functions.numbers import percentage
from pitwall.operators.car_search import car_specifications
from pitwall.operators.leaderboards import driver_details
from pitwall.plans.heavy_hitters import skew_join, skew_join_all, salted_join
from pitwall.plans.sizes import fits_broadcast
from pitwall.schema import DRIVER_TRACK_CAR_KEY, DRIVETRAINS
from pitwall.sources.scratch import materialize, materialize_all
from pitwall.sources.tables import Tables

_MS_PER_HOUR = 3_600_000


def drivetrain_counts(
    laps: DataFrame, cars: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the laps driven in stored cars per key, in total (`n_all`) and by drivetrain.

    If `cars` is too large to broadcast, pre-aggregate by car to avoid shuffling individual laps.
    """
    if fits_broadcast(cars.select("id_car", "drivetrain")):
        return drivetrain_totals(laps.withColumn("n_laps", F.lit(1)), cars, keys)
    return drivetrain_totals(
        laps.groupBy(*keys, "id_car").agg(F.count("*").alias("n_laps")), cars, keys
    )


def drivetrain_totals(
    per_car: DataFrame, cars: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `drivetrain_counts` from rows that each represent `n_laps` laps of one car."""
    counts = [
        F.expr(f"sum(if(rtrim(drivetrain) = '{code}', n_laps, 0)) AS {code}")
        for code in DRIVETRAINS
    ]
    with_drivetrain = per_car.join(cars.select("id_car", "drivetrain"), "id_car")
    return with_drivetrain.groupBy(*keys).agg(F.sum("n_laps").alias("n_all"), *counts)


def drivetrain_percentages(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot `drivetrain_counts` into one row per key and drivetrain, with its percentage of laps."""
    return counts.unpivot(
        [*keys, "n_all"], list(DRIVETRAINS), "drivetrain", "n_laps"
    ).select(
        *keys, "drivetrain", "n_laps", percentage("n_laps", "n_all").alias("percentage")
    )


def drivetrain_share(laps: DataFrame, cars: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the percentage of each track's laps per drivetrain, or null for a track without laps."""
    counts = drivetrain_counts(laps, cars, ["id_track"])
    all_tracks = tracks.select("id_track").join(counts, "id_track", "left").fillna(0)
    return drivetrain_percentages(all_tracks, ["id_track"])


def run_drivetrain_share_queries(
    queries: DataFrame, laps: DataFrame, cars: DataFrame
) -> DataFrame:
    """Return the percentage for each request: 0.00 for an unknown drivetrain, null for a track without laps."""
    when_clauses = " ".join(f"WHEN '{code}' THEN {code}" for code in DRIVETRAINS)
    share = percentage(f"CASE rtrim(drivetrain) {when_clauses} ELSE 0 END", "n_all")
    requests = (
        queries.filter("kind = 'drivetrain_share'")
        .select("seq", "id_track", "drivetrain")
        .distinct()
    )
    counts = materialize(drivetrain_counts(laps, cars, ["id_track"]))
    return skew_join(requests, counts, ["id_track"]).select(
        "seq", share.alias("percentage")
    )


def car_mix_monthly(stored: Tables) -> DataFrame:
    """Return the share of laps per track and month for four car attributes, and its month-over-month change."""
    month_keys = ["id_track", "lap_month"]
    attribute_keys = ["attribute_name", "attribute_value"]
    cars = car_specifications(stored["car"], stored["car_engine"])
    attributes = """stack(4,
        'drivetrain', drivetrain,
        'engine_type', engine_type,
        'turbo', CAST(turbo AS STRING),
        'manufacturer', rtrim(manufacturer_name)) AS (attribute_name, attribute_value)"""
    counts = materialize(
        stored["lap"]
        .groupBy(
            "id_track", truncate_to_month("date_time").alias("lap_month"), "id_car"
        )
        .count()
        .join(cars.join(stored["manufacturer"], "id_manufacturer"), "id_car")
        .selectExpr(*month_keys, "count", attributes)
        .groupBy(*month_keys, *attribute_keys)
        .agg(F.sum("count").alias("n_laps"))
    )
    totals = (
        counts.filter("attribute_name = 'turbo'")
        .groupBy(*month_keys)
        .agg(F.expr("sum(n_laps) AS n_all"))
    )
    previous_share_defaults = totals.selectExpr(
        "id_track", "add_months(lap_month, 1) AS lap_month", "0 AS absent"
    )

    month_window = Window.partitionBy("id_track", *attribute_keys).orderBy("lap_month")
    is_consecutive = F.lag("lap_month").over(month_window) == F.add_months(
        "lap_month", -1
    )
    previous_share = F.when(
        is_consecutive, F.lag("percentage").over(month_window)
    ).otherwise(F.col("absent"))
    change = (F.col("percentage") - previous_share).cast("decimal(15,2)")
    return (
        counts.join(
            totals.join(previous_share_defaults, month_keys, "left"), month_keys
        )
        .withColumn("percentage", percentage("n_laps", "n_all"))
        .select(
            *month_keys,
            *attribute_keys,
            "n_laps",
            "percentage",
            change.alias("change_points"),
        )
    )


def mileage_and_reliability(
    laps: DataFrame, cars: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Roll up distance and retirements by car, engine and manufacturer, with a grand total.

    A lap that ends in retirement adds time but no distance.
    """
    is_retired = has_status(*RETIRED_STATUSES)
    lap_metrics = {
        "n_laps": F.lit(1),
        "total_ms": F.col("laptime_ms"),
        "n_retired": is_retired.cast("int"),
    }
    sum_columns = [*lap_metrics, "metres"]
    lap_totals = laps.groupBy(*DRIVER_TRACK_CAR_KEY).agg(
        *(F.sum(value).alias(name) for name, value in lap_metrics.items())
    )
    lengths = tracks.selectExpr(
        "id_track", "CAST(track_length * 1000 AS BIGINT) AS metres"
    )
    grain = F.expr(
        """CASE WHEN grouping(id_car) = 0 THEN 'car' WHEN grouping(id_engine) = 0 THEN 'engine'
        WHEN grouping(id_manufacturer) = 0 THEN 'manufacturer' ELSE 'total' END AS grain"""
    )
    levels = ["id_manufacturer", "id_engine", "id_car"]
    per_driver = (
        salted_join(lap_totals, lengths, "id_track", DRIVER_TRACK_CAR_KEY)
        .withColumn("metres", F.expr("(n_laps - n_retired) * metres"))
        .groupBy("id_car", "id_driver")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    return (
        salted_join(per_driver, cars.select(*levels), "id_car", ["id_driver"])
        .rollup(*levels)
        .agg(
            grain,
            F.count_distinct("id_driver").alias("n_drivers"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .filter("n_laps > 0")
        .selectExpr(
            "grain",
            *levels,
            "n_laps",
            "n_drivers",
            "total_ms",
            "n_retired",
            "CAST(metres * 0.001 AS DECIMAL(24, 3)) AS distance_km",
            "try_divide(metres / 1000, n_retired) AS km_per_retirement",
        )
    )


def lap_details(stored: Tables) -> DataFrame:
    """Return one denormalized row per lap, with its average speed. Unmatched laps are kept, with nulls.

    The dimension tables are joined to each other first, so the laps go through three joins, not seven.
    Those results are materialized so that Spark knows their size before it shuffles any laps.
    """
    cars = stored["car"].join(stored["manufacturer"], "id_manufacturer", "left")
    cars = cars.join(stored["car_engine"], "id_engine", "left")
    drivers, cars = materialize_all(driver_details(stored), cars)
    speed = f"if(laptime_ms > 0, CAST(track_length AS DOUBLE) * {_MS_PER_HOUR} / laptime_ms, NULL)"
    dimensions = {"id_driver": drivers, "id_car": cars, "id_track": stored["track"]}
    return skew_join_all(stored["lap"], dimensions, identity=["id_lap"]).selectExpr(
        *("id_lap", "id_track", "date_time", "laptime_ms", "lap_info"),
        *("driver_name", "team_name", "country_name", "track_name"),
        *("car_name", "manufacturer_name", "drivetrain", "engine_type", "bhp"),
        f"{speed} AS speed_kmh",
    )
