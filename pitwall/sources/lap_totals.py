"""Pre-aggregated lap totals that serve race length and drivetrain share queries without scanning laps.

A commit appends signed deltas for its changed rows without reading existing totals, so maintenance cost
scales with the size of the change. Readers sum the deltas per key, and compaction persists those sums. The
totals reference dimensions only by id, so renaming a track or changing a car's drivetrain leaves them valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.plans.joins import bloom_filter_by_keys
from pitwall.plans.sizes import is_small
from pitwall.sources.months import LAP_MONTH, with_month
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store, Write

# `n_laps` and `total_ms` per driver and track, at `day` and `minute` grain. Both are sorted by driver.
DAY_TOTALS = "lap_day_totals"
MINUTE_TOTALS = "lap_minute_totals"
# A time range can end mid-minute. In most minutes all laps share one timestamp, stored as the total's `instant`.
# Minutes with several timestamps, such as those of a guest account, are broken down by `instant` here.
INSTANT_TOTALS = "lap_instant_totals"
# `n_laps` per car and track.
CAR_COUNTS = "lap_car_counts"
LAP_TOTALS = (DAY_TOTALS, MINUTE_TOTALS, INSTANT_TOTALS, CAR_COUNTS)

_DRIVER_TRACK_KEY = ["id_driver", "id_track"]


def epoch_day_sql(timestamp: str) -> str:
    """Return a SQL expression for days since the Unix epoch."""
    return f"CAST(unix_date(CAST({timestamp} AS DATE)) AS BIGINT)"


def epoch_minute_sql(timestamp: str) -> str:
    """Return a SQL expression for minutes since the Unix epoch."""
    return f"({epoch_day_sql(timestamp)} * 1440 + hour({timestamp}) * 60 + minute({timestamp}))"


def minutes_driven(store: Store, drivers: DataFrame) -> DataFrame:
    """Return the `start_time` and `end_time` of each minute in which one of `drivers` has a lap.

    Also matches on track if `drivers` has `id_track`. The result may include a few false positives.
    """
    keys = [column for column in _DRIVER_TRACK_KEY if column in drivers.columns]
    minute_totals = store.lookup(MINUTE_TOTALS, drivers, keys, like=drivers).filter(
        "n_laps > 0"
    )
    start_sql = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + minute * INTERVAL '1' MINUTE"
    return minute_totals.selectExpr(
        f"{start_sql} AS start_time", f"{start_sql} + INTERVAL '1' MINUTE AS end_time"
    )


def lap_total_writes(laps: DataFrame, lazily: bool = False) -> dict[str, Write]:
    """Build a write for each table in `LAP_TOTALS`, weighting each row of `laps` by `n_laps`.

    Minute totals have about as many rows as the laps, so for large inputs they are materialized in a single
    shuffle that also range-partitions them for storage. Set `lazily` to skip this, e.g. when defining a view.
    """
    sums = [
        F.expr("sum(n_laps) AS n_laps"),
        F.expr("sum(n_laps * laptime_ms) AS total_ms"),
    ]
    grains = {
        "day": epoch_day_sql("date_time"),
        "minute": epoch_minute_sql("date_time"),
        "instant": "date_time",
    }
    laps_with_grains = with_month(laps).withColumns(
        {grain: F.expr(sql) for grain, sql in grains.items()}
    )

    def aggregate_by(
        grain: str, df: DataFrame = laps_with_grains, *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(LAP_MONTH, *_DRIVER_TRACK_KEY, grain).agg(*extra_aggs, *sums)

    def build_write(totals: DataFrame, grain: str, grouped: bool = False) -> Write:
        nonzero_totals = totals.filter("n_laps != 0 OR total_ms != 0")
        layout = {
            "partition_by": LAP_MONTH,
            "sort_by": [*_DRIVER_TRACK_KEY, grain],
            "grouped": grouped,
        }
        return Write(nonzero_totals, sums=["n_laps", "total_ms"], **layout)

    minute_key = [LAP_MONTH, *_DRIVER_TRACK_KEY, "minute"]
    should_materialize = not (lazily or is_small(laps))
    single_instant = F.expr(
        "if(min(instant) = max(instant), min(instant), NULL) AS instant"
    )
    if should_materialize:
        partitioned = laps_with_grains.select(
            *minute_key, "instant", "n_laps", "laptime_ms"
        ).repartitionByRange(*minute_key)
        minute_totals = materialize(aggregate_by("minute", partitioned, single_instant))
        candidates = bloom_filter_by_keys(
            laps_with_grains, minute_totals.filter("instant IS NULL"), minute_key
        )
    else:
        minute_totals = aggregate_by("minute", laps_with_grains, single_instant)
        candidates = laps_with_grains
    multi_instant_laps = candidates.join(
        minute_totals.filter("instant IS NULL"), minute_key, "left_semi"
    )
    car_counts = laps.groupBy("id_car", "id_track").agg(sums[0]).filter("n_laps != 0")
    return {
        DAY_TOTALS: build_write(aggregate_by("day"), "day"),
        MINUTE_TOTALS: build_write(minute_totals, "minute", should_materialize),
        INSTANT_TOTALS: build_write(
            aggregate_by("instant", multi_instant_laps), "instant"
        ),
        CAR_COUNTS: Write(car_counts, sums=["n_laps"]),
    }
