"""Compute each sector's share of the lap time and impute missing sector times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import SPLITS, is_clean, split_residual
from pitwall.plans.heavy_hitters import skew_join
from pitwall.sources.scratch import materialize

# Shares are scaled to integer weights so that imputed times add up exactly, to the millisecond.
_WEIGHT_SCALE = 1_000_000


def sector_shares(laps: DataFrame) -> DataFrame:
    """Return the three sectors' median `shares` of the lap time, per track."""
    medians = [
        F.expr(f"percentile_approx({split} / laptime_ms, 0.5, 1000)")
        for split in SPLITS
    ]
    complete_laps = laps.filter(split_residual().isNotNull() & F.expr("laptime_ms > 0"))
    return complete_laps.groupBy("id_track").agg(F.array(*medians).alias("shares"))


def estimate_missing_splits(laps: DataFrame) -> DataFrame:
    """Impute each clean lap's missing sector times by allocating its remaining lap time among them.

    Uses the track's shares. Tracks with no complete lap fall back to the mean across tracks, then to
    equal thirds. Laps whose known sectors already exceed the lap time are excluded.
    """
    clean_laps = laps.filter(is_clean())
    shares = materialize(sector_shares(clean_laps))
    mean_shares = shares.selectExpr(
        *(f"coalesce(avg(shares[{i}]), 1)" for i in range(len(SPLITS)))
    )
    fallback = F.lit(list(mean_shares.first()))

    weights = [
        f"if({split} IS NULL, greatest(bigint(shares[{i}] * {_WEIGHT_SCALE}), 1), 0)"
        for i, split in enumerate(SPLITS)
    ]
    laps_to_impute = (
        skew_join(
            clean_laps.filter(split_residual().isNull()),
            shares,
            ["id_track"],
            identity=["id_lap"],
        )
        .withColumn("shares", F.coalesce("shares", fallback))
        .selectExpr(
            "id_lap",
            "laptime_ms",
            *SPLITS,
            f"laptime_ms - ({' + '.join(f'coalesce({split}, 0)' for split in SPLITS)}) AS rest",
            *(
                f"{' + '.join(['0', *weights[:i]])} AS weight_upto_{i}"
                for i in range(len(SPLITS) + 1)
            ),
        )
        .filter("rest >= 0")
    )

    def cumulative_fill_sql(n_sectors: int) -> str:
        return f"rest * weight_upto_{n_sectors} DIV weight_upto_{len(SPLITS)}"

    return laps_to_impute.selectExpr(
        "id_lap",
        "laptime_ms",
        f"{' + '.join(f'int({split} IS NULL)' for split in SPLITS)} AS n_filled",
        *(
            f"coalesce({s}, {cumulative_fill_sql(i + 1)} - {cumulative_fill_sql(i)}) AS {s}"
            for i, s in enumerate(SPLITS)
        ),
    )
