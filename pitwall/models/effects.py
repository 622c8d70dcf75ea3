"""Decompose lap times into track, car and driver effects."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import is_clean
from pitwall.plans.heavy_hitters import skew_join_all
from pitwall.plans.joins import union_by_name
from pitwall.schema import DRIVER_TRACK_CAR_KEY
from pitwall.sources.scratch import IterationScratch, materialize


def fit_effects(
    group_stats: DataFrame, priors: Mapping[str, float], sweeps: int
) -> dict[str, DataFrame]:
    """Fit an additive model with one effect per id column using backfitting.

    Each row of `group_stats` has the id columns, a count `n` and the `total` of its `n` values. Each
    sweep sets every column's effects in turn to the mean residual after subtracting the other effects.
    A prior is a pseudo-count of zero-valued observations, which shrinks the effects of rare ids towards
    zero. Returns a DataFrame of id, `n` and `effect` per column.

    Effects are kept as columns on `group_stats`, so each updated table is broadcast or shuffled only once.
    """
    effects: dict[str, DataFrame] = {}
    updated_effects: dict[str, DataFrame] = {}
    scratch = IterationScratch(group_stats.sparkSession)
    for _ in range(sweeps):
        with scratch.next():
            for column, prior in priors.items():
                if updated_effects:
                    stale_columns = [f"{name}_effect" for name in updated_effects]
                    group_stats = materialize(
                        with_effects(
                            group_stats.drop(*stale_columns), updated_effects
                        ).drop("effects")
                    )
                other_effects_sql = _sum_effects_sql(
                    name for name in effects if name != column
                )
                mean_residual = F.expr(
                    f"sum(total - n * ({other_effects_sql})) / (sum(n) + {prior}) AS effect"
                )
                updated_effects = {
                    column: materialize(
                        group_stats.groupBy(column).agg(
                            F.expr("sum(n) AS n"), mean_residual
                        )
                    )
                }
                effects |= updated_effects
    return effects


def with_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """Join the effect tables and add their sum as the `effects` column. Unseen ids contribute 0."""
    lookups = {
        key: table.selectExpr(key, f"effect AS {key}_effect")
        for key, table in effects.items()
    }
    return skew_join_all(df, lookups).selectExpr(
        "*", f"{_sum_effects_sql(effects)} AS effects"
    )


def _sum_effects_sql(columns: Iterable[str]) -> str:
    return " + ".join(["0D", *(f"coalesce({column}_effect, 0D)" for column in columns)])


def driver_car_effects(
    laps: DataFrame, sweeps: int = 10, prior_laps: int = 5
) -> DataFrame:
    """Model clean lap times as track factor * car factor * driver factor. A factor below 1 means faster laps."""
    group_stats = (
        laps.filter(is_clean())
        .groupBy(*DRIVER_TRACK_CAR_KEY)
        .agg(F.count("*").alias("n"), F.expr("sum(ln(laptime_ms)) AS total"))
    )
    priors = {"id_track": 0, "id_car": prior_laps, "id_driver": prior_laps}
    return union_by_name(
        table.selectExpr(
            f"'{column.removeprefix('id_')}' AS category",
            f"{column} AS row_id",
            "n AS n_laps",
            "exp(effect) AS factor",
        )
        for column, table in fit_effects(
            materialize(group_stats), priors, sweeps
        ).items()
    )
