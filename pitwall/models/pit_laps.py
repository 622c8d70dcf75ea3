"""Classify pit laps from their times, so that stewards can find unlabeled ones.

A pit lap is about twenty seconds slower than the driver's baseline for that car and track, with
the entire loss in one sector. A logistic regression combines features that measure both signals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import NOT_COMPLETED_STATUSES, PIT_STOP, SPLITS, has_status
from pitwall.models import linear
from pitwall.models.sectors import sector_shares
from pitwall.plans.heavy_hitters import skew_join
from pitwall.schema import DRIVER_TRACK_CAR_KEY
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store, replace
from pitwall.sources.tables import Tables


def _ramp_sql(millis_expr: str, start_s: int, end_s: int) -> str:
    """Return SQL for a 0-to-1 ramp from `start_s` to `end_s` in one-second steps. Nulls map to 0."""
    return f"least(greatest((floor(({millis_expr}) / 1000) - {start_s}) / {end_s - start_s}, 0), 1)"


_LOST = "laptime_ms - usual_ms"
_FEATURES = {
    "slightly_slow": _ramp_sql(_LOST, 3, 10),
    "slow": _ramp_sql(_LOST, 10, 20),
    "far_too_slow": _ramp_sql(_LOST, 60, 180),
    "only_lap": "n_like_laps = 1",
    "lacks_sector": f"{' + '.join(SPLITS)} IS NULL",
    **{
        f"slow_{split}": _ramp_sql(f"{split} - laptime_ms * shares[{i}]", 2, 10)
        for i, split in enumerate(SPLITS)
    },
}


def train(laps: DataFrame, tables: Tables, model_dir: str) -> None:
    """Train on the completed laps in `laps` and save the model."""
    completed = _filter_completed_laps(laps)
    shares = materialize(sector_shares(completed))
    training_data = _with_baseline_times(completed, tables, shares)
    coefficients = linear.fit_logistic(
        training_data.withColumn("pit", has_status(PIT_STOP)), _FEATURES, "pit"
    )
    store = Store(laps.sparkSession, model_dir)
    store.commit({"sector_shares": replace(shares)}, {"coefficients": coefficients})


def score(laps: DataFrame, tables: Tables, model_dir: str) -> DataFrame:
    """Return completed laps with a `pit_score` from 0 to 1. `laps` must be a subset of the stored laps."""
    model = Store(laps.sparkSession, model_dir)
    pit_score = linear.sigmoid(
        linear.linear_term(_FEATURES, model.state["coefficients"])
    )
    enriched = _with_baseline_times(
        _filter_completed_laps(laps), tables, model["sector_shares"]
    )
    return enriched.select(*laps.columns, pit_score.alias("pit_score"))


def _filter_completed_laps(laps: DataFrame) -> DataFrame:
    return laps.filter(F.expr("laptime_ms > 0") & ~has_status(*NOT_COMPLETED_STATUSES))


def _with_baseline_times(
    laps: DataFrame, tables: Tables, shares: DataFrame
) -> DataFrame:
    """Add track `shares` and `usual_ms`, the lower-quartile time per driver, track and car, including PIT laps."""
    quartile = F.percentile_approx("laptime_ms", 0.25, 100).alias("usual_ms")
    baselines = (
        _filter_completed_laps(tables["lap"])
        .groupBy(*DRIVER_TRACK_CAR_KEY)
        .agg(quartile, F.count("*").alias("n_like_laps"))
    )
    for join_keys, lookup in (
        (DRIVER_TRACK_CAR_KEY, materialize(baselines)),
        (["id_track"], shares),
    ):
        laps = skew_join(
            laps, lookup, join_keys, identity=["id_lap"], drawn_from=tables["lap"]
        )
    return laps
