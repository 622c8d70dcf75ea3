"""Predict lap times from the driver, car, track and driving aid settings.

The prediction is the track's median lap time, scaled by a regression on car specifications and aids,
and by one effect each for track, car and driver. The regression also generalizes to unseen cars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import is_clean
from pitwall.models import linear
from pitwall.models.effects import fit_effects, with_effects
from pitwall.operators.pace import AIDS
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.ordered import exact_median
from pitwall.schema import DRIVER_TRACK_CAR_KEY
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store, replace
from pitwall.sources.tables import Tables

_FEATURES = linear.CAR_FEATURES | linear.AID_FEATURES
_PRIORS = {"id_track": 0.0, "id_driver": 0.5, "id_car": 1.0}
_SWEEPS = 3
# Clip each group's lap time to between roughly half and twice the track median.
_MAX_LOG_RATIO = 0.7


def train(laps: DataFrame, tables: Tables, model_dir: str) -> None:
    """Train the model on the clean laps and save it to `model_dir`."""
    clean_laps = laps.filter(is_clean())
    baselines = materialize(
        exact_median(clean_laps, ["id_track"], "laptime_ms", "baseline_ms")
    )
    # Use group medians so that outliers from unflagged pit stops and stuck timers don't bias the fit.
    group_medians = clean_laps.groupBy(*DRIVER_TRACK_CAR_KEY, *AIDS).agg(
        F.percentile_approx("laptime_ms", 0.5, 100).alias("typical_ms")
    )
    log_ratio = f"greatest(-{_MAX_LOG_RATIO}, least(ln(typical_ms / baseline_ms), {_MAX_LOG_RATIO}))"
    group_stats = skew_join(
        group_medians, baselines, ["id_track"], "inner", DRIVER_TRACK_CAR_KEY
    )
    group_stats = group_stats.withColumn("log_ratio", F.expr(log_ratio))
    training_df = materialize(linear.with_equipment(group_stats, tables))

    coefficients = linear.fit_least_squares(training_df, _FEATURES, "log_ratio")
    residual = F.col("log_ratio") - linear.linear_term(_FEATURES, coefficients)
    mean_residuals = training_df.groupBy(*DRIVER_TRACK_CAR_KEY).agg(
        F.lit(1).alias("n"), F.avg(residual).alias("total")
    )
    model_tables = {
        "baselines": baselines,
        **fit_effects(materialize(mean_residuals), _PRIORS, _SWEEPS),
    }
    writes = {name: replace(df) for name, df in model_tables.items()}
    Store(laps.sparkSession, model_dir).commit(writes, {"coefficients": coefficients})


def score(df: DataFrame, tables: Tables, model_dir: str) -> DataFrame:
    """Add `baseline_ms` and `predicted_ms` to rows of ids and aid settings. Rows for unseen tracks are dropped."""
    model = Store(df.sparkSession, model_dir)
    matched_df = skew_join(df, model["baselines"], ["id_track"], "inner")
    features_df = with_effects(
        linear.with_equipment(matched_df, tables),
        {name: model[name] for name in _PRIORS},
    )
    log_ratio = linear.linear_term(_FEATURES, model.state["coefficients"]) + F.col(
        "effects"
    )
    prediction = (F.col("baseline_ms") * F.exp(log_ratio)).alias("predicted_ms")
    return features_df.select(*df.columns, "baseline_ms", prediction)
