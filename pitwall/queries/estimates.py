"""Approximate aggregations and models. Predictions are made on laps held out from training."""

from __future__ import annotations

from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pitwall import jobs
from pitwall.functions.laps import PIT_STOP, RETIRED_STATUSES, is_clean, has_status
from pitwall.models import car_classes, effects, laptime, pit_laps, retirement, sectors
from pitwall.operators import summaries
from pitwall.sources.database import open_tables
from pitwall.sources.scratch import scratch_path

TRAIN_UNTIL = datetime(2024, 10, 1)


def _backtest(
    model: ModuleType, spark: SparkSession, data_dir: str, train_until: datetime
) -> DataFrame:
    """Train and save a model on laps up to `train_until`, then score the holdout laps with the saved model."""
    tables = open_tables(spark, data_dir)
    model_dir = scratch_path(spark, "model")
    jobs.train_model(model, tables, train_until, model_dir)
    return jobs.score_laps(model, tables, train_until, model_dir)


def laptime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of clean lap times per track and drivetrain."""
    tables = open_tables(spark, data_dir)
    return summaries.laptime_quantiles(tables["lap"], tables["car"])


def best_lap_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of a track's clean laps that are slower than each driver's best lap."""
    return summaries.best_lap_percentile(open_tables(spark, data_dir)["lap"])


def active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct driver counts per track and month, with all subtotals."""
    return summaries.active_drivers(open_tables(spark, data_dir)["lap"])


def driver_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of track, car and driver on lap time."""
    return effects.driver_car_effects(open_tables(spark, data_dir)["lap"])


def predict_laptime(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the actual, baseline (track median) and predicted time of each clean holdout lap."""
    scored_df = _backtest(laptime, spark, data_dir, train_until).filter(is_clean())
    return scored_df.select("id_lap", "laptime_ms", "baseline_ms", "predicted_ms")


def predict_retirement(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the predicted retirement risk and actual outcome of each holdout lap."""
    scored_df = _backtest(retirement, spark, data_dir, train_until)
    return scored_df.select(
        "id_lap", has_status(*RETIRED_STATUSES).alias("retired"), "risk"
    )


def detect_pit_laps(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the pit lap score and recorded pit label of each completed holdout lap."""
    scored_df = _backtest(pit_laps, spark, data_dir, train_until)
    return scored_df.select(
        "id_lap", has_status(PIT_STOP).alias("marked_pit"), "pit_score"
    )


def estimate_missing_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean laps that lack sector times, with the missing values imputed."""
    return sectors.estimate_missing_splits(open_tables(spark, data_dir)["lap"])


def cluster_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cars into six classes by power, weight and engine displacement."""
    tables = open_tables(spark, data_dir)
    return car_classes.cluster_cars(tables["car"], tables["car_engine"])
