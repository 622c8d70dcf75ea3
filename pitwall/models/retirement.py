"""Predict the probability that a lap ends in retirement, using features known before it starts.

A logistic regression on the car specification and driver aids gives the base odds. These are then
scaled by the manufacturer's ratio of observed to expected retirements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import RETIRED_STATUSES, has_status
from pitwall.models import linear
from pitwall.models.effects import with_effects
from pitwall.operators.pace import AIDS
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store, replace
from pitwall.sources.tables import Tables

_FEATURES = (
    linear.CAR_FEATURES | linear.AID_FEATURES | {"length": "ln(track_length / 4)"}
)
# Smoothing prior: at this many retirements, a manufacturer's history has the same weight as the regression.
_PRIOR_RETIREMENTS = 10


def train(laps: DataFrame, tables: Tables, model_dir: str) -> None:
    """Train on all `laps`, regardless of status, and save the model."""
    lap_counts = laps.groupBy(
        "id_track", "id_car", *AIDS, has_status(*RETIRED_STATUSES).alias("retired")
    ).count()
    training_data = linear.with_equipment(materialize(lap_counts), tables)
    coefficients = linear.fit_logistic(
        training_data, _FEATURES, "retired", weight="count"
    )

    observed = F.sum(F.when(F.col("retired"), F.col("count")).otherwise(0))
    expected = F.sum(
        F.col("count") * linear.sigmoid(linear.linear_term(_FEATURES, coefficients))
    )
    effect = F.log((observed + _PRIOR_RETIREMENTS) / (expected + _PRIOR_RETIREMENTS))
    manufacturer_effects = training_data.groupBy("id_manufacturer").agg(
        effect.alias("effect")
    )
    writes = {"id_manufacturer": replace(manufacturer_effects)}
    Store(laps.sparkSession, model_dir).commit(writes, {"coefficients": coefficients})


def score(planned_laps: DataFrame, tables: Tables, model_dir: str) -> DataFrame:
    """Add the retirement probability `risk` to planned laps, given their ids and driver aids."""
    model = Store(planned_laps.sparkSession, model_dir)
    manufacturer_effects = {"id_manufacturer": model["id_manufacturer"]}
    enriched = with_effects(
        linear.with_equipment(planned_laps, tables), manufacturer_effects
    )
    log_odds = linear.linear_term(_FEATURES, model.state["coefficients"]) + F.col(
        "effects"
    )
    return enriched.select(
        *planned_laps.columns, linear.sigmoid(log_odds).alias("risk")
    )
