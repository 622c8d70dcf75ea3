"""Linear models whose features are SQL expressions.

Models are fitted with MLlib. Only the coefficients are kept, so scoring is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.plans.heavy_hitters import skew_join_all
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

Features = Mapping[str, str]
Coefficients = dict[str, float]

_INTERCEPT = "intercept"
_RIDGE = 1e-4
_MAX_LOG_ODDS = 30.0

# Scaled so that 0, the value imputed for nulls, represents a typical car. Outliers are
# clipped so that a few 30000 bhp engines don't dominate the fit.
CAR_FEATURES = {
    "power": "ln(if(bhp > 1500, 1500, bhp) / 350)",
    "weight": "ln(if(curb_weight > 5000, 5000, curb_weight) / 1300)",
    "displacement": "ln(displacement / 3000)",
    "turbo": "turbo",
    "front_wheel_drive": "rtrim(drivetrain) = 'FWD'",
    "all_wheel_drive": "rtrim(drivetrain) = 'AWD'",
}
AID_FEATURES = {
    "has_abs": "abs_setting IS NOT NULL",
    "abs_level": "if(abs_setting > 12, 12, abs_setting) / 12",
    "has_traction_control": "traction_control_setting IS NOT NULL",
    "traction_control_level": "if(traction_control_setting > 12, 12, traction_control_setting) / 12",
    "esp": "esp",
}


def with_equipment(df: DataFrame, tables: Tables) -> DataFrame:
    """Add each row's car, engine and track specifications, where available."""
    cars = materialize(tables["car"].join(tables["car_engine"], "id_engine", "left"))
    enriched = skew_join_all(df, {"id_car": cars, "id_track": tables["track"]})
    return enriched.drop("car_name", "engine_signature", "track_name")


def fit_least_squares(
    df: DataFrame, features: Features, label: str, weight: str = "1"
) -> Coefficients:
    """Fit a linear regression and return its coefficients. Empty input yields only a zero intercept."""
    training_data = _build_training_data(df, features, label, weight)
    if training_data.isEmpty():
        return {_INTERCEPT: 0.0}
    model = LinearRegression(weightCol="weight", regParam=_RIDGE, solver="normal").fit(
        training_data
    )
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def fit_logistic(
    df: DataFrame, features: Features, label: str, weight: str = "1"
) -> Coefficients:
    """Fit a logistic regression on a boolean label and return its log-odds coefficients."""
    training_data = _build_training_data(df, features, label, weight)
    if training_data.isEmpty():
        return {_INTERCEPT: 0.0}
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=_RIDGE, tol=1e-5
    )
    model = estimator.fit(training_data)
    # Clip the intercept, which is infinite when all labels are the same.
    intercept = max(-_MAX_LOG_ODDS, min(model.intercept, _MAX_LOG_ODDS))
    return {
        _INTERCEPT: intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def linear_term(features: Features, coefficients: Coefficients) -> Column:
    """Return the intercept plus the weighted sum of the features, treating nulls as 0."""
    expressions = {_INTERCEPT: "1", **features}
    terms = [
        f"{weight!r}D * {_number(expressions[name])}"
        for name, weight in coefficients.items()
    ]
    return F.expr(" + ".join(terms))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _number(expression: str) -> str:
    return f"coalesce(CAST(({expression}) AS DOUBLE), 0D)"


def _build_training_data(
    df: DataFrame, features: Features, label: str, weight: str
) -> DataFrame:
    """Build MLlib training data, merging duplicates into weighted rows so each iteration scans less data."""
    feature_exprs = {
        f"x{i}": expression for i, expression in enumerate(features.values())
    }
    columns = {**feature_exprs, "label": label, "weight": weight}
    numeric = df.selectExpr(
        *(f"{_number(expression)} AS {name}" for name, expression in columns.items())
    )
    aggregated = numeric.groupBy(*feature_exprs, "label").agg(
        F.sum("weight").alias("weight")
    )
    return VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(materialize(aggregated))
