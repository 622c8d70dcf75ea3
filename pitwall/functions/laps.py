"""Column expressions for lap statuses, clean laps and sector-time validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.schema import DISQUALIFIED

# Maximum absolute difference between the lap time and the sum of its three sector times.
SPLIT_TOLERANCE_MS = 6
SPLITS = ["split1_ms", "split2_ms", "split3_ms"]

RETIRED_STATUSES = ("DNF", "RET")
NOT_COMPLETED_STATUSES = (*RETIRED_STATUSES, DISQUALIFIED)
PIT_STOP = "PIT"
QUALIFYING = ("Q1", "Q2", "Q3")


def has_status(*statuses: str) -> Column:
    """Return whether the lap has one of the statuses, ignoring trailing spaces. Never null."""
    status_literals = ", ".join(f"'{status}'" for status in statuses)
    return F.expr(f"coalesce(rtrim(lap_info) IN ({status_literals}), false)")


def is_clean() -> Column:
    """Return whether the lap reflects real pace: timed, completed, not disqualified and not a pit stop."""
    return F.expr("laptime_ms > 0") & ~has_status(*NOT_COMPLETED_STATUSES, PIT_STOP)


def clean_lap_time() -> Column:
    """Return the lap time for clean laps, and null otherwise."""
    return F.when(is_clean(), F.col("laptime_ms"))


def started_at() -> Column:
    """Return the lap's start time; `date_time` is its end time."""
    return F.expr("date_time - laptime_ms * INTERVAL '0.001' SECOND")


def split_residual() -> Column:
    """Return the lap time minus the sum of the three sector times, or null if any is missing."""
    return F.expr(f"laptime_ms - ({' + '.join(SPLITS)})")


def fails_split_check() -> Column:
    """Return whether the absolute split residual exceeds the tolerance. Laps missing a sector pass."""
    return (F.abs(split_residual()) > SPLIT_TOLERANCE_MS).eqNullSafe(True)


def validated_status() -> Column:
    """Return the lap's status, overridden with `DISQUALIFIED` if it fails sector-time validation."""
    return F.when(fails_split_check(), DISQUALIFIED).otherwise(F.col("lap_info"))
