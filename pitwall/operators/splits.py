"""Sector split validation for newly inserted laps.

Run it on new laps only. On stored laps it would undo the rulings that reinstated them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import validated_status, fails_split_check, split_residual

SPLIT_AUDIT = "split_audit"
# Audit message template; %d is the lap id.
AUDIT_MESSAGE = "lap_id: %d laptime invalidated"


def validate_splits(laps: DataFrame) -> DataFrame:
    """Disqualify laps whose sectors don't sum to the lap time, and add `residual_ms` and `invalidated`."""
    return laps.withColumns(
        {
            "residual_ms": split_residual(),
            "invalidated": fails_split_check(),
            "lap_info": validated_status(),
        }
    )


def invalidated_laps(laps: DataFrame) -> DataFrame:
    """Return one audit message per lap that fails split validation, regardless of its status."""
    return laps.filter(fails_split_check()).select(
        "id_lap",
        split_residual().alias("residual_ms"),
        F.format_string(AUDIT_MESSAGE, "id_lap").alias("message"),
    )
