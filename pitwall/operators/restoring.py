"""Revert commits that changed laps, such as a feed from the wrong season or an overly broad delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.joins import union_by_name
from pitwall.schema import CAR, LAP, TRACK
from pitwall.sources.database import Changes
from pitwall.sources.lap_changes import (
    DELETE,
    INSERT,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    net_changes,
    rewrite_laps,
)
from pitwall.sources.tables import Tables

_INVERSE_CHANGE_TYPES = {
    INSERT: DELETE,
    DELETE: INSERT,
    UPDATE_BEFORE: UPDATE_AFTER,
    UPDATE_AFTER: UPDATE_BEFORE,
}
# No job updates the timestamp of a stored lap.
_EDITABLE_COLUMNS = [field.name for field in LAP.fields if field.name != "date_time"]


def invert_changes(changes: DataFrame) -> DataFrame:
    """Return the change rows for a single commit that reverts all the given changes."""
    cases = " ".join(
        f"WHEN '{change_type}' THEN '{inverse_type}'"
        for change_type, inverse_type in _INVERSE_CHANGE_TYPES.items()
    )
    return net_changes(changes).withColumn(
        "change_type", F.expr(f"CASE change_type {cases} END")
    )


def find_missing_parents(inverse_changes: DataFrame, stored: Tables) -> DataFrame:
    """Return the `table_name` and `row_id` of each deleted track and car referenced by a lap to reinsert.

    Drivers aren't checked, since laps are retained when their driver is deleted.
    """
    reinserts = inverse_changes.filter(F.col("change_type") == INSERT)
    return union_by_name(
        reinserts.select(table.id)
        .distinct()
        .join(stored[table.name], table.id, "left_anti")
        .selectExpr(f"'{table.name}' AS table_name", f"{table.id} AS row_id")
        for table in (TRACK, CAR)
    )


def restore_laps(inverse_changes: DataFrame, laps: DataFrame) -> Changes:
    """Apply the persisted `invert_changes` rows to the laps in the affected files, and report those rows."""
    reinserts = inverse_changes.filter(F.col("change_type") == INSERT)
    edits = inverse_changes.filter(F.col("change_type").isin(UPDATE_AFTER, DELETE))
    return Changes(
        report=inverse_changes,
        append=(
            {} if reinserts.isEmpty() else {LAP.name: reinserts.select(*LAP.columns)}
        ),
        rewritten_laps=rewrite_laps(
            laps, edits, _EDITABLE_COLUMNS, removed_if=f"change_type = '{DELETE}'"
        ),
    )
