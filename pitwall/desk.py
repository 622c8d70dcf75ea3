"""Single-request write helpers for manual changes at the timing desk.

Each call builds a one-row request log that goes through the same job, validation and commit as a bulk
load, and takes about as long. For more than a few changes, build a log and use `pitwall.jobs`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from pitwall import jobs
from pitwall.operators.edits import UPDATED
from pitwall.schema import (
    CATALOG,
    CATALOG_CHANGES,
    CATALOG_EDITS,
    DELETIONS,
    DISQUALIFIED,
    DRIVER,
    ENGINE,
    FEED,
    LAP,
    LOGS,
    RULINGS,
)
from pitwall.sources.database import Database

# Number desk requests from the minimum BIGINT value to avoid colliding with any log's `seq`.
_FIRST_SEQ = -(2**63)


def insert_lap(db: Database, **sent: object) -> int:
    """Insert one lap, given as feed column values, and return its id."""
    return (
        jobs.ingest_laps(db, _build_request(db, FEED, **sent), strict=True)
        .first()
        .id_lap
    )


def correct_lap(db: Database, **sent: object) -> int | None:
    """Overwrite the times and driving aids of the lap with this key. Return its id, or None if not found."""
    corrected = jobs.correct_laps(
        db, _build_request(db, FEED, **sent), strict=True
    ).first()
    return corrected.id_lap if corrected else None


def delete_lap(db: Database, id_lap: int) -> None:
    """Delete a lap if it exists."""
    jobs.delete_laps(
        db, _build_request(db, DELETIONS, kind=LAP.name, id_lap=id_lap), strict=True
    )


def set_lap_status(
    db: Database,
    id_driver: int,
    start: datetime,
    end: datetime,
    status: str | None = DISQUALIFIED,
) -> None:
    """Set the status of a driver's laps from `start` to `end` inclusive. Pass None to clear it."""
    ruling = {
        "id_driver": id_driver,
        "start_time": start,
        "end_time": end,
        "info": status,
    }
    jobs.relabel_laps(
        db, _build_request(db, RULINGS, info_given=True, **ruling), strict=True
    )


def register_driver(
    db: Database,
    name: str,
    country: str | None = None,
    team: str | None = None,
    flag_url: str | None = None,
) -> Row:
    """Insert a driver, creating their team and country if needed. A failed insert yields a null id."""
    values = {
        "driver_name": name,
        "country_name": country,
        "team_name": team,
        "flag_url": flag_url,
    }
    return (
        jobs.register_drivers(
            db, _build_catalog_change(db, "register", DRIVER.name, **values)
        )
        .drop("seq")
        .first()
    )


def transfer_driver(db: Database, id_driver: int, **values: int | None) -> None:
    """Set a driver's `id_team`, `id_nationality` or both."""
    request = _build_catalog_change(
        db, "update", DRIVER.name, id_driver=id_driver, assigned=list(values), **values
    )
    jobs.update_drivers(db, request, strict=True)


def update_engine(db: Database, id_engine: int, **values: object) -> int | None:
    """Update an engine and return the new version's id, or None if no version is created."""
    request = _build_catalog_change(
        db, "update", ENGINE.name, id_engine=id_engine, assigned=list(values), **values
    )
    version = jobs.version_engines(db, request, strict=True).first()
    return version.id_engine if version else None


def insert(db: Database, table: str, **values: object) -> int:
    """Insert a row into one of the seven catalog tables and return its id."""
    return (
        jobs.insert_catalog_rows(
            db, _build_catalog_change(db, "insert", table, **values), strict=True
        )
        .first()
        .new_id
    )


def update(db: Database, table: str, row_id: int, **values: object) -> bool:
    """Update a catalog row's name, flag, length or specification. Return whether it was updated."""
    primary_key = {t.id: row_id for t in CATALOG if t.name == table}
    request = _build_request(
        db, CATALOG_EDITS, entity=table, assigned=list(values), **primary_key, **values
    )
    result = jobs.update_catalog_rows(db, request, strict=True).first()
    return result is not None and result.outcome == UPDATED


def delete(db: Database, table: str, row_id: int) -> None:
    """Delete a catalog row if it exists. Deleting the last driver of a team or country deletes it too."""
    request = _build_catalog_change(
        db, "delete", table, **{t.id: row_id for t in CATALOG if t.name == table}
    )
    if table == DRIVER.name:
        jobs.remove_drivers(db, request)
    else:
        jobs.delete_catalog_rows(db, request, strict=True)


def _build_catalog_change(
    db: Database, verb: str, table: str, **values: object
) -> DataFrame:
    if table not in (t.name for t in CATALOG):
        raise ValueError(f"{table} is not a catalog table")
    return _build_request(db, CATALOG_CHANGES, verb=verb, entity=table, **values)


def _build_request(db: Database, log: str, **values: object) -> DataFrame:
    schema = StructType.fromDDL(LOGS[log])
    if unknown_columns := values.keys() - set(schema.names):
        raise ValueError(f"{log} has no column {', '.join(sorted(unknown_columns))}")
    request = {
        "seq": _FIRST_SEQ + db.store.version,
        "received_at": datetime.now(),
        **values,
    }
    return db.spark.createDataFrame([request], schema)
