"""Schemas and constraints for the eight stored tables, and schemas for the request logs.

Constraints are declarative: all validation, the audit and the insert jobs are driven by `TABLES`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Rear-, front- and all-wheel drive.
DRIVETRAINS = ("RWD", "FWD", "AWD")
# Did not finish, retired, disqualified, pit stop, and the three qualifying stages.
STATUSES = ("DNF", "RET", "DSQ", "PIT", "Q1", "Q2", "Q3")
DISQUALIFIED = "DSQ"

LAP_KEY = ["id_driver", "id_track", "id_car", "date_time"]
# Lap times are only comparable within one driver, track and car.
DRIVER_TRACK_CAR_KEY = ["id_driver", "id_track", "id_car"]

TEXT_WIDTH = 255
SMALLINT_RANGE = (-32768, 32767)
AID_RANGE = (0, 255)
LENGTH_RANGE = (-9999999.999, 9999999.999)


@dataclass(frozen=True)
class Field:
    """A stored column and its constraints. `log_name` is set if the logs use a different column name."""

    name: str
    type: str
    required: bool = False
    width: int | None = None
    bounds: tuple[float, float] | None = None
    positive: bool = False
    codes: tuple[str, ...] = ()
    parent: str | None = None
    log_name: str | None = None

    @property
    def sent_as(self) -> str:
        """The name of this column in the request logs."""
        return self.log_name or self.name


@dataclass(frozen=True)
class Table:
    """A table definition: its id column, other columns and named unique keys."""

    name: str
    id: str
    fields: tuple[Field, ...]
    unique: dict[str, list[str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [self.id, *(f.name for f in self.fields)]

    @property
    def links(self) -> list[Field]:
        """The foreign key fields."""
        return [f for f in self.fields if f.parent]

    @property
    def name_column(self) -> str | None:
        """The unique, human-readable name column. Engines and laps have none."""
        return next((key for key in self.unique if key.endswith("_name")), None)

    @property
    def ddl(self) -> str:
        return ", ".join(
            [f"{self.id} bigint", *(f"{f.name} {f.type}" for f in self.fields)]
        )


def _text_field(name: str, required: bool = True) -> Field:
    return Field(name, "string", required, width=TEXT_WIDTH)


def _foreign_key_field(name: str, parent: str, required: bool = True) -> Field:
    return Field(name, "bigint", required, parent=parent)


def _quantity_field(name: str) -> Field:
    return Field(name, "smallint", required=True, bounds=SMALLINT_RANGE, positive=True)


def _aid_field(name: str) -> Field:
    return Field(name, "smallint", bounds=AID_RANGE, positive=True)


def _duration_field(name: str, required: bool = False) -> Field:
    return Field(f"{name}_ms", "bigint", required, log_name=name)


def _unique_keys(*names: str) -> dict[str, list[str]]:
    return {name: [name] for name in names}


TEAM = Table("team", "id_team", (_text_field("team_name"),), _unique_keys("team_name"))
NATIONALITY = Table(
    "nationality",
    "id_nationality",
    (_text_field("country_name"), _text_field("flag_url")),
    _unique_keys("country_name", "flag_url"),
)
DRIVER = Table(
    "driver",
    "id_driver",
    (
        _foreign_key_field("id_team", "team", required=False),
        _foreign_key_field("id_nationality", "nationality", required=False),
        _text_field("driver_name"),
    ),
    _unique_keys("driver_name"),
)
MANUFACTURER = Table(
    "manufacturer",
    "id_manufacturer",
    (_text_field("manufacturer_name"),),
    _unique_keys("manufacturer_name"),
)
TRACK = Table(
    "track",
    "id_track",
    (
        _text_field("track_name"),
        Field(
            "track_length",
            "decimal(10,3)",
            required=True,
            bounds=LENGTH_RANGE,
            positive=True,
        ),
    ),
    _unique_keys("track_name"),
)
ENGINE = Table(
    "car_engine",
    "id_engine",
    (
        _quantity_field("bhp"),
        _text_field("engine_signature", required=False),
        Field("engine_type", "string", required=True, width=5),
        _quantity_field("displacement"),
        Field("turbo", "boolean", required=True),
    ),
)
CAR = Table(
    "car",
    "id_car",
    (
        _text_field("car_name"),
        _foreign_key_field("id_manufacturer", "manufacturer"),
        _foreign_key_field("id_engine", "car_engine"),
        Field("drivetrain", "string", required=True, width=3, codes=DRIVETRAINS),
        _quantity_field("curb_weight"),
    ),
    _unique_keys("car_name"),
)
LAP = Table(
    "lap",
    "id_lap",
    (
        _foreign_key_field("id_driver", "driver"),
        _foreign_key_field("id_track", "track"),
        _foreign_key_field("id_car", "car"),
        Field("date_time", "timestamp_ntz", required=True),
        _duration_field("laptime", required=True),
        _duration_field("split1"),
        _duration_field("split2"),
        _duration_field("split3"),
        _aid_field("abs_setting"),
        _aid_field("traction_control_setting"),
        Field("esp", "boolean"),
        Field("lap_info", "string", width=3, codes=STATUSES),
    ),
    {"lap_key": LAP_KEY},
)

CATALOG = (TEAM, NATIONALITY, DRIVER, MANUFACTURER, TRACK, ENGINE, CAR)
TABLES = {table.name: table for table in (*CATALOG, LAP)}

FEED = "lap_feed"
RULINGS = "lap_ruling"
CATALOG_CHANGES = "catalog_change"
LOOKUPS = "lookup_call"
CATALOG_EDITS = "catalog_edit"
DELETIONS = "lap_deletion"
CATALOG_FOLLOWUPS = "catalog_followup"
LAP_FOLLOWUPS = "lap_followup"
# Feed rows that correct a stored lap get their own receipts, in addition to those for the insert attempt.
CORRECTIONS = "lap_correction"

# Sort keys for processing requests: within a single log, or across multiple logs.
BY_SEQ = ("seq",)
BY_ARRIVAL_TIME = ("received_at", "seq")

# In every log, `seq` gives the order of arrival; rows with equal `seq` are redeliveries.
LOGS = {
    FEED: """
        seq bigint, batch_id bigint, received_at timestamp_ntz,
        id_driver bigint, id_track bigint, id_car bigint, date_time string,
        laptime string, split1 string, split2 string, split3 string,
        abs_setting string, traction_control_setting string, esp string, lap_info string""",
    RULINGS: """
        seq bigint, received_at timestamp_ntz, id_driver bigint,
        start_time timestamp_ntz, end_time timestamp_ntz, info_given boolean, info string""",
    CATALOG_CHANGES: """
        seq bigint, received_at timestamp_ntz, verb string, entity string, assigned array<string>,
        id_team bigint, id_nationality bigint, id_driver bigint, id_manufacturer bigint,
        id_track bigint, id_engine bigint, id_car bigint,
        team_name string, country_name string, flag_url string, driver_name string,
        manufacturer_name string, track_name string, car_name string,
        engine_signature string, engine_type string, drivetrain string,
        track_length decimal(14,3), bhp int, displacement int, curb_weight int, turbo boolean""",
    CATALOG_EDITS: """
        seq bigint, received_at timestamp_ntz, entity string, assigned array<string>,
        id_team bigint, id_nationality bigint, id_driver bigint, id_manufacturer bigint,
        id_track bigint, id_engine bigint, id_car bigint,
        team_name string, country_name string, flag_url string, driver_name string,
        manufacturer_name string, track_name string, car_name string, drivetrain string,
        track_length decimal(14,3), curb_weight int""",
    DELETIONS: """
        seq bigint, received_at timestamp_ntz, kind string,
        id_lap bigint, id_driver bigint, id_track bigint, id_car bigint,
        start_time timestamp_ntz, end_time timestamp_ntz""",
    LOOKUPS: """
        seq bigint, kind string, id_driver bigint, track_name string,
        start_time timestamp_ntz, end_time timestamp_ntz, time1 timestamp_ntz, time2 timestamp_ntz,
        id_track bigint, drivetrain string, engine_type string, turbo boolean, displacement int,
        min_weight int, max_weight int, min_bhp int, max_bhp int""",
}
# Follow-ups are regular requests that reference rows inserted by catalog changes.
LOGS |= {CATALOG_FOLLOWUPS: LOGS[CATALOG_CHANGES], LAP_FOLLOWUPS: LOGS[FEED]}


def declared_schema(name: str) -> str:
    """Return the schema of a stored table or log as a DDL string."""
    return TABLES[name].ddl if name in TABLES else LOGS[name]


def child_tables(parent: Table) -> list[Table]:
    """Return the tables with a foreign key to `parent`. Each key is named after the parent's id column."""
    return [t for t in TABLES.values() if any(f.parent == parent.name for f in t.links)]
