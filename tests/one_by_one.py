"""Sequential pure-Python reference implementation of the write rules, which the Spark jobs must match."""

from __future__ import annotations

import re
from datetime import datetime

from pitwall.schema import TABLES
from pitwall.sources.database import Database
from tests.compare import assert_same_rows
from tests.worlds import Dataset

_STATUSES = {"DNF", "RET", "DSQ", "PIT", "Q1", "Q2", "Q3"}
_CODES = {"drivetrain": {"RWD", "FWD", "AWD"}, "lap_info": _STATUSES}
_WIDTHS = {"engine_type": 5, "drivetrain": 3, "lap_info": 3}
_SPLITS = ("split1_ms", "split2_ms", "split3_ms")
_AIDS = ("abs_setting", "traction_control_setting")
_OPTIONAL_COLUMNS = {
    "id_team",
    "id_nationality",
    "engine_signature",
    *_SPLITS,
    *_AIDS,
    "esp",
    "lap_info",
}
# Exclusive bounds of each numeric column's data type. Values must also be positive.
_NUMERIC_BOUNDS = {
    **dict.fromkeys(["bhp", "displacement", "curb_weight"], (-32769, 32768)),
    **dict.fromkeys(_AIDS, (-1, 256)),
    "track_length": (-(10**7), 10**7),
}
_TABLE_BY_ID_COLUMN = {table.id: name for name, table in TABLES.items()}
_TIME_PATTERN = r"(\d\d):(\d\d):(\d\d)(?:\.(\d{1,7}))?"
_MALFORMED = object()

Receipt = tuple[str, int | None]


def trim(value):
    return value.rstrip(" ") if isinstance(value, str) else value


def in_order(log: list[dict], **filters: str) -> list[dict]:
    """Return the requests matching `filters`, deduplicated and sorted by `seq`."""
    requests = {
        r["seq"]: r
        for r in log
        if all(r[key] == value for key, value in filters.items())
    }
    return [requests[seq] for seq in sorted(requests)]


def fails_split_check(lap: dict) -> bool:
    splits = [lap[name] for name in _SPLITS]
    return None not in splits and abs(lap["laptime_ms"] - sum(splits)) > 6


def _parse_timestamp(text: str):
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)[ T]" + _TIME_PATTERN, text, re.ASCII)
    try:
        *parts, fraction = match.groups("")
        return datetime(*map(int, parts), int(fraction.ljust(6, "0")[:6]))
    except (AttributeError, ValueError):
        return _MALFORMED


def _parse_duration_ms(text: str):
    timestamp = _parse_timestamp(f"0001-01-01 {text}")
    if timestamp is _MALFORMED:
        return timestamp
    return (timestamp - datetime.min).seconds * 1000 + timestamp.microsecond // 1000


def parse_lap(sent: dict) -> dict:
    def parse(column, parser):
        return None if sent[column] is None else parser(trim(sent[column]))

    bool_literals = {"0": False, "1": True, "false": False, "true": True}
    return {
        **{
            name: trim(sent[name])
            for name in ("id_driver", "id_track", "id_car", "lap_info")
        },
        "date_time": parse("date_time", _parse_timestamp),
        **{
            name: parse(name[:-3], _parse_duration_ms)
            for name in ("laptime_ms", *_SPLITS)
        },
        **{
            n: parse(n, lambda t: int(t) if re.fullmatch("[0-9]+", t) else _MALFORMED)
            for n in _AIDS
        },
        "esp": parse("esp", lambda text: bool_literals.get(text.lower(), _MALFORMED)),
    }


def _fits_column_type(column: str, value) -> bool:
    if value is _MALFORMED:
        return False
    if column in _NUMERIC_BOUNDS:
        return _NUMERIC_BOUNDS[column][0] < value < _NUMERIC_BOUNDS[column][1]
    return not isinstance(value, str) or len(value) <= _WIDTHS.get(column, 255)


class ReferenceDatabase:
    """In-memory database with tables as dicts keyed by id. Each write returns its outcome and row id.

    Strings are normalized with `fold` before being compared for unique constraints.
    """

    def __init__(self, dataset: Dataset, fold=lambda text: text):
        self.fold = lambda value: fold(trim(value)) if isinstance(value, str) else value
        self.tables = {
            name: {r[t.id]: dict(r) for r in dataset.get(name, [])}
            for name, t in TABLES.items()
        }
        self.marks = {name: max(rows, default=0) for name, rows in self.tables.items()}
        self.marks["driver"] = max(
            [self.marks["driver"], *(r["id_driver"] for r in dataset.get("lap", []))]
        )
        self.taken = {
            key: row_id
            for name, rows in self.tables.items()
            for row_id, row in rows.items()
            for key in self._keys(name, row)
        }

    def _keys(self, table: str, row: dict) -> list[tuple]:
        return [
            (key, *(self.fold(row[c]) for c in columns))
            for key, columns in TABLES[table].unique.items()
        ]

    def fault(
        self, table: str, values: dict, parents: dict | None = None
    ) -> str | None:
        row = {field.name: trim(values[field.name]) for field in TABLES[table].fields}
        non_null = {column: value for column, value in row.items() if value is not None}
        if not all(
            _fits_column_type(column, value) for column, value in non_null.items()
        ):
            return "type"
        parents = parents or self.tables
        violations = {
            "required": row.keys() - non_null.keys() - _OPTIONAL_COLUMNS,
            "positive": any(
                non_null[c] <= 0 for c in non_null.keys() & _NUMERIC_BOUNDS.keys()
            ),
            "code": any(
                non_null[c] not in _CODES[c] for c in non_null.keys() & _CODES.keys()
            ),
            "reference": any(
                non_null[c] not in parents[_TABLE_BY_ID_COLUMN[c]]
                for c in non_null.keys() & _TABLE_BY_ID_COLUMN.keys()
            ),
            "unique": any(key in self.taken for key in self._keys(table, row)),
        }
        return next(
            (rule for rule, is_violated in violations.items() if is_violated), None
        )

    def insert(self, table: str, values: dict, parents: dict | None = None) -> Receipt:
        if rule := self.fault(table, values, parents):
            return rule, None
        row_id = self.marks[table] = self.marks[table] + 1
        row = {TABLES[table].id: row_id} | {
            f.name: trim(values[f.name]) for f in TABLES[table].fields
        }
        if table == "lap" and fails_split_check(row):
            row["lap_info"] = "DSQ"
        self.tables[table][row_id] = row
        self.taken |= dict.fromkeys(self._keys(table, row), row_id)
        return "accepted", row_id

    def insert_batch(self, sent: list[dict]) -> tuple[str, int | None, int | None]:
        """Insert laps atomically and return the outcome, the first new id and the disqualified lap count."""
        laps = list(map(parse_lap, sent))
        violations = {self.fault("lap", lap) for lap in laps}
        if violations - {None, "unique"}:
            return "invalid", None, None
        if "unique" in violations or len(
            {self._keys("lap", lap)[0] for lap in laps}
        ) < len(laps):
            return "duplicate", None, None
        ids = [self.insert("lap", lap)[1] for lap in laps]
        return "accepted", ids[0], sum(map(fails_split_check, laps))

    def register(self, request: dict) -> tuple:
        """Register a driver and return the receipt, the team and country ids, and whether each was inserted."""
        values = {
            c: trim(request[c])
            for c in ("driver_name", "country_name", "team_name", "flag_url")
        }
        if any(len(text or "") > 255 for text in values.values()):
            return "type", None, None, None, False, False
        inserted = [
            self.insert(table, values)[0] == "accepted"
            for table in ("team", "nationality")
        ]
        values["id_team"] = self.taken.get(
            ("team_name", self.fold(values["team_name"]))
        )
        values["id_nationality"] = self.taken.get(
            ("country_name", self.fold(values["country_name"]))
        )
        return (
            *self.insert("driver", values),
            values["id_team"],
            values["id_nationality"],
            *inserted,
        )

    def update_driver(self, request: dict) -> Receipt:
        row_id = request["id_driver"]
        foreign_keys = {
            c: request[c]
            for c in ("id_team", "id_nationality")
            if c in (request["assigned"] or [])
        }
        if row_id not in self.tables["driver"]:
            return "no_match", row_id
        if any(
            v is not None and v not in self.tables[_TABLE_BY_ID_COLUMN[c]]
            for c, v in foreign_keys.items()
        ):
            return "reference", row_id
        self.tables["driver"][row_id].update(foreign_keys)
        return "accepted" if foreign_keys else "ignored", row_id

    def update_engine(self, request: dict) -> Receipt:
        source = self.tables["car_engine"].get(request["id_engine"])
        assigned = request["assigned"] or []
        if source is None:
            return "no_match", None
        if not {"bhp", "engine_type", "displacement", "turbo"}.intersection(assigned):
            return "ignored", None
        version = {
            column: request[column] if column in assigned else v
            for column, v in source.items()
        }
        received_at = request["received_at"]
        timestamp = f"{received_at:%b} {received_at.day:2} {received_at:%Y} {int(f'{received_at:%I}'):2}:{received_at:%M%p}"
        version["engine_signature"] = (
            f"{trim(version['engine_signature']) or ''} MODIFIED {timestamp}"
        )
        return self.insert("car_engine", version)

    def n_children(self, table: str, row_id: int | None) -> int:
        column = TABLES[table].id
        if row_id not in self.tables[table]:
            return 0
        other_tables = (
            rows.values() for name, rows in self.tables.items() if name != table
        )
        return sum(row.get(column) == row_id for rows in other_tables for row in rows)

    def delete(self, table: str, row_id: int | None) -> Receipt:
        if row_id not in self.tables[table]:
            return "missing", row_id
        if table != "driver" and self.n_children(table, row_id):
            return "blocked", row_id
        row = self.tables[table].pop(row_id)
        for key in self._keys(table, row):
            del self.taken[key]
        if table == "driver":
            self.delete("team", row["id_team"])
            self.delete("nationality", row["id_nationality"])
        return "deleted", row_id

    def _laps_within(self, request: dict, column: str) -> list[dict]:
        start = request["start_time"]
        end = request["end_time"]
        laps = self.tables["lap"].values() if start and end else ()
        return [
            lap
            for lap in laps
            if lap[column] == request[column] and start <= lap["date_time"] <= end
        ]

    def rule(self, ruling: dict) -> Receipt:
        code = trim(ruling["info"]) if ruling["info_given"] else "DSQ"
        matched_laps = self._laps_within(ruling, "id_driver")
        if code is not None and code not in _STATUSES:
            return "code" if matched_laps else "no_match", None
        for lap in matched_laps:
            lap["lap_info"] = code
        return "accepted", None

    def correct(self, sent: dict) -> Receipt | None:
        values = parse_lap(sent)
        if (id_lap := self.taken.get(self._keys("lap", values)[0])) is None:
            return None
        del values["lap_info"]
        if (rule := self.fault("lap", values | {"lap_info": None})) in (
            "type",
            "required",
            "positive",
        ):
            return rule, id_lap
        self.tables["lap"][id_lap].update(values)
        return "accepted", id_lap

    def delete_laps(self, request: dict) -> tuple[str, int | None, int]:
        """Delete the matching laps and return the receipt and the number of laps deleted."""
        column = f"id_{request['kind']}"
        laps = self.tables["lap"]
        id_lap = request["id_lap"] if column == "id_lap" else None
        if request[column] is None or not (
            id_lap or request["start_time"] and request["end_time"]
        ):
            return "required", None, 0
        ids_to_delete = (
            laps.keys() & {id_lap}
            if id_lap
            else [r["id_lap"] for r in self._laps_within(request, column)]
        )
        for row_id in ids_to_delete:
            del self.taken[self._keys("lap", laps.pop(row_id))[0]]
        return "deleted" if ids_to_delete else "no_match", id_lap, len(ids_to_delete)

    def delete_if_asked(self, request: dict) -> None:
        """Apply a lap deletion request, ignoring it if its kind is unknown."""
        if request["kind"] in ("lap", "driver", "track", "car"):
            self.delete_laps(request)

    def edit(self, request: dict) -> Receipt:
        table = TABLES[request["entity"]]
        if (row := self.tables[table.name].get(row_id := request[table.id])) is None:
            return "missing", row_id
        updatable_columns = set(table.columns[1:]) - {"id_team", "id_nationality"}
        if not (
            values := {
                c: trim(request[c])
                for c in updatable_columns.intersection(request["assigned"] or [])
            }
        ):
            return "ignored", row_id
        for key in self._keys(table.name, row):
            del self.taken[key]
        if (rule := self.fault(table.name, row | values)) is None:
            row.update(values)
        self.taken |= dict.fromkeys(self._keys(table.name, row), row_id)
        return rule or "updated", row_id

    def change(self, request: dict) -> Receipt | None:
        verb, entity = request["verb"], request["entity"]
        match verb, entity:
            case "register", "driver":
                return self.register(request)[:2]
            case "update", "driver":
                return self.update_driver(request)
            case "update", "car_engine":
                return self.update_engine(request)
            case "insert", _ if entity in TABLES and entity != "lap":
                return self.insert(entity, request)
            case "delete", _ if entity in TABLES and entity != "lap":
                return self.delete(entity, request[TABLES[entity].id])
        return None

    def replay(self, dataset: Dataset) -> list[tuple]:
        """Replay all three logs in arrival order and return each request's log name, `seq` and receipt."""
        handlers = {
            "catalog_change": self.change,
            "lap_feed": lambda sent: self.insert("lap", parse_lap(sent)),
            "lap_ruling": self.rule,
        }
        queue = [
            (log, request)
            for log in handlers
            for request in in_order(dataset.get(log, []))
        ]
        queue.sort(key=lambda entry: entry[1]["received_at"])
        results = (
            (log, request["seq"], handlers[log](request)) for log, request in queue
        )
        return [(log, seq, *receipt) for log, seq, receipt in results if receipt]

    def assert_stored_in(self, db: Database, *table_names: str) -> None:
        """Reopen `db` and assert that the given tables and their id high-water marks match this reference."""
        reopened = Database(db.spark, db.folder)
        for name in table_names:
            rows = [
                [row[column] for column in TABLES[name].columns]
                for row in self.tables[name].values()
            ]
            assert_same_rows(reopened[name], rows)
        assert reopened.high_water(*table_names) == {
            name: self.marks[name] for name in table_names
        }
