"""Small test datasets of tables and logs. All names and the deliberately malformed text are synthetic.

A dataset maps each table and log name to a list of dicts; columns missing from a dict are null.
"""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pitwall.schema import LOGS, TABLES, declared_schema

Dataset = dict[str, list[dict]]

NEW_YEAR = datetime(2020, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(14,3)": pa.decimal128(14, 3),
}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in re.split(r",\s", declared_schema(name)))
    return pa.Table.from_pylist(
        rows, pa.schema([(c, _ARROW_TYPES[dtype]) for c, dtype in columns])
    )


def write(dataset: Dataset, folder: Path) -> str:
    folder.mkdir(exist_ok=True)
    for name in (*TABLES, *LOGS):
        pq.write_table(
            to_arrow_table(name, dataset.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read(folder: str) -> Dataset:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in (*TABLES, *LOGS)
    }


def log(
    spark: SparkSession, name: str, *requests: dict, first_seq: int = 1
) -> DataFrame:
    """Build a sequentially numbered request log; `received_at` defaults to 09:07 on the small dataset's date."""
    defaults = {"received_at": at(9, 7), "batch_id": 1, "info_given": False}
    rows = [
        {"seq": seq, **defaults, **request}
        for seq, request in enumerate(requests, first_seq)
    ]
    return spark.createDataFrame(to_arrow_table(name, rows), declared_schema(name))


def at(hour: int, minute: int = 0, second: int = 0, microsecond: int = 0) -> datetime:
    """Return a timestamp on the date used by `make_small_dataset`."""
    return datetime(2024, 3, 5, hour, minute, second, microsecond)


def _rows(name: str, *values: tuple) -> list[dict]:
    return [dict(zip(TABLES[name].columns, row, strict=True)) for row in values]


def make_small_dataset() -> Dataset:
    """Return a dataset of nine laps by four drivers, small enough to compute expected results by hand."""
    even_splits = (30000, 30000, 30000)
    no_aids = (None, None, None)
    return {
        "team": _rows("team", (1, "Apex"), (2, "Solo"), (3, "Idle")),
        "nationality": _rows(
            "nationality", (1, "Italy", "it.svg"), (2, "Japan", "jp.svg")
        ),
        "driver": _rows(
            "driver",
            (1, 1, 1, "Ada"),
            (2, 1, 1, "Bo"),
            (3, 2, 2, "Cy"),
            (4, None, None, "Di"),
        ),
        "manufacturer": _rows("manufacturer", (1, "Acme")),
        "track": _rows(
            "track",
            (1, "North", Decimal("5.793")),
            (2, "South", Decimal("7.004")),
            (3, "Empty", 1),
        ),
        "car_engine": _rows(
            "car_engine",
            (1, 500, "E-1", "V8", 4000, True),
            (2, 300, None, "I4", 2000, True),
            (3, 30001, "E-3", "V8", 4000, True),
        ),
        "car": _rows(
            "car",
            (1, "Alpha", 1, 1, "RWD", 1300),
            (2, "Beta", 1, 2, "FWD", 1100),
            (3, "Gamma", 1, 3, "RWD", 1500),
        ),
        "lap": _rows(
            "lap",
            (1, 1, 1, 1, at(10, 0), 90000, *even_splits, *no_aids, None),
            (2, 1, 1, 1, at(10, 2), 90006, *even_splits, *no_aids, "Q1"),
            (3, 1, 1, 2, at(10, 4), 90007, *even_splits, *no_aids, "PIT"),
            (4, 2, 1, 1, at(10, 0), 89994, *even_splits, *no_aids, None),
            (5, 2, 1, 2, at(10, 2), 89993, *even_splits, *no_aids, None),
            (6, 3, 1, 3, at(10, 0), 95000, 30000, None, 30000, *no_aids, "DNF"),
            (7, 1, 2, 1, at(10, 3), 120000, 40000, 40000, 40000, *no_aids, None),
            (8, 4, 2, 1, at(0, 0), 46800000, None, None, None, *no_aids, None),
            (9, 4, 2, 1, at(13, 0), 43200000, None, None, None, *no_aids, None),
        ),
    }


def history(
    spark: SparkSession, n_laps: int, interval_seconds: int, n_drivers: int = 4
) -> DataFrame:
    """Generate laps from the start of 2020, assigned to drivers round-robin, with decreasing lap times."""
    return spark.range(0, n_laps, 1, 4).selectExpr(
        "id + 100 AS id_lap",
        f"id % {n_drivers} + 1 AS id_driver",
        "1L AS id_track",
        "1L AS id_car",
        f"TIMESTAMP_NTZ '{NEW_YEAR}' + id * INTERVAL {interval_seconds} SECONDS AS date_time",
        "10000000 - id AS laptime_ms",
        *(f"bigint(NULL) AS split{n}_ms" for n in (1, 2, 3)),
        *(f"smallint(NULL) AS {aid}_setting" for aid in ("abs", "traction_control")),
        "true AS esp",
        "string(NULL) AS lap_info",
    )


def make_high_churn_dataset(
    seed: int, n_requests: int = 60, id_margin: int = 2
) -> Dataset:
    """Return the small dataset plus valid requests with conflicting names and ids up to max id + `id_margin`."""
    rng = random.Random(seed)
    dataset = make_small_dataset()
    dataset["lap"] = dataset["lap"][:2]
    max_ids = {
        table.id: len(dataset[name]) + id_margin for name, table in TABLES.items()
    }
    kinds = [
        ("register", "driver"),
        ("update", "driver"),
        ("delete", "driver"),
        ("update", "car_engine"),
    ] * 2
    kinds += [
        (verb, name)
        for verb in ("insert", "delete")
        for name in TABLES
        if name != "lap"
    ]
    dataset["catalog_change"], dataset["lap_feed"] = [], []
    for seq in range(n_requests):
        values = {
            column: value
            for name in TABLES
            for column, value in rng.choice(dataset[name]).items()
        }
        values |= {column: rng.randint(1, max_id) for column, max_id in max_ids.items()}
        name_columns = [key for key in values if key.endswith(("_name", "_url"))]
        values |= {
            key: f"{values[key]} II" for key in name_columns if rng.random() < 0.4
        }
        values |= dict(
            seq=seq, batch_id=seq, received_at=at(12) + timedelta(seconds=seq)
        )
        if rng.random() < 0.1:
            dataset["lap_feed"].append(
                values | dict(date_time=str(values["received_at"]), laptime="00:01:30")
            )
        else:
            assigned = rng.sample(["id_team", "id_nationality", "bhp"], 2)
            dataset["catalog_change"].append(
                values
                | dict(zip(("verb", "entity"), rng.choice(kinds)), assigned=assigned)
            )
    return dataset


def make_edge_case_dataset(seed: int) -> Dataset:
    """Generate random low-cardinality rows so that ties, duplicates and boundary cases are common."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    dataset = generator.catalog()
    dataset["lap"] = generator.laps()
    dataset["lap_feed"] = generator.as_log(generator.feed(dataset["lap"]))
    dataset["lap_ruling"] = generator.as_log([generator.ruling() for _ in range(60)])
    dataset["catalog_change"] = generator.as_log(
        [generator.change() for _ in range(260)]
    )
    dataset["lookup_call"] = generator.as_log(generator.calls())
    dataset["catalog_edit"] = generator.as_log([generator.edit() for _ in range(300)])
    dataset["lap_deletion"] = generator.as_log(
        [generator.deletion(dataset["lap"]) for _ in range(30)]
    )
    return {
        name: to_arrow_table(name, rows).to_pylist() for name, rows in dataset.items()
    }


def with_constraint_violations(dataset: Dataset) -> Dataset:
    """Return a copy of the dataset with constraint violations, simulating edits that bypassed the jobs."""
    overrides = {
        "team": [{"team_name": "Team 2  "}, {}, {"team_name": None}],
        "nationality": [{"flag_url": "Flag 2"}],
        "driver": [{"id_team": 77}, {"id_nationality": 77}],
        "track": [{}, {"id_track": 77}, {"track_length": Decimal(0)}],
        "car_engine": [{"bhp": 0}, {"displacement": -1}, {"turbo": None}],
        "car": [
            {},
            {"id_car": 77},
            {"id_engine": 77, "drivetrain": "4WD"},
            {"drivetrain": "FOUR"},
        ],
        "lap": [
            {"abs_setting": 0},
            {"abs_setting": -1},
            {"lap_info": "Q4"},
            dataset["lap"][0] | {"id_lap": 1},
        ],
    }
    return dataset | {
        name: [
            row | edit for row, edit in zip_longest(dataset[name], edits, fillvalue={})
        ]
        for name, edits in overrides.items()
    }


_BIGINT_VALUE = 2**33
_MICROSECOND = timedelta(microseconds=1)
# Covers New York's DST gap, a month boundary, the Unix epoch and the start of October.
_DAYS = [datetime(2024, 3, 10, 1, 30)] * 4 + [
    datetime(2024, 3, 31, 23),
    datetime(1969, 12, 31, 23),
    datetime(2024, 9, 30, 23),
]
_MODIFIED_SUFFIXES = [" MODIFIED Mar  5 2024  9:07AM", " MODIFIED Dec 25 2024 12:00PM"]
_STATUSES = [None] * 9 + ["DNF", "RET", "DSQ", "PIT", "PIT", "Q1", "Q1 ", "Q2", "Q3 "]
_NEAR_DUPLICATE_NAMES = [
    "Racer 1",
    "Racer 2 ",
    "RACER  1",
    " racer 1",
    "Racer 11",
    "Racér 1",
    "😀acer 1",
    "aRcer 1",
]
_IDS = {
    "id_team": [1, 2, 3, 4, 6],
    "id_nationality": [1, 2, 3, 4],
    "id_driver": [1, 2, 3, 4, 5, 6, 7, 9],
    "id_manufacturer": [1, 2, 3],
    "id_track": [1, 2, 3, 4],
    "id_engine": list(range(1, 15)),
    "id_car": [1, 2, 3, 4, 5, 6, 7, _BIGINT_VALUE],
}
_MALFORMED_TEXT = {
    "date_time": [
        "2024-02-30 10:00:00",
        "2024-03-10 02:00:00+02:00",
        " 2024-03-10 02:00:00",
        "2024-03-10",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00.0000019",
        "9999-12-31T23:59:59.9999999",
        "2024-03-10 02:00:00\n",
        "2024-03-10 23:59:60",
    ],
    "laptime": [
        "24:00:00",
        "",
        "0:01:30",
        "00:01:30.",
        "00:01:30.12345678",
        "٠٠:01:30",
        "23:59:59.9",
    ],
    "split1": ["00:60:00", "-00:00:30", " "],
    "split2": ["00:00:30\t", "x" * 3000],
    "split3": ["00:00:30,5", "00:00:30.5  "],
    "abs_setting": ["0", "256", "-1", "+3", "0" * 30 + "7", "255 ", "1.0", "9" * 30],
    "traction_control_setting": ["000", "", " 1", "1e1"],
    "esp": ["yes", "t", "2", "TRUE ", "fAlSe", "01"],
    "lap_info": ["Q4", "", "dsq", " Q1", "DNFX", "DSQ     ", "😀😀😀"],
}


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.rng, self.pick = rng, rng.choice

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def any_id(self, column: str) -> int | None:
        """Return an existing id or, less often, null, an id in a sequence gap, or one about to be assigned."""
        existing_ids = _IDS[column]
        missing_ids = [None, 8, *(max(existing_ids) + n for n in (1, 2, 3, 4))]
        return self.pick(existing_ids if self.chance(0.75) else missing_ids)

    def name(self, prefix: str, n_variants: int = 12) -> str | None:
        if self.chance(0.15):
            return self.pick(
                [
                    None,
                    None,
                    "",
                    "  ",
                    "😀" * 255 + " ",
                    "x" * 256,
                    f"{prefix.lower()} 1",
                ]
            )
        return f"{prefix} {self.rng.randint(1, n_variants)}{self.pick(['', '', '  '])}"

    def moment(self) -> datetime:
        jitter = self.pick([0, 0, 0, 0, 1, 900, 1100, -1]) * _MICROSECOND
        return (
            self.pick(_DAYS)
            + timedelta(minutes=self.pick([0, 1, 2, 3, 30, 31, 60, 61, 62, 120]))
            + jitter
        )

    def period(self) -> dict:
        bounds = sorted([self.moment(), self.moment()], reverse=self.chance(0.08))
        if self.chance(0.2):
            side = self.pick([0, 1])
            bounds[side] = self.pick(
                [None, bounds[1 - side], [datetime.min, datetime.max][side]]
            )
        return {"start_time": bounds[0], "end_time": bounds[1]}

    def catalog(self) -> Dataset:
        pick = self.pick

        def make_named_rows(table: str, prefix: str, *column_fns) -> list[dict]:
            ids = _IDS[TABLES[table].id]
            return _rows(
                table,
                *(
                    (i, f"{prefix} {i}{pick(['', ' '])}", *(f(i) for f in column_fns))
                    for i in ids
                ),
            )

        def make_driver(row_id: int, name: str) -> tuple:
            return row_id, pick([1, 1, 1, 2, 3, None]), pick([1, 2, 3, None]), name

        def make_engine(row_id: int) -> tuple:
            signature = pick(["A", "A", "B ", "", "s" * 197]) + "".join(
                _MODIFIED_SUFFIXES[: pick([0, 1, 1, 2])]
            )
            bhp = pick([300, 560, 570, 30000, 30001])
            engine_type = pick(["V8", "V8", "V8 ", "v8"])
            return (
                row_id,
                bhp,
                pick([signature] * 6 + [None]),
                engine_type,
                pick([4000] * 4 + [2000]),
                row_id != 3,
            )

        return {
            "team": make_named_rows("team", "Team"),
            "nationality": make_named_rows(
                "nationality", "Land", lambda i: f"Flag {i} "
            ),
            "driver": _rows(
                "driver", *map(make_driver, _IDS["id_driver"], _NEAR_DUPLICATE_NAMES)
            ),
            "manufacturer": make_named_rows("manufacturer", "Works"),
            "track": make_named_rows("track", "Ring", lambda i: Decimal("1.111") * i),
            "car_engine": _rows("car_engine", *map(make_engine, _IDS["id_engine"])),
            "car": make_named_rows(
                "car",
                "Coupe",
                lambda i: 2 if i == 7 else 1,
                lambda _: pick(range(1, 9)),
                lambda _: pick(["RWD", "RWD", "RWD", "AWD", "FWD"]),
                lambda _: pick([1300, 1310, 1311, 1500]),
            ),
        }

    def lap(self) -> dict:
        pick = self.pick
        splits = [
            30000 + pick([0, 0, 1, 40]),
            30000,
            pick([30000, 30000, 30010, 1000, 52000]),
        ]
        laptime = sum(splits) + pick([0, 0, 0, 0, 6, -6, 7, -7])
        splits = [None if self.chance(0.08) else split for split in splits]
        return {
            "id_driver": pick([1, 1, 1, 1, 2, 3, 4, 5, 10]),
            "id_track": pick([1, 1, 1, 2]),
            "id_car": pick([1, 1, 1, 2, 3, _BIGINT_VALUE]),
            "date_time": self.moment(),
            "laptime_ms": (
                laptime if self.chance(0.9) else pick([0, 1000, 1001, 86_399_999])
            ),
            **dict(zip(["split1_ms", "split2_ms", "split3_ms"], splits)),
            "abs_setting": pick([None, 1, 2, 255]),
            "traction_control_setting": pick([None, 3]),
            "esp": pick([None, True, False]),
            "lap_info": pick(_STATUSES),
        }

    def laps(self) -> list[dict]:
        laps_by_key = {
            tuple(lap.values())[:4]: lap for lap in (self.lap() for _ in range(500))
        }
        return [
            {"id_lap": _BIGINT_VALUE + 3 * n, **lap}
            for n, lap in enumerate(laps_by_key.values())
        ]

    def feed(self, existing_laps: list[dict]) -> list[dict]:
        laps, batch = [], 0
        for _ in range(240):
            lap = self.lap() | {
                "id_track": self.pick([1, 2, 2, 3]),
                "id_car": self.any_id("id_car"),
            }
            if laps and self.chance(0.3):
                duplicate = self.pick(
                    [laps[-1], laps[-1], self.pick(laps), self.pick(existing_laps)]
                )
                lap = duplicate | {"esp": self.pick([duplicate["esp"], lap["esp"]])}
            batch += self.chance(0.6)
            laps.append(lap | {"batch_id": -batch + self.pick([0] * 9 + [5])})
        return [self.as_text(lap) for lap in laps]

    def as_text(self, lap: dict) -> dict:
        def format_duration(millis: int | None) -> str | None:
            if millis is None:
                return None
            text = (
                (datetime.min + timedelta(milliseconds=millis))
                .time()
                .isoformat("milliseconds")
            )
            return self.pick([text, text + "9999", text.removesuffix(".000") + " "])

        record = {
            name: lap[name]
            for name in ("batch_id", "id_driver", "id_track", "id_car", "lap_info")
        }
        record["date_time"] = lap["date_time"].isoformat(self.pick(" T"))
        for name in ("laptime", "split1", "split2", "split3"):
            record[name] = format_duration(lap[f"{name}_ms"])
        for name in ("abs_setting", "traction_control_setting", "esp"):
            record[name] = None if lap[name] is None else str(lap[name])
        while self.chance(0.2):
            column = self.pick([*_MALFORMED_TEXT, "id_driver", "id_track"])
            is_text = column in _MALFORMED_TEXT
            record[column] = (
                self.pick([*_MALFORMED_TEXT[column], None])
                if is_text
                else self.any_id(column)
            )
        return record

    def ruling(self) -> dict:
        code = self.pick(
            [
                None,
                None,
                "DSQ",
                "PIT",
                "Q1  ",
                "RET",
                "dsq",
                "",
                "DSQ for cutting a corner",
            ]
        )
        driver = self.pick([1, 1, 1, 1, 2, 3, 10, 99, None])
        return {
            "id_driver": driver,
            "info_given": self.chance(0.75),
            "info": code,
            **self.period(),
        }

    def change(self) -> dict:
        pick = self.pick
        tables = [name for name in TABLES if name != "lap"]
        verb, entity = pick(
            [("register", "driver")] * 7
            + [("insert", pick(tables))] * 12
            + [("delete", pick(tables))] * 5
            + [("update", "car_engine"), ("update", "driver")] * 3
            + [
                pick(
                    [
                        ("update", "car"),
                        ("insert", "lap"),
                        ("merge", "team"),
                        ("register", "lap"),
                    ]
                )
            ]
        )
        engine_columns = [
            "bhp",
            "engine_signature",
            "engine_type",
            "displacement",
            "turbo",
            None,
        ]
        assigned = self.rng.sample(
            engine_columns + ["id_team", "id_nationality"] * 2, pick([0, 1, 2, 3, 3])
        )

        def pick_quantity() -> int | None:
            return (
                900
                if self.chance(0.8)
                else pick([None, 0, -1, 32767, 32768, -32768, -40000])
            )

        return {
            "verb": verb,
            "entity": entity,
            "assigned": None if self.chance(0.05) else assigned,
            **{column: self.any_id(column) for column in _IDS},
            "team_name": self.name("Team"),
            "country_name": self.name("Land", 20),
            "flag_url": self.name("Flag", 20),
            "driver_name": self.name("Racer", 25),
            "manufacturer_name": self.name("Works"),
            "track_name": self.name("Ring"),
            "car_name": self.name("Coupe"),
            "engine_signature": pick(
                [None, "N ", "n" * 226 + " ", "n" * 227, "n" * 256]
            ),
            "engine_type": pick(["V6", "V6", "V6", "FLAT6  ", "FLAT12", None]),
            "drivetrain": pick(
                ["RWD", "AWD", "FWD  "] * 3 + ["rwd", "", "4x4x4", None]
            ),
            "track_length": pick(
                [Decimal("4.5")] * 4
                + [Decimal("9999999.999"), 0, -(10**7), 10**7, None]
            ),
            "bhp": pick_quantity(),
            "displacement": pick_quantity(),
            "curb_weight": pick_quantity(),
            "turbo": pick([True, True, False, False, None]),
        }

    def edit(self) -> dict:
        table = TABLES[self.pick([*TABLES, "car", "car", "nationality", "nationality"])]
        assigned = self.rng.choices(
            [*table.columns[1:] * 3, "team_name", None], k=self.pick([0, 1, 1, 2, 3])
        )
        names = {"country_name": self.name("Land", 6), "flag_url": self.name("Flag", 6)}
        request = (
            self.change()
            | names
            | ({"track_length": 0, "curb_weight": -1} if self.chance(0.2) else {})
        )
        return request | {
            "entity": table.name,
            "assigned": self.pick([assigned] * 19 + [None]),
        }

    def deletion(self, laps: list[dict]) -> dict:
        ids = {
            column: self.any_id(column)
            for column in ("id_driver", "id_track", "id_car")
        }
        id_lap = self.pick([None, 1, laps[-1]["id_lap"], self.pick(laps)["id_lap"]])
        kind = self.pick(
            ["lap", "lap", "driver", "driver", "track", "car", "car", "season"]
        )
        return {"kind": kind, "id_lap": id_lap, **ids, **self.period()}

    def calls(self) -> list[dict]:
        pick, calls = self.pick, [{"kind": "weather"}]
        for _ in range(24):
            race = {
                "track_name": pick(["Ring 1"] * 4 + ["Ring 2  ", "ring 1", None]),
                **self.period(),
            }
            drivers = self.rng.choices([1, 2, 3, 4, 5, 6, 10, None], k=pick([1, 2, 7]))
            calls += [
                {"kind": "race_length", "id_driver": driver, **race}
                for driver in drivers
            ]
            times = self.period()
            calls.append(
                {
                    "kind": "time_gap",
                    "time1": times["start_time"],
                    "time2": times["end_time"],
                }
            )
            drivetrain = pick(["RWD", "RWD", "RWD  ", "AWD", "rwd", None])
            track = pick([1, 2, 3, None])
            calls.append(
                {
                    "kind": "drivetrain_share",
                    "id_track": track,
                    "drivetrain": drivetrain,
                }
            )
            calls.append(
                {
                    "kind": "car_search",
                    "drivetrain": drivetrain,
                    "engine_type": pick(["V8", "V8", "V8  ", "v8"]),
                    "turbo": pick([True] * 5 + [False, None]),
                    "displacement": 4000,
                    "min_weight": pick([None, None, 1310, 1400]),
                    "max_weight": pick([None, None, 1310]),
                    "min_bhp": pick([None, None, 561]),
                    "max_bhp": pick([None, 560, 2**31 - 1]),
                }
            )
        return calls

    def as_log(self, requests: list[dict]) -> list[dict]:
        """Add `seq` and `received_at`, duplicate some requests and shuffle. Timestamps can tie or be out of order."""
        seq, rows = -5, []
        for index, request in enumerate(requests):
            seq += self.pick([1, 1, 7, _BIGINT_VALUE])
            minutes = 120 * index // len(requests) + self.pick([0, 0, 0, -3])
            received_at = datetime(2025, 3, 9, 1, 30) + timedelta(minutes=minutes)
            rows += [{"seq": seq, "received_at": received_at, **request}] * self.pick(
                [1] * 9 + [3]
            )
        self.rng.shuffle(rows)
        return rows
