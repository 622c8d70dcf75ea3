"""Tests against hand-computed results for the nine laps in `worlds.make_small_dataset`."""

from datetime import datetime
from decimal import Decimal

import pytest

from pitwall import jobs, sql
from pitwall.functions.clock import clock_reading, format_timestamp
from pitwall.functions.numbers import percentage
from pitwall.operators import (
    car_search,
    engines,
    fleet,
    integrity,
    rulings,
    splits,
    timing,
)
from pitwall.operators.car_search import CarSearch
from pitwall.sources.database import Database
from pitwall.sources.tables import SourceFolder
from tests.compare import assert_same_rows, collect_rows
from tests.worlds import at, log


@pytest.fixture
def club(spark, club_dir):
    return SourceFolder(spark, club_dir)


@pytest.fixture
def db(spark, club_dir):
    return Database.sandbox(spark, club_dir)


def test_race_length_uses_inclusive_bounds_and_all_statuses(spark, club):
    def make_call(id_driver, start, end, track_name):
        return dict(
            kind="race_length",
            id_driver=id_driver,
            start_time=start,
            end_time=end,
            track_name=track_name,
        )

    calls = log(
        spark,
        "lookup_call",
        make_call(1, at(10), at(10, 4), "North"),
        make_call(1, at(10), at(10, 2), "North  "),
        make_call(4, at(0), at(13), "South"),
        make_call(1, at(10), at(10, 4), "Empty"),
        make_call(1, at(10, 4), at(10), "North"),
        make_call(1, None, at(10, 4), "North"),
    )
    assert_same_rows(
        timing.run_race_length_queries(calls, club["lap"], club["track"]),
        [
            (1, 270013, "00:04:30.013"),
            (2, 180006, "00:03:00.007"),
            (3, 90000000, "01:00:00.000"),
        ]
        + [(seq, None, None) for seq in (4, 5, 6)],
    )


def test_time_gap_counts_millisecond_boundaries_and_ignores_daylight_saving(spark):
    pairs = [
        (at(10, 0, 1), at(10)),
        (at(10), at(10, 0, 1)),
        (at(10, 0, 0, 1100), at(10, 0, 0, 900)),
        (datetime(2024, 3, 10, 3, 30), datetime(2024, 3, 10, 2, 30)),
        (datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 999900)),
        (None, at(10)),
    ]
    calls = log(
        spark,
        "lookup_call",
        *(dict(kind="time_gap", time1=a, time2=b) for a, b in pairs),
    )
    assert collect_rows(timing.time_gaps(calls).sort("seq").drop("seq")) == [
        (1000, "00:00:01.000"),
        (-1000, "23:59:59.000"),
        (1, "00:00:00.000"),
        (3_600_000, "01:00:00.000"),
        (1, "00:00:00.000"),
        (None, None),
    ]


def test_clock_reading_rounds_milliseconds_to_end_in_0_3_or_7(spark):
    formatted = [
        text for (text,) in spark.range(-2, 10).select(clock_reading("id")).collect()
    ]
    assert formatted == [
        "23:59:59.997",
        *(f"00:00:00.{ms:03}" for ms in (0, 0, 0, 3, 3, 3, 7, 7, 7, 7, 10)),
    ]


def test_format_timestamp_pads_day_and_hour_with_spaces(spark):
    times = [
        "2024-03-05 09:07:59",
        "2024-12-25 00:00:00",
        "2024-03-10 02:30:00",
        "2024-06-01 12:05:00",
    ]
    formatted = spark.range(1).select(
        *(format_timestamp(f"TIMESTAMP_NTZ '{time}'") for time in times)
    )
    assert collect_rows(formatted) == [
        (
            "Mar  5 2024  9:07AM",
            "Dec 25 2024 12:00AM",
            "Mar 10 2024  2:30AM",
            "Jun  1 2024 12:05PM",
        )
    ]


def test_percentage_rounds_half_up(spark):
    percentages = spark.range(1).select(
        percentage("201L", "20000L"), percentage("0L", "0L")
    )
    assert collect_rows(percentages) == [(Decimal("1.01"), None)]


def test_drivetrain_share_counts_laps_not_cars(club):
    shares = fleet.drivetrain_share(club["lap"], club["car"], club["track"]).filter(
        "id_track != 2"
    )
    assert_same_rows(
        shares,
        [
            (1, "RWD", 4, Decimal("66.67")),
            (1, "FWD", 2, Decimal("33.33")),
            (1, "AWD", 0, Decimal("0.00")),
        ]
        + [(3, code, 0, None) for code in ("RWD", "FWD", "AWD")],
    )


@pytest.mark.parametrize(
    ("search", "found"),
    [
        (CarSearch("V8 ", True, "RWD", 4000), [1]),
        (CarSearch("V8", True, "RWD", 4000, 1300, 1500, max_bhp=30001), [1, 3]),
        (CarSearch("v8", True, "RWD", 4000), []),
        (CarSearch(None, True, "RWD", 4000), []),
        (CarSearch("V8", True, "RWD", 4000, min_weight=None), []),
    ],
)
def test_car_search(club, search, found):
    assert_same_rows(
        car_search.filter_cars(club["car"], club["car_engine"], search), zip(found)
    )


def test_split_validation_tolerates_six_milliseconds_and_missing_splits(club):
    validated = splits.validate_splits(club["lap"])
    invalidated = validated.filter("invalidated").select(
        "id_lap", "residual_ms", "lap_info"
    )
    assert_same_rows(invalidated, [(3, 7, "DSQ"), (5, -7, "DSQ")])
    assert_same_rows(splits.validate_splits(validated), collect_rows(validated))


def test_overlapping_ruling_splits_earlier_ruling_interval(spark, db):
    ruling_log = log(
        spark,
        "lap_ruling",
        dict(id_driver=1, start_time=at(10, 2), end_time=at(10, 4)),
        dict(id_driver=1, start_time=at(10, 3), end_time=at(10, 3), info_given=True),
        dict(
            id_driver=1, start_time=at(10), end_time=at(11), info_given=True, info="XXX"
        ),
        dict(
            id_driver=1, start_time=at(11), end_time=at(12), info_given=True, info="XXX"
        ),
    )
    assert_same_rows(
        rulings.ruling_timeline(ruling_log).drop("id_driver"),
        [
            (at(10, 2), at(10, 2, 59, 999999), 1, "DSQ"),
            (at(10, 3), at(10, 3), 2, None),
            (at(10, 3, 0, 1), at(10, 4), 1, "DSQ"),
        ],
    )
    matched_laps = jobs.relabel_laps(db, ruling_log).filter("ruling_seq IS NOT NULL")
    assert_same_rows(matched_laps, [(2, "DSQ", 1), (7, None, 2), (3, "DSQ", 1)])
    assert collect_rows(
        db["lap_ruling_quarantine"].select("seq", "info", "rule_name")
    ) == [(3, "XXX", "code")]


def test_registration_steps_fail_independently(spark, db):
    def make_request(*values):
        columns = ("driver_name", "country_name", "team_name", "flag_url")
        return dict(zip(columns, values), verb="register", entity="driver")

    requests = log(
        spark,
        "catalog_change",
        make_request("Eve", "Italy", "Apex", "other.svg"),
        make_request("Fay", "Peru", "Apex", "it.svg"),
        make_request("Ada", "Peru", "Nova", "pe.svg"),
        make_request("Gus", "Peru"),
    )
    assert collect_rows(
        jobs.register_drivers(db, requests).sort("seq").drop("seq")
    ) == [
        (5, 1, 1, False, False),
        (6, 1, None, False, False),
        (None, 4, 3, True, True),
        (7, None, 3, False, False),
    ]
    assert_same_rows(
        db["nationality"].select("flag_url"), [("it.svg",), ("jp.svg",), ("pe.svg",)]
    )


def test_engine_updates_add_versions_unless_only_the_signature_changes(spark, club):
    def make_update(id_engine, **values):
        return dict(
            verb="update",
            entity="car_engine",
            id_engine=id_engine,
            assigned=list(values),
            **values,
        )

    requests = (
        make_update(1, bhp=520),
        make_update(2, bhp=300),
        make_update(1, engine_signature="x"),
    )
    updates = log(spark, "catalog_change", *requests)
    assert_same_rows(
        engines.version_engines(updates, club["car_engine"], high_water=3).report,
        [
            (1, 4, 1, 520, "E-1 MODIFIED Mar  5 2024  9:07AM", "V8", 4000, True),
            (2, 5, 2, 300, " MODIFIED Mar  5 2024  9:07AM", "I4", 2000, True),
        ],
    )


def test_driver_removal_deletes_only_newly_unreferenced_parents_and_never_reuses_ids(
    spark, db
):
    removals = [
        dict(verb="delete", entity="driver", id_driver=id_driver)
        for id_driver in (1, 3, 4)
    ]
    assert_same_rows(
        jobs.remove_drivers(db, log(spark, "catalog_change", *removals)),
        [("driver", 1, "Ada", 4), ("driver", 3, "Cy", 1), ("driver", 4, "Di", 2)]
        + [("team", 2, "Solo", None), ("nationality", 2, "Japan", None)],
    )
    registration = dict(
        verb="register",
        entity="driver",
        driver_name="Di",
        country_name="Japan",
        flag_url="jp.svg",
    )
    reopened = Database(spark, db.folder)
    report = jobs.register_drivers(
        reopened, log(spark, "catalog_change", registration, first_seq=9)
    )
    assert collect_rows(report.select("id_driver", "id_nationality")) == [(5, 3)]


def test_conform_types_truncates_fractional_seconds_and_flags_malformed_values(spark):
    # The second row is synthetic and deliberately malformed.
    feed = log(
        spark,
        "lap_feed",
        dict(
            date_time="2024-03-05T10:00:00.1234569 ",
            laptime="00:01:30.1239999",
            abs_setting="0255",
        ),
        dict(date_time="2024-02-30 10:00:00", laptime="24:00:00", abs_setting="256"),
    )
    conformed = integrity.conform_types(feed).select(
        "date_time", "laptime_ms", "abs_setting", "bad_columns"
    )
    assert_same_rows(
        conformed,
        [
            (at(10, 0, 0, 123456), 90123, 255, ""),
            (None, None, None, "abs_setting,date_time,laptime"),
        ],
    )


def test_sql_functions_accept_literals(spark, club):
    sql.register(spark, club)
    expected = {
        "race_length(1, '2024-03-05 10:00', '2024-03-05 10:02', 'North')": "00:03:00.007",
        "race_length(1, '2000-01-01', '2099-01-01', 'Empty')": None,
        "time_gap('2024-03-05 10:00:00', '2024-03-05 10:00:01')": "23:59:59.000",
        "drivetrain_share(1, 'RWD')": Decimal("66.67"),
        "drivetrain_share(1, NULL)": Decimal("0.00"),
        "drivetrain_share(3, 'RWD')": None,
        "(SELECT count(*) FROM filter_cars('V8', true, 'RWD', 4000, max_bhp => 30001))": 2,
    }
    assert {
        expr: spark.sql(f"SELECT {expr}").first()[0] for expr in expected
    } == expected
