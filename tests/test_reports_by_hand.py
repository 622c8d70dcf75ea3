"""Ties and boundary cases for the race, leaderboard and pace reports, plus one invalid row per rule."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pitwall.queries import boards, pace, quality
from tests import worlds
from tests.compare import assert_same_rows
from tests.worlds import at


def lap(driver, timestamp, duration_ms, status=None, **overrides):
    row = dict(
        id_driver=driver,
        id_track=1,
        id_car=1,
        date_time=timestamp,
        laptime_ms=duration_ms,
        lap_info=status,
    )
    return row | overrides


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query and selects the given columns.

    The query runs on the small dataset, with its laps replaced by the given ones (ids 1, 2, ...).
    """

    def run_query(query, laps, columns, **logs):
        laps_with_ids = [row | {"id_lap": id_lap} for id_lap, row in enumerate(laps, 1)]
        data_dir = worlds.write(
            worlds.make_small_dataset() | {"lap": laps_with_ids} | logs, tmp_path
        )
        return query(spark, data_dir).select(columns.split())

    return run_query


# Drivers 1 and 2 tie, with laps exactly on the race's start and end timestamps. Driver 4 is a millisecond
# slower, and their third lap ends a microsecond too late. Driver 3 leads and then drops out.
RACE_LAPS = [
    *(lap(1, at(10, 0), 60000), lap(1, at(10, 2), 62000)),
    *(lap(2, at(10, 1), 61000), lap(2, at(10, 10), 61000)),
    *(lap(3, at(10, 1), 59000), lap(3, at(10, 3), 10000, "DNF")),
    *(
        lap(4, at(10, 1), 61000),
        lap(4, at(10, 3), 61001, "PIT"),
        lap(4, at(10, 10, 0, 1), 59000),
    ),
]
RACE_CALLS = [
    dict(
        seq=n,
        kind="race_length",
        id_driver=n,
        track_name="North ",
        start_time=at(10),
        end_time=at(10, 10),
    )
    for n in range(1, 6)
]


def test_disqualifying_a_lap_promotes_the_drivers_behind_it(report):
    ruling = dict(
        seq=1, id_driver=3, start_time=at(10, 1), end_time=at(10, 1), info_given=False
    )
    position_changes_df = report(
        boards.leaderboard_after_rulings,
        RACE_LAPS,
        "id_driver old_position new_position",
        lap_ruling=[ruling],
    )
    assert_same_rows(position_changes_df, [(3, 1, None), (1, 3, 2), (2, 4, 3)])


def test_class_leaderboard_breaks_ties_by_car_id(report):
    search = dict(
        seq=1,
        kind="car_search",
        drivetrain="RWD",
        engine_type="V8",
        turbo=True,
        displacement=4000,
    )
    calls = [search, search | dict(seq=2, max_bhp=30001)]
    laps = [
        lap(1, at(10), 60000, id_car=3),
        lap(1, at(11), 60000),
        lap(1, at(12), 50000, id_car=2),
    ]
    classes_df = report(
        boards.class_leaderboards,
        laps,
        "seq class_position id_car gap_ms",
        lookup_call=calls,
    )
    assert_same_rows(classes_df, [(1, 1, 1, 0), (2, 1, 1, 0), (2, 2, 3, 0)])


def test_qualifying_orders_by_stage_then_lap_time_then_timestamp(report):
    laps = [
        lap(1, at(9), 70000, "Q2 "),
        lap(1, at(8), 1, "Q1"),
        lap(2, at(9), 60000, "Q1"),
    ]
    laps += [lap(3, at(8), 60000, "Q1"), lap(4, at(8), 0, "Q3")]
    grid_df = report(
        boards.qualifying_order, laps, "id_driver stage grid_position gap_ms"
    )
    assert_same_rows(
        grid_df, [(1, "Q2", 1, 0), (3, "Q1", 2, -10000), (2, "Q1", 3, -10000)]
    )


def test_ideal_lap_uses_splits_that_sum_to_within_6_ms_of_the_lap_time(report):
    def make_split_lap(driver, hour, duration_ms, *splits):
        return lap(
            driver,
            at(hour),
            duration_ms,
            **{f"split{n}_ms": split for n, split in enumerate(splits, 1)},
        )

    laps = [
        make_split_lap(1, 8, 66, 10, 20, 30),
        make_split_lap(1, 9, 70, 30, 15, 25),
        make_split_lap(1, 10, 10, 1, 1, 1),
    ]
    ideal_df = report(
        boards.ideal_laps,
        [*laps, make_split_lap(2, 8, 79, 5, 40, 40)],
        "best_ms ideal_ms gain_ms track_ideal_ms",
    )
    assert_same_rows(ideal_df, [(66, 50, 16, 45), (79, 85, -6, 45)])


def test_lap_gaps_break_timestamp_ties_by_lap_id(report):
    laps = [
        lap(1, at(10, 0, 0, 1100), 30),
        lap(1, at(10, 0, 0, 1100), 50, id_car=2),
        lap(1, at(10, 0, 0, 900), 10),
    ]
    gaps_df = report(pace.lap_gaps, laps, "id_lap id_previous gap_ms idle_ms delta_ms")
    assert_same_rows(
        gaps_df, [(3, None, None, None, None), (1, 3, 1, -29, 20), (2, 1, 0, -50, 20)]
    )


# The gap between the first two laps is exactly 30 minutes; the gap before the last is a microsecond longer.
STINT_LAPS = [
    *(
        lap(1, at(10), 100),
        lap(1, at(10, 30), 102),
        lap(1, at(10, 31), 104),
        lap(1, at(10, 32), 109, "PIT"),
    ),
    *(lap(1, at(11, 1), 100, "PIT"), lap(1, at(11, 31, 0, 1), 500, "PIT")),
]


def test_gap_of_exactly_30_minutes_does_not_end_a_session(report):
    sessions_df = report(
        pace.driving_sessions, STINT_LAPS, "n_laps total_ms best_ms stddev_ms"
    )
    assert_same_rows(sessions_df, [(5, 515, 100, 2.0), (1, 500, None, None)])


def test_pit_lap_ends_its_stint(report):
    stints_df = report(
        pace.stint_pace, STINT_LAPS, "id_first_lap n_laps n_clean mean_ms slope_ms"
    )
    assert_same_rows(stints_df, [(1, 4, 3, 102.0, 2.0)])


def test_pit_loss_uses_a_baseline_lap_at_most_30_minutes_old(report):
    assert_same_rows(
        report(pace.pit_time_loss, STINT_LAPS, "n_stops n_measured median_loss_ms"),
        [(3, 2, 0.5)],
    )


def test_driver_form_uses_a_rolling_window_of_30_calendar_days(report):
    laps = [
        lap(1, at(hour) + timedelta(days), ms)
        for days, hour, ms in [(0, 0, 50), (29, 23, 100), (30, 0, 150)]
    ]
    form_df = report(pace.driver_form, laps, "day_pace n_laps_30d pace_30d")
    assert_same_rows(form_df, [(0.5, 1, 0.5), (1.0, 2, 0.75), (1.5, 2, 1.25)])


def test_driver_aid_effect_only_includes_groups_where_the_setting_varies(report):
    settings = [
        (1, 100, True),
        (1, 200, True),
        (1, 300, False),
        (1, 50, None),
        (2, 10, True),
    ]
    laps = [
        lap(driver, at(hour), ms, esp=esp)
        for hour, (driver, ms, esp) in enumerate(settings)
    ]
    effects_df = report(
        pace.driver_aid_effect, laps, "aid setting n_laps n_groups median_ratio"
    )
    assert_same_rows(effects_df, [("esp", 1, 2, 1, 1.5), ("esp", 0, 1, 1, 3.0)])


VALID_ROWS = {
    "team": dict(team_name="{}"),
    "nationality": dict(country_name="{}", flag_url="{}"),
    "driver": dict(driver_name="{}"),
    "manufacturer": dict(manufacturer_name="{}"),
    "track": dict(track_name="{}", track_length=Decimal("0.001")),
    "car_engine": dict(bhp=1, engine_type="", displacement=1, turbo=False),
    "car": dict(
        car_name="{}", id_manufacturer=1, id_engine=1, drivetrain="AWD ", curb_weight=1
    ),
    "lap": dict(
        id_driver=1,
        id_track=1,
        id_car=1,
        date_time="2024-01-01 00:00:00.{:03}",
        laptime="00:00:00",
    ),
}
INVALID_VALUES = {
    "required": [
        (table, column, None) for table, row in VALID_ROWS.items() for column in row
    ],
    "positive": [
        *[
            ("track", "track_length", 0),
            ("car_engine", "bhp", -1),
            ("car_engine", "displacement", 0),
        ],
        *[
            ("car", "curb_weight", -32768),
            ("lap", "abs_setting", "0"),
            ("lap", "traction_control_setting", "00"),
        ],
    ],
    "code": [("car", "drivetrain", "rwd"), ("lap", "lap_info", "")],
    "reference": [
        *[
            ("driver", "id_team", 4),
            ("driver", "id_nationality", 3),
            ("car", "id_manufacturer", 2),
        ],
        *[
            ("car", "id_engine", 4),
            ("lap", "id_driver", 5),
            ("lap", "id_track", 4),
            ("lap", "id_car", 4),
        ],
    ],
    "unique": [
        *[("team", "team_name", "Apex "), ("nationality", "country_name", "Italy")],
        *[("nationality", "flag_url", "jp.svg"), ("driver", "driver_name", "Bo")],
        *[
            ("manufacturer", "manufacturer_name", "Acme"),
            ("track", "track_name", "Empty"),
        ],
        *[
            ("car", "car_name", "Beta"),
            ("lap", "date_time", "2024-03-05T10:00:00.0000009"),
        ],
    ],
}
INVALID_ROWS = list(
    enumerate((rule, *case) for rule, cases in INVALID_VALUES.items() for case in cases)
)


@pytest.fixture(scope="module")
def offered_dir(tmp_path_factory):
    """Write a dataset whose incoming rows each violate one rule, plus a team that reuses an existing id."""
    dataset = worlds.make_small_dataset() | {"lap_feed": [], "catalog_change": []}
    for seq, (_, table, column, value) in [
        *INVALID_ROWS,
        (99, (None, "team", "id_team", 3)),
    ]:
        valid_row = {
            name: v.format(seq) if isinstance(v, str) else v
            for name, v in VALID_ROWS[table].items()
        }
        request = valid_row | {
            "seq": seq,
            "verb": "insert",
            "entity": table,
            column: value,
        }
        dataset["lap_feed" if table == "lap" else "catalog_change"].append(request)
    return worlds.write(dataset, tmp_path_factory.mktemp("offered"))


@pytest.mark.parametrize("rule", INVALID_VALUES)
def test_each_check_reports_exactly_its_own_violations(spark, offered_dir, rule):
    check = getattr(
        quality,
        {"code": "check_codes", "reference": "check_references"}.get(
            rule, f"check_{rule}"
        ),
    )
    violations_df = check(spark, offered_dir).select("table_name", "seq")
    assert_same_rows(
        violations_df,
        [
            (table, seq)
            for seq, (row_rule, table, *_) in INVALID_ROWS
            if row_rule == rule
        ],
    )


def test_audit_counts_one_violation_for_each_of_the_44_rules(spark, offered_dir):
    assert_same_rows(
        quality.audit_database(spark, offered_dir).select("n_stored", "n_offered"),
        [(0, 1)] * 44,
    )


def test_primary_key_conflicts_are_detected_per_table(spark, offered_dir):
    conflicts_df = quality.check_primary_keys(spark, offered_dir).filter(
        "row_id IS NOT NULL"
    )
    assert_same_rows(conflicts_df, [("team", 3, 1, 1)])


def test_only_unreferenced_rows_are_deletable(spark, club_dir):
    deletable_df = quality.blocked_deletes(spark, club_dir).filter("NOT blocked")
    assert_same_rows(
        deletable_df.select("table_name", "row_id", "n_children"),
        [("team", 3, 0), ("track", 3, 0)],
    )
