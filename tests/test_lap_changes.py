"""The change table records every commit exactly once, and downstream consumers stay consistent."""

import copy

import pytest

from pitwall import desk, jobs
from pitwall.operators.leaderboards import best_laps
from pitwall.plans.joins import union_by_name
from pitwall.schema import DRIVER_TRACK_CAR_KEY, LAP, LAP_KEY
from pitwall.sources.database import Database
from pitwall.sources.lap_keys import LAP_KEYS
from pitwall.sources.lap_totals import (
    CAR_COUNTS,
    DAY_TOTALS,
    INSTANT_TOTALS,
    LAP_TOTALS,
    MINUTE_TOTALS,
    epoch_day_sql,
    epoch_minute_sql,
)
from pitwall.sources.store import Store
from pitwall.sources.tables import SourceFolder
from pitwall.streaming import live, retractions
from pitwall.streaming.runner import StreamRunner
from tests import worlds
from tests.compare import assert_same_rows, collect_rows
from tests.one_by_one import ReferenceDatabase, in_order, parse_lap
from tests.stops import Stopped, stopping
from tests.worlds import at, log

LOGS = ("lap_feed", "lap_ruling", "lap_deletion")


def compute_expected_changes(dataset):
    """Return the change rows for the four `amend_laps` steps and the resulting reference database."""
    reference_db = ReferenceDatabase(dataset)
    rows = []
    steps = [
        ("lap_feed", reference_db.correct),
        ("lap_feed", lambda raw_lap: reference_db.insert("lap", parse_lap(raw_lap))),
        ("lap_ruling", reference_db.rule),
        ("lap_deletion", reference_db.delete_if_asked),
    ]
    for commit_no, (name, handler) in enumerate(steps, 1):
        before = copy.deepcopy(reference_db.tables["lap"])
        for request in in_order(dataset[name]):
            handler(request)
        for id_lap in before.keys() | reference_db.tables["lap"].keys():
            old = before.get(id_lap)
            new = reference_db.tables["lap"].get(id_lap)
            change_types = (
                ("update_before", "update_after")
                if old and new
                else ("delete", "insert")
            )
            for change_type, lap in zip(change_types, (old, new)):
                if lap and old != new:
                    rows.append(
                        (
                            commit_no,
                            id_lap,
                            change_type,
                            *(lap[field.name] for field in LAP.fields),
                        )
                    )
    return rows, reference_db


def assert_totals_match_the_laps(db):
    """Check aggregates against the lap table, comparing sums because a minute's laps may span commits."""

    def sum_by_key(df, *key_cols):
        sums_df = df.groupBy("id_track", *key_cols).sum(
            *(c for c in ("n_laps", "total_ms") if c in df.columns)
        )
        return [row for row in collect_rows(sums_df) if any(row[len(key_cols) + 1 :])]

    unit_exprs = (
        f"{epoch_day_sql('date_time')} AS day",
        f"{epoch_minute_sql('date_time')} AS minute",
        "date_time AS instant",
    )
    laps_df = db["lap"].selectExpr(
        "*", "1 AS n_laps", "laptime_ms AS total_ms", *unit_exprs
    )
    instants_df = union_by_name(
        [db[INSTANT_TOTALS], db[MINUTE_TOTALS].filter("instant IS NOT NULL")]
    )
    for unit, totals_df in {
        "day": db[DAY_TOTALS],
        "minute": db[MINUTE_TOTALS],
        "instant": instants_df,
    }.items():
        assert_same_rows(
            sum_by_key(totals_df, "id_driver", unit),
            sum_by_key(laps_df, "id_driver", unit),
        )
    assert_same_rows(
        sum_by_key(db[CAR_COUNTS], "id_car"),
        sum_by_key(laps_df.drop("total_ms"), "id_car"),
    )


def test_rerun_after_interruption_records_each_change_once(
    spark, odd_world, odd_dir, tmp_path
):
    Database.create(spark, odd_dir, tmp_path).index_lap_keys(n_buckets=2)
    logs = [SourceFolder(spark, odd_dir)[name] for name in LOGS]
    expected, reference_db = compute_expected_changes(odd_world)
    assert {row[0] for row in expected} == {1, 2, 3, 4}

    with stopping(commits_before=2), pytest.raises(Stopped):
        jobs.amend_laps(Database(spark, tmp_path), *logs)
    db = Database(spark, tmp_path)
    assert_same_rows(db.lap_changes(), [row for row in expected if row[0] <= 2])
    assert_same_rows(jobs.amend_laps(db, *logs), expected)
    assert jobs.amend_laps(db, *logs).isEmpty()
    assert_same_rows(db.lap_changes(after=3), [row for row in expected if row[0] == 4])
    reference_db.assert_stored_in(db, "lap")

    assert_totals_match_the_laps(db)
    db.store.compact([LAP_KEYS, *LAP_TOTALS])
    assert_totals_match_the_laps(db)
    assert (
        db[CAR_COUNTS].count()
        == db["lap"].select("id_car", "id_track").distinct().count()
    )
    assert_same_rows(
        db[LAP_KEYS].select(*LAP_KEY, LAP.id),
        collect_rows(db["lap"].select(*LAP_KEY, LAP.id)),
    )


def test_noop_step_still_consumes_commit_number(spark, club_dir):
    deletion_df = log(spark, "lap_deletion", dict(kind="lap", id_lap=9))
    changes_df = jobs.amend_laps(
        Database.sandbox(spark, club_dir),
        *(log(spark, name) for name in LOGS[:2]),
        deletion_df,
    )
    assert_same_rows(
        changes_df.select("commit_no", "id_lap", "change_type"), [(4, 9, "delete")]
    )


def test_laps_can_be_read_and_restored_as_of_any_commit(
    spark, odd_world, odd_dir, tmp_path
):
    db = Database.create(spark, odd_dir, tmp_path)
    logs = SourceFolder(spark, odd_dir)
    db.index_lap_keys(n_buckets=2)
    jobs.amend_laps(db, *(logs[name] for name in LOGS))
    changes, _ = compute_expected_changes(odd_world)
    columns = [LAP.id, *(field.name for field in LAP.fields)]

    def build_snapshot(commit_no):
        laps = {
            lap[LAP.id]: tuple(lap[name] for name in columns)
            for lap in odd_world["lap"]
        }
        for _, id_lap, change_type, *values in (
            row for row in changes if row[0] <= commit_no
        ):
            laps[id_lap] = (
                (id_lap, *values) if change_type in ("insert", "update_after") else None
            )
        return list(filter(None, laps.values()))

    for commit_no in range(5):
        assert_same_rows(
            db.laps_as_of(commit_no).select(*columns), build_snapshot(commit_no)
        )
    high_water_mark = db.high_water("lap")
    for commit_no in (0, 4):
        report_df = jobs.restore_laps(db, commit_no)
        assert_same_rows(db["lap"].select(*columns), build_snapshot(commit_no))
        assert_same_rows(
            report_df,
            collect_rows(
                db.lap_changes(after=db.last_lap_commit - 1).drop("commit_no")
            ),
        )
        assert_totals_match_the_laps(db)
    assert (
        jobs.restore_laps(db, 4).isEmpty()
        and db.last_lap_commit == 6
        and db.high_water("lap") == high_water_mark
    )
    db.store.compact([LAP_KEYS])
    assert_same_rows(
        db[LAP_KEYS].select(*LAP_KEY, LAP.id),
        collect_rows(db["lap"].select(*LAP_KEY, LAP.id)),
    )


def test_restore_allows_deleted_driver_but_rejects_deleted_car(spark, club_dir):
    db = Database.sandbox(spark, club_dir)
    desk.delete_lap(db, 6)
    desk.delete(db, "car", 3)
    desk.delete_lap(db, 9)
    desk.delete(db, "driver", 4)
    with pytest.raises(jobs.RuleViolationError, match="car 3"):
        jobs.restore_laps(db, 0)
    with pytest.raises(ValueError, match="from 0 to 2"):
        jobs.restore_laps(db, 3)
    assert_same_rows(
        jobs.restore_laps(db, 1).select("id_lap", "change_type"), [(9, "insert")]
    )
    assert_same_rows(db["lap"].select("id_lap"), zip({*range(1, 10)} - {6}))


def test_consumers_reset_when_database_is_recreated(spark, club_dir, tmp_path):
    runner = StreamRunner(spark, tmp_path / "checkpoint")
    board_dir = tmp_path / "board"
    bests_dir = tmp_path / "bests"
    # Both databases end with the same commit number, so that alone cannot distinguish them.
    for deleted_lap_id, expected_lap_ids in [(5, [4, 1]), (1, [5, 2])]:
        db = Database.attach(spark, club_dir, tmp_path / "db")
        desk.delete_lap(db, deleted_lap_id)
        bests_df = jobs.revise_personal_bests(db, bests_dir)
        assert_same_rows(
            bests_df.drop("outcome"),
            collect_rows(best_laps(db["lap"], DRIVER_TRACK_CAR_KEY)),
        )
        retractions.database_leaderboard(
            runner, db.folder, board_dir
        ).awaitTermination()
        leaderboard_df = Store(spark, board_dir)[live.LEADERBOARD].filter(
            "id_track = 1"
        )
        assert_same_rows(
            leaderboard_df.select("board_position", "id_lap"),
            enumerate(expected_lap_ids, 1),
        )


def test_personal_bests_and_live_leaderboard_consume_changes_from_every_job(
    spark, tmp_path
):
    dataset = worlds.make_small_dataset()
    dataset["driver"][1]["driver_name"] = "ADA"
    db = Database.sandbox(spark, worlds.write(dataset, tmp_path / "source"))
    runner = StreamRunner(spark, tmp_path / "checkpoint")
    board_dir = tmp_path / "board"
    bests_dir = tmp_path / "bests"

    def refresh_and_get_leaderboard():
        bests_df = jobs.revise_personal_bests(db, bests_dir)
        assert_same_rows(
            bests_df.drop("outcome"),
            collect_rows(best_laps(db["lap"], DRIVER_TRACK_CAR_KEY)),
        )
        retractions.database_leaderboard(
            runner, db.folder, board_dir
        ).awaitTermination()
        leaderboard_df = (
            Store(spark, board_dir)[live.LEADERBOARD]
            .filter("id_track = 1")
            .sort("board_position")
        )
        return collect_rows(leaderboard_df.select("id_driver", "id_lap"))

    assert refresh_and_get_leaderboard() == [(2, 5), (1, 1)]
    jobs.validate_splits(db)
    desk.delete_lap(db, 1)
    assert refresh_and_get_leaderboard() == [(2, 4), (1, 2)]
    desk.set_lap_status(db, 2, at(10), at(11), None)
    desk.correct_lap(
        db, id_driver=2, id_track=1, id_car=1, date_time=str(at(10)), laptime="00:02:00"
    )
    jobs.merge_duplicate_drivers(db)
    assert refresh_and_get_leaderboard() == [(1, 5)]
