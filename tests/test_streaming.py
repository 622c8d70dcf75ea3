"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitwall import jobs
from pitwall.queries import live as queries
from pitwall.sources.database import Database
from pitwall.sources.store import Store
from pitwall.streaming import live, retractions, writes
from pitwall.streaming.runner import StreamRunner
from tests import worlds
from tests.compare import assert_same_rows, connect
from tests.one_by_one import ReferenceDatabase, in_order, parse_lap, trim
from tests.stops import stopping


class StreamHarness:
    """Feeds a stream in three batches, injecting a failure before one commit and after another."""

    def __init__(self, spark, base_dir):
        self.runner = StreamRunner(spark, base_dir / "checkpoint", compact_every=2)
        self.folder = base_dir
        self.output = base_dir / "output"

    def deliver(self, name, rows, number=0):
        (self.folder / name).mkdir(exist_ok=True)
        pq.write_table(
            worlds.to_arrow_table(name, rows), self.folder / name / f"{number}.parquet"
        )
        return self.folder / name

    def run(self, stream, inputs, *args):
        for number, after_commit in enumerate([False, True, None]):
            input_dirs = [
                self.deliver(
                    name,
                    rows[number * len(rows) // 3 : (number + 1) * len(rows) // 3],
                    number,
                )
                for name, rows in inputs.items()
            ]
            if after_commit is not None:
                with stopping(after_commit), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    stream(self.runner, *input_dirs, *args).awaitTermination()
            stream(self.runner, *input_dirs, *args).awaitTermination()

    def assert_holds(self, table, data_dir, sql):
        with connect(data_dir) as connection:
            result = connection.execute(sql)
            columns = [
                name.replace("_lap_at", "_at") for name, *_ in result.description
            ]
            expected = result.fetchall()
        assert expected
        assert_same_rows(
            Store(self.runner.spark, self.output)[table].select(*columns), expected
        )


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def shuffled(rows):
    return random.Random(3).sample(rows, len(rows))


@pytest.mark.parametrize(
    ("stream", "looks_up", "table", "sql"),
    [
        (live.leaderboard, True, live.LEADERBOARD, queries.STREAM_LEADERBOARD_SQL),
        (live.race_lengths, False, live.RUNS, queries.STREAM_RACE_LENGTHS_SQL),
        (live.drivetrain_share, True, live.SHARES, queries.STREAM_DRIVETRAIN_SHARE_SQL),
        (live.split_alerts, False, live.WARNINGS, queries.STREAM_SPLIT_ALERTS_SQL),
    ],
    ids=["leaderboard", "race_lengths", "drivetrain_share", "split_alerts"],
)
def test_live_tables_handle_out_of_order_laps(
    rig, odd_world, odd_dir, stream, looks_up, table, sql
):
    dirs = [odd_dir, rig.output] if looks_up else [rig.output]
    rig.run(stream, {"lap": shuffled(odd_world["lap"])}, *dirs)
    rig.assert_holds(table, odd_dir, sql)


def test_best_lap_alerts_are_emitted_exactly_once(rig, odd_world, odd_dir):
    rig.run(live.best_lap_alerts, {"lap": odd_world["lap"]}, rig.output)
    rig.assert_holds(live.ANNOUNCEMENTS, odd_dir, queries.STREAM_BEST_LAP_ALERTS_SQL)


def test_rulings_apply_to_laps_regardless_of_arrival_order(rig, odd_world, odd_dir):
    inputs = {name: shuffled(odd_world[name]) for name in ("lap", "lap_ruling")}
    rig.run(live.ruled_statuses, inputs, rig.output)
    rig.assert_holds(live.STATUSES, odd_dir, queries.STREAM_RULINGS_SQL)


def with_late_redeliveries(log):
    requests = in_order(log)
    return requests + requests[:5]


def test_ingest_stores_each_lap_exactly_once(spark, rig, odd_world, odd_dir):
    db = Database.sandbox(spark, odd_dir)
    expected = ReferenceDatabase(odd_world)
    rig.run(
        writes.ingest_laps,
        {"lap_feed": with_late_redeliveries(odd_world["lap_feed"])},
        db.folder,
    )
    receipts = [
        (r["seq"], *expected.insert("lap", parse_lap(r)))
        for r in in_order(odd_world["lap_feed"])
    ]
    assert_same_rows(Database(spark, db.folder)["lap_feed_receipts"], receipts)
    expected.assert_stored_in(db, "lap")


def test_registrations_reuse_teams_and_countries_from_earlier_batches(
    spark, odd_world, odd_dir
):
    expected = ReferenceDatabase(odd_world)
    registered_drivers = []
    for request in in_order(
        odd_world["catalog_change"], verb="register", entity="driver"
    ):
        _, driver, team, country, *_ = expected.register(request)
        if driver:
            names = (
                request["driver_name"],
                team and request["team_name"],
                country and request["country_name"],
            )
            registered_drivers.append((request["seq"], driver, *map(trim, names)))
    assert_same_rows(
        queries.stream_register_drivers(spark, odd_dir), registered_drivers
    )


def test_micro_batches_enable_aqe_for_skewed_joins(rig):
    aqe_settings = []

    def record_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    laps_df = rig.runner.read(
        rig.deliver("lap", worlds.make_small_dataset()["lap"]), "lap"
    )
    rig.runner.for_each_batch(
        laps_df, rig.output, record_aqe_setting
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_new_checkpoint_is_rejected_for_existing_output(spark, rig, tmp_path):
    input_dir = rig.deliver("lap", worlds.make_small_dataset()["lap"])
    live.race_lengths(rig.runner, input_dir, rig.output).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        live.race_lengths(
            StreamRunner(spark, tmp_path / "fresh"), input_dir, rig.output
        ).awaitTermination()


def test_running_stream_retracts_split_alerts_when_error_rate_drops(
    spark, rig, tmp_path
):
    valid_lap, _, invalid_lap = worlds.make_small_dataset()["lap"][:3]
    input_dir = rig.deliver("lap", [invalid_lap] * 3)
    query = live.split_alerts(
        StreamRunner(spark, tmp_path / "running", interval="1 second"),
        input_dir,
        rig.output,
    )
    try:
        query.processAllAvailable()
        assert Store(spark, rig.output)[live.WARNINGS].count() == 4
        rig.deliver("lap", [valid_lap] * 10, number=1)
        query.processAllAvailable()
        assert Store(spark, rig.output)[live.WARNINGS].isEmpty()
    finally:
        query.stop()


def deliver_out_of_order(harness, name, rows):
    """Write the rows to three files, giving the files with later rows older modification times."""
    for number in range(3):
        input_dir = harness.deliver(
            name, rows[number * len(rows) // 3 : (number + 1) * len(rows) // 3], number
        )
        os.utime(input_dir / f"{number}.parquet", (2e9 - 60 * number,) * 2)
    return input_dir


def make_bounded_runner(harness, rows):
    return StreamRunner(
        harness.runner.spark,
        harness.runner.checkpoint_dir,
        max_files_per_batch=1,
        max_rows_per_commit=len(rows) // 2 + 1,
    )


@pytest.mark.parametrize("log", ["lap_feed", "catalog_change"])
def test_batch_limits_and_file_mtimes_do_not_affect_request_order(
    spark, rig, odd_world, odd_dir, log
):
    db = Database.sandbox(spark, odd_dir)
    expected = ReferenceDatabase(odd_world)
    if log == "lap_feed":
        stream, requests = writes.ingest_laps, in_order(odd_world[log])
        receipts = [(r["seq"], *expected.insert("lap", parse_lap(r))) for r in requests]
    else:
        stream, requests = writes.register_drivers, in_order(
            odd_world[log], verb="register", entity="driver"
        )
        receipts = [(r["seq"], *expected.register(r)[:2]) for r in requests]
    stream(
        make_bounded_runner(rig, requests),
        deliver_out_of_order(rig, log, requests),
        db.folder,
    ).awaitTermination()
    assert Store(spark, db.folder).version == db.store.version + 2
    assert_same_rows(Database(spark, db.folder)[f"{log}_receipts"], receipts)
    expected.assert_stored_in(db, "lap", "driver", "team", "nationality")


def test_best_lap_alerts_with_row_limit_resume_mid_micro_batch(rig, odd_world, odd_dir):
    runner = make_bounded_runner(rig, odd_world["lap"])
    input_dir = deliver_out_of_order(rig, "lap", odd_world["lap"])
    with stopping(after_commit=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        live.best_lap_alerts(runner, input_dir, rig.output).awaitTermination()
    live.best_lap_alerts(runner, input_dir, rig.output).awaitTermination()
    rig.assert_holds(live.ANNOUNCEMENTS, odd_dir, queries.STREAM_BEST_LAP_ALERTS_SQL)

    rig.deliver("lap", [odd_world["lap"][0] | {"id_lap": 1}], number=3)
    with pytest.raises(StreamingQueryException, match="id_lap 1 arrived after"):
        live.best_lap_alerts(runner, input_dir, rig.output).awaitTermination()


def test_out_of_order_request_fails_stream_until_ingested_by_batch_job(
    spark, rig, club_dir
):
    db_dir = Database.sandbox(spark, club_dir).folder
    lap = dict(
        id_driver=2,
        id_track=3,
        id_car=1,
        date_time="2024-03-06 08:00:00",
        laptime="00:01:40",
    )
    writes.ingest_laps(
        rig.runner, rig.deliver("lap_feed", [lap | {"seq": 2}]), db_dir
    ).awaitTermination()
    input_dir = rig.deliver("lap_feed", [lap | {"seq": 1}], number=1)
    with pytest.raises(StreamingQueryException, match="request 1 arrived after 2"):
        writes.ingest_laps(rig.runner, input_dir, db_dir).awaitTermination()
    jobs.ingest_laps(Database(spark, db_dir), worlds.log(spark, "lap_feed", lap))
    writes.ingest_laps(rig.runner, input_dir, db_dir).awaitTermination()
    assert_same_rows(
        Database(spark, db_dir)["lap_feed_receipts"],
        [(1, "unique", None), (2, "accepted", 10)],
    )


def test_leaderboard_handles_out_of_order_laps_rulings_and_deletions(
    rig, odd_world, odd_dir
):
    inputs = {
        name: shuffled(odd_world[name])
        for name in ("lap", "lap_ruling", "lap_deletion")
    }
    rig.run(retractions.ruled_leaderboard, inputs, rig.output)
    rig.assert_holds(live.LEADERBOARD, odd_dir, queries.STREAM_BOARD_RETRACTIONS_SQL)


def test_leaderboard_entry_is_retracted_and_restored(spark, rig):
    def process_batch(number, **inputs):
        names = "lap", "lap_ruling", "lap_deletion"
        input_dirs = [rig.deliver(name, inputs.get(name, []), number) for name in names]
        retractions.ruled_leaderboard(
            rig.runner, *input_dirs, rig.output, places=1
        ).awaitTermination()
        return [
            row.id_lap
            for row in Store(spark, rig.output)[live.LEADERBOARD]
            .filter("id_track = 1")
            .collect()
        ]

    ruling = dict(id_driver=2, start_time=worlds.at(10), end_time=worlds.at(11))
    assert process_batch(0, lap=worlds.make_small_dataset()["lap"]) == [5]
    assert process_batch(1, lap_ruling=[ruling | dict(seq=1, info_given=False)]) == [1]
    appeal = ruling | dict(seq=2, info_given=True)
    deletion = dict(seq=1, kind="lap", id_lap=5)
    assert process_batch(2, lap_ruling=[appeal], lap_deletion=[deletion]) == [4]
