"""Storage tests: persistence, recovery from interrupted runs, idempotent reruns and scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators.car_search import CarSearch
from pitwall.operators.removals import ResolutionPass
from pitwall.schema import TABLES
from pitwall.sources.database import Database
from pitwall.sources.lap_totals import LAP_TOTALS
from pitwall.sources.scratch import (
    IterationScratch,
    materialize,
    scratch_scope,
    shared_folder,
)
from pitwall.sources.store import Store, append, replace, upsert
from pitwall.sources.tables import SchemaMismatch, SourceFolder
from tests import worlds
from tests.compare import assert_same_rows, collect_rows
from tests.one_by_one import ReferenceDatabase, in_order, parse_lap
from tests.stops import Stopped, stopping
from tests.worlds import at, log


def test_create_is_atomic_and_preserves_values_and_types(
    spark, odd_world, odd_dir, club_dir, tmp_path
):
    previous_db = Database.create(spark, club_dir, tmp_path)
    jobs.filter_cars(previous_db, CarSearch("V8", True, "RWD", 4000))
    with stopping(), pytest.raises(Stopped):
        Database.create(spark, odd_dir, tmp_path)
    assert Database(spark, tmp_path)["lap"].count() == 9

    db = Database.create(spark, odd_dir, tmp_path)
    ReferenceDatabase(odd_world).assert_stored_in(db, *TABLES)
    assert db.store.names() == sorted([*TABLES, *LAP_TOTALS])
    assert all(
        db[name].dtypes == SourceFolder(spark, odd_dir)[name].dtypes for name in TABLES
    )


@pytest.mark.parametrize(
    ("teams", "complaint"),
    [
        (pa.table({"id_team": [1]}), "team_name must be string but is missing"),
        (
            pa.table({"id_team": ["1"], "team_name": ["Apex"]}),
            "id_team must be bigint but is string",
        ),
    ],
)
def test_source_with_schema_mismatch_is_rejected(spark, tmp_path, teams, complaint):
    source_dir = worlds.write(worlds.make_small_dataset(), tmp_path / "source")
    pq.write_table(teams, f"{source_dir}/team.parquet")
    for db_factory in (Database.create, Database.attach):
        with pytest.raises(SchemaMismatch, match=complaint):
            db_factory(spark, source_dir, tmp_path / "db")
    with pytest.raises(FileNotFoundError):
        Database(spark, tmp_path / "db")


def test_ingest_is_resumable_and_idempotent(spark, odd_world, odd_dir):
    db_dir = Database.sandbox(spark, odd_dir).folder
    feed_df = SourceFolder(spark, odd_dir)["lap_feed"]
    requests = in_order(odd_world["lap_feed"])
    jobs.ingest_laps(
        Database(spark, db_dir), feed_df.filter(F.col("seq") < requests[100]["seq"])
    )
    with stopping(), pytest.raises(Stopped):
        jobs.ingest_laps(Database(spark, db_dir), feed_df)
    jobs.ingest_laps(Database(spark, db_dir), feed_df)
    db = Database(spark, db_dir)
    assert jobs.ingest_laps(db, feed_df).isEmpty()

    expected = ReferenceDatabase(odd_world)
    receipts = [
        (request["seq"], *expected.insert("lap", parse_lap(request)))
        for request in requests
    ]
    assert_same_rows(db["lap_feed_receipts"], receipts)
    db.store.compact()
    month_partitions = [path.rpartition("/")[2] for path in db.store.paths("lap")]
    assert len(month_partitions) == len(set(month_partitions))
    expected.assert_stored_in(db, "lap")


@pytest.mark.parametrize(
    "start", [Database.create, Database.attach], ids=["created", "attached"]
)
def test_ruling_rewrites_only_affected_month_partitions(
    spark, odd_world, odd_dir, tmp_path, start
):
    db = start(spark, odd_dir, tmp_path)
    expected = ReferenceDatabase(odd_world)
    april = datetime(2024, 4, 1)
    september = datetime(2024, 9, 1)
    ruling = dict(id_driver=1, start_time=april, end_time=september, info_given=False)
    report_df = jobs.relabel_laps(db, log(spark, "lap_ruling", ruling))
    expected.rule(ruling)
    expected.assert_stored_in(db, "lap")
    assert_same_rows(
        report_df.drop("ruling_seq"),
        collect_rows(db["lap"].select("id_lap", "lap_info")),
    )
    rewritten = [
        path[-10:] for path in db.store.paths("lap") if "commit=000000000002" in path
    ]
    assert rewritten == ["2024-04-01"]
    superseded = [path[-10:] for path in db.store.superseded_paths()]
    assert superseded == (rewritten if start == Database.create else [])


def test_full_replay_resumes_from_last_commit(spark, club_dir):
    def make_request(minute, **values):
        return dict(
            values, seq=minute, received_at=at(12, minute), batch_id=1, info_given=False
        )

    def make_lap(minute, driver):
        timestamp = f"2024-03-05 11:{minute:02}:00"
        return make_request(
            minute,
            id_driver=driver,
            id_track=3,
            id_car=1,
            date_time=timestamp,
            laptime="00:01:30",
        )

    dataset = worlds.make_small_dataset() | {
        "catalog_change": [
            make_request(
                2, verb="register", entity="driver", driver_name="Eve", team_name="Nova"
            ),
            make_request(5, verb="delete", entity="track", id_track=3),
            make_request(6, verb="delete", entity="driver", id_driver=5),
        ],
        "lap_feed": [
            make_lap(1, driver=5),
            make_lap(3, driver=5),
            make_lap(7, driver=5),
        ],
        "lap_ruling": [
            make_request(4, id_driver=5, start_time=at(11), end_time=at(12))
        ],
    }
    logs = [
        log(spark, name, *dataset[name])
        for name in ("lap_feed", "lap_ruling", "catalog_change")
    ]
    db = Database.sandbox(spark, club_dir)
    with stopping(after_commit=True), pytest.raises(Stopped):
        jobs.replay_all_writes(db, *logs, requests_per_commit=3)
    assert Database(spark, db.folder)["lap"].count() == 10

    receipts_df = jobs.replay_all_writes(Database(spark, db.folder), *logs).sort("seq")
    outcomes = [
        "reference",
        "accepted",
        "accepted",
        "accepted",
        "blocked",
        "deleted",
        "reference",
    ]
    assert [receipt.outcome for receipt in receipts_df.collect()] == outcomes
    dataset = {
        name: worlds.to_arrow_table(name, rows).to_pylist()
        for name, rows in dataset.items()
    }
    expected = ReferenceDatabase(dataset)
    expected.replay(dataset)
    expected.assert_stored_in(db, *TABLES)


def test_dependent_deletes_take_one_pass_each_and_rewrite_only_their_table(
    spark, club_dir
):
    # Each team insert reuses the name freed by the previous delete, and the next delete targets its new id.
    requests = [dict(verb="insert", entity="manufacturer", manufacturer_name="Newco")]
    for id_team in (3, 4, 5):
        requests += [dict(verb="delete", entity="team", id_team=id_team)]
        requests += [dict(verb="insert", entity="team", team_name="Idle")]
    db = Database.sandbox(spark, club_dir)
    empty_lap_logs = (log(spark, "lap_feed"), log(spark, "lap_ruling"))
    with mock.patch.object(
        ResolutionPass, "__init__", autospec=True, side_effect=ResolutionPass.__init__
    ) as pass_spy:
        jobs.replay_all_writes(
            db, *empty_lap_logs, log(spark, "catalog_change", *requests)
        )
    assert pass_spy.call_count == 3
    assert_same_rows(db.store["team"], [(1, "Apex"), (2, "Solo"), (6, "Idle")])
    assert (
        collect_rows(db.store["manufacturer"]) == [(2, "Newco")]
        and "car" not in db.store
    )


def test_strict_mode_writes_atomically(spark, club_dir, tmp_path):
    db = Database.attach(spark, club_dir, tmp_path)
    teams = [
        dict(verb="insert", entity="team", team_name=name) for name in ("Nova", "Apex ")
    ]
    with pytest.raises(
        jobs.RuleViolationError, match="request 2 .* unique rule on team.team_name"
    ):
        jobs.insert_catalog_rows(db, log(spark, "catalog_change", *teams), strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["_commits"] and Store(
        spark, tmp_path
    ).version == 1
    for _ in range(2):
        jobs.insert_catalog_rows(
            db, log(spark, "catalog_change", teams[0]), strict=True
        )
    assert collect_rows(db["team"].filter("id_team > 3")) == [(4, "Nova")]


def test_empty_search_result_overwrites_previous_result(spark, club_dir):
    db = Database.sandbox(spark, club_dir)
    assert collect_rows(jobs.filter_cars(db, CarSearch("V8", True, "RWD", 4000))) == [
        (1,)
    ]
    jobs.filter_cars(db, CarSearch("V12", True, "RWD", 4000))
    assert Database(spark, db.folder)[jobs.FILTERED_CARS].isEmpty()


def test_exported_track_partition_can_be_read_independently(
    spark, odd_dir, club_dir, tmp_path
):
    for source_dir in (odd_dir, club_dir):
        jobs.export_lap_details(SourceFolder(spark, source_dir), tmp_path)
    partition_paths = Store(spark, tmp_path).paths(jobs.LAP_DETAILS)
    (south_path,) = (path for path in partition_paths if path.endswith("/id_track=2"))
    assert_same_rows(
        spark.read.parquet(south_path).select("id_lap"), [(7,), (8,), (9,)]
    )


def test_personal_best_upsert_is_atomic_and_idempotent(spark, club_dir, tmp_path):
    source = SourceFolder(spark, club_dir)
    faster_lap = dict(
        id_driver=1,
        id_track=1,
        id_car=1,
        date_time="2024-03-05 11:00:00",
        laptime="00:01:29",
    )
    before = collect_rows(
        jobs.upsert_personal_bests(source, log(spark, "lap_feed"), tmp_path)
    )
    with stopping(), pytest.raises(Stopped):
        jobs.upsert_personal_bests(source, log(spark, "lap_feed", faster_lap), tmp_path)
    assert_same_rows(Store(spark, tmp_path)[jobs.PERSONAL_BESTS], before)
    after = [row for row in before if row[:3] != (1, 1, 1)] + [
        (1, 1, 1, 89000, at(11), "updated")
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.upsert_personal_bests(
                source, log(spark, "lap_feed", faster_lap), tmp_path
            ),
            after,
        )


def test_incremental_personal_best_upserts_match_single_upsert_even_after_ingest(
    spark, club_dir, tmp_path
):
    lap = dict(id_driver=2, id_track=3, id_car=1)
    first_lap = lap | dict(date_time="2024-03-06 08:00:00", laptime="00:01:40")
    faster_lap = lap | dict(date_time="2024-03-06 08:02:00", laptime="00:01:30")
    feed_df = log(spark, "lap_feed", first_lap, faster_lap)
    db = Database.sandbox(spark, club_dir)
    expected = collect_rows(jobs.upsert_personal_bests(db, feed_df, tmp_path / "once"))
    assert (2, 3, 1, 90000, datetime(2024, 3, 6, 8, 2), "inserted") in expected

    jobs.upsert_personal_bests(
        db, log(spark, "lap_feed", first_lap), tmp_path / "twice"
    )
    jobs.ingest_laps(db, feed_df)
    assert_same_rows(
        jobs.upsert_personal_bests(db, feed_df, tmp_path / "twice"), expected
    )


def test_late_rows_for_closed_batches_are_rejected(spark, club_dir):
    def make_lap(batch_id, minute, laptime="00:01:30"):
        timestamp = f"2024-03-06 08:{minute:02}:00"
        return dict(
            batch_id=batch_id,
            id_driver=2,
            id_track=3,
            id_car=1,
            date_time=timestamp,
            laptime=laptime,
        )

    db = Database.sandbox(spark, club_dir)
    requests = [make_lap(1, 0, "soon"), make_lap(2, 2)]
    jobs.ingest_lap_batches(db, log(spark, "lap_feed", *requests))
    report_df = jobs.ingest_lap_batches(
        db,
        log(
            spark, "lap_feed", *requests, make_lap(1, 4), make_lap(2, 6), make_lap(3, 4)
        ),
    )
    assert_same_rows(
        report_df.select("batch_id", "outcome"),
        [(1, "closed"), (2, "closed"), (3, "accepted")],
    )
    outcomes = [
        ("type", None),
        ("accepted", 10),
        ("closed_batch", None),
        ("closed_batch", None),
        ("accepted", 11),
    ]
    assert collect_rows(db["lap_feed_receipts"].sort("seq").drop("seq")) == outcomes


def test_merging_duplicate_drivers_keeps_one_id_and_deduplicates_laps(spark, tmp_path):
    dataset = worlds.make_small_dataset()
    dataset["driver"][2]["driver_name"] = " ADA  "
    dataset["lap"] += [
        dataset["lap"][0] | {"id_lap": 10, "id_driver": 3},
        dataset["lap"][5] | {"id_lap": 11, "id_driver": 1},
    ]
    db = Database.sandbox(spark, worlds.write(dataset, tmp_path))
    with stopping(), pytest.raises(Stopped):
        jobs.merge_duplicate_drivers(db)
    expected = ReferenceDatabase(dataset)
    expected.assert_stored_in(db, "lap", "driver", "team", "nationality")

    lap_changes = [
        ("lap", 6, "moved", 1),
        ("lap", 10, "removed", 1),
        ("lap", 11, "removed", 1),
    ]
    catalog_changes = [
        ("driver", 3, "removed", 1),
        ("team", 2, "removed", None),
        ("nationality", 2, "removed", None),
    ]
    assert_same_rows(jobs.merge_duplicate_drivers(db), lap_changes + catalog_changes)
    assert jobs.merge_duplicate_drivers(db).isEmpty()
    expected.delete("driver", 3)
    expected.tables["lap"][6]["id_driver"] = 1
    del expected.tables["lap"][10], expected.tables["lap"][11]
    expected.assert_stored_in(db, "lap", "driver", "team", "nationality")


def test_deleting_laps_unblocks_track_deletion_without_reusing_lap_ids(spark, club_dir):
    db = Database.sandbox(spark, club_dir)
    jobs.delete_laps(
        db,
        log(
            spark,
            "lap_deletion",
            dict(kind="track", id_track=2, start_time=at(0), end_time=at(13)),
        ),
    )
    track_deletion_df = log(
        spark, "catalog_change", dict(verb="delete", entity="track", id_track=2)
    )
    assert jobs.delete_catalog_rows(db, track_deletion_df).first().outcome == "deleted"
    lap = dict(
        id_driver=2,
        id_track=3,
        id_car=1,
        date_time="2024-03-06 08:00:00",
        laptime="00:01:40",
    )
    assert jobs.ingest_laps(db, log(spark, "lap_feed", lap)).first().id_lap == 10


def test_ruling_with_unknown_code_fails_only_if_it_matches_an_existing_lap(
    spark, club_dir
):
    def make_ruling(hour, minute):
        ruling = dict(
            id_driver=1,
            start_time=at(hour),
            end_time=at(hour),
            info_given=True,
            info="XXX",
        )
        return ruling | dict(received_at=at(12, minute))

    lap = dict(
        id_driver=1,
        id_track=3,
        id_car=1,
        date_time="2024-03-05 11:00:00",
        laptime="00:01:30",
    )
    feed_df = log(spark, "lap_feed", lap | dict(received_at=at(12, 2)))
    # The rulings target a stored lap, no lap, and the new lap just before and exactly when it arrives.
    rulings_df = log(
        spark,
        "lap_ruling",
        make_ruling(10, 0),
        make_ruling(9, 0),
        make_ruling(11, 1),
        make_ruling(11, 2),
    )
    cases = [
        (jobs.relabel_laps, [rulings_df], "no_match"),
        (jobs.replay_laps_and_rulings, [feed_df, rulings_df], "code"),
        (
            jobs.replay_all_writes,
            [feed_df, rulings_df, log(spark, "catalog_change")],
            "code",
        ),
    ]
    for job, logs, last_outcome in cases:
        job(db := Database.sandbox(spark, club_dir), *logs)
        outcomes = list(enumerate(["code", "no_match", "no_match", last_outcome], 1))
        assert_same_rows(db["lap_ruling_receipts"].drop("row_id"), outcomes)
        assert_same_rows(
            db["lap_ruling_quarantine"].select("seq", "rule_name"),
            (row for row in outcomes if "code" in row),
        )


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    store = Store(spark, tmp_path)

    def upsert_rows(*rows):
        changes_df = spark.createDataFrame(rows, "key int, value string")
        store.commit(
            {"t": upsert(changes_df, ["key"], delete_if=F.col("value") == "gone")}
        )

    upsert_rows((1, "a"), (2, "b"), (3, "c"), (4, "gone"))
    upsert_rows((1, None), (2, "gone"))
    store.compact()
    upsert_rows((2, "back"), (3, "gone"))
    assert_same_rows(Store(spark, tmp_path)["t"], [(1, None), (2, "back")])
    assert len(store.superseded_paths()) == 2


def test_conflicting_commit_fails_and_leaves_table_unchanged(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit({"t": append(spark.range(3))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"t": replace(spark.range(1))})
    assert Store(spark, tmp_path)["t"].count() == 3


def test_in_progress_write_is_not_listed_as_superseded(spark, tmp_path):
    store = Store(spark, tmp_path)
    with stopping(), pytest.raises(Stopped):
        store.commit({"t": append(spark.range(3))})
    assert store.superseded_paths() == []
    store.commit({"t": append(spark.range(3))})
    assert len(store.superseded_paths()) == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(checkpoint_dir)
    assert not scratch_file.exists() and outer_df.count() == 3


def test_iteration_scratch_keeps_only_tables_from_last_iteration(spark):
    df = spark.range(3)
    scratch = IterationScratch(spark)
    files = []
    for _ in range(3):
        with scratch.next():
            df = materialize(df.selectExpr("id + 1 AS id"))
        files.append(Path(urlparse(df.inputFiles()[0]).path))
    assert [file.exists() for file in files] == [False, False, True]
    assert_same_rows(df, [(3,), (4,), (5,)])


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
