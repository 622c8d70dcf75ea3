"""Incremental changes read, shuffle and rewrite few rows, regardless of the size of the history."""

from datetime import datetime, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitwall import desk, jobs
from pitwall.operators import backlog
from pitwall.operators.removals import ResolutionPass
from pitwall.operators.rulings import interleave_rulings
from pitwall.session import BROADCAST_KEYS, PIECE_ROWS, SMALL_BYTES
from pitwall.sources.database import Changes, Database, laps_in_pieces
from pitwall.sources.files import Folder
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store, append, upsert
from pitwall.sources.tables import SourceFolder
from pitwall.streaming import live, retractions
from pitwall.streaming.runner import StreamRunner
from tests import worlds
from tests.compare import assert_same_rows
from tests.one_by_one import ReferenceDatabase
from tests.work import measuring
from tests.worlds import NEW_YEAR, at, history, log


@pytest.fixture
def year(spark, club_dir, tmp_path, configure):
    """Create a database with a lap every two minutes of 2020, with Parquet pages scaled down to match."""
    configure({SMALL_BYTES.key: 0, "parquet.page.row.count.limit": 500})
    db = Database.create(spark, club_dir, tmp_path)
    laps = history(spark, 260_000, 120).repartition(16)
    db.apply(Changes(laps, append={"lap": laps}, high_water={"lap": 10**6}))
    return db


def test_late_arriving_laps_in_every_month_avoid_full_scan(spark, year):
    assert len(year["lap"].inputFiles()) <= 1 + 12 + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    times = [str(datetime(2020, month, 15, second=month % 2)) for month in range(1, 13)]
    late_laps = [
        dict(id_driver=1, id_track=1, id_car=1, date_time=time, laptime="00:01:30")
        for time in times
    ]
    with measuring(spark) as metrics:
        jobs.ingest_laps(year, log(spark, "lap_feed", *late_laps))
    assert 0 < metrics.read < 0.05 * 260_000
    assert_same_rows(
        year["lap_feed_receipts"].groupBy("outcome").count(),
        [("accepted", 6), ("unique", 6)],
    )


def test_deleting_and_recomputing_best_lap_avoids_full_scan(spark, year, tmp_path):
    jobs.open_personal_bests(year, tmp_path / "bests")
    with measuring(spark) as metrics:
        report = jobs.delete_laps(
            year, log(spark, "lap_deletion", dict(kind="lap", id_lap=8))
        )
        remaining_counts = report.select("table_name", "row_id", "n_left").collect()
        bests = jobs.revise_personal_bests(year, tmp_path / "bests")
    assert 0 < metrics.read < 0.05 * 260_000
    assert_same_rows(
        remaining_counts, [("lap", 8, 0), ("track", 2, 2), ("car", 1, 260_005)]
    )
    assert_same_rows(
        bests.filter("id_driver = 4 AND id_track = 2").select("best_ms"), [(43200000,)]
    )


def test_rulings_rewrite_only_partitions_with_status_changes(spark, year):
    all_time = dict(start_time=datetime.min, end_time=datetime.max, info_given=True)
    noops = [
        all_time | dict(info="XXX"),
        all_time | dict(id_driver=1, info="XXX"),
        all_time | dict(id_driver=2),
    ]
    files = year.store.paths("lap")
    jobs.relabel_laps(year, log(spark, "lap_ruling", *noops))
    assert year.store.paths("lap") == files

    report = jobs.relabel_laps(
        year, log(spark, "lap_ruling", all_time | dict(id_driver=3), first_seq=9)
    )
    assert [path[-10:] for path in year.store.paths("lap") if path not in files] == [
        f"{at(0):%Y-%m-01}"
    ]
    assert "Window" not in report._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "stream", [live.race_lengths, live.best_lap_alerts, live.ruled_statuses]
)
def test_micro_batch_reads_do_not_scale_with_history_size(
    spark, tmp_path, configure, stream
):
    configure({SMALL_BYTES.key: 0})
    event_time = NEW_YEAR + timedelta(days=9)
    new_rows = {
        "lap": worlds.make_small_dataset()["lap"][0]
        | dict(id_lap=10**6, date_time=event_time),
        "lap_ruling": dict(
            seq=1,
            id_driver=1,
            start_time=NEW_YEAR,
            end_time=event_time,
            info_given=False,
        ),
    }

    def measure_rows_read(n_laps):
        folder = tmp_path / str(n_laps)
        history(spark, n_laps, 3600).write.parquet(str(folder / "lap"))
        (folder / "lap_ruling").mkdir()
        input_dirs = [folder / name for name in new_rows][
            : 2 if stream is live.ruled_statuses else 1
        ]
        runner = StreamRunner(spark, folder / "checkpoint")
        stream(runner, *input_dirs, folder / "output").awaitTermination()
        for name, row in new_rows.items():
            pq.write_table(
                worlds.to_arrow_table(name, [row]), folder / name / "new.parquet"
            )
        with measuring(spark) as metrics:
            stream(runner, *input_dirs, folder / "output").awaitTermination()
        return metrics.read

    assert 0 < measure_rows_read(20_000) < 1.5 * measure_rows_read(2000)


def make_three_batches(spark, n_drivers):
    """Return batches with one lap each for all drivers, every second driver and 1,000 evenly spaced drivers."""
    laps = history(spark, 3 * n_drivers, 1, n_drivers)
    batch_expr = f"(id_lap - 100) DIV {n_drivers}"
    strides = enumerate([1, 2, n_drivers // 1000])
    return [
        laps.filter(f"{batch_expr} = {batch} AND id_driver % {stride} = 0")
        for batch, stride in strides
    ]


@pytest.mark.parametrize(
    "stream", [live.race_lengths, live.best_lap_alerts, retractions.ruled_leaderboard]
)
def test_micro_batch_shuffle_does_not_scale_with_driver_count(spark, tmp_path, stream):
    def measure_rows_shuffled(n_drivers):
        folder = tmp_path / str(n_drivers)
        input_dirs = [folder / name for name in ("laps", "rulings", "deletions")]
        input_dirs = (
            input_dirs if stream is retractions.ruled_leaderboard else input_dirs[:1]
        )
        for input_dir in input_dirs:
            input_dir.mkdir(parents=True)
        for laps in make_three_batches(spark, n_drivers):
            laps.write.parquet(str(input_dirs[0]), mode="append")
            with measuring(spark) as metrics:
                stream(
                    StreamRunner(spark, folder / "checkpoint"),
                    *input_dirs,
                    folder / "output",
                ).awaitTermination()
        return metrics.shuffled

    assert (
        1000
        <= measure_rows_shuffled(100_000)
        < 1.05 * measure_rows_shuffled(10_000)
        < 20_000
    )


def test_leaderboard_refills_after_delete_without_shuffling_all_track_bests(
    spark, club_dir, tmp_path
):
    db = Database.sandbox(spark, club_dir)
    laps = history(spark, 100_000, 1, n_drivers=100_000)
    db.apply(Changes(laps, append={"lap": laps}, high_water={"lap": 10**6}))
    runner = StreamRunner(spark, tmp_path / "checkpoint")
    retractions.database_leaderboard(
        runner, db.folder, tmp_path / "board"
    ).awaitTermination()
    desk.delete_lap(db, 100_099)
    with measuring(spark) as metrics:
        retractions.database_leaderboard(
            runner, db.folder, tmp_path / "board"
        ).awaitTermination()
    assert 0 < metrics.shuffled < 1000
    track_leaderboard = Store(spark, tmp_path / "board")[live.LEADERBOARD].filter(
        "id_track = 1"
    )
    leaders = [2, 1, *range(99_999, 99_991, -1)]
    assert_same_rows(
        track_leaderboard.select("board_position", "id_driver"), enumerate(leaders, 1)
    )


def test_personal_best_upsert_and_revision_shuffle_only_affected_rows(
    spark, club_dir, tmp_path, configure
):
    configure({SMALL_BYTES.key: 0})
    db = Database.sandbox(spark, club_dir)
    rows_shuffled = []
    for batch_number, laps in enumerate(make_three_batches(spark, 100_000), 1):
        db.apply(
            Changes(
                laps,
                append={"lap": laps},
                high_water={"lap": 99 + batch_number * 100_000},
            )
        )
        with measuring(spark) as metrics:
            jobs.upsert_personal_bests(db, log(spark, "lap_feed"), tmp_path / "merged")
            jobs.revise_personal_bests(db, tmp_path / "revised")
        rows_shuffled.append(metrics.shuffled)
    assert rows_shuffled[0] > 200_000 and 2000 <= rows_shuffled[2] < 20_000


def test_lookup_prunes_partitions_and_pages_by_key(spark, tmp_path, configure):
    configure(
        {
            SMALL_BYTES.key: 0,
            PIECE_ROWS.key: 40_000,
            "parquet.page.row.count.limit": 500,
        }
    )
    store = Store(spark, tmp_path)
    keys_df = spark.createDataFrame([(7,), (150_003,), (-1,)], "id bigint")
    for value, step in enumerate([1, 3]):
        store.commit(
            {
                "t": upsert(
                    spark.range(0, 200_000, step).withColumn("value", F.lit(value)),
                    ["id"],
                )
            }
        )
    assert len(store.partitions("t")) == 10
    with measuring(spark) as metrics:
        matched_df = store.lookup("t", keys_df, ["id"], like=keys_df)
        assert_same_rows(matched_df, [(7, 0), (150_003, 1)])
    assert (
        metrics.read < 3000
        and len({path.split("/")[-2] for path in matched_df.inputFiles()}) == 2
    )


def test_compaction_fully_rewrites_only_fragmented_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)

    def commit_rows(*rows):
        df = spark.createDataFrame(rows, "key int, value string, part string")
        store.commit(
            {"keyed": upsert(df, ["key"], F.isnull("value"), "part"), "log": append(df)}
        )

    commit_rows((1, "a", "quiet"), (2, "b", "busy"), (3, "c", "busy"))
    commit_rows((4, "d", "busy"), (2, None, "busy"))
    quiet_paths = [path for path in store.paths("keyed") if path.endswith("quiet")]
    version = store.version
    store.compact_some(3)
    assert store.version == version

    commit_rows((3, "g", "busy"))
    store.compact_some(3)
    assert store.paths("keyed")[:-1] == quiet_paths and len(store.paths("log")) == 1
    assert spark.read.parquet(store.paths("keyed")[-1]).count() == 2
    assert_same_rows(
        store["keyed"], [(1, "a", "quiet"), (3, "g", "busy"), (4, "d", "busy")]
    )
    assert store["log"].count() == 6


def test_post_commit_compaction_never_rewrites_entire_growing_table(
    spark, tmp_path, configure
):
    configure({PIECE_ROWS.key: 400, SMALL_BYTES.key: 0})
    store, rows_rewritten = Store(spark, tmp_path), []
    store.commit(
        {"keyed": upsert(spark.range(1600).withColumn("value", F.lit(-1)), ["id"])}
    )
    for batch_number in range(10):
        updates_df = spark.range(batch_number, 1600, 100).withColumn(
            "value", F.lit(batch_number)
        )
        log_df = spark.range(200 * batch_number, 200 * (batch_number + 1))
        store.commit({"keyed": upsert(updates_df, ["id"]), "log": append(log_df)})
        with measuring(spark) as metrics:
            store.compact_some(4)
        rows_rewritten.append(metrics.written)
    assert 0 < max(rows_rewritten) < 1600
    assert all(
        len(store.partitions(n)) > 4 and max(store.partitions(n).values()) <= 8
        for n in store.names()
    )
    assert_same_rows(
        store["keyed"], ((n, n % 100 if n % 100 < 10 else -1) for n in range(1600))
    )
    assert_same_rows(store["log"], zip(range(2000)))


@pytest.mark.parametrize(
    "start", [Database.create, Database.attach], ids=["created", "attached"]
)
def test_correction_rewrites_one_file_regardless_of_partition_size(
    spark, tmp_path, configure, start
):
    configure({PIECE_ROWS.key: 1000})
    source = worlds.write(worlds.make_small_dataset(), tmp_path / "source")
    pq.write_table(history(spark, 30_000, 60).toArrow(), f"{source}/lap.parquet")
    db = start(spark, source, tmp_path / "db")
    for seq, day in enumerate([9, 9, 17]):
        lap = dict(
            id_driver=1, id_track=1, id_car=1, date_time=f"2020-01-{day:02} 00:00:00"
        )
        with measuring(spark) as metrics:
            jobs.correct_laps(
                db,
                log(
                    spark,
                    "lap_feed",
                    lap | dict(laptime=f"00:00:0{seq}"),
                    first_seq=seq,
                ),
            )
        assert 0 < metrics.written < 1020
    assert_same_rows(
        db["lap"].filter("laptime_ms < 9000").select("laptime_ms"), [(1000,), (2000,)]
    )
    superseded_files = [
        path for path in db.store.superseded_paths() if path.endswith(".parquet")
    ]
    assert len(superseded_files) == (2 if start == Database.create else 0)
    db.store.compact(["lap"])
    assert db["lap"].selectExpr("count(*)", "count(DISTINCT id_lap)").first() == (
        30_000,
        30_000,
    )


def test_bucketed_keys_avoid_shuffle_when_feed_saturates_bloom_filter(
    spark, year, configure
):
    configure({BROADCAST_KEYS.key: 4, "spark.sql.autoBroadcastJoinThreshold": -1})
    times = [str(NEW_YEAR + timedelta(hours=8 * n, seconds=n % 2)) for n in range(1000)]
    feed = [
        dict(id_driver=1, id_track=1, id_car=1, date_time=time, laptime="00:01:30")
        for time in times
    ]
    with measuring(spark) as unindexed:
        jobs.dry_run_ingest(year, log(spark, "lap_feed", *feed))
    year.index_lap_keys(n_buckets=4)
    with measuring(spark) as indexed:
        validated_df = jobs.dry_run_ingest(year, log(spark, "lap_feed", *feed))
    assert unindexed.shuffled > 200_000 and indexed.shuffled < 10 * len(feed)
    assert_same_rows(
        validated_df.groupBy("rule_name").count(), [(None, 500), ("unique", 500)]
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_second_backlog_pass_revalidates_only_mispredicted_requests(spark, sample_dir):
    step_metrics = []

    def instrument(step):
        def wrapper(*args):
            with measuring(spark) as metrics:
                step_metrics.append(metrics)
                return step(*args)

        return wrapper

    db = Database.sandbox(spark, sample_dir)
    logs = SourceFolder(spark, sample_dir)
    dataset = worlds.read(sample_dir)
    dependencies_patch = mock.patch.object(
        backlog, "find_dependencies", instrument(backlog.find_dependencies)
    )
    with dependencies_patch, mock.patch.object(
        ResolutionPass, "__init__", instrument(ResolutionPass.__init__)
    ):
        receipts = jobs.replay_all_writes(
            db, logs["lap_feed"], logs["lap_ruling"], logs["catalog_change"]
        )
    # The first pass has two steps: requests that no delete can affect are validated before any speculation.
    preparation, first_pass, second_pass = step_metrics[:3]
    assert second_pass.read < (preparation.read + first_pass.read) / 10
    assert second_pass.written < (preparation.written + first_pass.written) / 10
    assert_same_rows(receipts, ReferenceDatabase(dataset).replay(dataset))


def test_replay_without_rulings_avoids_scanning_stored_laps(spark, configure):
    configure({SMALL_BYTES.key: 0})
    laps = laps_in_pieces({"lap": materialize(history(spark, 10_000, 600))})
    new_laps = laps.limit(0).withColumn("received_at", F.col("date_time"))
    with measuring(spark) as metrics:
        changes = interleave_rulings(
            Changes(new_laps, append={"lap": new_laps}), laps, log(spark, "lap_ruling")
        )
    assert changes.rewritten_laps is None and changes.report.count() == 10_000
    assert metrics.read < 1000


def test_opening_store_probes_few_commits(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(1, 130):
        store.commit({})
        assert version > 18 or Store(spark, tmp_path).version == version
    with mock.patch.object(
        Folder, "exists", autospec=True, side_effect=Folder.exists
    ) as mock_exists:
        assert Store(spark, tmp_path).version == 129
    assert mock_exists.call_count < 15
