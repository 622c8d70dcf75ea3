"""Tests that jobs spanning an entire large table limit data movement for unchanged rows."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.models.effects import fit_effects
from pitwall.operators import backlog
from pitwall.plans.stretches import merge_across_gaps
from pitwall.session import BROADCAST_KEYS, PIECE_ROWS, SMALL_BYTES
from pitwall.sources.database import Changes, Database, lap_totals, laps_in_pieces
from pitwall.sources.key_ranges import FIRST_RANGE, key_range_column
from pitwall.sources.lap_changes import rewrite_laps
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store
from pitwall.streaming import retractions
from tests.compare import assert_same_rows
from tests.work import measuring
from tests.worlds import NEW_YEAR, history, log

N_LAPS = 10_000


@pytest.fixture
def season(spark, club_dir, configure):
    """Create a database with a lap every ten minutes from 2020 on, and disable small-table optimizations."""
    db = Database.sandbox(spark, club_dir)
    laps = history(spark, N_LAPS, 600, n_drivers=1)
    db.apply(Changes(laps, append={"lap": laps}, high_water={"lap": 10**6}))
    configure({SMALL_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    return db


def many(spark, log_name, n_requests, constants, **column_exprs):
    """Build a log of `n_requests` rows from constant values and SQL expressions over `seq`."""
    requests = (
        spark.range(n_requests)
        .toDF("seq")
        .crossJoin(F.broadcast(log(spark, log_name, constants).drop("seq")))
    )
    return materialize(
        requests.withColumns(
            {column: F.expr(expr) for column, expr in column_exprs.items()}
        )
    )


def make_sparse_deletions(spark):
    return many(
        spark, "lap_deletion", N_LAPS // 200, dict(kind="lap"), id_lap="100 + 200 * seq"
    )


def test_sparse_delete_and_restore_avoid_shuffling_unchanged_laps(spark, season):
    original_laps = season["lap"].collect()
    deletions = make_sparse_deletions(spark)
    with measuring(spark) as metrics:
        jobs.delete_laps(season, deletions)
        assert season["lap"].count() == len(original_laps) - N_LAPS // 200
        jobs.restore_laps(season, commit_no=1)
    assert_same_rows(season["lap"], original_laps)
    assert metrics.shuffled < N_LAPS / 2


@pytest.mark.parametrize("filter_words", [1, BROADCAST_KEYS.default])
def test_rewrite_laps_scans_table_only_twice(season, configure, filter_words):
    configure({BROADCAST_KEYS.key: filter_words})
    is_edited = "id_lap >= 100 AND id_lap % 200 = 100"
    edits = materialize(
        season["lap"].filter(is_edited).withColumn("lap_info", F.lit("DSQ"))
    )
    expected = (
        season["lap"]
        .withColumn("lap_info", F.expr(f"if({is_edited}, 'DSQ', lap_info)"))
        .collect()
    )
    with measuring(season.spark) as metrics:
        season.apply(
            Changes(
                edits,
                rewritten_laps=rewrite_laps(
                    laps_in_pieces(season), edits, ["lap_info"]
                ),
            )
        )
    assert_same_rows(season["lap"], expected)
    assert season.lap_changes(after=1).count() == 2 * edits.count()
    assert metrics.read < 2.5 * N_LAPS


def test_filter_false_positives_are_rewritten_unchanged(spark, season, configure):
    configure({BROADCAST_KEYS.key: 1})
    expected = season["lap"].filter("id_lap < 100 OR id_lap % 100 != 0").collect()
    deletions = many(
        spark, "lap_deletion", N_LAPS // 100, dict(kind="lap"), id_lap="100 + 100 * seq"
    )
    jobs.delete_laps(season, deletions)
    assert_same_rows(season["lap"], expected)
    assert season.lap_changes(after=1).count() == N_LAPS // 100


def test_monotonic_lap_ids_and_timestamps_compress_well(season):
    file_sizes = [
        Path(urlparse(file).path).stat().st_size
        for file in season.store["lap"].inputFiles()
    ]
    assert 0 < sum(file_sizes) < 8 * N_LAPS


@pytest.mark.parametrize(("n_deleted", "reads_source"), [(10, True), (40, False)])
def test_source_files_are_not_read_once_nearly_all_laps_are_rewritten(
    spark, club_dir, tmp_path, configure, n_deleted, reads_source
):
    # All of January and February, and a few laps in March.
    laps = history(spark, 8700, 600)
    laps.write.parquet(str(tmp_path / "lap.parquet"))
    spark.read.parquet(f"{club_dir}/driver.parquet").write.parquet(
        str(tmp_path / "driver.parquet")
    )
    configure({SMALL_BYTES.key: 0})
    db = Database.sandbox(spark, str(tmp_path))
    jobs.delete_laps(
        db,
        many(
            spark, "lap_deletion", n_deleted, dict(kind="lap"), id_lap="100 + 200 * seq"
        ),
    )
    assert_same_rows(
        db["lap"],
        laps.filter(f"id_lap % 200 != 100 OR id_lap > {200 * n_deleted}").collect(),
    )
    assert (
        any("/lap.parquet/" in file for file in db["lap"].inputFiles()) == reads_source
    )


def test_merges_ranges_only_across_relatively_short_gaps():
    ranges = [(0, 100), (105, 106), (110, 111), (200, 900), (911, 999)]
    assert merge_across_gaps(ranges, widest=10) == [
        (0, 106),
        (110, 111),
        (200, 900),
        (911, 999),
    ]
    assert merge_across_gaps([], widest=10) == []


@pytest.mark.parametrize("n_starts", [1, 6, 255, 256])
def test_key_range_lookup_is_correct_and_uses_codegen_below_limit(spark, n_starts):
    starts = range(-4, 3 * n_starts - 4, 3)
    keys = spark.range(-9, 800).selectExpr("nullif(id, -9) AS key")
    actual = keys.select("key", key_range_column("key", starts))
    expected = [
        (k, str(max((s for s in starts if s <= k), default=FIRST_RANGE)))
        for k in range(-8, 800)
    ]
    assert_same_rows(actual, [(None, FIRST_RANGE), *expected])
    assert actual._jdf.queryExecution().executedPlan().toString().startswith("*") == (
        n_starts < 256
    )


def make_bulk_feed(spark):
    """Build a feed with one lap per second from the start of 2020, duplicating the first ten minutes."""
    lap = dict(id_driver=1, id_track=1, id_car=1, laptime="00:00:01")
    timestamp_expr = (
        "string(TIMESTAMP_NTZ '2020-01-01 00:00:00' + seq * INTERVAL 1 SECOND)"
    )
    feed = many(spark, "lap_feed", N_LAPS, lap, date_time=timestamp_expr)
    return feed.union(feed.filter("seq <= 600"))


def test_corrections_are_matched_by_key_before_shuffling_full_rows(spark, season):
    feed = make_bulk_feed(spark)
    with measuring(spark) as metrics:
        report = jobs.correct_laps(season, feed)
    correction_seqs = range(0, N_LAPS, 600)
    assert_same_rows(
        report.select("correction_seq", "changed"),
        [(seq, True) for seq in correction_seqs],
    )
    assert_same_rows(
        season["lap_correction_receipts"].select("seq"), zip(correction_seqs)
    )
    assert season["lap"].filter("id_lap >= 100 AND laptime_ms = 1000").count() == len(
        correction_seqs
    )
    assert metrics.shuffled < 2.5 * N_LAPS


def make_sparse_rulings(spark, **overrides):
    """Build ten rulings, each disqualifying the single lap at the start of a week."""
    times = [NEW_YEAR + timedelta(weeks=week) for week in range(10)]
    rulings = [
        dict(id_driver=1, start_time=time, end_time=time, info_given=False)
        for time in times
    ]
    return log(spark, "lap_ruling", *(ruling | overrides for ruling in rulings))


def test_sparse_relabel_avoids_shuffling_unchanged_laps(spark, season):
    with measuring(spark) as metrics:
        jobs.relabel_laps(season, make_sparse_rulings(spark))
    status_counts = season["lap"].filter("id_lap >= 100").groupBy("lap_info").count()
    assert_same_rows(status_counts, [("DSQ", 10), (None, N_LAPS - 10)])
    assert metrics.shuffled < N_LAPS / 2


def test_lap_totals_shuffle_laps_once(spark, season):
    expected = {name: df.collect() for name, df in lap_totals(season).items()}
    columns = {name: df.columns for name, df in lap_totals(season).items()}
    with measuring(spark) as metrics:
        season.keep_lap_totals()
    for name, df in lap_totals(season).items():
        assert_same_rows(df.select(*columns[name]), expected[name])
    assert metrics.shuffled < 1.5 * N_LAPS


def test_backlog_ordering_shuffles_payload_once(spark, configure):
    configure({SMALL_BYTES.key: 0})
    # Replace the status with a synthetic, incompressible 512-character payload.
    payload = F.expr(
        "array_join(transform(sequence(1, 4), n -> sha2(concat(n, ' ', seq), 512)), '')"
    )
    feed = make_bulk_feed(spark).withColumn("lap_info", payload)
    logs = {name: log(spark, name) for name in backlog.WRITE_LOGS} | {"lap_feed": feed}
    with measuring(spark) as metrics:
        queue, queue_length = backlog.merge_logs_into_queue(logs)
    assert queue_length == queue.filter("turn = seq + 1").count() == N_LAPS
    assert metrics.shuffled_bytes < 1.6 * 512 * N_LAPS


def test_incoming_laps_without_corrections_shuffle_full_rows_once(
    spark, configure, tmp_path
):
    configure({SMALL_BYTES.key: 0})
    laps = (
        history(spark, N_LAPS, 600)
        .select(*retractions._SEEN_LAP_COLUMNS)
        .withColumn("id_car", F.xxhash64("id_lap"))
    )
    laps = laps.union(laps.filter("id_lap = 102").withColumn("id_car", F.lit(1)))
    ranges = materialize(
        retractions._get_valid_corrections(
            make_sparse_rulings(spark), log(spark, "lap_deletion")
        )
    )
    ranges = retractions.with_month_partition(ranges, "start_time", "end_time")
    deleted_ids = spark.range(101, 102).toDF("id_lap")
    with measuring(spark) as metrics:
        evaluated_laps = retractions._evaluate_affected_laps(
            Store(spark, tmp_path), laps, deleted_ids, ranges
        )
        actual = [(row.id_lap, row.counts) for row in evaluated_laps.collect()]
    excluded_ids = {101, *range(100, 100 + N_LAPS, 7 * 144)}
    assert_same_rows(
        actual,
        [(id_lap, id_lap not in excluded_ids) for id_lap in range(100, 100 + N_LAPS)],
    )
    assert metrics.shuffled_bytes < 48 * N_LAPS


def test_replay_report_shuffles_few_laps_without_rulings(spark, season):
    rulings = make_sparse_rulings(spark, received_at=NEW_YEAR.replace(year=2099))
    report = jobs.replay_laps_and_rulings(
        season, make_bulk_feed(spark).filter("seq < 100"), rulings
    )
    with measuring(spark) as metrics:
        status_counts = (
            report.filter("year(date_time) = 2020")
            .groupBy("lap_info")
            .count()
            .collect()
        )
    assert_same_rows(status_counts, [("DSQ", 10), (None, N_LAPS + 99 - 10)])
    assert_same_rows(
        season["lap"].filter("id_lap >= 100").groupBy("lap_info").count(), status_counts
    )
    outcome_counts = season["lap_feed_receipts"].groupBy("outcome").count()
    assert_same_rows(outcome_counts, [("accepted", 99), ("unique", 1)])
    assert metrics.shuffled < N_LAPS / 10


def test_fit_broadcasts_each_effects_table_once(spark):
    expected = {"id_track": 5.0, "id_car": 4.5, "id_driver": 3.25}
    id_exprs = [f"xxhash64(id, '{column}') AS {column}" for column in expected]
    cells = materialize(
        spark.range(0, 60_000, 1, 2).selectExpr(*id_exprs, "1L AS n", "16D AS total")
    )
    with measuring(spark) as metrics:
        effects = fit_effects(cells, dict.fromkeys(expected, 1), sweeps=2)
    for column, effect in expected.items():
        assert_same_rows(effects[column].groupBy("effect").count(), [(effect, 60_000)])
    assert metrics.collected_bytes < 4_500_000


def test_lap_key_index_adds_buckets_to_bound_bucket_size(spark, season, configure):
    configure({PIECE_ROWS.key: 2000})
    with measuring(spark) as metrics:
        season.index_lap_keys()
    assert season["lap_keys"].count() == season["lap"].count()
    assert metrics.busiest_task < 700
