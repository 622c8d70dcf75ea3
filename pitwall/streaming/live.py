"""Live tables updated incrementally from the stored laps. Read them with `Store(spark, output_dir)[name]`.

The warnings use a sliding-window streaming aggregation. The other results need joins or have state
that grows with the number of drivers, and a stateful Spark stream cannot split a hot key. Those jobs
therefore keep state in their output tables and run each micro-batch as a batch job that writes only
changed rows. A late-arriving lap updates the rows it affects. State is sorted by key, and partitioned
by month if it grows over time. A micro-batch looks up only its own keys and months, so shuffle volume
depends on the batch size rather than the state size.

Cars and drivers are reloaded for each micro-batch from `tables_dir`, a database or source directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.clock import truncate_to_day, truncate_to_month
from pitwall.functions.laps import fails_split_check, is_clean, split_residual
from pitwall.operators.fleet import drivetrain_counts, drivetrain_percentages
from pitwall.operators.leaderboards import bests_to_laps, best_laps
from pitwall.operators.pace import SESSION_PAUSE_S
from pitwall.operators.rules import filter_valid
from pitwall.operators.rulings import build_effective_periods, read_rulings, with_ruling
from pitwall.operators.timing import DRIVER_TRACK_KEY
from pitwall.plans.joins import split_by_ranges, union_by_name
from pitwall.plans.ordered import min_before, ordered_groups
from pitwall.plans.spans import spans_by_time_bucket, merge_spans
from pitwall.schema import LAP, RULINGS
from pitwall.sources.database import open_tables
from pitwall.sources.months import (
    LAP_MONTH,
    LAP_SECOND,
    in_months,
    with_layout_columns,
    prefilter_laps_by_time,
    distinct_months,
    with_month,
)
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store, Write, append, replace, upsert
from pitwall.streaming.filing import FILED_UNDER, prune_periods, with_month_partition
from pitwall.streaming.runner import StreamRunner

LEADERBOARD = "leaderboard"
RUNS = "runs"
SHARES = "drivetrain_shares"
WARNINGS = "split_warnings"
ANNOUNCEMENTS = "best_lap_announcements"
STATUSES = "ruled_statuses"

_DAILY_COUNTS = "daily_counts"
_LAPS_SEEN = "laps_seen"
_RULINGS_SEEN = "rulings_seen"
_STANDING_BESTS = "standing_bests"
_STANDING_RECORDS = "standing_records"


def drivetrain_share(
    runner: StreamRunner, laps_dir: str, tables_dir: str, output_dir: str
) -> StreamingQuery:
    """Maintain `SHARES`: the percentage of laps per drivetrain for each track and day."""
    day_keys = ["id_track", "lap_date"]
    group_keys = [*day_keys, LAP_MONTH]

    def process_batch(laps: DataFrame, store: Store) -> dict[str, Write]:
        cars = open_tables(store.spark, tables_dir)["car"]
        dated_laps = with_month(laps).withColumn(
            "lap_date", truncate_to_day("date_time")
        )
        deltas = materialize(drivetrain_counts(dated_laps, cars, group_keys))
        existing = store.lookup(_DAILY_COUNTS, deltas, day_keys, like=deltas).filter(
            in_months(distinct_months(deltas))
        )
        sums = [
            F.sum(name).alias(name) for name in deltas.columns if name not in group_keys
        ]
        counts = materialize(
            union_by_name([deltas, existing]).groupBy(*group_keys).agg(*sums)
        )
        shares = drivetrain_percentages(counts, group_keys)
        return {
            _DAILY_COUNTS: upsert(counts, day_keys, partition_by=LAP_MONTH),
            SHARES: upsert(shares, [*day_keys, "drivetrain"], partition_by=LAP_MONTH),
        }

    return runner.maintain(runner.read(laps_dir, LAP.name), output_dir, process_batch)


def split_alerts(
    runner: StreamRunner,
    laps_dir: str,
    output_dir: str,
    min_failed: int = 3,
    one_in: int = 4,
) -> StreamingQuery:
    """Maintain `WARNINGS`: one-hour sliding windows in which many laps on a track fail the sector check.

    A warning requires at least `min_failed` failures and a failure rate of at least 1 / `one_in`.
    It is retracted if passing laps bring the rate below that threshold.
    """
    counts = (
        runner.read(laps_dir, LAP.name)
        .filter(split_residual().isNotNull())
        .groupBy("id_track", F.window("date_time", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("n_checked"),
            F.count_if(fails_split_check()).alias("n_failed"),
        )
        .selectExpr("id_track", "window.start AS window_start", "n_checked", "n_failed")
    )

    def process_batch(batch: DataFrame, _: Store) -> dict[str, Write]:
        # Failure counts never decrease, so a window below `min_failed` has no warning to retract.
        candidates = batch.filter(f"n_failed >= {min_failed}").withColumn(
            LAP_MONTH, truncate_to_month("window_start")
        )
        is_below_threshold = F.expr(f"n_failed * {one_in} < n_checked")
        return {
            WARNINGS: upsert(
                candidates, ["id_track", "window_start"], is_below_threshold, LAP_MONTH
            )
        }

    return runner.maintain(counts, output_dir, process_batch)


def leaderboard(
    runner: StreamRunner,
    laps_dir: str,
    tables_dir: str,
    output_dir: str,
    places: int = 10,
) -> StreamingQuery:
    """Maintain `LEADERBOARD`: the fastest drivers on each track.

    Best times only improve, so an evicted lap never returns and the leaderboard is the only state needed.
    """
    rank_window = Window.partitionBy("id_track").orderBy("best_ms", "set_at", "id_lap")

    def process_batch(laps: DataFrame, store: Store) -> dict[str, Write]:
        drivers = open_tables(store.spark, tables_dir)["driver"]
        if LEADERBOARD in store:
            laps = union_by_name([laps, bests_to_laps(store[LEADERBOARD])])
        rankings = (
            best_laps(laps, DRIVER_TRACK_KEY, ["id_lap"])
            .withColumn("board_position", F.row_number().over(rank_window))
            .filter(f"board_position <= {places}")
            .withColumn(
                "gap_ms", F.col("best_ms") - F.first("best_ms").over(rank_window)
            )
            .join(drivers.select("id_driver", "driver_name"), "id_driver", "left")
        )
        return {LEADERBOARD: replace(rankings)}

    return runner.maintain(runner.read(laps_dir, LAP.name), output_dir, process_batch)


def race_lengths(
    runner: StreamRunner, laps_dir: str, output_dir: str
) -> StreamingQuery:
    """Maintain `RUNS`: laps sessionized by driver and track, with the lap count and total time of each run."""
    return runner.maintain(runner.read(laps_dir, LAP.name), output_dir, _update_runs)


def _update_runs(laps: DataFrame, store: Store) -> dict[str, Write]:
    aggregations = {"n_laps": F.sum, "total_ms": F.sum}
    run_key = [*DRIVER_TRACK_KEY, "first_at"]
    events = laps.selectExpr(
        *DRIVER_TRACK_KEY,
        "date_time AS first_at",
        "date_time AS last_at",
        "1 AS n_laps",
        "laptime_ms AS total_ms",
    )
    spans = materialize(
        spans_by_time_bucket(events, DRIVER_TRACK_KEY, SESSION_PAUSE_S, aggregations)
    )
    session_gap = f"INTERVAL {SESSION_PAUSE_S} SECONDS"
    merge_bounds = spans.groupBy(*DRIVER_TRACK_KEY).agg(
        F.expr(f"min(first_at) - {session_gap} AS reach_from"),
        F.expr(f"max(last_at) + {session_gap} AS reach_to"),
    )
    endpoints = spans.selectExpr(
        f"explode(array(first_at - {session_gap}, last_at + {session_gap})) AS date_time"
    )
    stored_runs = store.lookup(
        RUNS,
        spans,
        DRIVER_TRACK_KEY,
        like=with_month_partition(spans, "first_at", "last_at"),
    )
    candidate_runs = materialize(
        prune_periods(stored_runs, endpoints)
        .join(merge_bounds, DRIVER_TRACK_KEY)
        .filter("last_at >= reach_from AND first_at <= reach_to")
        .select(*spans.columns)
    )
    merged_runs = merge_spans(
        spans.union(candidate_runs), DRIVER_TRACK_KEY, SESSION_PAUSE_S, aggregations
    )
    # A stored run that merged into an earlier run or moved to another partition is unmatched and gets deleted.
    current, previous = (
        with_month_partition(df, "first_at", "last_at")
        for df in (merged_runs, candidate_runs)
    )
    previous = previous.selectExpr(*run_key, FILED_UNDER, "n_laps AS n_before")
    changes = current.join(previous, [*run_key, FILED_UNDER], "full").filter(
        "n_laps IS DISTINCT FROM n_before"
    )
    return {
        RUNS: upsert(
            changes.drop("n_before"), run_key, F.col("n_laps").isNull(), FILED_UNDER
        )
    }


def best_lap_alerts(
    runner: StreamRunner, laps_dir: str, output_dir: str
) -> StreamingQuery:
    """Append each personal best and track record to `ANNOUNCEMENTS`. Laps must arrive in ascending ID order."""
    return runner.maintain(
        runner.read(laps_dir, LAP.name, ordered=True),
        output_dir,
        _announce_best_laps,
        LAP.id,
    )


def _announce_best_laps(laps: DataFrame, store: Store) -> dict[str, Write]:
    clean_laps = laps.filter(is_clean()).select(
        "id_lap", *DRIVER_TRACK_KEY, "laptime_ms"
    )

    def with_previous_best(
        df: DataFrame, baseline: DataFrame, keys: list[str]
    ) -> DataFrame:
        # The stored best has a null ID, so it sorts before the new laps.
        groups = ordered_groups(
            union_by_name([df, baseline.select(*keys, "laptime_ms")]), keys, ["id_lap"]
        )
        return groups.add(to_beat=min_before(F.col("laptime_ms"))).rows.filter(
            "id_lap IS NOT NULL"
        )

    def get_min_lap_times(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.min("laptime_ms").alias("laptime_ms"))

    is_new_best = "to_beat IS NULL OR laptime_ms < to_beat"
    stored_bests = materialize(
        store.lookup(_STANDING_BESTS, clean_laps, DRIVER_TRACK_KEY, like=clean_laps)
    )
    new_bests = with_previous_best(clean_laps, stored_bests, DRIVER_TRACK_KEY).filter(
        is_new_best
    )
    new_bests = materialize(new_bests.withColumnRenamed("to_beat", "previous_best_ms"))
    # Every track record is a personal best, so the other laps need not be compared again.
    track_records = store.get(_STANDING_RECORDS, clean_laps)
    record_candidates = with_previous_best(new_bests, track_records, ["id_track"])
    return {
        ANNOUNCEMENTS: append(
            record_candidates.selectExpr(
                *new_bests.columns, f"{is_new_best} AS is_track_record"
            )
        ),
        _STANDING_BESTS: upsert(
            get_min_lap_times(new_bests, *DRIVER_TRACK_KEY), DRIVER_TRACK_KEY
        ),
        _STANDING_RECORDS: replace(
            get_min_lap_times(union_by_name([new_bests, track_records]), "id_track")
        ),
    }


def ruled_statuses(
    runner: StreamRunner, laps_dir: str, rulings_dir: str, output_dir: str
) -> StreamingQuery:
    """Maintain `STATUSES`: the effective ruling for each covered lap, regardless of which arrived first."""
    laps = runner.read(laps_dir, LAP.name).selectExpr(
        "struct(id_lap, id_driver, date_time) AS lap"
    )
    rulings = runner.read(rulings_dir, RULINGS).selectExpr("struct(*) AS ruling")
    return runner.maintain(union_by_name([laps, rulings]), output_dir, _apply_rulings)


def _apply_rulings(arrivals: DataFrame, store: Store) -> dict[str, Write]:
    laps = arrivals.filter("lap IS NOT NULL").select("lap.*")
    raw_rulings = arrivals.filter(
        "ruling.id_driver IS NOT NULL AND ruling.start_time <= ruling.end_time"
    )
    valid_rulings = filter_valid(read_rulings(raw_rulings.select("ruling.*")))
    valid_rulings = valid_rulings.select(
        "seq", "id_driver", "start_time", "end_time", "code", "rule_name"
    )
    rulings = materialize(with_month_partition(valid_rulings, "start_time", "end_time"))
    stored_laps = prefilter_laps_by_time(
        store.get(_LAPS_SEEN, laps), rulings, "start_time", "end_time"
    ).select(*laps.columns)
    laps_to_reprocess, _ = split_by_ranges(
        stored_laps, rulings, ["id_driver"], "date_time"
    )
    affected_laps = materialize(
        union_by_name([laps_to_reprocess, laps.withColumn("is_new", F.lit(True))])
    )

    stored_rulings = prune_periods(
        store.lookup(_RULINGS_SEEN, affected_laps, ["id_driver"], like=rulings),
        affected_laps,
    )
    all_rulings = rulings.unionByName(stored_rulings).distinct()
    ruled_laps = with_ruling(
        affected_laps, build_effective_periods(all_rulings)
    ).filter("ruling IS NOT NULL")
    ruled_laps = ruled_laps.selectExpr(
        "*", "ruling.seq AS ruling_seq", "ruling.code AS lap_info"
    )
    new_ruling_flags = rulings.selectExpr("seq AS ruling_seq", "true AS just_ruled")
    changes = with_month(
        ruled_laps.join(new_ruling_flags, "ruling_seq", "left").filter(
            "is_new OR just_ruled"
        )
    )
    statuses = changes.select("id_lap", "ruling_seq", "lap_info", LAP_MONTH)
    return {
        STATUSES: upsert(statuses, ["id_lap"], partition_by=LAP_MONTH),
        _LAPS_SEEN: append(with_layout_columns(laps), LAP_MONTH, [LAP_SECOND]),
        _RULINGS_SEEN: append(rulings, FILED_UNDER, ["id_driver"]),
    }
