"""Live leaderboards that support lap retractions.

A disqualified, deleted or corrected lap is retracted and the next best laps move up; a reinstated lap is
ranked again. This requires three levels of state: all clean laps, each driver's best lap per track, and the
`shortlists` whose top rows form the leaderboards. A micro-batch propagates only changes from one level to the
next, and recomputes from the level below only when a best lap is retracted or a shortlist underflows.

Read the result with `Store(spark, output_dir)[LEADERBOARD]`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.laps import is_clean
from pitwall.operators.amendments import parse_deletion_requests
from pitwall.operators.rules import filter_valid
from pitwall.operators.rulings import read_rulings, effective_status
from pitwall.operators.timing import DRIVER_TRACK_KEY
from pitwall.plans.joins import (
    bloom_split_by_ranges,
    split_by_keys,
    split_by_ranges,
    union_by_name,
)
from pitwall.plans.layers import ranges_to_layers, resolve_top_layers, with_active_layer
from pitwall.plans.sizes import is_small
from pitwall.schema import DELETIONS, LAP, LAP_KEY, RULINGS
from pitwall.sources.database import Database
from pitwall.sources.following import (
    current_bookmark,
    needs_rebuild,
    changes_since_bookmark,
)
from pitwall.sources.lap_changes import latest_lap_states
from pitwall.sources.months import (
    LAP_MONTH,
    LAP_SECOND,
    with_layout_columns,
    prefilter_laps_by_time,
)
from pitwall.sources.scratch import materialize, materialize_all
from pitwall.sources.store import Store, Write, append, replace, upsert
from pitwall.streaming.filing import FILED_UNDER, prune_periods, with_month_partition
from pitwall.streaming.live import LEADERBOARD
from pitwall.streaming.runner import StreamRunner
from pitwall.streaming.shortlists import update_shortlists

_CLEAN_LAPS = "clean_laps"
_BESTS = "bests"
_SHORTLISTS = "shortlists"
_LAPS_SEEN = "laps_seen"
_RANGES_SEEN = "ranges_seen"
_DELETED_IDS = "deleted_ids"

_DRIVER_LAP_KEY = [*DRIVER_TRACK_KEY, LAP.id]
_LEADERBOARD_COLUMNS = [
    "id_track",
    "board_position",
    "id_driver",
    "lap.id_lap",
    "lap.best_ms",
    "lap.set_at",
]
_SEEN_LAP_COLUMNS = [LAP.id, *LAP_KEY, "laptime_ms", "lap_info"]
# Rulings and range deletions are both *corrections*, matched to laps on the (kind, target) join key.
_TARGET, _RULING = ["kind", "target"], "ruling"
_LAP_TARGETS_EXPR = f"""stack(4,
    '{_RULING}', id_driver, 'driver', id_driver, 'track', id_track, 'car', id_car) AS (kind, target)"""


def ruled_leaderboard(
    runner: StreamRunner,
    laps_dir: str,
    rulings_dir: str,
    deletions_dir: str,
    output_dir: str,
    places: int = 10,
) -> StreamingQuery:
    """Maintain `LEADERBOARD` from three streams of laps, rulings and deletions that may arrive in any order."""
    sources = {LAP.name: laps_dir, RULINGS: rulings_dir, DELETIONS: deletions_dir}
    events = union_by_name(
        runner.read(path, name).selectExpr(f"struct(*) AS {name}")
        for name, path in sources.items()
    )

    def process_batch(batch: DataFrame, store: Store) -> dict[str, Write]:
        raw_laps, rulings, deletions = (
            batch.filter(f"{name} IS NOT NULL").select(f"{name}.*") for name in sources
        )
        laps, corrections = materialize_all(
            raw_laps.select(*_SEEN_LAP_COLUMNS),
            _get_valid_corrections(rulings, deletions),
        )
        deleted_ids = corrections.filter(F.col("kind") == LAP.name).selectExpr(
            f"target AS {LAP.id}"
        )
        ranges = corrections.filter(f"kind != '{LAP.name}' AND start_time <= end_time")
        ranges = with_month_partition(ranges, "start_time", "end_time")
        return update_leaderboard(
            store, _evaluate_affected_laps(store, laps, deleted_ids, ranges), places
        ) | {
            _LAPS_SEEN: append(with_layout_columns(laps), LAP_MONTH, [LAP_SECOND]),
            _RANGES_SEEN: append(ranges, FILED_UNDER, ["target"]),
            _DELETED_IDS: append(deleted_ids, sort_by=[LAP.id]),
        }

    return runner.maintain(events, output_dir, process_batch)


def database_leaderboard(
    runner: StreamRunner, database_dir: str, output_dir: str, places: int = 10
) -> StreamingQuery:
    """Maintain `LEADERBOARD` from a database's change table, which captures lap changes made by any job.

    The leaderboard is bootstrapped from the stored laps and rebuilt if the database is recreated.
    """

    def process_batch(_: DataFrame, store: Store) -> dict[str, Write]:
        db = Database(store.spark, database_dir)
        if LEADERBOARD not in store or needs_rebuild(store, db):
            store.forget_tables()
            changes = db[LAP.name].withColumn("is_stored", F.lit(True))
        elif current_bookmark(db).items() <= store.state.items():
            return {}
        else:
            changes = latest_lap_states(
                changes_since_bookmark(store, db), _DRIVER_LAP_KEY
            )
        store.state.update(current_bookmark(db))
        return update_leaderboard(
            store, changes.withColumn("counts", F.col("is_stored") & is_clean()), places
        )

    return runner.maintain(runner.commits(database_dir), output_dir, process_batch)


def update_leaderboard(store: Store, laps: DataFrame, places: int) -> dict[str, Write]:
    """Build the writes to all three state levels for new or changed laps, where `counts` flags eligible laps."""
    # This struct is the sort key for ranking. It is null for a lap or driver that is no longer eligible.
    lap = F.expr(
        "if(counts, struct(laptime_ms AS best_ms, date_time AS set_at, id_lap), NULL) AS lap"
    )
    changed_laps = materialize(laps.select(*_DRIVER_LAP_KEY, lap))
    changed_bests = materialize(_get_changed_best_laps(store, changed_laps))

    def load_best_laps(tracks: DataFrame) -> DataFrame:
        return store.lookup(_BESTS, tracks, ["id_track"], like=changed_bests)

    stored_shortlists = store.get(
        _SHORTLISTS if _SHORTLISTS in store else _BESTS, like=changed_bests
    )
    shortlists = update_shortlists(
        stored_shortlists, changed_bests, load_best_laps, places
    )
    return {
        _CLEAN_LAPS: upsert(changed_laps, _DRIVER_LAP_KEY, delete_if=F.isnull("lap")),
        _BESTS: upsert(changed_bests, DRIVER_TRACK_KEY, delete_if=F.isnull("lap")),
        _SHORTLISTS: replace(shortlists),
        LEADERBOARD: replace(
            shortlists.filter(f"board_position <= {places}").select(
                *_LEADERBOARD_COLUMNS
            )
        ),
    }


def _get_changed_best_laps(store: Store, changes: DataFrame) -> DataFrame:
    stored_bests = materialize(
        store.lookup(_BESTS, changes, DRIVER_TRACK_KEY, like=changes.drop(LAP.id))
    )
    candidates = _get_best_lap_candidates(
        store, stored_bests.withColumn(LAP.id, F.col("lap.id_lap")), changes
    )
    grouped = union_by_name(
        [candidates, stored_bests.withColumnRenamed("lap", "before")]
    ).groupBy(*DRIVER_TRACK_KEY)
    bests = grouped.agg(F.min("lap").alias("lap"), F.min("before").alias("before"))
    return bests.filter("lap IS DISTINCT FROM before").drop("before")


def _get_best_lap_candidates(
    store: Store, bests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the candidates for each driver's best lap per track after applying `changes`.

    Candidates are the changed laps and the current `bests`. A driver's other laps are loaded only
    if their best lap became slower or was retracted.
    """
    joined = bests.join(changes.withColumnRenamed("lap", "now"), _DRIVER_LAP_KEY)
    invalidated_keys = materialize(
        joined.filter("now IS NULL OR now > lap").select(*DRIVER_TRACK_KEY)
    )
    fallbacks = store.lookup(
        _CLEAN_LAPS, invalidated_keys, DRIVER_TRACK_KEY, like=changes
    )
    unchanged = union_by_name([bests, fallbacks]).join(
        changes.select(*_DRIVER_LAP_KEY), _DRIVER_LAP_KEY, "left_anti"
    )
    return union_by_name([unchanged, changes.filter("lap IS NOT NULL")])


def _get_valid_corrections(rulings: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return one row per valid ruling and per complete deletion request."""
    valid_rulings = filter_valid(read_rulings(rulings)).selectExpr(
        "*", f"'{_RULING}' AS kind", "id_driver AS target"
    )
    combined = union_by_name(
        df.drop("sent")
        for df in (valid_rulings, filter_valid(parse_deletion_requests(deletions)))
    )
    return combined.filter("target IS NOT NULL").select(
        *_TARGET, "seq", "start_time", "end_time", "code"
    )


def _evaluate_affected_laps(
    store: Store, laps: DataFrame, deleted_ids: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return new laps and stored laps affected by a new correction, with the `counts` eligibility flag."""
    prefiltered = prefilter_laps_by_time(
        store.get(_LAPS_SEEN, laps), ranges, "start_time", "end_time"
    )
    candidates, _ = bloom_split_by_ranges(
        prefiltered.selectExpr(*_SEEN_LAP_COLUMNS, _LAP_TARGETS_EXPR),
        ranges,
        _TARGET,
        "date_time",
    )
    stored_laps = union_by_name(
        [candidates, store.lookup(_LAPS_SEEN, deleted_ids, [LAP.id], like=laps)]
    ).select(*_SEEN_LAP_COLUMNS)
    affected_laps = materialize(_union_and_deduplicate(stored_laps, laps))

    targets = affected_laps.selectExpr(LAP.id, "date_time", _LAP_TARGETS_EXPR)
    stored_ranges = prune_periods(
        store.lookup(_RANGES_SEEN, targets, ["target", "kind"], like=ranges),
        affected_laps,
    )
    all_ranges = materialize(_union_and_deduplicate(stored_ranges, ranges))
    periods = materialize(
        resolve_top_layers(
            ranges_to_layers(all_ranges, _TARGET, "struct(seq, code, is_new)"), _TARGET
        )
    )
    candidates, _ = split_by_ranges(targets, all_ranges, _TARGET, "date_time")
    matched = with_active_layer(
        candidates, periods, _TARGET, "date_time", LAP.id
    ).filter("layer IS NOT NULL")
    tombstones = _union_and_deduplicate(
        store.lookup(_DELETED_IDS, affected_laps, [LAP.id], like=deleted_ids),
        deleted_ids,
    )

    corrections = [
        matched.selectExpr(
            LAP.id, "layer.is_new", f"kind != '{_RULING}' AS deletes", "layer"
        ),
        tombstones.selectExpr("*", "true AS deletes"),
    ]
    return _apply_corrections(affected_laps, union_by_name(corrections))


def _apply_corrections(laps: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections and return the new or newly corrected laps, with the `counts` eligibility flag.

    In a large batch, laps with a unique ID and no correction skip the full-row shuffle.
    """
    to_resolve = laps.selectExpr(
        LAP.id, "is_new", f"struct({', '.join(_SEEN_LAP_COLUMNS)}) AS lap"
    )
    passthrough = []
    if not is_small(laps):
        duplicate_ids = laps.groupBy(LAP.id).count().filter("count > 1").select(LAP.id)
        corrections = materialize(union_by_name([corrections, duplicate_ids]))
        to_resolve, unmatched = split_by_keys(to_resolve, corrections, [LAP.id])
        passthrough = [unmatched.withColumnRenamed("is_new", "is_news")]
    resolved = (
        union_by_name([to_resolve, corrections])
        .groupBy(LAP.id)
        .agg(
            F.max("lap").alias("lap"),
            F.bool_or("is_new").alias("is_news"),
            F.bool_or("deletes").alias("is_deleted"),
            F.expr("max(layer) FILTER (WHERE NOT deletes) AS ruling"),
        )
    )
    changes = union_by_name([resolved, *passthrough]).filter(
        "lap IS NOT NULL AND is_news"
    )
    corrected_laps = changes.select("lap.*", "is_deleted", "ruling").withColumn(
        "lap_info", effective_status()
    )
    return corrected_laps.withColumn(
        "counts", F.expr("is_deleted IS NOT TRUE") & is_clean()
    )


def _union_and_deduplicate(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union and deduplicate both inputs, setting `is_new` for rows that appear in `new`."""
    combined = union_by_name(
        [
            existing.selectExpr("*", "false AS is_new"),
            new.selectExpr("*", "true AS is_new"),
        ]
    )
    return combined.groupBy(*new.columns).agg(F.max("is_new").alias("is_new"))
