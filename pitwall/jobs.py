"""Batch write jobs. Each reads its inputs, runs an operator and makes one commit.

Jobs are idempotent: they skip requests that already have a receipt in the database. A job can be rerun
on the same or an extended log, even after an interruption, and reports only newly processed requests.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import validated_status
from pitwall.operators import (
    amendments,
    backlog,
    car_search,
    catalog,
    edits,
    engines,
    fleet,
    intake,
    leaderboards,
    names,
    restoring,
    roster,
    rulings,
    splits,
    team_history,
    timing,
)
from pitwall.plans.joins import union_by_name
from pitwall.schema import (
    BY_ARRIVAL_TIME,
    CATALOG,
    CATALOG_CHANGES,
    CATALOG_EDITS,
    DRIVER_TRACK_CAR_KEY,
    CORRECTIONS,
    DELETIONS,
    DRIVER,
    ENGINE,
    FEED,
    LAP,
    RULINGS,
    TABLES,
)
from pitwall.sources.database import (
    NAME_COLLATION,
    Changes,
    Database,
    lap_keys,
    laps_by_month,
    laps_in_pieces,
    receipts_table_name,
)
from pitwall.sources.following import (
    current_bookmark,
    needs_rebuild,
    changes_since_bookmark,
)
from pitwall.sources.lap_changes import rewrite_all_laps
from pitwall.sources.months import LAP_MONTH, LAYOUT_COLUMNS
from pitwall.sources.scratch import materialize, scratch_scope
from pitwall.sources.store import Store, publish, upsert
from pitwall.sources.tables import Tables

FILTERED_CARS = "filtered_cars"
LAP_DETAILS = "lap_details"
PERSONAL_BESTS = "personal_bests"
REJECTED_LAPS = "rejected_laps"

REQUESTS_PER_COMMIT = 50_000_000

# State keys: the personal bests merge watermark, and the base commit of an in-progress `amend_laps` run.
_LAST_MERGED_LAP = "last_merged_lap"
_AMENDING_SINCE = "amending_since"
_ROSTER_TABLES = [table.name for table in roster.ROSTER_TABLES]


class RuleViolationError(ValueError):
    """Raised when an all-or-nothing job encounters a rule violation. Nothing is written."""


def ingest_laps(db: Database, feed: DataFrame, strict: bool = False) -> DataFrame:
    """Insert the valid laps from a raw feed and quarantine the rest."""
    validated = intake.validate_feed(db.pending(FEED, feed), db)
    return _commit(
        db,
        intake.insert_laps(validated, lap_keys(db), _get_lap_high_water_mark(db)),
        strict,
    )


def ingest_lap_batches(
    db: Database, feed: DataFrame, strict: bool = False
) -> DataFrame:
    """Insert or quarantine each batch of a raw feed atomically.

    A batch is accepted or rejected only once. Any of its rows that arrive in a later run are quarantined.
    """
    validated = intake.validate_feed(db.pending(FEED, feed), db)
    batch_outcomes = (
        db[intake.BATCH_VERDICTS] if intake.BATCH_VERDICTS in db.store else None
    )
    changes = intake.insert_lap_batches(
        validated, lap_keys(db), _get_lap_high_water_mark(db), batch_outcomes
    )
    return _commit(db, changes, strict)


def correct_laps(db: Database, feed: DataFrame, strict: bool = False) -> DataFrame:
    """Overwrite the times and driving aids of existing laps with resubmitted values."""
    return _commit(
        db,
        amendments.correct_laps(db.pending(CORRECTIONS, feed), laps_in_pieces(db)),
        strict,
    )


def delete_laps(db: Database, log: DataFrame, strict: bool = False) -> DataFrame:
    """Delete laps stored in error. Their lap ids and driver ids are never reused."""
    changes = amendments.delete_laps(db.pending(DELETIONS, log), db)
    return _commit(
        db, replace(changes, high_water=db.high_water(LAP.name, DRIVER.name)), strict
    )


def merge_duplicate_drivers(db: Database) -> DataFrame:
    """Merge drivers whose names differ only in case and spacing, and reassign their laps to one id."""
    high_water = db.high_water(LAP.name, *_ROSTER_TABLES)
    return db.apply(
        replace(amendments.merge_duplicate_drivers(db), high_water=high_water)
    )


def relabel_laps(db: Database, log: DataFrame, strict: bool = False) -> DataFrame:
    """Update the status of existing laps from the stewards' rulings."""
    return _commit(
        db, rulings.relabel_laps(laps_in_pieces(db), db.pending(RULINGS, log)), strict
    )


def register_drivers(
    db: Database, changes: DataFrame, strict: bool = False
) -> DataFrame:
    """Insert drivers by name, creating their team and country if needed."""
    pending = db.pending(CATALOG_CHANGES, changes)
    return _commit(
        db, roster.register_drivers(pending, db, db.high_water(*_ROSTER_TABLES)), strict
    )


def update_drivers(db: Database, changes: DataFrame, strict: bool = False) -> DataFrame:
    """Update drivers' teams and countries."""
    return _commit(
        db, roster.update_drivers(db.pending(CATALOG_CHANGES, changes), db), strict
    )


def remove_drivers(db: Database, changes: DataFrame) -> DataFrame:
    """Delete drivers and any teams and countries this leaves without drivers. Their laps are kept."""
    return db.apply(roster.remove_drivers(db.pending(CATALOG_CHANGES, changes), db))


def replay_roster(db: Database, changes: DataFrame, strict: bool = False) -> DataFrame:
    """Apply driver registrations and removals in arrival order."""
    pending = db.pending(CATALOG_CHANGES, changes)
    return _commit(
        db, roster.replay_roster(pending, db, db.high_water(*_ROSTER_TABLES)), strict
    )


def version_engines(
    db: Database, changes: DataFrame, strict: bool = False
) -> DataFrame:
    """Store engine updates as new, timestamped versions."""
    pending = db.pending(CATALOG_CHANGES, changes)
    high_water = db.high_water(ENGINE.name)[ENGINE.name]
    return _commit(
        db, engines.version_engines(pending, db[ENGINE.name], high_water), strict
    )


def insert_catalog_rows(
    db: Database, changes: DataFrame, strict: bool = False
) -> DataFrame:
    """Insert rows into the seven catalog tables, enforcing all constraints."""
    pending = db.pending(CATALOG_CHANGES, changes)
    high_water = db.high_water(*(t.name for t in CATALOG))
    return _commit(db, catalog.insert_rows(pending, db, high_water), strict)


def update_catalog_rows(
    db: Database, log: DataFrame, strict: bool = False
) -> DataFrame:
    """Update catalog names, flags, track lengths and car specifications, enforcing all constraints."""
    return _commit(db, edits.update_rows(db.pending(CATALOG_EDITS, log), db), strict)


def delete_catalog_rows(
    db: Database, changes: DataFrame, strict: bool = False
) -> DataFrame:
    """Delete catalog rows other than drivers, unless they are still referenced."""
    return _commit(
        db, catalog.delete_rows(db.pending(CATALOG_CHANGES, changes), db), strict
    )


def set_name_collation(db: Database, collation: str | None) -> None:
    """Set the Spark collation used to compare names and flags, such as UTF8_LCASE or UNICODE_CI_AI.

    All subsequent write jobs use it for equality; None means exact comparison. Fails if existing values
    collide under it: `names.find_name_collisions` lists the rows to rename or merge first.
    """
    if collation and (collision := names.find_name_collisions(db, collation).first()):
        raise RuleViolationError(
            f"under {collation}, {collision.table_name} {collision.row_id} has the same {collision.column_name} "
            f"as {collision.table_name} {collision.first_id}; nothing was changed"
        )
    db.store.commit({}, {NAME_COLLATION: collation})


def replay_laps_and_rulings(db: Database, feed: DataFrame, log: DataFrame) -> DataFrame:
    """Apply laps and rulings in arrival order, so a ruling affects only laps received before it."""
    validated = intake.validate_feed(db.pending(FEED, feed), db)
    inserts = intake.insert_laps(
        validated, lap_keys(db), _get_lap_high_water_mark(db), BY_ARRIVAL_TIME
    )
    return db.apply(
        rulings.interleave_rulings(
            inserts, laps_in_pieces(db), db.pending(RULINGS, log)
        )
    )


def amend_laps(
    db: Database, feed: DataFrame, log: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Upsert laps from a feed (correct, then insert), apply rulings, then deletions. Return the change rows.

    Each step is a separate commit and consumes a `commit_no` even if it changes no laps. An interrupted
    run reuses the same commit numbers when retried.
    """
    # Exclude feed rows already processed by an insert, so they are not replayed as corrections.
    steps = [
        lambda: correct_laps(db, db.pending(FEED, feed)),
        lambda: ingest_laps(db, feed),
        lambda: relabel_laps(db, log),
        lambda: delete_laps(db, deletions),
    ]
    base_commit = Store(db.spark, db.folder).state.get(_AMENDING_SINCE)
    base_commit = db.last_lap_commit if base_commit is None else base_commit
    for step_index, step in enumerate(steps):
        db.skip_lap_commits(base_commit + step_index)
        db.remember(_AMENDING_SINCE, None if step is steps[-1] else base_commit)
        with scratch_scope(db.spark):
            step()
    return db.lap_changes(after=base_commit)


def restore_laps(db: Database, commit_no: int) -> DataFrame:
    """Restore the laps to their state as of `commit_no` and return the resulting change rows.

    The restore is a new commit, so totals, keys and change table consumers stay in sync, and it can itself
    be reverted. Ids stay reserved and receipts are kept, so reverted requests are not reapplied. The catalog
    is not restored: the job fails if a restored lap's track or car has since been deleted.
    """
    inverse_changes = materialize(
        restoring.invert_changes(db.lap_changes(after=db.known_commit(commit_no)))
    )
    if (
        missing := restoring.find_missing_parents(inverse_changes, db)
        .sort("table_name", "row_id")
        .first()
    ):
        raise RuleViolationError(
            f"{missing.table_name} {missing.row_id} has been deleted since; nothing was written"
        )
    # The high-water mark of attached laps is computed lazily, so resolve it before any are deleted.
    db.high_water(LAP.name)
    return db.apply(restoring.restore_laps(inverse_changes, laps_in_pieces(db)))


def replay_all_writes(
    db: Database,
    feed: DataFrame,
    log: DataFrame,
    changes: DataFrame,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
) -> DataFrame:
    """Apply laps, rulings and catalog changes in arrival order, and return all receipts.

    An interrupted run resumes after its last commit. Each commit rewrites the catalog tables and lap
    partitions it changes, so lower `requests_per_commit` only as far as needed to limit lost work.
    """
    logs = {FEED: feed, RULINGS: log, CATALOG_CHANGES: changes}
    queue, n_requests = backlog.merge_logs_into_queue(
        {name: db.pending(name, df) for name, df in logs.items()}
    )
    has_receipts = all(receipts_table_name(name) in db.store for name in logs)
    for offset in range(
        0, n_requests if has_receipts else max(n_requests, 1), requests_per_commit
    ):
        with scratch_scope(db.spark):
            batch = queue.filter(
                F.col("turn").between(offset + 1, offset + requests_per_commit)
            )
            db.apply(backlog.replay_queue(batch, db, db.high_water(*TABLES)))
    return union_by_name(
        db[receipts_table_name(name)].selectExpr(f"'{name}' AS log", "*")
        for name in logs
    )


def validate_splits(db: Database) -> DataFrame:
    """Validate the sector times of all laps. Run this once after a bulk load."""
    laps = db["lap"]
    return db.apply(
        Changes(
            report=splits.validate_splits(laps).select(
                "id_lap", "residual_ms", "invalidated", "lap_info"
            ),
            replace={splits.SPLIT_AUDIT: splits.invalidated_laps(laps)},
            rewritten_laps=rewrite_all_laps(laps, "lap_info", validated_status()),
        )
    )


def race_lengths(tables: Tables, start: datetime, end: datetime) -> DataFrame:
    """Return each driver's total per track in a time range. A database prunes partitions by month."""
    month_filter = F.col(LAP_MONTH).between(start.date().replace(day=1), end.date())
    return timing.race_lengths(
        laps_by_month(tables).filter(month_filter), tables["track"], start, end
    )


def filter_cars(db: Database, search: car_search.CarSearch) -> DataFrame:
    """Overwrite the `filtered_cars` table with the cars matching `search`, even if there are none."""
    matching_cars = car_search.filter_cars(db["car"], db["car_engine"], search)
    db.apply(Changes(matching_cars, replace={FILTERED_CARS: matching_cars}))
    return db[FILTERED_CARS]


def write_split_audit(tables: Tables, audit_dir: str) -> DataFrame:
    """Write an audit message for each stored lap that fails sector-time validation."""
    return publish(
        splits.invalidated_laps(tables["lap"]), audit_dir, splits.SPLIT_AUDIT
    )


def write_rejected_laps(
    tables: Tables, feed: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Write a feed's rejected rows to quarantine without ingesting the valid ones."""
    return publish(
        intake.rejected_laps(dry_run_ingest(tables, feed)),
        quarantine_dir,
        REJECTED_LAPS,
    )


def export_lap_details(tables: Tables, export_dir: str) -> DataFrame:
    """Export the denormalized lap table partitioned by track, overwriting any previous export."""
    # Rebalance to write few files per track while still splitting a skewed track across many tasks.
    details = fleet.lap_details(tables).hint("rebalance", "id_track")
    return publish(details, export_dir, LAP_DETAILS, partition_by="id_track")


def open_personal_bests(tables: Tables, bests_dir: str) -> Store:
    """Open the store that holds the personal bests table.

    The table is built from the stored laps if it is missing or belongs to a different database, for
    example because the database has been recreated.
    """
    store = Store(tables["lap"].sparkSession, bests_dir)
    if PERSONAL_BESTS not in store or needs_rebuild(store, tables):
        store.forget_tables()
        bests = leaderboards.best_laps(tables["lap"], DRIVER_TRACK_CAR_KEY).withColumn(
            "outcome", F.lit("kept")
        )
        state = {_LAST_MERGED_LAP: _get_last_lap_id(tables), **current_bookmark(tables)}
        store.commit({PERSONAL_BESTS: upsert(bests, DRIVER_TRACK_CAR_KEY)}, state)
    return store


def upsert_personal_bests(tables: Tables, feed: DataFrame, bests_dir: str) -> DataFrame:
    """Merge a feed's new laps into the personal bests table, building it first if needed.

    Laps stored since the last merge are merged too, so the feed may be ingested before or after.
    """
    store = open_personal_bests(tables, bests_dir)
    laps = tables["lap"]
    last_lap_id = _get_last_lap_id(tables)
    last_merged_id = store.state.get(_LAST_MERGED_LAP)
    unmerged_laps = (
        laps if last_merged_id is None else laps.filter(F.col(LAP.id) > last_merged_id)
    )
    new_laps = union_by_name(
        [unmerged_laps, intake.new_laps(dry_run_ingest(tables, feed))]
    )
    candidates = materialize(leaderboards.best_laps(new_laps, DRIVER_TRACK_CAR_KEY))
    current_bests = store.lookup(
        PERSONAL_BESTS, candidates, DRIVER_TRACK_CAR_KEY, like=candidates
    )
    improved_bests = leaderboards.find_improved_bests(current_bests, candidates)
    store.commit(
        {PERSONAL_BESTS: upsert(improved_bests, DRIVER_TRACK_CAR_KEY)},
        {_LAST_MERGED_LAP: last_lap_id},
    )
    return store[PERSONAL_BESTS]


def revise_personal_bests(db: Database, bests_dir: str) -> DataFrame:
    """Incrementally refresh the personal bests table with all lap changes since the last refresh.

    Only changed entries are written, and entries left with no clean lap are deleted. Once an entry's lap
    changes, the entry is computed from stored laps only, so ingest any merged feed first.
    """
    store = open_personal_bests(db, bests_dir)
    changes = changes_since_bookmark(store, db)
    current_bests = materialize(
        store.lookup(PERSONAL_BESTS, changes, DRIVER_TRACK_CAR_KEY, like=changes)
    )
    updated_bests = leaderboards.recompute_affected_bests(current_bests, changes, db)
    writes = {
        PERSONAL_BESTS: upsert(
            updated_bests, DRIVER_TRACK_CAR_KEY, delete_if=F.isnull("best_ms")
        )
    }
    store.commit(writes, current_bookmark(db))
    return store[PERSONAL_BESTS]


def record_team_history(
    tables: Tables, changes: DataFrame, history_dir: str
) -> DataFrame:
    """Record each driver's team and country history (SCD Type 2), as driver updates overwrite both.

    A driver's history starts from the values first seen by this job, so record updates before applying them.
    Updates may be out of order or redelivered: only drivers with a new update are recomputed.
    """
    store = Store(changes.sparkSession, history_dir)
    store.commit(team_history.extend_history(store, changes, tables))
    return store[team_history.TEAM_HISTORY_TABLE]


def train_model(
    model: ModuleType, tables: Tables, until: datetime, model_dir: str
) -> None:
    """Train a predictive model on the laps before `until` and save it."""
    laps = (
        laps_by_month(tables)
        .filter(F.col(LAP_MONTH) <= until.date())
        .drop(*LAYOUT_COLUMNS)
    )
    model.train(
        laps.filter(F.col("date_time") < timing.instant(until)), tables, model_dir
    )


def score_laps(
    model: ModuleType, tables: Tables, since: datetime, model_dir: str
) -> DataFrame:
    """Score the laps at or after `since` with a saved model."""
    laps = (
        laps_by_month(tables)
        .filter(F.col(LAP_MONTH) >= since.date().replace(day=1))
        .drop(*LAYOUT_COLUMNS)
    )
    return model.score(
        laps.filter(F.col("date_time") >= timing.instant(since)), tables, model_dir
    )


def dry_run_ingest(tables: Tables, feed: DataFrame) -> DataFrame:
    """Return the outcome that `ingest_laps` would give each feed row, without storing any."""
    return intake.flag_duplicate_laps(
        intake.validate_feed(feed, tables), lap_keys(tables)
    )


def _get_lap_high_water_mark(db: Database) -> int:
    return db.high_water(LAP.name)[LAP.name]


def _get_last_lap_id(tables: Tables) -> int | None:
    return (
        _get_lap_high_water_mark(tables)
        if isinstance(tables, Database)
        else tables["lap"].agg(F.max(LAP.id)).first()[0]
    )


def _commit(db: Database, changes: Changes, strict: bool) -> DataFrame:
    if strict:
        for log, rejected in changes.refused.items():
            if (
                violation := rejected.select(
                    "seq", "table_name", "rule_name", "column_name"
                )
                .sort("seq")
                .first()
            ):
                raise RuleViolationError(
                    f"{log} request {violation.seq} is refused by the {violation.rule_name} rule "
                    f"on {violation.table_name}.{violation.column_name or '*'}; nothing was written"
                )
    return db.apply(changes)
