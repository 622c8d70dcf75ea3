"""Ingest the raw lap feed: parse, validate, deduplicate, assign ids and check sector times.

`validate_feed` parses each row once and applies the row-level rules. `flag_duplicate_laps` then applies
the unique constraint for row-by-row inserts.

Incoming keys are checked against the stored laps or their `KeyIndex`. The laps are prefiltered with a
Bloom filter, which is nearly exact up to a few million incoming keys. The index scales to any number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import truncate_to_day
from pitwall.functions.laps import validated_status, fails_split_check
from pitwall.operators import rules
from pitwall.operators.splits import SPLIT_AUDIT, invalidated_laps
from pitwall.plans.first_come import find_losing_contenders
from pitwall.plans.joins import (
    sparse_left_join,
    prefilter_by_keys,
    union_by_name,
    deduplicate_rows,
)
from pitwall.plans.numbering import assign_sequential_ids
from pitwall.schema import BY_SEQ, FEED, LAP, LAP_KEY
from pitwall.sources.database import Changes
from pitwall.sources.lap_keys import KeyIndex
from pitwall.sources.months import prefilter_laps_by_time
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

LATE_AFTER_HOURS = 24
BATCH_VERDICTS = "lap_batch_verdicts"

_LAP_VALUE_COLUMNS = [field.name for field in LAP.fields]

type StoredKeys = DataFrame | KeyIndex


def validate_feed(feed: DataFrame, stored: Tables) -> DataFrame:
    """Return one candidate lap per `seq`, with its first row-level violation. Malformed values never raise."""
    candidates = rules.with_parent_exists_flags(
        rules.parse_lap_candidates(deduplicate_rows(feed, "seq")), LAP.links, stored
    )
    return materialize(
        rules.with_first_violation(candidates, rules.build_checks([LAP]))
    )


def flag_duplicate_laps(
    validated: DataFrame, laps: StoredKeys, arrival_order: Sequence[str] = BY_SEQ
) -> DataFrame:
    """Flag each valid row whose lap key is already stored or appears in an earlier valid row.

    `kept_id_lap`, or else `kept_seq`, identifies the lap that it duplicates.
    """
    candidates = rules.filter_valid(validated).select(
        *LAP_KEY, "seq", "sent.received_at"
    )
    is_duplicate = (
        "rule_name IS NULL AND n_copies > 1 AND seq IS DISTINCT FROM kept_seq"
    )
    return sparse_left_join(
        validated, _find_duplicate_keys(candidates, laps, arrival_order), LAP_KEY
    ).withColumns(
        {
            "rule_name": F.expr(f"if({is_duplicate}, '{rules.UNIQUE}', rule_name)"),
            "column_name": F.expr(f"if({is_duplicate}, 'lap_key', column_name)"),
        }
    )


def new_laps(flagged: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, with the sector check applied to their status."""
    laps = rules.filter_valid(flagged).select(
        "seq", "sent.received_at", *_LAP_VALUE_COLUMNS
    )
    return laps.withColumn("lap_info", validated_status())


def assign_lap_ids(feed: DataFrame, high_water: int) -> tuple[DataFrame, int]:
    """Return an `id_lap` for each `seq` of a feed, valid or not, and the high-water mark for the next call."""
    return assign_sequential_ids(
        feed.select("seq").distinct(), BY_SEQ, LAP.id, high_water
    )


def insert_laps(
    validated: DataFrame,
    laps: StoredKeys,
    high_water: int,
    arrival_order: Sequence[str] = BY_SEQ,
) -> Changes:
    """Insert laps row by row, rejecting invalid and duplicate rows without blocking the others.

    The report has the new laps with their `seq` and `received_at`.
    """
    flagged = flag_duplicate_laps(validated, laps, arrival_order)
    inserted, new_high_water = assign_sequential_ids(
        new_laps(flagged), arrival_order, LAP.id, high_water
    )
    return _build_changes(
        inserted, rules.refused(flagged), new_high_water, report=inserted
    )


def insert_lap_batches(
    validated: DataFrame,
    laps: StoredKeys,
    high_water: int,
    previous_outcomes: DataFrame | None = None,
) -> Changes:
    """Insert each batch atomically, in the order of the batches' first rows.

    A batch is 'invalid' if a row violates a row-level rule, and a 'duplicate' if a lap key repeats within
    it, is already stored, or appears in an earlier accepted batch. A batch listed in `previous_outcomes`
    is 'closed': none of its further rows are stored. The report has one row per batch.
    """
    rows = validated.withColumn("batch_id", F.col("sent.batch_id"))
    closed_batches = (
        rows.limit(0) if previous_outcomes is None else previous_outcomes
    ).selectExpr("batch_id", "true AS closed")
    batches = rows.groupBy("batch_id").agg(
        F.min("seq").alias("contender"),
        F.count("*").alias("n_rows"),
        F.expr("count(rule_name) > 0 AS invalid"),
    )
    batches = materialize(
        batches.join(
            prefilter_by_keys(closed_batches, rows, ["batch_id"]), "batch_id", "left"
        )
    )
    valid_batches = batches.filter("NOT invalid AND closed IS NULL").select(
        "batch_id", "contender"
    )
    candidates = materialize(
        rows.join(valid_batches, "batch_id").select(
            "batch_id", "contender", "seq", *_LAP_VALUE_COLUMNS
        )
    )
    accepted = candidates.join(
        _find_duplicate_batches(candidates, laps), "contender", "left_anti"
    )
    inserted, new_high_water = assign_sequential_ids(
        accepted.withColumn("lap_info", validated_status()),
        ["contender", "seq"],
        LAP.id,
        high_water,
    )

    insert_stats = inserted.groupBy("batch_id").agg(
        F.min(LAP.id).alias("first_id_lap"),
        F.count_if(fails_split_check()).alias("n_invalidated"),
    )
    outcome = f"""CASE WHEN closed THEN 'closed' WHEN invalid THEN 'invalid'
        WHEN first_id_lap IS NULL THEN 'duplicate' ELSE '{rules.ACCEPTED}' END AS outcome"""
    report = materialize(
        batches.join(insert_stats, "batch_id", "left").selectExpr(
            "batch_id", "n_rows", outcome, "first_id_lap", "n_invalidated"
        )
    )
    failed_batches = report.filter("first_id_lap IS NULL").selectExpr(
        "batch_id", "outcome AS failure"
    )
    reason = F.expr("coalesce(rule_name, concat(failure, '_batch'))")
    changes = _build_changes(
        inserted,
        rows.join(failed_batches, "batch_id").withColumn("rule_name", reason),
        new_high_water,
        report,
    )
    new_outcomes = report.filter("outcome != 'closed'").select("batch_id", "outcome")
    return replace(changes, append={**changes.append, BATCH_VERDICTS: new_outcomes})


def rejected_laps(flagged: DataFrame) -> DataFrame:
    """Return the rejected rows as they were received, with the violated rule, the column and its `raw_value`."""
    when_clauses = " ".join(
        f"WHEN '{f.sent_as}' THEN CAST(sent.{f.sent_as} AS STRING)" for f in LAP.fields
    )
    return rules.refused(flagged).selectExpr(
        "sent.*",
        "rule_name",
        "column_name",
        f"CASE column_name {when_clauses} END AS raw_value",
    )


def feed_quality_daily(feed: DataFrame, flagged: DataFrame) -> DataFrame:
    """Count the feed's rows by outcome for each arrival day. Only `n_delivered` includes redeliveries."""
    delivered = feed.groupBy(truncate_to_day("received_at").alias("feed_date")).agg(
        F.count("*").alias("n_delivered")
    )
    is_accepted = F.expr("rule_name IS NULL")
    is_late = F.expr(
        f"sent.received_at > date_time + INTERVAL {LATE_AFTER_HOURS} HOURS"
    )
    outcome_counts = flagged.groupBy(
        truncate_to_day("sent.received_at").alias("feed_date")
    ).agg(
        F.count_if(F.col("rule_name") != rules.UNIQUE).alias("n_invalid"),
        F.count_if(F.col("rule_name") == rules.UNIQUE).alias("n_duplicate"),
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(is_accepted & fails_split_check()).alias("n_invalidated"),
        F.count_if(is_accepted & is_late).alias("n_late"),
    )
    return delivered.join(outcome_counts, "feed_date")


def find_resubmission_conflicts(flagged: DataFrame, laps: DataFrame) -> DataFrame:
    """Compare each resubmitted lap with the retained one to find corrections that deduplication discards."""
    compared_columns = [name for name in _LAP_VALUE_COLUMNS if name not in LAP_KEY]
    duplicates = flagged.filter(F.col("rule_name") == rules.UNIQUE)
    duplicates = materialize(
        duplicates.select("seq", "kept_id_lap", "kept_seq", *_LAP_VALUE_COLUMNS)
    )
    stored = prune_laps_for_dedup(laps, duplicates).withColumn(
        "lap_info", F.rtrim("lap_info")
    )
    retained = union_by_name([stored, flagged.filter("seq = kept_seq")]).select(
        *LAP_KEY, F.struct(*compared_columns).alias("kept")
    )
    changed_columns_sql = ", ".join(
        f"if({name} <=> kept.{name}, NULL, '{name}')" for name in compared_columns
    )
    return duplicates.join(retained, LAP_KEY).selectExpr(
        "seq",
        "kept_id_lap",
        "kept_seq",
        f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
    )


def prune_laps_for_dedup(laps: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prefilter the stored laps to those that `incoming` could duplicate. False positives may remain."""
    return prefilter_by_keys(
        prefilter_laps_by_time(laps, incoming, "date_time", "date_time"),
        incoming,
        LAP_KEY,
    )


def _find_duplicate_keys(
    incoming: DataFrame, laps: StoredKeys, arrival_order: Sequence[str] = BY_SEQ
) -> DataFrame:
    """Return the incoming lap keys that repeat or are already stored. They are few, so joining back is cheap."""
    first_seq_sql = (
        "min(seq)"
        if arrival_order == BY_SEQ
        else f"min_by(seq, struct({', '.join(arrival_order)}))"
    )
    stored = (
        laps.holders(incoming)
        if isinstance(laps, KeyIndex)
        else prune_laps_for_dedup(laps, incoming)
    )
    combined = union_by_name([incoming, stored.select(*LAP_KEY, LAP.id)])
    key_counts = combined.groupBy(*LAP_KEY).agg(
        F.count("*").alias("n_copies"),
        F.min(LAP.id).alias("kept_id_lap"),
        F.expr(f"if(count({LAP.id}) = 0, {first_seq_sql}, NULL) AS kept_seq"),
    )
    return materialize(key_counts.filter("n_copies > 1"))


def _find_duplicate_batches(candidates: DataFrame, laps: StoredKeys) -> DataFrame:
    """Return the batches with a lap key that is stored, repeats within the batch, or is in an earlier accepted one."""
    batch_keys = materialize(
        candidates.join(_find_duplicate_keys(candidates, laps), LAP_KEY)
        .groupBy("contender", F.concat_ws(" ", *LAP_KEY).alias("claim"))
        .agg(F.expr("count(kept_id_lap) > 0 OR count(*) > 1 AS hopeless"))
    )
    rejected_batches = batch_keys.filter("hopeless").select("contender").distinct()
    remaining_keys = materialize(
        batch_keys.join(rejected_batches, "contender", "left_anti").drop("hopeless")
    )
    return materialize(rejected_batches.union(find_losing_contenders(remaining_keys)))


def _build_changes(
    inserted: DataFrame, rejected: DataFrame, high_water: int, report: DataFrame
) -> Changes:
    receipts = union_by_name(
        [
            inserted.selectExpr("seq", f"{LAP.id} AS row_id"),
            rejected.select("seq", "rule_name"),
        ]
    )
    return Changes(
        report,
        append={LAP.name: inserted, SPLIT_AUDIT: invalidated_laps(inserted)},
        high_water={LAP.name: high_water},
        receipts={FEED: rules.with_outcome(receipts)},
        refused={FEED: rejected},
    )
