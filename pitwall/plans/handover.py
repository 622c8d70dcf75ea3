"""Unique constraint checks for ordered updates: a request fails if another row currently holds a requested value.

A successful request releases its row's previous values, so outcomes form dependency chains of any length.
Most requests claim values that no other row ever holds or requests, and succeed immediately. Most of the
rest claim a value that no earlier request could have released, and fail immediately. Only the remainder
is processed sequentially, in independent queues.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.joins import union_by_name
from pitwall.plans.ordered import ordered_groups, previous_non_null
from pitwall.plans.queues import queue_heads
from pitwall.sources.scratch import IterationScratch, materialize, materialize_all


def find_rejected_requests(claims: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the `seq` of each rejected request and its first `slot` that violates uniqueness.

    A slot is one unique column of one row. `holdings` has the initial `value` of each `slot`, and
    `claims` has the `value` that request `seq` assigns to a `slot`. Each request is applied atomically.
    """
    pending, holdings = _filter_conflicting_claims(claims, holdings)
    refused = claims.select("seq", "slot").limit(0)
    iterations = IterationScratch(claims.sparkSession)
    while not pending.isEmpty():
        with iterations.next():
            pending, holdings, refused = _serve_heads(pending, holdings, refused)
    return refused


def _filter_conflicting_claims(
    claims: DataFrame, holdings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep the claims and holdings of values contested by multiple slots, plus the claims that release them."""
    events = union_by_name([claims, holdings])
    conflict_flags = events.groupBy("value").agg(
        F.expr("min(slot) != max(slot) AS contested")
    )
    flagged_events = materialize(
        events.join(materialize(conflict_flags.filter("contested")), "value", "left")
    )
    contested_requests = (
        flagged_events.filter("contested AND seq IS NOT NULL")
        .selectExpr("seq", "true AS in_doubt")
        .distinct()
    )
    flagged_claims = flagged_events.filter("seq IS NOT NULL").join(
        contested_requests, "seq", "left"
    )
    contested_holdings = flagged_events.filter("seq IS NULL AND contested").withColumn(
        "in_doubt", F.lit(True)
    )
    slot_histories = ordered_groups(
        materialize(union_by_name([flagged_claims, contested_holdings])),
        ["slot"],
        ["seq"],
    )
    relevant_events = slot_histories.add(
        follows_doubt=previous_non_null(F.expr("in_doubt IS TRUE"))
    ).rows
    relevant_events = relevant_events.filter(
        "seq IS NOT NULL AND (in_doubt OR follows_doubt)"
    )
    return materialize(
        relevant_events.select("seq", "slot", "value")
    ), contested_holdings.select("slot", "value")


def _serve_heads(
    pending: DataFrame, holdings: DataFrame, refused: DataFrame
) -> list[DataFrame]:
    """Reject requests that cannot succeed, resolve the head of each queue, and return the three updated inputs."""
    first_updates = pending.groupBy("slot").agg(F.min("seq").alias("first_move"))
    holders = materialize(
        holdings.join(first_updates, "slot", "left").withColumnRenamed("slot", "holder")
    )
    current_values = holders.selectExpr("holder AS slot", "value AS had")
    enriched_claims = materialize(
        pending.join(holders, "value", "left").join(current_values, "slot", "left")
    )
    is_blocked = "holder != slot AND (first_move IS NULL OR first_move > seq)"
    blocked_requests = (
        enriched_claims.filter(is_blocked)
        .groupBy("seq")
        .agg(F.min("slot").alias("slot"))
    )

    candidate_claims = materialize(
        enriched_claims.join(blocked_requests, "seq", "left_anti")
    )
    request_resources = candidate_claims.selectExpr(
        "seq AS request", "explode(array(slot, value, holder)) AS resource"
    ).dropna()
    heads = queue_heads(request_resources).withColumnRenamed("request", "seq")
    outcomes = materialize(
        _resolve_requests_sequentially(candidate_claims.join(heads, "seq"))
    )

    granted_claims = candidate_claims.join(
        outcomes.filter("slot IS NULL"), "seq", "left_semi"
    )
    latest_value = F.expr("max_by(value, struct(seq)) AS value")
    return materialize_all(
        candidate_claims.join(outcomes, "seq", "left_anti").select(*pending.columns),
        union_by_name([holdings, granted_claims]).groupBy("slot").agg(latest_value),
        union_by_name([refused, blocked_requests, outcomes.filter("slot IS NOT NULL")]),
    )


def _resolve_requests_sequentially(claims: DataFrame) -> DataFrame:
    """Return each request's first conflicting `slot`, or null. Claims carry their initial state in `holder` and `had`."""

    def resolve_partition(batches):
        current_queue, holder_by_value, value_by_slot = None, {}, {}
        for batch in batches:
            failed_slots = []
            for request in batch.to_pylist():
                if request["queue"] != current_queue:
                    current_queue, holder_by_value, value_by_slot = (
                        request["queue"],
                        {},
                        {},
                    )
                requested_claims = request["claims"]
                conflicts = [
                    c
                    for c in requested_claims
                    if holder_by_value.get(c["value"], c["holder"])
                    not in (None, c["slot"])
                ]
                failed_slots.append(conflicts[0]["slot"] if conflicts else None)
                for claim in [] if conflicts else requested_claims:
                    holder_by_value[value_by_slot.get(claim["slot"], claim["had"])] = (
                        None
                    )
                    holder_by_value[claim["value"]], value_by_slot[claim["slot"]] = (
                        claim["slot"],
                        claim["value"],
                    )
            yield batch.select(["seq"]).append_column(
                "slot", pa.array(failed_slots, pa.string())
            )

    claims_agg = F.expr(
        "sort_array(collect_list(struct(slot, value, holder, had))) AS claims"
    )
    requests = claims.repartition("queue").groupBy("queue", "seq").agg(claims_agg)
    return requests.sortWithinPartitions("queue", "seq").mapInArrow(
        resolve_partition, "seq bigint, slot string"
    )
