"""First-come, first-served conflict resolution, where a contender acquires all of its claims or none.

A contender loses if an earlier *winner* holds one of its claims. Losers do not block others, so the
outcome can depend on an arbitrarily long chain of earlier contenders.

Only claims with multiple contenders matter, and usually a single task can process them sequentially.
Until they fit in one task, distributed iterations resolve three kinds of contender: those with no
earlier conflict, entire chains in which each conflicts with a single predecessor, and the earliest
contenders in each independent queue, up to the task size limit.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.graphs import find_roots
from pitwall.plans.ordered import ordered_groups, previous_non_null, row_number
from pitwall.plans.queues import queue_heads
from pitwall.session import SERIAL_CLAIMS
from pitwall.sources.scratch import IterationScratch, materialize, materialize_all


def find_losing_contenders(claims: DataFrame) -> DataFrame:
    """Return the losing contenders, given distinct rows of a sortable `contender` and a string `claim`."""
    max_claims_per_task = SERIAL_CLAIMS.of(claims.sparkSession)
    lost = claims.select("contender").limit(0)
    iterations = IterationScratch(claims.sparkSession)
    while claims.count() > max_claims_per_task:
        with iterations.next():
            claims, lost = _settle_some(_filter_conflicting_claims(claims), lost)
    final_outcomes = _resolve_claims_sequentially(claims.withColumn("queue", F.lit(0)))
    return lost.union(final_outcomes.filter("NOT wins").select("contender"))


def _settle_some(claims: DataFrame, lost: DataFrame) -> list[DataFrame]:
    """Run one distributed iteration and return the unresolved claims and all losers so far."""
    heads = queue_heads(claims.selectExpr("contender AS request", "claim AS resource"))
    head_outcomes = _resolve_claims_sequentially(
        claims.join(heads.withColumnRenamed("request", "contender"), "contender")
    )
    winners = _find_chain_winners(claims).union(
        head_outcomes.filter("wins").select("contender")
    )
    granted_claims = materialize(claims.join(winners, "contender", "left_semi"))
    claims_with_winner = claims.join(
        granted_claims.withColumnRenamed("contender", "winner"), "claim"
    )
    outcomes = materialize(
        claims_with_winner.selectExpr(
            "contender", "contender = winner AS wins"
        ).distinct()
    )
    new_losers = outcomes.filter("NOT wins").select("contender")
    return materialize_all(
        claims.join(outcomes, "contender", "left_anti"), lost.union(new_losers)
    )


def _filter_conflicting_claims(claims: DataFrame) -> DataFrame:
    contested_claims = materialize(
        claims.groupBy("claim").count().filter("count > 1").select("claim")
    )
    return materialize(claims.join(contested_claims, "claim", "left_semi"))


def _find_chain_winners(claims: DataFrame) -> DataFrame:
    """Return contenders with no earlier conflict, and those at even depth in the chains rooted at them."""
    queues = ordered_groups(claims, ["claim"], ["contender"])
    ranked_claims = queues.add(
        place=row_number(), rival=previous_non_null(F.col("contender"))
    ).rows
    contenders = materialize(
        ranked_claims.groupBy(F.col("contender").alias("node")).agg(
            F.expr("max(place) = 1 AS unopposed"),
            F.expr(
                "if(max(place) = 2 AND min(rival) = max(rival), min(rival), NULL) AS parent"
            ),
        )
    )
    winning_roots = contenders.filter("unopposed").selectExpr("node AS root")
    even_depth_nodes = find_roots(contenders).filter("depth % 2 = 0")
    return even_depth_nodes.join(winning_roots, "root", "left_semi").selectExpr(
        "node AS contender"
    )


def _resolve_claims_sequentially(claims: DataFrame) -> DataFrame:
    """Return each `contender` with a `wins` flag. The caller must ensure that each `queue` fits in one task."""

    def resolve_partition(batches):
        current_queue, granted_claims = None, set()
        for batch in batches:
            wins = []
            for queue, requested_claims in zip(
                batch["queue"].to_pylist(), batch["claims"].to_pylist()
            ):
                if queue != current_queue:
                    current_queue, granted_claims = queue, set()
                wins.append(granted_claims.isdisjoint(requested_claims))
                if wins[-1]:
                    granted_claims.update(requested_claims)
            yield batch.select(["contender"]).append_column(
                "wins", pa.array(wins, pa.bool_())
            )

    claims_agg = F.collect_list("claim").alias("claims")
    contenders = (
        claims.repartition("queue").groupBy("queue", "contender").agg(claims_agg)
    )
    schema = contenders.selectExpr("contender", "true AS wins").schema
    return contenders.sortWithinPartitions("queue", "contender").mapInArrow(
        resolve_partition, schema
    )
