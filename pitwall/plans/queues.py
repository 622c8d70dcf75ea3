"""Process requests strictly in order when each outcome can depend on any earlier one.

Such dependency chains cannot be parallelized, but requests that share no resources don't affect each
other. They are split into independent queues, and one task processes each queue in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.graphs import connected_components
from pitwall.plans.ordered import ordered_groups, running_sum
from pitwall.session import SERIAL_CLAIMS
from pitwall.sources.scratch import materialize


def queue_heads(resource_uses: DataFrame, min_batch_limit: int = 16) -> DataFrame:
    """Return the next batch of requests per `queue`, given rows of a sortable `request` and a `resource` it uses.

    Requests connected by shared resources form a queue. A batch holds its earliest requests whose total
    resource uses fit the per-task limit: the greater of `SERIAL_CLAIMS` and `min_batch_limit`.
    """
    edges = materialize(
        resource_uses.selectExpr(
            "request", "xxhash64(0, request) AS a", "xxhash64(1, resource) AS b"
        )
    )
    requests = edges.groupBy("request", F.col("a").alias("node")).agg(
        F.count("*").alias("n_uses")
    )
    queued = requests.join(connected_components(edges.drop("request")), "node", "left")
    queued = materialize(
        queued.selectExpr("request", "n_uses", "coalesce(component, node) AS queue")
    )
    cumulative = (
        ordered_groups(queued, ["queue"], ["request"])
        .add(so_far=running_sum(F.col("n_uses")))
        .rows
    )
    batch_limit = max(SERIAL_CLAIMS.of(resource_uses.sparkSession), min_batch_limit)
    return cumulative.filter(F.col("so_far") <= batch_limit).select("request", "queue")
