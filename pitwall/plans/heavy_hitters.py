"""Looking up a parent for each row when a few parents, like the guest account, have most of the rows.

A plain join sends all rows of a key to one task once the parent table outgrows a broadcast. Here the
parents of the most frequent keys are broadcast, which is safe because their number is fixed. Rows with
those keys need nothing more from the shuffled parent table, so they are dealt out evenly. All other
rows meet their parent in the shuffle, and none of their keys is frequent enough to fill a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.sizes import estimated_bytes, fits_broadcast
from pitwall.session import shuffle_partitions
from pitwall.sources.scratch import materialize

# A key outside the most frequent `n` has under 1/n of the rows: here, a quarter of a partition's share.
_HOT_KEYS_PER_PARTITION = 4
_SAMPLED_BYTES_PER_HOT_KEY = 2**18
_SALT_BUCKETS_PER_PARTITION = 4


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most frequent keys, a fixed number per shuffle partition. A large table is judged by a sample."""
    count = _HOT_KEYS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    # The size of a join's result is wildly overestimated, so the sample never gets too thin.
    share = min(
        1.0,
        max(1e-4, count * _SAMPLED_BYTES_PER_HOT_KEY / max(estimated_bytes(rows), 1)),
    )
    tallies = (
        rows.select(*keys)
        .sample(fraction=share, seed=0)
        .dropna()
        .groupBy(*keys)
        .count()
    )
    return materialize(
        tallies.orderBy(F.desc("count"), *keys).limit(count).select(*keys)
    )


def skew_join(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "left",
    identity: Sequence[str] = (),
    hot: DataFrame | None = None,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """The same rows as `rows.join(parents, keys, how)`, for `parents` with one row per key.

    `identity` names columns that tell apart the rows of a key; by default all do. `hot` may give the
    `frequent_keys` if they are known, or `drawn_from` a table in which they are cheaper to find than in
    `rows`. They never change the result.
    """
    keys = list(keys)
    if fits_broadcast(parents):
        return rows.join(parents, keys, how)
    values = [column for column in parents.columns if column not in keys]
    packed = parents.select(
        *keys, F.struct(F.lit(True).alias("_found"), *values).alias("_parent")
    )
    if hot is None:
        hot = find_hot_keys(rows if drawn_from is None else drawn_from, keys)
    theirs = packed.join(F.broadcast(hot), keys, "left_semi").withColumnRenamed(
        "_parent", "_hot_parent"
    )
    # A hot key without a parent, such as a removed driver, has to be spread out all the same.
    hot_parents = materialize(
        hot.withColumn("_is_hot", F.lit(True)).join(F.broadcast(theirs), keys, "left")
    )

    is_settled = F.expr(" OR ".join(["_is_hot", *(f"{key} IS NULL" for key in keys)]))
    route = F.when(is_settled, F.xxhash64(*identity or rows.columns)).otherwise(
        F.xxhash64(*keys)
    )
    routed = rows.join(F.broadcast(hot_parents), keys, "left").withColumn(
        "_route", route
    )
    joined = routed.join(
        packed.withColumn("_route", F.xxhash64(*keys)), [*keys, "_route"], "left"
    )
    joined = joined.withColumn("_parent", F.coalesce("_hot_parent", "_parent"))
    if how == "inner":
        joined = joined.filter("_parent IS NOT NULL")
    own = [column for column in rows.columns if column not in keys]
    return joined.select(
        *keys, *own, *(F.col("_parent")[value].alias(value) for value in values)
    )


def skew_join_all(
    rows: DataFrame,
    parents: Mapping[str, DataFrame],
    identity: Sequence[str] = (),
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join several parent tables, each on the column of `rows` that it is listed under."""
    joined = rows
    origin = rows if drawn_from is None else drawn_from
    for key, table in parents.items():
        joined = skew_join(
            joined, table, [key], "left", identity or rows.columns, drawn_from=origin
        )
    return joined


def salted_join(
    rows: DataFrame, parents: DataFrame, key: str, identity: Sequence[str]
) -> DataFrame:
    """An inner `look_up` that needs neither a sample nor a broadcast, for narrow rows such as totals.

    The rows of every key are dealt into lanes by their `identity`, and its parent is copied to those in use.
    """
    if fits_broadcast(parents):
        return rows.join(parents, key)
    n_lanes = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    dealt = materialize(
        rows.withColumn("_lane", F.pmod(F.xxhash64(*identity), F.lit(n_lanes)))
    )
    copies = dealt.select(key, "_lane").distinct().join(parents, key)
    return dealt.join(copies, [key, "_lane"]).drop("_lane")
