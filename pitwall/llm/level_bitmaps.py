"""Sum a function of two groups' term counts over the full vocabulary, for every pair of groups.

A group's terms are bucketed by count into *levels*, and each level is a bitmap of term ids, stored as
64-bit words. The intersection of a level from each group is a *joint cell*: its terms all contribute
the same amount to the pair's sum, and a bitwise AND with a popcount gives its size. Terms absent from
a group are never stored or scanned. Their cells are derived by subtracting the stored cells from a
level or from the vocabulary.

A group is a (language, source) pair, and only groups with the same language are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.plans.joins import pairs_within_groups, union_by_name
from pitwall.plans.sizes import repartition_for_fanout
from pitwall.sources.scratch import materialize, materialize_all

GROUP = ["lang", "source"]

# A function of a term's relative frequencies in two groups. It must be symmetric.
type Distance = Callable[[Column, Column], Column]

_WORD_BITS = 64


def build_level_bitmaps(term_counts: DataFrame) -> DataFrame:
    """Aggregate `term_id` into one bitmap per group and `count`, with a row of `bits` for each `word`."""
    bit_mask = F.expr(f"shiftleft(1L, CAST(term_id % {_WORD_BITS} AS INT))")
    word_index = F.expr(f"term_id DIV {_WORD_BITS} AS word")
    return term_counts.groupBy(*GROUP, "count", word_index).agg(
        F.bit_or(bit_mask).alias("bits")
    )


def compute_pairwise_distances(
    bitmaps: DataFrame, groups: DataFrame, distance: Distance
) -> DataFrame:
    """Sum `distance` over all terms as `value`, for each group and each `other` source of its language.

    `bitmaps` must also have `share` (the relative frequency of each level's terms) and the group's
    `absent_share` (that of a term with count 0). `groups` must list every group, even those without
    bitmaps, with its `absent_share` and its language's vocabulary size, `n_terms`.
    """
    group_stats = F.struct("source", "absent_share", "n_terms").alias("group")
    pairs, levels = materialize_all(
        pairs_within_groups(groups.select("lang", group_stats), ["lang"], "group"),
        bitmaps.groupBy(*GROUP, "share").agg(F.sum(F.bit_count("bits")).alias("size")),
    )
    parts = [
        _both_absent_baseline(pairs, distance),
        _one_present_correction(pairs, levels, distance),
        _both_present_correction(bitmaps, distance),
    ]
    sums = (
        union_by_name(parts)
        .groupBy("lang", "low", "high")
        .agg(F.sum("value").alias("value"))
    )
    return sums.selectExpr(
        "lang", "stack(2, low, high, high, low) AS (source, other)", "value"
    )


def _pair_columns(value: Column) -> list[Column]:
    sources = [F.col("first.source").alias("low"), F.col("second.source").alias("high")]
    return [F.col("lang"), *sources, value.alias("value")]


def _both_absent_baseline(pairs: DataFrame, distance: Distance) -> DataFrame:
    """Compute the baseline distance, treating every term in the vocabulary as absent from both groups."""
    absent_distance = distance(
        F.col("first.absent_share"), F.col("second.absent_share")
    )
    return pairs.select(_pair_columns(F.col("first.n_terms") * absent_distance))


def _one_present_correction(
    pairs: DataFrame, levels: DataFrame, distance: Distance
) -> DataFrame:
    """Correct the baseline for each level of either group, treating its terms as absent from the other."""
    unpivot_expr = """stack(2,
        first.source, first.absent_share, second.absent_share,
        second.source, second.absent_share, first.absent_share) AS (source, own_absent, other_absent)"""
    share, own_absent, other_absent = map(
        F.col, ("share", "own_absent", "other_absent")
    )
    correction = distance(share, other_absent) - distance(own_absent, other_absent)
    pair_levels = repartition_for_fanout(
        pairs.selectExpr("*", unpivot_expr), *GROUP
    ).join(levels, GROUP)
    return pair_levels.select(_pair_columns(F.col("size") * correction))


def _both_present_correction(bitmaps: DataFrame, distance: Distance) -> DataFrame:
    """For terms present in both groups, replace the two one-sided contributions with the joint one."""
    # Each term has one count per group, so a bitmap word spans at most 64 levels.
    words = bitmaps.groupBy(*GROUP, "absent_share", "word")
    words = words.agg(F.collect_list(F.struct("share", "bits")).alias("levels"))
    group_words = words.select(
        "lang", "word", F.struct("source", "absent_share", "levels").alias("group")
    )
    joint_cells = (
        pairs_within_groups(materialize(group_words), ["lang", "word"], "group")
        .withColumn("one", F.explode("first.levels"))
        .withColumn("another", F.explode("second.levels"))
        .withColumn("size", F.expr("bit_count(one.bits & another.bits)"))
        .filter("size > 0")
    )
    p, q = F.col("one.share"), F.col("another.share")
    p_absent = F.col("first.absent_share")
    q_absent = F.col("second.absent_share")
    correction = (
        distance(p, q)
        - distance(p, q_absent)
        - distance(p_absent, q)
        + distance(p_absent, q_absent)
    )
    return joint_cells.select(_pair_columns(F.col("size") * correction))
