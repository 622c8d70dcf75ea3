"""Cluster similar documents from candidate buckets without enumerating every pair in a bucket.

Only the connected components are needed, so pairs that are already connected are skipped. Each iteration
picks a few pivots per bucket, compares them with members of other components, and then removes them.
A bucket is resolved once it has a single component or no remaining candidate pairs. The first iteration
uses one pivot, which resolves a cluster of near-duplicates in linear time; later iterations use
progressively more. Every pair is therefore compared, connected, or pruned by size or `signatures`.

With multiple pivots, buckets are split into tiles and each signature is shuffled once per tile. Only pairs
that pass the prefilter become rows, so clusters that fall just short of the similarity threshold shuffle
neither pairs nor shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.signatures import SimilarityPrefilter, flatten_signatures
from pitwall.plans.graphs import connected_components
from pitwall.plans.joins import broadcast_if_small
from pitwall.plans.sizes import repartition_for_fanout
from pitwall.sources.scratch import IterationScratch, materialize

_PIVOT_GROWTH = 32
_MEMBERS_PER_SHARE = 512
_LOTS = 2**40
_TILE = ["bucket", "everyone", "share"]


def link_buckets(
    members: DataFrame,
    sets: DataFrame,
    screen: SimilarityPrefilter,
    known_links: DataFrame,
) -> DataFrame:
    """Return the `component` (minimum id) of every doc_id that is connected to a lower id.

    `members` has bucket, doc_id, `size` and `room` (an upper bound on overlap). Two documents can only
    be similar if they share a bucket where each one's `room` is at least their number of common shingles.
    `sets` has the `shingles`, size and signatures of each doc_id. `known_links` has additional edges
    between `a` and `b`.
    """
    percent = screen.percent
    signatures = materialize(flatten_signatures(sets))
    sets = sets.select("doc_id", "shingles")
    # The smaller of two similar sets must reach this overlap, so only these members need to be pivots.
    members = members.withColumn(
        "leads", F.expr(f"{100 + percent}L * room >= {2 * percent} * size")
    )
    components = _find_components(known_links)
    scratch = IterationScratch(members.sparkSession)
    n_pivots = 0
    while True:
        with scratch.next():
            members = _select_unresolved_members(members, components, percent, n_pivots)
            if members.isEmpty():
                return materialize(components)
            find_pairs = _prefilter_in_tiles if n_pivots else _prefilter_listed_pairs
            links = _confirm(
                materialize(find_pairs(members, signatures, screen)), sets, percent
            )
            components = _find_components(links.union(components))
        members = members.filter("NOT pivot").select(
            "bucket", "doc_id", "size", "room", "leads"
        )
        n_pivots = _PIVOT_GROWTH * max(n_pivots, 1)


def _select_unresolved_members(
    members: DataFrame, components: DataFrame, percent: int, n_pivots: int
) -> DataFrame:
    """Return the remaining candidates in unresolved buckets, with `pivot` and `outside` flags.

    `pivot` marks each bucket's most central member and a sample of about `n_pivots` others.
    `outside` marks members that are not in their bucket's largest component.
    """
    labelled = members.join(broadcast_if_small(components), "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.expr("count(*) AS members"),
        F.expr("count_if(leads) AS leaders"),
        F.expr("min(if(leads, size, NULL)) AS least_size"),
        F.expr(
            "min(if(leads, struct(size / room AS oddness, doc_id), NULL)) AS centre"
        ),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("max_by(component, members) AS largest"),
        F.expr("sum(members) AS members"),
        F.expr("sum(members) - max(members) AS outsiders"),
        F.expr("sum(leaders) AS leaders"),
        F.expr("min(least_size) AS least_size"),
        F.expr("min(centre).doc_id AS centre"),
    )
    bucket_stats = broadcast_if_small(
        materialize(bucket_stats.filter("outsiders > 0 AND leaders > 0"))
    )
    overlap_filter = f"{100 + percent}L * room >= {percent} * (size + least_size)"
    # Sample on a hash of doc_id so that buckets tend to pick the same pivots and produce the same few pairs.
    is_sampled = (
        f"pmod(xxhash64(doc_id, {n_pivots}), {_LOTS}) / {_LOTS} * leaders < {n_pivots}"
    )
    return materialize(
        labelled.join(bucket_stats, "bucket")
        .filter(overlap_filter)
        .selectExpr(
            *labelled.columns,
            "members",
            "outsiders",
            "component != largest AS outside",
            f"leads AND (doc_id = centre OR {is_sampled}) AS pivot",
        )
    )


def _prefilter_listed_pairs(
    members: DataFrame, signatures: DataFrame, screen: SimilarityPrefilter
) -> DataFrame:
    """Prefilter by joining signatures to pairs, since a single-pivot bucket has fewer pairs than members."""
    pairs = _distinct_pairs(
        _join_pivots_to_members(*_assign_tiles(members), _TILE, screen.percent)
    )
    joined = pairs.join(signatures.alias("p"), F.expr("a = p.doc_id"))
    joined = joined.join(
        signatures.alias("m"), F.expr("b = m.doc_id AND p.is_parity = m.is_parity")
    )
    return _distinct_pairs(joined.filter(screen.passes("p", "m")))


def _prefilter_in_tiles(
    members: DataFrame, signatures: DataFrame, screen: SimilarityPrefilter
) -> DataFrame:
    """Prefilter multi-pivot buckets, attaching signatures to members first so the join itself prunes pairs."""
    join_keys = [*_TILE, "is_parity"]
    joined = members.join(broadcast_if_small(signatures), ["doc_id", "size"])
    pivots, candidates = (
        repartition_for_fanout(side, *join_keys) for side in _assign_tiles(joined)
    )
    return _distinct_pairs(
        _join_pivots_to_members(pivots, candidates, join_keys, screen.percent).filter(
            screen.passes("p", "m")
        )
    )


def _assign_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pivots and their candidates, each with tile join keys.

    Pivots in the largest component are paired with members outside it; other pivots with all members.
    Both candidate sets are salted into shards of bounded size (`share`), and each pivot is replicated
    to every shard of its candidate set.
    """
    n_shards = f"if(everyone, members, outsiders) DIV {_MEMBERS_PER_SHARE} + 1"
    candidates = members.selectExpr(
        "*", "explode(if(outside, array(true, false), array(true))) AS everyone"
    )
    candidates = candidates.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {n_shards}) AS share"
    )
    pivots = members.filter("pivot").selectExpr("*", "outside AS everyone")
    return (
        pivots.selectExpr("*", f"explode(sequence(0L, {n_shards} - 1)) AS share"),
        candidates,
    )


def _join_pivots_to_members(
    pivots: DataFrame, candidates: DataFrame, join_keys: list[str], percent: int
) -> DataFrame:
    """Join each pivot `p` to the members `m` of its tile that are in other components and can overlap enough."""
    joined = pivots.alias("p").join(candidates.alias("m"), join_keys)
    overlap_filter = (
        f"{100 + percent}L * least(p.room, m.room) >= {percent} * (p.size + m.size)"
    )
    return joined.filter(overlap_filter).filter(
        "p.component != m.component AND NOT (m.pivot AND m.doc_id < p.doc_id)"
    )


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    return joined.selectExpr("p.doc_id AS a", "m.doc_id AS b").distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    joined = pairs.join(sets.toDF("a", "first"), "a").join(
        sets.toDF("b", "second"), "b"
    )
    overlap = "size(array_intersect(first, second))"
    total_size = "(size(first) + size(second))"
    return joined.filter(
        f"{100 + percent}L * {overlap} >= {percent}L * {total_size}"
    ).select("a", "b")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("doc_id", "component")
