"""Near-duplicate detection using MinHash LSH on fast similarity sketches, verified on full shingle sets.

1. Sketch every document in one pass. Documents with identical shingle sets are exact duplicates, and
   the lowest id represents them in later steps.
2. Assign documents whose sketches match in a band to the same bucket.
3. Common boilerplate or a large cluster of near-duplicates produces oversized buckets. Re-bucket
   their members by their rarest shingles (prefix filtering). This loses no similar pairs and
   separates documents that share only the boilerplate.
4. `linking` compares the members of each bucket until no more components merge: first by compact
   `signatures`, which distinguish pages built from the same template, and then by their full sets.

Shingles are 64-bit hashes, and are shuffled only for documents that share a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.linking import link_buckets
from pitwall.llm.shingles import HashLists, hash_shingles, hash_words, split_at_space
from pitwall.llm.signatures import SIGNATURE_SCHEMA, SimilarityPrefilter
from pitwall.llm.similarity_sketch import MAX_BINS, band_keys, sketch_sets
from pitwall.llm.tasks import map_texts
from pitwall.plans.joins import broadcast_if_small
from pitwall.sources.scratch import materialize


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `percent`.

    `miss_rate` bounds the probability that a pair exactly at the threshold shares no bucket; more similar
    pairs are missed far less often. The same bound applies to false negatives from the signature
    prefilter on long texts. Buckets with more than `crowd` members are considered oversized.
    """

    shingle_words: int = 5
    percent: int = 80
    band_bins: int = 5
    miss_rate: float = 1e-7
    crowd: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_rate between 0 and 1"
            )
        if min(self.shingle_words, self.band_bins) < 1:
            raise ValueError("shingles and bands must not be empty")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_bins
        for bands in range(1, MAX_BINS // self.band_bins + 1):
            if band_miss_rate**bands <= self.miss_rate:
                return bands
        raise ValueError(f"a likeness of {self.percent}% needs fewer band_bins")

    @property
    def screen(self) -> SimilarityPrefilter:
        return SimilarityPrefilter(self.percent, self.miss_rate, self.seed)

    def shingle_sets(self, texts: pa.Array) -> HashLists:
        return hash_shingles(
            hash_words(split_at_space(texts))[0], self.shingle_words
        ).distinct()


def group_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's doc_id, `n_shingles`, `component_id` (lowest id in its component), and `kept`.

    Text is split on ASCII whitespace and A-Z are lowercased. Text shorter than a shingle yields one
    shingle; null or blank text yields none and is never linked. Rows with a null id are kept and never
    linked. Rows that share an id form one document, which can be linked through any of their texts.
    The threshold is inclusive. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(texts, config))
    linkable = sketches.filter("doc_id IS NOT NULL AND size > 0")
    exact_duplicates = materialize(_find_identical_sets(linkable))
    representatives = linkable.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "digest"], "left_anti"
    )

    members = materialize(_find_shared_buckets(representatives, config.crowd))
    candidates = materialize(
        members.groupBy("doc_id").agg(F.bool_or("crowded").alias("crowded"))
    )
    sets = materialize(
        _extract_shingle_sets(
            texts.join(broadcast_if_small(candidates), "doc_id"), config
        )
    )
    small_buckets = members.filter("NOT crowded").selectExpr(
        "bucket", "doc_id", "size", "size AS room"
    )
    prefix_buckets = _build_prefix_buckets(sets.filter("crowded"), config.percent)
    known_edges = exact_duplicates.selectExpr("doc_id AS a", "original AS b")
    components = link_buckets(
        small_buckets.unionByName(prefix_buckets), sets, config.screen, known_edges
    )

    with_ids = sketches.filter("doc_id IS NOT NULL").join(components, "doc_id", "left")
    return with_ids.unionByName(
        sketches.filter("doc_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row for each group's lowest id and all rows with null ids."""
    grouped = group_near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    id_stats = grouped.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(id_stats.filter("NOT kept OR n_rows > 1"))

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated = rows.join(
        broadcast_if_small(duplicates.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduped = repeated.groupBy("doc_id").agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return unique.union(deduped).select("row.*")


def _compute_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each text's distinct shingle count, 128-bit shingle set digest, and LSH bucket keys."""
    bands = config.bands

    def sketch_batch(batch: pa.RecordBatch) -> list[Sequence]:
        sets = config.shingle_sets(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(sets[row].tobytes()) for row in range(len(sets))
        ]
        buckets = band_keys(
            sketch_sets(sets, bands * config.band_bins, config.seed), bands
        )
        return [batch["doc_id"], sets.sizes, digests, buckets.to_arrow()]

    schema = "doc_id bigint, size bigint, digest binary, buckets array<bigint>"
    return map_texts(texts, "text", sketch_batch, schema)


def _extract_shingle_sets(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list[Sequence]:
        sets = config.shingle_sets(batch["text"])
        return [
            batch["doc_id"],
            batch["crowded"],
            sets.sizes,
            sets.to_arrow(),
            *config.screen.sign(sets),
        ]

    schema = f"doc_id bigint, crowded boolean, size bigint, shingles array<bigint>, {SIGNATURE_SCHEMA}"
    return map_texts(texts, "text", shingle_batch, schema)


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return each exact duplicate's doc_id, digest, and `original` (the lowest id with the same set)."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    shared_digests = materialize(groups.filter("original < last").drop("last"))
    return (
        sketches.select("doc_id", "digest")
        .join(shared_digests, "digest")
        .filter("doc_id != original")
    )


def _find_shared_buckets(sketches: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the members of all multi-member buckets, flagging oversized buckets as `crowded`."""
    members = sketches.selectExpr("explode(buckets) AS bucket", "doc_id", "size")
    sizes = members.groupBy("bucket").count().filter("count > 1")
    shared = materialize(
        sizes.selectExpr("bucket", f"count > {max_bucket_size} AS crowded")
    )
    return members.join(broadcast_if_small(shared), "bucket")


def _build_prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Build buckets by prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).

    With shingles sorted rarest first, two documents can overlap only from their first common shingle
    onward; `room` is this upper bound. A document is indexed under each shingle whose bound meets the
    threshold. Shingles that occur in the same documents, such as those of one passage, sort together and
    form a single bucket. Bucket key collisions only add candidates.
    """
    versions = sets.withColumn("version", F.xxhash64("shingles"))
    exploded = versions.selectExpr(
        "doc_id", "version", "size", "explode(shingles) AS shingle"
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.expr("count(*) AS holders"),
        F.expr("try_sum(shiftright(xxhash64(doc_id, version), 24)) AS company"),
    )
    shared = materialize(shingle_stats.filter("holders > 1"))
    postings = exploded.join(broadcast_if_small(shared), "shingle")
    by_frequency = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("holders"), "company", "shingle"
    )
    ranked = postings.withColumn("room", F.dense_rank().over(by_frequency))
    return (
        ranked.filter(f"100L * room >= {percent} * size")
        .groupBy(
            "doc_id",
            "version",
            "size",
            F.xxhash64("holders", "company").alias("bucket"),
        )
        .agg(F.max("room").alias("room"))
        .select("bucket", "doc_id", "size", "room")
    )
