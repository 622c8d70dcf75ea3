"""Incremental exact deduplication of a corpus, without shuffling the text of unique documents.

Cuckoo filters store a short digest of every indexed text. A document whose digest misses the filters
is unique. Hits are only candidates: their texts are bucketed by digest and compared in full, so
neither a false positive nor a hash collision can be reported as a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.digest_filters import DigestFilters
from pitwall.llm.expressions import null_to_empty
from pitwall.llm.text_buckets import TextBuckets
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import prefilter_by_keys, union_by_name
from pitwall.sources.scratch import materialize, materialize_all
from pitwall.sources.store import Store, Write

_TEXT_KEY_COLUMNS = ["digest", "text_sha256"]


@dataclass(frozen=True)
class ExactDedupConfig:
    """Texts are duplicates if equal after `normalize`. `digest` is a 64-bit hash and only affects performance."""

    normalize: Callable[[Column], Column] = lambda text: text
    digest: Callable[[Column], Column] = F.xxhash64


@dataclass(frozen=True)
class DuplicateIndex:
    """An immutable index of the documents in a corpus. `insert` and `delete` return a new index.

    Documents have `doc_id` and `text`; other columns are ignored. Texts are compared in full, with null
    treated as empty. Among duplicates, the largest id is kept. A null id sorts lowest, and a repeated row
    counts as a duplicate with the same `kept` status as the row it repeats.

    `keys` holds each document's `doc_id`, `digest` and `text_sha256`, `content` its text, and `copies`
    the `keep_id` and `group_size` of each text that occurs more than once. Until the index is saved,
    `content` reads from the inserted DataFrames, so their data must not change.
    """

    sameness: ExactDedupConfig
    filters: DigestFilters
    keys: DataFrame
    content: TextBuckets
    copies: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        config: ExactDedupConfig = ExactDedupConfig(),
        keys_per_shard: int = 1_000_000,
    ) -> DuplicateIndex:
        content = _content(
            spark.range(0).selectExpr("id AS doc_id", "'' AS text").limit(0), config
        )
        filters = DigestFilters.empty(spark, keys_per_shard)
        return cls(
            config,
            filters,
            _keys(content),
            TextBuckets.empty(content),
            _group_by_text(content),
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        config: ExactDedupConfig = ExactDedupConfig(),
    ) -> DuplicateIndex:
        """Load the latest index saved at `path`. `config` must match the one it was built with."""
        store = Store(spark, path)
        filters = DigestFilters(
            store["filters"], store.state["n_shards"], store.state["keys_per_shard"]
        )
        return cls(
            config, filters, store["keys"], TextBuckets.load(store), store["copies"]
        )

    def save(self, path: str, purge: bool = False) -> DuplicateIndex:
        """Write the index in a single commit and return it reloaded from `path`.

        If `path` still holds the index this one was derived from, only the new texts and the narrow tables
        are written. `purge` rewrites all remaining texts, so that the store no longer references files
        containing deleted ones.
        """
        store = Store(self.keys.sparkSession, path)
        writes, state = self.content.writes(store, purge)
        narrow_tables = {
            "filters": self.filters.table,
            "keys": self.keys,
            "copies": self.copies,
        }
        writes |= {name: Write(df, replaces=True) for name, df in narrow_tables.items()}
        state |= {
            "n_shards": self.filters.n_shards,
            "keys_per_shard": self.filters.keys_per_shard,
        }
        store.commit(writes, state)
        return DuplicateIndex.load(store.spark, path, self.sameness)

    def insert(self, docs: DataFrame) -> DuplicateIndex:
        """Add documents, which may duplicate each other or documents already in the index."""
        texts = _content(docs, self.sameness)
        incoming_keys = materialize(_keys(texts))
        keys = union_by_name([self.keys, incoming_keys])
        content = self.content.add(texts)
        filters = self.filters.with_room_for(keys.count(), self.keys)
        hits = filters.hits(incoming_keys)
        # A false positive is a new digest. It needs its own fingerprint in case the one it matched is deleted.
        existing_digests = materialize(
            _find_matching_digests(self.keys, hits).withColumn("is_held", F.lit(True))
        )
        new_keys = skew_join(
            incoming_keys, existing_digests, ["digest"], identity=["doc_id"]
        ).filter("is_held IS NULL")
        updated_index = replace(
            self, filters=filters.insert(new_keys, keys), keys=keys, content=content
        )
        return updated_index._verified(hits)

    def delete(self, docs: DataFrame) -> DuplicateIndex:
        """Remove documents by `doc_id`. If a kept document is removed, its next duplicate is kept instead."""
        ids = materialize(docs.select("doc_id").distinct())
        affected_digests, keys = materialize_all(
            self.keys.join(ids, "doc_id", "left_semi").select("digest").distinct(),
            self.keys.join(ids, "doc_id", "left_anti"),
        )
        orphaned = affected_digests.join(
            _find_matching_digests(keys, affected_digests), "digest", "left_anti"
        )
        content = self.content.delete(ids)
        return replace(
            self, filters=self.filters.delete(orphaned), keys=keys, content=content
        )._verified(affected_digests)

    def groups(self) -> DataFrame:
        """Return each indexed document with `keep_id` (the id kept for its text), `group_size` and `kept`."""
        return skew_join(
            self.keys, self.copies, _TEXT_KEY_COLUMNS, identity=["doc_id"]
        ).selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "doc_id <=> coalesce(keep_id, doc_id) AS kept",
            "text_sha256",
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate already indexed documents, preserving all columns. Repeated rows collapse to one."""
        text = self.sameness.normalize(null_to_empty("text"))
        hashed = docs.select(
            F.struct("*").alias("doc"), "doc_id", F.sha2(text, 256).alias("text_sha256")
        )
        joined = skew_join(
            hashed, self.copies.drop("digest"), ["text_sha256"], identity=["doc_id"]
        )
        canonical_docs = joined.filter(
            "group_size > 1 AND doc_id <=> keep_id"
        ).dropDuplicates(["text_sha256"])
        return joined.filter("group_size IS NULL").union(canonical_docs).select("doc.*")

    def _verified(self, candidates: DataFrame) -> DuplicateIndex:
        """Recompute `copies` for the candidate digests by comparing their full texts."""
        groups = _group_by_text(self.content.near(candidates))
        duplicate_groups = groups.filter("group_size > 1").join(
            candidates, "digest", "left_semi"
        )
        unchanged_groups = self.copies.join(candidates, "digest", "left_anti")
        return replace(
            self,
            copies=materialize(union_by_name([unchanged_groups, duplicate_groups])),
        )


def group_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return `DuplicateIndex.groups` for `docs` alone: one row per document, or no rows for empty input."""
    return DuplicateIndex.empty(docs.sparkSession, config).insert(docs).groups()


def drop_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Keep the row with the largest id for each distinct text, preserving all columns."""
    return (
        DuplicateIndex.empty(docs.sparkSession, config).insert(docs).drop_copies(docs)
    )


def _content(docs: DataFrame, config: ExactDedupConfig) -> DataFrame:
    texts = docs.select("doc_id", config.normalize(null_to_empty("text")).alias("text"))
    return texts.withColumn("digest", config.digest(F.col("text")).cast("bigint"))


def _keys(content: DataFrame) -> DataFrame:
    return content.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"))


def _group_by_text(content: DataFrame) -> DataFrame:
    """Group identical texts. With map-side aggregation, even a huge group shuffles only one row per task."""
    groups = content.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("n")
    )
    return groups.selectExpr(
        "digest", "sha2(text, 256) AS text_sha256", "keep_id", "n AS group_size"
    )


def _find_matching_digests(keys: DataFrame, digests: DataFrame) -> DataFrame:
    candidates = prefilter_by_keys(keys.select("digest"), digests, ["digest"])
    return candidates.distinct().join(digests, "digest", "left_semi")
