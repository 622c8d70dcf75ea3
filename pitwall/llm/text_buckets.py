"""Text storage for a deduplication index, bucketed by digest so matches can be verified against the full text.

Texts are by far the largest part of an index, so saving appends only the new ones. Deletes are recorded as
tombstones by ID and applied to the few texts that a lookup returns. Each delete starts a new *generation* and
affects only texts from earlier generations, so an ID can be reinserted with different text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.joins import prefilter_by_keys, union_by_name
from pitwall.sources.store import Store, Write

# Saved texts are partitioned by the top six bits of the digest and sorted by digest.
_BUCKET_SQL = "CAST(shiftrightunsigned(digest, 58) AS INT) AS bucket"
_TEXTS = "content"
_DELETIONS = "deletions"
_GENERATION = "generation"


@dataclass(frozen=True)
class TextBuckets:
    """Texts with their `doc_id` and `digest`, split into committed (`saved`) and pending (`added`) rows.

    `deletions` holds the tombstones: each deleted `doc_id` and the `last_generation` it applies to. `origin`
    is the URI and commit version of the store that the saved texts are read from.
    """

    saved: DataFrame
    added: DataFrame
    deletions: DataFrame
    generation: int = 0
    origin: tuple[str, int] | None = None

    @classmethod
    def empty(cls, template_df: DataFrame) -> TextBuckets:
        empty_df = _to_bucketed_rows(template_df, 0).limit(0)
        return cls(empty_df, empty_df, _to_tombstones(empty_df, 0))

    @classmethod
    def load(cls, store: Store) -> TextBuckets:
        saved_df = store[_TEXTS]
        origin = (store.uri, store.version)
        return cls(
            saved_df,
            saved_df.limit(0),
            store[_DELETIONS],
            store.state[_GENERATION],
            origin,
        )

    def add(self, texts_df: DataFrame) -> TextBuckets:
        return replace(
            self,
            added=union_by_name(
                [self.added, _to_bucketed_rows(texts_df, self.generation)]
            ),
        )

    def delete(self, ids_df: DataFrame) -> TextBuckets:
        tombstones_df = union_by_name(
            [self.deletions, _to_tombstones(ids_df, self.generation)]
        )
        return replace(self, deletions=tombstones_df, generation=self.generation + 1)

    def near(self, digests_df: DataFrame) -> DataFrame:
        """Look up live texts by digest, scanning only the matching buckets. May return a few false positives."""
        buckets = [
            bucket
            for (bucket,) in digests_df.selectExpr(_BUCKET_SQL).distinct().collect()
        ]
        texts_df = union_by_name([self.saved, self.added]).filter(
            F.col("bucket").isin(buckets)
        )
        return self._live(prefilter_by_keys(texts_df, digests_df, ["digest"]))

    def writes(
        self, store: Store, purge: bool
    ) -> tuple[dict[str, Write], dict[str, int]]:
        """Return the table writes and state to commit.

        All live texts are rewritten if `purge` is set, or if `store` differs from `origin` and may lack some.
        """
        overwrite = purge or self.origin != (store.uri, store.version)
        texts_df = (
            self._live(union_by_name([self.saved, self.added]))
            if overwrite
            else self.added
        )
        writes = {
            _TEXTS: Write(
                texts_df, replaces=overwrite, partition_by="bucket", sort_by=["digest"]
            ),
            _DELETIONS: Write(
                self.deletions.limit(0) if overwrite else self.deletions, replaces=True
            ),
        }
        return writes, {_GENERATION: self.generation}

    def _live(self, texts_df: DataFrame) -> DataFrame:
        tombstones_df = self.deletions.withColumnRenamed("doc_id", "deleted_id")
        is_deleted = F.expr("doc_id = deleted_id AND generation <= last_generation")
        return texts_df.join(tombstones_df, is_deleted, "left_anti")


def _to_bucketed_rows(texts_df: DataFrame, generation: int) -> DataFrame:
    return texts_df.selectExpr(
        "doc_id", "text", "digest", f"{generation} AS generation", _BUCKET_SQL
    )


def _to_tombstones(ids_df: DataFrame, generation: int) -> DataFrame:
    return ids_df.selectExpr("doc_id", f"{generation} AS last_generation")
