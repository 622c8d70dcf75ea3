"""A set of 64-bit digests stored as a table of cuckoo filters, one row per shard.

Digests are shuffled by shard to co-locate them with their filter. A filter uses about three bytes per
digest, and the stored keys are read only to rebuild a filter that has overflowed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.cuckoo import CuckooFilter, FilterOverflowError
from pitwall.llm.tasks import map_partitions, ship_library
from pitwall.plans.joins import union_by_name
from pitwall.sources.scratch import materialize

_FILTER_SCHEMA = "shard bigint, slots binary"
_BATCHES_PER_CHUNK = 100

# Called with the shard id, the shard's filter (if any) and the digests routed to it.
type _ShardWork = Callable[[int, CuckooFilter | None, np.ndarray], pa.Table]


@dataclass(frozen=True)
class DigestFilters:
    """Sharded cuckoo filters. Input DataFrames need a `digest` column. `keys_per_shard` bounds memory per task."""

    table: DataFrame
    n_shards: int
    keys_per_shard: int

    @classmethod
    def empty(cls, spark: SparkSession, keys_per_shard: int) -> DigestFilters:
        empty_table = (
            spark.range(0)
            .selectExpr("id AS shard", "CAST(NULL AS BINARY) AS slots")
            .limit(0)
        )
        return cls(empty_table, spark.sparkContext.defaultParallelism, keys_per_shard)

    def hits(self, digests: DataFrame) -> DataFrame:
        """Return digests that are already stored or duplicated in the input, plus a few false positives."""
        return materialize(self._per_shard(digests, _find_hits, "digest bigint"))

    def insert(self, new_digests: DataFrame, stored_keys: DataFrame) -> DigestFilters:
        """Insert digests not yet in the filters. `stored_keys` must contain all digests, including the new ones."""
        table = materialize(
            self._per_shard(new_digests, _insert_digests, _FILTER_SCHEMA)
        )
        overflowed = table.filter("slots IS NULL").select("shard")
        if overflowed.isEmpty():
            return replace(self, table=table)
        rebuild_keys = self._sharded(stored_keys).join(overflowed, "shard", "left_semi")
        return replace(
            self,
            table=table.filter("slots IS NOT NULL").union(
                self._built_from(rebuild_keys).table
            ),
        )

    def delete(self, held: DataFrame) -> DigestFilters:
        return replace(
            self,
            table=materialize(self._per_shard(held, _delete_digests, _FILTER_SCHEMA)),
        )

    def with_room_for(self, n_keys: int, stored_keys: DataFrame) -> DigestFilters:
        """Rebuild the filters with more shards if `n_keys` exceeds the current capacity."""
        if n_keys <= self.n_shards * self.keys_per_shard:
            return self
        return replace(
            self, n_shards=2 * math.ceil(n_keys / self.keys_per_shard)
        )._built_from(stored_keys)

    def _built_from(self, keys: DataFrame) -> DigestFilters:
        empty_filters = replace(self, table=self.table.limit(0))
        return replace(
            self,
            table=materialize(
                empty_filters._per_shard(keys, _insert_digests, _FILTER_SCHEMA)
            ),
        )

    def _sharded(self, digests: DataFrame) -> DataFrame:
        return digests.select(
            "digest", F.pmod("digest", F.lit(self.n_shards)).alias("shard")
        )

    def _per_shard(
        self, digests: DataFrame, shard_fn: _ShardWork, schema: str
    ) -> DataFrame:
        def process_shard(rows: pa.Table) -> pa.Table:
            serialized = rows["slots"].drop_null().to_pylist()
            shard_filter = (
                CuckooFilter.from_bytes(serialized[0]) if serialized else None
            )
            return shard_fn(
                rows["shard"][0].as_py(),
                shard_filter,
                np.sort(rows["digest"].drop_null().to_numpy()),
            )

        ship_library(digests.sparkSession)
        sharded_digests = self._sharded(
            map_partitions(digests.select("digest"), _cap_duplicates, "digest bigint")
        )
        return (
            union_by_name([self.table, sharded_digests])
            .groupBy("shard")
            .applyInArrow(process_shard, schema)
        )


def _cap_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Keep at most two copies of each digest per chunk to avoid shard skew. Two are enough to register a hit."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        chunk_digests = np.concatenate([batch["digest"].to_numpy() for batch in chunk])
        digests, counts = np.unique(chunk_digests, return_counts=True)
        yield [np.repeat(digests, np.minimum(counts, 2))]


def _find_hits(_: int, held: CuckooFilter | None, digests: np.ndarray) -> pa.Table:
    _, hits = CuckooFilter.fill_new(
        len(digests), lambda batch_filter: batch_filter.offer(digests)
    )
    if held is not None:
        hits |= held.contains(digests)
    return pa.table({"digest": np.unique(digests[hits])})


def _insert_digests(
    shard: int, held: CuckooFilter | None, digests: np.ndarray
) -> pa.Table:
    """Insert digests into a shard's filter and return its row, with null `slots` on overflow."""
    if held is None:
        return _build_filter_row(
            shard, CuckooFilter.holding(np.unique(digests)).to_bytes()
        )
    try:
        held.insert(np.unique(digests))
    except FilterOverflowError:
        return _build_filter_row(shard, None)
    return _build_filter_row(shard, held.to_bytes())


def _delete_digests(shard: int, held: CuckooFilter, digests: np.ndarray) -> pa.Table:
    held.delete(np.unique(digests))
    return _build_filter_row(shard, held.to_bytes())


def _build_filter_row(shard: int, slots: bytes | None) -> pa.Table:
    return pa.table({"shard": [shard], "slots": pa.array([slots], pa.binary())})
