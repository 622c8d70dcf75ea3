"""Detect benchmark items in documents using size-partitioned MinHash search with exact verification.

See `containment` for the algorithm. A benchmark within the size limit is indexed in memory and broadcast,
so the corpus is read once and never shuffled. Larger benchmarks use the join in `band_join`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.band_join import join_leaks
from pitwall.llm.containment import (
    LEAK_SCHEMA,
    LeakSearchConfig,
    permute,
    normalize_for_search,
    window_minima,
    window_size,
)
from pitwall.llm.shingles import (
    HashLists,
    sizes_to_bounds,
    concat_ranges,
    hash_shingles,
    hash_words,
    spelled_shingles,
)
from pitwall.llm.tasks import rows_to_columns, map_texts
from pitwall.plans.joins import broadcast_if_small, union_by_name
from pitwall.sources.scratch import materialize

# Index overhead per item (signature, id and bookkeeping), excluding its text.
_BYTES_PER_ITEM = 2048
_PREFILTER_SLOTS_PER_ITEM = 16


class _BandIndex:
    """Lookup index of the MinHash values of a partition's items under one permutation."""

    def __init__(self, least: np.ndarray, items: np.ndarray):
        order = np.argsort(least)
        self._least = least[order]
        self._items = items[order]
        self._sieve = np.zeros(
            2 ** max(14, (_PREFILTER_SLOTS_PER_ITEM * len(items)).bit_length()), bool
        )
        self._sieve[least & (len(self._sieve) - 1)] = True

    def collisions(
        self, least: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the text index and matching items for each MinHash value found in the index."""
        positions = np.flatnonzero(self._sieve.take(least & (len(self._sieve) - 1)))
        starts, stops = (
            np.searchsorted(self._least, least[positions], side)
            for side in ("left", "right")
        )
        for hit in np.flatnonzero(starts < stops).tolist():
            yield int(text_indices[positions[hit]]), self._items[
                starts[hit] : stops[hit]
            ]


class _EnsembleIndex:
    """LSH Ensemble index for items with the same shingle width, with bands partitioned by window size."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, bytes]],
        width: int,
        search: LeakSearchConfig,
    ):
        self._search, self._width = search, width
        self._ids, self._texts = zip(*items)
        shingle_sets = self._sets = hash_shingles(
            hash_words(self._texts)[0], width
        ).distinct()
        windows = window_size(shingle_sets.sizes)
        hashes = shingle_sets.values.astype(np.uint32)
        min_sizes = {
            int(window): shingle_sets.sizes[windows == window].min()
            for window in np.unique(windows)
        }
        self._n_bands = {
            window: search.bands(size, size, window)
            for window, size in min_sizes.items()
        }
        self._bands: dict[tuple[int, int], _BandIndex] = {}
        for band in range(max(self._n_bands.values())):
            min_hashes = np.minimum.reduceat(
                permute(hashes, band), shingle_sets.bounds[:-1]
            )
            for window in (
                window for window, n_bands in self._n_bands.items() if band < n_bands
            ):
                self._bands[window, band] = _BandIndex(
                    min_hashes[windows == window], np.flatnonzero(windows == window)
                )

    def _candidates(self, shingles: HashLists) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the text index and candidate items for each text with a collision in any window and band."""
        hashes32 = HashLists(shingles.values.astype(np.uint32), shingles.bounds)
        matches_by_row = defaultdict(list)
        for window, band, min_hashes, text_indices in window_minima(
            hashes32, self._n_bands
        ):
            for row, items in self._bands[window, band].collisions(
                min_hashes, text_indices
            ):
                matches_by_row[row].append(items)
        for row, matches in matches_by_row.items():
            is_candidate = np.zeros(len(self._ids), bool)
            for items in matches:
                is_candidate[items] = True
            yield row, np.flatnonzero(is_candidate)

    def _contained_by_hashes(
        self, items: np.ndarray, doc_hashes: np.ndarray
    ) -> np.ndarray:
        """Prefilter by hash containment to drop, in bulk, the many items that share only a common phrase with a text."""
        sizes = self._sets.bounds[items + 1] - self._sets.bounds[items]
        item_hashes = self._sets.values[
            np.repeat(self._sets.bounds[items], sizes) + concat_ranges(sizes)
        ]
        n_shared = HashLists(item_hashes, sizes_to_bounds(sizes)).count(
            np.isin(item_hashes, doc_hashes)
        )
        return items[n_shared / sizes >= self._search.threshold]

    def leaks(
        self, texts: Sequence[bytes], word_hashes: HashLists
    ) -> Iterator[tuple[int, int | None, float]]:
        """Yield (text index, item id, containment) for every item found in a text."""
        shingles = hash_shingles(word_hashes, self._width)
        for row, candidates in self._candidates(shingles):
            hash_matches = self._contained_by_hashes(candidates, shingles[row]).tolist()
            doc_shingles = (
                spelled_shingles(texts[row], self._width) if hash_matches else set()
            )
            for item in hash_matches:
                item_shingles = spelled_shingles(self._texts[item], self._width)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self._search.threshold:
                    yield row, self._ids[item], containment


def _find_leaks_by_broadcast(
    docs: DataFrame, items: pa.Table, search: LeakSearchConfig
) -> DataFrame:
    items_by_width = defaultdict(list)
    for item_id, text in zip(
        items["item_id"].to_pylist(),
        normalize_for_search(items["text"].combine_chunks()),
    ):
        if width := search.width(text):
            items_by_width[width].append((item_id, text))
    indexes = [
        _EnsembleIndex(group, width, search) for width, group in items_by_width.items()
    ]
    indexes_bc = docs.sparkSession.sparkContext.broadcast(indexes)

    def find_batch_leaks(batch: pa.RecordBatch) -> list[Sequence]:
        texts = normalize_for_search(batch["text"])
        word_hashes = hash_words(texts)[0]
        rows, *leak_cols = rows_to_columns(
            [
                leak
                for index in indexes_bc.value
                for leak in index.leaks(texts, word_hashes)
            ],
            3,
        )
        return [
            *batch.select(["doc_id", "text_hash"])
            .take(pa.array(rows, pa.int64()))
            .columns,
            *leak_cols,
        ]

    result = materialize(map_texts(docs, "text", find_batch_leaks, LEAK_SCHEMA))
    indexes_bc.destroy()
    return result


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and contained item, with doc_id, text_hash, item_id and `containment`.

    Matching ignores case, punctuation and spacing, and treats each character of an unspaced script as a word.
    Items shorter than a shingle must appear in full. Null texts and texts without words never match. Null ids
    are valid, and `text_hash` distinguishes texts with the same id. Duplicate rows count once. Texts are never
    truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    text = F.make_valid_utf8("text").alias("text")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), text
    )
    items = benchmark.select(F.col("item_id").cast("bigint"), text).filter(
        "text IS NOT NULL"
    )
    (index_bytes,) = items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()
    if (index_bytes or 0) <= search.index_bytes:
        return _find_leaks_by_broadcast(texts, items.toArrow(), search).distinct()
    return join_leaks(texts, items, search).distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per doc_id with a `contaminated` flag, the matched item count and the maximum `containment`."""
    docs_and_leaks = union_by_name(
        [docs.select("doc_id"), find_leaks(docs, benchmark, search)]
    )
    return docs_and_leaks.groupBy("doc_id").agg(
        (F.count("containment") > 0).alias("contaminated"),
        F.count("containment").alias("n_items"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` whose text contains a benchmark item, leaving the rest unchanged."""
    leaks = find_leaks(docs, benchmark, search)
    leaked_keys = materialize(
        leaks.select(F.struct("doc_id", "text_hash").alias("leaked")).distinct()
    )
    join_key = F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )
    return docs.join(
        broadcast_if_small(leaked_keys), join_key == leaked_keys["leaked"], "left_anti"
    )
