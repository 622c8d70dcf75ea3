"""Join-based implementation of the `containment` search, for benchmarks too large to broadcast.

The items' LSH bands are stored in a table. The first pass hashes the corpus windows, prefilters them with a
size-bounded Bloom filter, and joins the remainder to that table. The second pass fetches the candidates' texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.containment import (
    LEAK_SCHEMA,
    LeakSearchConfig,
    permute,
    normalize_for_search,
    window_minima,
    window_size,
)
from pitwall.llm.shingles import hash_shingles, hash_words, mix64, spelled_shingles
from pitwall.llm.tasks import rows_to_columns, map_partitions, map_texts, slice_texts
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import prefilter_by_keys, union_by_name
from pitwall.sources.scratch import materialize

_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]
# Shingles in more than `_STOCK_ITEMS` items are boilerplate and are excluded from signatures; otherwise every
# document containing one would join to every such item. Exclusions are capped so that a signature retains
# a quarter of the shingles that a leak must share with the item.
_STOCK_ITEMS, _MOST_LEFT_OUT = 8, 0.75
_BIT_SHIFTS = (46, 52, 58)


def join_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Find leaks of `items` (item_id, text) in `docs` (doc_id, text_hash, text). May return duplicates."""
    items = materialize(
        items.distinct().withColumn("item_no", F.monotonically_increasing_id())
    )
    signatures = materialize(_compute_signatures(items, search))
    n_bands = defaultdict(dict)
    for width, window, count in (
        signatures.groupBy("width", "window").agg(F.max(F.size("keys"))).collect()
    ):
        n_bands[width][window] = count
    bands = signatures.select("item_no", F.explode("keys").alias("key"))
    hits = _probe_bloom_filter(
        docs, dict(n_bands), _build_bloom_filter(bands, search.index_bytes // 16)
    )

    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast all bands.
    candidates = materialize(
        hits.join(bands.hint("merge"), "key")
        .select(*_DOC_KEY_COLUMNS, "item_no")
        .distinct()
    )
    candidate_items = skew_join(
        candidates, items, ["item_no"], "inner", identity=_DOC_KEY_COLUMNS
    )
    docs_and_items = union_by_name(
        [prefilter_by_keys(docs, candidates, _DOC_KEY_COLUMNS), candidate_items]
    )
    sorted_rows = docs_and_items.repartition(*_DOC_KEY_COLUMNS).sortWithinPartitions(
        *_DOC_KEY_COLUMNS, "item_no"
    )
    return materialize(
        map_partitions(
            sorted_rows, partial(_verify_candidates, search=search), LEAK_SCHEMA
        )
    )


def _compute_signatures(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Compute each item's shingle `width`, `window` size and MinHash band `keys`."""

    def shingle_batch(batch: pa.RecordBatch) -> list[Sequence]:
        texts = normalize_for_search(batch["text"])
        widths = [search.width(text) for text in texts]
        shingle_sets = [
            np.unique(hash_shingles(hash_words([t])[0], w).values) if w else []
            for t, w in zip(texts, widths)
        ]
        return [
            batch["item_no"],
            widths,
            [np.asarray(hashes, np.uint64).view(np.int64) for hashes in shingle_sets],
        ]

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Sequence]]:
        get_multipliers = cache(
            lambda n_bands: np.concatenate(
                [permute(np.ones(1, np.uint64), b) for b in range(n_bands)]
            )
        )
        for batch in batches:
            windows, keys = [], []
            for width, n_common, shingles in zip(
                *(batch[name] for name in ("width", "n_stock", "shingles"))
            ):
                size = len(shingles)
                window = int(window_size(len(shingles)))
                n_retained = size - min(
                    n_common.as_py(), int(_MOST_LEFT_OUT * search.threshold * size)
                )
                n_bands, rarest = (
                    search.bands(size, n_retained, window),
                    shingles.values.to_numpy()[:n_retained],
                )
                min_hashes = np.multiply.outer(
                    get_multipliers(n_bands), rarest.view(np.uint64)
                ).min(axis=1)
                windows.append(window)
                keys.append(
                    _compute_band_keys(
                        min_hashes, width.as_py(), window, np.arange(n_bands)
                    )
                )
            yield [batch["item_no"], batch["width"], windows, keys]

    item_shingles = materialize(
        map_texts(
            items,
            "text",
            shingle_batch,
            "item_no bigint, width int, shingles array<bigint>",
        )
    )
    exploded = item_shingles.select(
        "item_no", "width", F.explode("shingles").alias("shingle")
    )
    common_shingles = materialize(
        exploded.groupBy("shingle").count().filter(F.col("count") > _STOCK_ITEMS)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    ranked = skew_join(
        exploded, common_shingles, ["shingle"], identity=["item_no"]
    ).groupBy("item_no", "width")
    ranked = ranked.agg(F.count("count").alias("n_stock"), rarest_first)
    return map_partitions(
        ranked,
        minhash_batches,
        "item_no bigint, width int, window int, keys array<bigint>",
    )


def _compute_band_keys(
    min_hashes: np.ndarray, width: int, window: int, band: int | np.ndarray
) -> np.ndarray:
    """Convert MinHash values to join keys, salted by shingle width, window size and band."""
    salt = np.atleast_1d((window << 32) + (width << 16) + band).astype(np.uint64)
    return mix64(min_hashes ^ mix64(salt)).view(np.int64)


def _build_bloom_filter(bands: DataFrame, n_words: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit words with three bits per key. More keys only add false positives."""
    words = np.zeros(max(n_words, 1), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_words = (
        bands.groupBy(F.pmod("key", F.lit(len(words))))
        .agg(F.expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words


def _probe_bloom_filter(
    docs: DataFrame, n_bands: dict[int, dict[int, int]], bloom_filter: np.ndarray
) -> DataFrame:
    """Hash each document's windows and return a row for each band `key` that passes the Bloom filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def hash_windows(batch: pa.RecordBatch) -> list[Sequence]:
        word_hashes = hash_words(normalize_for_search(batch["text"]))[0]
        matches = [np.zeros((0, 2), np.int64)]
        for width, windows in n_bands.items():
            for window, band, min_hashes, doc_indices in window_minima(
                hash_shingles(word_hashes, width), windows
            ):
                keys = _compute_band_keys(min_hashes, width, window, band)
                masks = np.bitwise_or.reduce(
                    [1 << (keys >> shift & 63) for shift in _BIT_SHIFTS]
                )
                is_hit = (
                    broadcast_filter.value[keys % len(broadcast_filter.value)] & masks
                    == masks
                )
                matches.append(np.column_stack([doc_indices[is_hit], keys[is_hit]]))
        row_indices, keys = np.unique(np.concatenate(matches), axis=0).T.copy()
        return [*batch.select(_DOC_KEY_COLUMNS).take(row_indices).columns, keys]

    hits = materialize(
        map_texts(
            docs, "text", hash_windows, "doc_id bigint, text_hash bigint, key bigint"
        )
    )
    broadcast_filter.destroy()
    return hits


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], search: LeakSearchConfig
) -> Iterator[list[Sequence]]:
    """Verify candidates by exact shingle containment. Each document row must precede its candidate items."""
    get_doc_shingles = None
    for batch in (
        input_batch[part]
        for input_batch in batches
        for part in slice_texts(input_batch["text"])
    ):
        leaks = []
        for row, text in zip(
            batch.drop_columns("text").to_pylist(), normalize_for_search(batch["text"])
        ):
            if row["item_no"] is None:
                get_doc_shingles = cache(partial(spelled_shingles, text))
                continue
            item_shingles = spelled_shingles(text, width := search.width(text))
            if (
                containment := len(item_shingles & get_doc_shingles(width))
                / len(item_shingles)
            ) >= search.threshold:
                leaks.append(
                    (row["doc_id"], row["text_hash"], row["item_id"], containment)
                )
        yield rows_to_columns(leaks, 4)
