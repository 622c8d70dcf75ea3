"""Size-partitioned MinHash containment search for short items in long documents.

MinHash estimates Jaccard similarity, which is low between a short item and a long document containing it.
Following Zhu et al., "LSH Ensemble" (2016), sets are therefore partitioned by size, so that within a
partition a containment threshold maps to a Jaccard threshold. Partition boundaries are powers of two,
and each partition is searched using document windows the size of its largest item. Each partition uses
enough single-row bands to keep the false negative rate below `miss_rate`, regardless of document length
or how the item is scattered across it. Every candidate is then verified exactly against the full document.

Items with fewer words than a shingle are partitioned separately, using their word count as the shingle width.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.shingles import HashLists, split_unicode_words, concat_ranges, mix64

LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, containment double"

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. An item has leaked if a document contains at least `threshold` of its distinct shingles.

    Items with fewer than `min_words` words are ignored. `index_bytes` limits the size of the broadcast index.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 1
    miss_rate: float = 1e-6
    index_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and shingles not be empty"
            )

    def width(self, item: bytes) -> int:
        """Return the words per shingle for an item from `normalize_for_search`, or 0 if it is ignored."""
        n_words = len(item.split())
        return min(n_words, self.shingle_words) if n_words >= self.min_words else 0

    def bands(self, n_shingles: int, n_sampled: int, window: int) -> int:
        """Return the number of bands needed for an item whose signature covers `n_sampled` of its `n_shingles`.

        A band matches when a shared shingle has the minimum hash in both the signature and its window.
        """
        if window == 1:
            return 1
        collision_prob = (n_sampled - (1 - self.threshold) * n_shingles) / (
            n_sampled + window
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def normalize_for_search(texts: pa.Array) -> list[bytes]:
    """Apply `split_unicode_words`, treating each character of an unspaced script as a separate word."""
    return split_unicode_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )


def window_size(n_shingles: np.ndarray) -> np.ndarray:
    return 2 ** np.ceil(np.log2(n_shingles)).astype(int)


def permute(shingles: np.ndarray, band: int) -> np.ndarray:
    """Permute 32- or 64-bit shingle hashes using a band-specific odd multiplier."""
    return shingles * (mix64(np.array([band], np.uint64)) | np.uint64(1)).astype(
        shingles.dtype
    )


def window_minima(
    shingles: HashLists, bands_by_window: Mapping[int, int]
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each window size and band, yield the minimum hash and the text index of every window."""
    text_indices, starts = {}, {}
    for window in bands_by_window:
        n_windows = -(-shingles.sizes // window)
        text_indices[window] = np.repeat(np.arange(len(shingles)), n_windows)
        starts[window] = shingles.bounds[text_indices[window]] + window * concat_ranges(
            n_windows
        )
    for band in range(max(bands_by_window.values())):
        permuted = permute(shingles.values, band)
        for window, n_bands in bands_by_window.items():
            if band < n_bands:
                yield window, band, np.minimum.reduceat(
                    permuted, starts[window]
                ), text_indices[window]
