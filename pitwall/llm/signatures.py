"""1,024-bit signatures that prune most dissimilar pairs of sets without reading the sets.

Pages generated from the same template share most of their shingles, so neither LSH bands nor rare shingles
separate them. The Hamming distance between their signatures does, at a few instructions per pair.

- Small sets flip one bit per element. Shared elements cancel out, so the Hamming distance is at most the size
  of the symmetric difference, and there are no false negatives (Sandes et al., "Bitmap Filter", 2017).
- Large sets would saturate the bitmap. They use the lowest bit of each similarity sketch bin, where two sets
  differ with probability equal to half their Jaccard distance (Li and König, "b-Bit Minwise Hashing").

Sets near the size threshold get both, so two similar sets always have a signature type in common.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.shingles import HashLists, sizes_to_bounds
from pitwall.llm.similarity_sketch import sketch_sets

SIGNATURE_SCHEMA = "parity array<bigint>, sketch_bits array<bigint>"

_SIGNATURE_BITS = 1024
_SIGNATURE_WORDS = _SIGNATURE_BITS // 64
_SMALL_SET_THRESHOLD = 1000


@dataclass(frozen=True)
class SimilarityPrefilter:
    """Prefilter for pairs of sets with a Jaccard similarity of at least `percent` percent.

    Small sets have no false negatives. For large sets, the false negative rate is at most `miss_rate`.
    """

    percent: int
    miss_rate: float
    seed: int = 0

    def sign(self, sets: HashLists) -> list[pa.ListArray]:
        """Compute the `SIGNATURE_SCHEMA` columns. A signature type that doesn't apply to a set's size is empty."""
        small = self.percent * sets.sizes <= 100 * _SMALL_SET_THRESHOLD
        large = sets.sizes > _SMALL_SET_THRESHOLD
        signatures = (small, _parity_bitmaps(_select_sets(sets, small))), (
            large,
            _sketch_bits(_select_sets(sets, large), self.seed),
        )
        return [
            HashLists(words, sizes_to_bounds(_SIGNATURE_WORDS * mask)).to_arrow()
            for mask, words in signatures
        ]

    @property
    def most_sketch_bits(self) -> int:
        """The maximum Hamming distance allowed between two sketches.

        By the Chernoff bound, a pair at the similarity threshold exceeds it with probability below `miss_rate`.
        """
        expected = _SIGNATURE_BITS * (100 - self.percent) / 200
        if not expected:
            return 0
        for bits in range(int(expected) + 1, _SIGNATURE_BITS + 1):
            if bits - expected - bits * log(bits / expected) <= log(self.miss_rate):
                return bits - 1
        return _SIGNATURE_BITS

    def passes(self, left: str, right: str) -> str:
        """Build a SQL predicate that tests whether two `flatten_signatures` rows may be similar.

        `left` and `right` are table aliases. Both rows must have the same signature type.
        """
        hamming_distance = " + ".join(
            f"bit_count({left}.word{i} ^ {right}.word{i})"
            for i in range(_SIGNATURE_WORDS)
        )
        max_symmetric_diff = f"{100 - self.percent} * ({left}.size + {right}.size) DIV {100 + self.percent}"
        return f"{hamming_distance} <= if({left}.is_parity, {max_symmetric_diff}, {self.most_sketch_bits})"


def flatten_signatures(signatures_df: DataFrame) -> DataFrame:
    """Return one row per signature: `doc_id`, `size`, `is_parity` and, for efficient codegen, a column per word."""
    unpivoted_df = signatures_df.selectExpr(
        "doc_id",
        "size",
        "stack(2, true, parity, false, sketch_bits) AS (is_parity, words)",
    )
    word_exprs = (
        f"coalesce(get(words, {i}), 0) AS word{i}" for i in range(_SIGNATURE_WORDS)
    )
    return unpivoted_df.filter("size(words) > 0").selectExpr(
        "doc_id", "size", "is_parity", *word_exprs
    )


def _select_sets(sets: HashLists, mask: np.ndarray) -> HashLists:
    return HashLists(
        sets.values[np.repeat(mask, sets.sizes)], sizes_to_bounds(sets.sizes[mask])
    )


def _parity_bitmaps(sets: HashLists) -> np.ndarray:
    words = np.zeros(len(sets) * _SIGNATURE_WORDS, np.uint64)
    positions = sets.values % _SIGNATURE_BITS
    np.bitwise_xor.at(
        words,
        sets.owners * _SIGNATURE_WORDS + (positions // 64).view(np.int64),
        1 << positions % 64,
    )
    return words


def _sketch_bits(sets: HashLists, seed: int) -> np.ndarray:
    return np.packbits(sketch_sets(sets, _SIGNATURE_BITS, seed) % 2 == 1).view(
        np.uint64
    )
