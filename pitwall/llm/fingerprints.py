"""Document fingerprints: bottom-k sketches of word shingles, using built-in Spark functions.

A sketch is the sorted array of the `k` smallest distinct hashes of a text's shingles (Broder, "On
the Resemblance and Containment of Documents", 1997). These form a uniform sample of the shingles
that is independent of how the text is chunked, so merging chunk sketches gives exactly the sketch
of the full text. Estimates are exact below `k` shingles; above that, the error is about `1 / sqrt(k)`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.expressions import WORD, let, matches, null_to_empty

_HEX_DIGITS = 15
_HASH_SPACE = 16**_HEX_DIGITS
_MERGE_SALTS = 1024


@dataclass(frozen=True)
class BottomK:
    """Column functions for sketches of `k` shingle hashes, with `shingle_words` lowercased words per shingle.

    Long texts are processed in chunks of `part_shingles` shingles to bound the size of the arrays being sorted.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 1024

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1 or self.part_shingles < 1:
            raise ValueError(
                "k must be at least 2, and shingles and parts must not be empty"
            )

    def sketch(self, text: Column | str) -> Column:
        """Sketch a text. Text shorter than a shingle counts as one; null or blank text gives an empty sketch."""

        def sketch_words(word_hashes: Column) -> Column:
            last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))

            def hash_shingle(start: Column) -> Column:
                shingle = [
                    F.get(word_hashes, start + offset)
                    for offset in range(self.shingle_words)
                ]
                return F.shiftrightunsigned(F.xxhash64(*shingle), 64 - 4 * _HEX_DIGITS)

            def merge_chunk(acc: Column, start: Column) -> Column:
                chunk = F.transform(
                    F.sequence(
                        start, F.least(start + self.part_shingles - 1, last_start)
                    ),
                    hash_shingle,
                )
                return self.merge(
                    acc, F.filter(chunk, lambda value: value < self._reach(acc))
                )

            starts = F.sequence(F.lit(0), last_start, F.lit(self.part_shingles))
            return F.when(
                F.size(word_hashes) > 0,
                F.aggregate(starts, _empty_sketch(), merge_chunk),
            ).otherwise(_empty_sketch())

        return let(
            F.transform(
                matches(F.lower(null_to_empty(text)), WORD), lambda w: F.xxhash64(w)
            ),
            sketch_words,
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two shingle sets."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
        intersection = F.array_intersect(left, right)
        return let(
            self.merge(left, right),
            lambda sample: F.coalesce(_overlap_ratio(sample, intersection), F.lit(1.0)),
        )

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of `inner`'s shingles that also occur in `outer`; 1 if `inner` is empty.

        Return null if `outer` is so much larger that its sketch's hash range covers none of `inner`'s hashes.
        """
        comparable = F.filter(inner, lambda value: value <= self._reach(outer))
        return F.when(F.size(inner) == 0, 1.0).otherwise(
            let(comparable, lambda sample: _overlap_ratio(sample, outer))
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
        estimate = float((self.k - 1) * _HASH_SPACE) / self._reach(sketch)
        return F.when(F.size(sketch) < self.k, F.size(sketch)).otherwise(estimate)

    def _reach(self, sketch: Column) -> Column:
        """Return the hash threshold up to which the sketch contains every shingle."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_HASH_SPACE))


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


def _overlap_ratio(sample: Column, reference: Column) -> Column:
    return F.try_divide(F.size(F.array_intersect(sample, reference)), F.size(sample))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a hex string, for stores that don't support arrays."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def sketch_from_hex(hex_string: Column | str) -> Column:
    return F.transform(
        matches(hex_string, f".{{{_HEX_DIGITS}}}"),
        lambda chunk: F.conv(chunk, 16, 10).cast("bigint"),
    )


def add_fingerprints(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Add the `sketch` and estimated `distinct_shingles` of each row's `text`, without a shuffle.

    Existing columns with those names are replaced. Other columns, null ids and duplicate rows pass through.
    Null or empty text gives an empty sketch, long text is never truncated, and empty input gives empty output.
    """
    sketched = docs.withColumn("sketch", sketcher.sketch("text"))
    return sketched.withColumn(
        "distinct_shingles", sketcher.distinct_shingles(F.col("sketch"))
    )


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Merge into one `sketch` per group of `keys`, such as a book's chapters or a source. Null is a valid key.

    Each group is salted and first reduced to `k` hashes per salt bucket, so groups can be arbitrarily large.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    )
    for partition_cols in (["group", F.pmod("hash", F.lit(_MERGE_SALTS))], ["group"]):
        rank = F.dense_rank().over(
            Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("hash"))
        )
        hashes = (
            hashes.withColumn("place", rank)
            .filter(F.col("place") <= sketcher.k)
            .drop("place")
            .distinct()
        )
    merged = hashes.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")
