"""Tests for the signature prefilter on sets with known Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm.shingles import HashLists, sizes_to_bounds
from pitwall.llm.signatures import SimilarityPrefilter, flatten_signatures


def get_passing_indices(spark, prefilter, pair_sizes):
    """Return the indices of set pairs that pass the prefilter, given (shared, left-only, right-only) sizes."""
    rng, hash_arrays = np.random.default_rng(3), []
    for n_shared, n_left_only, n_right_only in pair_sizes:
        values = rng.integers(
            2**64, size=n_left_only + n_shared + n_right_only, dtype=np.uint64
        )
        hash_arrays += [values[: n_left_only + n_shared], values[n_left_only:]]
    sets = HashLists(
        np.concatenate(hash_arrays),
        sizes_to_bounds([len(values) for values in hash_arrays]),
    )
    columns = [np.arange(len(sets)), sets.sizes, *prefilter.sign(sets)]
    signatures = spark.createDataFrame(
        pa.table(columns, ["doc_id", "size", "parity", "sketch_bits"])
    )
    flattened = flatten_signatures(signatures).selectExpr("*", "doc_id DIV 2 AS shape")
    pairs = (
        flattened.alias("a")
        .join(flattened.alias("b"), ["shape", "is_parity"])
        .filter("a.doc_id < b.doc_id")
    )
    return {
        index
        for (index,) in pairs.filter(prefilter.passes("a", "b"))
        .select("shape")
        .collect()
    }


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_pairs_at_similarity_threshold_pass_at_every_size(spark, percent):
    pair_sizes = []
    for union_size in [*range(10, 2600, 10), 50_000]:
        n_shared = union_size * percent // 100
        n_differing = union_size - n_shared
        pair_sizes += [
            (n_shared, 0, n_differing),
            (n_shared, n_differing // 2, n_differing - n_differing // 2),
        ]
    assert get_passing_indices(
        spark, SimilarityPrefilter(percent, 1e-7), pair_sizes
    ) == set(range(len(pair_sizes)))


def test_pairs_with_60_percent_similarity_rarely_pass_at_any_size(spark):
    pair_sizes = [(3 * n, n, n) for n in [*range(5, 1000, 5), 10_000]]
    assert (
        len(get_passing_indices(spark, SimilarityPrefilter(80, 1e-7), pair_sizes)) <= 2
    )
