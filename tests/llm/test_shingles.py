"""Tests that shingles map one-to-one to their hashes and that sketches estimate Jaccard similarity."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import shingles
from pitwall.llm.similarity_sketch import sketch_sets
from pitwall.llm.tasks import slice_texts

TEXTS = st.lists(st.none() | st.text("aAb\x00é \n\t", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_map_one_to_one_to_hashes(texts, width):
    word_hashes, _ = shingles.hash_words(
        shingles.split_at_space(pa.array(texts, pa.string()))
    )
    shingle_hashes = shingles.hash_shingles(word_hashes, width)
    pairs = set()
    for row, text in enumerate(texts):
        tokens = re.findall(r"[^ \n\t]+", (text or "").replace("A", "a"))
        raw_shingles = [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        pairs.update(zip(raw_shingles, shingle_hashes[row].tolist(), strict=True))
        assert shingle_hashes.distinct()[row].tolist() == sorted(
            set(shingle_hashes[row].tolist())
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_unicode_tokenization_ignores_case_and_punctuation():
    first, second = shingles.split_unicode_words(
        pa.array(["«Große ÉTÉ» — l’eau,\xa0x", "GROSSE été l'eau x"])
    )
    assert first.split() == second.split()


def test_slices_are_bounded_and_cover_every_text():
    texts = pa.array([None, "x" * 3_000_000, *["y" * 900_000] * 5, *[""] * 5000])
    batches = list(slice_texts(texts))
    assert [batch.start for batch in batches] == [0, 1, 2, 4, 6, 4102] and batches[
        -1
    ].stop == len(texts)


def make_hash_lists(*sequences):
    values = shingles.mix64(np.concatenate(sequences).astype(np.uint64))
    return shingles.HashLists(
        values, shingles.sizes_to_bounds([len(sequence) for sequence in sequences])
    )


def test_single_element_set_fills_every_bin():
    single, empty = sketch_sets(make_hash_lists([7], []), 200)
    assert len(set(single.tolist())) == 200 and not set(single.tolist()) & set(
        empty.tolist()
    )


def test_union_sketch_is_elementwise_minimum_of_subset_sketches():
    first, second, union = sketch_sets(
        make_hash_lists(range(3), range(3, 900), range(900)), 128
    )
    assert (np.minimum(first, second) == union).all()


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_matching_bin_fraction_estimates_jaccard_similarity(size):
    sets = make_hash_lists(range(size), range(size * 4 // 5))
    estimates = [np.mean(np.equal(*sketch_sets(sets, 200, seed))) for seed in range(60)]
    assert (
        abs(np.mean(estimates) - 0.8) < 0.012
        and np.std(estimates) < 1.25 * (0.8 * 0.2 / 200) ** 0.5
    )
