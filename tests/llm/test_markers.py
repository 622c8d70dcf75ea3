"""Tests for marker words and stems, using plain string sets as the reference."""

from collections import Counter

import pyarrow as pa

from pitwall.llm.markers import NUM_FOLDS, Vocabularies, find_markers
from pitwall.llm.shingles import hash_words, split_at_punctuation
from tests.llm import corpora


def build_vocabularies(*texts):
    tokenized = split_at_punctuation(pa.array(texts, pa.string()))
    return Vocabularies(tokenized, hash_words(tokenized)[0])


def test_counts_each_term_once_per_word_form():
    texts = [
        "Walk walks walked WALKED walking, we",
        None,
        "",
        "a an and",
        corpora.generate_text(1, 200),
        "é éé ééé",
    ]
    _, form_counts = build_vocabularies(*texts).forms()
    for row, text in enumerate(split_at_punctuation(pa.array(texts))):
        distinct_words = set(text.split())
        stem_counts = Counter(
            word[:length]
            for word in distinct_words
            for length in range(4, min(len(word), 7) + 1)
        )
        assert sorted(form_counts[row]) == sorted(
            [1] * len(distinct_words) + list(stem_counts.values())
        )


def test_counts_word_once_when_it_matches_multiple_markers():
    markers = build_vocabularies("walked up").forms()[0][0]
    vocabularies = build_vocabularies(
        "walked walked", "walks walking wal", "up upper", "sidewalk", None
    )
    assert vocabularies.count_marked(markers).tolist() == [1, 2, 1, 0, 0]


def test_counts_repeated_marker_matches_per_text():
    markers = build_vocabularies("walked up").forms()[0][0]
    vocabularies = build_vocabularies(
        None, "up up", "up", "", "walks on, Walks up, walked on", "on on", None
    )
    assert vocabularies.count_marked(markers, repeats=True).tolist() == [
        0,
        2,
        1,
        0,
        4,
        0,
        0,
    ]
    assert build_vocabularies(None, " ").count_marked(
        markers, repeats=True
    ).tolist() == [0, 0]


def test_null_and_blank_texts_have_no_terms():
    assert build_vocabularies(None, " ").forms()[0].sizes.tolist() == [0, 0]


def test_learns_thousands_of_marker_words(spark):
    marker_words = [f"{n:04}rude" for n in range(3000)]
    texts = [
        " ".join(
            [
                corpora.generate_text(n, 30),
                *(marker_words[n % 3 :: 3] if n < 12 else []),
            ]
        )
        for n in range(200)
    ]
    rows = [(n, text, n % NUM_FOLDS, [n < 12]) for n, text in enumerate(texts)]
    sample = spark.createDataFrame(
        rows, "doc_id bigint, text string, fold int, faults array<boolean>"
    )
    (markers,) = find_markers(sample, n_faults=1).overall
    assert build_vocabularies(" ".join(marker_words)).count_marked(
        markers
    ).tolist() == [3000]
