"""Tests for the compiled transducer, using SentencePiece and a naive BPE merge loop as references."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pitwall.llm import queries, transducer
from pitwall.llm.token_counts import TokenCounter, count_tokens
from pitwall.llm.transducer import END_MARK, MergeRules, Transducer
from tests.compare import assert_same_rows
from tests.llm import corpora


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter(model_file)


def assert_counts_agree(counter, tokenizer, texts):
    assert counter.count(texts).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def expected_rows(tokenizer, rows):
    counts = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    return [(*row, row[2] > 4096) for row in counts]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 5), max_size=20
    ),
    st.lists(st.text("ab", max_size=30), min_size=10, max_size=10),
)
def test_matches_naive_bpe_with_tied_and_unordered_scores(merge_scores, texts):
    fst = Transducer(MergeRules({"a": 0, "b": 0, **merge_scores}))
    for text in texts:
        pieces = list(text)
        while candidates := [
            (-merge_scores[a + b], i)
            for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
            if a + b in merge_scores
        ]:
            i = min(candidates)[1]
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        assert fst.run_one(fst.START, fst.symbols(text + END_MARK)) == (
            fst.START,
            len(pieces),
        )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text(max_size=200), max_size=8))
def test_handles_arbitrary_unicode(counter, library, texts):
    assert_counts_agree(counter, library, texts)


def test_handles_concatenated_pieces_without_word_boundaries(counter, library):
    rng = random.Random(3)
    texts = [
        "".join(library.id_to_piece(rng.sample(range(32_000), 40))).replace("▁", "")
        for _ in range(40)
    ]
    assert_counts_agree(counter, library, texts)


def test_handles_repetition_with_long_range_state_dependencies(counter, library):
    runs = [
        pattern * n_repeats
        for pattern in (" ", "a", "-", "ab", "\r", "= ")
        for n_repeats in (126, 127, 128, 1001)
    ]
    assert_counts_agree(counter, library, [*runs, "x" + " " * 600_001, "y"])


def test_handles_transition_cache_eviction_mid_text(counter, library, monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_TRANSITIONS", 10)
    assert_counts_agree(counter, library, ["internationalization" * 30_000])


def test_matches_sentencepiece_on_sample_corpus(spark, sample_dir, library):
    rows = [
        (row["doc_id"], row["text"]) for row in corpora.read(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.token_counts(spark, sample_dir), expected_rows(library, rows)
    )


def test_handles_edge_case_rows_and_token_limit(spark, model_file, library):
    text_at_limit = " ".join(["a"] * 4096)
    rows = [
        *enumerate(
            [
                *corpora.EDGE_CASE_TEXTS,
                text_at_limit,
                f"{text_at_limit} a",
                "<s></s><unk>",
            ]
        ),
        (None, "a"),
        (None, "a"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, "documents", rows), "n_tokens n_bytes over_limit"
    )
    assert_same_rows(count_tokens(docs, model_file), expected_rows(library, rows))
    assert count_tokens(docs.limit(0), model_file).isEmpty()
