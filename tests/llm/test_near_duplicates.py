"""Tests for near-duplicate grouping, using a brute-force pairwise comparison as the reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from pitwall.llm import linking, queries
from pitwall.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, words


def brute_force_near_duplicates(texts, width):
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if (n_shared := len(set_a & set_b)) and 100 * n_shared >= 80 * (
            len(set_a) + len(set_b) - n_shared
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(base_words, n_edits, rng):
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), n_edits):
        edited_words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited_words)


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in corpora.read(sample_dir, "documents")
    }
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_near_duplicates(texts, 4),
    )


def test_handles_hot_buckets_transitive_matches_thresholds_and_edge_cases(
    spark, as_if_huge
):
    rng = random.Random(5)
    base_words = words("family", 120)
    chain_words = words("drift", 400)
    texts = [
        *(apply_random_edits(base_words, rng.randint(2, 6), rng) for _ in range(150)),
        *(
            f"{generate_text('passage', 90)} {generate_text(n, rng.randint(5, 40))}"
            for n in range(80)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            generate_text(prefix_length, length)
            for prefix_length in (84, 83)
            for length in (104, prefix_length)
        ),
        *(
            generate_text("long", corpora.LONG_DOC_WORD_COUNT - n_removed)
            for n_removed in (0, 9000)
        ),
        *corpora.EDGE_CASE_TEXTS * 2,
        *["ONE", "two\nwords", "É", "é"],
    ]
    rng.shuffle(texts)
    actual = group_near_duplicates(
        corpora.documents(spark, texts), NearDedupConfig(crowd=6)
    )
    assert_same_rows(actual, brute_force_near_duplicates(dict(enumerate(texts)), 5))


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs each pass compares on their full shingle sets."""
    pair_counts = []
    original_confirm = linking._confirm

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(linking, "_confirm", count_and_confirm)
    return pair_counts


def brute_force_template_duplicates(slot_values, n_shingles, width):
    """Like `brute_force_near_duplicates` for one template, where each differing slot changes `width` shingles."""
    group_ids = np.arange(len(slot_values))
    for page_values in slot_values:
        n_differing = width * (slot_values != page_values).sum(axis=1)
        matched_groups = group_ids[
            100 * (n_shingles - n_differing) >= 80 * (n_shingles + n_differing)
        ]
        group_ids[np.isin(group_ids, matched_groups)] = matched_groups.min()
    return [
        (doc_id, n_shingles, group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids.tolist())
    ]


@pytest.mark.parametrize(
    ("pages", "length", "slots"), [(10_000, 200, 12), (600, 2000, 120)]
)
def test_finds_all_templated_duplicates_with_few_comparisons(
    spark, compared, record_property, pages, length, slots
):
    rng = np.random.default_rng(7)
    slot_values = rng.integers(12, size=(pages, slots), dtype=np.int8)
    slot_values[:100, : slots // 2] = slot_values[100:200, : slots // 2]
    template = [f"word{position}" for position in range(length)]
    texts = []
    for page_values in slot_values:
        template[8 : 16 * slots : 16] = [f"value{value}" for value in page_values]
        texts.append(" ".join(template))

    expected = brute_force_template_duplicates(slot_values, length - 3, 4)
    assert sum(not is_kept for *_, is_kept in expected) > 20
    actual = group_near_duplicates(
        corpora.documents(spark, texts), NearDedupConfig(shingle_words=4)
    )
    assert_same_rows(actual, expected)
    record_property("full_comparisons", sum(compared))
    assert sum(compared) < 10 * pages


def test_large_duplicate_group_and_shared_passage_need_few_comparisons(spark, compared):
    rng = random.Random(1)
    base_words = words("base", 200)
    near_duplicates = [apply_random_edits(base_words, 1, rng) for _ in range(2000)]
    overlapping_texts = [
        f"{generate_text('passage', 150)} {generate_text(n, 40)}" for n in range(2000)
    ]
    deduplicated = group_near_duplicates(
        corpora.documents(spark, near_duplicates + overlapping_texts)
    ).filter("kept")
    assert_same_rows(deduplicated.select("doc_id"), zip([0, *range(2000, 4000)]))
    assert sum(compared) < 3 * 4000


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    duplicate_text = generate_text(1, 50)
    unique_text = generate_text(2, 50)
    rows = [
        (3, duplicate_text),
        (3, duplicate_text),
        (9, duplicate_text),
        (None, duplicate_text),
        (None, duplicate_text),
        (5, unique_text),
        (6, None),
        (7, None),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, "documents", rows), "row kept size bucket digest crowded"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpora.documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"percent": 0}, {"shingle_words": 0}, {"miss_rate": 1}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        NearDedupConfig(**settings)
