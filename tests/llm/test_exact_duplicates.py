"""Test the cuckoo filter against set membership, and the duplicate index against a dict-based reference."""

import hashlib
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import queries
from pitwall.llm.cuckoo import CuckooFilter, FilterOverflowError
from pitwall.llm.digest_filters import DigestFilters
from pitwall.llm.exact_duplicates import (
    DuplicateIndex,
    ExactDedupConfig,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from pitwall.sources.store import Store
from tests.compare import assert_same_rows
from tests.llm import corpora


def reference_exact_duplicates(rows, normalize=lambda text: text):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize(text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


def count_fingerprints(index):
    return sum(
        len(CuckooFilter.from_bytes(row.slots)) for row in index.filters.table.collect()
    )


def test_filter_contains_keys_until_deleted():
    keys = np.arange(120_000)
    absent_keys = np.arange(-200_000, 0)
    cuckoo_filter = CuckooFilter.holding(keys[:90_000])
    cuckoo_filter.insert(keys[90_000:])
    assert len(cuckoo_filter.to_bytes()) < 2.2 * len(keys)
    assert (
        cuckoo_filter.contains(keys).all()
        and 0 < cuckoo_filter.contains(absent_keys).mean() < 1 / 4000
    )

    cuckoo_filter = CuckooFilter.from_bytes(cuckoo_filter.to_bytes())
    cuckoo_filter.delete(keys[::2])
    assert (
        cuckoo_filter.contains(keys[1::2]).all()
        and cuckoo_filter.contains(keys[::2]).mean() < 1 / 4000
    )
    with pytest.raises(KeyError):
        cuckoo_filter.delete(absent_keys[:100])
    with pytest.raises(FilterOverflowError):
        cuckoo_filter.insert(absent_keys)


def test_delete_preserves_key_with_colliding_fingerprint():
    original_key = np.array([1])
    candidate_keys = np.arange(2, 500_000)
    cuckoo_filter = CuckooFilter.holding(original_key)
    colliding_key = candidate_keys[cuckoo_filter.contains(candidate_keys)][:1]
    cuckoo_filter.insert(colliding_key)
    cuckoo_filter.delete(original_key)
    assert cuckoo_filter.contains(colliding_key).tolist() == [True]


def test_offer_reports_hits_for_repeated_keys():
    keys = np.random.default_rng(1).integers(30_000, size=50_000)
    _, hits = CuckooFilter.fill_new(
        len(keys), lambda new_filter: new_filter.offer(keys)
    )
    first_indices = np.unique(keys, return_index=True)[1]
    assert np.delete(hits, first_indices).all() and hits[first_indices].sum() < 10


def test_matches_sql_on_sample_corpus(spark, sample_dir):
    result = queries.exact_duplicate_groups(spark, sample_dir)
    assert result.dtypes[2:4] == [("group_size", "bigint"), ("kept", "boolean")]
    corpora.assert_rows_match_sql(result, sample_dir, queries.EXACT_DUPLICATES_SQL)


def test_only_filter_hits_are_compared(spark):
    with mock.patch.object(
        DigestFilters, "hits", lambda _, digests: digests.select("digest").limit(0)
    ):
        assert (
            group_exact_duplicates(corpora.documents(spark, ["same"] * 3))
            .filter("kept")
            .count()
            == 3
        )


@pytest.mark.parametrize(
    "digest", [F.xxhash64, lambda text: F.length(text) % 2], ids=["good", "colliding"]
)
def test_deduplicates_edge_cases_and_skewed_group_without_broadcast(
    spark, as_if_huge, configure, digest
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    long_text = corpora.generate_text("long", corpora.LONG_DOC_WORD_COUNT)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        long_text,
        long_text,
        long_text + "!",
        "One",
        "one ",
        "é",
        "é",
        *["copy"] * 300,
    ]
    rows = [
        *enumerate(texts, -9),
        (400, "twice"),
        (400, "twice"),
        (None, "one"),
        (None, "nameless"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, "documents", rows), "digest keep_id group_size doc bucket"
    )
    index = DuplicateIndex.empty(spark, ExactDedupConfig(digest=digest)).insert(docs)
    expected = list(reference_exact_duplicates(rows))
    assert_same_rows(index.groups(), expected)
    deduped_docs = index.drop_copies(docs)
    assert deduped_docs.columns == docs.columns
    assert_same_rows(
        deduped_docs.select("doc_id"),
        [(keep_id,) for keep_id, _ in {(row[1], row[4]) for row in expected}],
    )


def test_normalizes_text_before_grouping(spark):
    texts = ["Ab", "aB", "ab ", None]
    result = group_exact_duplicates(
        corpora.documents(spark, texts), ExactDedupConfig(F.lower)
    )
    assert_same_rows(result, reference_exact_duplicates(enumerate(texts), str.lower))


def test_empty_corpus_returns_no_rows(spark):
    assert drop_exact_duplicates(corpora.documents(spark, [])).isEmpty()


def test_index_tracks_inserts_and_deletes_across_overflow_and_save(spark, tmp_path):
    rng, live_docs = random.Random(4), {}
    index = DuplicateIndex.empty(
        spark, keys_per_shard=2000 // spark.sparkContext.defaultParallelism
    )
    shard_counts, was_rebuilt = [], []
    for start_id, count in [(0, 30), (100, 900), (1000, 2000)]:
        new_docs = {
            start_id + n: f"text {rng.randrange(start_id + count)}"
            for n in range(count)
        }
        with mock.patch.object(
            DigestFilters,
            "_built_from",
            autospec=True,
            side_effect=DigestFilters._built_from,
        ) as rebuild_spy:
            index = index.insert(corpora.table(spark, "documents", new_docs.items()))
        live_docs |= new_docs
        deleted_ids = [*rng.sample(sorted(live_docs), len(live_docs) // 3), -1]
        index = index.delete(
            corpora.table(spark, "documents", [(doc_id,) for doc_id in deleted_ids])
        )
        live_docs = {
            doc_id: text
            for doc_id, text in live_docs.items()
            if doc_id not in deleted_ids
        }
        index = index.save(str(tmp_path)) if start_id == 0 else index
        assert_same_rows(index.groups(), reference_exact_duplicates(live_docs.items()))
        assert count_fingerprints(index) == len(set(live_docs.values()))
        shard_counts.append(index.filters.n_shards)
        was_rebuilt.append(rebuild_spy.called)
    assert shard_counts[0] == shard_counts[1] < shard_counts[2] and was_rebuilt == [
        False,
        True,
        True,
    ]


def test_save_appends_only_new_texts_and_allows_id_reuse(spark, tmp_path):
    def make_docs(texts_by_id):
        return corpora.table(spark, "documents", texts_by_id.items())

    def get_content_state():
        store = Store(spark, tmp_path)
        return set(store.paths("content")), store["content"].count()

    initial_docs = {1: "a", 2: "a", 3: "b", 4: "c"}
    initial_index = (
        DuplicateIndex.empty(spark).insert(make_docs(initial_docs)).save(tmp_path)
    )
    initial_paths, _ = get_content_state()
    index = (
        initial_index.delete(make_docs({2: None, 3: None}))
        .insert(make_docs({2: "b", 3: "b"}))
        .save(tmp_path)
    )
    assert initial_paths < get_content_state()[0] and get_content_state()[1] == 6

    index = index.insert(make_docs({0: "a", 5: "b"}))
    assert_same_rows(
        index.groups(),
        reference_exact_duplicates((initial_docs | {2: "b", 0: "a", 5: "b"}).items()),
    )
    index = index.save(tmp_path, purge=True).delete(make_docs({5: None}))
    assert (
        initial_paths.isdisjoint(get_content_state()[0]) and get_content_state()[1] == 6
    )
    assert_same_rows(
        index.groups(),
        reference_exact_duplicates((initial_docs | {2: "b", 0: "a"}).items()),
    )

    # The store has changed since `initial_index` was loaded, so saving that index triggers a full rewrite.
    assert_same_rows(
        initial_index.save(tmp_path).groups(),
        reference_exact_duplicates(initial_docs.items()),
    )
    assert get_content_state()[1] == len(initial_docs)
