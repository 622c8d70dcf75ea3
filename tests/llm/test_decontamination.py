"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import random
import re

import pytest

from pitwall.llm import queries
from pitwall.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from pitwall.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, words
from tests.work import measuring


def brute_force_contamination(docs, items, threshold=0.8):
    """Return (doc_id, item_id, containment) for every pair at or above the threshold.

    Containment is measured on word 5-grams. An item with fewer than five words is matched in full.
    """

    def tokenize(text):
        return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").casefold())

    def build_ngrams(tokens):
        return {
            f" {' '.join(tokens[i : i + 5])} "
            for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    item_ngrams = [
        (item_id, build_ngrams(tokenize(text)))
        for item_id, text in items
        if tokenize(text)
    ]
    scored_pairs = (
        (doc_id, item_id, sum(ngram in padded_text for ngram in ngrams) / len(ngrams))
        for doc_id, padded_text in (
            (doc_id, f" {' '.join(tokenize(text))} ") for doc_id, text in docs
        )
        for item_id, ngrams in item_ngrams
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in corpora.read(sample_dir, "documents")
    ]
    leaks = brute_force_contamination(
        docs, [row.values() for row in corpora.read(sample_dir, "benchmark")]
    )
    scores_by_doc = {
        doc_id: [score for leak_doc_id, _, score in leaks if leak_doc_id == doc_id]
        for doc_id, _ in docs
    }
    expected = [
        (doc_id, bool(scores), len(scores), max(scores, default=0.0))
        for doc_id, scores in scores_by_doc.items()
    ]
    assert leaks
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(threshold=0.5, index_bytes=40_000)],
    ids=["broadcast", "joined"],
)
def test_finds_full_split_and_truncated_items_of_varying_length(spark, search):
    rng = random.Random(2)
    items = [
        words(size, size)
        for size in (1, 2, 3, 4, 5, 6, 8, 9, 14, 20, 21, 36, 37, 70, 300, 2000) * 2
    ]
    texts = [*corpora.EDGE_CASE_TEXTS]
    for item_id, item in enumerate(items):
        split_at = rng.randint(0, len(item))
        filler = generate_text(f"filler {item_id}", rng.choice([0, 30, 3000]))
        texts += [
            f"{filler} {', '.join(item).upper()}!",
            f"{' '.join(item[:split_at])} {filler} {' '.join(item[split_at:])}",
            f"{filler} {' '.join(item[: len(item) * 5 // 6])}",
        ]
    texts.append(
        f"{generate_text('long', corpora.LONG_DOC_WORD_COUNT)} {' '.join(items[2])}"
    )
    texts += [
        f"{generate_text(1, 900)} Who wrote Moby-Dick? Who, indeed.",
        "老师问道：谁写了这本关于白鲸的小说？没人知道。",
    ]
    item_rows = [
        *enumerate(map(" ".join, items)),
        (None, generate_text(14, 14)),
        (90, None),
        (91, "?!"),
    ]
    item_rows += [
        (92, "Who wrote Moby Dick"),
        (93, "谁写了这本关于白鲸的小说"),
        (94, "白鲸"),
        (95, "Dick wrote"),
    ]
    leaks = find_leaks(
        corpora.documents(spark, texts),
        corpora.table(spark, "benchmark", item_rows * 2),
        search,
    )
    assert_same_rows(
        leaks.drop("text_hash"),
        brute_force_contamination(enumerate(texts), item_rows, search.threshold),
    )


def test_drop_contaminated_filters_by_text_not_doc_id(spark, either_size):
    item = generate_text("item", 20)
    clean_text = generate_text("clean", 80)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (1, f"{clean_text} {item}"),
        (None, item),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, "documents", rows), "leaked text_hash item_id containment"
    )
    clean_docs = drop_contaminated(
        docs,
        corpora.with_conflicting_columns(
            corpora.table(spark, "benchmark", [(1, item)]), "size"
        ),
    )
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(clean_docs.select("doc_id", "text"), rows[:4])


def test_empty_tables(spark):
    no_items, single_item = (
        corpora.table(spark, "benchmark", rows) for rows in ([], [(1, "a b c d e")])
    )
    assert_same_rows(
        contamination_report(corpora.documents(spark, ["a"]), no_items),
        [(0, False, 0, 0.0)],
    )
    assert contamination_report(corpora.documents(spark, []), single_item).isEmpty()


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(index_bytes=2**20)],
    ids=["broadcast", "joined"],
)
def test_shared_boilerplate_causes_no_false_positives_or_join_explosion(spark, search):
    boilerplate = generate_text("stock phrase", 12)
    items = corpora.table(
        spark,
        "benchmark",
        [(n, f"{boilerplate} {generate_text(n, 10)}") for n in range(3000)],
    )
    docs = corpora.documents(
        spark, [f"{boilerplate} {generate_text(n, 10)}" for n in range(2999, 4000)]
    )
    with measuring(spark) as metrics:
        assert_same_rows(
            find_leaks(docs, items, search).drop("text_hash"), [(0, 2999, 1.0)]
        )
    assert metrics.shuffled < 3000 * 1000 / 3


def test_large_benchmark_needs_only_two_corpus_scans(spark):
    texts = [generate_text(n, 8) for n in range(300)]
    docs = materialize(
        spark.range(100_000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    docs = docs.union(corpora.documents(spark, texts[:1]).select("doc_id", "text"))
    with measuring(spark) as metrics:
        leaks = find_leaks(
            docs,
            corpora.table(spark, "benchmark", enumerate(texts)),
            LeakSearchConfig(index_bytes=2**16),
        )
        assert_same_rows(leaks.drop("text_hash"), [(0, 0, 1.0)])
    assert metrics.read < 2.5 * 100_000


def test_min_words_excludes_short_items(spark):
    items = corpora.table(spark, "benchmark", [(1, "Yes"), (2, "yes, it is")])
    leaks = find_leaks(
        corpora.documents(spark, ["Oh yes it is!"]),
        items,
        LeakSearchConfig(min_words=2),
    )
    assert_same_rows(leaks.select("item_id"), [(2,)])
