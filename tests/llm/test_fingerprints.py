"""Test bottom-k sketches against the exact shingle sets they approximate."""

import re

import pytest
from pyspark.sql import functions as F

from pitwall.llm.fingerprints import (
    BottomK,
    add_fingerprints,
    sketch_from_hex,
    merge_sketches_by_group,
    sketch_to_hex,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, words

SCHEME = BottomK()


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def compute_estimates(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    a, b = F.col("a"), F.col("b")
    sketches = pairs_df.select(SCHEME.sketch(a).alias("a"), SCHEME.sketch(b).alias("b"))
    return collect_rows(
        sketches.select(
            SCHEME.resemblance(a, b),
            SCHEME.containment(a, b),
            SCHEME.distinct_shingles(a),
        )
    )


def exact(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        float(len(a)),
    )


def test_estimates_are_exact_for_short_texts(spark):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "two words",
        generate_text(1, 30),
        generate_text(1, 60),
        generate_text(2, 60),
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert compute_estimates(spark, pairs) == [exact(*pair) for pair in pairs]


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    pairs = []
    for size in (1000, 5000, corpora.LONG_DOC_WORD_COUNT):
        tokens = words(size, 2 * size)
        pairs += [
            (" ".join(tokens[:size]), " ".join(tokens[start : start + size]))
            for start in (0, size // 3, size)
        ]
    for estimates, pair in zip(compute_estimates(spark, pairs), pairs):
        resemblance, containment, shingle_count = exact(*pair)
        assert estimates[:2] == pytest.approx((resemblance, containment), abs=0.14)
        assert estimates[2] == pytest.approx(shingle_count, rel=0.3)


def test_merged_chunk_sketches_equal_full_document_sketch(spark):
    tokens = words("book", 3000)
    chunks = [
        (start, " ".join(tokens[start : start + 104]), None, "book")
        for start in range(0, 3000, 100)
    ]
    chunk_sketches = add_fingerprints(
        corpora.table(spark, "documents", [*chunks, *chunks, (None, None)])
    )
    full_doc = corpora.documents(spark, [" ".join(tokens)])
    (full_sketch,) = (
        add_fingerprints(full_doc, BottomK(part_shingles=10**6))
        .select("sketch")
        .first()
    )
    assert (
        len(full_sketch) == SCHEME.k
        and add_fingerprints(full_doc, BottomK(part_shingles=7)).first().sketch
        == full_sketch
    )
    assert_same_rows(
        merge_sketches_by_group(chunk_sketches, ["source"]),
        [("book", full_sketch), (None, [])],
    )


def test_sketch_hex_round_trip(spark):
    sketches = add_fingerprints(
        corpora.documents(spark, [*corpora.EDGE_CASE_TEXTS, generate_text(1, 500)])
    )
    assert (
        sketches.filter(
            sketch_from_hex(sketch_to_hex("sketch")) == F.col("sketch")
        ).count()
        == sketches.count()
    )


def test_preserves_rows_without_python_udfs_or_shuffle(spark, tmp_path):
    data_dir = corpora.write(tmp_path, documents=[(None, "a"), (1, "a"), (1, "a")])
    docs = corpora.with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "sketch hash"
    )
    sketches = add_fingerprints(docs)
    assert not re.search("Python|Arrow|Exchange", corpora.get_executed_plan(sketches))
    assert collect_rows(sketches.select("doc_id", "distinct_shingles")) == [
        (None, 1.0),
        (1, 1.0),
        (1, 1.0),
    ]
    assert merge_sketches_by_group(
        add_fingerprints(docs.limit(0)), ["source"]
    ).isEmpty()
