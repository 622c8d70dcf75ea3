"""Tests that mix quotas match sequential Sainte-Lague allocation and passages match reported usage."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from pitwall.llm import queries
from pitwall.llm.mixing import MixConfig, named_weights, plan_mix, cyclic_weights
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text

RECIPE = MixConfig(
    cyclic_weights([3, 1, 2]), budget=1.5, block_tokens=16, shard_blocks=40
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = ["hot"] * 8 + ["Z", "a", "é", "😀", None]
    random_rows = [
        (
            n,
            generate_text(n, rng.choice([0, 1, 16, 40, 200])),
            None,
            rng.choice(sources),
        )
        for n in range(150)
    ]
    return [
        *random_rows,
        (150, None, None, "blank"),
        (151, generate_text("long", 3000), None, "a"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return corpora.with_conflicting_columns(
        corpora.table(spark, "documents", rows + rows[:9]),
        "size target offset doc words",
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, RECIPE)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def assert_near_targets(usage):
    sampled_counts = Counter()
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_counts.items()
    )


def test_matches_sql_reference_on_sample_corpus(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir).cache()
    corpora.assert_rows_match_sql(usage, sample_dir, queries.MIX_TARGETS_SQL)
    assert_near_targets(usage.collect())


def test_redistributes_shortfall_from_small_sources(mix, usage, rows, tmp_path):
    corpora.assert_rows_match_sql(
        mix.usage(), corpora.write(tmp_path, documents=rows), queries.MIX_TARGETS_SQL
    )
    assert {row.target == 2 * row.source_size for row in usage} == {True, False}
    assert_near_targets(usage)


def test_quotas_match_sequential_sainte_lague_allocation(mix):
    sources = sorted(mix.sources.collect())
    block_counts, quotas = Counter(), Counter()
    while below_target := [
        source for source in sources if 16 * block_counts[source] + 0.5 <= source.target
    ]:
        next_source = max(
            below_target,
            key=lambda source: source.target / (2 * block_counts[source] + 1),
        )
        quotas[block_counts.total() // 40, next_source.source_no] += 1
        block_counts[next_source] += 1
    expected = [(*key, quota) for key, quota in quotas.items()]
    assert_same_rows(mix.quotas.drop("first_seat", "tokens"), expected)

    blocks = collect_rows(
        mix.spans.groupBy("shard", "source_no", "block").sum("n_words")
    )
    assert Counter(block[:2] for block in blocks) == quotas
    assert (
        max(
            Counter(
                source for _, source, _, n_words in blocks if n_words != 16
            ).values()
        )
        == 1
    )


def test_passages_match_document_text_and_reported_usage(mix, docs, rows, usage):
    words_by_doc = {doc_id: (text or "").split() for doc_id, text, *_ in rows}
    used_positions = defaultdict(list)
    for passage in mix.passages(docs).collect():
        positions = range(passage.first_word, passage.first_word + passage.n_words)
        assert passage.text.split() == [
            words_by_doc[passage.doc_id][position] for position in positions
        ]
        used_positions[passage.doc_id] += [
            (passage.epoch, position) for position in positions
        ]
    assert all(
        row.taken
        == len(used_positions[row.doc_id])
        == len(set(used_positions[row.doc_id]))
        for row in usage
    )


def test_sampling_depends_on_seed_but_not_partitioning(
    docs, usage, configure, as_if_huge
):
    configure({"spark.sql.shuffle.partitions": 3})
    assert_same_rows(plan_mix(docs.repartition(5), RECIPE).usage(), usage)
    assert set(plan_mix(docs, replace(RECIPE, seed=1)).usage().collect()) != set(usage)


def test_handles_unweighted_sources_and_unreachable_budget(spark):
    rows = [
        (1, generate_text(1, 10), None, "a"),
        (None, generate_text(2, 6), None, "a"),
        (3, generate_text(3, 99), None, "b"),
    ]
    config = MixConfig(named_weights({"a": 1}), budget=9, block_tokens=4)
    usage = plan_mix(corpora.table(spark, "documents", rows), config).usage()
    assert_same_rows(
        usage.select("doc_id", "target", "taken"),
        [(1, 32.0, 20), (None, 32.0, 12), (3, 0.0, 0)],
    )


def test_meets_targets_with_many_small_sources_and_one_long_document(spark):
    rows = [(n, generate_text(n, 25), None, f"source {n:03}") for n in range(200)]
    rows.append(
        (200, generate_text("long", corpora.LONG_DOC_WORD_COUNT), None, "large")
    )
    usage = (
        plan_mix(corpora.table(spark, "documents", rows), queries.TRAINING_MIX)
        .usage()
        .collect()
    )
    assert len(usage) == 201 and all(row.taken for row in usage)
    assert_near_targets(usage)


def test_handles_empty_input(spark):
    empty_docs = corpora.documents(spark, [])
    mix = plan_mix(empty_docs, RECIPE)
    assert mix.usage().isEmpty() and mix.passages(empty_docs).isEmpty()
