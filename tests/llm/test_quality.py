"""Tests for the co-trained quality classifier on documents with held-out labels."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwall.llm.logistic import average_and_calibrate, fit_logistic
from pitwall.llm.quality import TrainingConfig, train_classifier
from pitwall.llm.quality_features import (
    METADATA_SLOTS,
    content_features,
    metadata_features,
)
from pitwall.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, words

LOW_QUALITY_RULES = {"low_quality": "quality = 0"}
DIGITS_TO_LETTERS = str.maketrans("0123456789", "bcdfghjklm")


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    classifier = train_classifier(docs, labels.filter(~is_held_out))
    scored = classifier.score(docs).join(labels.filter(is_held_out), "doc_id")
    metrics = scored.selectExpr(
        "avg(int(p_low_quality > 0.5)) FILTER (WHERE quality = 0) AS junk_caught",
        "avg(int(NOT keep)) FILTER (WHERE toxic = 1) AS abuse_caught",
        "avg(int(keep)) FILTER (WHERE quality = 1 AND toxic = 0) AS clean_kept",
        "1 - avg(pow(p_low_quality - 1 + quality, 2)) AS calibrated",
    ).first()
    assert min(metrics) > 0.97, metrics


def test_text_view_learns_unlabelled_low_quality_pattern_from_metadata_view(spark):
    rng = random.Random(6)
    generators = {
        "good": lambda n: generate_text(n, 80),
        "symbols": lambda n: "$$$ ".join(words(n, 80)),
        "stutter": lambda n: " ".join(f"{word} {word}" for word in words(n, 40)),
    }
    doc_specs = (
        [("good", "library")] * 300
        + [("symbols", "link farm")] * 300
        + [
            rng.choice([("good", "library"), ("stutter", "link farm")])
            for _ in range(600)
        ]
        + [("stutter", "unheard of"), ("good", "unheard of")] * 20
    )
    docs = corpora.table(
        spark,
        "documents",
        [
            (n, generators[style](n), "en", source, 500)
            for n, (style, source) in enumerate(doc_specs)
        ],
    )
    labels = corpora.table(spark, "labels", [(n, int(n < 300)) for n in range(600)])

    def get_accepted_styles_from_new_source(exchanges):
        classifier = train_classifier(
            docs, labels, LOW_QUALITY_RULES, TrainingConfig(exchanges=exchanges)
        )
        assert all(classifier.pseudo_labels.values()) == bool(exchanges)
        return sorted(
            doc_specs[row.doc_id][0]
            for row in classifier.filter(docs.filter("doc_id >= 1200")).collect()
        )

    assert (
        get_accepted_styles_from_new_source(exchanges=0)
        == ["good"] * 20 + ["stutter"] * 20
    )
    assert get_accepted_styles_from_new_source(exchanges=2) == ["good"] * 20


def test_detects_unseen_insult_forms_by_stem(spark):
    def build_text(n):
        # The insult is synthetic. No two documents share a form of it.
        forms = (
            [f"grumx{n}{suffix}" for suffix in ("a", "os", "ito")] if n % 8 == 0 else []
        )
        return " ".join(
            words(n, 60)
            + forms
            + words(-n, 63 - len(forms))
            + [f"{n}a {n}os"] * (not forms)
        )

    docs = corpora.documents(
        spark, (build_text(n).translate(DIGITS_TO_LETTERS) for n in range(100, 900))
    )
    labels = corpora.table(
        spark, "labels", [(n - 100, 1, int(n % 8 == 0)) for n in range(100, 500)]
    )
    rejected = (
        train_classifier(docs, labels).score(docs).filter("NOT keep").select("doc_id")
    )
    assert_same_rows(rejected, [(n - 100,) for n in range(100, 900) if n % 8 == 0])


def test_generalizes_to_another_corpus_from_few_labels(spark, sample_dir):
    classifier = train_classifier(
        *(read_table(spark, sample_dir, name) for name in ("documents", "labels"))
    )
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    unseen_docs = docs.join(
        read_table(spark, sample_dir, "documents"), "text", "left_anti"
    )
    metrics = (
        classifier.score(unseen_docs)
        .join(labels.filter("quality = 1"), "doc_id")
        .selectExpr(
            "avg(int(NOT keep)) FILTER (WHERE toxic = 1)",
            "avg(int(keep)) FILTER (WHERE toxic = 0)",
        )
    )
    toxic_recall, clean_recall = metrics.first()
    assert toxic_recall > 0.8 and clean_recall > 0.98, (toxic_recall, clean_recall)


def test_distinguishes_toxicity_from_incidental_matches_at_any_length(
    spark, sample_dir
):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    clean_docs = (
        docs.join(labels, "doc_id")
        .filter("lang = 'en' AND quality = 1 AND toxic = 0")
        .orderBy("doc_id")
    )
    clean_words = " ".join(row.text for row in clean_docs.collect()).split(" ")
    insults = "idiot trash disgusting pathetic worthless stupid scum clown moron loser".split()

    def build_text(length, n_insults, n_distinct):
        # Synthetic toxic text: replace evenly spaced words of clean prose with insults.
        tokens = clean_words[:length]
        for i in range(n_insults):
            tokens[i * length // n_insults] = insults[i % n_distinct]
        return " ".join(tokens)

    lengths = (2000, 20_000, 100_000)
    benign = [
        build_text(length, n_insults, 10)
        for length in lengths
        for n_insults in (0, length // 4000)
    ]
    toxic = [
        build_text(length, length // 60, n_distinct)
        for length in lengths
        for n_distinct in (10, 1)
    ]
    rows = [(n, text, "en", None, len(text)) for n, text in enumerate(benign + toxic)]
    scores = sorted(
        train_classifier(docs, labels)
        .score(corpora.table(spark, "documents", rows))
        .collect()
    )
    assert [row.keep for row in scores] == [True] * len(benign) + [False] * len(
        toxic
    ), str(scores)
    assert all(row.p_toxic > 0.5 for row in scores[len(benign) :])


def test_edge_case_scores_are_independent_of_partitioning(spark, as_if_huge):
    texts = [
        generate_text(n, 60) if n % 3 else "!! ".join(words(n, 60)).upper()
        for n in range(90)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *corpora.EDGE_CASE_TEXTS,
                generate_text("long", corpora.LONG_DOC_WORD_COUNT),
            ]
        )
    ]
    rows += [rows[0], rows[1], (None, texts[1], None, None, -5)]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, "documents", rows), "keep p_toxic faults content lot doc"
    )
    labels = corpora.table(
        spark,
        "labels",
        [*((n, int(n % 3 > 0)) for n in range(60)), (0, 1), (None, 0), (90,), (777, 0)],
    )
    config = TrainingConfig(max_labelled=50)

    classifier = train_classifier(docs, labels, training=config)
    scores = classifier.score(docs).collect()
    assert len(scores) == len(rows) and all(
        0 <= row.p_low_quality <= 1 for row in scores
    )
    assert all(
        row.keep == (row.doc_id % 3 > 0) for row in scores if row.doc_id in range(90)
    )
    filtered_docs = classifier.filter(docs)
    assert filtered_docs.dtypes == docs.dtypes and filtered_docs.count() == sum(
        row.keep for row in scores
    )
    assert_same_rows(
        train_classifier(docs.repartition(3), labels, training=config).score(docs),
        scores,
    )


def test_scores_training_corpus_without_rereading_texts(spark):
    texts = [
        generate_text(n, 60) if n % 3 else "!! ".join(words(n, 60)) for n in range(60)
    ]
    rows = [
        *enumerate([*texts, *corpora.EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (None, texts[1]),
    ]
    docs = corpora.table(spark, "documents", rows)
    labels = corpora.table(
        spark, "labels", [(n, int(n % 3 > 0), int(n % 5 == 0)) for n in range(40)]
    )
    classifier = train_classifier(docs, labels)

    stored = classifier.score_training_corpus()
    recomputed = classifier.score(docs)
    assert (
        "Python" not in corpora.get_executed_plan(stored)
        and stored.dtypes == recomputed.dtypes
    )
    expected = [
        pytest.approx(tuple(row), abs=1e-5)
        for row in recomputed.sort("doc_id").collect()
    ]
    assert [tuple(row) for row in stored.sort("doc_id").collect()] == expected


@pytest.mark.parametrize(
    "labelled", [[], [(0, 1, 0), (1, 1, 0)]], ids=["no labels", "no faults"]
)
def test_rejects_nothing_without_low_quality_or_toxic_labels(spark, labelled):
    docs = corpora.documents(
        spark, [generate_text(1, 50), generate_text(2, 50), "$$$", None]
    )
    assert (
        train_classifier(docs, corpora.table(spark, "labels", labelled))
        .filter(docs)
        .count()
        == 4
    )


def test_handles_empty_input(spark):
    empty_docs = corpora.documents(spark, [])
    classifier = train_classifier(
        empty_docs, corpora.table(spark, "labels", [(1, 0, 0)])
    )
    assert (
        classifier.score(empty_docs).isEmpty()
        and classifier.score_training_corpus().isEmpty()
    )


def test_co_training_and_scores_match_in_memory_reference(spark):
    is_low_quality = [n % 3 == 0 for n in range(300)]
    texts = [
        ("# " if is_bad and n % 5 else " ").join(words(n, 20 + n % 50))
        for n, is_bad in enumerate(is_low_quality)
    ]
    rows = [
        (n, text, "en", "spam" if is_low_quality[n] and n % 7 else "web", 0)
        for n, text in enumerate(texts)
    ]
    docs = corpora.table(spark, "documents", rows)
    config = TrainingConfig(picks=9, confidence=0.7)
    labels = corpora.table(
        spark, "labels", [(n, int(not is_low_quality[n])) for n in range(90)]
    )
    classifier = train_classifier(docs, labels, LOW_QUALITY_RULES, config)

    hash_exprs = F.expr("xxhash64(0, doc_id, text)"), F.expr(
        "pmod(xxhash64(0, text), 4)"
    )
    sample_keys, folds, feature_indices = map(
        np.array,
        zip(*docs.sort("doc_id").select(*hash_exprs, metadata_features()).collect()),
    )
    views = [
        content_features(pa.array(texts), classifier.markers),
        np.eye(METADATA_SLOTS)[feature_indices].max(axis=1),
    ]
    labelled_ids = np.arange(90)
    targets = np.array(is_low_quality[:90], float)
    pseudo_labels = [{}, {}]
    prior = np.log(31 / 61)
    threshold = np.log(0.7 / 0.3)

    def fit_predict_logits(view):
        models, peer_labels = [], pseudo_labels[1 - view]
        for train_ids in (
            labelled_ids[folds[labelled_ids] != fold] for fold in range(4)
        ):
            weights = [1] * len(train_ids) + [
                min(1, config.trust * len(train_ids) / max(len(peer_labels), 1))
            ] * len(peer_labels)
            train_targets = np.append(targets[train_ids], list(peer_labels.values()))
            models.append(
                fit_logistic(
                    views[view][[*train_ids, *peer_labels]],
                    train_targets,
                    np.array(weights),
                    [0.01, 3][view],
                )
            )
        return average_and_calibrate(
            models, views[view][labelled_ids], targets, folds[labelled_ids]
        ).of(views[view])

    for _ in range(config.exchanges):
        unlabelled_ids = set(range(90, 300)).difference(*pseudo_labels)
        for view, logits in enumerate([fit_predict_logits(0), fit_predict_logits(1)]):
            confident_ids = [
                n
                for n in unlabelled_ids
                if logits[n] >= threshold or logits[n] - prior <= -threshold
            ]
            most_confident = {
                (logits[n] > 0, sample_keys[n] % 9): n
                for n in sorted(
                    confident_ids, key=lambda n: (abs(logits[n]), -sample_keys[n])
                )
            }
            pseudo_labels[view] |= {
                n: label for (label, _), n in most_confident.items()
            }
    assert list(classifier.pseudo_labels.values()) == [
        len(view_labels) for view_labels in pseudo_labels
    ] and all(pseudo_labels)
    expected_scores = 1 / (
        1 + np.exp(prior - fit_predict_logits(0) - fit_predict_logits(1))
    )
    scores = [row.p_low_quality for row in sorted(classifier.score(docs).collect())]
    assert scores == pytest.approx(expected_scores, abs=1e-3)
