"""A document quality classifier, co-trained on content and metadata (Blum and Mitchell, 1998).

Labels are scarce, so two classifiers are first fitted on a labelled sample, one on the text and one
on the metadata. In each co-training round both score every unlabelled document, and each model's most
confident predictions become pseudo-labels for the other. Both are calibrated by cross-validation on
the labelled documents, so an uninformative view is never confident and produces no pseudo-labels.
A document's score combines the log-odds of the two views.

One pair of models is trained per labelled defect, such as low quality or toxicity. Only bounded samples
are collected for model fitting; Spark computes the features and scores for all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pitwall.llm.expressions import constant_array
from pitwall.llm.logistic import LinearModel, average_and_calibrate, fit_logistic
from pitwall.llm.markers import NUM_FOLDS, find_markers
from pitwall.llm.quality_features import (
    METADATA_SLOTS,
    content_features,
    metadata_features,
)
from pitwall.llm.tasks import ship_library, slice_texts
from pitwall.plans.joins import broadcast_if_small, union_by_name
from pitwall.sources.scratch import materialize

# Maps each defect to the SQL predicate that identifies it in the labels table.
DEFECT_CONDITIONS = {"low_quality": "quality = 0", "toxic": "toxic = 1"}

_VIEWS = ("content", "metadata")
_PENALTIES = {"content": 0.01, "metadata": 3.0}


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training settings. Up to `max_labelled` labelled documents are used for both fitting and calibration.

    In each of `exchanges` rounds, each view pseudo-labels up to `picks` documents per class with a
    probability of at least `confidence`. Their total weight is capped at `trust` times that of the true labels.
    """

    max_labelled: int = 20_000
    exchanges: int = 2
    picks: int = 250
    confidence: float = 0.9
    trust: float = 0.25
    seed: int = 0


class _ViewModels(NamedTuple):
    """The calibrated content and metadata models for one defect, and its prior log-odds."""

    content: LinearModel
    metadata: LinearModel
    prior: float

    def log_odds(self, view: str, features: Column) -> Column:
        return (
            self.content.of_values(features)
            if view == "content"
            else self.metadata.of_slots(features)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Rejects documents whose predicted probability of any defect exceeds 0.5.

    `described` is the scratch table of content and metadata features for the training corpus.
    """

    markers: Sequence[np.ndarray]
    pairs: Mapping[str, _ViewModels]
    pseudo_labels: Mapping[str, int]
    described: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, the probability of each defect as `p_<defect>`, and a `keep` flag.

        Texts are never truncated, null text is treated as empty, and a probability of exactly 0.5 keeps the
        row. Duplicate rows and null ids pass through, other columns are ignored, and empty input produces
        empty output.
        """
        return _compute_scores(docs, self._log_odds(docs))

    def score_training_corpus(self) -> DataFrame:
        """Compute `score` for the training corpus from stored features, without rereading the text."""
        content_logits = [
            pair.log_odds("content", F.col("content")) for pair in self.pairs.values()
        ]
        return _compute_scores(
            self.described, self._add_views(content_logits, F.col("metadata"))
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that pass the classifier, unchanged. Requires no shuffle."""
        return docs.filter(
            reduce(and_, (logit <= 0 for logit in self._log_odds(docs).values()))
        )

    def _log_odds(self, docs: DataFrame) -> dict[str, Column]:
        markers = self.markers
        models = [pair.content for pair in self.pairs.values()]

        def predict(texts: pa.Array) -> np.ndarray:
            features = content_features(texts, markers)
            return np.column_stack([model.of(features) for model in models])

        content_logits = _text_features_column(docs, predict)
        return self._add_views(
            [content_logits[i] for i in range(len(models))], metadata_features()
        )

    def _add_views(
        self, content_logits: Sequence[Column], metadata: Column
    ) -> dict[str, Column]:
        return {
            defect: logit + pair.log_odds("metadata", metadata) - pair.prior
            for logit, (defect, pair) in zip(content_logits, self.pairs.items())
        }


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, str] = DEFECT_CONDITIONS,
    training: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Co-train a classifier on `docs` (doc_id, text, lang, source, n_chars), partly labelled by `labels`.

    Null labels are ignored, and conflicting labels resolve to defective. Null text is treated as empty, and
    null metadata as a regular value. Training rows are deduplicated by id. A defect with no positive
    examples rejects nothing. Training is deterministic for given rows and seed. Texts are never truncated
    and other columns are ignored. With no documents or no labels, nothing is rejected.
    """
    conditions = [F.expr(condition) for condition in defects.values()]
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*map(F.bool_or, conditions)).alias("faults")
    )
    sample = materialize(_sample_labelled_docs(docs, doc_labels, training))
    markers, out_of_fold_markers = find_markers(sample, len(defects))

    def featurize(
        df: DataFrame, marker_lists: Sequence[np.ndarray], *columns: Column | str
    ) -> DataFrame:
        content = _text_features_column(
            df, lambda texts: content_features(texts, marker_lists)
        )
        return df.select(
            *columns, content.alias("content"), metadata_features().alias("metadata")
        )

    folds = (
        featurize(
            sample.filter(F.col("fold") == fold),
            marker_lists,
            "doc_id",
            "faults",
            "fold",
        )
        for fold, marker_lists in enumerate(out_of_fold_markers)
    )
    labelled = sorted(union_by_name(folds).collect())
    doc_hash = F.xxhash64(F.lit(training.seed), "doc_id", "text").alias("lot")
    features = materialize(featurize(docs, markers, "doc_id", doc_hash))
    labelled_ids = broadcast_if_small(labels.select("doc_id"))
    unlabelled = features.filter("doc_id IS NOT NULL").join(
        labelled_ids, "doc_id", "left_anti"
    )

    content_dim = content_features(pa.array([""]), markers).shape[1]
    pseudo_labels: list[Row] = []
    pairs = [
        _fit_view_models(i, labelled, pseudo_labels, content_dim, training)
        for i in range(len(defects))
    ]
    for _ in range(training.exchanges):
        is_used = F.array_contains(
            constant_array([row.lot for row in pseudo_labels], "bigint"), F.col("lot")
        )
        pseudo_labels += _select_pseudo_labels(
            unlabelled.filter(~is_used), pairs, training
        )
        pairs = [
            _fit_view_models(i, labelled, pseudo_labels, content_dim, training)
            for i in range(len(defects))
        ]
    pseudo_label_counts = {
        view: sum(row.teacher == view for row in pseudo_labels) for view in _VIEWS
    }
    return QualityClassifier(
        markers, dict(zip(defects, pairs)), pseudo_label_counts, features
    )


def _compute_scores(df: DataFrame, log_odds: Mapping[str, Column]) -> DataFrame:
    probabilities = {
        f"p_{defect}": 1 / (1 + F.exp(-logit)) for defect, logit in log_odds.items()
    }
    scored = df.select(
        "doc_id",
        *(probability.alias(name) for name, probability in probabilities.items()),
    )
    return scored.withColumn(
        "keep", reduce(and_, (F.col(name) <= 0.5 for name in probabilities))
    )


def _text_features_column(
    docs: DataFrame, vectorize: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Apply `vectorize` to the `text` column in an Arrow UDF, returning one float array per row."""
    ship_library(docs.sparkSession)

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [vectorize(texts[chunk]) for chunk in slice_texts(texts)], dtype=np.float32
        )
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return F.arrow_udf(vectorize_batch, "array<float>")(F.make_valid_utf8("text"))


def _sample_labelled_docs(
    docs: DataFrame, doc_labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return a seeded sample of labelled documents with their defect labels (`faults`) and `fold`."""
    seed = F.lit(training.seed)
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(F.xxhash64(seed, "doc_id"), "doc_id").limit(
        training.max_labelled
    )
    rows = docs.select(
        "doc_id", F.struct("text", "lang", "source", "n_chars").alias("doc")
    )
    deduped = (
        rows.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "faults")
        .agg(F.max("doc").alias("doc"))
    )
    # Keep duplicate texts in the same fold; otherwise calibration would reward memorization.
    fold = F.pmod(F.xxhash64(seed, "doc.text"), F.lit(NUM_FOLDS)).cast("int")
    return deduped.select("doc_id", "faults", fold.alias("fold"), "doc.*")


def _select_pseudo_labels(
    unlabelled: DataFrame, pairs: Sequence[_ViewModels], training: TrainingConfig
) -> list[Row]:
    """Select the most confident document per defect, `teacher` view and class in each of `picks` hash buckets.

    A view must be confident both with and without the prior, so class imbalance alone is not enough.
    """
    predictions = [
        F.struct(
            F.lit(defect_index).alias("fault"),
            F.lit(view).alias("teacher"),
            F.lit(pair.prior).alias("prior"),
            pair.log_odds(view, F.col(view)).alias("odds"),
        )
        for defect_index, pair in enumerate(pairs)
        for view in _VIEWS
    ]
    threshold = float(np.log(training.confidence / (1 - training.confidence)))
    scored = unlabelled.select(
        "lot", F.inline(F.array(*predictions)), *_VIEWS
    ).selectExpr("*", "odds > 0 AS faulty")
    confident = scored.filter(
        f"least(odds, odds - prior) >= {threshold} OR greatest(odds, odds - prior) <= {-threshold}"
    )
    window = Window.partitionBy(
        "fault", "teacher", "faulty", F.pmod("lot", F.lit(training.picks))
    )
    ranked = confident.withColumn(
        "place", F.row_number().over(window.orderBy(-F.abs("odds"), "lot"))
    )
    return sorted(ranked.filter("place = 1").collect())


def _fit_view_models(
    defect_index: int,
    labelled: Sequence[Row],
    pseudo_labels: Sequence[Row],
    content_dim: int,
    training: TrainingConfig,
) -> _ViewModels:
    rows = [row for row in labelled if row.faults[defect_index] is not None]
    targets = np.array([row.faults[defect_index] for row in rows], float)
    folds = np.array([row.fold for row in rows], int)

    def fit_view(view: str) -> LinearModel:
        pseudo_rows = [
            row
            for row in pseudo_labels
            if row.fault == defect_index and row.teacher != view
        ]
        features = _build_feature_matrix(rows, view, content_dim)
        pseudo_features = _build_feature_matrix(pseudo_rows, view, content_dim)

        def fit_fold(train_mask: np.ndarray) -> LinearModel:
            pseudo_weight = min(
                1, training.trust * train_mask.sum() / max(len(pseudo_rows), 1)
            )
            return fit_logistic(
                np.concatenate([features[train_mask], pseudo_features]),
                np.append(targets[train_mask], [row.faulty for row in pseudo_rows]),
                np.append(
                    np.ones(train_mask.sum()), np.full(len(pseudo_rows), pseudo_weight)
                ),
                _PENALTIES[view],
            )

        return average_and_calibrate(
            [fit_fold(folds != fold) for fold in range(NUM_FOLDS)],
            features,
            targets,
            folds,
        )

    prior = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    return _ViewModels(*map(fit_view, _VIEWS), prior)


def _build_feature_matrix(
    rows: Sequence[Row], view: str, content_dim: int
) -> np.ndarray:
    if view == "content":
        return np.array([row.content for row in rows], float).reshape(
            len(rows), content_dim
        )
    one_hot = np.zeros((len(rows), METADATA_SLOTS))
    for i, row in enumerate(rows):
        one_hot[i, row.metadata] = 1
    return one_hot
