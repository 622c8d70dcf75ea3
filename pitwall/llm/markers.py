"""Learn markers, the words and stems that indicate a fault, from labelled documents.

Abusive words have many inflected forms, and a small labelled sample covers only some of them. Each word
is therefore expanded into several *terms*: the word itself and its stems. A stem can occur once in clean
text by chance, so a document's count for a term is its number of distinct word forms, up to a small cap.

Markers overfit the documents they were learned from. Features for each labelled document are therefore
computed from out-of-fold markers, so that the model learns how predictive they are on unseen data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shingles import (
    HashLists,
    split_unicode_words,
    sizes_to_bounds,
    hash_words,
    mix64,
    word_prefixes,
)
from pitwall.llm.tasks import map_texts
from pitwall.plans.joins import broadcast_if_small
from pitwall.sources.scratch import materialize

NUM_FOLDS = 4

_STEM_BYTES = (4, 5, 6, 7)
_MAX_WORD_FORMS = 4
_LEAST_DOCUMENTS = 3
_LEAST_RATIO = 2
_LEAST_CHI_SQUARE = 25


class Markers(NamedTuple):
    """Marker terms per fault, learned from all labelled documents and with each fold held out."""

    overall: Sequence[np.ndarray]
    without_fold: Sequence[Sequence[np.ndarray]]


class Vocabularies:
    """The distinct `words` of each text, built from space-delimited texts and their word hashes."""

    def __init__(self, texts: Sequence[bytes], hashes: HashLists):
        # Encode each word as its first seven bytes plus a non-zero high byte from its hash, so stemming is a bit mask.
        encoded = word_prefixes(texts, 7) | (hashes.values % 255 + 1) << 56
        self.words, self._occurrences = HashLists(encoded, hashes.bounds).tallied()
        words = self.words.values
        self._terms = [(np.arange(len(words)), mix64(words))]
        for length in _STEM_BYTES:
            stems = words & (256**length - 1)
            word_indices = np.flatnonzero(stems >= 256 ** (length - 1))
            self._terms.append((word_indices, mix64(stems[word_indices])))

    def count_marked(self, markers: np.ndarray, repeats: bool = False) -> np.ndarray:
        """Count each text's distinct words with a term in `markers`. With `repeats`, count every occurrence."""
        prefilter = np.zeros(2**16, bool)
        prefilter[markers.astype(np.uint16)] = True
        is_match = np.zeros(len(self.words.values), bool)
        for word_indices, terms in self._terms:
            candidates = np.flatnonzero(prefilter.take(terms.astype(np.uint16)))
            is_match[word_indices[candidates[np.isin(terms[candidates], markers)]]] = (
                True
            )
        return self.words.count(is_match * self._occurrences if repeats else is_match)

    def forms(self) -> tuple[HashLists, HashLists]:
        """Return the distinct terms of each text and the number of word forms per term."""
        word_indices, terms = map(np.concatenate, zip(*self._terms))
        text_indices = self.words.owners[word_indices]
        order = np.lexsort((terms, text_indices))
        terms = terms[order]
        text_indices = text_indices[order]
        is_first = np.ones(len(terms), bool)
        is_first[1:] = (terms[1:] != terms[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        bounds = sizes_to_bounds(
            np.bincount(text_indices[is_first], minlength=len(self.words))
        )
        counts = np.diff(np.flatnonzero(is_first), append=len(terms))
        return HashLists(terms[is_first], bounds), HashLists(counts, bounds)


def find_markers(sample: DataFrame, n_faults: int) -> Markers:
    """Learn markers from a materialized table of doc_id, `text`, `fold` and `faults` (nullable booleans).

    Documents are deduplicated by text and labels. Every significant term is kept, so the number of
    markers is bounded only by the sample size.
    """
    deduped_ids = sample.groupBy(F.xxhash64("text"), "faults").agg(
        F.min("doc_id").alias("doc_id")
    )
    docs = sample.join(
        broadcast_if_small(materialize(deduped_ids.select("doc_id"))),
        "doc_id",
        "left_semi",
    )
    candidate_terms = (
        _explode_terms(docs.filter("array_contains(faults, true)"))
        .groupBy("term")
        .count()
    )
    candidate_terms = materialize(
        candidate_terms.filter(F.col("count") >= _LEAST_DOCUMENTS).select("term")
    )
    doc_terms = _explode_terms(docs).join(
        broadcast_if_small(candidate_terms), "term", "left_semi"
    )

    split_keys = ["left_out", "fault"]
    class_counts = _aggregate_fold_counts(
        docs.withColumn("uses", F.lit(1)), [], n_faults
    )
    # Safe to broadcast: there is only one row per fault and fold.
    priors = F.broadcast(
        class_counts.selectExpr(*split_keys, "try_divide(bad, bad + good) AS share")
    )
    term_counts = _aggregate_fold_counts(doc_terms, ["term"], n_faults).join(
        priors, split_keys
    )
    chi_square = F.expr(
        "try_divide(pow(bad - (bad + good) * share, 2), (bad + good) * share * (1 - share))"
    )
    overrepresented = term_counts.filter(
        f"bad_docs >= {_LEAST_DOCUMENTS} AND bad >= {_LEAST_RATIO} * good"
    )
    significant_terms = overrepresented.filter(chi_square >= _LEAST_CHI_SQUARE)

    terms_by_fold = [[[] for _ in range(n_faults)] for _ in range(NUM_FOLDS + 1)]
    for held_out, fault, term in significant_terms.select(
        *split_keys, "term"
    ).collect():
        terms_by_fold[held_out][fault].append(term)
    markers = [
        [np.array(terms, np.int64).view(np.uint64) for terms in by_fault]
        for by_fault in terms_by_fold
    ]
    return Markers(overall=markers[NUM_FOLDS], without_fold=markers[:NUM_FOLDS])


def _explode_terms(docs: DataFrame) -> DataFrame:
    """Return one row per document and `term`, with the capped number of word forms in `uses`."""

    def extract_terms(batch: pa.RecordBatch) -> list[Sequence]:
        texts = split_unicode_words(batch["text"])
        terms, form_counts = Vocabularies(texts, hash_words(texts)[0]).forms()
        return [
            batch["fold"],
            batch["faults"],
            terms.to_arrow(),
            form_counts.to_arrow(),
        ]

    utf8_docs = docs.select("fold", "faults", F.make_valid_utf8("text").alias("text"))
    schema = "fold int, faults array<boolean>, term array<bigint>, forms array<bigint>"
    term_arrays = map_texts(utf8_docs, "text", extract_terms, schema)
    terms = term_arrays.selectExpr("fold", "faults", "inline(arrays_zip(term, forms))")
    return terms.withColumn("uses", F.least("forms", F.lit(_MAX_WORD_FORMS)))


def _aggregate_fold_counts(
    df: DataFrame, keys: Sequence[str], n_faults: int
) -> DataFrame:
    """Aggregate counts per key, `fault` and held-out fold (`left_out`, or `NUM_FOLDS` for no holdout).

    `bad_docs` counts positive documents. `bad` and `good` sum `uses` over positive and negative documents.
    """
    metrics = {
        "bad_docs": ("true", "1"),
        "bad": ("true", "uses"),
        "good": ("false", "uses"),
    }
    agg_exprs = [
        F.expr(
            f"sum(if(fold = {fold} AND faults[{fault}] = {label}, {value}, 0)) AS {name}_{fault}_{fold}"
        )
        for fault, fold in product(range(n_faults), range(NUM_FOLDS))
        for name, (label, value) in metrics.items()
    ]

    def build_split_struct(held_out: int, fault: int) -> str:
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out]
        totals = (
            f"{' + '.join(f'{name}_{fault}_{fold}' for fold in train_folds)} AS {name}"
            for name in metrics
        )
        return f"struct({held_out} AS left_out, {fault} AS fault, {', '.join(totals)})"

    split_structs = ", ".join(
        build_split_struct(*split)
        for split in product(range(NUM_FOLDS + 1), range(n_faults))
    )
    return (
        df.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(*keys, f"inline(array({split_structs}))")
    )
