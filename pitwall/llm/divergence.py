"""Measure how term distributions diverge between the sources of a corpus, per language.

A source that is far from all others, or whose distance is driven by a few unusual terms, should be reviewed
before it is added to a training mix. Only integer arithmetic is used, so results are exactly reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.expressions import null_to_empty
from pitwall.llm.level_bitmaps import (
    GROUP,
    Distance,
    build_level_bitmaps,
    compute_pairwise_distances,
)
from pitwall.llm.shingles import split_at_non_letters
from pitwall.llm.tasks import map_texts
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import union_by_name
from pitwall.plans.numbering import assign_sequential_ids
from pitwall.sources.scratch import materialize

_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, count bigint, n_documents bigint"
)
# Multiplier on the default text slice size when counting terms. Larger slices shuffle fewer partial counts.
_SLICE_SCALE = 8


def absolute_difference(one: Column, other: Column) -> Column:
    return F.abs(one - other)


@dataclass(frozen=True)
class SmoothingConfig:
    """Additive smoothing settings. A language's vocabulary is the terms in at least `min_documents` of its documents.

    A term's share of a group is its count plus `prior`, divided by the sum of those values over the
    vocabulary, multiplied by `scale`, rounded down, plus one.
    """

    min_documents: int = 30
    prior: int = 5
    scale: int = 10**9

    def __post_init__(self) -> None:
        if min(self.min_documents, self.prior, self.scale) < 1:
            raise ValueError("min_documents, prior and scale must be positive")

    def share(self, count_expr: str, total_expr: str) -> Column:
        """Return the smoothed share, using decimals to stay exact for any count. Unused if the vocabulary is empty."""
        denominator = f"greatest({total_expr} + {self.prior} * n_terms, 1)"
        return F.expr(
            f"1 + CAST({count_expr} + {self.prior} AS DECIMAL(19, 0)) * {self.scale}BD DIV {denominator}"
        )


@dataclass(frozen=True)
class TermProfiles:
    """Vocabulary term statistics per group, where a group is a (`lang`, `source`) pair with at least one document.

    `groups` has each group's `total` count, `n_terms` and `absent_share`. `terms` has one row per group and vocabulary
    term it uses, with `count`, `share` and `lang_share`. `bitmaps` encodes the same data by count level.
    """

    groups: DataFrame
    terms: DataFrame
    bitmaps: DataFrame

    def distances(self, distance: Distance = absolute_difference) -> DataFrame:
        """For each group and `other` source in its language, sum `distance` over the vocabulary as `value`.

        `rank` orders sources by descending distance, with ties broken by name.
        """
        return _add_rank(
            compute_pairwise_distances(self.bitmaps, self.groups, distance), "other"
        )

    def overused_terms(
        self, top: int = 50, distance: Distance = absolute_difference
    ) -> DataFrame:
        """Return each group's `top` terms that are overrepresented relative to its language.

        `value` is the `distance` between the two shares. `rank` orders by descending value, with ties broken by term.
        """
        value = distance(F.col("share"), F.col("lang_share")).alias("value")
        overused = self.terms.filter("share > lang_share").select(
            *GROUP, "term", "count", value
        )
        return _add_rank(overused, "term").filter(F.col("rank") <= top)


def profile_sources(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> TermProfiles:
    """Count terms in the full `text` of each document by `lang` and `source`, lowercasing only A-Z.

    A term is a run of ASCII letters and non-ASCII characters. Nulls in these three columns are treated as empty
    strings, and other columns are ignored. Rows are not deduplicated. Groups without terms are retained,
    all distances are 0 in a language with an empty vocabulary, and empty input produces no rows.
    """
    texts = docs.select(*(null_to_empty(name).alias(name) for name in (*GROUP, "text")))
    counts = materialize(_count_terms(texts))
    vocabulary = _vocabulary(counts, smoothing.min_documents)
    vocab_counts = materialize(
        counts.drop("n_documents").join(vocabulary, ["lang", "term"])
    )

    lang_stats = vocabulary.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_count").alias("whole")
    )
    totals = (
        union_by_name([vocab_counts, texts.select(*GROUP)])
        .groupBy(*GROUP)
        .agg(F.sum("count").alias("total"))
    )
    groups = totals.join(lang_stats, "lang", "left").fillna(0)
    groups = materialize(
        groups.withColumn("absent_share", smoothing.share("0", "total"))
    )

    def with_share(df: DataFrame) -> DataFrame:
        return skew_join(df, groups, GROUP, "inner").withColumn(
            "share", smoothing.share("count", "total")
        )

    terms = with_share(vocab_counts).withColumn(
        "lang_share", smoothing.share("lang_count", "whole")
    )
    bitmaps = with_share(build_level_bitmaps(vocab_counts)).select(
        *GROUP, "count", "word", "bits", "share", "absent_share"
    )
    return TermProfiles(
        groups.drop("whole"),
        terms.select(*GROUP, "term", "count", "share", "lang_share"),
        materialize(bitmaps),
    )


def _count_terms(docs: DataFrame) -> DataFrame:
    """Compute `count` and `n_documents` per group and term, pre-aggregating within tasks before the shuffle."""
    partial_counts = map_texts(
        docs, "text", _count_batch_terms, _TERM_COUNTS_SCHEMA, _SLICE_SCALE
    ).repartition(*GROUP, "term")
    sums = [F.sum(name).alias(name) for name in ("count", "n_documents")]
    return partial_counts.groupBy(*GROUP, "term").agg(*sums).filter("term != ''")


def _count_batch_terms(docs: pa.RecordBatch) -> list[pa.Array | np.ndarray]:
    tokens = pc.ascii_split_whitespace(
        pa.array(split_at_non_letters(docs["text"]), pa.binary()).view(pa.string())
    )
    terms = tokens.flatten().dictionary_encode()
    langs, sources = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP
    )
    _, first_rows, groups = np.unique(
        langs * len(docs) + sources, return_index=True, return_inverse=True
    )

    # Pack each occurrence's term, group and document into one integer key, so a single sort gives both counts.
    doc_indices = pc.list_parent_indices(tokens).to_numpy()
    keys = np.sort(
        (terms.indices.to_numpy() * np.int64(len(first_rows)) + groups[doc_indices])
        * len(docs)
        + doc_indices
    )
    starts = np.flatnonzero(np.diff(keys // len(docs), prepend=-1))
    term_ids, group_ids = np.divmod(keys[starts] // len(docs), len(first_rows))
    n_documents = np.add.reduceat(
        np.diff(keys, prepend=-1) != 0, starts, dtype=np.int64
    )
    group_cols = [docs[name].take(first_rows[group_ids]) for name in GROUP]
    return [
        *group_cols,
        terms.dictionary.take(term_ids),
        np.diff(starts, append=len(keys)),
        n_documents,
    ]


def _vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """Build the vocabulary with ids in frequency order, so adjacent counts are similar and bitmap words have few levels."""
    totals = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("n_documents").alias("n_documents")
    )
    frequent_terms = materialize(
        totals.filter(F.col("n_documents") >= min_documents).drop("n_documents")
    )
    return assign_sequential_ids(
        frequent_terms, ["lang", "lang_count", "term"], "term_id"
    )[0]


def _add_rank(df: DataFrame, tiebreak_col: str) -> DataFrame:
    window = Window.partitionBy(*GROUP).orderBy(F.desc("value"), tiebreak_col)
    return df.withColumn("rank", F.row_number().over(window))
