"""Test source divergence against reference SQL and a term-by-term Python implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm import queries
from pitwall.llm.divergence import SmoothingConfig, profile_sources
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora


def reference_divergence(rows, smoothing, distance, top):
    """Compute the pairwise source distances and overused terms for (doc_id, text, lang, source) rows."""
    counts_by_source = defaultdict(Counter)
    doc_freq = Counter()
    for _, text, lang, source in rows:
        terms = [
            term.lower().decode()
            for term in re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode())
        ]
        counts_by_source[lang or "", source or ""].update(terms)
        doc_freq.update((lang or "", term) for term in set(terms))

    def compute_shares(lang, term_counts):
        vocab = [
            term
            for (term_lang, term), n in doc_freq.items()
            if term_lang == lang and n >= smoothing.min_documents
        ]
        total = sum(term_counts[term] + smoothing.prior for term in vocab)
        return {
            term: 1 + smoothing.scale * (term_counts[term] + smoothing.prior) // total
            for term in vocab
        }

    def rank_by_value(group, values):
        ordered = sorted(
            values.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [
            (*group, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)
        ]

    pairs, terms = [], []
    for (lang, source), term_counts in counts_by_source.items():
        lang_sources = {
            name: counts
            for (source_lang, name), counts in counts_by_source.items()
            if source_lang == lang
        }
        shares, baseline = compute_shares(lang, term_counts), compute_shares(
            lang, sum(lang_sources.values(), Counter())
        )
        other_shares = {
            name: compute_shares(lang, counts)
            for name, counts in lang_sources.items()
            if name != source
        }
        pairs += rank_by_value(
            (lang, source),
            {
                name: sum(distance(shares[t], q[t]) for t in shares)
                for name, q in other_shares.items()
            },
        )
        overused = {
            t: distance(shares[t], baseline[t])
            for t in shares
            if term_counts[t] and shares[t] > baseline[t]
        }
        terms += rank_by_value((lang, source), overused)[:top]
    return pairs, terms


def make_edge_case_corpus():
    """Build a corpus skewed toward one source.

    Other sources have no terms, identical texts, or a language whose terms are all filtered out.
    """
    rng = random.Random(5)
    sources = ["big"] * 6 + ["é", "😀", "￮", "z", None, ""]
    rows = [
        (
            corpora.generate_text(n, rng.randrange(120)).title(),
            rng.choice(["en", "en", None]),
            rng.choice(sources),
        )
        for n in range(150)
    ]
    rows += [(text, "en", "odd") for text in corpora.EDGE_CASE_TEXTS * 3]
    rows += [
        (corpora.generate_text("long", corpora.LONG_DOC_WORD_COUNT), "en", "long"),
        ("12 34", "en", "digits"),
    ]
    rows += [("ba ko ba", "en", source) for source in ("twin b", "twin a")]
    rows += [("only once", "rare", "a"), (None, "rare", "b"), ("ba", "lonely", "a")]
    rows_with_ids = [(n if n % 9 else None, *row) for n, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[:4]


def test_matches_sql_on_sample_corpus(spark, sample_dir):
    result = queries.source_divergence(spark, sample_dir)
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    corpora.assert_rows_match_sql(result, sample_dir, queries.SOURCE_DIVERGENCE_SQL)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", corpora.get_executed_plan(result)
    )


@pytest.mark.parametrize(
    "squared", [False, True], ids=["absolute", "squared and without broadcasts"]
)
def test_matches_reference_on_edge_cases(spark, request, configure, squared):
    rows = make_edge_case_corpus()
    smoothing = SmoothingConfig(min_documents=3, prior=2, scale=10**6)
    options, distance = {}, lambda p, q: abs(p - q)
    if squared:
        request.getfixturevalue("as_if_huge")
        configure(
            {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.pitwall.sliceRows": 0}
        )
        options["distance"] = distance = lambda p, q: (p - q) * (p - q)
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, "documents", rows), "term count share rank value n"
    )
    profiles = profile_sources(docs, smoothing)
    expected_pairs, expected_terms = reference_divergence(
        rows, smoothing, distance, top=7
    )
    assert ("rare", "a", "b", 0, 1) in expected_pairs
    assert_same_rows(profiles.distances(**options), expected_pairs)
    assert_same_rows(
        profiles.overused_terms(7, **options).drop("count"), expected_terms
    )


def test_bitmaps_set_one_bit_per_term_for_each_source_and_count(spark):
    profiles = profile_sources(
        corpora.table(spark, "documents", make_edge_case_corpus()),
        SmoothingConfig(min_documents=2),
    )
    group_cols = ["lang", "source", "count"]
    bit_counts = profiles.bitmaps.groupBy(*group_cols).agg(F.sum(F.bit_count("bits")))
    assert_same_rows(
        bit_counts, collect_rows(profiles.terms.groupBy(*group_cols).agg(F.count("*")))
    )
    assert profiles.bitmaps.count() < 0.6 * profiles.terms.count()


def test_shares_are_exact_when_intermediate_product_overflows_long(spark):
    count, total = 3 * 10**12 + 1, 9 * 10**12 + 7
    result = (
        spark.range(1)
        .select(F.lit(10).alias("n_terms"))
        .select(SmoothingConfig().share(f"{count}L", f"{total}L"))
    )
    assert result.first()[0] == 1 + 10**9 * (count + 5) // (total + 50)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.source_divergence(spark, corpora.write(tmp_path)).isEmpty()
