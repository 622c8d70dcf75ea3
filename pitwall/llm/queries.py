"""Corpus queries: each function takes `(spark, data_dir)` and applies one operator to the tables there.

Where all or part of a result can be expressed in plain SQL, a DuckDB reference query is defined next to
the function, and the tests validate the function against it.
"""

from __future__ import annotations

import os
import secrets
import warnings
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.capture_index import index_captures
from pitwall.llm.decontamination import contamination_report
from pitwall.llm.divergence import profile_sources
from pitwall.llm.exact_duplicates import group_exact_duplicates
from pitwall.llm.expressions import constant_array
from pitwall.llm.license_catalog import NAME_TEMPLATES
from pitwall.llm.licenses import format_labels, scan_licenses
from pitwall.llm.main_text import extract_main_text
from pitwall.llm.mixing import MixConfig, plan_mix, cyclic_weights
from pitwall.llm.near_duplicates import NearDedupConfig, group_near_duplicates
from pitwall.llm.pseudonyms import pseudonymize
from pitwall.llm.quality import train_classifier
from pitwall.llm.tables import read_table
from pitwall.llm.token_counts import count_tokens
from pitwall.llm.warc import write_archive
from pitwall.llm.whitening import fit_whitening
from pitwall.sources.scratch import scratch_path

TRAINING_MIX = MixConfig(cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)
SECRET_CONFIG_KEY = "spark.pitwall.pseudonymSecret"

_TOKENIZER_FILENAME = "piece_bpe_32k.model"
_WHITENED_COMPONENTS = 32
# The pages table has no fetch timestamp.
_UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)
# Generated once so that pseudonyms are consistent across all queries in a run.
_EPHEMERAL_SECRET = secrets.token_hex(32)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret set in `SECRET_CONFIG_KEY`, or else a random key on a cluster and a public key locally.

    The random key is not persisted, so its pseudonyms cannot be reversed later or matched across runs.
    """
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    if not spark.sparkContext.master.startswith("local"):
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is unset, so this run uses a random key: "
            "no later run can restore or repeat its pseudonyms",
            stacklevel=2,
        )
        return _EPHEMERAL_SECRET
    warnings.warn(
        f"{SECRET_CONFIG_KEY} is unset, so anyone can undo these pseudonyms",
        stacklevel=2,
    )
    return "trial run"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a training mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).usage()


MIX_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), shares(step, per_weight) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT sum(source_size * if(2 * source_size < weight * per_weight, -0.5, 1.5))::DOUBLE
               / sum(if(2 * source_size < weight * per_weight, 0, weight))
        FROM sources
    )
    FROM shares WHERE step < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(per_weight) FROM shares)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs_df, benchmark_df)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, using the model in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILENAME
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model_path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDedupConfig(shingle_words=4)
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    return pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be low quality or toxic, and flag whether to keep it."""
    docs_df = read_table(spark, data_dir, "documents")
    return train_classifier(
        docs_df, read_table(spark, data_dir, "labels")
    ).score_training_corpus()


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all licenses detected in each document, and where it names any of the four common ones."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    base_df = scanned_df.withColumn(
        "base", F.filter("findings", lambda x: x["wording"] < len(NAME_TEMPLATES))
    )
    return base_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base")).alias("base_labels"),
        "labels",
        "score",
    )


LICENSE_NAMES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
), phrases AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS phrase
    FROM placed
), found AS (
    SELECT doc_id, place, label FROM phrases JOIN (VALUES
        ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
        ('cc by ', 'cc-by'), ('mit license ', 'mit')
    ) AS names(name, label) ON starts_with(phrase, name)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch space and return the index entry for each capture."""
    pages_df = read_table(spark, data_dir, "pages")
    index_df = index_captures(
        write_archive(pages_df, scratch_path(spark, "archive"), _UNKNOWN_TIME)
    )
    return index_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )


REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_page, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_page, NULL) AS refers_to
FROM payloads
"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to every other source and its top 50 overrepresented terms, per language."""
    profiles = profile_sources(read_table(spark, data_dir, "documents"))
    pairs_df = profiles.distances()
    terms_df = profiles.overused_terms(top=50)
    return pairs_df.selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    ).union(terms_df.selectExpr("lang", "source", "'term'", "term", "value", "rank"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), of_language AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, coalesce(used, 0) AS n,
           1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources LEFT JOIN of_language USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL) USING (lang, source, term)
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(a.p - b.p)), 0) AS value
    FROM shares a JOIN shares b
        ON a.lang = b.lang AND a.source != b.source AND a.term IS NOT DISTINCT FROM b.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding as `floor(64 * e) + 1000000` and return its top 32 whitened components.

    Rows are dropped if `fit_whitening` excludes them or an element would overflow a long.
    """
    # NaN sorts above every number, and array_contains never returns false for an array with a null element.
    is_valid = """array_min(embedding) > -1.4e17 AND array_max(embedding) < 1.4e17
        AND NOT array_contains(embedding, float('NaN'))"""
    quantized = F.expr(
        "transform(embedding, e -> if(abs(e) < 1.4e17, floor(64 * double(e)) + 1000000, NULL))"
    )
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_valid)
        .withColumn("x", quantized)
    )
    model = fit_whitening(vectors_df, "x", _WHITENED_COMPONENTS)
    fitted_df = vectors_df.filter(
        f"size(embedding) = {len(model.mean) or 'NULL'}"
    ).select("vec_id", "x")
    whitened_df = model.apply(fitted_df, "x").withColumn(
        "deviation", _scaled_squared_deviation(fitted_df, model.n)
    )
    # Every fitted vector has components. An inner explode would recompute the whitening just to check that.
    components = F.posexplode_outer("whitened").alias("place", "value")
    return whitened_df.select("vec_id", "deviation", components).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        constant_array(model.explained.tolist(), "double")[F.col("place")].alias(
            "explained"
        ),
        F.lit(model.identity_error(fitted_df, "x")).alias("identity_error"),
    )


def _scaled_squared_deviation(vectors_df: DataFrame, n: int) -> Column:
    """Return n² times the exact squared distance of `x` from the mean of `n` vectors; null on long overflow."""
    elements_df = vectors_df.selectExpr("posexplode_outer(x)")
    sums_df = elements_df.groupBy("pos").agg(F.expr("sum(CAST(col AS DECIMAL(28, 0)))"))
    means = [divmod(int(total), n) for _, total in sorted(sums_df.collect())]
    quotients, remainders = (
        np.array([mean[i] for mean in means], np.int64) for i in (0, 1)
    )

    @F.arrow_udf("bigint")
    def sum_squared_deviations(x: pa.Array) -> pa.Array:
        centered = x.flatten().to_numpy().reshape(len(x), len(quotients)) - quotients
        # Integers wrap around at 2^64. A float estimate detects that, and a negative sum reveals smaller overflows.
        exact, approx = (
            ((n * diffs - remainders) ** 2).sum(axis=1)
            for diffs in (centered, centered.astype(float))
        )
        return pa.array(exact, mask=(approx > 1.5 * 2**63) | (exact < 0))

    return sum_squared_deviations("x")


DEVIATIONS_SQL = """
WITH entries AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(64 * unnest(embedding)::DOUBLE)::HUGEINT + 1000000 AS x
    FROM embeddings WHERE len(embedding) = len(list_filter(embedding, lambda entry: isfinite(entry)))
), gaps AS (
    SELECT vec_id, count(*) OVER dimension AS n, n * x - sum(x) OVER dimension AS gap
    FROM entries WINDOW dimension AS (PARTITION BY place)
)
SELECT vec_id, unnest(range(1, least(count(*), 32) + 1))::INT AS component, n,
       sum(gap * gap)::BIGINT AS deviation
FROM gaps GROUP BY vec_id, n
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the one with the highest ID in each group as kept."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
