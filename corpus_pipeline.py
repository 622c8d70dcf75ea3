"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymize and mix.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve the columns of `docs`,
including extra columns with any name. Every stage processes texts of any length without truncation
and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontamination import drop_contaminated
from pitwall.llm.mixing import plan_mix
from pitwall.llm.near_duplicates import drop_near_duplicates
from pitwall.llm.pseudonyms import pseudonymize_text
from pitwall.llm.quality import train_classifier
from pitwall.llm.queries import TRAINING_MIX, get_pseudonym_secret
from pitwall.llm.tables import read_table
from pitwall.sources.scratch import IterationScratch, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or abusive documents, using a classifier co-trained on `docs`.

    Null text is treated as empty, and other nulls as regular values. Duplicate rows get the same
    prediction, and a document with a probability of exactly 0.5 is kept.
    """
    return train_classifier(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Rows with a null id and documents with no words never match.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows are checked independently; null text is kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and adjust `n_chars` by the change in text length.

    All rows and null values are preserved.
    """
    text = pseudonymize_text(F.col("text"), get_pseudonym_secret(spark))
    pseudonymized = docs.select(F.struct("*").alias("doc"), text.alias("new_text"))
    length_delta = F.coalesce(F.length("new_text") - F.length("doc.text"), F.lit(0))
    doc = F.col("doc").withField("text", F.col("new_text"))
    doc = doc.withField("n_chars", F.col("doc.n_chars") + length_delta)
    return pseudonymized.select(doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the passages of the training mix, each with its document, shard, block and text.

    Null sources and ids are treated as regular values. Duplicate rows count once, documents with no
    words produce no passages, and the earlier source wins a tie for a block.
    """
    return plan_mix(docs, TRAINING_MIX).passages(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each output in scratch space until the next stage ends."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = IterationScratch(spark)
    for _, stage in STAGES:
        with scratch.next():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
