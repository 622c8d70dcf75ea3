"""Detect license text in full documents using template automata. Requires no shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.license_catalog import CATALOG, LicenseTemplate
from pitwall.llm.shingles import split_at_punctuation
from pitwall.llm.tasks import rows_to_columns, map_texts
from pitwall.llm.templates import Template

_FINDING_SCHEMA = "struct<wording: int, label: string, strength: double, first_word: bigint, n_words: bigint>"


class LicenseScanner:
    """Matches a catalog against a text, running each template wherever one of its start words occurs."""

    def __init__(self, catalog: Sequence[LicenseTemplate] = CATALOG):
        self._catalog = catalog
        self._templates = [Template(entry.markup) for entry in catalog]
        self._vocabulary = set().union(
            *(template.mandatory for template in self._templates)
        )

    def scan(self, words: Sequence[bytes]) -> list[tuple[int, str, float, int, int]]:
        """Return each match as (catalog index, label, strength, word offset, word count)."""
        present_words = self._vocabulary.intersection(words)
        candidates_by_word = defaultdict(list)
        for index, template in enumerate(self._templates):
            if template.mandatory <= present_words:
                for word in template.openers:
                    candidates_by_word[word].append(index)
        return [
            (
                index,
                self._catalog[index].label,
                self._catalog[index].strength,
                start,
                length,
            )
            for start, word in enumerate(words if candidates_by_word else ())
            if word in candidates_by_word
            for index in candidates_by_word[word]
            if (length := self._templates[index].match(words, start))
        ]


def scan_licenses(
    docs: DataFrame, catalog: Sequence[LicenseTemplate] = CATALOG
) -> DataFrame:
    """Return doc_id, `n_words`, ordered `findings`, their `labels` and a `score` for each row of `docs`.

    Each finding has `wording` (the catalog index), `label`, `strength`, `first_word` (zero-based) and
    `n_words`. Findings may overlap. The score is the maximum strength, or 0 if nothing matches. Words
    are runs of digits, letters and non-ASCII characters; null text has no words.

    Null ids and duplicate rows are preserved, other columns are ignored, and texts are never truncated.
    Empty input produces empty output.
    """
    scanner = LicenseScanner(catalog)

    def scan_batch(batch: pa.RecordBatch) -> list[Sequence]:
        tokenized = (text.split() for text in split_at_punctuation(batch["text"]))
        return [
            batch["doc_id"],
            *rows_to_columns(
                [(len(words), scanner.scan(words)) for words in tokenized], 2
            ),
        ]

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    scanned = map_texts(
        texts,
        "text",
        scan_batch,
        f"doc_id bigint, n_words bigint, findings array<{_FINDING_SCHEMA}>",
    )
    score = F.coalesce(F.array_max("findings.strength"), F.lit(0.0))
    return scanned.withColumns(
        {"labels": format_labels(F.col("findings")), "score": score}
    )


def format_labels(findings: Column) -> Column:
    """Return the distinct labels in `findings` as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(findings["label"])), ",")
