"""Feature extraction for the quality classifier's two co-training views.

The content view uses only the text, and the metadata view uses only the crawl metadata.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.markers import Vocabularies
from pitwall.llm.shingles import split_unicode_words, hash_shingles, hash_words
from pitwall.llm.tasks import encode_utf8

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
# Character classes and their approximate frequencies in ordinary prose.
_CHARACTER_CLASSES = (
    (ascii_uppercase, 0.03),
    (digits, 0.0),
    (_SENTENCE_PUNCTUATION, 0.03),
    ("".join(char for char in punctuation if char not in _SENTENCE_PUNCTUATION), 0.0),
    (" \t", 0.16),
    ("\n", 0.005),
)
# Pseudo-counts that smooth ratios toward ordinary prose, reducing noise in very short texts.
_PRIOR_BYTES, _PRIOR_WORDS = 40, 8
# Long texts contain a few marker words by chance, so use their frequency as well as their count.
# Count repeats too: there are few distinct insults, so their share of the vocabulary shrinks as a text grows.
_MARKER_STEPS = (1, 2, 3)
_TELLING_MARKER_SHARE = 0.01

_SOURCE_SLOTS = 128
_LANGUAGE_SLOTS = 32
_LENGTH_SLOTS = 32
METADATA_SLOTS = _SOURCE_SLOTS + _LANGUAGE_SLOTS + _LENGTH_SLOTS


def content_features(texts: pa.Array, markers: Sequence[np.ndarray]) -> np.ndarray:
    """Return one feature row per text: character and word ratios, repetition, and usage of each marker list."""
    encoded = encode_utf8(texts)
    sizes = np.array([len(text) for text in encoded])
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    ratios = [
        (byte_counts[:, list(chars.encode())].sum(axis=1) + prior * _PRIOR_BYTES)
        / (sizes + _PRIOR_BYTES)
        for chars, prior in _CHARACTER_CLASSES
    ]

    tokens = split_unicode_words(texts)
    words, lengths = hash_words(tokens)
    vocabularies = Vocabularies(tokens, words)
    trigrams = hash_shingles(words, 3)
    n_distinct = vocabularies.words.sizes
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.bounds[:-1][words.sizes > 0]] = False
    # Word counts, each paired with its approximate frequency in ordinary prose.
    word_counts = (
        (words.count(lengths <= 3), 0.4),
        (words.count(lengths >= 15), 0.01),
        (words.count(repeats_previous), 0.0),
        (words.sizes - n_distinct, 0.2),
        (trigrams.sizes - trigrams.distinct().sizes, 0.0),
    )
    ratios += [
        (count + prior * _PRIOR_WORDS) / (words.sizes + _PRIOR_WORDS)
        for count, prior in word_counts
    ]

    marker_features = []
    for marker_list in markers:
        n_matches = vocabularies.count_marked(marker_list, repeats=True)
        marker_features += [n_matches >= threshold for threshold in _MARKER_STEPS]
        marker_features.append(
            np.minimum(
                n_matches / (words.sizes + _PRIOR_WORDS) / _TELLING_MARKER_SHARE, 1
            )
        )
    return np.column_stack([*ratios, *np.sqrt(ratios), *marker_features])


def metadata_features() -> Column:
    """Return one-hot indices (below `METADATA_SLOTS`) for the source, language and log2 length bucket."""
    length_bucket = F.coalesce(F.floor(F.log2("n_chars")) + 1, F.lit(0))
    return F.array(
        F.pmod(F.xxhash64("source"), F.lit(_SOURCE_SLOTS)),
        _SOURCE_SLOTS + F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_SLOTS)),
        _SOURCE_SLOTS
        + _LANGUAGE_SLOTS
        + F.least(length_bucket, F.lit(_LENGTH_SLOTS - 1)),
    ).cast("array<int>")
