"""Vectorized word splitting and shingling, producing 64-bit hashes in flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.tasks import encode_utf8

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps separators to spaces."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


_WHITESPACE_TABLE = _build_translation_table(b"\t\n\v\f\r")
_PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_NON_LETTER_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


def split_at_space(texts: pa.Array) -> list[bytes]:
    """Return each text as space-separated words with A-Z lowercased. Only ASCII whitespace is a delimiter."""
    return [text.translate(_WHITESPACE_TABLE) for text in encode_utf8(texts)]


def split_at_punctuation(texts: pa.Array) -> list[bytes]:
    """Like `split_at_space`, but treat every non-alphanumeric ASCII character as a delimiter."""
    return [text.translate(_PUNCTUATION_TABLE) for text in encode_utf8(texts)]


def split_at_non_letters(texts: pa.Array) -> list[bytes]:
    """Like `split_at_punctuation`, but also treat ASCII digits as delimiters."""
    return [text.translate(_NON_LETTER_TABLE) for text in encode_utf8(texts)]


def split_unicode_words(texts: pa.Array) -> list[bytes]:
    """Like `split_at_punctuation`, but normalize case and punctuation in all Unicode scripts."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return split_at_punctuation(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values + _GOLDEN_RATIO_64
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(size)` for each size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


@dataclass(frozen=True)
class HashLists:
    """A ragged array with one list of hashes per text. List `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def count(self, weights: np.ndarray) -> np.ndarray:
        """Count each text's values, weighted by a boolean mask or by integer weights."""
        return np.diff(sizes_to_bounds(weights)[self.bounds])

    def distinct(self) -> HashLists:
        """Return each list sorted and deduplicated."""
        return self._without_repeats()[0]

    def tallied(self) -> tuple[HashLists, np.ndarray]:
        """Return the `distinct` lists and the frequency of each value within its text."""
        distinct, is_boundary = self._without_repeats()
        return distinct, np.diff(np.flatnonzero(is_boundary))

    def _without_repeats(self) -> tuple[HashLists, np.ndarray]:
        """Return the deduplicated lists and a mask of the boundaries between runs of equal sorted values."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        is_boundary[self.bounds] = True
        return (
            HashLists(
                values[is_boundary[:-1]], sizes_to_bounds(is_boundary)[self.bounds]
            ),
            is_boundary,
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def _locate_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts and return the 8-byte window at each offset, plus each word's start and length."""
    joined = b" ".join([b"", *texts, b" " * 8])
    in_word = np.frombuffer(joined, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    return windows, boundaries[::2], boundaries[1::2] - boundaries[::2]


def word_prefixes(texts: Sequence[bytes], length: int) -> np.ndarray:
    """Return the first `length` bytes (at most 8) of each space-separated word as a little-endian integer."""
    windows, starts, lengths = _locate_words(texts)
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, length)]


def hash_words(texts: Sequence[bytes]) -> tuple[HashLists, np.ndarray]:
    """Return the hashes of each text's space-separated words, and the byte length of each word."""
    windows, starts, lengths = _locate_words(texts)

    # Read each word in 8-byte chunks, and hash each chunk with its distance from the end of the word.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        windows[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining.view(np.uint64)),
        sizes_to_bounds(chunk_counts)[:-1],
    )

    text_starts = sizes_to_bounds([len(text) + 1 for text in texts])
    return HashLists(hashes, np.searchsorted(starts, text_starts)), lengths


def hash_shingles(words: HashLists, width: int) -> HashLists:
    """Hash each shingle of `width` words, in order. A shorter text yields one shingle; an empty one yields none."""
    sizes = words.sizes
    # Zero-pad each text so that a short text's shingle does not overlap the next text.
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[np.arange(len(words.values)) + width * words.owners] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    starts = words.bounds[:-1] + width * np.arange(len(words))
    return HashLists(
        mix64(hashes[np.repeat(starts, counts) + concat_ranges(counts)]),
        sizes_to_bounds(counts),
    )


def spelled_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of a text as word tuples rather than hashes."""
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
