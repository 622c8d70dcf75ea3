"""Exact token counts for a SentencePiece BPE model, without materializing the tokens.

The model is compiled into a counting transducer. Each task splits its texts into short chunks at
arbitrary character positions and processes thousands of chunks in lockstep. This gives each chunk a
map from its possible entry states to an exit state and token count. A parallel prefix scan composes
the maps, so one long text is counted as fast as many short ones. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitwall.llm.shingles import sizes_to_bounds
from pitwall.llm.tasks import map_texts, encode_utf8
from pitwall.llm.transducer import END_MARK, WORD_MARK, MergeRules, Transducer

_CHUNK_SIZE = 128
_CHUNKS_PER_BATCH = 4096
# The state rarely depends on more than the last word, so a short lookback is enough to predict it.
_LOOKBACK_LENGTH = 24
# Texts whose token counts differ if a model uses another algorithm, normalization or whitespace rule.
_PROBE_TEXTS = (
    " ",
    "a",
    "  Two  spaces\tand\r\nlines ",
    "ﬁ ① Ａ é \x00 🏁𐍈",
    "<s>unbelievably 2024</s>",
)


class _ChunkMaps(NamedTuple):
    """State maps for consecutive chunks, with one entry per (chunk, entry state) pair.

    The run starts at entry 0. `following` indexes the next chunk's entry for this entry's exit state.
    """

    exits: np.ndarray
    tokens: np.ndarray
    following: np.ndarray


def _map_chunks(
    transducer: Transducer, chunks: np.ndarray, start_state: int
) -> _ChunkMaps:
    """Run each chunk from its predicted entry state, then from any other exit state of the previous chunk."""
    num_chunks = len(chunks)
    steps = np.ascontiguousarray(chunks.T)
    predicted_states, _ = transducer.run_all(
        np.full(num_chunks - 1, transducer.START), steps[-_LOOKBACK_LENGTH:, :-1]
    )
    entry_states = np.append(start_state, predicted_states)
    exit_states, token_counts = transducer.run_all(entry_states, steps)
    mispredictions = np.flatnonzero(exit_states[:-1] != predicted_states).tolist()

    exit_states = exit_states.tolist()
    token_counts = token_counts.tolist()
    next_entries = [*range(1, num_chunks), 0]
    extra_entries: dict[tuple[int, int], int] = {}
    for entry in mispredictions:
        for chunk in range(entry + 1, num_chunks):
            state = exit_states[entry]
            existing_entry = (
                chunk
                if state == entry_states[chunk]
                else extra_entries.get((chunk, state))
            )
            next_entries[entry] = (
                len(exit_states) if existing_entry is None else existing_entry
            )
            if existing_entry is not None:
                break
            entry = extra_entries[chunk, state] = len(exit_states)
            state, emitted = transducer.run_one(state, chunks[chunk])
            exit_states.append(state)
            token_counts.append(emitted)
            next_entries.append(0)
    return _ChunkMaps(
        np.array(exit_states), np.array(token_counts), np.array(next_entries)
    )


def _prefix_scan(maps: _ChunkMaps, num_chunks: int) -> tuple[np.ndarray, int]:
    """Return the cumulative token count at the end of each chunk, and the final state.

    Uses pointer jumping: each step composes every map with its successor, doubling the chunks it spans.
    """
    entries = np.zeros(1, np.int64)
    prefix_counts = np.zeros(1, np.int64)
    jumps, span_counts = maps.following, maps.tokens
    while len(entries) < num_chunks:
        entries, prefix_counts = np.append(entries, jumps[entries]), np.append(
            prefix_counts, prefix_counts + span_counts[entries]
        )
        jumps, span_counts = jumps[jumps], span_counts + span_counts[jumps]
    entries = entries[:num_chunks]
    return prefix_counts[:num_chunks] + maps.tokens[entries], int(
        maps.exits[entries[-1]]
    )


class TokenCounter:
    """Counts the tokens `SentencePieceProcessor.encode` would return for a BPE model with byte fallback.

    Raises `ValueError` for other model types and for models that normalize their input.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        self._rules = MergeRules(
            {
                model.id_to_piece(piece_id): model.get_score(piece_id)
                for piece_id in normal_ids
            }
        )
        if self.count(_PROBE_TEXTS).tolist() != [
            len(model.encode(probe)) for probe in _PROBE_TEXTS
        ]:
            raise ValueError(
                f"{model_file} is not a plain byte-pair model with byte fallback"
            )

    def __getstate__(self) -> dict:
        """Serialize only the merge rules. Each Python worker compiles transitions on demand."""
        return {"_rules": self._rules}

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._rules)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        # Prefix each text with the model's word marker and pad it with end markers to a chunk boundary.
        chunk_counts = [
            (len(text) + 1) // _CHUNK_SIZE + 1 if text else 0 for text in texts
        ]
        stream = "".join(
            (WORD_MARK + text).ljust(_CHUNK_SIZE * num_chunks, END_MARK)
            for text, num_chunks in zip(texts, chunk_counts)
            if text
        )
        transducer = self._transducer
        state = Transducer.START
        totals = [np.zeros(1, np.int64)]
        for offset in range(0, len(stream), _CHUNK_SIZE * _CHUNKS_PER_BATCH):
            chunks = transducer.symbols(
                stream[offset : offset + _CHUNK_SIZE * _CHUNKS_PER_BATCH]
            ).reshape(-1, _CHUNK_SIZE)
            maps = _map_chunks(transducer, chunks, transducer.trim(state))
            cumulative_counts, state = _prefix_scan(maps, len(chunks))
            totals.append(totals[-1][-1] + cumulative_counts)
        return np.diff(np.concatenate(totals)[sizes_to_bounds(chunk_counts)])


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and an `over_limit` flag for each row of `docs`.

    No BOS or EOS token is added, and special-token strings are treated as plain text. Null text counts
    as empty and has no tokens. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input gives empty output. Texts are never truncated. `model_file` is read on the driver,
    and the broadcast size is proportional to its vocabulary.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(model_file))

    def count_batch(batch: pa.RecordBatch) -> list[Sequence]:
        encoded = encode_utf8(batch["text"])
        token_counts = counter.value.count(
            [text.decode(errors="replace") for text in encoded]
        )
        return [batch["doc_id"], [len(text) for text in encoded], token_counts]

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    counts = map_texts(
        texts, "text", count_batch, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
