"""Compile a byte-pair encoding (BPE) vocabulary into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE tokenization of its text if and only if every adjacent pair is
unchanged when encoded on its own (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A nondeterministic finite automaton can therefore match pieces left to right, tracking only the last
one. Subset construction makes it deterministic: a state is the set of partially matched pieces, and
a transition emits the number of tokens that all of those candidates have completed.

The full transition table would have billions of entries, so transitions are compiled lazily and
cached. The cache is cleared when it exceeds its size limit.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from pitwall.llm.shingles import concat_ranges

_NEVER = 2**31 - 1
_CODE_POINTS = 0x110000
# Symbol 0 ends a text, 1 to 4 are out-of-vocabulary characters by UTF-8 length, and the rest are pieces.
END, _FIRST_CHARACTER = 0, 5
# Decoded text never contains a surrogate, so one is safe to use as the sentinel for `END`.
END_MARK = "\ud800"
WORD_MARK = "▁"

_TOKEN_BITS = 8
_CACHE_BITS = 21
_MOST_TRANSITIONS = 500_000
_MOST_FOLLOWER_SETS = 8192


class _MergeStep(NamedTuple):
    """A step in merging a piece: its outer symbols, the maximum rank merged so far, and the next rank."""

    first: int
    last: int
    reached: int
    pending: int


class MergeRules:
    """Adjacency rules for BPE pieces, where the highest score merges first and the leftmost breaks ties."""

    def __init__(self, scores: Mapping[str, float]):
        self.pieces = sorted(scores)
        self.characters = [piece for piece in self.pieces if len(piece) == 1]
        if not set("".join(self.pieces)) <= set(self.characters):
            raise ValueError("every character of a piece must be a piece itself")
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}

        histories = [_merge_history(piece, ranks, piece_ids) for piece in self.pieces]
        self._usable = np.array([bool(history) for history in histories])
        self._starts = np.cumsum([0, *map(len, histories)])
        self._moments = np.array(
            [step for history in histories for step in history], np.int32
        )
        self._owners = np.repeat(np.arange(len(histories)), np.diff(self._starts))
        self._by_first = np.argsort(self._moments[:, 0], kind="stable")
        self._first_starts = np.searchsorted(
            self._moments[self._by_first, 0], np.arange(len(piece_ids) + 1)
        )

        merges = [
            (piece_ids[piece[:split]], piece_ids[piece[split:]], ranks[piece])
            for piece in self.pieces
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        ]
        self._joins = np.array(sorted(merges), np.int32).reshape(-1, 3)
        self._join_starts = np.searchsorted(
            self._joins[:, 0], np.arange(len(piece_ids) + 1)
        )

    def followers(self, piece_id: int | None) -> int:
        """Return a bitmask of the pieces that can follow `piece_id`, or start a sequence if it is None.

        Adjacent pieces each follow their own merge order. A pair is invalid if, at any overlapping
        step, the merge across their boundary takes priority over the next merge within either piece.
        """
        allowed = self._usable.copy()
        left_steps = (
            []
            if piece_id is None
            else self._moments[
                self._starts[piece_id] : self._starts[piece_id + 1]
            ].tolist()
        )
        for _, last_symbol, left_max_rank, left_next_rank in left_steps:
            merges = self._joins[
                self._join_starts[last_symbol] : self._join_starts[last_symbol + 1]
            ]
            _, right_symbols, ranks = merges[merges[:, 2] < left_next_rank].T
            if not len(right_symbols):
                continue
            counts = (
                self._first_starts[right_symbols + 1]
                - self._first_starts[right_symbols]
            )
            right_steps = self._by_first[
                np.repeat(self._first_starts[right_symbols], counts)
                + concat_ranges(counts)
            ]
            boundary_rank = np.repeat(ranks, counts)
            right_max_rank = self._moments[right_steps, 2]
            right_next_rank = self._moments[right_steps, 3]
            overlaps = (
                left_max_rank <= np.maximum(right_max_rank, right_next_rank)
            ) & (right_max_rank < max(left_max_rank, left_next_rank))
            allowed[
                self._owners[right_steps[overlaps & (boundary_rank <= right_next_rank)]]
            ] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def narrow(
        self, prefix: str, first_id: int, candidate_mask: int
    ) -> tuple[int, int]:
        """Filter candidates by `prefix` and return the new first id and mask. Bit 0 is piece `first_id`."""
        stop = first_id + candidate_mask.bit_length()
        low = bisect_left(self.pieces, prefix, first_id, stop)
        high = bisect_left(self.pieces, prefix + chr(_CODE_POINTS - 1), low, stop)
        return low, (candidate_mask >> (low - first_id)) & ((1 << (high - low)) - 1)


def _merge_history(
    piece: str, ranks: Mapping[str, int], piece_ids: Mapping[str, int]
) -> list[_MergeStep]:
    """Return the merge steps that build a piece from its characters, or an empty list if it is unreachable."""
    symbols, history, max_rank = list(piece), [], -1
    while True:
        pair_ranks = [
            ranks.get(left + right, _NEVER) for left, right in zip(symbols, symbols[1:])
        ]
        next_rank = min(pair_ranks, default=_NEVER)
        history.append(
            _MergeStep(
                piece_ids[symbols[0]], piece_ids[symbols[-1]], max_rank, next_rank
            )
        )
        if next_rank == _NEVER:
            return history if len(symbols) == 1 else []
        index = pair_ranks.index(next_rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        max_rank = max(max_rank, next_rank)


class _PartialMatch(NamedTuple):
    """A prefix read so far, its candidate pieces, and the number of unemitted tokens preceding it."""

    prefix: str
    first: int
    options: int
    owed: int


class _State(NamedTuple):
    """The last piece and unemitted token count if the text ended here, plus partial matches of longer pieces."""

    last: int | None = None
    owed: int = 0
    guesses: tuple[_PartialMatch, ...] = ()


class Transducer:
    """Processes many symbol sequences in lockstep. States are integer ids, and `START` is the initial state."""

    START = 0

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._alphabet = _FIRST_CHARACTER + len(rules.characters)
        utf8_limits = [0, 0x80, 0x800, 0x10000, _CODE_POINTS]
        self._symbol_of = np.repeat(
            np.arange(1, 5, dtype=np.int32), np.diff(utf8_limits)
        )
        self._symbol_of[list(map(ord, rules.characters))] = np.arange(
            _FIRST_CHARACTER, self._alphabet
        )
        self._symbol_of[ord(" ")] = self._symbol_of[ord(WORD_MARK)]
        self._symbol_of[ord(END_MARK)] = END
        self._followers: dict[int | None, int] = {}
        self._forget()

    def _forget(self) -> None:
        self._states = [_State()]
        self._numbers = {_State(): self.START}
        self._transitions: dict[int, int] = {}
        # Direct-mapped cache of recent transitions, indexed by key hash for vectorized NumPy lookups.
        self._cached_keys = np.full(2**_CACHE_BITS, -1, np.int64)
        self._cached_moves = np.zeros(2**_CACHE_BITS, np.int32)

    def trim(self, state: int) -> int:
        """Clear the transition cache if it exceeds its limit. Return the possibly reassigned id of `state`."""
        current_state = self._states[state]
        if len(self._transitions) > _MOST_TRANSITIONS:
            self._forget()
        return self._number(current_state)

    def symbols(self, text: str) -> np.ndarray:
        return self._symbol_of.take(
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        )

    def run_all(
        self, states: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state through its column of `steps`. Return the final states and emitted token counts."""
        states, token_counts = states.astype(np.int64), np.zeros(len(states), np.int64)
        for symbols in steps:
            keys = states * self._alphabet + symbols
            slots = ((keys * 0x2545F4914F6CDD1D) >> (64 - _CACHE_BITS)) & (
                2**_CACHE_BITS - 1
            )
            transitions = self._cached_moves.take(slots)
            cache_misses = np.flatnonzero(self._cached_keys.take(slots) != keys)
            for index, key, slot in zip(
                cache_misses.tolist(),
                keys[cache_misses].tolist(),
                slots[cache_misses].tolist(),
            ):
                transitions[index] = self._cached_moves[slot] = self._move(key)
                self._cached_keys[slot] = key
            token_counts += transitions & (2**_TOKEN_BITS - 1)
            states = (transitions >> _TOKEN_BITS).astype(np.int64)
        return states, token_counts

    def run_one(self, state: int, symbols: np.ndarray) -> tuple[int, int]:
        token_count = 0
        for symbol in symbols.tolist():
            state, emitted = divmod(
                self._move(state * self._alphabet + symbol), 2**_TOKEN_BITS
            )
            token_count += emitted
        return state, token_count

    def _move(self, key: int) -> int:
        """Return the packed (next state, emitted token count) transition for a packed (state, symbol) key."""
        if (transition := self._transitions.get(key)) is None:
            state, symbol = divmod(key, self._alphabet)
            next_state, emitted = self._compile(self._states[state], symbol)
            transition = self._transitions[key] = (
                self._number(next_state) << _TOKEN_BITS | emitted
            )
        return transition

    def _number(self, state: _State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _followers_of(self, piece_id: int | None) -> int:
        if piece_id not in self._followers:
            if len(self._followers) >= _MOST_FOLLOWER_SETS:
                del self._followers[next(iter(self._followers))]
            self._followers[piece_id] = self._rules.followers(piece_id)
        return self._followers[piece_id]

    def _compile(self, state: _State, symbol: int) -> tuple[_State, int]:
        if symbol < _FIRST_CHARACTER:
            # No piece spans an end or byte-fallback symbol, and the symbol's value is its own token count.
            return _State(), state.owed + symbol
        character = self._rules.characters[symbol - _FIRST_CHARACTER]
        last_piece = None
        pending_tokens = 0
        active_matches = []
        for match in (
            *state.guesses,
            _PartialMatch("", 0, self._followers_of(state.last), state.owed),
        ):
            prefix = match.prefix + character
            first_id, candidate_mask = self._rules.narrow(
                prefix, match.first, match.options
            )
            # The encoding of a text is unique, so exactly one partial match completes a piece.
            if candidate_mask & 1 and self._rules.pieces[first_id] == prefix:
                last_piece = first_id
                pending_tokens = match.owed + 1
                candidate_mask = candidate_mask - 1
            if candidate_mask:
                active_matches.append((prefix, first_id, candidate_mask, match.owed))
        emitted = min(
            [pending_tokens, *(prior_tokens for *_, prior_tokens in active_matches)]
        )
        partial_matches = tuple(
            _PartialMatch(*fields, prior_tokens - emitted)
            for *fields, prior_tokens in active_matches
        )
        return _State(last_piece, pending_tokens - emitted, partial_matches), emitted
