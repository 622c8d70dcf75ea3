"""Compile text templates written in SPDX matching markup into word-level automata.

`<<beginOptional>> ... <<endOptional>>` marks optional text and can be nested.
`<<var;name="holder";match=".{1,8}">>` marks a replaceable region of 1 to 8 words; `.+` and `.*` are
unbounded. `<<var;name="subject";match="software|the work">>` marks a region with fixed alternatives. Any other
pattern is rejected. All remaining words must match exactly, ignoring case, punctuation and whitespace.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_VARIABLE = re.compile(r'var;.*\bmatch="([^"]*)".*', re.DOTALL)
_ANY_WORDS = re.compile(r"\.\{(\d+),(\d+)\}")
_PATTERN_SYNTAX = re.compile(r"[][(){}*+?^$\\]")


class _Fragment(NamedTuple):
    """A template fragment: bitmasks of its possible first and last positions, and whether it can be empty."""

    first: int = 0
    last: int = 0
    optional: bool = True


class Template:
    """A position automaton (Glushkov, 1961) with one state per template word and one bit per state.

    A match contains all `mandatory` words and begins with one of the `openers`.
    """

    def __init__(self, markup: str):
        self._follows: list[int] = []
        self._positions: dict[bytes | None, int] = {None: 0}
        self.mandatory: set[bytes] = set()

        stack = [_Fragment()]
        for index, segment in enumerate(_MARKUP.split(markup)):
            if index % 2 == 0:
                fragment = self._phrase(_words(segment))
                self.mandatory.update(_words(segment) if len(stack) == 1 else ())
            elif segment == "beginOptional":
                stack.append(_Fragment())
                continue
            elif segment == "endOptional" and len(stack) > 1:
                fragment = stack.pop()._replace(optional=True)
            elif variable_match := _VARIABLE.fullmatch(segment):
                fragment = self._variable(variable_match[1])
            else:
                raise ValueError(f"unexpected markup <<{segment}>>")
            stack[-1] = self._chain(stack[-1], fragment)

        self._whole = stack.pop()
        if stack or self._whole.optional or self._whole.first & self._positions[None]:
            raise ValueError(
                "a template must close its optional regions and begin with fixed wording"
            )
        self.openers = {
            word
            for word, positions in self._positions.items()
            if positions & self._whole.first
        }

    def _word(self, word: bytes | None) -> _Fragment:
        """Add a position that matches `word`, or any word if it is None."""
        bit = 1 << len(self._follows)
        self._follows.append(0)
        self._positions[word] = self._positions.get(word, 0) | bit
        return _Fragment(bit, bit, False)

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _bits(left.last):
            self._follows[position] |= right.first
        return _Fragment(
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
            left.optional and right.optional,
        )

    def _phrase(self, words: Sequence[bytes | None]) -> _Fragment:
        phrase = _Fragment()
        for word in words:
            phrase = self._chain(phrase, self._word(word))
        return phrase

    def _variable(self, pattern: str) -> _Fragment:
        if limits := _ANY_WORDS.fullmatch(pattern):
            min_words = int(limits[1])
            max_words = int(limits[2])
            optional_tail = _Fragment()
            for _ in range(max_words - min_words):
                optional_tail = self._chain(self._word(None), optional_tail)._replace(
                    optional=True
                )
            return self._chain(self._phrase([None] * min_words), optional_tail)
        if pattern in (".+", ".*"):
            wildcard = self._word(None)
            return self._chain(wildcard, wildcard)._replace(optional=pattern == ".*")
        if _PATTERN_SYNTAX.search(pattern):
            raise ValueError(f"unsupported pattern {pattern!r} in a replaceable region")
        first_masks, last_masks, optional_flags = zip(
            *(self._phrase(_words(alt)) for alt in pattern.split("|"))
        )
        return _Fragment(sum(first_masks), sum(last_masks), any(optional_flags))

    def match(self, words: Sequence[bytes], start: int) -> int:
        """Return the length in words of the longest match beginning at `start`, or 0 if there is none."""
        next_states, longest_match = self._whole.first, 0
        for index in range(start, len(words)):
            active_states = next_states & (
                self._positions.get(words[index], 0) | self._positions[None]
            )
            if not active_states:
                break
            if active_states & self._whole.last:
                longest_match = index + 1 - start
            next_states = 0
            for position in _bits(active_states):
                next_states |= self._follows[position]
        return longest_match


def _words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


def _bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit
