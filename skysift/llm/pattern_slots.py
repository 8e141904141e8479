"""Find the words in a text that can only be detected as identifiers by a learned pattern."""

import re
from collections.abc import Iterable, Iterator, Set
from itertools import compress, count
from operator import add

from xxhash import xxh3_128_digest

from skysift.llm.identifiers import (
    CANDIDATE_KIND,
    DIGIT_OR_AT,
    TOKEN,
    Mention,
    context_patterns,
    find_mentions,
    uncovered_spans,
    normalized,
)

_WORD = re.compile(r"\w+")
_WORD_AND_GAP = re.compile(r"\w++[^\w\n]*+")
_GAP_AND_WORD = re.compile(r"(?<![^\w\n])[^\w\n]*+\w++")


class SlotFinder:
    """Matches many patterns at once, using set lookups on each word's left and right context."""

    def __init__(self, patterns: Iterable[str]):
        self._patterns = set(patterns)
        self._lefts = {p.removesuffix("{}") for p in self._patterns}
        self._rights = {p.removeprefix("{}") for p in self._patterns}

    def discard(self, pattern: str) -> None:
        """Remove a pattern from the matcher, if present."""
        self._patterns.discard(pattern)
        self._lefts.discard(pattern.removesuffix("{}"))
        self._rights.discard(pattern.removeprefix("{}"))

    def find(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield ``(pattern, word)`` for each plain word that fills a pattern's slot."""
        word_indices = self._places(text) if self._patterns else None
        if not word_indices:
            return
        starts = [word.start() for word in _WORD.finditer(text)]
        candidate_starts = {starts[i] for i in word_indices if 0 <= i < len(starts)}
        for word in _plain_words_at(text, candidate_starts):
            for pattern in context_patterns(text, word):
                if pattern in self._patterns:
                    yield pattern, text[word.start : word.end]

    def _places(self, text: str) -> set[int]:
        """Return the indices of the words that may be adjacent to a pattern's literal text."""
        # Lowercasing a dotted capital I adds a combining mark, which would split its word in two.
        if "İ" in text:
            return set(range(len(_WORD.findall(text))))
        normalized_text = "\n".join(map(normalized, text.split("\n")))
        left_contexts = _WORD_AND_GAP.findall(normalized_text)
        right_contexts = _GAP_AND_WORD.findall(normalized_text)
        return {
            *compress(count(1), map(self._lefts.__contains__, left_contexts)),
            *compress(
                count(2),
                map(
                    self._lefts.__contains__, map(add, left_contexts, left_contexts[1:])
                ),
            ),
            *compress(count(-1), map(self._rights.__contains__, right_contexts)),
        }


def instance_of(spelling: str) -> bytes:
    """Hash an identifier so that intermediate tables do not store it in plaintext."""
    return xxh3_128_digest(spelling.encode())


def find_words(text: str, instances: Set[bytes]) -> list[Mention]:
    """Return every mention of a plain word whose hash is in ``instances``, in any context."""
    if instances.isdisjoint(map(instance_of, set(TOKEN.findall(text)))):
        return []
    starts = [
        word.start()
        for word in TOKEN.finditer(text)
        if instance_of(word[0]) in instances
    ]
    return list(_plain_words_at(text, starts))


def _plain_words_at(text: str, positions: Iterable[int]) -> Iterator[Mention]:
    """Yield the words at these positions that have no digit or ``@`` and are in no other mention."""
    pending_positions = [len(text), *sorted(positions, reverse=True)]
    for gap in uncovered_spans(text, find_mentions(text)):
        for token in TOKEN.finditer(text, *gap):
            if pending_positions[-1] < token.end():
                while pending_positions[-1] < token.end():
                    position = pending_positions.pop()
                if position >= token.start() and not DIGIT_OR_AT.search(token[0]):
                    yield Mention(*token.span(), CANDIDATE_KIND)
