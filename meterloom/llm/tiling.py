"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 20
_RADIX, _PRIME = 1_000_003, (1 << 61) - 1


class Tile(NamedTuple):
    """A match of ``length`` tokens, starting at index ``in_pattern`` in the pattern and ``in_text`` in the text."""

    in_pattern: int
    in_text: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until none reaches ``min_match_length``.

    Tiles never overlap, but may occur in any order. Ties in length are broken by the earliest position in
    the pattern, then the earliest position in the text.
    """
    tiling = _Tiling(pattern, text)
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match_length)
    while True:
        matches = []
        for match in tiling.maximal_matches(search_length):
            if match.length > 2 * search_length:
                search_length = match.length
                break
            matches.append(match)
        else:
            tiling.mark(matches, search_length)
            if search_length == min_match_length:
                return tiling.tiles
            search_length = max(search_length // 2, min_match_length)


class _Tiling:
    def __init__(self, pattern: Sequence[int], text: Sequence[int]):
        self._pattern, self._text = pattern, text
        # A marked sentinel after the last token stops matches at both ends, since index -1 also refers to it.
        self._in_pattern = bytearray(len(pattern)) + b"\1"
        self._in_text = bytearray(len(text)) + b"\1"
        self.tiles: list[Tile] = []

    def maximal_matches(self, search_length: int) -> Iterator[Tile]:
        """Yield unmarked matches that cannot be extended and whose first ``search_length`` tokens have equal hashes."""
        starts_by_hash = defaultdict(list)
        for start, hash_value in _rolling_hashes(
            self._pattern, self._in_pattern, search_length
        ):
            starts_by_hash[hash_value].append(start)
        for text_pos, hash_value in (
            _rolling_hashes(self._text, self._in_text, search_length)
            if starts_by_hash
            else ()
        ):
            for pattern_pos in starts_by_hash.get(hash_value, ()):
                if not self._agree(pattern_pos - 1, text_pos - 1):
                    match_length = search_length
                    while self._agree(
                        pattern_pos + match_length, text_pos + match_length
                    ):
                        match_length += 1
                    yield Tile(pattern_pos, text_pos, match_length)

    def mark(self, matches: list[Tile], min_length: int) -> None:
        """Mark matches as tiles, longest first. Partially covered matches are trimmed and requeued if long enough."""
        queue = [
            (-length, pattern_pos, text_pos)
            for pattern_pos, text_pos, length in matches
        ]
        heapify(queue)
        while queue:
            neg_length, pattern_pos, text_pos = heappop(queue)
            length = -neg_length
            pattern_slice = slice(pattern_pos, pattern_pos + length)
            text_slice = slice(text_pos, text_pos + length)
            masks = self._in_pattern[pattern_slice], self._in_text[text_slice]
            # Earlier tiles are at least as long as this match, so they can only cover its ends.
            start = max(mask.find(0) for mask in masks)
            end = min(mask.rfind(0) for mask in masks) + 1
            if end - start == length and start == 0:
                if self._pattern[pattern_slice] == self._text[text_slice]:
                    self._in_pattern[pattern_slice] = self._in_text[text_slice] = (
                        b"\1" * length
                    )
                    self.tiles.append(Tile(pattern_pos, text_pos, length))
            elif end and end - start >= min_length:
                heappush(queue, (start - end, pattern_pos + start, text_pos + start))

    def _agree(self, pattern_pos: int, text_pos: int) -> bool:
        unmarked = not self._in_pattern[pattern_pos] and not self._in_text[text_pos]
        return unmarked and self._pattern[pattern_pos] == self._text[text_pos]


def _rolling_hashes(
    tokens: Sequence[int], marked: bytearray, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
    outgoing_weight = pow(_RADIX, length, _PRIME)
    hash_value = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if marked[position]:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _RADIX
            + token
            - (
                tokens[position - length] * outgoing_weight
                if run_length > length
                else 0
            )
        ) % _PRIME
        if run_length >= length:
            yield position - length + 1, hash_value
