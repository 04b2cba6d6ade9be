"""Greedy string tiling with running Karp-Rabin matching, based on Wise, "String Similarity via Greedy String Tiling and
Running Karp-Rabin Matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003
_FIRST_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least `min_match` tokens.

    Ties are broken by the earliest position in the pattern, then in the text. Long matches are found first,
    and their tokens are excluded from the searches for shorter ones.
    """
    pattern_unmarked = [True] * len(pattern)
    text_unmarked = [True] * len(text)
    tiles = []
    search_length = max(min_match, _FIRST_SEARCH_LENGTH)
    while True:
        heap = sorted(
            _find_maximal_matches(
                pattern, pattern_unmarked, text, text_unmarked, search_length
            )
        )
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            length = -neg_length
            unmarked = [
                pattern_unmarked[p + offset] and text_unmarked[t + offset]
                for offset in range(length)
            ]
            if all(unmarked):
                pattern_unmarked[p : p + length] = text_unmarked[t : t + length] = [
                    False
                ] * length
                tiles.append(Tile(p, t, length))
                continue
            for is_unmarked, run in groupby(unmarked):
                run_length = len(list(run))
                if is_unmarked and run_length >= search_length:
                    heapq.heappush(heap, (-run_length, p, t))
                p, t = p + run_length, t + run_length
        if search_length == min_match or sum(pattern_unmarked) < min_match:
            return tiles
        search_length = max(min_match, search_length // 2)


def _find_maximal_matches(
    pattern: Sequence[int],
    pattern_unmarked: list[bool],
    text: Sequence[int],
    text_unmarked: list[bool],
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for each maximal unmarked match of at least `search_length` tokens."""

    def is_unmarked_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return (
            in_bounds
            and pattern[p] == text[t]
            and pattern_unmarked[p]
            and text_unmarked[t]
        )

    starts_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, pattern_unmarked, search_length):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in (
        _rolling_hashes(text, text_unmarked, search_length) if starts_by_hash else ()
    ):
        for p in starts_by_hash.get(window_hash, ()):
            if not is_unmarked_match(p - 1, t - 1):
                length = 0
                while is_unmarked_match(p + length, t + length):
                    length += 1
                if length >= search_length:
                    yield -length, p, t


def _rolling_hashes(
    tokens: Sequence[int], unmarked: list[bool], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of `width` consecutive unmarked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    window_hash = run_length = 0
    for end, token in enumerate(tokens):
        if not unmarked[end]:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (base_power * tokens[end - width] if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield end - width + 1, window_hash
