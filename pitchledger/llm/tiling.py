"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 61) - 1


class Tile(NamedTuple):
    """A contiguous token sequence that occurs in both the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length ``min_match``.

    Ties are broken by the earliest position in ``pattern``, then the earliest in ``text``.
    Tiles may appear in any order but never overlap. ``None`` represents an already marked token.
    """
    pattern, text = list(pattern), list(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _longest_match_length(pattern, text, min_match, max_length):
        for tile in _find_matching_tiles(pattern, text, length):
            pattern[tile.pattern_start : tile.pattern_start + length] = [None] * length
            text[tile.text_start : tile.text_start + length] = [None] * length
            tiles.append(tile)
        max_length = length - 1
    return tiles


def _longest_match_length(
    pattern: list, text: list, min_length: int, max_length: int
) -> int:
    """Binary search for the longest match length within the inclusive bounds; return 0 if none."""
    longest, length = 0, max_length
    while min_length <= max_length:
        if next(_find_matching_tiles(pattern, text, length), None):
            longest, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return longest


def _find_matching_tiles(pattern: list, text: list, length: int) -> Iterator[Tile]:
    """Yield a tile for each pattern window and its first matching text window.

    Windows that the caller marks during iteration are skipped.
    """
    windows = list(_iter_window_hashes(pattern, length))
    if not windows:
        return
    pattern_hashes = {digest for _, digest in windows}
    text_starts = defaultdict(list)
    for start, digest in _iter_window_hashes(text, length):
        if digest in pattern_hashes:
            text_starts[digest].append(start)
    for start, digest in windows:
        if digest in text_starts and None not in (
            tokens := pattern[start : start + length]
        ):
            match_start = next(
                (i for i in text_starts[digest] if text[i : i + length] == tokens), None
            )
            if match_start is not None:
                yield Tile(start, match_start, length)


def _iter_window_hashes(tokens: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of ``length`` unmarked tokens."""
    base_power = pow(_HASH_BASE, length, _HASH_MODULUS)
    digest = run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            digest = run_length = 0
            continue
        run_length += 1
        digest = (
            digest * _HASH_BASE
            + token
            - (tokens[end - length] * base_power if run_length > length else 0)
        )
        digest %= _HASH_MODULUS
        if run_length >= length:
            yield end - length + 1, digest
