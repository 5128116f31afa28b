"""A bit-parallel q-gram lower bound on edit distance, for all pairs from two sets of lines.

Consider non-overlapping q-grams of one line. Each edit destroys at most one of them, and with the
lines aligned at their centres, ``limit`` edits shift an intact one by at most half that many
positions. So if more than ``limit`` are missing near their position in the other line, the pair is
not similar. Greedily selecting the missing q-gram that ends first maximises the count.

A bit plane holds one bit per pair: one row per line of ``ours``, with 64 lines of ``theirs`` packed
into each word.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, islice, pairwise

import numpy as np

# Hash slot collisions count as matches, which can only lower the bound. Slot 0 means no q-gram.
_SLOT_BITS = 14
_POSITION_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def centred_grams(
    symbols: np.ndarray, sizes: np.ndarray, length: int, span: int
) -> np.ndarray:
    """Return the hash slot of the q-gram ending at each position, indexed by position and line.

    ``symbols`` holds the concatenated lines, each of which is centred within ``span`` positions.
    """
    positions = np.arange(span)[:, None]
    padding = (span - sizes) // 2
    valid = (positions >= padding) & (positions < padding + sizes)
    padded = np.zeros(valid.shape, np.uint8)
    padded.T[valid.T] = symbols
    hashes = padded * _HASH_MULTIPLIER
    for _ in range(length - 1):
        hashes[1:] = (hashes[:-1] + padded[1:]) * _HASH_MULTIPLIER
    valid &= positions >= padding + length - 1
    return ((hashes >> (32 - _SLOT_BITS)).astype(np.uint16) + 1) * valid


def close_by_grams(
    ours: np.ndarray, theirs: np.ndarray, length: int, step: int, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of lines whose edit distance may be within ``limits``.

    ``ours`` and ``theirs`` come from ``centred_grams``, and ``limits`` applies per line of
    ``ours``. Its q-grams are probed every ``step`` positions; ``step`` must divide ``length``.
    """
    tables = _missing_gram_bitmaps(theirs, (int(limits.max()) + 1) // 2)
    probes = islice(zip(tables, ours, strict=True), 0, None, step)
    missing = (table.take(slots, axis=0, mode="clip") for table, slots in probes)
    candidates = ~_exceeds_limits(
        _count(_select_disjoint_grams(missing, length // step)), limits
    )
    rows, words = np.nonzero(candidates)
    bits = np.unpackbits(
        candidates[rows, words].astype("<u8").view(np.uint8), bitorder="little"
    )
    word_idx, bit_idx = np.divmod(np.flatnonzero(bits.view(bool)), 64)
    our_idx = rows[word_idx]
    their_idx = words[word_idx] * 64 + bit_idx
    in_bounds = their_idx < theirs.shape[1]
    return our_idx[in_bounds], their_idx[in_bounds]


def _missing_gram_bitmaps(grams: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """For each position, yield a bitmap per slot of the lines lacking it within ``radius``."""
    span, num_lines = grams.shape
    words, shifts = np.divmod(np.arange(num_lines), 64)
    bits = np.uint64(1) << shifts.astype(np.uint64)
    table = np.full(((1 << _SLOT_BITS) + 1, words[-1] + 1), ~np.uint64(0))
    entering, leaving = (
        slots.astype(np.int64, order="C") * table.shape[1] + words
        for slots in _find_run_endpoints(grams, 2 * radius + 1)
    )
    flat_table = table.ravel()
    for position in range(-radius, span):
        if position + radius < span:
            np.subtract.at(flat_table, entering[position + radius], bits)
        if position > radius:
            np.add.at(flat_table, leaving[position - radius - 1], bits)
        if position >= 0:
            table[0] = 0
            yield table


def _find_run_endpoints(
    grams: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two copies of ``grams``, keeping only the first and only the last slot of each run.

    A run consists of occurrences of one slot in a line, at most ``max_gap`` positions apart.
    """
    starts, ends = grams.T.copy(), grams.T.copy()
    keys = starts.astype(np.uint32) << _POSITION_BITS | np.arange(
        len(grams), dtype=np.uint32
    )
    keys.sort()
    lines, ranks = np.nonzero(np.diff(keys) <= max_gap)
    starts[lines, keys[lines, ranks + 1] % (1 << _POSITION_BITS)] = 0
    ends[lines, keys[lines, ranks] % (1 << _POSITION_BITS)] = 0
    return starts.T, ends.T


def _select_disjoint_grams(
    missing: Iterable[np.ndarray], group_size: int
) -> Iterator[np.ndarray]:
    """For each group of overlapping q-grams, yield the pairs for which a missing one is selected.

    To avoid overlap, a q-gram selected in the next group must not be at an earlier offset in it.
    """
    allowed = []
    for planes in batched(missing, group_size):
        for plane, mask in zip(planes, allowed):
            plane &= mask
        for previous, plane in pairwise(planes):
            plane |= previous
        *allowed, selected = planes
        if allowed:
            unselected = ~selected
            for mask in allowed:
                mask |= unselected
        yield selected


def _count(planes: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Sum the planes per bit into binary digits, least significant first. Overwrites the planes."""
    # Buffer planes of equal weight until there are three, which limits carry propagation.
    pending = [[] for _ in range(_POSITION_BITS)]
    for plane in planes:
        for level in pending:
            if len(level) < 2:
                level.append(plane)
                break
            level[0], plane = _carry_save_add(level[0], level.pop(), plane)
    digits, carry = [], np.zeros_like(pending[0][0])
    for first, *rest in filter(None, pending):
        digit, carry = _carry_save_add(
            first, rest[0] if rest else np.zeros_like(first), carry
        )
        digits.append(digit)
    return [*digits, carry]


def _carry_save_add(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bit planes and return the sum and carry planes. Overwrites the inputs."""
    second ^= first
    first ^= third
    third ^= second
    first |= second
    first ^= third
    return third, first


def _exceeds_limits(digits: list[np.ndarray], limits: np.ndarray) -> np.ndarray:
    """Return a bit plane of the pairs whose count exceeds the limit for their row."""
    limits = np.minimum(limits, (1 << len(digits)) - 1)[:, None]
    exceeds = np.uint64(0)
    for level, digit in enumerate(digits):
        exceeds = np.where(limits >> level & 1, exceeds & digit, exceeds | digit)
    return exceeds
