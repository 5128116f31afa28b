"""An edit distance filter that finds candidates by index lookup instead of scanning all pairs.

Partition a line into ``limit + spare`` segments. An edit changes at most one segment, so any line
within distance ``limit`` contains ``spare`` of them unchanged. These can be chosen to have no more
edits than segments on either side, which bounds their position shift (Li et al., "Pass-Join",
2011). This holds for any partitioning, so each line is split where its segments are rarest. The
filter has no false negatives.
"""

from itertools import pairwise

import numpy as np

from pitchledger.llm import arrays

# An index entry has 16 bits for the line id and 16 for the relative position within that line.
MAX_LINES = _SHARES = 1 << 16
MAX_SEGMENT_LENGTH = 8
# N-grams that hash to the same slot are treated as equal, which can only add false positives.
_SLOT_BITS = 19
# Indexed by n-gram length: a multiplier that hashes that many leading bytes of a window and shifts
# out the rest.
_HASH_MULTIPLIERS = np.array(
    [0, *((0x9E3779B97F4A7C15 >> bits | 1) << bits for bits in range(56, -1, -8))],
    np.uint64,
)
# Maximum distance of a segment boundary from its position in an even split.
_DRIFT = 7
_ENTRIES_PER_ROW = 8
_SEGMENTS_PER_BATCH = 1 << 14
_ENTRIES_PER_BATCH = 1 << 15
_HITS_PER_BATCH = 1 << 18


def count_grams(symbols: np.ndarray, lengths: range) -> np.ndarray:
    """Count n-grams by length and hash slot, for use as costs in ``choose_rarest_segments``."""
    windows = arrays.byte_windows(symbols, MAX_SEGMENT_LENGTH)
    counts = [
        np.bincount(_hash_to_slots(windows, length), minlength=1 << _SLOT_BITS)
        for length in lengths
    ]
    return np.array(counts, np.float32)


def choose_rarest_segments(
    symbols: np.ndarray,
    sizes: np.ndarray,
    number: int,
    lengths: range,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the lengths of ``number`` consecutive segments from the start of each line.

    Dynamic programming picks from ``lengths`` to minimise the weighted n-gram frequency.
    """
    span = min(int(sizes.min()), number * lengths[-1])
    line_ids = np.arange(len(sizes))
    positions = np.arange(span)[:, None] + arrays.lengths_to_offsets(sizes)[:-1]
    windows = arrays.byte_windows(symbols, MAX_SEGMENT_LENGTH)[positions]
    costs = [
        table.take(_hash_to_slots(windows, length))
        for table, length in zip(counts, lengths)
    ]
    prev_low = 0
    prev_best = np.zeros((1, len(line_ids)), np.float32)
    backpointers = []
    for step in range(1, number + 1):
        even_boundary = step * span // number
        low = max(even_boundary - _DRIFT, 0)
        high = min(even_boundary + _DRIFT, span) + 1
        # Segments near either end of a line cannot shift far, so they get fewer chance matches.
        weight = step * (number + 1 - step)
        best = np.full((high - low, len(line_ids)), np.inf, np.float32)
        choices = np.zeros(best.shape, np.uint8)
        for length_idx, length in enumerate(lengths):
            start = max(prev_low, low - length)
            end = min(prev_low + len(prev_best), high - length)
            if start < end:
                total = (
                    prev_best[start - prev_low : end - prev_low]
                    + costs[length_idx][start:end] * weight
                )
                ends = slice(start + length - low, end + length - low)
                improved = (total < best[ends]).view(np.uint8)
                np.maximum(
                    choices[ends], improved * np.uint8(length_idx), out=choices[ends]
                )
                np.minimum(best[ends], total, out=best[ends])
        prev_low, prev_best = low, best
        backpointers.append((low, choices))
    cuts = np.empty((len(line_ids), number), np.uint8)
    position = np.full(len(line_ids), span)
    for segment, (low, choices) in reversed(list(enumerate(backpointers))):
        cuts[:, segment] = length = (
            choices.take((position - low) * len(line_ids) + line_ids) + lengths[0]
        )
        position -= length
    return cuts


class GramIndex:
    """An inverted index from n-grams to the lines containing them, sorted by relative position.

    ``symbols`` holds the concatenated lines. Entries are read in whole rows, which is much faster
    and can only add false positives. Each hash slot divides the position range into about as many
    cells as it has rows, so lookups need no search.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, lengths: range):
        self.lengths = lengths
        self.shortest = sizes.min()
        self.longest = sizes.max()
        num_rows = -(-len(symbols) // _ENTRIES_PER_ROW)
        self.lines = np.empty((len(lengths) * num_rows, _ENTRIES_PER_ROW), np.uint16)
        self.cell_bounds = np.zeros(
            len(lengths) * (num_rows + (1 << _SLOT_BITS)) + 1, np.int32
        )
        cells_per_slot = []
        for length_idx, cell_ends in enumerate(
            self.cell_bounds[1:].reshape(len(lengths), -1)
        ):
            rows = self.lines[length_idx * num_rows : (length_idx + 1) * num_rows]
            cells_per_slot.append(
                _fill_cells(
                    cell_ends, *_fill_rows(rows, symbols, sizes, lengths[length_idx])
                )
            )
            cell_ends += length_idx * num_rows
        self.slot_bounds = arrays.lengths_to_offsets(np.concat(cells_per_slot)).astype(
            np.int32
        )

    def look_up(
        self, symbols: np.ndarray, sizes: np.ndarray, cuts: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the first index row and the number of rows to scan for each line and segment."""
        windows = arrays.byte_windows(symbols, MAX_SEGMENT_LENGTH)
        line_starts = arrays.lengths_to_offsets(sizes)[:-1]
        row_ranges = np.empty((2, *cuts.shape), np.int32)
        batch_size = max(_SEGMENTS_PER_BATCH // cuts.shape[1], 1)
        for batch in (
            slice(offset, offset + batch_size)
            for offset in range(0, len(cuts), batch_size)
        ):
            lengths = cuts[batch].astype(np.int64)
            positions = lengths.cumsum(axis=1) - lengths
            slots = _hash_to_slots(
                windows[line_starts[batch, None] + positions], lengths
            )
            slots |= (lengths - self.lengths[0]) << _SLOT_BITS
            first_cell = self.slot_bounds.take(slots)
            num_cells = self.slot_bounds[1:].take(slots) - first_cell
            low, high = first_cell + (
                self._reach(positions, sizes[batch, None], limit) * num_cells >> 16
            )
            # A cell's entries may begin in the last row of an earlier cell.
            start_row = np.maximum(self.cell_bounds.take(low) - 1, 0)
            row_ranges[:, batch] = start_row, np.maximum(
                self.cell_bounds[1:].take(high) - start_row, 0
            )
        return row_ranges

    def hits(self, rows: np.ndarray) -> np.ndarray:
        """Return the number of entries to scan per query line, given row counts from ``look_up``."""
        return rows.sum(axis=1) * _ENTRIES_PER_ROW

    def partners(
        self, starts: np.ndarray, rows: np.ndarray, min_hits: int
    ) -> np.ndarray:
        """Return the (query line, indexed line) pairs with at least ``min_hits`` hits.

        ``starts`` and ``rows`` are the output of ``look_up``.
        """
        offsets = arrays.lengths_to_offsets(self.hits(rows))
        candidates = [np.empty(0, np.int64)]
        for start, end in arrays.chunk_ranges(offsets, _HITS_PER_BATCH):
            row_indices = arrays.concat_ranges(
                starts[start:end].ravel(), rows[start:end].ravel()
            )
            line_ids = self.lines.take(row_indices, axis=0).ravel().astype(np.int32)
            batch_offsets = offsets[start : end + 1] - offsets[start]
            for low, high in pairwise(batch_offsets.tolist()):
                line_ids[low:high].sort()
            shifted_ids = line_ids[min_hits - 1 :]
            match_indices = _sparse_flatnonzero(
                shifted_ids == line_ids[: len(shifted_ids)]
            )
            pairs = (
                batch_offsets[1:].searchsorted(match_indices, "right") + start
            ) << 16 | line_ids[match_indices]
            candidates.append(pairs[arrays.is_run_start(pairs)])
        return np.array(np.divmod(np.concat(candidates), MAX_LINES))

    def _reach(self, places: np.ndarray, sizes: np.ndarray, limit: int) -> np.ndarray:
        """Return the min and max relative position at which each segment can start in a match."""
        segments_before = np.arange(places.shape[1])
        suffix_lengths = sizes - places
        segments_after = segments_before[::-1]
        max_scale = _SHARES / np.maximum(sizes - limit, self.shortest)
        min_scale = _SHARES / np.minimum(sizes, self.longest)
        # The margins allow for rounding in the relative positions.
        low = (
            np.maximum(
                (places - segments_before) * min_scale,
                _SHARES - (suffix_lengths + segments_after) * max_scale,
            )
            - 2
        )
        high = (
            np.minimum(
                (places + segments_before) * max_scale,
                _SHARES - (suffix_lengths - segments_after) * min_scale,
            )
            + 1
        )
        return np.array([low, high], np.int64).clip(0, _SHARES - 1)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Equivalent to ``np.flatnonzero``, but faster when the mask is almost entirely false."""
    packed = np.packbits(mask)
    (nonzero_bytes,) = (packed != 0).nonzero()
    (set_bits,) = np.unpackbits(packed[nonzero_bytes]).view(bool).nonzero()
    return nonzero_bytes[set_bits >> 3] << 3 | set_bits & 7


def _fill_rows(
    rows: np.ndarray, symbols: np.ndarray, sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fill ``rows`` with each n-gram's line id, sorted by hash slot and relative position.

    Returns the slot and relative position of the first entry in each row.
    """
    offsets = arrays.lengths_to_offsets(sizes)
    keys = np.zeros(rows.size, "<i8")
    for start, end in arrays.chunk_ranges(offsets, _ENTRIES_PER_BATCH):
        batch = slice(offsets[start], offsets[end])
        batch_sizes = sizes[start:end]
        slots = _hash_to_slots(
            arrays.byte_windows(symbols[batch], MAX_SEGMENT_LENGTH)[:-1], length
        )
        rel_positions = (
            arrays.concat_ranges(0, batch_sizes)
            * np.repeat(0xFFFFFFFF // batch_sizes, batch_sizes)
            & 0xFFFF0000
        )
        keys[batch] = (
            slots << 32 | rel_positions | np.repeat(np.arange(start, end), batch_sizes)
        )
    keys.sort()
    keys = keys.reshape(rows.shape)
    rows[:] = keys.view("<u2")[:, ::4]
    return keys.view("<i4")[:, 1].copy(), keys.view("<u2")[:, 1].copy()


def _fill_cells(
    cell_ends: np.ndarray, slots: np.ndarray, rel_positions: np.ndarray
) -> np.ndarray:
    """Fill ``cell_ends`` with cumulative row counts and return the number of cells per slot."""
    cells_per_slot = np.bincount(slots, minlength=1 << _SLOT_BITS) + 1
    cells = rel_positions * cells_per_slot[slots] >> 16
    cells += arrays.lengths_to_offsets(cells_per_slot)[slots]
    cell_ends[:] = np.bincount(cells, minlength=len(cell_ends)).cumsum()
    return cells_per_slot.astype(np.int32)


def _hash_to_slots(windows: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hash the first ``lengths`` bytes of each ``arrays.byte_windows`` window to a slot."""
    return (windows * _HASH_MULTIPLIERS.take(lengths) >> (64 - _SLOT_BITS)).view(
        np.int64
    )
