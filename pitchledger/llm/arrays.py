"""Vectorized NumPy and Arrow helpers for processing batches of texts.

Variable-length lists are stored as a flat array plus offsets: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: odd, with well-distributed bits.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_NON_ASCII_SYMBOLS_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a 256-entry lookup table marking the bytes in the character class ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xff]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. Unsigned sums wrap on overflow."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive lists into index ranges of about ``chunk_size`` values, keeping lists whole."""
    chunk_starts = np.flatnonzero(is_run_start(offsets[:-1] // chunk_size)).tolist()
    return pairwise([*chunk_starts, len(offsets) - 1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array, viewing uint64 as int64 because Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signed)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array without copying the bytes. Inverse of ``to_bytes``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def dictionary_encode_strings(
    arrays: Sequence[pa.Array],
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings across ``arrays`` and each input string's dictionary index."""
    chunks = pa.chunked_array(arrays).dictionary_encode().chunks
    indices = pa.chunked_array(
        [chunk.indices for chunk in chunks], pa.int32()
    ).to_numpy()
    return chunks[-1].dictionary if chunks else arrays[0], indices


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return sliding windows of 4 or 8 bytes as little-endian integers, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` in 8-byte blocks."""
    windows = byte_windows(data, 8)
    lengths = ends - starts
    head = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head ^ lengths.astype(np.uint64) * _GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    block_indices = concat_ranges(1, block_counts)
    block_starts = np.repeat(starts[long_spans], block_counts) + 8 * block_indices
    tail = (
        windows[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], block_counts) - block_starts, 8)
        ]
    )
    hashes[long_spans] += sum_lists(
        mix64(tail ^ block_indices.astype(np.uint64) * _MIX_MULTIPLIER_1),
        lengths_to_offsets(block_counts),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padded at the end."""
    combined = hashes.copy()
    for shift in range(1, n):
        combined *= _GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. ``bounds`` holds the per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray = ALPHANUMERIC
) -> WordSpans:
    """Split each text into maximal runs of the bytes selected by ``word_byte_mask``."""
    data, offsets = to_bytes(texts)
    is_word_byte = word_byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII runs other than letters, marks or digits with a space."""
    lowercased = pc.utf8_lower(texts)
    data, _ = to_bytes(lowercased)
    non_ascii = pa.scalar(data[data > 127].tobytes()).cast(pa.string())
    if not pc.match_substring_regex(non_ascii, _NON_ASCII_SYMBOLS_PATTERN).as_py():
        return lowercased
    return pc.replace_substring_regex(lowercased, _NON_ASCII_SYMBOLS_PATTERN, " ")


def normalise(texts: pa.Array) -> pa.Array:
    """Normalize texts to lowercase runs of letters, marks and digits joined by single spaces."""
    data, offsets = to_bytes(fold(texts))
    is_word_byte = ALPHANUMERIC.take(data)
    keep_mask = is_word_byte.copy()
    keep_mask[1:] |= is_word_byte[:-1]
    normalized = np.maximum(data * is_word_byte, np.uint8(ord(" ")))[keep_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return pc.ascii_trim(to_string_array(normalized, offsets), " ")
