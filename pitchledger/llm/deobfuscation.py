"""Restore obfuscated words with a noisy-channel model.

The channel may replace letters with homoglyphs (``1d10t``), insert separators between them
(``i d i o t``) or repeat them (``idiooot``). The candidate letters for each observed character form
a lattice, and Viterbi decoding finds the most likely path under both the channel and a character
n-gram model of the corpus. Text with none of these patterns has only one path and is left unchanged.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm import arrays
from pitchledger.llm.frames import rebatch, texts

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
_SEPARATORS = " ._*-"

# Channel costs (negative log probabilities) within a span that looks obfuscated.
_SUBSTITUTION_COST = 0.5
_SEPARATOR_COST = 0.2
_REPETITION_COST = 0.7
_WORD_BREAK_COST = 2.0
_STRAY_SYMBOL_COST = 12.0

# The model uses 4-grams of 5-bit symbols: a word break, a-z, and five buckets for other letters.
_ORDER, _SYMBOL_BITS = 4, 5
_ALPHABET_SIZE = 1 << _SYMBOL_BITS
_BREAK, _FIRST_OTHER = 0, 27
_UNIFORM_SMOOTHING_WEIGHT = 0.005
_SPAN_CACHE_SIZE = 100_000

_IS_LETTER = arrays.build_byte_mask(rb"[a-z\x80-\xff]")
_IS_LATIN = arrays.build_byte_mask(rb"[a-z]")
_IS_SYMBOL = arrays.build_byte_mask(f"[{re.escape(''.join(HOMOGLYPHS))}]".encode())
_IS_SEPARATOR = arrays.build_byte_mask(f"[{_SEPARATORS}]".encode())
_IS_WORD_TERMINATOR = arrays.build_byte_mask(rb"[!|+*]")


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all documents and return its negative log probabilities.

    The table has a fixed size of 4 MB. Lower-order models are interpolated with Witten-Bell
    smoothing, and an empty corpus gives a uniform distribution.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ALPHABET_SIZE**_ORDER, np.int64)
        for batch in rebatch(batches):
            np.add.at(counts, _extract_ngrams(batch["text"]), 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"gram": seen, "count": counts[seen]})

    partial_counts = (
        texts(docs).select("text").mapInArrow(count_ngrams, "gram bigint, count bigint")
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_ALPHABET_SIZE**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for order in range(1, _ORDER + 1):
        order_counts = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
        num_successors = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + num_successors * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    probs = (
        1 - _UNIFORM_SMOOTHING_WEIGHT
    ) * probs + _UNIFORM_SMOOTHING_WEIGHT / _ALPHABET_SIZE
    return -np.log(probs).astype(np.float32).ravel()


def _extract_ngrams(batch: pa.Array) -> np.ndarray:
    """Return a bit-packed n-gram for each letter and word end, with context limited to its word."""
    joined = " ".join([*arrays.fold(batch).to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    non_ascii_symbols = _FIRST_OTHER + code_points % (_ALPHABET_SIZE - _FIRST_OTHER)
    symbols = np.where(
        code_points > 127,
        non_ascii_symbols,
        (code_points - 96) * (code_points - 97 < 26),
    )
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        in_word[lag:] &= symbols[:-lag] != _BREAK
        ngrams[lag:] |= symbols[:-lag] * in_word[lag:] << _SYMBOL_BITS * lag
    return ngrams[ngrams != 0]


def _encode_letter(letter: str) -> int:
    point = ord(letter)
    if point > 127:
        return _FIRST_OTHER + point % (_ALPHABET_SIZE - _FIRST_OTHER)
    return point - 96 if letter.islower() else _BREAK


class Deobfuscator:
    """Decode obfuscated text spans using the cost table from ``fit_character_model``."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._decode = lru_cache(_SPAN_CACHE_SIZE)(self.viterbi)

    def __reduce__(self) -> tuple:
        return Deobfuscator, (self._costs.obj,)

    def restore(self, batch: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each obfuscated span with its most likely decoding."""
        lines = pc.utf8_lower(batch).to_pylist()
        # The newline delimiter prevents a span from extending into the next text.
        joined = "\n".join([*lines, ""])
        offsets = arrays.lengths_to_offsets(_string_lengths(lines) + 1)
        starts, ends = _find_obfuscated_spans(
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        )
        split_points = [
            0,
            *np.stack([starts, ends], axis=1).ravel().tolist(),
            len(joined),
        ]
        parts = [joined[start:end] for start, end in pairwise(split_points)]
        parts[1::2] = map(self._decode, parts[1::2])
        offset_shifts = arrays.lengths_to_offsets(
            _string_lengths(parts[1::2]) - (ends - starts)
        )
        offsets = (offsets + offset_shifts[np.searchsorted(starts, offsets)]).tolist()
        restored = "".join(parts)
        return pa.array(
            [restored[start : end - 1] for start, end in pairwise(offsets)], pa.string()
        )

    def viterbi(self, span: str) -> str:
        """Return the lowest-cost decoding of a span. A state is the word's last three symbols."""
        paths = {_BREAK: (0.0, None)}
        for candidates in [*build_lattice(span), [(" ", 0.0)]]:
            next_paths = {}
            for state, (cost, backpointer) in paths.items():
                for letter, channel_cost in candidates:
                    next_state, model_cost = self.step(state, letter)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total_cost, (
                            (letter, backpointer) if letter else backpointer
                        )
            paths = next_paths
        letters, backpointer = [], paths[_BREAK][1]
        while backpointer:
            letter, backpointer = backpointer
            letters.append(letter)
        return "".join(reversed(letters))[:-1]

    def step(self, state: int, letter: str) -> tuple[int, float]:
        """Return the next state and the model cost of consuming ``letter``, which may be empty."""
        ngram = state << _SYMBOL_BITS | _encode_letter(letter) if letter else 0
        if not ngram:
            return state, 0.0
        return (
            ngram % _ALPHABET_SIZE ** (_ORDER - 1) if ngram % _ALPHABET_SIZE else _BREAK
        ), self._costs[ngram]


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's ``(letter, channel cost)`` candidates. An empty letter is a deletion."""
    for position, char in enumerate(span):
        if span.endswith(char * 3, 0, position):
            yield [("", 0.0)]
            continue
        candidates = [
            (letter, _SUBSTITUTION_COST) for letter in HOMOGLYPHS.get(char, "")
        ]
        if char in _SEPARATORS:
            candidates += [("", _SEPARATOR_COST), (" ", _WORD_BREAK_COST)]
        else:
            candidates.append((char, _STRAY_SYMBOL_COST if candidates else 0.0))
        if span.endswith(char, 0, position):
            candidates.append(("", _REPETITION_COST))
        yield candidates


def _string_lengths(strings: list[str]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def _representative_byte(point: int) -> int:
    """Map a non-ASCII code point to a byte of the same class: Latin letter, other letter or non-letter."""
    char = chr(point)
    if unicodedata.category(char)[0] not in "LM":
        return 0
    return ord("a") if unicodedata.name(char, "").startswith("LATIN") else 0x80


def _find_obfuscated_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words with homoglyphs, repeated letters or separated letters."""
    char_bytes = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    distinct, inverse = np.unique(code_points[non_ascii], return_inverse=True)
    char_bytes[non_ascii] = np.array(
        list(map(_representative_byte, distinct.tolist())), np.uint8
    )[inverse]
    is_letter = _IS_LETTER.take(char_bytes)
    is_symbol = _IS_SYMBOL.take(char_bytes)
    # Punctuation such as "!" and "*" counts as a homoglyph only between other word characters.
    is_terminator = _IS_WORD_TERMINATOR.take(char_bytes)
    is_word_char = (is_letter | is_symbol) & ~is_terminator
    starts, ends = _find_runs(is_terminator)
    is_interior = is_word_char[starts - 1] & is_word_char[ends] & (ends - starts < 3)
    is_word_char[
        arrays.concat_ranges(starts[is_interior], (ends - starts)[is_interior])
    ] = True
    starts, ends = _find_runs(is_word_char)

    homoglyph_positions = np.flatnonzero(is_symbol & is_word_char)
    flagged_words = np.unique(
        np.searchsorted(starts, homoglyph_positions, side="right") - 1
    )
    lengths = ends - starts
    # Numbers, and non-Latin words that contain digits, are not treated as obfuscated.
    is_latin = _IS_LATIN[
        char_bytes[arrays.concat_ranges(starts[flagged_words], lengths[flagged_words])]
    ]
    flagged_words = flagged_words[
        arrays.sum_lists(is_latin, arrays.lengths_to_offsets(lengths[flagged_words]))
    ]
    repeat_positions = np.flatnonzero(
        (code_points[1:] == code_points[:-1]) & is_letter[1:]
    )
    flagged_words = np.union1d(
        flagged_words, np.searchsorted(starts, repeat_positions, side="right") - 1
    )

    is_single_char = lengths == 1
    is_separated = (starts[1:] == ends[:-1] + 1) & _IS_SEPARATOR[char_bytes[ends[:-1]]]
    first, last = _find_runs(is_single_char[:-1] & is_single_char[1:] & is_separated)
    letter_cumsum = arrays.lengths_to_offsets(is_letter[starts])
    is_spelled_out = (last - first >= 2) & (
        letter_cumsum[last + 1] > letter_cumsum[first]
    )
    span_starts = np.concat([starts[flagged_words], starts[first[is_spelled_out]]])
    return np.sort(span_starts), np.sort(
        np.concat([ends[flagged_words], ends[last[is_spelled_out]]])
    )


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
