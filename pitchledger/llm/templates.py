"""Token-level automata for matching text templates in the public SPDX markup.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose text that may be omitted as a whole, and
can be nested. ``<<var;name="holder";match=".+">>`` is a replaceable region; its ``match`` is

* ``.+`` or ``.*`` for any number of arbitrary words, or ``.{m,n}`` for ``m`` to ``n`` of them, or
* alternative phrases separated by ``|``, one of which must match.

All other words are mandatory. Case, whitespace, punctuation and comment markers are ignored.
"""

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchledger.llm import arrays

# Sentinel end position for a run that never reaches the accepting state.
_UNREACHABLE = np.iinfo(np.int64).max

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.(?:([+*])|\{(\d+),(\d+)\})")


class Transition(NamedTuple):
    """A transition to state ``target`` that consumes exactly ``words``, or ``skips`` arbitrary words.

    An ``open_ended`` transition may consume any number of additional words from the same text.
    """

    target: int
    words: tuple[int, ...] = ()
    skips: range = range(1)
    open_ended: bool = False


class Automaton(NamedTuple):
    """A forward-only NFA in which ``transitions[i]`` holds the outgoing transitions of state ``i``.

    The accepting state is ``len(transitions)``.
    """

    transitions: list[list[Transition]]
    first_words: np.ndarray
    mandatory_words: int

    def matches(
        self, words: np.ndarray, offsets: np.ndarray, candidate_starts: np.ndarray
    ) -> np.ndarray:
        """Match hashed ``words`` at ``candidate_starts``; return a ``(2, n)`` array of starts and ends.

        All runs advance together, state by state, and never cross a text boundary. If several ends
        are possible, the earliest is returned.
        """
        starts = candidate_starts[
            (words[candidate_starts, None] == self.first_words).any(axis=1)
        ]
        limits = offsets[np.searchsorted(offsets, starts, side="right")]
        ends = self._first_ends(words, 0, starts, limits)
        return np.stack([starts, ends])[:, ends != _UNREACHABLE]

    def _first_ends(
        self,
        words: np.ndarray,
        initial_state: int,
        starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the earliest match end for a run from each of ``starts`` in ``initial_state``."""
        earliest_ends = np.full(len(starts), _UNREACHABLE)
        if not len(starts):
            return earliest_ends
        runs_by_state = defaultdict(
            list, {initial_state: [np.stack([np.arange(len(starts)), starts])]}
        )
        for state, transitions in enumerate(self.transitions):
            if state not in runs_by_state:
                continue
            run_ids, positions = _deduplicate_runs(runs_by_state.pop(state))
            for target, phrase, skips, open_ended in transitions:
                for skip in skips:
                    active = np.flatnonzero(
                        positions + skip + len(phrase) <= limits[run_ids]
                    )
                    for i, word in enumerate(phrase):
                        active = active[words[positions[active] + i] == word]
                        if not len(active):
                            break
                    if not len(active):
                        continue
                    active_ids = run_ids[active]
                    ends = positions[active] + skip + len(phrase)
                    if open_ended:
                        ends = self._first_ends_onward(
                            words, target, ends, limits[active_ids]
                        )
                        np.minimum.at(earliest_ends, active_ids, ends)
                    else:
                        runs_by_state[target].append(np.stack([active_ids, ends]))
        np.minimum.at(
            earliest_ends, *_deduplicate_runs(runs_by_state[len(self.transitions)])
        )
        return earliest_ends

    def _first_ends_onward(
        self,
        words: np.ndarray,
        initial_state: int,
        starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Like ``_first_ends``, but a run may also start at any later position in its text.

        Each position is evaluated once, regardless of how many runs can reach it.
        """
        text_limits, text_indices = np.unique(limits, return_inverse=True)
        earliest_starts = text_limits.copy()
        np.minimum.at(earliest_starts, text_indices, starts)
        counts = text_limits - earliest_starts + 1
        positions = arrays.concat_ranges(earliest_starts, counts)
        ends = self._first_ends(
            words, initial_state, positions, np.repeat(text_limits, counts)
        )
        ends = np.minimum.accumulate(ends[::-1])[::-1][
            np.searchsorted(positions, starts)
        ]
        return np.where(ends <= limits, ends, _UNREACHABLE)


def _deduplicate_runs(run_batches: list[np.ndarray]) -> np.ndarray:
    """Return the sorted, distinct (run id, position) pairs as a ``(2, n)`` array."""
    runs = np.hstack([np.empty((2, 0), np.int64), *run_batches])
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, arrays.is_run_start(runs[0]) | arrays.is_run_start(runs[1])]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise ``texts`` for matching and return the word hashes and per-text offsets.

    A word is a sequence of digits, ASCII letters (case-insensitive) and non-ASCII characters.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    return words.hashes(), words.bounds


def compile_template(template: str) -> Automaton:
    """Compile a template into an automaton. Invalid markup raises ``ValueError``."""
    states: list[list[Transition]] = []
    optional_stack, mandatory_words = [], 0
    for index, part in enumerate(_MARKUP_PATTERN.split(template)):
        next_state = len(states) + 1
        if index % 2 == 0:
            states.append([Transition(next_state, _hash_phrase(part))])
        elif part.startswith("beginOptional"):
            optional_stack.append(len(states))
            states.append([Transition(next_state)])
        elif part == "endOptional" and optional_stack:
            states[optional_stack.pop()].append(Transition(len(states)))
            continue
        elif part.startswith("var;") and (
            match_attr := re.search(r'match="([^"]+)"', part)
        ):
            states.append(_build_variable_transitions(match_attr[1], next_state))
        else:
            raise ValueError(f"Unexpected markup: <<{part}>>")
        if not optional_stack:
            mandatory_words += min(len(transition.words) for transition in states[-1])
    if optional_stack:
        raise ValueError("An optional region is not closed.")
    return Automaton(
        states, np.array(_first_words(states, 0), np.uint64), mandatory_words
    )


def _first_words(states: list[list[Transition]], state: int) -> list[int]:
    if state == len(states) or any(
        edge.skips[-1] or edge.open_ended for edge in states[state]
    ):
        raise ValueError(
            "A template has to begin with wording, not with arbitrary words."
        )
    return [
        word
        for target, words, *_ in states[state]
        for word in words[:1] or _first_words(states, target)
    ]


def _hash_phrase(text: str) -> tuple[int, ...]:
    return tuple(hash_words(pa.array([text]))[0].tolist())


def _build_variable_transitions(pattern: str, target: int) -> list[Transition]:
    wildcard = _WILDCARD_PATTERN.fullmatch(pattern)
    if not wildcard:
        return [
            Transition(target, _hash_phrase(phrase)) for phrase in pattern.split("|")
        ]
    quantifier, min_words, max_words = wildcard.groups()
    if quantifier:
        return [
            Transition(
                target,
                skips=range(1, 2) if quantifier == "+" else range(1),
                open_ended=True,
            )
        ]
    min_words = int(min_words)
    max_words = int(max_words)
    return [Transition(target, skips=range(min_words, max(min_words, max_words) + 1))]
