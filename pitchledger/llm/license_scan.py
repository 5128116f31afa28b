"""Detection of license names, notices and grants by matching templates with token automata."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from pitchledger.llm.frames import map_texts, texts
from pitchledger.llm.license_wordings import MENTIONS, TEMPLATES
from pitchledger.llm.templates import compile_template, hash_words

# Number of matched mandatory words that halves the gap between the confidence score and 1.
_SCORE_HALF_LIFE_WORDS = 2
_MATCH_SCHEMA = "struct<start: bigint, end: bigint, label: string, mention: boolean, mandatory: bigint>"


def find_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    mentions: Mapping[str, str] = MENTIONS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``matches``, their ``labels`` and ``score`` per row.

    ``templates`` holds (label, markup) pairs, and ``mentions`` maps bare license names to labels. A
    match requires all mandatory words of a template or mention to occur exactly. It has the word
    offsets ``start`` (0-based) and ``end`` (exclusive), its ``label``, a ``mention`` flag, and the
    number of ``mandatory`` words. Matches are ordered by start, and labels are distinct and sorted.
    The score is 0 without a match, 0.5 for two mandatory words, and approaches 1 with more. A null
    or empty text has no words and no matches. No shuffle is required.
    """
    patterns = [
        (label, True, compile_template(phrase)) for phrase, label in mentions.items()
    ]
    patterns += [
        (label, False, compile_template(markup)) for label, markup in templates
    ]
    if not patterns:
        raise ValueError("There is neither a template nor a mention to look for.")
    labels, is_mention, automata = zip(*patterns, strict=True)
    word_counts = [automaton.mandatory_words for automaton in automata]
    metadata = pa.record_batch(
        {"label": labels, "mention": is_mention, "mandatory": word_counts}
    )
    first_words = np.unique(
        np.concat([automaton.first_words for automaton in automata])
    )

    def scan_batch(batch: pa.Array) -> list:
        words, word_offsets = hash_words(batch)
        candidate_starts = np.flatnonzero(np.isin(words, first_words))
        match_spans = [
            automaton.matches(words, word_offsets, candidate_starts)
            for automaton in automata
        ]
        starts, ends = np.hstack(match_spans)
        pattern_ids = np.repeat(
            np.arange(len(automata)), [spans.shape[1] for spans in match_spans]
        )
        doc_starts = word_offsets[
            np.searchsorted(word_offsets, starts, side="right") - 1
        ]
        matches = metadata.take(pattern_ids).add_column(0, "end", ends - doc_starts)
        matches = matches.add_column(0, "start", starts - doc_starts).to_struct_array()
        order = np.argsort(starts, kind="stable")
        match_offsets = pa.array(
            np.searchsorted(starts[order], word_offsets), pa.int32()
        )
        return [
            np.diff(word_offsets),
            pa.ListArray.from_arrays(match_offsets, matches.take(order)),
        ]

    max_mandatory_words = coalesce(array_max("matches.mandatory"), lit(0))
    return map_texts(
        texts(docs), scan_batch, f"n_words bigint, matches array<{_MATCH_SCHEMA}>"
    ).select(
        "*",
        array_sort(array_distinct("matches.label")).alias("labels"),
        (1 - F.pow(0.5, max_mandatory_words / _SCORE_HALF_LIFE_WORDS)).alias("score"),
    )
