"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier over byte n-grams predicts each bit
(Dietterich and Bakiri, 1995). The codewords are far apart, so some classifier errors are tolerated.
A text is assigned the language whose codeword has the lowest loss, with each bit weighted by its
classifier's accuracy on that language (Escalera et al., "Loss-Weighted Decoding", 2008).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, posexplode

from pitchledger.llm import arrays
from pitchledger.llm.fitting import balanced_sample, fit_logistic
from pitchledger.llm.frames import map_texts, rebatch, store, text_or_empty, texts

UNDETERMINED = "und"
MIN_MARGIN = 0.1

_LETTER_PATTERN = r"\p{L}"
_NGRAM_SIZES = (1, 2, 3, 4)
_FEATURE_BITS = 12
_FEATURE_SCALE = 1 / np.iinfo(np.uint16).max
_EXAMPLES_PER_BATCH = 500
_BYTES_PER_BATCH = 1 << 20
_L2_PENALTY = 0.05
_SNIPPET_CHARACTERS = 24
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 5
_OUTPUT_SCHEMA = "lang_pred string, score double, ambiguous boolean"


class LanguageModel(NamedTuple):
    """Languages, their codewords (-1 or 1), decoding weights (``trust``) and bit classifiers."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return the probability of each language, based on the weighted loss of its codeword."""
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        # The bits are redundant, so scale by the information needed to identify one language.
        logits = np.log2(2 * len(self.languages)) * (
            losses.min(axis=1, keepdims=True) - losses
        )
        return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)

    def classify(self, batch: pa.Array, min_margin: float) -> list:
        """Return the predicted language, its probability and an ambiguity flag for each text."""
        if not self.languages:
            return [
                [UNDETERMINED] * len(batch),
                np.zeros(len(batch)),
                np.ones(len(batch), bool),
            ]
        probs = self.decode(_extract_features(batch) @ self.weights + self.biases)
        probs *= pc.match_substring_regex(batch, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )[:, None]
        # Prepend a column for "undetermined", which argmax picks only if all probabilities are 0.
        probs = np.pad(probs, ((0, 0), (1, 0)))
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return [predictions, best, (best == 0) | (best - second_best < min_margin)]


def codewords(n_languages: int) -> np.ndarray:
    """Return one codeword per language: an exhaustive code for a few, otherwise a Hadamard code."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        rows = 1 << np.arange(n_languages)
        columns = np.arange(1, 1 << max(n_languages - 1, 1))
    else:
        rows = np.arange(n_languages)
        columns = np.arange(1, 1 << (n_languages - 1).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, 1, -1)


def fit_language_model(docs: DataFrame, max_examples: int = 4000) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_examples`` distinct documents.

    Each language gets an equal quota, and each example uses 16 KB of driver memory. Rows with a
    null ``lang`` or without any letters are excluded. If no rows remain, the model has no
    languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty(docs).alias("text")
    )
    labelled = labelled.filter(col("text").rlike(_LETTER_PATTERN))
    sample = store(balanced_sample(labelled, "lang", "text", max_examples))
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], *[np.empty(0)] * 4)
    labels, features = _collect_training_data(sample, languages)

    codebook = codewords(len(languages))
    weights, biases = fit_logistic(
        features, codebook[labels], _L2_PENALTY, _FEATURE_SCALE
    )
    weights = weights.astype(np.float32)
    margins = _FEATURE_SCALE * np.array([row @ weights for row in features]) + biases
    correct_counts = np.ones(codebook.shape)
    np.add.at(correct_counts, labels, margins * codebook[labels] > 0)
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codebook, decoding_weights, weights, biases)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability (``score``) and ``ambiguous`` per row.

    Predictions use only the text, and are ambiguous if the top two probabilities differ by less
    than ``min_margin``. A text that is null or has no letters is ``und``, with score 0, and
    ambiguous; so is every text if the model has no languages. Ties are broken by language name.
    """
    return map_texts(
        texts(docs), lambda batch: model.classify(batch, min_margin), _OUTPUT_SCHEMA
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, preserving all columns.

    If the model has no languages, only texts without any letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty(docs).rlike(_LETTER_PATTERN))

    @arrow_udf("boolean")
    def is_ambiguous(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batches = rebatch([pa.record_batch({"text": column})])
            yield pa.array(
                np.concat([model.classify(b["text"], min_margin)[2] for b in batches])
            )

    return docs.filter(~is_ambiguous(text_or_empty(docs)))


def _collect_training_data(
    sample: DataFrame, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the label and 16-bit features of each example, one partition at a time.

    The data is augmented with a snippet of each example so the classifiers also handle short texts.
    """

    def featurise(batch: pa.Array) -> list[list[bytes]]:
        return [
            list(
                map(
                    bytes,
                    np.rint(_extract_features(batch) / _FEATURE_SCALE).astype("<u2"),
                )
            )
        ]

    count = sample.count()
    snippet = expr(f"substring(text, length(text) div 2, {_SNIPPET_CHARACTERS})")
    examples = (
        sample.repartition(count // _EXAMPLES_PER_BATCH + 1)
        .select(
            "place", "lang", posexplode(array("text", snippet)).alias("part", "text")
        )
        .selectExpr("2 * place + part as at", "lang", "text")
    )
    labels = np.empty(2 * count, int)
    features = np.empty((2 * count, 1 << _FEATURE_BITS), "<u2")
    for index, lang, packed in map_texts(
        examples, featurise, "features binary"
    ).toLocalIterator():
        labels[index], features[index] = languages.index(lang), np.frombuffer(
            packed, "<u2"
        )
    return labels, features


def _extract_features(batch: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed n-gram frequencies."""
    padded = pc.binary_join_element_wise("", arrays.normalise(batch), "", " ")
    data, offsets = arrays.to_bytes(padded)
    windows = arrays.byte_windows(data, 4)[:-1]
    num_bins = len(batch) << _FEATURE_BITS
    counts = np.zeros(num_bins + 1, np.int64)
    # Process very long texts in chunks to keep the intermediate arrays small.
    for start in range(0, len(data), _BYTES_PER_BATCH):
        chunk = windows[start : start + _BYTES_PER_BATCH].copy()
        row_starts = (
            arrays.parent_indices((offsets - start).clip(0, len(chunk)))
            << _FEATURE_BITS
        )
        for length in _NGRAM_SIZES:
            hashes = (chunk & np.uint32((1 << 8 * length) - 1)) * np.uint32(0x9E3779B1)
            hashes = (hashes ^ hashes >> 15) * np.uint32(0x85EBCA6B)
            bins = row_starts + (hashes >> 32 - _FEATURE_BITS)
            # N-grams that cross a text boundary go to an extra bin, which is discarded.
            crossing = offsets[1:, None] - np.arange(1, length) - start
            bins[crossing[(crossing >= 0) & (crossing < len(bins))]] = num_bins
            counts += np.bincount(bins, minlength=num_bins + 1)
    counts = counts[:num_bins].reshape(len(batch), -1).astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))
