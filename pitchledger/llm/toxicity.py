"""Toxicity scoring on deobfuscated text.

The features (``cues``) are hashed words plus word prefixes and suffixes, so that inflected forms
also match. Spark selects the features most associated with toxic examples, and a logistic regression
is fitted on their densities. There is no built-in word list; everything is learnt from the labels.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)

from pitchledger.llm import arrays
from pitchledger.llm.deobfuscation import Deobfuscator, fit_character_model
from pitchledger.llm.fitting import balanced_sample, fit_logistic, sigmoid
from pitchledger.llm.frames import map_texts, store, texts

_PREFIX_BYTES = (4, 5, 6, 7)
_SUFFIX_BYTES = (5,)
# Minimum G-test statistic for selecting a feature (one-sided p-value of about 0.005).
_SIGNIFICANCE_THRESHOLD = 6.6
_REG_PARAM = 0.01
_HASH_FILTER_BITS = 18


class ToxicityModel(NamedTuple):
    """A fitted model: the deobfuscator, the sorted feature hashes, their weights, and the bias."""

    restorer: Deobfuscator
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, batch: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row_indices, feature_indices, densities = _compute_feature_densities(
            self.restorer.restore(batch), self.cues
        )
        return sigmoid(
            np.bincount(
                row_indices, self.weights[feature_indices] * densities, len(batch)
            )
            + self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Fit the deobfuscator on all ``docs`` and the classifier on up to ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1), and each class gets half of the sample limit.
    Labels with a null or no matching document are dropped. An id with several labels is toxic if any
    of them is, and an id with several texts uses the first in sort order. With no examples, every
    score is near 0. Fitting needs ``4 * max_examples * max_features`` bytes of driver memory.
    """
    deobfuscator = Deobfuscator(fit_character_model(docs))
    labels_df = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("boolean")
    )
    labels_df = (
        labels_df.dropna().groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    )
    sample_df = broadcast(
        store(balanced_sample(labels_df, "toxic", "doc_id", max_examples))
    )
    examples = texts(docs).join(sample_df, "doc_id").groupBy("doc_id", "toxic")
    examples = (
        examples.agg(F.min("text").alias("text")).select("toxic", "text").distinct()
    )
    examples = map_texts(
        examples, lambda batch: [deobfuscator.restore(batch)], "text string"
    )
    examples = store(examples)
    feature_hashes = _select_toxic_features(examples, max_features)

    def featurise(batch: pa.Array) -> list[pa.Array]:
        row_indices, *columns = _compute_feature_densities(batch, feature_hashes)
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        return [arrays.to_list_array(values, offsets) for values in columns]

    keyed_df = examples.withColumn("key", xxhash64("text", "toxic"))
    table = map_texts(
        keyed_df, featurise, "cues array<bigint>, densities array<double>"
    ).toArrow()
    table = table.sort_by("key")
    # Add an all-zero non-toxic example so that a text with no features is never classed as toxic.
    features = np.zeros((len(table) + 1, len(feature_hashes)), np.float32)
    coords = pc.list_parent_indices(table["cues"]), pc.list_flatten(table["cues"])
    features[coords[0].to_numpy(), coords[1].to_numpy()] = pc.list_flatten(
        table["densities"]
    )
    targets = np.where([*table["toxic"].to_pylist(), False], 1, -1)
    weights, bias = fit_logistic(features, targets[:, None], _REG_PARAM)
    return ToxicityModel(deobfuscator, feature_hashes, weights[:, 0], float(bias[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    A null or empty text scores the same as a text with no features. No shuffle is required.
    """
    return map_texts(texts(docs), lambda batch: [model.score(batch)], "score double")


def normalize_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the deobfuscated, lower-case ``text`` used for scoring."""
    return map_texts(
        texts(docs), lambda batch: [model.restorer.restore(batch)], "text string"
    )


def _extract_feature_hashes(
    batch: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence, and the word count of each row."""
    data, starts, ends, offsets = arrays.split_words(arrays.fold(batch))
    word_rows = arrays.parent_indices(offsets)
    lengths = ends - starts
    row_indices = [word_rows]
    hashes = [arrays.hash_spans(data, starts, ends)]
    windows = arrays.byte_windows(data, 8)
    prefixes = windows[starts]
    for size in _PREFIX_BYTES:
        longer_words = np.flatnonzero(lengths > size)
        row_indices.append(word_rows[longer_words])
        hashes.append(arrays.mix64(prefixes[longer_words] << 64 - 8 * size))
    for size in _SUFFIX_BYTES:
        longer_words = np.flatnonzero(lengths > size)
        row_indices.append(word_rows[longer_words])
        hashes.append(
            arrays.mix64(windows[ends[longer_words] - size] << 64 - 8 * size | 1)
        )
    return np.concat(row_indices), np.concat(hashes).view(np.int64), np.diff(offsets)


def _compute_feature_densities(
    batch: pa.Array, feature_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse row indices, feature indices and smoothed, log-scaled counts per 100 words."""
    row_indices, hashes, word_counts = _extract_feature_hashes(batch)
    hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
    hash_filter[feature_hashes & len(hash_filter) - 1] = True
    candidates = np.flatnonzero(hash_filter[hashes & len(hash_filter) - 1])
    feature_indices = np.searchsorted(feature_hashes, hashes[candidates]).clip(
        max=len(feature_hashes) - 1
    )
    keys = (row_indices[candidates] << 32 | feature_indices)[
        feature_hashes[feature_indices] == hashes[candidates]
    ]
    keys, counts = np.unique(keys, return_counts=True)
    row_indices = keys >> 32
    return (
        row_indices,
        keys & 0xFFFFFFFF,
        np.log1p(100 * counts / (word_counts[row_indices] + 50)),
    )


def _select_toxic_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most significantly over-represented in toxic examples, using a G-test."""

    def extract_distinct_features(batch: pa.Array) -> list[pa.Array]:
        row_indices, hashes, _ = _extract_feature_hashes(batch)
        order = np.lexsort([hashes, row_indices])
        order = order[
            arrays.is_run_start(row_indices[order]) | arrays.is_run_start(hashes[order])
        ]
        offsets = np.searchsorted(row_indices[order], np.arange(len(batch) + 1))
        return [arrays.to_list_array(hashes[order], offsets)]

    num_toxic, num_examples = examples.agg(count_if("toxic"), F.count("*")).first()
    counts_df = (
        map_texts(examples, extract_distinct_features, "cues array<bigint>")
        .select("toxic", explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(count_if("toxic").alias("toxic"), F.count("*").alias("total"))
        .filter(col("toxic") * num_examples > col("total") * num_toxic)
    )
    g_stat = 2 * (
        _log_likelihood(col("toxic"), col("total"))
        + _log_likelihood(num_toxic - col("toxic"), num_examples - col("total"))
        - _log_likelihood(lit(num_toxic), lit(num_examples))
    )
    top_features = (
        counts_df.filter(g_stat >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(g_stat.desc(), "cue")
        .take(max_features)
    )
    return np.sort(np.array([row.cue for row in top_features], np.int64))


def _log_likelihood(successes: Column, trials: Column) -> Column:
    def xlogx(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return xlogx(successes) + xlogx(trials - successes) - xlogx(trials)
