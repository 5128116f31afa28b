from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchledger.llm.fitting import balanced_sample, fit_logistic, sigmoid
from pitchledger.llm.language_id import (
    codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_rows, documents, words

# Synthetic languages, several of which share most of their letters.
ALPHABETS = dict(
    zip(
        "pqrstuv",
        ["aeinrst", "aeinrsl", "aeoulmk", "aiouzñk", "абвгдео", "北京上海人", "αβγδεο"],
    )
)


def random_text_in_language(lang, seed, count=40):
    return " ".join(words(seed, count, ALPHABETS[lang]))


def make_training_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", "1 as size"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text_in_language(lang, seed))
        for lang in ALPHABETS
        for seed in range(30)
    ]
    rows += [
        (None, random_text_in_language("p", 0)),
        ("unusable", None),
        ("unusable", "123"),
        *rows[:5],
    ]
    return fit_language_model(make_training_df(spark, rows))


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 9, 40])
def test_codewords_differ_in_at_least_half_their_bits(count):
    codebook = codewords(count)
    assert all(
        2 * (a != b).sum() >= codebook.shape[1] for a, b in combinations(codebook, 2)
    )
    assert (np.abs(codebook.sum(axis=0)) < count).all()


def test_predicts_language_of_unseen_texts(spark, model):
    expected = list(enumerate(list(ALPHABETS) * 20))
    rows = [(i, random_text_in_language(lang, 100 + i, 15)) for i, lang in expected]
    result_df = identify_languages(documents(spark, rows), model)
    assert model.languages == list(ALPHABETS)
    assert to_sorted_rows(
        result_df.filter("not ambiguous"), "doc_id", "lang_pred"
    ) == to_sorted_rows(expected)


def test_decode_corrects_single_bit_errors_and_splits_probability_on_ties(model):
    for lang_index, codeword in enumerate(model.codewords):
        flipped_logits = 4.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(flipped_logits).argmax(axis=1) == lang_index).all()
    midpoint_probs = model.decode(2.0 * (model.codewords[[4]] + model.codewords[[5]]))
    assert midpoint_probs[0, [4, 5]] == pytest.approx(0.5, abs=0.03)


def test_text_matching_two_languages_is_ambiguous_and_dropped(spark):
    shared_text = random_text_in_language("p", 0)
    unique_text = random_text_in_language("t", 0)
    model = fit_language_model(
        make_training_df(
            spark, [("a", shared_text), ("b", shared_text), ("c", unique_text)]
        )
    )
    docs_df = documents(spark, [(1, shared_text), (2, unique_text)])
    assert to_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "ambiguous"
    ) == [(1, True), (2, False)]
    assert to_sorted_rows(drop_unidentified(docs_df, model), "doc_id") == [(2,)]


def test_edge_case_rows(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = identify_languages(docs_df, model)
    assert result_df.filter("score between 0 and 1").count() == len(EDGE_CASE_ROWS)
    assert to_sorted_rows(
        result_df.filter("lang_pred = 'und'"), "doc_id", "score", "ambiguous"
    ) == to_sorted_rows((doc_id, 0.0, True) for doc_id in (1, 2, 3, 8, None))
    filtered_df = drop_unidentified(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_rows(filtered_df, "doc_id") == to_sorted_rows(
        result_df.filter("not ambiguous"), "doc_id"
    )


def test_predictions_are_independent_of_partitioning(spark, model):
    single_partition_df, multi_partition_df = (
        identify_languages(documents(spark, EDGE_CASE_ROWS, n), model) for n in (1, 16)
    )
    assert to_sorted_rows(
        single_partition_df, "doc_id", F.round("score", 4)
    ) == to_sorted_rows(multi_partition_df, "doc_id", F.round("score", 4))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("only", "some words")], "only")]
)
def test_model_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(make_training_df(spark, rows))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == expected
    )
    assert identify_languages(documents(spark, []), model).count() == 0
    assert (
        drop_unidentified(documents(spark, [(1, "text"), (2, "?")]), model).count() == 1
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("if(id < 30, 'rare', 'common') as label", "id")
    sample_a, sample_b = (
        to_sorted_rows(balanced_sample(df.repartition(n), "label", "id", 200))
        for n in (1, 5)
    )
    assert (
        sample_a == sample_b
        and [row[0] for row in sample_a] == ["common"] * 100 + ["rare"] * 30
    )


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.normal(1, 1, (300, 4))
    labels = np.sign(features @ rng.normal(size=(4, 2)) + rng.normal(size=(300, 2)))
    weights, biases = fit_logistic(features, labels, penalty=1)
    residuals = labels * sigmoid(-labels * (features @ weights + biases))
    assert (
        np.abs(features.T @ residuals - weights).max() < 0.2
        and np.abs(residuals.sum(axis=0)).max() < 0.2
    )
