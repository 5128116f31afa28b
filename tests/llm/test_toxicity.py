"""Tests for toxicity scoring. All insults and their obfuscated forms are synthetic test data."""

import random
from itertools import product

import pyarrow as pa
import pytest

from pitchledger.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    build_lattice,
)
from pitchledger.llm.toxicity import fit_toxicity_model, normalize_texts, score_toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_rows, documents

NON_TOXIC_WORDS = "you are a good kind person and the little hill will look lovely all day to me".split()
INSULTS = ["idiot", "loser", "stupid", "fool"]


def make_labelled_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, toxic int").selectExpr(
        "*", "1 as text"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(100, 500):
        tokens = rng.choices(NON_TOXIC_WORDS, k=12) + rng.choices(
            INSULTS, k=doc_id % 4 == 0
        )
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    labels += [
        (None, 1),
        (1, 0),
        (2, None),
        (5, 0),
        (5, 0),
        (6, 0),
        (100, 0),
        (9999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS[:12]), make_labelled_df(spark, labels)
    )


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("You 1d10t!", "you idiot!"),
        ("10$3r, 5tup!d", "loser, stupid"),
        ("the i d i o t is", "the idiot is"),
        ("s.t.u.p.1.d", "stupid"),
        ("a f o o l", "a fool"),
        ("y o u l o s e r", "you loser"),
        ("stuuuupiid foooool", "stupid fool"),
        ("stuupid idioot, look", "stupid idiot, look"),
        ("st*pid", "stupid"),
        ("h111 w1ll 100k", "hill will look"),
        ("In 2019, 1 2 3: a good day!!! é", "in 2019, 1 2 3: a good day!!! é"),
        ("", ""),
    ],
)
def test_deobfuscates_text(model, written, restored):
    batch = pa.array(["f o", written, "o l"])
    assert model.restorer.restore(batch).to_pylist() == ["f o", restored, "o l"]


def test_deobfuscates_non_ascii_text(spark):
    rows = [(doc_id, "un réeux дурак") for doc_id in range(200)]
    deobfuscator = Deobfuscator(fit_character_model(documents(spark, rows)))
    expected = {
        "un rééééeux": "un réeux",
        "RÉÉEUX": "réeux",
        "un r é e u x": "un réeux",
        "«r.é.e.u.x» 😀😀😀": "«réeux» 😀😀😀",
        "дуурак, д у р а к": "дурак, дурак",
        "北京2008": "北京2008",
    }
    assert deobfuscator.restore(pa.array(list(expected))).to_pylist() == list(
        expected.values()
    )


@pytest.mark.parametrize("stretch", ["1d10t", "l 0 5", "h11ll", "f**1", "a.1-!"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def path_cost(path):
        state = total = 0
        for char, channel_cost in [*path, (" ", 0)]:
            state, model_cost = model.restorer.step(state, char)
            total += channel_cost + model_cost
        return total

    best_path = min(product(*build_lattice(stretch)), key=path_cost)
    assert model.restorer.viterbi(stretch) == "".join(char for char, _ in best_path)


def test_unseen_obfuscated_insults_score_same_as_plain_text(spark, model):
    texts = [
        "you are a loser",
        "you are a l0$er",
        "you are a l.o.s.e.r",
        "you are a l0vely person",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    plain, leet, dotted, non_toxic = (
        score for _, score in to_sorted_rows(score_toxicity(docs_df, model))
    )
    assert plain == leet == dotted > 0.5 > non_toxic
    assert to_sorted_rows(normalize_texts(docs_df, model))[3] == (
        3,
        "you are a lovely person",
    )


def test_handles_edge_case_rows(spark, model):
    scores = to_sorted_rows(
        score_toxicity(documents(spark, [*EDGE_CASE_ROWS, (12, "a1" * 5000)]), model)
    )
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score < 0.5 for _, score in scores
    )


@pytest.mark.parametrize("rows", [[], [(1, "idiot"), (2, None)]])
def test_model_fit_without_labels_predicts_non_toxic(spark, rows):
    docs_df = documents(spark, rows)
    scores_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_labelled_df(spark, []))
    )
    assert scores_df.filter("score between 0 and 0.1").count() == len(rows)
