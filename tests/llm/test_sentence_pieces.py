import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from pitchledger.llm import sentence_pieces
from pitchledger.llm.queries import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_rows, documents


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.mark.parametrize("block_bytes", [1, 40_000])
def test_ids_and_decoded_text_match_reference_tokenizer(
    spark, model, monkeypatch, block_bytes
):
    limits = {"_WORDS_PER_SHARD": 50, "_MOST_SHARDS": 5, "_MOST_KNOWN_WORDS": 100}
    for name, limit in limits.items():
        monkeypatch.setattr(sentence_pieces, name, limit)
    rng = random.Random(0)
    fragments = [*"  ▁\n\té北😀1.", "  ", " " * 19, "the", "ing", "<s>"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 14)))
        for i in range(12 + block_bytes // 50)
    ]
    rows += EDGE_CASE_ROWS
    tokenizer = SentencePieceProcessor(model_file=model)
    expected = [
        (doc_id, ids := tokenizer.encode(text or ""), tokenizer.decode(ids))
        for doc_id, text in rows
    ]
    result_df = sentence_pieces.encode(documents(spark, rows), model, True, block_bytes)
    assert to_sorted_rows(result_df) == to_sorted_rows(expected)


def test_encode_decode_round_trip(spark, model):
    rows = [(1, " two  spaces\n"), (2, "北京 😀"), (3, "")]
    encoded_df = sentence_pieces.encode(documents(spark, rows), model)
    null_ids_df = spark.createDataFrame([(4, None), (5, [None])], encoded_df.schema)
    decoded_df = encoded_df.union(null_ids_df).select(
        "doc_id", sentence_pieces.decode("ids", model)
    )
    assert to_sorted_rows(decoded_df) == [*rows, (4, ""), (5, "")]


def test_positions_are_not_shuffled(spark, model):
    encoded_df = sentence_pieces.encode(documents(spark, [(1, "some words")]), model)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 2


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model, tmp_path):
    # Build a synthetic model by moving the word boundary marker into the middle of one piece.
    patched_model = (
        Path(model).read_bytes().replace("▁government".encode(), "govern▁ment".encode())
    )
    (tmp_path / "crossing.model").write_bytes(patched_model)
    with pytest.raises(ValueError, match="cross"):
        sentence_pieces.encode(documents(spark, []), str(tmp_path / "crossing.model"))


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_null_input(spark, model, rows):
    result_df = sentence_pieces.encode(documents(spark, rows), model, with_decoded=True)
    assert to_sorted_rows(result_df) == [(None, [], "")] * len(rows)
