import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.llm import arrays
from pitchledger.llm.frames import rebatch

TEXTS = st.lists(st.text("aB9é北 .\n\x00—", max_size=30), max_size=6)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def make_sliced_array(texts):
    return pa.array(["before", *texts, "after"])[1:-1]


@hypothesis_settings
@given(TEXTS)
def test_split_words_respects_text_boundaries_and_hashes_by_content(texts):
    result = arrays.split_words(make_sliced_array(texts))
    expected = [
        regex.findall(r"[0-9A-Za-z[^\x00-\x7f]]+", text, regex.V1) for text in texts
    ]
    tokens = [
        result.data[a:b].tobytes().decode() for a, b in zip(result.starts, result.ends)
    ]
    assert tokens == sum(expected, [])
    assert np.diff(result.bounds).tolist() == list(map(len, expected))
    token_hash_pairs = set(zip(tokens, result.hashes().tolist()))
    assert len(token_hash_pairs) == len(set(tokens)) == len(set(result.hashes()))


@hypothesis_settings
@given(TEXTS)
def test_normalise_returns_lowercase_words(texts):
    expected = [
        " ".join(regex.findall(r"[\pL\pM\pN]+", text.lower())) for text in texts
    ]
    assert arrays.normalise(make_sliced_array(texts)).to_pylist() == expected


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * 40, *("a" * i + "b" + "a" * (39 - i) for i in range(40))]
    assert len(set(arrays.split_words(pa.array(variants)).hashes())) == len(variants)


def test_rebatch_preserves_rows_and_limits_batch_size():
    texts = [
        "x" * length for length in (0, 3000, 10, 10, 50_000, 0, 900, 900, 900, 900, 7)
    ]
    input_batches = [
        pa.record_batch({"text": pa.array(texts)[i : i + 3]}) for i in range(0, 15, 3)
    ]
    batches = [batch["text"].to_pylist() for batch in rebatch(input_batches, 4000)]
    assert sum(batches, []) == texts
    assert len(batches) > 2 and all(
        sum(map(len, batch[:-1])) < 4000 for batch in batches
    )
