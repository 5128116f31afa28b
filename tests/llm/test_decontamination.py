import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.llm import decontamination
from pitchledger.llm.decontamination import drop_contaminated, find_contamination
from pitchledger.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_sorted_rows,
    documents,
    apply_random_edits,
    random_text,
    words,
)

TOKENS = st.lists(st.integers(-1, 1), max_size=25)


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        pairs = zip([*pattern[pattern_pos:], None], [*text[text_pos:], None])
        return next(
            length for length, (a, b) in enumerate(pairs) if a is None or a != b
        )

    while True:
        match_starts = (
            (p, t) for p, a in enumerate(pattern) for t, b in enumerate(text) if a == b
        )
        matches = [(-match_length(*starts), *starts) for starts in match_starts]
        neg_length, pattern_pos, text_pos = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, length))
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length


def brute_force_contamination(rows, items, min_match, min_coverage):
    def tokenize(text):
        return regex.findall(r"[\pL\pM\pN]+", text.lower())

    for doc_id, text in rows:
        hits = []
        for item_id, item in items:
            tiles = reference_greedy_tiling(tokenize(item), tokenize(text), min_match)
            if (
                coverage := sum(tile[2] for tile in tiles) / len(tokenize(item))
            ) >= min_coverage:
                hits.append((item_id, coverage, sorted(tiles)))
        yield doc_id, len(hits), *min(
            hits, key=lambda h: (-h[1], h[0]), default=[None] * 3
        )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "1 as row"
    )


def normalize_report(report_df):
    rows = to_sorted_rows(
        report_df, "doc_id", "n_items", "item_id", "coverage", "tiles"
    )
    return to_sorted_rows(
        (*row[:-1], row[-1] and list(map(tuple, row[-1]))) for row in rows
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_matches_reference_implementation(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_reordered_and_edited_items_match_brute_force(spark):
    items = [(i, f"{random_text(99, 4 * i)} {random_text(i, 24)}") for i in range(9)]
    tokens = items[0][1].split()
    rows = [
        (
            1,
            f"{' '.join(tokens[16:])}. So: {' '.join(tokens[8:16]).upper()}! {' '.join(tokens[:8])}",
        )
    ]
    rows += [
        (i, apply_random_edits(items[i % 9][1].split(), i, i % 8)) for i in range(2, 60)
    ]
    rows += [
        (i, f"{random_text(99, i - 60)} {random_text(i, 20)}") for i in range(60, 99)
    ]
    actual = normalize_report(
        find_contamination(documents(spark, rows), benchmark(spark, items))
    )
    assert actual == to_sorted_rows(brute_force_contamination(rows, items, 5, 0.5))
    assert actual[0] == (1, 1, 0, 1.0, [(0, 17, 8), (8, 9, 8), (16, 0, 8)])


def test_small_vocabulary_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(6, 20))) for _ in range(100)]
    items = list(enumerate(texts[:25]))
    rows = list(enumerate(texts[25:]))
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 3, 0.6
    )
    assert normalize_report(result_df) == to_sorted_rows(
        brute_force_contamination(rows, items, 3, 0.6)
    )


def test_shared_template_does_not_inflate_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_tile = decontamination._tile

    def spy_tile(candidates_df, *args):
        pair_counts.append(candidates_df.selectExpr("sum(size(items))").first()[0])
        return original_tile(candidates_df, *args)

    monkeypatch.setattr(decontamination, "_tile", spy_tile)
    items = [(i, f"{random_text(0, 14)} {random_text(i, 20)}") for i in range(1, 200)]
    rows = [(i, f"{random_text(0, 14)} {random_text(i, 20)}") for i in range(199, 400)]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert (
        to_sorted_rows(result_df.filter("contaminated"), "doc_id") == [(199,)]
        and sum(pair_counts) < 10
    )


def test_edge_case_rows_and_items(spark):
    suffix = LONG_TEXT[-200:]
    duplicate_text = "a row that the table holds twice"
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, suffix),
        (5, duplicate_text),
        (4, duplicate_text.upper()),
    ]
    items += [(6, "an id with one text"), (7, " ".join(words(7, 30)))]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = benchmark(spark, items)
    result_df = find_contamination(docs_df, benchmark_df)
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert to_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "n_items", "item_id"
    ) == to_sorted_rows([(5, 1, 4), (5, 1, 4), (6, 1, 6), (9, 1, None), (10, 1, None)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected = [
        row for row in EDGE_CASE_ROWS if row[0] not in (5, 9, 10) and row != items[-2]
    ]
    assert clean_df.columns == docs_df.columns and to_sorted_rows(
        clean_df, "doc_id", "text"
    ) == to_sorted_rows(expected)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, random_text(1, 9))]), ([(1, random_text(1, 9))], [])]
)
def test_empty_input(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert to_sorted_rows(result_df, "contaminated") == [(False,)] * len(rows)
