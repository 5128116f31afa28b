import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.llm import arrays, edit_join, gram_bound, segment_bound, simhash
from pitchledger.llm.edit_distance import within_distance
from pitchledger.llm.line_dedup import drop_duplicate_lines
from pitchledger.llm.simhash import build_block_postings, compute_fingerprints
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_sorted_rows,
    brute_force_components,
    documents,
    apply_random_edits,
    words,
)


def plain_simhash(text):
    data = text.encode()
    grams = {int.from_bytes(data[i : i + 4], "little") for i in range(len(data))}
    space_offsets = [i for i, byte in enumerate(data) if byte == ord(" ")]
    long_grams = np.array(
        [int.from_bytes(data[i : i + 8], "little") for i in space_offsets], np.uint64
    )
    grams.update((arrays.mix64(long_grams) >> 32).tolist())
    hashes = arrays.mix64(np.array(list(grams), np.uint64)).tolist()
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def brute_force_line_dedup(rows, percent, distance):
    lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    normalized = [
        " ".join(regex.findall(r"[\pL\pM\pN]+", line.lower())) for _, line in lines
    ]
    fingerprints = [text and plain_simhash(text) for text in normalized]

    def is_near_duplicate(i, j):
        a, b = normalized[i], normalized[j]
        is_candidate = (
            a and b and (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
        )
        return is_candidate and 100 * edit_distance(a, b) <= (100 - percent) * max(
            len(a), len(b)
        )

    components = brute_force_components(len(lines), is_near_duplicate)
    first_occurrences = [
        line for i, line in enumerate(lines) if i == min(components[i])
    ]
    for doc_id, text in rows:
        retained_lines = [
            line for line_doc_id, line in first_occurrences if line_doc_id == doc_id
        ]
        line_count = text.count("\n") + 1
        yield doc_id, "\n".join(retained_lines), line_count, line_count - len(
            retained_lines
        )


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.text("ab é", max_size=40), st.text("ab é", max_size=40))
def test_within_distance_threshold_is_exact(left, right):
    distance = edit_distance(left, right)
    assert within_distance(left, right, distance) and not within_distance(
        left, right, distance - 1
    )


def test_fingerprints_match_reference_implementation():
    texts = [
        "a",
        "ab",
        "abc",
        "abcd",
        "aaaaaaa",
        "北京 é",
        " ".join(words(1, 400)),
        "z",
    ]
    actual = compute_fingerprints(pa.array(texts)).view(np.uint64)
    assert actual.tolist() == list(map(plain_simhash, texts))


@pytest.mark.parametrize(("percent", "distance"), [(80, 6), (97, 10)])
def test_line_dedup_matches_brute_force(spark, percent, distance):
    lines = [
        apply_random_edits(words(seed % 9, 25), seed, seed % 4) for seed in range(150)
    ]
    lines += ["", "---", "Read more!", "read  MORE", "Read less"] * 4
    random.Random(0).shuffle(lines)
    rows = [(1000 - i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    result_df = drop_duplicate_lines(
        documents(spark, rows), percent / 100, distance, block_bytes=5000
    )
    expected = to_sorted_rows(brute_force_line_dedup(rows, percent, distance))
    assert (
        to_sorted_rows(result_df)
        == expected
        != to_sorted_rows(brute_force_line_dedup(rows, 100, 0))
    )


def make_near_duplicate_lines(seed, sizes, percent):
    """Generate synthetic lines, each with edited copies close to the similarity threshold."""
    rng, lines = random.Random(seed), set()
    for size in sizes:
        line = "".join(rng.choices("abcdé北", k=size))
        max_edits = size * (100 - percent) // 100
        lines |= {
            line,
            line[max_edits:],
            line[: size - max_edits],
            line[max_edits + 1 :],
            "x" * max_edits + line,
        }
        lines.add(line[max_edits // 2 :] + "y" * (max_edits // 2))
        lines.add("".join("z" if i % 5 == 4 else char for i, char in enumerate(line)))
        for edit_count in (max_edits, max_edits + 1):
            chars = list(line)
            for i in rng.sample(range(size), edit_count):
                chars[i] = rng.choice(["", "q", "q" + chars[i]])
            lines.add("".join(chars))
    return sorted(lines - {""})


def test_default_removes_similar_lines_regardless_of_hamming_distance(spark):
    rows = list(enumerate(make_near_duplicate_lines(0, [5, 12, 30, 45, 70, 90], 80)))
    expected = to_sorted_rows(brute_force_line_dedup(rows, 80, 64))
    assert expected != to_sorted_rows(brute_force_line_dedup(rows, 80, 15))
    assert to_sorted_rows(drop_duplicate_lines(documents(spark, rows))) == expected


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_bounds_have_no_false_negatives(monkeypatch, percent):
    monkeypatch.setattr(edit_join, "_LINES_AT_ONCE", 7)
    monkeypatch.setattr(edit_join, "_PIECES_AT_ONCE", 16)
    monkeypatch.setattr(edit_join, "_PAIRS_AT_ONCE", 20)
    lines = make_near_duplicate_lines(
        percent, [*range(1, 22), 63, 64, 65, 128, 200, 333, 800], percent
    )
    rows = sorted((len(line), node, node, line) for node, line in enumerate(lines))
    similar_pairs = {
        (i, j)
        for j, i in combinations(range(len(rows)), 2)
        if within_distance(rows[i][3], rows[j][3], rows[i][0] * (100 - percent) // 100)
    }
    assert similar_pairs and similar_pairs <= set(
        edit_join._find_candidate_pairs(rows, rows, percent, 100)
    )


@pytest.mark.parametrize("size", [60, 400, 1100, 1500, 4200])
def test_pairs_at_similarity_threshold_are_candidates_at_any_length(monkeypatch, size):
    monkeypatch.setattr(edit_join, "_PARTNERS_AT_ONCE", 5)
    lines = [
        line
        for line in make_near_duplicate_lines(size, [size, size * 4 // 5], 80)
        if len(line) <= size
    ]
    rows = sorted((len(line), node, node, line) for node, line in enumerate(lines))
    similar_pairs = {
        (i, j)
        for j, i in combinations(range(len(rows)), 2)
        if within_distance(rows[i][3], rows[j][3], rows[i][0] // 5)
    }
    assert similar_pairs and similar_pairs <= set(
        edit_join._find_candidate_pairs(rows, rows, 4, 5)
    )


@pytest.mark.parametrize("size", [700, 1300])
def test_long_lines_in_same_language_avoid_pairwise_comparison(monkeypatch, size):
    pair_counts = []
    original_compare = edit_join._close_by_pieces

    def compare_spy(left, right, left_indices, right_indices, limits):
        pair_counts.append(len(left_indices))
        return original_compare(left, right, left_indices, right_indices, limits)

    monkeypatch.setattr(edit_join, "_close_by_pieces", compare_spy)
    # The synthetic alphabet is so small that unrelated lines share many short n-grams.
    lines = [
        "".join(random.Random(seed).choices("aens ", k=size)) for seed in range(300)
    ]
    lines.append("x" * (size // 5) + lines[299][size // 5 :])
    rows = [(size, node, node, line) for node, line in enumerate(lines)]
    assert list(edit_join._find_candidate_pairs(rows, rows, 4, 5)) == [(300, 299)]
    assert sum(pair_counts) < len(lines)


def test_large_input_finds_near_duplicates_without_all_pairs_scan(monkeypatch):
    pair_counts = []
    original_compare = edit_join.close_by_grams

    def compare_spy(left, right, *args):
        pair_counts.append(left.shape[1] * right.shape[1])
        return original_compare(left, right, *args)

    monkeypatch.setattr(edit_join, "close_by_grams", compare_spy)
    # Synthetic lines, plus copies of the first 50 with every fifth character replaced.
    lines = [" ".join(words(seed, 60))[:100] for seed in range(5000)]
    lines += [regex.sub(".(....)", r"#\1", line) for line in lines[:50]]
    rows = [(100, node, node, line) for node, line in enumerate(lines)]
    assert sorted(edit_join._find_candidate_pairs(rows, rows, 4, 5)) == [
        (5000 + i, i) for i in range(50)
    ]
    assert sum(pair_counts) < len(lines) ** 2 / 100


@pytest.mark.parametrize("percent", [50, 70, 80, 95])
@pytest.mark.parametrize("every_third_is_common", [False, True])
def test_index_has_no_false_negatives(monkeypatch, percent, every_third_is_common):
    def fake_too_common(hits):
        return (np.arange(len(hits)) % 3 == 0) & every_third_is_common

    monkeypatch.setattr(edit_join, "_too_common", fake_too_common)
    monkeypatch.setattr(edit_join, "_LEAST_INDEXED_PARTNERS", 1)
    monkeypatch.setattr(edit_join, "_LONGEST_INDEXED_LINE", 400)
    monkeypatch.setattr(edit_join, "_INDEX_CHARACTERS", 1500)
    lines = make_near_duplicate_lines(
        percent, [1, 2, 9, 21, 25, 64, 65, 130, 300, 301, 302, 400], percent
    )
    rows = sorted((len(line), node, node, line) for node, line in enumerate(lines))
    for left, right in (rows, rows), (rows[len(rows) // 2 :], rows[: len(rows) // 2]):
        similar_pairs = {
            (i, j)
            for (i, left_row), (j, right_row) in product(
                enumerate(left), enumerate(right)
            )
            if right_row < left_row
            and within_distance(
                left_row[3], right_row[3], left_row[0] * (100 - percent) // 100
            )
        }
        assert similar_pairs and similar_pairs <= set(
            edit_join._find_candidate_pairs(left, right, percent, 100)
        )


def test_long_lines_with_different_characters_skip_alignment(monkeypatch):
    monkeypatch.setattr(
        edit_join, "_least_costs", lambda *_: pytest.fail("Lines were aligned.")
    )
    # Synthetic low-quality text: each line repeats a single word.
    rows = [
        (5000, i, i, word * 1250)
        for i, word in enumerate(["the ", "and ", "for ", "was "])
    ]
    assert not list(edit_join._find_candidate_pairs(rows, rows, 4, 5))


def test_long_lines_with_permuted_characters_skip_alignment(monkeypatch):
    monkeypatch.setattr(
        edit_join, "_least_costs", lambda *_: pytest.fail("Lines were aligned.")
    )
    # Synthetic low-quality text: each line repeats a single word.
    rows = [
        (5000, i, i, word * 1000) for i, word in enumerate(["stop ", "pots ", "spot "])
    ]
    assert not list(edit_join._find_candidate_pairs(rows, rows, 4, 5))


@pytest.mark.parametrize(("length", "step"), [(2, 2), (3, 3), (4, 2), (4, 1)])
def test_gram_bound_matches_reference_implementation(length, step):
    rng, span = np.random.default_rng(0), 50
    sizes = np.append(rng.integers(30, span, 70), [1, 2, 3, span])
    symbols = rng.integers(0, 3, sizes.sum(), np.uint8)
    limits = sizes // 7
    grams = gram_bound.centred_grams(symbols, sizes, length, span)
    max_shift = (limits.max() + 1) // 2

    def count_missing_grams(left, right):
        ends = []
        for end in range(0, span, step):
            window = right[max(end - max_shift, 0) : end + max_shift + 1]
            if (
                left[end]
                and left[end] not in window
                and (not ends or end >= ends[-1] + length)
            ):
                ends.append(end)
        return len(ends)

    lines = list(enumerate(grams.T.tolist()))
    expected = [
        (i, j)
        for i, left in lines
        for j, right in lines
        if count_missing_grams(left, right) <= limits[i]
    ]
    assert len(lines) < len(expected) < len(lines) ** 2
    assert (
        sorted(zip(*gram_bound.close_by_grams(grams, grams, length, step, limits)))
        == expected
    )


def test_matches_lines_across_tiles_and_bands(spark):
    originals = ["".join(words(seed, 30))[: 40 + seed % 20] for seed in range(40)]
    lines = [*originals, *(line[len(line) // 5 :] for line in originals)]
    nodes_df = spark.createDataFrame(list(enumerate(lines)), "node bigint, text string")
    components_df = spark.createDataFrame(
        [(0, 0), (40, 0)], "node bigint, component bigint"
    )
    result_df = edit_join.complete_components(
        nodes_df, components_df, 4, 5, tile_characters=600
    )
    assert to_sorted_rows(result_df, "node", "component") == to_sorted_rows(
        (node, node % 40) for node in range(80)
    )


def test_matches_equal_length_lines_across_tiles_and_rounds(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "_LEAST_TASKS_PER_CORE", 0)
    originals = ["".join(words(seed, 30))[:50] for seed in range(40)]
    lines = [*originals, *(line[5:] + "12345" for line in originals)]
    nodes_df = spark.createDataFrame(list(enumerate(lines)), "node bigint, text string")
    components_df = spark.createDataFrame([], "node bigint, component bigint")
    result_df = edit_join.complete_components(
        nodes_df, components_df, 4, 5, tile_characters=3600
    )
    assert to_sorted_rows(result_df, "node", "component") == to_sorted_rows(
        (node, node % 40) for node in range(80)
    )


def test_each_line_is_indexed_once_across_tiles(spark, monkeypatch):
    indexed_count = spark.sparkContext.accumulator(0)
    original_index = segment_bound.GramIndex

    def index_spy(symbols, sizes, lengths):
        indexed_count.add(len(sizes))
        return original_index(symbols, sizes, lengths)

    monkeypatch.setattr(segment_bound, "GramIndex", index_spy)
    monkeypatch.setattr(edit_join, "_LEAST_INDEXED_PARTNERS", 1)
    originals = ["".join(words(seed, 30))[:50] for seed in range(40)]
    lines = [*originals, *(line[5:] + "12345" for line in originals)]
    nodes_df = spark.createDataFrame(list(enumerate(lines)), "node bigint, text string")
    components_df = spark.createDataFrame([], "node bigint, component bigint")
    result_df = edit_join.complete_components(
        nodes_df, components_df, 4, 5, tile_characters=3600
    )
    assert to_sorted_rows(result_df, "node", "component") == to_sorted_rows(
        (node, node % 40) for node in range(80)
    )
    assert indexed_count.value == len(lines)


def test_matches_lines_when_tiles_exceed_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "_TILES_PER_TASK", 2)
    originals = ["".join(words(seed, 30))[:50] for seed in range(40)]
    lines = [*originals, *(line[seed % 11 :] for seed, line in enumerate(originals))]
    nodes_df = spark.createDataFrame(list(enumerate(lines)), "node bigint, text string")
    components_df = spark.createDataFrame([], "node bigint, component bigint")
    result_df = edit_join.complete_components(
        nodes_df, components_df, 4, 5, tile_characters=2400
    )
    assert to_sorted_rows(result_df, "node", "component") == to_sorted_rows(
        (node, node % 40) for node in range(80)
    )


@pytest.mark.parametrize(
    ("shard_rows", "bucket_rows"), [(2, 1000), (100, 1000), (100, 3)]
)
def test_similar_fingerprints_share_a_bucket_under_skew(
    spark, monkeypatch, shard_rows, bucket_rows
):
    monkeypatch.setattr(simhash, "_SEARCHED_BUCKET", bucket_rows)
    rng = random.Random(1)
    centres = [rng.getrandbits(63) for _ in range(60)]
    signatures = [
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 3)))
        for centre in centres * 2 + centres[:1] * 250
    ]
    rows = [(node, 9, signature) for node, signature in enumerate(signatures)]
    nodes_df = spark.createDataFrame(rows, "node bigint, size bigint, signature bigint")
    buckets_by_node = defaultdict(set)
    postings_df, pairs_df = build_block_postings(nodes_df, 3, shard_rows)
    assert all(
        (signatures[i] ^ signatures[j]).bit_count() <= 3
        for i, j in to_sorted_rows(pairs_df)
    )
    assert pairs_df.count() < 10 * len(rows)
    for row in postings_df.collect():
        buckets_by_node[row.node].add(row.bucket)
    for i, j in combinations(range(len(signatures)), 2):
        if (signatures[i] ^ signatures[j]).bit_count() <= 3:
            assert buckets_by_node[i] & buckets_by_node[j]


def test_very_long_lines_are_removed_only_if_near_duplicates(spark):
    original, unrelated = (" ".join(words(seed, 150_000, "aeinrst")) for seed in (1, 2))
    with_insertion = f"{original[:5000]} {' '.join(words(3, 200))} {original[5000:]}"
    result_df = drop_duplicate_lines(
        documents(spark, [(1, original), (2, unrelated), (3, with_insertion)])
    )
    assert to_sorted_rows(result_df, "doc_id", "n_removed") == [(1, 0), (2, 0), (3, 1)]


def test_handles_edge_case_rows(spark):
    actual = to_sorted_rows(
        drop_duplicate_lines(documents(spark, EDGE_CASE_ROWS)), "doc_id", "text"
    )
    emptied_rows = {
        (None, "a row without any id at all"),
        (10, LONG_TEXT + " and a last remark"),
    }
    expected = [
        (row[0], "" if row in emptied_rows else row[1] or "")
        for row in set(EDGE_CASE_ROWS)
    ]
    assert actual == to_sorted_rows([*expected, (5, "")])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_handles_empty_or_blank_input(spark, rows):
    result_df = drop_duplicate_lines(documents(spark, rows))
    assert to_sorted_rows(result_df, "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]
