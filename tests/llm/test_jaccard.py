import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from pitchledger.llm import jaccard, linkage
from pitchledger.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from pitchledger.llm.linkage import find_linked_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    brute_force_components,
    documents,
    apply_random_edits,
    id_order,
    random_text,
    words,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "component_size"


def brute_force_clusters(rows, n, threshold):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in tokenized
    ]

    def is_similar(left, right):
        intersection = len(shingle_sets[left] & shingle_sets[right])
        union = len(shingle_sets[left]) + len(shingle_sets[right]) - intersection
        return intersection and intersection >= Fraction(str(threshold)) * union

    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, brute_force_components(len(rows), is_similar)
    ):
        yield doc_id, len(shingles), min(
            (rows[i][0] for i in component), key=id_order
        ), len(component)


def make_near_duplicate_corpus():
    """Build a corpus with varied Jaccard similarities.

    It contains near-duplicates above and below the thresholds, a chain of overlapping texts,
    and unrelated texts that share boilerplate.
    """
    texts = [
        apply_random_edits(words(size, size), seed, seed % 7)
        for size in (30, 120)
        for seed in range(50)
    ]
    texts += [
        " ".join(words(1, 400)[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [
        f"{random_text(2, 60)} {random_text(100 + seed, seed)}" for seed in range(25)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("n", "threshold"), [(4, 0.85), (5, 0.8)])
def test_components_match_brute_force(spark, n, threshold):
    rows = [*EDGE_CASE_ROWS, *make_near_duplicate_corpus()]
    result_df = find_near_duplicates(documents(spark, rows), n, threshold)
    assert to_sorted_rows(result_df, *COLUMNS) == to_sorted_rows(
        brute_force_clusters(rows, n, threshold)
    )


def test_short_texts_with_small_vocabulary_match_brute_force(spark):
    rng, vocabulary = random.Random(3), words(3, 22)
    rows = [
        (i, " ".join(rng.sample(vocabulary, rng.randint(1, 12)))) for i in range(250)
    ]
    result_df = find_near_duplicates(documents(spark, rows), 1, 0.6)
    assert to_sorted_rows(result_df, *COLUMNS) == to_sorted_rows(
        brute_force_clusters(rows, 1, 0.6)
    )


def test_finds_all_similar_pairs_of_equivalence_classes(spark, monkeypatch):
    monkeypatch.setattr(linkage, "_STRIP_POSTINGS", 4)
    rows = make_near_duplicate_corpus()
    shingle_sets = {doc_id: frozenset(text.split()) for doc_id, text in rows}
    class_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    pairs = ((a, b, len(a & b) / len(a | b)) for a, b in combinations(class_ids, 2))
    expected = [
        (*sorted([class_ids[a], class_ids[b]]), similarity)
        for a, b, similarity in pairs
        if similarity >= 0.75
    ]
    assert to_sorted_rows(
        find_similar_pairs(documents(spark, rows), 1, 0.75)
    ) == to_sorted_rows(expected)
    members = to_sorted_rows(
        find_near_duplicates(documents(spark, rows), 1, 0.75), "doc_id", "class_id"
    )
    assert members == to_sorted_rows(
        (doc_id, class_ids[shingles]) for doc_id, shingles in shingle_sets.items()
    )


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    words_a, words_b = words(1, 23), words(2, 23)
    texts = map(
        " ".join,
        [
            words_a,
            words_a[:20],
            words_b,
            words_b[:19],
            ["É", "x"],
            ["é", "x"],
            ["É", "X"],
        ],
    )
    result_df = find_near_duplicates(documents(spark, list(enumerate(texts))), 4, 0.85)
    assert [
        component
        for _, component in to_sorted_rows(result_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 5, 4]


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts, original_links = [], jaccard._links

    def spy_links(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    rows = [
        (seed, apply_random_edits(words(0, 200), seed, 1 + seed % 2))
        for seed in range(1500)
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert to_sorted_rows(
        result_df.filter("kept"), "component_id", "component_size"
    ) == [(0, 1500)]
    assert sum(pair_counts) < 30 * len(rows)


@pytest.mark.parametrize("strip_postings", [7, 1000])
def test_finds_non_pivot_edges_in_large_bucket(spark, monkeypatch, strip_postings):
    monkeypatch.setattr(linkage, "_STRIP_POSTINGS", strip_postings)
    postings_df = spark.range(300).selectExpr(
        "0L as bucket", "id as node", "5L as size", "5L as reach", "0L as signature"
    )
    result_df = find_linked_components(
        postings_df, lit(True), lambda pairs_df: pairs_df.filter("other = one + 150")
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(
        (node, node % 150) for node in range(300)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    dropped_rows = {
        row for row in EDGE_CASE_ROWS if row[0] == 10 or row[0] is None and row[1]
    }
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_rows(deduped_df, "doc_id", "text") == to_sorted_rows(
        set(EDGE_CASE_ROWS) - dropped_rows
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
