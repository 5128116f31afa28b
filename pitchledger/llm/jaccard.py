"""An exact Jaccard self-join on word n-grams, using vertical partitioning.

The n-grams are ordered by their 64-bit hash, and the hash range is split into fragments. The
overlap of two sets is counted per fragment and then summed per pair (Rong et al., "Fast and
Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017). Lossless filters reduce
the number of candidate pairs:

1. Identical sets are deduplicated into one node, however many documents have them.
2. A set whose prefix n-grams are nearly all unique to it has no match. This prunes most documents.
3. The rest are joined only on their rarest n-grams, with the prefix and position filters of Xiao
   et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), so boilerplate
   generates no candidates.
4. Pairs that are already connected are not verified; see ``linkage``.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    posexplode,
    row_number,
)

from pitchledger.llm import arrays
from pitchledger.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    doc_id_sort_key,
    filter_by_decisions,
    select_keyed_texts,
    map_texts,
    store,
)
from pitchledger.llm.linkage import find_linked_components, find_candidate_pairs
from pitchledger.operators.joins import join_dimension

_NOT_WHITESPACE = arrays.build_byte_mask(rb"[^\x20\x09-\x0D]")
_FRAGMENT_BITS = 3
_BITMAP_WORDS = 4
_SET_KEY = ["digest", "checksum"]


def find_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``n_shingles``, ``component_id``, ``component_size``, ``kept`` and ``class_id`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct ``n``-grams, or all its words as one shingle if it has fewer than ``n``. Two rows are
    linked if their Jaccard similarity is at least ``threshold``, compared as exact fractions.
    ``component_id`` is the smallest id in the component, and is null only if all its ids are null.
    Exactly one row per component is ``kept``, even among identical rows. ``class_id`` is the
    smallest id with an identical set. Null, empty and blank texts are never linked.
    """
    least = _threshold_to_fraction(n, threshold)
    summaries, classes, sets = _deduplicate_sets(select_keyed_texts(docs), n, least)
    components = find_linked_components(
        store(_build_prefix_postings(sets, least)),
        _passes_bitmap_filter(least),
        lambda pairs: _links(pairs, sets, least),
    )

    classes = classes.withColumn("class_id", col("first.doc_id"))
    members = classes.join(components, "node")
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    linked = join_dimension(members.drop("first", "rows"), groups, ["component"]).drop(
        "component"
    )
    unlinked_duplicates = classes.filter("rows > 1").join(
        components, "node", "left_anti"
    )
    duplicate_classes = store(
        linked.unionByName(unlinked_duplicates).drop("node", "size")
    )
    return summaries.join(duplicate_classes, _SET_KEY, "left").selectExpr(
        *ROW_KEY,
        "size as n_shingles",
        "coalesce(first.doc_id, doc_id) as component_id",
        "coalesce(rows, 1) as component_size",
        "coalesce(first.row = row, true) as kept",
        "coalesce(class_id, doc_id) as class_id",
    )


def find_similar_pairs(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``class_id``, ``other_class_id`` and ``similarity`` for all similar, distinct sets.

    Matching rules and classes are the same as in ``find_near_duplicates``, and the smaller id comes
    first. The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer that
    function if only the clusters are needed.
    """
    least = _threshold_to_fraction(n, threshold)
    _, classes, sets = _deduplicate_sets(select_keyed_texts(docs), n, least)
    pairs = find_candidate_pairs(
        store(_build_prefix_postings(sets, least)), _passes_bitmap_filter(least)
    )
    representatives = classes.select("node", "first")
    return (
        _links(pairs, sets, least)
        .join(representatives.toDF("one", "a"), "one")
        .join(representatives.toDF("other", "b"), "other")
        .selectExpr(
            "least(a, b).doc_id as class_id",
            "greatest(a, b).doc_id as other_class_id",
            "shared / (sizes - shared) as similarity",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps per component, with all its columns."""
    return filter_by_decisions(docs, find_near_duplicates(docs, n, threshold))


def _threshold_to_fraction(n: int, threshold: float) -> Fraction:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and threshold above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _deduplicate_sets(
    rows: DataFrame, n: int, least: Fraction
) -> tuple[DataFrame, ...]:
    """Return per-row summaries, the equivalence classes of identical sets, and candidate sets."""
    summaries = store(
        _summarise_sets(rows, n).withColumn("row", monotonically_increasing_id())
    )
    classes = summaries.filter("size > 0").groupBy(*_SET_KEY, "size")
    classes = classes.agg(
        F.min(doc_id_sort_key("row")).alias("first"), count("*").alias("rows")
    )
    classes = store(classes.withColumn("node", col("first.row")))

    candidates = _prefix_filter_classes(classes, rows, n, least)
    candidates = store(candidates.select("node", "first.doc_id", "first.text_key"))
    candidate_texts = join_dimension(
        rows, broadcast_if_small(candidates), ROW_KEY, "inner"
    )
    sets = store(
        _build_fragmented_sets(candidate_texts.select("node", "text").distinct(), n)
    )
    return summaries, classes, sets


def _build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their list offsets."""
    words = arrays.split_words(pc.ascii_lower(texts), _NOT_WHITESPACE)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than n words still yields a single shingle.
    padded_offsets = arrays.lengths_to_offsets(word_counts + n - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    sizes = np.maximum(word_counts - n + 1, word_counts > 0)
    shingles = arrays.hash_ngrams(padded, n)[
        arrays.concat_ranges(padded_offsets[:-1], sizes)
    ]
    offsets = arrays.lengths_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = arrays.is_run_start(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _summarise_sets(rows: DataFrame, n: int) -> DataFrame:
    """Compute the size and a 128-bit fingerprint of each row's shingle set."""

    def summarise(texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = _build_shingle_sets(texts, n)
        digests = [
            arrays.sum_lists(terms, offsets)
            for terms in (shingles, arrays.mix64(shingles))
        ]
        return [np.diff(offsets), *(digest.view(np.int64) for digest in digests)]

    return map_texts(rows, summarise, "size bigint, digest bigint, checksum bigint")


def _prefix_filter_classes(
    classes: DataFrame, rows: DataFrame, n: int, least: Fraction
) -> DataFrame:
    """Keep the classes that share enough prefix shingles with other sets to possibly match.

    Two sets with an overlap of ``k`` have their first ``m`` common shingles within a prefix of
    ``size - k + m``. Setting ``m`` to a tenth of the size stops a common phrase from qualifying.
    """

    def extract_prefixes(texts: pa.Array) -> list:
        shingles, offsets = _build_shingle_sets(texts, n)
        sizes = np.diff(offsets)
        min_overlap = -(-sizes * least.numerator // least.denominator)
        lengths = np.minimum(sizes, sizes - min_overlap + 1 + sizes // 10)
        # The smallest possible match has ``min_overlap`` shingles, so its ``m`` is a tenth of that.
        max_unshared = lengths - (1 + min_overlap // 10)
        prefixes = shingles[arrays.concat_ranges(offsets[:-1], lengths)]
        digests = arrays.sum_lists(shingles, offsets).view(np.int64)
        return [
            digests,
            max_unshared,
            arrays.to_list_array(prefixes, arrays.lengths_to_offsets(lengths)),
        ]

    prefix_df = map_texts(
        rows.select("text"),
        extract_prefixes,
        "digest bigint, most int, head array<bigint>",
    )
    postings = prefix_df.select("digest", "most", explode("head").alias("shingle"))
    postings = postings.groupBy("shingle").agg(
        F.min("digest").alias("digest"),
        F.max("digest").alias("last"),
        F.max("most").alias("most"),
    )
    unshared_counts = postings.filter("digest = last").groupBy("digest", "most").count()
    return classes.join(unshared_counts.filter("count > most"), "digest", "left_anti")


def _build_fragmented_sets(rows: DataFrame, n: int) -> DataFrame:
    """Split each set into one segment per fragment, and add a parity bitmap of its shingles."""

    def split_into_segments(texts: pa.Array) -> list:
        shingles, offsets = _build_shingle_sets(texts, n)
        set_ids = arrays.parent_indices(offsets)
        indices = np.arange(len(offsets))
        segment_ids = (set_ids << _FRAGMENT_BITS) + (
            shingles >> 64 - _FRAGMENT_BITS
        ).astype(np.int64)
        lengths = np.bincount(segment_ids, minlength=len(texts) << _FRAGMENT_BITS)
        segments = arrays.to_list_array(shingles, arrays.lengths_to_offsets(lengths))
        num_bits = 64 * _BITMAP_WORDS
        bit_indices = set_ids * num_bits + (shingles % num_bits).astype(np.int64)
        bitmaps = np.packbits(
            np.bincount(bit_indices, minlength=len(texts) * num_bits) & 1
        )
        return [
            np.diff(offsets),
            pa.ListArray.from_arrays(
                pa.array(indices << _FRAGMENT_BITS, pa.int32()), segments
            ),
            arrays.to_list_array(bitmaps.view(np.int64), indices * _BITMAP_WORDS),
        ]

    output_ddl = "size bigint, segments array<array<bigint>>, signature array<bigint>"
    return map_texts(rows, split_into_segments, output_ddl)


def _build_prefix_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Index each set by the shingles that could be the rarest one it shares with a match.

    The overlap is then at most ``rest``, the number of its shingles that are at least as frequent.
    That bound must meet the threshold, and it caps the size of a matching set (``reach``).
    """
    postings = sets.select("node", explode(flatten("segments")).alias("bucket"))
    frequencies = postings.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    ranked = join_dimension(postings, frequencies, ["bucket"], "inner").withColumn(
        "rest", row_number().over(frequency_window).cast("bigint")
    )
    numerator, denominator = least.as_integer_ratio()
    return (
        ranked.join(sets.select("node", "size", "signature"), "node")
        .filter(f"rest * {denominator} >= size * {numerator}")
        .withColumn(
            "reach", expr(f"rest * {denominator + numerator} div {numerator} - size")
        )
        .select("bucket", "node", "size", "reach", "signature")
    )


def _passes_bitmap_filter(least: Fraction) -> Column:
    """Return a predicate that prunes pairs by the Hamming distance of their parity bitmaps.

    That distance is a lower bound on the number of shingles in which the two sets differ.
    """
    numerator, denominator = least.as_integer_ratio()
    distance = sum(
        expr(f"bigint(bit_count(a.signature[{word}] ^ b.signature[{word}]))")
        for word in range(_BITMAP_WORDS)
    )
    return distance * (denominator + numerator) <= expr("a.size + b.size") * (
        denominator - numerator
    )


def _links(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Sum each candidate pair's overlap across fragments and keep those meeting the threshold."""
    pairs = store(pairs)
    pair_keys = broadcast_if_small(pairs)

    def explode_segments(side: str) -> DataFrame:
        side_sets = sets.join(
            pair_keys.select(col(side).alias("node")), "node", "left_semi"
        )
        exploded = side_sets.select("node", "size", posexplode("segments"))
        return exploded.toDF(side, f"{side}_size", "fragment", f"{side}_segment")

    partial_overlaps = (
        pairs.join(explode_segments("one"), "one")
        .join(explode_segments("other"), ["other", "fragment"])
        .selectExpr(
            "one",
            "other",
            "one_size + other_size as sizes",
            "size(array_intersect(one_segment, other_segment)) as overlap",
        )
    )
    totals = partial_overlaps.groupBy("one", "other", "sizes").agg(
        F.sum("overlap").alias("shared")
    )
    return totals.filter(
        f"shared * {least.denominator} >= (sizes - shared) * {least.numerator}"
    )
