"""Fuzzy deduplication of lines across a corpus.

Documents are materialized once, in blocks. Only the fingerprint and normalised text of each
distinct line and the ids of the retained lines are shuffled. Partial aggregation avoids skew: even
a line repeated in a third of the corpus is reduced to one row per task. A cheap SimHash pass links
the closest duplicates, and ``edit_join`` finds all remaining links.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, shiftright
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from pitchledger.llm import arrays
from pitchledger.llm.edit_distance import within_distance
from pitchledger.llm.edit_join import complete_components
from pitchledger.llm.frames import (
    BLOCK_BYTES,
    ROW_KEY,
    doc_id_sort_key,
    select_keyed_texts,
    enumerate_blocks,
    rebatch,
    store,
    materialize_by_block,
)
from pitchledger.llm.linkage import find_linked_components
from pitchledger.llm.simhash import build_block_postings, compute_fingerprints

# A line's ``node`` id is its block id followed by this many bits for its index within the block.
_LINE_BITS = 28
_LINE_SCHEMA = "doc_id bigint, text_key bigint, node bigint"
# SimHash Hamming radius for the first pass. It affects the cost but not the result.
_FIRST_PASS_DISTANCE = 6


def drop_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    max_distance: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed`` for each input row.

    Text is split on line feeds, and lines are compared as lower-case words without punctuation.
    Two lines are linked if ``1 - edit_distance / longer_length`` is at least ``min_similarity``.
    Each connected component keeps one occurrence verbatim: the first in the document with the
    smallest id, nulls last. The second of two duplicate rows therefore loses its lines. Lines
    without a letter or digit are always kept, and null text becomes one empty line.

    By default all links are found, at a cost quadratic in the number of distinct lines. If
    ``max_distance`` is set, lines are linked only if their 64-bit SimHashes are also within that
    Hamming distance. This is much cheaper but lowers recall: a distance of 6 detects a typo in an
    80-character line about half the time.
    """
    radius = _FIRST_PASS_DISTANCE if max_distance is None else max_distance
    if not 0 < min_similarity <= 1 or not 0 <= radius <= 15:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, max_distance from 0 to 15."
        )
    numerator, denominator = (
        Fraction(min_similarity).limit_denominator(1_000_000).as_integer_ratio()
    )
    blocks = _materialize_blocks(docs, block_bytes)
    occurrences = blocks.groupBy("block").applyInArrow(
        _fingerprint_lines,
        f"{_LINE_SCHEMA}, hash bigint, size bigint, signature bigint",
    )
    first_occurrence = F.min(doc_id_sort_key("node")).alias("first")
    distinct_lines = occurrences.groupBy("hash", "size", "signature").agg(
        first_occurrence
    )
    distinct_lines = store(distinct_lines.select("first.*", "size", "signature"))

    postings, close_pairs = build_block_postings(distinct_lines, radius)
    postings = store(
        postings.withColumn("reach", expr(f"size * {denominator} div {numerator}"))
    )
    line_texts = store(_fetch_line_texts(postings.select("node").distinct(), blocks))
    components = find_linked_components(
        postings,
        expr(f"bit_count(a.signature ^ b.signature) <= {radius}"),
        lambda pairs: _filter_similar_pairs(pairs, line_texts, numerator, denominator),
        first_pairs=close_pairs,
    )
    if max_distance is None:
        line_texts = _fetch_line_texts(distinct_lines.select("node"), blocks)
        components = complete_components(line_texts, components, numerator, denominator)

    canonical_nodes = (
        components.join(distinct_lines, "node")
        .groupBy("component")
        .agg(first_occurrence)
        .select("first.node")
    )
    retained_nodes = (
        distinct_lines.select("node")
        .join(components, "node", "left_anti")
        .union(canonical_nodes)
    )
    return _cogroup_with_blocks(retained_nodes, blocks).applyInArrow(
        _rewrite_documents,
        "doc_id bigint, text string, n_lines bigint, n_removed bigint",
    )


def _materialize_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block_batches in enumerate_blocks(batches, block_bytes):
            yield from (
                batch.append_column("block", np.full(len(batch), block_id))
                for batch in block_batches
            )

    schema = "doc_id bigint, text_key bigint, text string, row bigint, block bigint"
    rows = select_keyed_texts(docs).withColumn("row", monotonically_increasing_id())
    return materialize_by_block(rows.mapInArrow(assign_block_ids, schema))


def _cogroup_with_blocks(nodes: DataFrame, blocks: DataFrame) -> PandasCogroupedOps:
    """Cogroup each block with the node ids that refer to its lines."""
    keyed_nodes = nodes.withColumn("block", shiftright("node", _LINE_BITS))
    return blocks.groupBy("block").cogroup(keyed_nodes.groupBy("block"))


def _fetch_line_texts(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    return _cogroup_with_blocks(nodes, blocks).applyInArrow(
        _look_up_lines, f"{_LINE_SCHEMA}, text string"
    )


def _split_lines(block: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
    """Split a block into one row per line, and return the rows and the document offsets."""
    block = block.sort_by("row")
    line_lists = pc.split_pattern(block["text"].combine_chunks(), "\n")
    offsets = line_lists.offsets.to_numpy().astype(np.int64)
    if offsets[-1] >> _LINE_BITS:
        raise ValueError(
            f"A document has too many lines; the most is about {1 << _LINE_BITS}."
        )
    keys = {
        name: block[name].take(arrays.parent_indices(offsets)).combine_chunks()
        for name in ROW_KEY
    }
    nodes = (block["block"][0].as_py() << _LINE_BITS) + np.arange(offsets[-1])
    return (
        pa.record_batch({**keys, "node": nodes, "text": line_lists.flatten()}),
        offsets,
    )


def _has_words(lines: pa.RecordBatch) -> pa.Array:
    return pc.match_substring_regex(lines["text"], r"[\pL\pM\pN]")


def _fingerprint_lines(block: pa.Table) -> pa.Table:
    batches = []
    for lines in rebatch([_split_lines(block)[0]]):
        normalised = arrays.normalise(lines["text"])
        non_empty = pc.not_equal(normalised, "")
        lines = lines.drop_columns("text").filter(non_empty)
        normalised = normalised.filter(non_empty)
        data, offsets = arrays.to_bytes(normalised)
        hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
        lines = lines.append_column("hash", hashes.view(np.int64))
        lines = lines.append_column("size", pc.utf8_length(normalised).cast(pa.int64()))
        batches.append(
            lines.append_column("signature", compute_fingerprints(normalised))
        )
    return pa.Table.from_batches(batches).combine_chunks()


def _look_up_lines(block: pa.Table, wanted: pa.Table) -> pa.Table:
    lines = _split_lines(block)[0].take(wanted["node"].to_numpy() % (1 << _LINE_BITS))
    normalised = arrays.normalise(lines["text"]).cast(lines["text"].type)
    return pa.table(lines.drop_columns("text").append_column("text", normalised))


def _filter_similar_pairs(
    pairs: DataFrame, line_texts: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Return the pairs whose edit similarity is at least ``numerator / denominator``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            text_pairs = zip(
                batch["text"].to_pylist(), batch["other_text"].to_pylist(), strict=True
            )
            yield batch.select(["one", "other"]).filter(
                [
                    within_distance(
                        left,
                        right,
                        max(len(left), len(right))
                        * (denominator - numerator)
                        // denominator,
                    )
                    for left, right in text_pairs
                ]
            )

    return (
        pairs.join(line_texts.selectExpr("node as one", "text"), "one")
        .join(line_texts.selectExpr("node as other", "text as other_text"), "other")
        .mapInArrow(filter_batches, "one bigint, other bigint")
    )


def _rewrite_documents(block: pa.Table, staying: pa.Table) -> pa.Table:
    lines, offsets = _split_lines(block)
    keep_mask = ~_has_words(lines).to_numpy(zero_copy_only=False)
    keep_mask[staying["node"].to_numpy() % (1 << _LINE_BITS)] = True
    retained_offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
    retained_lines = pa.ListArray.from_arrays(
        pa.array(retained_offsets, pa.int32()), lines["text"].filter(keep_mask)
    )
    return pa.table(
        {
            "doc_id": lines["doc_id"].take(offsets[:-1]),
            "text": pc.binary_join(retained_lines, pa.scalar("\n", lines["text"].type)),
            "n_lines": np.diff(offsets),
            "n_removed": np.diff(offsets - retained_offsets),
        }
    )
