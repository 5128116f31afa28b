"""Detect documents that contain benchmark items, even when their passages are reordered.

A *seed* is an n-gram of ``min_match`` words, and every tile (matching span) consists of seeds that
occur on both sides. Each document is therefore first reduced to an excerpt of the seeds that pass a
bounded-size Bloom filter; most excerpts are empty. Excerpts and items are then joined on seed, and
pairs with enough overlap are scored by greedy string tiling. Neither side has to fit in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchledger.llm import arrays
from pitchledger.llm.frames import (
    ROW_KEY,
    filter_by_decisions,
    select_keyed_texts,
    map_texts,
    store,
    text_or_empty,
)
from pitchledger.llm.tiling import greedy_string_tiling
from pitchledger.operators.joins import join_dimension

# The Bloom filter has about one 64-bit block per seed, clamped to these powers of two (128 KB to 32 MB).
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 14, 22
# Each seed sets three bits in its block, selected by the hash bits at these offsets.
_BLOOM_BIT_SHIFTS = (40, 46, 52)
_ITEMS_PER_GROUP = 1024
_TILES_SCHEMA = (
    "tiles array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best item's id, coverage and tiles for each row.

    ``benchmark`` has ``item_id`` and ``text``. Both sides are compared as lowercase words without
    punctuation. A document contains an item if tiles of at least ``min_match`` words cover at least
    ``min_coverage`` of the item's words. The best item has the highest coverage, with ties broken by
    smallest id; its tiles use zero-based word offsets. Those three columns are null for clean documents.

    Items with identical words are deduplicated, keeping the smallest id. Null and empty texts, and items
    shorter than ``min_match`` words, never match. If the benchmark is empty, all rows are clean.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    items = store(_prepare_benchmark_items(benchmark, min_match, min_coverage))
    excerpts = _extract_excerpts(
        select_keyed_texts(docs), _build_seed_bloom_filter(items), min_match
    )
    excerpts = store(excerpts.withColumn("row", monotonically_increasing_id()))
    non_empty = excerpts.where("size(seeds) > 0")
    overlaps = _tile(
        _find_candidate_items(non_empty, items, min_match), non_empty, min_match
    )
    sort_key = struct(
        -col("coverage"), isnull("item_id"), "item_id", "coverage", "tiles"
    )
    best_match = F.min(sort_key).alias("best")
    matches = overlaps.groupBy("row").agg(count("*").alias("items"), best_match)
    return excerpts.join(matches, "row", "left").selectExpr(
        *ROW_KEY,
        "items is not null as contaminated",
        "coalesce(items, 0) as n_items",
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    report = find_contamination(docs, benchmark, min_match, min_coverage)
    return filter_by_decisions(
        docs, report.where("contaminated").withColumn("kept", lit(False))
    )


def _hash_words_and_seeds(texts: pa.Array, min_match: int) -> tuple[np.ndarray, ...]:
    """Return the word hashes, their per-text offsets, and the position and hash of every seed."""
    words = arrays.split_words(arrays.fold(texts))
    hashes = words.hashes()
    positions = arrays.concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_match + 1, 0)
    )
    return (
        hashes,
        words.bounds,
        positions,
        arrays.hash_ngrams(hashes, min_match)[positions],
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Deduplicate items, then add a surrogate key and ``needed``, the minimum covered word count."""

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        words, offsets, positions, seeds = _hash_words_and_seeds(texts, min_match)
        return [
            arrays.to_list_array(words, offsets),
            arrays.to_list_array(seeds, positions.searchsorted(offsets)),
        ]

    item_texts = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty(benchmark).alias("text")
    )
    return (
        map_texts(item_texts, tokenize, "words array<bigint>, seeds array<bigint>")
        .where("size(seeds) > 0")
        .groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", monotonically_increasing_id())
        .withColumn(
            "needed", ceil(size("words") * lit(min_coverage).cast("decimal(10,9)"))
        )
        .withColumn("needed", greatest(col("needed").cast("bigint"), lit(1)))
    )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds. Saturation adds false positives, never false negatives."""
    seeds = items.select(explode("seeds").alias("seed"))
    num_blocks = 1 << min(
        max(seeds.count().bit_length(), _FEWEST_CELL_BITS), _MOST_CELL_BITS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    block_index = col("seed").bitwiseAND(num_blocks - 1).alias("cell")
    block_masks = (
        seeds.groupBy(block_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_blocks, np.int64)
    bloom_filter[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_excerpts(
    rows: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return each row's ``seeds`` that pass the filter and the ``words`` they cover, with positions."""

    def extract_batch(texts: pa.Array) -> list[pa.Array]:
        words, offsets, positions, seeds = _hash_words_and_seeds(texts, min_match)
        for shift in _BLOOM_BIT_SHIFTS:
            hits = np.flatnonzero(
                bloom_filter[seeds & len(bloom_filter) - 1] >> (seeds >> shift & 63) & 1
            )
            positions, seeds = positions[hits], seeds[hits]
        covered = _covered_positions(positions, min_match)
        columns = []
        for values, batch_positions in ((seeds, positions), (words[covered], covered)):
            row_offsets = batch_positions.searchsorted(offsets)
            row_positions = batch_positions - np.repeat(
                offsets[:-1], np.diff(row_offsets)
            )
            columns += arrays.to_list_array(values, row_offsets), arrays.to_list_array(
                row_positions, row_offsets
            )
        return columns

    column_names = "seeds", "seed_places", "words", "word_places"
    return map_texts(
        rows, extract_batch, ", ".join(f"{name} array<bigint>" for name in column_names)
    )


def _covered_positions(seed_positions: np.ndarray, min_match: int) -> np.ndarray:
    return np.unique(seed_positions[:, None] + np.arange(min_match))


def _find_candidate_items(
    excerpts: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return the items that could reach the coverage threshold for each ``row``, in bounded-size groups.

    Template text would pair every document that contains it with every item that contains it, so
    items are joined only on their rarer seeds. The most frequent seeds are skipped, and assumed to
    match, as long as they cover too few words to reach the threshold on their own.
    """
    item_seeds = items.select(
        "item", "needed", posexplode("seeds").alias("place", "seed")
    )
    seed_frequencies = item_seeds.groupBy("seed").agg(
        count_distinct("item").alias("holders")
    )
    item_seeds = store(join_dimension(item_seeds, seed_frequencies, ["seed"], "inner"))
    word_position = explode(sequence("place", col("place") + min_match - 1))
    grouped_words = item_seeds.withColumn("word", word_position).groupBy(
        "item", "needed", "word"
    )
    frequency_cutoffs = (
        grouped_words.agg(F.max("holders").alias("holders"))
        .groupBy("item", "needed")
        .agg(sort_array(collect_list("holders"), asc=False).alias("ranked"))
        .withColumn("most_holders", expr("ranked[int(needed) - 1]"))
        .selectExpr(
            "item",
            "most_holders",
            "array_position(ranked, most_holders) - 1 as assumed",
        )
    )
    rare_seeds = item_seeds.join(frequency_cutoffs, "item").where(
        "holders <= most_holders"
    )
    pairs = (
        excerpts.select("row", explode(array_distinct("seeds")).alias("seed"))
        .join(rare_seeds, "seed")
        .groupBy("row", "item", "assumed", "needed")
        .count()
        .where(f"assumed + {min_match} * count >= needed")
    )
    return (
        pairs.select("row", "item")
        .join(items, "item")
        .groupBy("row", expr(f"item div {_ITEMS_PER_GROUP}"))
        .agg(collect_list(struct("item_id", "needed", "words", "seeds")).alias("items"))
        .select("row", "items")
    )


def _tile(candidates: DataFrame, excerpts: DataFrame, min_match: int) -> DataFrame:
    """Run greedy string tiling and return one row per excerpt-item pair that meets the threshold."""
    schema = StructType.fromDDL(
        f"row bigint, item_id bigint, coverage double, {_TILES_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlaps = [
                hit
                for row in batch.to_struct_array()
                for hit in _compute_overlaps(row, min_match)
            ]
            yield pa.RecordBatch.from_pylist(overlaps, arrow_schema)

    return candidates.join(excerpts.drop(*ROW_KEY), "row").mapInArrow(
        tile_batches, schema
    )


def _compute_overlaps(excerpt: pa.StructScalar, min_match: int) -> Iterator[dict]:
    seeds, seed_positions, words, word_positions = (
        excerpt[name].values.to_numpy()
        for name in ("seeds", "seed_places", "words", "word_places")
    )
    for item in excerpt["items"].as_py():
        positions = _covered_positions(
            seed_positions[np.isin(seeds, item["seeds"])], min_match
        )
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_words = np.insert(
            words[word_positions.searchsorted(positions)].astype(object), gaps, None
        )
        positions = np.insert(positions, gaps, -1).tolist()
        tiles = greedy_string_tiling(item["words"], doc_words.tolist(), min_match)
        num_covered = sum(tile.length for tile in tiles)
        if num_covered >= item["needed"]:
            yield {
                "row": excerpt["row"].as_py(),
                "item_id": item["item_id"],
                "coverage": num_covered / len(item["words"]),
                "tiles": [
                    (item_start, positions[idx], length)
                    for item_start, idx, length in sorted(tiles)
                ],
            }
