"""SimHash fingerprinting and near-duplicate search by Hamming distance.

If the bits are split into ``distance + r`` blocks, two fingerprints within ``distance`` agree on at
least ``r`` whole blocks, so joining on every combination of ``r`` blocks finds all such pairs
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). This is applied at two levels:
an outer mask partitions the fingerprints into shards, and an inner mask over the remaining bits
buckets each shard. Both keys grow with the fingerprint count, which affects cost but not results.
"""

import math
from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, from_json, inline, lit

from pitchledger.llm import arrays
from pitchledger.llm.frames import store
from pitchledger.operators.skew import split_by_group_size

_ALL_BITS = (1 << 64) - 1
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_COLUMNS = ("node", "size", "signature")
_BATCHES_PER_CHUNK = 50
_PADDING = "\0" * 7

# Target number of fingerprints per shard, and the factor by which a shard may exceed it.
SHARD_ROWS = 100_000
_SHARD_HEADROOM = 30
# Buckets up to this size are searched exhaustively in the task. In larger ones, each member is only
# compared with a few neighbours, and the whole bucket is emitted for the cross-group search.
_SEARCHED_BUCKET = 4096
_NEIGHBOURS = 64


def compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Compute the 64-bit SimHash of the distinct n-grams of each normalised, non-empty text.

    Uses 4-byte n-grams at every offset, which are robust to typos, and 8-byte n-grams starting at
    every space. Without the latter, all very long lines in the same language would look alike.
    """
    data, offsets = arrays.to_bytes(pc.binary_join_element_wise(texts, "", _PADDING))
    row_prefixes = np.arange(len(offsets), dtype=np.uint64) << 32
    ngrams = np.repeat(row_prefixes[:-1], np.diff(offsets))
    spaces = np.flatnonzero(data == ord(" "))
    long_ngrams = (
        ngrams[spaces] | arrays.mix64(arrays.byte_windows(data, 8)[spaces]) >> 32
    )
    ngrams |= arrays.byte_windows(data, 4)[:-1]
    ngrams = np.concat([ngrams[data != 0], long_ngrams])
    ngrams.sort()
    ngrams = ngrams[arrays.is_run_start(ngrams)]
    offsets = np.searchsorted(ngrams, row_prefixes)
    hashes = arrays.mix64(ngrams & np.uint64(0xFFFFFFFF))

    # Each 64-bit sum packs eight one-byte counters, so a chunk may hold at most 255 hashes.
    chunk_starts = np.union1d(offsets[:-1], np.arange(0, len(hashes), 255))
    bit_counts = np.empty((len(chunk_starts), 8, 8), np.int32)
    for bit in range(8):
        packed_counts = np.add.reduceat(
            (hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE, chunk_starts
        )
        bit_counts[:, :, bit] = packed_counts.view(np.uint8).reshape(-1, 8)
    bit_counts = np.add.reduceat(
        bit_counts.reshape(-1, 64), np.searchsorted(chunk_starts, offsets[:-1])
    )
    majority = 2 * bit_counts > np.diff(offsets)[:, None]
    return np.packbits(majority, bitorder="little").view(np.int64)


def build_block_postings(
    nodes: DataFrame, distance: int, shard_rows: int = SHARD_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return bucket postings and edges for materialised (``node``, ``size``, ``signature``) rows.

    Any two nodes whose signatures differ in at most ``distance`` bits share a ``bucket``. A node
    can be in several buckets, and is in none if the search ruled out any such neighbour. The edges
    (``one``, ``other``) are the subset of close pairs needed to span the components found.
    """
    node_count = max(nodes.count(), 1)
    max_shard_rows = shard_rows * _SHARD_HEADROOM
    outer_masks = _build_key_masks(
        _ALL_BITS, distance, math.log2(2 * node_count / max_shard_rows)
    )
    key_bits = math.log2(node_count) - 1
    masks = [
        [
            _to_signed_int64(outer | inner)
            for inner in _build_key_masks(
                _ALL_BITS ^ outer, distance, key_bits - outer.bit_count()
            )
        ]
        for outer in outer_masks
    ]
    num_shards = math.ceil(node_count / shard_rows)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
            yield from (
                _pack_by_shard(chunk, *choice, num_shards)
                for choice in enumerate(outer_masks)
            )

    array_fields = ", ".join(f"{name} array<bigint>" for name in _COLUMNS)
    sharded_df = nodes.select(*_COLUMNS).mapInArrow(
        assign_shards, f"choice bigint, shard bigint, {array_fields}"
    )
    regular_df, skewed_df = split_by_group_size(
        sharded_df, ["choice", "shard"], max_shard_rows, F.size("node")
    )

    def search_group(key: tuple[pa.Scalar, ...], packed_rows: pa.Table) -> pa.Table:
        members = pa.table(
            {name: pc.list_flatten(packed_rows[name]) for name in _COLUMNS}
        )
        return _search_shard(members.sort_by("node"), masks[key[0].as_py()], distance)

    schema = "node bigint, size bigint, signature bigint, bucket bigint, one bigint, other bigint"
    matches_df = store(
        regular_df.groupBy("choice", "shard").applyInArrow(search_group, schema)
    )
    postings_df = matches_df.drop("one", "other")
    if skewed_df is not None:
        # Shards skewed by a large near-duplicate cluster are exploded into buckets without a search.
        shard_masks = from_json(lit(str(masks)), "array<array<bigint>>")[col("choice")]
        members_df = skewed_df.select("choice", inline(arrays_zip(*_COLUMNS)))
        unsearched_df = members_df.withColumn("mask", explode(shard_masks)).selectExpr(
            "node", "size", "signature", "xxhash64(mask, signature & mask)"
        )
        postings_df = postings_df.union(unsearched_df)
    return (
        postings_df.distinct(),
        matches_df.select("one", "other").filter("one != other").distinct(),
    )


def _pack_by_shard(
    rows: pa.RecordBatch, choice: int, mask: int, num_shards: int
) -> pa.RecordBatch:
    """Pack each shard into one row of arrays, which shuffles far more cheaply than single rows."""
    keys = rows["signature"].to_numpy().view(np.uint64) & np.uint64(mask)
    shard_ids = (arrays.mix64(keys) % num_shards).view(np.int64)
    order = np.argsort(shard_ids)
    offsets = np.append(
        np.flatnonzero(arrays.is_run_start(shard_ids[order])), len(order)
    )
    key_columns = {
        "choice": np.full(len(offsets) - 1, choice),
        "shard": shard_ids[order[offsets[:-1]]],
    }
    list_columns = {
        name: arrays.to_list_array(rows[name].to_numpy()[order], offsets)
        for name in _COLUMNS
    }
    return pa.record_batch(key_columns | list_columns)


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _build_key_masks(available_bits: int, distance: int, key_bits: float) -> list[int]:
    """Build masks that each select about ``key_bits`` of ``available_bits``.

    For any ``distance`` differing bits, at least one mask excludes them all.
    """
    positions = [position for position in range(64) if available_bits >> position & 1]
    blocks_per_key = 1
    while blocks_per_key / (distance + blocks_per_key) < min(
        key_bits / max(len(positions), 1), 0.5
    ):
        blocks_per_key += 1
    num_blocks = distance + blocks_per_key
    blocks = [
        sum(1 << position for position in positions[i::num_blocks])
        for i in range(num_blocks)
    ]
    return [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)]


class _UnionFind:
    """Disjoint sets of row indices. Each non-root row records the pair that merged its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)
        self.pairs = np.zeros((2, size), np.int64)

    def connect(self, pairs: np.ndarray) -> None:
        """Merge the sets of each pair; ``pairs`` has shape ``(2, n)``."""
        while (pairs := pairs[:, self.roots[pairs[0]] != self.roots[pairs[1]]]).size:
            lower, higher = np.sort(self.roots[pairs], axis=0)
            order = np.lexsort([lower, higher])
            selected = order[arrays.is_run_start(higher[order])]
            self.roots[higher[selected]] = lower[selected]
            self.pairs[:, higher[selected]] = np.sort(pairs[:, selected], axis=0)
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def _search_shard(shard: pa.Table, masks: list[int], distance: int) -> pa.Table:
    """Return a bucket per connected component, keyed by a hash of its members for deduplication."""
    signatures = shard["signature"].to_numpy().view(np.uint64)
    nodes = shard["node"].to_numpy()
    components = _UnionFind(len(shard))
    oversized = _UnionFind(len(shard))
    for mask in np.array(masks, np.int64).view(np.uint64):
        order = np.argsort(signatures & mask)
        starts = np.flatnonzero(arrays.is_run_start(signatures[order] & mask))
        for index_pairs in _find_close_pairs(signatures[order], starts, distance):
            components.connect(order[index_pairs])
        sizes = np.diff(starts, append=len(order))
        starts = starts[sizes > _SEARCHED_BUCKET]
        sizes = sizes[sizes > _SEARCHED_BUCKET]
        oversized.connect(
            order[
                np.stack(
                    [np.repeat(starts, sizes), arrays.concat_ranges(starts, sizes)]
                )
            ]
        )
    src, dst = nodes[components.pairs]
    components.connect(np.stack([oversized.roots, np.arange(len(shard))]))
    bucket_ids = np.zeros(len(shard), np.uint64)
    np.add.at(bucket_ids, components.roots, arrays.mix64(~nodes.view(np.uint64)))
    match_columns = {
        "bucket": bucket_ids[components.roots].view(np.int64),
        "one": src,
        "other": dst,
    }
    table = pa.table(
        dict(zip(shard.column_names, shard.columns, strict=True)) | match_columns
    )
    return table.filter(np.bincount(components.roots)[components.roots] > 1)


def _find_close_pairs(
    signatures: np.ndarray, starts: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of signatures within ``distance`` in each bucket, in bounded batches."""
    continues_bucket = np.ones(len(signatures) + 1, bool)
    continues_bucket[starts] = continues_bucket[-1] = False
    left = np.flatnonzero(continues_bucket) - 1
    buffer = []
    num_buffered = 0
    for gap in range(1, _SEARCHED_BUCKET):
        matched = left[
            np.bitwise_count(signatures[left] ^ signatures[left + gap]) <= distance
        ]
        buffer.append(np.array([matched, matched + gap]))
        num_buffered += len(matched)
        left = left[continues_bucket[left + gap + 1]]
        if gap == _NEIGHBOURS:
            sizes = np.diff(starts, append=len(signatures))
            left = left[np.repeat(sizes <= _SEARCHED_BUCKET, sizes)[left]]
        if not len(left):
            break
        if num_buffered > len(signatures):
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)
