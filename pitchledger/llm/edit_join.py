"""Cluster lines with an exact edit-similarity self-join.

Every pair of length-compatible lines that is not yet connected is assigned to a task. There, each
line probes an index for candidates that share its rarest segments; lines with few candidates or no
rare segments use a q-gram filter instead. Further lower bounds prune most remaining pairs, and the
rest are verified by edit distance, so there are no false negatives. The work is quadratic in the
number of lines, but it runs in rounds over equal-sized tiles (partitions of lines ordered by
length) so that memory and disk usage are not. Each line is segmented once, and each task indexes
one tile and probes it with several others, deserializing them one at a time.

In parameter names, ``ours`` is the left (probe) side and ``theirs`` is the right (build) side;
``here`` and ``there`` are the corresponding row indices.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from pitchledger.llm import arrays, segment_bound
from pitchledger.llm.edit_distance import within_distance
from pitchledger.llm.frames import store
from pitchledger.llm.gram_bound import centred_grams, close_by_grams
from pitchledger.operators.graph import connected_components
from pitchledger.operators.joins import union_all

# These tuning parameters affect performance but not the result.
TILE_CHARACTERS = 11_000_000
_SMALL_TILE_CHARACTERS = 1 << 23
_LEAST_TASKS_PER_CORE = 4
_TILES_PER_TASK = 12
_LINES_AT_ONCE = 16384
_PARTNERS_AT_ONCE = 256
_PIECES_AT_ONCE = 8192
_PAIRS_AT_ONCE = 1 << 16
_CHARACTERS_PER_BATCH = 1 << 19
_SEGMENTS_PER_BATCH = 1 << 17
_MAX_SAMPLE_CHARACTERS = 1 << 22
_INDEX_CHARACTERS = 1 << 24
_LEAST_INDEXED_PARTNERS = 2048
_LONGEST_INDEXED_LINE = 4096
# A line's weight toward its tile's capacity. Very short and very long lines cost more per character.
_LINE_WEIGHT_SQL = "(size + 128) * least(1 + floor(pow(size / 1536, 2)), 12)"
# Maps a maximum line size to (q-gram length, stride). Longer unrelated lines share more q-grams
# by chance, so more q-grams have to be checked.
_GRAM_PARAMS_BY_SIZE = {64: (2, 2), 420: (3, 3), 1200: (4, 2), 4096: (4, 1)}
# Characters that hash to the same symbol compare equal, which can only loosen a lower bound.
_ALPHABET_SIZE = 251
_UNIGRAM_BUCKETS = 1 << 5
# Long lines in the same language have similar letter frequencies, so trigrams are counted too.
_LONG_LINE_THRESHOLD = 1536
_TRIGRAM_BUCKETS = 1 << 11
_PIECE_LENGTH = 64

_COLUMNS = ["size", "node", "component", "text"]
_Pairs = tuple[np.ndarray, np.ndarray]
_TileGroup = tuple[int, tuple[int, ...]]


class _Lines(NamedTuple):
    """Lines stored as spans of a flat ``symbols`` array, with one symbol per character."""

    symbols: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def cut(self, rows: slice) -> "_Lines":
        return _Lines(self.symbols, self.starts[rows], self.sizes[rows])

    def take(self, rows: np.ndarray) -> "_Lines":
        starts = self.starts[rows]
        sizes = self.sizes[rows]
        symbols = np.concat(
            [self.symbols[start:end] for start, end in zip(starts, starts + sizes)]
        )
        return _Lines(symbols, arrays.lengths_to_offsets(sizes)[:-1], sizes)

    def joined(self) -> np.ndarray:
        return self.symbols[self.starts[0] : self.starts[-1] + self.sizes[-1]]

    def grams(self, length: int, span: int) -> np.ndarray:
        return centred_grams(self.joined(), self.sizes, length, span)

    def bags(self, length: int, num_buckets: int) -> np.ndarray:
        """Count each line's q-grams per hash bucket. Every line must have at least ``length`` symbols."""
        bags = np.empty(
            (len(self.sizes), num_buckets),
            np.min_scalar_type(self.sizes.max(initial=0)),
        )
        for start, end in arrays.chunk_ranges(
            arrays.lengths_to_offsets(self.sizes), _PAIRS_AT_ONCE
        ):
            batch = self.cut(slice(start, end))
            counts = bags[start:end].ravel()
            grams = symbols = batch.joined().astype(np.uint16)
            for _ in range(length - 1):
                grams = np.roll(grams, -1) * 157 + symbols
            buckets = (
                np.repeat(np.arange(0, len(counts), num_buckets), batch.sizes)
                | grams & num_buckets - 1
            )
            buckets[batch.sizes.cumsum()[:, None] - np.arange(1, length)] = len(counts)
            counts[:] = np.bincount(buckets, minlength=len(counts) + 1)[:-1]
        return bags


class _Tile:
    """Sorted ``(size, node, component, text)`` rows, encoded with the data that the filters need."""

    def __init__(self, rows: list[tuple], numerator: int, denominator: int):
        self.lines, self.components = _encode_rows(rows)
        self.limits = self.lines.sizes * (denominator - numerator) // denominator
        typical_length = (
            round(denominator / (denominator - numerator))
            if numerator < denominator
            else math.inf
        )
        max_length = min(typical_length + 1, segment_bound.MAX_SEGMENT_LENGTH)
        self.lengths = range(max(max_length - 3, 1), max_length + 1)
        self.first_long = np.searchsorted(self.lines.sizes, _LONG_LINE_THRESHOLD)
        self._indexes = {}

    @cached_property
    def letters(self) -> np.ndarray:
        return self.lines.bags(1, _UNIGRAM_BUCKETS)

    @cached_property
    def triples(self) -> np.ndarray:
        return self.lines.cut(slice(self.first_long, None)).bags(3, _TRIGRAM_BUCKETS)

    def index(self, block: slice) -> segment_bound.GramIndex:
        if block not in self._indexes:
            block_lines = self.lines.cut(block)
            self._indexes[block] = segment_bound.GramIndex(
                block_lines.joined(), block_lines.sizes, self.lengths
            )
        return self._indexes[block]

    def cuts(self) -> list[bytes]:
        """Return the lengths of each line's rarest segments; empty if it is too short or needs no index."""
        cuts = [b""] * len(self.limits)
        sizes = self.lines.sizes[: _count_lines_to_index(self, self)]
        counts = segment_bound.count_grams(
            self.lines.symbols[:_MAX_SAMPLE_CHARACTERS], self.lengths
        )
        for run in _split_by_size(sizes, 128, _CHARACTERS_PER_BATCH):
            symbols = self.lines.cut(run).joined()
            size = sizes[run.start]
            num_segments = int(self.limits[run][-1]) + _min_shared_segments(size)
            if size >= num_segments * self.lengths[0]:
                segments = segment_bound.choose_rarest_segments(
                    symbols, sizes[run], num_segments, self.lengths, counts
                )
                cuts[run] = map(np.ndarray.tobytes, segments)
        return cuts


def complete_components(
    lines: DataFrame,
    known_components: DataFrame,
    numerator: int,
    denominator: int,
    tile_characters: int = TILE_CHARACTERS,
) -> DataFrame:
    """Return each ``node`` that is similar to another, with its connected ``component``.

    The similarity threshold is ``numerator / denominator``. ``lines`` has a ``node`` and a non-empty
    ``text``, and is scanned twice. ``known_components`` has the ``node`` and ``component`` of
    already verified clusters, whose members are not compared with each other again.
    """
    min_tasks = max(
        _LEAST_TASKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism, 1
    )
    cogrouped = _cogroup_by_tile(
        lines, known_components, tile_characters, 3 * min_tasks
    )

    def serialize(tile: pa.Table, labels: pa.Table) -> pa.Table:
        return _serialize_tile(tile, labels, numerator, denominator)

    def find_edges(tiles: pa.Table) -> pa.Table:
        return _links(tiles, numerator, denominator)

    schema = "tile bigint, shortest bigint, longest bigint, lines binary"
    serialized_tiles = store(cogrouped.applyInArrow(serialize, schema))
    tiles = sorted(serialized_tiles.drop("lines").collect())
    # Schedule the largest groups first to avoid stragglers at the end of a round.
    tile_groups = sorted(
        _plan_tile_groups(tiles, numerator, denominator),
        key=lambda group: -len(group[1]),
    )
    # Each round shuffles about as many tiles as are stored, unless that would leave cores idle.
    num_rounds = math.ceil(
        len(tile_groups) / max(len(tiles) // _TILES_PER_TASK, min_tasks)
    )
    edges = [known_components.selectExpr("node as one", "component as other")]
    for round_idx in range(num_rounds):
        tiles_by_task = _distribute_tiles(
            serialized_tiles, tile_groups[round_idx::num_rounds]
        )
        edges.append(
            store(tiles_by_task.applyInArrow(find_edges, "one bigint, other bigint"))
        )
    return store(connected_components(union_all(edges), "one", "other"))


def _cogroup_by_tile(
    lines: DataFrame,
    known_components: DataFrame,
    tile_characters: int,
    target_num_tiles: int,
) -> PandasCogroupedOps:
    """Cogroup lines and known components by ``tile``. Tiles are range-partitioned by line length."""
    sized_lines = lines.select("node", "text", F.length("text").alias("size"))
    nodes = store(sized_lines.drop("text"))
    weight = F.sum(expr(_LINE_WEIGHT_SQL)).alias("weight")
    # The window has one row per distinct size, so it grows at most with the square root of the input.
    start = F.sum("weight").over(Window.orderBy("size")) - col("weight")
    size_weights = store(nodes.groupBy("size").agg(weight).withColumn("start", start))
    # Large tiles need fewer index builds, while small tiles keep the rounds small for a small corpus.
    total_weight = size_weights.agg(F.sum("weight")).first()[0] or 0
    tile_capacity = min(
        max(total_weight // target_num_tiles, _SMALL_TILE_CHARACTERS), tile_characters
    )
    tile = expr(
        f"int((start + pmod(xxhash64(node), weight)) div {tile_capacity})"
    ).alias("tile")

    def group_by_tile(rows: DataFrame) -> GroupedData:
        tiled_rows = rows.join(broadcast(size_weights), "size").select(
            *rows.columns, tile
        )
        return _partition_by_task(tiled_rows, "tile", total_weight // tile_capacity + 1)

    # Cogroup the components instead of joining them to the lines, which would shuffle the texts again.
    return group_by_tile(sized_lines).cogroup(
        group_by_tile(known_components.join(nodes, "node"))
    )


def _plan_tile_groups(
    tiles: list[Row], numerator: int, denominator: int
) -> Iterator[_TileGroup]:
    """Pair each build tile with batches of probe tiles: itself and later length-compatible tiles."""
    min_match_sizes = [
        row.shortest - row.shortest * (denominator - numerator) // denominator
        for row in tiles
    ]
    for idx, build in enumerate(tiles):
        probe_tiles = (
            probe.tile
            for probe in tiles[idx : bisect_right(min_match_sizes, build.longest)]
        )
        yield from (
            (build.tile, batch) for batch in batched(probe_tiles, _TILES_PER_TASK)
        )


def _distribute_tiles(
    serialized_tiles: DataFrame, tile_groups: Sequence[_TileGroup]
) -> GroupedData:
    """Assign each tile group to its own task, flagging the probe-side tiles as ``probing``."""
    assignments = pa.Table.from_pylist(
        [
            {"task": task, "tile": tile, "probing": tile in probe_tiles}
            for task, (build_tile, probe_tiles) in enumerate(tile_groups)
            for tile in {build_tile, *probe_tiles}
        ]
    )
    rows = serialized_tiles.join(
        broadcast(serialized_tiles.sparkSession.createDataFrame(assignments)), "tile"
    )
    return _partition_by_task(
        rows.withColumn("task", col("task").cast("int")), "task", len(tile_groups)
    )


def _partition_by_task(rows: DataFrame, number: str, count: int) -> GroupedData:
    # Tiles are small but expensive to process, so Spark must not coalesce or hash-partition them.
    return rows.repartitionById(count, number).groupBy(number)


def _serialize_tile(
    tile: pa.Table, labels: pa.Table, numerator: int, denominator: int
) -> pa.Table:
    """Serialize a tile's lines and segment lengths into one compressed row that is cheap to replicate."""
    component_by_node = dict(
        zip(labels["node"].to_pylist(), labels["component"].to_pylist(), strict=True)
    )
    components = [
        component_by_node.get(node, node) for node in tile["node"].to_numpy().tolist()
    ]
    lines = tile.append_column("component", pa.array(components))
    lines = lines.select(_COLUMNS).sort_by(
        [("size", "ascending"), ("node", "ascending")]
    )
    rows = _rows(lines)
    lines = lines.append_column(
        "cuts", pa.array(_Tile(rows, numerator, denominator).cuts())
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, lines.schema, options=options) as writer:
        writer.write_table(lines)
    metadata = {
        "tile": tile["tile"][0].as_py(),
        "shortest": rows[0][0],
        "longest": rows[-1][0],
    }
    return pa.Table.from_pylist([{**metadata, "lines": sink.getvalue().to_pybytes()}])


def _deserialize_tile(payload: pa.Scalar) -> tuple[list[tuple], list[bytes]]:
    lines = pa.ipc.open_stream(payload.as_buffer()).read_all()
    return _rows(lines), lines["cuts"].to_numpy().tolist()


def _rows(lines: pa.Table) -> list[tuple[int, int, int, str]]:
    return list(
        zip(*(lines[name].to_numpy().tolist() for name in _COLUMNS), strict=True)
    )


def _links(tiles: pa.Table, numerator: int, denominator: int) -> pa.Table:
    """Return enough edges to connect probe-tile lines to similar lines in the build (first) tile."""
    build_idx = tiles["tile"].to_numpy().argmin()
    right, right_cuts = _deserialize_tile(tiles["lines"][build_idx])
    pa.default_memory_pool().release_unused()
    build_tile = _Tile(right, numerator, denominator)
    parents, edges = {}, []

    def find_root(component: int) -> int:
        while (parent := parents.get(component, component)) != component:
            parents[component] = parents.get(parent, parent)
            component = parent
        return component

    for probe_idx in np.flatnonzero(tiles["probing"].to_numpy()):
        left, cuts = (
            (right, right_cuts)
            if probe_idx == build_idx
            else _deserialize_tile(tiles["lines"][probe_idx])
        )
        pa.default_memory_pool().release_unused()
        for left_idx, right_idx in _find_candidate_pairs(
            left, right, numerator, denominator, cuts, build_tile
        ):
            (size, left_node, left_comp, left_text), (
                _,
                right_node,
                right_comp,
                right_text,
            ) = (left[left_idx], right[right_idx])
            left_comp = find_root(left_comp)
            right_comp = find_root(right_comp)
            if left_comp != right_comp and within_distance(
                left_text, right_text, size * (denominator - numerator) // denominator
            ):
                parents[left_comp] = right_comp
                edges.append((left_node, right_node))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )


def _encode_rows(rows: list[tuple]) -> tuple[_Lines, np.ndarray]:
    sizes, components = (
        np.array([row[column] for row in rows], np.int64) for column in (0, 2)
    )
    offsets = arrays.lengths_to_offsets(sizes)
    symbols = np.empty(offsets[-1], np.uint8)
    for start, end in arrays.chunk_ranges(offsets, _PAIRS_AT_ONCE):
        text = "".join([row[-1] for row in rows[start:end]])
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        # NumPy's integer division is several times faster than its modulo.
        symbols[offsets[start] : offsets[end]] = (
            code_points - code_points // _ALPHABET_SIZE * _ALPHABET_SIZE
        )
    return _Lines(symbols, offsets[:-1], sizes), components


def _find_candidate_pairs(
    left: list[tuple],
    right: list[tuple],
    numerator: int,
    denominator: int,
    cuts: list[bytes] | None = None,
    theirs: _Tile | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield the indices of unconnected pairs that pass all filters, with the left line at least as long.

    If both sides are the same list, each pair is yielded once. Pass the left side's segment lengths
    as ``cuts``, or the right side's tile as ``theirs``, to avoid recomputing them.
    """
    theirs = theirs or _Tile(right, numerator, denominator)
    ours = theirs if left is right else _Tile(left, numerator, denominator)
    longer = ours.lines
    shorter = theirs.lines
    limits = ours.limits

    def filter_eligible(here: np.ndarray, there: np.ndarray) -> _Pairs:
        is_unconnected = ours.components[here] != theirs.components[there]
        here = here[is_unconnected]
        there = there[is_unconnected]
        size_diff = longer.sizes[here] - shorter.sizes[there]
        is_eligible = (there < here if left is right else size_diff >= 0) & (
            size_diff <= limits[here]
        )
        return here[is_eligible], there[is_eligible]

    candidates = (
        filter_eligible(*pairs)
        for pairs in _prefilter_pairs(ours, cuts or ours.cuts(), theirs)
    )
    candidates = (
        pairs[:, _passes_bag_filter(ours, theirs, *pairs)]
        for pairs in _rebatch_pairs(candidates)
    )
    for left_idx, right_idx in _rebatch_pairs(candidates):
        passed = _close_by_pieces(
            longer, shorter, left_idx, right_idx, limits[left_idx]
        )
        yield from zip(left_idx[passed].tolist(), right_idx[passed].tolist())


def _passes_bag_filter(
    ours: _Tile, theirs: _Tile, here: np.ndarray, there: np.ndarray
) -> np.ndarray:
    """Mask the pairs with enough shared q-grams. An edit affects at most one unigram and three trigrams."""
    sizes = ours.lines.sizes[here]
    limits = ours.limits[here]
    shared = np.minimum(ours.letters[here], theirs.letters[there])
    passed = shared.sum(axis=1) >= sizes - limits
    long_pairs = np.flatnonzero(passed & (there >= theirs.first_long))
    for batch in np.array_split(
        long_pairs, len(long_pairs) * _TRIGRAM_BUCKETS // _CHARACTERS_PER_BATCH + 1
    ):
        trigrams = ours.triples[here[batch] - ours.first_long]
        shared = np.minimum(trigrams, theirs.triples[there[batch] - theirs.first_long])
        passed[batch] = shared.sum(axis=1) >= sizes[batch] - 2 - 3 * limits[batch]
    return passed


def _count_lines_to_index(ours: _Tile, theirs: _Tile) -> int:
    """Count the leading probe lines that use the index, which only pays off with many candidates."""
    sizes = ours.lines.sizes
    low, high = np.searchsorted(theirs.lines.sizes, [sizes - ours.limits, sizes + 1])
    use_index = (high - low >= _LEAST_INDEXED_PARTNERS) & (
        sizes <= _LONGEST_INDEXED_LINE
    )
    return np.flatnonzero(use_index).max(initial=-1) + 1


def _prefilter_pairs(ours: _Tile, cuts: list[bytes], theirs: _Tile) -> Iterator[_Pairs]:
    """Yield the initial candidate pairs from the segment index or the q-gram filter."""
    longer = ours.lines
    shorter = theirs.lines
    limits = ours.limits
    num_indexed = _count_lines_to_index(ours, theirs)
    for block in _split_by_size(
        shorter.sizes[shorter.sizes <= _LONGEST_INDEXED_LINE], 6, _INDEX_CHARACTERS
    ):
        start = np.searchsorted(longer.sizes, shorter.sizes[block][0])
        stop = np.searchsorted(
            (longer.sizes - limits)[:num_indexed], shorter.sizes[block][-1] + 1
        )
        if start < stop:
            run = slice(start, stop)
            for left_idx, right_idx in _probe_segment_index(
                longer.cut(run), cuts[run], limits[run], theirs, block
            ):
                yield left_idx + start, right_idx + block.start
    for left_idx, right_idx in _filter_by_shared_grams(
        longer.cut(slice(num_indexed, None)), shorter, limits[num_indexed:]
    ):
        yield left_idx + num_indexed, right_idx


def _min_shared_segments(size: float) -> int:
    """Return the number of segments a candidate must share. Longer lines share more by chance."""
    return int(3 + size // 100 + size // 350 + (size / 700) ** 3)


def _split_by_size(sizes: np.ndarray, parts: int, target_chars: int) -> Iterator[slice]:
    """Split ascending sizes into runs of about ``target_chars``, with relative spread up to ``1 / parts``."""
    start = 0
    while start < len(sizes):
        max_lines = min(target_chars // sizes[start] + 1, segment_bound.MAX_LINES)
        size_range_end = np.searchsorted(
            sizes, sizes[start] + sizes[start] // parts + 1
        )
        run = slice(start, min(start + max_lines, size_range_end))
        yield run
        start = run.stop


def _probe_segment_index(
    longer: _Lines, cuts: list[bytes], limits: np.ndarray, theirs: _Tile, block: slice
) -> Iterator[_Pairs]:
    """Yield pairs that pass ``segment_bound``, falling back to ``gram_bound`` without rare segments."""
    index = theirs.index(block)
    shorter = theirs.lines.cut(block)
    num_chars = shorter.sizes.sum()
    needs_fallback = np.ones(len(limits), bool)
    for run, lengths in _group_by_segment_count(cuts):
        batch = longer.cut(run)
        limit = int(limits[run][-1])
        starts, rows = index.look_up(batch.joined(), batch.sizes, lengths, limit)
        needs_fallback[run] = _too_common(index.hits(rows) / num_chars)
        rows[needs_fallback[run]] = 0
        left_idx, right_idx = index.partners(starts, rows, lengths.shape[1] - limit)
        yield left_idx + run.start, right_idx
    if len(fallback_idx := np.flatnonzero(needs_fallback)):
        for left_idx, right_idx in _filter_by_shared_grams(
            longer.take(fallback_idx), shorter, limits[fallback_idx]
        ):
            yield fallback_idx[left_idx], right_idx


def _group_by_segment_count(cuts: list[bytes]) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield runs of lines with equal, non-zero segment counts, along with their segment lengths."""
    end = 0
    for num_segments, group in groupby(cuts, len):
        for batch in batched(group, _SEGMENTS_PER_BATCH // (num_segments + 1)):
            start, end = end, end + len(batch)
            if num_segments:
                yield slice(start, end), np.frombuffer(
                    b"".join(batch), np.uint8
                ).reshape(-1, num_segments)


def _too_common(hits_per_character: np.ndarray) -> np.ndarray:
    """Mask the lines for which ``gram_bound`` is cheaper. Its tables rarely pay off for only a few lines."""
    is_expensive = hits_per_character > 1 / 64
    return is_expensive if is_expensive.mean() > 1 / 64 else hits_per_character > 1 / 4


def _filter_by_shared_grams(
    longer: _Lines, shorter: _Lines, limits: np.ndarray
) -> Iterator[_Pairs]:
    """Yield blocks of roughly length-compatible pairs that pass the ``gram_bound`` filter."""
    for block in _split_into_gram_blocks(longer.sizes):
        left = longer.cut(block)
        left_limits = limits[block]
        span, min_match_sizes = int(left.sizes[-1]), left.sizes - left_limits
        gram_params = (
            params for size, params in _GRAM_PARAMS_BY_SIZE.items() if span <= size
        )
        length, stride = next(gram_params, (None, None))
        grams = left.grams(length, span) if length else None
        low, high = np.searchsorted(shorter.sizes, [min_match_sizes[0], span + 1])
        for right_start in range(low, high, _PARTNERS_AT_ONCE):
            right = shorter.cut(
                slice(right_start, min(right_start + _PARTNERS_AT_ONCE, high))
            )
            left_start = np.searchsorted(left.sizes, right.sizes[0])
            left_end = np.searchsorted(min_match_sizes, right.sizes[-1] + 1)
            if left_start >= left_end:
                continue
            if length:
                left_idx, right_idx = close_by_grams(
                    grams[:, left_start:left_end],
                    right.grams(length, span),
                    length,
                    stride,
                    left_limits[left_start:left_end],
                )
            else:
                left_idx, right_idx = np.indices(
                    (left_end - left_start, len(right.sizes))
                ).reshape(2, -1)
            yield left_idx + (block.start + left_start), right_idx + right_start


def _split_into_gram_blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Split ascending sizes into runs that differ by at most 25% and use the same q-gram parameters."""
    start = 0
    while start < len(sizes):
        upper_bounds = (sizes[start] * 5 // 4, *_GRAM_PARAMS_BY_SIZE)
        max_size = min(size for size in upper_bounds if size >= sizes[start])
        end = min(np.searchsorted(sizes, max_size + 1), start + _LINES_AT_ONCE)
        yield slice(start, end)
        start = end


def _rebatch_pairs(batches: Iterable[_Pairs]) -> Iterator[np.ndarray]:
    """Rebatch pairs into arrays of two rows and up to ``_PAIRS_AT_ONCE`` columns."""
    buffer = np.empty((2, 0), np.int64)
    for pairs in batches:
        buffer = np.hstack([buffer, pairs])
        while buffer.shape[1] >= _PAIRS_AT_ONCE:
            full_batch, buffer = np.hsplit(buffer, [_PAIRS_AT_ONCE])
            yield full_batch
    if buffer.size:
        yield buffer


def _close_by_pieces(
    ours: _Lines,
    theirs: _Lines,
    here: np.ndarray,
    there: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the indices of pairs whose chunk-based lower bound is within their edit distance limit.

    The bound sums the cost of each left-line chunk's best match in a window of the right line.
    """
    chunk_counts = -(-ours.sizes // _PIECE_LENGTH)
    lookback = (limits + ours.sizes[here] - theirs.sizes[there]) // 2
    total_costs = np.zeros(len(here), np.int64)
    pending = np.arange(len(here))
    chunks_done = 0
    while len(pending):
        step = max(_PIECES_AT_ONCE // len(pending), 1)
        for batch in np.array_split(pending, math.ceil(len(pending) / _PIECES_AT_ONCE)):
            num_chunks = np.minimum(chunk_counts[here[batch]] - chunks_done, step)
            pair_idx = np.repeat(batch, num_chunks)
            chunk_idx = arrays.concat_ranges(chunks_done, num_chunks)
            sizes = np.minimum(
                ours.sizes[here[pair_idx]] - chunk_idx * _PIECE_LENGTH, _PIECE_LENGTH
            )
            costs = _least_costs(
                *_build_piece_masks(
                    ours.symbols,
                    ours.starts[here[pair_idx]] + chunk_idx * _PIECE_LENGTH,
                    sizes,
                ),
                sizes,
                theirs.symbols,
                theirs.starts[there[pair_idx]]
                + np.maximum(chunk_idx * _PIECE_LENGTH - lookback[pair_idx], 0),
                int(limits[batch].max()),
            )
            np.add.at(total_costs, pair_idx, costs)
        chunks_done += step
        pending = np.flatnonzero(
            (total_costs <= limits) & (chunk_counts[here] > chunks_done)
        )
    return np.flatnonzero(total_costs <= limits)


def _build_piece_masks(
    symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-symbol position bitmasks for each distinct chunk, and every chunk's offset into them."""
    starts, unique_idx, inverse = np.unique(
        starts, return_index=True, return_inverse=True
    )
    sizes = sizes[unique_idx]
    offsets = np.arange(len(starts)) * _ALPHABET_SIZE
    masks = np.zeros(len(starts) * _ALPHABET_SIZE, np.uint64)
    for position in range(sizes.max()):
        bits = (position < sizes) * np.uint64(1 << position)
        masks[offsets + symbols.take(starts + position, mode="clip")] |= bits
    return masks, offsets[inverse]


def _least_costs(
    masks: np.ndarray,
    mask_offsets: np.ndarray,
    sizes: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return a lower bound on each chunk's edit distance to any substring of its search window.

    The window spans ``size + limit`` symbols from its start. This is the approximate string search
    of Myers (1999), where ``masks[offset + symbol]`` is the position bitmask of a symbol in a chunk.
    """
    row_mask = ~np.uint64(0) >> (_PIECE_LENGTH - sizes).astype(np.uint64)
    vp = row_mask
    vn = np.zeros_like(row_mask)
    min_costs = sizes.astype(np.uint8)
    # The cost changes by at most 1 per column, so sampling every third column is accurate to within 1.
    for column in range(int(sizes.max()) + limit + 1):
        column_symbols = symbols[min(column, len(symbols) - 1) :].take(
            starts, mode="clip"
        )
        xv = masks.take(mask_offsets + column_symbols, mode="clip") | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        hp += hp
        hn += hn
        vp, vn = hn | ~(d0 | hp), hp & d0
        if column % 3 == 2:
            cost = np.bitwise_count(vp & row_mask) - np.bitwise_count(vn & row_mask)
            np.minimum(min_costs, cost, out=min_costs)
    return np.maximum(min_costs.astype(np.int64) - 1, 0)
