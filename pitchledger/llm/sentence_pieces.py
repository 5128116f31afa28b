"""SentencePiece encoding via a lookup table of distinct words, and decoding.

A piece never crosses a word boundary, so a text's token ids are the concatenated ids of its
marker-prefixed words, and each distinct word in the corpus only needs to be tokenized once:

1. Each block of documents is dictionary-encoded as its distinct words and an index per occurrence.
2. The distinct words are hash-partitioned into shards. Each shard tokenizes its words and emits a
   response for every requesting block. Even the most frequent word is sent only once per block.
3. The responses are joined back to their block, whose indices restore the original token order.

The dictionary indices (the ``slots`` column) make up most of the data and are never shuffled.
"""

import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    collect_list,
    struct,
)
from sentencepiece import SentencePieceProcessor

from pitchledger.llm import arrays
from pitchledger.llm.frames import (
    BLOCK_BYTES,
    enumerate_blocks,
    iter_rows,
    materialize_by_block,
    texts,
)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_SHARD = 500_000
# With more shards, each would get too few words per block for compression to pay off.
_MOST_SHARDS = 4096
_MOST_KNOWN_WORDS = 2_000_000
_WORDS_PER_BATCH = 50_000
# Used to check that a model prefixes the first word with a marker and preserves whitespace.
_NORMALIZER_TEST_TEXT = " a  b\tc\nd "

_BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, word_counts binary, slots binary,"
    " n_words bigint, words binary, word_lengths binary"
)


def encode(
    docs: DataFrame,
    model_path: str,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the sentencepiece library.

    No BOS or EOS tokens are added, and null or empty text yields no ids. Duplicate rows and null
    document ids are preserved. ``with_decoded`` adds the round-tripped text as ``decoded`` in the
    same pass. The model file is read on the driver. Raises ``ValueError`` unless the model prefixes
    the first word with a marker, preserves whitespace and has no piece that crosses a marker.
    """
    model_proto = Path(model_path).read_bytes()
    _check_separable(SentencePieceProcessor(model_proto=model_proto))

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _index_block(*block) for block in enumerate_blocks(batches, block_bytes)
        )

    blocks = materialize_by_block(texts(docs).mapInArrow(index_blocks, _BLOCK_SCHEMA))
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    num_shards = min(total_words // _WORDS_PER_SHARD + 1, _MOST_SHARDS)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_encode_requests(block, num_shards) for block in iter_rows(batches)
        )

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        for _, requests in groupby(iter_rows(batches), itemgetter("shard")):
            yield from _encode_shard(requests, processor)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        for block in iter_rows(batches):
            for batch in _assemble_documents(block, num_shards):
                if with_decoded:
                    batch = batch.append_column(
                        "decoded", _decode_lists(batch["ids"], processor)
                    )
                yield batch

    responses = (
        blocks.select("block", "words", "word_lengths")
        .mapInArrow(
            build_requests,
            "block bigint, shard bigint, words binary, word_lengths binary",
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            encode_requests, "block bigint, shard bigint, ids binary, id_counts binary"
        )
        .groupBy("block")
        .agg(collect_list(struct("shard", "ids", "id_counts")).alias("answers"))
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return blocks.join(responses.hint("merge"), "block", "left").mapInArrow(
        assemble, schema
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode a column of token id arrays. Null ids are skipped; a null array gives an empty string."""
    model_proto = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        return (_decode_lists(id_lists, processor) for id_lists in batches)

    return decoded(coalesce(array_compact(ids), array()).cast("array<int>"))


def _check_separable(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces):
        raise ValueError("The model has pieces that cross a whitespace marker.")
    if processor.normalize(
        _NORMALIZER_TEST_TEXT
    ) != _SPACE_MARKER + _NORMALIZER_TEST_TEXT.replace(" ", _SPACE_MARKER):
        raise ValueError(
            "The model must mark the first word and keep whitespace as it is."
        )


def _decode_lists(id_lists: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    decoded = (processor.decode(ids.values.to_numpy().tolist()) for ids in id_lists)
    return pa.array([text or "" for text in decoded], pa.string())


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers, which works well when most values are small."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_ints(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return byte_planes.T.flatten().view("<i4")


def _pack_words(words: pa.Array) -> dict[str, bytes]:
    data, offsets = arrays.to_bytes(words)
    return {
        "words": zstandard.compress(data.tobytes()),
        "word_lengths": _pack(np.diff(offsets)),
    }


def _unpack_words(row: dict) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(row["words"]), np.uint8)
    return arrays.to_string_array(
        data, arrays.lengths_to_offsets(_unpack_ints(row["word_lengths"]))
    )


def _split_marked_words(documents: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, each with its leading spaces, and the word count of each document."""
    normalised = pc.replace_substring(documents, _SPACE_MARKER, " ")
    prefixed = pc.if_else(
        pc.equal(normalised, ""),
        normalised,
        pc.binary_replace_slice(normalised, 0, 0, " "),
    )
    data, doc_offsets = arrays.to_bytes(prefixed)
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & arrays.is_run_start(is_space), True)
    is_boundary[doc_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return arrays.to_string_array(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, doc_offsets)
    )


def _index_block(number: int, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    split_batches = (
        (batch["doc_id"].to_pylist(), *_split_marked_words(batch["text"]))
        for batch in batches
    )
    doc_ids, words, word_counts = zip(*split_batches, strict=True)
    distinct_words, indices = arrays.dictionary_encode_strings(words)
    del words
    block = {
        "block": number,
        "doc_ids": pa.scalar(list(chain(*doc_ids)), pa.list_(pa.int64())),
        "word_counts": _pack(np.concat(word_counts)),
        "slots": _pack(indices),
        "n_words": len(distinct_words),
        **_pack_words(distinct_words),
    }
    return pa.RecordBatch.from_pylist([block])


def _assign_shards(words: pa.Array, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition words, returning their indices in request order and the shard id of each."""
    data, offsets = arrays.to_bytes(words)
    shard_ids = arrays.hash_spans(data, offsets[:-1], offsets[1:]) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _build_encode_requests(block: dict, num_shards: int) -> pa.RecordBatch:
    words = _unpack_words(block)
    order, shard_ids = _assign_shards(words, num_shards)
    starts = np.flatnonzero(arrays.is_run_start(shard_ids))
    rows = [
        {
            "block": block["block"],
            "shard": int(shard_ids[start]),
            **_pack_words(words.take(indices)),
        }
        for start, indices in zip(starts, np.split(order, starts)[1:], strict=True)
    ]
    column_types = {
        "block": "int64",
        "shard": "int64",
        "words": "binary",
        "word_lengths": "binary",
    }
    return pa.RecordBatch.from_pylist(rows, pa.schema(column_types))


def _encode_shard(
    requests: Iterator[dict], processor: SentencePieceProcessor
) -> Iterator[pa.RecordBatch]:
    """Encode one shard's requests in batches, caching the token ids of each distinct word."""
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    while request_batch := _next_request_batch(requests):
        request_keys, requested_words = zip(*request_batch, strict=True)
        # Evict the newest cache entries to bound memory. They are tokenized again if needed.
        cached_words = cached_words[:_MOST_KNOWN_WORDS]
        cached_ids = cached_ids[:_MOST_KNOWN_WORDS]
        split_points = np.cumsum([len(cached_words), *map(len, requested_words)])
        cached_words, indices = arrays.dictionary_encode_strings(
            [cached_words, *requested_words]
        )
        cached_ids = pa.concat_arrays(
            [cached_ids, *_segment(cached_words[len(cached_ids) :], processor)]
        )
        responses = map(cached_ids.take, np.split(indices, split_points)[1:-1])
        rows = [
            {
                **request_key,
                "ids": _pack(response.flatten().to_numpy()),
                "id_counts": _pack(response.value_lengths().to_numpy()),
            }
            for request_key, response in zip(request_keys, responses, strict=True)
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _next_request_batch(requests: Iterator[dict]) -> list[tuple[dict, pa.Array]]:
    batch = []
    remaining_capacity = 2 * _WORDS_PER_SHARD
    while remaining_capacity > 0 and (request := next(requests, None)):
        words = _unpack_words(request)
        batch.append(({"block": request["block"], "shard": request["shard"]}, words))
        remaining_capacity -= len(words)
    return batch


def _segment(
    words: pa.Array, processor: SentencePieceProcessor
) -> Iterator[pa.ListArray]:
    """Tokenize words in batches. The model adds the leading marker itself, except to empty text."""
    marker_ids = [processor.piece_to_id(_SPACE_MARKER)]
    for start in range(0, len(words), _WORDS_PER_BATCH):
        unprefixed = pc.utf8_slice_codeunits(
            words[start : start + _WORDS_PER_BATCH], 1
        ).to_pylist()
        id_lists = [
            ids or marker_ids for ids in processor.encode(unprefixed, num_threads=1)
        ]
        flat_ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        yield arrays.to_list_array(
            flat_ids, arrays.lengths_to_offsets(list(map(len, id_lists)))
        )


def _assemble_documents(block: dict, num_shards: int) -> Iterator[pa.RecordBatch]:
    responses = sorted(block["answers"] or [], key=itemgetter("shard"))
    ids, id_counts = (
        np.concat(
            [
                np.empty(0, np.int32),
                *(_unpack_ints(response[name]) for response in responses),
            ]
        )
        for name in ("ids", "id_counts")
    )
    order, _ = _assign_shards(_unpack_words(block), num_shards)
    ids_by_word = arrays.to_list_array(ids, arrays.lengths_to_offsets(id_counts)).take(
        np.argsort(order)
    )
    indices = _unpack_ints(block["slots"])
    doc_offsets = arrays.lengths_to_offsets(_unpack_ints(block["word_counts"]))
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    for start, end in arrays.chunk_ranges(doc_offsets, _WORDS_PER_BATCH):
        word_tokens = ids_by_word.take(indices[doc_offsets[start] : doc_offsets[end]])
        token_offsets = word_tokens.offsets.take(
            doc_offsets[start : end + 1] - doc_offsets[start]
        )
        id_lists = pa.ListArray.from_arrays(token_offsets, word_tokens.values)
        yield pa.record_batch({"doc_id": doc_ids[start:end], "ids": id_lists})
