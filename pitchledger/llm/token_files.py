"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

The folder contains ``manifest``, a Parquet table with one row per shard, and for each shard:

* ``NAME.ids``: all token ids, as little-endian unsigned integers of ``width`` bytes;
* ``NAME.offsets``: unsigned 64-bit token offsets, one per document plus a final end offset;
* ``NAME.docs``: the signed 64-bit document ids. Null ids sort last and are not listed.

A shard's ``base`` is the total token count of all preceding shards. Each task attempt writes
under a unique name, and only files listed in the manifest are read, so retries are safe.
"""

import json
import os
import re
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, octet_length, xxhash64
from tokenizers import Tokenizer

from pitchledger.llm import arrays
from pitchledger.llm.frames import BLOCK_BYTES, split_into_blocks, store, texts
from pitchledger.sources.folders import Folder

_MOST_KNOWN_WORDS = 1_000_000
_WORDS_PER_CHUNK = 128
_CHUNKS_PER_BATCH = 16
_TOKENS_PER_BATCH = 1 << 20
# Bytes that cannot begin a whitespace character in UTF-8.
_IS_NON_WHITESPACE_START = arrays.build_byte_mask(rb"[^\x00-\x20\xc2\xe1-\xe3]")
_IS_LETTER = arrays.build_byte_mask(rb"[A-Za-z]")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 1 << 28,
) -> None:
    """Tokenise each text, append ``end_id``, and write the shards in ascending ``doc_id`` order.

    ``folder`` must be new, on a file system shared by the executors and writable by pyarrow. Special
    tokens, padding and truncation are disabled. A null or empty text encodes to just ``end_id``.
    Duplicate rows are kept; ties on id are broken by a hash of the text, and null ids sort last.
    Each shard holds about ``shard_bytes`` of text, or less if cores would otherwise be idle.
    """
    output_dir = Folder(docs.sparkSession, folder)
    if Folder(docs.sparkSession, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit 32 unsigned bits.")
    output_dir.create()
    uri = output_dir.uri()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            yield _write_shard(
                chain([first_batch], batches), uri, _Encoder(tokenizer_json, end_id)
            )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts_df = texts(docs)
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        total_bytes // shard_bytes,
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = "shard bigint, name string, width bigint, documents bigint, tokens bigint"
    shards_df = store(sorted_df.mapInArrow(write_partition, schema))
    # An unpartitioned window is safe here because there is only one row per shard.
    running_total = F.sum("tokens").over(Window.orderBy("shard"))
    shards_df.withColumn("base", running_total - col("tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of the width on disk.
    """
    uri = Folder(spark, folder).uri()
    manifest_df = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard, uri)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


class _Encoder:
    """Encodes a shard block by block, caching token ids per word when the tokenizer allows it."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Each task has one core, and extra threads would each fill a separate cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        max_token_id = max(vocabulary.values())
        self.dtype = np.dtype("<u2" if max(max_token_id, end_id) < 1 << 16 else "<u4")
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))
        self._by_words = _is_plain_byte_level_bpe(config)
        # In a byte-level vocabulary, each character represents one byte.
        self._token_bytes = np.zeros(max_token_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._begins_word = _IS_NON_WHITESPACE_START.copy()
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]] = len(content)
            self._begins_word[content[0]] = False

    def encode(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's token ids and per-document token counts, including the end tokens."""
        encoded = (
            self._word_by_word(batches) if self._by_words else map(self._whole, batches)
        )
        for ids, offsets in encoded:
            yield np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _whole(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            documents.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        return ids, arrays.lengths_to_offsets(list(map(len, encodings)))

    def _word_by_word(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, word_offsets = zip(*map(self._split, batches), strict=True)
        # Evict the newest cached words to bound memory. They are re-encoded if they recur.
        start = min(len(self._known), _MOST_KNOWN_WORDS)
        self._known, cache_indices = arrays.dictionary_encode_strings(
            [self._known[:start], *words]
        )
        del words
        self._ids = pa.concat_arrays(
            [self._ids[:start], self._table(self._known[start:])]
        )
        for offsets in word_offsets:
            ids_per_word = self._ids.take(cache_indices[start : start + offsets[-1]])
            start += offsets[-1]
            yield ids_per_word.flatten().to_numpy(), ids_per_word.offsets.to_numpy()[
                offsets
            ]

    def _split(self, documents: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = arrays.to_bytes(documents)
        split_points = np.sort(
            np.concat([offsets, self._cuts(data, offsets)]), kind="stable"
        )
        split_points = split_points[arrays.is_run_start(split_points)]
        return arrays.to_string_array(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find guaranteed token boundaries: a space or newline before a word, a period or comma after."""
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        whitespace = np.flatnonzero(
            ((data == ord(" ")) | (data == ord("\n"))) & is_interior[1:]
        )
        punctuation = np.flatnonzero(
            ((data == ord(".")) | (data == ord(","))) & is_interior[:-1]
        )
        before_words = whitespace[self._begins_word[data[whitespace + 1]]]
        return np.concat([before_words, punctuation[_IS_LETTER[data[punctuation - 1]]]])

    def _table(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding in chunks and splitting the result by byte offset."""
        data, offsets = arrays.to_bytes(words)
        # Words can be concatenated wherever ``_split`` would separate them again.
        is_chunk_start = ~np.isin(offsets, self._cuts(data, offsets))
        is_chunk_start[::_WORDS_PER_CHUNK] = True
        chunks = arrays.to_string_array(data, offsets[is_chunk_start])
        batches = (
            chunks[i : i + _CHUNKS_PER_BATCH]
            for i in range(0, len(chunks) + 1, _CHUNKS_PER_BATCH)
        )
        ids = np.concat([self._whole(batch)[0] for batch in batches])
        return arrays.to_list_array(
            ids, arrays.lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, in which no token spans two words."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: _Encoder
) -> pa.RecordBatch:
    fs, folder = FileSystem.from_uri(uri)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid4().hex}"
    num_docs = num_tokens = 0
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(fs.open_output_stream(f"{folder}/{name}.{suffix}"))
            for suffix in ("ids", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))

        def write_doc_ids_and_get_texts(batch: pa.RecordBatch) -> pa.Array:
            docs_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            return batch["text"]

        for block in split_into_blocks(batches, BLOCK_BYTES):
            for ids, lengths in encoder.encode(map(write_doc_ids_and_get_texts, block)):
                ids_file.write(ids)
                offsets_file.write(
                    (num_tokens + arrays.lengths_to_offsets(lengths)[1:]).astype("<u8")
                )
                num_docs, num_tokens = num_docs + len(lengths), num_tokens + len(ids)
    manifest_entry = {"shard": shard_id, "name": name, "width": encoder.dtype.itemsize}
    return pa.RecordBatch.from_pylist(
        [{**manifest_entry, "documents": num_docs, "tokens": num_tokens}]
    )


def _read_shard(shard: dict, uri: str) -> Iterator[pa.RecordBatch]:
    """Read a shard in batches, using memory mapping for local files and range reads otherwise."""
    fs, folder = FileSystem.from_uri(uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(open_file(f"{folder}/{shard['name']}.{suffix}"))
            for suffix in ("ids", "offsets", "docs")
        )
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").view("<i8")
        width = shard["width"]
        if (
            len(offsets) != shard["documents"] + 1
            or ids_file.size() != width * shard["tokens"]
        ):
            raise OSError(
                f"The files of {shard['name']} do not have the sizes in the manifest."
            )
        non_null_ids = pa.array(np.frombuffer(docs_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["documents"] - len(non_null_ids), pa.int64())]
        )
        for start, end in arrays.chunk_ranges(offsets, _TOKENS_PER_BATCH):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            ids_file.seek(width * int(offsets[start]))
            ids = np.frombuffer(
                ids_file.read_buffer(width * int(batch_offsets[-1])), f"<u{width}"
            )
            buffers = [
                None,
                pa.py_buffer(4 * batch_offsets),
                pa.py_buffer(ids.astype("<u4")),
            ]
            packed_ids = pa.Array.from_buffers(pa.large_binary(), end - start, buffers)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": shard["base"] + offsets[start:end],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": packed_ids.cast(pa.binary()),
                }
            )
