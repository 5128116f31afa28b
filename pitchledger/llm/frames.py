"""DataFrame helpers for reading documents, batching them in tasks and applying filter decisions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchledger.session import temporary_settings
from pitchledger.sources.workspace import materialize, new_scratch_dir

# Composite row key, since ids may be null or duplicated.
ROW_KEY = ("doc_id", "text_key")

# Session config for the maximum number of key rows to broadcast, and its default (about 100 MB).
BROADCAST_ROWS_CONF = "spark.pitchledger.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A batch fits in the CPU cache. A block is large enough for most of its words to recur.
BATCH_BYTES = 1 << 19
BLOCK_BYTES = 1 << 25
_BYTES_PER_ROW = 512
_BLOCKS_PER_TASK = 1 << 12


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings.

    Also lowers the session's Arrow batch size limit, unless it is already set. Spark's default
    suits narrow rows, and each batch is buffered several times in both the JVM and Python.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return docs.select(col("doc_id").cast("bigint"), text_or_empty(docs).alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as ``texts``, plus the hash of the text as ``text_key``."""
    return texts(docs).select("doc_id", xxhash64("text").alias("text_key"), "text")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(docs["text"].cast("string"), lit(""))


def doc_id_sort_key(*tie_breakers: str) -> Column:
    """Return a struct that sorts by ascending ``doc_id``, nulls last."""
    return struct(isnull("doc_id").alias("unnamed"), *ROW_KEY, *tie_breakers)


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each at the ``text`` that brings it to ``size`` bytes."""
    buffer, remaining = [], size
    for batch in batches:
        cum_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + np.int64(_BYTES_PER_ROW)
        )
        start = consumed = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(cum_bytes, consumed + remaining)) + 1, len(batch)
            )
            buffer.append(batch[start:end])
            remaining -= cum_bytes[end - 1] - consumed
            start, consumed = end, cum_bytes[end - 1]
            if remaining <= 0:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                remaining = size
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns that ``func`` returns for each batch."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            columns = [*batch.drop_columns("text").columns, *func(batch["text"])]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split rows into blocks of about ``size`` bytes, each yielded as an iterator of batches."""
    small_batches = rebatch(batches, min(size, BATCH_BYTES))
    for first_batch in small_batches:
        yield chain(
            [first_batch], islice(small_batches, max(size // BATCH_BYTES - 1, 0))
        )
        pa.default_memory_pool().release_unused()


def enumerate_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each block from ``split_into_blocks`` with an id that is unique across tasks."""
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for index, block in enumerate(split_into_blocks(batches, size)):
        if index == _BLOCKS_PER_TASK:
            raise ValueError(
                f"A partition holds over {_BLOCKS_PER_TASK} blocks of {size} bytes."
            )
        yield first_block_id + index, block


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield large rows as dictionaries, one at a time, then release unused Arrow memory."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
    pa.default_memory_pool().release_unused()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage and delete its shuffle files immediately.

    Otherwise shuffle files from every step would fill the executors' disks until the next GC.
    """
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_OPTIONS):
        return materialize(df)


def materialize_by_block(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage, bucketed by ``block``.

    This keeps block ids stable even if an executor is lost. Later steps that group by block read
    these rows without a shuffle, so only the data joined to them is shuffled.
    """
    spark = df.sparkSession
    table_name = f"pitchledger_blocks_{uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    df.write.bucketBy(
        min(int(spark.conf.get(key)) for key in limit_keys), "block"
    ).saveAsTable(
        table_name, format="parquet", path=new_scratch_dir(spark), compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it keeps the files, and the plan retains the bucketing.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit; otherwise leave it to shuffle.

    ``keys`` should be materialized and have only a few fixed-width columns.
    """
    max_rows = int(
        keys.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )
    return broadcast(keys) if keys.count() <= max_rows else keys


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, that ``decisions`` marks as ``kept``.

    ``decisions`` must have the ``ROW_KEY`` of each row. If it keeps only some of the rows with the
    same id and text, exactly one of them is returned.
    """
    key_decisions = decisions.groupBy(*ROW_KEY).agg(
        bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays")
    )
    affected_keys = store(key_decisions.where("not all_stay"))
    unaffected_docs = _join_on_row_key(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.where("one_stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicates = _join_on_row_key(docs, duplicate_keys, "left_semi")
    row_structs = duplicates.select(
        "doc_id", xxhash64(text_or_empty(duplicates)), struct("*")
    )
    grouped = row_structs.toDF(*ROW_KEY, "row").groupBy(*ROW_KEY)
    representative = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unaffected_docs.union(grouped.agg(representative).select("row.*"))


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys.select(*ROW_KEY))
    same_text = xxhash64(text_or_empty(docs)) == keys["text_key"]
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & same_text, how)
