"""Exact deduplication by a 128-bit content hash, verified by comparing the bytes.

Only hashes are shuffled for the whole corpus. A text is shuffled only if its hash occurs more than
once, and is then grouped by its bytes, so a hash collision never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from pitchledger.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    doc_id_sort_key,
    filter_by_decisions,
    select_keyed_texts,
    store,
)
from pitchledger.operators.joins import join_dimension

_WHITESPACE = " \t\n\v\f\r"


def _md5(content: Column) -> Column:
    return unhex(md5(content))


def find_duplicates(
    docs: DataFrame,
    ignore_whitespace: bool = False,
    prefer_longest: bool = False,
    content_hash: Callable[[Column], Column] = _md5,
) -> DataFrame:
    """Group duplicates and return ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` per row.

    Texts are compared byte for byte, after removing ASCII whitespace if ``ignore_whitespace`` is
    set; ``text_sha256`` is the digest of the compared bytes. Null and empty texts form one group.
    Exactly one row per group is kept, even among identical rows: the one with the most code points
    if ``prefer_longest`` is set, then the one with the smallest id, nulls last.
    """
    content = col("text")
    for character in _WHITESPACE if ignore_whitespace else "":
        content = replace(content, lit(character))
    rows = select_keyed_texts(docs).select(
        *ROW_KEY,
        (-length("text") if prefer_longest else lit(0)).alias("rank"),
        content.cast("binary").alias("content"),
    )
    rows = rows.withColumn("hash", content_hash(col("content")))
    sha256 = sha2("content", 256).alias("text_sha256")

    hash_index = store(rows.select(*ROW_KEY, "hash", sha256))
    duplicate_hashes = (
        hash_index.groupBy("hash").count().filter("count > 1").select("hash")
    )
    duplicate_hashes = broadcast_if_small(store(duplicate_hashes))
    unique_rows = hash_index.join(duplicate_hashes, "hash", "left_anti").selectExpr(
        *ROW_KEY, "doc_id as keep_id", "1L as group_size", "true as kept", "text_sha256"
    )

    candidates = rows.join(duplicate_hashes, "hash", "left_semi")
    candidates = store(candidates.withColumn("row", monotonically_increasing_id()))
    groups = candidates.groupBy("hash", "content").agg(
        count("*").alias("group_size"),
        F.min(struct("rank", doc_id_sort_key("row").alias("place")))["place"].alias(
            "first"
        ),
    )
    group_members = join_dimension(
        candidates, groups, ["hash", "content"], "inner"
    ).select(
        *ROW_KEY,
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
        sha256,
    )
    return unique_rows.unionByName(group_members)


def drop_exact_duplicates(
    docs: DataFrame, ignore_whitespace: bool = False, prefer_longest: bool = False
) -> DataFrame:
    """Return the row that ``find_duplicates`` keeps from each group, with all its columns."""
    return filter_by_decisions(
        docs, find_duplicates(docs, ignore_whitespace, prefer_longest)
    )
