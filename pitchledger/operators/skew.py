"""Data skew utilities: hot key detection, partition sizing and range bucketing."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    desc,
    from_json,
    get,
    lit,
    rand,
    sort_array,
    when,
    xxhash64,
)

from pitchledger.operators.joins import join_dimension
from pitchledger.sources.workspace import checkpoint

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.pitchledger.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Session config key and default for the number of rows a task should sort or hash at once.
ROWS_PER_TASK_SETTING = "spark.pitchledger.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

_SAMPLE_ROWS_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 10_000
_BOUNDARIES_PER_PARTITION = 16
_MAX_BOUNDARIES = 100_000


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows of hot keys, or None if there are none.

    Hot keys are estimated from a sample of the key columns. The predicate only chooses between two
    exact strategies, so a wrong estimate affects performance but never results. Only the 10,000
    hottest keys are matched; no other key can hold more than a ten-thousandth of the rows.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*keys)
    counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    hot_keys = counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    hot_hashes = [row.digest for row in hot_keys.take(_MAX_HOT_KEYS)]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a partition count for the stored ``df``, or None if one per core is enough.

    Spark sizes partitions by compressed bytes. Snapshots compress about twentyfold, so a
    default-sized partition needs gigabytes of memory to sort or hash.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    num_partitions = math.ceil(df.count() / rows_per_task)
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def sample_range_boundaries(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> list[list[int | None]]:
    """Return sorted boundaries on the integer ``sort_cols`` that split ``df`` into even ranges.

    The boundaries are a random sample of bounded size and only affect load balancing.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = df.select(array(*sort_cols).cast("array<bigint>").alias("place"))
    sample = sort_keys.orderBy(rand(0)).limit(
        min(_BOUNDARIES_PER_PARTITION * num_partitions, _MAX_BOUNDARIES)
    )
    return sample.agg(sort_array(collect_set("place"))).first()[0]


def range_bucket_index(
    cuts: Sequence[Sequence[int | None]], sort_cols: Sequence[Column | str]
) -> Column:
    """Count the sorted boundaries in ``cuts`` that are below a row's sort key, by binary search."""
    if not cuts:
        return lit(0)
    boundaries = from_json(lit(json.dumps(cuts)), "array<array<bigint>>")
    sort_key = array(*sort_cols).cast("array<bigint>")

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(cuts).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int, weight: Column | int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (None if absent).

    Sizes are exact, for operations that hold a group in memory. ``df`` is read more than once and
    should be checkpointed. Each row contributes ``weight`` to the size of its group.
    """
    sizes = df.groupBy(*keys).agg(F.sum(lit(weight)).alias("count"))
    oversized = sizes.filter(col("count") > max_rows).drop("count")
    if oversized.isEmpty():
        return df, None
    oversized = checkpoint(oversized)
    return join_dimension(df, oversized, keys, "left_anti"), join_dimension(
        df, oversized, keys, "left_semi"
    )
