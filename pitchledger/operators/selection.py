"""Deduplication and top-row selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, pmod, when, xxhash64

from pitchledger.operators.skew import hot_key_condition


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; null is a valid key.

    Spark plans this as a window group limit on both sides of the shuffle, so each input partition
    emits one row per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def first_per_key_repartitioned(
    df: DataFrame,
    num_partitions: int,
    keys: Sequence[str],
    row_id_col: str,
    *order_by: Column | str
) -> DataFrame:
    """Like ``first_per_key``, but repartition the stored ``df`` before any sort.

    Hot keys are first salted by ``row_id_col`` and reduced to about one row per partition.
    """
    is_hot = hot_key_condition(df, keys)
    if is_hot is not None:
        salted = df.withColumn(
            "_salt", when(is_hot, pmod(xxhash64(row_id_col), num_partitions))
        )
        salted_keys = [*keys, "_salt"]
        df = first_per_key(
            salted.repartition(num_partitions, *salted_keys), salted_keys, *order_by
        ).drop("_salt")
    return first_per_key(df.repartition(num_partitions, *keys), keys, *order_by)


def filter_to_group_max(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    value_col: str,
    *tiebreakers: Column | str
) -> DataFrame:
    """Return one row for each member that has its group's maximum non-null ``value_col``.

    Each member is first deduplicated to its top row, using ``tiebreakers`` for equal values. The
    input is thus read once, and the group's maximum is computed over one row per member.
    """
    non_null_df = df.filter(isnotnull(value_col))
    top_per_member = first_per_key(
        non_null_df, [*group_cols, member_col], desc(value_col), *tiebreakers
    )
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(value_col)))
    return top_per_member.withColumn("_place", rank).filter("_place = 1").drop("_place")
