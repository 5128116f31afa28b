"""Standard competition ranking: 1 plus the number of rows that sort strictly earlier."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    rank,
)

from pitchledger.operators.joins import join_dimension


def rank_within_group(group_cols: Sequence[str], *order_cols: Column | str) -> Column:
    """Return the rank within each group, ordered by ``order_cols`` descending.

    Each group is sorted in one task, so use it on aggregates, such as one row per team of a league.
    """
    window = Window.partitionBy(*group_cols).orderBy(*map(desc, order_cols))
    return rank().over(window).cast("bigint")


def sort_with_position(
    df: DataFrame,
    sort_col: str,
    descending: bool = False,
    band: Callable[[Column], Column] = lambda value: floor(value / 1000),
) -> DataFrame:
    """Sort ``df`` by ``sort_col``, nulls last, and prepend the global rank as ``position``.

    An unpartitioned window would move the whole table into one task. Instead, rows are counted per
    value and the counts are accumulated in two stages: within each bucket of adjacent values, and
    across the bucket totals. ``band`` maps a value to its bucket and must preserve order.
    """
    sort_order = desc_nulls_last if descending else asc_nulls_last

    def count_preceding_rows(order_col: str, *partition_cols: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        return F.sum("_rows").over(window) - col("_rows")

    value_counts = (
        df.groupBy(sort_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", band(col(sort_col)))
    )
    bucket_counts = value_counts.groupBy("_band").agg(F.sum("_rows").alias("_rows"))
    offsets = bucket_counts.select(
        "_band", count_preceding_rows("_band").alias("_offset")
    )
    positions = join_dimension(value_counts, offsets, ["_band"]).select(
        sort_col,
        (col("_offset") + count_preceding_rows(sort_col, "_band") + 1).alias(
            "position"
        ),
    )
    ranked = join_dimension(df, positions, [sort_col], "inner")
    return ranked.select("position", *df.columns).orderBy("position")
