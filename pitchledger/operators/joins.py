"""Join and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, lit


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to the dimension ``dim_df``, which must have one row per join key.

    ``on`` lists the shared join keys, or maps those of ``df`` to those of ``dim_df``.
    The join is null-safe; filter null keys out of the dimension if they must not match.

    There is no broadcast hint: Spark broadcasts a dimension that it measures as small, and
    otherwise splits skewed partitions. Skew join optimization requires a shuffle directly before
    the join on both sides, which a freshly aggregated dimension would skip. The null-safe
    condition hashes differently from the plain key and so preserves that shuffle.
    """
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {dim_key: f"_lookup_{dim_key}" for dim_key in join_keys.values()}
    condition = [
        equal_null(key, aliases[dim_key]) for key, dim_key in join_keys.items()
    ]
    return df.join(dim_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
