"""Data quality checks that count failures instead of failing fast."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from pitchledger.operators.joins import union_all

NOT_NULL = "not_null"
UNIQUE = "unique"


class RangeCheck(NamedTuple):
    """A column expression and its expected inclusive bounds."""

    measure: Column
    low: int
    high: int


def row_count(rows: DataFrame, condition: Column | bool = True) -> Column:
    """Build an aggregate counting rows that match ``condition``, weighted by ``copies`` if present."""
    weight = col("copies") if "copies" in rows.columns else lit(1)
    return coalesce(F.sum(when(lit(condition), weight)), lit(0))


def _build_result_struct(column: str, test: str, failures: Column) -> Column:
    return struct(
        lit(column).alias("column_name"),
        lit(test).alias("test"),
        failures.alias("failures"),
    )


def _count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    results = (
        _build_result_struct(column, NOT_NULL, row_count(rows, isnull(column)))
        for column in columns
    )
    counts_df = rows.agg(
        array(*results).alias("results"), row_count(rows).alias("row_count")
    )
    return counts_df.select(inline("results"), "row_count")


def _count_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    def count_column_duplicates(column: str) -> DataFrame:
        value_counts_df = rows.groupBy(col(column).alias("value")).agg(
            row_count(rows).alias("copies")
        )
        result = _build_result_struct(
            column, UNIQUE, expr("count_if(value is not null and copies > 1)")
        )
        counts_df = value_counts_df.agg(
            result.alias("result"), row_count(value_counts_df).alias("row_count")
        )
        return counts_df.select("result.*", "row_count")

    return union_all(map(count_column_duplicates, columns))


_TEST_FUNCTIONS = {NOT_NULL: _count_nulls, UNIQUE: _count_duplicates}


def run_column_tests(
    rows: DataFrame,
    tests_by_column: Mapping[str, Sequence[str]],
    with_row_count: bool = False,
) -> DataFrame:
    """Return one row per column and test, with its ``failures`` count and a ``passed`` flag.

    ``not_null`` counts rows with a null, checking all columns in one pass. ``unique`` counts the
    non-null values that occur more than once. ``with_row_count`` adds the total ``row_count`` of
    ``rows`` to every result without an extra scan.
    """
    columns_by_test: dict[str, list[str]] = {}
    for column, tests in tests_by_column.items():
        for test in tests:
            if test not in _TEST_FUNCTIONS:
                raise ValueError(f"Unknown test {test!r} on column {column!r}")
            columns_by_test.setdefault(test, []).append(column)
    results_df = union_all(
        _TEST_FUNCTIONS[test](rows, columns)
        for test, columns in columns_by_test.items()
    )
    results_df = results_df.withColumn("passed", col("failures") == 0)
    return results_df if with_row_count else results_df.drop("row_count")


def check_ranges(rows: DataFrame, ranges: Mapping[str, RangeCheck]) -> DataFrame:
    """Return one row per range check with the row count, minimum, maximum and out-of-range count."""
    results = (
        struct(
            lit(name).alias("measure"),
            count("*").alias("checked"),
            F.min(measure).alias("lowest"),
            F.max(measure).alias("highest"),
            count_if(~measure.between(low, high)).alias("outside"),
        )
        for name, (measure, low, high) in ranges.items()
    )
    return rows.agg(array(*results).alias("results")).select(inline("results"))
