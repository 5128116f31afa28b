"""Helpers for comparing Spark results against DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.sources.catalog import SOURCES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for source in SOURCES:
        path = Path(data_dir, f"{source.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(f"CREATE VIEW {source.name} AS SELECT * FROM '{files}'")
    return connection


def run_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` against the source tables in ``data_dir`` and return an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for doubles."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    double_cols = [
        name for name, dtype in _get_column_types(actual).items() if dtype == "double"
    ]
    columns = [
        name for name in actual.column_names if name not in double_cols
    ] + double_cols
    sort_keys = [(name, "ascending") for name in columns]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in columns:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in double_cols:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            ), name


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}
