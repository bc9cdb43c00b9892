"""Helpers for comparing a job's output with its reference SQL."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.definitions import Definitions

_DEFINITIONS = Definitions()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    float_cols = [field.name for field in schema if pa.types.is_floating(field.type)]
    exact_cols = [name for name in schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )

    if not actual.select(exact_cols).equals(expected.select(exact_cols)):
        for actual_row, expected_row in zip(
            actual.select(exact_cols).to_pylist(),
            expected.select(exact_cols).to_pylist(),
            strict=True,
        ):
            assert actual_row == expected_row, f"\n{actual_row}\n{expected_row}"
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )


def defined(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL definition against ``data_dir`` and return its rows."""
    return run_sql(_DEFINITIONS.statement(name), data_dir)


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
