"""Shorthands for adding and aggregating named columns, given as Columns or as SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Expression = Column | str

# Column names and their SQL types, in table order.
ColumnTypes = Mapping[str, str]

# The mergeable aggregates, each with the aggregate that combines its subtotals.
_MERGE_AGGREGATES = {
    "count": "sum",
    "count_if": "sum",
    "sum": "sum",
    "min": "min",
    "max": "max",
}


def as_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """The expressions as columns under the given names."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def derive(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns in one projection, so that every expression sees the input's values."""
    return rows.withColumns(
        {name: as_column(expression) for name, expression in columns.items()}
    )


def summarize(
    rows: DataFrame, by: Sequence[str], /, **measures: Expression
) -> DataFrame:
    """One row per group with the named aggregates."""
    return rows.groupBy(*by).agg(*alias_columns(**measures))


def merging(measures: Mapping[str, str]) -> dict[str, str]:
    """The measures that roll up subtotals of ``measures``, each a single call of a mergeable aggregate."""
    return {
        name: f"{_MERGE_AGGREGATES[call.partition('(')[0]]}({name})"
        for name, call in measures.items()
    }


def conform_to_schema(rows: DataFrame, layout: ColumnTypes) -> DataFrame:
    """Keep exactly the layout's columns, in its order and with its types."""
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in layout.items()
        )
    )


def fill_nulls_with_zero(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls by 0."""
    return derive(rows, **{name: f"coalesce({name}, 0)" for name in columns})


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of frames that have the same column names."""
    return reduce(DataFrame.unionByName, frames)


def to_ddl(layout: ColumnTypes) -> str:
    """A layout as the schema text that readers accept."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in layout.items())
