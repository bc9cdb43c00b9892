"""Column-level data profiling in a single pass per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import DecimalType, IntegralType

from ledgerhouse.functions.columns import alias_columns, summarize, union_all
from ledgerhouse.functions.money import CONVERTED_TOTAL, converted_total


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column: position, type, row and null counts, and the sum for integers and decimals."""
    return union_all(_profile(name, df) for name, df in tables.items())


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its counts of rows, columns, string columns and null values."""
    return summarize(
        profile_columns(tables),
        ["table_name"],
        row_count="max(row_count)",
        column_count="int(count(*))",
        text_columns="int(count_if(column_type = 'string'))",
        null_values="sum(null_count)",
    )


def _profile(table_name: str, df: DataFrame) -> DataFrame:
    """Profile one table. Projecting to null flags and numbers first avoids copying strings through unions or joins."""
    inputs, profiles = {}, []
    for position, field in enumerate(df.schema, 1):
        is_exact = isinstance(field.dataType, IntegralType | DecimalType)
        inputs[f"null{position}"] = f"int(`{field.name}` IS NULL)"
        if is_exact:
            inputs[f"value{position}"] = f"`{field.name}`"
        measures = alias_columns(
            table_name=lit(table_name),
            column_name=lit(field.name),
            column_no=lit(position),
            column_type=lit(field.dataType.simpleString()),
            row_count="count(*)",
            null_count=f"coalesce(sum(null{position}), 0)",
            column_total=(
                converted_total(f"sum(value{position})")
                if is_exact
                else lit(None).cast(CONVERTED_TOTAL)
            ),
        )
        profiles.append(struct(*measures))
    return summarize(
        df.select(*alias_columns(**inputs)), [], columns=array(*profiles)
    ).select(inline("columns"))
