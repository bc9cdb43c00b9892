"""Validate export lines against declared schemas and parse them into typed rows.

Spark's CSV reader is permissive: it accepts stray quotes, rounds extra decimals and does not report
why a line is invalid. Financial data needs strict parsing, so lines are validated against RFC 4180 with
built-in string functions. Each line is one record, so a malformed line never affects adjacent lines.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, transform, when

from ledgerhouse.functions.columns import ColumnTypes, derive, union_all

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"

# The required text format for each type. A cast then checks the value's range.
_TYPE_PATTERNS = {
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i:true|false)",
    "int": "-?[0-9]++",
    "bigint": "-?[0-9]++",
}
_DECIMAL_TYPE = re.compile(r"decimal\(\d+, ?([1-9]\d*)\)")

IS_DATA_LINE = "line_no != 1 AND line_text IS DISTINCT FROM ''"


def parse_lines(
    lines: DataFrame, schema: ColumnTypes, null_text: str = ""
) -> DataFrame:
    """Parse one feed's lines for materialization, so that downstream steps do not parse them again.

    Valid lines keep only ``fields``; invalid lines keep only ``reason`` and ``line_text``.
    """
    validated = _with_fields(lines, schema, null_text)
    needs_text = "reason IS NOT NULL OR line_text = ''"
    return derive(
        validated,
        fields="if(reason IS NULL, fields, NULL)",
        line_text=f"if({needs_text}, line_text, NULL)",
    )


def rejected_lines(
    lines: DataFrame, schemas: Mapping[str, ColumnTypes], null_text: str = ""
) -> DataFrame:
    """Return the lines that fail validation, each with the first ``reason`` that applies.

    ``lines`` has ``feed``, ``line_no`` and ``line_text``, and may be the output of :func:`parse_lines`. Each feed
    is validated in a separate branch, as the code generated for all checks would exceed the JVM method size limit.
    """
    columns = [
        *lines.drop("fields", "reason", "line_text").columns,
        "reason",
        "line_text",
    ]
    unknown_feed_lines = (
        lines.where(IS_DATA_LINE)
        .where(~col("feed").isin(*schemas))
        .withColumn("reason", lit("feed"))
    )
    branches = [
        unknown_feed_lines,
        *(
            _ensure_parsed(lines, feed, schema, null_text)
            for feed, schema in schemas.items()
        ),
    ]
    return union_all(branch.selectExpr(*columns) for branch in branches).where(
        "reason IS NOT NULL"
    )


def to_typed_records(
    lines: DataFrame,
    feed: str,
    schema: ColumnTypes,
    *extra_columns: str,
    null_text: str = "",
) -> DataFrame:
    """Return one typed row per valid line of a feed, with the line's ``extra_columns`` appended."""
    columns = [
        f"try_cast(nullif(fields[{i}], '') AS {sql_type}) AS `{name}`"
        for i, (name, sql_type) in enumerate(schema.items())
    ]
    return (
        _ensure_parsed(lines, feed, schema, null_text)
        .where("reason IS NULL")
        .selectExpr(*columns, *extra_columns)
    )


def cast_to_declared_types(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Cast columns loaded as strings to the types declared in ``schema``. Invalid values become null."""
    columns_to_cast = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" != schema.get(name, "string")
    ]
    validated_exprs = {
        name: f"if({_build_full_match_sql(name, _get_type_pattern(schema[name]))}, {name}, NULL)"
        for name in columns_to_cast
    }
    cast_exprs = {
        name: f"try_cast({expr} AS {schema[name]})"
        for name, expr in validated_exprs.items()
    }
    return derive(df, **cast_exprs) if cast_exprs else df


def _ensure_parsed(
    lines: DataFrame, feed: str, schema: ColumnTypes, null_text: str
) -> DataFrame:
    data_lines = lines.where(f"feed = '{feed}' AND {IS_DATA_LINE}")
    return (
        data_lines
        if "fields" in lines.columns
        else _with_fields(data_lines, schema, null_text)
    )


def _with_fields(lines: DataFrame, schema: ColumnTypes, null_text: str) -> DataFrame:
    """Add each line's parsed ``fields`` and its rejection ``reason``, if any.

    Some export tools wrap the whole record in quotes; these lines are unquoted once.
    Some write missing values as ``null_text``; these fields are treated as empty.
    """
    record_sql = f"if({_build_full_match_sql('line_text', _QUOTED_FIELD)}, {_build_unquote_sql('line_text')}, line_text)"
    raw_fields_sql = f"regexp_extract_all(record || ',', r'({_FIELD}),')"
    unquote_sql = (
        f"""field -> if(startswith(field, '"'), {_build_unquote_sql("field")}, field)"""
    )
    fields_sql = f"""CASE
        WHEN NOT contains(record, '"') THEN split(record, ',')
        WHEN {_build_full_match_sql("record", _RECORD)} THEN transform({raw_fields_sql}, {unquote_sql}) END"""
    mismatch_conditions = [
        _build_type_mismatch_sql(f"get(fields, {i})", sql_type)
        for i, sql_type in enumerate(schema.values())
        if sql_type != "string"
    ]
    reason_sql = f"""CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN size(fields) != {len(schema)} THEN 'field_count'
        WHEN {" OR ".join(mismatch_conditions) or "false"} THEN 'value' END"""
    records = lines.selectExpr("*", f"{record_sql} AS record")
    values = F.expr(fields_sql)
    if null_text:
        values = transform(
            values, lambda value: when(value == null_text, "").otherwise(value)
        )
    # Use a generator so that Spark does not inline the split into every downstream filter on a field.
    parsed = records.withColumn("fields", explode(array(values))).drop("record")
    return parsed.selectExpr("*", f"{reason_sql} AS reason")


def _build_full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def _build_unquote_sql(expr: str) -> str:
    return f"""replace(substring({expr}, 2, length({expr}) - 2), '""', '"')"""


def _build_type_mismatch_sql(expr: str, sql_type: str) -> str:
    is_valid = f"{_build_full_match_sql(expr, _get_type_pattern(sql_type))} AND try_cast({expr} AS {sql_type}) IS NOT NULL"
    return f"({expr} != '' AND NOT ({is_valid}))"


def _get_type_pattern(sql_type: str) -> str:
    if decimal_match := _DECIMAL_TYPE.fullmatch(sql_type):
        return rf"-?[0-9]++(?:\.[0-9]{{1,{decimal_match[1]}}})?"
    if sql_type not in _TYPE_PATTERNS:
        raise ValueError(f"A CSV column cannot be loaded as {sql_type}")
    return _TYPE_PATTERNS[sql_type]
