"""Text cleaning and key generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    initcap,
    lit,
    lower,
    md5,
    regexp_substr,
    trim,
)

# Field separator and null placeholder used when hashing surrogate keys.
KEY_SEPARATOR = "||"
KEY_NULL = "NULL"

_SHORT_NUMBER_PATTERN = r"\A[+-]?[0-9]{1,9}(?:\.[0-9](?=[0-9]*\z)|\z)"


def title_case(text: Column | str) -> Column:
    """Normalize a label by trimming it and converting each space-separated word to title case."""
    return initcap(trim(lower(text)))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Return the full name, or null if either part is null, since a partial name could identify the wrong person."""
    return concat(first_name, lit(" "), last_name)


def whole_number(text: Column | str) -> Column:
    """Parse a number with up to nine integer digits, rounding half away from zero. Return null for any other text.

    Only the first decimal place affects rounding, so the pattern excludes the rest from the match.
    """
    number = regexp_substr(trim(text), lit(_SHORT_NUMBER_PATTERN))
    return F.round(number.cast("decimal(10,1)")).cast("int")


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic MD5 hex key from the given columns."""
    fields = [coalesce(col(name).cast("string"), lit(KEY_NULL)) for name in columns]
    return md5(concat_ws(KEY_SEPARATOR, *fields))


def fingerprint(columns: Iterable[str]) -> Column:
    """Compute a 64-bit row hash for comparing record versions without shuffling all their columns.

    Spark's hash functions skip nulls, so each value is paired with a null flag to preserve its position.
    """
    return expr(
        "xxhash64({})".format(
            ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
        )
    )
