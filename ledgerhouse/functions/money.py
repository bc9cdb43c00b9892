"""Exact monetary totals and ratios. Operands are passed as SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# An amount (scale 2) times an exchange rate (scale 6) has scale 8, which converted amounts preserve.
CONVERTED = "decimal(26,8)"
CONVERTED_TOTAL = "decimal(38,8)"


def money_total(amount: str) -> Column:
    """Cast a monetary total to its output type, replacing null with 0."""
    return expr(f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL})")


def converted_total(amount: str) -> Column:
    """Cast a currency-converted total to its output type, replacing null with 0."""
    return expr(f"CAST(coalesce({amount}, 0) AS {CONVERTED_TOTAL})")


def reduce_precision(total: str) -> str:
    """Downcast a converted total for further arithmetic. At precision 38, Spark would reduce the result's scale."""
    return f"CAST({total} AS DECIMAL(34,8))"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient, or null if ``denominator`` is 0 or null."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def percentage(part: str, total: str, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero, or null if ``total`` is 0 or null.

    The last digit is computed from an exact remainder, because rounding an already rounded quotient
    can cause a double-rounding error.
    """
    scale_factor = 10**decimals
    numerator, denominator = (
        f"abs(CAST({value} AS DECIMAL(30,8)))" for value in (part, total)
    )
    dividend = f"({numerator} * {200 * scale_factor} + {denominator})"
    divisor = f"({denominator} * 2)"
    scaled_percent = (
        f"try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor})"
    )
    sign = f"if(({part} < 0) = ({total} < 0), 1, -1)"
    return expr(f"CAST({scaled_percent} * {sign} AS DOUBLE) / {scale_factor}")
