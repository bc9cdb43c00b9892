"""Conversion to the base currency.

All historical amounts are converted at each currency's latest rate, which defaults to 1 if missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerhouse.functions.columns import summarize
from ledgerhouse.functions.money import CONVERTED
from ledgerhouse.operators.joins import Lookup
from ledgerhouse.settings import BASE_CURRENCY

TO_BASE_CURRENCY_FILTER = f"currency_to = '{BASE_CURRENCY}'"


def get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest rate per currency pair. Within a day, the highest ``rate_id`` is treated as the correction."""
    pair_columns = ["currency_from", "currency_to"]
    return summarize(
        rates, pair_columns, quote="max(struct(rate_date, rate_id, rate))"
    ).select(*pair_columns, "quote.*")


def base_rates(rates: DataFrame) -> Lookup:
    """Build a lookup from each ``currency`` to its latest ``rate`` to the base currency."""
    return Lookup(
        get_latest_rates(rates.where(TO_BASE_CURRENCY_FILTER)).selectExpr(
            "currency_from AS currency", "rate"
        )
    )


def convert_to_base_currency(amount: str) -> Column:
    """Convert ``amount`` to the base currency. Requires the ``currency`` and ``rate`` columns."""
    return expr(
        f"CAST({amount} * if(currency = '{BASE_CURRENCY}' OR rate IS NULL, 1, rate) AS {CONVERTED})"
    )


def with_base_amount(transactions: DataFrame, rates_to_base: Lookup) -> DataFrame:
    """Add ``amount_uah``, the absolute amount of each staged transaction in the base currency."""
    return (
        rates_to_base.attach(transactions)
        .withColumn("amount_uah", convert_to_base_currency("amount_abs"))
        .drop("rate")
    )
