"""The monthly revenue mart: transaction volume, interest income, fraud losses and their trends.

Includes only completed transactions and confirmed fraud losses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, expr, lag

from ledgerhouse.functions.columns import (
    conform_to_schema,
    derive,
    summarize,
    fill_nulls_with_zero,
)
from ledgerhouse.functions.dates import month_start
from ledgerhouse.functions.money import (
    CONVERTED_TOTAL,
    MONEY_TOTAL,
    percentage,
    reduce_precision,
)
from ledgerhouse.functions.rules import COMPLETED, CREDIT, DEBIT
from ledgerhouse.operators.joins import FactRows, totals

SERIES_SCHEMA = {
    "month": "date",
    "transaction_count": "bigint",
    "total_spend_uah": CONVERTED_TOTAL,
    "total_inflow_uah": CONVERTED_TOTAL,
    "active_customers": "bigint",
    "flagged_transactions": "bigint",
    "interest_income_uah": MONEY_TOTAL,
    "loans_serviced": "bigint",
    "overdue_payments": "bigint",
    "confirmed_fraud_losses_uah": MONEY_TOTAL,
    "confirmed_fraud_count": "bigint",
    "total_fraud_alerts": "bigint",
}


def completed(transactions: FactRows) -> FactRows:
    """Filter to completed transactions."""
    return transactions.where(COMPLETED)


def aggregate_monthly_transactions(transactions: FactRows) -> DataFrame:
    """Aggregate volume per month. Pre-aggregating by customer gives an exact distinct count of active customers."""
    customer_totals = totals(
        derive(completed(transactions), month=month_start("transaction_date")),
        ["month", "customer_id"],
        transactions="count(*)",
        spend=f"sum(amount_uah) FILTER (WHERE {DEBIT})",
        inflow=f"sum(amount_uah) FILTER (WHERE {CREDIT})",
        flagged="count_if(is_flagged)",
    )
    return summarize(
        customer_totals,
        ["month"],
        transaction_count="sum(transactions)",
        total_spend_uah="sum(spend)",
        total_inflow_uah="sum(inflow)",
        active_customers="count(customer_id)",
        flagged_transactions="sum(flagged)",
    )


def aggregate_monthly_interest(repayments: FactRows) -> DataFrame:
    """Aggregate interest income, loans serviced and overdue payments per payment month."""
    loan_totals = totals(
        derive(repayments, month=month_start("payment_date")),
        ["month", "application_id"],
        interest="sum(interest_paid)",
        overdue="count_if(is_overdue)",
    )
    return summarize(
        loan_totals,
        ["month"],
        interest_income_uah="sum(interest)",
        loans_serviced="count(application_id)",
        overdue_payments="sum(overdue)",
    )


def aggregate_monthly_fraud(alerts: DataFrame) -> DataFrame:
    """Aggregate staged alerts per month, including late-arriving ones that an incremental fraud fact would miss."""
    return summarize(
        derive(alerts, month=month_start("alert_date")),
        ["month"],
        confirmed_fraud_losses_uah=f"CAST(sum(if(is_confirmed_fraud, loss_amount, NULL)) AS {MONEY_TOTAL})",
        confirmed_fraud_count="count_if(is_confirmed_fraud)",
        total_fraud_alerts="count(*)",
    )


def align_monthly_series(
    transactions: FactRows, repayments: FactRows, alerts: DataFrame
) -> DataFrame:
    """Full outer join the monthly transaction, interest and fraud aggregates.

    The join key matches only in months with completed transactions. For any other month, and for
    null dates, each series produces a separate row.
    """
    aligned_df = derive(
        aggregate_monthly_transactions(transactions), _trading_month="month"
    )
    for series_df in (
        aggregate_monthly_interest(repayments),
        aggregate_monthly_fraud(alerts),
    ):
        joined_df = aligned_df.join(
            series_df.withColumnRenamed("month", "_month"),
            expr("_trading_month = _month"),
            "full",
        )
        aligned_df = derive(joined_df, month="coalesce(month, _month)").drop("_month")
    return conform_to_schema(
        fill_nulls_with_zero(
            aligned_df, *(name for name in SERIES_SCHEMA if name != "month")
        ),
        SERIES_SCHEMA,
    )


def with_revenue(monthly_df: DataFrame) -> DataFrame:
    """Add net revenue (interest minus fraud losses) and fraud losses as a percentage of interest."""
    return derive(
        monthly_df,
        net_revenue_uah="interest_income_uah - confirmed_fraud_losses_uah",
        fraud_cost_pct_of_revenue=percentage(
            "confirmed_fraud_losses_uah", "interest_income_uah", decimals=2
        ),
    )


def with_trends(monthly_df: DataFrame) -> DataFrame:
    """Add month-over-month, rolling and cumulative metrics. The window is row-based, so it skips missing months.

    An unpartitioned window is safe because the input has at most two rows per month.
    """
    month_window = Window.orderBy(*_get_sort_columns())
    spend = expr(reduce_precision("total_spend_uah"))
    lagged_df = derive(
        monthly_df, _spend=spend, _previous=lag(spend).over(month_window)
    )
    return derive(
        lagged_df,
        spend_mom_pct_change=percentage(
            "(_spend - _previous)", "_previous", decimals=2
        ),
        rolling_3m_avg_spend_uah=avg(spend.cast("double")).over(
            month_window.rowsBetween(-2, 0)
        ),
        cumulative_interest_income_uah=F.sum("interest_income_uah").over(month_window),
    ).drop("_spend", "_previous")


def in_order(mart: DataFrame) -> DataFrame:
    """Sort by month ascending, with nulls last."""
    return mart.orderBy(*_get_sort_columns())


def build(transactions: FactRows, repayments: FactRows, alerts: DataFrame) -> DataFrame:
    """Build the mart from the three monthly series, adding net revenue and trends."""
    return with_trends(
        with_revenue(align_monthly_series(transactions, repayments, alerts))
    )


def _get_sort_columns() -> list:
    """Return the sort keys. The two counts break ties between rows from different series in the same month."""
    return [asc_nulls_last("month"), "total_fraud_alerts", "transaction_count"]
