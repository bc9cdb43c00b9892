"""Finance reports: revaluation, positions, statements and mart reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.functions.dates import last_reported_month, month_start
from ledgerhouse.functions.money import (
    CONVERTED,
    converted_total,
    money_total,
    safe_divide,
    reduce_precision,
)
from ledgerhouse.functions.rules import COMPLETED, CREDIT, DEBIT
from ledgerhouse.operators.calendar import fill_missing_months
from ledgerhouse.operators.distinct import deduplicate_rows
from ledgerhouse.operators.joins import FactRows, Lookup, as_of_join, totals
from ledgerhouse.plans.currency import TO_BASE_CURRENCY_FILTER, convert_to_base_currency
from ledgerhouse.settings import BASE_CURRENCY


def fx_revaluation(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each foreign-currency transaction's value at the latest rate with its value at the transaction-date rate."""
    valid_rates = rates.where(
        f"{TO_BASE_CURRENCY_FILTER} AND rate IS NOT NULL"
    ).withColumnRenamed("currency_from", "currency")
    daily_rates = summarize(
        valid_rates, ["currency", "rate_date"], rate="max(struct(rate_id, rate)).rate"
    )
    fx_transactions = transactions.where(f"currency != '{BASE_CURRENCY}'")
    transactions_with_rates = as_of_join(
        fx_transactions, daily_rates, "currency", "transaction_date", "rate_date"
    )
    return derive(
        transactions_with_rates,
        amount_uah_on_day=f"CAST(amount_abs * rate AS {CONVERTED})",
    ).selectExpr(
        "transaction_id",
        "account_id",
        "transaction_date",
        "currency",
        "amount_abs",
        "rate_date",
        "rate",
        "amount_uah_on_day",
        "amount_uah",
        f"CAST(amount_uah - amount_uah_on_day AS {CONVERTED}) AS revaluation_uah",
    )


def customer_net_position(
    customers: DataFrame,
    accounts: DataFrame,
    rates_to_base: Lookup,
    loan_positions: DataFrame,
) -> DataFrame:
    """Compute deposits minus debt per customer in the base currency, deduplicating accounts and loans."""
    accounts_with_rates = rates_to_base.attach(
        derive(accounts, currency="upper(currency)")
    ).dropna(subset="account_id")
    account_balances = summarize(
        accounts_with_rates,
        ["customer_id", "account_id"],
        balance=F.max(convert_to_base_currency("current_balance")),
    )
    deposits = summarize(
        account_balances, ["customer_id"], accounts="count(*)", balance="sum(balance)"
    )

    loan_balances = summarize(
        loan_positions.where("loan_status = 'Approved' AND application_id IS NOT NULL"),
        ["customer_id", "application_id"],
        approved="max(approved_amount)",
        debt="max(current_outstanding_balance)",
    )
    debts = summarize(
        loan_balances,
        ["customer_id"],
        loans="count(*)",
        approved="sum(approved)",
        debt="sum(debt)",
    )

    customer_ids = customers.select("customer_id").dropna().distinct()
    position_columns = alias_columns(
        account_count="coalesce(accounts, 0)",
        balance_uah=converted_total("balance"),
        loan_count="coalesce(loans, 0)",
        approved_uah=money_total("approved"),
        debt_uah=money_total("debt"),
        net_position_uah=converted_total("coalesce(balance, 0) - coalesce(debt, 0)"),
    )
    customer_balances = customer_ids.join(deposits, "customer_id", "left").join(
        debts, "customer_id", "left"
    )
    return customer_balances.select("customer_id", *position_columns)


def monthly_revenue_calendar(revenue_mart: DataFrame) -> DataFrame:
    """Resample the monthly mart to one row per calendar month so that trends compare the correct periods."""
    monthly_totals = summarize(
        revenue_mart.dropna(subset="month"),
        ["month"],
        transaction_count="sum(transaction_count)",
        total_spend_uah="sum(total_spend_uah)",
        net_revenue_uah="sum(net_revenue_uah)",
    )
    spend = reduce_precision("total_spend_uah")

    def compute_pct_change(lag_months: int) -> Column:
        previous_spend = f"lag({spend}, {lag_months}) OVER (ORDER BY month)"
        return safe_divide(f"({spend} - {previous_spend})", previous_spend) * 100

    trends = derive(
        fill_missing_months(
            monthly_totals,
            [],
            ["transaction_count", "total_spend_uah", "net_revenue_uah"],
        ),
        spend_mom_pct=compute_pct_change(1),
        spend_yoy_pct=compute_pct_change(12),
        net_revenue_ytd_uah="sum(net_revenue_uah) OVER (PARTITION BY year(month) ORDER BY month)",
    )
    return derive(
        trends, activity_rank="bigint(rank() OVER (ORDER BY transaction_count DESC))"
    )


def mart_reconciliation(transactions: FactRows, customers: DataFrame) -> DataFrame:
    """Reconcile total spend between the customer mart and the monthly mart.

    The monthly mart excludes debits that did not complete. The customer mart excludes debits with
    no matching customer, and counts a duplicated customer's debits once per customer row.
    """
    debits = derive(
        transactions.where(DEBIT),
        month=month_start("transaction_date"),
        is_completed=f"{COMPLETED} IS TRUE",
    )
    customer_totals = totals(
        debits,
        ["customer_id", "month", "is_completed"],
        debits="count(*)",
        spend="sum(amount_uah)",
    )
    weighted_totals = customer_totals.join(
        summarize(customers, ["customer_id"], weight="count(*)"), "customer_id", "left"
    )
    owner_state = "CASE WHEN weight > 1 THEN 'repeated' WHEN weight = 1 THEN 'single' ELSE 'unknown' END"
    mart_totals = summarize(
        derive(weighted_totals, owner_state=owner_state),
        ["month", "is_completed", "owner_state"],
        debit_rows="sum(debits)",
        monthly=reduce_precision("sum(if(is_completed, spend, 0))"),
        customer=reduce_precision(
            "sum(CAST(spend AS DECIMAL(27,8)) * int(coalesce(weight, 0)))"
        ),
    )
    return derive(
        mart_totals,
        monthly_mart_uah=converted_total("monthly"),
        customer_mart_uah=converted_total("customer"),
        difference_uah=converted_total("customer - monthly"),
    ).drop("monthly", "customer")


def account_monthly_statement(transactions: DataFrame, as_of: date) -> DataFrame:
    """Build monthly statements for each account, from its first completed transaction up to ``as_of``.

    The average daily balance weights each transaction by the days left in its month, which avoids daily rows.
    """
    completed_transactions = transactions.where(COMPLETED).where(
        col("transaction_date") < as_of
    )
    valid_transactions = completed_transactions.dropna(subset=["account_id", "amount"])
    signed_transactions = derive(
        deduplicate_rows(
            valid_transactions,
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            "amount_uah",
        ),
        month=month_start("transaction_date"),
        signed=f"if({DEBIT}, -amount_uah, amount_uah)",
        days_left="tinyint(datediff(last_day(transaction_date), transaction_date) + 1)",
    )
    measures = {
        "transaction_count": "count(*)",
        "inflow": f"sum(if({CREDIT}, amount_uah, 0))",
        "outflow": f"sum(if({DEBIT}, amount_uah, 0))",
        "balance_days": "sum(signed * days_left)",
    }
    monthly_totals = summarize(signed_transactions, ["account_id", "month"], **measures)
    closing_balances = derive(
        fill_missing_months(
            monthly_totals,
            ["account_id"],
            list(measures),
            through=last_reported_month(as_of),
        ),
        closing=reduce_precision(
            "sum(inflow - outflow) OVER (PARTITION BY account_id ORDER BY month)"
        ),
    )
    statement_columns = alias_columns(
        opening_uah=converted_total("opening"),
        inflow_uah=converted_total("inflow"),
        outflow_uah=converted_total("outflow"),
        closing_uah=converted_total("closing"),
        avg_daily_balance_uah=safe_divide(
            f"{reduce_precision('opening * days')} + {reduce_precision('balance_days')}",
            "days",
        ),
    )
    monthly_balances = derive(
        closing_balances,
        opening=reduce_precision("closing - (inflow - outflow)"),
        days="tinyint(day(last_day(month)))",
    )
    return monthly_balances.select(
        "account_id", "month", "transaction_count", *statement_columns
    )
