"""Customer reports: segmentation, spend, churn and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.functions.dates import (
    calendar_months_between,
    days_between,
    month_index,
    month_start,
)
from ledgerhouse.functions.money import converted_total, money_total, safe_divide
from ledgerhouse.functions.rules import COMPLETED, DEBIT
from ledgerhouse.operators.distinct import deduplicate_rows
from ledgerhouse.operators.joins import FactRows, join_null_safe, totals
from ledgerhouse.operators.partitioning import repartition_by_row_count
from ledgerhouse.operators.ranking import Ranking, filter_top_ranked, with_ranks
from ledgerhouse.operators.statistics import weighted_mode
from ledgerhouse.plans.customer_mart import aggregate_accounts, with_churn_risk
from ledgerhouse.plans.dimensions import with_customer_name
from ledgerhouse.session import materialize

RFM_GRADES = 5

# A transaction's 16 cube cells use about as much memory as this many fact rows.
_CUBE_WEIGHT = 4


def top_spenders_by_segment(
    transactions: FactRows, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each segment's top spenders with their share of segment spend and top merchant category."""
    category_spend = totals(
        transactions.where(DEBIT),
        ["customer_id", "merchant_category"],
        spend="sum(amount_uah)",
    )
    customer_spend = summarize(
        category_spend,
        ["customer_id"],
        lifetime_spend_uah=converted_total("sum(spend)"),
        top_category=weighted_mode("merchant_category", "spend"),
    )
    profiles = with_customer_name(customers).select(
        "customer_segment", "customer_id", "customer_name"
    )
    spenders = materialize(profiles.join(customer_spend, "customer_id"))

    spend_ranking = Ranking("lifetime_spend_uah", within=["customer_segment"])
    top_spenders = filter_top_ranked(
        spenders.where("lifetime_spend_uah > 0"),
        spend_ranking,
        top_n,
        "spend_rank_in_segment",
    )
    segment_totals = summarize(
        spenders, ["customer_segment"], segment_spend="sum(lifetime_spend_uah)"
    )
    return join_null_safe(
        top_spenders, segment_totals, ["customer_segment"], "inner"
    ).select(
        *profiles.columns,
        "lifetime_spend_uah",
        "spend_rank_in_segment",
        safe_divide("lifetime_spend_uah", "segment_spend").alias("segment_share"),
        "top_category",
    )


def churn_risk_by_segment(
    transactions: FactRows, accounts: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate customer counts and balances by segment, region and the customer mart's churn risk level."""
    last_activity = totals(
        transactions, ["customer_id"], last_transaction_date="max(transaction_date)"
    )
    profiles = customers.join(last_activity, "customer_id", "left").join(
        aggregate_accounts(accounts), "customer_id", "left"
    )
    risk_totals = summarize(
        with_churn_risk(profiles, as_of),
        ["customer_segment", "region", "churn_risk"],
        customer_count="count(*)",
        never_transacted="count_if(last_transaction_date IS NULL)",
        marked_inactive="count_if(NOT is_active)",
        total_balance_uah=money_total("sum(total_balance_uah)"),
    )
    segment_region_count = (
        "sum(customer_count) OVER (PARTITION BY customer_segment, region)"
    )
    return derive(
        risk_totals, customer_share=safe_divide("customer_count", segment_region_count)
    )


def spend_cube(transactions: FactRows) -> DataFrame:
    """Build a four-dimensional cube of completed spend and exact distinct customer counts.

    Spark's built-in cube would expand the rows 16-fold and then shuffle them for the distinct count.
    Repartitioning the subtotals by customer first keeps the expansion and per-customer aggregation
    local, in partitions small enough to fit in memory.
    """
    dimensions = ["month", "customer_segment", "merchant_category", "channel"]
    completed_debits = derive(
        transactions.where(COMPLETED).where(DEBIT),
        month=month_start("transaction_date"),
    )
    customer_subtotals = totals(
        completed_debits,
        ["customer_id", *dimensions],
        debits="count(*)",
        spend="sum(amount_uah)",
    )
    row_count = (
        transactions if isinstance(transactions, DataFrame) else transactions.rows
    ).count()
    repartitioned = repartition_by_row_count(
        customer_subtotals, ["customer_id"], row_count * _CUBE_WEIGHT
    )
    exploded = derive(repartitioned, grouping_level="explode(sequence(0, 15))")
    masked_columns = {
        name: f"if(getbit(grouping_level, {bit}) = 0, {name}, NULL)"
        for bit, name in enumerate(dimensions[::-1])
    }
    cube_keys = ["grouping_level", *dimensions]
    customer_cube = summarize(
        derive(exploded, **masked_columns),
        ["customer_id", *cube_keys],
        debits="sum(debits)",
        spend="sum(spend)",
    )
    return summarize(
        customer_cube,
        cube_keys,
        transaction_count="sum(debits)",
        spend_uah=converted_total("sum(spend)"),
        customer_count="count(customer_id)",
    )


def get_customer_activity(
    transactions: DataFrame, accounts: DataFrame, period_column: str
) -> DataFrame:
    """Return ``customer_id`` and ``period_column`` for each account and period with a completed transaction."""
    account_periods = (
        transactions.where(COMPLETED)
        .select("account_id", period_column)
        .dropna()
        .distinct()
    )
    return account_periods.join(
        accounts.select("account_id", "customer_id").dropna(), "account_id"
    ).drop("account_id")


def cohort_retention(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the share of each monthly registration cohort that transacts in each month since registration."""
    cohorts = summarize(
        customers, ["customer_id"], cohort_month=month_start(F.min("registration_date"))
    ).dropna()
    activity = get_customer_activity(
        derive(transactions, month=month_start("transaction_date")), accounts, "month"
    ).distinct()
    months_since = calendar_months_between("cohort_month", "month")
    cohort_activity = derive(
        activity.join(cohorts, "customer_id"), months_since=months_since
    ).where("months_since >= 0")
    active_counts = summarize(
        cohort_activity, ["cohort_month", "months_since"], active_customers="count(*)"
    )
    cohort_counts = active_counts.join(
        summarize(cohorts, ["cohort_month"], cohort_size="count(*)"), "cohort_month"
    )
    retention = safe_divide("active_customers", "cohort_size").alias("retention")
    return cohort_counts.select(
        "cohort_month", "months_since", "cohort_size", "active_customers", retention
    )


def rfm_scores(transactions: FactRows, as_of: date) -> DataFrame:
    """Score each spending customer from 1 to 5 on recency, frequency and monetary value. Ties get the same score."""
    completed_debits = (
        transactions.where(COMPLETED)
        .where(DEBIT)
        .where(col("transaction_date") < as_of)
    )
    customer_totals = totals(
        completed_debits,
        ["customer_id"],
        latest="max(transaction_date)",
        debits="count(*)",
        spend="sum(amount_uah)",
    )
    rfm_metrics = customer_totals.dropna(subset="customer_id").select(
        "customer_id",
        *alias_columns(
            recency_days=days_between("latest", as_of),
            frequency="debits",
            monetary_uah=converted_total("spend"),
        ),
    )
    worst_first_rankings = {
        "r_score": Ranking("recency_days"),
        "f_score": Ranking("-frequency"),
        "m_score": Ranking("-monetary_uah"),
    }
    ranked = with_ranks(rfm_metrics, worst_first_rankings, count_as="customers")
    score_columns = {
        name: f"int(1 + {RFM_GRADES} * ({name} - 1) DIV customers)"
        for name in worst_first_rankings
    }
    return derive(ranked, **score_columns).drop("customers")


def recurring_payments(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive months in which an account paid the same amount to the same merchant."""
    payment_keys = ["account_id", "merchant_name", "currency", "amount_abs"]
    purchases = transactions.where(f"{COMPLETED} AND {DEBIT} AND merchant_name != ''")
    unique_purchases = deduplicate_rows(
        purchases, "transaction_id", *payment_keys, "transaction_date"
    )
    valid_purchases = derive(
        unique_purchases, month=month_start("transaction_date")
    ).dropna(subset=[*payment_keys, "month"])
    monthly_counts = summarize(
        valid_purchases, [*payment_keys, "month"], payments="count(*)"
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = month_index("month") - row_number().over(
        Window.partitionBy(*payment_keys).orderBy("month")
    )
    streaks = summarize(
        derive(monthly_counts, run=streak_id),
        [*payment_keys, "run"],
        first_month="min(month)",
        last_month="max(month)",
        month_count="count(*)",
        payment_count="sum(payments)",
    )
    return streaks.where(f"month_count >= {min_months}").drop("run")
