"""Loan portfolio quality reports: performance, concentration, approvals, roll rates and vintages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.functions.dates import (
    calendar_months_between,
    last_reported_month,
    month_start,
)
from ledgerhouse.functions.money import money_total, safe_divide
from ledgerhouse.functions.rules import NON_PERFORMING_DAYS, overdue_bucket
from ledgerhouse.operators.calendar import fill_missing_months
from ledgerhouse.operators.joins import DeferredJoin, totals
from ledgerhouse.operators.statistics import weighted_mode

SCORE_BAND_WIDTH = 50

_NPL_EXPOSURE = (
    "sum(current_outstanding_balance) FILTER (WHERE npl_status = 'Non-Performing')"
)


def loan_type_performance(positions: DataFrame) -> DataFrame:
    """Compute non-performing, repaid and overdue ratios of approved loans per loan type."""
    return summarize(
        positions.where("loan_status = 'Approved'"),
        ["loan_type"],
        loan_count="count(*)",
        watchlist_loans="count_if(npl_status = 'Watchlist')",
        non_performing_loans="count_if(npl_status = 'Non-Performing')",
        exposure_uah=money_total("sum(current_outstanding_balance)"),
        npl_exposure_uah=money_total(_NPL_EXPOSURE),
        npl_ratio=safe_divide(
            f"coalesce({_NPL_EXPOSURE}, 0)", "sum(current_outstanding_balance)"
        ),
        repaid_ratio=safe_divide("sum(total_principal_paid)", "sum(approved_amount)"),
        overdue_ratio=safe_divide("sum(overdue_payments)", "sum(total_payments_made)"),
    )


def credit_exposure_rollup(positions: DataFrame) -> DataFrame:
    """Roll up outstanding exposure by city, region and grand total, with the largest borrower's share."""
    open_loans = positions.where(
        "loan_status = 'Approved' AND current_outstanding_balance > 0"
    )
    grouping_sets = [
        ["customer_id", "region", "city"],
        ["customer_id", "region"],
        ["customer_id"],
    ]
    per_borrower = open_loans.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *alias_columns(
            area_level="array('city', 'region', 'total')[grouping(region) + grouping(city)]",
            loans="count(*)",
            exposure="sum(current_outstanding_balance)",
            npl_exposure=_NPL_EXPOSURE,
        )
    )
    return summarize(
        per_borrower,
        ["area_level", "region", "city"],
        loan_count="sum(loans)",
        borrower_count="count(customer_id)",
        exposure_uah=money_total("sum(exposure)"),
        npl_exposure_uah=money_total("sum(npl_exposure)"),
        top_borrower_share=safe_divide(
            "max(exposure) FILTER (WHERE customer_id IS NOT NULL)", "sum(exposure)"
        ),
    )


def loan_approval_rates(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the approval rate, amounts and top rejection reason per loan type and credit score band."""
    band = f"max(credit_score) - pmod(max(credit_score), {SCORE_BAND_WIDTH})"
    decisions = derive(
        applications.distinct(),
        reason="if(status = 'Rejected', nullif(rejection_reason, ''), NULL)",
    )
    per_reason = totals(
        DeferredJoin(
            decisions,
            summarize(customers, ["customer_id"], score_band=band),
            "customer_id",
        ),
        ["loan_type", "score_band", "reason"],
        applications="count(*)",
        approved="count_if(status = 'Approved')",
        rejected="count_if(status = 'Rejected')",
        requested="sum(requested_amount)",
        granted="sum(approved_amount) FILTER (WHERE status = 'Approved')",
    )
    return summarize(
        per_reason,
        ["loan_type", "score_band"],
        application_count="sum(applications)",
        approved_count="sum(approved)",
        rejected_count="sum(rejected)",
        approval_rate=safe_divide("sum(approved)", "sum(approved + rejected)"),
        requested_uah=money_total("sum(requested)"),
        approved_uah=money_total("sum(granted)"),
        top_rejection_reason=weighted_mode("reason", "rejected"),
    )


def loan_roll_rates(repayments: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute transition rates between overdue buckets across consecutive instalments, per loan type.

    A loan has one instalment per due date, so the date range bounds the size of each window partition.
    """
    valid_repayments = repayments.dropna(
        subset=["application_id", "scheduled_date", "days_overdue"]
    )
    worst_bucket = overdue_bucket("max(days_overdue)")
    instalments = summarize(
        valid_repayments, ["application_id", "scheduled_date"], from_bucket=worst_bucket
    )
    next_bucket = (
        "lead(from_bucket) OVER (PARTITION BY application_id ORDER BY scheduled_date)"
    )
    transitions = derive(instalments, to_bucket=next_bucket)
    with_loan_type = transitions.dropna().join(
        applications.select("application_id", "loan_type").distinct(),
        "application_id",
        "left",
    )
    counts = summarize(
        with_loan_type, ["loan_type", "from_bucket", "to_bucket"], move_count="count(*)"
    )
    return derive(
        counts,
        roll_rate=safe_divide(
            "move_count", "sum(move_count) OVER (PARTITION BY loan_type, from_bucket)"
        ),
    )


def loan_vintage_curves(
    applications: DataFrame, repayments: DataFrame, as_of: date
) -> DataFrame:
    """Compute the cumulative non-performing rate of each monthly vintage by months on book."""
    last_month = last_reported_month(as_of)
    disbursed = applications.where("status = 'Approved'").where(
        col("disbursement_date") < as_of
    )
    loans = summarize(
        disbursed,
        ["application_id"],
        vintage_month=month_start(F.min("disbursement_date")),
    ).dropna()
    defaults = repayments.where(f"days_overdue > {NON_PERFORMING_DAYS}").where(
        col("payment_date") < as_of
    )
    first_defaults = summarize(
        defaults, ["application_id"], bad_month=month_start(F.min("payment_date"))
    )

    # Count each loan's origination in its vintage month and its first default, if any, in the default month.
    events = loans.join(first_defaults, "application_id", "left").selectExpr(
        "vintage_month",
        "stack(2, vintage_month, 1, 0, greatest(vintage_month, bad_month), 0, int(bad_month IS NOT NULL))"
        " AS (month, opened, turned_bad)",
    )
    monthly = summarize(
        events,
        ["vintage_month", "month"],
        opened="sum(opened)",
        turned_bad="sum(turned_bad)",
    )
    vintage_window = "OVER (PARTITION BY vintage_month ORDER BY month)"
    curves = fill_missing_months(
        monthly, ["vintage_month"], ["opened", "turned_bad"], through=last_month
    ).select(
        "vintage_month",
        *alias_columns(
            months_on_book=calendar_months_between("vintage_month", "month"),
            loan_count=f"sum(opened) {vintage_window}",
            bad_loans=f"sum(turned_bad) {vintage_window}",
        ),
    )
    return derive(curves, bad_rate=safe_divide("bad_loans", "loan_count"))


def loan_book_movements(
    applications: DataFrame, repayments: DataFrame, losses: DataFrame, as_of: date
) -> DataFrame:
    """Build a monthly roll-forward per loan type, from its first loan to the last month before ``as_of``.

    A loan's balance is the minimum of its approved amount and its recorded balances to date, or zero once
    written off. Deltas are computed only for months with loan activity; balances are their running sum.
    """
    last_month = last_reported_month(as_of)
    positions = _build_monthly_loan_positions(
        applications, repayments, losses, as_of
    ).where(col("month") <= last_month)
    loan_window = "OVER (PARTITION BY application_id ORDER BY month)"
    closing_metrics = {
        "closing_uah": "balance",
        "npl_uah": "if(is_bad, balance, 0)",
        "open_loans": "int(balance > 0)",
    }
    deltas = {
        "disbursed_uah": "if(month = first_month, approved_amount, 0)",
        "written_off_uah": f"if(is_written_off AND NOT lag(is_written_off, 1, false) {loan_window}, debt, 0)",
        **{
            name: f"{expr} - coalesce(lag({expr}) {loan_window}, 0)"
            for name, expr in closing_metrics.items()
        },
    }
    monthly = summarize(
        derive(positions, **deltas),
        ["loan_type", "month"],
        **{name: f"sum({name})" for name in deltas},
    )
    gap_filled = fill_missing_months(
        monthly, ["loan_type"], list(deltas), through=last_month
    )
    running_totals = {
        name: f"sum({name}) OVER (PARTITION BY loan_type ORDER BY month)"
        for name in closing_metrics
    }
    amount_columns = alias_columns(
        opening_uah=money_total("closing_uah - growth"),
        disbursed_uah=money_total("disbursed_uah"),
        repaid_uah=money_total("disbursed_uah - written_off_uah - growth"),
        written_off_uah=money_total("written_off_uah"),
        closing_uah=money_total("closing_uah"),
        npl_uah=money_total("npl_uah"),
    )
    return derive(gap_filled, growth="closing_uah", **running_totals).select(
        "loan_type", "month", *amount_columns, "open_loans"
    )


def _build_monthly_loan_positions(
    applications: DataFrame, repayments: DataFrame, losses: DataFrame, as_of: date
) -> DataFrame:
    """Return each loan's month-end position for its first month and each later month with a payment or write-off."""
    approved = applications.where(
        "status = 'Approved' AND approved_amount > 0 AND application_id IS NOT NULL"
    )
    latest_terms = "max(struct(disbursement_date, approved_amount, loan_type))"
    loans = summarize(
        approved.where(col("disbursement_date") < as_of),
        ["application_id"],
        terms=latest_terms,
    )
    loans = derive(
        loans.select("application_id", "terms.*"),
        first_month=month_start("disbursement_date"),
    )

    payments = derive(repayments, month=month_start("payment_date"))
    write_offs = derive(
        losses.where("written_off > 0"), month=month_start("event_date")
    )
    events = summarize(
        payments.unionByName(write_offs, allowMissingColumns=True).dropna(
            subset="month"
        ),
        ["application_id", "month"],
        lowest="min(outstanding_balance)",
        worst="max(days_overdue)",
        written_off="max(written_off)",
    )
    # Assign events dated before disbursement to the loan's first month.
    loan_events = derive(
        loans.join(events, "application_id"), month="greatest(month, first_month)"
    )
    timeline = loan_events.unionByName(
        derive(loans, month="first_month"), allowMissingColumns=True
    )
    loan_window = "OVER (PARTITION BY application_id ORDER BY month)"
    position_columns = alias_columns(
        debt=f"greatest(least(approved_amount, min(lowest) {loan_window}), 0)",
        is_bad=f"(max(worst) {loan_window} > {NON_PERFORMING_DAYS}) IS TRUE",
        is_written_off=f"max(written_off) {loan_window} IS NOT NULL",
    )
    return derive(
        timeline.select(*loans.columns, "month", *position_columns).distinct(),
        balance="if(is_written_off, 0, debt)",
    )
