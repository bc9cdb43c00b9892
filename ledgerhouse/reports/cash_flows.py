"""Contractual and realised loan cash flows. Per-loan recurrences run in the JVM as SQL ``aggregate`` expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    exp,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.functions.dates import days_between
from ledgerhouse.functions.money import MONEY, money_total
from ledgerhouse.functions.rules import loan_health
from ledgerhouse.operators.joins import broadcast_if_small, join_null_safe
from ledgerhouse.session import materialize, get_shuffle_partitions

MAX_TERM_MONTHS = 600
_VALID_TERM_FILTER = f"term_months BETWEEN 1 AND {MAX_TERM_MONTHS}"
_VALID_RATE_FILTER = "interest_rate >= 0"

# Default term when no loan has a valid one. The interest rate likewise defaults to zero.
FALLBACK_TERM_MONTHS = 12

# Shortfalls of up to this many UAH are treated as rounding differences, not unpaid instalments.
ARREARS_TOLERANCE = 1

# Converts an annual rate in basis points to a monthly rate.
_MONTHLY_RATE_DIVISOR = 12 * 100 * 100
_MONTHLY_RATE_SQL = f"(rate / {_MONTHLY_RATE_DIVISOR})"

# Fixed-point scale used to represent the annuity factor as an integer.
_FACTOR_SCALE = 10**19

# An annual growth factor outside these bounds indicates bad data and is reported as null.
MIN_ANNUAL_FACTOR, MAX_ANNUAL_FACTOR = 0.01, 100

# Newton's method converges quadratically, so iterating after a step this small adds no precision.
_CONVERGENCE_TOLERANCE = 1e-10
_MAX_ITERATIONS = 60


def build_loan_book(
    applications: DataFrame,
    repayments: DataFrame,
    as_of: date,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per approved loan disbursed before ``as_of``, with valid terms for a schedule.

    Incomplete records are imputed and flagged with ``terms_estimated``. A missing date or amount
    is inferred from the loan's repayments, and an invalid rate or term is replaced with the mean for
    its loan type, falling back to the overall mean. Incomplete records are dropped only if they have
    no ID to join repayments on, or if neither an amount nor a balance was ever recorded.
    """
    approved = applications.where("status = 'Approved' AND application_id IS NOT NULL")
    loan_versions = derive(
        approved.where(
            col("disbursement_date").isNull() | (col("disbursement_date") < as_of)
        ),
        approved_amount="if(approved_amount > 0, approved_amount, NULL)",
        interest_rate=f"if({_VALID_RATE_FILTER}, interest_rate, NULL)",
        term_months=f"if({_VALID_TERM_FILTER}, term_months, NULL)",
    )
    term_columns = [
        "disbursement_date",
        "approved_amount",
        "interest_rate",
        "term_months",
    ]
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in term_columns)
    best_version = f"max(struct({is_complete} AS is_complete, {', '.join([*term_columns, 'loan_type', *keep])}, application_date))"
    loans = materialize(
        summarize(loan_versions, ["application_id"], best=best_version).select(
            "application_id", "best.*"
        )
    )

    repayment_stats = summarize(
        repayments.where(col("payment_date") < as_of),
        ["application_id"],
        first_due="least(min(scheduled_date), min(payment_date))",
        first_owed="max(greatest(outstanding_balance + principal_paid, outstanding_balance))",
    )
    type_averages = summarize(
        loans,
        ["loan_type"],
        usual_rate="avg(interest_rate)",
        usual_term="avg(term_months)",
    )
    avg_rate, avg_term = loans.selectExpr(
        "double(avg(interest_rate))", "avg(term_months)"
    ).first()
    disbursement_date = coalesce(
        "disbursement_date",
        add_months("first_due", -1),
        "application_date",
        lit(as_of) - 1,
    )
    imputed_loans = derive(
        join_null_safe(
            loans.join(repayment_stats, "application_id", "left"),
            broadcast_if_small(type_averages),
            ["loan_type"],
            "left",
        ),
        disbursement_date=disbursement_date,
        approved_amount=f"try_cast(coalesce(approved_amount, first_owed) AS {MONEY})",
        interest_rate=f"CAST(coalesce(interest_rate, usual_rate, {avg_rate or 0}) AS DECIMAL(5,2))",
        term_months=f"int(round(coalesce(term_months, usual_term, {avg_term or FALLBACK_TERM_MONTHS})))",
        terms_estimated="NOT is_complete",
    )
    disbursed_loans = imputed_loans.where(
        (col("disbursement_date") < as_of) & (col("approved_amount") > 0)
    )
    return disbursed_loans.select(
        "application_id", *term_columns, "loan_type", *keep, "terms_estimated"
    )


def build_amortization_schedule(applications: DataFrame) -> DataFrame:
    """Apply :func:`generate_instalments` to approved loans with a valid recorded date, amount, rate and term."""
    valid_applications = applications.where(
        f"{_VALID_RATE_FILTER} AND {_VALID_TERM_FILTER}"
    )
    return generate_instalments(
        _get_latest_loan_terms(valid_applications, ["interest_rate", "term_months"])
    )


def generate_instalments(loan_terms: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Generate monthly instalments for loans with valid terms. The final instalment absorbs rounding differences.

    Interest is rounded every month and affects the next balance, so the schedule is computed
    iteratively in integer cents.
    """
    loans = derive(
        _repartition_loans(loan_terms),
        principal="bigint(approved_amount * 100)",
        rate="int(interest_rate * 100)",
        instalments="sequence(1, term_months)",
    )
    annuity_estimate = f"principal / if(rate = 0, term_months, -expm1(-term_months * log1p({_MONTHLY_RATE_SQL})) / {_MONTHLY_RATE_SQL})"
    # Use the estimate unless it is so close to half a cent that floating-point error could change the rounding.
    is_safe_to_round = "abs(estimate % 1 - 0.5) > estimate * 1e-12"
    annuity = (
        f"if({is_safe_to_round}, bigint(rint(estimate)), {_build_exact_annuity_sql()})"
    )
    annuities = derive(derive(loans, estimate=annuity_estimate), annuity=annuity)

    opening_balance = "element_at(balances, -1)"
    closing_balance = f"if(month = term_months, 0, greatest({opening_balance} + {_build_monthly_interest_sql(opening_balance)} - annuity, 0))"
    balances = f"aggregate(instalments, array(principal), (balances, month) -> array_append(balances, {closing_balance}))"
    schedule = derive(annuities, path=balances).selectExpr(
        "application_id",
        "disbursement_date",
        "rate",
        *keep,
        "inline(transform(instalments, n -> struct(n AS instalment_no, path[n - 1] AS before, path[n] AS after)))",
    )
    return schedule.selectExpr(
        "application_id",
        "instalment_no",
        "add_months(disbursement_date, instalment_no) AS due_date",
        f"CAST({_build_monthly_interest_sql('before')} * 0.01 AS {MONEY}) AS interest_due",
        f"CAST((before - after) * 0.01 AS {MONEY}) AS principal_due",
        f"CAST(after * 0.01 AS {MONEY}) AS balance_after",
        *keep,
    )


def compute_arrears(
    applications: DataFrame, repayments: DataFrame, as_of: date
) -> DataFrame:
    """Return amounts due and paid before ``as_of``, arrears and NPL status for each loan in :func:`build_loan_book`.

    The loan mart only measures delays on received payments, so it misses borrowers who have stopped
    paying. Here payments are allocated to the oldest instalments first, and days past due count from the
    earliest one not fully paid. A loan whose recorded balance reached zero has no arrears. Payments are
    deduplicated by ID, keeping the latest version; without an ID, only exact duplicates are removed.
    """
    version = "struct(payment_date, amount_paid, outstanding_balance, scheduled_date)"
    received_payments = repayments.where(col("payment_date") < as_of)
    payment_versions = derive(
        received_payments, unnamed=f"if(repayment_id IS NULL, {version}, NULL)"
    )
    latest_payments = summarize(
        payment_versions,
        ["application_id", "repayment_id", "unnamed"],
        latest=f"max({version})",
    )
    payment_totals = summarize(
        latest_payments,
        ["application_id"],
        paid="sum(latest.amount_paid)",
        is_repaid="min(latest.outstanding_balance) <= 0",
    )
    schedule = generate_instalments(
        build_loan_book(applications, repayments, as_of), keep=["terms_estimated"]
    )
    amount_due = when(
        col("due_date") < as_of, col("interest_due") + col("principal_due")
    )
    cumulative_due = F.sum(amount_due).over(
        Window.partitionBy("application_id").orderBy("instalment_no")
    )
    schedule_with_payments = derive(schedule, due=cumulative_due).join(
        payment_totals, "application_id", "left"
    )
    loan_arrears = summarize(
        derive(
            schedule_with_payments,
            short="if(is_repaid, 0, greatest(due - coalesce(paid, 0), 0))",
        ),
        ["application_id", "terms_estimated"],
        due_uah=money_total("max(due)"),
        paid_uah=money_total("max(paid)"),
        arrears_uah=money_total("max(short)"),
        open_since=f"min(due_date) FILTER (WHERE short > {ARREARS_TOLERANCE})",
    )
    aged_arrears = derive(
        loan_arrears, days_past_due=zeroifnull(days_between("open_since", as_of))
    )
    return derive(aged_arrears, npl_status=loan_health("days_past_due"))


def compute_realized_yield(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Solve for the annual factor (1 + IRR) that discounts each loan's payments and residual balance to its principal.

    Payments are aggregated by day first, so each loan's cash flow array is bounded by the days it spans.
    """
    daily_payments = summarize(
        repayments.where("amount_paid > 0").distinct(),
        ["application_id", "payment_date"],
        payments="count(*)",
        paid="sum(amount_paid)",
        balance="min(outstanding_balance)",
    )
    cash_flows = daily_payments.join(
        _get_latest_loan_terms(applications), "application_id"
    ).where("payment_date > disbursement_date")
    loans = summarize(
        derive(cash_flows, years="datediff(payment_date, disbursement_date) / 365"),
        ["application_id", "approved_amount"],
        payment_count="sum(payments)",
        residual_balance=f"CAST(greatest(min(balance), 0) AS {MONEY})",
        flows="collect_list(struct(years, double(paid) AS amount))",
        first_years="min(years)",
        last_years="max(years)",
    )
    residual_flow = "struct(last_years AS years, double(residual_balance) AS amount)"
    all_flows = f"sort_array(if(residual_balance > 0, array_append(flows, {residual_flow}), flows))"
    solver_input = derive(_repartition_loans(loans), flows=all_flows)

    newton_update = f"(guess, n) -> if(abs(guess.step) < {_CONVERGENCE_TOLERANCE}, guess, {_build_newton_step_sql('guess.x')})"
    solutions = derive(
        solver_input,
        x=f"aggregate(sequence(1, {_MAX_ITERATIONS}), struct(0D AS x, 1D AS step), {newton_update}).x",
    )
    min_log_factor = math.log(MIN_ANNUAL_FACTOR) - 1e-12
    max_log_factor = math.log(MAX_ANNUAL_FACTOR) + 1e-12
    annual_factor = when(col("x").between(min_log_factor, max_log_factor), exp("x"))
    return solutions.select(
        "application_id",
        "payment_count",
        "residual_balance",
        annual_factor.alias("annual_factor"),
    )


def _get_latest_loan_terms(
    applications: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate disbursed loans, keeping the latest disbursement date and breaking ties by largest amount."""
    approved = applications.where("status = 'Approved' AND approved_amount > 0")
    disbursed_loans = approved.dropna(subset=["application_id", "disbursement_date"])
    term_fields = ", ".join(["disbursement_date", "approved_amount", *extra_columns])
    return summarize(
        disbursed_loans, ["application_id"], terms=f"max(struct({term_fields}))"
    ).select("application_id", "terms.*")


def _repartition_loans(loans: DataFrame) -> DataFrame:
    """Repartition loans so that AQE does not coalesce their small but compute-heavy partitions.

    Uses a hash of the ID because the loans are already partitioned by ID, so Spark would skip that shuffle.
    """
    return loans.repartition(
        get_shuffle_partitions(loans.sparkSession), xxhash64("application_id")
    )


def _build_exact_annuity_sql() -> str:
    """Build SQL that divides the principal by the annuity factor. The factor is floored, so exact halves round up."""
    discounted_value = f"CAST(floor((value + {_FACTOR_SCALE}) * {_MONTHLY_RATE_DIVISOR} / ({_MONTHLY_RATE_DIVISOR} + rate)) AS DECIMAL(22,0))"
    rounded_payment = f"(CAST(principal AS DECIMAL(18,0)) * {2 * _FACTOR_SCALE} + value) DIV (2 * value)"
    return f"aggregate(instalments, CAST(0 AS DECIMAL(22,0)), (value, month) -> {discounted_value}, value -> {rounded_payment})"


def _build_monthly_interest_sql(balance_cents: str) -> str:
    """Build SQL for monthly interest, rounded half up. The balance is divided first to avoid overflow."""
    return f"({balance_cents} DIV {_MONTHLY_RATE_DIVISOR} * rate + ({balance_cents} % {_MONTHLY_RATE_DIVISOR} * rate + {_MONTHLY_RATE_DIVISOR // 2}) DIV {_MONTHLY_RATE_DIVISOR})"


def _build_newton_step_sql(log_factor: str) -> str:
    """Build SQL for one Newton iteration, yielding the updated ``log_factor`` and the step taken.

    Log present value is convex and decreasing in ``log_factor``, so the method converges from any initial
    guess. Cash flows are valued at the first or last payment date, whichever keeps all exponents non-positive.
    """
    valuation_time = f"if({log_factor} < 0, last_years, first_years)"
    flow_value = f"flow.amount * exp(({valuation_time} - flow.years) * {log_factor})"
    merge = f"(sums, flow) -> struct(sums.worth + {flow_value} AS worth, sums.timed + {flow_value} * flow.years AS timed)"
    step = f"(ln(sums.worth / approved_amount) - {valuation_time} * {log_factor}) * sums.worth / sums.timed"
    finish = f"sums -> struct({log_factor} + {step} AS x, {step} AS step)"
    return f"aggregate(flows, struct(0D AS worth, 0D AS timed), {merge}, {finish})"
