"""Lifetime expected credit loss (ECL) of open loans, estimated from the loan book's repayment history.

Each month a loan moves between delinquency states, defaults or is prepaid. These transitions are
counted per loan type and credit grade to form a Markov chain, which gives the marginal probability
of default (PD) for each remaining month. A month's loss is PD times exposure at default (EAD) times
the loan type's loss given default (LGD), discounted at the loan's interest rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, datediff, lit, when

from ledgerhouse.functions.columns import derive, summarize, fill_nulls_with_zero
from ledgerhouse.functions.money import MONEY
from ledgerhouse.functions.rules import NON_PERFORMING_DAYS
from ledgerhouse.operators.joins import broadcast_if_small, join_null_safe
from ledgerhouse.reports.cash_flows import MAX_TERM_MONTHS, build_loan_book
from ledgerhouse.session import materialize

SEGMENT_COLUMNS = ["loan_type", "credit_grade"]

# States 0 to 3 are months past due, rounded up. The other two are absorbing states.
NUM_NON_DEFAULT_STATES = 4
DEFAULTED, PREPAID = 4, 5

# Pseudo-counts that smooth sparse segments towards the portfolio average.
PRIOR_TRANSITIONS = 50
PRIOR_DEFAULTS = 10

# A default counts towards LGD only after the workout period. The fallback applies if none qualifies.
WORKOUT_DAYS = 180
FALLBACK_LOSS_GIVEN_DEFAULT = 0.45

# Each default curve takes about 5 KB.
MAX_BROADCAST_CURVES = 10_000


def expected_credit_loss(
    loans: DataFrame, repayments: DataFrame, as_of: date
) -> DataFrame:
    """Compute the ECL of each loan with an outstanding balance on ``as_of``, ignoring later records.

    ``stage`` is 1 up to 30 days past due, 2 up to 90 and 3 beyond that, where PD is 1.
    ``terms_estimated`` flags loans whose date, amount, rate or term was imputed.
    """
    loan_book = materialize(_build_graded_loan_book(loans, repayments, as_of))
    transitions = materialize(_build_state_transitions(loan_book, repayments, as_of))
    latest_balances = transitions.where("next_due IS NULL AND balance > 0").selectExpr(
        "application_id",
        "balance",
        "due",
        "greatest(days_overdue, days_silent) AS days_past_due",
    )
    open_loans = derive(
        loan_book.join(latest_balances, "application_id"),
        state=_build_delinquency_state_sql("days_past_due"),
        remaining_months="int(greatest(term_months - round(months_between(due, disbursement_date)), 1))",
        growth="1 + double(interest_rate) / 1200",
    )
    curves = broadcast_if_small(
        _estimate_default_curves(transitions), MAX_BROADCAST_CURVES
    )
    with_curves = join_null_safe(
        open_loans, curves, [*SEGMENT_COLUMNS, "state"], "left"
    )
    ecl_inputs = derive(
        join_null_safe(
            with_curves,
            broadcast_if_small(_estimate_loss_given_default(transitions)),
            ["loan_type"],
            "left",
        ),
        chances=f"if(state = {DEFAULTED}, array(1D), slice(chances, 1, remaining_months))",
    )
    # Fraction of the current balance outstanding after `paid` annuity payments, discounted to present value.
    discounted_exposure = (
        "if(growth = 1, 1 - paid / remaining_months,"
        " (1 - pow(growth, paid - remaining_months)) / (1 - pow(growth, -remaining_months))) * pow(growth, -paid)"
    )
    pd_weighted_exposure = _total(
        f"transform(chances, (chance, paid) -> chance * {discounted_exposure})"
    )
    expected_loss = (
        f"balance * CAST(loss_given_default * {pd_weighted_exposure} AS DECIMAL(11,10))"
    )
    return ecl_inputs.selectExpr(
        "application_id",
        *SEGMENT_COLUMNS,
        "balance AS outstanding_balance",
        "days_past_due",
        f"CASE WHEN state = {DEFAULTED} THEN 3 WHEN state > 1 THEN 2 ELSE 1 END AS stage",
        "remaining_months",
        f"{_total('slice(chances, 1, 12)')} AS default_probability_12m",
        f"{_total('chances')} AS default_probability_lifetime",
        "loss_given_default",
        f"CAST({expected_loss} AS {MONEY}) AS expected_loss_uah",
        "terms_estimated",
    )


def _build_graded_loan_book(
    loans: DataFrame, repayments: DataFrame, as_of: date
) -> DataFrame:
    score = col("credit_score")
    grade = when(score >= 700, "A").when(score >= 600, "B").when(score < 600, "C")
    return build_loan_book(
        derive(loans, credit_grade=grade, status="loan_status"),
        repayments,
        as_of,
        keep=["credit_grade"],
    )


def _build_state_transitions(
    loan_book: DataFrame, repayments: DataFrame, as_of: date
) -> DataFrame:
    """Return ``state`` and ``next_state`` for each loan and due date, starting at disbursement."""
    payments = repayments.where(col("payment_date") < as_of).withColumnRenamed(
        "scheduled_date", "due"
    )
    instalments = summarize(
        payments,
        ["application_id", "due"],
        days_overdue="max(days_overdue)",
        balance="min(outstanding_balance)",
    )
    disbursements = derive(
        loan_book, due="disbursement_date", days_overdue="0", balance="approved_amount"
    )
    events = disbursements.unionByName(
        loan_book.join(instalments.dropna(), "application_id").where(
            "due > disbursement_date"
        )
    )

    loan_window = "OVER (PARTITION BY application_id ORDER BY due)"
    with_next_event = derive(
        events,
        **{
            f"next_{name}": f"lead({name}) {loan_window}"
            for name in ("due", "days_overdue", "balance")
        },
        days_silent=datediff(lit(as_of), add_months("due", 1)),
    )
    # Late payments are recorded last. To avoid censoring bias, count a transition only once any outcome is observable.
    next_state = f"""CASE
        WHEN balance <= 0 OR days_silent <= {NON_PERFORMING_DAYS} THEN NULL
        WHEN next_due IS NULL THEN {DEFAULTED}
        WHEN next_balance <= 0 AND months_between(next_due, disbursement_date) < term_months - 0.5 THEN {PREPAID}
        ELSE {_build_delinquency_state_sql("next_days_overdue")} END"""
    transitions = derive(
        with_next_event,
        state=_build_delinquency_state_sql("days_overdue"),
        next_state=next_state,
    )
    output_columns = [
        "due",
        "next_due",
        "days_overdue",
        "days_silent",
        "balance",
        "state",
        "next_state",
    ]
    return transitions.select("application_id", *SEGMENT_COLUMNS, *output_columns)


def _estimate_default_curves(transitions: DataFrame) -> DataFrame:
    """Estimate the monthly marginal PDs (``chances``) for each segment and non-absorbing ``state``."""
    count_exprs = {
        f"to_{state}": f"count_if(next_state = {state})" for state in range(PREPAID + 1)
    }
    count_exprs["moves"] = "count(next_state)"
    grid = derive(
        transitions.select(*SEGMENT_COLUMNS).distinct(),
        state=f"explode(sequence(0, {NUM_NON_DEFAULT_STATES - 1}))",
    )
    observed = summarize(transitions, grid.columns, **count_exprs)
    counts = fill_nulls_with_zero(
        join_null_safe(grid, observed, grid.columns, "left"), *count_exprs
    )

    def build_probability_sql(target: int) -> str:
        portfolio_rate = f"try_divide(sum(to_{target}) OVER (PARTITION BY state), sum(moves) OVER (PARTITION BY state))"
        # Delinquent states with no observed transitions are assumed to roll forward to the next state.
        prior = f"coalesce({portfolio_rate}, int({target} = state + sign(state)))"
        return f"(to_{target} + {PRIOR_TRANSITIONS} * {prior}) / (moves + {PRIOR_TRANSITIONS})"

    matrix_rows = derive(
        counts,
        chances=f"array({', '.join(build_probability_sql(target) for target in range(DEFAULTED + 1))})",
    )
    matrices = summarize(
        matrix_rows,
        SEGMENT_COLUMNS,
        matrix="sort_array(collect_list(struct(state, chances))).chances",
    )

    # The PD for month n + 1 is the sum over next states of the transition probability times that state's month-n PD.
    next_month_pd = " + ".join(
        f"chance[{state}] * element_at(months, -1)[{state}]"
        for state in range(NUM_NON_DEFAULT_STATES)
    )
    monthly_pds = (
        f"aggregate(sequence(2, {MAX_TERM_MONTHS}), array(transform(matrix, chance -> chance[{DEFAULTED}])),"
        f" (months, n) -> array_append(months, transform(matrix, chance -> {next_month_pd})))"
    )
    curves = derive(
        derive(matrices, months=monthly_pds),
        state=f"explode(sequence(0, {NUM_NON_DEFAULT_STATES - 1}))",
    )
    return curves.selectExpr(
        *SEGMENT_COLUMNS, "state", "transform(months, month -> month[state]) AS chances"
    )


def _estimate_loss_given_default(transitions: DataFrame) -> DataFrame:
    """Estimate LGD per loan type as the smoothed mean unrecovered fraction of the balance at default."""
    loans = summarize(
        transitions,
        ["application_id", "loan_type"],
        at_default=f"min(struct(due, balance, days_silent)) FILTER (WHERE next_state = {DEFAULTED})",
        remaining="max_by(balance, due)",
    )
    is_workout_complete = (
        f"at_default.days_silent > {NON_PERFORMING_DAYS + WORKOUT_DAYS}"
    )
    realized_lgd = "least(greatest(double(remaining) / at_default.balance, 0), 1)"
    losses = derive(loans, lost=f"if({is_workout_complete}, {realized_lgd}, NULL)")
    losses_by_type = summarize(
        losses, ["loan_type"], defaults="count(lost)", lost="coalesce(sum(lost), 0)"
    )
    portfolio_lgd = losses.selectExpr(
        f"coalesce(avg(lost), {FALLBACK_LOSS_GIVEN_DEFAULT})"
    ).scalar()
    smoothed_lgd = (col("lost") + PRIOR_DEFAULTS * portfolio_lgd) / (
        col("defaults") + PRIOR_DEFAULTS
    )
    return losses_by_type.select("loan_type", smoothed_lgd.alias("loss_given_default"))


def _build_delinquency_state_sql(days_past_due: str) -> str:
    return f"int(least(greatest(ceil({days_past_due} / 30), 0), {DEFAULTED}))"


def _total(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, value) -> total + value)"
