"""Test amortization schedules and yields against exact fractions and pure-Python reference implementations."""

import math
from collections import defaultdict
from datetime import date
from fractions import Fraction

import pandas as pd
import pytest

from ledgerhouse.plans.staging import Staging
from ledgerhouse.reports import cash_flows, queries
from ledgerhouse.scoring.queries import expected_credit_loss
from tests.banks import make_raw_tables, records, write_bank_dataset
from tests.comparing import to_row_multiset, defined


def round_to_cents(amount):
    return Fraction(math.floor(amount * 100 + Fraction(1, 2)), 100)


def reference_schedule(amount, annual_rate, term):
    balance = Fraction(amount)
    rate = Fraction(annual_rate) / 1200
    annuity = round_to_cents(
        balance * rate / (1 - (1 + rate) ** -term) if rate else balance / term
    )
    for instalment_no in range(1, term + 1):
        interest = round_to_cents(balance * rate)
        principal = (
            balance if instalment_no == term else min(annuity - interest, balance)
        )
        balance -= principal
        yield interest, principal, balance


def load_latest_loan_terms(data_dir, *term_columns, valid=lambda row: True):
    versions = defaultdict(list)
    for row in defined("stg_loan_applications", data_dir).to_pylist():
        values = [
            row[name]
            for name in (
                "application_id",
                "disbursement_date",
                "approved_amount",
                *term_columns,
            )
        ]
        if (
            row["status"] == "Approved"
            and None not in values
            and row["approved_amount"] > 0
            and valid(row)
        ):
            versions[values[0]].append(values[1:])
    return {loan_id: max(rows) for loan_id, rows in versions.items()}


def parse_schedule_amounts(row):
    return tuple(
        Fraction(row[name])
        for name in ("interest_due", "principal_due", "balance_after")
    )


@pytest.mark.parametrize("bank", ["small", "awkward", "empty"])
@pytest.mark.parametrize("job", [queries.loan_amortization_schedule])
def test_schedules_are_exact_to_the_cent(job, bank, banks, result):
    def is_schedulable(row):
        return row["interest_rate"] >= 0 and 1 <= row["term_months"] <= 600

    loans = load_latest_loan_terms(
        banks[bank], "interest_rate", "term_months", valid=is_schedulable
    )
    expected = [
        (
            loan_id,
            instalment_no,
            (start + pd.DateOffset(months=instalment_no)).date(),
            instalment,
        )
        for loan_id, (start, *terms) in loans.items()
        for instalment_no, instalment in enumerate(reference_schedule(*terms), 1)
    ]
    rows = [
        (
            row["application_id"],
            row["instalment_no"],
            row["due_date"],
            parse_schedule_amounts(row),
        )
        for row in result.to_pylist()
    ]
    assert sorted(rows) == sorted(expected)


def test_schedules_handle_rounding_ties_and_extreme_terms(spark):
    terms = [
        ("100.50", "12", 2),
        ("0.05", "0", 10),
        ("0.01", "18", 600),
        ("99999999999999.99", "999.99", 600),
        ("5000000", "0.01", 600),
    ]
    applications = records(
        "application_id status disbursement_date approved_amount interest_rate term_months",
        *((str(i), "APPROVED", "2024-01-31", *loan) for i, loan in enumerate(terms)),
    )
    schedule_df = cash_flows.build_amortization_schedule(
        Staging(
            make_raw_tables(spark, loan_applications=applications)
        ).loan_applications
    )
    rows = schedule_df.orderBy("application_id", "instalment_no").collect()
    assert [parse_schedule_amounts(row) for row in rows] == [
        instalment for loan in terms for instalment in reference_schedule(*loan)
    ]
    assert [row.due_date for row in rows[:2]] == [date(2024, 2, 29), date(2024, 3, 31)]


@pytest.mark.parametrize("bank", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("job", [queries.loan_realized_yield])
def test_present_value_at_realized_yield_equals_principal(job, bank, banks, result):
    loans = load_latest_loan_terms(banks[bank])
    payments_by_loan = defaultdict(list)
    for row in {
        tuple(row.values()): row
        for row in defined("stg_loan_repayments", banks[bank]).to_pylist()
    }.values():
        start = loans.get(row["application_id"], [date.max])[0]
        if (row["amount_paid"] or 0) > 0 and (row["payment_date"] or date.min) > start:
            payments_by_loan[row["application_id"]].append(row)

    def present_value(flows, start, factor):
        return sum(
            float(amount) / factor ** ((day - start).days / 365)
            for day, amount in flows
        )

    assert sorted(result["application_id"].to_pylist()) == sorted(payments_by_loan)
    for row in result.to_pylist():
        (start, principal), payments = (
            loans[row["application_id"]],
            payments_by_loan[row["application_id"]],
        )
        residual = max(
            min(
                (
                    p["outstanding_balance"]
                    for p in payments
                    if p["outstanding_balance"] is not None
                ),
                default=0,
            ),
            0,
        )
        flows = [(p["payment_date"], p["amount_paid"]) for p in payments]
        flows.append((max(flows)[0], residual))
        assert (row["payment_count"], row["residual_balance"]) == (
            len(payments),
            residual,
        )
        if (
            present_value(flows, start, 100)
            <= principal
            <= present_value(flows, start, 0.01)
        ):
            assert present_value(flows, start, row["annual_factor"]) == pytest.approx(
                float(principal), rel=1e-12
            )
        else:
            assert row["annual_factor"] is None


def test_arrears_detect_missed_payments_and_deduplicate_repayments(spark, tmp_path):
    terms = {
        "status": "APPROVED",
        "disbursement_date": "2024-06-01",
        "approved_amount": 1200,
        "interest_rate": 0,
    }
    loan_ids = ("on time", "stopped", "never", "repaid", "resent")
    applications = [
        {"application_id": loan_id, "term_months": 12, **terms} for loan_id in loan_ids
    ]
    applications.append(
        applications[0] | {"application_id": "new", "disbursement_date": "2024-12-15"}
    )
    repayments = records(
        "application_id repayment_id payment_date amount_paid outstanding_balance",
        ("on time", "R1", "2024-12-01", "599.50", 600),
        ("stopped", None, "2024-08-01", 250, 950),
        ("stopped", None, "2024-08-01", 250, 950),
        ("stopped", None, "2025-01-01", 950, 0),
        ("repaid", None, "2024-07-01", None, 0),
        ("resent", "R1", "2024-08-01", 310, 890),
        ("resent", "R1", "2024-08-09", 300, 900),
    )
    data_dir = write_bank_dataset(
        tmp_path, loan_applications=applications, loan_repayments=repayments
    )
    assert sorted(map(tuple, queries.loan_arrears(spark, data_dir).collect())) == [
        ("never", False, 600, 0, 600, date(2024, 7, 1), 184, "Non-Performing"),
        ("new", False, 0, 0, 0, None, 0, "Performing"),
        ("on time", False, 600, 599.5, 0.5, None, 0, "Performing"),
        ("repaid", False, 600, 0, 0, None, 0, "Performing"),
        ("resent", False, 600, 300, 300, date(2024, 10, 1), 92, "Non-Performing"),
        ("stopped", False, 600, 250, 350, date(2024, 9, 1), 122, "Non-Performing"),
    ]


def test_loans_with_incomplete_terms_are_imputed_and_flagged(spark, tmp_path):
    applications = records(
        "application_id status loan_type disbursement_date approved_amount interest_rate term_months",
        ("whole", "APPROVED", "HOME", "2024-06-01", 1200, 10, 24),
        ("whole", "APPROVED", "HOME", "2024-07-01", 1200, None, 24),
        ("no rate", "APPROVED", "HOME", "2024-06-01", 1200, None, 12),
        ("no term", "APPROVED", "CAR", "2024-06-01", 1200, 20, 601),
        ("no date or amount", "APPROVED", "CAR", None, None, 20, None),
        ("not yet lent", "APPROVED", "CAR", "2025-01-01", 1200, 99, 99),
        ("refused", "REJECTED", "CAR", "2024-06-01", 1200, 99, 99),
    )
    repayments = records(
        "application_id scheduled_date payment_date principal_paid outstanding_balance days_overdue",
        ("no date or amount", "2024-03-10", "2024-03-12", 100, 800, 2),
    )
    data_dir = write_bank_dataset(
        tmp_path, loan_applications=applications, loan_repayments=repayments
    )
    staging = Staging.read(spark, data_dir)
    loan_book_df = cash_flows.build_loan_book(
        staging.loan_applications, staging.loan_repayments, date(2025, 1, 1)
    )
    assert sorted(map(tuple, loan_book_df.drop("loan_type").collect())) == [
        ("no date or amount", date(2024, 2, 10), 900, 20, 18, True),
        ("no rate", date(2024, 6, 1), 1200, 10, 12, True),
        ("no term", date(2024, 6, 1), 1200, 20, 18, True),
        ("whole", date(2024, 6, 1), 1200, 10, 24, False),
    ]
    columns = "application_id", "terms_estimated"
    for job in (queries.loan_arrears, expected_credit_loss):
        assert to_row_multiset(job(spark, data_dir), *columns) == to_row_multiset(
            loan_book_df, *columns
        )


@pytest.mark.parametrize("bank", ["large"])
@pytest.mark.parametrize("job", [queries.loan_arrears, expected_credit_loss])
def test_all_open_loans_in_mart_are_assessed(job, bank, banks, result):
    open_loans = {
        loan["application_id"]
        for loan in defined("mart_loan_portfolio", banks[bank]).to_pylist()
        if loan["loan_status"] == "Approved"
        and (loan["current_outstanding_balance"] or 0) > 0
        and (loan["disbursement_date"] or date.min) < date(2025, 1, 1)
    }
    assert open_loans - {None} <= set(result["application_id"].to_pylist())


def test_yields_handle_solver_bounds_and_far_future_payments(spark):
    terms = {
        "status": "APPROVED",
        "disbursement_date": "2023-01-01",
        "approved_amount": 100,
    }
    repayments = records(
        "application_id payment_date amount_paid",
        ("highest", "2024-01-01", 10000),
        ("too high", "2024-01-01", "10000.01"),
        ("lowest", "2024-01-01", 1),
        ("too low", "2023-01-02", "0.01"),
        ("distant", "2023-01-02", 99),
        ("distant", "9999-12-31", 1),
    )
    staging = Staging(
        make_raw_tables(
            spark,
            loan_applications=[row | terms for row in repayments],
            loan_repayments=repayments,
        )
    )
    yields_df = cash_flows.compute_realized_yield(
        staging.loan_applications, staging.loan_repayments
    )
    factors = dict(yields_df.select("application_id", "annual_factor").collect())
    assert (factors.pop("too high"), factors.pop("too low")) == (None, None)
    assert factors == pytest.approx(
        {"highest": 100, "lowest": 0.01, "distant": 1}, rel=1e-12
    )
