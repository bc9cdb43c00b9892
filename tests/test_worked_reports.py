"""Test each report on a small synthetic dataset against hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerhouse.plans.queries import alert_history
from ledgerhouse.reports import queries
from tests.banks import records, write_bank_dataset

SEP = "2024-09-01"
OCT = "2024-10-01"
NOV = "2024-11-01"
DEC = "2024-12-01"
ACCOUNT_OWNERS = records(
    "account_id customer_id", ("A1", "C1"), ("A2", "C2"), ("A3", "C3")
)
USD_RATES = records(
    "rate_date currency_from currency_to rate",
    (OCT, "usd", "uah", 30),
    (DEC, "USD", "UAH", 40),
)


def paid(columns, *rows):
    """Build transaction records, defaulting to a completed 10 UAH debit on account A1 at 10:00 on 2024-12-01."""
    defaults = {
        "account_id": "A1",
        "transaction_date": DEC,
        "transaction_time": "10:00:00",
        "amount": -10,
    }
    return [
        defaults | {"currency": "UAH", "status": "COMPLETED"} | row
        for row in records(columns, *rows)
    ]


def make_loan_records(columns, *rows):
    """Build loan application records, defaulting to a home loan approved for an amount of 100."""
    defaults = {"status": "APPROVED", "loan_type": "HOME", "approved_amount": 100}
    return [defaults | row for row in records(columns, *rows)]


def case(expected, **tables):
    return expected, tables


CASES = {
    queries.account_monthly_statement: case(
        [
            ("A1", NOV, 2, 0, 80, 20, 60, (80 * 10 + 60 * 5) / 30),
            ("A1", DEC, 0, 60, 0, 0, 60, 60),
        ],
        exchange_rates=USD_RATES,
        transactions=paid(
            "transaction_date amount currency",
            ("2024-11-16", 2, "USD"),
            *[("2024-11-26", -20, "UAH")] * 2,
            ("2025-01-01", 9, "UAH"),
        ),
    ),
    queries.account_velocity: case(
        [
            ("T1", "A1", f"{NOV} 10:30:00", 10, 1, 1, 1, 10, 10),
            ("T2", "A1", f"{DEC} 10:00:00", 10, 1, 1, 2, 10, 20),
            ("T3", "A1", f"{DEC} 11:00:00", 10, 1, 2, 2, 20, 20),
        ],
        transactions=paid(
            "transaction_id transaction_date transaction_time",
            ("T1", NOV, "10:30:00"),
            ("T2", DEC, "10:00:00"),
            *[("T3", DEC, "11:00:00")] * 2,
        ),
    ),
    queries.alert_account_baseline: case(
        [("F1", "A1", DEC, 2, 2, 40, 20, 30), ("F2", None, DEC, 0, 0, 0, None, None)],
        fraud_alerts=records(
            "alert_id account_id alert_date",
            *[("F1", "A1", DEC)] * 2,
            ("F2", None, DEC),
        ),
        transactions=paid(
            "transaction_date amount",
            ("2024-10-31", -1),
            (NOV, -10),
            ("2024-11-30", -30),
            (DEC, -99),
        ),
    ),
    queries.alert_rule_performance: case(
        [("Night", "High", 3, 2, 1, 0.5, 7, 1.5)],
        transactions=paid("transaction_id", ("T1",)),
        fraud_alerts=records(
            "alert_type risk_score transaction_id alert_date is_confirmed_fraud loss_amount",
            ("NIGHT", 80, "T1", "2024-11-30", True, 7),
            ("night", 99, "T1", "2024-12-05", False, 100),
            ("NIGHT", 85, "T9", DEC, None, 100),
        ),
    ),
    queries.churn_risk_by_segment: case(
        [
            ("Gold", None, "Active", 2, 1, 1, 0, 2 / 3),
            ("Gold", None, "Low", 1, 0, 0, 0, 1 / 3),
        ],
        customers=records(
            "customer_id customer_segment is_active",
            ("C1", "GOLD", True),
            ("C2", "gold", None),
            ("C3", "GOLD", False),
        ),
        accounts=ACCOUNT_OWNERS,
        transactions=paid(
            "account_id transaction_date", ("A1", DEC), ("A2", "2024-12-02")
        ),
    ),
    queries.cohort_retention: case(
        [(OCT, 0, 2, 1, 0.5), (OCT, 2, 2, 2, 1)],
        customers=records(
            "customer_id registration_date",
            ("C1", "2024-10-20"),
            ("C1", DEC),
            ("C2", OCT),
            ("C3", None),
        ),
        accounts=ACCOUNT_OWNERS,
        transactions=paid(
            "account_id transaction_date",
            ("A1", SEP),
            ("A1", OCT),
            ("A1", DEC),
            ("A2", DEC),
            ("A3", DEC),
        ),
    ),
    queries.credit_exposure_rollup: case(
        [
            ("city", "West", "X", 1, 1, 100, 0, 1),
            ("city", "West", "Y", 2, 1, 150, 50, 1),
            ("region", "West", None, 3, 2, 250, 50, 0.6),
            ("total", None, None, 3, 2, 250, 50, 0.6),
        ],
        customers=records(
            "customer_id region city", ("C1", "west", "x"), ("C2", "west", "y")
        ),
        loan_applications=make_loan_records(
            "application_id customer_id",
            ("L1", "C1"),
            ("L2", "C2"),
            ("L3", "C2"),
            ("L4", "C1"),
        ),
        loan_repayments=records(
            "application_id outstanding_balance days_overdue",
            ("L3", 50, 91),
            ("L4", 0, 0),
        ),
    ),
    queries.customer_net_position: case(
        [("C1", 2, 75, 1, 100, 60, 15), ("C2", 0, 0, 0, 0, 0, 0)],
        customers=records("customer_id", ("C1",), ("C1",), ("C2",)),
        accounts=records(
            "account_id customer_id currency current_balance",
            ("A1", "C1", "usd", 2),
            ("A1", "C1", "UAH", 3),
            ("A2", "C1", "GBP", -5),
        ),
        exchange_rates=USD_RATES,
        loan_applications=make_loan_records("application_id customer_id", ("L1", "C1")),
        loan_repayments=records(
            "application_id outstanding_balance", ("L1", 80), ("L1", 60)
        ),
    ),
    queries.dormant_account_reactivations: case(
        [("A1", DEC, 1, 0, 10, 181)],
        transactions=paid(
            "account_id transaction_date",
            ("A1", "2024-06-03"),
            ("A1", DEC),
            ("A2", "2024-06-04"),
            ("A2", DEC),
        ),
    ),
    queries.flagged_without_alert: case(
        [
            ("T2", "A1", DEC, None, "Completed", 10, 31),
            (None, "A1", DEC, None, "Completed", 10, 31),
        ],
        transactions=paid(
            "transaction_id is_flagged",
            ("T1", True),
            *[("T2", True)] * 2,
            (None, True),
            ("T3", None),
        ),
        fraud_alerts=records("transaction_id", ("T1",), (None,)),
    ),
    queries.fx_revaluation: case(
        [
            ("T1", "A1", NOV, "USD", 10, OCT, 30, 300, 400, 100),
            ("T2", "A1", SEP, "USD", 10, None, None, None, 400, None),
        ],
        exchange_rates=USD_RATES,
        transactions=paid(
            "transaction_id transaction_date currency",
            ("T1", NOV, "usd"),
            ("T2", SEP, "USD"),
            ("T3", NOV, "UAH"),
        ),
    ),
    queries.incremental_drift: case(
        [(OCT, 0, 1, 0, 0, 1), (NOV, 1, 1, 0, 1, 0), (DEC, 1, 1, 1, 0, 0)],
        transactions=paid(
            "transaction_id transaction_date received_date",
            ("kept", NOV, NOV),
            ("late", OCT, DEC),
            ("new", DEC, DEC),
        ),
    ),
    queries.investigation_backlog: case(
        [("Night", OCT, 2, 0, 2), ("Night", NOV, 0, 0, 2), ("Night", DEC, 0, 1, 1)],
        fraud_alerts=records(
            "alert_id alert_type received_date is_confirmed_fraud",
            ("F1", "NIGHT", OCT, None),
            ("F2", "NIGHT", OCT, None),
            ("F1", "NIGHT", DEC, False),
        ),
    ),
    queries.key_audit: case(
        [
            ("raw_transactions", 7, 1, 3, 2, 1, 3, False),
            ("raw_accounts", 3, 0, 3, 0, 0, 1, True),
            *(
                (f"raw_{table_name}", 0, 0, 0, 0, 0, 0, True)
                for table_name in (
                    "customers",
                    "exchange_rates",
                    "fraud_alerts",
                    "loan_applications",
                    "loan_repayments",
                )
            ),
        ],
        accounts=ACCOUNT_OWNERS,
        transactions=paid(
            "transaction_id city received_date",
            *(("T1", "a", received_date) for received_date in (OCT, NOV, DEC)),
            *(("T2", city, DEC) for city in "aA"),
            ("", "a", DEC),
            (None, "a", DEC),
        ),
    ),
    queries.label_spellings: case(
        [("city", "Big_town", 5, 3, " big_town"), ("city", "", 1, 1, " ")],
        transactions=records(
            "city", *[("BIG_TOWN",), (" big_town",)] * 2, ("Big_town",), (" ",), (None,)
        ),
    ),
    queries.late_rows_missed: case(
        [("transactions", NOV, 2, 0, 0, None), ("transactions", DEC, 3, 2, 20, 30)],
        transactions=paid(
            "transaction_date received_date",
            (NOV, NOV),
            (OCT, NOV),
            (NOV, DEC),
            (None, DEC),
            (DEC, DEC),
        ),
    ),
    queries.linked_customers: case(
        [("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3), ("C4", "C4", 1)],
        customers=records(
            "customer_id phone email",
            ("C3", "+999 12", ""),
            ("C2", "00999-12", " A@example.test"),
            ("C1", "-", "a@example.test"),
            ("C4", "-", ""),
        ),
    ),
    queries.loan_approval_rates: case(
        [("Home", 700, 4, 1, 2, 1 / 3, 40, 100, "Age")],
        customers=records("customer_id credit_score", ("C1", "699"), ("C1", "749")),
        loan_applications=make_loan_records(
            "customer_id requested_amount status rejection_reason",
            *[("C1", 10, "APPROVED", None)] * 2,
            ("C1", 10, "REJECTED", "debt"),
            ("C1", 10, "REJECTED", "age"),
            ("C1", 10, "WITHDRAWN", "debt"),
        ),
    ),
    queries.loan_book_movements: case(
        [
            ("Home", OCT, 0, 100, 10, 0, 90, 0, 1),
            ("Home", NOV, 90, 100, 20, 0, 170, 70, 2),
            ("Home", DEC, 170, 0, 100, 70, 0, 0, 0),
        ],
        loan_applications=make_loan_records(
            "application_id disbursement_date",
            ("L1", "2024-10-31"),
            ("L2", SEP),
            ("L2", NOV),
        ),
        loan_repayments=records(
            "application_id payment_date outstanding_balance days_overdue",
            ("L1", SEP, 90, 0),
            ("L1", NOV, 70, 91),
            ("L1", DEC, 75, 0),
            ("L2", None, 0, 0),
            ("L2", DEC, -3, 0),
        ),
        loss_events=records(
            "application_id event_date written_off", ("L1", DEC, 1), ("L2", NOV, 0)
        ),
    ),
    queries.loan_roll_rates: case(
        [
            ("Home", "On Time", "On Time", 1, 0.5),
            ("Home", "On Time", "Moderately Late", 1, 0.5),
        ],
        loan_applications=make_loan_records("application_id", ("L1",), ("L1",)),
        loan_repayments=records(
            "application_id scheduled_date days_overdue",
            *(
                ("L1", due_date, days_overdue)
                for due_date, days_overdue in [
                    (SEP, 0),
                    (OCT, 0),
                    (NOV, None),
                    (DEC, 0),
                    (DEC, 31),
                ]
            ),
        ),
    ),
    queries.loan_type_performance: case(
        [("Home", 3, 1, 1, 250, 70, 0.28, 50 / 300, 0.5)],
        loan_applications=make_loan_records("application_id", ("L1",), ("L2",), ("L3",))
        + make_loan_records("status", ("REJECTED",)),
        loan_repayments=records(
            "application_id principal_paid outstanding_balance days_overdue is_overdue",
            ("L1", 20, 80, 90, False),
            ("L2", 30, 70, 91, True),
        ),
    ),
    queries.loan_vintage_curves: case(
        [(OCT, 0, 2, 0, 0), (OCT, 1, 2, 1, 0.5), (OCT, 2, 2, 1, 0.5)],
        loan_applications=make_loan_records(
            "application_id disbursement_date",
            ("L1", OCT),
            ("L1", DEC),
            ("L2", "2024-10-31"),
        ),
        loan_repayments=records(
            "application_id payment_date days_overdue",
            ("L1", "2024-11-30", 91),
            ("L1", DEC, 120),
            ("L2", NOV, 90),
        ),
    ),
    queries.location_jumps: case(
        [("A1", "T3", f"{DEC} 11:00:00", "B", "T1", "A", 3600)],
        transactions=paid(
            "transaction_id transaction_time city channel",
            ("T1", "10:00:00", "a", "POS"),
            ("T2", "10:30:00", "z", "MOBILE"),
            ("T3", "11:00:00", "b", "ATM"),
            ("T4", "11:01:00", " B", "POS"),
            ("T5", "12:01:01", "c", "POS"),
        ),
    ),
    queries.mart_reconciliation: case(
        [
            (DEC, False, "single", 1, 0, 10, 10),
            (DEC, True, "repeated", 2, 20, 40, 20),
            (DEC, True, "unknown", 1, 10, 0, -10),
        ],
        customers=records("customer_id", ("C1",), ("C2",), ("C2",)),
        accounts=ACCOUNT_OWNERS,
        transactions=paid(
            "account_id status", ("A1", None), ("A2", "COMPLETED"), ("A3", "COMPLETED")
        ),
    ),
    queries.monthly_revenue_calendar: case(
        [
            (OCT, 2, 20, 0, None, None, 0, 1),
            (NOV, 0, 0, 0, -100, None, 0, 2),
            (DEC, 0, 0, 5, None, None, 5, 2),
        ],
        transactions=paid("transaction_date", (OCT,), (OCT,), (None,)),
        loan_repayments=records("payment_date interest_paid", (DEC, 8)),
        fraud_alerts=records(
            "alert_date is_confirmed_fraud loss_amount",
            (DEC, True, 3),
            (DEC, False, 50),
        ),
    ),
    queries.orphan_references: case(
        [
            ("raw_accounts", "customer_id", "C1", 1),
            ("raw_transactions", "account_id", None, 2),
            ("raw_transactions", "currency", "GBP", 1),
        ],
        accounts=ACCOUNT_OWNERS[:1],
        exchange_rates=USD_RATES,
        transactions=paid(
            "account_id currency", ("A1", "gbp"), (None, "usd"), (None, "uah")
        ),
    ),
    queries.rapid_repeat_transactions: case(
        [("A1", "UAH", 10, "2024-11-30 23:58:00", f"{DEC} 00:03:00", 2, 1, 0)],
        transactions=paid(
            "transaction_id transaction_date transaction_time status",
            ("T1", "2024-11-30", "23:58:00", "DECLINED"),
            ("T2", DEC, "00:03:00", "COMPLETED"),
            ("T3", DEC, "00:08:01", "PENDING"),
            ("T3", DEC, "00:08:02", "COMPLETED"),
        ),
    ),
    queries.recurring_payments: case(
        [("A1", "Gym", "UAH", 10, OCT, DEC, 3, 4)],
        transactions=paid(
            "merchant_name transaction_date",
            *(
                ("GYM", transaction_date)
                for transaction_date in ("2024-08-01", OCT, NOV, DEC, DEC, "2024-12-31")
            ),
            *(("club", transaction_date) for transaction_date in (NOV, DEC)),
        ),
    ),
    queries.repayment_ledger_check: case(
        [
            ("R2", "L1", NOV, 75, 80, False, False, True),
            ("R3", "L1", DEC, 65, 65, True, True, False),
        ],
        loan_repayments=[
            {
                "application_id": "L1",
                "principal_paid": 10,
                "interest_paid": 2,
                "is_overdue": False,
            }
            | row
            for row in records(
                "repayment_id payment_date amount_paid outstanding_balance days_overdue",
                *[("R1", OCT, 12, 90, 0)] * 2,
                ("R2", NOV, None, 75, -1),
                ("R3", DEC, 13, 65, 1),
            )
        ],
    ),
    queries.rfm_scores: case(
        [
            ("C1", 31, 2, 20, 2, 4, 2),
            ("C2", 31, 1, 50, 2, 1, 4),
            ("C3", 61, 1, 5, 1, 1, 1),
        ],
        accounts=ACCOUNT_OWNERS,
        transactions=paid(
            "account_id transaction_date amount",
            *[("A1", DEC, -10)] * 2,
            ("A2", DEC, -50),
            ("A3", NOV, -5),
            ("A3", DEC, 5),
        ),
    ),
    queries.spend_cube: case(
        [
            (
                grouping_id,
                None if grouping_id & 8 else DEC,
                None,
                None if grouping_id & 2 else "Food",
                channel,
                count,
                10 * count,
                1,
            )
            for grouping_id in range(16)
            for channel, count in (
                [(None, 3)] if grouping_id & 1 else [("Pos", 2), (None, 1)]
            )
        ],
        accounts=ACCOUNT_OWNERS,
        transactions=paid(
            "merchant_category channel",
            ("FOOD", "POS"),
            ("FOOD", "POS"),
            ("food", None),
        ),
    ),
    queries.top_fraud_exposure: case(
        [
            ("C1", 2, 60, 40, 90, 1, 0.6),
            ("C2", 1, 20, 0, 0, 2, 1),
            ("C3", 1, 20, 20, 5, 2, 1),
        ],
        accounts=ACCOUNT_OWNERS,
        fraud_alerts=records(
            "account_id loss_amount is_confirmed_fraud risk_score",
            ("A1", 40, True, 10),
            ("A1", 20, False, 90),
            ("A2", 20, None, None),
            ("A3", 20, True, 5),
            ("A9", 999, True, 99),
        ),
    ),
    queries.top_spenders_by_segment: case(
        [
            (None, "C1", "Ana Bell", 30, 1, 0.75, "Art"),
            (None, "C2", None, 10, 2, 0.25, None),
        ],
        customers=records(
            "customer_id first_name last_name",
            ("C1", "ana", "BELL"),
            ("C2", "Bo", None),
            ("C3", "", ""),
        ),
        accounts=ACCOUNT_OWNERS,
        transactions=paid(
            "account_id merchant_category",
            ("A1", "FOOD"),
            ("A1", "ART"),
            ("A1", None),
            ("A2", None),
        ),
    ),
    queries.unreadable_values: case(
        [("credit_score", "n/a", 1), ("transaction_time", "24:00:00", 2)],
        customers=records("credit_score", ("n/a",), (" 0712 ",), (None,)),
        transactions=paid(
            "transaction_time", ("24:00:00",), ("24:00:00",), (" 23:59:59",)
        ),
    ),
    alert_history: case(
        [
            (1, OCT, NOV, None, 10, None, None, None),
            (2, NOV, "2024-12-09", None, 30, None, None, None),
            (3, "2024-12-09", None, None, 10, None, None, None),
        ],
        fraud_alerts=records(
            "received_date risk_score",
            (OCT, 10),
            (NOV, 20),
            (NOV, 30),
            (DEC, 30),
            ("2024-12-09", 10),
        ),
    ),
}


@pytest.fixture(scope="module")
def banks(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    return {
        job.__name__: write_bank_dataset(base_dir / job.__name__, **tables)
        for job, (_, tables) in CASES.items()
    }


def plain(value):
    if isinstance(value, date | datetime):
        return str(value)
    return round(float(value), 9) if isinstance(value, Decimal | float) else value


@pytest.mark.parametrize(
    ("job", "bank"), [pytest.param(job, job.__name__, id=job.__name__) for job in CASES]
)
def test_report_returns_expected_rows(job, bank, result):
    actual = [
        [value for column, value in row.items() if column != "event_id"]
        for row in result.to_pylist()
    ]
    expected, _ = CASES[job]
    assert Counter(tuple(map(plain, row)) for row in actual) == Counter(
        tuple(map(plain, row)) for row in expected
    )
