"""Test boundary values, null handling and rounding in the column functions."""

from datetime import date, datetime
from hashlib import md5

import pytest

from ledgerhouse.functions import dates, money, rules, text
from tests.banks import frame
from tests.comparing import to_row_multiset


def evaluate_expression(spark, expression, sql_type, values):
    df = frame(spark, {"x": sql_type}, [(value,) for value in values])
    return dict(
        zip(values, (row[0] for row in df.select(expression).collect()), strict=True)
    )


@pytest.mark.parametrize(
    ("function", "sql_type", "expected"),
    [
        (
            text.title_case,
            "string",
            {
                None: None,
                "  ": "",
                " BIG_SHOP ": "Big_shop",
                "anna-MARIA  o'hara": "Anna-maria  O'hara",
                "éLAN\tVITAL\u00a0": "Élan\tvital\u00a0",
                "НОВА пошта": "Нова Пошта",
            },
        ),
        (
            text.whole_number,
            "string",
            {
                " 0712 ": 712,
                "712.5": 713,
                "-712.5": -713,
                "+7." + "4" + "9" * 60: 7,
                "999999999.5": 10**9,
            }
            | dict.fromkeys(
                [
                    None,
                    "",
                    "n/a",
                    "712.",
                    ".5",
                    "7e2",
                    "1234567890",
                    "712\n",
                    "٧١٢",
                    "7.5x",
                ]
            ),
        ),
        (
            dates.clock_time,
            "string",
            {" 00:00:00 ": "00:00:00", "23:59:59": "23:59:59"}
            | dict.fromkeys(
                [None, "", "24:00:00", "12:60:00", "9:00:00", "noon", "10:00:00\n"]
            ),
        ),
        (
            dates.is_weekend,
            "date",
            {
                "2024-12-27": False,
                "2024-12-28": True,
                "2024-12-29": True,
                "2024-12-30": False,
                None: False,
            },
        ),
        (
            rules.transaction_direction,
            money.MONEY,
            {"-0.01": "debit", "0": "zero", "0.01": "credit", None: "zero"},
        ),
        (
            rules.is_high_value,
            money.MONEY,
            {
                "-1000.01": True,
                "-1000": False,
                "1000": False,
                "1000.01": True,
                None: False,
            },
        ),
        (
            rules.risk_level,
            "decimal(5,2)",
            {
                "19.99": "Minimal",
                "20": "Low",
                "49.99": "Low",
                "50": "Medium",
                "79.99": "Medium",
                "80": "High",
                None: "Minimal",
            },
        ),
        (
            rules.overdue_bucket,
            "int",
            {0: "On Time"}
            | dict.fromkeys([-1, 1, 30], "Slightly Late")
            | dict.fromkeys([31, 90], "Moderately Late")
            | dict.fromkeys([91, None], "Severely Late"),
        ),
        (
            rules.churn_risk,
            "int",
            {
                30: "Active",
                31: "Low",
                90: "Low",
                91: "Medium",
                180: "Medium",
                181: "High",
                None: "Active",
            },
        ),
        (
            rules.loan_health,
            "int",
            {30: "Performing", 31: "Watchlist", 90: "Watchlist", 91: "Non-Performing"},
        ),
    ],
)
def test_boundaries(spark, function, sql_type, expected):
    assert (
        evaluate_expression(spark, function("x"), sql_type, list(expected)) == expected
    )


def test_npl_status_exempts_only_non_null_unapproved_statuses(spark):
    expected = {
        "Approved": "Non-Performing",
        None: "Non-Performing",
        "Rejected": "Not Applicable",
    }
    assert (
        evaluate_expression(
            spark, rules.npl_status("x", "91"), "string", list(expected)
        )
        == expected
    )


def test_surrogate_key_uses_null_placeholder(spark):
    df = frame(
        spark, {"a": "string", "b": "string"}, [("F1", "T1"), (None, "T1"), ("Ї", None)]
    )
    keys = [row[0] for row in df.select(text.surrogate_key("a", "b")).collect()]
    assert keys == [
        md5(hash_input.encode()).hexdigest()
        for hash_input in ("F1||T1", "NULL||T1", "Ї||NULL")
    ]


def test_fingerprint_distinguishes_null_positions(spark):
    df = frame(
        spark,
        {"a": "string", "b": "string"},
        [("x", None), (None, "x"), ("x", ""), (None, None)],
    )
    assert df.select(text.fingerprint(["a", "b"])).distinct().count() == 4


def test_percentage_rounds_exact_halves_away_from_zero(spark):
    expected = {
        ("2.01", "200"): 1.01,
        ("-2.01", "200"): -1.01,
        ("2.01", "-200"): -1.01,
        ("10049999999999.99", "1000000000000000"): 1.0,
        ("9999999999999999.99", "0.01"): 1e20,
        ("0", "5"): 0.0,
        ("1", "0"): None,
        ("1", None): None,
    }
    df = frame(spark, {"part": money.MONEY, "whole": money.MONEY}, expected)
    assert [
        row[0] for row in df.select(money.percentage("part", "whole", 2)).collect()
    ] == list(expected.values())


def test_timestamps_ignore_session_timezone_dst(spark):
    dst_gap_df = frame(
        spark, {"day": "date", "time": "string"}, [(date(2024, 9, 8), "00:30:00")]
    )
    timestamp_df = dst_gap_df.select(
        dates.combine_date_time("day", "time").alias("moment")
    )
    assert to_row_multiset(
        timestamp_df.select("moment", dates.epoch_seconds("moment"))
    ) == {(datetime(2024, 9, 8, 0, 30), 1725755400): 1}
