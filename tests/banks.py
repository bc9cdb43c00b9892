"""Small bank datasets for tests. All names, phone numbers, addresses and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.columns import ColumnTypes, to_ddl
from ledgerhouse.sources.raw import RawTables
from ledgerhouse.sources.schemas import FEED_SCHEMAS, LOSS_EVENTS_SCHEMA, get_raw_schema

LINES_SCHEMA = {
    "line_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(schema: ColumnTypes, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null, except ``received_date``, which has a default.

    Dates may be ISO strings, and decimals may be strings or numbers.
    """
    rows = list(rows)
    columns = {}
    for name, dtype in schema.items():
        values = [
            row.get(name, "2024-01-01" if name == "received_date" else None)
            for row in rows
        ]
        if dtype.startswith("decimal"):
            arrow_type = pa.decimal128(
                *map(int, dtype[len("decimal(") : -1].split(","))
            )
            columns[name] = pa.array(
                [None if value is None else Decimal(str(value)) for value in values],
                arrow_type,
            )
        elif dtype == "date":
            columns[name] = pa.array(
                [value and date.fromisoformat(str(value)) for value in values],
                pa.date32(),
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def frame(
    spark: SparkSession, schema: ColumnTypes, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), to_ddl(schema))


def make_raw_tables(spark: SparkSession, **feeds: Iterable[Mapping]) -> RawTables:
    """Build raw tables from the given rows. Unspecified feeds are empty."""
    return RawTables(
        lambda feed: frame(spark, get_raw_schema(feed), feeds.get(feed, []))
    )


def write_bank_dataset(
    folder: Path,
    csv_lines: Iterable[Mapping] = (),
    loss_events: Iterable[Mapping] = (),
    **feeds: Iterable[Mapping],
) -> str:
    """Write the given rows as Parquet tables and return the directory path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in FEED_SCHEMAS:
        pq.write_table(
            make_arrow_table(get_raw_schema(feed), feeds.get(feed, [])),
            folder / f"raw_{feed}.parquet",
        )
    pq.write_table(
        make_arrow_table(LINES_SCHEMA, csv_lines), folder / "csv_lines.parquet"
    )
    pq.write_table(
        make_arrow_table(LOSS_EVENTS_SCHEMA, loss_events),
        folder / "loan_loss_events.parquet",
    )
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    feeds = make_edge_case_feeds(seed)
    dates = [None, "2020-01-01", "2024-10-31", "2024-12-31", "2025-01-01"]
    amounts = [5, 5, 0, None, 5, -1]
    event_rows = [(f"L{n % 21}", dates[n % 5], amounts[n % 6]) for n in range(30)]
    loss_events = records("application_id event_date written_off", *event_rows)
    return write_bank_dataset(
        folder, _make_export_lines(feeds, random.Random(seed)), loss_events, **feeds
    )


def make_edge_case_feeds(seed: int = 0) -> dict[str, list[dict]]:
    """Sample rows from a few edge-case values, so nulls, ties, duplicates, hot keys and boundary values co-occur."""
    rng = random.Random(seed)

    def make_ids(prefix: str, count: int, hot_key_copies: int = 0) -> list[str]:
        return [
            "",
            *(f"{prefix}{n}" for n in range(count)),
            *[f"{prefix}0"] * hot_key_copies,
        ]

    def sample_rows(count: int, **choices: list) -> list[dict]:
        sampled = [
            {
                name: None if rng.random() < 0.07 else rng.choice(values)
                for name, values in choices.items()
            }
            for _ in range(count)
        ]
        duplicates = rng.choices(sampled, k=count // 8) + [sampled[0]] * (count // 6)
        return [
            {**row, "received_date": rng.choice(received_dates)}
            for row in sampled + duplicates
        ]

    dates = [
        date(2025, 1, 1) - timedelta(days=days_ago)
        for days_ago in (
            -3,
            0,
            1,
            2,
            30,
            31,
            32,
            33,
            39,
            40,
            62,
            90,
            91,
            120,
            180,
            181,
            400,
        )
    ]
    received_dates = [
        date(2024, 9, 1),
        date(2024, 11, 30),
        date(2024, 12, 1),
        date(2024, 12, 8),
        date(2024, 12, 20),
    ]
    amounts = [
        "0",
        "0.01",
        "-0.05",
        "1",
        "12.5",
        "200",
        "1000",
        "1000.01",
        "-300",
        "987654321.99",
    ]
    names = [
        "",
        " ",
        "anna-MARIA  o'hara",
        " ЛЕСЯ ",
        "élan\tvital",
        "BIG_SHOP",
        "big_shop\u00a0",
        'Firm "A", Ltd',
        "NULL",
    ]
    currencies = ["UAH", "UAH", "uah", "USD", "usd", "EUR", "GBP", " UAH", ""]
    times = [
        "00:00:00",
        "23:59:59",
        "10:00:00",
        " 10:05:00 ",
        "10:10:01",
        "10:30:00",
        "11:00:00",
        "11:00:01",
        "24:00:00",
        "9:00:00",
    ]
    flags = [True, False]

    feeds = {
        "customers": sample_rows(
            24,
            customer_id=make_ids("C", 20),
            first_name=names,
            last_name=names,
            date_of_birth=[date(1990, 12, 31), date(2030, 1, 1), date(1, 1, 1)],
            gender=["f", " M"],
            phone=["-", "", "+999 1", "009991", *(f"+999-{n}" for n in range(2, 25))],
            email=[
                "",
                " A@example.test",
                *(f"{n}@example.test" for n in "abcdefghijklmnopqrstuvwxyz"),
            ],
            city=names[:4],
            region=names[:3],
            registration_date=dates,
            customer_segment=["GOLD", " gold", "classic", ""],
            credit_score=[
                "712",
                " 0712 ",
                "712.5",
                "-712.5",
                "+649.49999",
                "n/a",
                "7e2",
                "712.",
                "1234567890",
                "712\n",
                "",
            ],
            is_active=flags,
        ),
        "accounts": sample_rows(
            24,
            account_id=make_ids("A", 16),
            customer_id=make_ids("C", 22),
            account_type=["CURRENT", "current", "CURRENT ", "SAVINGS"],
            currency=currencies,
            opened_date=dates,
            status=["ACTIVE", "frozen"],
            credit_limit=amounts,
            current_balance=amounts,
            overdraft_limit=amounts,
        ),
        "transactions": sample_rows(
            900,
            transaction_id=make_ids("T", 500),
            account_id=make_ids("A", 18, hot_key_copies=14),
            transaction_date=dates,
            transaction_time=times,
            amount=[*amounts, *["-12.5"] * 12, "-1000", "-1000.01", "-987654321.99"],
            currency=[*currencies, *["UAH"] * 9],
            transaction_type=["PURCHASE", "refund", "WITHDRAWAL"],
            merchant_category=["FOOD", "food ", "TRIPS", ""],
            merchant_name=[*names, *["Corner Shop"] * 9],
            city=names[:4],
            country=["ua", "PL "],
            channel=["POS", "atm", "MOBILE", ""],
            status=["COMPLETED", "COMPLETED", " completed", "DECLINED", "COMPLETED\t"],
            is_flagged=flags,
        ),
        "exchange_rates": sample_rows(
            40,
            rate_id=make_ids("X", 4),
            rate_date=dates[4:-2:3],
            currency_from=currencies[2:6],
            currency_to=["UAH", "uah", "USD"],
            rate=["0", "0.000001", "41.123457", "38.5"],
        ),
        "fraud_alerts": sample_rows(
            120,
            alert_id=make_ids("F", 8),
            transaction_id=make_ids("T", 30, hot_key_copies=10),
            account_id=make_ids("A", 18, hot_key_copies=9),
            alert_date=dates,
            alert_type=["OFF_HOURS", "customer report", ""],
            risk_score=["-1", "19.99", "20", "49.99", "50", "79.99", "80"],
            investigation_status=["UPHELD", "in progress"],
            is_confirmed_fraud=flags,
            fraud_type=["NULL", "CLONED_CARD"],
            loss_amount=amounts,
        ),
        "loan_applications": sample_rows(
            30,
            application_id=make_ids("L", 20),
            customer_id=make_ids("C", 22),
            application_date=dates,
            loan_type=["HOME", "small firm", ""],
            requested_amount=amounts,
            approved_amount=[*amounts, "2000", "40"],
            interest_rate=["0", "12", "-1", "999.99"],
            term_months=[0, 1, 2, 12, 600, 601],
            status=["APPROVED", "APPROVED", " approved", "REJECTED", "UNDER REVIEW"],
            rejection_reason=["", "DEBT_LOAD", "score too low"],
            disbursement_date=[*dates, *[date(2023, 1, 31)] * 9],
        ),
        "loan_repayments": sample_rows(
            150,
            repayment_id=make_ids("R", 90),
            application_id=make_ids("L", 22, hot_key_copies=11),
            payment_date=[*dates, date(2023, 3, 5)],
            scheduled_date=dates,
            amount_paid=amounts,
            principal_paid=amounts,
            interest_paid=amounts,
            outstanding_balance=[*amounts[1:2], *amounts[3:8] * 6, *amounts[8:]],
            is_overdue=flags,
            days_overdue=[-1, 0, 0, 0, 1, 30, 31, 90, 91],
        ),
    }
    # No row is received before its event date, so a refresh sees rows both before and after its latest date.
    for feed, date_column in (
        ("transactions", "transaction_date"),
        ("fraud_alerts", "alert_date"),
        ("loan_repayments", "payment_date"),
    ):
        for row in feeds[feed]:
            row["received_date"] = max(
                row["received_date"], row[date_column] or date.min
            )
    return feeds


def format_csv_record(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _make_export_lines(
    feeds: Mapping[str, list[dict]], rng: random.Random
) -> list[dict]:
    """Generate the lines of three CSV files per feed: plain, quote-wrapped and deliberately malformed."""
    corruptions = [
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line + ",",
        lambda line: line.replace("2024-12-", "2024-13-"),
        lambda line: line.replace("True", "yes"),
        lambda line: line.replace("12.5", "12.505"),
        lambda line: line.replace(",", ',"', 1),
        lambda line: "",
        lambda line: line,
    ]
    files = {
        ("unknown", "notes.csv"): ["header", "a,b"],
        ("accounts", "header only.csv"): ["header"],
    }
    for feed, rows in feeds.items():
        csv_records = [
            format_csv_record(row[name] for name in FEED_SCHEMAS[feed]).replace(
                "\n", "\r"
            )
            for row in rows[:150]
        ]
        header = "\ufeff" + ",".join(FEED_SCHEMAS[feed])
        files[feed, "plain.csv"] = [header, *csv_records[0::3]]
        files[feed, "wrapped.csv"] = [
            header,
            *(format_csv_record([record]) for record in csv_records[1::3]),
        ]
        files[feed, "damaged.csv"] = [
            header,
            header,
            *(rng.choice(corruptions)(record) for record in csv_records[2::3]),
        ]
    lines = [
        (feed, name, line_no, text)
        for (feed, name), texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    rng.shuffle(lines)
    return [
        dict(zip(LINES_SCHEMA, (line_id, *line), strict=True))
        for line_id, line in enumerate(lines)
    ]
