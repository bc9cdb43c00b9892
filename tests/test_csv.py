"""Test CSV export ingestion. The malformed lines and phone numbers are synthetic."""

import gzip
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ledgerhouse.sources.csv_load import FeedStore
from ledgerhouse.sources.csv_records import rejected_lines, to_typed_records
from ledgerhouse.sources.export_files import read_export_folder
from ledgerhouse.sources.schemas import FEED_SCHEMAS, get_load_schema, get_load_schemas
from tests.banks import LINES_SCHEMA, make_edge_case_feeds, format_csv_record, frame
from tests.comparing import to_row_multiset

SCHEMA = {
    "name": "string",
    "day": "date",
    "amount": "decimal(5,2)",
    "count": "int",
    "flag": "boolean",
}


def lines(spark, texts, feed="test"):
    return frame(
        spark,
        LINES_SCHEMA,
        [(line_no, feed, "f", line_no, text) for line_no, text in enumerate(texts, 2)],
    )


def test_rejected_lines_report_first_failed_validation(spark):
    lines_by_reason = {
        None: [
            "a,0001-01-01,-000999.99,-2147483648,tRuE",
            ",,,,",
            '"","","","",""',
            '"a,,1,,"',
            "NULL,2024-02-29,1.5,007,FALSE",
        ],
        "quoting": ['"a,,,,', 'a"b,,,,', '"a"b,,,,', ' "a",,,,', '"a"",,,,"', '"'],
        "field_count": [",,,", ",,,,,", " ", '""', '"""a,,,,"""', "a,bad"],
        "value": [
            *(
                f",{day},,,"
                for day in (
                    "2023-02-29",
                    "0000-01-01",
                    "2024-1-01",
                    "2024-01-01 ",
                    "2024-01-01T00",
                )
            ),
            *(
                f",,{amount},,"
                for amount in ("1000", "1.005", "+1", "1.", ".5", "1e2", " 1", "١")
            ),
            *(f",,,{count}," for count in ("2147483648", "1.0", "-")),
            *(f",,,,{flag}" for flag in ("yes", "1", "true\r")),
        ],
    }
    reasons = {
        text: reason for reason, texts in lines_by_reason.items() for text in texts
    }
    lines_df = lines(spark, ["", *reasons])
    valid_df = to_typed_records(lines_df, "test", SCHEMA, "line_text").selectExpr(
        "line_text", "NULL"
    )
    assert to_row_multiset(valid_df) + to_row_multiset(
        rejected_lines(lines_df, {"test": SCHEMA}), "line_text", "reason"
    ) == Counter(reasons.items())
    assert to_row_multiset(
        rejected_lines(lines(spark, [",,,,"], "Test"), {"test": SCHEMA}), "reason"
    ) == {("feed",): 1}


def test_long_plain_and_quote_wrapped_lines_parse_identically(spark):
    row = (' Firm "Ї", ' * 50_000, date(2024, 2, 29), Decimal("-1.50"), None, True)
    record = format_csv_record(row)
    assert to_row_multiset(
        to_typed_records(
            lines(spark, [record, format_csv_record([record])]), "test", SCHEMA
        )
    ) == {row: 2}


def test_schema_overrides_load_numeric_columns_as_strings(spark):
    customers_df = lines(
        spark, ["C1,,,,,0099912,,,,,,0712,", "C2,,,,,+99912,,,,,,n/a,"], "customers"
    )

    def load_customers(overrides):
        return to_row_multiset(
            to_typed_records(
                customers_df, "customers", get_load_schema("customers", overrides)
            ),
            "phone",
            "credit_score",
        )

    assert load_customers(None) == Counter([("0099912", "0712"), ("+99912", "n/a")])
    assert load_customers({}) == Counter([(99912, 712)])
    with pytest.raises(ValueError, match="fax"):
        get_load_schema("customers", {"fax": "string"})


@pytest.mark.parametrize(
    ("null_text", "fraud_types"), [("", {("NULL",): 1}), ("NULL", {(None,): 2})]
)
def test_null_string_is_preserved_unless_configured_as_null_marker(
    spark, tmp_path, null_text, fraud_types
):
    store = FeedStore(spark, str(tmp_path), get_load_schemas("fraud_alerts"), null_text)
    store.load(
        lines(spark, ["F1,,,,,,,,NULL,0", "F2,,,,,,,,NULL,NULL"], "fraud_alerts")
    )
    assert (
        to_row_multiset(store.tables["fraud_alerts"].read(), "fraud_type")
        == fraud_types
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    texts = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 3001)
    ]
    (tmp_path / "accounts.csv").write_bytes("\r\n".join(texts).encode())
    (tmp_path / "accounts_2.csv.gz").write_bytes(
        gzip.compress("\n".join(texts).encode())
    )
    (tmp_path / "accounts_backup.csv").write_text("not an export")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    actual = to_row_multiset(
        read_export_folder(session, str(tmp_path)), "line_no", "line_text"
    )
    assert actual == dict.fromkeys(enumerate(texts, 1), 2)


def test_all_feeds_round_trip_and_reload_is_idempotent(spark, tmp_path):
    feeds = make_edge_case_feeds()
    export_dir = tmp_path / "exports"
    feeds["customers"] = [
        row for row in feeds["customers"] if "\n" not in (row["credit_score"] or "")
    ]
    for feed, rows in feeds.items():
        records = [
            ",".join(FEED_SCHEMAS[feed]),
            *(
                format_csv_record(row[name] for name in FEED_SCHEMAS[feed])
                for row in rows
            ),
            "cut off",
        ]
        export_lines = (
            records
            if feed == "customers"
            else [format_csv_record([record]) for record in records]
        )
        (export_dir / feed).mkdir(parents=True)
        (export_dir / feed / "export.csv").write_bytes(
            "\r\n".join(export_lines).encode("utf-8-sig")
        )

    store = FeedStore(spark, str(tmp_path / "store"))
    store.load_folder(str(export_dir))
    report_df = store.load_folder(str(export_dir))
    assert to_row_multiset(
        report_df, "feed", "file_count", "loaded_rows", "rejected_lines"
    ) == Counter((feed, 1, len(rows), 1) for feed, rows in feeds.items())
    for feed, rows in feeds.items():
        expected_df = frame(spark, get_load_schema(feed), rows).replace("", None)
        assert to_row_multiset(spark.table(f"raw_{feed}")) == to_row_multiset(
            expected_df
        )


def test_strict_load_skips_all_rows_of_rejected_file(spark, tmp_path):
    valid_line = "X1,2024-01-01,USD,UAH,40"
    (tmp_path / "exchange_rates_1.csv").write_text(
        f"header\n{valid_line}\n{valid_line}\n"
    )
    (tmp_path / "exchange_rates_2.csv").write_text(
        f"header\n{valid_line}\n\n{valid_line}x\n{valid_line},\n"
    )
    store = FeedStore(
        spark, str(tmp_path / "store"), get_load_schemas("exchange_rates")
    )
    report_df = store.load_folder(str(tmp_path), strict=True).drop("feed", "file_name")
    assert to_row_multiset(report_df) == Counter(
        [(2, 0, None, None, True, 2), (3, 2, 4, "value", False, 0)]
    )
    assert (
        store.tables["exchange_rates"].read().count(),
        store.quarantine.read().count(),
    ) == (2, 2)


def test_missing_folder_raises_instead_of_truncating_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FeedStore(spark, str(tmp_path)).load_folder(str(tmp_path / "mistyped"))
