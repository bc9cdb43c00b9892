"""Data quality checks for input constraints that the warehouse assumes but does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when

from ledgerhouse.functions.columns import (
    derive,
    alias_columns,
    summarize,
    union_all,
    fill_nulls_with_zero,
)
from ledgerhouse.functions.dates import month_start
from ledgerhouse.functions.money import money_total
from ledgerhouse.functions.text import fingerprint, title_case
from ledgerhouse.operators.partitioning import repartition_by_row_count
from ledgerhouse.operators.slicing import plan_slices
from ledgerhouse.operators.statistics import weighted_mode
from ledgerhouse.operators.windows import with_previous_row
from ledgerhouse.plans.cleaning import clean_exchange_rates
from ledgerhouse.plans.currency import TO_BASE_CURRENCY_FILTER
from ledgerhouse.plans.transaction_fact import ROW_COLUMNS, WINDOW_COLUMNS
from ledgerhouse.settings import BASE_CURRENCY
from ledgerhouse.sources.raw import RawTables
from ledgerhouse.sources.schemas import FEED_SCHEMAS, RECEIVED_DATE, id_column

# Parent feeds of each feed. Each foreign key has the same name as the parent's id column.
REFERENCED_FEEDS = {
    "accounts": ["customers"],
    "transactions": ["accounts"],
    "fraud_alerts": ["accounts", "transactions"],
    "loan_applications": ["customers"],
    "loan_repayments": ["loan_applications"],
}

# Business date and amount columns of each feed that arrives in daily batches.
DATE_AND_AMOUNT_COLUMNS = {
    "transactions": ("transaction_date", "amount"),
    "fraud_alerts": ("alert_date", "loss_amount"),
    "loan_repayments": ("payment_date", "amount_paid"),
}


def key_audit(raw: RawTables) -> DataFrame:
    """Count null, duplicate and conflicting keys per raw table. Exact duplicates are not conflicts."""

    def audit_feed(feed: str) -> DataFrame:
        versions = raw[feed].select(
            *alias_columns(key=id_column(feed), version=fingerprint(FEED_SCHEMAS[feed]))
        )
        return summarize(
            summarize(
                versions,
                ["key"],
                copies="count(*)",
                conflicts="min(version) != max(version)",
            ),
            [],
            table_name=f"'raw_{feed}'",
            row_count="sum(copies)",
            null_key_rows="sum(copies) FILTER (WHERE key IS NULL)",
            distinct_keys="count(key)",
            repeated_keys="count(key) FILTER (WHERE copies > 1)",
            conflicting_keys="count(key) FILTER (WHERE conflicts)",
            max_rows_per_key="max(copies) FILTER (WHERE key IS NOT NULL)",
        )

    audits = fill_nulls_with_zero(
        union_all(map(audit_feed, FEED_SCHEMAS)),
        "row_count",
        "null_key_rows",
        "max_rows_per_key",
    )
    return derive(audits, passed="null_key_rows = 0 AND repeated_keys = 0")


def orphan_references(raw: RawTables) -> DataFrame:
    """Return orphaned foreign keys and currencies without an exchange rate, with their row counts."""

    def unpivot_keys(df: DataFrame, feed: str, *columns: str) -> DataFrame:
        unpivoted = df.select(*columns).unpivot(
            [], list(columns), "column_name", "missing_value"
        )
        return unpivoted.selectExpr(f"'raw_{feed}' AS table_name", "*")

    foreign_currencies = (
        raw["transactions"]
        .selectExpr("upper(currency) AS currency")
        .where(f"NOT currency <=> '{BASE_CURRENCY}'")
    )
    rates = (
        clean_exchange_rates(raw["exchange_rates"])
        .where(TO_BASE_CURRENCY_FILTER)
        .withColumnRenamed("currency_from", "currency")
    )
    parents = sorted(
        {parent for referenced in REFERENCED_FEEDS.values() for parent in referenced}
    )

    foreign_keys = [
        unpivot_keys(raw[feed], feed, *map(id_column, referenced))
        for feed, referenced in REFERENCED_FEEDS.items()
    ]
    parent_keys = [
        unpivot_keys(raw[parent], parent, id_column(parent)) for parent in parents
    ]
    join_keys = ["column_name", "missing_value"]
    all_foreign_keys = union_all(
        [*foreign_keys, unpivot_keys(foreign_currencies, "transactions", "currency")]
    )
    all_parent_keys = (
        union_all([*parent_keys, unpivot_keys(rates, "exchange_rates", "currency")])
        .select(*join_keys)
        .distinct()
    )
    reference_counts = summarize(
        all_foreign_keys, ["table_name", *join_keys], row_count="count(*)"
    )
    return reference_counts.join(all_parent_keys, join_keys, "left_anti").select(
        *reference_counts.columns
    )


def label_spellings(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise the raw spellings that map to each label. Each distinct spelling is standardised only once."""
    unpivoted = raw.unpivot([], list(columns), "column_name", "spelling").dropna()
    spellings = summarize(unpivoted, ["column_name", "spelling"], uses="count(*)")
    return summarize(
        derive(spellings, label=title_case("spelling")),
        ["column_name", "label"],
        row_count="sum(uses)",
        spelling_count="count(*)",
        commonest_spelling=weighted_mode("spelling", "uses"),
    )


def late_rows_missed(raw: RawTables) -> DataFrame:
    """Total the late-arriving rows and amounts that a daily high-watermark load would skip, per feed and month.

    Each batch's watermark is computed from daily aggregates, so the date range bounds the window size.
    """
    arrivals = union_all(
        raw[feed].selectExpr(
            f"'{feed}' AS feed",
            RECEIVED_DATE,
            f"{date_column} AS business_date",
            f"abs({amount_column}) AS amount",
        )
        for feed, (date_column, amount_column) in DATE_AND_AMOUNT_COLUMNS.items()
    )
    daily = summarize(
        arrivals,
        ["feed", RECEIVED_DATE, "business_date"],
        arrived="count(*)",
        amount="sum(amount)",
    )
    prior_batches_window = (
        Window.partitionBy("feed")
        .orderBy(unix_date(RECEIVED_DATE))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_watermark = derive(
        daily,
        mark=F.max("business_date").over(prior_batches_window),
        received_month=month_start(RECEIVED_DATE),
    )
    return summarize(
        derive(with_watermark, missed="coalesce(business_date, mark) <= mark"),
        ["feed", "received_month"],
        received_rows="sum(arrived)",
        missed_rows="sum(if(missed, arrived, 0))",
        missed_amount=money_total("sum(amount) FILTER (WHERE missed)"),
        max_days_late=f"bigint(max(datediff({RECEIVED_DATE}, business_date)) FILTER (WHERE missed))",
    )


def incremental_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count equal, stale and missing rows per month in the stored transaction fact against a full rebuild.

    Rows are matched one to one. Only fingerprints are shuffled, not whole rows, and one shuffle serves both
    exact and content-only matching. Skewed transaction keys are salted and their partial aggregates merged.
    """
    key_columns = ["transaction_id", "account_id"]
    row_count = stored.count()
    slice_plan = plan_slices(stored, key_columns, ["txn_recency_rank"], row_count)
    salt = when(
        slice_plan.is_cut if slice_plan.cuts else lit(False),
        fingerprint(WINDOW_COLUMNS),
    )

    def fingerprint_rows(fact: DataFrame, is_stored: bool) -> DataFrame:
        derived_columns = alias_columns(
            month=month_start("transaction_date"),
            content=fingerprint(ROW_COLUMNS),
            salt=salt,
        )
        return fact.select(
            *key_columns,
            *WINDOW_COLUMNS,
            *derived_columns,
            lit(is_stored).alias("is_stored"),
        )

    match_keys = ["month", *key_columns, "content", "salt"]
    combined = fingerprint_rows(stored, True).unionByName(
        fingerprint_rows(rebuilt, False)
    )
    exact_counts = summarize(
        repartition_by_row_count(combined, ["content", "salt"], 2 * row_count),
        [*match_keys, *WINDOW_COLUMNS],
        kept="count_if(is_stored)",
        due="count_if(NOT is_stored)",
    )
    count_aggs = {"kept": "sum(kept)", "due": "sum(due)"}
    content_counts = summarize(
        exact_counts, match_keys, equal="sum(least(kept, due))", **count_aggs
    )
    with_merge_key = derive(
        content_counts,
        salted_row=when(col("salt").isNotNull(), struct(*key_columns, "content")),
    )
    subtotals = summarize(
        with_merge_key,
        ["month", "salted_row"],
        equal="sum(equal)",
        pairs="sum(least(kept, due))",
        **count_aggs,
    )
    return summarize(
        derive(subtotals, pairs="if(salted_row IS NULL, pairs, least(kept, due))"),
        ["month"],
        stored_rows="sum(kept)",
        full_rows="sum(due)",
        equal_rows="sum(equal)",
        stale_rows="sum(pairs - equal)",
        missing_rows="sum(due - pairs)",
    )


def repayment_ledger_check(repayments: DataFrame) -> DataFrame:
    """Return payments with an inconsistent principal/interest split, overdue flag or running balance."""
    leading_columns = ["payment_date", "repayment_id"]
    sort_columns = [
        *leading_columns,
        *(name for name in repayments.columns if name not in leading_columns),
    ]
    with_previous = with_previous_row(
        repayments,
        plan_slices(repayments, ["application_id"], leading_columns),
        sort_columns,
    )
    # Sorting makes duplicates adjacent, so deduplication needs no extra shuffle.
    deduplicated = with_previous.where(
        f"NOT previous <=> struct({', '.join(sort_columns)})"
    )
    expected_balance = "if(application_id IS NULL, NULL, previous.outstanding_balance - principal_paid)"
    checked = derive(deduplicated, expected_balance=expected_balance).selectExpr(
        "repayment_id",
        "application_id",
        "payment_date",
        "outstanding_balance",
        "expected_balance",
        "(amount_paid != principal_paid + interest_paid) IS TRUE AS bad_split",
        "(is_overdue != (days_overdue > 0)) IS TRUE AS bad_flag",
        "(outstanding_balance != expected_balance) IS TRUE AS bad_balance",
    )
    return checked.where("bad_split OR bad_flag OR bad_balance")
