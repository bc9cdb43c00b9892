"""Transform raw tables into staging tables. Cleaning never drops, merges or repairs rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerhouse.functions import dates, rules, text
from ledgerhouse.functions.columns import conform_to_schema, derive, summarize
from ledgerhouse.sources.schemas import get_load_schema

# Free-text columns to standardize to title case, by feed.
LABEL_COLUMNS = {
    "customers": (
        "first_name",
        "last_name",
        "gender",
        "city",
        "region",
        "customer_segment",
    ),
    "accounts": ("account_type", "currency", "status"),
    "transactions": (
        "transaction_type",
        "merchant_category",
        "merchant_name",
        "city",
        "channel",
        "status",
    ),
    "fraud_alerts": ("alert_type", "investigation_status", "fraud_type"),
    "loan_applications": ("loan_type", "status", "rejection_reason"),
}


def standardize_text_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given text columns to title case."""
    return derive(df, **{name: text.title_case(name) for name in columns})


def with_age_and_tenure(customers: DataFrame, as_of: date) -> DataFrame:
    """Add age and days since registration. Age is the difference in calendar years, ignoring month and day."""
    return derive(
        customers,
        age_years=f"bigint({as_of.year} - year(date_of_birth))",
        days_since_registration=dates.days_between("registration_date", as_of),
    )


def with_available_balance(raw_accounts: DataFrame) -> DataFrame:
    """Add the available balance, including the overdraft only when the raw account type is exactly CURRENT."""
    return derive(
        raw_accounts,
        available_balance="current_balance + if(account_type = 'CURRENT', overdraft_limit, 0)",
    )


def with_timestamp(transactions: DataFrame) -> DataFrame:
    """Set unparseable times to null and combine valid times with the transaction date."""
    parsed_df = derive(
        transactions, transaction_time=dates.clock_time("transaction_time")
    )
    return derive(
        parsed_df,
        transaction_timestamp=dates.combine_date_time(
            "transaction_date", "transaction_time"
        ),
    )


def with_direction(transactions: DataFrame) -> DataFrame:
    """Derive the absolute amount and transaction direction from the signed amount."""
    return derive(
        transactions,
        amount_abs="abs(amount)",
        transaction_direction=rules.transaction_direction("amount"),
    )


def with_review_flags(transactions: DataFrame) -> DataFrame:
    """Flag weekend and high-value transactions. Neither flag is ever null."""
    return derive(
        transactions,
        is_weekend=dates.is_weekend("transaction_date"),
        is_high_value=rules.is_high_value("amount"),
    )


def clean_customers(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Standardize text columns, lowercase the email, parse the credit score, and add age and tenure."""
    typed_df = derive(
        _standardize_feed(raw_df, "customers"),
        email="lower(email)",
        credit_score=text.whole_number("credit_score"),
    )
    return with_age_and_tenure(typed_df, as_of)


def clean_accounts(raw_df: DataFrame) -> DataFrame:
    """Standardize text columns and add the available balance. The currency is also title-cased, e.g. ``Uah``."""
    accounts = with_available_balance(
        conform_to_schema(raw_df, get_load_schema("accounts"))
    )
    return standardize_text_columns(
        accounts, *LABEL_COLUMNS["accounts"]
    ).withColumnRenamed("status", "account_status")


def clean_transactions(raw_df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Standardize text, uppercase codes and add derived columns. Extra columns not in ``keep`` are dropped."""
    standardized_df = _standardize_feed(raw_df, "transactions", keep)
    uppercased_df = derive(
        standardized_df, currency="upper(currency)", country="upper(country)"
    )
    return (
        uppercased_df.transform(with_timestamp)
        .transform(with_direction)
        .transform(with_review_flags)
    )


def clean_exchange_rates(raw_df: DataFrame) -> DataFrame:
    """Uppercase the currency codes. Whitespace is not trimmed, so padded codes remain distinct values."""
    rates = conform_to_schema(raw_df, get_load_schema("exchange_rates"))
    return derive(
        rates, currency_from="upper(currency_from)", currency_to="upper(currency_to)"
    )


def clean_fraud_alerts(raw_df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Standardize text, treating the string NULL as a regular value. Extra columns not in ``keep`` are dropped."""
    return _standardize_feed(raw_df, "fraud_alerts", keep)


def clean_loan_applications(raw_df: DataFrame) -> DataFrame:
    """Standardize the loan type, status and rejection reason."""
    return _standardize_feed(raw_df, "loan_applications")


def clean_loan_repayments(raw_df: DataFrame) -> DataFrame:
    """Select the source columns and cast them to their declared types."""
    return conform_to_schema(raw_df, get_load_schema("loan_repayments"))


def unreadable_credit_scores(raw_customers: DataFrame) -> DataFrame:
    """Return the row count for each unparseable credit score that cleaning sets to null."""
    return _count_unparseable_values(
        raw_customers, "credit_score", text.whole_number("credit_score")
    )


def unreadable_times(raw_transactions: DataFrame) -> DataFrame:
    """Return the row count for each unparseable transaction time that cleaning sets to null."""
    return _count_unparseable_values(
        raw_transactions, "transaction_time", dates.clock_time("transaction_time")
    )


def _standardize_feed(
    raw_df: DataFrame, feed: str, keep: Collection[str] = ()
) -> DataFrame:
    """Conform a feed to its load schema and standardize its text, retaining any ``keep`` columns present."""
    schema = {
        **get_load_schema(feed),
        **{name: sql_type for name, sql_type in raw_df.dtypes if name in keep},
    }
    return standardize_text_columns(
        conform_to_schema(raw_df, schema), *LABEL_COLUMNS[feed]
    )


def _count_unparseable_values(
    raw_df: DataFrame, column: str, parsed_col: Column
) -> DataFrame:
    unparseable_df = raw_df.where(col(column).isNotNull() & parsed_col.isNull())
    values_df = unparseable_df.selectExpr(
        f"'{column}' AS column_name", f"{column} AS raw_value"
    )
    return summarize(values_df, values_df.columns, row_count="count(*)")
