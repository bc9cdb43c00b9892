"""Account and loan dimensions enriched with customer attributes.

The two dimension tables are joined to each other first, so a fact is shuffled once, not twice.
They are not deduplicated: a duplicate account, loan or customer fans out the rows that reference it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.text import full_name


def with_customer_name(customers: DataFrame) -> DataFrame:
    """Add the customer display name used in facts and marts."""
    return customers.withColumn("customer_name", full_name("first_name", "last_name"))


def join_account_owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each account to its owner's name, segment, region and credit score."""
    owners = with_customer_name(customers).selectExpr(
        "customer_id",
        "customer_name",
        "customer_segment",
        "region AS customer_region",
        "credit_score",
    )
    return accounts.select("account_id", "customer_id").join(
        owners, "customer_id", "left"
    )


def join_loan_borrowers(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each application to the applicant's attributes, regardless of ``loan_status``."""
    borrowers = with_customer_name(customers).select(
        "customer_id",
        "customer_name",
        "customer_segment",
        "credit_score",
        "city",
        "region",
    )
    return applications.withColumnRenamed("status", "loan_status").join(
        borrowers, "customer_id", "left"
    )
