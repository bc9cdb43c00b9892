"""Graph reports on links between customers, accounts and merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.functions.rules import COMPLETED, DEBIT
from ledgerhouse.operators.graph import bipartite_page_rank, connected_components
from ledgerhouse.operators.joins import DeferredJoin, with_group_minimum
from ledgerhouse.operators.slicing import lookup_join


def linked_customers(raw_customers: DataFrame) -> DataFrame:
    """Group customers into connected components by shared phone numbers and emails.

    Customers sharing a contact are linked to their minimum id rather than pairwise, so a widely
    shared contact, such as a service desk's phone number, adds only one edge per customer.
    """
    customers = raw_customers.dropna(subset="customer_id")
    phone = "'tel:' || nullif(trim(LEADING '0' FROM regexp_replace(phone, '[^0-9]', '')), '')"
    email = "'mailto:' || nullif(trim(lower(email)), '')"
    contacts = customers.selectExpr(
        "customer_id AS a", f"explode(array({phone}, {email})) AS contact"
    ).dropna()
    components = connected_components(
        with_group_minimum(contacts, "contact", "a", "b")
    ).toDF("customer_id", "group_id")

    member_counts = summarize(components, ["group_id"], others="count(*)")
    all_customers = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    with_group_id = derive(all_customers, group_id="coalesce(group_id, customer_id)")
    with_counts = lookup_join(
        DeferredJoin(with_group_id, member_counts, "group_id"), "customer_id"
    )
    return with_counts.selectExpr(
        "customer_id", "group_id", "1 + coalesce(others, 0) AS group_size"
    )


def fraud_risk_propagation(
    transactions: DataFrame,
    alerts: DataFrame,
    iterations: int = 10,
    restart_probability: float = 0.15,
) -> DataFrame:
    """Run personalised PageRank on the account-merchant graph, seeded by accounts with confirmed fraud."""
    purchases = transactions.where(
        f"{COMPLETED} AND {DEBIT} AND merchant_name != '' AND account_id IS NOT NULL"
    )
    edges = purchases.selectExpr(
        "account_id AS account", "merchant_name AS merchant"
    ).distinct()
    seed_accounts = alerts.where("is_confirmed_fraud").selectExpr(
        "account_id AS account"
    )
    return bipartite_page_rank(edges, seed_accounts, iterations, restart_probability)
