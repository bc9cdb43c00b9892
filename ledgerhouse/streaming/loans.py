"""A streaming table built from the loan repayment stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.functions.money import money_total
from ledgerhouse.functions.rules import loan_health
from ledgerhouse.operators.joins import filter_by_batch_keys
from ledgerhouse.plans.cleaning import clean_loan_repayments
from ledgerhouse.session import materialize
from ledgerhouse.sources.keyed_table import KeyedTable
from ledgerhouse.streaming.live_table import StreamingTable


def loan_status(raw: DataFrame, folder: str, applications: DataFrame) -> StreamingTable:
    """Maintain each approved loan's payment totals, outstanding balance and NPL status.

    Approved IDs are materialized once at startup, and each micro-batch looks up only the loans it updates.
    """
    loans = summarize(
        clean_loan_repayments(raw),
        ["application_id"],
        payment_count="count(*)",
        total_paid=money_total("sum(amount_paid)"),
        max_days_overdue="coalesce(max(days_overdue), 0)",
        outstanding_balance="min(outstanding_balance)",
        last_payment_date="max(payment_date)",
    )
    approved_ids = materialize(
        applications.where("status = 'Approved'").select("application_id")
    )

    def write_batch(table: KeyedTable, batch: DataFrame, **progress: int) -> None:
        updated_loans = materialize(batch)
        matched_ids = filter_by_batch_keys(
            approved_ids, updated_loans, "application_id"
        )
        table.upsert(
            updated_loans.join(matched_ids, "application_id", "left_semi"), **progress
        )

    loans_with_status = derive(loans, npl_status=loan_health("max_days_overdue"))
    return replace(
        StreamingTable.keyed(loans_with_status, folder, "application_id"),
        store=write_batch,
    )
