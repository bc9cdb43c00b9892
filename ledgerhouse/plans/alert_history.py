"""SCD Type 2 history of fraud events: every version of an event with its validity date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from ledgerhouse.functions.columns import conform_to_schema, derive, summarize
from ledgerhouse.functions.money import MONEY
from ledgerhouse.operators.joins import filter_by_batch_keys
from ledgerhouse.operators.upsert import LAST_DELIVERY, last_delivery
from ledgerhouse.plans.cleaning import clean_fraud_alerts
from ledgerhouse.plans.fraud_fact import with_event_id
from ledgerhouse.session import materialize
from ledgerhouse.sources.schemas import RECEIVED_DATE
from ledgerhouse.sources.table import Table

# Versions of an alert are compared on these columns in order; the greatest is the current one.
VERSION_ORDER = [
    RECEIVED_DATE,
    "alert_date",
    "is_confirmed_fraud",
    "loss_amount",
    "risk_score",
    "investigation_status",
]

STATE = {
    "alert_date": "date",
    "risk_score": "decimal(5,2)",
    "investigation_status": "string",
    "is_confirmed_fraud": "boolean",
    "loss_amount": MONEY,
}
LAYOUT = {
    "event_id": "string",
    "version_no": "int",
    "valid_from": "date",
    "valid_to": "date",
    **STATE,
}


def extend_history(table: Table, raw_alerts_df: DataFrame) -> Table:
    """Apply new deliveries to the history table, creating it if needed.

    A state change closes the previous version and opens a new one. Only the current versions of the
    delivered events are read and replaced, in one atomic commit. Alerts are deduplicated to one state
    per event and day, so the date range bounds the window size however often an event is resent.
    """
    table.create(LAYOUT)
    snapshot = table.current()
    watermark = last_delivery(table)
    backlog_df = (
        raw_alerts_df.where(col(RECEIVED_DATE) > watermark)
        if watermark
        else raw_alerts_df
    )
    alerts_df = with_event_id(clean_fraud_alerts(backlog_df, keep=[RECEIVED_DATE]))
    deduped_df = summarize(
        alerts_df,
        ["event_id", RECEIVED_DATE],
        winner=f"max(struct({', '.join(VERSION_ORDER)}))",
    )
    batch_df = materialize(
        deduped_df.select("event_id", "winner.*").withColumnRenamed(
            RECEIVED_DATE, "valid_from"
        )
    )
    (new_watermark,) = batch_df.agg(F.max("valid_from")).first()
    if new_watermark is None:
        return table

    current_df = materialize(
        filter_by_batch_keys(
            table.located(snapshot).where("valid_to IS NULL"), batch_df, "event_id"
        )
    )
    timeline_df = current_df.select(*LAYOUT).unionByName(
        batch_df, allowMissingColumns=True
    )
    window = Window.partitionBy("event_id").orderBy("valid_from")
    state = struct(*STATE)
    changes_df = derive(
        timeline_df, differs=~state.eqNullSafe(lag(state).over(window))
    ).where("differs")
    versions_df = derive(
        changes_df,
        version_no=coalesce(first("version_no").over(window), lit(1))
        + row_number().over(window)
        - 1,
        valid_to=lead("valid_from").over(window),
    )
    new_snapshot = table.without(snapshot, current_df) + table.write(
        conform_to_schema(versions_df, LAYOUT)
    )
    table.publish(new_snapshot, **{LAST_DELIVERY: new_watermark.isoformat()})
    return table
