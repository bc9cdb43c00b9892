"""Fraud reports: exposure, alert rule performance and suspicious transaction patterns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, unix_date

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.functions.dates import (
    days_between,
    epoch_seconds,
    last_reported_month,
    month_start,
)
from ledgerhouse.functions.money import converted_total, money_total, safe_divide
from ledgerhouse.functions.rules import COMPLETED, DEBIT, HAS_TIMESTAMP
from ledgerhouse.operators.calendar import fill_missing_months
from ledgerhouse.operators.distinct import deduplicate_rows
from ledgerhouse.operators.joins import FactRows, totals
from ledgerhouse.operators.ranking import Ranking, filter_top_ranked
from ledgerhouse.operators.sessions import Sessionizer
from ledgerhouse.operators.slicing import plan_slices
from ledgerhouse.operators.statistics import with_median_flag
from ledgerhouse.operators.windows import (
    TrailingSum,
    with_previous_row,
    with_trailing_sums,
)
from ledgerhouse.plans.fraud_fact import (
    with_detection_delay,
    with_event_id,
    with_risk_level,
)
from ledgerhouse.session import materialize

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

IN_PERSON_FILTER = "channel IN ('Pos', 'Atm')"


def top_fraud_exposure(fraud_events: FactRows, top_n: int = 100) -> DataFrame:
    """Return the customers with the highest losses, confirmed or not, and their cumulative share of total losses."""
    customer_totals = totals(
        fraud_events,
        ["customer_id"],
        alert_count="count(*)",
        loss="sum(loss_amount)",
        confirmed="sum(loss_amount) FILTER (WHERE is_confirmed_fraud)",
        score="max(risk_score)",
    )
    exposure_columns = alias_columns(
        total_loss_uah=money_total("loss"),
        confirmed_loss_uah=money_total("confirmed"),
        max_risk_score="CAST(coalesce(score, 0) AS DECIMAL(5,2))",
    )
    customer_losses = customer_totals.where(
        "customer_id IS NOT NULL AND loss > 0"
    ).select("customer_id", "alert_count", *exposure_columns)
    customer_losses = materialize(customer_losses)
    top_losses = filter_top_ranked(
        customer_losses, Ranking("total_loss_uah"), top_n, "loss_rank"
    )
    losses_with_total = derive(
        top_losses, all_losses=customer_losses.agg(F.sum("total_loss_uah")).scalar()
    )
    cumulative_share = safe_divide(
        "sum(total_loss_uah) OVER (ORDER BY loss_rank)", "all_losses"
    )
    return derive(losses_with_total, cumulative_share=cumulative_share).drop(
        "all_losses"
    )


def alert_rule_performance(fraud_events: FactRows) -> DataFrame:
    """Compute hit rate, confirmed losses and exact median detection delay per alert rule and risk level."""
    group_keys = ["alert_type", "risk_level"]
    totals_by_delay = totals(
        with_detection_delay(with_risk_level(fraud_events)),
        [*group_keys, "days_to_alert"],
        alerts="count(*)",
        decided="count(is_confirmed_fraud)",
        confirmed="count_if(is_confirmed_fraud)",
        loss="sum(loss_amount) FILTER (WHERE is_confirmed_fraud)",
    )
    return summarize(
        with_median_flag(totals_by_delay, group_keys, "days_to_alert", "alerts"),
        group_keys,
        alert_count="sum(alerts)",
        decided_count="sum(decided)",
        confirmed_count="sum(confirmed)",
        hit_rate=safe_divide("sum(confirmed)", "sum(decided)"),
        confirmed_loss_uah=money_total("sum(loss)"),
        median_days_to_alert="avg(days_to_alert) FILTER (WHERE is_middle)",
    )


def flagged_without_alert(
    transactions: DataFrame, alerts: DataFrame, as_of: date
) -> DataFrame:
    """Return flagged transactions that have no matching alert, with their age in days."""
    unmatched_transactions = transactions.where("is_flagged").join(
        alerts.select("transaction_id"), "transaction_id", "left_anti"
    )
    return unmatched_transactions.distinct().select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "channel",
        "status",
        "amount_uah",
        days_between("transaction_date", as_of).alias("days_waiting"),
    )


def alert_account_baseline(
    alerts: DataFrame, transactions: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Enrich each alert with its account's completed spend over the preceding ``lookback_days``.

    To avoid a range join between alerts and transactions, alert dates are unioned with the account's
    daily totals, giving at most two rows per day, and aggregated over a trailing window.
    """
    account_day_keys = ["account_id", "alert_date"]
    completed_debits = transactions.where(COMPLETED).where(DEBIT)
    unique_debits = deduplicate_rows(
        completed_debits,
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount_uah",
    )
    daily_totals = summarize(
        unique_debits.withColumnRenamed("transaction_date", "alert_date"),
        account_day_keys,
        debits="count(*)",
        spend="sum(amount_uah)",
        largest="max(amount_uah)",
    )
    alert_days = derive(
        alerts.select(*account_day_keys).distinct(), is_alert_day="true"
    )
    timeline = daily_totals.unionByName(alert_days, allowMissingColumns=True).dropna(
        subset=account_day_keys
    )

    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy(unix_date("alert_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baselines = derive(
        timeline,
        days=count("debits").over(lookback_window),
        debits=F.sum("debits").over(lookback_window),
        spend=F.sum("spend").over(lookback_window),
        largest=F.max("largest").over(lookback_window),
    ).where("is_alert_day")
    baseline_columns = alias_columns(
        debit_count="coalesce(debits, 0)",
        active_days="coalesce(days, 0)",
        spend_uah=converted_total("spend"),
        avg_debit_uah=safe_divide("spend", "debits"),
        max_debit_uah="largest",
    )
    unique_alerts = alerts.select("alert_id", *account_day_keys).distinct()
    return unique_alerts.join(baselines, account_day_keys, "left").select(
        *unique_alerts.columns, *baseline_columns
    )


def rapid_repeat_transactions(
    transactions: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Find bursts in which an account is debited the same amount under multiple transaction IDs."""
    measures = {
        "attempt_count": "count(*)",
        "declined_count": "count_if(status = 'Declined')",
        "flagged_count": "count_if(is_flagged)",
        "least_id": "min(id_hash)",
        "greatest_id": "max(id_hash)",
    }
    sessionizer = Sessionizer(
        ["account_id", "currency", "amount_abs"],
        "transaction_timestamp",
        max_gap_seconds,
        measures,
    )
    unique_debits = deduplicate_rows(
        transactions.where(DEBIT),
        "transaction_id",
        *sessionizer.keys,
        sessionizer.time,
        "status",
        "is_flagged",
    )
    # Hash the IDs: Spark uses hash aggregation for numeric min/max but needs sort aggregation for strings.
    attempts = derive(
        unique_debits,
        id_hash="if(transaction_id IS NULL, NULL, xxhash64(transaction_id))",
    )
    repeat_sessions = sessionizer.of(attempts, transactions.count()).where(
        "least_id != greatest_id"
    )
    return repeat_sessions.drop("least_id", "greatest_id").withColumnsRenamed(
        {"started_at": "first_at", "ended_at": "last_at"}
    )


def location_jumps(
    transactions: DataFrame, max_gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find in-person transactions made within ``max_gap_seconds`` of the account's previous one, in a different city.

    Duplicate rows sort next to each other and share a city, so they are never reported.
    """
    sort_columns = ["transaction_timestamp", "transaction_id", "city"]
    in_person_transactions = transactions.where(
        f"{IN_PERSON_FILTER} AND {HAS_TIMESTAMP} AND city != ''"
    )
    valid_transactions = in_person_transactions.dropna(
        subset=["account_id", "transaction_id"]
    ).select("account_id", *sort_columns)
    consecutive_pairs = with_previous_row(
        valid_transactions,
        plan_slices(transactions, ["account_id"], sort_columns[:2]),
        sort_columns,
    ).selectExpr(
        "account_id",
        "transaction_id",
        "transaction_timestamp",
        "city",
        "previous.transaction_id AS previous_transaction_id",
        "previous.city AS previous_city",
        "bigint(transaction_timestamp - previous.transaction_timestamp) AS gap_seconds",
    )
    return consecutive_pairs.where(
        f"city != previous_city AND gap_seconds <= {max_gap_seconds}"
    )


def account_velocity(transactions: DataFrame) -> DataFrame:
    """Return each debit with its account's trailing debit counts (1h, 24h, 30d) and spend (24h, 30d)."""
    valid_debits = (
        transactions.where(DEBIT).where(HAS_TIMESTAMP).dropna(subset="account_id")
    )
    unique_debits = deduplicate_rows(
        valid_debits,
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "amount_uah",
    )
    measures = {
        "count_1h": TrailingSum("1", SECONDS_PER_HOUR),
        "count_24h": TrailingSum("1", SECONDS_PER_DAY),
        "count_30d": TrailingSum("1", 30 * SECONDS_PER_DAY),
        "spend_24h_uah": TrailingSum("amount_uah", SECONDS_PER_DAY),
        "spend_30d_uah": TrailingSum("amount_uah", 30 * SECONDS_PER_DAY),
    }
    slice_plan = plan_slices(transactions, ["account_id"], ["transaction_date"])
    velocity_metrics = with_trailing_sums(
        derive(unique_debits, moment=epoch_seconds("transaction_timestamp")),
        slice_plan,
        "moment",
        measures,
    )
    spend_columns = {
        name: converted_total(name) for name in ("spend_24h_uah", "spend_30d_uah")
    }
    return derive(velocity_metrics, **spend_columns).drop("moment")


def dormant_account_reactivations(transactions: DataFrame, idle_days: int) -> DataFrame:
    """Find days on which an account reactivates after more than ``idle_days``. Dormant accounts are takeover targets."""
    valid_transactions = transactions.dropna(subset=["account_id", "transaction_date"])
    daily_totals = summarize(
        deduplicate_rows(
            valid_transactions,
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            "amount_uah",
            "is_flagged",
        ),
        ["account_id", "transaction_date"],
        transaction_count="count(*)",
        flagged_count="count_if(is_flagged)",
        debits_uah=converted_total(f"sum(amount_uah) FILTER (WHERE {DEBIT})"),
    )
    previous_active_date = lag("transaction_date").over(
        Window.partitionBy("account_id").orderBy("transaction_date")
    )
    return derive(
        daily_totals, idle_days=days_between(previous_active_date, "transaction_date")
    ).where(f"idle_days > {idle_days}")


def investigation_backlog(alerts: DataFrame, as_of: date) -> DataFrame:
    """Count opened and decided fraud events and the month-end backlog per alert rule and month.

    An event is opened when its first version is received, and decided when a version with an outcome first arrives.
    """
    events = summarize(
        with_event_id(alerts.where(col("received_date") < as_of)),
        ["event_id"],
        alert_type="min(alert_type)",
        opened_in=month_start(F.min("received_date")),
        decided_in=month_start(
            expr("min(received_date) FILTER (WHERE is_confirmed_fraud IS NOT NULL)")
        ),
    )
    status_changes = events.selectExpr(
        "alert_type",
        "stack(2, opened_in, 1, 0, decided_in, 0, 1) AS (month, opened, decided)",
    )
    measures = {"opened": "sum(opened)", "decided": "sum(decided)"}
    monthly_counts = summarize(
        status_changes.dropna(subset="month"), ["alert_type", "month"], **measures
    )
    filled_counts = fill_missing_months(
        monthly_counts,
        ["alert_type"],
        list(measures),
        through=last_reported_month(as_of),
    )
    return derive(
        filled_counts,
        backlog="sum(opened - decided) OVER (PARTITION BY alert_type ORDER BY month)",
    )
