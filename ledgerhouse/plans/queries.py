"""Job entry points for warehouse tables and runs. Each reads a directory of raw tables and returns a DataFrame.

Jobs write to temporary storage. Use :class:`Warehouse` to persist the output.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.columns import union_all
from ledgerhouse.operators.profiling import profile_columns
from ledgerhouse.operators.upsert import LAST_DELIVERY, apply_deliveries
from ledgerhouse.plans import customer_mart, loan_mart, refresh, revenue_mart
from ledgerhouse.plans.alert_history import extend_history
from ledgerhouse.plans.facts import Facts
from ledgerhouse.plans.staging import Staging
from ledgerhouse.plans.warehouse import (
    CUSTOMER_MART,
    FRAUD_EVENTS,
    LOAN_MART,
    REPAYMENTS,
    REVENUE_MART,
    TABLES,
    TRANSACTIONS,
    Warehouse,
)
from ledgerhouse.session import materialize
from ledgerhouse.settings import REPLAY_CUTOFF, REPORTING_DATE
from ledgerhouse.sources.raw import RawTables
from ledgerhouse.sources.table import MonthlyPartitioning, Table


def stg_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers with standardized text, a numeric credit score, age and tenure."""
    return Staging.read(spark, data_dir, as_of).expose("customers")


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with standardized text and the available balance."""
    return Staging.read(spark, data_dir).expose("accounts")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with standardized text, a timestamp, a direction and review flags."""
    return Staging.read(spark, data_dir).expose("transactions")


def stg_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange rates with currency codes uppercased to match transactions."""
    return Staging.read(spark, data_dir).expose("exchange_rates")


def stg_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each alert, with standardized text."""
    return Staging.read(spark, data_dir).expose("fraud_alerts")


def stg_loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan applications of any status, with standardized text."""
    return Staging.read(spark, data_dir).expose("loan_applications")


def stg_loan_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repayments cast to their declared types and otherwise unchanged."""
    return Staging.read(spark, data_dir).expose("loan_repayments")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact with account owner, UAH amount, running balance and recency."""
    return (
        Warehouse.temporary(spark)
        .update(TRANSACTIONS, Staging.read(spark, data_dir))
        .read()
    )


def fact_fraud_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud fact by joining alerts to customers and the stored transaction fact."""
    warehouse = Warehouse.temporary(spark)
    staging = Staging.read(spark, data_dir)
    warehouse.update(TRANSACTIONS, staging)
    return warehouse.update(FRAUD_EVENTS, staging).read()


def fact_loan_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repayment fact with loan and borrower details, delinquency and cumulative amount paid."""
    return (
        Warehouse.temporary(spark)
        .update(REPAYMENTS, Staging.read(spark, data_dir))
        .read()
    )


def mart_customer_360(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build customer profiles, sorted by lifetime spend descending."""
    staging = Staging.read(spark, data_dir, as_of)
    mart = customer_mart.build(
        staging.customers, staging.accounts, Facts.from_staging(staging), as_of
    )
    return _write_and_read_mart(CUSTOMER_MART, mart)


def mart_loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the position of each loan application, sorted by exposure descending."""
    staging = Staging.read(spark, data_dir)
    return _write_and_read_mart(
        LOAN_MART, loan_mart.build(staging.loans, staging.loan_payments)
    )


def mart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly volume, interest, fraud losses and their trends, sorted by month ascending."""
    staging = Staging.read(spark, data_dir)
    mart = revenue_mart.build(
        staging.owned_transactions, staging.loan_payments, staging.fraud_alerts
    )
    return _write_and_read_mart(REVENUE_MART, mart)


def fact_transactions_incremental(
    spark: SparkSession, data_dir: str, cutoff: date = REPLAY_CUTOFF
) -> DataFrame:
    """Build the transaction fact at ``cutoff``, then load rows after its business date watermark."""
    return _replay_incremental_load(
        spark,
        TRANSACTIONS,
        refresh.refresh_transactions,
        Staging.read(spark, data_dir),
        cutoff,
    )


def fact_transactions_lookback(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REPLAY_CUTOFF,
    lookback_days: int = 7,
) -> DataFrame:
    """Build the transaction fact at ``cutoff``, then refresh it with a lookback window."""
    update_fn = partial(refresh.refresh_transactions, lookback_days=lookback_days)
    return _replay_incremental_load(
        spark, TRANSACTIONS, update_fn, Staging.read(spark, data_dir), cutoff
    )


def fact_transactions_restated(
    spark: SparkSession, data_dir: str, cutoff: date = REPLAY_CUTOFF
) -> DataFrame:
    """Build the transaction fact at ``cutoff``, then restate the accounts that have changed since."""
    update_fn = partial(refresh.restate_transactions, mark=True)
    return _replay_incremental_load(
        spark, TRANSACTIONS, update_fn, Staging.read(spark, data_dir), cutoff
    )


def fact_fraud_events_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REPLAY_CUTOFF,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the fraud fact at ``cutoff``, then refresh it. Both runs use the full transaction fact."""
    update_fn = partial(
        refresh.refresh_fraud_events,
        stored_transactions=fact_transactions(spark, data_dir),
    )
    return _replay_incremental_load(
        spark, FRAUD_EVENTS, update_fn, Staging.read(spark, data_dir, as_of), cutoff
    )


def fact_loan_repayments_incremental(
    spark: SparkSession, data_dir: str, cutoff: date = REPLAY_CUTOFF
) -> DataFrame:
    """Build the repayment fact at ``cutoff``, then load rows after its business date watermark."""
    return _replay_incremental_load(
        spark,
        REPAYMENTS,
        refresh.refresh_repayments,
        Staging.read(spark, data_dir),
        cutoff,
    )


def fact_loan_repayments_restated(
    spark: SparkSession, data_dir: str, cutoff: date = REPLAY_CUTOFF
) -> DataFrame:
    """Build the repayment fact at ``cutoff``, then restate the loans that have changed since."""
    update_fn = partial(refresh.restate_repayments, mark=True)
    return _replay_incremental_load(
        spark, REPAYMENTS, update_fn, Staging.read(spark, data_dir), cutoff
    )


def upsert_delete_insert(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REPLAY_CUTOFF,
    pause_after_days: int = 15,
) -> DataFrame:
    """Load raw transactions through ``cutoff``, then upsert later deliveries, pausing and resuming once."""
    raw_tables = RawTables.read(spark, data_dir)
    table = Table.temporary(spark, MonthlyPartitioning("transaction_date"))
    table.replace(
        raw_tables.received_through(cutoff)["transactions"],
        **{LAST_DELIVERY: cutoff.isoformat()},
    )
    apply_deliveries(
        table,
        raw_tables["transactions"],
        "transaction_id",
        through=cutoff + timedelta(days=pause_after_days),
    )
    return apply_deliveries(table, raw_tables["transactions"], "transaction_id").read()


def warehouse_full_build(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run a full refresh of the warehouse and return its control totals."""
    warehouse = Warehouse.temporary(spark)
    warehouse.run(RawTables.read(spark, data_dir), as_of, full_refresh=True)
    return warehouse.control_totals()


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REPLAY_CUTOFF,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the warehouse at ``cutoff``, run an incremental refresh and return its control totals."""
    warehouse = Warehouse.temporary(spark)
    raw_tables = RawTables.read(spark, data_dir)
    warehouse.run(raw_tables.received_through(cutoff), as_of)
    warehouse.run(raw_tables, as_of)
    return warehouse.control_totals()


def warehouse_named_tables(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REPLAY_CUTOFF,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Profile the columns of the six tables, queried by name in SQL, after a build and after a refresh."""
    warehouse = Warehouse.temporary(spark)
    raw_tables = RawTables.read(spark, data_dir)
    profiles = []
    for run_no, run_input in enumerate(
        [raw_tables.received_through(cutoff), raw_tables], 1
    ):
        warehouse.run(run_input, as_of)
        profile_df = profile_columns(
            {name: spark.sql(f"SELECT * FROM {name}") for name in TABLES}
        )
        profiles.append(
            materialize(
                profile_df.selectExpr(f"{run_no} AS run_no", "*").drop("column_type")
            )
        )
    return union_all(profiles)


def alert_history(
    spark: SparkSession, data_dir: str, cutoff: date = REPLAY_CUTOFF
) -> DataFrame:
    """Build the history of fraud event versions and their validity periods at ``cutoff``, then extend it."""
    table = Table.temporary(spark, MonthlyPartitioning("valid_from"))
    raw_tables = RawTables.read(spark, data_dir)
    extend_history(table, raw_tables.received_through(cutoff)["fraud_alerts"])
    return extend_history(table, raw_tables["fraud_alerts"]).read()


def _write_and_read_mart(table_name: str, mart: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(mart.sparkSession)
    warehouse.table(table_name).replace(mart)
    return warehouse.read(table_name)


def _replay_incremental_load(
    spark: SparkSession,
    table_name: str,
    update_fn: Callable[[Table, Staging], Table],
    staging: Staging,
    cutoff: date,
) -> DataFrame:
    """Update a new table twice: with the deliveries through ``cutoff``, then with all of them."""
    table = Warehouse.temporary(spark).table(table_name)
    update_fn(table, staging.received_through(cutoff))
    return update_fn(table, staging).read()
