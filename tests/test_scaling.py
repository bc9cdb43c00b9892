"""Scalability tests for large tables: shuffle counts and rows per task."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from ledgerhouse.operators.joins import filter_by_batch_keys, apply_bloom_filter
from ledgerhouse.operators.partitioning import TASK_ROWS_SETTING
from ledgerhouse.operators.profiling import profile_columns
from ledgerhouse.operators.slicing import (
    LARGE_GROUP_ROWS_SETTING,
    get_large_group_threshold,
)
from ledgerhouse.operators.upsert import ReplaceSpec, upsert
from ledgerhouse.plans import queries, refresh, transaction_fact
from ledgerhouse.plans.run_log import RunParameters
from ledgerhouse.plans.staging import Staging
from ledgerhouse.plans.warehouse import TRANSACTIONS, Warehouse
from ledgerhouse.reports.customers import spend_cube
from ledgerhouse.reports.fraud import rapid_repeat_transactions
from ledgerhouse.reports.quality import incremental_drift
from ledgerhouse.session import materialize
from ledgerhouse.sources.table import MonthlyPartitioning, Table
from ledgerhouse.streaming.ingest import unique_transactions
from tests.banks import frame, make_raw_tables, records, write_bank_dataset
from tests.comparing import to_row_multiset, get_physical_plan
from tests.conftest import low_slicing_threshold_spark
from tests.test_query_plans import (
    path_from_scan,
    find_shuffles,
    disable_broadcast_joins,
)

FIRST = date(2024, 11, 30)
SECOND = date(2024, 12, 5)

# Synthetic test transactions.
DEBITS = records(
    "transaction_id account_id transaction_date transaction_time amount currency received_date",
    ("T1", "A1", "2024-10-01", "10:00:00", -1, "UAH", FIRST),
    ("T2", "A1", "2024-10-01", "10:01:00", -1, "UAH", FIRST),
    ("T3", "A2", "2024-11-30", "10:00:00", -10, "UAH", FIRST),
    ("T4", "A1", "2024-12-01", "10:00:00", -100, "UAH", SECOND),
)
EXPECTED_BALANCES = Counter([(-1,), (-2,), (-10,), (-102,)])


def configure_rows_per_task(session, rows_per_task):
    """Set the rows per task and use one shuffle partition, so any extra tasks are due to the row count."""
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(TASK_ROWS_SETTING, str(rows_per_task))
    return session


@pytest.mark.parametrize(("row_count", "tasks"), [(100, 4), (300, 12)])
def test_spend_cube_partition_count_scales_with_row_count(spark, row_count, tasks):
    ids_df = configure_rows_per_task(spark.newSession(), 100).range(row_count)
    cube_df = spend_cube(
        ids_df.selectExpr(
            "nullif(id % 10, 0) AS customer_id",
            "inline(array(struct('Completed' AS status, -1 AS amount, 1 AS amount_uah, 'Pos' AS channel)))",
            "DATE '2024-01-01' AS transaction_date",
            "id % 2 AS customer_segment",
            "id % 3 AS merchant_category",
        )
    )
    assert f", {tasks}), REPARTITION_BY_NUM" in get_physical_plan(cube_df)
    assert to_row_multiset(
        cube_df.where("grouping_level = 15"), "spend_uah", "customer_count"
    ) == {(row_count, 9): 1}


@pytest.fixture
def staging(spark):
    return Staging(make_raw_tables(spark, transactions=DEBITS))


@pytest.fixture
def reshuffled(monkeypatch):
    """Record whether each write of the transaction fact table adds a rebalance shuffle."""
    rebalance_flags = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if "txn_recency_rank" in writer._df.columns:
            rebalance_flags.append("REBALANCE" in get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return rebalance_flags


def get_balances_after_update(spark, staging, update, **options):
    table = Warehouse.temporary(spark).table(TRANSACTIONS)
    update(table, staging.received_through(FIRST), **options)
    return to_row_multiset(
        update(table, staging, **options).read(), "running_balance_uah"
    )


def test_restatement_writes_without_extra_shuffle(spark, staging, reshuffled):
    assert (
        get_balances_after_update(spark, staging, refresh.restate_transactions)
        == EXPECTED_BALANCES
    )
    assert reshuffled == [False, False]


def test_fact_partition_count_is_based_on_filtered_row_count(spark):
    session = configure_rows_per_task(spark.newSession(), 1)
    staging = Staging(make_raw_tables(session, transactions=DEBITS))
    assert ", 4), REPARTITION_BY_NUM" in get_physical_plan(
        transaction_fact.from_staging(staging)
    )
    account_filter_df = session.sql("SELECT 'A1' AS account_id")
    assert ", 3), REPARTITION_BY_NUM" in get_physical_plan(
        transaction_fact.from_staging(staging, account_filter_df)
    )


@pytest.mark.parametrize("accounts", [("A1", None), ("A2",)])
def test_large_account_filter_reuses_transaction_shuffle(
    any_slicing, tmp_path, monkeypatch, accounts
):
    monkeypatch.setattr("ledgerhouse.plans.transaction_fact.MAX_BROADCAST_ROWS", 0)
    session = disable_broadcast_joins(any_slicing.newSession())
    session.conf.set(LARGE_GROUP_ROWS_SETTING, get_large_group_threshold(any_slicing))
    rows = [
        DEBITS[0] | {"transaction_id": f"T{i}", "account_id": ["A1", "A2", None][i % 3]}
        for i in range(60)
    ]
    staging = Staging.read(
        session, write_bank_dataset(tmp_path / "bank", transactions=rows)
    )
    account_filter_df = frame(
        session, {"account_id": "string"}, [(account,) for account in accounts]
    )
    fact_df = transaction_fact.from_staging(staging, account_filter_df)
    assert (
        len(find_shuffles(path_from_scan(get_physical_plan(fact_df), "merchant_name")))
        == 1
    )
    expected = Counter((account, -i) for account in accounts for i in range(1, 21))
    assert to_row_multiset(fact_df, "account_id", "running_balance_uah") == expected


def test_table_with_most_rows_replaced_is_read_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerhouse.sources.table.MAX_BROADCAST_ROWS", 100)
    session = disable_broadcast_joins(spark.newSession())
    df = session.range(3000, numPartitions=2)
    table = Table(session, str(tmp_path)).replace(
        df.selectExpr("id", "false AS is_new")
    )
    batch_df = df.where("id % 7 != 0 AND id < 2200").selectExpr("id", "true AS is_new")
    stored_df = upsert(table, batch_df, ReplaceSpec("id")).read()
    assert "BroadcastHashJoin" in get_physical_plan(
        stored_df
    ) and "SortMergeJoin" not in get_physical_plan(stored_df)
    assert to_row_multiset(stored_df) == Counter(
        (i, i % 7 != 0 and i < 2200) for i in range(3000)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("string(nullif(id, 0)) AS key")
    keys_df = df.where("key IS NULL OR int(key) % 40 = 0")
    filtered_rows = to_row_multiset(apply_bloom_filter(df, keys_df, 500))
    assert to_row_multiset(keys_df) <= filtered_rows and filtered_rows.total() < 1500
    assert to_row_multiset(keys_df) <= to_row_multiset(
        apply_bloom_filter(df, keys_df.selectExpr("int(key) AS key"), 500)
    )


def test_bloom_filter_is_applied_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("ledgerhouse.operators.joins.MAX_BROADCAST_ROWS", 0)
    filtered_df = filter_by_batch_keys(
        spark.range(5000), spark.range(0, 5000, 10), "id"
    )
    assert "_bits" in get_physical_plan(filtered_df)
    assert to_row_multiset(filtered_df) == Counter((i,) for i in range(0, 5000, 10))


@pytest.mark.parametrize("is_salted", [False, True])
def test_drift_matches_many_duplicates_with_single_shuffle(spark, is_salted):
    session = low_slicing_threshold_spark(spark) if is_salted else spark.newSession()
    fact_df = transaction_fact.from_staging(
        Staging(make_raw_tables(session, transactions=DEBITS))
    )
    single_row_df = materialize(
        fact_df.where("transaction_id = 'T1'").drop("txn_recency_rank")
    )
    stored_df, rebuilt_df = (
        materialize(
            single_row_df.selectExpr(
                "*", f"explode(sequence({rank_bounds})) AS txn_recency_rank"
            )
        )
        for rank_bounds in ("1, 200", "151, 400")
    )
    drift_df = incremental_drift(stored_df, rebuilt_df)
    assert (
        sum(
            "Exchange" in line and "content#" in line
            for line in get_physical_plan(drift_df).splitlines()
        )
        == 1
    )
    assert to_row_multiset(drift_df) == {(date(2024, 10, 1), 200, 250, 50, 150, 50): 1}


def test_named_tables_write_fact_without_extra_shuffle(spark, tmp_path, reshuffled):
    catalogue_df = queries.warehouse_named_tables(
        spark.newSession(), write_bank_dataset(tmp_path / "bank", transactions=DEBITS)
    )
    balances_df = catalogue_df.where("column_name = 'running_balance_uah'")
    assert to_row_multiset(
        balances_df, "run_no", "row_count", "column_total"
    ) == Counter([(1, 3, -13), (2, 4, -115)])
    assert reshuffled == [False, False]


def test_resumed_build_shuffles_transactions_once(spark, staging, reshuffled):
    warehouse = Warehouse.temporary(spark)
    warehouse.log.start_run(RunParameters(staging.as_of, full_refresh=True))
    warehouse.resume(staging.raw)
    assert (
        to_row_multiset(warehouse.read(TRANSACTIONS), "running_balance_uah"),
        reshuffled,
    ) == (EXPECTED_BALANCES, [False])


def test_full_build_shuffles_transactions_once_and_partitions_by_month(
    spark, staging, reshuffled
):
    table = Warehouse.temporary(spark).update(
        TRANSACTIONS, staging, RunParameters(staging.as_of, full_refresh=True)
    )
    assert (sorted(table.current().folders.values()), reshuffled) == (
        [202410, 202411, 202412],
        [False],
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_rapid_repeat_partition_count_scales_with_row_count(spark, copies):
    staging = Staging(
        make_raw_tables(
            configure_rows_per_task(spark.newSession(), 2), transactions=DEBITS * copies
        )
    )
    bursts_df = rapid_repeat_transactions(staging.transactions)
    assert f", {2 * copies}), REPARTITION_BY_NUM" in get_physical_plan(bursts_df)
    assert to_row_multiset(bursts_df, "account_id", "attempt_count") == {("A1", 2): 1}


def test_lookback_refresh_writes_without_extra_shuffle(spark, staging, reshuffled):
    assert (
        get_balances_after_update(
            spark, staging, refresh.refresh_transactions, lookback_days=7
        )
        == EXPECTED_BALANCES
    )
    assert reshuffled == [False, False]


def test_refresh_writes_without_extra_shuffle(spark, staging, reshuffled):
    assert (
        get_balances_after_update(spark, staging, refresh.refresh_transactions)
        == EXPECTED_BALANCES
    )
    assert reshuffled == [False, False]


def test_deduplication_compares_full_rows_only_when_fingerprints_match(
    spark, tmp_path, monkeypatch
):
    # This weak hash makes T1 and T2 collide, so only a full-row comparison retains both.
    monkeypatch.setattr(
        "ledgerhouse.streaming.ingest.fingerprint", lambda columns: xxhash64("amount")
    )
    plans, original_append = [], Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df: (
            plans.append(get_physical_plan(df)),
            original_append(table, df),
        ),
    )
    for batch in ([DEBITS[0], DEBITS[0], DEBITS[2]], DEBITS[1:]):
        streaming_table = unique_transactions(
            make_raw_tables(spark, transactions=batch)["transactions"], str(tmp_path)
        )
        streaming_table.table.create(dict(streaming_table.stream.dtypes))
        streaming_table.store(streaming_table.table, streaming_table.stream)
    assert to_row_multiset(streaming_table.table.read(), "transaction_id") == Counter(
        [("T1",), ("T2",), ("T3",), ("T4",)]
    )
    assert all(
        re.search(
            r"BroadcastHashJoin \[_content#\w+\], \[_content#\w+\], LeftAnti", plan
        )
        for plan in plans
    )


def test_profiling_upserted_table_avoids_path_parsing_and_string_copies(
    spark, tmp_path
):
    schema = {"id": "string", "day": "date", "amount": "int"}
    initial_df = frame(
        spark,
        schema,
        [("a", FIRST, 1), ("b", None, 2), (None, None, 4), ("c", FIRST, None)],
    )
    table = Table(spark, str(tmp_path / "a table"), MonthlyPartitioning("day")).replace(
        initial_df
    )
    upsert(
        table,
        frame(spark, schema, [("a", SECOND, 8), ("b", SECOND, 16)]),
        ReplaceSpec("id"),
    )
    profile_df = profile_columns({"changed": table.read()})
    expected = Counter([("id", 4, 1, None), ("day", 4, 1, None), ("amount", 4, 1, 28)])
    assert "substring_index" not in get_physical_plan(
        profile_df
    ) and "count(id#" not in get_physical_plan(profile_df)
    assert (
        to_row_multiset(
            profile_df, "column_name", "row_count", "null_count", "column_total"
        )
        == expected
    )


def test_row_location_identifies_file_by_relative_path_hash(spark, tmp_path):
    table = Table(spark, str(tmp_path), MonthlyPartitioning("day")).replace(
        frame(spark, {"day": "date"}, [(FIRST,), (None,)])
    )
    relative_paths = [
        path.relative_to(tmp_path) for path in tmp_path.rglob("*.parquet")
    ]
    paths_df = frame(
        spark,
        {"folder": "string", "path": "string"},
        [(str(path.parent), str(path)) for path in relative_paths],
    )
    assert to_row_multiset(
        table.located(table.current()), "_folder", "_file"
    ) == to_row_multiset(paths_df.select("folder", xxhash64("path")))


@pytest.mark.parametrize("partitioning", [None, MonthlyPartitioning("day")])
@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, partitioning, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    table = Table(session, str(tmp_path), partitioning).replace(
        frame(session, {"day": "date"}, [(FIRST,)])
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {used}
    assert to_row_multiset(table.read()) == {(FIRST,): 1}


def test_categorical_columns_are_adjacent_in_transaction_shuffle(spark, tmp_path):
    staging = Staging.read(
        spark, write_bank_dataset(tmp_path / "bank", transactions=DEBITS)
    )
    fact_df = transaction_fact.from_staging(staging)
    plan_path = path_from_scan(get_physical_plan(fact_df), "transaction_time")
    shuffled_columns = re.findall(
        r"(\w+)#", plan_path[plan_path.index(find_shuffles(plan_path)[0]) - 1]
    )
    categorical_columns = "currency country status channel transaction_type merchant_category merchant_name city".split()
    assert shuffled_columns[-len(categorical_columns) :] == categorical_columns
    assert to_row_multiset(fact_df, "running_balance_uah") == EXPECTED_BALANCES


def build_incremental_batch(session, base_dir, cutoff_date):
    null_account_rows = [row | {"account_id": None} for row in (DEBITS[0], DEBITS[3])]
    staging = Staging.read(
        disable_broadcast_joins(session),
        write_bank_dataset(base_dir / "bank", transactions=DEBITS + null_account_rows),
    )
    return transaction_fact.build_after(
        staging.raw["transactions"], staging.base_rates, staging.owners, cutoff_date
    )


def test_incremental_batch_joins_opening_balances_without_extra_shuffle(
    spark, tmp_path
):
    batch_df = build_incremental_batch(spark.newSession(), tmp_path, date(2024, 11, 23))
    assert (
        len(find_shuffles(path_from_scan(get_physical_plan(batch_df), "merchant_name")))
        == 1
    )
    assert to_row_multiset(batch_df, "account_id", "running_balance_uah") == Counter(
        [("A2", -10), ("A1", -102), (None, -101)]
    )


def test_refresh_scans_accounts_and_customers_once(spark, tmp_path):
    batch_df = build_incremental_batch(spark.newSession(), tmp_path, FIRST)
    scans = [
        line for line in get_physical_plan(batch_df).splitlines() if "FileScan" in line
    ]
    assert [
        sum(table in scan for scan in scans)
        for table in ("raw_accounts", "raw_customers")
    ] == [1, 1]
    assert to_row_multiset(batch_df, "account_id", "running_balance_uah") == Counter(
        [("A1", -102), (None, -101)]
    )
