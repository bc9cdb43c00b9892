"""End-to-end tests for warehouse runs: failures, restarts and the CLI. The export files are synthetic test data."""

from collections import Counter
from datetime import date

import pytest

from ledgerhouse.cli import main
from ledgerhouse.files import HadoopPath
from ledgerhouse.plans import queries
from ledgerhouse.plans.warehouse import (
    CUSTOMER_MART,
    LOAN_MART,
    TABLES,
    TRANSACTIONS,
    IncompleteRunError,
    Warehouse,
)
from ledgerhouse.publishing import publish_results
from ledgerhouse.scoring.model_store import ModelStore
from ledgerhouse.session import get_checkpoint_root
from ledgerhouse.sources.csv_load import LoadSettings
from ledgerhouse.sources.raw import RawTables
from ledgerhouse.sources.table import Table
from tests.comparing import (
    assert_same_rows,
    to_row_multiset,
    defined,
    get_physical_plan,
)


def get_statuses(outcomes):
    return [outcome.status for outcome in outcomes]


def test_missing_feed_blocks_only_dependent_tables_and_run_can_resume(
    spark, banks, tmp_path
):
    raw = RawTables.read(spark, banks["small"])
    missing_raw = RawTables.read(spark, str(tmp_path / "nowhere"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(ValueError, match="no run"):
        warehouse.resume(raw)

    with pytest.raises(IncompleteRunError) as exc_info:
        warehouse.run(
            RawTables(
                lambda feed: (missing_raw if feed == "loan_repayments" else raw)[feed]
            ),
            date(2025, 1, 1),
        )
    assert get_statuses(exc_info.value.outcomes) == [
        "success",
        "success",
        "error",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert [warehouse.table(name).exists() for name in TABLES] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]

    transactions_snapshot = warehouse.table(TRANSACTIONS).current()
    restarted = Warehouse(spark, warehouse.folder)
    assert get_statuses(restarted.resume(raw)) == [
        "kept",
        "kept",
        "success",
        "success",
        "success",
        "success",
    ]
    assert get_statuses(restarted.resume(raw)) == ["kept"] * 6
    assert restarted.table(TRANSACTIONS).current() == transactions_snapshot
    assert_same_rows(
        restarted.control_totals().toArrow(),
        defined("warehouse_full_build", banks["small"]),
    )
    assert "rangepartitioning" not in get_physical_plan(restarted.control_totals())
    assert_same_rows(
        restarted.read(CUSTOMER_MART).toArrow(), defined(CUSTOMER_MART, banks["small"])
    )
    assert to_row_multiset(restarted.log.history().where("seconds > 0"), "run_no") == {
        (1,): 3,
        (2,): 4,
    }


def test_partial_load_skips_fact_tables_and_resume_completes_the_run(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "loan_applications.csv").write_text(
        "header\nL1,,,,-,500,,,APPROVED,,\n"
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    original_publish = Table.publish

    def publish_failing_on_applications(table, *args, **progress):
        if table.path.endswith("raw_loan_applications"):
            raise ConnectionError
        original_publish(table, *args, **progress)

    with monkeypatch.context() as patch, pytest.raises(IncompleteRunError) as exc_info:
        patch.setattr(Table, "publish", publish_failing_on_applications)
        warehouse.run_from_exports(
            str(tmp_path), date(2025, 1, 1), load=LoadSettings(null_text="-")
        )
    assert Counter(get_statuses(exc_info.value.outcomes)) == {
        "success": 7,
        "error": 1,
        "skipped": 6,
    }
    assert Counter(get_statuses(warehouse.resume())) == {"kept": 7, "success": 7}
    assert to_row_multiset(
        warehouse.read(LOAN_MART), "current_outstanding_balance"
    ) == {(500,): 1}


def test_cli_end_to_end_from_exports_to_totals(spark, tmp_path, capsys):
    exports_dir = tmp_path / "exports"
    warehouse_dir = str(tmp_path / "warehouse")
    exports_dir.mkdir()
    (exports_dir / "customers.csv").write_text("header\nC1,ana,bell,,,,,,,,,,\n")
    (exports_dir / "accounts.csv").write_text('"header"\n"A1,C1,,,,,,,"\n')
    (exports_dir / "transactions_1.csv").write_text(
        "header\nT1,A1,2024-01-01,10:00:00,-12.5,UAH,,,,,,,COMPLETED,\n"
    )

    assert main(["run", warehouse_dir]) == 1
    assert (
        main(
            [
                "run",
                warehouse_dir,
                "--exports",
                str(exports_dir),
                "--as-of",
                "2024-03-01",
            ]
        )
        == 0
    )
    mart_df = Warehouse(spark, warehouse_dir).read(CUSTOMER_MART)
    assert to_row_multiset(
        mart_df, "customer_name", "lifetime_spend_uah", "days_since_last_txn"
    ) == {("Ana Bell", 12.5, 60): 1}

    main(["totals", warehouse_dir])
    assert "12.50000000" in capsys.readouterr().out
    main(["sql", warehouse_dir, "SELECT customer_name FROM mart_customer_360"])
    assert "Ana Bell" in capsys.readouterr().out
    main(["publish", warehouse_dir, "top_spenders_by_segment"])
    assert to_row_multiset(
        Warehouse(spark, warehouse_dir).result("top_spenders_by_segment").read(),
        "customer_id",
    ) == {("C1",): 1}
    main(["load", warehouse_dir, str(exports_dir)])
    main(["unused", warehouse_dir])
    assert f"{warehouse_dir}/raw_accounts/data/" in capsys.readouterr().out


def test_cli_runs_job_with_parameters(spark, banks, tmp_path, capsys):
    main(["jobs"])
    assert "customer_age_tenure" in capsys.readouterr().out
    output_path = str(tmp_path / "ages")
    main(
        [
            "job",
            "customer_age_tenure",
            banks["small"],
            "--set",
            "as_of=2030-01-01",
            "--output",
            output_path,
        ]
    )
    assert set(
        to_row_multiset(
            spark.read.parquet(output_path)
            .selectExpr("age_years + year(date_of_birth)")
            .dropna()
        )
    ) == {(2030,)}
    with pytest.raises(SystemExit, match="as_of"):
        main(["job", "customer_age_tenure", banks["small"], "--set", "when=2030-01-01"])


def test_run_applies_custom_load_settings(spark, tmp_path, capsys):
    transactions = [
        "T1,,2024-02-30,,1.005,,,,,,,,,",
        'T2,,2024-01-02,,"NULL",,,,,,,,,NULL',
        "T3,,,,07,,,,,,,,,maybe",
    ]
    (tmp_path / "transactions.csv").write_text("\n".join(["header", *transactions]))
    (tmp_path / "accounts_1.csv").write_text("header\nA1,,,,,,,,\n")
    (tmp_path / "accounts_2.csv").write_text("header\nA2,,,,,,,,\ncut off\n")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    type_args = [
        f"--column-type=transactions.{column}=string"
        for column in ("transaction_date", "amount")
    ]
    load_args = [*type_args, "--null-text=NULL", "--strict=accounts"]
    assert main(["run", warehouse.folder, f"--exports={tmp_path}", *load_args]) == 0

    columns = "transaction_id", "transaction_date", "amount"
    loaded_rows = to_row_multiset(spark.table("raw_transactions"), *columns)
    assert loaded_rows == {
        ("T1", "2024-02-30", "1.005"): 1,
        ("T2", "2024-01-02", None): 1,
    }
    assert to_row_multiset(spark.table(TRANSACTIONS), *columns) == {
        ("T1", None, None): 1,
        ("T2", date(2024, 1, 2), None): 1,
    }
    assert to_row_multiset(spark.table("raw_accounts")) == {("A1", *[None] * 8): 1}
    assert to_row_multiset(
        warehouse.feeds.refused_files(), "feed", "first_bad_line_no"
    ) == {("accounts", 3): 1}
    assert "accounts_2.csv" in capsys.readouterr().out
    with pytest.raises(ValueError, match="payments"):
        LoadSettings(strict_feeds=["payments"])


@pytest.fixture(scope="module")
def restated(spark, banks, tmp_path_factory):
    """Return a warehouse with its own copy of the feeds, built from data received through November, then restated."""
    session = spark.newSession()
    warehouse = Warehouse(session, str(tmp_path_factory.mktemp("stored")))
    raw = RawTables.read(session, banks["small"])
    for feed, table in warehouse.feeds.tables.items():
        table.replace(raw[feed])
    checkpoint_root = HadoopPath(spark, get_checkpoint_root(spark))
    checkpoints_before = checkpoint_root.names()
    warehouse.run(raw.received_through(date(2024, 11, 30)), date(2025, 1, 1))
    warehouse.run(raw, date(2025, 1, 1), restate=True)
    assert checkpoint_root.names() == checkpoints_before
    return warehouse


def test_registered_tables_match_full_build_after_restatement_across_sessions(
    spark, banks, restated
):
    reopened = Warehouse(spark.newSession(), restated.folder).expose()
    assert restated.table(TRANSACTIONS).current().removals
    for name in TABLES:
        for session in (restated.spark, reopened.spark):
            assert_same_rows(
                session.sql(f"SELECT * FROM {name}").toArrow(),
                defined(name, banks["small"]),
            )


def test_reports_and_models_run_from_stored_tables(banks, restated):
    reports = [
        "alert_rule_performance",
        "churn_risk_by_segment",
        "credit_exposure_rollup",
        "customer_net_position",
        "loan_type_performance",
        "mart_reconciliation",
        "monthly_revenue_calendar",
        "rfm_scores",
        "spend_cube",
        "top_fraud_exposure",
        "top_spenders_by_segment",
    ]
    snapshots_before = [restated.table(name).current() for name in TABLES]
    publish_results(restated, [*reports, "churn_model"])
    for name in reports:
        assert_same_rows(
            restated.result(name).read().toArrow(), defined(name, banks["small"])
        )
    assert (
        ModelStore(restated.spark, f"{restated.folder}/models/churn").load()[1][
            "examples"
        ]
        > 0
    )
    assert [restated.table(name).current() for name in TABLES] == snapshots_before
    with pytest.raises(ValueError, match="horoscope"):
        publish_results(restated, ["horoscope"])


def test_catalog_reflects_incremental_refresh(spark, banks):
    catalog_rows = queries.warehouse_named_tables(
        spark.newSession(), banks["awkward"]
    ).collect()
    assert {(row.run_no, row.table_name) for row in catalog_rows} == {
        (run, name) for run in (1, 2) for name in TABLES
    }
    for run_no, query_name in enumerate(
        ["transaction_fact_at_cutoff", "fact_transactions_incremental"], 1
    ):
        fact = defined(query_name, banks["awkward"])
        sum_columns = {
            "amount",
            "amount_abs",
            "amount_uah",
            "running_balance_uah",
            "txn_recency_rank",
        }
        totals = {name: sum(fact[name].drop_null().to_pylist()) for name in sum_columns}
        expected = {
            (name, position, len(fact), fact[name].null_count, totals.get(name))
            for position, name in enumerate(fact.column_names, 1)
        }
        assert {
            row[2:] for row in catalog_rows if row[:2] == (run_no, TRANSACTIONS)
        } == expected
