"""Tests for table storage and upserts."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from ledgerhouse.files import HadoopPath
from ledgerhouse.operators.slicing import filter_by_groups
from ledgerhouse.operators.upsert import (
    OnSchemaChange,
    ReplaceSpec,
    apply_deliveries,
    last_delivery,
    get_latest_date,
    filter_after_latest_date,
    upsert,
)
from ledgerhouse.sources.keyed_table import KeyedTable
from ledgerhouse.sources.table import ROW, MonthlyPartitioning, Snapshot, Table
from tests.banks import frame
from tests.comparing import to_row_multiset, get_physical_plan
from tests.conftest import low_slicing_threshold_spark

SCHEMA = {"id": "string", "day": "date", "value": "int"}
EXISTING_ROWS = [
    ("a", "2024-01-31", 1),
    ("b", "2024-02-01", 2),
    ("b", "2024-03-05", 3),
    (None, "2024-03-06", 4),
    ("c", None, 5),
]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), MonthlyPartitioning("day")).replace(
        frame(spark, SCHEMA, EXISTING_ROWS)
    )


def values(table):
    return sorted(row.value for row in table.read().collect())


@pytest.mark.parametrize("partitioning", [None, MonthlyPartitioning("day")])
def test_replace_append_and_upsert_with_and_without_partitioning(
    spark, tmp_path, partitioning
):
    table = Table(spark, str(tmp_path), partitioning)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(frame(spark, SCHEMA, EXISTING_ROWS)).append(
        frame(spark, SCHEMA, EXISTING_ROWS[:1])
    )
    assert values(table) == [1, 1, 2, 3, 4, 5]
    batch_df = frame(
        spark, SCHEMA, [("b", "2024-04-01", 6), ("b", "2024-04-01", 6), (None, None, 7)]
    )
    assert values(upsert(table, batch_df, ReplaceSpec("id"))) == [1, 1, 4, 5, 6, 6, 7]
    table.replace(table.read().where("false"))
    assert (values(table), dict(table.read().dtypes)) == ([], SCHEMA)


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = table.read().withColumn(
        "value", when(col("value") < 5, 0).otherwise(raise_error("stopped"))
    )
    for write_fn in (
        table.replace,
        table.append,
        lambda df: upsert(table, df, ReplaceSpec("id")),
    ):
        with pytest.raises(Exception, match="stopped"):
            write_fn(failing_df)
    table.write(frame(spark, SCHEMA, EXISTING_ROWS))
    assert values(table) == [1, 2, 3, 4, 5]


def test_upsert_writes_only_the_batch_without_rewriting_existing_files(spark, table):
    before = table.current()
    upsert(table, frame(spark, SCHEMA, [("a", "2024-03-09", 6)]), ReplaceSpec("id"))
    after = table.current()
    assert before.folders.items() < after.folders.items()
    assert to_row_multiset(
        table.read(after.within(after.folders.keys() - before.folders.keys())), "value"
    ) == {(6,): 1}
    assert (values(table), table.unused_folders()) == ([2, 3, 4, 5, 6], [])
    assert table.read(before).count() == len(EXISTING_ROWS)


def test_removals_are_compacted_periodically_in_affected_partitions_only(
    spark, table, monkeypatch
):
    monkeypatch.setattr("ledgerhouse.sources.table.MAX_REMOVAL_LISTS", 2)
    before, removal_counts = table.current(), []
    for value in (6, 7, 8):
        upsert(
            table,
            frame(spark, SCHEMA, [("a", "2024-04-01", value)]),
            ReplaceSpec("id"),
            run=value,
        )
        assert (values(table), table.progress("run")) == ([2, 3, 4, 5, value], value)
        removal_counts.append(len(table.current().removals))
    unchanged_partitions = [
        partition
        for folder, partition in table.current().folders.items()
        if folder in before.folders
    ]
    assert (removal_counts, sorted(unchanged_partitions)) == (
        [1, 2, 0],
        [0, 202402, 202403],
    )


def test_small_appends_are_compacted_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerhouse.sources.table.MAX_FOLDERS_PER_PARTITION", 3)
    table = Table(spark, str(tmp_path)).replace(spark.range(10_000))
    (large_folder,) = table.current().folders
    for _ in range(6):
        table.append(spark.range(1))
        assert (
            large_folder in table.current().folders
            and len(table.current().folders) <= 3
        )
    assert table.read().count() == 10_006


def test_current_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(HadoopPath, "_matches")
    table = Table(spark, str(tmp_path))
    for version in range(1, 20):
        table.publish(Snapshot(SCHEMA, {}), number=version)
        assert table.progress("number") == version


def test_latest_date_skips_fully_replaced_partitions(spark, table):
    batch_df = frame(spark, SCHEMA, [("b", "2024-01-05", 6), (None, None, 7)])
    assert get_latest_date(
        upsert(table, batch_df, ReplaceSpec("id", null_is_a_key=True))
    ) == date(2024, 1, 31)
    table.compact()
    assert (values(table), table.current().removals) == ([1, 5, 6, 7], {})


@pytest.mark.parametrize(
    ("replacing", "kept"),
    [
        (ReplaceSpec("id"), [2, 3, 4]),
        (ReplaceSpec("id", null_is_a_key=True), [2, 3]),
        (ReplaceSpec("id", only_from=date(2024, 1, 31)), [2, 3, 4, 5]),
        (ReplaceSpec("id", only_from=date(2024, 2, 1)), [1, 2, 3, 4, 5]),
        (ReplaceSpec("id", all_after=date(2024, 3, 5)), [2, 3]),
    ],
)
@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_upsert_replaces_rows_matching_replace_spec(
    spark, table, monkeypatch, replacing, kept, max_broadcast_keys
):
    for module in ("sources.table", "operators.slicing"):
        monkeypatch.setattr(
            f"ledgerhouse.{module}.MAX_BROADCAST_ROWS", max_broadcast_keys
        )
    batch_df = frame(
        spark, SCHEMA, [(key, "2024-04-01", 9) for key in ("a", "c", None)]
    )
    assert values(upsert(table, batch_df, replacing)) == [*kept, 9, 9, 9]


def test_existing_hot_key_rows_are_salted_when_keys_cannot_be_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerhouse.operators.slicing.MAX_BROADCAST_ROWS", 0)
    session = low_slicing_threshold_spark(spark)
    rows = [(["hot", None, f"{i}"][i % 3], None, i) for i in range(300)]
    table = Table(session, str(tmp_path)).replace(frame(session, SCHEMA, rows))
    batch_df = frame(session, SCHEMA, [("hot", None, -1), (None, None, -2)])
    assert "_slice" in get_physical_plan(
        filter_by_groups(table.located(table.current()), batch_df.select("id"), ROW)
    )
    assert values(upsert(table, batch_df, ReplaceSpec("id", null_is_a_key=True))) == [
        -2,
        -1,
        *range(2, 300, 3),
    ]


def test_sync_mode_adopts_batch_schema_and_discards_dropped_column_values(spark, table):
    upsert(
        table,
        frame(spark, {"day": "date", "id": "string"}, [("2024-04-01", "a")]),
        ReplaceSpec("id"),
        OnSchemaChange.SYNC,
    )
    assert table.read().columns == ["day", "id"]
    folders = table.current().folders
    upsert(
        table,
        frame(spark, SCHEMA, [("d", "2024-04-02", 8)]),
        ReplaceSpec("id"),
        OnSchemaChange.SYNC,
    )
    assert to_row_multiset(table.read(), "value") == {(None,): 5, (8,): 1}
    assert folders.keys() < table.current().folders.keys()


def test_sync_mode_casts_columns_with_changed_types(spark, table):
    upsert(
        table,
        frame(spark, SCHEMA | {"value": "string"}, [("a", "2024-04-01", "x")]),
        ReplaceSpec("id"),
        OnSchemaChange.SYNC,
    )
    assert values(table) == ["2", "3", "4", "5", "x"]


def test_ignore_mode_preserves_schema_and_rejects_batch_with_missing_column(
    spark, table
):
    extra_column_df = frame(
        spark,
        {"extra": "int", "value": "bigint", "day": "date", "id": "string"},
        [(0, 6, "2024-04-01", "a")],
    )
    upsert(table, extra_column_df, ReplaceSpec("id"))
    snapshot = table.current()
    with pytest.raises(ValueError, match="value"):
        upsert(table, extra_column_df.drop("value"), ReplaceSpec("id"))
    with pytest.raises(ValueError, match="columns"):
        table.append(extra_column_df)
    assert (table.current(), snapshot.layout, values(table)) == (
        snapshot,
        SCHEMA,
        [2, 3, 4, 5, 6],
    )


def test_incremental_filter_keeps_only_rows_after_latest_date(spark, table):
    df = frame(
        spark, SCHEMA, [("x", "2024-03-06", 1), ("y", "2024-03-07", 2), ("z", None, 3)]
    )
    assert get_latest_date(table) == date(2024, 3, 6)
    assert to_row_multiset(filter_after_latest_date(df, table), "id") == Counter(
        [("y",)]
    )
    assert filter_after_latest_date(df, table.replace(df.limit(0))).count() == 3


@pytest.mark.parametrize(
    "stops",
    [[], [date(2024, 5, 1), date(2024, 5, 1), date(2024, 5, 2)]],
    ids=["together", "singly"],
)
def test_apply_deliveries_is_idempotent_and_independent_of_batching(
    spark, tmp_path, stops
):
    delivered_rows = [
        ("a", 1, 1),
        (None, 2, 1),
        ("b", 3, 1),
        ("a", 4, 2),
        (None, 5, 2),
        ("a", 6, 3),
        ("a", 6, 3),
    ]
    df = frame(
        spark,
        {"id": "string", "value": "int", "received_date": "date"},
        [(*row, date(2024, 5, day)) for *row, day in delivered_rows],
    )
    table = Table(spark, str(tmp_path))
    for cutoff_date in [*stops, None, None]:
        apply_deliveries(table, df, "id", cutoff_date)
    assert (values(table), last_delivery(table)) == ([2, 3, 5, 6, 6], date(2024, 5, 3))


def test_keyed_table_returns_one_row_per_key_before_and_after_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), key="id", compact_after=2)
    expected = {}
    folder_counts = []
    for batch_id, keys in enumerate([("a", "b", None), ("a",), (None, "c"), ("b",)]):
        table.upsert(
            frame(spark, SCHEMA, [(key, None, batch_id) for key in keys]),
            last_batch=batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert (
            to_row_multiset(table.read(), "id", "value"),
            table.progress("last_batch"),
        ) == (Counter(expected.items()), batch_id)
        folder_counts.append(len(table.current().folders))
    assert folder_counts == [1, 2, 1, 2]
