from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ledgerhouse.operators.joins import (
    MAX_LITERAL_ENTRIES,
    DeferredJoin,
    Lookup,
    as_of_join,
    broadcast_if_small,
    totals,
    with_group_minimum,
)
from tests.banks import frame
from tests.comparing import to_row_multiset, get_physical_plan


@pytest.mark.parametrize("entries", [0, 3, MAX_LITERAL_ENTRIES + 1])
def test_lookup_returns_same_values_when_inlined_or_joined(spark, entries):
    lookup_df = frame(
        spark,
        {"code": "string", "rate": "decimal(18,6)"},
        [(f'"{n}', f"{n}.000001") for n in range(entries)],
    )
    result_df = Lookup(lookup_df).attach(
        frame(spark, {"code": "string"}, [('"0',), ("unknown",), (None,)])
    )
    assert to_row_multiset(result_df) == Counter(
        [
            ('"0', Decimal("0.000001") if entries else None),
            ("unknown", None),
            (None, None),
        ]
    )
    assert ("Join" in get_physical_plan(result_df)) == (entries > MAX_LITERAL_ENTRIES)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, max_rows, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(100).join(
        broadcast_if_small(session.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10


def test_as_of_join_matches_latest_quote_on_or_before_date(spark):
    quotes_df = frame(
        spark,
        {"code": "string", "quoted": "date", "rate": "int"},
        [
            ("a", "2024-01-10", 1),
            ("a", "2024-01-20", 2),
            ("a", None, 3),
            (None, "2024-01-01", 4),
        ],
    )
    rows = [("a", date(2024, 1, day)) for day in (9, 10, 19, 19, 31)] + [
        ("a", None),
        ("b", date.max),
        (None, date.max),
    ]
    joined_df = as_of_join(
        frame(spark, {"code": "string", "day": "date"}, rows),
        quotes_df,
        "code",
        "day",
        "quoted",
    )
    expected_rates = [None, 1, 1, 1, 2, None, None, None]
    assert to_row_multiset(joined_df, "code", "day", "rate") == Counter(
        (*row, rate) for row, rate in zip(rows, expected_rates, strict=True)
    )


def test_pre_aggregation_matches_aggregation_after_join(spark):
    df = frame(
        spark,
        {"account": "string", "kind": "int", "x": "int"},
        [("a", 1, 5), ("a", 2, None), ("b", 1, 7), (None, 1, 1)],
    )
    owners_df = frame(
        spark,
        {"account": "string", "owner": "int"},
        [("a", 1), ("a", 1), ("a", 2), ("c", 3), (None, 4)],
    )
    fact = DeferredJoin(df, owners_df, "account")
    measures = {"n": "count(*)", "total": "sum(x)", "least": "min(x)"}
    assert to_row_multiset(
        totals(fact, ["owner", "kind"], **measures)
    ) == to_row_multiset(totals(fact.joined(), ["owner", "kind"], **measures))


def test_group_minimum(spark):
    df = spark.range(100).selectExpr("if(id < 90, 0, id % 2 + 1) AS key", "id")
    assert to_row_multiset(
        with_group_minimum(df, "key", "id", "least"), "key", "least"
    ) == {(0, 0): 90, (1, 90): 5, (2, 91): 5}
