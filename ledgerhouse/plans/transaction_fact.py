"""The transaction fact: each transaction with its account owner, UAH amount, running balance and recency rank."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from ledgerhouse.functions.columns import conform_to_schema, derive, summarize
from ledgerhouse.functions.dates import clock_time
from ledgerhouse.functions.money import CONVERTED, MONEY, MONEY_TOTAL
from ledgerhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    DeferredJoin,
    Lookup,
    broadcast_if_small,
    join_null_safe,
    apply_bloom_filter,
)
from ledgerhouse.operators.slicing import SLICE, SlicePlan, plan_slices
from ledgerhouse.operators.windows import add_null_safe, with_totals
from ledgerhouse.plans.cleaning import clean_transactions, with_timestamp
from ledgerhouse.plans.currency import with_base_amount
from ledgerhouse.plans.staging import Staging
from ledgerhouse.session import materialize

FACT_SCHEMA = {
    "transaction_id": "string",
    "account_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_segment": "string",
    "customer_region": "string",
    "transaction_date": "date",
    "transaction_time": "string",
    "transaction_timestamp": "timestamp_ntz",
    "transaction_type": "string",
    "merchant_category": "string",
    "merchant_name": "string",
    "city": "string",
    "country": "string",
    "channel": "string",
    "status": "string",
    "amount": MONEY,
    "currency": "string",
    "amount_abs": MONEY,
    "transaction_direction": "string",
    "is_flagged": "boolean",
    "is_weekend": "boolean",
    "is_high_value": "boolean",
    "amount_uah": CONVERTED,
    "running_balance_uah": MONEY_TOTAL,
    "txn_recency_rank": "bigint",
}
WINDOW_COLUMNS = ["running_balance_uah", "txn_recency_rank"]
ROW_COLUMNS = [name for name in FACT_SCHEMA if name not in WINDOW_COLUMNS]

# Break ties on all remaining columns so that the result is deterministic regardless of partitioning.
_LEADING_SORT_COLUMNS = ["transaction_timestamp", "transaction_id"]
_POSTING_SORT_COLUMNS = [
    *_LEADING_SORT_COLUMNS,
    *(name for name in ROW_COLUMNS if name not in _LEADING_SORT_COLUMNS),
]

# Shuffle compression relies on byte sequences repeated across rows. These are longest when fixed-length
# strings come first and the label columns follow together, from lowest to highest cardinality.
_SHUFFLE_COLUMN_ORDER = [
    "amount",
    "transaction_date",
    "is_flagged",
    "transaction_id",
    "account_id",
    "transaction_time",
    "currency",
    "country",
    "status",
    "channel",
    "transaction_type",
    "merchant_category",
    "merchant_name",
    "city",
]


def from_staging(staging: Staging, only: DataFrame | None = None) -> DataFrame:
    """Call :func:`build` with inputs from staging."""
    return build(staging.raw["transactions"], staging.base_rates, staging.owners, only)


def build(
    raw_transactions: DataFrame,
    rates_to_base: Lookup,
    owners: DataFrame,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build the fact from raw transactions, for all accounts or for those listed in ``only``.

    ``running_balance_uah`` starts at zero and sums the signed amounts without currency conversion and
    regardless of status. ``txn_recency_rank`` ranks the most recent row first and null timestamps last.
    Output partitions are balanced and bounded in size, so they can be written without another shuffle.
    """
    timestamped = with_timestamp(raw_transactions)
    slice_plan = _plan_account_slicing(timestamped, only)
    return conform_to_schema(
        _post_transactions(
            _filter_by_accounts(timestamped, slice_plan, only),
            slice_plan,
            rates_to_base,
            owners,
        ),
        FACT_SCHEMA,
    )


def build_after(
    raw_transactions: DataFrame,
    rates_to_base: Lookup,
    owners: DataFrame,
    cutoff: date | None,
) -> DataFrame:
    """Return the rows of :func:`build` dated after ``cutoff``, or all dated rows if ``cutoff`` is None.

    Historical rows are scanned once, pruned to five columns and filtered to accounts with new rows.
    Those with a timestamp precede all new rows, so they contribute only an opening balance and a row
    count. Rows with a null timestamp sort last regardless of date, so the few historical ones are
    included in the window; their id and date are enough to order them among the new rows.
    """
    has_date = col("transaction_date").isNotNull()
    is_new = has_date & (col("transaction_date") > cutoff) if cutoff else has_date
    affected_accounts = broadcast_if_small(
        raw_transactions.where(is_new).select("account_id").distinct()
    )
    has_timestamp = has_date & clock_time("transaction_time").isNotNull()
    untimed_key = when(
        ~has_timestamp, struct("transaction_id", "transaction_date", "amount")
    )
    historical_rows = derive(raw_transactions.where(~is_new), untimed=untimed_key)
    subtotals = summarize(
        historical_rows,
        ["account_id", "untimed"],
        total="sum(amount)",
        copies="count(*)",
    )
    # Spark pushes this join below the aggregate if the accounts are broadcast. Otherwise it joins only the subtotals.
    history = materialize(
        join_null_safe(subtotals, affected_accounts, ["account_id"], "left_semi")
    )

    untimed_rows = derive(
        history.where("untimed IS NOT NULL"), copy="explode(sequence(1, copies))"
    )
    combined = raw_transactions.where(is_new).unionByName(
        untimed_rows.select("account_id", "untimed.*"), allowMissingColumns=True
    )
    timestamped = with_timestamp(combined)
    slice_plan = _plan_account_slicing(timestamped)
    owners = owners.join(affected_accounts, "account_id", "left_semi")
    # Attach the opening balances to the owners to avoid a second shuffle of the output rows.
    owner_history = owners.join(
        history.where("untimed IS NULL").drop("untimed"), "account_id", "full"
    )
    account_window = Window.partitionBy("account_id")
    owners_with_balances = derive(
        owner_history,
        _opening=F.sum("total").over(account_window),
        _earlier_rows=F.sum("copies").over(account_window),
    )
    incremental_fact = derive(
        _with_null_account_opening_balance(
            _post_transactions(
                timestamped, slice_plan, rates_to_base, owners_with_balances
            ).where(is_new),
            history,
        ),
        running_balance_uah=add_null_safe("_opening", "running_balance_uah"),
        txn_recency_rank="txn_recency_rank + if(transaction_timestamp IS NULL, coalesce(_earlier_rows, 0), 0)",
    )
    return conform_to_schema(incremental_fact, FACT_SCHEMA)


def _with_null_account_opening_balance(
    posted: DataFrame, history: DataFrame
) -> DataFrame:
    """Set the opening balance and prior row count for rows with a null ``account_id``.

    These rows are treated as one account, but their null key never matches in the owners join.
    """
    subtotal = (
        history.where("account_id IS NULL AND untimed IS NULL")
        .select("total", "copies")
        .collect()
    )
    opening_values = zip(["_opening", "_earlier_rows"], subtotal[0] if subtotal else ())
    is_null_account = isnull("account_id")
    return derive(
        posted,
        **{
            name: when(is_null_account, value).otherwise(col(name))
            for name, value in opening_values
        },
    )


def _plan_account_slicing(
    transactions: DataFrame, only: DataFrame | None = None
) -> SlicePlan:
    """Plan slices for large accounts and size the partitions for the rows that will be processed."""
    row_count = transactions.count()
    slice_plan = plan_slices(
        transactions, ["account_id"], _LEADING_SORT_COLUMNS, row_count
    )
    if only is not None:
        account_sizes = join_null_safe(
            summarize(transactions, ["account_id"], size="count(*)"),
            only,
            ["account_id"],
            "left_semi",
        )
        row_count = account_sizes.agg(F.sum("size")).first()[0] or 0
    return replace(slice_plan, expected_rows=row_count)


def _filter_by_accounts(
    transactions: DataFrame, slice_plan: SlicePlan, only: DataFrame | None
) -> DataFrame:
    """Filter transactions to the accounts in ``only``, if given.

    A list too large to broadcast is joined using the same shuffle as :func:`_post_transactions`.
    A null-safe join could not reuse that shuffle, so null account ids are handled separately.
    """
    if only is None or (account_count := only.count()) <= MAX_BROADCAST_ROWS:
        return slice_plan.only_groups(transactions, only)
    includes_null_account = not only.where("account_id IS NULL").isEmpty()
    candidates = slice_plan.shuffle(
        _reorder_columns_for_shuffle(
            apply_bloom_filter(transactions, only, account_count)
        )
    )
    flagged = slice_plan.left_join(candidates, derive(only.distinct(), _listed="true"))
    return flagged.where(
        f"_listed OR (account_id IS NULL AND {includes_null_account})"
    ).drop("_listed")


def _reorder_columns_for_shuffle(df: DataFrame) -> DataFrame:
    return df.select(
        *(f"`{name}`" for name in df.columns if name not in _SHUFFLE_COLUMN_ORDER),
        *_SHUFFLE_COLUMN_ORDER,
    )


def _post_transactions(
    transactions: DataFrame,
    slice_plan: SlicePlan,
    rates_to_base: Lookup,
    owners: DataFrame,
) -> DataFrame:
    # The join and the windows share a single shuffle. Raw rows are the narrowest to shuffle, and
    # cleaning them afterwards distributes that work evenly regardless of the input file splits.
    converted = with_base_amount(
        clean_transactions(
            slice_plan.shuffle(_reorder_columns_for_shuffle(transactions)), keep=[SLICE]
        ),
        rates_to_base,
    )
    posted = with_totals(
        slice_plan.left_join(converted, owners),
        slice_plan,
        _POSTING_SORT_COLUMNS,
        running={"running_balance_uah": "amount", "_number": "1"},
        overall={"_rows": "1", "_timed_rows": "int(transaction_timestamp IS NOT NULL)"},
        origin=DeferredJoin(transactions, owners, "account_id"),
    )
    # Derive the recency rank from the ascending row number to avoid sorting every account twice.
    recency_rank_expr = (
        "_timed_rows + 1 - _number + if(transaction_timestamp IS NULL, _rows, 0)"
    )
    return derive(posted, txn_recency_rank=recency_rank_expr)
