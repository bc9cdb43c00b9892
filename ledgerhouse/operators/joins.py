"""Join operations that Spark does not provide natively."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    last,
    lit,
    struct,
    try_element_at,
)

from ledgerhouse.functions.columns import Expression, merging, summarize
from ledgerhouse.session import materialize, get_shuffle_partitions

# Row limit for applying a broadcast hint. Assumes narrow rows, little more than a key.
MAX_BROADCAST_ROWS = 1_000_000

# Lookups in a map literal are linear scans, so it is only worthwhile for small maps.
MAX_LITERAL_ENTRIES = 200

# This load gives the Bloom filter about 2% false positives. The rate rises once the filter reaches its size limit.
_KEYS_PER_WORD = 4
_MAX_BLOOM_FILTER_WORDS = 2_000_000


class Lookup:
    """A reusable lookup table with two columns: a unique string key and a value.

    A small table is collected once and inlined as a map literal, so counts, samples and
    micro-batches do not have to repeat a join. A larger table falls back to a join.
    """

    def __init__(self, lookup_df: DataFrame):
        (self.key, _), (self.value, value_type) = lookup_df.dtypes
        entries = (
            lookup_df.dropna()
            .selectExpr(self.key, f"string({self.value})")
            .take(MAX_LITERAL_ENTRIES + 1)
        )
        string_map = from_json(lit(json.dumps(dict(entries))), "map<string, string>")
        self._literal = string_map.cast(f"map<string, {value_type}>")
        self._table = (
            broadcast_if_small(lookup_df)
            if len(entries) > MAX_LITERAL_ENTRIES
            else None
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the lookup value for each row's key, or null if there is no match."""
        if self._table is not None:
            return df.join(self._table, self.key, "left").select(
                *df.columns, self.value
            )
        return df.withColumn(self.value, try_element_at(self._literal, self.key))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow join input and add a broadcast hint if it has at most ``max_rows`` rows.

    A larger input is shuffled. Materializing it then lets Spark split skewed keys on the other side.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in a batch. For a typical batch, the table is scanned but not shuffled."""
    keys_df = materialize(batch_df.select(key).distinct())
    if (key_count := keys_df.count()) <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(keys_df), key, "left_semi")
    return apply_bloom_filter(df, keys_df, key_count).join(keys_df, key, "left_semi")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Prefilter ``df`` by ``keys_df`` without shuffling it. An exact join must follow to remove false positives.

    Used when there are too many keys to broadcast: each key sets two bits of one word, and the words are broadcast.
    Equal values of different types hash differently, so the filter is skipped if the key types differ.
    """
    if not set(keys_df.dtypes) <= set(df.dtypes):
        return df
    key_hash = "xxhash64({})".format(", ".join(f"`{name}`" for name in keys_df.columns))
    word_index = f"pmod({key_hash}, {min(key_count // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS)})"
    bitmask = f"(shiftleft(1L, int({key_hash} >>> 58)) | shiftleft(1L, int(({key_hash} >>> 52) & 63)))"
    bloom_df = summarize(
        keys_df.withColumn("_word", expr(word_index)),
        ["_word"],
        _bits=f"bit_or({bitmask})",
    )
    return df.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND ({bitmask} & ~_bits) = 0"),
        "left_semi",
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left_df``."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def as_of_join(
    df: DataFrame, quotes_df: DataFrame, key: str, date_col: str, quote_date_col: str
) -> DataFrame:
    """Join each row to the latest quote for its key on or before its date, or to nulls if there is none.

    ``quotes_df`` must have at most one row per key and date. The window runs over distinct dates,
    so its size is bounded by the date range, and ``df`` itself only goes through an equi-join.
    """
    quote_cols = [name for name in quotes_df.columns if name != key]
    packed_df = quotes_df.select(
        key, col(quote_date_col).alias(date_col), struct(*quote_cols).alias("_quote")
    )
    timeline_df = (
        df.select(key, date_col)
        .distinct()
        .unionByName(packed_df, allowMissingColumns=True)
    )
    latest_quote = last("_quote", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_col)
    )
    matches_df = (
        timeline_df.dropna(subset=[key, date_col])
        .withColumn("_in_force", latest_quote)
        .where("_quote IS NULL")
        .select(key, date_col, "_in_force.*")
    )
    return df.join(broadcast_if_small(matches_df), [key, date_col], "left")


def with_group_minimum(
    df: DataFrame, key: str, value: str, output_col: str
) -> DataFrame:
    """Add the group's minimum ``value`` to each row. Rows with a null ``key`` are dropped.

    The join is salted, and each minimum is replicated only to the salts that occur in its group.
    """
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(hash({value}), {get_shuffle_partitions(df.sparkSession)})")
    )
    min_df = summarize(
        salted_df, [key], **{output_col: f"min({value})"}, _salts="collect_set(_salt)"
    )
    return salted_df.join(
        min_df.selectExpr(key, output_col, "explode(_salts) AS _salt"), [key, "_salt"]
    ).drop("_salt")


@dataclass(frozen=True)
class DeferredJoin:
    """A left join of ``rows`` to a ``dimension``, deferred until after aggregation.

    :func:`totals` pre-aggregates by join key, so a skewed key contributes only a few subtotals to the
    join. Duplicate dimension rows fan out the subtotals just as they would the original rows.
    """

    rows: DataFrame
    dimension: DataFrame
    on: str

    def where(self, condition: Expression) -> DeferredJoin:
        return replace(self, rows=self.rows.where(condition))

    def withColumns(self, columns: Mapping[str, Column]) -> DeferredJoin:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def joined(self) -> DataFrame:
        return self.rows.join(self.dimension, self.on, "left")


# A fact to aggregate: either its stored table or the deferred join that would produce it.
FactRows = DataFrame | DeferredJoin


def totals(fact: FactRows, group_cols: Sequence[str], /, **measures: str) -> DataFrame:
    """Aggregate a fact by any of its columns. Measures must be mergeable and must not use dimension columns."""
    if isinstance(fact, DataFrame):
        return summarize(fact, group_cols, **measures)
    fact_group_cols = [
        name for name in group_cols if name not in fact.dimension.columns
    ]
    subtotals_df = summarize(fact.rows, [fact.on, *fact_group_cols], **measures)
    return summarize(
        subtotals_df.join(fact.dimension, fact.on, "left"),
        group_cols,
        **merging(measures),
    )
