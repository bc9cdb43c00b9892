"""Shared helpers for document operators: column expressions, word counts and applying keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from ledgerhouse.functions.columns import summarize
from ledgerhouse.operators.joins import broadcast_if_small, join_null_safe

# A word is any sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_KEY = ["doc_id", "text_hash"]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def valid_utf8_text(column: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8, which Spark tolerates but Python rejects, with U+FFFD."""
    return make_valid_utf8(text_or_empty(column)).alias(column)


def text_hash() -> Column:
    """Hash the text. Combined with ``doc_id``, this distinguishes rows even when IDs are null or duplicated."""
    return xxhash64(text_or_empty()).alias("text_hash")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def filter_kept_documents(documents: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter to documents marked as kept in ``decisions_df`` (``doc_id``, ``text_hash``, ``kept``; one row each).

    Rows with the same ID and text are deduplicated. Only rejected or duplicated keys are joined, so
    the corpus is not shuffled as long as those keys are few enough to broadcast.
    """
    key_stats_df = summarize(
        decisions_df, _ROW_KEY, kept="any(kept)", copies="count(*)"
    )
    flagged_keys_df = broadcast_if_small(
        key_stats_df.where("NOT kept OR copies > 1").drop("copies")
    )
    keyed_df = documents.select(doc_id(), text_hash(), struct("*").alias("document"))
    unaffected_df = join_null_safe(
        keyed_df, flagged_keys_df, _ROW_KEY, "left_anti"
    ).select("document.*")
    duplicate_keys_df = flagged_keys_df.where("kept")
    if duplicate_keys_df.isEmpty():
        return unaffected_df
    duplicates_df = join_null_safe(keyed_df, duplicate_keys_df, _ROW_KEY, "left_semi")
    deduplicated_df = summarize(
        duplicates_df, _ROW_KEY, document="min_by(document, to_json(document))"
    )
    return unaffected_df.union(deduplicated_df.select("document.*"))
