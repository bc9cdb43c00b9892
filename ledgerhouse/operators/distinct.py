"""Drop exact duplicates without shuffling columns that are only needed for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.text import fingerprint


def deduplicate_rows(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Return ``id_column`` and ``columns`` for each distinct row. Other columns are shuffled as a single fingerprint."""
    output_columns = [id_column, *columns]
    other_columns_hash = fingerprint(
        name for name in df.columns if name not in output_columns
    )
    return (
        df.select(*output_columns, other_columns_hash.alias("_rest"))
        .distinct()
        .drop("_rest")
    )
