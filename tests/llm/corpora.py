"""Synthetic texts and tables for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "block blocked component_id document doc_ids findings fingerprint host keep_id kept key n_words owner part path "
    "row salt score shard size start step taken target text_hash ticket token_ids verdict a.b `"
).split()

_SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate random pseudo-words interspersed with English stop words, twenty words per line."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, num_words, 20)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two words",
    "12 345 ... !?",
    "It's  what\n\n  they've said:\tI'll go.   ",
    "naïve Ünïcödé İ ß 中文字 🙂🙃 é\u0301 no\u00a0break\u2003wide\u0085next\x1cend \x00",
    "<|endoftext|> is only text",
    "a" * 5_000,
    " " * 3_000 + "x",
    "spam and eggs\n" * 400,
    generate_text(1, 60_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering edge-case texts, duplicate texts, ties, duplicate rows and IDs, and nulls in each column."""
    duplicate_text = generate_text(2, 400)
    duplicate_row_text = generate_text(3)
    null_id_text = generate_text(4)
    return [
        *((100 + i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (1, duplicate_text, "en", "web"),
        (2, duplicate_text, "en", "books"),
        (3, duplicate_text.title(), "en", "web"),
        (4, duplicate_row_text, "en", "web"),
        (4, duplicate_row_text, "en", "web"),
        (5, generate_text(5), None, None),
        (5, generate_text(6), "en", "books"),
        (None, null_id_text, "en", "web"),
        (None, null_id_text, "en", "web"),
        (None, None, None, None),
        (-(2**63), generate_text(7), "en", "Web"),
        (2**63 - 1, generate_text(8), "en", "édition"),
    ]


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_page_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(table), pa.string())
        )
    return table


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return spark.createDataFrame(make_document_table(enumerate(texts)))


def stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
