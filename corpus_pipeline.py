"""Convert raw documents to training tokens: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except
the last preserve the input columns, including extra ones. Null text is treated as empty, text length
is unlimited, IDs may be null or duplicated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm import bpe
from ledgerhouse.llm.exact_dedup import drop_exact_duplicates
from ledgerhouse.llm.mixing import Mixture, assign_cyclic_weights
from ledgerhouse.llm.pieces import resolve_tokenizer_path
from ledgerhouse.llm.quality import filter_by_quality
from ledgerhouse.llm.queries import RANKS_FILE, SOURCE_WEIGHTS
from ledgerhouse.llm.simhash import drop_near_duplicates
from ledgerhouse.session import (
    build_session,
    create_scratch_folder,
    short_lived_scratch,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or not prose, including those with null or empty text."""
    return filter_by_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the highest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts transitively by SimHash (Hamming distance <= 2) and keep the row with the lowest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, preserving the total size. Each document appears zero to three times."""
    return Mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count, and SHA-256 digests of the IDs and the decoded text."""
    return bpe.round_trip(docs, resolve_tokenizer_path(RANKS_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``.

    Each result is written to the shared checkpoint folder and read back, so a lost executor repeats
    part of one stage only. A stage's own working files are released as soon as its result is stored.
    """
    checkpoint_dir = create_scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_name, stage in STAGES:
        with short_lived_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{stage_name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
