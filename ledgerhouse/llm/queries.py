"""Each operator applied to a whole table of a data folder: ``documents.parquet`` or ``pages.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, crc32, lit

from ledgerhouse.llm import bpe
from ledgerhouse.llm.exact_dedup import duplicate_groups
from ledgerhouse.llm.html_extraction import extract_main_text
from ledgerhouse.llm.language_id import LanguageModel
from ledgerhouse.llm.licenses import scan_licenses
from ledgerhouse.llm.mixing import Mixture, assign_cyclic_weights
from ledgerhouse.llm.pieces import resolve_tokenizer_path
from ledgerhouse.llm.quality import BASE_THRESHOLDS, evaluate_quality
from ledgerhouse.llm.simhash import near_duplicate_groups
from ledgerhouse.llm.token_files import read_token_files, write_token_files
from ledgerhouse.llm.url_filter import UrlRule, classify_urls, label_by_host_words
from ledgerhouse.llm.url_model import UrlModel
from ledgerhouse.session import create_scratch_folder

# The same byte-level vocabulary in two file formats, and the end-of-document token id.
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

SOURCE_WEIGHTS = (1, 2, 3)

CRAWL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

FOLDS, HELD_OUT_FOLD = 4, 2


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests to verify the text and compare ids with another tokenizer."""
    return bpe.round_trip(
        _documents(spark, data_dir), resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    ).drop("token_ids")


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files, then read back each document's start offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        _documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the prose quality filters."""
    base_rules = lit([rule.name for rule in BASE_THRESHOLDS])
    return evaluate_quality(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its connected component's minimum id (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        _documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the crawl rules, falling back to a tree model trained on hostname keyword labels."""
    pages = _pages(spark, data_dir)
    return classify_urls(pages, UrlModel.train(label_by_host_words(pages)), CRAWL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    return extract_main_text(_pages(spark, data_dir)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "repeated_words",
        "marked_words",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training and flagging them."""
    documents = _documents(spark, data_dir)
    predictions = LanguageModel.train(documents.where(~_is_held_out())).identify(
        documents
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document in the group is retained."""
    return duplicate_groups(_documents(spark, data_dir)).drop("text_hash")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with their positions and differences from the templates."""
    return scan_licenses(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and shards in a mix whose source weights cycle through 1, 2, 3."""
    documents = _documents(spark, data_dir)
    return Mixture(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)).report()


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
