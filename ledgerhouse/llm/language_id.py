"""Identify a text's language by finding the language model that compresses it best (Teahan, 2000)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, log2, shiftrightunsigned, when

from ledgerhouse.functions.columns import summarize
from ledgerhouse.llm.documents import doc_id, valid_utf8_text, text_hash
from ledgerhouse.llm.ppm import MAX_ORDER, ContextTree, code_lengths, iter_ngram_chunks
from ledgerhouse.llm.tasks import Columns, map_partitions, map_slices, slice_batches
from ledgerhouse.session import materialize

UNDETERMINED = "und"

# Limits on the size of the model, which is collected and broadcast. Training fails if either is exceeded.
MAX_LANGUAGES = 2_000
MAX_NGRAMS = 8_000_000

# Number of histogram buckets (candidate cut-offs) per doubling of the sample size.
_STEPS_PER_DOUBLING = 32


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def train(
        cls, labelled_df: DataFrame, order: int = 4, sample_bytes: int = 32 << 20
    ) -> LanguageModel:
        """Count the byte contexts of ``text`` for each ``lang``, skipping rows with nulls or empty text.

        ``sample_bytes`` limits the training data. Each language gets an equal quota, filled with whole,
        distinct texts in hash order. The first text is always included, even if it exceeds the quota.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be 0 to {MAX_ORDER}")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                for language in batch["lang"].unique():
                    texts = (
                        batch["text"]
                        .filter(pc.equal(batch["lang"], language))
                        .to_pylist()
                    )
                    for ngrams, _, _ in iter_ngram_chunks(texts, order):
                        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                        yield pa.repeat(
                            language, len(unique_ngrams)
                        ), unique_ngrams, counts

        sample_df = sample_training_texts(labelled_df, sample_bytes)
        partial_counts_df = map_partitions(
            sample_df, count_ngrams, "lang string, ngram long, count long"
        )
        counts_df = materialize(
            summarize(partial_counts_df, ["lang", "ngram"], count="sum(count)")
        )
        if counts_df.count() > MAX_NGRAMS:
            raise ValueError(
                f"The model would have over {MAX_NGRAMS} n-grams; lower the order or the sample size"
            )
        by_lang = (
            counts_df.toArrow()
            .group_by("lang")
            .aggregate([("ngram", "list"), ("count", "list")])
            .sort_by("lang")
        )
        trees = {
            language.as_py(): ContextTree(
                ngrams.values.to_numpy(), counts.values.to_numpy(), order
            )
            for language, ngrams, counts in zip(
                by_lang["lang"], by_lang["ngram_list"], by_lang["count_list"]
            )
        }
        return cls(trees, order)

    def identify(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row's full ``text``.

        Predicts the language with the shortest code length, breaking ties by name. The score is its
        posterior probability. Null texts and texts without letters get ``und``, a score of 0 and a null
        code length, as do all texts if the model has no languages. Null ids and duplicate rows pass
        through, and empty input gives empty output. Does not shuffle.
        """
        broadcast_model = documents_df.sparkSession.sparkContext.broadcast(self)
        text_with_letters = when(
            col("text").rlike(r"\p{L}"), col("text").cast("binary")
        )
        texts_df = documents_df.select(doc_id(), valid_utf8_text()).withColumn(
            "text", text_with_letters
        )
        schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
        return map_slices(
            texts_df,
            "text",
            lambda batch: (
                batch["doc_id"],
                *broadcast_model.value._predict(batch["text"]),
            ),
            schema,
        )

    def _predict(self, texts: pa.Array) -> Columns:
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        contents = texts.fill_null(b"").to_pylist()
        sizes = np.array([len(content) for content in contents])
        bits = code_lengths(contents, list(self.trees.values()), self.order)
        min_bits = bits.min(axis=1)
        return (
            np.where(
                sizes > 0,
                np.array(list(self.trees), object)[bits.argmin(axis=1)],
                UNDETERMINED,
            ),
            np.where(sizes > 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0),
            pa.array(min_bits / np.maximum(sizes, 1), mask=sizes == 0),
        )


def sample_training_texts(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Return the training sample for :meth:`LanguageModel.train` as ``lang`` and binary ``text`` columns.

    Each language's cut-off comes from a histogram of its text hashes, so only the sampled texts are shuffled.
    """
    texts_df = labelled_df.select(
        col("lang").cast("string"), valid_utf8_text(), text_hash()
    )
    texts_df = texts_df.where("lang IS NOT NULL AND text != ''").withColumn(
        "step", _step(col("text_hash"))
    )
    distinct_df = texts_df.selectExpr(
        "lang", "step", "text_hash", "octet_length(text) AS size"
    ).distinct()
    histogram_df = materialize(
        summarize(distinct_df, ["lang", "step"], size="sum(size)")
    )
    num_languages = histogram_df.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"There are {num_languages} languages; at most {MAX_LANGUAGES} are supported"
        )

    cumulative_df = histogram_df.withColumn(
        "filled", F.sum("size").over(Window.partitionBy("lang").orderBy("step"))
    )
    in_quota_df = cumulative_df.where(
        f"filled <= {sample_bytes // max(num_languages, 1)} OR filled = size"
    )
    sample_df = texts_df.join(
        broadcast(summarize(in_quota_df, ["lang"], last="max(step)")), "lang"
    ).where("step <= last")
    return sample_df.select("lang", col("text").cast("binary")).distinct()


def _step(hash_col: Column) -> Column:
    """Bucket a hash on a log scale, so small and large sampling fractions have the same relative precision."""
    return floor(_STEPS_PER_DOUBLING * log2(shiftrightunsigned(hash_col, 1) + 1.0))
