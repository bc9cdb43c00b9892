"""A gradient-boosted tree classifier that scores URLs using only features of the URL string.

The trees are trained with Spark ML on a bounded sample and then compiled into CASE expressions,
so scoring needs only a projection of built-in functions and one small broadcast join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    struct,
    substring_index,
    xxhash64,
)

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.llm.documents import text_or_empty
from ledgerhouse.llm.urls import url_host, url_path, url_query
from ledgerhouse.session import materialize

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "host_hyphens": "regexp_count(host, '-')",
    "parameters": "regexp_count(query, '[^&;]+')",
    "parameter_length": "length(query)",
    "suffix_length": "length(substring_index(host, '.', -1))",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*+)$', 1))",
}
FEATURES = (
    *LEXICAL_FEATURES,
    "url_entropy",
    "host_entropy",
    "suffix_share",
    "suffix_block_rate",
)

# Pseudo-count used to smooth each suffix's block rate toward the global block rate.
SUFFIX_SMOOTHING = 20

# Matches a split or leaf in a fitted tree's debug string, which lists nodes in pre-order.
_TREE_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier. ``score`` is SQL over ``FEATURES``; ``suffixes`` has at most one narrow row per training example."""

    score: str
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def train(
        cls,
        labeled_urls: DataFrame,
        max_examples: int = 100_000,
        num_trees: int = 12,
        max_depth: int = 3,
    ) -> UrlModel:
        """Train on up to ``max_examples`` distinct ``url`` values, sampled by hash, with the boolean label ``blocked``.

        Rows with a null in either column are ignored, and a URL with conflicting labels counts as blocked.
        If the sample has only one class, the model always predicts it; if it is empty, all URLs are allowed.
        """
        sample = materialize(
            _sample_by_hash(
                labeled_urls.select("url", "blocked").dropna(), max_examples
            )
        )
        num_examples, block_rate = sample.selectExpr(
            "count(*)", "coalesce(avg(label), 0D)"
        ).first()
        suffix_stats = summarize(
            sample.withColumn("suffix", _suffix_key(url_host(col("url")))),
            ["suffix"],
            suffix_share=count("*") / max(num_examples, 1),
            suffix_block_rate=(F.sum("label") + SUFFIX_SMOOTHING * block_rate)
            / (count("*") + SUFFIX_SMOOTHING),
        )
        if block_rate in (0, 1):
            return cls(f"{block_rate}D", suffix_stats, block_rate)

        features = _with_features(sample, suffix_stats, block_rate).select(
            "row.label", *FEATURES
        )
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(materialize(features))
        model = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=0,
            checkpointInterval=-1,
        ).fit(vectors)
        terms = zip(
            model.treeWeights,
            (
                _tree_sql(_TREE_NODE_PATTERN.finditer(tree.toDebugString))
                for tree in model.trees
            ),
        )
        margin = " + ".join(f"{weight}D * {tree}" for weight, tree in terms)
        return cls(f"1 / (1 + exp(-2 * ({margin})))", suffix_stats, block_rate)

    def scores(self, df: DataFrame) -> DataFrame:
        """Return each input ``row`` as a struct with the ``block_score`` (0 to 1) of its ``url``. Null URLs count as empty."""
        return _with_features(df, self.suffixes, self.block_rate).selectExpr(
            "row", f"{self.score} AS block_score"
        )


def _sample_by_hash(labeled_urls: DataFrame, sample_size: int) -> DataFrame:
    """Sample distinct URLs by hash, prefiltering to about twice ``sample_size`` to limit the shuffle and sort."""
    (num_urls,) = labeled_urls.select(approx_count_distinct("url")).first()
    hash_fraction = shiftrightunsigned(xxhash64("url"), 1) / 2.0**63
    candidates = labeled_urls.where(hash_fraction <= 2 * sample_size / max(num_urls, 1))
    return (
        summarize(candidates, ["url"], label="double(any(blocked))")
        .orderBy(hash_fraction, "url")
        .limit(sample_size)
    )


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    url = text_or_empty("url")
    parsed = df.select(
        url,
        *alias_columns(
            row=struct("*"),
            host=url_host(url),
            path=url_path(url),
            query=url_query(url),
        ),
    )
    return derive(
        parsed.withColumn("suffix", _suffix_key(col("host"))).join(
            broadcast(suffix_stats), "suffix", "left"
        ),
        **LEXICAL_FEATURES,
        url_entropy=_entropy_sql("url"),
        host_entropy=_entropy_sql("host"),
        suffix_share="coalesce(suffix_share, 0D)",
        suffix_block_rate=coalesce("suffix_block_rate", lit(block_rate)),
    )


def _suffix_key(host: Column) -> Column:
    """Hash the host's last label into a fixed-size join key, since the label can be arbitrarily long."""
    return xxhash64(substring_index(host, ".", -1))


def _entropy_sql(column: str) -> str:
    """Build a SQL expression for the Shannon entropy of a string column, in bits per character."""
    distinct_chars = f"array_distinct(regexp_extract_all({column}, '(?s).', 0))"
    probabilities = f"transform({distinct_chars}, c -> 1 - length(replace({column}, c)) / length({column}))"
    return (
        f"aggregate({probabilities}, 0D, (bits, share) -> bits - share * log2(share))"
    )


def _tree_sql(nodes: Iterator[re.Match]) -> str:
    node = next(nodes)
    if node["value"]:
        return f"{node['value']}D"
    condition = f"{FEATURES[int(node['feature'])]} <= {node['threshold']}D"
    return f"CASE WHEN {condition} THEN {_tree_sql(nodes)} ELSE {_tree_sql(nodes)} END"
