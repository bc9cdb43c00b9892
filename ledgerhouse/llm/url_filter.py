"""Allow or block pages by URL using explicit rules, falling back to a trained model when no rule matches."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, coalesce, col, lit, split, when

from ledgerhouse.functions.columns import alias_columns
from ledgerhouse.llm.url_model import UrlModel
from ledgerhouse.llm.urls import url_host, url_path

# Hostname keywords that indicate gambling, drug sales, adult, advertising and spam sites.
BLOCKED_HOST_KEYWORDS = (
    "bet bets betting casino poker slots pharmacy pills viagra adult escort porn xxx ads adserver tracker spam warez"
).split()


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` (which must be lowercase) or any subdomain, if the URL path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is null and
    the URL is blocked if its score exceeds ``threshold``. Null or malformed URLs have an empty host and path
    and fall back to the model; long URLs are not truncated. Rows are classified independently, so null ids
    and duplicate rows pass through, and empty input produces empty output. ``pages`` is not shuffled.
    """
    scored = model.scores(pages.select("page_id", "url"))
    url = col("row.url")
    host = col("host")
    path = col("path")
    parsed = scored.select(
        "row.page_id",
        "block_score",
        *alias_columns(host=url_host(url), path=url_path(url)),
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    rule_names = [when(rule.fits(host, path), str(rule)) for rule in sorted_rules]
    verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    prediction = when(col("block_score") > threshold, "block").otherwise("allow")
    decision = alias_columns(
        rule=coalesce(*rule_names, lit(None).cast("string")),
        verdict=coalesce(*verdicts, prediction),
    )
    return parsed.select("page_id", "host", "path", *decision, "block_score")


def label_by_host_words(
    pages: DataFrame, keywords: Collection[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: a ``url`` is ``blocked`` if any word in its host is a keyword.

    The keywords are not model features. The model learns the lexical patterns of these URLs and generalizes to similar ones.
    """
    host_words = split(url_host(col("url")), "[^a-z]+")
    return pages.select(
        "url",
        arrays_overlap(host_words, lit(list(keywords)).cast("array<string>")).alias(
            "blocked"
        ),
    )
