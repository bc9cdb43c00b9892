"""Quality filters: thresholds on text statistics, compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from
Training Gopher" (2021). No shuffle is required, and each text costs one sort of its word trigrams.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgerhouse.llm.documents import WORD_PATTERN, doc_id, text_or_empty

SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words in each language. Other languages need their own stop word lists.
STOP_WORDS_BY_LANGUAGE = {
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a text feature count, or on its ratio to the count named by ``per``.

    Ratios are compared by cross-multiplication, so 0/0 never violates a bound.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        value = counts[self.count]
        denominator = counts[self.per] if self.per else lit(1)
        too_low = lit(False) if self.least is None else value < denominator * self.least
        too_high = lit(False) if self.most is None else value > denominator * self.most
        return too_low | too_high


# Rules that apply to every text, regardless of language or content type.
BASE_THRESHOLDS = (
    Threshold("length", "n_words", least=50),
    Threshold("repeated_words", "n_repeat_words", per="n_words", most=0.5),
)
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", least=3, most=10),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold("letterless_words", "n_letterless_words", per="n_words", most=0.2),
    Threshold("stop_words", "n_stop_words", per="n_words", least=0.02),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def evaluate_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, feature counts over its full ``text``, ``broken_rules`` and ``kept``.

    ==================== ===========================================================================
    n_words              runs of characters other than ASCII whitespace
    word_chars           code points in words
    n_symbols            characters matching ``SYMBOL_PATTERN``
    n_letterless_words   words with no letters
    n_stop_words         stop words, lowercase or capitalised
    n_repeat_words       words covered by a repeated trigram, including its first occurrence
    n_lines              non-blank lines; the counts below consider only these
    n_dup_lines          lines that duplicate an earlier line
    n_bullet_lines       lines that start with a bullet
    n_ellipsis_lines     lines that end in an ellipsis
    ==================== ===========================================================================

    Null or empty texts have all-zero counts and fail the length rule. There is no maximum length. Rows are
    evaluated independently, so null ids and duplicate rows are preserved, and empty input gives empty output.
    """
    return documents.select(doc_id(), _quality_result_expr(thresholds, stop_words))


def filter_by_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns."""
    evaluated = documents.select(
        struct("*").alias("document"), _quality_result_expr(thresholds, stop_words)
    )
    return evaluated.where("kept").select("document.*")


def _quality_result_expr(
    thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    """Build one expression that expands into all result columns, so downstream filters do not re-evaluate it."""

    def apply_thresholds(counts: Column) -> Column:
        rule_names = array(
            *(when(rule.is_broken(counts), rule.name) for rule in thresholds)
        ).cast("array<string>")
        violations = array_compact(rule_names)
        return counts.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(words.alias("words"), lines.alias("lines"))
    counts = _evaluate_once(
        tokenized,
        lambda fields: _count_text_features(
            text, fields["words"], fields["lines"], stop_words
        ),
    )
    return inline_outer(transform(array(counts), apply_thresholds))


def _count_text_features(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*([•‣◦▪]|[-*]\s)"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""

    def build_trigram(word: Column, i: Column) -> Column:
        space = lit(" ")
        return struct(
            concat(word, space, words[i + 1], space, words[i + 2]).alias("words"),
            i.alias("at"),
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(sorted_trigrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

        spans = transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda trigram: sequence(trigram["at"], trigram["at"] + 2),
        )
        return size(array_distinct(flatten(spans)))

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return _evaluate_once(
        sort_array(transform(start_words, build_trigram)), count_covered_words
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlining it in a lambda would re-evaluate it per element."""
    return transform(array(value), func)[0]
