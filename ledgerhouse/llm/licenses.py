"""Detect licences in documents using conditional compression.

A block containing licence text compresses much better when that text is used as the compression
dictionary. Each block around a cue word is compressed against every template, the templates are
ranked by compression savings, and the top candidates are verified with an exact word-level diff.
A full licence text is located the same way by its opening, then compressed and compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ledgerhouse.llm.documents import doc_id, valid_utf8_text
from ledgerhouse.llm.license_templates import (
    LICENSE_CUE_PATTERN,
    DECISIVE_WORDS,
    NEGATIONS,
    SYNONYMS,
    TEMPLATES,
    Template,
)
from ledgerhouse.llm.tasks import Columns, map_slices

# Number of characters a candidate block extends beyond its first and last cues.
MARGIN = 300

# A template is compared if it achieves MIN_REDUCTION of its savings on its own text, and confirmed at MIN_SIMILARITY.
MIN_REDUCTION = 0.15
MIN_SIMILARITY = 0.8
ADDED_WORD_WEIGHT = 0.5

# Matches a run of letters or a dotted number. Punctuation, comment markers and line breaks are ignored.
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")

# From this level up, zstd uses optimal parsing on short blocks, so savings of a few bytes are measurable.
_COMPRESSION_LEVEL = 13

_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: long, stop: long, reduction: double, similarity: double, "
    "missing_words: array<string>, added_words: array<string>, status: string>>"
)


class Finding(NamedTuple):
    """A licence match spanning code points ``start`` to ``stop``, with its differences from the template.

    ``similarity`` is the fraction of template words matched; an added word is penalised half as much as a missing one.
    ``status`` is "confirmed" if the full template matches, "departs" if the opening matches but the rest differs
    in too many words, a number or a decisive word, and "title only" if only the title was compared.
    """

    license: str
    start: int
    stop: int
    reduction: float
    similarity: float
    missing_words: list[str]
    added_words: list[str]
    status: str


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: str = LICENSE_CUE_PATTERN,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, sorted distinct ``licenses`` and all ``findings``.

    ``cues`` is a case-insensitive regex that must match throughout every notice and opening. When
    matches overlap, the one with the most matching text is kept, with ties broken by compression
    savings. Within a full licence text, only notices of other licences are reported separately.
    Null or empty texts, and texts with no licence, produce two empty lists. Null ids and duplicate
    rows are preserved, empty input gives empty output, and no shuffle is required.
    """
    templates = tuple(templates)
    if undetectable := [
        template.license
        for template in templates
        if not re.search(cues, _get_search_text(template), re.IGNORECASE)
    ]:
        raise ValueError(
            f"No cue occurs in a wording of {', '.join(undetectable)}, so it would never be found"
        )

    def scan_slice(batch: pa.RecordBatch) -> Columns:
        scanner = _get_scanner(templates, cues)
        cue_mask = pc.match_substring_regex(
            batch["text"], cues, ignore_case=True
        ).to_pylist()
        findings = [
            scanner.scan(text.as_py()) if has_cue else []
            for text, has_cue in zip(batch["text"], cue_mask)
        ]
        return batch["doc_id"], findings

    texts = documents.select(doc_id(), valid_utf8_text())
    scanned = map_slices(
        texts, "text", scan_slice, f"doc_id long, findings {_FINDINGS_SCHEMA}"
    )
    return scanned.selectExpr(
        "doc_id", "array_sort(array_distinct(findings.license)) AS licenses", "findings"
    )


class LicenseScanner:
    """Scans individual texts for licences, using one compressor per template."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, cues: str = LICENSE_CUE_PATTERN
    ):
        self._cues = re.compile(cues, re.IGNORECASE)
        self._plain = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        self._wordings = [
            _TemplateMatcher(template, self._plain) for template in templates
        ]
        self._vocabulary = {
            word
            for template in templates
            for word in _normalize_words(
                _WORD_PATTERN.findall(_get_search_text(template))
            )
        }
        # Indentation and comment markers can make a match much longer than its template.
        self._reach = 2 * max(
            [MARGIN, *(len(_get_search_text(template)) for template in templates)]
        )
        # Cache results, since thousands of documents often share the same header.
        self._scan_block = lru_cache(maxsize=1024)(
            lambda block: list(self._findings(list(_WORD_PATTERN.finditer(block))))
        )

    def scan(self, text: str) -> list[Finding]:
        """Return the findings in ``text``, ordered by position."""
        matches = [
            (_shift_finding(finding, start), matcher)
            for start, stop in self._blocks(text)
            for finding, matcher in self._scan_block(text[start:stop])
        ]
        non_overlapping: list[tuple[Finding, _TemplateMatcher]] = []
        for match in sorted(matches, key=lambda match: match[0].start):
            if non_overlapping and match[0].start < non_overlapping[-1][0].stop:
                non_overlapping[-1] = max(non_overlapping[-1], match, key=_score_match)
            else:
                non_overlapping.append(match)
        return list(self._completed(text, non_overlapping))

    def _completed(
        self, text: str, matches: list[tuple[Finding, _TemplateMatcher]]
    ) -> Iterator[Finding]:
        """Extend each matched opening to the end of its licence text, or to the start of the next one."""
        end_by_license: dict[str, int] = {}
        for i, (finding, matcher) in enumerate(matches):
            if finding.start < end_by_license.get(finding.license, 0):
                continue
            if matcher.whole:
                later_matches = (matches[j] for j in range(i + 1, len(matches)))
                stop = next(
                    (
                        other.start
                        for other, other_matcher in later_matches
                        if matcher.ends_at(other_matcher)
                    ),
                    len(text),
                )
                finding = matcher.whole.compare_from(text, finding.start, stop)
            end_by_license[finding.license] = finding.stop
            yield finding

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around cues, splitting long spans into chunks that overlap by more than any search text."""
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if spans and cue.start() - MARGIN <= spans[-1][1]:
                spans[-1][1] = cue.end() + MARGIN
            else:
                spans.append([max(cue.start() - MARGIN, 0), cue.end() + MARGIN])
        for start, stop in spans:
            for chunk_start in range(
                start, max(stop - self._reach, start + 1), self._reach
            ):
                yield chunk_start, min(chunk_start + 2 * self._reach, stop)

    def _findings(
        self, block: list[re.Match]
    ) -> Iterator[tuple[Finding, _TemplateMatcher]]:
        """Yield the best confirmed match in a block, then recurse on the words before and after it."""
        if not block or not self._cues.search(
            block[0].string, block[0].start(), block[-1].end()
        ):
            return
        words = _normalize_words(word[0] for word in block)
        # Drop out-of-vocabulary words: no dictionary helps compress them, so they only add noise to the sizes.
        content = _encode_words([word for word in words if word in self._vocabulary])
        baseline_size = len(self._plain.compress(content))
        reductions = [
            (matcher.reduction(content, baseline_size), matcher)
            for matcher in self._wordings
        ]
        candidates = sorted(
            (entry for entry in reductions if entry[0] >= MIN_REDUCTION),
            key=lambda entry: -entry[0],
        )
        matches = (
            (matcher.confirm(block, words, reduction), matcher)
            for reduction, matcher in candidates
        )
        if best := max(
            (match for match in matches if match[0]), key=_score_match, default=None
        ):
            yield best
            yield from self._findings(
                [word for word in block if word.end() <= best[0].start]
            )
            yield from self._findings(
                [word for word in block if word.start() >= best[0].stop]
            )


class _TemplateMatcher:
    """Matches a template, or the opening of a ``whole`` one, by dictionary compression and a word-level diff."""

    def __init__(
        self, template: Template, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.whole = (
            _TemplateMatcher(template._replace(opening=""), baseline_compressor)
            if template.opening
            else None
        )
        self._license = template.license
        self._plain = baseline_compressor
        self._status = "title only" if template.title_only else "confirmed"
        self._words = _normalize_words(
            _WORD_PATTERN.findall(_get_search_text(template))
        )
        self._content = content = _encode_words(self._words)
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        )
        self._full_saving = max(
            len(baseline_compressor.compress(content))
            - len(self._compressor.compress(content)),
            1,
        )
        self._matcher = SequenceMatcher(b=self._words, autojunk=False)
        # Cache comparisons, since most licence files are verbatim copies.
        self._compare_cached = lru_cache(maxsize=32)(self._compare)

    def reduction(self, content: bytes, baseline_size: int) -> float:
        """Return the bytes this dictionary saves on a block, as a fraction of its savings on the template text."""
        return (
            baseline_size - len(self._compressor.compress(content))
        ) / self._full_saving

    def confirm(
        self, block: list[re.Match], words: list[str], reduction: float
    ) -> Finding | None:
        """Return the template's match in a block, or None if it is absent, negated or differs materially."""
        self._matcher.set_seq1(words)
        runs = _select_densest_runs(self._matcher.get_matching_blocks()[:-1])
        if not runs:
            return None
        start = runs[0].a
        finding = self._finding(block, words, runs, reduction)
        is_negated = (
            start > 0
            and words[start - 1] in NEGATIONS
            and block[start].start() - block[start - 1].end() == 1
        )
        return None if is_negated or finding.status == "departs" else finding

    def ends_at(self, other: _TemplateMatcher) -> bool:
        """Return whether ``other`` starts a new licence text, rather than a header quoted within this licence."""
        return (
            other.whole is not None and self.whole._content.find(other._content, 1) < 0
        )

    def compare_from(self, text: str, start: int, stop: int) -> Finding:
        """Diff the text from ``start`` against this template and return a finding regardless of similarity."""
        # Past this limit, the penalty for added words would exceed the score of a full match.
        max_words = int(len(self._words) * (1 + 1 / ADDED_WORD_WEIGHT))
        *_, last_word = islice(_WORD_PATTERN.finditer(text, start, stop), max_words)
        return _shift_finding(
            self._compare_cached(text[start : last_word.end()]), start
        )

    def _compare(self, text: str) -> Finding:
        block = list(_WORD_PATTERN.finditer(text))
        words = _normalize_words(word[0] for word in block)
        self._matcher.set_seq1(words)
        runs = _select_leading_runs(self._matcher.get_matching_blocks()[:-1])
        content = _encode_words(words[: runs[-1].a + runs[-1].size])
        return self._finding(
            block,
            words,
            runs,
            self.reduction(content, len(self._plain.compress(content))),
        )

    def _finding(
        self, block: list[re.Match], words: list[str], runs: list, reduction: float
    ) -> Finding:
        start = runs[0].a
        stop = runs[-1].a + runs[-1].size
        matched_in_block = {
            run.a + offset for run in runs for offset in range(run.size)
        }
        matched_in_template = {
            run.b + offset for run in runs for offset in range(run.size)
        }
        added = [words[i] for i in range(start, stop) if i not in matched_in_block]
        missing = [
            word for i, word in enumerate(self._words) if i not in matched_in_template
        ]
        similarity = len(matched_in_block) / (
            len(self._words) + ADDED_WORD_WEIGHT * len(added)
        )
        version_mismatch = any(word[0].isdigit() for word in missing)
        is_modified = (
            similarity < MIN_SIMILARITY
            or version_mismatch
            or DECISIVE_WORDS.intersection(missing + added)
        )
        span = block[start].start(), block[stop - 1].end()
        status = "departs" if is_modified else self._status
        return Finding(
            self._license, *span, reduction, similarity, missing, added, status
        )


def _select_densest_runs(runs: list) -> list:
    """Return the consecutive matching runs that maximise matched words minus the gap penalty."""
    best_runs = []
    best_score = 0
    current_runs = []
    score = 0
    for run in runs:
        penalty = (
            ADDED_WORD_WEIGHT * (run.a - current_runs[-1].a - current_runs[-1].size)
            if current_runs
            else 0
        )
        current_runs, score = (
            ([*current_runs, run], score - penalty + run.size)
            if score >= penalty
            else ([run], run.size)
        )
        if score >= best_score:
            best_runs, best_score = current_runs, score
    return best_runs


def _select_leading_runs(runs: list) -> list:
    """Return the prefix of ``runs`` that maximises matched words minus the gap penalty."""
    cumulative_matches = accumulate(run.size for run in runs)
    scores = [
        matched - ADDED_WORD_WEIGHT * (run.a + run.size - matched)
        for run, matched in zip(runs, cumulative_matches)
    ]
    return runs[: scores.index(max(scores)) + 1]


def _get_search_text(template: Template) -> str:
    return template.opening or template.wording


def _shift_finding(finding: Finding, offset: int) -> Finding:
    return finding._replace(start=offset + finding.start, stop=offset + finding.stop)


def _score_match(match: tuple[Finding, _TemplateMatcher]) -> tuple[float, float]:
    finding, _ = match
    return (finding.stop - finding.start) * finding.similarity, finding.reduction


def _normalize_words(words: Iterable[str]) -> list[str]:
    return [
        SYNONYMS.get(word, word)
        for word in (word.lower().removesuffix(".0") for word in words)
    ]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[Template, ...], cues: str) -> LicenseScanner:
    return LicenseScanner(templates, cues)
