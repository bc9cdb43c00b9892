"""Parse possibly malformed HTML into a stream of tag and word tokens, and record the spans of its text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Element categories, as defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)

_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Modifier classes such as has-sidebar and tag-ads do not identify the element's own role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A text block's span in the token stream and its markup-based classification.

    ``slot`` is a hash of the block's path of tags and classes, identifying its position in the site's template.
    """

    start: int
    stop: int
    slot: int
    in_article: bool
    is_furniture: bool


class Page(NamedTuple):
    tokens: list[str]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references and skipping comments, scripts, styles and other hidden content."""
    parser = _PageParser()
    # Browsers treat a marked section as a comment, whereas the standard library's parser may reject it.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    return parser.page()


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    slot: int = 0
    # Number of consecutive open inline elements, including this one.
    inline_run: int = 0
    hidden: bool = False
    in_link: bool = False
    # 2 inside an article, 1 elsewhere inside the main content, 0 outside.
    centrality: int = 0
    furniture: bool = False
    words: int = 0
    holds_headline: bool = False


@dataclass(slots=True)
class _BlockBuffer:
    """Accumulates the text fragments of the current block."""

    element: _Element
    pieces: list[str] = field(default_factory=list)
    only_links: bool = True


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._tokens: list[str] = []
        self._open = [_Element("")]
        self._open_tags: Counter[str] = Counter()
        self._elements: list[_Element] = []
        self._text: _BlockBuffer | None = None
        self._blocks: list[tuple[int, int, _Element, bool]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._end_block(f"<{tag} ")
            if tag not in VOID_TAGS:
                self._end_implied(tag)
        if tag not in VOID_TAGS:
            element = _build_element(tag, dict(attrs), self._open[-1])
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._end_block(f"</{tag} ")
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if (
            element.hidden
            or self.cdata_elem in NON_TEXT_TAGS
            or (self._text is None and data.isspace())
        ):
            return
        self._text = self._text or _BlockBuffer(element)
        self._text.pieces.append(data)
        if self._text.only_links and not element.in_link:
            self._text.only_links = not any(map(str.isalnum, data))

    def page(self) -> Page:
        self._end_block("</ ")
        self._settle_furniture()
        max_centrality = max(
            (
                element.centrality
                for *_, element, _ in self._blocks
                if not element.furniture
            ),
            default=0,
        )
        blocks = []
        for start, stop, element, only_links in self._blocks:
            is_boilerplate = (
                element.furniture
                or element.centrality < max_centrality
                or (only_links and not max_centrality)
            )
            blocks.append(
                Block(
                    start,
                    stop,
                    element.slot,
                    max_centrality > 0 and not is_boilerplate,
                    is_boilerplate,
                )
            )
        return Page(self._tokens, blocks)

    def _end_block(self, tag_token: str) -> None:
        """Flush the current block and append ``tag_token``, whose trailing space distinguishes it from any word."""
        if self._text:
            start = len(self._tokens)
            element = self._text.element
            self._tokens += "".join(self._text.pieces).split()
            element.words += len(self._tokens) - start
            if len(self._tokens) > start:
                self._blocks.append(
                    (start, len(self._tokens), element, self._text.only_links)
                )
            self._text = None
        self._tokens.append(tag_token)

    def _end_implied(self, tag: str) -> None:
        """Close any paragraph, list item or cell that ``tag`` implicitly ends, along with its open inline elements."""
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        stack_size = len(self._open)
        while depth := stack_size - 1 - self._open[stack_size - 1].inline_run:
            open_tag = self._open[depth].tag
            if open_tag != "p" and open_tag not in tags_to_close:
                break
            stack_size = depth
        while len(self._open) > stack_size:
            self._pop()

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants, exempting wrappers that contain the headline and most words."""
        for element in reversed(self._elements):
            element.parent.words += element.words
            element.parent.holds_headline |= element.holds_headline
        for element in self._elements:
            wraps_page = (
                element.holds_headline and 2 * element.words > self._open[0].words
            )
            may_wrap = element.tag == "form" or (
                element.tag not in BOILERPLATE_TAGS and element.tag != "header"
            )
            element.furniture = element.parent.furniture or (
                element.furniture and not (wraps_page and may_wrap)
            )


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    labels: tuple[str, ...] = ()
    hidden = parent.hidden or tag in NON_TEXT_TAGS
    if attributes:
        labels = _tokenize_labels(
            attributes.get("class"), attributes.get("id"), attributes.get("role")
        )
        hidden |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    centrality = (
        2
        if tag == "article"
        else int(tag == "main" or attributes.get("role") == "main")
    )
    # A header inside an article contains the headline, so it is not a site header.
    is_site_header = (tag == "header" or "header" in labels) and not parent.centrality
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or is_site_header
        or not BOILERPLATE_KEYWORDS.isdisjoint(labels)
    )
    is_block_level = tag not in INLINE_TAGS and tag not in ("html", "body")
    return _Element(
        tag,
        parent,
        slot=(
            xxh64_intdigest(" ".join((tag, *labels)).encode(), parent.slot) >> 1
            if is_block_level
            else parent.slot
        ),
        inline_run=parent.inline_run + 1 if tag in INLINE_TAGS else 0,
        hidden=hidden,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        centrality=max(parent.centrality, centrality),
        furniture=is_boilerplate and is_block_level,
        holds_headline=tag in ("h1", "main"),
    )


@lru_cache(maxsize=1024)
def _tokenize_labels(*labels: str | None) -> tuple[str, ...]:
    """Return the sorted, distinct words in an element's class, id and role values."""
    words = _LABEL_WORD_PATTERN.findall(
        _QUALIFIER_PATTERN.sub("", " ".join(filter(None, labels)))
    )
    return tuple(sorted({word.lower() for word in words if word.isalpha()}))
