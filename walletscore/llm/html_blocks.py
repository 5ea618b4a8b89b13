"""Parse an HTML page into text blocks, each with its link density and page zone."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Zones, from least to most likely to be main text: boilerplate, text outside the article container,
# text on a page with no article container, and text inside the container.
FURNITURE, BESIDE, UNMARKED, ARTICLE = range(4)

# Block-level elements, void elements (no end tag), and elements that render no prose.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("div section td".split())
_CLOSED_BY_SIBLING = frozenset("dd dt li td th".split())

# Tags, and keywords in a class, id or role, that identify boilerplate or the article container.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTAINER_WORDS = frozenset(
    "article articlebody content entry main post story".split()
)

# A class such as "has-sidebar" or "tag-social" describes the element's surroundings or topic.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:\S*[-_])?(?:has|with|no|tag|category)[-_]\S*")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Characters per word, used to estimate word counts for languages written without spaces.
_MAX_WORD_LENGTH = 12
# Fraction of a page's prose that a container must exceed to count as the article. The first applies
# to explicitly marked containers, the second to the fallback: the smallest one around the headline.
_MARKED_SHARE = 0.1
_UNMARKED_SHARE = 0.5
# Up to this word count, boilerplate around a headline is a site header rather than a page wrapper.
_WRAPPER_WORDS = 40


class TextBlock(NamedTuple):
    """A contiguous run of text between block-level tags."""

    zone: int
    heading: bool
    words: int
    link_density: float
    text: str = ""


class _ElementContext(NamedTuple):
    """Parser state that applies to the text inside an open element.

    ``mark`` is 2 inside ``<article>``, 1 inside another content container, and 0 otherwise.
    """

    tag: str = ""
    block: str = ""
    mark: int = 0
    furniture: bool = False
    form: bool = False
    link: bool = False
    unread: bool = False
    first_block: int = 0
    position: int = -1


def _build_child_context(
    parent: _ElementContext,
    tag: str,
    attribute_text: str,
    first_block: int,
    position: int,
) -> _ElementContext:
    attributes = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    identifiers = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = set(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", identifiers)))
    if tag in ("html", "body", "main") or parent.block == "pre":
        keywords = set()
    content_rank = (
        2
        if tag == "article"
        else int(tag == "main" or bool(keywords & _CONTAINER_WORDS))
    )
    is_page_header = (tag == "header" or "header" in keywords) and not (
        parent.mark or content_rank
    )
    is_boilerplate = (
        is_page_header
        or tag in _BOILERPLATE_TAGS
        or bool(keywords & _BOILERPLATE_WORDS)
    )
    is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    return _ElementContext(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        max(content_rank, parent.mark),
        is_boilerplate or (parent.furniture and tag != "main"),
        tag == "form" or (parent.form and not content_rank),
        parent.link or (tag == "a" and "href" in attributes),
        parent.unread or tag in _SKIPPED_TAGS or bool(is_hidden),
        first_block,
        position,
    )


class _BlockParser:
    """Tracks open elements to build text blocks, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self.contexts: list[_ElementContext] = []
        self.containers: list[range] = []
        self._furniture: dict[int, range] = {}
        self._open = [_ElementContext()]
        self._depths: Counter[str] = Counter()
        self._runs: list[tuple[str, _ElementContext]] = []

    def text(self, raw: str) -> None:
        if raw and not self._open[-1].unread:
            decoded = unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            self._runs.append((decoded, self._open[-1]))

    def start(self, tag: str, attribute_text: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
        if tag == "a" or (tag in _CLOSED_BY_SIBLING and self._open[-1].block == tag):
            self.end(tag)
        if tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _SKIPPED_TAGS and attribute_text.endswith("/")
        ):
            context = _build_child_context(
                self._open[-1], tag, attribute_text, len(self.blocks), position
            )
            self._open.append(context)
            self._depths[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close_block()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            element = self._open.pop()
            self._depths[element.tag] -= 1
            if element.tag in _CONTAINER_TAGS:
                self.containers.append(self._span(element))
            if element.furniture:
                self._furniture[element.position] = self._span(element)

    def _span(self, element: _ElementContext) -> range:
        return range(element.first_block, len(self.blocks))

    def close_block(self) -> None:
        runs, self._runs = self._runs, []
        if not runs:
            return
        prose_runs = [
            (run, context)
            for run, context in runs
            if not (context.furniture or context.form)
        ]
        is_prose = any(run.strip() for run, _ in prose_runs)
        runs = prose_runs if is_prose else runs
        if words := "".join(run for run, _ in runs).split():
            text = " ".join(words)
            link_chars = sum(
                len(" ".join(run.split())) for run, context in runs if context.link
            )
            context = max(runs, key=lambda run: len(run[0]))[1]
            word_count = max(len(words), len(text) // _MAX_WORD_LENGTH)
            zone = UNMARKED if is_prose else FURNITURE
            is_heading = context.block in _HEADINGS
            self.blocks.append(
                TextBlock(zone, is_heading, word_count, link_chars / len(text), text)
            )
            self.contexts.append(context)

    def wrappers(self) -> set[int]:
        """Return the start offsets of page wrappers misclassified as boilerplate.

        These contain the headline and most of the words, but are named after their other contents,
        as in ``content-sidebar-wrap``. The result is empty if the page has a headline or marked
        content outside its boilerplate.
        """
        prose_contexts = (
            context
            for block, context in zip(self.blocks, self.contexts)
            if block.zone != FURNITURE
        )
        if any(context.mark or context.block == "h1" for context in prose_contexts):
            return set()
        headline_indices = [
            i for i, context in enumerate(self.contexts) if context.block == "h1"
        ]
        cumulative_words = [
            0.0,
            *accumulate(
                block.words * (1 - block.link_density) for block in self.blocks
            ),
        ]
        word_threshold = max(_WRAPPER_WORDS, _UNMARKED_SHARE * cumulative_words[-1])
        unclosed_spans = {
            element.position: self._span(element)
            for element in self._open
            if element.furniture
        }
        return {
            position
            for position, span in (self._furniture | unclosed_spans).items()
            if cumulative_words[span.stop] - cumulative_words[span.start]
            > word_threshold
            and bisect_left(headline_indices, span.start)
            < bisect_left(headline_indices, span.stop)
        }

    def article(self) -> Container[int] | None:
        """Return the block indices of the highest-ranked container with enough prose, or None."""
        prose_words = [
            (block.zone != FURNITURE) * block.words * (1 - block.link_density)
            for block in self.blocks
        ]
        cumulative_words = [0.0, *accumulate(prose_words)]

        def find_marked_blocks(min_rank: int) -> set[int] | None:
            indices = {
                i for i, context in enumerate(self.contexts) if context.mark >= min_rank
            }
            return (
                indices
                if sum(prose_words[i] for i in indices)
                > _MARKED_SHARE * cumulative_words[-1]
                else None
            )

        headline_indices = (
            i for i, context in enumerate(self.contexts) if context.block == "h1"
        )
        headline_index = next((i for i in headline_indices if prose_words[i]), -1)
        headline_containers = (
            span
            for span in self.containers
            if headline_index in span
            and 1 < len(span) < len(prose_words)
            and cumulative_words[span.stop] - cumulative_words[span.start]
            > _UNMARKED_SHARE * cumulative_words[-1]
        )
        return (
            find_marked_blocks(2)
            or find_marked_blocks(1)
            or next(headline_containers, None)
        )


def _parse_page(html: str, wrapper_offsets: Container[int] = ()) -> _BlockParser:
    """Parse a page, ignoring the attributes of elements that start at ``wrapper_offsets``."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attribute_text = markup.groups()
        if tag and closing_slash:
            parser.end(tag.lower())
        elif tag:
            attribute_text = (
                "" if markup.start() in wrapper_offsets else attribute_text.lower()
            )
            parser.start(tag.lower(), attribute_text, markup.start())
    parser.text(html[position:])
    parser.close_block()
    return parser


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _parse_page(html)
    if wrapper_offsets := parser.wrappers():
        parser = _parse_page(html, wrapper_offsets)
    if (article_indices := parser.article()) is None:
        return parser.blocks
    zones = (
        ARTICLE if i in article_indices else BESIDE for i in range(len(parser.blocks))
    )
    return [
        block if block.zone == FURNITURE else block._replace(zone=zone)
        for block, zone in zip(parser.blocks, zones, strict=True)
    ]
