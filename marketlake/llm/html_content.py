"""Extract the main text of web pages by tag-path ratios.

A page is read as a list of text blocks, each with the path of block elements
from the root to it. Text length and punctuation are summed per path, since the
paragraphs of an article share a path that menus and captions don't. The path
ratios are smoothed over neighbouring blocks, fused to one score, and a
threshold selects the content paths. All other blocks of the article around them,
like headings and lists of links, come with them. Elements that say what they are (menus, footers,
forms, adverts, comments and so on) take no part. A form or a class name can
also wrap the whole article, so these only count where the article is elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.columns import schema_with

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟।]")

RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | {"p", "pre", "blockquote", "li", "dt", "dd"}
# An opening tag of these ends an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}

ASIDE_TAGS = frozenset("head nav footer aside menu dialog button select svg object audio video canvas".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
# Words in a class or id that mark an element as something beside the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adbox|adsbygoogle|banner|sponsor(?:ed)?|promo(?:tion)?|side-?bar|menu|nav|navbar|navigation|bread-?crumbs?|"
    r"footer|site-?header|page-?header|masthead|topbar|cookies?|consent|gdpr|notice|notification|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|"
    r"login|share|sharing|social|related|recommended|recommendations|comments?|disqus|respond|replies|widget|search|pagination|pager|copyright|toolbar|skip-link)(?:$|[\s_-])",
    re.I,
)
# Of these, what only an advert, a notice or replies are called. The other words are also what articles write about.
SURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adbox|adsbygoogle|sponsor(?:ed)?|cookies?|consent|gdpr|newsletter|subscribe|signup|comments?|disqus|respond|replies)(?:$|[\s_-])", re.I
)
REPLY_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|replies)(?:$|[\s_-])", re.I)

# How an element is marked: never content, or only if it doesn't wrap the article.
ALWAYS, REPLIES, UNLESS_WRAPPER = 1, 2, 3
# A wrapper holds more than this share of the page's unlinked text, or an article of at least this share of the longest one.
# Replies are often longer than what they reply to.
WRAPPER_SHARES = {REPLIES: (0.9, 1.0), UNLESS_WRAPPER: (0.5, 0.25)}
# An article with less than this share of the story is a card.
CARD_SHARE = 0.25
# The innermost element with this share of the content is the article, if no element is named so.
CONTAINER_SHARE = 2 / 3


class _Element:
    __slots__ = ("tag", "step", "parent", "mark", "beside", "inline", "article", "main", "size", "longest", "articles", "mains")

    def __init__(self, tag: str, step: str, parent: _Element | None, mark: int) -> None:
        self.tag, self.step, self.parent, self.mark = tag, step, parent, mark
        self.beside = mark == ALWAYS or parent is not None and parent.beside
        # In a marked element that is no block, so that closing tags must be matched with all opening ones.
        self.inline = bool(mark and not step) or parent is not None and parent.inline
        # The outermost article and the main element around the text.
        self.article: _Element | None = parent and parent.article or (self if tag == "article" else None)
        self.main: _Element | None = parent and parent.main or (self if tag == "main" else None)
        # Unlinked text, the longest article's text, and the articles and main elements with text.
        self.size = self.longest = self.articles = self.mains = 0


class _Block:
    __slots__ = ("path", "text", "linked", "element")

    def __init__(self, path: tuple[str, ...], text: str, linked: int, element: _Element | None) -> None:
        self.path, self.text, self.linked, self.element = path, text, min(linked, len(text)), element

    @property
    def article(self) -> bool:
        return self.element is not None and bool(self.element.article or self.element.main)


def _mark(tag: str, attributes: str, parent: _Element | None) -> int:
    """How the element says that it is something beside the article; 0 if it doesn't."""
    in_article = parent is not None and bool(parent.article or parent.main)
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return ALWAYS
    mark = UNLESS_WRAPPER if tag in ("form", "fieldset") else 0
    if not attributes or tag in ("html", "body"):
        return mark
    # The class of an article often holds its topics. An article inside another one is a comment or a teaser.
    named = tag != "main" and tag not in HEADINGS and (tag != "article" or parent is not None and parent.article is not None)
    # Headings, sections and paragraphs of an article are often named after their own words.
    names = SURE_NAMES if in_article and tag in TEXT_TAGS | {"section"} else ASIDE_NAMES
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "role" and value.lower() in ASIDE_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return ALWAYS
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return ALWAYS
        if named and name in ("class", "id") and names.search(value):
            mark = REPLIES if mark == REPLIES or REPLY_NAMES.search(value) else UNLESS_WRAPPER
        elif name == "role" and value.lower() == "form":
            mark = mark or UNLESS_WRAPPER
    return mark


def _without_marked(blocks: list[_Block], elements: list[_Element]) -> list[_Block]:
    """Drop the blocks in marked elements that don't wrap the article. ``elements`` has parents before their children."""
    if not any(e.mark in WRAPPER_SHARES for e in elements):
        return blocks
    page = _Element("", "", None, 0)
    for b in blocks:
        (b.element or page).size += len(b.text) - b.linked
    for e in reversed(elements):
        if e.tag == "article":
            e.longest = e.size
            e.articles += e.size > 0
        elif e.tag == "main":
            e.mains += e.size > 0
        around = e.parent or page
        around.size += e.size
        around.longest = max(around.longest, e.longest)
        around.articles += e.articles
        around.mains += e.mains
    for e in elements:
        if e.mark in WRAPPER_SHARES and not e.mains:
            of_text, of_article = WRAPPER_SHARES[e.mark]
            has_article = 0 < of_article * page.longest <= e.longest
            # A single article elsewhere is the page's own, however short; several may be mere cards.
            others = page.articles - e.articles
            only_cards = not page.mains and (not others or others > 1 and page.longest < CARD_SHARE * e.size)
            e.beside |= not has_article and not (only_cards and e.size > of_text * page.size)
        e.beside |= e.parent is not None and e.parent.beside
    return [b for b in blocks if not (b.element and b.element.beside)]


def text_blocks(page: str) -> list[_Block]:
    """Text blocks of a page in order, without those in elements beside the article. Bad nesting is mended as browsers do, roughly."""
    found: list[_Block] = []
    elements: list[_Element] = []
    stack: list[_Element] = []
    parts: list[str] = []
    linked = links = at = 0

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text and not (stack and stack[-1].beside):
            found.append(_Block(tuple(e.step for e in stack if e.step), text, linked, stack[-1] if stack else None))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(text)

    while True:
        markup = _MARKUP.search(page, at)
        add(page[at : markup.start() if markup else len(page)])
        if not markup:
            break
        at = markup.end()
        closing, tag, attributes = markup[1] or markup[4], (markup[2] or markup[5] or "").lower(), markup[3] or markup[6] or ""
        if not tag:
            continue
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in VOID or tag in ("td", "th"):
            parts.append(" ")
            if tag == "hr":
                close_block()
            continue
        block = tag in BLOCKS
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                if any(e.step or e.mark for e in stack[depth:]):
                    close_block()
                del stack[depth:]
            continue
        if block:
            close_block()
            # A missing </head> must not hide the page.
            ends = {"p", "head"} | (HEADINGS if tag in HEADINGS else SIBLINGS.get(tag, set()))
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag in ends:
                    del stack[i:]
                    break
                if stack[i].step:
                    break
        parent = stack[-1] if stack else None
        mark = 0 if parent and parent.beside else _mark(tag, attributes, parent)
        if mark and not block:
            close_block()
        if block or mark or parent and parent.inline:
            stack.append(_Element(tag, tag if block else "", parent, mark))
            elements.append(stack[-1])
    close_block()
    return _without_marked(found, elements)


def _path_scores(blocks: list[_Block]) -> dict[tuple[str, ...], float]:
    """Smoothed ratio of unlinked text and punctuation per path."""
    totals: dict[tuple[str, ...], list[float]] = {}
    for b in blocks:
        own = totals.setdefault(b.path, [0, 0, 0, 0])
        for i, value in enumerate((1, len(b.text), len(_PUNCTUATION.findall(b.text)), b.linked)):
            own[i] += value
    # Text and punctuation per node of the path, without what is linked.
    ratio = {path: (log1p((size - linked) / n) * (1 + log1p(marks / n))) * (1 - linked / size) for path, (n, size, marks, linked) in totals.items()}
    raw = [ratio[b.path] for b in blocks]
    padded = [raw[0], *raw, raw[-1]]
    smooth: dict[tuple[str, ...], list[float]] = {}
    for i, b in enumerate(blocks):
        smooth.setdefault(b.path, []).append((padded[i] + 2 * padded[i + 1] + padded[i + 2]) / 4)
    return {path: (ratio[path] * sum(values) / len(values)) ** 0.5 for path, values in smooth.items()}


def _around_story(blocks: list[_Block]) -> list[_Block]:
    """Restrict the blocks to article and main elements if the story is in one; if not, drop articles that are mere cards beside it."""
    if len({b.article for b in blocks}) < 2:
        return blocks
    scores = _path_scores(blocks)
    places = [b.element.article or b.element.main if b.article else b.path for b in blocks]
    weights: dict[_Element | tuple[str, ...], float] = {}
    for b, place in zip(blocks, places):
        weights[place] = weights.get(place, 0) + (len(b.text) - b.linked) * scores[b.path]
    story = max(weights, key=weights.get)
    if isinstance(story, _Element):
        return [b for b in blocks if b.article]
    cards = {place for place, weight in weights.items() if isinstance(place, _Element) and weight < CARD_SHARE * weights[story]}
    # A single short article may be what the page is about.
    return [b for b, place in zip(blocks, places) if place not in cards] if len(cards) > 1 else blocks


def _ancestors(element: _Element | None) -> Iterator[_Element]:
    while element is not None and element.tag not in ("html", "body"):
        yield element
        element = element.parent


def _containers(content: list[_Block]) -> set[_Element]:
    """The elements that are the article: those named so, or else the innermost one around most of the content."""
    named: dict[_Element, int] = {}
    plain: dict[_Element, int] = {}
    total = 0
    for b in content:
        size = len(b.text) - b.linked
        total += size
        if b.article:
            place = b.element.article or b.element.main
            named[place] = named.get(place, 0) + size
        elif b.element:
            for e in _ancestors(b.element.parent if b.element.tag in TEXT_TAGS else b.element):
                plain[e] = plain.get(e, 0) + size
    most = {e for e, size in plain.items() if size >= CONTAINER_SHARE * total}
    found = most - {e.parent for e in most}
    # Around articles, a main element also holds lists of other pages.
    largest = max(named.values(), default=0)
    return found | {e for e, size in named.items() if e.tag == "article" or size == largest}


def _in_article(blocks: list[_Block], content: list[_Block]) -> list[bool]:
    """Whether each block lies in the article around the content or is a heading above it."""
    containers = _containers(content)
    inside = [any(e in containers for e in _ancestors(b.element)) for b in blocks]
    if True in inside:
        around = {e for c in containers for e in _ancestors(c.parent)}
        first = inside.index(True)
        for i in range(first - 1, -1, -1):
            b = blocks[i]
            inside[i] = bool(HEADINGS.intersection(b.path[-1:])) and (inside[i + 1] or b.element.parent in around)
    return inside


def main_text(page: str) -> str:
    """Content blocks of a page, joined by an empty line."""
    blocks = _around_story(text_blocks(page))
    if not blocks:
        return ""
    scores = _path_scores(blocks)
    threshold = max(scores.values()) / 2
    content = {path for path, score in scores.items() if score >= threshold}
    containers = {path[:-1] for path in content}
    totals: dict[tuple[str, ...], list[int]] = {}
    for b in blocks:
        own = totals.setdefault(b.path, [0, 0])
        own[0] += len(b.text)
        own[1] += b.linked
    inside = _in_article(blocks, [b for b in blocks if b.path in content])
    for path, (size, linked) in totals.items():
        if linked <= size / 2 and any(path[: len(c)] == c for c in containers):
            content.add(path)
    return "\n\n".join(b.text for b, kept in zip(blocks, inside) if kept or b.path in content)


def _texts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "") for page in batch.column(column).to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``, the main text of the whole page in ``column``, to ``pages``.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by an empty line. A null or empty page, or one
    without content, has an empty text. An existing column ``text`` is
    replaced, so the pages must be in a column of another name.
    """
    pages = pages.drop("text")
    return pages.mapInArrow(lambda b: _texts(b, column), schema_with(pages, "text string"))
