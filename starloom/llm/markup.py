"""Tokenise HTML into tags and text runs, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import StrEnum
from html import unescape
from typing import NamedTuple

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS - {"br"}, {"p"}),
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    "li": {"p", "li"},
    "a": {"a"},
}
# Elements whose content is never part of an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
# Keywords in a class, id, role or itemprop attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply search share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Boilerplate keywords that can also be a section's topic, as in the id "binary-search".
_TOPIC_WORDS = frozenset("alert dialog modal search share social".split())
# Names with these prefixes, such as "no-ads" and "tag-social", do not indicate boilerplate.
_QUALIFIERS = frozenset("category has no tag with without".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LANDMARKS = ("article", "main", "h1")
# An article with at most this fraction of the words in <main> (or the page) is a teaser.
_TEASER_RATIO = 0.15
# An article with fewer words of its own is just a wrapper for nested articles, as in a live blog.
_FRAME_WORDS = 25

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title(?!\s*+/>)|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python's integer string conversion limit rejects numbers with several thousand digits.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Zone(StrEnum):
    """A text run's context. ``BESIDE`` is outside the article, and ``FURNITURE`` is boilerplate."""

    PLAIN = "plain"
    LINK = "link"
    BESIDE = "beside"
    FURNITURE = "furniture"


class Token(NamedTuple):
    """A tag or a text run. For text, ``kind`` is its zone.

    ``marked`` indicates whether the token is inside the element that the page marks up as its
    article. It is None if the page has no such element.
    """

    kind: str
    text: str
    words: int
    breaks: bool
    marked: bool | None


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    hinted: bool = False
    header: bool = False
    silent: bool = False
    own_words: int = 0
    furniture: bool = False
    link: bool = False
    marked: bool | None = None

    @property
    def zone(self) -> Zone:
        if self.furniture:
            return Zone.FURNITURE
        if self.marked is False:
            return Zone.BESIDE
        return Zone.LINK if self.link else Zone.PLAIN

    @property
    def kind(self) -> str:
        if self.furniture:
            return Zone.FURNITURE
        return self.name if self.name in BLOCK_TAGS or self.name == "a" else "inline"


def tokenize_html(html: str) -> list[Token]:
    """Return tokens in document order, omitting tags nested inside boilerplate such as menus."""
    elements, events = _parse_elements(html)
    _clear_wrapper_hints(elements)
    _propagate_zones(elements)
    if article := _find_article(elements):
        elements[0].marked = False
        for element in elements[1:]:
            element.marked = element is article or element.parent.marked
        article_elements = [element for element in elements if element.marked]
        _hoist_headline(article_elements)
        _flag_comments(article_elements)
        _propagate_zones(article_elements)

    tokens = []
    for element, tag_prefix, text, n_words in events:
        if not tag_prefix:
            tokens.append(Token(element.zone, text, n_words, False, element.marked))
        elif not element.parent.furniture and not element.silent:
            kind = f"{tag_prefix}{element.kind}>"
            tokens.append(
                Token(kind, "", 0, element.name in BLOCK_TAGS, element.parent.marked)
            )
    return tokens


def _parse_elements(
    html: str,
) -> tuple[list[_Element], list[tuple[_Element, str, str, int]]]:
    """Parse HTML into elements (parents first) and tag or text events, each with its element."""
    elements = [_Element("", None)]
    stack = [elements[0]]
    open_counts = Counter()
    events = []
    # Open elements, excluding inline formatting, which closes implicitly with its enclosing block.
    containers = [elements[0]]

    def close_element(name: str) -> _Element:
        """Close the innermost open element with this name, along with its open descendants."""
        while True:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element is containers[-1]:
                containers.pop()
            if element.name == name:
                return element

    def add_text(text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
        n_words = len(text.split())
        stack[-1].own_words += n_words
        events.append((stack[-1], "", text, n_words))

    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position = match.end()
        _, closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if closing and open_counts[name]:
            events.append((close_element(name), "</", "", 0))
        elif not closing or name in ("p", "br"):
            while containers[-1].name in _IMPLIED_END_TAGS.get(name, ()):
                close_element(containers[-1].name)
            # In a code block, a class such as "comment" is syntax highlighting, not boilerplate.
            is_code_span = name == "span" and (
                open_counts["pre"] or open_counts["code"]
            )
            hints = set() if is_code_span else _boilerplate_hints(name, attributes)
            element = _Element(name, stack[-1], bool(hints), hints == {"header"})
            elements.append(element)
            events.append((element, "<", "", 0))
            if not (
                closing
                or name in _VOID_TAGS
                or name == "svg"
                and attributes.endswith("/")
            ):
                stack.append(element)
                open_counts[name] += 1
                if name in _IMPLIED_END_TAGS or element.hinted:
                    containers.append(element)
    if position < len(html):
        add_text(html[position:])
    return elements, events


def _boilerplate_hints(name: str, attributes: str) -> set[str]:
    """Return the boilerplate indicators found in an element's tag name and attributes."""
    hints = {name} if name in _BOILERPLATE_TAGS else set()
    if not attributes or name in ("html", "body", "main"):
        return hints
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role", "itemprop"):
            for words in filter(None, map(_split_name, value.split())):
                is_slug = attribute == "id" and _is_heading_slug(name, words)
                if not is_slug and words[0] not in _QUALIFIERS:
                    hints |= _BOILERPLATE_WORDS.intersection(words)
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hints.add("hidden")
    return hints


def _is_heading_slug(name: str, words: list[str]) -> bool:
    """Whether an element's id seems made from a heading, which may well be "Binary search"."""
    if _BOILERPLATE_WORDS.issuperset(words):
        return False
    if name == "section":
        return _BOILERPLATE_WORDS.intersection(words) <= _TOPIC_WORDS
    return name in _HEADINGS


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _propagate_zones(elements: list[_Element]) -> None:
    for element in elements[1:]:
        element.furniture = element.hinted or element.parent.furniture
        element.link = element.name == "a" or element.parent.link


def _count_subtree_words(elements: list[_Element]) -> Counter[_Element]:
    """Count the words in each element's subtree, excluding descendants flagged as boilerplate."""
    word_counts = Counter({element: element.own_words for element in elements})
    for element in reversed(elements[1:]):
        if not element.furniture:
            word_counts[element.parent] += word_counts[element]
    return word_counts


def _clear_wrapper_hints(elements: list[_Element]) -> None:
    """Clear boilerplate hints on wrappers like ``<div class="sidebar-left">`` or a page-wide form.

    A wrapper contains the page's ``main``, its only ``article``, or its headline and most words.
    """
    articles, mains, headlines = (
        [e for e in elements if e.name == n] for n in _LANDMARKS
    )
    word_counts = _count_subtree_words(elements)
    only_article = articles if len(articles) == 1 and not articles[0].hinted else []
    for element in (mains[:1] or only_article) + headlines[-1:]:
        min_words = word_counts[elements[0]] * 2 / 3 if element.name == "h1" else 0
        while element := element.parent:
            if word_counts[
                element
            ] >= min_words and element.name not in _BOILERPLATE_TAGS - {"form"}:
                element.hinted = False


def _find_article(elements: list[_Element]) -> _Element | None:
    """Return the non-teaser ``article`` with the most words, falling back to ``main``."""
    counts = _count_subtree_words(elements)
    best = None
    for name, min_ratio in (("main", 0), ("article", _TEASER_RATIO)):
        threshold = min_ratio * counts[best or elements[0]]
        candidates = (e for e in elements if e.name == name and not e.furniture)
        best = max(
            (e for e in candidates if counts[e] > threshold),
            key=counts.get,
            default=best,
        )
    return best


def _flag_comments(article_elements: list[_Element]) -> None:
    """Flag articles nested in ``article_elements[0]`` as user comments, following the HTML spec."""
    root, *descendants = article_elements
    nested_articles = [
        element for element in descendants if element.name == root.name == "article"
    ]
    if not nested_articles:
        return
    for element in nested_articles:
        element.furniture = True
    if _count_subtree_words(article_elements)[root] >= _FRAME_WORDS:
        for element in nested_articles:
            element.hinted = True


def _hoist_headline(article_elements: list[_Element]) -> None:
    """Move the headline out of the article's header, leaving the date and author as boilerplate.

    The header is set to ``silent`` so that its tags do not separate the headline from the body.
    """
    headline = next(
        (element for element in article_elements if element.name in _HEADINGS), None
    )
    if headline is None or not headline.furniture:
        return
    path = [headline]
    while path[-1].parent.furniture:
        path.append(path[-1].parent)
    if all(element.header or not element.hinted for element in path):
        headline.hinted, headline.parent = False, path[-1].parent
        path[-1].silent = path[-1] is not headline
