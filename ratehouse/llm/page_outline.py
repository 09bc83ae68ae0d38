"""HTML parsing into nested containers and text blocks, with boilerplate detection. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Block-level elements, which group or separate text. All others are treated as inline.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section select summary table td th tr ul
    """.split())
# Void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Document-level elements, whose classes are ignored.
_DOCUMENT_TAGS = frozenset("html head body".split())
# The open elements that each start tag implicitly closes. Every block-level tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Elements that can contain an article.
_CONTAINER_TAGS = frozenset("article center div form main section table td".split())

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget
    """.split())
# Tags and keywords that indicate main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes starting with one of these words describe the layout or topic (e.g. "has-sidebar") and are ignored.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
# Boilerplate that is not reclassified as an article wrapper just because it contains a headline.
_HEADER_WORDS = frozenset("banner header masthead".split())

_MARKUP_PATTERN = re.compile(
    r"""
    <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe|svg)(?![\w-])[^<>]*(?<!/)>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][\w:-]*)(?![\w:-])((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>=]+|=)*)>?
    | <[!?][^<>]*>?
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning `blocks[first:end]`. `step` is its DOM path segment: the tag and normalised class."""

    tag: str
    step: str
    parent: Element | None
    first: int
    end: int = 0
    classes: tuple[str, ...] = ()
    words: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_furniture: bool = False
    # Non-link character counts for the element's own blocks and for its entire subtree.
    own_chars: int = 0
    all_chars: int = 0
    landmarks: set[str] = field(default_factory=set)

    @property
    def is_container(self) -> bool:
        return self.parent is None or self.tag in _CONTAINER_TAGS

    @property
    def is_content(self) -> bool:
        return self.tag in _CONTENT_WORDS or not self.words.isdisjoint(_CONTENT_WORDS)


@dataclass(slots=True)
class TextBlock:
    """A block of whitespace-collapsed text, with its enclosing element and link character count."""

    text: str
    element: Element
    link_chars: int


class PageOutline:
    """A parsed page, with `elements` in pre-order (root at index 0) and text `blocks` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", None, 0)]
        self.blocks: list[TextBlock] = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        # Tag and nesting depth of the inline boilerplate element being skipped.
        self._muted, self._muted_depth = "", 0
        parts = _MARKUP_PATTERN.split(html)
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(parts[-1])
        self._end_block()
        while self._open:
            self._close()
        self._mark_furniture()

    def _add_text(self, text: str) -> None:
        if not self._muted_depth:
            self._pieces.append(text := unescape(text))
            if self._in_link:
                self._link_chars += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            self._open = Element(tag, tag, self._open, len(self.blocks))
            if attributes:
                self._open.classes, self._open.words, self._open.is_hidden = (
                    _parse_attributes(attributes)
                )
            if self._open.classes:
                self._open.step += "." + "-".join(_tokenize_name(self._open.classes[0]))
            self.elements.append(self._open)
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif self._muted_depth:
            self._muted_depth += tag == self._muted
        elif tag == "a" and "class" not in attributes:
            self._in_link = "href" in attributes.lower()
        elif (
            attributes
            and tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and not attributes.endswith("/")
        ):
            _, words, is_hidden = _parse_attributes(attributes)
            if (
                is_hidden
                or not words.isdisjoint(_BOILERPLATE_WORDS)
                and not self._open_tags["pre"]
            ):
                self._muted, self._muted_depth = tag, 1
            self._in_link |= tag == "a"

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            depth = self._open_tags[tag]
            while depth and self._open_tags[tag] == depth:
                self._close()
        else:
            self._in_link &= tag != "a"
            self._muted_depth -= self._muted_depth and tag == self._muted

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(TextBlock(text, self._open, self._link_chars))
                self._open.own_chars += max(len(text) - self._link_chars, 0)
            self._pieces, self._link_chars, self._in_link = [], 0, False
        self._muted_depth = 0

    def _close(self) -> None:
        element, self._open = self._open, self._open.parent
        element.end = len(self.blocks)
        element.all_chars += element.own_chars
        self._open_tags[element.tag] -= 1
        if self._open:
            self._open.all_chars += element.all_chars
            self._open.landmarks |= element.landmarks
            if element.tag in ("h1", "main"):
                self._open.landmarks.add(element.tag)

    def _mark_furniture(self) -> None:
        """Flag boilerplate elements and their descendants, except article wrappers like a form or "sidebar-layout"."""
        page_chars = self.elements[0].all_chars
        for element in self.elements[1:]:
            if element.parent.is_furniture or element.is_hidden:
                element.is_furniture = element.is_hidden or not _is_article_headline(
                    element
                )
            elif element.tag in _BOILERPLATE_TAGS or not element.words.isdisjoint(
                _BOILERPLATE_WORDS
            ):
                is_header = (
                    element.tag in _HEADER_WORDS
                    or not element.words.isdisjoint(_HEADER_WORDS)
                )
                wraps_article = (
                    "h1" in element.landmarks
                    and 2 * element.all_chars > page_chars
                    and not is_header
                )
                element.is_furniture = not (
                    wraps_article
                    or element.tag == "main"
                    or "main" in element.landmarks
                )


def _is_article_headline(element: Element) -> bool:
    header = element.parent
    if element.tag not in ("h1", "h2") or header.tag != "header":
        return False
    return header.parent.tag == "article" and not header.parent.is_furniture


def _tokenize_name(name: str) -> list[str]:
    """Split a class name or id into lowercase words, dropping digits."""
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _parse_attributes(raw_attrs: str) -> tuple[tuple[str, ...], frozenset[str], bool]:
    """Return an element's classes, the words in its classes, id and role, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    classes = tuple(attrs.get("class", "").split())
    tokenized_names = map(
        _tokenize_name, [*classes, attrs.get("id", ""), attrs.get("role", "")]
    )
    words = frozenset(
        word
        for tokens in tokenized_names
        if tokens and tokens[0] not in _QUALIFIER_WORDS
        for word in tokens
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return classes, words, bool(is_hidden)
