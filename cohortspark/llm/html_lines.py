"""Extraction of an HTML page's visible lines, annotated with flags derived from the markup."""

import re
from collections import Counter
from typing import NamedTuple

from cohortspark.llm.html_tokens import END_TAG, START_TAG, tokens

# Bit flags describing a line's markup context. The FURNITURE flags mark boilerplate.
IN_MAIN = 1
IN_ARTICLE = 2
IN_LINK = 4
HEADLINE = 8
FURNITURE = 16
INNER_FURNITURE = 32
HIDDEN = 64
NAMED_AS_CONTENT = 128

BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Block elements that group other blocks into a page section.
CONTAINER_TAGS = frozenset("article center div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Opening one of these tags implicitly closes the current element if it has the same tag.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe widget""".split()
)
# Keywords in a tag, class, id or role that indicate body text.
CONTENT_KEYWORDS = frozenset(
    "article body chapter content entry para paragraph prose section step steps story text".split()
)
# A name with one of these prefixes describes the page or its layout, as in "has-sidebar".
MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
TAG_FLAGS = {"main": IN_MAIN, "article": IN_ARTICLE, "a": IN_LINK, "h1": HEADLINE}


class PageContent(NamedTuple):
    """A page's non-empty lines in document order, with their flags and containers.

    For each line, ``marks`` holds its flags and ``boxes`` the id of the container enclosing its
    block. Containers with the same path of tags and classes share a kind. Container and kind ids
    are assigned in order of appearance, starting at 0 for the page root.
    """

    title: str
    lines: list[str]
    marks: bytes
    boxes: list[int]
    kind_of_box: list[int]
    outer_kind: list[int]


class _Element(NamedTuple):
    tag: str
    marks: int
    box: int
    box_around_block: int


def parse_content(html: str) -> PageContent:
    """Parse any string as HTML, tolerating malformed markup."""
    parser = _LineParser()
    for token_type, value, attributes in tokens(html):
        if token_type == START_TAG:
            parser.start_tag(value, attributes)
        elif token_type == END_TAG:
            parser.end_tag(value)
        else:
            parser.add_text(value)
    parser.end_line()
    title = " ".join(parser.title)
    outer_kind = [0, *(parent_kind for parent_kind, _, _ in parser.kinds)]
    line_fields = parser.lines, bytes(parser.marks), parser.boxes
    return PageContent(title, *line_fields, parser.kind_of_box, outer_kind)


class _LineParser:
    def __init__(self):
        self.title: list[str] = []
        self.lines: list[str] = []
        self.marks = bytearray()
        self.boxes: list[int] = []
        self.kind_of_box = [0]
        self.kinds: dict[tuple[int, str, str | None], int] = {}
        self._open = [_Element("", 0, 0, 0)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._line_marks = -1

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        _, flags, container, block_container = self._open[-1]
        if tag in BLOCK_TAGS:
            block_container = container
        if tag in CONTAINER_TAGS:
            kind_key = self.kind_of_box[container], tag, attributes.get("class")
            container = len(self.kind_of_box)
            self.kind_of_box.append(
                self.kinds.setdefault(kind_key, len(self.kinds) + 1)
            )
        self._open.append(
            _Element(
                tag, _element_flags(tag, attributes, flags), container, block_container
            )
        )
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def add_text(self, data: str) -> None:
        tag, flags, _, _ = self._open[-1]
        if tag == "title":
            self.title += data.split()
        elif not flags & HIDDEN:
            self._parts.append(data)
            if not data.isspace():
                self._line_marks &= flags

    def end_line(self) -> None:
        """Flush the current line, keeping only the flags shared by all of its text."""
        if self._parts:
            if line := " ".join("".join(self._parts).split()):
                self.lines.append(line)
                self.marks.append(self._line_marks)
                self.boxes.append(self._open[-1].box_around_block)
            self._parts, self._line_marks = [], -1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1


def _element_flags(tag: str, attributes: dict[str, str], parent_flags: int) -> int:
    """Compute an element's flags from its tag, its attributes and its parent's flags."""
    if tag in ("html", "body"):
        return parent_flags
    role = attributes.get("role")
    style = attributes.get("style", "")
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(style)
    ):
        return parent_flags | HIDDEN
    flags = TAG_FLAGS.get(role if role in ("main", "article") else tag, 0)
    if flags == IN_MAIN:
        return parent_flags & ~(FURNITURE | INNER_FURNITURE) | flags
    words = (
        _extract_attribute_words(attributes)
        if attributes and tag in BLOCK_TAGS
        else set()
    )
    if tag in CONTENT_KEYWORDS or words & CONTENT_KEYWORDS:
        flags |= NAMED_AS_CONTENT
    boilerplate_matches = {tag} & BOILERPLATE_TAGS | words & BOILERPLATE_KEYWORDS
    if parent_flags & (IN_ARTICLE | IN_MAIN):
        boilerplate_matches -= {"header"}
    if boilerplate_matches:
        flags |= INNER_FURNITURE if parent_flags & FURNITURE else FURNITURE
    return parent_flags | flags


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    attribute_words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
        if MODIFIER_KEYWORDS.isdisjoint(words[:1]):
            attribute_words.update(words)
    return attribute_words
