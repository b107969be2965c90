"""Parse a web page into a tree of block-level elements with text blocks as leaves."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

from nearsay.llm.tree_matching import LEAF, Node

# Block-level elements, void elements (no end tag), and elements whose text is not rendered as prose.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to ``<p>``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# Modifier classes such as ``has-sidebar`` or ``tag-social`` describe the content, not the element's purpose.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Deeper blocks are flattened into their ancestor, as in browsers. Flags derived from their markup still apply.
_MAX_DEPTH = 128

# Numeric character references far outside the Unicode range. One with thousands of digits would crash the parser.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{32,};?")

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


class Block(NamedTuple):
    """A text block with features derived from its enclosing markup."""

    text: str
    is_furniture: bool
    place: int
    is_link: bool


class Page(NamedTuple):
    """A parsed page, where leaf i of ``tree`` corresponds to ``blocks[i]``."""

    tree: Node
    blocks: list[Block]


class _Element(NamedTuple):
    tag: str
    label: str
    children: list[Node]
    is_hidden: bool = False
    is_furniture: bool = False
    place: int = UNMARKED
    is_node: bool = False


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating unclosed and unmatched tags. Whitespace in each block is collapsed."""
    parser = _Parser()
    # The empty comment closes any unterminated tag or comment, which the parser would otherwise rescan repeatedly.
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html) + "<!---->")
    parser.close()
    return parser.finish()


class _Parser(HTMLParser):
    """Maintains a stack of open elements. Inline and flattened elements share their enclosing block's ``children``."""

    def __init__(self):
        super().__init__()
        self._open = [_Element("", "", [])]
        # Track stack indices per tag and for all block or hidden tags, to avoid scanning a deep stack.
        self._depths, self._bounds = defaultdict(list), []
        self._blocks = []
        self._pieces = []
        self._link_chars = 0

    def finish(self) -> Page:
        self._end_block()
        self._close_down_to(1)
        return Page(Node.of("", self._open[0].children), self._blocks)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and costs an extra pass over the text."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class raises on most marked sections."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        else:
            parent = self._open[-1]
            attributes = {name: value or "" for name, value in attrs}
            element = _create_element(tag, attributes, parent)
            if len(self._bounds) >= _MAX_DEPTH:
                element = element._replace(children=parent.children, is_node=False)
            if tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS:
                self._bounds.append(len(self._open))
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            if (
                tag in _BLOCK_TAGS
                or self._open[depth].is_hidden
                or depth == len(self._open) - 1
            ):
                self._close_down_to(depth)
            else:
                # This misnested inline element has the same flags as its parent, so it can stay on the stack.
                self._depths[tag].pop()

    def _close_implied(self, tag: str) -> None:
        while self._bounds and self._open[self._bounds[-1]].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_down_to(self._bounds[-1])

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            for depths in (self._depths[element.tag], self._bounds):
                if depths and depths[-1] == len(self._open):
                    depths.pop()
            if element.is_node and element.children:
                self._open[-1].children.append(Node.of(element.label, element.children))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1]
            parent.children.append(LEAF)
            self._blocks.append(
                Block(
                    text,
                    parent.is_furniture,
                    parent.place,
                    self._link_chars > 0.7 * len(text),
                )
            )
        self._pieces, self._link_chars = [], 0


def _create_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    role = attributes.get("role", "").lower()
    classes = attributes.get("class", "").lower().split()
    word_sets = [
        set(re.findall("[a-z]+", name))
        for name in [*classes, *attributes.get("id", "").lower().split()]
    ]
    matched_words = {
        word
        for words in word_sets
        if words.isdisjoint(_MODIFIER_WORDS)
        for word in words & _BOILERPLATE_WORDS
    }
    boilerplate_markers = (
        matched_words | ({tag} & _BOILERPLATE_TAGS) | ({role} & _BOILERPLATE_ROLES)
    )
    if parent.place == IN_ARTICLE:
        boilerplate_markers.discard("header")
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        parent.is_hidden
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
    )
    if tag not in _BLOCK_TAGS:
        return _Element(
            tag,
            "",
            parent.children,
            is_hidden or bool(boilerplate_markers),
            parent.is_furniture,
            parent.place,
        )

    # The main element does not inherit the boilerplate flag from its ancestors, such as a form wrapping the page.
    is_main = tag == "main" or role == "main"
    region = max(
        parent.place,
        IN_ARTICLE if tag == "article" else IN_MAIN if is_main else UNMARKED,
    )
    label = f"{tag}.{classes[0].rstrip('0123456789')}" if classes else tag
    return _Element(
        tag,
        label,
        [],
        is_hidden,
        not is_main and (parent.is_furniture or bool(boilerplate_markers)),
        region,
        True,
    )
