"""Parse HTML into an element tree and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Start tag -> (open tags it implicitly closes, barrier tags that prevent this when nested inside).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys((*HEADING_TAGS, "p"), (tuple(HEADING_TAGS), ())),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_TAG_PATTERN = re.compile(r"<[A-Za-z/!?]|\Z")
# Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An element numbered in document order. Its descendants span ``number + 1`` to ``last``."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    number: int
    last: int = 0


class Run(NamedTuple):
    """The text between two tags, with its innermost enclosing element."""

    text: str
    element: Element
    in_link: bool


class Block(NamedTuple):
    """A paragraph's text, with its innermost enclosing block element and link character count."""

    text: str
    element: Element
    link_chars: int
    runs: list[Run]

    @classmethod
    def of(cls, element: Element, runs: list[Run]) -> Block:
        text = " ".join("".join(run.text for run in runs).split())
        link_chars = sum(len(" ".join(run.text.split())) for run in runs if run.in_link)
        return cls(text, element, link_chars, runs)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements, root first, and the visible text blocks in document order."""
    parser = _PageParser()
    parser.feed(_repair_html(html))
    parser.close()
    return parser.elements, parser.blocks


def subtree_totals(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> list[int]:
    """Return, for each element, the sum of the values for it and its descendants."""
    totals = [0] * len(elements)
    for element, value in values:
        totals[element.number] += value
    for element in elements[:0:-1]:
        totals[element.parent.number] += totals[element.number]
    return totals


def _repair_html(html: str) -> str:
    """Rewrite markup that breaks the parser or takes quadratic time, matching browser behavior.

    A marked section becomes a comment up to the next ``>``. A truncated tag at the end of the page
    is dropped, and an unclosed comment extends to the end of the page.
    """
    trimmed = html[: _TRUNCATED_TAG_PATTERN.search(html, html.rfind(">") + 1).start()]
    normalized = trimmed.replace("<![", "<! [").replace("<!-->", "<!---->") + "<!-- -->"
    return _LONG_CHAR_REF_PATTERN.sub(r"&#\1", normalized)


class _OpenElement(NamedTuple):
    element: Element
    block: Element
    unread: bool
    in_link: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("body", {}, None, 0)
        self.elements, self.blocks = [root], []
        self._stack = [_OpenElement(root, root, False, False)]
        self._depths = defaultdict(list)
        self._runs, self._after_break = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_innermost(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._end_innermost(("p",), ("button", "noscript", "object", "template"))
            self._end_block()
        elif tag == "br":
            self._break_line()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent, attributes = self._stack[-1], dict(attrs)
        element = Element(tag, attributes, parent.element, len(self.elements))
        self.elements.append(element)
        self._depths[tag].append(len(self._stack))
        is_skipped = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        block = element if tag in _BLOCK_TAGS else parent.block
        self._stack.append(_OpenElement(element, block, is_skipped, in_link))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or tag == "a":
            self._end_innermost(
                tuple(HEADING_TAGS) if tag in HEADING_TAGS else (tag,), ()
            )
        else:
            self._end_innermost((tag,), (self._stack[-1].block.tag,))

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unread:
            self._runs.append(Run(data, current.element, current.in_link))
            self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        super().close()
        self._end_from(1)
        self._end_block()
        self.elements[0].last = len(self.elements) - 1

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_innermost(self, tags: tuple[str, ...], barriers: tuple[str, ...]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(barriers):
            self._end_from(depth)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1].element
            if element.tag in _BLOCK_TAGS:
                self._end_block()
            element.last = len(self.elements) - 1
            self._depths[element.tag].pop()
            self._stack.pop()

    def _end_block(self) -> None:
        current = self._stack[-1]
        if self._runs and not current.unread:
            if (block := Block.of(current.block, self._runs)).text:
                self.blocks.append(block)
            self._runs = []


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )
