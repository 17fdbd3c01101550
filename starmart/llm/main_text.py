"""Extract the main text of a web page by scoring its DOM tree.

Boilerplate such as menus, ads and comments is removed first, based on element names and structure.
Each remaining paragraph is scored by length and comma count, and the score propagates to its
ancestors with a weight that decays per level. A container's score is discounted by its link
density. The top-scoring container is selected, along with the siblings that continue its content.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from starmart.llm.page_furniture import get_name_tokens, remove_boilerplate
from starmart.llm.page_tree import (
    HEADING_TAGS,
    Block,
    Element,
    parse_page,
    subtree_totals,
)
from starmart.llm.rows import sanitize_text
from starmart.llm.tasks import add_computed_columns

# Tags, roles and class/id tokens that indicate main content.
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())

# Tags that hold prose, and tags that can contain an article.
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure li ol p pre ul".split())
_CONTAINER_TAGS = frozenset(
    "article body center div form main section table td".split()
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
# Score multipliers for an article tag or a content keyword, and for text next to an h1.
_CONTENT_HINT_WEIGHTS = {"article": 3, "named": 2}
_TITLE_WEIGHT = 3
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_SIMILAR_SIBLING_SCORE_RATIO = 0.5
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main content as ``text`` and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in document order with a blank line. There is no limit on page length or
    nesting depth. A null or empty page, or one without an article, yields an empty string. All
    rows are preserved, including duplicates, and existing ``text`` and ``n_chars`` columns are
    replaced. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> list[pa.Array]:
        return [pa.array(map(main_text, batch.to_pylist()), pa.string())]

    extracted_df = add_computed_columns(
        pages, sanitize_text(html), extract_batch, "text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str) -> str:
    elements, blocks = parse_page(html)
    page = _ScoredPage(elements, remove_boilerplate(elements, blocks))
    return "\n\n".join(block.text for block in page.article())


class _ScoredPage:
    """Content scores per *box*: a container merged with nested containers that hold the same text."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._elements, self._blocks = elements, blocks
        self._chars = subtree_totals(
            elements, ((b.element, len(b.text)) for b in blocks)
        )
        self._link_chars = subtree_totals(
            elements, ((b.element, b.link_chars) for b in blocks)
        )
        heading_lengths = (
            (b.element, len(b.text)) for b in blocks if b.element.tag in HEADING_TAGS
        )
        self._heading_chars = subtree_totals(elements, heading_lengths)
        self._paragraphs = {
            b.element for b in blocks if len(b.text) == self._size(b.element)
        }
        self._boxes = list(elements)
        self._signs = defaultdict(set)
        for element in elements[1:]:
            if self._chars[element.number]:
                self._place(element)
        self._points = Counter()
        self._own_points = Counter()
        for block in blocks:
            score = _score_paragraph(block)
            self._own_points[self._boxes[block.element.number]] += score
            for weight, box in zip(
                _ANCESTOR_SCORE_WEIGHTS, self._boxes_around(block.element)
            ):
                self._points[box] += weight * score

    def article(self) -> list[Block]:
        """Return the blocks of the top-scoring box and its related siblings, excluding menus."""
        best_box = max(self._points, key=self._score, default=None)
        if not best_box or not self._score(best_box):
            return []
        article_boxes = (
            box for box in self._boxes_around(best_box) if "article" in self._signs[box]
        )
        selected = set(self._with_siblings(next(article_boxes, best_box)))
        for element in self._elements:
            if element.parent in selected and not self._is_menu(element):
                selected.add(element)
        return [
            block
            for block in self._blocks
            if block.element in selected and not _is_pagination(block)
        ]

    def _place(self, element: Element) -> None:
        box = parent_box = self._boxes[element.parent.number]
        if element.tag in _CONTAINER_TAGS:
            if self._chars[element.number] < self._chars[parent_box.number]:
                box = element
            if get_name_tokens(element) & _CONTENT_KEYWORDS:
                self._signs[box].add("article" if element.tag == "article" else "named")
        elif element.tag == "h1":
            self._signs[box].add("titled")
        self._boxes[element.number] = box

    def _boxes_around(self, element: Element | None) -> Iterator[Element]:
        while element:
            box = self._boxes[element.number]
            yield box
            element = box.parent

    def _score(self, box: Element) -> float:
        hints, score = self._signs[box], self._points[box]
        if "titled" in hints:
            score += (_TITLE_WEIGHT - 1) * self._own_points[box]
        multiplier = math.prod(_CONTENT_HINT_WEIGHTS.get(hint, 1) for hint in hints)
        return multiplier * score * (1 - self._link_density(box))

    def _with_siblings(self, candidate: Element) -> list[Element]:
        """Return the candidate and its related siblings, moving up a level while all are related."""
        while candidate.parent:
            siblings = list(self._children_with_text(candidate.parent))
            related = [
                e for e in siblings if e is candidate or self._continues(e, candidate)
            ]
            if len(related) < len(siblings):
                return related
            candidate = candidate.parent
        return [candidate]

    def _children_with_text(self, parent: Element) -> Iterator[Element]:
        index = parent.number + 1
        while index <= parent.last:
            if self._chars[index]:
                yield self._elements[index]
            index = self._elements[index].last + 1

    def _continues(self, sibling: Element, candidate: Element) -> bool:
        hints = self._signs[candidate]
        sibling_hints = self._signs[sibling]
        if self._link_density(sibling) > _PROSE_LINK_DENSITY:
            return False
        if "article" in hints - sibling_hints or (
            "titled" in hints and sibling.number < candidate.number
        ):
            return False
        if sibling.tag in _PROSE_TAGS or self._is_title(sibling, candidate):
            return True
        css_class = candidate.attributes.get("class")
        if (sibling.tag, sibling.attributes.get("class")) == (candidate.tag, css_class):
            is_comparable = (
                self._points[sibling]
                >= _SIMILAR_SIBLING_SCORE_RATIO * self._points[candidate]
                > 0
            )
            if (
                css_class
                or candidate.tag == "section"
                or (is_comparable and hints == sibling_hints)
            ):
                return True
            # Some articles use one div per paragraph.
            is_inner_div = candidate.tag == "div" and candidate.parent.parent
            if is_inner_div and {candidate, sibling} <= self._paragraphs:
                return True
        min_score = max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * self._points[candidate]
        )
        return (
            "named" not in hints - sibling_hints
            and self._own_points[sibling] >= min_score
        )

    def _is_title(self, sibling: Element, candidate: Element) -> bool:
        """Check whether a headings-only sibling introduces a candidate that has no h1."""
        if "titled" in self._signs[candidate] or sibling.number > candidate.number:
            return False
        is_adjacent = (
            sibling.last + 1 == candidate.number and candidate.parent.parent is not None
        )
        is_related = is_adjacent or bool(
            get_name_tokens(candidate.parent) & (_CONTENT_KEYWORDS - {"body"})
        )
        return is_related and self._heading_chars[sibling.number] == self._size(sibling)

    def _is_menu(self, element: Element) -> bool:
        is_group = element.tag in ("div", "ol", "section", "table", "ul")
        return is_group and self._link_density(element) > _MENU_LINK_DENSITY

    def _size(self, element: Element) -> int:
        return self._chars[element.number]

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element.number] / max(1, self._chars[element.number])


def _is_pagination(block: Block) -> bool:
    """Check whether a block consists of multiple links with only separators between them."""
    links = {
        run.element for run in block.runs if run.in_link and run.element.tag == "a"
    }
    non_link_chars = (
        char for run in block.runs if not run.in_link for char in run.text
    )
    return len(links) > 1 and not any(map(str.isalnum, non_link_chars))


def _score_paragraph(block: Block) -> float:
    """Score up to 1 as a base, 1 per comma and up to 3 for length, discounted by link density."""
    n_chars = len(block.text)
    n_commas = sum(map(block.text.count, ",，、،"))
    score = min(n_chars / _MIN_PARAGRAPH_CHARS, 1) + n_commas + min(n_chars / 100, 3)
    return score * (1 - block.link_chars / n_chars)
