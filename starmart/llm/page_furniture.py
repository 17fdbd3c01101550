"""Remove page boilerplate such as menus, ads and reader comments."""

import re
from collections import Counter, defaultdict

from starmart.llm.page_tree import HEADING_TAGS, Block, Element, subtree_totals

# Tags, roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer form gdpr header masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that can also match an article's own header or a page-level wrapper.
_HEADER_KEYWORDS = frozenset("banner header masthead".split())
_WRAPPER_KEYWORDS = frozenset("form sidebar".split())
# Keywords for the regions inside such a wrapper, and for a single article.
_REGION_KEYWORDS = frozenset("aside footer h1 header main nav sidebar".split())
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Class names that describe a layout or a topic, such as "has-sidebar" or "tag-social".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:\b|_)(?:has|no|with|without|category|tag)[-_]\S+"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_MAX_BYLINE_CHARS = 60


def get_name_tokens(element: Element) -> set[str]:
    """Return the element's tag and the tokens of its role, class and id.

    Headings yield only their tag, because a heading's id just repeats its text.
    """
    if not element.attributes or element.tag in HEADING_TAGS:
        return {element.tag}
    names = " ".join(filter(None, map(element.attributes.get, ("role", "class", "id"))))
    return {
        element.tag,
        *map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        ),
    }


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Return the blocks left after removing boilerplate detected by name or by structure."""
    blocks = _exclude_elements(
        _find_boilerplate_by_name(elements, blocks), elements, blocks
    )
    return _exclude_elements(
        _find_comments_by_structure(elements, blocks), elements, blocks
    )


def _exclude_elements(
    boilerplate: set[Element], elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Remove the text under boilerplate elements, which may cover whole blocks or part of one."""
    excluded = set(boilerplate)
    for element in elements:
        if element.parent in excluded:
            excluded.add(element)

    def filter_runs(block: Block) -> Block:
        runs = [run for run in block.runs if run.element not in excluded]
        return block if len(runs) == len(block.runs) else Block.of(block.element, runs)

    return [block for block in map(filter_runs, blocks) if block.text]


def _find_boilerplate_by_name(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find elements whose tag, role, class or id matches a boilerplate keyword.

    An article's own header is exempt. So is a form or misnamed layout element that wraps the page,
    detected by its containing the main heading or other regions as well as most of the prose.
    Class names inside code are ignored, since they are only used for syntax highlighting.
    """
    name_tokens = [get_name_tokens(element) for element in elements]
    prose_chars = subtree_totals(
        elements, ((b.element, len(b.text) - b.link_chars) for b in blocks)
    )
    landmark_counts = subtree_totals(
        elements, ((e, 1) for e in elements if e.tag in ("h1", "main"))
    )
    regions = (
        element
        for element in elements[1:]
        if name_tokens[element.number] & _REGION_KEYWORDS
    )
    inner_region_counts = subtree_totals(
        elements, ((region.parent, 1) for region in regions)
    )

    # An element's zone is its nearest ancestor-or-self with a boilerplate keyword, or else the root.
    zones, in_article, in_code = [0], [False], [False]
    for element, tokens in zip(elements[1:], name_tokens[1:]):
        parent_index = element.parent.number
        is_main = "main" in (element.tag, _get_role(element))
        zones.append(
            element.number if tokens & _BOILERPLATE_KEYWORDS else zones[parent_index]
        )
        in_article.append(
            in_article[parent_index] or is_main or bool(tokens & _ARTICLE_KEYWORDS)
        )
        in_code.append(in_code[parent_index] or element.parent.tag in ("code", "pre"))
    zone_prose_chars = Counter()
    for block in blocks:
        zone_prose_chars[zones[block.element.number]] += (
            len(block.text) - block.link_chars
        )
    root_has_content = any(
        e.tag in ("article", "h1", "main") for e in elements if not zones[e.number]
    )

    def is_exempt(index: int, keywords: set[str]) -> bool:
        if keywords <= _HEADER_KEYWORDS:
            return in_article[index] and (
                landmark_counts[index] or keywords == {"header"}
            )
        if in_code[index] or (
            landmark_counts[index] and 2 * prose_chars[index] > prose_chars[0]
        ):
            return True
        may_be_wrapper = (
            keywords <= _WRAPPER_KEYWORDS
            and inner_region_counts[index]
            and not root_has_content
        )
        return may_be_wrapper and zone_prose_chars[index] > zone_prose_chars[0]

    matches = (
        (element, tokens & _BOILERPLATE_KEYWORDS)
        for element, tokens in zip(elements, name_tokens)
    )
    return {
        element
        for element, keywords in matches
        if keywords and not is_exempt(element.number, keywords)
    }


def _find_comments_by_structure(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find comments: siblings with the same tag and class after the h1 and lead paragraph.

    Outside the article, each must start with a linked or dated byline. Inside it, each must be a
    nested article element, which is the HTML convention for comments.
    """
    title = next((block.element for block in blocks if block.element.tag == "h1"), None)
    if title is None:
        return set()
    blocks_after_title = [
        block for block in blocks if block.element.number > title.last
    ]
    lead = next(
        (
            block.element
            for block in blocks_after_title
            if len(block.text) > _MAX_BYLINE_CHARS
        ),
        None,
    )
    if lead is None:
        return set()
    enclosing_articles = (
        e for e in elements if e.tag == "article" and e.number < title.number <= e.last
    )
    article = next(enclosing_articles, title.parent)

    first_blocks = {}
    sibling_groups = defaultdict(list)
    for block in blocks_after_title:
        element = block.element
        while element.number > lead.last and element not in first_blocks:
            first_blocks[element] = block
            sibling_groups[
                element.parent, element.tag, element.attributes.get("class")
            ].append(element)
            element = element.parent
    block_counts = subtree_totals(elements, ((block.element, 1) for block in blocks))

    def is_comment(entry: Element) -> bool:
        if entry.number <= article.last:
            return entry.tag == article.tag == "article"
        return block_counts[entry.number] > 1 and _is_byline(first_blocks[entry])

    threads = (
        group
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(is_comment, group))
    )
    return {entry for thread in threads for entry in thread}


def _is_byline(block: Block) -> bool:
    has_attribution = any(
        run.in_link or run.element.tag in ("cite", "time") for run in block.runs
    )
    return (
        has_attribution
        and len(block.text) <= _MAX_BYLINE_CHARS
        and block.element.tag not in HEADING_TAGS
    )


def _get_role(element: Element) -> str | None:
    return element.attributes.get("role")
