import html
import random
import re

import pytest

from starmart.llm import jobs
from starmart.llm.main_text import extract_main_text, main_text
from tests.llm.support import generate_text
from tests.support import (
    get_executed_plan,
    create_dataframe,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)

# All pages in this module, including their ads and reader comments, are synthetic test data.
ARTICLE_TEXTS = [
    f"{generate_text(seed, 20)}, {generate_text(seed + 10, 20)}." for seed in range(4)
]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_TEXTS)
UNRELATED_TEXT = f"{generate_text(99, 15)}, {generate_text(98, 5)}."
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 6)}</a></li>' for n in range(50, 58)
)


def extract_paragraphs(page: str) -> list[str]:
    return main_text(page).split("\n\n")


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><p>{UNRELATED_TEXT}</p></nav>",
        f"<footer><p>{UNRELATED_TEXT}</p></footer>",
        f"<aside><p>{UNRELATED_TEXT}</p></aside>",
        f"<form><p>{UNRELATED_TEXT}</p><button>Send</button></form>",
        f'<div role="dialog"><p>{UNRELATED_TEXT}</p></div>',
        f'<div class="cookieNotice">{UNRELATED_TEXT}</div>',
        f'<div class="box ad-slot">{UNRELATED_TEXT}</div>',
        f'<section id="comments">{f"<article><p>{UNRELATED_TEXT}</p></article>" * 40}</section>',
        f'<div style="display: none">{UNRELATED_TEXT}</div><p hidden>{UNRELATED_TEXT}</p>',
        f'<script>var end = "</p>{UNRELATED_TEXT}";</script><style>p {{}}</style><!-- <p>{UNRELATED_TEXT}</p> -->',
        f"<noscript><p>{UNRELATED_TEXT}</p></noscript>",
        f"<div><ul>{LINKS_HTML}</ul></div>",
        f'<ins class="adsbygoogle">{UNRELATED_TEXT}</ins><a class="share" href="/s">Share</a>',
        '<p><a href="/1">Previous</a> | <a href="/3">Next</a></p>',
    ],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    assert (
        extract_paragraphs(f"{furniture}<div>{ARTICLE_HTML}</div>{furniture}")
        == ARTICLE_TEXTS
    )
    assert (
        extract_paragraphs(f"<article>{furniture}{ARTICLE_HTML}{furniture}</article>")
        == ARTICLE_TEXTS
    )


def test_uses_content_score_and_link_density_without_semantic_markup():
    teasers = "".join(
        f'<p><a href="/x">{text} {text}</a> More</p>' for text in ARTICLE_TEXTS
    )
    sections = (
        f"<ul>{LINKS_HTML}</ul>",
        teasers,
        ARTICLE_HTML,
        f"<p>{UNRELATED_TEXT}</p>",
    )
    assert (
        extract_paragraphs("".join(f"<div>{section}</div>" for section in sections))
        == ARTICLE_TEXTS
    )
    assert (
        extract_paragraphs(
            f"<table><tr>{''.join(f'<td>{section}' for section in sections)}</table>"
        )
        == ARTICLE_TEXTS
    )


def test_commas_distinguish_prose_from_keyword_lists():
    keywords = f"<p>{generate_text(7, 45)}</p>" * 2
    sentences = [", ".join(generate_text(seed, 30).split()) for seed in (1, 2)]
    assert (
        extract_paragraphs(
            f"<div>{keywords}</div><div><p>{'<p>'.join(sentences)}</div>"
        )
        == sentences
    )


def test_keeps_related_siblings_in_document_order():
    page = f"""<div><h1>Title</h1><p>A short lead.</p><div class="a1">{ARTICLE_HTML}</div>
        <div class="b2">Buy now</div><div class="a1"><p>The end.</p></div></div>"""
    assert extract_paragraphs(page) == [
        "Title",
        "A short lead.",
        *ARTICLE_TEXTS,
        "The end.",
    ]


def test_extracts_full_article_split_across_nested_wrappers():
    sections = "".join(
        f"<div><h2>Part</h2><div><p>{text}</p></div></div>" for text in ARTICLE_TEXTS
    )
    expected = [block for text in ARTICLE_TEXTS for block in ("Part", text)]
    page = f"<div><ul>{LINKS_HTML}</ul></div><div>{sections}</div><div>Buy now</div>"
    assert extract_paragraphs(page) == expected


def test_excludes_unlabelled_comments_next_to_titled_article():
    comments = f'<div><a href="/reader">Reader</a><p>{UNRELATED_TEXT}</p></div>' * 12
    page = f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div>{comments}</div>"
    assert extract_paragraphs(page) == ["Title", *ARTICLE_TEXTS]


def test_keeps_header_lists_quotes_and_tables_in_article_element():
    page = f"""<header><h1>Site</h1></header><article><header><h1>Title</h1></header>
        <section>{ARTICLE_HTML}</section><h2 id="related-work">More</h2><ul><li>one<li>two</ul>
        <blockquote>Said.</blockquote><table><tr><td>a<td>b</table>
        <pre>x = 1 <span class="comment"># one</span></pre></article><p>{UNRELATED_TEXT}</p>"""
    trailing_blocks = ["More", "one", "two", "Said.", "a", "b", "x = 1 # one"]
    assert extract_paragraphs(page) == ["Title", *ARTICLE_TEXTS, *trailing_blocks]


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="has-sidebar"', 'div class="sidebar-left"']
)
def test_full_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    page = f"<{wrapper}><nav>{LINKS_HTML}</nav><div><h1>Title</h1>{ARTICLE_HTML}</div>"
    assert extract_paragraphs(page) == ["Title", *ARTICLE_TEXTS]


def test_removes_inline_ad_and_keeps_paragraph_link_text():
    page = '<p>See <span class="ad">Buy now</span> <a href="/a">this</a> or <a href="/b">that</a>.'
    assert extract_paragraphs(f"<article>{page}{ARTICLE_HTML}</article>") == [
        "See this or that.",
        *ARTICLE_TEXTS,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="post"><div class="a"><h1>Title</h1></div><div class="b">{}</div></div>',
        '<div><div class="post-header"><h1>Title</h1></div><div class="post-body">{}</div></div>',
        '<div class="story"><header><h2>Title</h2></header>{}</div>',
        '<div role="main"><header><h1>Title</h1></header>{}</div>',
        '<div class="content-sidebar-wrap"><div><h2>Title</h2>{}</div><aside>About</aside></div>',
        "<form><nav>Home</nav><div><h2>Title</h2>{}</div></form>",
    ],
)
def test_keeps_article_title_and_removes_site_title(layout):
    page = (
        f"<header><h1>Site</h1></header>{layout.format(ARTICLE_HTML)}<div>Imprint</div>"
    )
    assert extract_paragraphs(page) == ["Title", *ARTICLE_TEXTS]


def test_removes_site_name_above_untitled_article():
    assert (
        extract_paragraphs(
            f'<div class="a"><h1>Site</h1></div><div>{ARTICLE_HTML}</div>'
        )
        == ARTICLE_TEXTS
    )


def test_treats_divs_of_any_length_as_paragraphs():
    texts = [" ".join(ARTICLE_TEXTS), ARTICLE_TEXTS[0], "The end."]
    page = f"<div>{''.join(f'<div>{text}</div>' for text in texts)}</div><div>Imprint</div>"
    assert extract_paragraphs(page) == texts


def test_detects_long_unlabelled_comments_by_structure():
    article = f"<h1>Title</h1><p>{ARTICLE_TEXTS[0]}</p>"
    comment = f"<p>{UNRELATED_TEXT * 4}</p>"
    dated_comments = f"<div><time>1 May</time>{comment}</div>" * 9
    nested_comments = f"<article>{comment}</article>" * 2
    assert extract_paragraphs(f"<div>{article}</div><div>{dated_comments}</div>") == [
        "Title",
        ARTICLE_TEXTS[0],
    ]
    assert extract_paragraphs(
        f"<article>{article}<div>{nested_comments}</div></article>"
    ) == ["Title", ARTICLE_TEXTS[0]]


def test_prefers_short_article_over_long_sidebar_or_comment_thread():
    article = "<article><h1>Title</h1><p>Short.</p></article>"
    sidebar_page = (
        f'{article}<div class="sidebar"><header>About</header>{ARTICLE_HTML}</div>'
    )
    comments_page = f'<div class="sidebar-right">{article}</div><div class="comments">{ARTICLE_HTML}</div>'
    assert (
        extract_paragraphs(sidebar_page)
        == extract_paragraphs(comments_page)
        == ["Title", "Short."]
    )


def test_handles_character_references_whitespace_and_unbalanced_tags():
    page = "<article><p> Fish\n &amp;\t<b>ch</b>ips &#8364;5 &lt;b&gt;<p><i>a<br>b<br> <br>c</span>"
    assert main_text(page) == "Fish & chips €5 <b>\n\na b\n\nc"


# Deliberately corrupted for the test.
MALFORMED_HTML_CASES = {
    "marked sections": ("a<![>b<![x]>c<![if IE]>d<![endif]>", "abcd"),
    "empty comment": ("a<!-->b", "ab"),
    "long references": (f"&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
    "cut-off tag": ('1 < 2 <a href="/cut', "1 < 2"),
    "many cut-off tags": ("a" + "<a " * 100_000, "a"),
    "many open comments": ("a" + "<!-- >" * 100_000, "a"),
}


@pytest.mark.parametrize("damage", MALFORMED_HTML_CASES)
def test_parses_malformed_html_like_a_browser(damage):
    markup, expected = MALFORMED_HTML_CASES[damage]
    assert main_text(f"<p>{markup}") == expected


def test_random_markup_yields_whitespace_normalized_blocks():
    fragments = "< > </ <! <![ ]]> <!-- --> <? & &# ; ' = <p> </p> <h1> <br> <form> <article>".split()
    fragments += [
        "<div class=ad>",
        "</div>",
        "<a href=x>",
        "<script>",
        "</script>",
        " ",
        ARTICLE_TEXTS[0],
    ]
    rng = random.Random(0)
    for _ in range(3000):
        blocks = extract_paragraphs("".join(rng.choices(fragments, k=20)))
        assert blocks == [" ".join(block.split()) for block in blocks]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<title>T</title><nav>{LINKS_HTML}</nav><article></article><footer>F"
        )
        == ""
    )
    assert main_text(f"<ul>{LINKS_HTML}</ul>") == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_paragraphs("<div><span>" * 20_000 + ARTICLE_HTML + "</b>" * 20_000)
        == ARTICLE_TEXTS
    )
    assert (
        extract_paragraphs(f"<div>{ARTICLE_HTML * 5_000}</div>")
        == ARTICLE_TEXTS * 5_000
    )
    assert len(extract_paragraphs("<blockquote>Deeper, again." * 20_000)) == 20_000


def test_preserves_rows_and_passthrough_columns(spark):
    schema = "page_id bigint, html string, text int, n_chars string, `a.b` int"
    rows = [(1, "<p>🙂 é", 0, "x", 7)] * 2 + [(2, ""), (None, None)]
    extracted_df = extract_main_text(create_dataframe(spark, schema, rows))
    assert collect_sorted_rows(extracted_df) == [
        *[(1, "<p>🙂 é", "🙂 é", 3, 7)] * 2,
        (2, "", "", 0, None),
        (None, None, "", 0, None),
    ]
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_main_text(create_dataframe(spark, schema, [])).collect() == []


def test_extracts_article_element_text_from_sample_pages(spark, larger_dir):
    expected = []
    for page in read_raw_rows(larger_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(jobs.extract_articles(spark, larger_dir)) == sort_rows(
        expected
    )
