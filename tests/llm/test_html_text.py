"""All pages, including their notices, ads and reader comments, are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paymart.llm import queries
from paymart.llm.corpus import read_table
from paymart.llm.html_text import extract_main_text, extract_article
from tests.llm.corpus import PAGE_SCHEMA, prose, table, add_conflicting_columns
from tests.rows import collect_sorted

FIRST = prose(1, 60)
SECOND = prose(2, 40)
ASIDE = prose(3, 80)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nPart two\n{SECOND}\nEnd."
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 6 + "</ul>"
TAGS = "a article b body br div form h1 h2 header li main p section td".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    " ",
    "Comments",
    FIRST,
    LINKS_HTML,
]


@pytest.mark.parametrize(
    "page",
    [
        BODY_HTML,
        f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{BODY_HTML}</article><aside>{ASIDE}</aside>",
        f"<div>Welcome{LINKS_HTML}</div><div>{BODY_HTML}</div><div>{LINKS_HTML}<i>Print</i> <b>this</b></div>",
        f"<table><tr><td>{LINKS_HTML}Hello<td>{BODY_HTML}<td>{LINKS_HTML}</table>Copyright",
        f"<div class=cookie-bar>{ASIDE}</div><main>{BODY_HTML}<div id=comments><p>{ASIDE}</div></main>",
        f"<div class='page has-sidebar'>{BODY_HTML}{LINKS_HTML}<form><p>{ASIDE}<input></form></div>",
        f"<article>{BODY_HTML.replace('<h2>', '<div class=ad>Buy now</div><h2>')}</article>",
        f"<article><header>{BODY_HTML.replace('</h1>', '</h1></header>').replace('</p>', '')}",
        f"<title>x</title><script>'</p>{ASIDE}'</script><!--{ASIDE}-->{BODY_HTML}<p hidden>{ASIDE}",
        f"<form><div id=content-sidebar-wrap>{BODY_HTML}<div class=widget>{ASIDE}</div></div></form>",
        f"<div>{BODY_HTML}</div><div>{f'<div><b>A reader</b><p>{ASIDE}</div>' * 3}</div>",
        f"<article>{BODY_HTML}</article><section><article><p>{ASIDE} {ASIDE}</article></section>",
        f"<body><div>Welcome{LINKS_HTML}</div>{BODY_HTML}<div>{LINKS_HTML}All rights reserved</div></body>",
        f"<div class=part>{BODY_HTML.replace('<h2>', f'</div>{LINKS_HTML}<div class=part><h2>')}</div>",
    ],
    ids=range(14),
)
def test_extracts_article_from_various_layouts(page):
    assert extract_article(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "extra",
    [
        f"<div class=userComments><p>{ASIDE}</div>",
        f"<div id=GDPRNotice><p>{ASIDE}</div>",
        f"<div id=disqus_thread><p>{ASIDE}</div>",
        f"<div style='DISPLAY: none'>{ASIDE}</div>",
        "<ins class=adsbygoogle>Buy now</ins>",
        f"<div><h3>3 comments</h3><div><p>{ASIDE}</div></div>",
        f"<section><h2><b>Kommentare</b> (1)</h2>{ASIDE}</section>",
        f"<article><p>{ASIDE}</article><article><p>{ASIDE}</article>",
    ],
    ids=range(8),
)
def test_removes_comments_notices_and_ads_inside_article(extra):
    assert (
        extract_article(f"<article>{BODY_HTML}{extra}<p>More.</article>")
        == f"{ARTICLE_TEXT}\nMore."
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post comments-open'>{BODY_HTML}</article>",
        f"<section class=content-and-sidebar>{BODY_HTML}</section><div>Copyright</div>",
        f"<div class='layout sidebar-right'><article>{BODY_HTML}</article></div>Copyright",
        f"Welcome<form><div>{BODY_HTML}</div></form>",
        f"<div class=sidebar><h1>About</h1>{f'<p>{ASIDE}' * 9}</div><article>{BODY_HTML}</article>",
        f"<article><a name=top>{BODY_HTML}</article>",
        f"<article>{BODY_HTML.replace('</h1>', '</h1><article>')}</article></article>",
    ],
    ids=range(7),
)
def test_article_wrapper_is_not_treated_as_boilerplate(page):
    assert extract_article(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "head",
    [
        "<header><h1>Title</h1></header>",
        "<div class=entry-header><h1>Title</h1></div>",
        "<h1>Title</h1><div>By someone</div><div>Monday</div>",
    ],
)
def test_includes_headline_above_body(head):
    body = BODY_HTML.removeprefix("<h1>Title</h1>")
    assert (
        extract_article(
            f"{LINKS_HTML}<div class=post>{head}<div class=text>{body}</div></div>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("byline", ["", "<p>By someone<p>Monday"])
def test_low_density_article_element_does_not_replace_body(byline):
    page = f"<article><h1>Title</h1>{byline}</article><div><p>{FIRST}<p>{SECOND}</div>"
    assert extract_article(page) == f"Title\n{FIRST}\n{SECOND}"


def test_site_name_is_not_treated_as_headline():
    body = f"<div><p>{FIRST}<p>{SECOND}</div>"
    for header in (
        f"<div><h1>Site</h1>{LINKS_HTML}</div>",
        "<div class=masthead><h1>Site</h1></div>",
    ):
        assert extract_article(header + body) == f"{FIRST}\n{SECOND}"


def test_keeps_article_with_comment_like_headings():
    page = f"Welcome<article>{BODY_HTML}</article>".replace("Title", "Comments")
    expected = ARTICLE_TEXT.replace("Title", "Comments").replace("Part two", "Replies")
    assert extract_article(page.replace("Part two", "Replies")) == expected


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_trimmed_blocks_without_markup(page):
    blocks = extract_article(page).splitlines()
    assert all(
        block == " ".join(block.split()) != "" and "<" not in block for block in blocks
    )


def test_decodes_character_references_and_breaks_lines_only_at_blocks():
    page = "<p> Fish &amp;\n\tch<b>ip</b>s, <a href=x>caf&eacute;</a> &#x263A; &lt;p&gt;<br>next"
    assert extract_article(page) == "Fish & chips, café ☺ <p>\nnext"


@pytest.mark.parametrize(
    "page", ["", " ", "</div></p>", "<![x[ ]><!-- open", "<a href='", LINKS_HTML]
)
def test_page_without_prose_returns_empty_string(page):
    assert extract_article(page) == ""


def test_replaces_oversized_character_reference():
    assert extract_article(f"a &#{'9' * 5000}; b") == "a \N{REPLACEMENT CHARACTER} b"


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 5000 + f"<p>{FIRST}" * 3000
    rows = [
        (None, None, BODY_HTML),
        (1, "u", None),
        (2, "u", ""),
        (3, "u", long_page),
        (3, "u", long_page),
    ]
    pages = add_conflicting_columns(table(spark, rows, PAGE_SCHEMA)).withColumnRenamed(
        "word", "text"
    )
    expected_long_row = (3, "\n".join([FIRST] * 3000))
    actual = collect_sorted(extract_main_text(pages), "page_id", "text")
    assert actual == [
        (None, ARTICLE_TEXT),
        (1, ""),
        (2, ""),
        expected_long_row,
        expected_long_row,
    ]
    assert collect_sorted(extract_main_text(table(spark, [], PAGE_SCHEMA))) == []


def test_query_returns_text_blocks_of_each_article_element(spark, sample):
    expected = []
    for page_id, url, page in collect_sorted(read_table(spark, sample, "pages")):
        article = re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.page_texts(spark, sample)) == expected
