"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logweir.llm.main_text import extract_article_text, extract_main_text
from tests.support import assert_rows_equal, make_df

FIRST_PARAGRAPH = "The river rose overnight, flooding cellars, roads and, by morning, the old market square."
SECOND_PARAGRAPH = "Volunteers filled sandbags, carried furniture upstairs, and made soup for the neighbours."
COMMENT_TEXT = "Well, well, well, I said so, twice, last year, and nobody listened, as usual, again."
PARAGRAPHS_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Ends.</p>"
BODY_HTML = f"<h1>Flood</h1>{PARAGRAPHS_HTML}"
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nEnds."
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another long headline, number {n}, to read</a>'
    for n in range(30)
)
COMMENTS_HTML = f"<div><p>reader</p><p>{COMMENT_TEXT}</p></div>"
TEASER_HTML = (
    f"<article><h2><a href=/other>Other</a></h2><p>{COMMENT_TEXT}</p></article>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>Home</nav><main><article>{BODY_HTML}</article>"
    f"<aside><p>{COMMENT_TEXT}</p></aside></main><footer>{COMMENT_TEXT}</footer>",
    "named": f'<div id="topBar" class="siteHeader">Site</div><div class="post">{BODY_HTML}</div>'
    f'<div class="cookie-notice"><p>{COMMENT_TEXT}</p></div><div id="comments">{COMMENTS_HTML * 20}</div>',
    "unnamed": f"<div><ul>{LINKS_HTML}</ul></div><div>{BODY_HTML}</div><div>{COMMENTS_HTML}</div>"
    "<div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}<tr><td>Imprint</table>",
    "furniture inside": f"<article><header><h1>Flood</h1><p>By us</p></header><p>{FIRST_PARAGRAPH}"
    f"<div class=ad>Buy</div><form><p>Sign up<input></form><p>{SECOND_PARAGRAPH}<p hidden>Secret<p>Ends."
    f'<ul>{LINKS_HTML}</ul><section class="comments"><article><p>{COMMENT_TEXT}</article></section></article>',
    "wrapped": f'<form><div class="page has-sidebar"><div>{BODY_HTML}</div><nav>Home</nav></div></form>',
    "sections": f"<article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}"
    "</section><div><div><p>Ends.</div></div></article><div>Imprint</div>",
    "siblings": f'<h1>Flood</h1><div class="c"><p>{FIRST_PARAGRAPH}</div><div><a href="/">Buy now</a></div>'
    f'<div class="c"><p>{SECOND_PARAGRAPH}</div><p>Ends.',
    "line breaks": f"<div><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br/>Ends.</div><div>Imprint</div>",
    "div paragraphs": f"<div><div>Flood</div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>Ends.</div>",
    "unnamed remarks": f"<main><article>{BODY_HTML}</article><div>{COMMENTS_HTML * 8}</div></main>",
    "bare": BODY_HTML,
    "named header": f'<div class="entry-header"><h1>Flood</h1>By us</div><div>{PARAGRAPHS_HTML}</div>',
    "story header": f"<header>Site</header><div class=story><header><h1>Flood</h1></header>{PARAGRAPHS_HTML}",
    "layout wrapper": f'<div class="content-sidebar-wrap"><div><h2>Flood</h2>{PARAGRAPHS_HTML}</div>'
    "<div class=sidebar>About us</div></div>",
    "outweighed wrapper": f'<div class="sidebar-right"><article class="comments-open">{BODY_HTML}'
    f"</article></div><div id=comments>{COMMENTS_HTML * 20}</div>",
    "a crowd of remarks": f"<div><div>{BODY_HTML}</div><div>{COMMENTS_HTML * 200}</div></div>",
    "listed remarks": f"<div>{BODY_HTML}</div><div><ol>{f'<li><b>reader</b><p>{COMMENT_TEXT}' * 12}</ol>",
    "announced remarks": f"<article>{BODY_HTML}<section><h2>2 Comments</h2>{COMMENTS_HTML * 2}</section>",
    "teasers": f"<div>{BODY_HTML}</div><div>{TEASER_HTML * 3}</div>",
    "inline adverts": f'<article>{BODY_HTML}<span class="ad">Buy</span><ins class=sponsored>Buy</ins>',
    "link row": f"<article>{BODY_HTML}<p><a href=/a>Share</a> | <a href=/b>Print</a></article>",
    "linked title": f"<div><h1><a href=/flood>Flood</a></h1><div class=text>{PARAGRAPHS_HTML}</div></div>",
    "linked header": f"<article><header><h1><a href=/flood>Flood</a></h1></header>{PARAGRAPHS_HTML}",
    "wide main": f"<div id=main><div>{BODY_HTML}</div><div><h3>About</h3><p>We write on rivers.</div>",
    "custom elements": f"<site-nav>Home</site-nav><cookie-banner>{COMMENT_TEXT}</cookie-banner>{BODY_HTML}",
    "logo as title": f"<div class=top><h1>Site</h1></div><div><h2>Flood</h2>{PARAGRAPHS_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = '<!DOCTYPE html><head><title>A <b> title</title><script>x = "</p>"</script></head>'
    assert extract_article_text(f"{head}<body>{LAYOUTS[layout]}") == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; &lt;b&gt;\n\t&#233;&#x41;&nbsp; AT&T &am",
            "a &amp; <b> éA AT&T &am",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a><!-- no --><style>p{}</style>!",
            "unbroken link!",
        ),
        ("<p><b>open<br><p>1 < 2</div></span></p>", "open\n1 < 2"),
        (
            '<p title="a > b">x<svg><text>y</text></svg><span hidden>z</span><![if x]><![ y ]>',
            "x",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>kept<!-- never closed", "kept"),
        ("<nav>Home</nav><div class=ad>Buy</div><footer>Imprint</footer>", ""),
        (
            "<div><p>first</p></div><nav>x</nav><div><div><p>other</p></div></div>",
            "first",
        ),
        ("plain text", "plain text"),
    ],
)
def test_handles_minimal_and_malformed_html(html, text):
    assert extract_article_text(html) == text


def test_preserves_repeated_blocks_within_article():
    steps = f"<div><p>Step</p><p>{FIRST_PARAGRAPH}</p></div>" * 4
    for html in (
        f"<article>{BODY_HTML}<div>{steps}</div></article>",
        f"<div>{BODY_HTML}{steps}</div>",
    ):
        assert (
            extract_article_text(html)
            == ARTICLE_TEXT + f"\nStep\n{FIRST_PARAGRAPH}" * 4
        )
    for entries in (steps, f"<div>{steps}</div>"):
        extracted = extract_article_text(
            f"<div><h1>Flood</h1>{entries}</div><div>Imprint</div>"
        )
        assert extracted == "Flood" + f"\nStep\n{FIRST_PARAGRAPH}" * 4


def test_handles_long_and_deeply_nested_pages():
    assert extract_article_text(
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 30_000
    ) == "\n".join([FIRST_PARAGRAPH] * 30_000)
    assert (
        extract_article_text("<div>" * 30_000 + BODY_HTML + "</b>" * 30_000)
        == ARTICLE_TEXT
    )


_TAGS = "p div li ul td table h1 article main header a svg script br title".split()
_HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")),
    *"<>&#![-x ,",
    "&#" + "9" * 5000,
]


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_html_yields_non_empty_whitespace_normalized_lines(html):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_article_text(html).splitlines()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id bigint, html string, text int"
    pages = [(1, None), (2, ""), (None, BODY_HTML)] * 2
    result_df = extract_main_text(
        make_df(spark, schema, [(*page, 7) for page in pages])
    )
    assert_rows_equal(
        result_df.drop("html"), [(1, ""), (2, ""), (None, ARTICLE_TEXT)] * 2
    )
    assert_rows_equal(extract_main_text(make_df(spark, schema, [])), [])
