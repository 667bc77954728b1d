"""Test article extraction and boilerplate removal across several page layouts. All pages are synthetic."""

import html
import re

import pytest

from tests.llm.texts import create_df, prose, add_conflicting_columns
from tests.rows import values
from touchmark.llm.corpus import read_table
from touchmark.llm.html import extract_main_text, extract_article_text
from touchmark.llm.queries import page_texts

BLOCKS = [
    "A headline",
    prose(1, 80),
    "Short.",
    "A subheading",
    "one",
    "two",
    prose(2, 60),
]
BODY = "<p>{1}</p><p>{2}<h2 id='related-work'>{3}</h2><ul><li>{4}<li>{5}</ul><p>{6}</p>".format(
    *BLOCKS
)
TITLE = f"<h1>{BLOCKS[0]}</h1>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 6)}</a></li>' for n in range(8))
    + "</ul>"
)
NOISE, RANT = prose(3, 20), prose(4, 400)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav>{LINKS}</nav><main><article><header>{TITLE}
        </header>{BODY}<footer>{NOISE}</footer></article><aside><p>{RANT}</p></aside></main><footer>{NOISE}</footer>""",
    "named boxes": f"""<div id="siteHeader">{NOISE}</div><div class="cookie-bar"><p>{NOISE}</p></div>
        <div class="page has-sidebar"><div class="post">{TITLE}<div class="text">{BODY}</div>
        <div class="ad">{NOISE}</div>
        </div><div id="comments"><article><p>{RANT}</p></article></div><div class="sidebar">{RANT}</div></div>""",
    "meaningless names": f"""<div class="a">{LINKS}</div><div class="b">{NOISE}</div><div class="c"><div class="d">
        {TITLE}{BODY}</div><div class="e"><h3>Readers</h3><div class="f"><p>{RANT}</p></div></div></div>
        <div>{NOISE}</div>""",
    "no names": f"""<div>{LINKS}</div><div><p>{NOISE}</p></div><div>{TITLE}{BODY}</div><div><p>{NOISE}</p></div>""",
    "numbered names": f"""<div class="c1"><p>{NOISE}</p></div><div class="c2">{TITLE}{BODY}</div><div class="c3">
        <p>{RANT}</p></div>""",
    "lesser headline": f"""<div>{LINKS}</div><h2>{BLOCKS[0]}</h2><div class="x">{BODY}</div>
        <div class="y">{NOISE}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td><p>{NOISE}</p><tr><td>{NOISE}</table>""",
    "form around all": f"""<form><nav>{LINKS}</nav><div>{TITLE}{BODY}{LINKS}</div></form><form><p>{NOISE}</p></form>""",
    "unseen parts": f"""<article>{TITLE}<script>var p = "<p>no</p>";</script><style>p {{}}</style><!-- no --><![if x]>
        <p hidden>{NOISE}</p><div style="display: none">{NOISE}</div>{BODY}<span class="share">Share</span>
        <button>Go</button></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_article_text(page).split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b\n\t<b>c</b>d&nbsp; <a href=x>e</a> &#128512; &amp;lt; <b>f<br><p>g &lt;p&gt;"
    assert extract_article_text(page) == "a&b cd e 😀 &lt; f\ng <p>"


def test_malformed_html_is_still_split_into_blocks():
    assert (
        extract_article_text(
            "<div>a</p>b</br>c &#" + "9" * 5000 + ";</span></div></div>"
        )
        == "a\nb\nc \ufffd"
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "Deep."
    long_html = "<article>" + "<p>Again, and again.</p>" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav><footer>{NOISE}"),
        (4, nested_html),
        (5, long_html),
    ]
    rows += [(None, "</p>Bare")] * 2
    pages = add_conflicting_columns(
        create_df(spark, rows, "page_id bigint, html string"), "text"
    )
    assert values(extract_main_text(pages), "page_id", "text") == [
        *[(None, "Bare")] * 2,
        *[(page_id, "") for page_id in (1, 2, 3)],
        (4, "Deep."),
        (5, "\n".join(["Again, and again."] * 50_000)),
    ]
    assert extract_main_text(create_df(spark, [], "html string")).collect() == []


def test_extracts_article_blocks_from_every_sample_page(spark, sample):
    expected = []
    for page_id, page in values(read_table(spark, sample, "pages"), "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, text, len(text)))
    assert values(page_texts(spark, sample), "page_id", "text", "n_chars") == expected
