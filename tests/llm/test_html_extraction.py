"""Tests for HTML text extraction. The pages, including notices and user comments, are synthetic."""

import html
import re

import pytest

from motevault.llm import queries
from motevault.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm import corpus
from tests.llm.corpus import prose
from tests.support import assert_same_rows, make_df, collect_rows, get_sample_tables_dir

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, OTHER = (prose(seed, 40) for seed in range(3))
BODY = f"<p>{FIRST}</p><h2>Part two</h2><ul><li>Eggs<li>Milk</ul><p>{SECOND}<p>Yes."
EXPECTED = "\n\n".join(["Title", FIRST, "Part two", "Eggs", "Milk", SECOND, "Yes."])
LINKS = "<ul><li><a href='/a'>Home, sweet home.</a><li><a href='/b'>About us</a></ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>
        {BODY}<aside>{OTHER}</aside><div class="ad-slot3">Buy now!</div>{LINKS}</article>
        <section id="comments"><article><p>{OTHER} {OTHER} {OTHER}</article></section></main>
        <form><label>Your name, please.</label><textarea>Hi</textarea></form><footer>{OTHER}""",
    "named divs": f"""<div class="page has-sidebar"><div class="topMenu">Start</div>
        <div class="cookie-notice"><p>{OTHER}</div><div id="post"><h1>Title</h1>
        <div class="entry">{BODY}</div></div><div class="sidebar"><p>{OTHER}</div>
        <div class="comment-list"><p>{OTHER}</div></div>""",
    "unnamed divs": f"""<div class="q">{LINKS}</div><div class="w"><p>We use biscuits. Fine?</div>
        <div class="e"><h1>Title</h1>{BODY}</div><div class="r"><p>Nice one!<p>Me too.</div>
        <div class="t">Made with care, 2020.</div>""",
    "table in a form": f"""<form><table><tr><td class="l">{LINKS}<p>Hello.<td class="m">
        <h1>Title</h1>{BODY}<tr><td class="b">Last changed in May.</table></form>""",
    "title in a header": f"""<article><header><h1>Title</h1></header><div>{BODY}</div>
        <footer>Filed under food.</footer></article><div><p>{OTHER} {OTHER}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>var end='</p>';</script></head>"
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == EXPECTED
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;lt; &#233;&copy;\n\t <b>b</b>old<br>c&nbsp;d </p>",
            "a &lt; é© bold c d",
        ),
        ("<p><b>Unclosed.<br><p>Next <!-- <p>not --> one", "Unclosed.\n\nNext one"),
        (
            "<div>Before<p>within</p>after<hr>below</div>",
            "Before\n\nwithin\n\nafter\n\nbelow",
        ),
        (
            "<p>a<span hidden>b</span><button><div>c</div></button>d<p style='display:none'>e",
            "ad",
        ),
        ("</div></p>1 < 2 <![odd[ x ]]> holds", "1 < 2 holds"),
        (
            "<article><p>Hi</article><footer>A far longer text, with marks.</footer>",
            "Hi",
        ),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="endless reference"),
        (f"<nav>{LINKS}</nav><script>let a", ""),
    ],
)
def test_parses_markup_and_whitespace_like_a_browser(page, expected):
    assert extract_page_text(page) == expected


def test_prefers_long_text_over_teaser_in_article_tag():
    page = f"<div>{f'<p>{FIRST} {SECOND}' * 30}</div><div><article>Read on.</article></div>"
    assert extract_page_text(page) == "\n\n".join([f"{FIRST} {SECOND}"] * 30)


def test_does_not_truncate_deeply_nested_or_long_pages():
    assert extract_page_text("<div><span>" * 20_000 + "Deep.") == "Deep."
    assert extract_page_text("<p><b>Again." * 20_000) == "\n\n".join(
        ["Again."] * 20_000
    )


def test_extracts_article_blocks_from_sample_pages(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    expected = []
    for page in spark.read.parquet(f"{tables_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        parts = (re.sub("<[^>]*>", "", part) for part in re.split("<p>|<h1>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(collect_rows(queries.html_extraction(spark, tables_dir))) == sorted(
        expected
    )


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        {},
        {"page_id": 1, "html": ""},
        *[{"page_id": 2, "url": "u", "html": "<p>Hi"}] * 2,
    ]
    pages_df = corpus.with_conflicting_columns(
        make_df(spark, rows, f"{PAGES_SCHEMA}, text string")
    )
    expected = [(None, None, ""), (1, None, ""), (2, "u", "Hi"), (2, "u", "Hi")]
    assert_same_rows(collect_rows(extract_main_text(pages_df)), expected)
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
