"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import re
import time
from html import unescape

import pytest

from ratehouse.llm import main_text, queries
from ratehouse.llm.page_outline import PageOutline
from tests.llm.corpora import (
    sort_rows,
    prose,
    table_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
STORY, CHATTER = prose(1, 30), prose(2, 300)

CASES = [
    (None, ""),
    ("", ""),
    ("just text", "just text"),
    (
        "<nav><a href=/>Home</a></nav><header><h1>Site</h1></header><footer>Imprint</footer>",
        "",
    ),
    (
        "<p>a &amp;lt; b &#8364;&nbsp;&eacute;\n\t 1 < 2</p><p>un<b>bro</b>ken<br>line",
        "a &lt; b € é 1 < 2 unbroken line",
    ),
    (
        "<P title='a>b'>One<SCRIPT>x='</p><p>no'</SCRIPT><!-- <p>no --> two<style>p{}</style></P>",
        "One two",
    ),
    (
        f"<body class='has-sidebar'><div class=topNav>Sections</div><div class='post tag-ads'><h1>Title</h1><p>{STORY}"
        "<div class='ad-slot'>Buy</div><form><label>Mail</label></form><p>See <a href=x>this page</a>."
        f"<span class=share>Tweet</span><p hidden>Secret</div><div id=comments><article><p>{CHATTER}</article></div>",
        f"Title {STORY} See this page.",
    ),
    (
        f"<main><article><header><h1>Title</h1><p>By us</p></header><section><p>{STORY}</section><section><h2>More</h2>"
        f"<ul><li>one<li>two</ul></section><ul><li><a href=a>Next story</a></ul></article></main>"
        f"<aside>{CHATTER}</aside>",
        f"Title {STORY} More one two",
    ),
    (
        f"<form><div class=menu>Start</div><div class=content><h1>Title</h1><p>{STORY}</div></form>",
        f"Title {STORY}",
    ),
    (
        f"<div class=sidebar-layout><main><p>{STORY}</main><div class=sidebar>{CHATTER}</div></div>",
        STORY,
    ),
    (
        f"<table><tr><td><a href=a>Home</a><br><a href=b>News</a><td><p>{STORY}<p>End<tr><td>2020</table>",
        f"{STORY} End",
    ),
    (
        f"<div><h1>Title</h1><div><p>{STORY}</div></div><div><p>{prose(3, 30)}</div>",
        f"Title {STORY}",
    ),
    (
        f"<div class=part><p>{STORY}</div><div class=box>Buy</div><div class=part><p>End</div>",
        f"{STORY} End",
    ),
    ("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep"),
    ("<article>" + f"<p>{STORY}" * 5_000, " ".join([STORY] * 5_000)),
]


def extract(spark, rows):
    return main_text.extract_main_text(
        with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    )


def test_query_returns_article_element_text(spark, sample_dir):
    expected = []
    for page in table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.page_main_text(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == sort_rows(expected)


def test_extracts_only_article_text_for_single_page_hosts(spark):
    rows = [
        (page_id, f"https://host{page_id}.test/", html)
        for page_id, (html, _) in enumerate(CASES)
    ]
    assert [row.text for row in extract(spark, rows).orderBy("page_id").collect()] == [
        text for _, text in CASES
    ]


def test_host_consensus_overrides_per_page_selection(spark):
    def make_page(page_id, article, teaser):
        return f"<div class='left{page_id} x{page_id}'><p>{article}</p></div><div class=right><p>{teaser}</p></div>"

    rows = [
        (
            page_id,
            f"https://A.test/{page_id}",
            make_page(page_id, prose(page_id, 80), "Read on"),
        )
        for page_id in range(30)
    ]
    rows += [
        (30, "https://a.test/short", make_page(30, "Short news.", CHATTER)),
        (31, "https://b.test/short", make_page(31, "Short news.", CHATTER)),
        (32, "https://a.test/other", f"<section><p>{STORY}</section>"),
        *(
            (page_id, "https://a.test/shop", f"<div class=shop><p>Item {page_id}</div>")
            for page_id in range(33, 39)
        ),
    ]
    actual = {
        row.page_id: (row.text, row.path, row.by_consensus)
        for row in extract(spark, rows).collect()
    }
    assert actual[30] == ("Short news.", "body/div.left", True)
    assert actual[31] == (CHATTER, "body/div.right", False)
    assert actual[32] == (STORY, "body/section", False)
    assert actual[33] == ("Item 33", "body/div.shop", True)


@pytest.mark.parametrize("opening", ["<div>", "<div class=c{}>", "<td>"])
def test_extracts_only_article_text_without_semantic_markup(spark, opening):
    def make_page(page_id, article):
        blocks = [
            "We use biscuits",
            f"<h1>Title</h1><p>{article}",
            f"<p>{prose(-page_id, 60)}",
            "All rights reserved",
        ]
        closing = "</td>" if opening == "<td>" else "</div>"
        return "".join(
            opening.format(i) + block + closing for i, block in enumerate(blocks)
        )

    articles = [prose(page_id, 3 if page_id % 5 == 0 else 100) for page_id in range(20)]
    rows = [
        (page_id, "https://a.test/", make_page(page_id, article))
        for page_id, article in enumerate(articles)
    ]
    texts = [row.text for row in extract(spark, rows).orderBy("page_id").collect()]
    assert texts == [f"Title {article}" for article in articles]


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, None, "<p>a"), (1, "x://h/", "<p>b")] * 2 + [(2, "x://h/", None)]
    expected = [(None, "a", False)] * 2 + [(1, "b", True)] * 2 + [(2, "", True)]
    assert collect_sorted_tuples(
        extract(spark, rows), "page_id", "text", "by_consensus"
    ) == sort_rows(expected)
    assert extract(spark, []).count() == 0


@pytest.mark.parametrize(
    "fragment",
    ["<a ", '<a b="', "<!--", "<script>", "<script ", "<", "<p a=b ", "= ", "<!", "&#"],
)
def test_parses_pathological_markup_in_linear_time(fragment):
    start_time = time.process_time()
    PageOutline("<p " + fragment * 100_000)
    assert time.process_time() - start_time < 5
