"""Tests for main text extraction. All pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cuverie.llm import page_lines, queries
from cuverie.llm.main_text import (
    TextSpan,
    extract_main_text,
    extract_page_text,
    find_text_spans,
)
from tests.llm.corpora import to_multiset, random_sentence

TITLE = "A title"
FIRST = random_sentence(1, 40)
SECOND = random_sentence(2, 30)
LAST = "The end."
ARTICLE_TEXT = "\n".join([TITLE, FIRST, SECOND, LAST])
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{LAST}</p>"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
NOTICE = random_sentence(3, 25)
REMARK = random_sentence(4, 90)

LAYOUTS = {
    "semantic": f"<header>Site{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article><aside>{REMARK}</aside></main><footer>©",
    "named": f'<div class="cookie-bar">{NOTICE}</div><div>{ARTICLE_HTML}</div><div id="readerComments"><p>{REMARK * 9}</div>',
    "nameless": f"<div>{NOTICE}</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{NOTICE}<p>Imprint</div>",
    "cryptic": f'<div class="a">{ARTICLE_HTML}</div><div class="b">'
    + f'<div class="c"><p>Ann<p>{REMARK}</div>' * 4
    + "</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NOTICE}</table>",
    "divs": f'<div class="x">{NOTICE}</div><div>'
    + ARTICLE_HTML.replace("<p>", '<div class="p">').replace("</p>", "</div>"),
    "split": f'<div class="t"><h1>{TITLE}</h1><p>{FIRST}</div><div class="ad">Buy</div>'
    f'<div class="t"><p>{SECOND}<p>{LAST}',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "</p>", '</p><div class="ad-slot">Buy now</div><form>Sign up</form>'
    ),
    "nested": f"<article><header><h1>{TITLE}</h1></header><div><p>{FIRST}</div><section><div>{SECOND}</div></section>"
    f"{LAST}<article>{REMARK}</article></article><div>{REMARK}</div>",
    "byline": f'<div><h1>{TITLE}</h1><div class="by">By Ann</div><div><p>{FIRST}<p>{SECOND}<p>{LAST}</div></div>',
    "wrapped": f'<form><div class="layout has-sidebar"><div>{ARTICLE_HTML}</div>'
    f'<div role="complementary">{NOTICE}</div></form>',
    "titled": f"<main><header><h1>{TITLE}</h1></header><div><p>{FIRST}<p class='c4ad91'>{SECOND}<p>{LAST}</div></main>",
    "assorted": f"<div><h1>{TITLE}</h1><div class=q>{FIRST}</div><div class=r>{SECOND}</div><div>{LAST}</div></div>"
    f"<div>{NOTICE}</div>",
    "unclosed": f"<nav>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article>",
    "discussed": f"<div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3>{f'<p>{REMARK}' * 12}</div>",
    "answered": f"<article>{ARTICLE_HTML}<section><h2><b>Comments</b> (1)</h2><h4>Ann</h4><p>{REMARK}<h2>Leave a reply</h2>",
    "trailed": f"<div>{ARTICLE_HTML}<h2>2 Kommentare:</h2><p>{REMARK}<p>{NOTICE}</div>",
    "preceded": f"<div>Site</div><div><h3>Comments</h3><p>{REMARK * 9}</div><div>{ARTICLE_HTML}</div>",
    "labelled": "<article>"
    + ARTICLE_HTML.replace("</p>", '</p><div class="x9">Advertisement</div>'),
    "crumbs": f"<div><p><a href=/>Home</a> &raquo; <a href=/a>News</a> &raquo; <a href=/b>Local</a>{ARTICLE_HTML}</div>",
    "misnamed": f'<div class="post comments-open">{ARTICLE_HTML}</div><div class="comments"><p>{REMARK * 3}</div>',
    "outweighed": f'<div class="page sidebar-right"><article>{ARTICLE_HTML}</article></div><footer>{REMARK * 4}',
    "listed": f'<div id="gdpr">{REMARK * 5}</div><div>{ARTICLE_HTML}</div><ol class="commentlist"><li><article>{REMARK}',
    "headed": f'<div class="post"><header><h1>{TITLE}</h1></header><p>{FIRST}<p>{SECOND}<p>{LAST}</div>',
    "story": f'<div><div class="story__header"><h1>{TITLE}</h1></div><div><p>{FIRST}<p>{SECOND}<p>{LAST}</div></div>',
    "branded": f"<header><h1>Site</h1><p>{NOTICE}</header><div><h2>{TITLE}</h2><p>{FIRST}<p>{SECOND}<p>{LAST}</div>",
    "flat": f"Welcome{NAV_LINKS_HTML}{ARTICLE_HTML}{NAV_LINKS_HTML}<p>Imprint",
    "teased": "<article>"
    + ARTICLE_HTML.replace(
        "</p>", '</p><div class="x9"> <a href=/buy><b>Buy now</b></a></div>'
    ),
    "lured": "<div>"
    + ARTICLE_HTML.replace("</p>", "</p><a href=/other>Read this next</a>")
    + "</div>",
    "signed": f"{NAV_LINKS_HTML}{ARTICLE_HTML}<p>&copy; 2024 Example Press<p>All rights reserved.",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> one\n\t two&nbsp;</p><P>th<b>r</b>ee<br/>four", "one two\nthree\nfour"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &copy; &unknown; a < b",
            "<p> &amp; éé © &unknown; a < b",
        ),
        ('a<script>var t="</p>";</script><style>p{}</style><!-- <p>old</p> -->b', "ab"),
        (
            "<p title='a > b'>see <a href=x>this link</a> here<span hidden>secret</span>",
            "see this link here",
        ),
        ("<p>one<p><a href=x>a source</a><p>two", "one\na source\ntwo"),
        (
            "<article><h1><a href=x>Linked title</a></h1><p>short</article>",
            "Linked title\nshort",
        ),
        ('<p class="notice">Closed today<p>text', "text"),
        ("text<script>never closed", "text"),
        ('text<a href="broken off', "text"),
        ("&#" + "9" * 5000 + ";", "�"),
        (NAV_LINKS_HTML + "<footer>Imprint</footer>", ""),
    ],
    ids=range(11),
)
def test_blocks_are_decoded_and_joined(markup, text):
    assert extract_page_text(markup) == text


def make_paragraphs(start, end):
    return "".join(f"<p>{random_sentence(seed, 30)}</p>" for seed in range(start, end))


# Layouts where all text outside the navigation and footer is article content.
ARTICLE_ONLY_LAYOUTS = {
    "wrap": f'<div class="content-sidebar-wrap"><article><h2>{TITLE}</h2>{make_paragraphs(0, 3)}</article></div>',
    "form": f"<form><div><h2>{TITLE}</h2>{make_paragraphs(0, 3)}</div></form>",
    "open": f'<h1>{TITLE}</h1><div class="post comments-open">{make_paragraphs(0, 3)}</div>',
    "anchors": f'<article>{ARTICLE_HTML}<section id="social-history">{make_paragraphs(0, 1)}</section>'
    f'<section id="market-share"><h2>Share</h2>{make_paragraphs(1, 2)}</section></article>',
    "code": f'<article>{ARTICLE_HTML}<pre>x = 1 <span class="hljs-comment"># one</span></pre></article>',
    "lead": f'<h1>{TITLE}</h1><div class="lead">{make_paragraphs(0, 2)}</div><div class="body">{make_paragraphs(2, 8)}</div>',
    "long body": f"<div><h1>{TITLE}</h1><div class=a>{make_paragraphs(0, 2)}</div><div>{make_paragraphs(2, 22)}</div></div>",
    "sections": f"<main><section id=a><h1>{TITLE}</h1>{make_paragraphs(0, 4)}</section><section class=b>{make_paragraphs(4, 6)}"
    "</section></main>",
    "table": f"<div>{ARTICLE_HTML}<table><tr><th>Year<th>Yield<tr><td>2019<td>41<tr><td>2020<td>38</table></div>",
    "source": f"<article>{ARTICLE_HTML}<p><a href=/study>The study</a></p></article>",
}


@pytest.mark.parametrize(
    "page", ARTICLE_ONLY_LAYOUTS.values(), ids=ARTICLE_ONLY_LAYOUTS
)
def test_article_text_is_not_misclassified_as_boilerplate(page):
    actual = extract_page_text(
        f"<nav>{NAV_LINKS_HTML}</nav>{page}<footer>{NOTICE}</footer>"
    )
    assert actual.split() == re.sub("<[^>]*>", " ", page).split()


def test_keeps_linked_heading_after_ad():
    page = f'<article>{ARTICLE_HTML}<aside>Buy</aside><h2><a href="#more">More</a></h2><p>{FIRST}</article>'
    assert extract_page_text(page) == f"{ARTICLE_TEXT}\nMore\n{FIRST}"


def test_selects_span_by_window_sum_and_prefers_first_on_tie():
    page = f'<div class="ad">{NOTICE}</div><article>{ARTICLE_HTML}</article><footer>Imprint</footer>'
    assert (
        len(page_lines.extract_page_lines(page)) == 6
        and extract_page_text(page) == ARTICLE_TEXT
    )
    assert extract_page_text(page, window=50) == f"{NOTICE}\n{ARTICLE_TEXT}\nImprint"
    assert extract_page_text(LAYOUTS["split"], surge=10**6) == f"{TITLE}\n{FIRST}"
    assert (
        extract_page_text(
            "<div class=a><p>one<p>two</div><div class=b><p>six<p>ten</div>"
        )
        == "one\ntwo"
    )


@given(st.lists(st.sampled_from([0, 0, 0, 3, 90]), max_size=30), st.integers(1, 5))
def test_spans_match_naive_sliding_window_sums(weights, window):
    padded = [0] * window + weights + [0] * window
    expected = []
    for offset in range(len(padded) - window):
        nonzero_indices = [
            i - window for i in range(offset, offset + window) if padded[i]
        ]
        if nonzero_indices and not any(padded[offset - 1 : offset - 1 + window]):
            expected.append(TextSpan(nonzero_indices[0], 0, 0, 0))
        if nonzero_indices:
            start, _, _, peak = expected[-1]
            end = nonzero_indices[-1] + 1
            window_sum = sum(padded[offset : offset + window])
            expected[-1] = TextSpan(
                start, end, sum(weights[start:end]), max(peak, window_sum)
            )
    assert find_text_spans(weights, ["same"] * len(weights), window) == expected


def test_article_about_comments_is_not_truncated():
    sections = f"<h1>Comments</h1><p>{FIRST}<h2>Comments</h2><p>{SECOND}<h2>Response</h2><p>{LAST}"
    assert extract_page_text(f"<article>{sections}") == "\n".join(
        ["Comments", FIRST, "Comments", SECOND, "Response", LAST]
    )


def test_keeps_links_and_copyright_lines_inside_article():
    copyright_notice = "Copyright 2019 Ann Example"
    sentence = "Copyright lasts seventy years."
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}<p>{copyright_notice}</article>")
        == f"{ARTICLE_TEXT}\n{copyright_notice}"
    )
    assert (
        extract_page_text(f"{ARTICLE_HTML}<p>{copyright_notice}<p>{sentence}")
        == f"{ARTICLE_TEXT}\n{copyright_notice}\n{sentence}"
    )
    for tag in ("<div>", "<p>", "<li>"):
        page = f"<article>{tag}{FIRST}{tag}<a href=x>a source</a>{tag}{SECOND}"
        assert extract_page_text(page) == f"{FIRST}\na source\n{SECOND}"


def test_span_ends_only_at_empty_window_or_container_change():
    weights = [0, 5, 0, 0, 7, 0, 0, 0, 9, 1, 4]
    containers = ["a"] * 10 + ["b"]
    assert find_text_spans(weights, containers, 3) == [
        TextSpan(1, 5, 12, 7),
        TextSpan(8, 10, 10, 10),
        TextSpan(10, 11, 4, 4),
    ]


@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <article> <h1> <nav> </b> <td> < > <!-- = ' & x".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(parts):
    assert all(
        line and line == line.strip()
        for line in extract_page_text(" ".join(parts)).splitlines()
    )


def test_deeply_nested_and_long_pages_are_fully_parsed():
    assert extract_page_text("<div><b>" * 20_000 + "word</i>") == "word"
    assert extract_page_text("<p>word" * 20_000) == "\n".join(["word"] * 20_000)


def test_returns_one_row_per_input_page(spark):
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, "<p>🙂 é", "old"),
        (2, "<p>🙂 é", "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    expected = [(1, None, "", 0), (None, "", "", 0), *[(2, "<p>🙂 é", "🙂 é", 3)] * 2]
    assert to_multiset(extract_main_text(pages_df).collect()) == to_multiset(expected)
    assert extract_main_text(pages_df.where("page_id = 9")).collect() == []


def test_sample_extraction_is_unchanged_without_boilerplate_rules(sample, monkeypatch):
    expected = {
        page: extract_page_text(page)
        for (page,) in sample[1].sql("SELECT html FROM pages").fetchall()
    }
    monkeypatch.setattr(page_lines, "_is_furniture", lambda *_: False)
    assert {page: extract_page_text(page) for page in expected} == expected


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, sample):
    data_dir, connection = sample
    expected = []
    for page_id, url, page in connection.sql("FROM pages").fetchall():
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
        if len(text) > 300:
            assert (
                extract_page_text(
                    re.sub(r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page)
                )
                == text
            )
    result_df = queries.extract_articles(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<page_id:bigint,url:string,text:string,n_chars:bigint>"
    )
    assert to_multiset(result_df.collect()) == to_multiset(expected)
