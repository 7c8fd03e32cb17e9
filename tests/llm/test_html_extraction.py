"""Tests for extracting articles from HTML pages. All pages are synthetic."""

import html
import re

import pytest

from quayside.llm import queries
from quayside.llm.datasets import PAGES_SCHEMA, read_table
from quayside.llm.html_extraction import ScoredPage, extract_articles, rank_host_paths
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import generate_prose, with_conflicting_columns

ARTICLE_TEXT = (
    "The harbour reopened on Monday, after three weeks of repairs to the northern wall."
)
BODY = f"<h1>Title</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p>"
TEXT = f"Title\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"
BOILERPLATE_HTML = """<nav><a href=/>Home</a></nav><aside><p>More stories</p></aside><div class="cookie-notice">Cookies!</div>
    <div id="adSlot3">Buy now</div><form><label>Search</label><button>Go</button></form><script>x = "<p>no</p>"</script>
    <style>p {}</style><!-- <p>note</p> --><p hidden>unseen</p><ul><li><a href=a>One</a><li><a href=b>Two</a></ul>
    <section class="comments"><article><p>First!</p></article></section><footer>All rights reserved</footer>"""


def text_of(page: str) -> str:
    scored_page = ScoredPage(page)
    return (
        scored_page.text_of(container)
        if (container := scored_page.best_container())
        else ""
    )


def make_pages(spark, *rows):
    return make_df(
        spark,
        PAGES_SCHEMA,
        *(
            {"page_id": n, "url": url, "html": page}
            for n, (url, page) in enumerate(rows)
        ),
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header>{BOILERPLATE_HTML}<article>{BODY}</article>{BOILERPLATE_HTML}",
        f"<title>Tab</title><main>{BOILERPLATE_HTML}{BODY}{BOILERPLATE_HTML}</main>",
        f"<body class='sidebar-left'>{BOILERPLATE_HTML}{BODY}",
        f"<form id=page><div class='sidebar-layout'><div>{BODY}</div>{BOILERPLATE_HTML}</div></form>",
        f"<article><header><h1>Title</h1><p>By Ann</p></header><div class=entry><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div></article>",
        f"<div class=x1><h1>Title</h1><div class=x2><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div></div><div class=x3>Imprint</div>",
        f"<div class=part><h1>Title</h1>{ARTICLE_TEXT}</div><div>Imprint</div><div class=part>{ARTICLE_TEXT}</div><div>Terms</div>",
        f"<div class=row><div class=col-8>{BODY}</div><div class=col-4><p>About us<p>Imprint</div></div>",
        f"<main><div>{BODY}</div><div><div>Nice one</div><div>Thanks for writing this</div></div></main>",
        f"<article><h1>Title</h1><section><p>{ARTICLE_TEXT}</section><section><p>{ARTICLE_TEXT}</section></article><div>Terms</div>",
        f"<article class='post comments-open'>{BODY}</article><aside><h1>About</h1>{3 * ARTICLE_TEXT}</aside>",
        f"<table><tr><td><a href=/>Home</a><td>{BODY}<tr><td>Imprint</table>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert text_of(page) == TEXT


def test_decodes_and_normalizes_blocks_in_malformed_html():
    page = """<ARTICLE><h2> A &amp;amp; B&#33;</h3><p><b>bold<br>line<p>in<i>line</i>\n  <a href="?a>b">link</a>&nbsp;x
        </b></span> 1 < 2<p> <ul><li>one<li>two</ul>tail<![CDATA[ x ]]>"""
    assert (
        text_of(page)
        == "A &amp; B!\n\nbold line\n\ninline link x 1 < 2\n\none\n\ntwo\n\ntail"
    )


def test_host_consensus_overrides_page_score_when_comments_are_longer_than_article(
    any_session, rng
):
    def make_page(node_id: int, article: str, comments: str) -> str:
        return f"<div class='node-{node_id} box'><p>{article}</div><div class='talk'><p>{comments}<p>Agreed</div>"

    outlier_page = make_page(9, ARTICLE_TEXT, generate_prose(rng, 200))
    typical_pages = [
        make_page(n, f"{generate_prose(rng, 200)}<p>End", "Nice") for n in range(3)
    ]
    typical_rows = [
        (f"http://a.example:80/{i}", page) for i, page in enumerate(typical_pages)
    ]
    pages_df = make_pages(
        any_session, ("https://WWW.a.example/9", outlier_page), *typical_rows
    )
    assert_same_rows(
        rank_host_paths(pages_df).select("host", "path", "n_votes"),
        [("a.example", "body > div.box.node-#", 3)],
    )
    assert text_of(outlier_page) != ARTICLE_TEXT
    assert extract_articles(pages_df).filter("page_id = 0").select(
        "text", "by_consensus"
    ).first() == (ARTICLE_TEXT, True)


def test_selects_consensus_path_for_each_host_template(spark):
    layouts = 2 * [f"<article>{BODY}</article>", f"<div class=post>{BODY}</div>"] + [
        f"<section>{BODY}</section>"
    ]
    articles_df = extract_articles(
        make_pages(spark, *(("http://a.example/", page) for page in layouts))
    )
    assert_same_rows(
        articles_df.select("text", "by_consensus"), [(TEXT, True)] * 4 + [(TEXT, False)]
    )


def test_extracts_articles_from_sample_corpus(spark, corpus_dir):
    def get_expected_text(page: str) -> str:
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = read_table(spark, corpus_dir, "pages").collect()
    expected = [
        (page_id, url, get_expected_text(page), len(get_expected_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(
        queries.page_articles(spark, corpus_dir).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert text_of(f"<article>{f'<p><b>{ARTICLE_TEXT}' * 20_000}") == "\n\n".join(
        [ARTICLE_TEXT] * 20_000
    )
    assert text_of("<div>" * 20_000 + BODY) == TEXT


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    rows = [
        (None, BODY),
        ("no url", BODY),
        ("//a.example", None),
        ("//a.example", ""),
        ("//a.example", BOILERPLATE_HTML),
    ]
    pages_df = with_conflicting_columns(
        make_pages(spark, *rows).union(
            make_df(spark, PAGES_SCHEMA, *[{"url": "//b", "html": BODY}] * 2)
        )
    )
    expected = [
        (0, TEXT),
        (1, TEXT),
        (2, ""),
        (3, ""),
        (4, ""),
        (None, TEXT),
        (None, TEXT),
    ]
    assert_same_rows(extract_articles(pages_df).select("page_id", "text"), expected)
    assert extract_articles(make_pages(spark)).collect() == []
