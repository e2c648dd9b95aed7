"""Tests for article extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from starkeep.llm.articles import extract_articles
from starkeep.llm.queries import page_articles
from tests.llm.corpus import (
    collect_sorted,
    documents,
    sort_rows,
    physical_plan,
    generate_text,
    stored,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE, TWO, THREE = (
    f"{generate_text(seed, 25)}, {generate_text(seed + 10, 20)}, {generate_text(seed + 20, 10)}."
    for seed in range(3)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
TEXT = f"{ONE} {TWO}"
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 4)}</a></li>' for i in range(12))
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(i, 60)}, well, yes, no</p></div>" for i in range(8)
)
COMMENTS_WITH_AUTHORS = "".join(
    f"<li><p>Reader {i} says:</p><p>{generate_text(i, 90)}, yes, no</p></li>"
    for i in range(4)
)
COMMENTS_WITH_REPLY_LINKS = "".join(
    f"<div><p>{generate_text(i, 90)}, no</p><a href=#r>Antworten</a></div>"
    for i in range(4)
)

CASES = {
    "named by tag": (
        f"<head><title>T</title><style>p{{}}</style><script>a='</p>'</script></head>"
        f"<header>Site</header><nav>{LINKS}</nav>"
        f"<article><h1>Title</h1>{BODY}</article><aside><p>{THREE}</p></aside><footer>{THREE}</footer>",
        f"Title {TEXT}",
    ),
    "named by class": (
        f"<div id=cookieNotice>{THREE}</div><div class='post-body'>{BODY}<div class='ad_slot'>Buy</div></div>"
        f"<div id=comments>{COMMENTS_HTML}</div><div role=contentinfo>{THREE}</div>",
        TEXT,
    ),
    "not named at all": (
        f"<div><div><ul>{LINKS}</ul></div><div><h2>Title</h2>{BODY}<p>Ok.</p></div><div>Made by us in 2020</div></div>",
        f"Title {TEXT} Ok.",
    ),
    "link-heavy rival": (
        "<div><div>"
        + f"<p><a href=x>{ONE}</a> and {generate_text(5, 30)}</p>" * 3
        + f"</div></div><div><div>{BODY * 4}",
        " ".join([TEXT] * 4),
    ),
    "siblings that continue": (
        f"<div><h1>Title</h1><p>Lead.</p><div class=c>{BODY}</div><div>Next</div><div class=c><p>End.</p></div></div>",
        f"Title Lead. {TEXT} End.",
    ),
    "sections of an article": (
        f"<article><h1>Title</h1><section><div>{BODY * 3}</div></section>"
        "<section><h2>Last</h2>Bye.</section></article>",
        f"Title {TEXT} {TEXT} {TEXT} Last Bye.",
    ),
    "furniture inside the article": (
        f"<article><p>{ONE}<span class=share> Tell <span>a</span> friend</span></p>"
        "<form><label>Mail</label><p>Join</p></form>"
        f"<ul>{LINKS}</ul><p hidden>x</p><p style='display: none'>y</p><p>{TWO}</p><section class=comments>{COMMENTS_HTML}",
        TEXT,
    ),
    "comments marked as articles": (
        f"<main><div>{BODY}</div><div class=comment-list><article>{COMMENTS_HTML}</article></div></main>",
        TEXT,
    ),
    "unnamed comments after the article": (
        f"<main><article><h1>Title</h1><p>{ONE}</p></article><div>{COMMENTS_HTML * 3}</div></main>",
        f"Title {ONE}",
    ),
    "signed comments inside the article": (
        f"<article><h1>Title</h1>{BODY}<h3>Four thoughts</h3><ol>{COMMENTS_WITH_AUTHORS}</ol></article>",
        f"Title {TEXT}",
    ),
    "comments with reply links and no names": (
        f"<div><div>{BODY}</div><div>{COMMENTS_WITH_REPLY_LINKS}</div></div>",
        TEXT,
    ),
    "quotations that are no comments": (
        f"<div>{BODY}"
        + f"<blockquote><p>She wrote:</p><p>{THREE}</p></blockquote>" * 2,
        f"{TEXT} She wrote: {THREE} She wrote: {THREE}",
    ),
    "a dated article beside its comments": (
        f"<nav>Site</nav><div><div><p>2 days ago</p><h1>Title</h1>{BODY}</div>{COMMENTS_WITH_REPLY_LINKS}</div>",
        f"2 days ago Title {TEXT}",
    ),
    "a long text after a teaser": (
        f"<div><article><h1>Title</h1><p>{generate_text(7, 8)}</p></article></div><div><div>{BODY * 20}</div></div>",
        " ".join(["Title", generate_text(7, 8), *[TEXT] * 20]),
    ),
    "wrapped in a form": (
        f"<form><div class=menu>{LINKS}</div><div><h1>Title</h1>{BODY}</div></form>",
        f"Title {TEXT}",
    ),
    "layout names": (
        f"<div class='has-sidebar'><div class='sidebar-layout'><main>{BODY}</main></div></div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<tr><td>Imprint</table>",
        TEXT,
    ),
    "lists, tables and code": (
        f"<article><p>{ONE}<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>"
        "<pre><span class=comment># e</span>\n f</pre>",
        f"{ONE} a b c d # e f",
    ),
    "inline markup and references": (
        "<article><p> Fi<b>sh</b> &amp;\n\t<a href=x>chips</a>&#33; "
        "&lt;p&gt; &amp;lt; caf&eacute;<!-- no --><br>now </p>",
        "Fish & chips! <p> &lt; café now",
    ),
    "broken markup": (
        f"<div></span><p><b>{ONE}<br><p>{TWO}</b></i></p></p><![if x]></div></div><a href='",
        TEXT,
    ),
    "a tiny article": (
        f"<div>{THREE}</div><article><h1>A.</h1><p>A.</p></article>",
        "A. A.",
    ),
    "deep nesting": ("<div>" * 20_000 + BODY, TEXT),
    "very long": (f"<article>{BODY * 3000}</article>", " ".join([TEXT] * 3000)),
    "plain text": ("just  words 😀", "just words 😀"),
    "only furniture": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><footer>{THREE}</footer>",
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict:
    pages = documents(
        spark, [(None, name, page) for name, (page, _) in CASES.items()], PAGES_SCHEMA
    )
    return {row.url: row for row in extract_articles(pages).collect()}


@pytest.mark.parametrize("case", CASES)
def test_extracts_article_text(extracted, case):
    assert (extracted[case].text, extracted[case].n_chars) == (
        CASES[case][1],
        len(CASES[case][1]),
    )


def test_handles_duplicate_rows_and_empty_tables(spark):
    pages = documents(
        spark,
        [(1, None, "<p>Hi", "old", 9)] * 2,
        f"{PAGES_SCHEMA}, text string, n_chars int",
    )
    assert collect_sorted(extract_articles(pages), "*") == [(1, None, "Hi", 2)] * 2
    assert extract_articles(documents(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_extracts_sample_articles_without_shuffle(spark, sample_location):
    expected = []
    for page_id, page in stored(sample_location, "pages", "page_id", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected.append(
            (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()))
        )
    result = page_articles(spark, sample_location)
    assert collect_sorted(result, "page_id", "text") == sort_rows(expected)
    assert (
        "Exchange" not in physical_plan(result)
        and physical_plan(result).count("ArrowEvalPython") == 1
    )
