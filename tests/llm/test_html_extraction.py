"""Test main-text extraction on synthetic pages, with and without semantic markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfledger.llm.dom import Node
from shelfledger.llm.html_extraction import extract_main_text, label_by_content
from shelfledger.llm.text_density import (
    SubtreeStats,
    composite_density,
    extract_main_content,
)
from shelfledger.operators.rows import create_report_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BLOCKS = [text(n, 40) for n in range(4)]
ARTICLE_TEXT = "\n".join(["Headline", *BLOCKS])
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{text(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
BOILERPLATE_TEXT = text("noise", 12)


def render_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


BODY_HTML = f"<h1>Headline</h1>{render_paragraphs(BLOCKS)}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}
        <aside>{BOILERPLATE_TEXT}</aside><form>{BOILERPLATE_TEXT}<input></form><footer>{BOILERPLATE_TEXT}</footer></article>""",
    "named": f"""<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="post has-comments">{BODY_HTML}
        <div class="ad-slot">{BOILERPLATE_TEXT}</div><p hidden>{BOILERPLATE_TEXT}</p></div>
        <div class="comments">{render_paragraphs([BOILERPLATE_TEXT * 9] * 9)}</div>""",
    "anonymous": f"""<div>{LINKS_HTML}</div><div>{BOILERPLATE_TEXT}</div><div><div>{BODY_HTML}{LINKS_HTML}</div>
        <div>{LINKS_HTML}<p>{BOILERPLATE_TEXT}</p></div></div><div>{BOILERPLATE_TEXT} <a href="/">home</a></div>""",
    "unmarked comments": f"""<div>{LINKS_HTML}</div><div><div>{BODY_HTML}<div><a href=/>Buy</a></div></div>
        <div><h3>Replies</h3>{f"<div><b>someone</b><p>{BOILERPLATE_TEXT * 7}</p></div>" * 9}</div>
        <p>{BOILERPLATE_TEXT}</p></div>""",
    "comments within": f"""<article><div>{BODY_HTML}<div id="comments">{LINKS_HTML * 20}</div></div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<td>{BOILERPLATE_TEXT}<tr><td>{BOILERPLATE_TEXT}</table>",
    "sections": f"""<div>{LINKS_HTML}</div><div><h1>Headline</h1>
        <section>{render_paragraphs(BLOCKS[:3])}</section><div>{BOILERPLATE_TEXT}</div>
        <section>{render_paragraphs(BLOCKS[3:])}</section></div>""",
    "article header": f"""<article><header><h1>Headline</h1><p>by someone</p></header>
        <div>{render_paragraphs(BLOCKS)}</div></article>""",
    "wrapped in a form": f'<form><div>{LINKS_HTML}</div><div class="left-sidebar">{BODY_HTML}</div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><html><head><title>T</title><script>a="<p>"</script></head><body>'
    assert extract_main_content(head + LAYOUTS[layout]) == ARTICLE_TEXT


def test_dated_article_under_site_heading_is_not_classified_as_comment():
    page = f"<h1>Site</h1>{LINKS_HTML}<div><p>1 May</p>{render_paragraphs(BLOCKS)}</div><div>{LINKS_HTML}</div>"
    assert extract_main_content(page).endswith("\n".join(BLOCKS))


def test_keeps_second_subtree_that_meets_path_density_threshold():
    first = render_paragraphs(BLOCKS * 2)
    second = render_paragraphs(BLOCKS[:3] * 2)
    page = f"<div><div>{first}</div>{LINKS_HTML}</div>{LINKS_HTML * 3}<div><div>{second}</div></div>"
    assert extract_main_content(page) == "\n".join(BLOCKS * 2 + BLOCKS[:3] * 2)


def test_keeps_content_split_across_sibling_articles():
    first = BODY_HTML + render_paragraphs(BLOCKS)
    second = render_paragraphs(BLOCKS[:3] * 2)
    comments = f"<article><b>someone</b><p>{BOILERPLATE_TEXT}</p></article>" * 3
    page = f"<nav>{LINKS_HTML}</nav><article>{first}</article><article>{second}</article>{comments}"
    assert extract_main_content(page) == "\n".join(
        [ARTICLE_TEXT, *BLOCKS, *BLOCKS[:3] * 2]
    )


def test_keeps_all_live_blog_entries():
    entries = [(f"10:0{n}", block) for n, block in enumerate(BLOCKS)]
    blog = "".join(
        f"<article>{render_paragraphs(entry)}</article>" for entry in entries
    )
    page = f"<nav>{LINKS_HTML}</nav><main><h1>Headline</h1>{blog}</main>"
    assert extract_main_content(page) == "\n".join(
        ["Headline", *map("\n".join, entries)]
    )


TRAILING_CONTENT_CASES = {
    "three paragraphs": (render_paragraphs(BLOCKS[:3]), BLOCKS[:3]),
    "one paragraph": (render_paragraphs(BLOCKS[:1]), BLOCKS[:1]),
    "emphasis": (f"<p>{BLOCKS[0]} <b>{BLOCKS[1]}</b></p>", [" ".join(BLOCKS[:2])]),
    "line breaks": ("<br>".join(BLOCKS[:2]), BLOCKS[:2]),
    "unmarked comments": (
        render_paragraphs(BLOCKS[:3])
        + f"<div><b>someone</b><p>{BOILERPLATE_TEXT * 7}</p></div>" * 3,
        BLOCKS[:3],
    ),
}


@pytest.mark.parametrize("tail", TRAILING_CONTENT_CASES)
def test_keeps_short_trailing_content_after_ad(tail):
    leading, (markup, trailing) = [
        text(n, 40) for n in range(10, 20)
    ], TRAILING_CONTENT_CASES[tail]
    page = f"""<nav>{LINKS_HTML}</nav><div class=text><h1>Headline</h1>{render_paragraphs(leading)}</div>
        <div class=ad>{render_paragraphs([BOILERPLATE_TEXT] * 2)}</div><div class=text>{markup}</div>"""
    assert extract_main_content(page) == "\n".join(["Headline", *leading, *trailing])


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("plain  text", "plain text"),
        ("<p>a &amp;lt; b&#33; &copy;\n\t c < d</p>", "a &lt; b! © c < d"),
        ("<p><b>un<i>closed<br>line<p>next</b></span> one", "unclosed\nline\nnext one"),
        ('<P title="a>b">x <a href=/>link</a> y<!-- <p>no --></P>', "x link y"),
        ("<p>kept<script>never closed", "kept"),
        (f"<p>&#{'9' * 5000};", "�"),
        (LINKS_HTML, ""),
        ("<nav>menu</nav><footer>foot</footer>", ""),
    ],
    ids=range(8),
)
def test_extracts_text_from_small_pages(html, expected):
    assert extract_main_content(html) == expected


def test_links_and_tags_reduce_text_density():
    plain, tagged, linked = (
        composite_density(
            Node("div", 0, 0, chars=900, tags=tags), SubtreeStats(chars, links), 0.2
        )
        for tags, chars, links in ((3, 0, 0), (9, 0, 0), (9, 400, 6))
    )
    assert plain > tagged > linked > 0


_MARKUP_FRAGMENTS = '< </ > <p> </p> <div> </div> <li> <td> <article> <h1> <nav> <!-- <![ " = & &# x'.split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*_MARKUP_FRAGMENTS, " ", "<a href=x>", "<main>"]), max_size=40
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_lines(fragments):
    result = extract_main_content("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in result.splitlines())


def test_extract_main_text_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (LAYOUTS["semantic"], ARTICLE_TEXT),
        (LAYOUTS["semantic"], ARTICLE_TEXT),
        ("<div>" * 30_000 + "deep" + "</i>" * 30_000, "deep"),
        (render_paragraphs(BLOCKS * 2000), "\n".join(BLOCKS * 2000)),
    ]
    pages_df = create_report_df(
        spark, [(None, html) for html, _ in cases], "url string, html string"
    )
    rows = extract_main_text(with_conflicting_columns(pages_df)).collect()
    assert_conflicting_columns_preserved(rows)
    assert_same_rows([(row.html, row.text) for row in rows], cases)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
    invalid_utf8_df = spark.range(1).select(
        lit(b"<p>caf\xe9").cast("string").alias("html")
    )
    assert extract_main_text(invalid_utf8_df).select("text").first()[0] == "caf�"


def test_labels_pages_by_text_quality(spark):
    rows = [("a", BODY_HTML), ("b", LINKS_HTML), (None, None)]
    pages_df = create_report_df(spark, rows, "url string, html string")
    assert_same_rows(
        label_by_content(pages_df), [("a", False), ("b", True), (None, True)]
    )
