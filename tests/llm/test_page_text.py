"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import re

import pytest

from skyledger.llm import queries
from skyledger.llm.page_text import extract_main_text, main_text
from skyledger.llm.tables import read_table
from tests.llm.corpora import documents, generate_text
from tests.support import get_physical_plan, collect_sorted_tuples

FIRST, SECOND, THIRD = (generate_text(seed, 80) for seed in range(3))
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12))


def test_text_density_finds_article_without_semantic_markup():
    page = f"""<div><ul>{MENU_HTML}</ul></div><div>We use cookies. <a href=/ok>Fine</a></div>
        <div><div><h2>Title</h2><p>{FIRST} <a href=/x>a link</a>.<p>Short.<p>{SECOND}</div>
        <div><ul>{MENU_HTML}</ul></div></div>
        <div><div><a href=/u>Ann</a><p>Nice post!</p></div></div><div>All rights reserved</div>"""
    assert main_text(page) == f"Title {FIRST} a link. Short. {SECOND}"


def test_extracts_both_sections_of_split_article():
    page = f"""<div><div><p>{FIRST}<p>{SECOND}</div><div><ul>{MENU_HTML}</ul></div>
        <div><p>{THIRD}</p></div></div><div>Imprint</div>"""
    assert main_text(page) == f"{FIRST} {SECOND} {THIRD}"


@pytest.mark.parametrize("wrapper", ["{}", "<div>{}</div>"])
@pytest.mark.parametrize("part", ["<div><p>{}</p></div>", "<p>{}</p>"])
@pytest.mark.parametrize("paragraphs", [4, 5])
def test_keeps_short_section_next_to_long_section(paragraphs, part, wrapper):
    *texts, last = (generate_text(seed, 80) for seed in range(paragraphs + 1))
    long_section = wrapper.format(f"<div><p>{'<p>'.join(texts)}</div>")
    page = f"<div><ul>{MENU_HTML}</ul></div><div>{long_section}{part.format(last)}</div><div>Imprint</div>"
    assert main_text(page) == " ".join([*texts, last])


def test_removes_tagged_boilerplate_regardless_of_length():
    page = f"""<title>Site</title><header><h1>Site</h1></header><aside><p>{FIRST}</aside>
        <form><div class="sidebar-layout"><article><header><h1>News</h1></header><p>Brief.</p>
        <div><p>Still here.</p><div class="adSlot">{SECOND}</div></div><p hidden>unseen</p>
        <form><button>Send</button></form><footer>Tags</footer></article></div></form>
        <section id="comments"><article><p>{THIRD}<p>{FIRST}</article></section>"""
    assert main_text(page) == "News Brief. Still here."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp; b &lt;i&gt; &#233;&#xE9; &amp;amp;", "a & b <i> éé &amp;"),
        ("<p>un<b>break</b>able<br>line\n\t two</p>next", "unbreakable line two next"),
        ('<script>var t="</p>";</script><style>p{}</style><!-- <p>no --><p>yes', "yes"),
        ("<P TITLE='a > b'>loud</P></div></b>", "loud"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<![odd section]><p>kept", "kept"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        ("<p>cut off <a href='/x", "cut off"),
        ("<p>cut off <!-- in a comment", "cut off"),
        (f"<nav>{MENU_HTML}</nav>", ""),
        ("<script src=x /><p>a<div/>b", "a b"),
        ("<p>one<noscript><p>unseen</p></noscript> line</p>", "one line"),
        ('<div class="post has-comments tag-cookies"><p>A recipe</div>', "A recipe"),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_parses_html_like_a_browser(page, expected):
    assert main_text(page) == expected


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div>" * 30_000 + FIRST) == FIRST
    assert main_text("<article>" + f"<p><b>{FIRST}<br>" * 5000) == " ".join(
        [FIRST] * 5000
    )


def test_preserves_rows_and_extra_columns_without_shuffle(spark):
    rows = [(1, None), (None, "<p>a"), (2, "<p>b"), (2, "<p>b")]
    pages_df = documents(spark, rows, "page_id bigint, html string", clashing=True)
    expected = [
        (None, "a", "extra"),
        (1, "", "extra"),
        (2, "b", "extra"),
        (2, "b", "extra"),
    ]
    assert (
        collect_sorted_tuples(extract_main_text(pages_df), "page_id", "text", "score")
        == expected
    )
    empty_df = extract_main_text(spark.createDataFrame([], "html string, text int"))
    assert empty_df.dtypes == [("text", "string")] and empty_df.count() == 0
    assert "Exchange" not in get_physical_plan(empty_df)


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(page):
        markup = re.search(r"<article>(.*?)(</article>|\Z)", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", markup)).split())

    pages = collect_sorted_tuples(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    assert collect_sorted_tuples(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    ) == [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
