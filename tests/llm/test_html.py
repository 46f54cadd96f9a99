"""Example-based and property-based tests for HTML text extraction. All pages are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import queries
from starforge.llm.html.extraction import extract_text, html_to_text
from tests.llm.support import make_dataframe, get_physical_plan
from tests.support.compare import rows_of

EXAMPLES = {
    "inline": ("a <b> b</b>c\n\t<i>d </i> e", "a bc d e"),
    "blocks": (
        "<h1>T</h1>a<div>b</div><div></div>c<p>d</p><p>e</p>",
        "T\n\na\nb\nc\n\nd\n\ne",
    ),
    "breaks": ("a<br>b<br><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "entities": (
        "&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&nbsp;&copy",
        "<p> &amp; éA  ©",
    ),
    "bare brackets": ("1 < 2 <3 and 2 > 1", "1 < 2 <3 and 2 > 1"),
    "head": (
        "<!DOCTYPE html><head><title>t<b></title><meta x><style>a{}</style>body",
        "body",
    ),
    "script": ('<script>"</p><p>no"</SCRIPT >a<!-- <p>no -->b<!-->c<script>no', "abc"),
    "quoted bracket": ('<a title=\'>\' href="a>b">link</a><a href="cut', "link"),
    "hidden": (
        "<p hidden>no<p>a<span style='DISPLAY: none!important'>no<br></span>b",
        "ab",
    ),
    "not hidden": (
        "<p class=hidden data-hidden aria-hidden=true title=' hidden '>a",
        "a",
    ),
    "visibility": (
        "<p style=visibility:hidden>no<b style=visibility:visible>a</b>no",
        "a",
    ),
    "details": (
        "<details><summary>a</summary>no<p>no</details><details open>b</details>",
        "a\nb",
    ),
    "template": ("<template><td>no<p>no</template><dialog>no</dialog>a", "a"),
    "vector image": ("<svg><title/><desc>no</desc></svg>a", "a"),
    "preformatted": ("<pre>\n  a  <b>b</b>\r\n\n c</pre>d  e", "  a  b\n\n c\n\nd e"),
    "quote": ("a<blockquote>b<p>c</blockquote>", "a\n\n  b\n\n  c"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li hidden>no<li>d<li value=1>e</ol><li>f</ul>g",
        "* a\n  9. b\n     c\n  10. d\n  1. e\n* f\n\ng",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "misnested": ("<b>a<p>b</b>c</p>d</div>e", "a\n\nbc\n\nde"),
    "table": (
        "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Teapot<td align=right>7</table>",
        "Stock\nItem    Count\nTeapot      7",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>a wide one<td>d<tr><td>漢字<td>e<br>f",
        "a     b  c\n      a wide one  d\n漢字  e\n      f",
    ),
    "nested": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e",
        "a  b   c  e\n   dd",
    ),
    "strays": ("<table><tr><td>a</td>b</tr></table><td>c", "b\na\n\nc"),
}

VISIBLE_TAGS = "a b blockquote br caption dd div dl h1 li ol option p pre table tbody td tr ul".split()
TAGS = st.sampled_from(
    [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
)


@pytest.mark.parametrize("name", EXAMPLES)
def test_example_renders_expected_text(name):
    html, expected = EXAMPLES[name]
    assert html_to_text(html) == expected


@pytest.mark.parametrize("opening", ["<div>", "<font>"])
@pytest.mark.parametrize(
    "name", ["lists", "table", "spans", "nested", "preformatted", "quote"]
)
def test_layout_is_unchanged_inside_many_unclosed_elements(name, opening):
    html, expected = EXAMPLES[name]
    assert html_to_text(opening * 3000 + html) == expected


def test_deeply_nested_lists_and_tables_preserve_all_levels():
    expected_items = [f"{'  ' * depth}* a" for depth in range(1500)]
    assert html_to_text("<ul><li>a" * 1500).split("\n") == expected_items
    expected_rows = [f"{'   ' * depth}a  b" for depth in range(1500)]
    assert html_to_text("<table><td>a<td>b" * 1500).split("\n\n") == expected_rows


@settings(max_examples=400, deadline=None)
@given(st.lists(TAGS | st.just("<td rowspan=2 colspan=3>"), max_size=60))
def test_malformed_html_renders_each_word_once(tags):
    text = html_to_text("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "</x><p a='", "<"]
)
def test_preserves_text_in_long_or_deeply_nested_pages(opening):
    assert html_to_text(f"{opening}'> word " * 20_000).count("word") == 20_000


def test_handles_oversized_numbers_and_table_cells():
    assert (
        html_to_text(f"&#{'9' * 5000};&#{'0' * 5000}65;")
        == "\N{REPLACEMENT CHARACTER}A"
    )
    page = f"<table><td colspan={'9' * 5000}>{'x' * 100_000}" + "<tr><td>a<td>b" * 1000
    assert 100_000 < len(html_to_text(page)) < 300_000


def test_strips_markup_and_scripts_from_sample_pages(spark, data_root):
    pages_df = queries.page_texts(spark, f"{data_root}/sf0.01")
    assert pages_df.columns == [
        "page_id",
        "url",
        "text",
    ] and "Exchange" not in get_physical_plan(pages_df)
    texts = [text for (text,) in rows_of(pages_df, "text")]
    assert len(texts) == spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").count()
    assert all(
        text.startswith("* ") and not re.search("</p>|margin:", text) for text in texts
    )


def test_extract_text_preserves_edge_case_rows(spark):
    rows = [(None, "old", None), (1, "old", "<p>a"), (1, "old", "<p>a"), (2, None, "")]
    pages_df = make_dataframe(spark, rows, "page_id long, text string, html string")
    assert rows_of(extract_text(pages_df), "page_id", "text", "key") == [
        (None, "", "extra"),
        *[(1, "a", "extra")] * 2,
        (2, "", "extra"),
    ]
    assert rows_of(extract_text(pages_df.limit(0))) == []
