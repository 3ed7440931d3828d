import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import assert_extra_columns_preserved, make_docs_df
from watchstats.llm import queries
from watchstats.llm.html_text import extract_text, render_html

TAGS = "a b blockquote br caption dd div dl dt form h1 h2 li ol option p pre select table tbody td th tr ul".split()

LAYOUT_CASES = {
    "inline text": (
        "<b>bo</b>ld \n and <i> <u>more</u> </i> &amp;&nbsp;&#x41; < 3",
        "bold and more & A < 3",
    ),
    "block spacing": (
        "<h1>T</h1><div>a</div><div><p>b</p></div><p></p>c<br>d<br><br>e",
        "T\n\na\n\nb\n\nc\nd\n\ne",
    ),
    "implied paragraph ends": ("<p><b>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "implied head end": ("<head><title>T</title><meta charset=x><p>a", "a"),
    "text ends the head": ("<head><title>T</title>a", "a"),
    "lists": (
        "x<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>y",
        "x\n\n* a\n  9. b\n     c\n  10. d\n* e\n\ny",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "quote": ("<blockquote><p>a<p>b</blockquote>", "  a\n\n  b"),
    "preformatted": ("a<pre>\n  x  y\r\n\n\tz\n</pre>b", "a\n\n  x  y\n\n\tz\n\nb"),
    "table": (
        "<table><caption>C<tr><th>name<th>n<tr><td>a<td>100<td>x</table>",
        "C\nname  n\na     100  x",
    ),
    "implied rows": (
        "<table><td>a<br>bbb<td>c<tr><td><td>d</table>",
        "a    c\nbbb\n     d",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "wide characters": (
        "<table><tr><td>漢字<td>a<tr><td>é<td>b</table>",
        "漢字  a\né     b",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
    "text between cells": (
        "<table><form><tr>stray<td>a</td></tr></form></table>",
        "stray\na",
    ),
    "never shown": (
        "a<script>'</p>'</script><style>p{}</style><!-- c --><template><p>t</template>b",
        "ab",
    ),
    "hidden": ("<p hidden>a<p style='DISPLAY: none'>b<p>c<dialog>d</dialog>", "c"),
    "hidden parts": (
        "<ol><li hidden>a<li>b</ol><table><tr hidden><td>c<tr><td hidden>d<td>e</table>",
        "1. b\n\ne",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>",
        "b",
    ),
    "style sheet": (
        "<i class='x y'>a</i><i class=y id=k>b</i><u>c</u><s class=z>d</s>"
        "<style>#k{display:inline} .y, u {display:none} @media print{.z{display:none}} p .z{display:none}</style>",
        "bd",
    ),
    "display": (
        "<span style='display:block'>a</span><div style='display:inline'>b</div>c",
        "a\nbc",
    ),
    "form controls": (
        "<input type=hidden value=a><input type=password value=b>x<input type=submit value=Go>",
        "x Go",
    ),
    "broken markup": ("</div>a<![if x]>b<![wrong[ c ]]><svg><title/></svg>d<p", "abd"),
}


@pytest.mark.parametrize("page, text", LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(page, text):
    assert render_html(page) == text


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=30,
    )
)
def test_arbitrary_nesting_does_not_drop_or_duplicate_text(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_html(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "tags", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deeply_nested_pages_preserve_all_text(tags):
    assert render_html(f"{tags}word " * 3000).count("word") == 3000


@pytest.mark.parametrize("tag", ["<font>", "<b>", "<div>"])
@pytest.mark.parametrize("depth", [127, 3000])
def test_visibility_and_layout_are_independent_of_nesting_depth(tag, depth):
    assert render_html(tag * depth + "<div hidden><p>a</p></div>b") == "b"
    assert render_html("<table>" + tag * depth + "<tr><td>a<td>b") == "a  b"
    for case_name in ("table", "nested table", "lists", "hidden parts", "visibility"):
        page, text = LAYOUT_CASES[case_name]
        assert render_html(tag * depth + page) == text


def test_oversized_cell_does_not_inflate_table_output():
    page = (
        f"<table><tr><td>{'x' * 10**5}<td colspan=999999999 rowspan=999999999>a"
        + "<tr><td>b<td>c" * 1000
    )
    assert len(render_html(page)) < 3 * len(page)


def test_extract_text_handles_edge_cases(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, "<p hidden>a"),
        (None, "<p>a<p>b"),
        (None, "<p>a<p>b"),
    ]
    result_df = extract_text(make_docs_df(spark, pages), html="text")
    assert sorted(row.text for row in result_df.collect()) == [
        "",
        "",
        "",
        "a\n\nb",
        "a\n\nb",
    ]
    assert_extra_columns_preserved(result_df)
    assert extract_text(make_docs_df(spark, []), html="text").collect() == []


def test_report_preserves_all_visible_words_in_sample_data(spark, data_root):
    text_by_page_id = {
        row.page_id: row.text
        for row in queries.page_texts(spark, str(data_root / "sf0.01")).collect()
    }
    for page in pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist():
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        assert (
            text_by_page_id[page["page_id"]].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )
