import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerlake.llm import queries
from tickerlake.llm.html_text import extract_text, render

LAYOUT_CASES = {
    "blocks": (
        "<h1>Top</h1>a <b>b</b><i>c</i>\n\t d<div>e</div><div><p>f</p></div><p>g",
        "Top\n\na bc d\ne\n\nf\n\ng",
    ),
    "line breaks": ("<br>a<br>b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "a stray end of paragraph": ("a</p>b</span></div>c", "a\n\nbc"),
    "a block ends a paragraph": ("<p hidden><b>a<div>b</div>", "b"),
    "a block outlives inline markup": ("<b><p>a</b> b</p>c", "a b\n\nc"),
    "references": (
        "a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;&nbsp;&copy &nope;",
        "a&b <p> é😀  © &nope;",
    ),
    "preformatted": ("a<pre>\n x  y\n\n  <b>z</b>\n</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=3>e</ol><li>f</ul>",
        "* a\n  9. b\n  10. c\n      d\n  3. e\n* f",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e</blockquote>",
        "a\n  b\nc\n  d\n\n  e",
    ),
    "the head": (
        "<head><title>a<b></title><style>p{}</style><script>'</p><!--'</script><body>b<!-- c -->d",
        "bd",
    ),
    "hidden": (
        'a<p hidden>b<p style="color:red; DISPLAY: none !important">c<p class="hidden">d',
        "a\n\nd",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b>b</b><i style="visibility:visible">c</i></div>',
        "c",
    ),
    "folded": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "templates and graphics": (
        "<template><p>a</template>b<svg><title/><desc>c</desc><text>d</text></svg>",
        "bd",
    ),
    "a bracket in an attribute": (
        "<a title='>' href=x>a < b</a><i class=\"cut off",
        "a < b",
    ),
    "implied cells": (
        "<table><td>a<td>long one<td>c<tr><th>longer<td><td>f</table>g",
        "a       long one  c\nlonger            f\n\ng",
    ),
    "spans": (
        "<table><caption>t<tr><td rowspan=2>a<td colspan=2>wide cell<td>x<tr><td>b<td>c<td>y</table>",
        "t\na  wide cell  x\n   b  c       y",
    ),
    "alignment": (
        "<table><tr><td>日本<td align=right>1<tr><td>abc<td align=right>100</table>",
        "日本    1\nabc   100",
    ),
    "nested tables": (
        "<table><tr><td><table><tr><td>a<tr><td>bb</table><td>c</table>",
        "a   c\nbb",
    ),
    "text outside cells": ("<table>a<tr><td>b</td>c</table><td>d", "ac\nb\n\nd"),
}


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_renders_layout(name):
    page, expected = LAYOUT_CASES[name]
    assert render(page) == expected


CSS_CASES = {
    "tag, class and id": (
        "I, .x, #y {display: none}",
        "a<i>b</i><b class='w x'>c</b><b id=y>d</b><b class=X>e",
        "ae",
    ),
    "all names of a part": (
        "b.x.y {display: none}",
        "<b class=x>a</b><i class='x y'>b</i><b class='y x'>c",
        "ab",
    ),
    "descent": (
        "body .x b {display: none}",
        "<b>a</b><i class=x>b<u><b>c</b></u></i>",
        "ab",
    ),
    "children": (
        ".x > u b {display: none}",
        "<i class=x><u><u><b>a</b></u></u><s><u><b>b",
        "b",
    ),
    "specificity": (
        "#y {display: inline} .x {display: none} b {display: block}",
        "<b class=x id=y>a<b class=x>b",
        "a",
    ),
    "order": (".y {display: none} .x {display: inline}", "<b class='x y'>a", "a"),
    "importance": (
        ".x {display: none} .y {display: none !important}",
        "<b class=x style=display:inline>a</b><b class=y style=display:inline>b",
        "a",
    ),
    "visibility": (
        ".x {visibility: hidden} .x u {visibility: visible}",
        "<b class=x>a<u>b</u>",
        "b",
    ),
    "layout": (
        "b {display: block} div {display: inline} u {white-space: pre}",
        "a<b>b</b><div>c</div><u>  d",
        "a\nb\nc  d",
    ),
    "conditions hide nothing": (
        "@media print {b {display: none}} b:hover, b[title], i + b, b:not(.x, b) {display: none}",
        "<b>a",
        "a",
    ),
    "conditions may show": (
        "b, i, u {display: none} @media (min-width: 9em) {b {display: inline}} i:first-child {display: inline}",
        "<i>a</i><b>b</b><u>c</u>",
        "ab",
    ),
    "generated content": (
        "b::after {display: none} i {display: none} i:before {display: block}",
        "<b>a<i>b",
        "a",
    ),
    "comments and strings": (
        "@import 'a'; /* b {display: none} */ i {content: '}'; display: none}",
        "<b>a<i>b",
        "a",
    ),
    "the whole page": ("html, body {display: none}", "<html><body>a", "a"),
}


@pytest.mark.parametrize("name", CSS_CASES)
def test_stylesheet_applies_regardless_of_position(name):
    css, page, expected = CSS_CASES[name]
    assert (
        render(f"<style>{css}</style>{page}")
        == render(f"{page}<STYLE media='screen'>{css}")
        == expected
    )


@pytest.mark.parametrize(
    "sheet",
    [
        "<style media=print>%s</style>",
        "<!--<style>%s</style>-->",
        "<noscript><style>%s</style></noscript>",
    ],
)
def test_ignores_inactive_stylesheet(sheet):
    assert render(sheet % "b {display: none}" + "<b>a") == "a"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"{}()[],;:>+~*.#@'\\ b", "/*", "{display:none}"]), max_size=20
    )
)
def test_malformed_stylesheet_preserves_text_outside_elements(css_fragments):
    assert render(f"<style>{''.join(css_fragments)}</style>a<b>b</b>") in ("a", "ab")


TAGS = "p div b a ul ol li dl dd table tbody tr td th caption pre br h1 h2 blockquote button select option".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_preserves_text(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<ul><li>",
        "<table><td colspan=999999>",
        "</b><i>",
        "<a b='>' ",
        "&#" + "9" * 30,
    ],
)
def test_deep_nesting_preserves_text(unit):
    assert render(f"{unit}>word " * 5_000).count("word") == 5_000


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (3, "<p>" + "long " * 500_000),
    ]
    schema = "page_id int, html string, text string, fields string"
    pages_df = spark.createDataFrame([(*row, "old", "mine") for row in rows], schema)
    extracted_rows = extract_text(pages_df).collect()
    assert [row.text for row in extracted_rows] == [
        "",
        "",
        "a",
        "a",
        ("long " * 500_000).strip(),
    ]
    assert {row.fields for row in extracted_rows} == {"mine"}
    assert extract_text(pages_df.limit(0)).collect() == []


def test_query_preserves_all_body_words_in_order(spark, sample_tables):
    texts = {
        row.page_id: row.text
        for row in queries.page_texts(spark, sample_tables).collect()
    }
    for page in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist():
        body = re.sub(
            "<[^>]*>", " ", page["html"].partition("<body>")[2].replace("<li>", " * ")
        )
        assert texts[page["page_id"]].split() == html.unescape(body).split()
