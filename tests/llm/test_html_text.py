"""Test HTML text extraction on handwritten pages and generated markup."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barolake.llm.html_text import extract_text, render
from tests.compare import assert_same_rows
from tests.llm.texts import with_conflicting_columns

EXTRACTION_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<div>four</div>five": (
        "Title\n\none two\n\nthree\n\nfour\nfive"
    ),
    "un<b>bro</b>ken <i> and </i> apart": "unbroken and apart",
    "a<br>b<br><br>c<br><p>d": "a\nb\n\nc\n\nd",
    "<b><p>bold</b> plain</p>after": "bold plain\n\nafter",
    "<head><title>No</title><meta charset=x>yes": "yes",
    '<script>a = "</p><!--"</script><style>p {}</style><!-- <p>no -->yes': "yes",
    "&lt;b&gt; &amp;amp; &copy &#233;&nbsp;&nbsp;x, 1 < 2": "<b> &amp; © é  x, 1 < 2",
    '<a title="a > b" href=/x/>link</a>': "link",
    "<pre>\n  a   b\n\n c</pre>d": "  a   b\n\n c\n\nd",
    "<p hidden>no<p>yes<template>no</template><dialog>no</dialog>": "yes",
    '<div style="color:red; DISPLAY: none"><p>no</div>yes': "yes",
    '<p style="visibility:hidden">no <b style="visibility:visible">yes</b>': "yes",
    "<style>.a, #b {display:none} @media print {i {color:red} p {display:none}}</style>"
    '<p class="z a">no<p id=b>no<p>yes': "yes",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li hidden>no<li>e</ul>f": (
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf"
    ),
    "<ol type=A start=26><li>x<li>y</ol><ol type=a><li>z<li value=0>w": (
        "Z. x\nAA. y\n\na. z\n0. w"
    ),
    "<ol reversed><li>x<li hidden>no<li>y": "2. x\n1. y",
    "<table><td>東京<td>1<tr><td>e\u0301<td>2<tr><td>abc<td>3": "東京  1\ne\u0301     2\nabc   3",
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>said": "term\n  meaning\nother\n\n  said",
    "<table><caption>Fruit<tr><th>Name<th>Count<tr><td>Blueberry<td align=right>7</table>": (
        "Fruit\nName       Count\nBlueberry      7"
    ),
    "<table><td colspan=2>wide one<td>c<tr><td rowspan=2>a<td>b<br>bb<td>d<tr><td>e</table>": (
        "wide one  c\na  b      d\n   bb\n   e"
    ),
    "<table><tr hidden><td>no<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>": (
        "a  b   c\n   dd  e"
    ),
    "<svg><title/><text>drawn</text></svg> <p>cut <b": "drawn\n\ncut",
}
TAGS = "p div b a span ul ol li dd table tr td th tbody caption pre h1 br select option".split()


@pytest.mark.parametrize("html", EXTRACTION_CASES)
def test_renders_expected_layout(html):
    assert render(html) == EXTRACTION_CASES[html]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<{}>", "</{}>", " word "]), st.sampled_from(TAGS))
    )
)
def test_renders_each_visible_word_exactly_once(parts):
    html = "".join(
        template.format(tag).replace("word", f"w{i}")
        for i, (template, tag) in enumerate(parts)
    )
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<table><td>x", "<ul><li>x", "<td>x", "<a b='>'>x"]
)
def test_extreme_nesting_and_length(piece):
    assert render("<table>" + piece * 5000 + "&#" + "9" * 5000).count("x") == 5000


def test_tree_depth_is_bounded_with_misnested_formatting_tags():
    assert render(("<b>" + "<i>" * 50 + "<div>x</b>") * 200).count("x") == 200


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>word " * 50_000),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )
    texts = extract_text(pages.selectExpr("*", "0 AS text")).select("page_id", "text")
    expected = [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b")]
    assert_same_rows(texts, [*expected, (4, "\n\n".join(["word"] * 50_000))])
    assert extract_text(pages.limit(0)).collect() == []
