"""Test HTML text extraction on hand-written layout cases and malformed or extreme markup."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.html_text import render_html, extract_visible_text
from tests.llm.corpora import make_text_df

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n two <b>bold</b>er<p>Next<br>line<br><br>end<div>a</div><div>b</div>": (
        "Title\n\nOne two bolder\n\nNext\nline\n\nend\n\na\nb"
    ),
    "<head><title>T</title><style>p{}</style><script>a='</p>'</script>a<!-- <p>b -->c": "ac",
    "a<p hidden>b<p style='color:red; DISPLAY: none'>c<p aria-hidden=true>d": "a\n\nd",
    "<i style='visibility:hidden'>a<b style='visibility:visible'>b</b></i><template><p>c": "b",
    "<span hidden><div>a</span>b<details><summary>c</summary>d<p>e</details>": "b\nc",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e<ul><li>f</ul></ul>g": (
        "* a\n  9. b\n     c\n  10. d\n* e\n  + f\n\ng"
    ),
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n    b\nc\n\n    d",
    "<pre>\n a  b\n\n  c</pre>d  e": " a  b\n\n  c\n\nd e",
    "<table><caption>C<tr><th>name<th>n<tr><td>x<br>y<td align=right>100"
    "<tr><td>漢字字<td align=right>2": ("C\nname    n\nx       100\ny\n漢字字    2"),
    "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>e<tr><td>b<td>c<td>d</table>": (
        "a  wide cell  e\n   b  c       d"
    ),
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": (
        "a  b   c  f\n   dd  e"
    ),
    "<table>stray<tfoot><td>b<tbody><td>a</table>": "stray\na\nb",
    "1 < 2 &amp;&nbsp;3 &copy; &#x41;&#66; <a title='a>b' x=it's>c</a></b></div>": (
        "1 < 2 &\xa03 © AB c"
    ),
    "<b><p>a</b>b</p>c<svg><title/><text>d</text></svg><a href='": "ab\n\ncd",
}


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_renders_expected_layout(html):
    assert render_html(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x</i>",
        "<ul><li>x",
        "<table><td>x",
        "<td colspan=999999>x",
        "x< &#9",
    ],
)
def test_long_or_deeply_nested_pages_preserve_text_with_bounded_output(unit):
    text = render_html(unit * 3_000)
    assert text.count("x") == 3_000 and len(text) < 300 * 3_000


TAGS = "p div b ul ol li table tr td tbody caption pre h1 dd br select option".split()
HTML_FRAGMENTS = ["x", " ", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_tag_order_never_drops_or_duplicates_text(fragments):
    assert render_html("x".join(fragments)).count("x") == "x".join(fragments).count("x")


def test_handles_null_empty_and_duplicate_pages(spark):
    pages_df = make_text_df(spark, [None, "", "<p>a", "<p>a", "&#" + "9" * 5_000])
    actual = [row[0] for row in pages_df.select(extract_visible_text("text")).collect()]
    assert actual == ["", "", "a", "a", "\ufffd"]
