from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopweave.llm.html_text import LayoutLimits, extract_text, render
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<br>four": "Title\n\none two\n\nthree\nfour",
    "a<b>b </b> c<div>d</div><div>e</div>f": "ab c\nd\ne\nf",
    "<p><b>bold<br><p>next</p>": "bold\n\nnext",
    "a</p>b</br>c": "a\n\nb\nc",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li></ul>f": (
        "* a\n* b\n  9. c\n     d\n  10. e\n\nf"
    ),
    "<ol><li hidden>a<li><ul><li>b</ul><li value=7>c": "1. * b\n7. c",
    "<dl><dt>term<dd>meaning<dt>other</dl>": "term\n  meaning\nother",
    "x<pre>\n a  b\n\n\tc</pre>y": "x\n\n a  b\n\n\tc\n\ny",
    "<table><th>name<th align=right>n<tr><td>a<td align=right>100</table>": "name    n\na     100",
    "<table><tr><td colspan=2>wide cell<td>c<tr><td>d<td>e<td>f": "wide cell  c\nd  e       f",
    "<table><tr><td rowspan=2>a<td>b<br>c<tr><td>d</table>": "a  b\n   c\n   d",
    "<table><td>漢字<td>a<tr><td>é<td>b": "漢字  a\né     b",
    "<table><caption>top</caption>stray<td>a<td><table><td>b<td>c</table>": "top\nstray\na  b  c",
    "1 < 2 &amp; 3&nbsp;&nbsp;&#x1F33F; &copy &bogus;": "1 < 2 & 3  🌿 © &bogus;",
    '<a title="x > y" href=/z>link</a><td>cell': "linkcell",
    "<span style='display:block'>a</span><div style='DISPLAY: inline'>b</div>c": "a\nbc",
    "<b><p>one</b> two</p>": "one two",
    "<b><ol><li>a</b><li>b<li>c</ol>": "1. a\n2. b\n3. c",
}
HIDDEN_TEXT_CASES = [
    "<span><div hidden>no</span> no</div>yes",
    "<p><b hidden>no<p>still no</b> yes",
    "<b hidden><i><div><p>no</b>yes",
    "<b><i hidden><div>no</b>no</i>yes",
    "<table><td><b hidden>no<td>yes",
    "<a hidden>no<div><a>yes",
    "<!DOCTYPE html><head><title>no</title><style>p{}</style><body>yes",
    '<script>var t = "</p><p>no";</SCRIPT >yes<!-- <p>no --><script>no',
    "<p hidden>no<p>yes",
    "<div style='color:red; display:none'><div>no</div>no</div>yes",
    "<div style='visibility:hidden'>no<i style='visibility:visible'>yes</i>no</div>",
    "<details><summary>yes</summary>no</details><dialog>no</dialog>",
    "<template><table><td>no</template><noscript>no</noscript>yes",
    "<svg><title/><desc>no</desc><text>yes</text></svg><img alt=no><a href='no",
]


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_layout(html, text):
    assert render(html) == text


@pytest.mark.parametrize("html", HIDDEN_TEXT_CASES)
def test_renders_only_visible_text(html):
    assert render(html) == "yes"


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "/"]),
            st.sampled_from(
                "a b br caption dd div h1 li ol p pre table tbody td tr ul".split()
            ),
        ),
        max_size=25,
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(tags):
    html = "".join(
        f"<{slash}{tag}>w{index};" for index, (slash, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+);", render(html)))) == list(
        range(len(tags))
    )


def reference_visible_positions(tags: list[str]) -> list[int]:
    """Return the indices of the tags that are followed by visible text.

    A formatting element stays in effect until its own end tag, even across block boundaries.
    """
    open_tags = {name: [] for name in ("b", "i", "div")}
    visible = []
    for index, tag in enumerate(tags):
        if tag.startswith("/"):
            del open_tags[tag[1:]][-1:]
        else:
            open_tags[tag.split()[0]].append("hidden" in tag)
        if not any(map(any, open_tags.values())):
            visible.append(index)
    return visible


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.permutations(
        "b,b hidden,/b,/b,i,i hidden,/i,/i,div,div hidden,/div,/div".split(",") * 2
    )
)
def test_visibility_with_misnested_tags_matches_reference(tags):
    html = "".join(f"<{tag}>w{index};" for index, tag in enumerate(tags))
    assert list(
        map(int, re.findall(r"w(\d+);", render(html)))
    ) == reference_visible_positions(tags)


def test_wide_table_columns_are_aligned_unless_limits_are_set():
    html = f"<table><tr><td>{'a' * 200}{'<td>bbb' * 35}<td>end<tr>{'<td>c' * 36}<td>end"
    assert [line.index("end") for line in render(html).split("\n")] == [
        202 + 35 * 5
    ] * 2
    limited = render(html, LayoutLimits(max_column_width=10, max_columns=2))
    assert limited.split() == render(html).split() and len(limited.split("\n")[1]) < 130


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<td>", "</i>"]
)
def test_deep_nesting_avoids_stack_overflow_and_respects_max_indent(opening):
    assert render(opening * 5000 + "end").endswith("end")
    text = render(opening * 5000 + "end", LayoutLimits(max_indent=40))
    assert text.endswith("end") and len(text) < 100


def test_out_of_range_character_reference_is_replaced():
    assert render(f"&#{'9' * 5000};&#{'0' * 5000}65;") == "\N{REPLACEMENT CHARACTER}A"


def test_extracts_text_for_every_row(spark):
    long_html = "<p>word" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (4, long_html),
        (None, "<br>"),
    ]
    pages = with_conflicting_columns(
        documents(spark, rows).withColumnRenamed("text", "html"), "text"
    )
    actual = extract_text(pages).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        "",
        None,
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 30_000),
    ]
    assert_conflicting_columns_preserved(actual)
    assert extract_text(pages.where("false")).collect() == []
