"""Test main text extraction from HTML. All pages are synthetic; malformed markup is intentional."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewatch.llm.html_text import composite_density, extract_text, main_text
from tests.llm.corpora import sorted_tuples, generate_text, table

A, B, C = (" ".join(generate_text(n, 70).split()) for n in range(3))
BOILERPLATE = generate_text(9, 300)
BODY = f"<h1>Title</h1><p>{A}</p><p>Short.</p><ul><li>one<li>two</ul><p>{B}</p>"
EXPECTED_TEXT = f"Title\n{A}\nShort.\none\ntwo\n{B}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))
    + "</ul>"
)
TEASERS = "".join(
    f'<div><a href="/{n}">{generate_text(n, 9)}</a> <i>2 min</i></div>'
    for n in range(6)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article></main>"
    f"<aside>{BOILERPLATE}</aside><footer>{BOILERPLATE}</footer>",
    "named": f'<div id="cookieNotice">{BOILERPLATE}</div><div class="x has-sidebar"><div>{BODY}</div>'
    f'<div class="left-sidebar">{BOILERPLATE}</div></div><div id="comments"><p>{BOILERPLATE}</p></div>',
    "unnamed": f"<div>{MENU}</div><div><div>{BODY}</div><div>{TEASERS}</div></div>"
    '<div>All rights reserved by the publisher. <a href="/terms">Terms</a></div>',
    "unnamed comments": f"<div>{BOILERPLATE}</div><div>{BODY}</div><div><h3>Replies</h3>"
    + f"<div><p><b>Reader</b></p><p>{C}</p></div>" * 8,
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{TEASERS}<tr><td>Last changed in May</table>",
    "one form": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "bare": f"<nav>{MENU}</nav>{BODY}",
    "intruders": f'<article>{BODY}<div class="ad">{BOILERPLATE}</div><form>Sign up</form>{MENU}'
    f'<p hidden>no</p><section class="comments"><article>{BOILERPLATE}</article></section></article>',
    "own header": '<div><div class="post-header"><h1>Title</h1></div><div class="post-body">'
    + BODY.removeprefix("<h1>Title</h1>"),
    "boxed paragraphs": "<div>"
    + BODY.replace("<p>", "<div><p>").replace("</p>", "</div>"),
    "title apart": f"<div>{MENU}</div><div>{BODY.replace('</h1>', '</h1><div>')}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>x="</p><p>no"</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body><!-- no -->{LAYOUTS[layout]}")
        == EXPECTED_TEXT
    )


def test_merges_split_article_using_only_text_density():
    parts = (MENU, f"<p>{A}</p><p>{B}</p>", TEASERS, f"<p>{C}</p><p>{A}</p>")
    page = "".join(f"<div>{part}</div>" for part in parts)
    assert main_text(page) == f"{A}\n{B}\n{C}\n{A}"


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2, base)
    )
    assert composite_density(9, 1, 9, 1, 0.25) == composite_density(0, 3, 0, 0, 0) == 0


def test_handles_entities_whitespace_inline_markup_and_missing_end_tags():
    page = (
        "<article><p> a &amp;amp; <b>b<i>c</i>\n\t d<br>e &#233;&lt;p&gt;"
        "<p><a href=x>f</a></b></span>"
        "<blockquote>g</blockquote>h<pre> i\n  j</pre><h2>k</h3>l"
    )
    assert main_text(page) == "a &amp; bc d\ne é<p>\nf\ng\nh\ni j\nk\nl"


def test_removed_block_still_separates_adjacent_text():
    page = '<article>a<div class="ad">no</div>b<aside>no</aside>c<script>no</script>d</article>'
    assert main_text(page) == "a\nb\ncd"


def test_ignores_boilerplate_hints_on_headings_and_code_and_drops_truncated_markup():
    page = f'<h2 id="related">a</h2><pre><i class="comment"># b</i></pre><p>&#{"9" * 5_000}; c'
    for suffix in ("", '<a href="/x', "<!-- d", "<script>e", "<![if f]>"):
        assert main_text(page + suffix) == "a\n# b\n\ufffd c"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <a> <td> < <![ <!-- &# x \n".split(" "))
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_extract_text_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "é🙂"
    long_html = f"<p>{A}" * 3_000
    pages = [(1, None, None), (1, "u", ""), (None, "u", f"<nav>{MENU}</nav>")]
    pages += [(2, "u", nested_html), (2, "u", nested_html), (3, "u", long_html)]
    expected_texts = ["", "", "", "é🙂", "é🙂", "\n".join([A] * 3_000)]
    schema = "page_id long, url string, html string"
    actual = extract_text(table(spark, pages, schema, clashing=True)).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (*p[:2], t, len(t)) for p, t in zip(pages, expected_texts)
    )
    assert extract_text(table(spark, [], schema)).collect() == []
