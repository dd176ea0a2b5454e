"""Tests for the min-cut solver (against brute force) and content extraction from synthetic pages."""

import random
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm.corpus import Corpus
from lakemirror.llm.html_extraction import ContentExtractor, fit_extractor
from lakemirror.llm.min_cut import find_min_cut_source_side
from tests.llm.support import prose

TITLE = "A fine title"
PARAGRAPHS = [prose(1, 50, 50), "Yes.", prose(2, 70, 70), prose(3, 12, 12)]
HTML_PARTS = {
    "h1": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "breaks": "<br><br>".join(PARAGRAPHS),
    "start": "".join(f"<p>{text}" for text in PARAGRAPHS[:2]),
    "end": "".join(f"<p>{text}" for text in PARAGRAPHS[2:]),
    "links": "<ul>" + '<li><a href="/x">Some other page</a>' * 5 + "</ul>",
    "talk": prose(4, 40, 40),
    "note": "We use cookies to improve this site.",
}
MALFORMED_HTML_FRAGMENTS = "< > </ <p> </p> <li> <td> <a <a> <![ <!-- &# &#x9; <h1> <nav> x ' = <script>".split()
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><p>{note}</p></header><nav>{links}</nav><main><article>"
    "<header>{h1}<p>By someone</p></header>{start}<aside><p>{talk}</p></aside>{end}<footer>{note}"
    "</footer><article><p>{talk}</p></article></article><section><p>{talk}</p></section></main>"
    "<form><p>{talk}</p><input><button>Send</button></form><footer><p>{talk}</p></footer>",
    "classes": '<body class="has-sidebar"><div class="cookieBanner">{note}</div><div id="menu">'
    '{links}</div><div class="post-content">{h1}{start}<div class="ad-slot">{talk}</div>{end}</div>'
    '<div id="comments"><p>{talk}</p><p>{talk}</p><p>{talk}</p><p>{talk}</p><p>{talk}</p></div>',
    "nameless": "<div><p>{note}</p></div><div>{links}</div><div><div>{h1}{body}{links}</div>"
    "<div><h3>Replies</h3><div><b>Ann</b><p>{talk}</p></div><div><b>Bob</b><p>{talk}</p></div>"
    "</div></div><div>&copy; Someone. {note}</div>",
    "divisions": "<div>{links}</div><div>{h1}{divs}</div><div><div>{note}</div>{links}</div>",
    "table": "<table><tr><td>{links}<td>{h1}{breaks}<td>{note}{links}<tr><td>&copy; Us</table>",
    "wrapped": '<form><div class="sidebar-layout"><nav>{links}</nav><div>{h1}<div>{body}</div>'
    '</div><div class="sidebar">{talk}</div></div></form>',
    "shared_parent": "<main><div>{h1}{body}<div><div><p>{talk}</p></div><div><p>{talk}</p></div>"
    "</div></div></main>",
    "parts": '<div class="story">{h1}<div class="a">{start}</div><div class="b">{end}</div></div>'
    "<div><p>{talk}</p></div>",
    "sections": '<div id="main">{h1}<section>{start}</section><section>{end}</section>'
    '<div class="share">{note}</div><div>{links}</div></div><div>{note}</div>',
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def extractor(request, spark, sample):
    return (
        ContentExtractor()
        if request.param == "prior"
        else fit_extractor(Corpus(spark, sample).pages())
    )


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_finds_lowest_cost_labelling(seed):
    rng = random.Random(seed)
    terminal_weights = [rng.randint(-6, 6) for _ in range(8)]
    edges = [
        (a, b, rng.randint(0, 4))
        for a, b in rng.choices(list(combinations(range(8), 2)), k=12)
    ]

    def cost(labels):
        unary_cost = sum(
            max(-weight if label else weight, 0)
            for weight, label in zip(terminal_weights, labels)
        )
        pairwise_cost = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return unary_cost + pairwise_cost, sum(labels)

    assert tuple(find_min_cut_source_side(terminal_weights, edges)) == min(
        product([False, True], repeat=8), key=cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(extractor, layout):
    assert extractor.main_text(LAYOUTS[layout].format(**HTML_PARTS)) == " ".join(
        [TITLE, *PARAGRAPHS]
    )


def test_smoothness_keeps_ambiguous_block_between_content_blocks():
    page = '<div><p>{talk}</p><p>See <a href="/x">the report</a></p><p>{talk}</p></div>'
    page = page.format(**HTML_PARTS)
    assert "the report" in ContentExtractor().main_text(page)
    assert "the report" not in ContentExtractor(smoothness=0).main_text(page)


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = (
        "<html><head><title>No</title><style>p{}</style><script>a='</p><p>no'</script></head>"
        '<article><P title="a>b">Fish &amp;amp;\n\t<b>ch</b>ips&nbsp;&#x1F600; &lt;b&gt;<br>1 < 2'
        "<!-- <p>no --><span hidden>no</span><script>no()</script>!"
        '<p style="display: none">no<p>End</ARTICLE>'
    )
    assert (
        ContentExtractor().main_text(page)
        == "Fish &amp; chips \U0001f600 <b> 1 < 2! End"
    )


def test_boilerplate_only_page_returns_empty_text(extractor):
    assert (
        extractor.main_text(
            "<nav>{links}</nav><footer>{talk}</footer>".format(**HTML_PARTS)
        )
        == ""
    )


def test_long_deeply_nested_page_is_not_truncated():
    assert ContentExtractor().main_text("<article>" + "<div>x" * 20_000) == " ".join(
        "x" * 20_000
    )


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_malformed_html_returns_normalized_text(fragments):
    text = ContentExtractor().main_text("".join(fragments))
    assert text == " ".join(text.split())
