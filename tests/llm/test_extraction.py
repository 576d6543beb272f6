"""Tests for main text extraction. All pages in these tests are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.chain_crf import ChainModel, compute_marginals
from tallyhouse.llm.extraction import extract_main_text, fit_extractor, main_text
from tallyhouse.llm.html_blocks import extract_leaf_blocks
from tests.llm.support import table, with_clashing_columns
from tests.support.tables import assert_same_rows, collect_values

FIRST_PARAGRAPH = "The bridge opened in May after three years of work, and the first cart crossed it at dawn."
SECOND_PARAGRAPH = "Tolls will be collected until the loan is repaid, which the mayor expects to take a decade."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Few came.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_PARAGRAPHS = (FIRST_PARAGRAPH, "Few came.", SECOND_PARAGRAPH)
NAV_LINKS_HTML = "".join(
    f"<li><a href='/{name}'>{name}</a></li>" for name in ("Home", "News", "Weather")
)
COMMENTS_HTML = (
    "<p>I crossed it yesterday and I must say that it sways far more than the old one ever did.</p>"
    * 4
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}
        <aside>{COMMENTS_HTML}</aside><section class=comments>{COMMENTS_HTML}</section></article></main><footer>Bye.</footer>""",
    "named": f"""<div id=cookieBanner><p>This site stores small files on your device.</p></div>
        <div class="page has-sidebar"><div class=entry-content>{ARTICLE_HTML}<div class=ad-slot><p>Buy a boat today.</p></div>
        </div><div id=sidebar>{COMMENTS_HTML}</div></div><div id=comments><div class=content>{COMMENTS_HTML}</div></div>""",
    "in a form": f"<form><ul>{NAV_LINKS_HTML}</ul><article>{ARTICLE_HTML}<form><p>Write to us.</p></form></article></form>",
    "only furniture marked": f"<nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><div class=comments>{COMMENTS_HTML}</div>",
    "unmarked": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>&copy; A site. <a href=/t>Terms</a></div>",
    "wrapper named after its sidebar": f"""<nav>{NAV_LINKS_HTML}</nav><div class="content-sidebar-wrap"><article>{ARTICLE_HTML}
        </article><div class=sidebar>{COMMENTS_HTML}</div></div>""",
    "layout named after a sidebar": f'<main><div class="layout sidebar-right"><article>{ARTICLE_HTML}</article></div></main>',
    "open to comments": f'<article class="post comments-open">{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}</div>',
    "open to comments and alone": f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "teaser beside main": f"<main>{ARTICLE_HTML}</main><article><p>Read about the ferry next.</p></article>",
    "teaser before content": f"<article><p>Read about the ferry next.</p></article><div id=content>{ARTICLE_HTML}</div>",
    "section with a telling id": f"""<article><p>{FIRST_PARAGRAPH}</p><p>Few came.</p><section id="social-history">
        <p>{SECOND_PARAGRAPH}</p></section></article>""",
    "highlighted word": f"<article>{ARTICLE_HTML.replace('bridge', '<span class=search-highlight>bridge</span>')}</article>",
    "a widget for each paragraph": f"""<header>{NAV_LINKS_HTML}</header>
        {"".join(f"<section><div class='widget widget-editor'><p>{part}</p></div></section>" for part in ARTICLE_PARAGRAPHS)}""",
    "line breaks": f"""<div class=header>{NAV_LINKS_HTML}</div><div class="post-body entry-content">{"<br>".join(ARTICLE_PARAGRAPHS)}</div>
        <div class=comments>{COMMENTS_HTML}</div>""",
    "bare text": f"<nav>{NAV_LINKS_HTML}</nav><article>{' '.join(ARTICLE_PARAGRAPHS)}</article><footer>{COMMENTS_HTML}</footer>",
    "bare text after a paragraph": f"<article><p>{FIRST_PARAGRAPH}</p>Few came.</p>{SECOND_PARAGRAPH}</article>",
    "custom elements": f"""<app-navbar>{NAV_LINKS_HTML}</app-navbar><app-story>{ARTICLE_HTML}</app-story>
        <app-comments>{COMMENTS_HTML}</app-comments>""",
    "named for screen readers": f"<main><div>{ARTICLE_HTML}</div><section aria-label='Comments'>{COMMENTS_HTML}</section></main>",
    "named by microdata": f"<div><div itemprop=articleBody>{ARTICLE_HTML}</div><div itemprop=comment>{COMMENTS_HTML}</div></div>",
    "open anchor": f"<nav>{NAV_LINKS_HTML}</nav><div><a name=top>{ARTICLE_HTML}</div>",
    "open link": f"<a href=/>Home <a href=/n>News</a><div class=story>{ARTICLE_HTML}</div>",
    "long notice": f"<div class=modal><div class=modal-body>{COMMENTS_HTML}</div></div><div class=content>{ARTICLE_HTML}</div>",
}
# HTML fragments for fuzzing, many of them intentionally malformed.
FRAGMENTS = """
    <p> </p> <div </div> <b> </b> <li> <td> <script> </script> <span hidden> <!-- --> <![ ]> <! <? </ < > / = ' " &# &#x
    &amp; ; 0 99999999999 d800 CDATA[ if class=ad <article> <br/> <svg> é
""".split() + [" ", "\n", "\x00", "\x1c"]


@pytest.fixture(scope="module")
def model():
    return fit_extractor()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> &amp;lt; &#x41;&eacute;&nbsp;\n c<br>d<p>e",
            ["ab &lt; Aé c d", "e"],
        ),
        ("x<div>y<p>z</div>w<hr>v", ["x", "y", "z", "w", "v"]),
        (
            "<title>t</title><p>a<script>'</p><p>'</script><style>p{}</style><!-- <p>c -->b",
            ["ab"],
        ),
        (
            "<p>a<span hidden>x</span><button><b>y</b></button>b</p><div style='display: none'><p>z</div>c",
            ["ab", "c"],
        ),
        ("</p></div>a < b <b><p>c</b>d</p><a href='", ["a < b", "cd"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<![foo]>b<![ if IE]>c<![1]", ["abc"]),
        (
            "<p>a<p hidden>x<p>b<ul><li>c<li hidden>y<ul><li>z</ul><li>d</ul>",
            ["a", "b", "c", "d"],
        ),
        (
            "<p>a<noscript><div>x</div></noscript>b<datalist><option>y</datalist>c</br>d",
            ["abc d"],
        ),
        (
            "<p><x-date>a</x-date>, <o:b>b</o:b><math><mi>c</mi></math></p><x-box>d</x-box>e",
            ["a, bc", "d", "e"],
        ),
        pytest.param(
            f"&#{'9' * 5_000};&#{'0' * 5_000}65;", ["\ufffdA"], id="long references"
        ),
    ],
)
def test_extract_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_link_requires_href_and_is_closed_by_next_link():
    blocks = extract_leaf_blocks(
        "<a name=top><p>a</p><p><a href=/>b<a href=/n>c</a></p><p>d</p><p><a href=/>e</a>f</p>"
    )
    assert [block.link_share for block in blocks] == [0, 1, 0, 0.5]


def test_heading_ids_and_syntax_highlighting_classes_do_not_mark_boilerplate(model):
    page = f"""<article><p>{FIRST_PARAGRAPH}</p><h2 id=comments>Comments</h2><pre><span class=comment># toll</span></pre>
        <h2><span id=Navigation>Navigation</span></h2><p>{SECOND_PARAGRAPH}</p></article>"""
    assert (
        main_text(page, model)
        == f"{FIRST_PARAGRAPH} Comments # toll Navigation {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, 1 + seed)
    transitions = rng.normal(0, 2, (2, 2))
    labellings = np.array(list(product([0, 1], repeat=len(scores))))
    pair_counts = np.array(
        [
            [[*pairwise(labels)].count(pair) for pair in product([0, 1], [0, 1])]
            for labels in labellings
        ]
    )
    weights = np.exp(labellings @ scores + pair_counts @ transitions.ravel())
    probs = weights / weights.sum()
    best_labels = labellings[weights.argmax()].tolist()

    crf = ChainModel(
        {str(i): score for i, score in enumerate(scores.tolist())}, transitions.tolist()
    )
    assert (
        crf.best_labels([[str(i), "unknown"] for i in range(len(scores))])
        == best_labels
    )
    marginals, pair_marginals = compute_marginals(scores, transitions)
    assert np.allclose(marginals, probs @ labellings) and np.allclose(
        pair_marginals.ravel(), probs @ pair_counts
    )


def test_query_extracts_articles_from_pages_outside_training_sample(
    spark, large_sample
):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page | {"text": text, "n_chars": len(text)}

    pages = pq.read_table(f"{large_sample}/pages.parquet").to_pylist()
    assert_same_rows(
        queries.page_texts(spark, large_sample), list(map(build_expected_row, pages))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    assert (
        main_text(f"<html><body>{LAYOUTS[layout]}</body></html>", model)
        == f"{FIRST_PARAGRAPH} Few came. {SECOND_PARAGRAPH}"
    )


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
@example(f"<a title='&#{'1' * 5_000}'>")
def test_arbitrary_markup_parses_and_preserves_preceding_blocks(model, markup):
    text = main_text(markup, model)
    assert text.encode().decode() == " ".join(text.split())
    assert [block.text for block in extract_leaf_blocks(ARTICLE_HTML + markup)[:3]] == [
        FIRST_PARAGRAPH,
        "Few came.",
        SECOND_PARAGRAPH,
    ]


def test_learns_from_main_text_labels_without_markup_hints(spark):
    def make_page(number):
        return f"<div><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p></div><dl><dt>Entry {number}</dt><dd>Its meaning</dd></dl>"

    pages = table(
        spark,
        "html string, wanted string",
        [(make_page(n), f"Entry {n}\nIts meaning") for n in range(60)],
    )
    assert (
        main_text(make_page(99), fit_extractor(pages, main_text_column="wanted"))
        == "Entry 99 Its meaning"
    )


def test_edge_case_pages(spark, model):
    nested_page = "<article>" + "<div><b>" * 20_000 + FIRST_PARAGRAPH + "</i>" * 20_000
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 30_000}</article>"
    contents = [
        None,
        "",
        "<script>only()</script>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        nested_page,
        nested_page,
        long_page,
    ]
    pages = with_clashing_columns(
        table(spark, "html string", [(content,) for content in contents]),
        "text",
        "main_text",
    )
    texts = collect_values(extract_main_text(pages, model), "text")
    assert texts == [
        "",
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        " ".join([FIRST_PARAGRAPH] * 30_000),
    ]


def test_fit_ignores_unlabelled_pages_and_empty_input_returns_no_rows(spark):
    pages = table(spark, "html string", [])
    default_model = fit_extractor(
        table(
            spark,
            "html string, main_text string",
            [(None, "text"), (ARTICLE_HTML, None)],
        )
    )
    assert collect_values(extract_main_text(pages, default_model), "text") == []
    assert (
        main_text(LAYOUTS["semantic"], default_model)
        == f"{FIRST_PARAGRAPH} Few came. {SECOND_PARAGRAPH}"
    )
