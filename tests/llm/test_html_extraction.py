"""Test main-text extraction from HTML. All pages and their content are synthetic."""

from itertools import product

import numpy as np
import pytest

from barscreen.llm.crf import Chain, ChainModel
from barscreen.llm.html_blocks import Page
from barscreen.llm.html_extraction import extract_main_text, train_extractor
from barscreen.llm.html_layouts import generate_labelled_page
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

FIRST, SECOND, CHATTER = (f"{generate_text(seed, 45)}." for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a></li>" * 5 + "</ul>"
ARTICLE_BODY_HTML = (
    f"<p>{FIRST}</p><h2>Next</h2><p>Short.</p><ul><li>one<li>two</ul><p>{SECOND}</p>"
)
EXPECTED_ARTICLE_TEXT = f"River rises\n{FIRST}\nNext\nShort.\none\ntwo\n{SECOND}"
LAYOUTS = [
    f"""<header><h1>The Daily</h1><nav>{MENU_HTML}</nav></header>
    <div class="cookie-banner"><p>We use cookies to make this site work for you.</p></div>
    <main><article><header><h1>River rises</h1></header>
    <div class="ad-slot">{CHATTER}</div>{ARTICLE_BODY_HTML}<footer>Filed under weather</footer></article>
    <section id="comments"><h2>Comments</h2><article><p>{CHATTER}</p></article></section></main>
    <aside><p>{CHATTER}</p></aside><footer><p>&copy; Daily. All rights reserved.</p></footer>""",
    f"""<body class="no-sidebar"><div id="topMenu">{MENU_HTML}</div><div class="wrap has-sidebar">
    <div class="post-content"><h1>River rises</h1>{ARTICLE_BODY_HTML}</div>
    <form><label>Subscribe to our letter for more.</label><input><button>Go</button></form>
    <div class="comment-list"><div class="content"><p>{CHATTER}</p></div></div>
    <div class="sidebar"><h3>About</h3><p>{CHATTER}</p></div></div><div id="footer">Legal</div>""",
    f"""<title>River rises</title><table><tr><td>{MENU_HTML}<td><h1>River rises</h1>{ARTICLE_BODY_HTML}</table>
    <div><a href="/a">About</a> | <a href="/b">Contact</a></div><div>Made in 2020</div>""",
    f"<form><nav>{MENU_HTML}</nav><article><h1>River rises</h1>{ARTICLE_BODY_HTML}</article><p>Imprint</p></form>",
    f"""<main><article><h1>River rises</h1>{ARTICLE_BODY_HTML}<form><p>Get our news.</p></form>{MENU_HTML}</article>
    <section><div><b>A reader</b><p>{CHATTER}</p></div></section></main>""",
    f"""<div>{MENU_HTML}</div><div><h1>River rises</h1>{ARTICLE_BODY_HTML.replace("p>", "div>")}</div>
    <div><div><b>A reader</b><p>{CHATTER}</p></div></div><div>Made in 2020</div>""",
]


@pytest.fixture(scope="module")
def extract(spark):
    model = train_extractor(spark.createDataFrame([], "html string"))

    def extract_texts(html_pages: list[str | None]) -> list[str]:
        pages_df = spark.createDataFrame(
            list(enumerate(html_pages)), "page_id long, html string"
        )
        rows = extract_main_text(
            with_conflicting_columns(pages_df.coalesce(2)), model
        ).collect()
        assert_conflicting_columns_preserved(rows)
        return [row.text for row in sorted(rows)]

    return extract_texts


def test_extracts_article_from_handwritten_layouts(extract):
    assert extract(LAYOUTS) == [EXPECTED_ARTICLE_TEXT] * len(LAYOUTS)


def test_block_classification_accuracy_on_held_out_pages(extract):
    html_pages = [generate_labelled_page(seed) for seed in range(10_000, 10_200)]
    is_correct = [
        (block.text in text.split("\n")) == block.element.label
        for markup, text in zip(html_pages, extract(html_pages))
        for block in Page(markup).blocks
    ]
    assert np.mean(is_correct) >= 0.97


def test_handles_edge_case_and_very_long_pages(extract):
    lines = [generate_text(seed, seed % 40 + 1) for seed in range(20_000)]
    long_page = (
        f"<nav>{MENU_HTML}</nav><article><p><b>{'<br><p><b>'.join(lines)}</article>"
    )
    nested_page = "<article>" + "<div>" * 50_000 + FIRST
    html_pages = [
        None,
        "",
        " ",
        f"<nav>{MENU_HTML}</nav>",
        "<script>a",
        long_page,
        nested_page,
        nested_page,
        FIRST,
    ]
    assert extract(html_pages) == [""] * 5 + ["\n".join(lines), FIRST, FIRST, FIRST]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<P> a&amp;lt;\n b&nbsp;<B>c</B>d &#x41;&#66;&eacute; </P>",
            ["a&lt; b cd ABé"],
        ),
        ('<script>var t="</p><p>";</script><style>p{}</style><!-- <p>no -->a', ["a"]),
        ("<p title='a>b'>1 < 2<br>3 <4 </i></div>5", ["1 < 2", "3 <4", "5"]),
        (
            "<p hidden>no<p>yes<svg><title/><text>no</text></svg><svg/> too<p",
            ["yes too"],
        ),
        (
            "<!DOCTYPE html><title>no</title><template><p>no</p></template>a<!-- open",
            ["a"],
        ),
        ("&#" + "9" * 5000 + ";" + '<a b="' * 50_000, ["�"]),
    ],
    ids=range(6),
)
def test_parses_leaf_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    edges = np.array([0, 1, 2, 1, 0, 0, 2, 1])
    labellings = np.array(list(product((0, 1), repeat=8)))
    previous_labels = np.roll(labellings, 1, axis=1) * (edges > 0)
    for _ in range(20):
        model = ChainModel(rng.normal(size=3), rng.normal(size=(3, 2, 2)))
        chain = Chain(rng.normal(size=(8, 3)), edges)
        scores = labellings @ chain.features @ model.weights
        scores += model.transitions[edges, previous_labels, labellings].sum(axis=1)
        assert (model.viterbi(chain) == labellings[scores.argmax()]).all()
        marginals = np.exp(scores) @ labellings / np.exp(scores).sum()
        assert model.pair_marginals(chain)[:, :, 1].sum(axis=1) == pytest.approx(
            marginals
        )
