"""Tests for HTML main-text extraction. All pages, articles and reader comments are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries
from kerbline.llm.boosting import fit_trees
from kerbline.llm.dom import Node, parse_page
from kerbline.llm.html_extraction import (
    decode,
    extract_main_text,
    fit_to_pages,
    predict_main_texts,
    standard_model,
)
from kerbline.llm.node_features import extract_node_features
from kerbline.llm.page_layouts import generate_synthetic_pages
from tests.llm.support import (
    row_multiset,
    prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import make_df

PAGE_SCHEMA = "page_id long, url string, html string"
STORY = [
    "Ferry timetable changes in spring",
    "The harbour board has agreed to run the first ferry an hour earlier, after a winter in which commuters often"
    " missed the morning train on the other shore.",
    "Fares stay as they are.",
    "The new timetable starts in April and will be reviewed in autumn, when the second boat returns from the yard and"
    " the landing stage has been rebuilt.",
]
HEADLINE = STORY[0]
PARAGRAPHS = [f"<p>{text}</p>" for text in STORY[1:]]
BODY = "".join(PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Weather", "Contact")
)
READER_COMMENT = "I have taken this boat for twenty years, and in all that time nobody ever asked the passengers anything."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Harbour Post</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{HEADLINE}</h1></header>{BODY}<footer>Filed under travel</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>About</h3><p>{READER_COMMENT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "telling classes": f"""<div id="cookieNotice"><p>We use cookies to improve this site.</p><button>OK</button></div>
        <div class="main-menu"><ul>{LINKS}</ul></div><div class="layout has-sidebar"><div class="post-body">
        <h1>{HEADLINE}</h1>{PARAGRAPHS[0]}<div class="ad-slot">Buy one umbrella today and get another free.</div>
        {PARAGRAPHS[1]}<form><p>Get our newsletter.</p><input></form>{PARAGRAPHS[2]}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>
        <div class="comments">{f'<div class="comment"><b>Reader</b><p>{READER_COMMENT}</p></div>' * 6}</div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><div><h1>{HEADLINE}</h1>{BODY}</div><div><h3>Replies</h3>
        {f'<div><b>Reader</b><p>{READER_COMMENT}</p><a href="#">Reply</a></div>' * 3}</div></div>
        <div><ul>{LINKS}</ul><p>Copyright Harbour Post</p></div>""",
    "a table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>{HEADLINE}</h1>{"<br><br>".join(STORY[1:])}
        <tr><td colspan=2><a href="/legal">Legal</a> | <a href="/privacy">Privacy</a></table>""",
    "a bare article": f"<h1>{HEADLINE}</h1>{BODY}",
}


def extract_text_blocks(page):
    return [node.text for node in parse_page(page) if node.text]


def test_parser_decodes_entities_and_splits_visible_text_into_blocks():
    page = """<head><title>T</title><style>p{}</style><script>x="</p>"</script><body><!-- note -->
        <p>Fish &amp;\n <b>ch</b>ips&nbsp;&#233;&lt;p&gt;<p><i>left open<br>next<ul><li>one<li>two</ul></div>
        <div hidden>unseen</div><p style="display: none">unseen<p>seen <select><option>no</select>again"""
    assert extract_text_blocks(page) == [
        "Fish & chips é<p>",
        "left open",
        "next",
        "one",
        "two",
        "seen again",
    ]


MARKUP = "<p> </p> <div> </div> <li> <b> </b> <td> <tr> <br> <![x <!-- --> < &# <svg> </svg> </body> <a/> text".split()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP), max_size=30).map("".join))
def test_arbitrary_markup_parses_to_valid_tree(page):
    nodes = parse_page(page)
    assert nodes[0].end == len(nodes)
    assert all(
        node.parent < index < node.end <= nodes[node.parent].end
        for index, node in enumerate(nodes)
        if index
    )
    assert np.isfinite(extract_node_features([nodes])).all()


def test_features_are_independent_of_other_pages_in_batch():
    pages = [parse_page(page) for page in ["", *LAYOUTS.values()]]
    assert np.array_equal(
        extract_node_features(pages),
        np.vstack([extract_node_features([nodes]) for nodes in pages]),
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_optimal_consistent_labels(node_specs):
    nodes = [
        Node(parent % max(index, 1)) for index, (parent, _) in enumerate(node_specs)
    ]
    log_odds = [score for _, score in node_specs]

    def is_consistent(labels):
        return all(
            labels[node.parent]
            for node, is_selected in zip(nodes, labels)
            if is_selected
        )

    best_score = max(
        np.dot(labels, log_odds)
        for labels in product([0, 1], repeat=len(nodes))
        if is_consistent(labels)
    )
    assert (
        is_consistent(decode(nodes, log_odds))
        and np.dot(decode(nodes, log_odds), log_odds) == best_score
    )


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).random((6000, 4), np.float32)
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0.5)
    model = fit_trees(features[:4000], labels[:4000])
    assert np.mean((model.log_odds(features[4000:]) > 0) == labels[4000:]) > 0.97


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_pages(layout):
    assert (
        predict_main_texts([LAYOUTS[layout]], standard_model())[0].split("\n") == STORY
    )


def test_exact_match_rate_on_held_out_layouts():
    pages, texts = zip(*generate_synthetic_pages(300, seed=1))
    assert (
        np.mean(
            [
                predicted == text
                for predicted, text in zip(
                    predict_main_texts(pages, standard_model()), texts
                )
            ]
        )
        >= 0.9
    )


def test_model_can_be_trained_on_site_specific_labels(spark):
    def make_example(n):
        return (
            f"<article><p>{prose(30, n)}</p></article><aside><p>{prose(9, -n)}</p></aside>",
            prose(9, -n),
        )

    model = fit_to_pages(
        make_df(spark, map(make_example, range(1, 80)), "html string, text string"),
        max_pages=60,
    )
    page, text = make_example(500)
    assert (
        extract_main_text(make_df(spark, [(1, "u", page)], PAGE_SCHEMA), model)
        .first()
        .text
        == text
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(40, n) + "." for n in range(5000)]
    cases = [
        ((1, None, None), ""),
        ((None, "u", ""), ""),
        ((2, "u", f"<nav><ul>{LINKS}</ul></nav><script>track()"), ""),
        *[((3, "u", LAYOUTS["semantic tags"]), "\n".join(STORY))] * 2,
        ((4, "u", "<div>" * 20_000 + LAYOUTS["a bare article"]), "\n".join(STORY)),
        ((5, "u", "<article><p>" + "<p>".join(paragraphs)), "\n".join(paragraphs)),
    ]
    pages = with_clashing_columns(
        make_df(spark, [page for page, _ in cases], PAGE_SCHEMA)
    ).selectExpr("*", "0 AS text")
    assert row_multiset(extract_main_text(pages)) == row_multiset(
        (page_id, url, text) for (page_id, url, _), text in cases
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_query_extracts_article_from_unseen_pages(spark, sample_corpus):
    def make_expected_row(page_id, url, page):
        blocks = re.split(
            "</?(?:p|h1|br)>", page[page.index("<article>") : page.index("</article>")]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page_id, url, text, len(text)

    pages = read_stored_rows(sample_corpus, "pages", "page_id", "url", "html")
    assert row_multiset(queries.page_texts(spark, sample_corpus)) == row_multiset(
        make_expected_row(*page) for page in pages
    )
