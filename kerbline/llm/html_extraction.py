"""Extract the main text of web pages, removing boilerplate such as menus, ads, notices and comments.

A gradient-boosted tree model predicts the log-odds that each DOM node contains main text. Independent per-node
predictions can be inconsistent, e.g. keeping a paragraph inside a dropped sidebar. They are therefore decoded jointly
over the DOM tree, choosing the most likely selection in which every selected node also has its parent selected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.boosting import BoostedTrees, fit_trees
from kerbline.llm.corpus import text_or_empty
from kerbline.llm.dom import Node, parse_page
from kerbline.llm.node_features import Forest, extract_node_features
from kerbline.llm.page_layouts import generate_synthetic_pages
from kerbline.llm.tasks import make_arrow_udf

DEFAULT_TRAINING_PAGES = 1_200


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Extract the main text from each row of `pages` (page_id, url, html).

    Returns `page_id`, `url` and `text`, with one text block per line. Uses `standard_model` if `model` is omitted.

    The text is empty if the page is null, empty or has no main text. Long, deeply nested and malformed pages are
    parsed in full. Rows are processed independently, so null ids, null URLs and duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    classifier = model or standard_model()

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(htmls.to_pylist(), classifier), pa.string())

    text = make_arrow_udf(lambda: extract_batch, "string")(
        F.make_valid_utf8(text_or_empty("html"))
    )
    return pages.select("page_id", "url", text.alias("text"))


@cache
def standard_model() -> BoostedTrees:
    """Return the default site-agnostic model, trained deterministically on synthetic pages."""
    return fit_to_examples(generate_synthetic_pages(DEFAULT_TRAINING_PAGES))


def fit_to_pages(labelled_pages: DataFrame, max_pages: int = 2_000) -> BoostedTrees:
    """Train a model on a hash-based sample of at most `max_pages` labelled (html, text) rows."""
    examples = labelled_pages.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    return fit_to_examples(
        examples.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    )


def fit_to_examples(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    """Train a model on (html, main text) pairs. A node is positive if its subtree contains a line of the main text."""
    pages, is_main = [], []
    for html, text in examples:
        lines = set(text.splitlines()) - {""}
        pages.append(parse_page(html))
        is_main += [node.text in lines for node in pages[-1]]
    if not pages:
        raise ValueError("there is no page to learn from")
    return fit_trees(
        extract_node_features(pages), Forest(pages).below(np.array(is_main)) > 0
    )


def predict_main_texts(htmls: Sequence[str], model: BoostedTrees) -> list[str]:
    """Predict the main text of each page in a non-empty batch."""
    pages = [parse_page(html) for html in htmls]
    log_odds = np.split(
        model.log_odds(extract_node_features(pages)),
        np.cumsum([len(nodes) for nodes in pages]),
    )
    return [
        "\n".join(
            node.text
            for node, keep in zip(nodes, decode(nodes, scores.tolist()))
            if keep and node.text
        )
        for nodes, scores in zip(pages, log_odds)
    ]


def decode(nodes: Sequence[Node], log_odds: Sequence[float]) -> list[bool]:
    """Return the node mask that maximises total log-odds, where a node can be kept only if its parent is kept."""
    subtree_scores = list(log_odds)
    for index in range(len(nodes) - 1, 0, -1):
        subtree_scores[nodes[index].parent] += max(subtree_scores[index], 0)
    keep_mask = [subtree_scores[0] > 0]
    for index in range(1, len(nodes)):
        keep_mask.append(keep_mask[nodes[index].parent] and subtree_scores[index] > 0)
    return keep_mask
