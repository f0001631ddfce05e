"""Language-independent DOM node features, vectorised over batches of pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from kerbline.llm.dom import HINT_BITS, HINT_WORDS, Node

# HTML tags grouped by structural role.
TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dd dt",
    "table tr",
    "td th caption",
    "blockquote pre",
    "figure figcaption",
    "article",
    "main",
    "nav aside footer",
)
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}
_BOILERPLATE_MASK = ~(HINT_BITS["content"] | HINT_BITS["headline"])


class Forest:
    """The DOM trees of multiple pages, concatenated into flat arrays."""

    def __init__(self, pages: Sequence[Sequence[Node]]):
        self.nodes = [node for page in pages for node in page]
        sizes = np.array([len(page) for page in pages])
        self.roots = np.cumsum(sizes) - sizes
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.index, self.root = np.arange(len(self.nodes)), self.roots[self.page]
        self.parent = self.root + [node.parent for node in self.nodes]
        self.end = self.root + [node.end for node in self.nodes]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        return np.cumsum(
            flags - np.bincount(self.end[flags], minlength=len(flags) + 1)[:-1]
        )

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `values` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest flagged ancestor (including itself), falling back to the root."""
        pointer = np.where(flags, self.index, self.parent)
        while not np.array_equal(next_pointer := pointer[pointer], pointer):
            pointer = next_pointer
        return pointer

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the first highest-scoring node in its page."""
        is_max = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_max, self.index, len(scores)), self.roots
        )[self.page]

    def holds(self, ancestor: np.ndarray, descendant: np.ndarray) -> np.ndarray:
        return (ancestor <= descendant) & (descendant < self.end[ancestor])


def extract_node_features(pages: Sequence[Sequence[Node]]) -> np.ndarray:
    """Return a feature matrix with one row per node, in input order. Each row depends only on its own page."""
    forest = Forest(pages)
    nodes = forest.nodes
    index = forest.index
    parent = forest.parent
    own_chars, own_link_chars, inline_tags, controls, hints, tag_group = np.array(
        [
            (
                len(n.text),
                n.link_chars,
                n.inline_tags,
                n.controls,
                n.hints,
                _GROUP_BY_TAG.get(n.tag, -1),
            )
            for n in nodes
        ]
    ).T
    is_sentence = np.array([node.text[-1:] in ".!?。" for node in nodes])
    is_text = own_chars > 0
    # A text block inherits the tag and name hints of its enclosing element.
    element = np.where(is_text, parent, index)
    chars = forest.below(own_chars)
    link_chars = forest.below(own_link_chars)
    blocks = forest.below(is_text)
    non_link_chars = chars - link_chars
    link_density = link_chars / (chars + 1)
    is_boilerplate = (hints & _BOILERPLATE_MASK) != 0
    boilerplate_depth = forest.above(is_boilerplate)
    content_chars = forest.below(
        np.where(boilerplate_depth > 0, 0, own_chars - own_link_chars)
    )
    page_share = non_link_chars / (non_link_chars[forest.root] + 1)
    n_controls = forest.below(controls)

    density_features = [
        is_text,
        chars,
        blocks,
        link_density,
        non_link_chars / np.maximum(blocks, 1),
        chars / forest.below(inline_tags + 1),
        forest.below(is_sentence & is_text) / np.maximum(blocks, 1),
        n_controls,
        page_share,
        content_chars / (content_chars[forest.root] + 1),
    ]
    tag_features = [
        tag_group[element] == group_id for group_id in range(len(TAG_GROUPS))
    ]
    for landmark in ("article", "main", "nav"):
        is_landmark = tag_group == _GROUP_BY_TAG[landmark]
        tag_features += [
            forest.above(is_landmark),
            forest.below(is_landmark),
            forest.below(is_landmark)[forest.root],
        ]
    flags = [(hints >> bit) & 1 == 1 for bit in range(len(HINT_WORDS))]
    hint_features = [
        *map(forest.above, flags),
        flags[0][element],
        is_boilerplate | is_boilerplate[element],
        boilerplate_depth,
    ]

    # Find the outermost wrapper around the same text. Its parent is the first ancestor that contains more text.
    wrapper = forest.nearest(chars < chars[parent])
    container = parent[wrapper]
    depth = forest.above(wrapper == index)

    # The main container directly holds the most non-link text. The headline is the most prominent heading.
    content_scores = np.minimum(own_chars - own_link_chars, 600) / (
        1 + 3 * boilerplate_depth
    )
    main_container = forest.best(np.bincount(container, content_scores, len(nodes)))
    heading_scores = (
        4 * (tag_group == _GROUP_BY_TAG["h1"]) + (tag_group == _GROUP_BY_TAG["h2"])
    ) * (non_link_chars > 0)
    headline = forest.best(heading_scores / (1 + boilerplate_depth))
    boilerplate_node = forest.nearest(is_boilerplate)
    position = forest.before(is_text)
    position_features = [
        depth,
        position / (blocks[forest.root] + 1),
        page_share[boilerplate_node],
        boilerplate_node - forest.nearest(flags[0]),
    ]
    for landmark in (main_container, headline):
        common_ancestor = forest.nearest(forest.holds(index, landmark))
        position_features += [
            forest.holds(index, landmark),
            forest.holds(boilerplate_node, landmark),
            depth - depth[common_ancestor],
            depth[landmark] - depth[common_ancestor],
            position - position[landmark],
            position - position[landmark] - blocks[landmark],
        ]
    position_features += [
        forest.holds(main_container, headline),
        forest.holds(container[headline], index),
    ]

    context_features = []
    for ancestor in (container, container[container]):
        context_features += [
            link_density[ancestor],
            page_share[ancestor],
            blocks[ancestor],
            n_controls[ancestor],
        ]
    for feature in _extract_sibling_features(forest, chars, link_density):
        context_features += [feature[wrapper], feature[wrapper[container]]]
    return np.array(
        [
            *density_features,
            *tag_features,
            *hint_features,
            *position_features,
            *context_features,
        ],
        np.float32,
    ).T.copy()


def _extract_sibling_features(
    forest: Forest, chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    """Return features that compare each node with its siblings and describe its previous and next sibling."""
    index, parent = forest.index, forest.parent
    has_next = forest.end < forest.end[parent]
    next_sibling = np.where(has_next, forest.end, -1)
    prev_sibling = np.full(len(index), -1)
    prev_sibling[next_sibling[has_next]] = index[has_next]
    id_by_style: dict[tuple, int] = {}
    styles = (
        (parent_index, node.tag, node.classes)
        for parent_index, node in zip(parent.tolist(), forest.nodes)
    )
    style_ids = np.array(
        [id_by_style.setdefault(style, len(id_by_style)) for style in styles]
    )
    char_offsets = forest.before(np.where(forest.end == index + 1, chars, 0))
    return [
        np.bincount(style_ids)[style_ids],
        np.bincount(style_ids, chars)[style_ids] / (chars[parent] + 1),
        chars / (chars[parent] + 1),
        (char_offsets - char_offsets[parent]) / (chars[parent] + 1),
        *(
            np.append(feature, -1)[sibling]
            for sibling in (prev_sibling, next_sibling)
            for feature in (chars, link_density)
        ),
    ]
