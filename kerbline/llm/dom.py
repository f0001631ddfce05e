"""Parse HTML into a tree of block elements whose leaves are the visible text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())
# Elements whose content is not body text.
SKIPPED_TAGS = CONTROL_TAGS | frozenset(
    "audio canvas iframe noscript script style svg template title video".split()
)
# Document-level wrappers, which carry no information about individual page sections.
DOCUMENT_TAGS = frozenset("body head html".split())

# Open block elements that each start tag implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Keywords in tag names and attributes that commonly identify page sections.
HINT_WORDS = {
    "content": "article blog body content entry main page post prose story text",
    "headline": "headline heading title",
    "menu": "breadcrumb breadcrumbs links menu menubar nav navbar navigation pager pagination skip tabs toc toolbar",
    "header": "branding head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary rail secondary side sidebar widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsense adslot advert advertisement advertising banner promo promoted sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comments": "comment comments discussion feedback reader replies reply respond responses thread",
    "related": "more popular recommended related share sharing social tags teaser teasers trending",
    "credits": "author bio byline date dateline meta",
}
HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}

_HINT_ATTRIBUTES = frozenset("aria-label class id itemprop role".split())
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """A block element, or a text block if `tag` is empty. `end` is the exclusive end index of its subtree."""

    parent: int
    tag: str = ""
    hints: int = 0
    classes: str = ""
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    controls: int = 0
    end: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element and the parser state that its content inherits."""

    tag: str
    block: int
    is_link: bool = False
    is_unread: bool = False
    inline_hints: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes in document order, with the root at index 0. Malformed markup is tolerated.

    Text blocks end at block element boundaries and at `<br>` or `<hr>`. Character references are decoded and
    whitespace is collapsed to single spaces.
    """
    builder = _TreeBuilder()
    # Marked sections are the only construct the parser may reject; browsers treat them as comments.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    builder.close()
    builder.end_text()
    while builder.open:
        builder.end_element()
    return builder.nodes


def _compute_hint_mask(names: str) -> int:
    return sum(
        {HINT_BITS.get(part.lower(), 0) for part in _NAME_PART_PATTERN.findall(names)}
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(0, "body")]
        self.open = [_OpenElement("body", 0)]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.inline_tags = 0
        self.shared_hints = -1

    def handle_starttag(self, tag, attrs):
        if tag in DOCUMENT_TAGS:
            return
        is_block = tag in BLOCK_TAGS
        if is_block or (tag in ("br", "hr") and not self.open[-1].is_unread):
            self.end_text()
        while is_block and (
            (open_tag := self.block().tag) == "p"
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            if self.open[-1].is_unread and any(
                self.open_tags[skipped_tag] for skipped_tag in SKIPPED_TAGS
            ):
                break
            self.handle_endtag(open_tag)
        self.block().controls += tag in CONTROL_TAGS
        if tag in VOID_TAGS:
            return

        parent = self.open[-1]
        hints = HINT_BITS.get(tag, 0)
        is_skipped = tag in SKIPPED_TAGS
        attr_map = dict(attrs)
        if attr_map or "-" in tag:
            hints = _compute_hint_mask(
                " ".join(
                    [
                        tag,
                        *(
                            attr_map[name] or ""
                            for name in _HINT_ATTRIBUTES.intersection(attr_map)
                        ),
                    ]
                )
            )
            is_skipped = (
                is_skipped
                or "hidden" in attr_map
                or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
            )
        is_link = parent.is_link or (tag == "a" and "href" in attr_map)
        is_skipped = parent.is_unread or is_skipped
        if is_block:
            self.nodes.append(
                Node(
                    parent.block,
                    tag,
                    hints | parent.inline_hints,
                    attr_map.get("class") or "",
                )
            )
            self.open.append(
                _OpenElement(tag, len(self.nodes) - 1, is_link, is_skipped)
            )
        else:
            self.inline_tags += not is_skipped
            self.open.append(
                _OpenElement(
                    tag, parent.block, is_link, is_skipped, hints | parent.inline_hints
                )
            )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self.open_tags[tag]:
            while self.end_element() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_text()

    def handle_data(self, data):
        parent = self.open[-1]
        if not parent.is_unread:
            self.pieces.append(data)
            if not data.isspace():
                self.shared_hints &= parent.inline_hints
                self.link_chars += len(data.strip()) if parent.is_link else 0

    def block(self) -> Node:
        return self.nodes[self.open[-1].block]

    def end_element(self) -> str:
        tag = self.open[-1].tag
        if tag == self.block().tag:
            self.end_text()
            self.block().end = len(self.nodes)
        self.open.pop()
        self.open_tags[tag] -= 1
        return tag

    def end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            link_chars = min(self.link_chars, len(text))
            end = len(self.nodes) + 1
            parent = self.open[-1].block
            self.nodes.append(
                Node(
                    parent,
                    "",
                    self.shared_hints,
                    "",
                    text,
                    link_chars,
                    self.inline_tags,
                    end=end,
                )
            )
        self.pieces, self.link_chars, self.inline_tags, self.shared_hints = [], 0, 0, -1
