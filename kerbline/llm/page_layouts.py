"""Generate synthetic training pages for the main-text extractor from common article layouts.

Crawled pages are unlabelled, whereas the main text of a synthetic page is known. The extractor's features are
language-independent, so random filler words are sufficient. Layouts identify their sections with semantic tags,
descriptive class names, arbitrary class names or nothing at all. Some names are deliberately misleading, so the
model cannot overfit to a single signal.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

from kerbline.llm.dom import HINT_WORDS

SEMANTIC_TAGS = {
    "content": ("article", "article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "related": ("aside", "nav"),
    "form": ("form",),
}


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `n_pages` synthetic (html, main text) pairs."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
        for _ in range(2000)
    ]
    for _ in range(n_pages):
        generator = _PageGenerator(rng, vocabulary)
        yield generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: random.Random, vocabulary: list[str]):
        self.chance = rng
        self.filler = vocabulary
        self.main_blocks = []
        self.semantic = rng.choice([0, 0, 0.5, 1, 1])
        self.telling = rng.choice([0, 0.6, 1, 1])
        self.paragraph = rng.choice(
            ["<p>{}</p>"] * 6
            + ["<p>{}", "<div>{}</div>", "<div><p>{}</p></div>", "{}<br>"]
        )

    def sometimes(self, probability: float, generate: Callable[[], str]) -> str:
        return generate() if self.chance.random() < probability else ""

    def several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self.chance.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.chance.random())
        return " ".join(self.chance.choices(self.filler, k=count)).capitalize()

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + self.chance.choice(
            [".", ".", ".", ".", ".", "!", ""]
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        styles = [("<ul>{}</ul>", "<li>{}</li>")] * 2 + [
            ("{}", "{} | "),
            ("{}", "<div>{}</div>"),
        ]
        list_template, item_template = self.chance.choice(styles)
        return list_template.format(
            self.several(2, 7, lambda: item_template.format(self.link(max_words)))
        )

    def line(self, content: str) -> str:
        return self.chance.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} ", "<span>{}</span> "]
        ).format(content)

    def label(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self.chance.choice(["h2", "h3", "h3", "h4", "div"]), self.words(1, 4)
        )

    def box(self, content: str, css_class: str = "", tag: str = "div") -> str:
        css_class = css_class or self.sometimes(
            0.6, lambda: f"x{self.chance.randrange(1000)}"
        )
        return f'<{tag} class="{css_class}">{content}</{tag}>'

    def name_for(self, role: str) -> str:
        return self.chance.choice(HINT_WORDS[role].split())

    def part(self, role: str, content: str, named: bool = False) -> str:
        """Wrap `content` in an element whose tag or class may indicate `role`.

        The probability of indicating the role depends on the layout. Set `named` to always indicate it.
        """
        if role in SEMANTIC_TAGS and self.chance.random() < self.semantic:
            return self.box(content, tag=self.chance.choice(SEMANTIC_TAGS[role]))
        css_class = self.sometimes(
            1 if named else self.telling, lambda: self.name_for(role)
        )
        return self.box(
            content,
            css_class
            and css_class
            + self.sometimes(0.15, lambda: "-" + self.name_for("content")),
        )

    def wrapped(self, content: str) -> str:
        for _ in range(self.chance.choice([0, 0, 0, 1, 1, 2])):
            content = self.box(
                content,
                self.sometimes(0.4 * self.telling, lambda: self.name_for("content")),
            )
        return content

    def menu(self) -> str:
        return self.part("menu", self.links())

    def masthead(self) -> str:
        brand = self.chance.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            self.sometimes(0.6, self.link) or self.words(1, 4)
        )
        tagline = self.sometimes(0.5, lambda: self.line(self.prose(3, 20)))
        return self.part("header", brand + tagline + self.sometimes(0.5, self.menu))

    def notice(self, named: bool = False) -> str:
        action = self.chance.choice(["<button>OK</button>", self.link(), ""])
        return self.part("notice", self.line(self.prose(8, 60)) + action, named)

    def advert(self, named: bool = False) -> str:
        ad_text = self.sometimes(0.7, lambda: self.prose(2, 40))
        return self.part(
            "advert",
            self.line(ad_text + self.sometimes(0.3, self.link) or self.link(12)),
            named and ad_text,
        )

    def form(self, named: bool = False) -> str:
        intro = self.sometimes(0.4, self.label) + self.sometimes(
            0.7, lambda: self.line(self.prose(3, 30))
        )
        return self.part(
            "form",
            f"{intro}<label>{self.words(1, 3)}</label><input><button>OK</button>",
            named,
        )

    def related(self, named: bool = False) -> str:
        tag = self.chance.choice(["div", "div", "article"]) if self.semantic else "div"

        def make_teaser() -> str:
            return f"<{tag}><h3>{self.link(10)}</h3><p>{self.prose(8, 40)}</p></{tag}>"

        listing = self.sometimes(
            0.3, lambda: self.several(2, 4, make_teaser)
        ) or self.links(self.chance.choice([2, 12]))
        return self.part(
            "related",
            self.sometimes(0.6, self.label) + listing,
            named and "<p>" in listing,
        )

    def sidebar(self) -> str:
        def make_about() -> str:
            return self.sometimes(0.7, self.label) + self.several(
                1, 2, lambda: f"<p>{self.prose(8, 80)}</p>"
            )

        def make_widget() -> str:
            content = self.chance.choice(
                [
                    make_about,
                    make_about,
                    self.related,
                    self.advert,
                    self.form,
                    self.links,
                ]
            )()
            return self.sometimes(0.5, lambda: self.box(content)) or content

        return self.part("sidebar", self.several(1, 3, make_widget))

    def comments(self, named: bool = False) -> str:
        tag = self.chance.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        css_class = self.sometimes(
            0.7 * self.telling, lambda: self.name_for("comments")
        )
        author_template = self.chance.choice(
            [
                "<div>{}</div>",
                "<b>{}</b>",
                '<a href="/">{}</a>',
                "<p>{}</p>",
                "<h4>{}</h4>",
                "",
            ]
        )
        reply_link = self.sometimes(0.4, self.link)
        max_paragraphs = self.chance.choice([1, 1, 3])

        def make_comment() -> str:
            body = self.several(
                1, max_paragraphs, lambda: f"<p>{self.prose(5, 110)}</p>"
            )
            return f'<{tag} class="{css_class}">{author_template.format(self.words(1, 5))}{body}{reply_link}</{tag}>'

        thread = self.several(1, 8, make_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self.part(
            "comments",
            self.sometimes(0.7, self.label) + thread + self.sometimes(0.3, self.form),
            named,
        )

    def footer(self) -> str:
        small_print = self.several(1, 2, lambda: self.line(self.prose(3, 50)))
        return self.part("footer", self.sometimes(0.5, self.links) + small_print)

    def main(self, text: str) -> str:
        """Record `text` as a main-text block and return it with random inline markup."""
        self.main_blocks.append(text)
        words = text.split()
        n_marked_up = round(
            len(words) * self.chance.choice([0] * 12 + [0.1] * 3 + [0.7])
        )
        for index in self.chance.sample(range(len(words)), n_marked_up):
            words[index] = self.chance.choice(
                ['<a href="/">{}</a>', "<b>{}</b>", "<em>{}</em>"]
            ).format(words[index])
        return self.chance.choice(["{}"] * 9 + ["<b>{}</b>"]).format(" ".join(words))

    def feature(self) -> str:
        """Generate a subheading with its paragraph, a list, a quote, a code block, a table or a figure."""

        def make_items(tag: str, min_count: int, max_count: int, max_words: int) -> str:
            return self.several(
                min_count,
                max_count,
                lambda: f"<{tag}>{self.main(self.prose(1, max_words))}</{tag}>",
            )

        return self.chance.choice(
            [
                lambda: f"<h2>{self.main(self.words(1, 9))}</h2>"
                + self.body_paragraph(),
                lambda: f"<h3>{self.main(self.prose(1, 9))}</h3>"
                + self.body_paragraph(),
                lambda: f"<ul>{make_items('li', 2, 6, 30)}</ul>",
                lambda: f"<blockquote>{self.line(self.main(self.prose(5, 60)))}</blockquote>",
                lambda: f"<pre>{self.main(self.words(3, 40))}</pre>",
                lambda: "<table>"
                + self.several(1, 4, lambda: f"<tr>{make_items('td', 2, 3, 5)}</tr>")
                + "</table>",
                lambda: f"<figure><img><figcaption>{self.main(self.prose(3, 20))}</figcaption></figure>",
            ]
        )()

    def body_paragraph(self) -> str:
        return self.paragraph.format(
            self.main(self.prose(*self.chance.choice([(1, 20), (15, 150), (15, 300)])))
        )

    def interruption(self) -> str:
        aside = self.sometimes(
            0.15, lambda: self.part("sidebar", self.line(self.prose(5, 50)), named=True)
        )
        return aside or self.chance.choice(
            [self.advert, self.advert, self.related, self.form, self.notice]
        )(named=True)

    def passage(self, max_blocks: int) -> str:
        feature_prob = self.chance.choice([0, 0.15, 0.4])
        boilerplate_prob = self.chance.choice([0, 0.1, 0.3])

        def make_block() -> str:
            feature = self.sometimes(feature_prob, self.feature)
            return (
                feature
                + self.body_paragraph()
                + self.sometimes(boilerplate_prob, self.interruption)
            )

        return self.several(1, max_blocks, make_block) + self.sometimes(
            feature_prob, self.feature
        )

    def headline(self) -> str:
        text = self.main(self.chance.choice([self.words, self.prose])(1, 16))
        text = self.sometimes(0.12, lambda: f'<a href="/">{text}</a>') or text
        css_class = self.sometimes(
            0.5 * self.telling, lambda: self.name_for("headline")
        )
        return self.box(text, css_class, self.chance.choice(["h1"] * 5 + ["h2"]))

    def sections(self) -> str:
        tag = self.chance.choice(["section", "div"])
        max_blocks = self.chance.choice([1, 4, 8])

        def make_section() -> str:
            return self.box(self.passage(max_blocks), "x", tag) + self.sometimes(
                0.3, self.interruption
            )

        return self.several(2, 4, make_section)

    def article(self) -> str:
        header = self.sometimes(0.9, self.headline)
        header += self.sometimes(
            0.3 * self.telling,
            lambda: self.part("credits", self.words(2, 8), named=True),
        )
        header = self.sometimes(0.2, lambda: self.part("header", header)) or header
        body = self.sometimes(0.25, self.sections)
        body = self.wrapped(
            body or self.passage(self.chance.choice([1, 3, 8, 8, 16, 40]))
        )
        footer = self.sometimes(0.2, lambda: self.related(named=True))
        footer += self.sometimes(
            0.15, lambda: self.comments(named=self.chance.random() < 0.8)
        )
        footer += self.sometimes(
            0.15, lambda: self.part("footer", self.line(self.prose(3, 30)), named=True)
        )
        if self.chance.random() < 0.1:
            return self.box(header + self.part("content", body + footer))
        return self.part("content", header + body + footer)

    def page(self) -> str:
        boilerplate_scale = self.chance.choice([0.3, 1, 1])

        def sample_parts(*parts: tuple[float, Callable[[], str]]) -> str:
            return "".join(
                self.sometimes(probability * boilerplate_scale, generate)
                for probability, generate in parts
            )

        column = sample_parts((0.2, self.menu), (0.15, self.advert)) + self.article()
        column += sample_parts(
            (0.25, self.related), (0.15, self.advert), (0.5, self.comments)
        )
        column = (
            self.sometimes(
                0.4, lambda: self.box(column, tag="main" if self.semantic else "div")
            )
            or column
        )
        columns = [
            sample_parts((0.2, self.sidebar)),
            self.wrapped(column),
            sample_parts((0.5, self.sidebar)),
        ]
        middle = self.sometimes(
            0.08,
            lambda: "<table><tr><td>" + "<td>".join(filter(None, columns)) + "</table>",
        )
        middle = middle or self.wrapped("".join(columns))
        misleading_role = self.chance.choice(
            ["sidebar", "advert", "menu", "header", "form", "comments"]
        )
        middle = (
            self.sometimes(
                0.08, lambda: self.box(middle, f"has-{self.name_for(misleading_role)}")
            )
            or middle
        )
        top = sample_parts((0.25, self.notice), (0.7, self.masthead)) + self.sometimes(
            0.7, self.menu
        )
        top += self.sometimes(0.3, self.advert)
        bottom = sample_parts((0.15, self.form), (0.1, self.comments)) + self.sometimes(
            0.9, self.footer
        )
        return f"<html><body>{self.wrapped(top + middle + bottom + sample_parts((0.2, self.notice)))}</body></html>"
