"""Synthetic HTML pages with labelled main content, used to train the extractor.

Crawled pages are unlabelled, and deriving labels from their markup only covers sites that use semantic tags. These
pages combine common components in random layouts, using semantic tags, descriptive class names, or neither.
"""

import random

from matchmill.llm.dom import ATTRIBUTE_WORDS

# The model never sees the letters themselves, so the filler letter can encode a block's label without leaking it.
MAIN_LETTER, _OTHER_LETTER = "m", "x"


class _LayoutGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic = self._maybe(0.55)
        self._named = self._maybe(0.85)

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(self, generate, max_count: int) -> str:
        return "".join(generate() for _ in range(self._random.randint(1, max_count)))

    def _words(self, max_words: int, letter: str = _OTHER_LETTER) -> str:
        suffixes = self._random.choices(
            ["", ".", ","], [self._random.choice([5, 12, 100]), 1, 1], k=max_words
        )
        return " ".join(
            letter * 5 + suffix
            for suffix in suffixes[: round(max_words ** self._random.random() ** 0.5)]
        )

    def _link(self, max_words: int, letter: str = _OTHER_LETTER) -> str:
        return f"<a>{self._words(max_words, letter)}</a> "

    def _links(self, max_words: int) -> str:
        if self._maybe(0.3):
            return self._several(lambda: self._link(max_words), 8)
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 6)}</ul>"
        )

    def _blurb(self, max_words: int) -> str:
        if self._maybe(0.4):
            return self._words(max_words) + self._link(3) * self._maybe(0.3)
        return f"<h3>{self._words(4)}</h3>" * self._maybe(0.3) + self._several(
            lambda: f"<p>{self._words(max_words)}</p>", 2
        )

    def _box(self, category: str, inner_html: str, tag: str = "div") -> str:
        tag = tag if self._semantic and self._maybe(0.9) else "div"
        needs_class = tag in ("div", "section") or self._maybe(0.3)
        class_name = (
            self._random.choice(ATTRIBUTE_WORDS[category].split())
            if self._named and needs_class
            else ""
        )
        prefix = "post-" if class_name and self._maybe(0.15) else ""
        return f'<{tag} class="{prefix}{class_name}">{inner_html}</{tag}>'

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", "article" if self._semantic else "p"])
        use_class = self._maybe(0.6)
        template = self._random.choice(
            ["{}", '<div class="text">{}</div>' if tag != "p" and self._named else "{}"]
        )

        def generate_comment() -> str:
            inner_html = template.format(
                self._words(120) if tag == "p" else self._blurb(120)
            )
            return f'<{tag} class="{"comment" * (use_class and self._named)}">{inner_html}</{tag}>'

        heading = f"<h3>{self._words(3)}</h3>" * self._maybe(0.6)
        return self._box(
            "comments", heading + self._several(generate_comment, 6), "section"
        )

    def _teasers(self) -> str:
        tag = "article" if self._semantic else "div"
        teasers = self._several(
            lambda: f"<{tag}><h3>{self._link(9)}</h3><p>{self._words(25)}</p></{tag}>",
            4,
        )
        return (
            f"<section>{teasers}</section>"
            if self._maybe(0.6)
            else self._box("promotion", teasers, "aside")
        )

    def _insert(self) -> str:
        """Generate a boilerplate block that can appear anywhere, including inside the article."""
        generators = [
            lambda: self._box("promotion", self._blurb(60)),
            lambda: self._box("notice", self._blurb(60)),
            lambda: self._box("promotion", self._links(9), "aside"),
            lambda: self._box(
                "frame", self._blurb(100), self._random.choice(["aside", "footer"])
            ),
            lambda: self._box("navigation", self._links(2), "nav"),
            lambda: f"<form>{self._blurb(25)}</form>",
        ]
        return self._random.choice(generators)()

    def _article_block(self, max_words: int) -> str:
        def main_text(word_limit: int = max_words) -> str:
            return self._words(word_limit, MAIN_LETTER)

        generator_weights = {
            lambda: f"<p>{main_text()}</p>": 12,
            lambda: f"<p>{main_text()} {self._link(4, MAIN_LETTER)}<b>{main_text(9)}</b></p>": 4,
            lambda: f"<h2>{main_text(8)}</h2>": 2,
            lambda: f"<ul>{self._several(lambda: f'<li>{main_text(20)}</li>', 4)}</ul>": 1,
            lambda: f"<table>{self._several(lambda: f'<tr><td>{main_text(4)}<td>{main_text(6)}</tr>', 2)}</table>": 1,
            lambda: f"<blockquote><p>{main_text()}</p></blockquote>": 1,
            lambda: f"<section><h2>{main_text(6)}</h2><p>{main_text()}</p><p>{main_text()}</p></section>": 1,
            lambda: f"<div>{main_text()}</div>": 1,
            main_text: 1,
            self._insert: 2 * self._named,
        }
        return self._random.choices(
            list(generator_weights), list(generator_weights.values())
        )[0]()

    def _article(self, has_container: bool) -> str:
        max_words = self._random.choice([4, 30, 100, 100, 300])
        max_blocks = self._random.choice([1, 4, 8, 16])

        def generate_paragraph() -> str:
            return f"<p>{self._words(max_words, MAIN_LETTER)}</p>"

        def generate_passage() -> str:
            return self._several(lambda: self._article_block(max_words), max_blocks)

        title = f"<h1>{self._words(12, MAIN_LETTER)}</h1>" * self._maybe(0.85)
        if title and has_container and self._named and self._maybe(0.35):
            byline = self._random.choice(
                [
                    "",
                    self._blurb(10),
                    self._box("content", self._words(8) + self._link(3)),
                ]
            )
            title = self._box("header", title + byline, "header")
        if self._maybe(0.1):
            body = self._several(
                lambda: f"<div>{self._words(max_words, MAIN_LETTER)}</div>", max_blocks
            )
        elif has_container and self._maybe(0.15):
            body = self._several(
                lambda: f"<section>{self._several(generate_paragraph, 5)}</section>", 4
            )
        else:
            body = generate_passage()
        if self._maybe(0.4):
            body = self._box("content", body)
            while self._named and self._maybe(0.3):
                body += self._insert() + self._box("content", generate_passage())
        return (
            title
            + body
            + (self._comments() if self._named and self._maybe(0.15) else "")
        )

    def page(self) -> str:
        def maybe_add(generate, probability: float) -> str:
            return generate() if self._maybe(probability * boilerplate_rate) else ""

        boilerplate_rate = self._random.choice([0, 0.5, 1, 1, 1, 1, 1, 1])
        is_unwrapped = self._maybe(0.15 if boilerplate_rate else 0.7) and (
            self._named or not boilerplate_rate
        )
        column = (
            self._article(False)
            if is_unwrapped
            else self._box("content", self._article(True), "article")
        )
        if (
            self._named
            and "<h1>" in column
            and "<p>" in column
            and self._maybe(0.3 if is_unwrapped else 0.03)
        ):
            column = f'<div class="main sidebar-right">{column}</div>'
        column += maybe_add(self._teasers, 0.25)
        column = (
            maybe_add(self._insert, 0.4)
            + column
            + maybe_add(self._insert, 0.3)
            + maybe_add(self._comments, 0.4)
        )
        column = self._box("content", column, "main") if self._maybe(0.4) else column
        sidebar = maybe_add(
            lambda: self._box("frame", self._blurb(80) + self._links(8), "aside"), 0.5
        )
        middle = self._random.sample([column, sidebar], 2)
        layouts = [
            "{}{}",
            "<div>{}{}</div>",
            '<div class="sidebar-wrap">{}{}</div>',
            "<table><tr><td>{}<td>{}</table>",
        ]
        middle = self._random.choices(layouts, [8, 4, self._named, 1])[0].format(
            *middle
        )

        menu = maybe_add(lambda: self._box("navigation", self._links(2), "nav"), 0.9)
        site_title = self._random.choice(["<h1>{}</h1>", "<p>{}</p>", "{}"]).format(
            self._words(10)
        )
        header = (
            maybe_add(
                lambda: self._box(
                    "header", site_title + menu * self._maybe(0.7), "header"
                ),
                0.5,
            )
            or menu
        )
        footer = maybe_add(
            lambda: self._box(
                "frame", self._blurb(40) + maybe_add(self._insert, 0.3), "footer"
            ),
            0.9,
        )
        header = maybe_add(lambda: self._link(5), 0.15) + header
        body = (
            maybe_add(self._insert, 0.2)
            + header
            + middle
            + footer
            + maybe_add(self._insert, 0.2)
        )
        page_templates = [
            "<html><body>{}",
            "<html><body><div>{}",
            "<html><body><form>{}",
            "{}",
        ]
        return self._random.choices(
            page_templates, [10, 4, self._named and not is_unwrapped, 2]
        )[0].format(body)


def generate_example_pages(count: int, seed: int = 0) -> list[str]:
    """Generate pages in which a text block starts with ``MAIN_LETTER`` if and only if it is main content."""
    return [
        _LayoutGenerator(seed << 32 | page_index).page() for page_index in range(count)
    ]
