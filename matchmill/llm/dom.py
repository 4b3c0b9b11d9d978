"""Parse the block structure of HTML pages into flat arrays and compute per-node features."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache, reduce
from html.parser import HTMLParser
from operator import or_

import numpy as np

# Block elements by role. All other elements are inline, and their text belongs to the enclosing block.
TAG_ROLES = {
    "page": "html body",
    "article": "article main",
    "header": "header",
    "chrome": "nav footer aside menu dialog",
    "form": "form fieldset",
    "box": "div section center details",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary",
    "paragraph": "p pre blockquote figure figcaption address",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
}
# Keywords matched in identifying attributes (class, id, etc.), grouped by hint category.
ATTRIBUTE_WORDS = {
    "content": "article articlebody content entry main post story text prose",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar tags search",
    "header": "header masthead",
    "frame": "footer foot contentinfo copyright legal sidebar side aside complementary widget rail",
    "promotion": "ad ads advert adverts advertisement advertising adsbygoogle banner promo promotion sponsor sponsored "
    "related recommended share sharing social newsletter subscribe signup login",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer",
    "comments": "comment comments reply replies respond responses discussion disqus",
}
# Affixes that form compounds with the keywords above, e.g. "topnav" and "adbox".
_AFFIXES = "top bottom left right site page sub user reader bar box list area wrap wrapper block slot container section"
# Names with these prefixes or suffixes describe a state or topic (e.g. "has-sidebar"), not the element's purpose.
_STATE_PREFIXES = frozenset(
    "has no with without is show hide tag category topic".split()
)
_STATE_SUFFIXES = frozenset("enabled disabled allowed free".split())

_ROLE_BY_TAG = {
    tag: role for role, tags in enumerate(TAG_ROLES.values()) for tag in tags.split()
}
_HINT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(ATTRIBUTE_WORDS.values())
    for word in words.split()
}
_TEXT_ROLE = len(TAG_ROLES)
_SKIPPED_TAGS = frozenset(
    "script style title template noscript iframe svg canvas object video audio select datalist textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CELL_TAGS = ("p", "td", "th")
# Open elements that each start tag implicitly closes. Any other block tag closes only a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
}
_IMPLIED_END_TAGS["tr"] = (*_CELL_TAGS, "tr")
# These inline elements get the "box" role if they have a promotion or notice hint.
_INLINE_BOXES = ("span", "ins", "small")
_INLINE_BOX_HINTS = _HINT_BY_WORD["promotion"] | _HINT_BY_WORD["notice"]
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Longer aria-labels are ignored because they are titles rather than identifiers.
_MAX_LABEL_WORDS = 3
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_KNOWN_WORD = (
    f"({'|'.join(sorted([*_HINT_BY_WORD, *_AFFIXES.split()], key=len, reverse=True))})"
)
_COMPOUND_WORD = re.compile(f"{_KNOWN_WORD}{_KNOWN_WORD}?{_KNOWN_WORD}?")
# Weight applied to prose inside page chrome (boilerplate) when finding the element with the most prose.
_CHROME_DISCOUNT = 0.01
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@lru_cache(maxsize=4096)
def _get_name_hints(name: str) -> int:
    words = [word.lower() for word in _ATTRIBUTE_WORD.findall(name)]
    if len(words) > 1 and (words[0] in _STATE_PREFIXES or words[-1] in _STATE_SUFFIXES):
        return 0
    parts = (
        part
        for word in words
        if (match := _COMPOUND_WORD.fullmatch(word))
        for part in match.groups()
    )
    return sum({_HINT_BY_WORD.get(part, 0) for part in parts})


def _get_element_hints(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """Return a bitmask of the hint categories found in the element's attributes and custom tag name.

    ``html`` and ``body`` are ignored because their attributes only describe page state.
    """
    if tag in ("html", "body"):
        return 0
    names = [tag] if "-" in tag else []
    for attribute, value in attrs:
        if attribute in _NAMING_ATTRIBUTES or attribute == "aria-label":
            tokens = (value or "").split()
            names += (
                tokens
                if attribute != "aria-label" or len(tokens) <= _MAX_LABEL_WORDS
                else []
            )
    return reduce(or_, map(_get_name_hints, names), 0)


class _BlockParser(HTMLParser):
    """Parser that appends a page's root, block elements and text runs (as leaves) to a shared node list.

    Each node is a tuple of (parent, depth, role, hints, characters, link characters, inline tags, punctuation marks).
    """

    def __init__(self, nodes: list[tuple], texts: list[str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open = [("", len(nodes))]
        self._open_tags = Counter()
        nodes.append((len(nodes), 0, _ROLE_BY_TAG["html"], 0, 0, 0, 0, 0))
        self._run = []
        self._linked = 0
        self._inline_tags = 0
        self._in_link = False
        # Number of hidden elements on top of the open-element stack. They produce no nodes but are closed normally.
        self._hidden_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _ROLE_BY_TAG
        while is_block and self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close_innermost()
        if tag in _SKIPPED_TAGS or (attrs and _is_hidden(tag, attrs)):
            self._open_hidden(tag)
        elif self._hidden_depth:
            if is_block or self._open_tags[tag]:
                self._open_hidden(tag)
        elif is_block:
            self._open_element(tag, _ROLE_BY_TAG[tag], _get_element_hints(tag, attrs))
        elif self._is_box(tag, attrs):
            self._open_element(tag, _ROLE_BY_TAG["div"], _get_element_hints(tag, attrs))
        elif tag in ("br", "hr"):
            self._run.append(" ")
        else:
            self._inline_tags += 1
            self._in_link |= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if open_count := self._open_tags[tag]:
            while self._open_tags[tag] == open_count:
                self._close_innermost()
        elif tag == "a":
            self._in_link = False
        elif tag in _ROLE_BY_TAG and not self._hidden_depth:
            self._end_run()

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._hidden_depth:
            self._run.append(data)
            self._linked += len(data) * self._in_link

    def _is_box(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Return whether a non-block element should get the "box" role.

        This covers inline promotions and notices, custom elements with hints, and elements nested in a box with the
        same tag.
        """
        if self._open_tags[tag]:
            return True
        if tag in _INLINE_BOXES:
            return _get_element_hints(tag, attrs) & _INLINE_BOX_HINTS > 0
        return "-" in tag and _get_element_hints(tag, attrs) > 0

    def _open_element(self, tag: str, role: int, hints: int) -> None:
        self._end_run()
        self._nodes.append(
            (self._open[-1][1], len(self._open), role, hints, 0, 0, 1, 0)
        )
        self._open.append((tag, len(self._nodes) - 1))
        self._open_tags[tag] += 1

    def _open_hidden(self, tag: str) -> None:
        self._open.append((tag, -1))
        self._open_tags[tag] += 1
        self._hidden_depth += 1

    def _close_innermost(self) -> None:
        if self._hidden_depth:
            self._hidden_depth -= 1
        else:
            self._end_run()
            self._in_link = False
        self._open_tags[self._open.pop()[0]] -= 1

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            counts = (
                len(text),
                min(self._linked, len(text)),
                self._inline_tags,
                text.count(".") + text.count(","),
            )
            self._nodes.append(
                (self._open[-1][1], len(self._open), _TEXT_ROLE, 0, *counts)
            )
            self._texts.append(text)
        self._run, self._linked, self._inline_tags = [], 0, 0


def _is_hidden(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Return whether a non-void element is hidden by its attributes.

    ``html`` and ``body`` are exempt because a page is only hidden until a script reveals it.
    """
    hidden = any(
        name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value or ""))
        for name, value in attrs
    )
    return hidden and not (tag in _VOID_TAGS or tag in ("html", "body"))


class DomForest:
    """The DOM nodes of multiple pages, stored in document order with parents before their children."""

    def __init__(self, pages: Iterable[str | None]):
        nodes: list[tuple] = []
        self.texts: list[str] = []
        for page in pages:
            parser = _BlockParser(nodes, self.texts)
            # Treat marked sections as comments, as browsers do. HTMLParser may otherwise raise on them.
            parser.feed((page or "").replace("<![", "<! ["))
            parser.close()
        columns = np.array(nodes, np.int64).reshape(-1, 8).T.copy()
        self.parents, self.depths, self.roles, self.hints = columns[:4]
        self._own_sizes = columns[4:]
        self.pages = np.cumsum(self.depths == 0) - 1
        self.is_text = self.roles == _TEXT_ROLE
        by_depth = np.argsort(self.depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.flatnonzero(np.diff(self.depths[by_depth])) + 1
        )
        self.characters = self.sum_up(self._own_sizes[0])
        self.page_share = (
            self.characters / np.maximum(self.characters[self.roots], 1)[self.pages]
        )

    def has_role(self, *roles: str) -> np.ndarray:
        return np.isin(self.roles, [list(TAG_ROLES).index(role) for role in roles])

    def has_hint(self, *categories: str) -> np.ndarray:
        return (
            self.hints
            & sum(1 << list(ATTRIBUTE_WORDS).index(category) for category in categories)
            > 0
        )

    def looks_like_chrome(self) -> np.ndarray:
        return self.has_role("header", "chrome", "form") | self.has_hint(
            *ATTRIBUTE_WORDS.keys() - {"content"}
        )

    def looks_like_header(self) -> np.ndarray:
        return self.has_role("header") | self.has_hint("header")

    def sum_up(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        totals = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in ``mask``, or -1 if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), -1)
        for level in self.levels:
            ancestors[level] = np.maximum(
                ancestors[level], ancestors[self.parents[level]]
            )
        return ancestors

    def features(self) -> np.ndarray:
        """Build one feature row per node: subtree densities, position among siblings, and own and ancestor markup."""
        num_nodes = len(self.parents)
        parents = self.parents
        chars = self.characters
        link_chars, tag_counts, punct_counts = map(self.sum_up, self._own_sizes[1:])
        link_density = link_chars / np.maximum(chars, 1)
        densities = [
            chars,
            link_density,
            chars / (tag_counts + 1),
            punct_counts / np.maximum(chars, 1),
        ]

        # Text nodes use the features of their enclosing element.
        element = np.where(self.is_text, parents, np.arange(num_nodes))
        container = parents[element]
        fanout = np.bincount(parents, minlength=num_nodes)
        max_child_chars = np.zeros(num_nodes, np.int64)
        np.maximum.at(max_child_chars, parents, chars)
        prose_chars = np.bincount(
            parents, (chars - link_chars) * self.has_role("paragraph"), num_nodes
        )
        prose_share = prose_chars / np.maximum(chars[self.roots], 1)[self.pages]
        char_offsets = np.cumsum(self._own_sizes[0]) - self._own_sizes[0]
        context = [
            *(
                self.depths,
                fanout,
                fanout[container],
                link_density[container],
                prose_share,
                prose_share[container],
            ),
            *(
                self.page_share,
                self.page_share[element],
                self.page_share[container],
                self.page_share[parents[container]],
            ),
            chars[element] / np.maximum(max_child_chars[container], 1),
            (char_offsets - char_offsets[container]) / np.maximum(chars[container], 1),
        ]

        markup = [self.is_text, *(self.has_role(role)[element] for role in TAG_ROLES)]
        markup += [self.has_hint(category)[element] for category in ATTRIBUTE_WORDS]
        landmarks = self._landmark_features(element, prose_chars)
        return np.stack(
            [*densities, *context, *markup, *landmarks], axis=1, dtype=np.float32
        )

    def _landmark_features(
        self, element: np.ndarray, prose_chars: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each node's position relative to the page's chrome, content markup, headline and densest prose."""
        chrome = self.looks_like_chrome()
        header = self.looks_like_header()
        headline = self.has_role("headline")
        articles = self.has_role("article") & ~chrome
        content = articles | (
            self.has_hint("content") & ~chrome & ~header[self.parents]
        )
        prose_score = prose_chars * np.where(
            self.nearest(chrome) < 0, 1, _CHROME_DISCOUNT
        )
        densest = (prose_score > 0) & (
            prose_score == np.maximum.reduceat(prose_score, self.roots)[self.pages]
        )
        contains_headline = self.sum_up(headline) > 0
        contains_prose = self.sum_up(densest) > 0
        # Exclude article wrappers, which may have chrome-like names.
        definite_chrome = (
            chrome & (self.sum_up(content) == 0) & ~(contains_headline & contains_prose)
        )
        content_ancestor = self.nearest(content)[self.parents]
        in_main = (content_ancestor >= 0) & contains_prose[content_ancestor]
        # A header within the main content holds the article headline, whereas the page header holds the site name.
        article_headline = headline & (self.nearest(header & in_main) >= 0)

        features = [
            self.sum_up(article_headline)[element] > 0,
            contains_headline[self.parents[element]],
            in_main,
        ]
        features.append(
            self.sum_up(self.is_text & (self.nearest(definite_chrome) < 0)) > 0
        )
        for mask in (
            chrome & ~header,
            header,
            definite_chrome,
            articles,
            content,
            densest,
        ):
            ancestor = self.nearest(mask)
            contains = self.sum_up(mask) > 0
            features += [
                contains,
                contains[self.roots][self.pages],
                np.where(ancestor < 0, 2, self.page_share[ancestor]),
            ]
            features.append(
                np.where(ancestor < 0, 99, self.depths - self.depths[ancestor])
            )
        return features
