"""Generate labelled synthetic training pages by rendering crawl text in random layouts.

A sample covers only a crawl's most common templates, and labels can be derived from markup only
when it is semantic. These pages add typical site boilerplate in random arrangements, with and
without semantic markup, so the labeller also learns from block length, link density and position.
"""

from collections.abc import Callable
from html import escape
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

from rxtally.llm.html_blocks import ARTICLE_WORDS, BOILERPLATE_WORDS, CONTENT_WORDS


class Fragment(NamedTuple):
    """An HTML fragment with one label per block, true for main text."""

    html: str
    labels: list[bool]


class SyntheticPageGenerator:
    """Generates labelled pages from `texts`, none of which may be blank."""

    def __init__(self, texts: list[str], seed: int = 0) -> None:
        self._texts = texts
        self._random = Random(seed)
        self._naming = 1.0

    def page(self) -> Fragment:
        """Generate a random page."""
        rng = self._random
        if rng.random() < 0.1:
            return self._bare_page()
        self._naming = rng.choice([1, 1, 1, 0.7, 0, 0])
        content = [*self._some(0.15, self._menu, self._advert), self._article()]
        content += self._some(
            0.4, self._advert, self._comments, self._sidebar, self._form
        )
        if rng.random() < 0.5:
            n_wrapped = rng.randint(1, len(content))
            content[:n_wrapped] = [
                self._part(content[:n_wrapped], "main", CONTENT_WORDS)
            ]
        header_factories = (
            self._notice,
            self._masthead,
            self._menu,
            self._advert,
            self._sidebar,
        )
        parts = self._some(0.55, *header_factories)
        parts += [
            *content,
            *self._some(0.8, self._footer),
            *self._some(0.15, self._notice),
        ]
        for _ in range(rng.choice([0, 0, 1, 2])):
            parts = [self._plain(parts)]
        return _wrap_in_tag("html", [_wrap_in_tag("body", parts)])

    def _bare_page(self) -> Fragment:
        """Generate a page without boilerplate, where every block is main text however short."""
        tags = (self._random.choice(["p", "p", "div", "h1"]) for _ in self._times(2))
        parts = [self._leaf(tag, 12, is_main=True) for tag in tags]
        for tag in self._random.choice(
            [["body"], ["body", "html"], ["div", "body", "html"]]
        ):
            parts = [_wrap_in_tag(tag, parts)]
        return parts[0]

    def _article(self) -> Fragment:
        rng = self._random
        is_semantic = rng.random() < max(self._naming - 0.2, 0.3)
        parts = [self._leaf("h1", 12, is_main=True)] if rng.random() < 0.85 else []
        paragraph_tag = rng.choice(["p"] * 6 + ["div"])
        for position in range(rng.choice([1, 1, 2, 3, 4, 6, 9, 14])):
            draw = rng.random() if position or is_semantic else 1
            if draw < 0.08:
                parts.append(
                    self._leaf(rng.choice(["h2", "h3", "h4"]), 8, is_main=True)
                )
            elif draw < 0.18:
                parts.append(self._listing(is_semantic and rng.random() < 0.3))
            elif draw < 0.26:
                tag = rng.choice(["blockquote", "pre", "figcaption", "p"])
                parts.append(
                    self._leaf(
                        tag, 20, is_semantic and rng.random() < 0.3, is_main=True
                    )
                )
            elif draw < 0.34:
                parts.append(self._inserted())
            parts.append(self._paragraph(paragraph_tag, is_main=True))
        if rng.random() < 0.3:
            start = rng.randrange(len(parts))
            for _ in self._times(5 if is_semantic else 1):
                parts[start:] = [
                    _wrap_in_tag(rng.choice(["div", "section"]), parts[start:])
                ]
        parts += self._some(0.2, self._inserted)
        return (
            self._named(parts, "article", ARTICLE_WORDS)
            if is_semantic
            else self._plain(parts)
        )

    def _listing(self, has_links: bool) -> Fragment:
        nestings = [("li", "ul"), ("li", "ol"), ("dd", "dl"), ("td", "tr", "table")]
        tags = self._random.choice(nestings)
        parts = [
            self._leaf(tags[0], 12, has_links, is_main=True) for _ in self._times(4)
        ]
        for tag in tags[1:]:
            parts = [_wrap_in_tag(tag, parts)]
        return parts[0]

    def _inserted(self) -> Fragment:
        """Generate in-article boilerplate, distinguishable only by its tag or class name."""
        saved_naming, self._naming = self._naming, 1
        factories = (
            self._advert,
            self._comments,
            self._footer,
            self._form,
            self._menu,
            self._sidebar,
        )
        part, self._naming = self._random.choice(factories)(), saved_naming
        return part

    def _menu(self) -> Fragment:
        return self._part([self._links(2)], "nav")

    def _masthead(self) -> Fragment:
        title = self._leaf(
            self._random.choice(["h1", "div"]), 4, self._random.random() < 0.5
        )
        subheader = self._some(0.4, lambda: self._leaf("p", 10), self._menu)
        return self._part([title, *subheader], "header")

    def _notice(self) -> Fragment:
        button = self._some(0.5, lambda: self._leaf("button", 2))
        return self._part(
            [self._leaf(self._random.choice(["p", "span"]), 25), *button], "dialog"
        )

    def _advert(self) -> Fragment:
        tag = self._random.choice(["p", "span", "span"])
        return self._part([self._leaf(tag, 20, self._random.random() < 0.5)], "aside")

    def _sidebar(self) -> Fragment:
        teaser = self._some(0.4, lambda: self._paragraph("p"))
        return self._part([self._leaf("h3", 3), self._links(8), *teaser], "aside")

    def _comments(self) -> Fragment:
        has_authors = self._random.random() < 0.6
        tag = self._random.choice(["div", "div", "li"])
        heading = self._some(
            0.7, lambda: self._leaf(self._random.choice(["h2", "h3", "h4"]), 2)
        )
        comments = [
            _wrap_in_tag(
                tag,
                [
                    *self._some(has_authors, lambda: self._leaf("b", 3)),
                    self._paragraph("p"),
                ],
            )
            for _ in self._times(4)
        ]
        return self._part([*heading, *comments], None)

    def _form(self) -> Fragment:
        return self._part([self._leaf("label", 8), self._leaf("button", 2)], "form")

    def _footer(self) -> Fragment:
        line = self._leaf(self._random.choice(["p", "span"]), 20)
        return self._part([*self._some(0.4, lambda: self._links(2)), line], "footer")

    def _links(self, max_words: int) -> Fragment:
        if self._random.random() < 0.3:
            return self._leaf("div", 4 * max_words, is_link=True)
        return _wrap_in_tag(
            "ul", [self._leaf("li", max_words, is_link=True) for _ in self._times(6)]
        )

    def _paragraph(self, tag: str, is_main: bool = False) -> Fragment:
        link = f" <a>{self._words(4)}</a>" if self._random.random() < 0.2 else ""
        text = escape(self._random.choice(self._texts))
        return Fragment(f"<{tag}>{text}{link}</{tag}>", [is_main])

    def _leaf(
        self, tag: str, max_words: int, is_link: bool = False, is_main: bool = False
    ) -> Fragment:
        text = f"<a>{self._words(max_words)}</a>" if is_link else self._words(max_words)
        return Fragment(f"<{tag}>{text}</{tag}>", [is_main])

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._texts).split(None, max_words)
        return escape(" ".join(words[: self._random.randint(1, max_words)]))

    def _part(
        self,
        parts: list[Fragment],
        tag: str | None,
        class_names: frozenset[str] = BOILERPLATE_WORDS,
    ) -> Fragment:
        is_semantic = self._random.random() < self._naming
        return (
            self._named(parts, tag, class_names) if is_semantic else self._plain(parts)
        )

    def _named(
        self, parts: list[Fragment], tag: str | None, class_names: frozenset[str]
    ) -> Fragment:
        if tag and self._random.random() < 0.5:
            return _wrap_in_tag(tag, parts)
        tag = self._random.choice(["div", "section"])
        return _wrap_in_tag(tag, parts, self._random.choice(sorted(class_names)))

    def _plain(self, parts: list[Fragment]) -> Fragment:
        random_class = "".join(
            self._random.choices(ascii_lowercase, k=self._random.choice([0, 7]))
        )
        return _wrap_in_tag(
            self._random.choice(["div", "div", "div", "section"]), parts, random_class
        )

    def _some(
        self, probability: float, *factories: Callable[[], Fragment]
    ) -> list[Fragment]:
        return [
            factory() for factory in factories if self._random.random() < probability
        ]

    def _times(self, max_count: int) -> range:
        return range(self._random.randint(1, max_count))


def _wrap_in_tag(tag: str, parts: list[Fragment], class_name: str = "") -> Fragment:
    inner_html = "".join(part.html for part in parts)
    labels = [label for part in parts for label in part.labels]
    attribute = f' class="{class_name}"' if class_name else ""
    return Fragment(f"<{tag}{attribute}>{inner_html}</{tag}>", labels)
