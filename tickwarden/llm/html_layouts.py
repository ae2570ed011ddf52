"""Generate labelled synthetic training pages by placing real sentences in random layouts.

Crawled pages only provide labels when they use semantic markup. These layouts cover the remaining
case: the same page sections with meaningless names, which can only be classified from context.
"""

import html
import random
import string
from collections.abc import Callable, Sequence

from tickwarden.llm.html_blocks import Block, leaf_blocks

# Common boilerplate text.
NOTICES = (
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "Subscribe to our newsletter and never miss a story.",
    "Please sign in or create an account to continue.",
    "Advertisement",
)
LEGAL_LINES = ("Copyright. All rights reserved.", "Terms of use, privacy and contact")

# How a site marks up page sections: with semantic tags, with class names, or not at all.
_SITE_STYLES = ("tags", "names", "tags names", "tags names none", "none", "none")

# A private-use character that marks main text until the page has been parsed into blocks.
_MAIN_TEXT_MARKER = "\ue000"


def generate_synthetic_page(
    texts: Sequence[str], seed: int
) -> tuple[list[Block], list[float]]:
    """Build a random page from ``texts``; return its blocks and labels (1 for main text, else 0)."""
    blocks = leaf_blocks(_LayoutGenerator(texts, random.Random(seed)).page())
    labels = [float(_MAIN_TEXT_MARKER in block.text) for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_MAIN_TEXT_MARKER, "") or "-"
    return blocks, labels


class _LayoutGenerator:
    def __init__(self, texts: Sequence[str], rng: random.Random) -> None:
        self.texts, self.chance = texts, rng
        self.styles = rng.choice(_SITE_STYLES).split()
        self.paragraph_tag = rng.choice(["p", "p", "p", "div"])

    def page(self) -> str:
        top = self._some(0.6, self._notice, self._masthead, self._menu, self._advert)
        before = self._some(0.2, self._sidebar)
        after = self._some(
            0.45, self._sidebar, self._comments, self._form, self._advert
        )
        content = before + self._article() + after
        if self.chance.random() < 0.5:
            content = self._part("main", "content wrapper container row", content)
        elif self.chance.random() < 0.15:
            content = f"<table><tr><td>{self._links()}<td>{content}<td>{self._links()}</table>"
        return (
            f"<html><body>{top}{content}{self._some(0.7, self._footer, self._notice)}"
        )

    def _article(self) -> str:
        body = "".join(
            self._section() for _ in range(self.chance.choice([1, 2, 3, 5, 8, 14]))
        )
        if self.chance.random() < 0.3:
            body = self._part("section", "text article-body entry-content", body)
        headline = self._main("h1", 12) if self.chance.random() < 0.8 else ""
        if self.chance.random() < 0.1:
            return headline + body
        if "none" not in self.styles:
            body += self._some(0.15, self._comments, self._footer)
        class_names = "article content post story main-text"
        if self.chance.random() < 0.1:
            return headline + self._part("article", class_names, body)
        if self.chance.random() < 0.25:
            headline = self._part("header", "entry-header", headline)
        return self._part("article", class_names, headline + body)

    def _section(self) -> str:
        draw = self.chance.random()
        paragraph = self._main(self.paragraph_tag)
        if draw < 0.1:
            return self._main(self.chance.choice(["h2", "h3"]), 8) + paragraph
        if draw < 0.16:
            tag = self.chance.choice(["ul", "ol"])
            items = self._times(2, 5, self._main, "li", 16)
            return f"{paragraph}<{tag}>{items}</{tag}>"
        if draw < 0.19:
            return f"{paragraph}<table><tr>{self._times(2, 6, self._main, 'td', 4)}</table>"
        if draw < 0.22:
            return f"{paragraph}<blockquote>{self._main('p')}</blockquote>"
        if draw < 0.26:
            return paragraph + self._main(
                self.chance.choice(["pre", "blockquote", "figcaption"])
            )
        if draw < 0.33:
            return (
                paragraph + self.chance.choice([self._advert, self._menu, self._form])()
            )
        if draw < 0.36:
            return f'{paragraph}<p><a href="/">{_MAIN_TEXT_MARKER}{self._words(12)}</a></p>'
        return paragraph

    def _menu(self) -> str:
        items = self._times(2, 7, lambda: f"<li>{self._link(3)}")
        entries = self.chance.choice([f"<ul>{items}</ul>", self._links()])
        return self._part("nav", "menu navbar breadcrumbs share", entries)

    def _links(self) -> str:
        separator = self.chance.choice([" ", " | ", "<br>"])
        return separator.join(self._link(3) for _ in range(self.chance.randint(1, 7)))

    def _masthead(self) -> str:
        tag = self.chance.choice(["h1", "div", "div"])
        content = f"<{tag}>{self._maybe_link(3)}</{tag}>{self._some(0.5, self._line, self._menu)}"
        return self._part("header", "header masthead site-header", content)

    def _notice(self) -> str:
        text = self.chance.choice([*NOTICES, self._words(25)])
        action = self.chance.choice(["<button>Accept</button>", self._link(2)])
        return self._part(
            "dialog", "cookie-notice consent alert popup", f"<p>{text}</p>{action}"
        )

    def _advert(self) -> str:
        return self._part("aside", "ad advert promo sponsored", self._maybe_link(40))

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            return f"<div>{self._link(9)}</div>{self._some(0.3, self._line)}"

        teasers = self._times(2, 5, render_teaser)
        return self._part(
            "aside", "sidebar related widget", f"<h3>{self._words(3)}</h3>{teasers}"
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self.chance.choice([self._link(2), self._words(2)])
            return self._part(
                "article", "comment", f"<div>{author}</div><p>{self._words(60)}</p>"
            )

        thread = f"<h3>{self._words(2)}</h3>{self._times(1, 4, render_comment)}"
        return self._part(None, "comments comment-list replies", thread)

    def _form(self) -> str:
        field = (
            f"<label>{self._words(3)}</label><input><button>{self._words(2)}</button>"
        )
        return f"<form>{self._some(0.5, self._line)}{field}</form>"

    def _footer(self) -> str:
        text = self.chance.choice([*LEGAL_LINES, self._words(30)])
        return self._part(
            "footer", "footer", f"{self._some(0.5, self._menu)}<p>&copy; {text}"
        )

    def _part(self, tag: str | None, class_names: str, content: str) -> str:
        """Wrap ``content`` in a semantic tag, a div with a descriptive class, or a generic div."""
        style = self.chance.choice(self.styles)
        if style == "tags" and tag:
            return f"<{tag}>{content}</{tag}>"
        noise = "".join(
            self.chance.choices(string.ascii_lowercase, k=self.chance.choice([0, 6]))
        )
        class_name = "" if style == "none" else self.chance.choice(class_names.split())
        return f'<div class="{class_name} {noise}">{content}</div>'

    def _main(self, tag: str, max_words: int | None = None) -> str:
        link = f" {self._link(3)} {self._words()}" if self.chance.random() < 0.1 else ""
        return f"<{tag}>{_MAIN_TEXT_MARKER}{self._words(max_words)}{link}</{tag}>"

    def _line(self) -> str:
        return f"<p>{self._words(20)}</p>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _maybe_link(self, max_words: int) -> str:
        """Return text or a link. Unmarked boilerplate is always linked to distinguish it from main text."""
        is_linked = "none" in self.styles or self.chance.random() < 0.4
        return self._link(max_words) if is_linked else self._words(max_words)

    def _words(self, max_words: int | None = None) -> str:
        words = self.chance.choice(self.texts).replace(_MAIN_TEXT_MARKER, "").split()
        return html.escape(
            " ".join(words[: max_words and self.chance.randint(1, max_words)])
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        fragments = [
            render() for render in renderers if self.chance.random() < probability
        ]
        return "".join(self.chance.sample(fragments, len(fragments)))

    def _times(
        self, min_count: int, max_count: int, render: Callable[..., str], *args
    ) -> str:
        return "".join(
            render(*args) for _ in range(self.chance.randint(min_count, max_count))
        )
