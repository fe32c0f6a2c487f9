"""Generate synthetic labelled HTML pages from filler text and common web page layouts.

These provide training data for unlabelled corpora. The extractor uses structural features rather
than the words themselves, so filler text works as well as real prose.
"""

import random
from collections.abc import Callable

# Maps each page region to its HTML5 tag and commonly used CSS class names.
_REGIONS = {
    "article": (
        "article",
        ("post", "entry-content", "story", "article-body", "content"),
    ),
    "main": ("main", ("main", "content")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs")),
    "header": ("header", ("header", "masthead")),
    "footer": ("footer", ("footer", "copyright")),
    "sidebar": ("aside", ("sidebar", "related-posts", "share", "widget")),
    "notice": ("", ("cookie-notice", "alert")),
    "form": ("form", ("newsletter", "search")),
    "advert": ("", ("ad", "promo", "sponsored-content")),
    "comment": ("", ("comments", "discussion", "post-comments")),
}


def generate_labelled_page(seed: int) -> str:
    """Generate a synthetic page annotated with ``data-label="main"`` and ``data-label="other"``."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.style = self.random.choice(
            ("tags", "tags", "classes", "classes", "bare", "bare")
        )
        self.kind = self.random.choice(("article", "article", "article", "main"))
        self.paragraph = self.random.choice(("p", "p", "p", "p", "div"))

    def page(self) -> str:
        headline = self.words(3, 12) + self.maybe(0.2, ".")
        header = self.maybe(0.6, self.line(("div", "h1", "p"), 1, 8))
        header += self.maybe(0.5, self.menu())
        footer = self.maybe(0.5, self.links()) + self.line(("div", "p", "span"), 4, 25)
        content = self.article(headline) + self.unnamed(lambda: self.extras(0.15))
        content += self.maybe(0.5, self.unnamed(self.comments))
        if self.kind == "article" and self.random.random() < 0.5:
            content = self.region("main", self.maybe(0.3, self.menu()) + content)
        elif self.style == "bare" and self.random.random() < 0.3:
            content = f"<table><tr><td>{self.links()}<td>{content}</tr><tr><td>{footer}</table>"
        body = (
            self.maybe(0.7, self.region("header", header))
            + self.maybe(0.7, self.menu())
            + self.unnamed(lambda: self.extras(0.25))
            + content
            + self.unnamed(lambda: self.extras(0.3))
            + self.maybe(0.9, self.region("footer", footer))
        )
        wrapper = self.random.choice(("div",) * 9 + ("form",))
        title = self.maybe(0.8, headline) + self.maybe(0.5, f" | {self.words(1, 2)}")
        return f'<title>{title}</title><{wrapper} data-label="other">{body}</{wrapper}>'

    def article(self, headline: str) -> str:
        parts = [
            self.passage()
            for _ in range(self.random.choice((0, 1, 1, 2, 4, 6, 10, 16)))
        ]
        heading = f'<h1 data-label="main">{headline}</h1>'
        if self.style == "bare":
            parts.insert(0, self.line((self.paragraph,), 25, 120))
        else:
            parts.insert(self.random.randint(0, len(parts)), self.extras(0.15))
            parts.append(
                self.maybe(0.15, self.region("footer", self.line(("p",), 3, 20)))
            )
            parts.append(
                self.maybe(0.15, self.comments()) + self.maybe(0.1, self.menu())
            )
            heading = self.random.choice(
                (heading, heading, self.region("header", heading))
            )
        parts.append(self.maybe(0.15, f'<div data-label="other">{self.links()}</div>'))
        first = "".join(parts[: len(parts) // 2])
        second = "".join(parts[len(parts) // 2 :])
        wrapped = (
            f"<div>{first}{second}</div>",
            f"<div>{first}</div><div>{second}</div>",
        )
        text = self.random.choice((first + second,) * 4 + wrapped)
        return self.region(self.kind, self.maybe(0.85, heading) + text, "main")

    def passage(self) -> str:
        draw = self.random.random()
        if draw < 0.5:
            link = self.maybe(0.25, f"<a href='/'>{self.words(1, 8)}</a> ")
            sentences = self.words(8, 120) + self.maybe(0.85, ".")
            return f"<{self.paragraph}>{link}{sentences}</{self.paragraph}>"
        if draw < 0.72:
            return self.line(
                (self.paragraph,) * 3 + ("div", "blockquote", "pre", "figure"), 1, 30
            )
        if draw < 0.82:
            return self.line(("h2", "h3"), 1, 8)
        if draw < 0.88:
            return f"<section>{self.line(('h2',), 1, 8)}{self.line(('p',), 5, 90)}</section>"
        if draw < 0.9:
            return f"<p><a href='/'>{self.words(2, 12)}</a>.</p>"
        if draw < 0.96:
            return f"<ul>{''.join(self.line(('li',), 1, 20) for _ in self.several(5))}</ul>"
        return f"<table><tr>{''.join(self.line(('td',), 1, 6) for _ in self.several(5))}</table>"

    def extras(self, probability: float) -> str:
        teaser = (
            f"<h3><a href='/'>{self.words(3, 9)}</a></h3>{self.line(('p',), 8, 40)}"
        )
        teaser = self.random.choice((teaser, self.region("article", teaser)))
        sidebar = self.random.choice(
            (self.links(), teaser * 2, self.line(("p",), 3, 60))
        )
        regions = [
            self.region("advert", self.line(("span", "p", "a"), 1, 40)),
            self.region(
                "notice", self.line(("span", "p"), 4, 45) + "<button>OK</button>"
            ),
            self.region("sidebar", self.maybe(0.5, self.line(("h3",), 1, 3)) + sidebar),
            self.region("form", self.line(("p", "label"), 1, 25) + "<input>"),
        ]
        self.random.shuffle(regions)
        return "".join(self.maybe(probability, region) for region in regions)

    def comments(self) -> str:
        tag = self.random.choice(
            ("div", "li", "article" if self.style == "tags" else "div")
        )
        author_probability = self.random.choice((0, 1, 1))
        entries = "".join(
            f"<{tag}>{self.maybe(author_probability, self.line(('b', 'a'), 1, 3))}"
            f"{self.line(('p',), 3, 60 if self.style == 'bare' else 120)}</{tag}>"
            for _ in self.several(6)
        )
        return self.region(
            "comment", self.maybe(0.6, self.line(("h2", "h3"), 1, 3)) + entries
        )

    def menu(self) -> str:
        return self.region(
            "menu", self.links() + self.maybe(0.3, self.line(("span", "p"), 1, 20))
        )

    def links(self) -> str:
        links = [f"<a href='/'>{self.words(1, 4)}</a>" for _ in self.several(8)]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.random.choice(
            (list_html, list_html, f"<div>{' | '.join(links)}</div>")
        )

    def unnamed(self, render: Callable[[], str]) -> str:
        """Call ``render``, sometimes with semantic tags and class names disabled.

        Sites that use semantic markup for the article do not always use it for the other regions.
        """
        saved_style, self.style = self.style, self.random.choice(
            (self.style, self.style, "bare")
        )
        result, self.style = render(), saved_style
        return result

    def region(self, kind: str, content: str, label: str = "other") -> str:
        tag, classes = _REGIONS[kind]
        class_name = "box" if self.style == "bare" else self.random.choice(classes)
        if self.style == "tags" and tag:
            return f'<{tag} data-label="{label}">{content}</{tag}>'
        return f'<div class="{class_name}" data-label="{label}">{content}</div>'

    def line(self, tags: tuple[str, ...], min_words: int, max_words: int) -> str:
        tag = self.random.choice(tags)
        period = self.maybe(0.7 if max_words > 10 else 0.15, ".")
        return f"<{tag}>{self.words(min_words, max_words)}{period}</{tag}>"

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(f"{self.random.getrandbits(20):x}" for _ in range(count))

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.random.random() < probability else ""

    def several(self, max_count: int) -> range:
        return range(self.random.randint(1, max_count))
