"""Generate labelled training pages by filling random HTML layouts with words from an unlabelled corpus.

Main content and boilerplate share a vocabulary, so a model has to learn from structure and context. Pages use one of
three markup styles to identify their sections: semantic HTML5 elements, class names or no hints at all.
"""

from __future__ import annotations

import html
from collections.abc import Sequence
from random import Random

from riskloom.llm.html_blocks import SECTION_KEYWORDS

# Semantic HTML5 tags and common boilerplate phrases for each section type.
_SECTION_TAGS = {
    "article": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "extras": ("aside", "footer"),
}
_BOILERPLATE_PHRASES = {
    "footer": ("©", "Copyright ©", "All rights reserved.", "Privacy Terms Contact"),
    "notice": ("We use cookies", "This site uses cookies.", "Please enable JavaScript"),
    "advert": ("Advertisement", "Sponsored:", "Buy now!"),
    "form": ("Subscribe to our newsletter", "Search", "Sign in"),
    "comments": ("Comments", "Leave a reply", "says:"),
}
# Sampling weights for the (outer, per-block) templates that wrap an article's blocks.
_WRAPPER_WEIGHTS = {
    ("{}", "{}"): 16,
    ("{}", "<div>{}</div>"): 1,
    ("{}", "<div><div>{}</div></div>"): 1,
    ("<table>{}</table>", "<tr><td>{}</td></tr>"): 1,
}
_NEUTRAL_CLASSES = ("", "", "box", "col", "container", "inner", "row", "wrapper", "x7")
_MISLEADING_CLASSES = ("ads", "author", "comments", "header", "sidebar", "tags")
_PAGE_CLASSES = (
    "",
    "",
    "page",
    "site-content",
    "main",
    "has-sidebar",
    "menu-open",
    "with-ads",
    "fixed-header",
)


class SyntheticLayout:
    """A generated page, with its markup in ``html`` and the text of each article block in ``main_blocks``."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words = words or ["text"]
        self._random = rng
        self.main_blocks = []
        self._marking = rng.choices(["elements", "classes", "none"], [4, 4, 3])[0]
        self._links_are_listed = rng.random() < 0.6
        self._in_tables = rng.random() < 0.12
        self._unmarked_share = rng.choice([0, 0.3, 0.9])
        self._terse = rng.random() < 0.12
        title = self._text(2, 12)
        page_type = rng.choices(
            ["full", "article", "prose", "no article"], [90, 4, 4, 2]
        )[0]
        top = self._some(self._header, self._menu, self._notice, self._advert)
        bottom = self._some(
            self._advert, self._form, self._notice, chance=0.2
        ) + self._some(self._footer, chance=0.9)
        if page_type == "full":
            body = (
                top
                + self._columns(title)
                + self._some(self._comments, self._sidebar, chance=0.1)
                + bottom
            )
        elif page_type == "no article":
            body = self._menu() + top + bottom
        else:
            body = (
                self._article(title)
                if page_type == "article"
                else self._prose(False, 12)
            )
        if rng.random() < 0.25:
            tag = rng.choice(["div", "div", "form", "center"])
            body = f'<{tag} class="{rng.choice(_PAGE_CLASSES)}">{body}</{tag}>'
        head_title = title if rng.random() < 0.7 else self._text(1, 8)
        self.html = f"<html><head><title>{head_title}</title></head>{'<body>' * (rng.random() < 0.9)}{body}</html>"

    def _columns(self, title: str) -> str:
        left = self._some(self._menu, self._advert, self._sidebar, chance=0.2)
        article = self._article(title)
        if self._marking == "classes" and self._chance(0.1):
            article += self._advert() + self._part(
                "article", self._prose(False, 6), "classes"
            )
        columns = (
            left
            + article
            + self._some(
                self._comments, self._sidebar, self._advert, self._extras, chance=0.35
            )
        )
        columns = columns.replace("</td></tr></table><table><tr><td ", "</td><td ")
        return (
            f'<div class="with-sidebar">{columns}</div>'
            if self._chance(0.06)
            else self._wrapped(columns)
        )

    def _article(self, title: str) -> str:
        # Only omit section hints outside the article; inside, unmarked boilerplate would look like main content.
        saved_unmarked_share, self._unmarked_share = self._unmarked_share, 0
        has_title = self._chance(0.5 if self._terse else 0.8)
        title = (
            f"<a href>{title}</a>"
            if self._marking != "none" and self._chance(0.1)
            else title
        )
        heading = (
            self._main(self._random.choice(["h1", "h1", "h1", "h2", "div"]), title)
            if has_title
            else ""
        )
        if self._marking != "none" and self._chance(0.2):
            heading = self._part("header", heading + self._some(self._extras))
        prose = (
            self._prose(self._chance(0.5), 24)
            if self._chance(0.72)
            else self._sections(self._chance(0.6))
        )
        prose = (
            self._part("article", prose, "classes")
            if self._marking != "none" and self._chance(0.25)
            else prose
        )
        footer = self._some(
            self._extras,
            self._comments,
            self._sidebar,
            chance=0.15 * (self._marking != "none"),
        )
        article = self._part("article", heading + prose + footer)
        self._unmarked_share = saved_unmarked_share
        if article.startswith("<article") and self._chance(0.4):
            return f"<main>{article}{self._some(self._comments, self._sidebar, self._advert, chance=0.3)}</main>"
        return article

    def _sections(self, with_boilerplate: bool) -> str:
        has_headings = self._chance(0.55)
        tag = self._random.choice(["section", "div", "div"])
        sections = []
        for _ in range(self._random.randint(1, 4)):
            heading = (
                self._main(self._random.choice(["h2", "h3"]), self._text(1, 8))
                if has_headings
                else ""
            )
            sections.append(self._leaf(heading + self._prose(with_boilerplate, 5), tag))
            sections.append(self._some(self._intrusion, chance=0.7 * with_boilerplate))
        return "".join(sections)

    def _intrusion(self) -> str:
        marked_builders = [
            self._advert,
            self._advert,
            self._advert,
            self._extras,
            self._sidebar,
            self._notice,
            self._menu,
        ]
        marked_builders.append(lambda: f'<span class="ad">{self._text(2, 40)}</span>')
        plain_builders = [
            self._form,
            self._hidden,
            lambda: self._leaf(self._links(1, 6), "div"),
        ]
        return self._random.choice(
            plain_builders + marked_builders * (self._marking != "none")
        )()

    def _prose(self, with_boilerplate: bool, max_blocks: int) -> str:
        if self._chance(0.12):
            lines = [self._text(6, 160) for _ in range(self._number(1, 6))]
            self.main_blocks.append(html.unescape(" ".join(lines)))
            return "<br>".join(lines)
        tag = self._random.choices(["p", "div", "td"], [7, 1, 5 * self._in_tables])[0]
        blocks = [self._wrapped(self._main(tag, self._paragraph()))]
        for _ in range(self._number(1, 2 if self._terse else max_blocks) - 1):
            (kind,) = self._random.choices(
                ["text", "heading", "list", "table", "other", "nested"],
                [26, 4, 3, 3, 3, 2],
            )
            if kind == "text":
                blocks.append(self._main(tag, self._paragraph()))
            elif kind == "heading":
                blocks.append(
                    self._main(
                        self._random.choice(["h2", "h3", "h4", "h5", "h6"]),
                        self._text(1, 8),
                    )
                )
            elif kind == "list":
                outer_tag, item_tag = self._random.choice(
                    [("ul", "li"), ("ol", "li"), ("dl", "dt"), ("dl", "dd")]
                )
                blocks.append(self._several(outer_tag, item_tag, 1, 25))
            elif kind == "table":
                rows = (
                    self._several("tr", cell, 1, 8)
                    for cell in ("th", "td", "td")[self._random.randint(0, 2) :]
                )
                blocks.append(f"<table>{''.join(rows)}</table>")
            elif kind == "other":
                block_tag = self._random.choice(
                    [
                        "blockquote",
                        "pre",
                        "div",
                        "figcaption",
                        "caption",
                        "address",
                        "summary",
                    ]
                )
                blocks.append(self._main(block_tag, self._text(3, 60)))
            else:
                outer_tag = self._random.choice(
                    ["section", "section", "div", "blockquote", "figure", "details"]
                )
                blocks.append(self._several(outer_tag, tag, 5, 120))
            if with_boilerplate and self._chance(0.2):
                blocks.append(self._intrusion())
        (outer_wrapper, block_wrapper), *_ = self._random.choices(
            list(_WRAPPER_WEIGHTS), _WRAPPER_WEIGHTS.values()
        )
        return outer_wrapper.format("".join(map(block_wrapper.format, blocks)))

    def _header(self) -> str:
        site_name = self._leaf(
            self._link(1, 3) if self._chance(0.5) else self._text(1, 4),
            "div",
            "h1",
            "p",
        )
        return self._part(
            "header",
            site_name
            + self._some(lambda: self._leaf(self._text(3, 14)), self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 3))

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(lambda: self._links(1, 3), chance=0.4)
            + self._remark("footer", 40),
        )

    def _notice(self) -> str:
        button = self._some(
            lambda: self._leaf(self._text(1, 2), "button"),
            lambda: f" {self._link(1, 3)}",
            chance=0.3,
        )
        return self._part("notice", self._remark("notice", 50) + button)

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._link(2, 15) if self._chance(0.25) else self._remark("advert", 40),
        )

    def _extras(self) -> str:
        return self._part(
            "extras",
            self._links(1, 2) if self._chance(0.6) else self._remark("extras", 12),
        )

    def _hidden(self) -> str:
        tag = self._random.choice(["div", "p"])
        return f"<{tag} hidden>{self._text(2, 50)}</{tag}>"

    def _form(self) -> str:
        controls = "".join(
            self._leaf(self._text(1, 4), "label", "button", "legend")
            for _ in range(self._number(1, 3))
        )
        form = f"<form>{self._some(lambda: self._remark('form', 30))}{controls}</form>"
        return self._part("form", form) if self._chance(0.4) else form

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            entry = self._leaf(self._link(2, 9), "h3", "h4") + self._leaf(
                self._text(6, 40)
            )
            return self._leaf(
                entry, "div", "article" if self._marking == "elements" else "li"
            )

        widgets = [
            lambda: self._links(1, 10),
            lambda: self._leaf(self._text(5, 70)),
            build_teaser,
        ]
        content = "".join(
            self._random.choice(widgets)() for _ in range(self._number(1, 4))
        )
        return self._part(
            "sidebar",
            self._some(lambda: self._leaf(self._text(1, 3), "h2", "h3", "h4"))
            + content,
        )

    def _comments(self) -> str:
        if self._marking != "none" and self._chance(0.25):
            comments = [
                self._leaf(self._text(8, 160), "p") for _ in range(self._number(1, 6))
            ]
            return self._part("comments", "".join(comments))
        has_author = self._chance(0.7)
        has_links = self._chance(0.4)
        is_nested = self._chance(0.3)
        tag = self._random.choice(
            ["div", "li", "article" if self._marking == "elements" else "div"]
        )
        class_attr = ' class="comment"' * (
            self._marking != "none" and self._chance(0.7)
        )
        entries = []
        for _ in range(self._number(1, 8)):
            body = "".join(
                self._leaf(self._text(3, 110), "p") for _ in range(self._number(1, 2))
            )
            body = (
                self._part("article", body, "classes")
                if is_nested and self._marking != "none"
                else body
            )
            author = (
                self._leaf(
                    self._link(1, 2) if has_links else self._text(1, 4),
                    "div",
                    "h4",
                    "b",
                )
                * has_author
            )
            entries.append(
                f"<{tag}{class_attr}>{author}{body}{self._link(1, 1) * has_links}</{tag}>"
            )
        heading = self._some(
            lambda: self._leaf(
                self._random.choice(_BOILERPLATE_PHRASES["comments"]), "h2", "h3"
            )
        )
        thread = (
            self._leaf("".join(entries), "ul", "ol")
            if tag == "li"
            else "".join(entries)
        )
        return (
            thread
            if class_attr and self._chance(0.2)
            else self._part("comments", heading + thread)
        )

    def _part(self, section: str, content: str, markup_style: str | None = None) -> str:
        """Wrap ``content`` in an element that identifies ``section`` as far as the markup style allows."""
        markup_style = markup_style or (
            "none" if self._chance(self._unmarked_share) else self._marking
        )
        css_class = self._random.choice(
            _NEUTRAL_CLASSES
            if markup_style == "none"
            else SECTION_KEYWORDS[section].split()
        )
        if markup_style != "none" and self._chance(0.15):
            css_class = f"{self._random.choice(SECTION_KEYWORDS['article'].split())}-{css_class}"
        tag_weights = {
            "div": 12,
            "section": 3,
            "td": 40 * self._in_tables,
            "center": section != "article",
        }
        tag_weights |= {
            "p": "<" not in content,
            "address": 3 * (section == "footer"),
            "page-part": markup_style != "none",
        }
        (tag,) = self._random.choices(list(tag_weights), tag_weights.values())
        if (
            markup_style == "elements"
            and section in _SECTION_TAGS
            and self._chance(0.85)
        ):
            tag = self._random.choice(_SECTION_TAGS[section])
            css_class = css_class * self._chance(0.25)
        if section == "article" and markup_style != "none" and self._chance(0.15):
            css_class = " ".join(
                [
                    css_class,
                    *(
                        f"has-{name}"
                        for name in self._random.sample(
                            _MISLEADING_CLASSES, self._number(1, 3)
                        )
                    ),
                ]
            )
        element = f'<{tag} class="{css_class}">{content if tag == "p" else self._wrapped(content)}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _wrapped(self, content: str) -> str:
        return (
            f'<div class="{self._random.choice(_NEUTRAL_CLASSES)}">{content}</div>'
            if self._chance(0.2)
            else content
        )

    def _remark(self, section: str, max_words: int) -> str:
        phrase = self._random.choice(
            _BOILERPLATE_PHRASES.get(section, ("",))
        ) * self._chance(0.4)
        text = f"{phrase} {self._text(2, max_words)}"
        return self._leaf(text) if self._chance(0.5) else text

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._random.randint(2, 7))
        ]
        links = (
            f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
            if self._links_are_listed
            else " | ".join(links)
        )
        return f"{self._text(1, 3)} {links}" if self._chance(0.15) else links

    def _several(
        self, outer_tag: str, inner_tag: str, min_words: int, max_words: int
    ) -> str:
        items = (
            self._main(inner_tag, self._text(min_words, max_words))
            for _ in range(self._random.randint(1, 4))
        )
        return f"<{outer_tag}>{''.join(items)}</{outer_tag}>"

    def _paragraph(self) -> str:
        text = (
            self._text(1, 8)
            if self._terse or self._chance(0.15)
            else self._text(6, 160)
        )
        return (
            f"{text} {self._link(1, 12)} {self._text(1, 12)}"
            if self._chance(0.2)
            else text
        )

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(
            html.unescape(text.replace("<a href>", "").replace("</a>", ""))
        )
        return f"<{tag}>{text}</{tag}>"

    def _leaf(self, content: str, *tags: str) -> str:
        tag = self._random.choice(tags or ("p", "p", "div"))
        return f"<{tag}>{content}</{tag}>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href>{self._text(min_words, max_words)}</a>"

    def _text(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(self._words, k=self._number(min_words, max_words))
        return html.escape(" ".join(words)) + "." * self._chance(
            0.75 if max_words > 7 else 0.05
        )

    def _some(self, *builders, chance: float = 0.55) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._chance(chance)
        )

    def _number(self, low: int, high: int) -> int:
        """Sample a log-uniform integer in ``[low, high]``, favouring small values."""
        return min(high, int(low * ((high + 1) / low) ** self._random.random()))

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance
