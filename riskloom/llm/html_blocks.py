"""Parse HTML pages into sequences of leaf text blocks and encode each block as a feature vector."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import Words

# Elements that delimit a text block.
BLOCK_TAGS = """address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary
table td th tr ul""".split()
# Elements whose content is not rendered as text: those with nested markup, and those read as raw text to their end tag.
IGNORED_TAGS = frozenset("audio canvas object select svg template video".split())
RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
BREAK_TAGS = frozenset({"br", "hr"})
# Maps each element to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": set(BLOCK_TAGS) - {"button", "label"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords commonly used in class, id and role attributes to identify page sections.
SECTION_KEYWORDS = {
    "article": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    "header": "brand branding head header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad adbox ads adsbygoogle adsense adslot adunit advert banner promo promoted sponsor",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses reviews thread",
    "extras": "author byline meta share sharing social tags",
}

# Possessive quantifiers keep matching linear on pages with unclosed tags or quotes.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"""|(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}+;?")
_SECTION_INDEX_BY_KEYWORD = {
    keyword: i
    for i, keywords in enumerate(SECTION_KEYWORDS.values())
    for keyword in keywords.split()
}
# These keywords also match as substrings of longer words.
_KEYWORD_SUBSTRING_PATTERN = re.compile(
    "|".join(
        [
            "menu",
            "nav",
            *(keyword for keyword in _SECTION_INDEX_BY_KEYWORD if len(keyword) > 5),
        ]
    )
)
_TAG_BITS = {tag: 1 << i for i, tag in enumerate(BLOCK_TAGS)}
_HIDDEN = len(SECTION_KEYWORDS)
_CUES = len(SECTION_KEYWORDS) + 1
# The path vector encodes the tags and section hints (cues) of all ancestors, plus the innermost tag and hints.
_PATH_BITS = 2 * (len(BLOCK_TAGS) + _CUES)
_PATH_BYTES = math.ceil(_PATH_BITS / 8)
_MEASURES, _WORD_BUCKETS = 14, 64
NUM_FEATURES = _PATH_BITS + _MEASURES + _WORD_BUCKETS


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``own`` counts non-link characters in blocks with this ``holder``; ``total``, in its subtree."""

    tag: str
    parent: Element | None
    depth: int = 0
    tags: int = 0
    cues: int = 0
    nearest_cues: int = 0
    own: int = 0
    total: int = 0
    first_block: int = 0
    stop_block: int = 0

    @property
    def holder(self) -> Element:
        """The container that this element's text is attributed to, skipping single-block wrappers."""
        container = self
        while (
            container.parent
            and container.stop_block - container.first_block == 1
            and container.tag not in ("article", "main")
        ):
            container = container.parent
        return container


class Block(NamedTuple):
    """A leaf text block. ``shared_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    element: Element
    linked: float
    shared_depth: int


class Page:
    """An HTML page parsed into ``blocks`` and a ``title``. Tolerates malformed markup and treats null as empty."""

    def __init__(self, html: str | None):
        self.blocks: list[Block] = []
        self.title = ""
        self._root = self._current = Element("", None)
        self._open = Counter()
        self._unseen = None
        self._open_in_unseen = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._shared_depth = 0
        self._read(
            _OVERSIZED_CHAR_REF_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", html or ""
            ).removeprefix("\N{BYTE ORDER MARK}")
        )
        self._end_block()
        while self._current.parent:
            self._leave()
        for text, element, link_density, _ in self.blocks:
            element.holder.own += round(len(text) * (1 - link_density))
        self._densest = max(
            (block.element.holder for block in self.blocks),
            key=attrgetter("own"),
            default=self._root,
        )

    def measures(self) -> list[tuple[float, ...]]:
        """Return numeric features per block: size, position and the fraction of the page's non-link text around it."""
        rows = []
        total_chars = max(self._root.total, 1)
        title = " ".join(self.title.split())
        densest_range = range(
            self._densest.first_block, self._densest.stop_block or len(self.blocks)
        )
        shared_depths = [block.shared_depth for block in self.blocks] + [0]
        for i, (text, element, link_density, _) in enumerate(self.blocks):
            container = element.holder
            depth_deltas = (
                min(element.depth - depth, 4) / 4 for depth in shared_depths[i : i + 2]
            )
            text_fractions = (
                num_chars / total_chars
                for num_chars in (
                    container.own,
                    container.total,
                    (container.parent or container).total,
                )
            )
            position_features = (
                i / len(self.blocks),
                i < densest_range.start,
                i in densest_range,
                container is self._densest,
            )
            text_features = (
                math.log(len(text)) / 6,
                min(len(text) / total_chars, 1),
                link_density,
                text[-1] in ".!?",
                text in title,
            )
            rows.append(
                (*depth_deltas, *text_fractions, *position_features, *text_features)
            )
        return rows

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            attributes = markup["attributes"] or ""
            if markup["closing"]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                self.title = self.title or unescape(
                    html[markup.end() : position] if tag == "title" else ""
                )
            elif not self._unseen:
                self._begin(tag, attributes)
            elif not attributes.endswith("/"):
                self._open_in_unseen[tag] += 1
        self._add_text(html[position:])

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in IGNORED_TAGS and not attributes.endswith("/"):
            self._unseen, self._open_in_unseen = tag, Counter()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in BREAK_TAGS:
            self._parts.append(" ")
        elif tag in _TAG_BITS or _is_separate_block(tag, attributes):
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._leave()
            parent = self._current
            hint_mask = _compute_hint_mask(tag, attributes)
            path_masks = (
                parent.tags | _TAG_BITS.get(tag, 0),
                parent.cues | hint_mask,
                hint_mask or parent.nearest_cues,
            )
            self._current = Element(
                tag, parent, parent.depth + 1, *path_masks, first_block=len(self.blocks)
            )
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._unseen:
            self._end_in_unseen(tag)
        elif tag == "a":
            self._in_link = False
        elif tag in _TAG_BITS or self._open[tag]:
            self._end_block()
            self._in_link &= tag not in ("li", "nav", "td", "ul")
            while self._open[tag] and self._leave() != tag:
                continue

    def _end_in_unseen(self, tag: str) -> None:
        """Close an ignored element at its own end tag or, if that is missing, at an ancestor's end tag."""
        if self._open_in_unseen[tag]:
            self._open_in_unseen[tag] -= 1
        elif tag == self._unseen or self._open[tag]:
            self._unseen = None
            self._end(tag)

    def _add_text(self, escaped_text: str) -> None:
        if escaped_text and not self._unseen:
            self._parts.append(unescape(escaped_text))
            self._linked += len(self._parts[-1].strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._current
            link_chars = min(self._linked, len(text))
            self.blocks.append(
                Block(text, element, link_chars / len(text), self._shared_depth)
            )
            self._shared_depth = element.depth
            element.total += len(text) - link_chars
        self._parts, self._linked = [], 0

    def _leave(self) -> str:
        closed_element, self._current = self._current, self._current.parent
        closed_element.stop_block = len(self.blocks)
        self._current.total += closed_element.total
        self._open[closed_element.tag] -= 1
        self._shared_depth = min(self._shared_depth, self._current.depth)
        return closed_element.tag


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return one row of ``NUM_FEATURES`` values per block: tag path, numeric features and hashed word frequencies."""
    blocks = [block for page in pages for block in page.blocks]
    paths = np.frombuffer(
        b"".join(_encode_tag_path(block.element) for block in blocks), np.uint8
    ).reshape(-1, _PATH_BYTES)
    numeric_features = np.array(
        [row for page in pages for row in page.measures()]
    ).reshape(-1, _MEASURES)
    words = Words.of(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.large_string()))
    )
    flat_indices = words.owners * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.intp)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    feature_groups = (
        np.unpackbits(paths, axis=1, count=_PATH_BITS, bitorder="little"),
        numeric_features,
    )
    return np.hstack(
        [*feature_groups, bucket_counts / (words.counts[:, None] + 2)], dtype=np.float32
    )


def _encode_tag_path(element: Element) -> bytes:
    tag_mask = element.tags << len(BLOCK_TAGS) | _TAG_BITS.get(element.tag, 0)
    return (
        (tag_mask << _CUES | element.cues) << _CUES | element.nearest_cues
    ).to_bytes(_PATH_BYTES, "little")


def _is_separate_block(tag: str, attributes: str) -> bool:
    """Return whether this is a custom element with a section hint, an inline advert or hidden text."""
    if "-" in tag:
        return bool(_compute_hint_mask(tag, attributes))
    return tag in ("ins", "span") and bool(
        _compute_hint_mask(tag, attributes)
        & (1 << _SECTION_INDEX_BY_KEYWORD["advert"] | 1 << _HIDDEN)
    )


@lru_cache(maxsize=4096)
def _compute_hint_mask(tag: str, attributes: str) -> int:
    """Return a bitmask of the page sections matched by the attributes or custom tag, plus a bit for hidden elements."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hint_text = " ".join(
        [
            tag if "-" in tag else "",
            *(attrs.get(name, "") for name in ("class", "id", "role")),
        ]
    )
    tokens = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+", hint_text
    ) + _KEYWORD_SUBSTRING_PATTERN.findall(hint_text.lower())
    hint_indices = {
        _SECTION_INDEX_BY_KEYWORD[token]
        for token in map(str.lower, tokens)
        if token in _SECTION_INDEX_BY_KEYWORD
    }
    hidden_style = re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
    )
    if hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        hint_indices.add(_HIDDEN)
    return sum(1 << i for i in hint_indices)
