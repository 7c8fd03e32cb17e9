"""Parse a web page into an outline of block elements, each with a normalised DOM path, and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary
    table tbody tfoot th thead tr ul""".split()
    )
)

# Maps a start tag to the open elements it implicitly closes, since HTML makes their end tags optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
_BLOCK_BOUNDARY_TAGS = BLOCK_TAGS | NON_TEXT_TAGS | {"a"}

# Keywords in class names, IDs and roles that identify boilerplate and article content.
BOILERPLATE_WORDS = frozenset(
    """ad adbox ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion feedback foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination paywall popup
    promo rail recommended related replies reply respond responses share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget""".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Modifier classes such as "has-sidebar" or "category-social" describe an element but do not identify its role.
_MODIFIER_CLASS = re.compile(
    r"(?:^|[-_])(?:has|is|js|no|with|without|and|tag|category|author|status)[-_]"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The number in "post-12" or "item4711" is a page-specific ID, whereas the one in "col-8" is a grid width.
_GENERATED_ID = re.compile(r"(?<=[-_])[a-f]*\d[\da-f]*$|\d{3,}")
_GRID_CLASSES = ("col-", "grid", "span-", "small-", "medium-", "large-", "w-")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``path`` is a hash of the ``step`` of every element from the root to this one."""

    tag: str
    parent: Element | None
    step: str
    path: int
    classes: str = ""
    is_furniture: bool = False
    is_named_article: bool = False

    @property
    def family(self) -> object:
        """The key that groups siblings with the same tag and classes, since an article may be split across them."""
        return (self.parent, self.tag, self.classes) if self.classes else self


class TextBlock(NamedTuple):
    """The text between two block tags, with the number of its characters that are link text."""

    element: Element
    text: str
    n_link_chars: int

    @property
    def n_prose_chars(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.n_link_chars


class Outline(HTMLParser):
    """Parses a page into ``elements`` and ``blocks``, both in document order. Tolerates malformed markup."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._current = Element("body", None, "body", 0)
        self.elements, self.blocks = [self._current], []
        self._open: list[tuple[str, bool]] = []
        self._n_open = Counter()
        self._n_hiding = 0
        self._parts = []
        self._n_link_chars = 0
        # Outside SVG, a marked section ("<![") is a comment, but some HTMLParser versions reject it.
        self.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.handle_endtag(self._current.tag)
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attr_map = {name: value or "" for name, value in attrs}
        names = attr_map.get("class", ""), " ".join(
            attr_map.get(name, "") for name in ("id", "role", "itemprop")
        )
        step, is_boilerplate, is_named_article = _classify_element(tag, *names)
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attr_map
            or attr_map.get("aria-hidden") == "true"
        )
        is_hidden = (
            is_hidden
            or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
            or is_boilerplate
            and tag not in BLOCK_TAGS
        )
        self._open.append((tag, is_hidden))
        self._n_open[tag] += 1
        self._n_hiding += is_hidden
        if tag in BLOCK_TAGS:
            path = xxh3_64_intdigest(step.encode(), self._current.path) >> 1
            self._current = Element(
                tag,
                self._current,
                step,
                path,
                names[0],
                is_boilerplate,
                is_named_article,
            )
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            tag = self._current.tag
        n_open = self._n_open[tag]
        # An inline end tag must not close a block element.
        while (
            n_open
            and self._n_open[tag] == n_open
            and (tag in _BLOCK_BOUNDARY_TAGS or self._open[-1][0] not in BLOCK_TAGS)
        ):
            closed_tag, was_hidden = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._n_hiding -= was_hidden
            if closed_tag in BLOCK_TAGS:
                self._end_block()
                self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._n_hiding:
            self._parts.append(data)
            if self._n_open["a"]:
                self._n_link_chars += len(" ".join(data.split()))

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(TextBlock(self._current, text, self._n_link_chars))
            self._parts, self._n_link_chars = [], 0


@lru_cache(maxsize=10_000)
def _classify_element(
    tag: str, classes: str, other_names: str
) -> tuple[str, bool, bool]:
    """Return an element's path step and whether its tag or names mark it as boilerplate or as an article.

    The step is the tag plus its sorted classes, with page-specific IDs masked and modifier classes removed.
    """
    base_classes = [
        name for name in classes.split() if not _MODIFIER_CLASS.search(name)
    ]
    normalized = {
        name if name.startswith(_GRID_CLASSES) else _GENERATED_ID.sub("#", name)
        for name in map(str.lower, base_classes)
    }
    step = ".".join([tag, *sorted(normalized)])
    # Ignore heading IDs, which usually derive from the heading text, and "comment" spans from syntax highlighting.
    names = " ".join(
        base_classes if tag in HEADING_TAGS else [*base_classes, other_names]
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)} - (
        {"comment"} if tag == "span" else set()
    )
    is_exempt = (
        tag in ("main", "h1", "a")
        or tag == "article"
        and not ARTICLE_WORDS.isdisjoint(base_classes)
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or not (
        is_exempt or BOILERPLATE_WORDS.isdisjoint(words)
    )
    return (
        step,
        is_boilerplate,
        tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(words),
    )
