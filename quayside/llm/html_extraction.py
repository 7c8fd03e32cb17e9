"""Extract article text from web pages using per-host consensus on the DOM path of the content.

Each page scores its containers and votes for the path of the highest-scoring one. Votes are aggregated per
host, and a second pass extracts each page using its host's top-ranked paths. This finds a short article even
when an unlabelled comment thread or sidebar on the page has more text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.html_outline import CONTAINER_TAGS, HEADING_TAGS, Element, Outline
from quayside.llm.tasks import flat_map_rows, with_row_results
from quayside.llm.words import sanitize_text
from quayside.operators.joins import lookup

# Weight of a container's score in its parent's score, and the multiplier for article-like names such as "post".
ANCESTOR_SCORE_WEIGHT = 0.5
NAME_BONUS = 1.5

_MAX_DISPLAY_PATH_DEPTH = 12

_VOTES_SCHEMA = pa.schema(
    {"host": pa.string(), "path_id": pa.int64(), "path": pa.string()}
)
_ARTICLES_SCHEMA = pa.schema(
    {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
)


def rank_host_paths(
    pages: DataFrame, *, max_paths: int = 4, min_votes: int = 2
) -> DataFrame:
    """Return the top-ranked content paths per ``host``, with ``path_id``, ``path``, ``n_votes`` and ``rank``.

    A host may use several templates, so up to ``max_paths`` paths with at least ``min_votes`` votes are kept.
    Ties are broken by path name. Pages with no host or no text do not vote.
    """
    votes = flat_map_rows(
        pages.select(sanitize_text("html"), _url_host()).filter("host <> ''"),
        _VOTES_SCHEMA,
        _vote_for_path,
    )
    vote_counts = (
        votes.groupBy(*_VOTES_SCHEMA.names)
        .agg(F.count("*").alias("n_votes"))
        .filter(F.col("n_votes") >= min_votes)
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("n_votes"), "path", "path_id")
    )
    return vote_counts.withColumn("rank", rank).filter(F.col("rank") <= max_paths)


def extract_articles(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text``, content ``path`` and ``by_consensus`` flag.

    Each page uses the highest-ranked host path that contains text, falling back to its own best container.
    ``paths`` can be precomputed by :func:`rank_host_paths` on an earlier crawl. Menus, headers, footers,
    sidebars, notices, ads, forms, scripts and comments are removed. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are separated by a blank line.

    Null, empty or boilerplate-only ``html`` yields empty text, and pages are never truncated by length or
    depth. A page with a null or unparseable ``url`` is scored without host consensus. Each input row produces
    one output row and counts as one vote, regardless of duplicates or its ID. Empty input gives empty output,
    and no other columns are read.
    """
    paths = rank_host_paths(pages) if paths is None else paths
    ranked_path_ids = F.sort_array(F.collect_list(F.struct("rank", "path_id")))[
        "path_id"
    ]
    paths_by_host = paths.groupBy("host").agg(ranked_path_ids.alias("winners"))
    joined = lookup(
        pages.select("page_id", "url", "html", _url_host()), paths_by_host, ["host"]
    )
    articles = with_row_results(
        joined,
        [sanitize_text("html"), F.col("winners")],
        _ARTICLES_SCHEMA,
        _extract_article,
    )
    return articles.select("page_id", "url", *_ARTICLES_SCHEMA.names)


def _url_host() -> Column:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
    return F.regexp_extract(F.lower(sanitize_text("url")), host_pattern, 1).alias(
        "host"
    )


def _vote_for_path(html: str, host: str) -> Iterator[tuple]:
    if best := ScoredPage(html).best_container():
        yield host, best.path, _format_element_path(best)


def _extract_article(html: str, winners: Sequence[int] | None) -> tuple:
    page = ScoredPage(html)
    consensus = next(filter(None, map(page.best_container, winners or ())), None)
    container = consensus or page.best_container()
    return (
        (
            page.text_of(container),
            _format_element_path(container),
            consensus is not None,
        )
        if container
        else ("", None, False)
    )


def _format_element_path(element: Element | None) -> str:
    steps = []
    while element and len(steps) < _MAX_DISPLAY_PATH_DEPTH:
        steps.append(element.step)
        element = element.parent
    return " > ".join(reversed(steps))


class ScoredPage:
    """A parsed page whose containers are scored by text length, excluding boilerplate and link text."""

    def __init__(self, html: str):
        outline = Outline(html)
        self._elements = outline.elements
        self._blocks = outline.blocks
        self._titled = self._totals(
            (element, 1) for element in self._elements if element.tag in ("h1", "main")
        )
        self._left_out = self._find_furniture()
        n_blocks = self._totals((block.element, 1) for block in self._blocks)

        def get_propagation_weight(element: Element) -> float:
            is_wrapper = n_blocks[element] in (1, n_blocks[element.parent])
            return (
                ANCESTOR_SCORE_WEIGHT
                if element.tag in CONTAINER_TAGS and not is_wrapper
                else 1
            )

        content_blocks = (
            block for block in self._blocks if block.element not in self._left_out
        )
        self._scores = self._totals(
            ((block.element, block.n_prose_chars) for block in content_blocks),
            get_propagation_weight,
        )

    def best_container(self, path: int | None = None) -> Element | None:
        """Return the highest-scoring container, restricted to ``path`` if given. Ties go to the innermost one."""
        group_scores, representatives = Counter(), {}
        for element in reversed(self._elements):
            if (element.tag in CONTAINER_TAGS or not element.parent) and path in (
                None,
                element.path,
            ):
                group_scores[element.family] += self._scores[element] * (
                    NAME_BONUS if element.is_named_article else 1
                )
                representatives[element.family] = element
        best = next(
            (
                representatives[group_key]
                for group_key, score in group_scores.most_common(1)
                if score > 0
            ),
            None,
        )
        return self._with_title(best) if best and path is None else best

    def text_of(self, container: Element) -> str:
        """Return the article text of a container and the other elements in its sibling group."""
        return "\n\n".join(self._blocks_of(container))

    def _totals(
        self,
        values: Iterable[tuple[Element, int]],
        weight_fn: Callable[[Element], float] = lambda element: 1,
    ) -> Counter:
        """Sum values over each element's subtree, scaling each child's contribution to its parent by ``weight_fn``."""
        totals = Counter()
        for element, value in values:
            totals[element] += value
        for element in reversed(self._elements[1:]):
            if element in totals:
                totals[element.parent] += weight_fn(element) * totals[element]
        return totals

    def _blocks_of(self, container: Element) -> list[str]:
        group_key, included = container.family, set()
        for element in self._elements:
            if element.parent in included or element.family == group_key:
                included.add(element)
        included -= self._left_out
        return [block.text for block in self._blocks if block.element in included]

    def _with_title(self, body: Element) -> Element:
        """Expand an article body to the ancestor containing its title, if that is an article or adds only one block."""
        ancestor = body
        while ancestor.parent and ancestor not in self._titled:
            ancestor = ancestor.parent
        if ancestor is body or ancestor.tag not in CONTAINER_TAGS:
            return body
        adds_only_title = (
            len(self._blocks_of(ancestor)) == len(self._blocks_of(body)) + 1
        )
        return ancestor if adds_only_title or ancestor.tag == "article" else body

    def _find_furniture(self) -> set[Element]:
        """Return the boilerplate elements and their descendants.

        A form or "sidebar-layout" wrapper that contains the title and most of the page's text is not boilerplate.
        Link lists are boilerplate, and headings in an article's own header are kept.
        """
        prose_chars = self._totals(
            (block.element, block.n_prose_chars) for block in self._blocks
        )
        link_chars = self._totals(
            (block.element, block.n_link_chars)
            for block in self._blocks
            if block.n_link_chars
        )
        body = self._elements[0]
        excluded = set()
        in_article = set()
        article_headers = set()
        for element in self._elements[1:]:
            parent = element.parent
            is_header = "header" in element.step
            if (
                element.is_named_article
                and not element.is_furniture
                or parent in in_article
            ):
                in_article.add(element)
            if (
                parent in article_headers
                or is_header
                and parent in in_article
                and parent not in excluded
            ):
                article_headers.add(element)
            may_wrap = (
                element.tag in CONTAINER_TAGS
                and not is_header
                and element in self._titled
            )
            wraps_page = may_wrap and 2 * prose_chars[element] > prose_chars[body]
            is_menu = (
                element.tag in ("div", "ul", "td")
                and link_chars[element] > 3 * prose_chars[element]
            )
            is_boilerplate = (
                element.is_furniture
                and not wraps_page
                or is_menu
                and element not in self._titled
            )
            if (
                is_boilerplate
                or parent in excluded
                and not (element.tag in HEADING_TAGS and element in article_headers)
            ):
                excluded.add(element)
        return excluded
