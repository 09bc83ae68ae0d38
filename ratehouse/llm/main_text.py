"""Main content extraction from web pages, using per-host consensus on the article's DOM path.

Scoring a single page is unreliable, since its article may be shorter than the teasers beside it. However, a host's
pages share a few templates. Each page therefore scores its containers and votes for the DOM path of the best one,
built from tags and classes without positions or numbers. Votes are aggregated per host, and a second pass extracts
each page's text using its host's consensus paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, length, sort_array, struct

from ratehouse.llm.corpus import map_text_batches
from ratehouse.llm.page_outline import TextBlock, Element, PageOutline
from ratehouse.llm.urls import url_host
from ratehouse.operators.lookups import lookup_join, salted_join
from ratehouse.sources.scratch import materialize

# Minimum vote count and share of the host's votes for a consensus path. The share limits each host to ten paths.
MIN_VOTES = 2
MIN_SHARE = 0.1

# Fraction of a container's score propagated to its parent, which favours the innermost container around the text.
_SCORE_DECAY = 0.6
# Score multipliers for containers with a content-like name, and for those that are articles or directly hold the h1.
_CONTENT_BONUS = 2.0
_ARTICLE_BONUS = 3.5
# Outside paragraphs and headings, a block with a higher fraction of link characters is treated as navigation.
_MAX_LINK_DENSITY = 0.7
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Path suffix for a container that holds the headline, to distinguish it from siblings with the same tag and class.
_HAS_H1_SELECTOR = ":has(h1)"


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return (page_id, url, text, path, by_consensus) for each input row of (page_id, url, html).

    Text is extracted from the host's highest-voted consensus path present in the page, falling back to the page's
    highest-scoring container. If several containers match a path, the highest-scoring one (the first on ties) is used
    along with its matching siblings. Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are
    removed; the article's headline is kept. Character references are decoded and whitespace is collapsed.

    Null, empty and boilerplate-only pages produce empty text. Pages without a host neither vote nor use consensus
    paths. Rows vote and get a result regardless of their id. Pages are shuffled only if the consensus paths are too
    large to broadcast.
    """
    consensus_df = materialize(find_consensus_paths(pages, min_votes, min_share))
    joined_df = lookup_join(
        _with_hosts(pages), consensus_df, ["host"], struct("page_id", "url")
    )

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts, paths, by_consensus = zip(
            *map(_extract_page, batch["text"].to_pylist(), batch["paths"].to_pylist())
        )
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": pa.array(texts, pa.string()),
            "path": pa.array(paths, pa.string()),
            "by_consensus": pa.array(by_consensus),
        }

    return map_text_batches(
        joined_df,
        extract_batch,
        "page_id long, url string, text string, path string, by_consensus boolean",
    )


def find_consensus_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return (host, paths) for each host with a consensus path. Paths are sorted by votes, then length, descending."""

    def compute_votes(batch: pa.RecordBatch) -> dict:
        return {
            "host": batch["host"],
            "path": pa.array(
                map(_find_candidate_path, batch["text"].to_pylist()), pa.string()
            ),
        }

    host_pages_df = _with_hosts(pages).filter("host <> ''").select("host", "text")
    page_votes_df = map_text_batches(
        host_pages_df, compute_votes, "host string, path string"
    ).dropna()
    vote_counts_df = materialize(
        page_votes_df.groupBy("host", "path").agg(count("*").alias("votes"))
    )
    host_totals_df = vote_counts_df.groupBy("host").agg(F.sum("votes").alias("total"))
    candidates_df = salted_join(
        vote_counts_df.filter(col("votes") >= min_votes),
        host_totals_df,
        ["host"],
        "path",
    )
    sort_key = struct(-col("votes"), -length("path"), "path")
    consensus_df = candidates_df.filter(col("votes") / col("total") >= min_share)
    return consensus_df.groupBy("host").agg(
        sort_array(collect_list(sort_key))["path"].alias("paths")
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = url_host("url").alias("host")
    return pages.select(
        col("page_id").cast("long"), "url", host, col("html").alias("text")
    )


def _find_candidate_path(html: str) -> str | None:
    scores = _score_containers(PageOutline(html))
    return _build_dom_path(_select_best_container(scores, scores)) if scores else None


def _extract_page(
    html: str, consensus_paths: Sequence[str] | None
) -> tuple[str, str | None, bool]:
    page = PageOutline(html)
    scores = _score_containers(page)
    for path in consensus_paths or ():
        if containers := _find_containers_by_path(page, path):
            return (
                _extract_container_text(
                    page, _select_best_container(containers, scores)
                ),
                path,
                True,
            )
    if not scores:
        return "", None, False
    best_container = _select_best_container(scores, scores)
    return (
        _extract_container_text(page, best_container),
        _build_dom_path(best_container),
        False,
    )


def _score_containers(page: PageOutline) -> dict[Element, float]:
    """Return container scores in document order, omitting containers with only boilerplate and links."""
    child_scores = defaultdict(float)
    headline_ancestors = set()
    scores = {}
    for element in reversed(page.elements):
        if element.is_furniture:
            continue
        score = child_scores[element] + element.own_chars
        child_scores[element.parent] += score * (
            _SCORE_DECAY if element.is_container else 1
        )
        if not element.is_container:
            if element.tag == "h1" or element in headline_ancestors:
                headline_ancestors.add(element.parent)
        elif score:
            is_article = element.tag == "article" or (
                element in headline_ancestors and element.parent is not None
            )
            scores[element] = score * (
                _ARTICLE_BONUS
                if is_article
                else _CONTENT_BONUS if element.is_content else 1
            )
    return dict(reversed(scores.items()))


def _select_best_container(
    containers: Iterable[Element], scores: Mapping[Element, float]
) -> Element:
    return max(containers, key=lambda container: scores.get(container, 0))


def _build_dom_path(container: Element) -> str:
    steps, element = [], container
    while element:
        steps.append(element.step)
        element = element.parent
    return "/".join(reversed(steps)) + (
        _HAS_H1_SELECTOR if "h1" in container.landmarks else ""
    )


def _find_containers_by_path(page: PageOutline, path: str) -> list[Element]:
    steps = path.removesuffix(_HAS_H1_SELECTOR).split("/")
    match_depths = {None: 0}
    for element in page.elements:
        depth = match_depths.get(element.parent, len(steps))
        if (
            depth < len(steps)
            and element.step == steps[depth]
            and not element.is_furniture
        ):
            match_depths[element] = depth + 1
    full_matches = (
        element for element, depth in match_depths.items() if depth == len(steps)
    )
    return [
        element
        for element in full_matches
        if ("h1" in element.landmarks) == path.endswith(_HAS_H1_SELECTOR)
    ]


def _extract_container_text(page: PageOutline, container: Element) -> str:
    sections = (
        element
        for element in page.elements
        if element is container or _is_matching_sibling(element, container)
    )
    blocks = (
        block
        for section in sections
        for block in page.blocks[section.first : section.end]
    )
    return " ".join(
        block.text
        for block in blocks
        if not block.element.is_furniture and not _is_navigation(block)
    )


def _is_matching_sibling(element: Element, container: Element) -> bool:
    """Check for the same parent, tag and classes. Classless divs and cells are generic layout, so they never match."""
    is_match = (element.parent, element.tag, element.classes) == (
        container.parent,
        container.tag,
        container.classes,
    )
    return is_match and (container.tag == "section" or bool(container.classes))


def _is_navigation(block: TextBlock) -> bool:
    return (
        block.link_chars > _MAX_LINK_DENSITY * len(block.text)
        and block.element.tag not in _PROSE_TAGS
    )
