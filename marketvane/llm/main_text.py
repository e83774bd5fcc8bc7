"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root. That path has more text and punctuation,
both in total and per block, than the paths of menus and notices. These four features are combined
into one score per path. Smoothing propagates a high-scoring path's score to nearby blocks and to
the headings, lists, tables and quotations in the same prose container. Paths that reach a given
fraction of the best score make up the article. If the page has a title, extraction is limited to
the element that contains both the title and the best path.

See Wu et al., "Web news extraction via path ratios" (2013).
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.llm.batches import map_texts
from marketvane.llm.html_blocks import Block, Element, parse_blocks
from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؛؟।]")
_MAX_LINK_DENSITY = 0.5
_OUTSIDE_ARTICLE_PRIOR = 0.25
_SMOOTHING_LEVELS = 12
_GAUSSIAN_KERNEL = {
    offset: math.exp(-(offset**2) / 8) for offset in (-3, -2, -1, 1, 2, 3)
}


def extract_main_text(
    pages_df: DataFrame, html: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add the article ``text`` from each full page and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. ``threshold`` is the minimum path score, as a fraction of the best path's score.
    A null page or a page without an article yields an empty string. Rows are processed
    independently without a shuffle, and duplicates are preserved.
    """

    def extract_batch(sources: list[str]) -> list[str]:
        return [extract_page_text(source, threshold) for source in sources]

    extracted_df = pages_df.withColumn(
        "text", map_texts(html, lambda: extract_batch, "string")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single page."""
    blocks = parse_blocks(html)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    title_index = next(
        (index for index, block in enumerate(blocks[:-1]) if block.element.tag == "h1"),
        None,
    )
    title_container = (
        None
        if title_index is None
        else _find_container(blocks[title_index : title_index + 2])
    )
    path_scores = {
        path: _compute_path_score(group) * _compute_path_prior(group, title_container)
        for path, group in blocks_by_path.items()
    }
    min_score = threshold * max(path_scores.values(), default=0)
    if title_index is not None:
        article_container = _find_container(
            [
                blocks[title_index],
                blocks[title_index + 1],
                *blocks_by_path[max(path_scores, key=path_scores.get)],
            ]
        )
        blocks = [block for block in blocks if article_container.holds(block.element)]
    propagated_scores = _propagate_scores(blocks, path_scores)
    selected_paths = {
        block.element.path
        for index, block in enumerate(blocks)
        if path_scores[block.element.path]
        and (
            propagated_scores[index] >= min_score
            or _smooth_block_score(blocks, index, path_scores) >= min_score
        )
    }
    return "\n".join(
        block.text for block in blocks if block.element.path in selected_paths
    )


def _compute_path_score(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's total and per-block text and punctuation counts.

    Link lists score 0. Totals are down-weighted when spread over many parents, as is typical of
    teasers and posts.
    """
    text_length = sum(len(b.text) for b in blocks)
    link_length = sum(b.linked for b in blocks)
    if blocks[0].element.tag != "h1" and link_length > _MAX_LINK_DENSITY * text_length:
        return 0.0
    punctuation_count = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    divisors = (len({block.element.parent for block in blocks}) ** 0.5, len(blocks))
    return (
        math.prod(
            text_length / divisor * (1 + punctuation_count / divisor)
            for divisor in divisors
        )
        ** 0.25
    )


def _find_container(blocks: list[Block]) -> Element:
    """Return the blocks' lowest common ancestor, or its enclosing ``article`` if it has one."""
    ancestor = blocks[0].element
    for block in blocks:
        while not ancestor.holds(block.element):
            ancestor = ancestor.parent
    return _get_article_or_self(ancestor)


def _compute_path_prior(blocks: list[Block], title_container: Element | None) -> float:
    """Return a prior that penalizes paths outside an article element or the title's container."""
    is_in_article = blocks[0].element.article is not None
    is_near_title = title_container is not None and any(
        title_container.holds(block.element) for block in blocks
    )
    return _OUTSIDE_ARTICLE_PRIOR ** (2 - is_in_article - is_near_title)


def _smooth_block_score(
    blocks: list[Block], index: int, path_scores: dict[int, float]
) -> float:
    """Return a block's score plus Gaussian-weighted scores of related neighbours on other paths."""
    element = blocks[index].element
    score = path_scores[element.path]
    for offset, weight in _GAUSSIAN_KERNEL.items():
        if 0 <= index + offset < len(blocks):
            neighbour = blocks[index + offset].element
            container = _get_article_or_self(neighbour.parent or neighbour)
            is_related = container.holds(element) or (
                element.tag == "h1" and offset > 0
            )
            if is_related and neighbour.path != element.path:
                score += weight * path_scores[neighbour.path]
    return score


def _propagate_scores(
    blocks: list[Block], path_scores: dict[int, float]
) -> list[float]:
    """Return the highest path score in each block's enclosing prose containers."""
    max_scores: dict[Element, float] = defaultdict(float)
    for _, _, element in blocks:
        container = _get_article_or_self(next(element.hosts(), element))
        max_scores[container] = max(max_scores[container], path_scores[element.path])
    return [
        max(
            (
                max_scores[container]
                for container in islice(block.element.hosts(), _SMOOTHING_LEVELS)
            ),
            default=0,
        )
        for block in blocks
    ]


def _get_article_or_self(element: Element) -> Element:
    return (
        element.article
        if element.article and element.article.tag == "article"
        else element
    )
