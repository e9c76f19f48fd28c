"""Extract the main text of web pages by scoring tag paths on text length and punctuation.

Article paragraphs share a few tag paths with long, punctuated text, whereas menus and notices
spread short texts over many paths (Wu et al., "Web News Extraction via Path Ratios", 2013). Each
path's length and punctuation ratios are smoothed over the path tree, so that headings and lists
inherit the scores of nearby paragraphs. The two ratios are then combined, and paths that score
close to the page's maximum are selected as content.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.llm.batches import map_text_batches
from motevault.llm.html_blocks import HEADINGS, Block, TagPath, parse_blocks

_PUNCTUATION = ".,;:!?。，、"

# Tags and common class/id/role names that identify article content and boilerplate.
_ARTICLE_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer "
    "contentinfo copyright sidebar aside complementary widget related recommended share social "
    "notice cookie cookies consent banner popup modal alert newsletter subscribe signup login "
    "ad ads adsbygoogle advert adverts advertisement promo sponsor sponsored "
    "comment comments reply replies".split()
)
_CONTAINER_TAGS = _ARTICLE_TAGS | {"div", "section", "td", "center", "details"}

# Fraction of a ratio that propagates across a container or article boundary. The article weight
# also applies to text outside an article, so only a much higher score overrides the markup.
_CONTAINER_EDGE_WEIGHT = 0.45
_ARTICLE_EDGE_WEIGHT = 0.1

Ratios = Mapping[TagPath, float]


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Apply `extract_page_text` to ``html`` and return ``page_id``, ``url`` and ``text``.

    Null, empty or text-free HTML yields an empty string. Malformed markup is parsed on a
    best-effort basis, with no limit on page length or depth. Pages are processed independently:
    each input row produces one output row, even with a null or duplicate id or URL. Empty input
    returns no rows. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> tuple:
        texts = [
            extract_page_text(html, threshold) for html in batch["text"].to_pylist()
        ]
        return batch["page_id"], batch["url"], texts

    html = F.coalesce("html", F.lit("")).alias("text")
    input_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    return map_text_batches(
        input_df, extract_batch, "page_id long, url string, text string"
    )


def extract_page_text(html: str, threshold: float = 0.3) -> str:
    """Return the text of blocks whose path scores at least ``threshold`` times the top score.

    Blocks are separated by blank lines. Character references are decoded, and whitespace within a
    block is collapsed to single spaces.
    """
    paths, blocks = parse_blocks(html)
    path_weights, edge_weights = _compute_structure_weights(paths, blocks)
    length, punctuation = (
        _smooth_ratios(ratios, paths, edge_weights)
        for ratios in _compute_path_ratios(blocks, path_weights)
    )
    scores = {path: sqrt(length[path] * punctuation[path]) for path in paths}
    min_score = threshold * max(scores.values())
    return "\n\n".join(
        block.text for block in blocks if scores[block.path] >= min_score > 0
    )


def _compute_path_ratios(
    blocks: Sequence[Block], path_weights: Ratios
) -> tuple[Ratios, Ratios]:
    """Compute each path's ratios for non-link text length and punctuation count.

    A ratio is the geometric mean of the path's total and per-block average, times its weight.
    """
    block_counts = Counter()
    text_lengths = Counter()
    punctuation_counts = Counter()
    for path, text, link_length in blocks:
        block_counts[path] += 1
        text_lengths[path] += len(text) - link_length
        # Add one per block so that a page without punctuation still has a top-scoring path.
        punctuation_counts[path] += 1 + sum(map(text.count, _PUNCTUATION))
    return tuple(
        {
            path: path_weights[path] * totals[path] / sqrt(block_counts[path])
            for path in block_counts
        }
        for totals in (text_lengths, punctuation_counts)
    )


def _smooth_ratios(
    ratios: Ratios, paths: Sequence[TagPath], edge_weights: Ratios
) -> Ratios:
    """Propagate ratios through the tree, decayed by edge weight, and keep each path's maximum."""
    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * edge_weights[path]
        )
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * edge_weights[path])
    return smoothed


def _compute_structure_weights(
    paths: Sequence[TagPath], blocks: Sequence[Block]
) -> tuple[Ratios, Ratios]:
    """Return the weight of each path's own ratios and the weight of the edge to its parent."""
    boilerplate, non_empty = _classify_paths(paths, blocks)
    articles = {path for path in non_empty - boilerplate if path.tag == "article"}
    content_paths = articles or {
        path for path in non_empty - boilerplate if path.tag == "main"
    }
    edge_weights = {}
    for path in paths[1:]:
        if path in boilerplate:
            edge_weights[path] = 0.0
        elif path.parent in content_paths:
            content_paths.add(path)
            edge_weights[path] = 1.0
        elif path in content_paths:
            edge_weights[path] = _ARTICLE_EDGE_WEIGHT
        else:
            edge_weights[path] = (
                _CONTAINER_EDGE_WEIGHT if path.tag in _CONTAINER_TAGS else 1.0
            )
    path_weights = dict.fromkeys(paths, _ARTICLE_EDGE_WEIGHT) | dict.fromkeys(
        content_paths, 1.0
    )
    return path_weights | dict.fromkeys(boilerplate, 0.0), edge_weights


def _classify_paths(
    paths: Sequence[TagPath], blocks: Sequence[Block]
) -> tuple[set[TagPath], set[TagPath]]:
    """Return the paths marked up as boilerplate and the paths whose subtree contains text."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.path] += len(block.text)
    with_h1_or_main = {path for path in paths if path.tag in ("h1", "main")}
    for path in reversed(paths[1:]):
        text_lengths[path.parent] += text_lengths[path]
        if path in with_h1_or_main:
            with_h1_or_main.add(path.parent)

    boilerplate, article_paths = set(), set()
    for path in paths[1:]:
        if path.tag in _ARTICLE_TAGS or path.parent in article_paths:
            article_paths.add(path)
        has_boilerplate_marker = path.tag in _BOILERPLATE_TAGS or (
            path.tag not in HEADINGS and path.names & _BOILERPLATE_NAMES
        )
        # Ignore boilerplate markers on an article's own title or a wrapper around most of the page.
        is_article_header = path in article_paths and "header" in {
            path.tag,
            *path.names,
        }
        is_exempt = path in with_h1_or_main and (
            is_article_header or 2 * text_lengths[path] > text_lengths[paths[0]]
        )
        is_menu = path.tag == "a" and path.parent.tag not in {"p", *HEADINGS}
        if (
            path.parent in boilerplate
            or is_menu
            or (has_boilerplate_marker and not is_exempt)
        ):
            boilerplate.add(path)
    return boilerplate, set(+text_lengths)
