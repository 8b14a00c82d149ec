"""Extract the main text of web pages by labelling each page's blocks with a minimum cut.

A logistic classifier gives every block log odds of being content, based on its features and markup cue. These become
the capacities of the edges from the block to the content or boilerplate terminal. Adjacent blocks and sibling blocks
are connected by smoothness edges, which cost more to cut the closer the blocks are in the DOM tree. Maximum flow then
finds the minimum-cost labelling, which keeps a short line between paragraphs and drops a long sentence surrounded by
menus.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.llm.frames import utf8_bytes
from wallwalk.llm.html_blocks import (
    BOILERPLATE,
    BOILERPLATE_TAGS,
    CONTENT,
    Block,
    BlockParser,
    Element,
)
from wallwalk.llm.min_cut import min_cut_source_side

SAMPLE_PAGES = 2000

# Default log-odds weight of each block feature, also used to initialize training.
PRIOR_WEIGHTS = {
    "bias": -2.0,
    "length": 0.4,
    "link_share": -6.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 1.0,
    "in_body": 3.5,
}

_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 25
_MAX_FEATURE_LOG_ODDS = 5.0
# Boilerplate cues (menus, ads) are nearly always right, whereas content wrappers often contain boilerplate too.
_CUE_LOG_ODDS = {CONTENT: 1.5, 0: 0.0, BOILERPLATE: -12.0}
_SIBLING_COST = 1.5
_COUSIN_COST = 0.75
_STRANGER_COST = 0.1
_QUANTIZATION_SCALE = 100
_BODY_DEPTH = 3
# The weight of a title, and the minimum adjacent text needed to count as an article, both in characters.
_TITLE_CHARS, _SHORT_ARTICLE_CHARS = 300, 200
_MAX_AD_CHARS = 300
_ROOT_TAGS = ("", "html", "body")


def fit_block_weights(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> list[float]:
    """Fit the block feature weights, using the pages' markup cues as weak labels.

    Samples at most ``sample_pages`` pages by a hash of ``page_id``. Features are coarsely quantized, so only the
    counts of a few thousand distinct feature vectors are collected to the driver. Falls back to ``PRIOR_WEIGHTS``
    if there are no labelled blocks.
    """

    def count_labelled_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parser, feature_counts = BlockParser(), Counter()
        for html in (
            html for batch in batches for html in _decode_pages(batch["html"])
        ):
            _, features, cues = _extract_block_features(parser, html)
            feature_counts.update(
                (vector, cue == CONTENT) for vector, cue in zip(features, cues) if cue
            )
        rows = [
            {"shape": vector, "is_content": label, "n": n}
            for (vector, label), n in feature_counts.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    page_hash = F.xxhash64("page_id")
    max_hash = (
        pages.select(page_hash.alias("draw"))
        .orderBy("draw")
        .limit(sample_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = (
        pages.filter(page_hash <= F.lit(max_hash))
        .groupBy("page_id")
        .agg(F.max(utf8_bytes("html")).alias("html"))
    )
    counts = sample.mapInArrow(
        count_labelled_features, "shape array<double>, is_content boolean, n long"
    )
    return _fit_logistic_regression(
        sorted(counts.groupBy("shape", "is_content").sum("n").collect())
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Add or replace the ``text`` column with the newline-joined content blocks of the full ``html``.

    Null pages, empty pages and pages without content produce an empty string. Rows are processed independently,
    including duplicates, and empty input produces an empty result. A block is dropped if both labels cost the same.
    """

    @F.arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        parser = BlockParser()
        feature_weights = np.array(weights)
        return pa.array(
            [
                extract_page_text(parser, html, feature_weights)
                for html in _decode_pages(pages)
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(utf8_bytes("html")))


def extract_page_text(parser: BlockParser, html: str, weights: np.ndarray) -> str:
    blocks, features, cues = _extract_block_features(parser, html)
    if not blocks:
        return ""
    logits = (
        (np.array(features) @ weights)
        .clip(-_MAX_FEATURE_LOG_ODDS, _MAX_FEATURE_LOG_ODDS)
        .tolist()
    )
    scores = [
        round(_QUANTIZATION_SCALE * (logit + _CUE_LOG_ODDS[cue]))
        for logit, cue in zip(logits, cues)
    ]
    edges = [
        (i, j, round(_QUANTIZATION_SCALE * cost))
        for i, j, cost in _smoothness_edges(blocks, cues)
    ]
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, min_cut_source_side(scores, edges))
        if is_content
    )


def _decode_pages(pages: pa.Array) -> Iterator[str]:
    return (page.as_py().decode("utf-8-sig", "replace") for page in pages)


def _extract_block_features(
    parser: BlockParser, html: str
) -> tuple[list[Block], list[tuple[float, ...]], list[int]]:
    """Return a page's blocks, their feature vectors in ``PRIOR_WEIGHTS`` order, and their inherited cues."""
    blocks, elements = parser.read(html)
    cues = _propagate_cues(blocks, elements)
    body = _find_article_elements(
        [block for block in blocks if cues[block.element] != BOILERPLATE],
        elements,
        cues,
    )
    # If the article body has its own content cue, ignore content cues outside it, such as those from an outer wrapper.
    if any(element.cue == CONTENT and element.parent not in body for element in body):
        cues = {
            element: cue if element in body else min(cue, 0)
            for element, cue in cues.items()
        }
    # Titles often link to their own page, so exempt them from the link density penalty.
    titles = {element for element in body if element.tag == "h1"}
    features = [
        (
            1.0,
            min(max(len(block.text).bit_length() - 6, -3), 2),
            (
                0.0
                if block.element in titles
                else round(5 * block.link_chars / len(block.text)) / 5
            ),
            float(block.text[-1] in '.!?"”»。'),
            float(block.element.tag in ("p", "blockquote", "pre")),
            float(block.is_heading),
            float(block.element in body),
        )
        for block in blocks
    ]
    return blocks, features, [cues[block.element] for block in blocks]


def _propagate_cues(
    blocks: list[Block], elements: list[Element], main_article: Element | None = None
) -> dict[Element, int]:
    """Propagate cues down the DOM tree and return the effective cue of each element.

    A boilerplate cue applies to all descendants, unless its element wraps the article or is the article's header.
    The ``main`` element is always content, even inside boilerplate such as an unclosed menu. So is ``main_article``:
    the longest ``article`` with a title, used as a fallback when the page would otherwise have little text.
    """
    non_link_chars = dict.fromkeys(elements, 0)
    title_ancestors = set()
    for block in blocks:
        non_link_chars[block.element] += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        non_link_chars[element.parent] += non_link_chars[element]
        if element.tag in ("h1", "main") or element in title_ancestors:
            title_ancestors.add(element.parent)
    boilerplate_sections = _find_boilerplate_sections(blocks, elements, non_link_chars)
    title_containers = _find_title_containers(blocks)

    cues, article_elements = {elements[0]: 0}, set()
    for element in elements[1:]:
        cue = element.cue
        parent_cue = cues[element.parent]
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
        has_most_text = (
            element.tag not in BOILERPLATE_TAGS
            and 2 * non_link_chars[element] > non_link_chars[elements[0]]
        )
        is_article_header = element in article_elements and (
            element.tag == "header"
            or element.tag == "div"
            and element in title_ancestors
        )
        if element.tag == "main" or element is main_article:
            cue = parent_cue = CONTENT
        elif cue == BOILERPLATE and (
            has_most_text
            and element in title_ancestors
            or is_article_header
            or element in title_containers
        ):
            cue = 0
        elif (
            not cue
            and element in boilerplate_sections
            and element not in title_ancestors
        ):
            cue = BOILERPLATE
        cues[element] = parent_cue if parent_cue == BOILERPLATE else cue or parent_cue

    excluded_articles = [
        e
        for e in elements
        if e.tag == "article" and e in title_ancestors and cues[e] == BOILERPLATE
    ]
    if excluded_articles and not main_article:
        longest = max(excluded_articles, key=non_link_chars.get)
        if non_link_chars[longest] > 2 * _count_non_link_chars(
            [block for block in blocks if cues[block.element] != BOILERPLATE]
        ):
            return _propagate_cues(blocks, elements, longest)
    return cues


def _find_boilerplate_sections(
    blocks: list[Block], elements: list[Element], non_link_chars: dict[Element, int]
) -> set[Element]:
    """Return elements that start with a heading such as "Comments", and short ones that start with such a line."""
    first_blocks: dict[Element, Block] = {}
    for block in blocks:
        element = block.element
        while element is not None and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    marker_blocks = {
        block
        for block in blocks
        if block.announces_boilerplate and block.element.tag != "h1"
    }
    return {
        element
        for element, first_block in first_blocks.items()
        if first_block in marker_blocks
        and non_link_chars[element] < non_link_chars[elements[0]]
        and (
            element is first_block.element.parent
            if first_block.is_heading
            else non_link_chars[element] <= _MAX_AD_CHARS
        )
    }


def _find_title_containers(blocks: list[Block]) -> set[Element]:
    """Return elements that end with a title and directly precede a sibling paragraph, excluding top-level ones."""
    return {
        title.parent
        for title, next_element in itertools.pairwise(block.element for block in blocks)
        if (title.tag, next_element.tag) == ("h1", "p")
        and title.parent.parent is next_element.parent
        and next_element.parent.tag not in _ROOT_TAGS
    }


def _find_densest_element(
    blocks: list[Block], elements: list[Element], cues: dict[Element, int]
) -> Element | None:
    """Return the element with the most non-link text, halving the weight of text at each level of nesting.

    An element that directly contains a title and its text takes priority over scattered text such as comments.
    """
    child_counts = Counter(block.element for block in blocks) + Counter(
        element.parent for element in elements
    )
    direct_chars, title_containers = Counter(), set()
    for text, link_chars, element in blocks:
        is_wrapper = (
            child_counts[element] > 1
            or element.parent is None
            or element.tag == "article"
        )
        container = element if is_wrapper else element.parent
        if element.tag == "h1" and not link_chars:
            title_containers.add(container)
            direct_chars[container] += _TITLE_CHARS
        else:
            direct_chars[container] += (len(text) - link_chars) * (
                3 if cues[element] == CONTENT else 1
            )
    largest = max(direct_chars, key=direct_chars.get, default=None)
    if (
        largest in title_containers
        and direct_chars[largest] >= _TITLE_CHARS + _SHORT_ARTICLE_CHARS
    ):
        return largest
    scores = Counter()
    for container, chars in direct_chars.items():
        for depth in range(_BODY_DEPTH):
            scores[container] += chars / 2**depth
            if (container := container.parent) is None:
                break
    return max(scores, key=scores.get, default=None)


def _find_article_elements(
    blocks: list[Block], elements: list[Element], cues: dict[Element, int]
) -> set[Element]:
    """Return the elements of the article body: the densest element, its descendants and the title.

    An enclosing ``article`` element is used instead of the densest one if present. Otherwise, siblings with
    identical attributes are treated as continuations, and the article starts at its title.
    """
    densest = article = _find_densest_element(blocks, elements, cues)
    while article is not None and article.tag != "article":
        article = article.parent
    body = {article or densest} - {None}
    sibling_key = (
        not article
        and densest
        and densest.attributes
        and (densest.parent, densest.attributes)
    )
    for element in elements[1:]:
        if (
            element.parent in body
            or (element.parent, element.attributes) == sibling_key
        ):
            body.add(element)
    body_blocks = [block for block in blocks if block.element in body]
    if not any(block.element.tag == "h1" for block in body_blocks):
        return (
            body | _find_preceding_title(blocks, body_blocks[0])
            if body_blocks
            else body
        )
    before_title = list(
        itertools.takewhile(
            lambda block: block.element.tag != "h1" or block.link_chars, body_blocks
        )
    )
    if article or 2 * _count_non_link_chars(before_title) >= _count_non_link_chars(
        body_blocks
    ):
        return body
    return body - (
        {block.element for block in before_title}
        - {block.element for block in body_blocks[len(before_title) :]}
    )


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _find_preceding_title(blocks: list[Block], first_block: Block) -> set[Element]:
    """Return a set with the last title before the article's ``first_block``, or an empty set if there is none.

    A title is treated as the site name and ignored if it is a link, or if a menu follows it and the article has its
    own heading.
    """
    for block in reversed(blocks[: blocks.index(first_block)]):
        is_link = 2 * block.link_chars > len(block.text)
        if block.element.tag == "h1":
            return set() if is_link else {block.element}
        if is_link and first_block.is_heading:
            break
    return set()


def _smoothness_edges(
    blocks: list[Block], cues: list[int]
) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges from each block to the previous block and the previous sibling.

    Blocks with a boilerplate cue are chained separately, so they do not disconnect the surrounding text.
    """
    last_block, last_child = {}, {}
    for i, (block, cue) in enumerate(zip(blocks, cues)):
        is_boilerplate = cue == BOILERPLATE
        parent = block.element.parent
        previous = last_block.get(is_boilerplate)
        sibling = last_child.get((is_boilerplate, parent))
        if sibling is not None:
            yield sibling, i, _SIBLING_COST if sibling == previous else _COUSIN_COST
        if previous is not None and previous != sibling:
            yield previous, i, (
                _STRANGER_COST
                if _get_nearby_ancestors(block).isdisjoint(
                    _get_nearby_ancestors(blocks[previous])
                )
                else _COUSIN_COST
            )
        last_block[is_boilerplate] = last_child[is_boilerplate, parent] = i


def _get_nearby_ancestors(block: Block) -> set[Element]:
    parent = block.element.parent
    return {block.element, parent, parent and parent.parent} - {None}


def _fit_logistic_regression(
    counts: Sequence[tuple[Sequence[float], bool, int]],
) -> list[float]:
    """Minimize the class-balanced mean log loss with Newton's method, L2-regularized towards the prior weights."""
    prior = weights = np.array(list(PRIOR_WEIGHTS.values()))
    if len({is_content for _, is_content, _ in counts}) < 2:
        return prior.tolist()
    features, labels, n = map(np.array, zip(*counts))
    sample_weights = n / np.where(labels, n[labels].sum(), n[~labels].sum()) / 2
    for _ in range(_NEWTON_STEPS):
        p = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (sample_weights * (p - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = features.T * (
            sample_weights * p * (1 - p)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        weights = weights - np.linalg.solve(hessian, gradient)
    return weights.tolist()
