"""Extract the main text of web pages using two-pass, rule-based block classification.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora"
(2011), with the page's markup as an additional signal.
"""

import string
from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillscope.llm.html_blocks import Block, parse_text_blocks
from tillscope.llm.stop_words import STOP_WORDS
from tillscope.llm.texts import sanitize_text

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"


class BlockThresholds(NamedTuple):
    """Thresholds for block classification.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.6
    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def main_text(
    html: Column | str, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Return a column with each page's main text, with blocks separated by a blank line.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and styles are
    removed. Null or empty pages, and pages without an article, yield an empty string. Malformed
    markup is parsed much as in a browser, and pages are never truncated by length or nesting
    depth. This is a column expression, so rows and other columns are unaffected.
    """

    @arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), thresholds) for page in pages], pa.string()
        )

    return extract_text(sanitize_text(html))


def extract_main_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text from a single HTML page."""
    # Drop explicit boilerplate, such as ads, first so that it does not split the surrounding text.
    blocks = [block for block in parse_text_blocks(html) if not block.place.furniture]
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    wrapper_id = next(
        (block.place.likely_furniture for block in blocks if block.is_headline), 0
    )
    for element_id in sorted({0, wrapper_id}):
        candidates = [
            block for block in blocks if block.place.likely_furniture == element_id
        ]
        if content_texts := _select_content_texts(
            _include_headline(candidates), thresholds
        ):
            return "\n\n".join(content_texts)
    return ""


def _include_headline(blocks: list[Block]) -> list[Block]:
    """Attach the immediately preceding `<h1>` to a marked article that has no headline."""
    start = next(
        (index for index, block in enumerate(blocks) if block.place.article), 0
    )
    if (
        not start
        or blocks[start - 1].place.heading != "h1"
        or any(b.is_headline for b in blocks)
    ):
        return blocks
    headline = blocks[start - 1]._replace(
        place=blocks[start].place._replace(heading="h1")
    )
    return [*blocks[: start - 1], headline, *blocks[start:]]


def _select_content_texts(
    blocks: Sequence[Block], thresholds: BlockThresholds
) -> list[str]:
    labelled = [(block, classify_block(block, thresholds)) for block in blocks]
    # An `<article>` with a headline and GOOD text is complete; drop teasers and replies around it.
    story_ids = {block.place.story for block in blocks if block.is_headline} - {0}
    story_ids &= {
        b.place.story for b, label in labelled if label == GOOD and not b.is_headline
    }
    if story_ids:
        labelled = [
            (block, label)
            for block, label in labelled
            if block.place.story in story_ids
        ]
    if all(label != GOOD and not block.place.article for block, label in labelled):
        # Short articles have no long blocks, so retry with a lower length threshold.
        relaxed_thresholds = thresholds._replace(long_length=thresholds.short_length)
        labelled = [
            (block, classify_block(block, relaxed_thresholds)) for block in blocks
        ]
    # If a marked article contains GOOD text, trust the markup and drop unmarked blocks.
    has_marked_content = any(
        block.place.article and label == GOOD for block, label in labelled
    )
    content_texts = []
    for article_id, group in groupby(labelled, key=lambda pair: pair[0].place.article):
        if article_id or not has_marked_content:
            blocks, labels = zip(*group)
            final_labels = propagate_labels(labels, in_article=bool(article_id))
            content_texts += [
                block.text
                for block, label in zip(blocks, final_labels)
                if label == GOOD
            ]
    return content_texts


def classify_block(block: Block, thresholds: BlockThresholds) -> str:
    """Classify a block by link density, length and stop-word density (first pass)."""
    in_article = block.place.article
    max_link_density = (
        thresholds.max_link_density_in_article
        if in_article
        else thresholds.max_link_density
    )
    if block.link_density > max_link_density:
        return BAD
    if block.place.heading:
        return GOOD if block.is_headline else NEAR_GOOD
    if len(block.text) < thresholds.short_length:
        return BAD if block.link_density and not in_article else SHORT
    words = block.text.lower().split()
    density = sum(
        word.strip(string.punctuation) in thresholds.stop_words for word in words
    ) / len(words)
    if density >= thresholds.many_stop_words and (
        in_article or len(block.text) >= thresholds.long_length
    ):
        return GOOD
    # Tables, code and other languages lack stop words, so in an article defer to adjacent blocks.
    return NEAR_GOOD if density >= thresholds.few_stop_words or in_article else BAD


def propagate_labels(labels: Sequence[str], in_article: bool = False) -> list[str]:
    """Resolve NEAR_GOOD and SHORT labels from the nearest GOOD or BAD blocks (second pass).

    NEAR_GOOD blocks are resolved first and need a GOOD neighbour on either side. SHORT blocks
    then need one on both sides, or on either side within a marked article. A marked article with
    no GOOD or BAD blocks is kept in full.
    """
    if in_article and GOOD not in labels and BAD not in labels:
        return [GOOD] * len(labels)
    for unresolved_label, min_good in ((NEAR_GOOD, 1), (SHORT, 1 if in_article else 2)):
        preceding, following = (
            _forward_fill_labels(labels),
            _forward_fill_labels(labels[::-1])[::-1],
        )
        labels = [
            (
                (GOOD if neighbours.count(GOOD) >= min_good else BAD)
                if label == unresolved_label
                else label
            )
            for label, *neighbours in zip(labels, preceding, following)
        ]
    return labels


def _forward_fill_labels(labels: Sequence[str]) -> list[str]:
    """Forward-fill unresolved labels with the most recent GOOD or BAD label, if any."""
    return list(
        accumulate(
            labels, lambda previous, label: label if label in (GOOD, BAD) else previous
        )
    )
