"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies unambiguous blocks by link density, length and stop-word density. The
second labels the remaining blocks from their nearest classified neighbours (based on Pomikálek,
"Removing boilerplate and duplicate content from web corpora"). Semantic markup is used where
available: menus, adverts and comments are boilerplate, and article elements limit which neighbours
are considered. Pages are processed independently, without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tillhouse.llm.corpus import apply_arrow_udf, evaluate_once, text_or_empty
from tillhouse.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Block, split_blocks
from tillhouse.llm.stop_words import STOP_WORDS


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification."""

    max_link_density: float = 0.5
    max_content_link_density: float = 0.25
    min_content_chars: int = 150
    min_content_stop_density: float = 0.15
    max_boilerplate_stop_density: float = 0.05
    min_article_share: float = 0.25
    stop_words: Collection[str] = STOP_WORDS

    def classify(self, block: Block) -> bool | None:
        """Return True for content, False for boilerplate, or None if context is needed."""
        if block.furniture or block.link_density > self.max_link_density:
            return False
        if len(block.text) < self.min_content_chars:
            return None
        words = block.text.lower().split()
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density >= self.min_content_stop_density:
            return True if block.link_density <= self.max_content_link_density else None
        # A paragraph without stop words may be code, numbers, or a language with no stop-word list.
        is_keyword_list = not block.article and block.tag not in PROSE_TAGS
        return (
            False
            if is_keyword_list and density <= self.max_boilerplate_stop_density
            else None
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column with each page's main `text` and its length, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages produce an empty string.
    Pages are never truncated, and malformed HTML is parsed on a best-effort basis. Returns one row
    per input row. Existing `text` and `n_chars` columns are overwritten; others are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), rules) for html in html_batch], pa.string()
        )

    extracted = pages.withColumn(
        "text",
        evaluate_once(apply_arrow_udf(extract_batch, "string", text_or_empty("html"))),
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint")).drop("html")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks = split_blocks(html)
    labels = [rules.classify(block) for block in blocks]
    article_ids = _find_main_articles(blocks, labels, rules)
    if article_ids:
        indices = [
            i
            for i, b in enumerate(blocks)
            if b.article in article_ids and not b.furniture
        ]
    else:
        indices = _find_content_range(blocks, labels)
    blocks, labels = [blocks[i] for i in indices], [labels[i] for i in indices]
    if not (article_ids or any(labels)):
        paragraph_indices = [
            i for i, b in enumerate(blocks) if labels[i] is None and b.tag == "p"
        ]
        if paragraph_indices:
            labels[max(paragraph_indices, key=lambda i: len(blocks[i].text))] = True
    content_mask = _classify_by_context(blocks, labels, in_article=bool(article_ids))
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _find_main_articles(
    blocks: Sequence[Block], labels: Sequence[bool | None], rules: BlockRules
) -> set[int]:
    """Return the IDs of articles with an `<h1>` or enough of the text to rule out a teaser.

    If there are none, fall back to the page's main element, provided it meets the same criteria.
    """
    candidates = [block for block, label in zip(blocks, labels) if label is not False]
    char_counts = Counter()
    for block in candidates:
        char_counts[block.article] += len(block.text)
    min_chars = rules.min_article_share * char_counts.total()
    main_ids = {
        b.article
        for b in candidates
        if b.tag == "h1" or char_counts[b.article] >= min_chars
    } - {0}
    return {article_id for article_id in main_ids if article_id > 0} or main_ids


def _find_content_range(
    blocks: Sequence[Block], labels: Sequence[bool | None]
) -> range:
    """Return the index range of candidate content blocks for a page without a main article.

    If one container has the `<h1>` and most of the content, text separated from it by boilerplate
    is excluded as a notice or comment. Otherwise all blocks are candidates.
    """
    content_chars = Counter()
    for block in compress(blocks, labels):
        content_chars[block.container] += len(block.text)
    for container_id in {block.container for block in blocks if block.tag == "h1"}:
        if 2 * content_chars[container_id] > content_chars.total():
            indices = [
                i for i, block in enumerate(blocks) if block.container == container_id
            ]
            boilerplate_indices = [
                i for i, label in enumerate(labels) if label is False
            ]
            start = max((i for i in boilerplate_indices if i < indices[0]), default=0)
            return range(
                start,
                min(
                    (i for i in boilerplate_indices if i > indices[-1]),
                    default=len(blocks),
                ),
            )
    return range(len(blocks))


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[bool | None], in_article: bool
) -> list[bool]:
    """Label unclassified blocks from their neighbours (the second pass).

    Article boundaries are treated as content, and page boundaries as boilerplate.
    """
    final_labels = list(labels)
    for label, run in groupby(range(len(blocks)), labels.__getitem__):
        if label is not None:
            continue
        run = list(run)
        neighbours = (run[0] - 1, run[-1] + 1)
        content_indices = [
            i for i in neighbours if (labels[i] if 0 <= i < len(blocks) else in_article)
        ]
        for index in run:
            if len(content_indices) == 1 and not in_article:
                final_labels[index] = _is_attached_to_content(
                    blocks[index],
                    blocks[content_indices[0]],
                    index < content_indices[0],
                )
            else:
                final_labels[index] = bool(content_indices)
    return final_labels


def _is_attached_to_content(
    block: Block, content_block: Block, precedes_content: bool
) -> bool:
    """Return whether a block between content and boilerplate should be labelled as content."""
    if block.tag in HEADING_TAGS and precedes_content:
        return block.tag == "h1" or block.container == content_block.container
    has_compatible_tag = block.tag in PROSE_TAGS or block.tag == content_block.tag
    return has_compatible_tag and block.container == content_block.container
