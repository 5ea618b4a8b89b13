"""Extract the main text of web pages using shallow text features.

Each page is parsed into text blocks. A decision tree classifies each block by its zone, whether it
is a heading, and the word counts and link densities of the block and its two neighbours. The tree
is trained on a small labelled dataset. Pages are processed independently, so there is no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.llm.arrays import split_batches_by_size
from walletscore.llm.html_blocks import UNMARKED, TextBlock, extract_text_blocks
from walletscore.llm.html_labels import load_labelled_pages
from walletscore.llm.tables import as_id, text_or_empty

_BATCH_BYTES = 4 * 2**20
_ZONE_FEATURE_INDEX = 0
_SENTINEL_BLOCK = TextBlock(UNMARKED, False, 0, 0.0)


class Split(NamedTuple):
    """An internal decision tree node. Leaves are plain boolean predictions."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def extract_block_features(blocks: Sequence[TextBlock]) -> Iterator[tuple[float, ...]]:
    """Yield the feature vector for each block of a page."""
    padded = [_SENTINEL_BLOCK, *blocks, _SENTINEL_BLOCK]
    for prev_block, block, next_block in zip(
        padded[:-2], blocks, padded[2:], strict=True
    ):
        yield (
            *(block.zone, block.link_density, block.words, block.heading),
            *(prev_block.link_density, prev_block.words),
            *(next_block.link_density, next_block.words),
        )


def _gini_impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean())


def _grow_tree(features: np.ndarray, labels: np.ndarray) -> Split | bool:
    splits = [
        (
            _gini_impurity(labels[values <= low])
            + _gini_impurity(labels[values > low]),
            i,
            (low + high) / 2,
        )
        for i, values in enumerate(features.T)
        for low, high in pairwise(np.unique(values).tolist())
    ]
    if not splits or not _gini_impurity(labels):
        return bool(labels.mean() >= 0.5)
    # Split on zone first, because the same counts mean different things in different zones.
    _, feature_index, threshold = min(
        [split for split in splits if split[1] == _ZONE_FEATURE_INDEX] or splits
    )
    low_mask = features[:, feature_index] <= threshold
    return Split(
        feature_index,
        threshold,
        *(_grow_tree(features[mask], labels[mask]) for mask in (low_mask, ~low_mask))
    )


def fit_block_tree(pages: Sequence[Sequence[tuple[TextBlock, bool]]]) -> Split | bool:
    """Fit a decision tree on pages of ``(block, is_main_text)`` pairs using Gini impurity."""
    features = [
        row
        for page in pages
        for row in extract_block_features([block for block, _ in page])
    ]
    labels = [label for page in pages for _, label in page]
    return _grow_tree(np.array(features, float), np.array(labels))


def is_main_text(tree: Split | bool, features: Sequence[float]) -> bool:
    """Predict whether a block is main text from its feature vector."""
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def extract_page_text(html: str, tree: Split | bool) -> str:
    """Return the blocks classified as main text, in page order and separated by blank lines."""
    blocks = extract_text_blocks(html)
    blocks_with_features = zip(blocks, extract_block_features(blocks), strict=True)
    return "\n\n".join(
        block.text
        for block, features in blocks_with_features
        if is_main_text(tree, features)
    )


def _extract_text_batches(
    tree: Split | bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "html", _BATCH_BYTES):
        texts = [extract_page_text(html, tree) for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    HTML entities are decoded, and whitespace within a block is collapsed. Null HTML and pages
    without main text produce an empty string. Malformed markup is parsed on a best-effort basis,
    and pages are never truncated. Invalid UTF-8 bytes become the replacement character. Duplicate
    rows and null ids or URLs pass through. Other columns are ignored.
    """
    tree = fit_block_tree(load_labelled_pages()) if tree is None else tree
    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    normalised_pages = pages.select(as_id("page_id"), pages["url"].cast("string"), html)
    return normalised_pages.mapInArrow(
        partial(_extract_text_batches, tree), "page_id long, url string, text string"
    )
