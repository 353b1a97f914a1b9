"""Extract the main text from web pages by classifying flat text blocks (Kohlschütter, Fankhauser and Nejdl, 2010).

The classifier is a decision tree over the word count and link density of each block and its two neighbours, plus a few
flags for the block's position in the markup. It is trained on a small table of pages labelled with their main text.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import RaggedArray
from rowferry.llm.decision_tree import DecisionTree
from rowferry.llm.html_blocks import FEATURES, PageParser
from rowferry.llm.rows import spread, sanitize_text
from rowferry.llm.tasks import Columns, map_chunks

BLOCK_SEPARATOR = "\n\n"


def fit_block_tree(
    labelled_pages: DataFrame,
    sample_blocks: int = 100_000,
    max_depth: int = 14,
    leaf_rows: int = 5,
) -> DecisionTree:
    """Fit the block classifier on pages with ``html`` and ``main_text`` (the content blocks joined by blank lines).

    At most ``sample_blocks`` blocks are sampled by hash. Nulls are treated as empty strings. If there are no training
    blocks, the tree classifies every block as content.
    """
    pages = labelled_pages.select(sanitize_text("html"), sanitize_text("main_text"))
    schema_ddl = ", ".join(
        ["text string, wanted boolean", *(f"{name} double" for name in FEATURES)]
    )
    blocks = map_chunks(pages, _label_blocks, schema_ddl).select(
        F.xxhash64("*").alias("draw"), "wanted", *FEATURES
    )
    sample = blocks.orderBy("draw").limit(sample_blocks).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return DecisionTree.fit(features, sample["wanted"].to_numpy(), max_depth, leaf_rows)


def extract_main_text(pages: DataFrame, tree: DecisionTree) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html`` and ``n_chars`` (code points) per row.

    Character references are decoded, whitespace within a block is collapsed, and blocks classified as content are
    joined by blank lines in page order. Null, empty or all-boilerplate pages yield an empty string, and long pages are
    not truncated. Null ids, null URLs and duplicate rows are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = map_chunks(
        spread(pages.select("page_id", "url", sanitize_text("html"))),
        lambda chunk: {"text": _extract_main_texts(chunk["html"], tree)},
        "text string",
        keep=["page_id", "url"],
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _parse_pages(html: pa.Array) -> tuple[list[list[str]], np.ndarray]:
    """Return each page's block texts and the feature matrix for all blocks."""
    pages = [PageParser(source) for source in html.to_pylist()]
    features = np.concatenate([page.features() for page in pages])
    return [[block.text for block in page.blocks] for page in pages], features


def _extract_main_texts(html: pa.Array, tree: DecisionTree) -> list[str]:
    pages, features = _parse_pages(html)
    content_masks = RaggedArray.of_sizes(
        tree.predict(features), [len(blocks) for blocks in pages]
    )
    return [
        BLOCK_SEPARATOR.join(compress(blocks, mask))
        for blocks, mask in zip(pages, content_masks, strict=True)
    ]


def _label_blocks(chunk: pa.RecordBatch) -> Columns:
    pages, features = _parse_pages(chunk["html"])
    articles = [
        set(text.split(BLOCK_SEPARATOR)) for text in chunk["main_text"].to_pylist()
    ]
    return {
        "text": [text for blocks in pages for text in blocks],
        "wanted": [
            text in article
            for blocks, article in zip(pages, articles, strict=True)
            for text in blocks
        ],
        **dict(zip(FEATURES, features.T, strict=True)),
    }
