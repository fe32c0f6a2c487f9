"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

Block features come from ancestor tags and attributes and from text statistics. Edge types encode
how close consecutive blocks are in the DOM tree. Viterbi decoding then finds the most likely
segmentation of each page into main content and boilerplate.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from barscreen.llm.arrays import lengths_to_offsets
from barscreen.llm.crf import ChainModel
from barscreen.llm.html_blocks import Page
from barscreen.llm.html_features import (
    EDGES,
    block_roles,
    extract_features,
    in_plain_article,
)
from barscreen.llm.html_layouts import generate_labelled_page
from barscreen.llm.tasks import bounded_sample, apply_in_blocks, share, utf8


def train_extractor(
    df: DataFrame,
    html_col: str = "html",
    max_pages: int = 200,
    max_page_bytes: int = 100_000,
    num_synthetic_pages: int = 600,
) -> ChainModel:
    """Train the CRF on a sample of up to ``max_pages`` pages of at most ``max_page_bytes`` each.

    Labels come from ``data-label="main"`` or ``"other"`` attributes, falling back to the page's
    article markup. Null pages and pages with neither are skipped. The sample is augmented with
    ``num_synthetic_pages`` generated pages in common layouts, so the model generalises to sites
    unlike the sample and can be trained even on an empty DataFrame.
    """
    html_df = df.select(utf8(html_col).alias("html"))
    eligible_df = html_df.filter(length("html").between(1, max_page_bytes))
    sample = _parse_pages(
        bounded_sample(eligible_df, "html", max_pages).toArrow()["html"]
    )
    sample += [
        Page(generate_labelled_page(seed)) for seed in range(num_synthetic_pages)
    ]
    labelled_pages = [page for page in sample if any(_get_block_labels(page))]
    labels = np.array(
        [label for page in labelled_pages for label in _get_block_labels(page)]
    )
    return ChainModel.fit(extract_features(labelled_pages), labels, len(EDGES))


def extract_main_text(
    df: DataFrame, model: ChainModel, html_col: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the main content of each page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    trimmed and joined with newlines in document order. Null or empty HTML and pages without an
    article yield an empty string. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through.
    """
    broadcast_model = share(df.sparkSession, model)

    def extract_batch(batch: pa.Array) -> pa.Array:
        pages = _parse_pages(batch)
        offsets = lengths_to_offsets([len(page.blocks) for page in pages])
        labels = np.split(
            broadcast_model.value.viterbi(extract_features(pages)), offsets[1:-1]
        )
        main_blocks = (
            compress(page.blocks, is_main) for page, is_main in zip(pages, labels)
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    return df.withColumn(
        "text", apply_in_blocks(extract_batch, "string", utf8(html_col))
    )


def _parse_pages(markup: pa.Array) -> list[Page]:
    return [Page(data.decode("utf-8-sig", "replace")) for data in markup.to_pylist()]


def _get_block_labels(page: Page) -> list[bool]:
    elements = [block.element for block in page.blocks]
    if any(element.label is not None for element in elements):
        return [bool(element.label) for element in elements]
    return in_plain_article(np.array(block_roles(page), np.int64)).tolist()
