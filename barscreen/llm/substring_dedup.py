"""Deduplicate repeated passages at the word level, keeping the first occurrence."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from barscreen.llm.spans import remove_spans, keyed_texts, without
from barscreen.llm.superkmers import WindowSearch
from barscreen.llm.tasks import unique_column_name, checkpoint_and_free_shuffles
from barscreen.llm.words import Words, word_spans

WINDOW_WORDS = 20
_MINIMISER_WORDS = 5


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    block_size: int = 6 << 20,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by document id, then position, and matched against the original input.
    Windows are counted by super-k-mer partitioning (:mod:`barscreen.llm.superkmers`), in blocks and
    buckets of ``block_size`` bytes. Whitespace between retained words is preserved. Adds
    ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word ranges), replacing any existing
    columns with those names.

    Null text stays null and has zero words, and texts shorter than the window are unchanged. Each
    text must fit in a task's memory. Duplicate rows count as one document and get the same result.
    Different texts with the same id are ordered by checksum, and null ids sort last. Empty input
    produces empty output.
    """
    search = WindowSearch(
        Words, window, min(window, _MINIMISER_WORDS), False, block_size
    )
    texts_df = keyed_texts(docs, doc_id, text).withColumn("start", lit(0).cast("long"))
    spans_df = checkpoint_and_free_shuffles(search.repeated_spans(texts_df))
    deduped_col = unique_column_name(docs, "kept")
    output_cols = {
        "kept": deduped_col,
        "size": "n_words",
        "removed": "n_removed",
        "spans": "removed_spans",
    }
    deduped_text = when(col(text).isNotNull(), col(deduped_col).cast("string"))
    deduped_df = remove_spans(
        docs, spans_df, _remove_word_spans, doc_id, text, **output_cols
    )
    return deduped_df.withColumn(text, deduped_text).drop(deduped_col)


def _remove_word_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int]:
    """Remove word spans and return the remaining bytes and the original word count.

    Each span's trailing whitespace is removed, as is its leading whitespace if it ends the text.
    """
    if not len(starts):
        return data, len(data.split())
    word_starts, _ = word_spans(np.array([0, len(data)]), np.frombuffer(data, np.uint8))
    offsets = np.append(word_starts, len(data))
    remaining = without(data, offsets[starts], offsets[ends])
    num_words = len(offsets) - 1
    return remaining.rstrip() if ends[-1] == num_words else remaining, num_words
