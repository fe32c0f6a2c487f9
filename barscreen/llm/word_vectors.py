"""Build word vectors by random indexing and mean-pool them into document vectors.

Each word has a fixed, sparse *index vector* of +1 and -1 entries determined by its hash. Its
*context vector* is the sum of the index vectors of all adjacent words across the corpus, so words
used in similar contexts get similar vectors. Integer sums are order-independent, so the vectors
do not depend on partitioning.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    greatest,
    lit,
    rint,
    sqrt,
    transform,
)

from barscreen.llm.arrays import unpack_binary_array, offsets_to_segment_ids, mix64
from barscreen.llm.tasks import text_blocks, utf8
from barscreen.llm.words import Words, sorted_sets

DIMENSIONS = 64
POOLED_PARTS = (DIMENSIONS, DIMENSIONS, 3)
POOLED_WIDTH = sum(POOLED_PARTS)
# Words are hashed into this many context vectors, so the table size is the same for any corpus.
_NUM_BUCKETS = 1 << 16
_SIGNS = (1, -1, 1, -1)
_WORD_BATCH_SIZE = 1 << 16
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)


@dataclass(frozen=True)
class WordVectors:
    """A 4 MB lookup table of L2-normalised context vectors, quantised to int8."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, text: str = "text") -> "WordVectors":
        """Fit word vectors by summing the contexts of every word in the corpus."""
        sum_cols = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]

        def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((_NUM_BUCKETS, DIMENSIONS), np.int64)
            for block in text_blocks(batches):
                _add_contexts(sums.ravel(), Words.of(block["text"]))
            bucket_ids = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [bucket_ids, *sums[bucket_ids].T], ["slot", *sum_cols]
            )

        schema = ", ".join(f"{name} long" for name in ["slot", *sum_cols])
        partial_sums = docs.select(utf8(text).alias("text")).mapInArrow(
            sum_contexts, schema
        )
        contexts = partial_sums.groupBy("slot").agg(
            array(*map(F.sum, sum_cols)).alias("context")
        )
        norm = sqrt(aggregate("context", lit(0.0), lambda acc, x: acc + x**2))
        quantised = transform("context", lambda x: rint(x / col("step")).cast("byte"))
        with_step = contexts.withColumn("step", greatest(norm, lit(1.0)) / 127)
        bucket_ids, vectors = with_step.select("slot", quantised).toArrow().columns
        table = np.zeros((_NUM_BUCKETS, DIMENSIONS), np.int8)
        table[bucket_ids.to_numpy()] = np.reshape(
            vectors.combine_chunks().flatten(), (-1, DIMENSIONS)
        )
        return cls(table)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its mean word vector and three statistics that pooling loses.

        Each word vector concatenates the context vector with the index vector of the word's shape,
        which also covers out-of-vocabulary words. The statistics are the fraction of distinct
        words, the fraction that repeat the previous word, and ``log1p`` of the word count.
        """
        words = Words.of(texts)
        bucket_ids = _hash_to_buckets(words.vocabulary_hashes())
        vectors = np.hstack(
            [
                self.table[bucket_ids],
                _index_vectors(_hash_word_shapes(words.vocabulary)),
            ]
        )
        sums = np.zeros((len(texts), 2 * DIMENSIONS))
        for text_id, ids in enumerate(np.split(words.ids, words.bounds[1:-1])):
            for start in range(0, len(ids), _WORD_BATCH_SIZE):
                batch_vectors = vectors.take(
                    ids[start : start + _WORD_BATCH_SIZE], axis=0
                )
                sums[text_id] += batch_vectors.sum(axis=0, dtype=np.int32)

        text_ids = offsets_to_segment_ids(words.bounds)
        word_counts = np.diff(words.bounds)
        is_repeat = (words.ids[1:] == words.ids[:-1]) & (text_ids[1:] == text_ids[:-1])
        repeat_counts = np.bincount(text_ids[1:][is_repeat], minlength=len(texts))
        distinct_counts = np.diff(sorted_sets(words.bounds, words.ids.copy())[0])
        means = (
            np.column_stack([sums, distinct_counts, repeat_counts])
            / np.maximum(word_counts, 1)[:, None]
        )
        return np.column_stack([means, np.log1p(word_counts)]).astype(np.float32)


def _add_contexts(sums: np.ndarray, words: Words) -> None:
    hashes = words.vocabulary_hashes()
    text_ids = offsets_to_segment_ids(words.bounds)
    is_same_text = text_ids[1:] == text_ids[:-1]
    left_ids = words.ids[:-1][is_same_text]
    right_ids = words.ids[1:][is_same_text]
    row_offsets = _hash_to_buckets(hashes) * DIMENSIONS
    components = _component_indices(hashes)
    for word_ids, neighbour_ids in ((left_ids, right_ids), (right_ids, left_ids)):
        starts = row_offsets.take(word_ids)
        for sign, component in zip(_SIGNS, components):
            np.add.at(sums, starts + component.take(neighbour_ids), sign)


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).view(np.int64) % _NUM_BUCKETS


def _component_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the position of each entry of ``_SIGNS`` in each hash's index vector."""
    return (
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T[: len(_SIGNS)])
        % DIMENSIONS
    )


def _index_vectors(hashes: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(hashes), DIMENSIONS), np.int8)
    for sign, component in zip(_SIGNS, _component_indices(hashes)):
        vectors[np.arange(len(hashes)), component] += sign
    return vectors


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: its count per character class (0, 1 or 2+) and its binned length."""
    offsets, data = unpack_binary_array(vocabulary)
    byte_to_class = np.full(256, len(_CHAR_CLASSES))
    for class_id, characters in enumerate(_CHAR_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    n_classes = len(_CHAR_CLASSES) + 1
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_classes + byte_to_class[data],
        minlength=len(vocabulary) * n_classes,
    )
    pattern = np.minimum(counts, 2).reshape(-1, n_classes) @ 3 ** np.arange(n_classes)
    return mix64(pattern * 8 + np.minimum(np.frexp(np.diff(offsets))[1], 7))
