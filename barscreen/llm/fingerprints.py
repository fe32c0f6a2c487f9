"""Bottom-k sketches that fingerprint a text by the ``k`` smallest hashes of its word shingles.

The sketch of a union is the ``k`` smallest hashes across its parts' sketches, so parts can be
sketched independently and merged. A sketch with fewer than ``k`` hashes holds the full set and
gives exact results. Sketches are sorted ``array<long>`` columns, and every operation except
computing them uses native Spark SQL.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from barscreen.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from barscreen.llm.tasks import apply_in_blocks, unique_column_name, utf8
from barscreen.llm.words import SHINGLE_WORDS, shingle_sets

SKETCH_SIZE = 128


def compute_sketch(
    text_col: Column | str, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text's distinct ``shingle_size``-word shingles, ignoring ASCII case.

    A text with fewer words forms a single shingle. Null text or text without words yields an empty
    sketch. Identical texts have identical sketches, regardless of the other rows or columns.
    """

    def select_bottom_k(texts: pa.Array) -> pa.Array:
        offsets, hashes = shingle_sets(texts, shingle_size)
        sizes = np.minimum(np.diff(offsets), k)
        return to_list_array(
            lengths_to_offsets(sizes), hashes[concat_ranges(offsets[:-1], sizes)]
        )

    return apply_in_blocks(select_bottom_k, "array<long>", utf8(text_col))


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Return ``keys`` and the merged ``sketch_col`` for each group, such as a book or a source.

    Each task emits only its ``k`` smallest hashes per group, so groups can be any size. Null keys
    form a group, null sketches are treated as empty, and duplicate rows have no effect. To
    reproduce the sketch of a full text, its chunks must overlap by ``shingle_size - 1`` words.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "rank")
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
    return (
        df.select(*keys, explode_outer(sketch_col).alias(hash_col))
        .distinct()
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list(hash_col)).alias(sketch_col))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - intersection_size
    )
    return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def estimate_containment(inner: Column, outer: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``inner``'s shingles that are contained in ``outer``.

    Returns 1 if ``inner`` is empty, and null if ``outer`` is so much larger that none of
    ``inner``'s hashes fall in the range its sketch covers.
    """
    intersection_size = size(array_intersect(inner, outer))
    estimate = try_divide(intersection_size, _count_comparable_hashes(inner, outer, k))
    return when(size(inner) == 0, 1.0).otherwise(estimate)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the shingle set from its ``k``-th smallest hash."""
    normalised_hash = get(sketch, k - 1) / 2.0**64 + 0.5
    return when(size(sketch) < k, size(sketch)).otherwise((k - 1) / normalised_hash)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a sketch from a string produced by :func:`sketch_to_hex`."""
    hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, -10).cast("long"))


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """Count the hashes in ``sketch`` that fall in the range fully covered by ``other``."""
    return size(F.filter(sketch, lambda h: coalesce(h <= get(other, k - 1), lit(True))))
