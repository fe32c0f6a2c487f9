"""Remove all occurrences of long duplicate byte strings using distributed prefix doubling.

Spark sorts the suffixes of the corpus by increasingly long prefixes. Each round doubles the prefix
length by ranking a pair: the suffix's own rank and the rank of the suffix one offset ahead.
Suffixes with a unique rank are dropped, and the rest continue until their common prefix reaches
the length threshold.

The suffix array is sparse. Content-defined chunking splits texts into *phrases* at local hash
minima, so duplicates get the same boundaries. Only suffixes at those boundaries are ranked, and
offsets are measured in phrases. For a 200-byte threshold, a phrase has at least 25 bytes and 49 on
average, so offsets 1, 2 and 4 reach the threshold with a fiftieth of the rows. The ranks confirm
most of each duplicate and rule out unique text. Duplicates start and end inside phrases, so the
remaining candidates are compared byte by byte, which makes the result exact.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from barscreen.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    lengths_to_offsets,
    unpack_list_array,
    merge_spans,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_min,
)
from barscreen.llm.spans import (
    SPAN_SCHEMA,
    TEXT_KEY,
    remove_spans,
    keyed_texts,
    without,
)
from barscreen.llm.superkmers import Bytes, WindowSearch
from barscreen.llm.tasks import checkpoint_and_free_shuffles, text_blocks

MIN_LENGTH = 200
_PHRASES_TO_THRESHOLD = 8
_POSITIONS_PER_TASK = 1 << 36
_HASHED_BYTES = 8
_MINIMISER_BYTES = 24
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
    block_size: int = 1 << 20,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicated substring of ``min_length`` bytes.

    Duplicates may occur in the same text and may overlap. Substrings never cross text boundaries
    and are matched against the original input. Adds ``kept`` (binary, since a removal may split a
    character), ``n_bytes``, ``n_removed`` and ``removed_spans`` (maximal half-open intervals),
    replacing existing columns with those names. Each task processes up to ``block_size`` bytes,
    or a single longer text, at a time.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. IDs,
    including null IDs, do not affect the result: each row is a separate text, so identical rows
    count as duplicates. Empty input produces empty output.
    """
    texts = keyed_texts(docs, doc_id, text)
    parser = _Parser(min_length, block_size)
    prefixes, max_phrases = _find_shared_prefixes(texts, parser)

    def classify_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_size):
            yield from parser.verdicts(block, max_phrases)

    ranked = texts.join(prefixes, TEXT_KEY, "left")
    spans = checkpoint_and_free_shuffles(
        ranked.mapInArrow(classify_spans, f"{SPAN_SCHEMA}, text binary")
    )
    rank_matches = spans.filter(col("text").isNull()).drop("text")
    search = WindowSearch(
        Bytes, min_length, min(min_length, _MINIMISER_BYTES), True, block_size
    )
    byte_matches = search.repeated_spans(spans.filter(col("text").isNotNull()))
    output_cols = {
        "kept": "kept",
        "size": "n_bytes",
        "removed": "n_removed",
        "spans": "removed_spans",
    }
    return remove_spans(
        docs,
        rank_matches.unionByName(byte_matches),
        _remove_byte_spans,
        doc_id,
        text,
        **output_cols,
    )


def _find_shared_prefixes(texts: DataFrame, parser: "_Parser") -> tuple[DataFrame, int]:
    """Return each text's ``shared`` phrase runs and the maximum number of phrases compared."""

    def hash_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId() * _POSITIONS_PER_TASK
        for block in text_blocks(batches, parser.block_size):
            offsets, digests = parser.digests(block["text"])
            origins = position + offsets + np.arange(len(offsets))
            position = origins[-1]
            columns = {"origin": origins[:-1], "left": digests[0], "right": digests[1]}
            yield pa.record_batch({name: block[name] for name in TEXT_KEY} | columns)

    # Phrases are numbered from their text's origin. Checkpoint to keep these positions stable.
    schema = "doc long, variant long, origin long, left array<long>, right array<long>"
    parsed = checkpoint_and_free_shuffles(texts.mapInArrow(hash_phrases, schema))
    index = col("pos")
    pairs = parsed.select(
        "origin", "right", posexplode("left").alias("pos", "left")
    ).withColumns({"position": col("origin") + index, "right": col("right")[index]})
    offset, ranked, runs = 1, _rerank(pairs), []
    while offset * parser.shortest < parser.min_length:
        ranked = checkpoint_and_free_shuffles(_with_rank_at_offset(ranked, offset))
        if ranked.isEmpty():
            break
        runs.append(
            ranked.select("origin", "position", "rank", lit(offset).alias("phrases"))
        )
        offset = 2 * offset
        ranked = _rerank(ranked.withColumnRenamed("rank", "left").dropna())
    runs.append(
        ranked.select("origin", "position", "rank", lit(offset).alias("phrases"))
    )

    origins = parsed.groupBy(*TEXT_KEY).agg(F.min("origin").alias("origin"))
    return (
        origins.join(_runs_to_bitmasks(reduce(DataFrame.union, runs)), "origin"),
        offset,
    )


def _with_rank_at_offset(ranked: DataFrame, offset: int) -> DataFrame:
    """Add ``right``: the rank ``offset`` phrases ahead, or null if any suffix up to it is unique."""
    text_window = Window.partitionBy("origin").orderBy("position")
    is_contiguous = (
        lead("position", offset).over(text_window) == col("position") + offset
    )
    return ranked.withColumn(
        "right", when(is_contiguous, lead("rank", offset).over(text_window))
    )


def _runs_to_bitmasks(runs: DataFrame) -> DataFrame:
    """Build per-text bitmasks marking where shared runs start and which are later occurrences."""
    index = col("position") - col("origin")
    bit = call_function("shiftleft", lit(1).cast("long"), (index % 64).cast("int"))
    later_bit = when(col("rank") < col("position"), bit).otherwise(0)
    masks = runs.groupBy("origin", (index - index % 64).alias("base"), "phrases").agg(
        bit_or(bit).alias("starts"), bit_or(later_bit).alias("later")
    )
    shared = collect_list(struct("base", "phrases", "starts", "later"))
    return masks.groupBy("origin").agg(shared.alias("shared"))


def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank each suffix by the minimum position with the same pair, dropping unique pairs.

    Uses a sort-merge join with the aggregated pairs. Unlike a window function, this lets Spark
    split a skewed key across tasks.
    """
    groups = pairs.groupBy("left", "right").agg(
        F.min("position").alias("rank"), count("*").alias("suffixes")
    )
    duplicates = checkpoint_and_free_shuffles(
        groups.filter(col("suffixes") > 1).drop("suffixes")
    )
    return pairs.join(duplicates.hint("merge"), ["left", "right"]).select(
        "origin", "position", "rank"
    )


@dataclass(frozen=True)
class _Parser:
    """Splits blocks of texts into phrases and maps phrase ranks back to byte spans."""

    min_length: int
    block_size: int

    @property
    def shortest(self) -> int:
        """The minimum distance between phrase boundaries, in bytes."""
        return max(2, math.ceil(self.min_length / _PHRASES_TO_THRESHOLD))

    def digests(self, texts: pa.Array) -> tuple[np.ndarray, list[pa.ListArray]]:
        """Return per-text phrase offsets and the digest halves used as initial rank pairs."""
        offsets, data = unpack_binary_array(texts)
        cuts = self._cuts(offsets, data)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, np.asarray(to_binary_array(cuts, data)))
        )
        phrase_offsets = np.searchsorted(cuts, offsets)
        halves = np.frombuffer(digests, np.int64)
        return phrase_offsets, [
            to_list_array(phrase_offsets, halves[side::2]) for side in range(2)
        ]

    def verdicts(
        self, block: pa.RecordBatch, max_phrases: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans confirmed by rank, then candidate spans with their text.

        The first occurrence of a confirmed span is also a candidate, since others may match it.
        """
        min_length, (offsets, data) = self.min_length, unpack_binary_array(
            block["text"]
        )
        cuts = self._cuts(offsets, data)
        mask_offsets, masks = unpack_list_array(block["shared"])
        base, phrase_counts, starts, is_later = (
            np.asarray(field) for field in masks.flatten()
        )
        mask_idx, bit_idx = np.nonzero(starts[:, None] >> np.arange(64) & 1)
        text_ids = offsets_to_segment_ids(mask_offsets)[mask_idx]
        phrase_counts = phrase_counts[mask_idx]
        is_later = is_later[mask_idx] >> bit_idx & 1 > 0
        first_phrase = (
            np.searchsorted(cuts, offsets)[text_ids] + base[mask_idx] + bit_idx
        )
        starts = cuts[first_phrase]
        ends = cuts[first_phrase + phrase_counts]

        # Shift each text by its index so that spans from adjacent texts are not merged.
        is_long = ends - starts >= min_length
        shifted_offsets = offsets + np.arange(len(offsets))
        confirmed = merge_spans(
            (starts + text_ids)[is_long], (ends + text_ids)[is_long]
        )
        yield _to_span_batch(
            block, shifted_offsets, *confirmed, pa.nulls(len(confirmed[0]), pa.binary())
        )

        # A unique phrase run plus the bytes that determine its boundaries is a unique substring.
        unique_lengths = np.ones(len(cuts) - 1, np.int32)
        np.maximum.at(unique_lengths, first_phrase, 2 * phrase_counts)
        unique_idx = np.flatnonzero(unique_lengths <= max_phrases)
        unique_starts = cuts[unique_idx] - self.shortest
        last_cuts = cuts.take(unique_idx + unique_lengths[unique_idx], mode="clip")
        unique_ends = last_cuts + self.shortest - 1 + _HASHED_BYTES

        # Skip windows that contain a unique substring, lie in a later occurrence or cross texts.
        skip_starts = np.concatenate(
            [unique_ends - min_length, starts[is_later], offsets - min_length + 1]
        )
        skip_ends = np.concatenate(
            [unique_starts + 1, ends[is_later] - min_length + 1, offsets]
        )
        skip_starts, skip_ends = merge_spans(skip_starts, skip_ends)
        starts, ends = self._in_pieces(
            np.r_[0, skip_ends].clip(0), np.r_[skip_starts, len(data)]
        )
        sizes = ends - starts + min_length - 1
        candidates = to_binary_array(
            lengths_to_offsets(sizes), data[concat_ranges(starts, sizes)]
        )
        yield _to_span_batch(block, offsets, starts, starts + sizes, candidates)

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return phrase cut points: text boundaries plus strict local minima of the hash."""
        radius = self.shortest - 1
        if len(data) < 2 * radius + _HASHED_BYTES:
            return np.unique(offsets)
        byte_windows = np.ndarray(
            len(data) - _HASHED_BYTES + 1, "<u8", data, strides=(1,)
        )
        hashes = (byte_windows * _MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        window_min = sliding_min(hashes, radius)
        neighbour_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
        cuts = np.flatnonzero(hashes[radius:-radius] < neighbour_min) + radius
        next_text = np.searchsorted(offsets, cuts, "right")
        in_bounds = cuts - radius > offsets[next_text - 1]
        in_bounds &= cuts + radius + _HASHED_BYTES <= offsets[next_text]
        return np.sort(np.concatenate([cuts[in_bounds], np.unique(offsets)]))

    def _in_pieces(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop empty spans and split the rest into chunks of at most ``block_size``."""
        n_chunks = -(-np.maximum(ends - starts, 0) // self.block_size)
        starts = (
            np.repeat(starts, n_chunks)
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * self.block_size
        )
        return starts, np.minimum(starts + self.block_size, np.repeat(ends, n_chunks))


def _to_span_batch(
    block: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    text: pa.Array,
) -> pa.RecordBatch:
    """Convert block-relative spans to a batch of text-relative spans with their text keys."""
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    keys = {name: block[name].take(text_ids) for name in TEXT_KEY}
    span = {"start": starts - offsets[text_ids], "end": ends - offsets[text_ids]}
    return pa.record_batch({**keys, **span, "text": text})


def _remove_byte_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int]:
    return without(data, starts, ends), len(data)
