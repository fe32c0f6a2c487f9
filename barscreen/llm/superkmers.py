"""Find exact duplicate windows in a corpus using super-k-mer partitioning.

A window's *minimiser* is its smallest m-mer (short run of symbols), so equal windows have equal
minimisers and adjacent windows usually share one. Adjacent windows with the same minimiser form a
super-k-mer, which is shuffled to the minimiser's bucket as one string. This shuffles about three
times the input size, compared with twenty for individual windows. Each bucket is sorted to group
equal windows, which are then compared symbol by symbol, so hash collisions cannot affect results.

Three measures limit bucket skew. Each block of texts emits only its first occurrence of a window.
Frequent m-mers come last in the minimiser order. Windows containing only very frequent m-mers are
partitioned by their own hash.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barscreen.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    mix64,
    window_hashes,
    sliding_min,
)
from barscreen.llm.rarity import Rarity
from barscreen.llm.spans import SPAN_SCHEMA
from barscreen.llm.tasks import (
    share,
    shuffle_partitions,
    iter_sorted_groups,
    text_blocks,
)
from barscreen.llm.words import Words, sorted_sets

_VERY_COMMON = 4096
_ELIGIBLE_PER_WINDOW = 11
_COMPARED_AT_ONCE = 1 << 14
# Columns of a location array (``places``). Length is in bytes for strings, in symbols for spans.
_DOC, _VARIANT, _START, _LENGTH = range(4)


@dataclass(frozen=True)
class Bytes:
    """Texts as byte sequences, with the same interface as :class:`Words`."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        """Create a view of a binary column."""
        offsets, data = unpack_binary_array(texts)
        return cls(data, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each byte, in order."""
        return mix64(np.arange(256))[self.ids]

    def spell(self, positions: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Return the byte string for each sequence of ``positions``."""
        return to_binary_array(offsets, self.ids[positions])


@dataclass(frozen=True)
class WindowSearch:
    """Finds duplicate windows of ``width`` symbols using minimisers of ``minimiser`` symbols.

    The first occurrence of a duplicate is reported only if ``with_first`` is set. ``block_size`` is
    the number of text bytes a task processes at a time, and the approximate bucket size.
    """

    alphabet: type[Words] | type[Bytes]
    width: int
    minimiser: int
    with_first: bool
    block_size: int

    def repeated_spans(self, segments: DataFrame) -> DataFrame:
        """Return possibly overlapping spans of duplicate windows as ``doc, variant, start, end``.

        ``segments`` has columns ``doc, variant, start, text``: full or partial texts and their
        start offsets in symbols. Occurrences are ordered by ``doc``, ``variant``, then position.
        """
        spark = segments.sparkSession
        rarity = share(
            spark, Rarity.measure(segments, self.distinct_runs, self.block_size)
        )
        total_bytes = segments.agg(F.sum(F.length("text"))).first()[0] or 0
        expansion = 1 + 2 * (self.width - 1) / (self.width - self.minimiser + 2)
        n_partitions = shuffle_partitions(spark)
        buckets = n_partitions * max(
            1, math.ceil(total_bytes * expansion / self.block_size / n_partitions)
        )

        def emit_superkmers(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, self.block_size):
                yield self.parcels(block, rarity.value, buckets)

        def find_duplicates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payloads in iter_sorted_groups(batches, ["bucket"]):
                for spans in self.count_bucket(payloads):
                    doc, variant, start, length = spans.T
                    columns = {"doc": doc, "variant": variant, "start": start}
                    yield pa.record_batch({**columns, "end": start + length})

        # A block's output depends on its texts, so sort to get the same blocks on task retries.
        return (
            segments.sortWithinPartitions("doc", "variant", "start")
            .mapInArrow(emit_superkmers, "bucket long, places binary, strings binary")
            .repartitionById(n_partitions, (col("bucket") % n_partitions).cast("int"))
            .sortWithinPartitions("bucket")
            .mapInArrow(find_duplicates, SPAN_SCHEMA)
        )

    def distinct_runs(self, texts: pa.Array) -> np.ndarray:
        """Return the hashes of candidate minimisers, deduplicated within each text."""
        symbols = self.alphabet.of(texts)
        counts = np.maximum(np.diff(symbols.bounds) - self.minimiser + 1, 0)
        mmer_hashes = window_hashes(symbols.hashes(), self.minimiser)[
            concat_ranges(symbols.bounds[:-1], counts)
        ]
        eligible = self._eligible(mmer_hashes)
        offsets = np.searchsorted(eligible, lengths_to_offsets(counts))
        return sorted_sets(offsets, mmer_hashes[eligible].view(np.int64))[1]

    def parcels(
        self, block: pa.RecordBatch, rarity: Rarity, buckets: int
    ) -> pa.RecordBatch:
        """Build a compressed super-k-mer payload per bucket, plus one for in-block duplicates."""
        places = np.column_stack(
            [block[name] for name in ("doc", "variant", "start", "start")]
        )
        symbols = self.alphabet.of(block["text"])
        hashes = symbols.hashes()
        windows = _Windows(self, places, symbols, hashes)
        mmer_hashes = window_hashes(hashes, self.minimiser)
        eligible = self._eligible(mmer_hashes)
        mmer_keys = np.full_like(mmer_hashes, np.iinfo(np.uint64).max)
        mmer_keys[eligible] = rarity.keys(mmer_hashes[eligible])
        keys = sliding_min(mmer_keys, self.width - self.minimiser + 1)[windows.at]
        keys = np.where(keys < Rarity.first_key(_VERY_COMMON), keys, windows.hashes)

        run_starts, counts = windows.runs(windows.earliest, keys)
        bucket_ids = (mix64(keys[run_starts]) % np.uint64(buckets)).view(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        places, strings = windows.spell(run_starts[order], counts[order])
        bucket_ids, (offsets, data) = bucket_ids[order], unpack_binary_array(strings)
        compress = zstandard.ZstdCompressor().compress
        bucket_offsets = find_run_offsets(bucket_ids)
        payloads = [
            (
                bucket_ids[start],
                compress(places[start:stop]),
                compress(data[offsets[start] : offsets[stop]]),
            )
            for start, stop in zip(bucket_offsets[:-1], bucket_offsets[1:])
        ]
        if len(local_duplicates := windows.repeated_spans()):
            payloads.append(
                (
                    local_duplicates[0, _VARIANT] % buckets,
                    compress(local_duplicates),
                    None,
                )
            )
        fields = {"bucket": pa.int64(), "places": pa.binary(), "strings": pa.binary()}
        return pa.RecordBatch.from_struct_array(pa.array(payloads, pa.struct(fields)))

    def count_bucket(self, payloads: Iterable[dict]) -> Iterator[np.ndarray]:
        """Yield a bucket's duplicate spans, compacting the buffer to first occurrences when full."""
        buffer = []
        buffer_bytes = 0
        max_bytes = 2 * self.block_size
        decompress = zstandard.ZstdDecompressor().decompress
        for payload in payloads:
            places = np.frombuffer(decompress(payload["places"]), np.int64).reshape(
                -1, 4
            )
            if payload["strings"] is None:
                yield places
                continue
            data = decompress(payload["strings"])
            buffer.append(
                (places, to_binary_array(lengths_to_offsets(places[:, _LENGTH]), data))
            )
            buffer_bytes += len(data)
            if buffer_bytes > max_bytes:
                windows = self._gather(buffer)
                yield windows.repeated_spans()
                places, strings = windows.spell(*windows.runs(windows.earliest))
                buffer = [(places, strings)]
                buffer_bytes = strings.nbytes
                max_bytes = max(max_bytes, 2 * buffer_bytes)
        if buffer:
            yield self._gather(buffer).repeated_spans()

    def _gather(self, buffer: list[tuple[np.ndarray, pa.Array]]) -> "_Windows":
        places, strings = zip(*buffer)
        symbols = self.alphabet.of(pa.concat_arrays(strings))
        return _Windows(self, np.concatenate(places), symbols, mix64(symbols.ids))

    def _eligible(self, mmer_hashes: np.ndarray) -> np.ndarray:
        """Return candidate minimiser indices, sampled by hash as wide windows need only a subset."""
        downsample_factor = max(
            1, (self.width - self.minimiser + 1) // _ELIGIBLE_PER_WINDOW
        )
        return np.flatnonzero(
            mmer_hashes >> np.uint64(32) & np.uint64(255)
            < math.ceil(256 / downsample_factor)
        )


class _Windows:
    """Sliding windows with masks for duplicates (``repeated``) and first occurrences (``earliest``)."""

    def __init__(
        self,
        search: WindowSearch,
        places: np.ndarray,
        symbols: Words | Bytes,
        hashes: np.ndarray,
    ) -> None:
        self.width = search.width
        self.places = places
        self.symbols = symbols
        counts = np.maximum(np.diff(self.symbols.bounds) - self.width + 1, 0)
        self.at = concat_ranges(self.symbols.bounds[:-1], counts)
        self.hashes = window_hashes(hashes, self.width)[self.at]
        self.owner = offsets_to_segment_ids(lengths_to_offsets(counts))
        self.shift = places[:, _START] - self.symbols.bounds[:-1]
        self.earliest = np.ones(len(self.at), bool)
        self.repeated = np.zeros(len(self.at), bool)

        order = np.lexsort((places[:, _VARIANT], places[:, _DOC]))
        text_rank = np.empty(len(places), np.int64)
        text_rank[order] = offsets_to_segment_ids(
            find_run_offsets(places[order, _DOC], places[order, _VARIANT])
        )
        corpus_shift = (text_rank << 32) + self.shift
        for members, offsets in self._equal_windows():
            sizes = np.diff(offsets)
            position = corpus_shift[self.owner[members]] + self.at[members]
            is_later = position > np.repeat(
                np.minimum.reduceat(position, offsets[:-1]), sizes
            )
            self.repeated[members] = (
                np.repeat(sizes > 1, sizes) if search.with_first else is_later
            )
            first_idx = np.flatnonzero(~is_later)
            self.earliest[members] = False
            self.earliest[
                members[first_idx[np.searchsorted(first_idx, offsets[:-1])]]
            ] = True

    def runs(
        self, mask: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of adjacent selected windows with equal keys."""
        offsets = find_run_offsets(mask, self.owner, *keys)
        is_selected = mask[offsets[:-1]]
        return offsets[:-1][is_selected], np.diff(offsets)[is_selected]

    def repeated_spans(self) -> np.ndarray:
        """Return the location of each run of duplicate windows."""
        return self._places_of(*self.runs(self.repeated))

    def spell(
        self, run_starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the locations and strings for the given runs of windows."""
        places = self._places_of(run_starts, counts)
        lengths = places[:, _LENGTH]
        strings = self.symbols.spell(
            concat_ranges(self.at[run_starts], lengths), lengths_to_offsets(lengths)
        )
        places[:, _LENGTH] = np.diff(unpack_binary_array(strings)[0])
        return places, strings

    def _places_of(self, run_starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        segment_ids = self.owner[run_starts]
        places = self.places[segment_ids]
        places[:, _START] = self.shift[segment_ids] + self.at[run_starts]
        places[:, _LENGTH] = counts + self.width - 1
        return places

    def _equal_windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group windows that share a hash by exact equality, yielding indices and group offsets."""
        order = np.argsort(self.hashes)
        sizes = np.diff(find_run_offsets(self.hashes[order]))
        candidates = order[np.repeat(sizes > 1, sizes)]
        while len(candidates):
            offsets = find_run_offsets(self.hashes[candidates])
            representatives = np.repeat(candidates[offsets[:-1]], np.diff(offsets))
            is_equal = self._same_symbols(self.at[candidates], self.at[representatives])
            yield candidates[is_equal], find_run_offsets(representatives[is_equal])
            candidates = candidates[~is_equal]

    def _same_symbols(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        ids = self.symbols.ids
        window_dtype = f"S{self.width * ids.itemsize}"
        windows = np.ndarray(
            len(ids) - self.width + 1, window_dtype, ids, strides=ids.strides
        )
        split_points = range(_COMPARED_AT_ONCE, len(left_starts), _COMPARED_AT_ONCE)
        pairs = zip(
            np.split(left_starts, split_points), np.split(right_starts, split_points)
        )
        return np.concatenate(
            [windows[left] == windows[right] for left, right in pairs]
        )
