"""Identify shingle sets that cannot match any other set, before candidate generation.

In a large corpus, nearly every set shares some rare shingle with an unrelated set by chance.
Matching sets share many, so each set emits a *probe*: a longer prefix of its rarest shingles than
candidate generation needs. A set is pruned if too many of these are *singletons*, meaning that they
appear in no other set's probe in the same or an adjacent size band.

Postings are packed for the shuffle into one row per text block and bucket. Within a bucket, a
shingle's key is a truncated hash plus the band. Key collisions can only undercount singletons.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from barscreen.llm.arrays import to_list_array, concat_ranges, find_run_offsets, mix64
from barscreen.llm.jaccard_tiles import Similarity
from barscreen.llm.rarity import Rarity
from barscreen.llm.tasks import BLOCK_SIZE, shuffle_partitions, text_blocks
from barscreen.llm.words import shingle_sets

_TEXT_BYTES_PER_BUCKET = 4 * BLOCK_SIZE
_BUCKET_BATCH_SCHEMA = "bucket int, owners array<long>, values array<int>"


def count_singleton_shingles(
    texts: DataFrame, similarity: Similarity, rarity_bc: Broadcast
) -> DataFrame:
    """Count the singleton shingles of each set that has any.

    Returns the columns ``owner`` (the hash from :func:`set_hashes`) and ``lonely`` (the count).
    """
    text_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    num_buckets = max(
        shuffle_partitions(texts.sparkSession), text_bytes // _TEXT_BYTES_PER_BUCKET + 1
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            offsets, shingles = shingle_sets(block["text"], similarity.width)
            sizes = np.diff(offsets)
            probe_lengths = similarity.probe(sizes)
            hashes = rarest_shingles(offsets, shingles, rarity_bc.value, probe_lengths)
            keys = (hashes >> 33) + np.repeat(similarity.band(sizes), probe_lengths)
            packed_keys = keys << 32 | (hashes & 0xFFFFFFFF) % num_buckets
            set_ids = np.repeat(set_hashes(offsets, shingles), probe_lengths)
            # Two set ids prove that a shingle is shared, so emit at most two to avoid bucket skew.
            packed_keys, min_ids, max_ids = _owner_ranges(packed_keys, set_ids, 0)
            packed_keys = np.append(packed_keys, packed_keys[min_ids < max_ids])
            set_ids = np.append(min_ids, max_ids[min_ids < max_ids])
            yield _pack_by_bucket(packed_keys & 0xFFFFFFFF, set_ids, packed_keys >> 32)

    def count_singletons(set_ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        _, min_ids, max_ids = _owner_ranges(keys, set_ids, 1)
        set_ids, counts = np.unique(min_ids[min_ids == max_ids], return_counts=True)
        return _pack_by_bucket(set_ids % num_buckets, set_ids, counts)

    def sum_counts(set_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        set_ids, inverse = np.unique(set_ids, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        return pa.record_batch({"owner": set_ids, "lonely": totals})

    postings = texts.select("text").mapInArrow(emit_postings, _BUCKET_BATCH_SCHEMA)
    partial_counts = _apply_per_bucket(
        postings, num_buckets, count_singletons, _BUCKET_BATCH_SCHEMA
    )
    return _apply_per_bucket(
        partial_counts, num_buckets, sum_counts, "owner long, lonely long"
    )


def rarest_shingles(
    offsets: np.ndarray, shingles: np.ndarray, rarity: Rarity, lengths: np.ndarray
) -> np.ndarray:
    """Return the hashes of the first ``lengths`` shingles of each set, ordered by ``rarity``."""
    keys = rarity.keys(shingles)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        keys[start:stop].sort()
    return mix64(keys[concat_ranges(offsets[:-1], lengths)]).view(np.int64)


def set_hashes(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each set, used as its id so that identical sets count once."""
    spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    hashes = [xxhash.xxh3_64_intdigest(shingles[start:stop]) for start, stop in spans]
    return np.array(hashes, np.uint64).view(np.int64)


def _owner_ranges(
    keys: np.ndarray, set_ids: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first key and the minimum and maximum set id of each run of sorted keys.

    A run continues while consecutive keys differ by at most ``max_gap``.
    """
    order = np.argsort(keys)
    keys, set_ids = keys[order], set_ids[order]
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] > keys[:-1] + max_gap
    starts = np.flatnonzero(is_run_start)
    return (
        keys[starts],
        np.minimum.reduceat(set_ids, starts),
        np.maximum.reduceat(set_ids, starts),
    )


def _pack_by_bucket(
    buckets: np.ndarray, set_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(buckets)
    offsets = find_run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "owners": to_list_array(offsets, set_ids[order]),
            "values": to_list_array(offsets, values[order].astype(np.int32)),
        }
    )


def _apply_per_bucket(
    packed_rows: DataFrame,
    num_buckets: int,
    function: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition to one task per bucket and apply ``function`` to its set ids and values."""

    def process_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [
            (batch["owners"].flatten(), batch["values"].flatten()) for batch in batches
        ]:
            yield function(
                *(pa.concat_arrays(column).to_numpy() for column in zip(*parts))
            )

    return packed_rows.repartitionById(num_buckets, "bucket").mapInArrow(
        process_bucket, schema
    )
