"""Approximate nearest neighbours by inner product, using an IVF index and adaptive dimension scans.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated,
with similar lists adjacent, and split into equal-sized partitions called *racks*, each processed by
one task. A large list therefore spans many racks, while small lists share one. A query is sent once
to each rack containing a list it probes, where :mod:`barscreen.llm.dimension_scan` prunes most
candidates early.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from barscreen.llm.arrays import (
    lengths_to_offsets,
    unpack_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from barscreen.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    Vectors,
    top_k_per_query,
    compute_pruning_thresholds,
    l2_normalise,
    inner_products,
    scan_shards,
)
from barscreen.llm.tasks import (
    bounded_sample,
    checkpoint_and_free_shuffles,
    share,
    shuffle_partitions,
    iter_sorted_groups,
)

_SHARD_KEY = ["rack", "list", "shard"]
_SHARD_SCHEMA = (
    "rack long, list long, shard long, ids binary, values binary, blocks binary"
)
_PROBE_REQUEST_SCHEMA = (
    "rack long, ids binary, values binary, floors binary, probing binary"
)
_SCORED_SCHEMA = "query_id long, vec_id long, score double"
# Each component is stored twice: the original as float64 and the rotated copy as float32.
_BYTES_PER_COMPONENT = 12
_BATCH_SIZE = 2048
_INITIAL_PROBES = 4
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata shared with tasks. Its size is bounded by that of the training sample."""

    rotation: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    rack_size: int

    def racks_of(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the distinct racks spanned by the given inverted lists."""
        offsets = lengths_to_offsets(self.sizes)
        non_empty = list_ids[self.sizes[list_ids] > 0]
        first = offsets[non_empty] // self.rack_size
        last = (offsets[non_empty + 1] - 1) // self.rack_size
        return np.unique(concat_ranges(first, last - first + 1))

    def lists_in(self, rack: int) -> slice:
        """Return the slice of inverted lists that overlap a rack."""
        offsets = lengths_to_offsets(self.sizes)
        start = rack * self.rack_size
        first, last = (
            np.searchsorted(offsets[:-1], [start, start + self.rack_size - 1], "right")
            - 1
        )
        return slice(first, last + 1)

    def read(self, batch: pa.RecordBatch | pa.Table) -> Vectors:
        """Convert the ``id`` and ``vector`` columns to rotated vectors in dimension blocks."""
        values = _to_padded_matrix(batch["vector"], len(self.rotation))
        return Vectors.rotate(batch["id"].to_numpy(), values, self.rotation)

    def probing_order(self, queries: Vectors) -> np.ndarray:
        """Return the list ids for each query, ordered from nearest to farthest centroid."""
        return np.argsort(
            -(l2_normalise(queries.values) @ self.centroids.T), axis=1, kind="stable"
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index layout and a table with one row per shard, checkpointed to the shared folder."""

    layout: IndexLayout
    shards: DataFrame


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    sample_size: int = 32_768,
    shard_size: int = 2_048,
    seed: int = 0,
    rack_bytes: int = 32 << 20,
) -> VectorIndex:
    """Build an index of all valid rows, fitting the centroids on at most ``sample_size`` of them.

    A task loads up to about ``rack_bytes`` of the index and scans ``shard_size`` rows at a time.

    Rows are dropped if the id is null or the vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the minimum
    vector. Empty input produces an empty index. Other columns are ignored.
    """
    valid_df = checkpoint_and_free_shuffles(
        _select_valid_vectors(vectors, vec_id, vector)
    )
    num_vectors, max_length = valid_df.agg(count("*"), F.max(size("vector"))).first()
    dimensions = BLOCK_DIMENSIONS * math.ceil((max_length or 1) / BLOCK_DIMENSIONS)
    sample = _to_padded_matrix(
        bounded_sample(valid_df, "id", sample_size).toArrow()["vector"], dimensions
    )
    centroids = _fit_centroids(
        l2_normalise(sample), max(1, min(math.isqrt(num_vectors), len(sample) // 8))
    )
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]
    num_tasks = max(1, min(shuffle_partitions(valid_df.sparkSession), len(centroids)))
    rack_size = (
        min(num_vectors // num_tasks, rack_bytes // (_BYTES_PER_COMPONENT * dimensions))
        + 1
    )
    layout = IndexLayout(
        rotation, centroids, np.zeros(len(centroids), np.int64), rack_size
    )
    shared_layout = share(valid_df.sparkSession, layout)

    def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = l2_normalise(_to_padded_matrix(batch["vector"], dimensions))
            yield batch.append_column(
                "list",
                pa.array(_assign_to_centroids(values, shared_layout.value.centroids)),
            )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        key_fields = {name: value.as_py() for name, value in zip(_SHARD_KEY, key)}
        return pa.Table.from_pylist(
            [key_fields | shared_layout.value.read(shard.sort_by("id")).pack()]
        )

    assigned_df = checkpoint_and_free_shuffles(
        valid_df.mapInArrow(assign_lists, "id long, vector array<double>, list long")
    )
    counts = assigned_df.groupBy("list").count().toArrow()
    sizes = np.zeros(len(centroids), np.int64)
    sizes[counts["list"].to_numpy()] = counts["count"].to_numpy()
    list_start, list_size = (
        lit(lookup)[col("list").cast("int")]
        for lookup in (lengths_to_offsets(sizes), sizes)
    )
    position = list_start + pmod(xxhash64("id"), list_size)
    partition_cols = {
        "rack": floor(position / rack_size),
        "shard": floor(position / shard_size),
    }
    shards_df = (
        assigned_df.withColumns(partition_cols)
        .groupBy(*_SHARD_KEY)
        .applyInArrow(pack_shard, _SHARD_SCHEMA)
    )
    return VectorIndex(
        replace(layout, sizes=sizes), checkpoint_and_free_shuffles(shards_df)
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.97,
    calibration_queries: int = 256,
    significance: float = 0.002,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``query_id, rank, vec_id, score``.

    The score is the exact inner product, ties are broken by the smaller id, and a query never
    matches its own id. Queries are cleaned as in :func:`build_index`. A brute-force search on at
    most ``calibration_queries`` of them first estimates the number of lists needed to reach the
    target ``recall``; all queries then probe that many. Each pruning test in the scan discards a
    true neighbour with probability at most ``significance``.
    """
    queries_df = checkpoint_and_free_shuffles(
        _select_valid_vectors(queries, vec_id, vector)
    )
    if not index.layout.sizes.any() or queries_df.isEmpty():
        return _select_top_k(
            queries.sparkSession.createDataFrame([], _SCORED_SCHEMA), k
        )
    num_probes = _calibrate_num_probes(
        index, bounded_sample(queries_df, "id", calibration_queries), k, recall
    )
    thresholds = compute_pruning_thresholds(len(index.layout.rotation), significance)

    # Probe the nearest lists first to get a per-query minimum score for pruning the other lists.
    unbounded_df = queries_df.withColumn("floor", lit(-math.inf))
    first_pass_df = checkpoint_and_free_shuffles(
        _select_top_k(_probe_lists(index, unbounded_df, k, thresholds, None), k)
    )
    min_scores_df = first_pass_df.filter(col("rank") == k).select(
        col("query_id").alias("id"), "score"
    )
    bounded_df = queries_df.join(
        min_scores_df.withColumnRenamed("score", "floor"), "id", "left"
    )
    second_pass_df = _probe_lists(
        index, bounded_df.fillna({"floor": -math.inf}), k, thresholds, num_probes
    )
    return _select_top_k(
        first_pass_df.drop("rank").unionByName(second_pass_df).distinct(), k
    )


def exact_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    max_queries: int = 256,
) -> DataFrame:
    """Return exact neighbours for up to ``max_queries`` sampled queries, for measuring recall."""
    sample = bounded_sample(
        _select_valid_vectors(queries, vec_id, vector), "id", max_queries
    ).toArrow()
    if not len(sample):
        return _select_top_k(
            queries.sparkSession.createDataFrame([], _SCORED_SCHEMA), k
        )
    return _brute_force_search(index, index.layout.read(sample), k).drop("list")


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    values = col("vector")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return (
        df.select(col(vec_id).cast("long"), col(vector).cast("array<double>"))
        .toDF("id", "vector")
        .filter(
            col("id").isNotNull() & is_finite & exists(values, lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min(values).alias("vector"))
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to ``dimensions``.

    Truncation is safe because components beyond the index's would only be multiplied by zero.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    offsets, values = unpack_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[
        offsets_to_segment_ids(offsets), concat_ranges(np.zeros_like(lengths), lengths)
    ] = values.to_numpy()
    return matrix[:, :dimensions]


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run spherical k-means on a shuffled sample, initialised from its first distinct vectors."""
    first_indices = np.unique(sample, axis=0, return_index=True)[1]
    centroids = sample[np.sort(first_indices)[:num_centroids]]
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_to_centroids(sample, centroids), sample)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), l2_normalise(sums), centroids
        )
    return _order_by_locality(centroids)


def _order_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursive bisection between two distant pivots.

    This keeps similar centroids adjacent, so the lists a query probes span few racks.
    """
    if len(centroids) <= 2:
        return centroids
    pivot_a = centroids[(centroids @ centroids[0]).argmin()]
    pivot_b = centroids[(centroids @ pivot_a).argmin()]
    ordered = centroids[np.argsort(centroids @ (pivot_a - pivot_b), kind="stable")]
    return np.concatenate(
        [_order_by_locality(half) for half in np.array_split(ordered, 2)]
    )


def _assign_to_centroids(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(values, range(_BATCH_SIZE, len(values), _BATCH_SIZE))
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _calibrate_num_probes(
    index: VectorIndex, sample: DataFrame, k: int, recall: float
) -> int:
    """Estimate how many of its nearest lists a query must probe to reach the target ``recall``."""
    queries = index.layout.read(sample.toArrow().sort_by("id"))
    ground_truth = _brute_force_search(index, queries, k).toArrow()
    list_ranks = np.argsort(index.layout.probing_order(queries), axis=1)
    required_ranks = list_ranks[
        np.searchsorted(queries.ids, ground_truth["query_id"]),
        ground_truth["list"].to_numpy(),
    ]
    # Add two standard errors so that a small ground-truth sample errs towards more probes.
    adjusted_recall = recall + 2 * math.sqrt(
        recall * (1 - recall) / max(len(required_ranks), 1)
    )
    if adjusted_recall >= 1 or not len(required_ranks):
        return list_ranks.shape[1]
    return int(np.quantile(required_ranks, adjusted_recall, method="higher")) + 1


def _brute_force_search(index: VectorIndex, queries: Vectors, k: int) -> DataFrame:
    """Search all shards for a bounded set of queries, also returning each neighbour's ``list``."""
    shared_queries = share(index.shards.sparkSession, queries)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_vectors = shared_queries.value
        top_scores, top_k = np.full((len(query_vectors.ids), k), -np.inf), []
        for (row,) in iter_sorted_groups(batches, _SHARD_KEY):
            shard = Vectors.unpack(row).contenders(k)
            not_self = query_vectors.ids[:, None] != shard.ids
            scores = np.where(not_self, query_vectors.values @ shard.values.T, -np.inf)
            top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                :, -k:
            ]
            min_scores = top_scores[:, :1] - 1e-9 * np.abs(top_scores[:, :1])
            query_idx, vector_idx = np.nonzero(not_self & (scores >= min_scores))
            exact_scores = inner_products(query_vectors, query_idx, shard, vector_idx)
            candidates = (
                query_vectors.ids[query_idx],
                shard.ids[vector_idx],
                exact_scores,
                np.full(len(vector_idx), row["list"]),
            )
            top_k = [top_k_per_query(k, *map(np.concatenate, zip(candidates, *top_k)))]
        return (_to_scored_batch(*columns) for columns in top_k)

    return _select_top_k(
        index.shards.mapInArrow(search_partition, f"{_SCORED_SCHEMA}, list long"), k
    )


def _probe_lists(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    thresholds: np.ndarray,
    num_probes: int | None,
) -> DataFrame:
    """Scan each query's initial lists or, given ``num_probes``, the rest up to that count."""
    shared_layout = share(queries.sparkSession, index.layout)

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                yield from _build_probe_requests(
                    shared_layout.value, batch.slice(start, _BATCH_SIZE), k, num_probes
                )

    def scan_racks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches, ["rack"]):
            yield from _scan_rack(shared_layout.value, rows, k, thresholds)

    num_partitions = shuffle_partitions(queries.sparkSession)
    return (
        queries.mapInArrow(route_queries, _PROBE_REQUEST_SCHEMA)
        .unionByName(index.shards, allowMissingColumns=True)
        .repartitionById(num_partitions, (col("rack") % num_partitions).cast("int"))
        .sortWithinPartitions("rack", col("floors").isNotNull())
        .mapInArrow(scan_racks, _SCORED_SCHEMA)
    )


def _build_probe_requests(
    layout: IndexLayout, batch: pa.RecordBatch, k: int, num_probes: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield one row per rack with the queries routed to it and bitmasks of the lists they probe."""
    queries = layout.read(batch)
    min_scores = batch["floor"].to_numpy()
    probe_order = layout.probing_order(queries)
    list_ranks = np.argsort(probe_order, axis=1)
    # The initial lists must hold k candidates besides the query itself, if the index has that many.
    min_probes = (layout.sizes[probe_order].cumsum(axis=1) <= k).sum(
        axis=1, keepdims=True
    ) + 1
    initial_mask = list_ranks < np.maximum(min_probes, _INITIAL_PROBES)
    probe_mask = (
        initial_mask
        if num_probes is None
        else ~initial_mask & (list_ranks < num_probes)
    )
    for rack in layout.racks_of(np.flatnonzero(probe_mask.any(axis=0))).tolist():
        rack_mask = probe_mask[:, layout.lists_in(rack)]
        query_mask = rack_mask.any(axis=1)
        fields = {"ids": queries.ids, "values": queries.values, "floors": min_scores}
        fields["probing"] = np.packbits(rack_mask, axis=1)
        request = {name: array[query_mask].tobytes() for name, array in fields.items()}
        yield pa.RecordBatch.from_pylist([{"rack": rack} | request])


def _scan_rack(
    layout: IndexLayout, rows: Iterable[dict], k: int, thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Load a rack's shards, which must come first in ``rows``, then process each probe request."""
    shards = []
    for row in rows:
        if row["floors"] is None:
            shards.append((row["list"], Vectors.unpack(row).contenders(k)))
            continue
        ids, first_list = (
            np.frombuffer(row["ids"], np.int64),
            layout.lists_in(row["rack"]).start,
        )
        values = np.frombuffer(row["values"]).reshape(len(ids), -1)
        probe_mask = np.unpackbits(
            np.frombuffer(row["probing"], np.uint8).reshape(len(ids), -1), 1
        )
        shard_probes = [
            (shard, np.flatnonzero(probe_mask[:, list_id - first_list]))
            for list_id, shard in shards
        ]
        queries = Vectors.rotate(ids, values, layout.rotation)
        min_scores = np.frombuffer(row["floors"])
        yield _to_scored_batch(
            *scan_shards(queries, min_scores, shard_probes, k, thresholds)
        )


def _to_scored_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(("query_id", "vec_id", "score", "list"), columns)))


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return scored_df.select("query_id", rank, *scored_df.columns[1:]).filter(
        col("rank") <= k
    )
