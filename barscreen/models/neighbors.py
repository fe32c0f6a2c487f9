"""Approximate nearest neighbor search over shapes, avoiding an all-pairs comparison.

Shapes are partitioned by a forest of random pivot trees and compared only within leaves. Leaf
size is fixed, so the comparisons per shape and tree do not grow with the market. Spark builds the
top levels of each tree until every cell fits in one task, which builds the rest locally. Neighbors
split by one tree can share a leaf in another, so trees are added until the results converge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barscreen.models.shapes import to_matrix
from barscreen.operators.skew import rows_per_task, salted_join
from barscreen.schemas import DOUBLE, TEXT, schema_of
from barscreen.session import checkpoint

LEAF_SIZE = 128
_TREES_PER_ITERATION = 6
_NUM_PIVOTS = 16
_CANDIDATE_SCHEMA = schema_of(seeker=TEXT, neighbor=TEXT, distance=DOUBLE)


def nearest_neighbors(
    shapes: DataFrame, num_neighbors: int = 5, settled: float = 0.9
) -> DataFrame:
    """Return each symbol's ``num_neighbors`` nearest neighbors with their Euclidean distances.

    ``settled`` is the convergence threshold: the search stops when another batch of trees leaves
    at least that fraction of the neighbors unchanged. The fraction estimates the recall before
    that batch, so the final recall is higher.
    """
    if not 0 < settled <= 1:
        raise ValueError(f"settled must be above 0 and at most 1, got {settled}")
    shapes = checkpoint(shapes)
    # Query each distinct shape once and keep only k symbols per shape, since duplicates are
    # interchangeable as neighbors. Fetch one extra neighbor because a symbol also matches itself.
    k = num_neighbors + 1
    targets = checkpoint(_top_n_per_key(shapes, ["shape"], ["symbol"], k))
    queries = targets.filter(col("rank") == 1).select(
        col("symbol").alias("seeker"), "shape"
    )
    matches = (
        _search(targets, k, settled)
        .groupBy("seeker")
        .agg(sort_array(collect_list(struct("distance", "neighbor"))).alias("found"))
        .join(queries, "seeker")
    )
    neighbors = F.slice(
        F.filter("found", lambda x: x.neighbor != col("symbol")), 1, num_neighbors
    )
    return (
        salted_join(shapes, matches, ["shape"], ["symbol"])
        .select("symbol", posexplode(neighbors).alias("position", "hit"))
        .select(
            "symbol",
            (col("position") + 1).alias("rank"),
            "hit.neighbor",
            "hit.distance",
        )
    )


def split_into_leaves(
    points: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Bisect the points by random projection into leaves of at most ``leaf_size`` row indices."""
    cells = [np.arange(len(points))]
    while cells:
        indices = cells.pop()
        if len(indices) <= leaf_size:
            yield indices
        else:
            pivot_a, pivot_b = points[rng.choice(indices, 2, replace=False)]
            cells += np.array_split(
                indices[np.argsort(points[indices] @ (pivot_a - pivot_b))], 2
            )


def _search(targets: DataFrame, k: int, convergence_threshold: float) -> DataFrame:
    """Return ``seeker, neighbor, distance`` for the top ``k`` matches of each distinct shape."""
    num_targets, num_queries = targets.agg(
        count("*"), count_if(col("rank") == 1)
    ).first()
    leaf_size = max(LEAF_SIZE, 2 * k)
    cell_size = max(rows_per_task(targets.sparkSession), leaf_size)

    def search_cell(key: tuple, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("symbol").combine_chunks()
        points = to_matrix(cell["shape"].chunk(0))
        is_query = cell["rank"].to_numpy() == 1
        rng = np.random.default_rng(abs(key[0].as_py()))
        leaves = split_into_leaves(points, leaf_size, rng)
        matches = [
            _nearest_in_leaf(points, leaf[is_query[leaf]], leaf, k) for leaf in leaves
        ]
        query_idx, neighbor_idx, distances = map(np.concatenate, zip(*matches))
        symbols = cell["symbol"]
        return pa.table(
            [symbols.take(query_idx), symbols.take(neighbor_idx), distances],
            _CANDIDATE_SCHEMA.names,
        )

    def search_trees(tree_ids: range) -> DataFrame:
        cells = targets.withColumn(
            "cell", explode(lit(list(tree_ids)).cast("array<long>"))
        )
        cells = (
            cells
            if num_targets <= cell_size
            else _split_oversized_cells(cells, cell_size)
        )
        matches = cells.groupBy("cell").applyInArrow(search_cell, _CANDIDATE_SCHEMA)
        return matches.withColumn("since", lit(tree_ids.start))

    if num_targets <= leaf_size:
        return search_trees(range(1))
    top_k = search_trees(range(_TREES_PER_ITERATION))
    num_trees = _TREES_PER_ITERATION
    while True:
        matches = top_k.unionByName(
            search_trees(range(num_trees, num_trees + _TREES_PER_ITERATION))
        )
        pairs = matches.repartition("seeker").groupBy("seeker", "neighbor")
        deduplicated = pairs.agg(
            F.min("distance").alias("distance"), F.min("since").alias("since")
        )
        top_k = _top_n_per_key(
            deduplicated, ["seeker"], ["distance", "since", "neighbor"], k
        )
        top_k = checkpoint(top_k.drop("rank"))
        num_rows, num_unchanged = top_k.agg(
            count("*"), count_if(col("since") < num_trees)
        ).first()
        if (
            num_rows == num_queries * k
            and num_unchanged >= convergence_threshold * num_rows
        ):
            return top_k
        num_trees += _TREES_PER_ITERATION


def _split_oversized_cells(cells: DataFrame, max_rows: int) -> DataFrame:
    """Split cells by nearest pivot, sampled from each cell, until none exceeds ``max_rows``."""
    while True:
        oversized = checkpoint(
            cells.groupBy("cell").count().filter(col("count") > max_rows)
        )
        if oversized.isEmpty():
            return cells
        distinct = cells.filter(col("rank") == 1).withColumn(
            "draw", xxhash64("cell", "symbol")
        )
        pivots = (
            _top_n_per_key(distinct, ["cell"], ["draw", "symbol"], _NUM_PIVOTS)
            .join(oversized, "cell")
            .groupBy("cell")
            .agg(sort_array(collect_list("shape")).alias("pivots"))
        )
        nearest = array_min(transform("pivots", _pivot_sort_key))["number"]
        cell_id = when(isnull("pivots"), col("cell")).otherwise(
            xxhash64("cell", nearest)
        )
        joined = salted_join(cells, pivots, ["cell"], ["symbol"], "left")
        cells = checkpoint(joined.withColumn("cell", cell_id).drop("pivots"))


def _pivot_sort_key(pivot: Column, number: Column) -> Column:
    sq_diffs = zip_with("shape", pivot, lambda x, y: (x - y) ** 2)
    sq_distance = aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x)
    return struct(sq_distance, pivot != col("shape"), number.alias("number"))


def _top_n_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``; Spark limits before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _nearest_in_leaf(
    points: np.ndarray, queries: np.ndarray, targets: np.ndarray, num_neighbors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Center the points to limit floating-point cancellation in the distance expansion below.
    origin = np.median(points[targets], axis=0)
    k = min(num_neighbors, len(targets))
    left = points[queries] - origin
    right = points[targets] - origin
    nearest = np.argpartition((right**2).sum(axis=1) - 2 * left @ right.T, k - 1)[:, :k]
    query_idx = np.repeat(queries, k)
    neighbor_idx = targets[nearest.ravel()]
    return (
        query_idx,
        neighbor_idx,
        np.linalg.norm(points[query_idx] - points[neighbor_idx], axis=1),
    )
