"""Scan vector shards for a batch of queries, pruning candidates by partial distance.

After a random rotation, the fraction of a squared distance in the first ``j`` of ``d`` dimensions
follows Beta(j/2, (d-j)/2) for any two vectors. A sufficiently large partial distance therefore
rejects the hypothesis that a candidate is closer than the query's current neighbours
(based on Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from barscreen.llm.arrays import concat_ranges, find_run_offsets

BLOCK_DIMENSIONS = 16
# Allows for float32 rounding error in squared distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
_MAX_BATCH_ELEMENTS = 1 << 20
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Vectors:
    """Original vectors together with their normalised, rotated copies.

    ``blocks[b, i]`` holds dimension block ``b`` of rotated vector ``i``.
    """

    ids: np.ndarray
    values: np.ndarray
    blocks: np.ndarray

    @classmethod
    def rotate(
        cls, ids: np.ndarray, values: np.ndarray, rotation: np.ndarray
    ) -> "Vectors":
        """Normalise and rotate vectors, then split them into dimension blocks.

        The vector dimension must match ``rotation`` and be a multiple of ``BLOCK_DIMENSIONS``.
        """
        rotated = (l2_normalise(values) @ rotation).astype(np.float32)
        return cls(
            ids, values, rotated.reshape(len(ids), -1, BLOCK_DIMENSIONS).swapaxes(0, 1)
        )

    @classmethod
    def unpack(cls, row: dict) -> "Vectors":
        """Deserialise a row produced by :meth:`pack`."""
        ids = np.frombuffer(row["ids"], np.int64)
        blocks = np.frombuffer(row["blocks"], np.float32).reshape(
            -1, len(ids), BLOCK_DIMENSIONS
        )
        return cls(ids, np.frombuffer(row["values"]).reshape(len(ids), -1), blocks)

    def pack(self) -> dict[str, bytes]:
        """Serialise the vectors to binary columns."""
        return {name: array.tobytes() for name, array in vars(self).items()}

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices."""
        return Vectors(
            self.ids[indices], self.values[indices], self.blocks.take(indices, axis=1)
        )

    def contenders(self, k: int) -> "Vectors":
        """Drop duplicate vectors that cannot be among any query's ``k`` nearest neighbours.

        Identical vectors tie, ties go to the smaller id, and one duplicate may be the query
        itself, so only the ``k + 1`` smallest ids per distinct vector can ever be returned.
        """
        row_bytes = (
            np.ascontiguousarray(self.values).view(f"S{self.values[0].nbytes}").ravel()
        )
        order = np.lexsort((self.ids, row_bytes))
        offsets = find_run_offsets(row_bytes[order])
        return self.take(
            np.sort(
                order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k + 1))]
            )
        )


def l2_normalise(values: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-300)


def compute_pruning_thresholds(dimensions: int, significance: float) -> np.ndarray:
    """Return the ``1 - significance`` quantile of the squared-distance fraction after each block."""
    grid = np.linspace(0, 1, 4097)[1:-1]
    thresholds = []
    for scanned_dims in range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS):
        log_pdf = (scanned_dims / 2 - 1) * np.log(grid) + (
            (dimensions - scanned_dims) / 2 - 1
        ) * np.log1p(-grid)
        tail_mass = np.cumsum(np.exp(log_pdf - log_pdf.max())[::-1])[::-1]
        thresholds.append(
            np.append(grid, 1)[
                np.count_nonzero(tail_mass >= significance * tail_mass[0])
            ]
        )
    return np.array([*thresholds, 1.0], np.float32)


def scan_shards(
    queries: Vectors,
    min_scores: np.ndarray,
    probed_shards: Iterable[tuple[Vectors, np.ndarray]],
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run :func:`scan_shard` on each (shard, query indices) pair and merge the top ``k`` results."""
    results = [(queries.ids[:0], queries.ids[:0], min_scores[:0])]
    for shard, query_idx in probed_shards:
        for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
            results.append(
                scan_shard(
                    queries.take(batch_idx), min_scores[batch_idx], shard, k, thresholds
                )
            )
    return top_k_per_query(k, *map(np.concatenate, zip(*results)))


def scan_shard(
    queries: Vectors,
    min_scores: np.ndarray,
    shard: Vectors,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and exact scores for each query's top ``k`` candidates.

    Candidates below the query's minimum score are excluded.
    """
    query_idx, candidate_idx = prune_candidates(
        queries, min_scores, shard, k, thresholds
    )
    scores = inner_products(queries, query_idx, shard, candidate_idx)
    mask = scores >= min_scores[query_idx]
    return top_k_per_query(
        k, queries.ids[query_idx[mask]], shard.ids[candidate_idx[mask]], scores[mask]
    )


def prune_candidates(
    queries: Vectors,
    min_scores: np.ndarray,
    shard: Vectors,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the query-candidate pairs that pass every pruning test."""
    query_block = queries.blocks[0]
    shard_block = shard.blocks[0]
    distances = (
        (query_block**2).sum(1)[:, None]
        + (shard_block**2).sum(1)
        - 2 * query_block @ shard_block.T
    )
    is_self = queries.ids[:, None] == shard.ids
    distances[is_self] = np.inf

    # Seed unset minimum scores from the k nearest candidates in the first block, and keep those k.
    min_scores, unset = min_scores.copy(), np.flatnonzero(np.isinf(min_scores))
    if len(unset) and len(shard.ids) > k:
        seeds = np.argpartition(distances[unset], k - 1, axis=1)[:, :k]
        scores = inner_products(queries, np.repeat(unset, k), shard, seeds.ravel())
        min_scores[unset] = scores.reshape(-1, k).min(1)
        distances[unset[:, None], seeds] = -np.inf

    # A pair meets the minimum score exactly when its unit vectors are within this squared distance.
    norm_products = np.outer(
        np.linalg.norm(queries.values, axis=1), np.linalg.norm(shard.values, axis=1)
    )
    radii = 2 - 2 * min_scores[:, None] / norm_products
    query_idx, candidate_idx = np.nonzero(
        (distances <= thresholds[0] * radii + _ROUNDING_TOLERANCE) & ~is_self
    )
    distances = distances[query_idx, candidate_idx]
    radii = radii[query_idx, candidate_idx]
    for block in range(1, len(thresholds)):
        diffs = queries.blocks[block].take(query_idx, 0) - shard.blocks[block].take(
            candidate_idx, 0
        )
        distances += np.einsum("ij,ij->i", diffs, diffs)
        keep_idx = np.flatnonzero(
            distances <= thresholds[block] * radii + _ROUNDING_TOLERANCE
        )
        query_idx = query_idx[keep_idx]
        candidate_idx = candidate_idx[keep_idx]
        distances = distances[keep_idx]
        radii = radii[keep_idx]
    return query_idx, candidate_idx


def inner_products(
    queries: Vectors, query_idx: np.ndarray, shard: Vectors, candidate_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right in float64 so identical vectors tie exactly."""
    scores = np.empty(len(query_idx))
    batch_size = max(1, _MAX_BATCH_ELEMENTS // shard.values.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        products = queries.values[query_idx[batch]] * shard.values[candidate_idx[batch]]
        scores[batch] = products.cumsum(axis=1)[:, -1]
    return scores


def top_k_per_query(
    k: int,
    query_ids: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    *extra_columns: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Filter the columns to each query's ``k`` highest scores, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores, query_ids))
    offsets = find_run_offsets(query_ids[order])
    top_idx = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return tuple(column[top_idx] for column in (query_ids, ids, scores, *extra_columns))
