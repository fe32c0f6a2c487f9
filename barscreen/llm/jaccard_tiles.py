"""Pairwise set comparisons within a single tile of the Jaccard join."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from barscreen.llm.arrays import to_binary_array, lengths_to_offsets
from barscreen.llm.words import SHINGLE_WORDS, shingle_sets

_BITS_PER_SHINGLE = 4
_PROBE_DIVISOR = 8


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold for sets of ``width``-word shingles.

    Two sets match when ``100 * intersection >= percent * union``.
    """

    percent: int = 75
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"the similarity must be 1 to 100 percent, got {self.percent}"
            )

    def is_reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets match, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's size band. Matching sets always fall in the same or adjacent bands."""
        return np.searchsorted(self._band_starts, sizes, "right")

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length that must contain the first element shared with any match."""
        return np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)

    def prefix_for_larger(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length for matches of equal or larger size, which need more overlap."""
        return np.minimum(
            sizes * (100 - self.percent) // (100 + self.percent) + 1, sizes
        )

    def probe(self, sizes: np.ndarray) -> np.ndarray:
        """Return the probe length: the prefix extended by an eighth of the set.

        Each extra element guarantees one more element shared with any matching set.
        """
        return np.minimum(self.prefix(sizes) + sizes // _PROBE_DIVISOR, sizes)

    def most_lonely(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of probe elements that a matching set's probe can lack."""
        min_overlap = (sizes * self.percent + 99) // 100
        return self.probe(sizes) - min_overlap // _PROBE_DIVISOR - 1

    @cached_property
    def _band_starts(self) -> np.ndarray:
        starts = [1]
        while starts[-1] < 1 << 31:
            starts.append(starts[-1] * 100 // min(self.percent, 90) + 1)
        return np.array(starts)


def compute_bitmap_signatures(
    set_offsets: np.ndarray, shingles: np.ndarray
) -> pa.BinaryArray:
    """Compute a bitmap for each set, where each shingle toggles the bit selected by its hash.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is at most the size of
    the sets' symmetric difference. Widths are powers of two, so a bitmap can be XOR-folded to any
    narrower width.
    """
    sizes = np.diff(set_offsets)
    widths = np.int64(1) << np.frexp(np.maximum(sizes * _BITS_PER_SHINGLE, 64) - 1)[1]
    bit_offsets = lengths_to_offsets(widths)
    bits = np.repeat(bit_offsets[:-1], sizes) + (
        shingles & np.repeat(widths - 1, sizes)
    )
    parity = np.bincount(bits, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    return to_binary_array(bit_offsets // 8, np.packbits(parity))


class Tile:
    """Sizes and bitmap signatures of sets from one size band and the band below it."""

    def __init__(
        self, similarity: Similarity, sizes: np.ndarray, bitmaps: Sequence[bytes]
    ) -> None:
        self.similarity, self.sizes = similarity, sizes
        num_words = min(map(len, bitmaps)) // 8
        chunks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, num_words)
        starts = lengths_to_offsets(
            [len(bitmap) // (8 * num_words) for bitmap in bitmaps]
        )[:-1]
        self.bitmaps = np.bitwise_xor.reduceat(chunks, starts)

    def plausible(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that can match set ``index`` given the bitmap overlap bound."""
        size = self.sizes[index]
        sizes = self.sizes[candidates]
        hamming = np.bitwise_count(self.bitmaps[index] ^ self.bitmaps[candidates]).sum(
            1, np.int64
        )
        max_overlap = np.minimum((size + sizes - hamming) // 2, np.minimum(size, sizes))
        return candidates[self.similarity.is_reached(max_overlap, size + sizes)]

    def contenders(self, band: int) -> np.ndarray:
        """Return the indices of sets in at least one pair that passes the bitmap filter.

        Pairs with both sets below ``band`` are skipped, since their own band handles them.
        """
        count = len(self.sizes)
        in_band = self.similarity.band(self.sizes) == band
        is_candidate = np.zeros(count, bool)
        for i in range(count - 1):
            others = np.arange(i + 1, count)
            candidates = self.plausible(
                i, others if in_band[i] else others[in_band[others]]
            )
            is_candidate[candidates] = True
            is_candidate[i] |= len(candidates) > 0
        return np.flatnonzero(is_candidate)


class TextTile(Tile):
    """A tile built from texts, which verifies matches by intersecting sorted shingle arrays.

    Sets are compared only if their ``sides`` differ.
    """

    def __init__(
        self, similarity: Similarity, texts: Sequence[bytes], sides: np.ndarray
    ) -> None:
        offsets, shingles = shingle_sets(pa.array(texts, pa.binary()), similarity.width)
        bitmaps = compute_bitmap_signatures(offsets, shingles).to_pylist()
        super().__init__(similarity, np.diff(offsets), bitmaps)
        self.sets = np.split(shingles, offsets[1:-1])
        self.sides = sides

    def links(self, labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(i, j, overlap)`` for each matching pair of sets with different ``labels``.

        The caller may update ``labels`` in place during iteration.
        """
        for i in range(len(self.sets) - 1):
            should_compare = (labels != labels[i]) & (self.sides != self.sides[i])
            should_compare[:i] = False
            for j in self.plausible(i, np.flatnonzero(should_compare)).tolist():
                if labels[j] != labels[i]:
                    common = np.intersect1d(
                        self.sets[i], self.sets[j], assume_unique=True
                    )
                    if self.similarity.is_reached(
                        len(common), self.sizes[i] + self.sizes[j]
                    ):
                        yield i, j, len(common)

    def roots(self, is_connected: np.ndarray) -> np.ndarray:
        """Return the smallest index in each set's connected component.

        Sets flagged in ``is_connected`` are treated as already being in the same component.
        """
        roots = np.where(
            is_connected, is_connected.argmax(), np.arange(len(is_connected))
        )
        for i, j, _ in self.links(roots):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots[roots == max_root] = min_root
        return roots
