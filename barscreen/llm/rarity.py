"""Order shingle hashes by document frequency, with the most frequent last.

Minimisers and prefix filters are exact under any fixed ordering. This one avoids selecting
boilerplate, which would otherwise skew a large fraction of the corpus onto one hot key.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barscreen.llm.arrays import find_run_offsets
from barscreen.llm.tasks import checkpoint_and_free_shuffles, text_blocks

_NUM_BUCKETS = 1 << 23
_MAX_MARKED = 1 << 20
_LEVEL_BITS = 6


@dataclass(frozen=True)
class Rarity:
    """A fixed-size (8 MB) lookup table of the bit length of each frequent hash's document count."""

    levels: np.ndarray

    @classmethod
    def measure(
        cls,
        texts: DataFrame,
        hash_fn: Callable[[pa.Array], np.ndarray],
        block_size: int,
    ) -> "Rarity":
        """Estimate document frequencies over all of ``texts``.

        ``hash_fn`` returns each text's distinct signed hashes. Each block emits only hashes found
        in two or more of its texts, so the many unique hashes are never shuffled. A hash is marked
        as frequent if it accounts for more than ``1 / _MAX_MARKED`` of all emitted counts, which
        bounds the number of rows collected to the driver.
        """

        def count_repeated_hashes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, block_size):
                hashes = np.sort(hash_fn(block["text"]))
                offsets = find_run_offsets(hashes)
                counts = np.diff(offsets)
                buckets = hashes[offsets[:-1][counts > 1]] & (_NUM_BUCKETS - 1)
                yield pa.record_batch({"slot": buckets, "texts": counts[counts > 1]})

        partial_counts_df = texts.select("text").mapInArrow(
            count_repeated_hashes, "slot long, texts long"
        )
        counts_df = checkpoint_and_free_shuffles(
            partial_counts_df.groupBy("slot").agg(F.sum("texts").alias("texts"))
        )
        threshold = counts_df.agg(F.sum("texts") / _MAX_MARKED).scalar()
        frequent = counts_df.filter(col("texts") > threshold).toArrow()
        levels = np.zeros(_NUM_BUCKETS, np.uint8)
        levels[frequent["slot"].to_numpy()] = np.frexp(frequent["texts"].to_numpy())[1]
        return cls(levels)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return unsigned keys that sort by frequency level, then pseudo-randomly by hash."""
        levels = self.levels[hashes.view(np.int64) & (_NUM_BUCKETS - 1)].astype(
            np.uint64
        )
        return levels << (64 - _LEVEL_BITS) | hashes.view(np.uint64) >> _LEVEL_BITS

    @staticmethod
    def first_key(doc_count: int) -> np.uint64:
        """Return the smallest sort key for hashes found in about ``doc_count`` or more texts."""
        return np.uint64(doc_count.bit_length() << (64 - _LEVEL_BITS))
