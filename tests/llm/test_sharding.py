"""Tests for the two-pass shuffle into shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import create_map, lit

from barscreen.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    counts = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    expected_slots = [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shuffle_order_is_random_and_depends_only_on_rows_and_seed(spark):
    def get_shuffled_ids(partitions: int, seed: int) -> list[int]:
        texts = {
            doc_id: "a copy" if doc_id < 700 else str(doc_id) for doc_id in range(2003)
        }
        docs = documents(spark, texts, partitions)
        rows = shuffle_into_shards(docs, 4, seed, bucket_bytes=50_000).collect()
        assert_shards_balanced_and_contiguous(rows, 4)
        assert (
            min(Counter(row.shard for row in rows if row.text == "a copy").values())
            > 140
        )
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    ids = get_shuffled_ids(partitions=1, seed=1)
    assert (
        ids
        == get_shuffled_ids(partitions=5, seed=1)
        != get_shuffled_ids(partitions=1, seed=2)
    )
    assert sorted(ids) == list(range(2003))
    assert abs(np.corrcoef(ids, range(2003))[0, 1]) < 0.08
    assert np.mean(np.diff(ids) > 0) == pytest.approx(0.5, abs=0.03)


def test_assigns_slots_to_edge_case_rows_with_more_shards_than_rows(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "long " * 400_000]), (3, "one"), (None, None)]
    extra_columns = {"shard": lit("old"), "tags": create_map(lit("a"), lit(1))}
    docs = with_conflicting_columns(documents(spark, rows)).withColumns(extra_columns)
    sharded = shuffle_into_shards(docs, 16).collect()
    assert_conflicting_columns_preserved(sharded)
    assert_shards_balanced_and_contiguous(sharded, 16)
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)


def test_writes_consecutive_slots_and_refuses_to_overwrite(spark, tmp_path):
    sharded = shuffle_into_shards(
        documents(spark, dict.fromkeys(range(200), "text")), 3
    )
    assert_shards_balanced_and_contiguous(
        write_shards(sharded, str(tmp_path / "shards")).collect(), 3
    )
    files = list((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert files and all(
        (np.diff(pq.ParquetFile(f).read()["slot"]) == 1).all() for f in files
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded, str(tmp_path / "shards"))
