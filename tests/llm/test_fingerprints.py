"""Test bottom-k sketch estimates against exact shingle set metrics."""

import pytest
from pyspark.sql.functions import col

from barscreen.llm import fingerprints
from barscreen.llm.fingerprints import compute_sketch
from tests.llm.brute_force import build_shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def collect_sketch_estimates(spark, pairs: list[tuple], k: int) -> list[tuple]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    left, right = col("one"), col("other")
    sketches_df = pairs_df.select(
        *(compute_sketch(name, k).alias(name) for name in pairs_df.columns)
    )
    metrics = (
        fingerprints.estimate_jaccard(left, right, k),
        fingerprints.estimate_containment(left, right, k),
        fingerprints.estimate_distinct_shingles(left, k),
        fingerprints.estimate_distinct_shingles(fingerprints.merge(left, right, k), k),
    )
    return list(map(tuple, sketches_df.select(*metrics).collect()))


def compute_exact_metrics(left: str | None, right: str | None) -> tuple:
    a, b = build_shingles(left), build_shingles(right)
    overlap, union_size = len(a & b), len(a | b)
    return (
        overlap / union_size if union_size else 1,
        overlap / len(a) if a else 1,
        len(a),
        union_size,
    )


def test_estimates_are_exact_for_sets_smaller_than_k(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50),
        generate_text(0, 30),
        replace_random_words(generate_text(0, 50), 0, 2),
        "ha " * 900,
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert collect_sketch_estimates(spark, pairs, 128) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_for_large_sets_are_within_sampling_error(spark):
    text = generate_text(0, 60_000)
    pairs = [
        (text, replace_random_words(text, 0, num_edits))
        for num_edits in (0, 1000, 8000)
    ]
    pairs += [
        (generate_text(0, 20_000), text),
        (text, generate_text(0, 20_000)),
        (text, generate_text(1, 60_000)),
    ]
    for pair, estimate in zip(
        pairs, collect_sketch_estimates(spark, pairs, 1024), strict=True
    ):
        assert estimate[:2] == pytest.approx(compute_exact_metrics(*pair)[:2], abs=0.05)
        assert estimate[2:] == pytest.approx(compute_exact_metrics(*pair)[2:], rel=0.1)


def test_merged_chunk_sketches_match_full_sketch_after_hex_round_trip(spark):
    words = generate_text(0, 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 304])) for start in range(0, 3000, 300)
    ]
    chunks += [chunks[0], (1, None), (2, None), (None, "no id")]
    sketches_df = documents(spark, chunks).withColumn("sketch", compute_sketch("text"))
    merged_df = fingerprints.merge_sketches(
        with_conflicting_columns(sketches_df), ["doc_id"]
    )
    restored_sketch = fingerprints.sketch_from_hex(
        fingerprints.sketch_to_hex(col("sketch"))
    )
    full_docs_df = documents(spark, [(1, " ".join(words)), (2, ""), (None, "no id")])
    expected = dict(full_docs_df.select("doc_id", compute_sketch("text")).collect())
    assert dict(merged_df.select("doc_id", restored_sketch).collect()) == expected
    assert [len(expected[doc_id]) for doc_id in (1, 2, None)] == [128, 0, 1]
