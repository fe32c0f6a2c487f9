"""Tests for raking to target marginals and sampling with the resulting weights."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barscreen.llm.mixing import (
    Marginal,
    TemperatureTargets,
    mix_to_targets,
    classify_topic,
    word_count,
)
from barscreen.operators.skew import ROWS_PER_TASK_SETTING
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, lang string, n long"
SOURCES = {"web": 0.5, "books": 0.3, None: 0.2}
LANGUAGES = {"en": 0.6, "de": 0.4}
MARGINALS = [Marginal("source", SOURCES), Marginal("lang", LANGUAGES)]


def shares(rows: list, dimension: str, weight_col: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[dimension]] += row.n * row[weight_col]
    return {
        value: count / token_counts.total()
        for value, count in token_counts.items()
        if count
    }


@pytest.mark.parametrize("cells_per_task", [1000, 5])
def test_weights_match_reference_raking_and_sample_meets_targets(
    spark, configure, cells_per_task
):
    configure(ROWS_PER_TASK_SETTING, cells_per_task)
    rng = random.Random(0)
    rows = []
    observed = np.zeros((3, 2))
    for doc_id in range(12_000):
        source = rng.choices(range(3), (8, 1, 1))[0]
        lang, num_tokens = int(rng.random() < 0.2 + 0.1 * source), rng.randint(1, 50)
        rows.append((doc_id, list(SOURCES)[source], list(LANGUAGES)[lang], num_tokens))
        observed[source, lang] += num_tokens
    fitted = observed.copy()
    for _ in range(100):
        fitted *= (list(SOURCES.values()) / fitted.sum(axis=1))[:, None]
        fitted *= list(LANGUAGES.values()) / fitted.sum(axis=0)

    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    mixed = mix_to_targets(docs, MARGINALS, col("n"), token_budget=60_000).collect()
    weights = {(row.source, row.lang): row.weight for row in mixed}
    cell_weights = [weights[source, lang] for source in SOURCES for lang in LANGUAGES]
    assert cell_weights == pytest.approx(
        (fitted * observed.sum() / observed).ravel(), rel=1e-4
    )
    assert sum(row.n * row.probability for row in mixed) == pytest.approx(60_000)
    assert shares(mixed, "source", "sampled") == pytest.approx(SOURCES, abs=0.03)
    assert shares(mixed, "lang", "sampled") == pytest.approx(LANGUAGES, abs=0.03)


def test_temperature_sampling_upweights_small_sources_up_to_cap_without_repeats(spark):
    rows = [(1, "large", "en", 1600), (2, "small", "en", 400), (3, "tiny", "en", 1)]
    marginals = [Marginal("source", TemperatureTargets(exponent=0.5, most_lift=4))]
    mixed = mix_to_targets(
        spark.createDataFrame(rows, SCHEMA), marginals, col("n"), 10**9
    )
    assert [row.probability for row in sorted(mixed.collect())] == pytest.approx(
        [0.25, 0.5, 1]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "web", "en", 5),
        (1, "web", "en", 5),
        (None, None, "en", 4),
        (2, None, "en", None),
    ]
    rows += [(3, "unwanted", "en", 7), (4, "books", "en", 0), (5, "books", "en", -3)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("weight", lit(""))
    mixed = mix_to_targets(
        with_conflicting_columns(docs), MARGINALS, col("n")
    ).collect()
    assert_conflicting_columns_preserved(mixed)
    assert len(mixed) == len(rows)
    weights = {row.doc_id: row.weight for row in mixed}
    assert weights == pytest.approx({1: 1.5, None: 1.5, 2: 1.5, 3: 0, 4: 0, 5: 0})
    assert all(row.sampled == (row.weight > 0) for row in mixed)


def test_warns_on_conflicting_targets(spark):
    docs = spark.createDataFrame([(1, "web", "de", 5), (2, "books", "en", 5)], SCHEMA)
    with pytest.warns(UserWarning, match="not all met"):
        mixed = mix_to_targets(docs, MARGINALS, col("n"), most_sweeps=2).collect()
    assert shares(mixed, "lang", "weight") == pytest.approx(LANGUAGES)


def test_word_count_and_topic_use_full_text(spark):
    texts = {
        1: None,
        2: " a\xa0b\nc ",
        3: "word " * 100_000 + "MIT License",
        4: "see http://x @",
    }
    rows = (
        documents(spark, texts)
        .select("doc_id", word_count(), classify_topic())
        .collect()
    )
    expected = [
        (1, 0, "general"),
        (2, 2, "general"),
        (3, 100_002, "legal"),
        (4, 3, "technical"),
    ]
    assert sorted(map(tuple, rows)) == expected
