"""Tests for the quality classifier on held-out rows. Negatives are corrupted synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from barscreen.llm.network import Network, fit_temperature
from barscreen.llm.quality import score_quality, train_quality_model
from barscreen.llm.word_vectors import DIMENSIONS, WordVectors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(9)),
)


def test_detects_low_quality_text_in_held_out_rows(spark):
    texts = {
        doc_id: generate_text(doc_id, 20 + doc_id % 90, vocabulary=300)
        for doc_id in range(600)
    }
    texts |= {
        doc_id: TEXT_CORRUPTIONS[doc_id % 3](texts[doc_id])
        for doc_id in range(0, 600, 4)
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    labels += [(1, 1), (None, 0), (401, None), (402, 7), (9999, 0)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=700),
        (None, texts[401]),
        (401, texts[401]),
    ]
    edge_cases += [
        (800, generate_text(0, 100_000, vocabulary=300)),
        (801, f"{texts[1]} {texts[0] * 999}"),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts.items(), *edge_cases]))

    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    rows = score_quality(docs, model).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(texts) + len(edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert np.mean([(scores[n] >= 0.3) == (n % 4 > 0) for n in range(400, 600)]) >= 0.98
    assert (
        scores[700] == scores[701] and scores[None] == scores[401] and scores[801] < 0.3
    )


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    pet_texts = [f"the {pet} sleeps" for pet in ("cat", "dog")]
    texts = dict(enumerate([*pet_texts, "buy shares now", None] * 5))
    vectors = WordVectors.learn(documents(spark, texts, 1))
    assert (vectors.table == WordVectors.learn(documents(spark, texts, 4)).table).all()
    cat, dog, shares = (
        vectors.pool(pa.array([b"cat", b"dog", b"shares"]))[:, :DIMENSIONS] / 127
    )
    assert cat @ dog > 0.95 and abs(cat @ shares) < 0.5


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = Network.fit(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


@pytest.mark.parametrize("labels, share", [([], 0.5), ([1, 1], 0.75), ([0, 0, 0], 0.2)])
def test_predicts_smoothed_prior_when_a_class_is_missing(labels, share):
    network = Network.fit(np.ones((len(labels), 3)), np.array(labels, int))
    assert network.probabilities(np.eye(3)) == pytest.approx([share] * 3)
