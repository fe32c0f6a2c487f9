"""Tests for the models, using brute-force baselines, holdout data and injected anomalies."""

import random

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from barscreen.models.alert_success import SuccessModel
from barscreen.models.anomalies import score_anomalies
from barscreen.models.clusters import cluster_shapes
from barscreen.models.neighbors import LEAF_SIZE, split_into_leaves, nearest_neighbors
from barscreen.operators.skew import ROWS_PER_TASK_SETTING
from barscreen.plans import learning
from barscreen.plans.learning_sql import J_SHAPES, LABELLED_ALERTS
from barscreen.schemas import HISTORY
from tests.builders import bar, day, create_df, series
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_spark_rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["market_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def generate_random_walks(count: int, copies: int = 0) -> dict[str, list[float]]:
    """Generate ``count`` random walks keyed by symbol, plus ``copies`` duplicates of the first."""
    walks = (
        np.random.default_rng(count).normal(0, 15, (count, 20)).cumsum(axis=1).tolist()
    )
    return {f"s{i:05d}": walk for i, walk in enumerate(walks + walks[:1] * copies)}


def create_shapes_df(spark, shapes):
    return spark.createDataFrame(
        list(shapes.items()), "symbol string, shape array<double>"
    )


def compute_recall(neighbors, shapes: dict[str, list[float]]) -> float:
    """Validate the neighbor rows and return recall@5.

    A neighbor counts as a hit if it is no farther than the true fifth-nearest neighbor.
    """
    points = np.array(list(shapes.values()))
    k = min(5, len(shapes) - 1)
    hits = 0
    neighbors_pdf = pd.DataFrame(
        sorted(collect_spark_rows(neighbors)), columns=neighbors.columns
    )
    assert len(neighbors_pdf) == len(shapes) * k
    for symbol, rows in neighbors_pdf.groupby("symbol"):
        distances = dict(zip(shapes, np.linalg.norm(points - shapes[symbol], axis=1)))
        del distances[symbol]
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert rows.neighbor.is_unique and rows.distance.is_monotonic_increasing
        assert_allclose(
            rows.distance, [distances[name] for name in rows.neighbor], atol=1e-9
        )
        hits += (rows.distance <= sorted(distances.values())[k - 1] + 1e-6).sum()
    return hits / len(neighbors_pdf) if len(neighbors_pdf) else 1


def test_neighbor_recall_on_market_data(spark, folder):
    shapes = dict(fetch_sql_rows(folder, J_SHAPES))
    assert compute_recall(learning.similar_j_shapes(spark, folder), shapes) >= 0.95


def test_neighbor_recall_with_many_duplicate_shapes(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 400)
    shapes = generate_random_walks(1000, copies=500)
    assert (
        compute_recall(nearest_neighbors(create_shapes_df(spark, shapes)), shapes)
        >= 0.97
    )


@pytest.mark.parametrize("count", [8_000, 80_000])
def test_leaf_size_is_bounded_regardless_of_market_size(count):
    points = np.array(list(generate_random_walks(count).values()))
    leaves = list(split_into_leaves(points, LEAF_SIZE, np.random.default_rng(0)))
    assert sorted(np.concatenate(leaves)) == list(range(count))
    assert all(LEAF_SIZE // 2 <= len(leaf) <= LEAF_SIZE for leaf in leaves)


@pytest.mark.parametrize("count, copies", [(0, 0), (1, 0), (1, 2), (4, 0)])
def test_small_input_returns_all_other_shapes_as_neighbors(spark, count, copies):
    shapes = generate_random_walks(count, copies)
    assert (
        compute_recall(nearest_neighbors(create_shapes_df(spark, shapes)), shapes) == 1
    )


def assert_clusters_converged(members, shapes: dict[str, list[float]]) -> np.ndarray:
    """Assert that the cluster assignments are valid and converged, and return the centroids."""
    symbols, clusters, distances = map(np.array, zip(*collect_spark_rows(members)))
    points = np.array([shapes[symbol] for symbol in symbols])
    k = min(8, len(np.unique(points, axis=0)))
    assert sorted(symbols) == sorted(shapes) and set(clusters) == set(range(k))
    assert len({(*p, c) for p, c in zip(points, clusters)}) == len(
        {tuple(p) for p in points}
    )
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(k)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert_allclose(
        distances, centroid_distances[np.arange(len(points)), clusters], atol=1e-8
    )
    assert (centroid_distances.min(axis=1) ** 2).sum() >= 0.99 * (
        distances**2
    ).sum() - 1e-12
    return centroids


def test_clusters_converge_on_market_data(spark, folder):
    members = learning.j_shape_clusters(spark, folder)
    assert_clusters_converged(members, dict(fetch_sql_rows(folder, J_SHAPES)))


@pytest.mark.parametrize("count, copies", [(1, 3), (8, 50), (400, 200)])
def test_clusters_do_not_depend_on_order_or_partitioning(spark, count, copies):
    shapes = generate_random_walks(count, copies)
    members, centroids = cluster_shapes(create_shapes_df(spark, shapes))
    means = assert_clusters_converged(members, shapes)
    assert_allclose(
        [centroid for *_, centroid in sorted(collect_spark_rows(centroids))],
        means,
        atol=1e-9,
    )
    shuffled = create_shapes_df(spark, dict(reversed(shapes.items()))).repartition(3)
    assert_same_rows(cluster_shapes(shuffled).members, members)


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    shapes = generate_random_walks(30)
    initial_centroids = np.array(
        [*list(shapes.values())[:6], np.full(20, 1e6), np.full(20, -1e6)]
    )
    monkeypatch.setattr(
        "barscreen.models.clusters.pick_shapes", lambda *_: initial_centroids
    )
    assert_clusters_converged(
        cluster_shapes(create_shapes_df(spark, shapes)).members, shapes
    )


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def fit_reference_logistic_regression(alerts: pd.DataFrame) -> np.ndarray:
    """Fit on an intercept, J and the previous J with Newton's method and return probabilities."""
    features = np.column_stack([np.ones(len(alerts)), alerts.j, alerts.prev_j])
    weights = np.zeros(3)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        weights += np.linalg.lstsq(
            hessian, features.T @ (alerts.label - probabilities)
        )[0]
    return probabilities


def test_success_model_log_loss_on_training_and_holdout_sets(spark, folder):
    scored = learning.alert_success_model(spark, folder)
    labels_sql = f"SELECT * EXCLUDE (j, prev_j) FROM ({LABELLED_ALERTS})"
    assert_matches_sql(scored.drop("probability"), folder, labels_sql)

    with connect(folder) as conn:
        conn.register(
            "scored", scored.select("symbol", "date", "probability").toArrow()
        )
        alerts = conn.sql(
            f"FROM ({LABELLED_ALERTS}) JOIN scored USING (symbol, date)"
        ).df()
    assert alerts.probability.between(0, 1, inclusive="neither").all()
    alerts = (
        alerts.dropna(subset="label").astype({"label": float}).sort_values("signal")
    )
    train = alerts[alerts.split == "train"]
    holdout = alerts[alerts.split == "score"]
    reference_probs = np.concatenate(
        [
            fit_reference_logistic_regression(group)
            for _, group in train.groupby("signal")
        ]
    )
    assert (
        log_loss(train.label, train.probability)
        <= log_loss(train.label, reference_probs) + 1e-3
    )
    if len(holdout) >= 1000:
        baseline_loss = log_loss(holdout.label, train.label.mean())
        assert log_loss(holdout.label, holdout.probability) <= baseline_loss + 0.02


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0], [0, 0, 1, 1]])
def test_model_trained_on_few_alerts_scores_and_reloads(spark, tmp_path, labels):
    schema = "signal string, j double, prev_j double, label int"
    rows = [("BUY", float(i), -5.0, label) for i, label in enumerate(labels)]
    model = SuccessModel.fit(spark.createDataFrame(rows, schema).coalesce(1))
    model.save(spark, tmp_path)
    assert SuccessModel.load(spark, tmp_path) == model
    test_df = spark.createDataFrame(
        [("BUY", -1e9, -2e9, None), ("SELL", 90.0, 95.0, None)], schema
    )
    assert all(0 < row.probability < 1 for row in model.score(test_df).collect())


def test_injected_anomalies_are_detected_and_classified(spark):
    rng, rows = random.Random(4), []
    for code, volatility in (("calm", 0.01), ("wild", 0.1)):
        price = 20.0
        for i in range(1, 201):
            price *= 1 + rng.uniform(-2, 2) * volatility
            observed, volume = price, rng.uniform(800, 1200)
            if code == "calm":
                observed *= (1.18 if i == 50 else 1) * (0.5 if i >= 100 else 1)
                volume *= 500 if i == 150 else 1
            high = observed * (0.9 if (code, i) == ("wild", 20) else 1.01)
            rows.append(
                bar(i, (high, observed * 0.99, observed), code=code, volume=volume)
            )
    rows += [
        bar(1, code="single"),
        bar(1, (None, None, None), code="blank", volume=None),
    ]
    rows += [bar(i, (-1, -3, -2), code="negative") for i in range(5)]
    zero_crossing_closes = [i / 5 - 1.99 for i in range(200)]
    rows += series(
        [(close + 0.2, close - 0.2, close) for close in zero_crossing_closes],
        code="adjusted",
    )

    scores = score_anomalies(create_df(spark, rows, HISTORY))
    assert scores.where("score >= 0").count() == len(rows)
    assert_same_rows(
        scores.where("kind IS NOT NULL OR score >= 8").select("code", "date", "kind"),
        [
            ("blank", day(1), "missing_price"),
            ("calm", day(50), "bad_print"),
            ("calm", day(100), "basis_break"),
            ("calm", day(150), "odd_volume"),
            ("wild", day(20), "impossible"),
        ],
    )


@pytest.mark.parametrize("spoiled, kind", [(None, "missing_price"), (0, "impossible")])
def test_anomalies_are_detected_next_to_bars_with_invalid_close(spark, spoiled, kind):
    rng = random.Random(5)
    price = 20.0
    rows = []
    invalid_days = (49, 51, 99, 150)
    for i in range(1, 201):
        price *= 1 + rng.uniform(-0.02, 0.02)
        observed = price * (10 if i == 50 else 1) * (0.5 if i >= 100 else 1)
        prices = (
            (spoiled,) * 3
            if i in invalid_days
            else (observed * 1.01, observed * 0.99, observed)
        )
        rows.append(
            bar(i, prices, code="a", volume=spoiled if i in invalid_days else 1000)
        )
    flagged = score_anomalies(create_df(spark, rows, HISTORY)).where(
        "kind IS NOT NULL OR score >= 8"
    )
    assert_same_rows(
        flagged.select("date", "kind"),
        [
            (day(50), "bad_print"),
            (day(100), "basis_break"),
            *[(day(n), kind) for n in invalid_days],
        ],
    )
