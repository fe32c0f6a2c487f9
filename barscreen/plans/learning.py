"""Model training and scoring queries over the bar history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barscreen.models.alert_success import TRAIN, SuccessModel, label_alerts
from barscreen.models.anomalies import score_anomalies
from barscreen.models.clusters import cluster_shapes
from barscreen.models.neighbors import nearest_neighbors
from barscreen.models.shapes import extract_j_shapes
from barscreen.models.symbol_fits import fit_thresholds, fit_return_regression
from barscreen.operators.bars import clean_history
from barscreen.plans.common import load_daily_bars
from barscreen.session import checkpoint, new_work_folder
from barscreen.sources.tables import Tables
from barscreen.sources.versions import publish

TRAINING_CUTOFF = date(2025, 4, 1)


def similar_j_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's five nearest neighbors by the shape of its recent J line."""
    return nearest_neighbors(extract_j_shapes(load_daily_bars(spark, folder)))


def j_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign symbols to eight clusters by recent J shape and publish the centroids."""
    assignments, centroids = cluster_shapes(
        extract_j_shapes(load_daily_bars(spark, folder))
    )
    publish(centroids, new_work_folder(spark, "cluster-centres"))
    return assignments


def alert_success_model(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model on outcomes before ``cutoff``; predict alert success probabilities."""
    alerts = checkpoint(label_alerts(load_daily_bars(spark, folder), cutoff))
    model = SuccessModel.fit(alerts.filter(col("split") == TRAIN))
    model.save(spark, new_work_folder(spark, "success-model"))
    return model.score(alerts).drop("j", "prev_j")


def j_return_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress the five-bar forward return on J for each symbol."""
    return fit_return_regression(load_daily_bars(spark, folder))


def symbol_threshold_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-symbol thresholds and publish them with the latest signal they produce."""
    return publish(
        fit_thresholds(load_daily_bars(spark, folder)),
        new_work_folder(spark, "thresholds"),
    )


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each stored bar for anomalies such as bad ticks or a change in adjustment basis."""
    stored_bars = Tables(spark, folder).stored_bars
    return score_anomalies(
        clean_history(stored_bars, ["open", "high", "low", "close", "volume"])
    )
