"""Predict the probability of alert success using logistic regression on point-in-time features."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, least, lit, when

from barscreen.functions.signals import is_hit
from barscreen.operators.backtest import SCORING_HORIZON, with_outcomes
from barscreen.operators.signals import filter_alerts, signal_history
from barscreen.schemas import BAR_KEY
from barscreen.settings import BUY, DEFAULT_BAND, SELL
from barscreen.sources.versions import publish, read_published

TRAIN, SCORE = "train", "score"

# A bad tick can push J into the thousands, so clip probabilities to this distance from 0 and 1.
_MIN_PROBABILITY = 1e-4


def label_alerts(
    bars: DataFrame, cutoff: date, horizon: int = SCORING_HORIZON
) -> DataFrame:
    """Return all alerts with ``split`` and ``label`` (1 for a hit, 0 for a miss, null if unknown).

    Only alerts whose outcome was known before ``cutoff`` go in the training split, so prices from
    the scoring period do not leak into the model.
    """
    alerts = filter_alerts(signal_history(with_outcomes(bars, {"": horizon})))
    label = is_hit(col("signal"), col("forward_return")).cast("int")
    split = when(label.isNotNull() & (col("end_date") < cutoff), TRAIN).otherwise(SCORE)
    return alerts.select(
        *BAR_KEY, "signal", "j", "prev_j", split.alias("split"), label.alias("label")
    )


@dataclass(frozen=True)
class SuccessModel:
    """Logistic regression weights by feature name. Scoring uses a native column expression."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, alerts: DataFrame) -> "SuccessModel":
        """Fit on alerts with a ``label``. Empty input gives a model that always predicts 0.5."""
        features = _build_features()
        if alerts.isEmpty():
            return cls(dict.fromkeys(features, 0.0))
        vector = array_to_vector(array(*features.values()))
        model = LogisticRegression(family="binomial", fitIntercept=False).fit(
            alerts.select(vector.alias("features"), "label")
        )
        return cls(dict(zip(features, model.coefficients.toArray().tolist())))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuccessModel":
        """Load the latest model saved to ``path``."""
        return cls(read_published(spark, path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a single-row table."""
        columns = [lit(weight).alias(name) for name, weight in self.weights.items()]
        publish(spark.range(1, numPartitions=1).select(*columns), path)

    def score(self, alerts: DataFrame) -> DataFrame:
        """Add ``probability`` to batch or streaming alerts with ``signal``, ``j`` and ``prev_j``."""
        log_odds = sum(
            self.weights[name] * feature for name, feature in _build_features().items()
        )
        probability = least(1 / (1 + exp(-log_odds)), lit(1 - _MIN_PROBABILITY))
        return alerts.withColumn(
            "probability", greatest(probability, lit(_MIN_PROBABILITY))
        )


def _build_features() -> dict[str, Column]:
    """Build BUY and SELL features: intercept, J's depth past the threshold and its absolute change."""
    j = col("j")
    abs_j_change = F.abs(j - col("prev_j"))
    depths = {BUY: DEFAULT_BAND.oversold - j, SELL: j - DEFAULT_BAND.overbought}
    return {
        f"{signal.lower()}_{name}": when(col("signal") == signal, value).otherwise(0.0)
        for signal, depth in depths.items()
        for name, value in {
            "base": lit(1.0),
            "depth": depth,
            "turn": abs_j_change,
        }.items()
    }
