"""Shape features. A shape is the vector of a symbol's most recent J values."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lead, size, xxhash64

from barscreen.operators.indicators import kdj
from barscreen.operators.series import SYMBOL_KEYS, series_window, pack_series
from barscreen.settings import DEFAULT_PERIODS, Periods


def extract_j_shapes(
    bars: DataFrame, length: int = 20, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return ``symbol, shape`` for symbols whose last ``length`` bars all have a non-null J."""
    flagged = bars.withColumn(
        "is_recent", lead("date", length).over(series_window()).isNull()
    )
    recent = kdj(flagged, periods).filter("is_recent").dropna(subset="j")
    series = pack_series(recent, SYMBOL_KEYS, ["j"]).filter(size("bars") == length)
    return series.select("symbol", col("bars.j").alias("shape"))


def pick_shapes(shapes: DataFrame, sample_size: int) -> np.ndarray:
    """Return a deterministic uniform sample of up to ``sample_size`` distinct shapes."""
    sample = (
        shapes.select("shape")
        .distinct()
        .orderBy(xxhash64("shape"), "shape")
        .limit(sample_size)
    )
    return np.array([row.shape for row in sample.collect()])


def to_matrix(shapes: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of shapes to a matrix with one shape per row."""
    return shapes.flatten().to_numpy(zero_copy_only=False).reshape(len(shapes), -1)
