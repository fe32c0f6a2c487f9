"""Exact medians that scale to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    median,
    shiftright,
    sort_array,
    try_divide,
    when,
)

from barscreen.functions.values import finite_or_null
from barscreen.operators.skew import find_hot_keys, rows_per_task
from barscreen.session import checkpoint

_NUM_BINS = 4096


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    column: str,
    alias: str,
) -> DataFrame:
    """Compute ``aggregates`` and the exact median of non-null ``column`` (as ``alias``) per group.

    Spark's ``median`` collects a group's values in one task, so it is used only if there are no hot
    keys. Otherwise the median is found by iterative histogram refinement, which broadcasts one row
    per group, so ``keys`` must be non-null and low-cardinality, such as dates.
    """
    df = checkpoint(df)
    if find_hot_keys(df, keys) is None:
        return df.groupBy(*keys).agg(*aggregates, median(column).alias(alias))
    values = df.select(*keys, col(column).alias("value")).dropna(subset="value")
    medians = _median_by_histogram(values, list(keys)).withColumnRenamed(
        "median", alias
    )
    return df.groupBy(*keys).agg(*aggregates).join(medians, list(keys), "left")


def _median_by_histogram(values: DataFrame, keys: list[str]) -> DataFrame:
    """Find each group's median by narrowing a bracket until it converges or can be sorted.

    A bracket is the interval from ``low`` to ``high``. It contains ``size`` of the group's
    ``total`` values, and ``below`` counts the values less than ``low``.
    """
    is_unresolved = col("low") < col("high")
    is_oversized = is_unresolved & (col("size") > rows_per_task(values.sparkSession))
    brackets = checkpoint(
        values.groupBy(*keys).agg(
            count("*").alias("total"),
            lit(0).cast("long").alias("below"),
            *_bracket_aggregates(),
        )
    )
    while not (oversized := brackets.filter(is_oversized)).isEmpty():
        brackets = checkpoint(
            brackets.filter(~is_oversized).unionByName(
                _narrow_brackets(values, oversized, keys)
            )
        )

    lower, upper = (
        get("ordered", (rank - col("below")).cast("int")) for rank in _median_ranks()
    )
    sort_based_medians = (
        _filter_to_brackets(values, brackets.filter(is_unresolved), keys)
        .groupBy(*keys, "total", "below")
        .agg(sort_array(collect_list("value")).alias("ordered"))
        .select(*keys, ((lower + upper) / 2).alias("median"))
    )
    return sort_based_medians.union(
        brackets.filter(~is_unresolved).select(*keys, "low")
    )


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, keys: list[str]
) -> DataFrame:
    """Split each bracket into bins and keep the bin that contains the median.

    The endpoints get their own bins, so the bracket shrinks for any distribution.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    position = coalesce(finite_or_null(try_divide(value - low, high - low)), lit(0.0))
    bin_no = (
        when(value == low, -1)
        .when(value == high, _NUM_BINS + 1)
        .otherwise(position * _NUM_BINS)
    )
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("bin"))
    lower_rank, upper_rank = _median_ranks()
    median_bins = (
        _filter_to_brackets(values, brackets, keys)
        .groupBy(*keys, "total", "below", floor(bin_no).alias("bin"))
        .agg(*_bracket_aggregates())
        .withColumn("below", col("below") + running_count - col("size"))
        .filter(
            (col("below") <= upper_rank) & (col("below") + col("size") > lower_rank)
        )
    )
    # If the middle values span two bins, average the lower bin's max and the upper bin's min.
    resolved_median = when(count("*") > 1, (F.min(high) + F.max(low)) / 2)
    return median_bins.groupBy(*keys, "total").agg(
        F.min("below").alias("below"),
        F.sum("size").alias("size"),
        coalesce(resolved_median, F.min(low)).alias("low"),
        coalesce(resolved_median, F.max(high)).alias("high"),
    )


def _filter_to_brackets(
    values: DataFrame, brackets: DataFrame, keys: list[str]
) -> DataFrame:
    joined = values.join(broadcast(brackets), keys)
    return joined.filter(col("value").between(col("low"), col("high")))


def _bracket_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _median_ranks() -> tuple[Column, Column]:
    """Return the zero-based ranks of a group's two middle values (equal if the count is odd)."""
    return shiftright(col("total") - 1, 1), shiftright("total", 1)
