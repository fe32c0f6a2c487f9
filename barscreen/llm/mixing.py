"""Mix a corpus to target token shares by iterative proportional fitting, in pure Spark SQL.

Documents with the same value in every dimension (source, language, topic) form a cell. Raking
rescales the cell weights to each dimension's targets in turn until all targets are met. Documents
are then sampled with probability proportional to those weights.
"""

import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    struct,
    transform,
    try_divide,
    when,
)

from barscreen.llm.tasks import unique_column_name, uniform
from barscreen.llm.words import WORD_PATTERN
from barscreen.operators.skew import rows_per_task, salted_join
from barscreen.session import checkpoint

# Lower-case keywords used to infer a topic for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("://", "password", "_key", "token"),
    "contact": ("@", "phone"),
}


@dataclass(frozen=True)
class TemperatureTargets:
    """Target shares proportional to each value's token count raised to ``exponent``.

    ``most_lift`` caps how much a value is upweighted relative to the largest one. Without the cap,
    the rarest value would limit how much of the corpus can be sampled.
    """

    exponent: float = 0.7
    most_lift: float = 1.5


@dataclass(frozen=True)
class Marginal:
    """A mixture dimension and the target token shares for its values.

    Explicit shares are normalized to sum to 1 over the values present. Unlisted values get 0.
    """

    dimension: Column | str
    shares: Mapping[object, float] | TemperatureTargets = TemperatureTargets()


def word_count(text: str = "text") -> Column:
    """Count words as a proxy for the token count before tokenization. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def classify_topic(
    text: str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword anywhere in the text, or ``general`` if none match."""

    def first_match(lowered: Column) -> Column:
        matches = [
            when(reduce(or_, map(lowered.contains, words)), topic)
            for topic, words in keywords.items()
        ]
        return coalesce(*matches, lit("general"))

    # Wrap the text in a single-element array so it is lower-cased once, not once per keyword.
    return transform(array(lower(text)), first_match)[0]


def mix_to_targets(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    token_budget: int | None = None,
    seed: int = 0,
    tolerance: float = 1e-4,
    most_sweeps: int = 50,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add each document's raked ``weight``, sampling ``probability`` and ``sampled`` flag.

    Weighted token counts sum to the corpus total and match every marginal within a relative
    ``tolerance``. If the targets conflict, a warning is issued and the last iteration's weights
    are used. The expected sample size is ``token_budget`` tokens or, if that is None or too
    large, the maximum the targets allow when sampling without replacement.

    Null is treated as a regular dimension value. Null or negative token counts are treated as 0,
    and a cell without tokens has weight 0. Sampling hashes ``seed`` and the id, so rows with the
    same id, including null, get the same random value. Empty input returns no rows. The three
    added columns overwrite existing columns with the same names.
    """
    keys = [f"value_{index}" for index in range(len(marginals))]
    # Wrap values in structs for null-safe equality, including in joins.
    key_cols = [
        struct(_to_column(m.dimension).alias("of")).alias(k)
        for m, k in zip(marginals, keys)
    ]
    cells = checkpoint(
        docs.select(*key_cols, greatest(tokens, lit(0)).alias("tokens"))
        .groupBy(*keys)
        .agg(F.sum("tokens").cast("double").alias("tokens"))
    )
    num_cells, corpus_tokens = cells.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0.0))
    ).first()
    fits_in_task = num_cells <= rows_per_task(docs.sparkSession)
    with_total = _total_in_single_partition if fits_in_task else _total_by_join
    for key, marginal in zip(keys, marginals):
        cells = _with_target(
            with_total(cells, key, col("tokens")), key, marginal.shares, corpus_tokens
        )
    cells = _rake(cells, keys, with_total, tolerance, most_sweeps)

    sampling_rate = 1 / (cells.agg(F.max("weight")).first()[0] or 1)
    if token_budget is not None and corpus_tokens:
        sampling_rate = min(sampling_rate, token_budget / corpus_tokens)
    weights = cells.select(struct(*keys).alias("cell"), "weight")
    rows = docs.select(struct(*key_cols).alias("cell"), struct("*").alias("row"))
    rows = rows.withColumn("id", col("row")[doc_id])
    if fits_in_task:
        weighted = rows.join(broadcast(weights), "cell")
    else:
        weighted = salted_join(rows, weights, ["cell"], ["id"])
    weight_col = unique_column_name(docs, "raked")
    probability = least(col(weight_col) * sampling_rate, lit(1.0))
    sampled = uniform(lit(seed), col(doc_id)) < probability
    return (
        weighted.select("row.*", col("weight").alias(weight_col))
        .withColumns(
            {"weight": col(weight_col), "probability": probability, "sampled": sampled}
        )
        .drop(weight_col)
    )


def _with_target(
    cells: DataFrame,
    key: str,
    shares: Mapping[object, float] | TemperatureTargets,
    corpus_tokens: float,
) -> DataFrame:
    """Replace ``total``, the observed token count per ``key`` value, with the target count."""
    total = col("total")
    if isinstance(shares, TemperatureTargets):
        max_total = lit(cells.agg(F.max(total)).first()[0] or 0.0)
        lift = F.pow(try_divide(max_total, total), 1 - shares.exponent)
        share = total * least(lift, lit(shares.most_lift))
    elif min(shares.values(), default=0) < 0:
        raise ValueError("a target share cannot be negative")
    else:
        cases = [
            when(col(key)["of"].eqNullSafe(v), float(s)) for v, s in shares.items()
        ]
        share = coalesce(*cases, lit(0.0))
    # Prorate each value's share across its cells so that it is counted only once.
    share_sum = cells.agg(F.sum(try_divide(share * col("tokens"), total))).first()[0]
    target = share * (corpus_tokens / share_sum if share_sum else 0.0)
    return checkpoint(cells.withColumn(f"target_{key}", target).drop("total"))


def _rake(
    cells: DataFrame,
    keys: Sequence[str],
    with_total: Callable[[DataFrame, str, Column], DataFrame],
    tolerance: float,
    most_sweeps: int,
) -> DataFrame:
    cells = cells.withColumn("weight", (col("tokens") > 0).cast("double"))
    for _ in range(most_sweeps):
        cells = cells.withColumn("miss", lit(0.0))
        for key in keys:
            has_weight = col("weight") > 0
            factor = when(has_weight, col(f"target_{key}") / col("total")).otherwise(
                1.0
            )
            cells = (
                with_total(cells, key, col("weight") * col("tokens"))
                .withColumn("miss", greatest("miss", F.abs(factor - 1)))
                .withColumn("weight", col("weight") * factor)
                .drop("total")
            )
        cells = checkpoint(cells)
        if cells.filter(col("miss") > tolerance / len(keys)).isEmpty():
            return cells
    warnings.warn(f"the targets were not all met in {most_sweeps} sweeps", stacklevel=3)
    return cells


def _total_by_join(cells: DataFrame, key: str, amount: Column) -> DataFrame:
    return cells.join(
        checkpoint(cells.groupBy(key).agg(F.sum(amount).alias("total"))), key
    )


def _total_in_single_partition(cells: DataFrame, key: str, amount: Column) -> DataFrame:
    """Add per-key totals without a shuffle, for cells already known to fit in one partition."""
    return cells.coalesce(1).withColumn(
        "total", F.sum(amount).over(Window.partitionBy(key))
    )


def _to_column(dimension: Column | str) -> Column:
    return col(dimension) if isinstance(dimension, str) else dimension
