"""A text quality classifier: a two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from barscreen.llm.arrays import to_list_array
from barscreen.llm.network import Network
from barscreen.llm.tasks import bounded_sample, apply_in_blocks, share, utf8
from barscreen.llm.word_vectors import POOLED_PARTS, POOLED_WIDTH, WordVectors

ACCEPT_THRESHOLD = 0.3
_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network, about 4 MB in total regardless of corpus size."""

    vectors: WordVectors
    network: Network


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Flag a deterministic 20% of ids as the holdout set for model evaluation."""
    return crc32(col(doc_id).cast("string").cast("binary")) % _FOLDS == 0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all texts and the network on at most ``max_examples`` labelled ones.

    Labels other than 0 and 1, null ids and ids with no matching document are ignored. Labels are
    deduplicated by id, keeping the minimum. Null text is treated as empty. If only one class
    remains, every text scores the smoothed positive rate; if no labels remain, it scores 0.5.
    """
    vectors = WordVectors.learn(docs, text)
    texts_df = docs.select(col(doc_id).alias("id"), utf8(text).alias("text"))
    valid_labels_df = (
        labels.select(col(doc_id).alias("id"), col(label).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts_df, "id", "left_semi")
    )
    shared_vectors = share(docs.sparkSession, vectors)

    def extract_features(block: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(block) + 1) * POOLED_WIDTH,
            shared_vectors.value.pool(block).ravel(),
        )

    examples = (
        texts_df.join(
            broadcast(bounded_sample(valid_labels_df, "id", max_examples)), "id"
        )
        .withColumn(
            "features", apply_in_blocks(extract_features, "array<float>", col("text"))
        )
        .groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_WIDTH)
    )
    # Scale each pooled feature group to the same total variance, regardless of its width.
    gains = np.repeat(np.sqrt(max(POOLED_PARTS) / np.array(POOLED_PARTS)), POOLED_PARTS)
    return QualityModel(
        vectors, Network.fit(features, examples["label"].to_numpy(), gains, seed)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = ACCEPT_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so identical texts get the same score. Null text is
    treated as empty, empty input produces empty output, and existing columns with either name are
    replaced.
    """
    shared_model = share(docs.sparkSession, model)

    def score_block(block: pa.Array) -> pa.Array:
        probabilities = shared_model.value.network.probabilities(
            shared_model.value.vectors.pool(block)
        )
        # Round because floating-point error in a matrix product depends on the rows in the batch.
        return pa.array(probabilities.round(9))

    scored_df = docs.withColumn(
        "score", apply_in_blocks(score_block, "double", utf8(text))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
