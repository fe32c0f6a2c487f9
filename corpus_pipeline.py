"""Convert raw documents to token IDs: filter, deduplicate documents and passages, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables. All but
the last return rows of ``docs`` and preserve its columns, regardless of their names. Empty input
produces empty output. Stages that run Python lower the session's Arrow batch size to bound the
executors' off-heap buffers; :func:`run` restores the original value.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from barscreen.llm import bpe
from barscreen.llm.jaccard_join import drop_near_duplicates
from barscreen.llm.mixing import Marginal, mix_to_targets, classify_topic, word_count
from barscreen.llm.quality import is_held_out, score_quality, train_quality_model
from barscreen.llm.queries import read_table
from barscreen.llm.substring_dedup import remove_repeated_passages
from barscreen.session import new_work_folder

# Smaller than the operator's default, since the workers also hold the other stages' models.
_BLOCK_SIZE = 3 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    The classifier is trained on the ``labels`` table in ``sf_dir``, excluding the 20% holdout set.
    If there are no labels, all documents are kept.
    """
    _use_small_batches(spark)
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    scored = score_quality(
        _select_inputs_with_document(docs, "text"), train_quality_model(docs, labels)
    )
    return scored.filter(col("predicted") == 1).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact or near duplicates.

    Texts with no words never match another document and are kept.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and short texts pass through unchanged.
    """
    _use_small_batches(spark)
    meta = struct("*").withField("text", lit("")).alias("document")
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", meta), block_size=_BLOCK_SIZE
    )
    updated = col("document").withField("text", col("text"))
    updated = updated.withField("n_chars", length("text").cast("long"))
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return (
        deduped.filter(~all_words_removed)
        .select(updated.alias("document"))
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to temperature-scaled source, language and topic shares. Null is its own category."""
    marginals = [Marginal("source"), Marginal("lang"), Marginal(classify_topic())]
    input_df = _select_inputs_with_document(docs, "doc_id", "source", "lang", "text")
    return (
        mix_to_targets(input_df, marginals, word_count())
        .filter("sampled")
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they round-trip. Null text yields no tokens."""
    _use_small_batches(spark)
    return bpe.encode_and_decode(docs, bpe.vocabulary_path()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("decodes_back"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_folder(spark, "corpus")
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES)
    try:
        for name, stage in STAGES:
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{folder}/{name}")
            docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, original_batch_bytes)
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Set the Arrow batch size just below the block size, so that batches are rarely split."""
    spark.conf.set(_ARROW_BATCH_BYTES, _BLOCK_SIZE * 15 // 16)


def _select_inputs_with_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as ``document``, so operators cannot overwrite it."""
    return docs.select(*input_cols, struct("*").alias("document"))
