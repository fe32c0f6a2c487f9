"""Queries that run each corpus operator on a full table from a folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from barscreen.llm import bpe
from barscreen.llm.html_extraction import extract_main_text, train_extractor
from barscreen.llm.jaccard_join import jaccard_components
from barscreen.llm.mixing import Marginal, mix_to_targets, classify_topic, word_count
from barscreen.llm.neighbours import build_index, nearest_neighbours
from barscreen.llm.quality import is_held_out, score_quality, train_quality_model
from barscreen.llm.sharding import shuffle_into_shards, write_shards
from barscreen.llm.substring_dedup import remove_repeated_passages
from barscreen.llm.suffix_dedup import remove_repeated_bytes
from barscreen.llm.tasks import utf8
from barscreen.session import checkpoint, new_work_folder

NEIGHBOURS = 20
QUERY_EVERY = 20
SHARDS = 24


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``{folder}/{table}.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized_df = bpe.encode_and_decode(
        read_table(spark, folder, "documents"), bpe.vocabulary_path()
    )
    return tokenized_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding id."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(build_index(embeddings), queries, NEIGHBOURS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first, and report words removed per document."""
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and sample documents to balance sources, languages and topics."""
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        "lang",
        classify_topic().alias("topic"),
        word_count().alias("n_tokens"),
    )
    marginals = [Marginal("source"), Marginal("lang"), Marginal("topic")]
    return mix_to_targets(checkpoint(metadata_df), marginals, col("n_tokens"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents"))


def shard_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts and return a manifest."""
    sharded_df = shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS)
    return write_shards(sharded_df, new_work_folder(spark, "shards")).select(
        "doc_id",
        (length(utf8("text")).cast("long") + 8).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all copies of repeated 200-byte substrings and report bytes removed per document."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout labels."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _sha256(text: Column | str) -> Column:
    return sha2(utf8(text), 256)
