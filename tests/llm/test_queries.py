"""Tests for the corpus queries and pipeline on sample and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from barscreen.llm import bpe, queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

EXPECTED_SCHEMAS = {
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, "
    "decoded_sha256 string",
    queries.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, "
    "kept_sha256 string",
    queries.source_mixture: "doc_id bigint, source string, lang string, topic string, "
    "n_tokens bigint, weight double, probability double, sampled boolean",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.shard_listing: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    queries.repeated_bytes: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    corpus_pipeline.run: "doc_id bigint, lang string, source string, token_ids array<int>, "
    "n_tokens bigint, decodes_back boolean",
}


def read_column_by_id(folder: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def test_empty_tables_return_no_rows_with_expected_schema(
    spark, tmp_path, small_market_folder
):
    for table in ("documents", "embeddings", "labels", "pages"):
        schema = pq.read_schema(f"{small_market_folder}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")

    def run_query(query) -> tuple[str, list]:
        session = spark.newSession()
        conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
        result = query(session, str(tmp_path))
        assert session.conf.get(conf_key) == spark.conf.get(conf_key)
        return ", ".join(map(" ".join, result.dtypes)), result.collect()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run_query, EXPECTED_SCHEMAS)) == [
            (ddl, []) for ddl in EXPECTED_SCHEMAS.values()
        ]


@pytest.mark.parametrize("name", ["repeated_passages", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, market_folder, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{market_folder}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(queries_sql, name.upper())).fetchall()
    assert_same_rows(getattr(queries, name)(spark, market_folder), expected)


def test_token_digests_match_reference_tokenizer(spark, small_market_folder):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    expected = []
    for doc_id, text in read_column_by_id(
        small_market_folder, "documents", "text"
    ).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert_same_rows(queries.token_digests(spark, small_market_folder), expected)


def test_quality_predictions_are_accurate_on_held_out_split(spark, market_folder):
    rows = queries.quality_scores(spark, market_folder).collect()
    labels = read_column_by_id(market_folder, "labels", "quality")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct) > 0


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 80 + doc_id % 50, vocabulary=400)
        for doc_id in range(300)
    }
    low_quality_ids = set(range(0, 300, 5))
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in low_quality_ids
    }
    labels = [(doc_id, int(doc_id not in low_quality_ids)) for doc_id in texts]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    unique_text = generate_text("own", 70, vocabulary=400)
    texts |= {
        301: texts[1],
        302: replace_random_words(texts[2], 0, 1),
        303: f"{unique_text} {texts[3]}",
    }
    texts |= {304: f"{texts[4]} {texts[6]}"}
    extra_columns = {
        "lang": when(col("doc_id") % 3 > 0, "en"),
        "source": when(col("doc_id") % 4 > 0, "web").otherwise("books"),
        "n_chars": length("text").cast("long"),
        **dict.fromkeys(
            ["score", "predicted", "n_words", "weight", "sampled"], lit("own")
        ),
    }
    docs = documents(spark, [*texts.items(), (7, texts[7]), (None, None)]).withColumns(
        extra_columns
    )
    docs = with_conflicting_columns(docs)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert_conflicting_columns_preserved(rows := docs.collect())
        stage_outputs.append(
            {row.doc_id: row for row in rows if row.doc_id is not None}
        )

    filtered, doc_deduped, passage_deduped, mixed = stage_outputs
    assert texts.keys() - filtered.keys() == low_quality_ids
    assert filtered.keys() - doc_deduped.keys() == {301, 302}
    assert doc_deduped.keys() - passage_deduped.keys() == {304}
    changed = {
        i: (row.text, row.n_chars)
        for i, row in passage_deduped.items()
        if row != filtered[i]
    }
    assert changed == {303: (unique_text, len(unique_text))}
    assert (
        mixed.items() < passage_deduped.items()
        and len(mixed) > len(passage_deduped) / 2
    )
    tokenized = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert len(tokenized) == docs.count() and all(row.decodes_back for row in tokenized)
