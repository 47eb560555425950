"""Tests for the built-in jobs and the pipeline on sample and synthetic corpora."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barwright.llm import queries, queries_sql
from barwright.llm.centroids import unit
from barwright.llm.inputs import read_table
from barwright.session import stage_as_parquet
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, documents, mutate_words, generate_words


@pytest.fixture(scope="module")
def corpus(sample_market) -> str:
    return str(sample_market)


@pytest.mark.parametrize("name", ["near_duplicates", "warc_round_trip"])
def test_job_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.substring_dedup, "documents"),
        (queries.license_scan, "documents"),
        (queries.decontamination, "documents"),
        (queries.bpe_round_trip, "documents"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_job_returns_one_row_per_input_row(spark, corpus, job, table):
    ids = pq.read_table(f"{corpus}/{table}.parquet")[0]
    assert sorted(job(spark, corpus).toArrow()[0].to_pylist()) == sorted(
        ids.to_pylist()
    )


def test_held_out_documents_score_above_unigram_baseline(spark, corpus):
    held_out = queries.language_model_scores(spark, corpus).where("held_out").toPandas()
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_language_id_is_accurate_on_held_out_documents(spark, corpus):
    held_out = queries.language_id(spark, corpus).where("held_out")
    rows = held_out.join(read_table(spark, corpus, "documents"), "doc_id").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.98 and rows.rejected.mean() < 0.02


def test_nearest_neighbours_meets_recall_target(spark, large_market):
    table = pq.read_table(large_market / "embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = unit(np.array(table["embedding"].to_pylist()))
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[q], v)
        for q in query_indices
        for v in ids[np.argsort(-vectors @ vectors[q])[1:6]]
    }
    actual = queries.nearest_neighbours(spark, str(large_market)).toPandas()
    assert len(actual) == len(expected)
    assert len(expected & set(zip(actual.query_id, actual.vec_id))) >= 0.9 * len(
        expected
    )


def write_corpus(spark, corpus_dir, texts: list, benchmark_items: list):
    docs = documents(spark, texts).withColumns(
        {"lang": F.lit("aa"), "n_chars": F.length("text")}
    )
    docs = corpora.with_conflicting_columns(
        docs, "score", "rejected", "removed_words", "row"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    documents(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return read_table(spark, corpus_dir, "documents")


def test_each_stage_filters_documents_and_preserves_schema(spark, tmp_path):
    original = generate_words(1, 200)
    benchmark_item = generate_words(2, 30)
    texts = [
        original,
        None,
        "1234 5678",
        mutate_words(original, 100),
        generate_words(3, 100) + original[:60],
        original[100:170],
        generate_words(4, 100) + benchmark_item,
        generate_words(5, 100),
    ]
    docs = write_corpus(spark, tmp_path, texts, [benchmark_item])
    schema, ids_by_stage = docs.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_as_parquet(stage(spark, docs, str(tmp_path)))
        assert docs.schema == schema and corpora.preserves_conflicting_columns(
            docs.collect()
        )
        ids_by_stage.append(sorted(collect_by_id(docs)))
    assert ids_by_stage == [
        [0, 3, 4, 5, 6, 7],
        [0, 4, 5, 6, 7],
        [0, 4, 6, 7],
        [0, 4, 7],
    ]
    trimmed_doc = collect_by_id(docs)[4]
    assert trimmed_doc.text == " ".join(
        generate_words(3, 100)
    ) and trimmed_doc.n_chars == len(trimmed_doc.text)
    encoded = collect_by_id(
        corpus_pipeline.encode_and_decode(spark, docs, str(tmp_path))
    )
    assert sorted(encoded) == [0, 4, 7] and all(
        row.n_tokens >= 100 for row in encoded.values()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
