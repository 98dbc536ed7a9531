"""Tests for the built-in corpus queries against their SQL definitions, and for the pipeline on synthetic data."""

import os
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stintlake.llm import definitions, queries
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, collect_sorted_rows, write_documents

SQL_DEFINITIONS = {
    queries.boilerplate_removal: definitions.BOILERPLATE_REMOVAL_SQL,
    queries.near_duplicates: definitions.NEAR_DUPLICATES_SQL,
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION_SQL,
    queries.exact_duplicates: definitions.EXACT_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                os.path.join(sample_dir, f"{table_name}.parquet")
            ).create_view(table_name)
        expected = pa.table(connection.sql(SQL_DEFINITIONS[query]))
    assert_same_rows(query(spark, sample_dir), expected)


def test_language_identification_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        queries.read_table(spark, sample_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.95
    )


def write_corpus(directory, rows, benchmark_texts):
    write_documents(directory / "documents.parquet", rows)
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(benchmark), directory / "benchmark.parquet")
    return str(directory)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 20)
    large_source = [
        (doc_id, generate_text(rng, 60), "one", "large") for doc_id in range(100, 190)
    ]
    small_source = [
        (doc_id, generate_text(rng, 60, ("xy", "zzy", "qa")), "two", None)
        for doc_id in range(10)
    ]
    bad_rows = [
        (20, None),
        (21, "1 2 3"),
        (22, small_source[0][1]),
        (23, f"{small_source[1][1]} more"),
        (24, f"{benchmark_text}, it says"),
    ]
    data_dir = write_corpus(
        tmp_path,
        [
            *large_source,
            *small_source,
            small_source[2],
            *bad_rows,
            (None, generate_text(rng, 60)),
        ],
        [benchmark_text],
    )
    output_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "start", "doc_id", "n_tokens"
    )
    output_ids = [doc_id for _, doc_id, _ in output_rows]
    assert not set(output_ids) & {doc_id for doc_id, _ in bad_rows}
    assert all(output_ids.count(doc_id) >= 2 for doc_id in (None, *range(10)))
    assert (
        0 < sum(doc_id in output_ids for doc_id, *_ in large_source) < len(large_source)
    )
    assert [start + n_tokens for start, _, n_tokens in output_rows[:-1]] == [
        start for start, *_ in output_rows[1:]
    ]


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
