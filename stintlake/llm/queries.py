"""Queries that run the corpus operators with standard settings, as functions of ``(spark, data_dir)``.

Each query reads the full ``documents`` table in ``data_dir`` and reports on every document. Large outputs, such as
cleaned text, are returned as digests; call the operator directly to get the full output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.llm.boilerplate import remove_boilerplate
from stintlake.llm.credentials import (
    INFERRED_KIND,
    SECRET_RULES,
    find_secrets,
    label_by_rules,
    learn_formats,
)
from stintlake.llm.decontamination import find_contamination
from stintlake.llm.exact_duplicates import DuplicateRegister
from stintlake.llm.frames import materialize
from stintlake.llm.language import identify_languages, train_language_model
from stintlake.llm.mixing import compute_mixing_order
from stintlake.llm.near_duplicates import find_near_duplicate_groups
from stintlake.llm.odd_sketch import Similarity
from stintlake.llm.repeats import remove_repeats
from stintlake.llm.scoring import score_documents
from stintlake.llm.token_files import read_token_files, write_token_files
from stintlake.llm.tokenizing import Encoder
from stintlake.sources.workspace import generate_output_path

# A tokenizer that drops whitespace, lowercases and splits off punctuation, and its end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold of a hash split by id. Null ids belong to every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(True),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from every document."""
    return remove_boilerplate(read_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets, using the rules and the formats learned from their matches."""
    docs = read_table(spark, data_dir)

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    rule_matches = F.filter("secrets", lambda secret: secret.kind != INFERRED_KIND)
    return find_secrets(docs, learn_formats(label_by_rules(docs), docs)).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in SECRET_RULES),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(INFERRED_KIND),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one fifth of the documents held out."""
    docs = read_table(spark, data_dir).withColumn("held_out", _is_in_fold(0, 5))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a source-balanced training order with a token budget equal to the corpus size."""
    return compute_mixing_order(read_table(spark, data_dir))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of 100 bytes or more that occur earlier."""
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under count-based models fit with one seventh of the documents held out."""
    return score_documents(read_table(spark, data_dir), held_out=_is_in_fold(2, 7))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the ``benchmark`` table, and with which items."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group by streaming the table into a new duplicate index."""
    index = DuplicateRegister(
        spark,
        f"{data_dir}/documents.parquet",
        generate_output_path(spark, "duplicates"),
    )
    index.catch_up()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return index.decisions().select("doc_id", "keep_id", "group_size", "kept", digest)


def export_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files to a new directory, then read back each document's location and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = generate_output_path(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        output_dir,
        Encoder.from_file(tokenizer_path, by_words=True, fold=True),
        END_ID,
    )
    return materialize(
        read_token_files(docs.sparkSession, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents to new token files and return each document's location and checksum."""
    return export_tokens(read_table(spark, data_dir))
