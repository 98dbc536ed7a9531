"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return rows of ``docs`` with their columns unchanged, regardless of column names. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlake.llm.decontamination import drop_contaminated
from stintlake.llm.frames import materialize
from stintlake.llm.language import filter_by_language, train_language_model
from stintlake.llm.mixing import mix_sources
from stintlake.llm.near_duplicates import drop_near_duplicates
from stintlake.llm.queries import export_tokens, read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that clearly match no known language.

    Null texts and texts with no letters are dropped. A missing label or id does not cause a document to be dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles.

    Rows with no id or no words are not clustered and are kept. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir`` by 5% or more. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones. Upsampled copies keep their id.

    A null source is treated as a separate source. Rows with the same id, text and source count as one document.
    """
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files and return its location and checksum. A null text writes only the end token."""
    return export_tokens(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
