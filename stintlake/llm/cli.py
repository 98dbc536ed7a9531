"""CLI for the corpus operators. Each command reads Parquet documents and writes its results to a new directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stintlake.llm.boilerplate import remove_boilerplate
from stintlake.llm.credentials import find_secrets, label_by_rules, learn_formats
from stintlake.llm.decontamination import drop_contaminated
from stintlake.llm.exact_duplicates import DuplicateRegister
from stintlake.llm.frames import write_table
from stintlake.llm.language import identify_languages, train_language_model
from stintlake.llm.mixing import MixingPolicy, compute_mixing_order
from stintlake.llm.near_duplicates import drop_near_duplicates
from stintlake.llm.odd_sketch import Similarity
from stintlake.llm.repeats import remove_repeats
from stintlake.llm.scoring import score_documents
from stintlake.llm.token_files import write_token_files
from stintlake.llm.tokenizing import Encoder
from stintlake.session import build_session


def boilerplate(
    spark: SparkSession,
    documents: str,
    output: str,
    min_sites: int = 10,
    site: str = "source",
) -> None:
    """Remove boilerplate lines that appear on many sites and write the cleaned documents."""
    write_table(
        remove_boilerplate(spark.read.parquet(documents), min_sites, site), output
    )


def exact_duplicates(
    spark: SparkSession, documents: str, output: str, register: str
) -> None:
    """Stream new files into the duplicate index in the register directory and write which row each group keeps."""
    index = DuplicateRegister(spark, documents, register)
    index.catch_up()
    write_table(index.decisions(), output)


def near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = Similarity.shingle_words,
    threshold: float = Similarity.threshold,
) -> None:
    """Deduplicate the corpus, writing one document per cluster of near duplicates."""
    write_table(
        drop_near_duplicates(
            spark.read.parquet(documents), Similarity(shingle_words, threshold)
        ),
        output,
    )


def repeats(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 100
) -> None:
    """Remove repeated passages, keeping the first occurrence, and write the cleaned documents."""
    write_table(
        remove_repeats(spark.read.parquet(documents), min_bytes).drop("kept_bytes"),
        output,
    )


def secrets(spark: SparkSession, documents: str, output: str) -> None:
    """Write the spans of the secrets detected in each document, without the secret values."""
    docs = spark.read.parquet(documents)
    write_table(
        find_secrets(docs, learn_formats(label_by_rules(docs), docs)).select(
            "doc_id", "secrets"
        ),
        output,
    )


def languages(
    spark: SparkSession, documents: str, output: str, labelled: str = ""
) -> None:
    """Write documents with their predicted language, training on the labelled dataset if given, else on the input."""
    model = train_language_model(spark.read.parquet(labelled or documents))
    write_table(identify_languages(spark.read.parquet(documents), model), output)


def scores(
    spark: SparkSession,
    documents: str,
    output: str,
    held_out: str = "false",
    order: int = 4,
) -> None:
    """Write each document's probability under a model trained on rows that do not match the held-out SQL predicate."""
    write_table(
        score_documents(spark.read.parquet(documents), F.expr(held_out), order), output
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    output: str,
    benchmark: str,
    window_words: int = 13,
) -> None:
    """Write the documents in which less than 5 percent of the words overlap with a benchmark."""
    write_table(
        drop_contaminated(
            spark.read.parquet(documents), spark.read.parquet(benchmark), window_words
        ),
        output,
    )


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    target_entropy: float = MixingPolicy.target_entropy,
    max_epochs: float = MixingPolicy.max_epochs,
) -> None:
    """Write a training order in which no source dominates."""
    write_table(
        compute_mixing_order(
            spark.read.parquet(documents), MixingPolicy(target_entropy, max_epochs)
        ),
        output,
    )


def tokens(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str,
    end_id: int,
    by_words: bool = False,
) -> None:
    """Write compressed token files. Word-level encoding is faster, but requires a tokenizer that drops whitespace."""
    write_token_files(
        spark.read.parquet(documents),
        output,
        Encoder.from_file(tokenizer, by_words),
        end_id,
    )


COMMANDS = (
    *(boilerplate, exact_duplicates, near_duplicates, repeats),
    *(secrets, languages, scores, decontaminate, mix, tokens),
)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per function. Required parameters become positional arguments, the rest become options."""
    parser = argparse.ArgumentParser(
        prog="stintlake.llm", description="Text corpus jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default spark-submit or the Spark defaults decide",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for param in parameters:
            arg_kwargs = (
                {"action": "store_true"}
                if param.annotation is bool
                else {"type": param.annotation}
            )
            if param.default is param.empty:
                subparser.add_argument(param.name, **arg_kwargs)
            else:
                option = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=param.default,
                    help="default: %(default)r",
                    **arg_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    master = arguments.pop("master")
    job(build_session(master), **arguments)
