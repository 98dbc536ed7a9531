"""Incremental exact deduplication of a document directory using stateful streaming. No Python runs on the executors."""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.llm.frames import salted_join, materialize
from stintlake.session import changed_settings
from stintlake.sources import files
from stintlake.sources.workspace import collect_if_small, create_small_dataframe
from stintlake.streaming.runner import StreamOptions, start

# Maximum number of paths in the file-pruning filter used to fetch texts; above this, the whole directory is scanned.
MAX_NAMED_FILES = 10_000

# RocksDB would otherwise preallocate megabytes of disk for every state store partition, even a nearly empty one.
_DISABLE_FALLOCATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_DOCUMENT_REF_TYPE = f"struct<doc_id: bigint, locator: {_LOCATOR_TYPE}>"
_TABLE_SCHEMAS = {
    "arrivals": f"digest binary, doc_id bigint, locator {_LOCATOR_TYPE}",
    "groups": f"digest binary, count bigint, keeper {_DOCUMENT_REF_TYPE}, original {_LOCATOR_TYPE}",
    "checks": f"digest binary, doc_id bigint, locator {_LOCATOR_TYPE}, differing binary",
}


def _normalized_content() -> Column:
    """Return the bytes used for comparison: the text with A-Z lowercased and null treated as empty."""
    text = F.coalesce("text", F.lit(""))
    # lower() is much faster than translate(), but also lowercases non-ASCII letters, so use it only on ASCII text.
    ascii_fast_path = F.when(F.length(text) == F.octet_length(text), F.lower(text))
    return ascii_fast_path.otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    ).cast("binary")


def _row_locator() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def _group_aggregates() -> list[Column]:
    return [
        F.count("*").alias("count"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
    ]


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 hash of ``content``. This is the default digest function."""
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class DuplicateRegister:
    """An incremental index of the exact duplicates in ``source``, a Parquet file or an append-only directory.

    Streaming state is stored in RocksDB and never expires. It holds no text: for each digest it stores only the row
    count, the id of the row to keep, and the *locator* (file path and row index) of the first row seen. When a digest
    recurs, the full content of the new rows is compared with the content at that locator. Hash collisions therefore
    never merge different texts, even with a weak ``digest``, but source files must be immutable once they have landed.

    ``folder`` holds the checkpoints and three append-only tables: ``arrivals`` has each row's digest and locator,
    ``groups`` is the state changelog, and ``checks`` has the result of each content comparison.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, files_per_batch: int = 10_000) -> None:
        """Process the files that have landed since the last call. Safe to retry after a failure."""
        source_reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        digest = self.digest(_normalized_content()).alias("digest")
        digests = source_reader.parquet(self._feed()).select(
            digest, "doc_id", _row_locator().alias("locator")
        )
        arrivals_writer = digests.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/arrivals"
        )
        arrivals_writer.trigger(availableNow=True).start(
            f"{self.folder}/arrivals", "parquet"
        ).awaitTermination()

        arrivals_reader = self.spark.readStream.schema(
            _TABLE_SCHEMAS["arrivals"]
        ).option("maxFilesPerTrigger", files_per_batch)
        arrivals = arrivals_reader.parquet(f"{self.folder}/arrivals").withColumn(
            "batch_time", F.current_timestamp()
        )
        first_locator = F.min(F.struct("batch_time", "locator"))["locator"].alias(
            "original"
        )
        state = arrivals.groupBy("digest").agg(*_group_aggregates(), first_locator)
        with changed_settings(self.spark, _DISABLE_FALLOCATE_CONF):
            query = start(
                state,
                self._record,
                f"{self.folder}/checkpoints/state",
                StreamOptions(),
                "update",
            )
        query.awaitTermination()

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` for each indexed row.

        Texts are duplicates if they are identical after lowercasing A-Z; null equals empty. Exactly one row per group
        is kept: the one with the largest id, where null sorts lowest and ties are broken by the largest locator.
        """
        latest = (
            self._table("groups")
            .groupBy("digest")
            .agg(F.max(F.struct("count", "keeper")).alias("latest"))
        )
        groups = materialize(latest.select("digest", "latest.*"))
        joined = salted_join(
            self._table("arrivals"), groups, "digest", "locator", counts=groups
        )
        group = F.coalesce("regrouped", F.struct("count", "keeper"))
        return joined.join(self._regrouped(), "locator", "left").select(
            "doc_id",
            group["keeper"]["doc_id"].alias("keep_id"),
            group["count"].alias("group_size"),
            (group["keeper"]["locator"] == F.col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _record(self, updates: DataFrame, _: int) -> None:
        """Verify a micro-batch's digest matches, then append its state updates.

        A replayed batch finds no unchecked rows and appends the same updates again.
        """
        updates = materialize(updates)
        matches = updates.filter(F.col("count") > 1).select(
            "digest", "count", "original"
        )
        candidates = salted_join(
            self._table("arrivals"), matches, "digest", "locator", counts=matches
        )
        unchecked = materialize(
            candidates.join(self._table("checks").select("locator"), "locator", "anti")
        )
        contents = self._contents(
            unchecked.select("locator").union(matches.select("original")).distinct()
        )
        originals = contents.select(
            F.col("locator").alias("original"), F.col("content").alias("expected")
        )
        pairs = salted_join(
            unchecked.join(contents, "locator"),
            originals,
            "original",
            "locator",
            counts=matches,
        )
        mismatch = F.when(
            F.col("content") != F.col("expected"), F.col("content")
        ).alias("differing")
        pairs.select("digest", "doc_id", "locator", mismatch).write.parquet(
            f"{self.folder}/checks", "append"
        )
        updates.write.parquet(f"{self.folder}/groups", "append")

    def _contents(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalized content at each locator."""
        documents = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        file_rows = collect_if_small(
            locators.select("locator.file").distinct(), MAX_NAMED_FILES
        )
        if file_rows is not None:
            documents = documents.filter(
                F.col("_metadata.file_path").isin([row.file for row in file_rows])
            )
        matched = documents.select(_row_locator().alias("locator"), "text").join(
            locators, "locator"
        )
        return materialize(
            matched.select("locator", _normalized_content().alias("content"))
        )

    def _regrouped(self) -> DataFrame:
        """Resolve hash collisions by regrouping the affected rows by their content."""
        checks = self._table("checks")
        collisions = (
            checks.filter(F.col("differing").isNotNull()).select("digest").distinct()
        )
        colliding_rows = checks.join(materialize(collisions), "digest").withColumn(
            "text", F.struct("digest", "differing")
        )
        groups = colliding_rows.groupBy("text").agg(
            F.struct(*_group_aggregates()).alias("regrouped")
        )
        return colliding_rows.join(materialize(groups), "text").select(
            "locator", "regrouped"
        )

    def _table(self, name: str) -> DataFrame:
        if not files.exists(self.spark, f"{self.folder}/{name}"):
            return create_small_dataframe(self.spark, [], _TABLE_SCHEMAS[name])
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}"
        )

    def _feed(self) -> str:
        """Return the path to stream from. File streams need a directory or glob, so a single file becomes a glob."""
        if not files.exists(self.spark, self.source):
            raise FileNotFoundError(f"There are no documents at {self.source}")
        return (
            self.source
            if files.is_directory(self.spark, self.source)
            else re.sub(r"([^/]+)$", r"{\1}", self.source)
        )
