"""Readers for the landing zone, where the feeds deliver JSON and CSV files.

Two implementations share one interface: a plain directory tree, and a ``raw_files`` table that logs
every landed version of every path with its content. Files are selected by a top-level directory and a
regex for the rest of the path.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.text import matches, anchor_pattern
from stintlake.sources import csv_text, files
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import materialize, create_small_dataframe

LANDING_COLUMNS = ("file_id", "file_path", "landed_at")

_URI_SCHEME_PATTERN = "^[^/]+:/+"


@dataclass(frozen=True)
class FilePattern:
    """A pattern for files under ``folder`` whose relative path matches the regex ``rest``."""

    folder: str
    rest: str

    def matches(self) -> Column:
        """Check whether ``file_path`` matches this pattern. The prefix filter allows predicate pushdown."""
        in_folder = F.col("file_path").startswith(f"{self.folder}/")
        return in_folder & matches("file_path", f"{self.folder}/(?:{self.rest})")

    def part(self, group: int) -> Column:
        """Extract a capture group of ``rest`` from ``file_path``."""
        return F.regexp_extract(
            "file_path", anchor_pattern(f"{self.folder}/(?:{self.rest})"), group
        )

    def number(self, group: int) -> Column:
        """Extract a capture group as an integer."""
        return self.part(group).try_cast("bigint")


@dataclass(frozen=True, kw_only=True)
class Landing(ABC):
    """Base class for landing zone readers. Files are selected from a listing before any content is read."""

    chosen: DataFrame | None = None
    since: datetime | None = None

    @abstractmethod
    def is_empty(self) -> bool:
        """Return whether the landing zone has no files."""

    @abstractmethod
    def listing(self, pattern: FilePattern) -> DataFrame:
        """Return the ``file_id``, ``file_path`` and ``landed_at`` of every known file version."""

    @abstractmethod
    def all_landings(self, pattern: FilePattern) -> DataFrame:
        """Return the :meth:`listing` columns and the ``content`` of every file version."""

    @abstractmethod
    def csv_headers(self, pattern: FilePattern) -> DataFrame:
        """Return the :meth:`listing` columns and a ``header`` parsed from each version's first non-blank line."""

    @abstractmethod
    def csv_blocks(self, pattern: FilePattern) -> DataFrame:
        """Read the current files as CSV blocks; see :mod:`stintlake.sources.csv_text`."""

    def current_listing(self, pattern: FilePattern) -> DataFrame:
        """List the latest version of each path by ``landed_at``, breaking ties by the highest ``file_id``."""
        latest_df = (
            self.listing(pattern)
            .groupBy("file_path")
            .agg(F.max(F.struct("landed_at", "file_id")).alias("latest"))
        )
        return latest_df.select("latest.file_id", "file_path", "latest.landed_at")

    def current_files(self, pattern: FilePattern) -> DataFrame:
        """Return the latest version of each path with its ``content``.

        The listing is materialized first so that the planner picks a join strategy based on its actual size.
        """
        filtered_landing = (
            self
            if self.chosen is not None
            else self.only(materialize(self.current_listing(pattern)))
        )
        return filtered_landing.all_landings(pattern)

    def only(self, listing_df: DataFrame, since: datetime | None = None) -> Landing:
        """Return a view restricted to the current file versions in ``listing_df``.

        ``since`` is their earliest landing time; scans skip files that landed before it.
        """
        return replace(self, chosen=listing_df.select("file_id"), since=since)

    def separable(self, blocks_df: DataFrame, partition_column: str) -> DataFrame:
        """Return blocks that can be read separately for each value of the path-derived ``partition_column``."""
        return blocks_df

    def _narrowed(self, df: DataFrame, pattern: FilePattern) -> DataFrame:
        df = df.filter(pattern.matches())
        if self.since is not None:
            is_recent = F.col("landed_at") >= F.lit(self.since.isoformat()).cast(
                "timestamp_ntz"
            )
            df = df.filter(is_recent | F.col("landed_at").isNull())
        return (
            df if self.chosen is None else df.join(self.chosen, "file_id", "left_semi")
        )


@dataclass(frozen=True)
class LandingLog(Landing):
    """A landing zone backed by a table with one row per file version."""

    log: DataFrame

    def is_empty(self) -> bool:
        return self.log.isEmpty()

    def listing(self, pattern: FilePattern) -> DataFrame:
        return self.all_landings(pattern).select(*LANDING_COLUMNS)

    def all_landings(self, pattern: FilePattern) -> DataFrame:
        return self._narrowed(self.log, pattern).select(*LANDING_COLUMNS, "content")

    def csv_headers(self, pattern: FilePattern) -> DataFrame:
        return self.all_landings(pattern).select(
            *LANDING_COLUMNS, csv_text.parse_header("content").alias("header")
        )

    def csv_blocks(self, pattern: FilePattern) -> DataFrame:
        return csv_text.files_to_blocks(self.current_files(pattern))

    def separable(self, blocks_df: DataFrame, partition_column: str) -> DataFrame:
        """Materialize the blocks by ``partition_column`` to avoid a full scan of the log for each value."""
        return materialize(blocks_df, partition_column)


@dataclass(frozen=True)
class LandingFolder(Landing):
    """A landing zone backed by a directory tree, which holds only current files.

    A file counts as a new version when its modification time or size changes.
    """

    spark: SparkSession
    root: str

    def is_empty(self) -> bool:
        return not any(files.list_files_recursively(self.spark, self.root))

    def listing(self, pattern: FilePattern) -> DataFrame:
        return self._with_empty_files(
            self._identified(self._reader().load(self.root, "binaryFile")), pattern
        )

    def all_landings(self, pattern: FilePattern) -> DataFrame:
        contents_df = self._identified(
            self._reader().text(self.root, wholetext=True),
            F.col("value").alias("content"),
        )
        return self._with_empty_files(contents_df, pattern)

    def current_files(self, pattern: FilePattern) -> DataFrame:
        return self.all_landings(pattern)

    def csv_headers(self, pattern: FilePattern) -> DataFrame:
        first_split_df = self._lines(pattern, skip_header=False).filter(
            F.col("offset") == 0
        )
        lines_by_file = first_split_df.withColumn(
            "order", F.monotonically_increasing_id()
        ).groupBy(*LANDING_COLUMNS)
        return lines_by_file.agg(
            csv_text.split_fields(F.min_by("value", "order")).alias("header")
        )

    def csv_blocks(self, pattern: FilePattern) -> DataFrame:
        """Return one block per line, so that large files are split across tasks, plus one empty block per file."""
        headers_df = materialize(
            self.csv_headers(pattern).select("file_path", "header")
        )
        lines_df = self._lines(pattern, skip_header=True).select(
            "file_path", F.array("value").alias("lines")
        )
        return lines_df.join(headers_df, "file_path").unionByName(
            headers_df.withColumn("lines", F.array())
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _lines(self, pattern: FilePattern, skip_header: bool) -> DataFrame:
        """Read non-blank lines as raw strings, using the CSV reader because it can skip each file's first line."""
        lines_df = self._reader().csv(
            self.root, "value string", sep="\x1e\x1f\x1e", quote="", header=skip_header
        )
        offset = F.col("_metadata.file_block_start").alias("offset")
        return self._narrowed(
            self._identified(lines_df, offset, F.col("value")), pattern
        )

    def _identified(self, df: DataFrame, *columns: Column) -> DataFrame:
        path = self._relative(F.col("_metadata.file_path"))
        mtime_micros = F.unix_micros("_metadata.file_modification_time")
        landed_at = F.timestamp_add(
            "MICROSECOND", mtime_micros, F.lit("1970-01-01").cast("timestamp_ntz")
        )
        file_id = F.xxhash64(path, "_metadata.file_size")
        return df.select(
            file_id.alias("file_id"),
            path.alias("file_path"),
            landed_at.alias("landed_at"),
            *columns,
        )

    def _with_empty_files(self, df: DataFrame, pattern: FilePattern) -> DataFrame:
        """Add rows with a null ``landed_at`` for zero-byte files, which Spark lists but returns no rows for."""
        scan_df = self._reader().load(self.root, "binaryFile")
        uris_df = create_small_dataframe(
            self.spark, ({"uri": uri} for uri in scan_df.inputFiles()), "uri string"
        )
        paths_df = uris_df.select(self._relative(F.col("uri")).alias("file_path"))
        empty_files_df = paths_df.join(
            self._identified(scan_df), "file_path", "left_anti"
        )
        empty_files_df = empty_files_df.withColumn("file_id", F.xxhash64("file_path"))
        return self._narrowed(
            df.unionByName(empty_files_df, allowMissingColumns=True), pattern
        )

    def _relative(self, uri: Column) -> Column:
        """Convert a file URI to a path relative to the root, regardless of how its scheme is written."""
        path = F.regexp_replace(
            F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))),
            _URI_SCHEME_PATTERN,
            "",
        )
        return F.substr(
            path,
            F.lit(
                len(
                    re.sub(
                        _URI_SCHEME_PATTERN,
                        "",
                        files.qualify_path(self.spark, self.root),
                    ).rstrip("/")
                )
                + 2
            ),
        )


def open_landing(spark: SparkSession, folder: str) -> Landing:
    """Return a :class:`LandingLog` if ``folder`` has a ``raw_files`` table, otherwise a :class:`LandingFolder`."""
    if not files.is_directory(spark, folder):
        raise FileNotFoundError(f"The input folder {folder} does not exist")
    lake = Lake(spark, folder)
    return (
        LandingLog(lake.read("raw_files"))
        if lake.has("raw_files")
        else LandingFolder(spark, folder)
    )
