"""Readers for the bulk CSV exports under ``export/BATCH/``, whose schemas are inferred from the files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.text import SCIENTIFIC, matches, read_flag, read_whole_number
from stintlake.functions.times import day_form_to_seconds, is_timedelta_string
from stintlake.sources import csv_text
from stintlake.sources.landing import FilePattern, Landing

# Maps each table to the path regex of its source files within a batch.
EXPORT_FILE_PATTERNS = {
    "laps_all": "laps_[0-9]{4}",
    "telemetry_all": "telemetry/telemetry_[0-9]{4}",
    "telemetry_laps_all": "telemetry/laps_[0-9]{4}",
    "circuits": "circuits",
    "drivers": "drivers",
    "pit_stops": "pit_stops",
    "race_results": "race_results",
    "lap_times": "lap_times",
    "session_laps": "session_laps",
    "lap_telemetry": "lap_telemetry",
}

# A table with more distinct column names than this indicates that files without a header row have landed.
MAX_COLUMNS = 10_000


class ValueType(IntFlag):
    """Bit flags for the value types observed in a column."""

    INTEGER = 1
    NUMBER = 2
    FLAG = 4
    DURATION = 8
    TEXT = 16


@dataclass(frozen=True)
class ExportColumn:
    """A column of an exported table and the value types observed in it."""

    name: str
    kinds: ValueType

    @property
    def is_duration(self) -> bool:
        """Whether any value is a timedelta string. If so, other values, such as ``NaT``, are treated as missing."""
        return ValueType.DURATION in self.kinds

    def typed(self, text: Column) -> Column:
        """Cast the string column to the narrowest type that preserves all of its values."""
        if self.is_duration:
            return day_form_to_seconds(text)
        if self.kinds == ValueType.INTEGER:
            return text.cast("bigint")
        if self.kinds in (ValueType.NUMBER, ValueType.NUMBER | ValueType.INTEGER):
            return text.cast("double")
        return read_flag(text) if self.kinds == ValueType.FLAG else text


def file_pattern_for_tables(
    tables: Iterable[str] = tuple(EXPORT_FILE_PATTERNS),
) -> FilePattern:
    """Return a pattern matching the source files of the given tables."""
    return FilePattern(
        "export",
        rf"[^/]+/(?:{'|'.join(EXPORT_FILE_PATTERNS[table] for table in tables)})\.csv",
    )


def with_table_name(
    rows: DataFrame, tables: Sequence[str] = tuple(EXPORT_FILE_PATTERNS)
) -> DataFrame:
    """Add a ``table_name`` column derived from each row's file path."""
    return rows.withColumn(
        "table_name",
        F.coalesce(
            *(
                F.when(file_pattern_for_tables([table]).matches(), table)
                for table in tables
            )
        ),
    )


def read_export_blocks(
    landing: Landing, tables: Sequence[str] = tuple(EXPORT_FILE_PATTERNS)
) -> DataFrame:
    """Read the current export files as CSV blocks with a ``table_name`` column."""
    return with_table_name(landing.csv_blocks(file_pattern_for_tables(tables)), tables)


def _infer_value_type(value: Column) -> Column:
    return (
        F.when(matches(value, "[+-]?[0-9]{1,18}"), ValueType.INTEGER.value)
        .when(matches(value, SCIENTIFIC), ValueType.NUMBER.value)
        .when(is_timedelta_string(value), ValueType.DURATION.value)
        .when(matches(value, "(?i)true|false"), ValueType.FLAG.value)
        .otherwise(ValueType.TEXT.value)
    )


def missing_header_condition(blocks_df: DataFrame) -> Column | None:
    """Return a predicate matching blocks from headerless files, or None if no table exceeds ``MAX_COLUMNS``.

    In a table over the limit, a file is headerless if its first line contains a number, a duration or a boolean.
    """
    column_counts_df = (
        blocks_df.select("table_name", F.explode("header"))
        .distinct()
        .groupBy("table_name")
        .count()
    )
    tables_over_limit = [
        row.table_name
        for row in column_counts_df.filter(F.col("count") > MAX_COLUMNS).collect()
    ]
    header_has_data = F.exists(
        "header", lambda name: _infer_value_type(name) != ValueType.TEXT.value
    )
    return (
        F.col("table_name").isin(tables_over_limit) & header_has_data
        if tables_over_limit
        else None
    )


def _collect_columns(columns: DataFrame) -> dict[str, list[ExportColumn]]:
    """Collect each table's column metadata to the driver. Its size does not grow with the row count."""
    columns_by_table = defaultdict(list)
    for row in sorted(columns.collect()):
        columns_by_table[row.table_name].append(
            ExportColumn(row.column_name, ValueType(row.kinds))
        )
    return dict(columns_by_table)


def infer_columns(blocks_df: DataFrame) -> dict[str, list[ExportColumn]]:
    """Infer each table's columns, sorted by name, from the union of its headers and all of its values."""
    patterns_df = csv_text.extract_value_patterns(blocks_df, "table_name")
    value_types_df = patterns_df.select(
        "table_name", "column_name", _infer_value_type(F.col("value")).alias("kind")
    )
    header_columns_df = blocks_df.select(
        "table_name", F.explode("header").alias("column_name"), F.lit(0).alias("kind")
    )
    columns_df = (
        value_types_df.union(header_columns_df)
        .groupBy("table_name", "column_name")
        .agg(F.bit_or("kind").alias("kinds"))
    )
    return _collect_columns(columns_df)


def parse_typed_rows(
    blocks_df: DataFrame, table: str, columns: Sequence[ExportColumn]
) -> DataFrame:
    """Parse one table's lines into typed columns, aligned by header, with names sanitized for storage."""
    table_blocks_df = blocks_df.filter(F.col("table_name") == table).select(
        "header", "lines"
    )
    raw_df = csv_text.select_columns(
        table_blocks_df, {f"text_{i}": column.name for i, column in enumerate(columns)}
    )
    typed_df = raw_df.select(
        *(column.typed(raw_df[i]) for i, column in enumerate(columns))
    )
    return typed_df.toDF(
        *csv_text.sanitize_column_names(column.name for column in columns)
    )


def extract_duration_values(blocks_df: DataFrame) -> DataFrame:
    """Return one row per data line and duration column of its table, with the raw value and the parsed seconds."""
    durations_df = csv_text.extract_value_patterns(blocks_df, "table_name").filter(
        is_timedelta_string("value")
    )
    duration_columns_df = durations_df.select(
        "table_name", "column_name", F.lit(ValueType.DURATION.value).alias("kinds")
    ).distinct()
    names = F.array().cast("array<string>")
    for table, columns in _collect_columns(duration_columns_df).items():
        names = F.when(
            F.col("table_name") == table, F.lit([column.name for column in columns])
        ).otherwise(names)
    column_positions = F.transform(
        names,
        lambda name: F.struct(
            name.alias("column_name"), csv_text.place_of(name).alias("at")
        ),
    )
    lines_df = csv_text.explode_data_lines(
        blocks_df.select(
            "table_name", "file_path", "lines", column_positions.alias("wanted")
        )
    )
    values_df = lines_df.select(
        "table_name", "file_path", "fields", F.inline("wanted")
    ).select(
        "table_name",
        "file_path",
        "column_name",
        csv_text.field_at(F.col("at")).alias("raw_value"),
    )
    return values_df.withColumn("seconds", day_form_to_seconds("raw_value"))


def read_yearly_laps(landing: Landing) -> DataFrame:
    """Read all ``laps_YYYY.csv`` files into one DataFrame, with the batch and year extracted from their paths."""
    pattern = FilePattern("export", r"([^/]+)/laps_([0-9]{4})\.csv")
    blocks_df = landing.csv_blocks(pattern).select(
        pattern.part(1).alias("batch"),
        pattern.number(2).alias("file_year"),
        "header",
        "lines",
    )
    column_mapping = {
        "season": "season",
        "round": "round",
        "driver_id": "driverId",
        "lap": "lap",
        "position": "position",
        "lap_time": "time",
        "race_name": "raceName",
    }
    integer_columns = {
        name: read_whole_number(name) for name in ("season", "round", "lap", "position")
    }
    return csv_text.select_columns(blocks_df, column_mapping).withColumns(
        integer_columns
    )
