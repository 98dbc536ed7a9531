"""Parsing for CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files, which silently swaps reordered columns. This module
represents text as *blocks*: rows of ``file_path``, ``header`` (the file's column names) and ``lines`` (a
chunk of its data lines). Any number of schemas can then be aligned by column name in a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.columns import ColumnOrName, column
from stintlake.functions.text import empty_to_null

# Matches a field and its trailing comma. The field is either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^,]*+)),'
_HEADER_PREFIX_PATTERN = r"\A\uFEFF?(?: *\r?\n)*+"


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    line = column(line)
    # A line cannot contain a newline, so it is a safe delimiter once the quotes are stripped.
    delimited = F.regexp_replace(F.concat(line, F.lit(",")), _FIELD_PATTERN, "\n$1$2")
    unescaped = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def is_blank(line: ColumnOrName) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(column(line)) == ""


def parse_header(content: ColumnOrName) -> Column:
    """Return the fields of the first non-blank line of a file's content, or null if there is none."""
    line = F.regexp_extract(
        column(content), rf"{_HEADER_PREFIX_PATTERN}([^\n]*?)(?:\r?\n|\z)", 1
    )
    return F.when(~is_blank(line), split_fields(line))


def files_to_blocks(files: DataFrame) -> DataFrame:
    """Convert each row of ``file_path`` and whole-file ``content`` to one block, skipping blank files."""
    stripped_content = F.regexp_replace("content", _HEADER_PREFIX_PATTERN, "")
    file_lines = files.filter(F.col("content").rlike(r"[^\uFEFF \r\n]")).select(
        "file_path",
        F.split(F.replace(stripped_content, F.lit("\r\n"), F.lit("\n")), "\n").alias(
            "lines"
        ),
    )
    return file_lines.select(
        "file_path",
        split_fields(F.col("lines")[0]).alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("lines"),
    )


def explode_data_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-blank line, replacing ``lines`` with the parsed ``fields``."""
    passthrough_columns = [name for name in blocks.columns if name != "lines"]
    lines = blocks.select(
        *passthrough_columns, F.explode_outer("lines").alias("line")
    ).filter(~is_blank("line"))
    return lines.select(*passthrough_columns, split_fields("line").alias("fields"))


def place_of(name: Column | str) -> Column:
    """Return the zero-based index of column ``name`` in a block's header, or -1 if it is missing."""
    return (F.array_position("header", name) - 1).cast("int")


def field_at(index: Column) -> Column:
    """Return a data line's field at ``index``, or null if the field is empty, the line is too short or the index is -1."""
    return empty_to_null(F.get("fields", index))


def select_columns(blocks: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Return one row per data line, with a string column per ``column_mapping`` entry (output name to header name).

    Other block columns are passed through. Column indices are resolved once per block, not per line.
    """
    passthrough_columns = [
        name for name in blocks.columns if name not in ("header", "lines")
    ]
    header_indices = F.array(*map(place_of, column_mapping.values()))
    lines = explode_data_lines(
        blocks.select(*passthrough_columns, "lines", header_indices.alias("places"))
    )
    fields = (
        field_at(F.col("places")[index]).alias(name)
        for index, name in enumerate(column_mapping)
    )
    return lines.select(*passthrough_columns, *fields)


def extract_value_patterns(blocks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the patterns of each column's non-empty fields, as ``column_name`` and a ``value`` with digits masked to 0.

    Type inference depends only on these patterns. Masked lines are deduplicated before being split into fields.
    """
    deduplicated_header = F.transform(
        "header", lambda name, index: F.when(place_of(name) == index, name)
    )
    lines = blocks.select(
        *passthrough_columns, "header", F.explode("lines").alias("line")
    ).filter(~is_blank("line"))
    line_patterns = lines.withColumn(
        "line", F.translate("line", "123456789", "0" * 9)
    ).distinct()
    fields = line_patterns.select(
        *passthrough_columns, deduplicated_header.alias("names"), "line"
    )
    fields = fields.select(
        *passthrough_columns,
        "names",
        F.posexplode_outer(split_fields("line")).alias("place", "value"),
    )
    named_fields = fields.select(
        *passthrough_columns,
        F.get("names", F.col("place")).alias("column_name"),
        "value",
    )
    return named_fields.filter(
        F.col("column_name").isNotNull() & (F.col("value") != "")
    )


def sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Make column names non-empty and case-insensitively unique so Spark can store them in one table."""
    unique_names: dict[str, str] = {}
    for name in names:
        name = name or "unnamed"
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
