"""Strict parsers for numbers, booleans and ids that arrive as strings. Invalid input parses to null."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintlake.functions.columns import ColumnOrName, column, lookup

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

DIGITS = "[0-9]+"
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
DECIMAL = f"[+-]?{UNSIGNED_DECIMAL}"
SCIENTIFIC = f"{DECIMAL}(?:[eE][+-]?[0-9]+)?"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends. Avoids ``$``, which also matches before a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    return column(text).rlike(anchor_pattern(pattern))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace of any kind; ``trim`` alone only removes spaces."""
    return F.btrim(column(text), F.lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(column(text), F.lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of the substrings."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def read_digits(text: ColumnOrName) -> Column:
    """Parse a digits-only string as an integer."""
    return F.when(matches(text, DIGITS), column(text).try_cast("bigint"))


def read_whole_number(text: ColumnOrName) -> Column:
    """Parse a signed integer, including one exported in float format such as ``3.0``."""
    digits = F.regexp_extract(
        column(text), anchor_pattern(r"([+-]?[0-9]+)(?:\.0+)?"), 1
    )
    return empty_to_null(digits).try_cast("bigint")


def read_number(text: ColumnOrName, form: str = DECIMAL) -> Column:
    """Parse a double that matches the regex ``form``, by default a plain decimal with an optional sign."""
    return F.when(matches(text, form), column(text).try_cast("double"))


def read_flag(text: ColumnOrName) -> Column:
    """Parse a boolean from true/false (case-insensitive), 1/0 or 1.0/0.0."""
    boolean_values = {
        "true": True,
        "1": True,
        "1.0": True,
        "false": False,
        "0": False,
        "0.0": False,
    }
    return lookup(F.lower(column(text)), boolean_values)


def extract_dict_repr_value(text: ColumnOrName, key: str) -> Column:
    """Extract the string value of ``key`` from a Python dict repr such as ``{'driverId': 'koyox'}``.

    Uses a regex because JSON parsers fail on ``None`` and on truncated input.
    """
    return F.get(F.regexp_extract_all(column(text), F.lit(f"'{key}': '([^']*)'"), 1), 0)
