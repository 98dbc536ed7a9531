"""Small general-purpose expressions for naming, ordering and looking up columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return ``value`` as a column. Names are quoted, so dots and backticks are treated literally."""
    if isinstance(value, Column):
        return value
    return F.col("`" + value.replace("`", "``") + "`")


def null(data_type: str) -> Column:
    """Return a null literal of the given type."""
    return F.lit(None).cast(data_type)


def record(**fields: object) -> Column:
    """Build a struct from columns or literals, using the keywords as field names."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("bigint")


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if none are given."""
    return reduce(add, values, F.lit(0).cast("bigint"))


def lookup(
    key: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up ``key`` in a small constant ``mapping``, falling back to ``default``."""
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def nulls_last_struct(*names: str) -> Column:
    """Build a struct that contains the named columns and sorts by them with nulls last.

    Its ``min`` selects the first row of a group and allows partial aggregation before the shuffle.
    """
    field_pairs = [
        (F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)) for name in names
    ]
    return F.struct(*(field for pair in field_pairs for field in pair))


def concat_distinct(value: ColumnOrName) -> Column:
    """Aggregate distinct values into a sorted, comma-separated string. Only for low-cardinality data like seasons."""
    return F.array_join(F.sort_array(F.collect_set(value)).cast("array<string>"), ",")
