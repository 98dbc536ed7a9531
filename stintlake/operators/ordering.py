"""Exact order statistics over groups of any size.

A window function sends a whole group to one task, or the whole table if it is unpartitioned. These
operators range-partition the rows into *chunks* instead, so a large group is spread across many tasks, and
combine the results using offsets computed from the per-chunk totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.sources.workspace import materialize

_CHUNK_KEYS = ["_group", "_chunk"]


def _assign_chunks(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign chunk IDs in sort order. Range bounds are sampled, so the IDs are materialized to keep them stable."""
    partitioned = df.repartitionByRange(*group_cols, *order)
    group_key = F.struct(*group_cols) if group_cols else F.lit(0)
    return materialize(
        partitioned.withColumns({"_group": group_key, "_chunk": F.spark_partition_id()})
    )


def _compute_chunk_offsets(chunked: DataFrame, weight: Column) -> DataFrame:
    """Sum ``weight`` over preceding chunks (``_before``), the chunk (``_within``) and its group (``_total``)."""
    group_window = Window.partitionBy("_group")
    running_total = F.sum("_within").over(group_window.orderBy("_chunk"))
    chunk_totals = chunked.groupBy(*_CHUNK_KEYS).agg(F.sum(weight).alias("_within"))
    return chunk_totals.withColumns(
        {
            "_before": running_total - F.col("_within"),
            "_total": F.sum("_within").over(group_window),
        }
    )


def _running_sum(weight: Column, order: Sequence[str]) -> Column:
    chunk_window = (
        Window.partitionBy(*_CHUNK_KEYS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.coalesce("_before", F.lit(0)) + F.sum(weight).over(chunk_window)


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``weight`` within each group, including the current row.

    ``order`` must uniquely identify the rows within a group, and ``weight`` must not be null.
    """
    chunked = _assign_chunks(df, group_cols, order)
    # Only a chunk's first group can start in an earlier chunk, so this broadcasts at most one row per partition.
    offsets = (
        _compute_chunk_offsets(chunked, weight)
        .filter(F.col("_before") != 0)
        .select(*_CHUNK_KEYS, "_before")
    )
    joined = chunked.join(F.broadcast(offsets), _CHUNK_KEYS, "left")
    return joined.select(*df.columns, _running_sum(weight, order).alias(output_col))


def with_row_numbers(
    df: DataFrame, output_col: str, order: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group."""
    return with_running_total(df, output_col, F.lit(1), order, group_cols)


def quantiles_from_histogram(
    histogram: DataFrame,
    value_col: str,
    quantiles: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles from a histogram with one ``count`` row per group and distinct non-null value.

    Returns one row per group with a ``quantiles`` array and the total ``count``. Quantile q of n sorted values is
    linearly interpolated at zero-based position q * (n - 1). Only chunks that contain a value on either side of
    such a position are sorted.
    """
    positions = [
        (F.col("_total") - 1) * F.lit(Decimal(str(quantile))) for quantile in quantiles
    ]
    chunked = _assign_chunks(histogram, group_cols, [value_col])
    chunk_end = F.col("_before") + F.col("_within")
    in_chunk = F.array(
        *(
            (F.ceil(position) >= F.col("_before")) & (F.floor(position) < chunk_end)
            for position in positions
        )
    )
    offsets = _compute_chunk_offsets(chunked, F.col("count")).filter(
        F.array_contains(in_chunk, True)
    )
    ranked = chunked.join(offsets, _CHUNK_KEYS).withColumn(
        "_through", _running_sum(F.col("count"), [value_col])
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col(value_col)))

    def interpolate(position: Column) -> Column:
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position)).cast("double")

    quantile_values = F.array(*map(interpolate, positions))
    return ranked.groupBy(*group_cols).agg(
        quantile_values.alias("quantiles"), F.max("_total").alias("count")
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`quantiles_from_histogram` to raw rows. Equal values are pre-aggregated before the shuffle."""
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    return quantiles_from_histogram(histogram, value_col, quantiles, group_cols)
