"""Column profiling and data quality scoring for tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from stintlake.functions.columns import column, indicator, record, total
from stintlake.functions.numbers import clamp, finite, scaled_ratio, has_distinct_values
from stintlake.operators.conform import repartition_by_row_hash, replace_nan_with_null
from stintlake.operators.ordering import quantiles_from_histogram
from stintlake.session import map_concurrently
from stintlake.sources.workspace import materialize, create_small_dataframe

NUM_TOP_VALUES = 5
# Maximum relative rank error of the quantile sketch used to bound the median.
MEDIAN_BOUNDS_RANK_ERROR = 0.0005
# Sketching costs far more than reading, so wide tables are split into column batches that are scanned concurrently.
COLUMNS_PER_SCAN = 6
TELEMETRY_CHANNELS = ("speed", "throttle", "rpm", "distance")

# Minimum overall score for each quality level; anything lower is invalid.
QUALITY_THRESHOLDS = {"high": 90, "medium": 70, "low": 50}

_SUMMARY_SCHEMA = """column_id int, table_name string, column_name string, is_text boolean, row_count bigint,
    known bigint, min_value double, max_value double, mean_value double, std_value double"""


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType | BooleanType)


def _split_column_batches(rows: DataFrame) -> list[DataFrame]:
    batch_starts = range(0, len(rows.columns), COLUMNS_PER_SCAN)
    return [
        rows.select(*map(column, rows.columns[start : start + COLUMNS_PER_SCAN]))
        for start in batch_starts
    ]


def _value_counts(rows: DataFrame, cols_by_id: Mapping[int, Column]) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per ``column_id``."""
    unpivoted = rows.select(
        F.posexplode(F.array(*cols_by_id.values())).alias("place", "value")
    ).dropna()
    counts = unpivoted.groupBy("place", "value").count()
    return counts.select(
        F.lit(list(cols_by_id))[F.col("place")].alias("column_id"), "value", "count"
    )


def _summarize_columns(
    rows: DataFrame,
    numeric_cols: Mapping[int, Column],
    string_cols: Mapping[int, Column],
) -> dict[int, dict]:
    """Compute per-column statistics in one pass. Numeric columns also get ``bracket``, the bounds on their median."""

    def numeric_stats(value: Column) -> Column:
        bound_quantiles = [
            0.5 - 3 * MEDIAN_BOUNDS_RANK_ERROR,
            0.5 + 3 * MEDIAN_BOUNDS_RANK_ERROR,
        ]
        return record(
            known=F.count(value),
            min_value=F.min(value),
            max_value=F.max(value),
            mean_value=F.avg(value),
            std_value=F.stddev_samp(value) * indicator(has_distinct_values(value)),
            bracket=F.percentile_approx(
                value, bound_quantiles, round(1 / MEDIAN_BOUNDS_RANK_ERROR)
            ),
        )

    agg_exprs = [
        *map(numeric_stats, numeric_cols.values()),
        *(record(known=F.count(value)) for value in string_cols.values()),
    ]
    row_count, *column_stats = rows.agg(F.count("*"), *agg_exprs).first()
    return {
        col_id: {**stats.asDict(), "row_count": row_count}
        for col_id, stats in zip([*numeric_cols, *string_cols], column_stats)
    }


def _collect_table_stats(
    rows: DataFrame, first_id: int
) -> tuple[list[dict], list[DataFrame], list[DataFrame]]:
    """Return per-column summaries, with IDs starting at ``first_id``, and the numeric and string value counts.

    Numeric values are clamped to their median bounds, which preserves the median and leaves few values to shuffle.
    """
    fields = dict(enumerate(rows.schema, first_id))
    numeric_cols = {
        col_id: finite(column(field.name).cast("double"))
        for col_id, field in fields.items()
        if _is_numeric(field)
    }
    string_cols = {
        col_id: column(field.name).cast("string")
        for col_id, field in fields.items()
        if col_id not in numeric_cols
    }
    stats = _summarize_columns(rows, numeric_cols, string_cols)
    clamped_cols = {
        col_id: clamp(value, *stats[col_id]["bracket"])
        for col_id, value in numeric_cols.items()
        if stats[col_id]["known"]
    }
    summaries = [
        {
            **stats[col_id],
            "column_id": col_id,
            "column_name": field.name,
            "is_text": col_id in string_cols,
        }
        for col_id, field in fields.items()
    ]
    return summaries, *(
        [_value_counts(rows, cols)] if cols else []
        for cols in (clamped_cols, string_cols)
    )


def _top_string_values(counts: DataFrame) -> DataFrame:
    # Spark applies the rank limit within each task, before shuffling by column.
    rank = F.row_number().over(
        Window.partitionBy("column_id").orderBy(F.desc("count"), "value")
    )
    top_values = counts.withColumn("rank", rank).filter(F.col("rank") <= NUM_TOP_VALUES)
    return top_values.groupBy("column_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias("top")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics per column of each table. NaN and infinite values count as null.

    Numeric and boolean columns get min, max, mean, standard deviation and median; other columns get a distinct count and
    their most frequent values. Each column is read twice, and only strings and numbers near the median are shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    table_names, batches = zip(
        *(
            (name, batch)
            for name, df in tables.items()
            for batch in _split_column_batches(df)
        )
    )
    first_ids = accumulate((len(batch.columns) for batch in batches), initial=0)
    summaries, numeric_counts, string_counts = zip(
        *map_concurrently(
            spark, lambda args: _collect_table_stats(*args), zip(batches, first_ids)
        )
    )

    def union_counts(
        batch_counts: Sequence[list[DataFrame]], value_type: str
    ) -> DataFrame:
        empty_df = create_small_dataframe(
            spark, [], f"column_id int, value {value_type}, count bigint"
        )
        return reduce(DataFrame.union, chain(*batch_counts), empty_df)

    numeric_counts, string_counts = map_concurrently(
        spark,
        materialize,
        [union_counts(numeric_counts, "double"), union_counts(string_counts, "string")],
    )
    median = F.col("quantiles")[0].alias("median_value")
    medians = quantiles_from_histogram(
        numeric_counts, "value", [0.5], ["column_id"]
    ).select("column_id", median)
    distinct_counts = string_counts.groupBy("column_id").agg(
        F.count("*").alias("unique_count")
    )
    summary_rows = (
        {**summary, "table_name": name}
        for name, batch_summaries in zip(table_names, summaries)
        for summary in batch_summaries
    )
    profile = create_small_dataframe(spark, summary_rows, _SUMMARY_SCHEMA).withColumn(
        "null_count", F.col("row_count") - F.col("known")
    )
    # Each of these has at most one row per column, so it is small enough to broadcast.
    for stats_df in (medians, distinct_counts, _top_string_values(string_counts)):
        profile = profile.join(F.broadcast(stats_df), "column_id", "left")

    def percent(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(100 * F.try_divide(numerator, denominator), F.lit(0.0))

    def if_text(value: Column) -> Column:
        return F.when(F.col("is_text"), value)

    total_cells, null_cells = (
        F.sum(name).over(Window.partitionBy("table_name"))
        for name in ("row_count", "null_count")
    )
    return profile.fillna(0, ["unique_count"]).select(
        "table_name",
        "column_name",
        "row_count",
        percent(total_cells - null_cells, total_cells).alias("completeness_pct"),
        "null_count",
        percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        *("min_value", "max_value", "mean_value", "std_value", "median_value"),
        if_text(F.col("unique_count")).alias("unique_count"),
        if_text(F.coalesce("top.value", F.array())).alias("top_values"),
        if_text(F.coalesce("top.count", F.array())).alias("top_counts"),
    )


def compute_approx_channel_stats(
    samples: DataFrame,
    channels: Sequence[str] = TELEMETRY_CHANNELS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact count, min and max, and approximate quantiles and distinct count, per season and channel.

    Sketches are fixed-size and mergeable, so this takes one pass with minimal shuffle. The distinct count is
    typically accurate to within one percent.
    """

    def channel_stats(channel: str) -> Column:
        value = F.col(channel)
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        return record(
            channel=channel,
            n_values=F.count(value),
            min_value=F.min(value),
            max_value=F.max(value),
            quantiles=F.percentile_approx(
                value, [0.05, 0.5, 0.95], round(1 / rank_error)
            ),
            distinct_values=F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, 15)),
        )

    readings = samples.select(
        "season", *(finite(channel).alias(channel) for channel in channels)
    )
    by_season = readings.filter(F.col("season").isNotNull()).groupBy("season")
    stats_df = by_season.agg(
        F.array(*map(channel_stats, channels)).alias("channels")
    ).select("season", F.inline("channels"))
    return stats_df.filter(F.col("n_values") > 0).select(
        *("season", "channel", "n_values", "min_value", "max_value"),
        *(
            F.col("quantiles")[i].alias(name)
            for i, name in enumerate(("p05", "p50", "p95"))
        ),
        "distinct_values",
    )


def score_table_quality(
    rows: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Score a table from 0 to 100 on completeness, validity against ``ranges`` and consistency (no duplicate rows).

    Returns one row, or none for an empty table. Each underlying percentage is rounded half up to two decimals.
    Scores use integer basis points until the final division, so quality threshold comparisons are exact.
    """
    occurrences = F.col("_copies")
    partitioned = repartition_by_row_hash(replace_nan_with_null(rows), rows.count())
    distinct_rows = partitioned.groupBy(*map(column, partitioned.columns)).agg(
        F.count("*").alias("_copies")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    counts = distinct_rows.agg(
        F.sum(occurrences).alias("rows"),
        F.sum(occurrences - 1).alias("duplicate_rows"),
        F.array(
            *(count_rows_where(column(name).isNull()) for name in rows.columns)
        ).alias("nulls"),
        F.array(
            *(
                count_rows_where(~column(name).between(*bounds))
                for name, bounds in ranges.items()
            )
        ).alias("outliers"),
    )

    def to_basis_points(count: Column) -> Column:
        return scaled_ratio(10_000, count, F.col("rows"))

    n_columns = len(rows.columns)
    n_ranges = max(len(ranges), 1)
    scale = n_columns * n_ranges
    penalties = {
        "completeness": total(
            to_basis_points(F.col("nulls")[i]) for i in range(n_columns)
        )
        * n_ranges,
        "validity": total(
            to_basis_points(F.col("outliers")[i]) for i in range(len(ranges))
        )
        * n_columns,
        "consistency": to_basis_points(F.col("duplicate_rows")) * scale,
    }
    overall_score = (30_000 * scale - total(penalties.values())) / (300 * scale)
    level_exprs = (
        F.when(F.col("overall_score") >= min_score, level)
        for level, min_score in QUALITY_THRESHOLDS.items()
    )
    return (
        counts.filter(F.col("rows") > 0)
        .select(
            "duplicate_rows",
            *(
                ((10_000 * scale - penalty) / (100 * scale)).alias(name)
                for name, penalty in penalties.items()
            ),
            overall_score.alias("overall_score"),
        )
        .withColumn("quality_level", F.coalesce(*level_exprs, F.lit("invalid")))
    )
