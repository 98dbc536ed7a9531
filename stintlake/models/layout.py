"""Partitioning and sort order for large training sets, to keep tree learners fast and within memory."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import median_low

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stintlake.functions.columns import total

# Below this row count, the overhead of many short jobs dominates a fit, so optimising the layout does not pay off.
LARGE_ROWS = 100_000
ROWS_PER_TASK = 500_000
# Cached size of a row with about 15 features during a boosted fit, with headroom for skew across executors.
CACHED_BYTES_PER_ROW = 400

# A row's cell (its Z-order value) is a 64-bit integer with CELL_BITS bits from each of up to CELL_FEATURES features.
CELL_BITS = 4
CELL_FEATURES = 15
# Sample size for estimating bin edges. The sample only affects the sort order.
QUANTILE_SAMPLE_ROWS = 2000


def _cache_bytes(spark: SparkSession) -> int:
    """Return total executor storage memory, assuming equal sizes and excluding the driver that a cluster also lists."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [executor.totalOnHeapStorageMemory() for executor in executors]
    return median_low(sizes or [0]) * max(len(sizes) - 1, 1)


def max_concurrent_fits(rows: DataFrame) -> int:
    """Return how many boosted fits on ``rows`` can run concurrently (at least one).

    Each fit caches its own copy of the data. Anything that spills to disk would be read back on every pass.
    """
    return max(
        _cache_bytes(rows.sparkSession)
        // (max(rows.count(), 1) * CACHED_BYTES_PER_ROW),
        1,
    )


def _compute_bin_edges(rows: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Return approximate equal-frequency bin edges for each feature."""
    hashed_df = rows.select(*features, F.xxhash64(*features).alias("_lot"))
    sample = [
        row[:-1]
        for row in hashed_df.orderBy("_lot").limit(QUANTILE_SAMPLE_ROWS).collect()
    ]
    probabilities = np.arange(1, 1 << CELL_BITS) / (1 << CELL_BITS)
    quantiles = np.quantile(
        np.nan_to_num(np.array(sample, float)), probabilities, axis=0, method="lower"
    )
    return [[-np.inf, *np.unique(edges).tolist(), np.inf] for edges in quantiles.T]


def _interleave_bin_bits(num_bins: int, feature_index: int, features: int) -> list[int]:
    """Return each bin's contribution to the Z-order value, which interleaves the bits of all features."""
    ranks = ((bin_index << CELL_BITS) // num_bins for bin_index in range(num_bins))
    shifts = [(bit + 1) * features - 1 - feature_index for bit in range(CELL_BITS)]
    return [
        sum((rank >> bit & 1) << shift for bit, shift in enumerate(shifts))
        for rank in ranks
    ]


def sort_by_z_order(
    rows: DataFrame, features: Sequence[str], row_count: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Repartition evenly across cores and Z-order each partition by its numeric features, filling their nulls with 0.

    Adjacent rows then take the same tree branches and update the same counters, which improves CPU cache locality.
    Rows with the same Z-order value are sorted by ``ties``.
    """
    numeric_cols = [
        name for name in features if isinstance(rows.schema[name].dataType, NumericType)
    ][:CELL_FEATURES]
    if not numeric_cols:
        return rows
    filled_df = rows.fillna(0, numeric_cols)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    bin_edges = _compute_bin_edges(filled_df, numeric_cols)
    bin_cols = [f"_range_{i}" for i in range(len(numeric_cols))]
    repartitioned_df = filled_df.repartition(
        num_cores * -(-row_count // (num_cores * ROWS_PER_TASK))
    )
    binned_df = Bucketizer(
        splitsArray=bin_edges, inputCols=numeric_cols, outputCols=bin_cols
    ).transform(repartitioned_df)
    z_value = total(
        F.lit(_interleave_bin_bits(len(edges) - 1, i, len(numeric_cols)))[
            F.col(name).cast("int")
        ]
        for i, (name, edges) in enumerate(zip(bin_cols, bin_edges))
    )
    return (
        binned_df.select(*rows.columns, z_value.alias("_cell"))
        .sortWithinPartitions("_cell", *ties)
        .drop("_cell")
    )
