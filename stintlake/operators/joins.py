"""Many-to-one joins between a large, possibly skewed table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.sources.workspace import materialize

ROWS_PER_SALT = 20_000
MAX_SALTS = 10_000
MAX_SALTED_KEYS = 10_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregated lookup table that is usually small but has no guaranteed size bound.

    The lookup is materialized first, so the planner sees its actual size and broadcasts it only below the
    session's broadcast threshold. Above it, both sides are plain shuffles, the only plan shape in which adaptive
    query execution can split a skewed partition; it cannot when an aggregate feeds the join directly.
    """
    return df.join(materialize(lookup), list(join_keys), how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left join, spreading each hot key of ``df`` across tasks by hashing ``row_id_col``.

    Adaptive query execution measures skew in bytes, so it reacts too late when narrow rows are expensive downstream.
    This counts rows per key first and replicates only the lookup rows of hot keys, once per salt. The broadcast
    list of hot keys is capped at :data:`MAX_SALTED_KEYS`; any remaining keys are joined without salting.
    Pass ``key_counts`` to reuse a precomputed ``count`` per key.
    """
    key_counts = (
        df.groupBy(*join_keys).count() if key_counts is None else key_counts
    ).filter(F.col("count") > rows_per_salt)
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS))
    top_keys = key_counts.orderBy(F.desc("count"), *join_keys).limit(MAX_SALTED_KEYS)
    hot_keys = F.broadcast(
        top_keys.select(F.struct(*join_keys).alias("_key"), num_salts.alias("_salts"))
    )
    left, right = (
        side.join(hot_keys, F.struct(*join_keys) == F.col("_key"), "left")
        for side in (df, lookup)
    )
    salts_per_key = F.coalesce("_salts", F.lit(1))
    left = left.select(
        *df.columns, F.pmod(F.xxhash64(row_id_col), salts_per_key).alias("_salt")
    )
    right = right.select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), salts_per_key - 1)).alias("_salt"),
    )
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")
