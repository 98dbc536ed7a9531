"""Season-based and random splits, sharding and rebalancing of training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.numbers import integer_divide
from stintlake.functions.racing import is_wet_compound
from stintlake.functions.times import read_iso_date
from stintlake.operators.joins import join_lookup
from stintlake.operators.ordering import with_row_numbers

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

TRAIN_END_YEAR = 2022
VALIDATION_END_YEAR = 2023
SEED = 42
TRAIN_FRACTION = 0.7
VALIDATION_FRACTION = 0.1
MIN_COMPLETENESS = 0.95

_HASH_BUCKETS = 1 << 40


def is_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return F.col("split") == name


def season_split(
    year_column: str,
    train_end: int = TRAIN_END_YEAR,
    validation_end: int = VALIDATION_END_YEAR,
) -> Column:
    """Assign train, validation and test splits chronologically by season to prevent temporal leakage."""
    return (
        F.when(F.col(year_column) <= train_end, TRAIN)
        .when(F.col(year_column) <= validation_end, VALIDATION)
        .otherwise(TEST)
    )


def check_season_splits(
    lap_features: DataFrame,
    races: DataFrame,
    train_end: int = TRAIN_END_YEAR,
    validation_end: int = VALIDATION_END_YEAR,
) -> DataFrame:
    """Check that each split exceeds the completeness threshold for lap time and tyre age and has no misplaced laps.

    A lap is misplaced if its race's date and its race's year map to different splits.
    """
    non_null_count = F.count("lap_time_ms") + F.count("tire_age_laps")
    race_counts = lap_features.groupBy("race_id").agg(
        F.count("*").alias("laps"), non_null_count.alias("known_cells")
    )
    race_date = read_iso_date("race_date")
    race_dates = races.select(
        "race_id", "year", race_date.alias("day"), F.year(race_date).alias("dated_year")
    )
    split_by_year, split_by_date = (
        season_split(name, train_end, validation_end) for name in ("year", "dated_year")
    )
    misplaced_laps = F.when(
        F.col("day").isNotNull() & (split_by_year != split_by_date), F.col("laps")
    ).otherwise(0)
    return (
        race_counts.join(race_dates, "race_id")
        .groupBy(split_by_year.alias("split"))
        .agg(
            F.sum("laps").alias("lap_rows"),
            (F.sum("known_cells") / (2 * F.sum("laps"))).alias("completeness"),
            F.min("day").alias("first_race_date"),
            F.max("day").alias("last_race_date"),
            F.sum(misplaced_laps).alias("misplaced_rows"),
        )
        .withColumn(
            "passed",
            (F.col("completeness") > MIN_COMPLETENESS) & (F.col("misplaced_rows") == 0),
        )
    )


def get_latest_year(df: DataFrame) -> int | None:
    """Return the maximum ``year``, which the strategy models use as their holdout."""
    return df.agg(F.max("year")).first()[0]


def with_holdout_split(df: DataFrame, holdout_year: int | None) -> DataFrame:
    """Add ``split``: test for the held-out year and train for all others."""
    return df.withColumn(
        "split", F.when(F.col("year") == holdout_year, TEST).otherwise(TRAIN)
    )


def _split_by_fractions(
    quantile: Column, train_fraction: float, validation_fraction: float
) -> Column:
    return (
        F.when(quantile < train_fraction, TRAIN)
        .when(quantile < train_fraction + validation_fraction, VALIDATION)
        .otherwise(TEST)
    )


def hashed_split(
    key_columns: Sequence[str],
    seed: int = SEED,
    train_fraction: float = TRAIN_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
) -> Column:
    """Assign a deterministic split from a seeded hash of the row's key.

    This needs no shuffle, and assignments are stable as the table grows. The fractions hold in any subset,
    such as one circuit type, up to sampling noise.
    """
    normalized_hash = (
        F.pmod(
            F.xxhash64(F.lit(seed).cast("bigint"), *key_columns), F.lit(_HASH_BUCKETS)
        )
        / _HASH_BUCKETS
    )
    return _split_by_fractions(normalized_hash, train_fraction, validation_fraction)


def with_stratified_split(
    df: DataFrame,
    key_columns: Sequence[str],
    stratum_column: str,
    seed: int = SEED,
    train_fraction: float = TRAIN_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add a seeded ``split`` whose fractions are exact to the nearest row within each stratum.

    ``stratum_column`` must be non-null. Exact fractions matter for small strata, but require a sort
    that :func:`hashed_split` avoids.
    """
    hashed = df.withColumn("draw", F.xxhash64(F.lit(seed).cast("bigint"), *key_columns))
    ranked = with_row_numbers(hashed, "place", ["draw", *key_columns], [stratum_column])
    ranked_with_counts = join_lookup(
        ranked,
        df.groupBy(stratum_column).agg(F.count("*").alias("stratum_rows")),
        [stratum_column],
    )
    split = _split_by_fractions(
        (F.col("place") - 0.5) / F.col("stratum_rows"),
        train_fraction,
        validation_fraction,
    )
    return ranked_with_counts.select(*df.columns, split.alias("split"))


def with_shards(races: DataFrame, num_shards: int) -> DataFrame:
    """Add a chronological ``race_order`` and a contiguous, zero-based ``shard``. The first shards take the remainder."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    shard_size, remainder = divmod(races.count(), num_shards)
    rows_in_larger_shards = remainder * (shard_size + 1)
    race_index = F.col("race_order") - 1
    shard = F.when(
        race_index < rows_in_larger_shards, integer_divide(race_index, shard_size + 1)
    ).otherwise(
        remainder
        + integer_divide(race_index - rows_in_larger_shards, max(shard_size, 1))
    )
    return with_row_numbers(
        races, "race_order", ["year", "round", "race_id"]
    ).withColumn("shard", shard)


@dataclass(frozen=True)
class RebalancingConfig:
    """Season cutoff, old-era weight and wet-tyre oversampling factor that offset the bias towards recent, dry laps."""

    first_year: int = 1996
    modern_from: int = 2014
    old_weight: int = 3
    wet_copies: int = 5

    def keeps(self) -> Column:
        """Return whether a lap is from ``first_year`` or later."""
        return F.col("year") >= self.first_year

    def weight(self) -> Column:
        """Return the sample weight for each copy of a lap."""
        return (
            F.when(F.col("year") < self.modern_from, self.old_weight)
            .otherwise(1)
            .cast("bigint")
        )

    def copies(self) -> Column:
        """Return the oversampling factor for a lap."""
        return (
            F.when(is_wet_compound("tire_compound"), self.wet_copies)
            .otherwise(1)
            .cast("bigint")
        )


def rebalance(
    laps: DataFrame, config: RebalancingConfig = RebalancingConfig()
) -> DataFrame:
    """Drop the earliest seasons, add a ``sample_weight`` that upweights older eras and oversample wet-tyre laps."""
    return laps.filter(config.keeps()).select(
        "*",
        F.explode(F.sequence(F.lit(1), config.copies())).alias("copy_no"),
        config.weight().alias("sample_weight"),
    )
