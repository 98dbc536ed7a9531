"""Race condition metrics for strategy: weather impact on lap times and safety car probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.columns import null, record
from stintlake.functions.numbers import finite
from stintlake.functions.racing import RACE_KEY, RACE_LAP_KEY, RACE_SESSION
from stintlake.functions.times import seconds_to_ms
from stintlake.operators.bias import weather_label
from stintlake.operators.lap_training import VALID_LAP_SECONDS_RANGE
from stintlake.operators.ordering import exact_quantiles

TRACK_TEMP_BIN_WIDTH = 5


def compute_weather_factors(
    session_laps: DataFrame, bin_width: int = TRACK_TEMP_BIN_WIDTH
) -> DataFrame:
    """Compare the median lap time per circuit, weather and track temperature bin with the circuit's dry baseline.

    Uses the exact median of race laps, which is robust to pit stops and safety cars. The baseline
    is null for circuits with no dry laps. ``track_temp_from`` is null for laps without a temperature reading.
    """
    min_seconds, max_seconds = VALID_LAP_SECONDS_RANGE
    is_valid_race_lap = (
        (F.col("session_type") == RACE_SESSION)
        & (F.col("lap_time") > min_seconds)
        & (F.col("lap_time") < max_seconds)
    )
    laps = session_laps.filter(
        is_valid_race_lap & F.col("circuit_id").isNotNull()
    ).select(
        *RACE_LAP_KEY,
        "circuit_id",
        weather_label("rainfall").alias("weather"),
        (F.floor(finite("track_temp") / bin_width) * bin_width).alias(
            "track_temp_from"
        ),
        seconds_to_ms("lap_time").alias("lap_time_ms"),
    )
    # Explode each dry lap into two rows: one for its temperature bin and one for the circuit baseline.
    bin_group = record(is_baseline=False, track_temp_from=F.col("track_temp_from"))
    baseline_group = record(is_baseline=True, track_temp_from=null("bigint"))
    lap_groups = F.when(
        F.col("weather") == "dry", F.array(bin_group, baseline_group)
    ).otherwise(F.array(bin_group))
    exploded = laps.distinct().select(
        "circuit_id", "weather", "lap_time_ms", F.inline(lap_groups)
    )
    group_cols = ["circuit_id", "weather", "is_baseline", "track_temp_from"]
    medians = exact_quantiles(exploded, "lap_time_ms", [0.5], group_cols)
    median = F.col("quantiles")[0]
    dry_median = F.max(F.when(F.col("is_baseline"), median)).over(
        Window.partitionBy("circuit_id")
    )
    return (
        medians.withColumn("circuit_baseline_ms", dry_median)
        .filter(~F.col("is_baseline"))
        .select(
            "circuit_id",
            "weather",
            "track_temp_from",
            F.col("count").alias("laps"),
            median.alias("median_lap_ms"),
            "circuit_baseline_ms",
            (median - F.col("circuit_baseline_ms")).alias("weather_delta_ms"),
            (median / F.col("circuit_baseline_ms")).alias("lap_time_factor"),
        )
    )


def compute_safety_car_rates(laps: DataFrame) -> DataFrame:
    """Compute the fraction of races and laps with a safety car per circuit. Requires an ``is_sc_lap`` column."""
    race_laps = laps.filter(F.col("circuit_id").isNotNull()).select(
        "circuit_id", *RACE_KEY, "lap_number", "is_sc_lap"
    )
    races = (
        race_laps.distinct()
        .groupBy("circuit_id", *RACE_KEY)
        .agg(F.count("*").alias("laps"), F.sum("is_sc_lap").alias("sc_laps"))
    )
    sc_race_count = F.count_if(F.col("sc_laps") > 0)
    return races.groupBy("circuit_id").agg(
        F.count("*").alias("races"),
        sc_race_count.alias("sc_races"),
        (sc_race_count / F.count("*")).alias("race_probability"),
        (F.sum("sc_laps") / F.sum("laps")).alias("lap_probability"),
    )
