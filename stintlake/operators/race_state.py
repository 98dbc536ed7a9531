"""Per-lap driver state: position, gaps, tyres, pit stops, fuel, weather and times.

Laps are first deduplicated to one row per driver and lap, which bounds a race's row count by cars times
laps. The data is then repartitioned by race once, and all window functions reuse that exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stintlake.functions.columns import indicator
from stintlake.functions.numbers import nan_to_null
from stintlake.functions.racing import (
    FULL_TANK_KG,
    RACE_KEY,
    RACE_SESSION,
    TIMED_LAP_KEY,
    remaining_fuel_fraction,
    race_id,
    weather_label,
)
from stintlake.functions.text import null_to_empty
from stintlake.operators.conform import deduplicate_timed_laps

SECTOR_TIME_COLUMNS = ("sector1_time", "sector2_time", "sector3_time")
TEMPERATURE_COLUMNS = ("track_temp", "air_temp")
STATE_COLUMNS = (
    "race_id",
    "driver_id",
    "lap_number",
    "position",
    "gap_to_leader",
    "gap_to_ahead",
    "tire_compound",
    "tire_age_laps",
    "pit_stops_count",
    "fuel_remaining_kg",
    *TEMPERATURE_COLUMNS,
    "weather",
    "last_lap_time_ms",
    "best_lap_time_ms",
    *SECTOR_TIME_COLUMNS,
    "pit_stop_flag",
)

# Sort position for cars with a null or non-positive position.
UNCLASSIFIED_POSITION = 99
# A driver may appear in every race, so joins on drivers are salted with the round modulo this value.
DRIVER_SALTS = 64


def driver_race() -> WindowSpec:
    """Return a window partitioned by race and driver."""
    return Window.partitionBy(*RACE_KEY, "driver_id")


def driver_lap_window() -> WindowSpec:
    """Return a window partitioned by race and driver, ordered by lap number."""
    return driver_race().orderBy("lap_number")


def _cumulative_lap_window() -> WindowSpec:
    return driver_lap_window().rowsBetween(Window.unboundedPreceding, 0)


def _race_lap_window() -> WindowSpec:
    return Window.partitionBy(*RACE_KEY, "lap_number")


def _when_lap_time_present(value: Column) -> Column:
    return F.when(F.col("lap_time_ms").isNotNull(), value)


def with_race_gaps(laps: DataFrame) -> DataFrame:
    """Add ``cum_time_ms`` and the gaps in seconds to the leader and the car ahead, ordered by cumulative time.

    An untimed lap gets null for all three and is excluded from that lap's order; later laps keep accumulating.
    """
    elapsed = F.col("cum_time_ms")
    gap_window = _race_lap_window().orderBy(elapsed.asc_nulls_last(), "driver_id")
    return laps.withColumn(
        "cum_time_ms",
        _when_lap_time_present(F.try_sum("lap_time_ms").over(_cumulative_lap_window())),
    ).withColumns(
        {
            "gap_to_leader": F.try_subtract(elapsed, F.first(elapsed).over(gap_window))
            / 1000,
            "gap_to_ahead": F.try_subtract(elapsed, F.lag(elapsed).over(gap_window))
            / 1000,
        }
    )


def with_personal_best(laps: DataFrame) -> DataFrame:
    """Add ``best_lap_time_ms``, the driver's best lap so far; null on an untimed lap."""
    return laps.withColumn(
        "best_lap_time_ms",
        _when_lap_time_present(F.min("lap_time_ms").over(_cumulative_lap_window())),
    )


def with_fuel_remaining(
    laps: DataFrame, full_tank_kg: float = FULL_TANK_KG
) -> DataFrame:
    """Add ``fuel_remaining_kg``, assuming linear fuel consumption over the laps the driver completed."""
    full_race_window = driver_lap_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_lap = F.greatest(F.max("lap_number").over(full_race_window), F.lit(1))
    return laps.withColumn(
        "fuel_remaining_kg",
        full_tank_kg * remaining_fuel_fraction("lap_number", last_lap),
    )


def with_pit_flags(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Add ``pit_stop_flag``: 1 if the lap appears in ``pit_stops`` at least once."""
    pit_laps = pit_stops.select(
        *RACE_KEY, "driver_id", F.col("lap").alias("lap_number")
    ).distinct()
    flagged = laps.join(
        pit_laps.withColumn("stopped", F.lit(True)), list(TIMED_LAP_KEY), "left"
    )
    return flagged.withColumn("pit_stop_flag", indicator(F.col("stopped"))).drop(
        "stopped"
    )


def with_stop_counts(laps: DataFrame) -> DataFrame:
    """Add ``pit_stops_count``, the running total of ``pit_stop_flag`` including the current lap."""
    return laps.withColumn(
        "pit_stops_count", F.sum("pit_stop_flag").over(_cumulative_lap_window())
    )


def with_session_data(
    laps: DataFrame, drivers: DataFrame, session_laps: DataFrame
) -> DataFrame:
    """Add tyres, sector times and weather from the car-data feed, which is keyed by driver code.

    Only race sessions are used, because lap numbers recur in qualifying. The join preserves the row count:
    duplicate drivers resolve to their minimum code, and a lap with conflicting session rows is treated as unmatched.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(DRIVER_SALTS - 1)))
    salted_codes = (
        drivers.groupBy("driver_id")
        .agg(F.min("code").alias("code"))
        .withColumn("salt", salts)
    )
    detail = F.struct(
        "compound",
        "tyre_life",
        *(
            nan_to_null(name).alias(name)
            for name in (*SECTOR_TIME_COLUMNS, *TEMPERATURE_COLUMNS)
        ),
        "rainfall",
    )
    salted_laps = session_laps.filter(F.col("session_type") == RACE_SESSION).select(
        *RACE_KEY,
        F.col("driver").alias("code"),
        F.pmod("round", F.lit(DRIVER_SALTS)).alias("salt"),
        "lap_number",
        detail.alias("detail"),
    )
    consistent_detail = F.when(F.min("detail") == F.max("detail"), F.min("detail"))
    lap_details = (
        salted_laps.join(salted_codes, ["code", "salt"])
        .groupBy(*TIMED_LAP_KEY)
        .agg(consistent_detail.alias("detail"))
    )
    return laps.join(lap_details, list(TIMED_LAP_KEY), "left").select(
        *laps.columns,
        F.col("detail.compound").alias("tire_compound"),
        F.coalesce("detail.tyre_life", F.lit(0)).alias("tire_age_laps"),
        *(f"detail.{name}" for name in (*SECTOR_TIME_COLUMNS, *TEMPERATURE_COLUMNS)),
        weather_label(F.col("detail.rainfall")).alias("weather"),
    )


def compute_lap_gaps(laps: DataFrame) -> DataFrame:
    """Deduplicate the raw timing feed by driver and lap, and add cumulative time and both gaps."""
    return with_race_gaps(deduplicate_timed_laps(laps).repartition(*RACE_KEY))


def build_state_vectors(
    laps: DataFrame, pit_stops: DataFrame, session_laps: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return ``season``, ``round`` and the :data:`STATE_COLUMNS` for every lap of the raw timing feed."""
    return (
        deduplicate_timed_laps(laps)
        .transform(with_pit_flags, pit_stops)
        .transform(with_session_data, drivers, session_laps)
        .repartition(*RACE_KEY)
        .transform(with_stop_counts)
        .transform(with_personal_best)
        .transform(with_fuel_remaining)
        .transform(with_race_gaps)
        .withColumns({"race_id": race_id(), "last_lap_time_ms": F.col("lap_time_ms")})
        .select(*RACE_KEY, *STATE_COLUMNS)
    )


def with_standings(state: DataFrame) -> DataFrame:
    """Add ``standing``, the rank within each lap by recorded position, without gaps or ties."""
    sort_position = F.when(F.col("position") > 0, F.col("position")).otherwise(
        UNCLASSIFIED_POSITION
    )
    standing = (
        F.row_number()
        .over(_race_lap_window().orderBy(sort_position, "driver_id"))
        .cast("bigint")
    )
    return state.withColumns(
        {"standing": standing, "tire_compound": null_to_empty("tire_compound")}
    )


def build_standings(state: DataFrame) -> DataFrame:
    """Return the standings for every lap: running order, gaps, tyres and pit stops."""
    return with_standings(state).select(
        "race_id",
        "lap_number",
        "standing",
        "driver_id",
        "position",
        "gap_to_leader",
        "gap_to_ahead",
        "tire_compound",
        "tire_age_laps",
        "pit_stops_count",
        "last_lap_time_ms",
    )


def build_lap_snapshots(state: DataFrame) -> DataFrame:
    """Return one row per race and lap, with the leader's weather readings and the drivers sorted by standing."""
    driver_struct = F.struct(
        "standing",
        "driver_id",
        "position",
        "gap_to_leader",
        "gap_to_ahead",
        "last_lap_time_ms",
        "tire_compound",
        "tire_age_laps",
        "pit_stops_count",
        "fuel_remaining_kg",
        *SECTOR_TIME_COLUMNS,
    )
    weather_columns = ("weather", *TEMPERATURE_COLUMNS)
    grouped_by_lap = with_standings(state).groupBy(*RACE_KEY, "lap_number")
    return grouped_by_lap.agg(
        *(F.min_by(name, "standing").alias(name) for name in weather_columns),
        F.sort_array(F.collect_list(driver_struct)).alias("drivers"),
    ).select(
        race_id().alias("race_id"),
        "lap_number",
        F.max("lap_number").over(Window.partitionBy(*RACE_KEY)).alias("total_laps"),
        *weather_columns,
        "drivers",
    )
