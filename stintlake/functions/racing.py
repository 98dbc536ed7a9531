"""Domain constants and expressions shared by all jobs: race keys, tyre compounds, eras and valid ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintlake.functions.columns import ColumnOrName, column, indicator
from stintlake.functions.numbers import clamp_min
from stintlake.functions.text import empty_to_null, read_flag, anchor_pattern

# Key columns for races and sessions in the lake, and for laps in the timing feed, car-data feed and training store.
RACE_KEY = ("season", "round")
TIMED_LAP_KEY = (*RACE_KEY, "driver_id", "lap_number")
SESSION_KEY = (*RACE_KEY, "session_type")
SESSION_LAP_KEY = (*SESSION_KEY, "driver", "lap_number")
RACE_LAP_KEY = (*RACE_KEY, "driver", "lap_number")
STORE_LAP_KEY = ("race_id", "driver_id", "lap_number")

RACE_SESSION = "R"
FIRST_TELEMETRY_SEASON = 2018
FULL_TANK_KG = 110

# Compound names that the car-data feed may send.
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
COMPOUNDS = (*DRY_COMPOUNDS, "INTERMEDIATE", "WET")
VALID_COMPOUNDS = (*COMPOUNDS, "UNKNOWN")

# Engine eras, oldest first.
ERAS = ("pre-2010 (NA)", "2010-2013 (V8 KERS)", "2014+ (hybrid)")

# Plausible value ranges, with inclusive bounds.
LAP_SECONDS_RANGE = (60, 300)
STOP_SECONDS_RANGE = (1.5, 60)
POSITION_RANGE = (1, 20)
CHANNEL_RANGES = {
    "speed": (0, 400),
    "throttle": (0, 100),
    "n_gear": (0, 8),
    "rpm": (0, 20_000),
}


def race_id() -> Column:
    """Build the ``SEASON_ROUND`` race id from the ``season`` and ``round`` columns."""
    return F.concat(
        F.col("season").cast("string"), F.lit("_"), F.col("round").cast("string")
    )


def split_race_id(text: ColumnOrName) -> dict[str, Column]:
    """Parse a race id into ``season`` and ``round``. Both are null unless the id consists of exactly two numbers."""
    pattern = anchor_pattern("([0-9]+)_([0-9]+)")
    season, round_number = (
        empty_to_null(F.regexp_extract(column(text), pattern, group)).try_cast("bigint")
        for group in (1, 2)
    )
    return {
        "season": F.when(round_number.isNotNull(), season),
        "round": F.when(season.isNotNull(), round_number),
    }


def era(season: ColumnOrName) -> Column:
    """Return the engine era of a season, or null for a null season."""
    season = column(season)
    return (
        F.when(season < 2010, ERAS[0])
        .when(season < 2014, ERAS[1])
        .when(season >= 2014, ERAS[2])
    )


def weather_label(rainfall: ColumnOrName) -> Column:
    """Return ``wet`` if the rainfall string parses as true, otherwise ``dry``."""
    return F.when(read_flag(rainfall), "wet").otherwise("dry")


def full_compound_name(compound: ColumnOrName) -> Column:
    """Upper-case the compound name and expand INTER to INTERMEDIATE."""
    name = F.upper(column(compound))
    return F.when(name == "INTER", "INTERMEDIATE").otherwise(name)


def is_wet_compound(compound: ColumnOrName) -> Column:
    """Return whether the compound is a wet-weather tyre; false for null."""
    return F.coalesce(
        full_compound_name(compound).isin("INTERMEDIATE", "WET"), F.lit(False)
    )


def short_compound_name(compound: ColumnOrName) -> Column:
    """Abbreviate INTERMEDIATE to INTER to match the training store, leaving other values unchanged."""
    compound = column(compound)
    return F.when(compound == "INTERMEDIATE", "INTER").otherwise(compound)


def compound_indicators(
    compound: ColumnOrName, names: Iterable[str]
) -> dict[str, Column]:
    """One-hot encode the compound as ``compound_<name>`` columns. Null and unlisted compounds give all zeros."""
    return {
        f"compound_{name.lower()}": indicator(column(compound) == name)
        for name in names
    }


def remaining_fuel_fraction(
    lap_number: ColumnOrName, total_laps: ColumnOrName
) -> Column:
    """Return the fraction of a full tank left at lap start, assuming linear burn; null if ``total_laps`` is 0."""
    return clamp_min(1 - F.try_divide(column(lap_number) - 1, column(total_laps)), 0.0)
