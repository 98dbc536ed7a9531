"""Representation bias analysis by era, team tier, circuit type and weather."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stintlake.functions.columns import ColumnOrName, column, indicator, null, total
from stintlake.functions.numbers import finite, scaled_ratio
from stintlake.functions.racing import ERAS, RACE_KEY, RACE_SESSION, era
from stintlake.functions.text import (
    DECIMAL,
    contains_any,
    matches,
    extract_dict_repr_value,
    read_flag,
)
from stintlake.functions.times import time_text_to_seconds
from stintlake.operators.conform import (
    SEASON_ALIASES,
    TIME_ALIASES,
    find_first_column,
    normalize_results,
    replace_nan_with_null,
)
from stintlake.operators.weather import with_circuit
from stintlake.sources.workspace import create_small_dataframe

# Possible labels for each slice dimension.
SLICES = {
    "era": ERAS,
    "team_tier": ("top", "mid", "backmarker"),
    "circuit_type": ("street", "mixed", "permanent"),
    "weather": ("wet", "dry"),
}

UNDERREPRESENTED_PCT = 5
HIGH_MISSING_PCT = 20


def _slugify(name: ColumnOrName) -> Column:
    return F.translate(F.lower(column(name)), " -", "__")


@dataclass(frozen=True)
class SliceRules:
    """Substrings that classify teams and circuits, matched against lowercase names with underscores."""

    top_teams: tuple[str, ...] = ("velmora", "kestrane", "oru_tane")
    mid_teams: tuple[str, ...] = ("brindlow", "tavik", "sol_maren", "quillorn")
    street_circuits: tuple[str, ...] = ("street", "harbour")
    mixed_circuits: tuple[str, ...] = ("park",)

    def team_tier(self, team: ColumnOrName) -> Column:
        """Classify a team as top, mid or backmarker. Unknown teams default to backmarker."""
        slug = _slugify(team)
        tier = F.when(contains_any(slug, self.top_teams), "top").when(
            contains_any(slug, self.mid_teams), "mid"
        )
        return tier.otherwise("backmarker")

    def circuit_type(self, circuit: ColumnOrName) -> Column:
        """Classify a circuit as street, mixed or permanent. Unknown circuits default to permanent."""
        slug = _slugify(circuit)
        is_street = contains_any(slug, self.street_circuits)
        is_mixed = contains_any(slug, self.mixed_circuits)
        return (
            F.when(is_street, "street").when(is_mixed, "mixed").otherwise("permanent")
        )


# Slice rules for the teams and circuits of the real world championship.
WORLD_CHAMPIONSHIP_RULES = SliceRules(
    top_teams=(
        "ferrari",
        "mercedes",
        "red_bull",
        "mclaren",
        "williams",
        "lotus_f1",
        "brawn",
        "renault",
        "alpine",
    ),
    mid_teams=(
        "force_india",
        "racing_point",
        "aston_martin",
        "haas",
        "alfa",
        "toro_rosso",
        "alphatauri",
        "sauber",
    ),
    street_circuits=(
        "monaco",
        "singapore",
        "baku",
        "azerbaijan",
        "jeddah",
        "las_vegas",
        "miami",
        "long_beach",
    ),
    mixed_circuits=("albert_park", "hungaroring", "marina_bay", "istanbul"),
)


def weather_label(rainfall: ColumnOrName) -> Column:
    """Return "wet" if ``rainfall`` is true or a nonzero number, and "dry" otherwise, including when unknown."""
    rainfall_text = column(rainfall).cast("string")
    return F.when(
        matches(rainfall_text, f"(?i:true)|(?=.*[1-9]){DECIMAL}"), "wet"
    ).otherwise("dry")


def with_lap_context(
    laps: DataFrame, results: DataFrame, session_laps: DataFrame
) -> DataFrame:
    """Enrich timing feed laps with the columns used for slicing: constructor, circuit and per-lap rainfall."""
    driver_race_key = [*RACE_KEY, "driver_id"]
    teams = (
        normalize_results(results)
        .groupBy(*driver_race_key)
        .agg(F.min("constructor_id").alias("constructor_id"))
    )
    race_laps = session_laps.filter(F.col("session_type") == RACE_SESSION)
    lap_rainfall = (
        race_laps.groupBy(*RACE_KEY, "lap_number")
        .agg(F.max(read_flag("rainfall")))
        .toDF(*RACE_KEY, "lap", "rainfall")
    )
    return (
        with_circuit(laps, results)
        .join(teams, driver_race_key, "left")
        .join(lap_rainfall, [*RACE_KEY, "lap"], "left")
    )


def slice_columns(df: DataFrame, rules: SliceRules = SliceRules()) -> dict[str, Column]:
    """Return a label expression for each dimension that has a source column in ``df``."""

    def team_tier(name: str) -> Column:
        parsed_ids = (
            [extract_dict_repr_value(name, "constructorId")]
            if name == "constructor"
            else []
        )
        return rules.team_tier(F.coalesce(*parsed_ids, name))

    sources = {
        "era": (SEASON_ALIASES, era),
        "team_tier": (("team", "constructor_id", "constructor"), team_tier),
        "circuit_type": (("circuit_id", "race_name"), rules.circuit_type),
        "weather": (("rainfall",), weather_label),
    }
    resolved = {
        dimension: (find_first_column(df, aliases), label_fn)
        for dimension, (aliases, label_fn) in sources.items()
    }
    return {
        dimension: label_fn(name)
        for dimension, (name, label_fn) in resolved.items()
        if name
    }


def _lap_seconds(df: DataFrame) -> Column:
    time_col = find_first_column(df, TIME_ALIASES)
    if time_col is None:
        return null("double")
    return (
        time_text_to_seconds(time_col)
        if isinstance(df.schema[time_col].dataType, StringType)
        else finite(time_col)
    )


def compute_slice_statistics(
    df: DataFrame, rules: SliceRules = SliceRules()
) -> DataFrame:
    """Compute row count, share, null rate and lap time statistics per slice in one scan, including empty slices."""
    labels = slice_columns(df, rules)
    if not labels:
        raise ValueError(f"None of the columns {df.columns} can be sliced")
    row_metrics = replace_nan_with_null(df).select(
        *(label.alias(dimension) for dimension, label in labels.items()),
        total(indicator(column(name).isNull()) for name in df.columns).alias("missing"),
        _lap_seconds(df).alias("seconds"),
    )
    unpivoted = row_metrics.unpivot(
        ["missing", "seconds"], list(labels), "dimension", "slice"
    )
    # Add a placeholder row with null metrics for each possible slice so empty slices appear in the output.
    expected_slices = [
        {"dimension": dimension, "slice": name}
        for dimension in labels
        for name in SLICES[dimension]
    ]
    placeholders = create_small_dataframe(
        df.sparkSession, expected_slices, "dimension string, slice string"
    )
    slice_stats = (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("dimension", "slice")
        .agg(
            F.count("missing").alias("row_count"),
            F.sum("missing").alias("missing"),
            F.avg("seconds").alias("mean_lap_time_s"),
            F.stddev_samp("seconds").alias("std_lap_time_s"),
        )
        .withColumn(
            "all_rows", F.sum("row_count").over(Window.partitionBy("dimension"))
        )
    )
    row_count = F.col("row_count")
    return slice_stats.filter(F.col("slice").isNotNull()).select(
        "dimension",
        "slice",
        "row_count",
        F.coalesce(
            scaled_ratio(1000, row_count, F.col("all_rows")) / 10, F.lit(0.0)
        ).alias("representation_pct"),
        (scaled_ratio(1000, F.col("missing"), row_count * len(df.columns)) / 10).alias(
            "missing_pct"
        ),
        "mean_lap_time_s",
        "std_lap_time_s",
    )


def with_bias_flags(statistics: DataFrame) -> DataFrame:
    """Flag slices that are absent, are underrepresented or have a high null rate."""
    is_underrepresented = F.col("representation_pct") < UNDERREPRESENTED_PCT
    return statistics.withColumns(
        {
            "finding": F.when(F.col("row_count") == 0, "absent").when(
                is_underrepresented, "underrepresented"
            ),
            "high_missing": F.coalesce(
                F.col("missing_pct") > HIGH_MISSING_PCT, F.lit(False)
            ),
        }
    )
