"""Time cost of candidate pit strategies, applied on top of drivers' actual lap times.

A strategy is a row with ``strategy_id``, ``season``, ``round``, ``driver_id`` and ``stops``, a list of pit
laps and the compounds fitted there. Its total cost has a closed form per stint, in integer milliseconds, so
only the lap-by-lap report explodes a strategy into laps.

Candidates are heavily skewed towards a few races, so they are never grouped by race. Instead they are
joined to one summary row per driver and race, with the hot keys salted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.columns import lookup, record
from stintlake.functions.numbers import integer_divide
from stintlake.functions.racing import RACE_KEY
from stintlake.functions.text import null_to_empty
from stintlake.operators.joins import join_salted

DRIVER_RACE_KEYS = [*RACE_KEY, "driver_id"]
NUM_TOP_STRATEGIES = 3


@dataclass(frozen=True)
class Tyre:
    """A compound's ideal stint length, pace offset from a new soft tyre and degradation per lap of age."""

    ideal_laps: int
    offset_ms: int
    wear_ms: int


TYRES = {
    "SOFT": Tyre(ideal_laps=20, offset_ms=0, wear_ms=80),
    "MEDIUM": Tyre(ideal_laps=30, offset_ms=400, wear_ms=50),
    "HARD": Tyre(ideal_laps=45, offset_ms=800, wear_ms=30),
    "INTER": Tyre(ideal_laps=25, offset_ms=1500, wear_ms=60),
    "INTERMEDIATE": Tyre(ideal_laps=25, offset_ms=1500, wear_ms=60),
    "WET": Tyre(ideal_laps=20, offset_ms=2500, wear_ms=40),
}


@dataclass(frozen=True)
class CostModel:
    """Parameters for strategy scoring.

    The existing scores apply tyre wear to the final stint only; ``wear_every_stint`` applies it to all stints.
    """

    tyres: Mapping[str, Tyre] = field(default_factory=TYRES.copy)
    unknown_tyre: Tyre = Tyre(ideal_laps=30, offset_ms=0, wear_ms=50)
    starting_compound: str = "SOFT"
    stop_ms: int = 25_000
    wear_every_stint: bool = False

    def tyre(self, compound: Column, field_name: str) -> Column:
        """Look up a :class:`Tyre` field for an upper-case compound, falling back to ``unknown_tyre``."""
        values_by_compound = {
            name: getattr(tyre, field_name) for name, tyre in self.tyres.items()
        }
        return lookup(
            compound, values_by_compound, getattr(self.unknown_tyre, field_name)
        ).cast("bigint")


def plan_validation_error() -> Column:
    """Return the validation error for a row's ``stops``, or null if valid. Empty and unsorted plans are valid."""
    pit_laps = F.col("stops.pit_lap")
    return (
        F.when(F.col("stops").isNull(), "no_plan")
        .when(F.exists(pit_laps, lambda lap: lap.isNull()), "missing_pit_lap")
        .when(F.array_min(pit_laps) < 1, "non_positive_pit_lap")
        .when(F.size(F.array_distinct(pit_laps)) < F.size(pit_laps), "repeated_pit_lap")
    )


def filter_valid_plans(strategies: DataFrame) -> DataFrame:
    """Return the valid strategies, with stops sorted by lap and compounds normalized to upper case."""
    normalized_stops = F.transform(
        "stops",
        lambda stop: record(
            pit_lap=stop["pit_lap"], compound=F.upper(null_to_empty(stop["compound"]))
        ),
    )
    return strategies.filter(plan_validation_error().isNull()).withColumn(
        "stops", F.sort_array(normalized_stops)
    )


def _is_valid_timed_lap() -> Column:
    return (F.col("lap_time_ms") > 0) & (F.col("lap_number") > 0)


def summarize_driver_races(laps: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate one row per lap, with ``lap_time_ms`` and ``position``, to one row per driver and race.

    ``last_lap`` is the last lap with a positive time, and is null for a driver who cannot be scored.
    ``base_ms`` is the total time through that lap, with missing laps imputed from the driver's mean.
    """
    valid_lap_ms = F.when(_is_valid_timed_lap(), F.col("lap_time_ms"))
    last_lap = F.max(F.when(_is_valid_timed_lap(), F.col("lap_number")))
    valid_total_ms = F.sum(valid_lap_ms.cast("double"))
    valid_lap_count = F.count(valid_lap_ms)
    return laps.groupBy(*DRIVER_RACE_KEYS).agg(
        last_lap.alias("last_lap"),
        F.try_divide(valid_total_ms, valid_lap_count).alias("mean_lap_ms"),
        F.try_divide(valid_total_ms * last_lap, valid_lap_count).alias("base_ms"),
        F.coalesce(F.sum(F.col("lap_time_ms").cast("double")), F.lit(0.0)).alias(
            "actual_ms"
        ),
        F.max_by("position", "lap_number").alias("actual_position"),
        *extra_aggs,
    )


def filter_scorable_summaries(summaries: DataFrame) -> DataFrame:
    """Keep the rows from :func:`summarize_driver_races` that have at least one valid timed lap."""
    return summaries.filter(F.col("last_lap").isNotNull())


def join_driver_race_summary(
    candidates: DataFrame, summaries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each candidate to the summary for its driver and race, using a salted join."""
    return join_salted(candidates, summaries, DRIVER_RACE_KEYS, "strategy_id", how)


def with_stints(plans: DataFrame, model: CostModel) -> DataFrame:
    """Add ``stints`` to valid plans that have a ``last_lap``. Stops after that lap are ignored.

    A new compound applies from the pit lap itself, so a stop on lap 1 produces a zero-length opening stint.
    """
    first_stint_start = record(
        pit_lap=F.lit(1).cast("bigint"), compound=model.starting_compound
    )
    applicable_stops = F.filter(
        "stops", lambda stop: stop["pit_lap"] <= F.col("last_lap")
    )

    def build_stint(start: Column, index: Column) -> Column:
        next_pit_lap = F.get("starts", index + 1)["pit_lap"]
        has_wear = F.lit(model.wear_every_stint) | next_pit_lap.isNull()
        return record(
            first_lap=start["pit_lap"],
            laps=F.coalesce(next_pit_lap, F.col("last_lap") + 1) - start["pit_lap"],
            compound=start["compound"],
            offset_ms=model.tyre(start["compound"], "offset_ms"),
            wear_ms=F.when(
                has_wear, model.tyre(start["compound"], "wear_ms")
            ).otherwise(0),
            stop_ms=F.when(index > 0, model.stop_ms).otherwise(0),
        )

    plans_with_starts = plans.withColumn(
        "starts", F.concat(F.array(first_stint_start), applicable_stops)
    )
    return plans_with_starts.withColumn(
        "stints", F.transform("starts", build_stint)
    ).drop("starts")


def penalty_ms() -> Column:
    """Return the time a row's ``stints`` add to the driver's actual laps: pit stops, compound offsets and wear."""

    def add_stint_penalty(acc: Column, stint: Column) -> Column:
        summed_age = integer_divide(stint["laps"] * (stint["laps"] - 1), 2)
        return (
            acc
            + stint["stop_ms"]
            + stint["laps"] * stint["offset_ms"]
            + summed_age * stint["wear_ms"]
        )

    return F.aggregate("stints", F.lit(0).cast("bigint"), add_stint_penalty)


def _prepare_strategy_stints(
    strategies: DataFrame, laps: DataFrame, model: CostModel, *extra_aggs: Column
) -> DataFrame:
    summaries = filter_scorable_summaries(summarize_driver_races(laps, *extra_aggs))
    return with_stints(
        filter_valid_plans(join_driver_race_summary(strategies, summaries)), model
    )


def compute_lap_costs(
    strategies: DataFrame, laps: DataFrame, model: CostModel = CostModel()
) -> DataFrame:
    """Return one row per scorable strategy and lap, with the compound in use and the lap time in seconds."""
    lap_time_map = F.map_from_entries(
        F.collect_list(
            F.when(_is_valid_timed_lap(), F.struct("lap_number", "lap_time_ms"))
        )
    )
    stints = _prepare_strategy_stints(
        strategies, laps, model, lap_time_map.alias("times")
    ).select(
        "strategy_id",
        *DRIVER_RACE_KEYS,
        "times",
        "mean_lap_ms",
        F.inline_outer("stints"),
    )
    lap_numbers = F.sequence("first_lap", F.col("first_lap") + F.col("laps") - 1)
    stint_laps = stints.filter(F.col("laps") > 0).select(
        "*", F.posexplode(lap_numbers).alias("age", "lap_number")
    )
    base_lap_ms = F.coalesce(F.try_element_at("times", "lap_number"), "mean_lap_ms")
    stop_ms = F.when(F.col("age") == 0, F.col("stop_ms")).otherwise(0)
    lap_ms = (
        base_lap_ms + F.col("offset_ms") + F.col("age") * F.col("wear_ms") + stop_ms
    )
    return stint_laps.select(
        *DRIVER_RACE_KEYS,
        "strategy_id",
        "lap_number",
        "compound",
        (lap_ms / 1000).alias("lap_time_s"),
    )


def find_rejected_strategies(strategies: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the strategies that cannot be scored, each with its rejection ``reason``."""
    last_laps = summarize_driver_races(laps).select(*DRIVER_RACE_KEYS, "last_lap")
    validated = strategies.select(
        "strategy_id", *DRIVER_RACE_KEYS, plan_validation_error().alias("defect")
    )
    reason = F.coalesce("defect", F.when(F.col("last_lap").isNull(), "no_timed_laps"))
    joined = join_driver_race_summary(validated, last_laps, "left").select(
        "strategy_id", *DRIVER_RACE_KEYS, reason.alias("reason")
    )
    return joined.filter(F.col("reason").isNotNull())


def select_top_strategies(
    strategies: DataFrame,
    laps: DataFrame,
    top_n: int = NUM_TOP_STRATEGIES,
    model: CostModel = CostModel(wear_every_stint=True),
) -> DataFrame:
    """Return the ``top_n`` lowest-penalty strategies per driver and race, with the number of valid candidates."""
    scored = _prepare_strategy_stints(strategies, laps, model).select(
        *DRIVER_RACE_KEYS,
        "strategy_id",
        penalty_ms().alias("penalty_ms"),
        (F.size("stints") - 1).cast("bigint").alias("stops_made"),
    )
    # Both the rank limit and the count are applied map-side, before the shuffle by driver and race.
    rank = F.row_number().over(
        Window.partitionBy(*DRIVER_RACE_KEYS).orderBy("penalty_ms", "strategy_id")
    )
    top_strategies = scored.withColumn("strategy_rank", rank).filter(
        F.col("strategy_rank") <= top_n
    )
    candidate_counts = (
        filter_valid_plans(strategies)
        .groupBy(*DRIVER_RACE_KEYS)
        .agg(F.count("*").alias("candidates"))
    )
    return top_strategies.join(candidate_counts, DRIVER_RACE_KEYS).select(
        *DRIVER_RACE_KEYS,
        F.col("strategy_rank").cast("bigint"),
        "strategy_id",
        "penalty_ms",
        "stops_made",
        "candidates",
    )
