"""Catalog tables for the data lake: races and driver career totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.functions.columns import concat_distinct, nulls_last_struct
from stintlake.functions.racing import RACE_KEY, race_id
from stintlake.operators.conform import normalize_results
from stintlake.operators.ordering import with_row_numbers

PODIUM_PLACES = 3


def build_race_catalog(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Return the races that have lap data, numbered in calendar order.

    Result rows can disagree on a race's name and circuit, so both come from the row with the best position.
    """
    top_result = F.min(nulls_last_struct("position", "race_name", "circuit_id"))
    race_details = results.groupBy(*RACE_KEY).agg(top_result.alias("result"))
    races = laps.select(*RACE_KEY).distinct().join(race_details, list(RACE_KEY), "left")
    numbered = with_row_numbers(
        races.select(*RACE_KEY, "result.race_name", "result.circuit_id"),
        "race_order",
        RACE_KEY,
    )
    return numbered.select(
        race_id().alias("race_id"), *RACE_KEY, "race_order", "race_name", "circuit_id"
    )


def compute_career_totals(
    results: DataFrame, laps: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute career totals for every driver in any of the three tables.

    ``basis`` records the source of the totals: "results" if available, then "laps" (timed races), otherwise "none".
    """
    has_driver_id = F.col("driver_id").isNotNull()
    result_totals = (
        normalize_results(results)
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("result_races"),
            F.count_if(F.col("position") == 1).alias("wins"),
            F.count_if(F.col("position") <= PODIUM_PLACES).alias("podiums"),
            F.sum("points").alias("points_total"),
            concat_distinct("season").alias("result_seasons"),
        )
    )
    lap_totals = (
        laps.select("driver_id", *RACE_KEY)
        .distinct()
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("lap_races"),
            concat_distinct("season").alias("lap_seasons"),
        )
    )
    all_drivers = (
        result_totals.join(lap_totals, "driver_id", "full")
        .filter(has_driver_id)
        .join(drivers, "driver_id", "full")
    )
    basis = (
        F.when(F.col("result_races") > 0, "results")
        .when(F.col("lap_races") > 0, "laps")
        .otherwise("none")
    )
    return all_drivers.select(
        "driver_id",
        "given_name",
        "family_name",
        "nationality",
        "code",
        basis.alias("basis"),
        F.coalesce("result_races", "lap_races", F.lit(0)).alias("races"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("wins", "podiums", "points_total")
        ),
        F.coalesce("result_seasons", "lap_seasons", F.lit("")).alias("seasons"),
    )
