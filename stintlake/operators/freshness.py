"""Daily freshness and completeness monitoring for the training store's lap table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.functions.times import seconds_between

# A severity level applies when the fraction of timed laps is below, or the hours since the last load above, its threshold.
COMPLETENESS_THRESHOLDS = {"critical": 0.90, "warning": 0.95}
AGE_THRESHOLDS_HOURS = {"critical": 120, "warning": 48}


def compute_daily_freshness(
    lap_features: DataFrame, races: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """For each day in the date range, compute lap completeness for its races and the latest load's age at end of day.

    The result does not depend on the current time, so any date range can be backfilled.
    """
    if end_date < start_date:
        raise ValueError("The period ends before it begins")
    race_counts = lap_features.groupBy("race_id").agg(
        F.count("*").alias("laps"), F.count("lap_time_ms").alias("timed")
    )
    race_dates = races.select(
        "race_id", F.substring("race_date", 1, 10).alias("day_text")
    )
    daily_completeness = (
        race_counts.join(
            race_dates.filter(
                F.col("day_text").between(str(start_date), str(end_date))
            ),
            "race_id",
        )
        .groupBy("day_text")
        .agg(
            F.sum("laps").alias("lap_rows"),
            (F.sum("timed") / F.sum("laps")).alias("completeness"),
        )
    )
    # Clamp earlier loads to the start date so the collected list has at most one entry per day in the range.
    load_date = F.greatest(F.col("ingested_at").cast("date"), F.lit(start_date))
    loads = (
        lap_features.filter(load_date <= end_date)
        .groupBy(load_date)
        .agg(F.max("ingested_at").alias("load"))
        .agg(F.collect_list("load").alias("loads"))
    )
    date_spine = loads.select(
        "loads",
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("check_day"),
    )
    end_of_day = F.date_add("check_day", 1).cast("timestamp_ntz")
    last_load = F.array_max(F.filter("loads", lambda load: load < end_of_day))
    daily_age = date_spine.select(
        "check_day",
        F.col("check_day").cast("string").alias("day_text"),
        (seconds_between(last_load, end_of_day).cast("double") / 3600).alias(
            "age_hours"
        ),
    )
    completeness_levels = (
        F.when(F.col("completeness") < threshold, level)
        for level, threshold in COMPLETENESS_THRESHOLDS.items()
    )
    freshness_levels = (
        F.when(F.col("age_hours") > threshold, level)
        for level, threshold in AGE_THRESHOLDS_HOURS.items()
    )
    return (
        daily_age.join(daily_completeness, "day_text", "left")
        .fillna({"lap_rows": 0, "completeness": 1.0, "age_hours": 0.0})
        .select(
            "check_day",
            "lap_rows",
            "completeness",
            F.coalesce(*completeness_levels, F.lit("ok")).alias("completeness_level"),
            "age_hours",
            F.coalesce(*freshness_levels, F.lit("ok")).alias("freshness_level"),
        )
    )
