"""Operators on raw telemetry samples, by far the largest table.

Each starts with an aggregation, so duplicate samples are combined before any shuffle. Windows are partitioned by
time segment (the ``stretch`` column) within a lap, so even a stuck lap counter cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stintlake.functions.columns import indicator, lookup
from stintlake.functions.numbers import finite, is_finite, scale_of
from stintlake.functions.racing import (
    RACE_SESSION,
    SESSION_LAP_KEY,
    era,
    full_compound_name,
)

SEGMENT_SECONDS = 600

# Historical compound names mapped to their current equivalents.
HISTORIC_COMPOUNDS = {"OPTION": "SOFT", "PRIME": "MEDIUM"}

# Per control, the predicate that detects a change between consecutive readings.
_CONTROL_CHANGE_PREDICATES = {
    "brake": lambda previous, current: ~previous & current,
    "n_gear": lambda previous, current: previous != current,
}


def _filter_complete_lap_keys(samples: DataFrame) -> DataFrame:
    filtered = samples
    for name in SESSION_LAP_KEY:
        filtered = filtered.filter(F.col(name).isNotNull())
    return filtered


def _segment_index(seconds: Column) -> Column:
    """Return the segment index. Segment 0 is centred on the lap start, so a typical lap fits well within it."""
    return F.floor(seconds / SEGMENT_SECONDS + 0.5)


def lap_summaries(samples: DataFrame) -> DataFrame:
    """Compute throttle, brake, speed and DRS statistics per lap. Samples are not deduplicated."""
    return summarize_samples(_filter_complete_lap_keys(samples)).drop(
        "throttle_samples"
    )


def summarize_samples(samples: DataFrame) -> DataFrame:
    """Like :func:`lap_summaries`, but keep samples with nulls in the lap key and include ``throttle_samples``."""
    throttle = finite("throttle")
    speed = finite("speed")
    brake = F.col("brake").cast("double")
    return samples.groupBy(*SESSION_LAP_KEY).agg(
        F.count("*").alias("samples"),
        F.count(throttle).alias("throttle_samples"),
        F.avg(throttle).alias("mean_throttle"),
        F.stddev_samp(throttle).alias("std_throttle"),
        F.avg(speed).alias("mean_speed"),
        F.max(speed).alias("max_speed"),
        F.avg(brake).alias("mean_brake"),
        F.stddev_samp(brake).alias("std_brake"),
        F.count_if("brake").alias("brake_count"),
        F.avg("drs").alias("drs_usage"),
    )


def interpolate_dropouts(
    samples: DataFrame,
    channels: Sequence[str] = ("throttle", "speed"),
    max_gap_ms: int = 1000,
) -> DataFrame:
    """Return one row per lap and timestamp, linearly interpolating dropouts shorter than ``max_gap_ms``.

    Readings with the same timestamp are averaged. Longer gaps and gaps at either end of a lap stay null, and
    ``<channel>_filled`` flags the interpolated values.
    """
    if max_gap_ms > SEGMENT_SECONDS * 500:
        raise ValueError(
            f"Gaps of more than {SEGMENT_SECONDS // 2} seconds cannot be filled"
        )
    sample_time = F.col("lap_seconds")
    max_gap_seconds = max_gap_ms / 1000
    readings = (
        _filter_complete_lap_keys(samples)
        .filter(is_finite(sample_time))
        .groupBy(*SESSION_LAP_KEY, "lap_seconds")
        .agg(*(F.avg(finite(channel)).alias(channel) for channel in channels))
    )
    # Replicate rows near a segment boundary into the adjacent segment, where they may be the endpoint of a gap.
    segment_indices = F.explode(
        F.array_distinct(
            F.array(
                _segment_index(sample_time - max_gap_seconds),
                _segment_index(sample_time + max_gap_seconds),
            )
        )
    )
    non_null_times = {
        f"{channel}_at": F.when(F.col(channel).isNotNull(), sample_time)
        for channel in channels
    }
    segment_window = Window.partitionBy(*SESSION_LAP_KEY, "stretch").orderBy(
        sample_time
    )
    neighbours = {
        f"{name}_{suffix}": F.expr(f"{window_func}({name}) IGNORE NULLS").over(
            segment_window
        )
        for name in (*channels, *non_null_times)
        for suffix, window_func in (("before", "lag"), ("after", "lead"))
    }
    with_neighbours = (
        readings.withColumn("stretch", segment_indices)
        .withColumns(non_null_times)
        .withColumns(neighbours)
    )

    def interpolate(channel: str) -> Column:
        start_time = F.col(f"{channel}_at_before")
        end_time = F.col(f"{channel}_at_after")
        start_value = F.col(f"{channel}_before")
        end_value = F.col(f"{channel}_after")
        is_short_gap = F.col(channel).isNull() & (
            F.round((end_time - start_time) * 1000) < max_gap_ms
        )
        return F.when(
            is_short_gap,
            start_value
            + (end_value - start_value)
            * (sample_time - start_time)
            / (end_time - start_time),
        )

    return with_neighbours.filter(
        F.col("stretch") == _segment_index(sample_time)
    ).select(
        *SESSION_LAP_KEY,
        "lap_seconds",
        *(
            F.coalesce(channel, interpolate(channel)).alias(channel)
            for channel in channels
        ),
        *(
            interpolate(channel).isNotNull().alias(f"{channel}_filled")
            for channel in channels
        ),
    )


def _previous_non_null(name: str, window: WindowSpec) -> Column:
    return F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _count_changes_within_segments(readings: DataFrame) -> DataFrame:
    """Return the change count and the first and last reading of each control per segment."""
    segment_window = Window.partitionBy(*SESSION_LAP_KEY, "stretch")
    change_flags, aggregations = {}, []
    for control, is_change in _CONTROL_CHANGE_PREDICATES.items():
        previous = _previous_non_null(
            control, segment_window.orderBy("lap_seconds", control)
        )
        change_flags[f"{control}_step"] = is_change(previous, F.col(control))
        reading = F.when(F.col(control).isNotNull(), F.struct("lap_seconds", control))
        aggregations += [
            F.count_if(f"{control}_step").alias(f"{control}_inside"),
            F.min(reading)[control].alias(f"{control}_first"),
            F.max(reading)[control].alias(f"{control}_last"),
        ]
    return (
        readings.withColumns(change_flags)
        .groupBy(*SESSION_LAP_KEY, "stretch")
        .agg(*aggregations)
    )


def _count_changes_across_segments(segments: DataFrame) -> DataFrame:
    """Sum each control's changes per lap, both within segments and at segment boundaries."""
    lap_window = Window.partitionBy(*SESSION_LAP_KEY).orderBy("stretch")
    change_counts = {}
    for control, is_change in _CONTROL_CHANGE_PREDICATES.items():
        changed_at_boundary = is_change(
            _previous_non_null(f"{control}_last", lap_window), F.col(f"{control}_first")
        )
        change_counts[f"{control}_steps"] = F.col(f"{control}_inside") + indicator(
            changed_at_boundary
        )
    return (
        segments.withColumns(change_counts)
        .groupBy(*SESSION_LAP_KEY)
        .agg(*(F.sum(name).alias(name) for name in change_counts))
    )


def count_control_changes(samples: DataFrame) -> DataFrame:
    """Count brake applications (``brake_steps``) and gear changes (``n_gear_steps``) per race lap.

    Samples are ordered by time and then by value. Duplicates never count as a change, so they are dropped first.
    """
    race_samples = _filter_complete_lap_keys(samples).filter(
        (F.col("session_type") == RACE_SESSION) & is_finite("lap_seconds")
    )
    readings = race_samples.select(
        *SESSION_LAP_KEY, "lap_seconds", *_CONTROL_CHANGE_PREDICATES
    ).distinct()
    segments = _count_changes_within_segments(
        readings.withColumn("stretch", _segment_index(F.col("lap_seconds")))
    )
    return _count_changes_across_segments(segments)


def harmonize_eras(samples: DataFrame, session_laps: DataFrame) -> DataFrame:
    """Standardize throttle and brake to z-scores within each era, and add the compound under its current name."""
    samples_with_season = samples.filter(F.col("season").isNotNull()).select(
        *SESSION_LAP_KEY,
        finite("lap_seconds").alias("lap_seconds"),
        finite("throttle").alias("throttle"),
        "brake",
    )
    channels = {"throttle": F.col("throttle"), "brake": F.col("brake").cast("double")}
    era_stats = samples_with_season.groupBy(era("season").alias("era")).agg(
        *(F.avg(value).alias(f"{name}_mean") for name, value in channels.items()),
        *(scale_of(value).alias(f"{name}_scale") for name, value in channels.items()),
    )
    compound = F.coalesce(
        lookup(F.upper("compound"), HISTORIC_COMPOUNDS), full_compound_name("compound")
    )
    # Deduplicating on more than the join key forces a separate shuffle for this side of the join, which lets
    # AQE split skewed partitions caused by a lap with very many samples or by samples with a null lap key.
    lap_compounds = session_laps.select(
        *SESSION_LAP_KEY, compound.alias("compound")
    ).distinct()
    joined = samples_with_season.join(
        lap_compounds, list(SESSION_LAP_KEY), "left"
    ).withColumn("era", era("season"))
    z_scores = (
        ((value - F.col(f"{name}_mean")) / F.col(f"{name}_scale")).alias(f"{name}_z")
        for name, value in channels.items()
    )
    # Broadcast the statistics, since there are only three eras.
    return joined.join(F.broadcast(era_stats), "era", "left").select(
        *samples_with_season.columns, "era", "compound", *z_scores
    )
