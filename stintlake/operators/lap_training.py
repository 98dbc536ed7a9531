"""Features and targets for the lap-level ML tasks, built from the car-data feed and its telemetry.

Invalid laps are filtered out first, so "previous" and "next" always refer to valid laps. Most features are
computed within a race, which by then has at most one row per car and lap, and share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stintlake.functions.columns import indicator, lookup
from stintlake.functions.numbers import clamp, nan_to_null
from stintlake.functions.racing import (
    COMPOUNDS,
    RACE_KEY,
    RACE_LAP_KEY,
    RACE_SESSION,
    SESSION_LAP_KEY,
    compound_indicators,
    remaining_fuel_fraction,
    full_compound_name,
)
from stintlake.functions.text import empty_to_null, strip
from stintlake.functions.times import seconds_to_ms
from stintlake.operators.bias import SliceRules
from stintlake.operators.encoding import (
    fit_label_codes,
    one_hot_encode,
    with_label_code,
)
from stintlake.operators.ordering import exact_quantiles
from stintlake.operators.telemetry import count_control_changes, lap_summaries
from stintlake.sources.workspace import materialize

SUMMARY_COLUMNS = (
    "mean_throttle",
    "std_throttle",
    "mean_brake",
    "std_brake",
    "mean_speed",
    "max_speed",
)

# Limits and thresholds for the lap features. Both bounds of the valid lap time range are exclusive.
VALID_LAP_SECONDS_RANGE = (60, 200)
MAX_DELTA_SECONDS = 5.0
DEFAULT_GAP_AHEAD = 1.0
SAFETY_CAR_SLOWDOWN = 1.2
SAFETY_CAR_HORIZON_LAPS = 5
STYLE_QUANTILES = (0.33, 0.66)

# Fuel model baseline: a lap with a mean throttle of NOMINAL_THROTTLE consumes NOMINAL_FUEL_KG.
NOMINAL_FUEL_KG = 1.8
NOMINAL_THROTTLE = 70

# Encodings and placeholder values for the four task-specific trainers.
COMPOUND_CODES = {"SOFT": 1, "MEDIUM": 2, "HARD": 3}
CIRCUIT_TYPE_CODES = {"street": 1, "mixed": 2, "permanent": 3}
TRACK_TEMP_SCALE = 50
DEFAULT_CORNER_COUNT = 15


def _race_window() -> WindowSpec:
    return Window.partitionBy(*RACE_KEY)


def _driver_lap_window() -> WindowSpec:
    return Window.partitionBy(*RACE_KEY, "driver").orderBy("lap_number")


def race_lap_window() -> WindowSpec:
    """Return a window over all drivers on the same lap of a race."""
    return Window.partitionBy(*RACE_KEY, "lap_number")


def _lag_diff(col_name: str, order: WindowSpec) -> Column:
    return F.col(col_name) - F.lag(col_name).over(order)


def _identified(session_laps: DataFrame) -> DataFrame:
    return session_laps.filter(
        F.col("driver").isNotNull() & F.col("lap_number").isNotNull()
    )


def join_telemetry_summaries(laps: DataFrame, summaries: DataFrame) -> DataFrame:
    """Deduplicate laps and join them to their telemetry summaries, dropping unmatched laps."""
    return _identified(laps).distinct().join(summaries, list(SESSION_LAP_KEY))


def build_valid_laps(session_laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return race laps that have a valid lap time, tyre data and telemetry, with compound indicators added."""
    return build_valid_laps_from_summaries(session_laps, lap_summaries(samples))


def build_valid_laps_from_summaries(
    session_laps: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Same as :func:`build_valid_laps`, but takes telemetry that is already aggregated per lap."""
    min_seconds, max_seconds = VALID_LAP_SECONDS_RANGE
    is_race = F.col("session_type") == RACE_SESSION
    has_valid_time = (F.col("lap_time") > min_seconds) & (
        F.col("lap_time") < max_seconds
    )
    has_tyre_data = F.col("tyre_life").isNotNull() & F.col("compound").isNotNull()
    laps = session_laps.filter(is_race & has_valid_time & has_tyre_data).select(
        *SESSION_LAP_KEY,
        "team",
        "circuit_id",
        "lap_time",
        "stint",
        "tyre_life",
        full_compound_name("compound").alias("compound"),
        nan_to_null("track_temp").alias("track_temp"),
    )
    race_summaries = summaries.filter(is_race & F.col("mean_throttle").isNotNull())
    joined = join_telemetry_summaries(
        laps, race_summaries.select(*SESSION_LAP_KEY, *SUMMARY_COLUMNS)
    ).drop("session_type")
    return joined.withColumns(compound_indicators("compound", COMPOUNDS))


def with_compound_encoding(
    session_laps: DataFrame, vocabulary: Sequence[str] = COMPOUNDS
) -> DataFrame:
    """Add an indicator for each compound in ``vocabulary``, and a sparse one-hot encoding of all observed compounds.

    The sparse encoding is ``hot_index``: the index of the lap's compound in the sorted observed values, or -1 if
    it is missing. It takes a single column regardless of how many spellings a dirty feed contains.
    """
    normalized = session_laps.withColumn(
        "compound", F.lower(full_compound_name(empty_to_null(strip("compound"))))
    )
    encoded = with_label_code(
        normalized, fit_label_codes(normalized, ["compound"]), "compound", "hot_index"
    )
    return one_hot_encode(encoded, "compound", [name.lower() for name in vocabulary])


def with_degradation_trend(laps: DataFrame) -> DataFrame:
    """Add the clamped lap-to-lap time delta and its three-lap rolling mean, which does not reset at pit stops."""
    delta = clamp(
        F.coalesce(_lag_diff("lap_time", _driver_lap_window()), F.lit(0.0)),
        -MAX_DELTA_SECONDS,
        MAX_DELTA_SECONDS,
    )
    rolling_mean = F.avg("lap_time_delta").over(_driver_lap_window().rowsBetween(-2, 0))
    return laps.withColumn("lap_time_delta", delta).withColumn(
        "deg_rate_roll3", rolling_mean
    )


def with_fuel_estimates(laps: DataFrame) -> DataFrame:
    """Add total laps, laps remaining, the remaining fuel fraction and a throttle-based fuel consumption estimate."""
    return laps.withColumn(
        "total_laps", F.max("lap_number").over(_race_window())
    ).withColumns(
        {
            "laps_remaining": F.col("total_laps") - F.col("lap_number"),
            "fuel_load_pct": remaining_fuel_fraction("lap_number", "total_laps"),
            "fuel_consumed": NOMINAL_FUEL_KG
            * F.col("mean_throttle")
            / NOMINAL_THROTTLE,
        }
    )


def with_race_progress(laps: DataFrame) -> DataFrame:
    """Add each driver's cumulative time and ``is_pit_lap``, which flags the first lap of a new stint."""
    cumulative_window = _driver_lap_window().rowsBetween(Window.unboundedPreceding, 0)
    return laps.withColumns(
        {
            "cum_time_ms": F.sum(seconds_to_ms("lap_time")).over(cumulative_window),
            "is_pit_lap": indicator(
                F.col("stint") > F.lag("stint").over(_driver_lap_window())
            ),
        }
    )


def with_positions(laps: DataFrame) -> DataFrame:
    """Add ``position``, ranked by cumulative time. Dropped laps lower a driver's total, so they appear further ahead."""
    position_window = race_lap_window().orderBy("cum_time_ms", "driver")
    return laps.withColumn(
        "position", F.row_number().over(position_window).cast("bigint")
    )


def compute_track_order(session_laps: DataFrame) -> DataFrame:
    """Compute ``cum_time_ms`` and on-track ``position`` for every race lap, before invalid laps are filtered out.

    Missing laps and out-of-range lap times are imputed with the median time across drivers for that lap.
    """
    min_seconds, max_seconds = VALID_LAP_SECONDS_RANGE
    lap_ms = F.when(
        (F.col("lap_time") > min_seconds) & (F.col("lap_time") < max_seconds),
        seconds_to_ms("lap_time"),
    )
    race_laps = _identified(session_laps).filter(F.col("session_type") == RACE_SESSION)
    laps = (
        race_laps.groupBy(*RACE_LAP_KEY)
        .agg(F.min(lap_ms).alias("lap_ms"))
        .repartition(*RACE_KEY)
    )
    laps = laps.withColumn(
        "usual_ms", F.floor(F.median("lap_ms").over(race_lap_window()))
    )
    median_once_per_lap = F.when(
        F.col("driver") == F.min("driver").over(race_lap_window()), F.col("usual_ms")
    )
    cum_median_ms = F.sum("once_per_lap").over(_race_window().orderBy("lap_number"))
    cum_delta_ms = F.sum(F.col("lap_ms") - F.col("usual_ms")).over(_driver_lap_window())
    elapsed_ms = F.zeroifnull(cum_median_ms) + F.zeroifnull(cum_delta_ms)
    timed_laps = laps.withColumn("once_per_lap", median_once_per_lap).withColumn(
        "cum_time_ms", elapsed_ms
    )
    return with_positions(timed_laps).select(*RACE_LAP_KEY, "cum_time_ms", "position")


def with_rival_deltas(laps: DataFrame, rival_order: str = "driver") -> DataFrame:
    """Add lap time, tyre life and speed deltas relative to the previous car on the same lap.

    The default orders cars by driver code, matching the existing features. Pass ``rival_order="position"``
    to compare against the car one position ahead.
    """
    rival_window = race_lap_window().orderBy(rival_order)
    gap = F.coalesce(_lag_diff("lap_time", rival_window), F.lit(DEFAULT_GAP_AHEAD))
    return laps.withColumns(
        {
            "gap_ahead": clamp(gap, -MAX_DELTA_SECONDS, MAX_DELTA_SECONDS),
            "tyre_delta": F.coalesce(_lag_diff("tyre_life", rival_window), F.lit(0)),
            "speed_delta": F.coalesce(
                _lag_diff("mean_speed", rival_window), F.lit(0.0)
            ),
        }
    )


def with_safety_car_flags(
    laps: DataFrame, slowdown: float = SAFETY_CAR_SLOWDOWN
) -> DataFrame:
    """Flag laps whose median time exceeds ``slowdown`` times the race median, and pit stops made on those laps."""
    is_slow_lap = F.median("lap_time").over(race_lap_window()) > slowdown * F.median(
        "lap_time"
    ).over(_race_window())
    flagged = laps.withColumn("is_sc_lap", indicator(is_slow_lap))
    return flagged.withColumn(
        "pitted_under_sc", F.col("is_sc_lap") * F.col("is_pit_lap")
    )


def with_lookahead_targets(laps: DataFrame) -> DataFrame:
    """Add lookahead targets: positions gained after one and five laps, and laps until the next pit stop."""
    driver_window = _driver_lap_window()
    positions_gained = F.col("position") - F.lead("position").over(driver_window)
    next_pit_lap = F.expr(
        "lead(if(is_pit_lap = 1, lap_number, NULL)) IGNORE NULLS"
    ).over(driver_window)
    targets = {
        "position_change": positions_gained,
        "sc_position_change": F.col("position")
        - F.lead("position", SAFETY_CAR_HORIZON_LAPS).over(driver_window),
        "laps_to_pit": F.coalesce(next_pit_lap - F.col("lap_number"), "laps_remaining"),
    }
    return laps.withColumns(targets).withColumn(
        "overtake_success", indicator(F.col("position_change") >= 1)
    )


def with_race_features(laps: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """Add all per-race features, in the order that minimizes sorts. Spark prunes steps whose columns are unused.

    If ``order`` (from :func:`compute_track_order`) is given, it supplies the positions, and the rival is the
    nearest car ahead with a valid lap.
    """
    laps = with_fuel_estimates(
        with_degradation_trend(with_race_progress(laps.repartition(*RACE_KEY)))
    )
    ranked = (
        with_positions(laps)
        if order is None
        else laps.drop("cum_time_ms").join(order, list(RACE_LAP_KEY))
    )
    return with_lookahead_targets(
        with_rival_deltas(
            with_safety_car_flags(ranked), "driver" if order is None else "position"
        )
    )


def compute_style_thresholds(
    laps: DataFrame,
    quantiles: Sequence[float] = STYLE_QUANTILES,
    rank_error: float = 0.0,
) -> list[float | None]:
    """Return the mean throttle thresholds that separate the driving styles.

    Quantiles are exact by default. A positive ``rank_error`` approximates them in one pass, with that relative error
    in rank.
    """
    if rank_error:
        thresholds_df = laps.agg(
            F.percentile_approx("mean_throttle", list(quantiles), round(1 / rank_error))
        )
    else:
        thresholds_df = exact_quantiles(laps, "mean_throttle", quantiles)
    return thresholds_df.first()[0] or [None] * len(quantiles)


def with_driving_style(
    laps: DataFrame, thresholds: Sequence[float | None]
) -> DataFrame:
    """Add both thresholds and ``driving_style``: 0 below the low threshold, 2 above the high one, otherwise 1."""
    low, high = (F.lit(threshold).cast("double") for threshold in thresholds)
    style = (
        F.when(F.col("mean_throttle") < low, 0)
        .when(F.col("mean_throttle") > high, 2)
        .otherwise(1)
    )
    return laps.withColumns(
        {"low_cut": low, "high_cut": high, "driving_style": style.cast("bigint")}
    )


def classify_driving_styles(
    session_laps: DataFrame, samples: DataFrame, rank_error: float = 0.0
) -> DataFrame:
    """Classify the driving style of each valid lap. Laps are materialized so that telemetry is read only once."""
    laps = materialize(
        build_valid_laps(session_laps, samples).select(*RACE_LAP_KEY, "mean_throttle")
    )
    return with_driving_style(
        laps, compute_style_thresholds(laps, rank_error=rank_error)
    )


def training_laps(
    session_laps: DataFrame, samples: DataFrame, with_style: bool = True
) -> DataFrame:
    """Build the lap feature table. Only driving style aggregates across races, so omitting it saves a pass."""
    laps = build_valid_laps(session_laps, samples)
    base_columns = laps.columns
    if with_style:
        laps = materialize(laps)
        laps = with_driving_style(laps, compute_style_thresholds(laps))
    return with_race_features(laps).select(
        *base_columns,
        *(
            "cum_time_ms",
            "position",
            "position_change",
            "overtake_success",
            "gap_ahead",
            "tyre_delta",
            "speed_delta",
        ),
        *("is_sc_lap", "sc_position_change", "pitted_under_sc"),
        *(["driving_style"] if with_style else []),
        *(
            "lap_time_delta",
            "deg_rate_roll3",
            "total_laps",
            "laps_remaining",
            "fuel_load_pct",
            "fuel_consumed",
        ),
        *("is_pit_lap", "laps_to_pit"),
    )


def build_task_features(
    session_laps: DataFrame, samples: DataFrame, rules: SliceRules = SliceRules()
) -> DataFrame:
    """Build the input features for the tyre, fuel, brake and style trainers, one row per valid lap."""
    control_changes = count_control_changes(samples).drop("session_type")
    laps = build_valid_laps(session_laps, samples).join(
        control_changes, list(RACE_LAP_KEY), "left"
    )
    stint_start = F.min("lap_number").over(
        Window.partitionBy(*RACE_KEY, "driver", "stint")
    )
    return laps.select(
        *RACE_LAP_KEY,
        F.when(F.col("stint").isNotNull(), F.col("lap_number") - stint_start).alias(
            "tire_age"
        ),
        (F.col("track_temp") / TRACK_TEMP_SCALE).alias("track_temp_normalized"),
        lookup(F.col("compound"), COMPOUND_CODES)
        .cast("bigint")
        .alias("compound_encoded"),
        F.col("mean_throttle").alias("throttle_avg"),
        F.col("mean_speed").alias("speed_avg"),
        lookup(rules.circuit_type("circuit_id"), CIRCUIT_TYPE_CODES)
        .cast("bigint")
        .alias("circuit_type_encoded"),
        F.coalesce("brake_steps", F.lit(0)).alias("braking_frequency"),
        F.lit(DEFAULT_CORNER_COUNT).cast("bigint").alias("corner_count"),
        F.col("std_throttle").alias("aggression_score"),
        (1 / (1 + F.coalesce("n_gear_steps", F.lit(0)))).alias("smoothness_score"),
    )


def compute_stint_ages(session_laps: DataFrame) -> DataFrame:
    """Number the laps in each stint as ``tire_age``, and add ``extra_life``: the reported tyre life minus that age."""
    laps = (
        _identified(session_laps)
        .select(*SESSION_LAP_KEY, "stint", "tyre_life")
        .distinct()
    )
    stint_window = Window.partitionBy(
        *RACE_KEY, "session_type", "driver", "stint"
    ).orderBy("lap_number")
    numbered = laps.withColumn(
        "tire_age",
        F.when(F.col("stint").isNotNull(), F.row_number().over(stint_window)).cast(
            "bigint"
        ),
    )
    return numbered.withColumn("extra_life", F.col("tyre_life") - F.col("tire_age"))
