"""Row-level validation against record schemas, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.racing import CHANNEL_RANGES
from stintlake.functions.times import read_iso_date

MINIMUM_DRIVER_AGE = 16


@dataclass(frozen=True)
class RecordSchema:
    """Columns and validation rules for a record type.

    ``rules`` maps each validated column to its condition, in reporting order; a null result counts as a failure.
    ``optional`` maps each optional column to its data type; missing optional columns are filled with null.
    """

    key: str
    rules: Mapping[str, Column]
    optional: Mapping[str, str]
    carried: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The columns of a valid record."""
        return list(
            dict.fromkeys([self.key, *self.carried, *self.rules, *self.optional])
        )


def _filled(name: str) -> Column:
    return F.col(name) != ""


def race_schema(last_year: int = 2024) -> RecordSchema:
    """Return the schema for race records in the training store."""
    rules = {
        "race_id": F.col("race_id") > 0,
        "year": F.col("year").between(1950, last_year),
        "round": F.col("round").between(1, 25),
        "circuit_id": _filled("circuit_id"),
        "race_name": _filled("race_name"),
        "race_date": read_iso_date("race_date").isNotNull(),
    }
    return RecordSchema(
        "race_id", rules, optional={"start_time": "string", "url": "string"}
    )


def driver_schema(current_year: int = 2025) -> RecordSchema:
    """Return the schema for driver records. Drivers must meet the minimum age in ``current_year``."""
    rules = {
        "driver_id": _filled("driver_id"),
        "permanent_number": F.col("permanent_number").isNull()
        | F.col("permanent_number").between(1, 99),
        "code": F.col("code").isNull() | (F.length("code") == 3),
        "given_name": _filled("given_name"),
        "family_name": _filled("family_name"),
        "date_of_birth": F.year(read_iso_date("date_of_birth")).between(
            1900, current_year - MINIMUM_DRIVER_AGE
        ),
        "nationality": F.col("nationality").isNotNull(),
    }
    return RecordSchema(
        "driver_id",
        rules,
        optional={"permanent_number": "bigint", "code": "string", "url": "string"},
    )


def message_schema() -> RecordSchema:
    """Return the schema for live telemetry messages. This feed reports throttle from 0 to 1 and reverse as gear -1."""
    rules = {
        "race_id": F.col("race_id").isNotNull(),
        "driver_id": F.col("driver_id").isNotNull(),
        "lap": F.col("lap") >= 1,
        "sampled_at": F.col("sampled_at").isNotNull(),
        "speed": F.col("speed").between(*CHANNEL_RANGES["speed"]),
        "throttle": F.col("throttle").between(0, 1),
        "brake": F.col("brake").isNotNull(),
        "gear": F.col("gear").between(-1, 8),
        "rpm": F.col("rpm").between(*CHANNEL_RANGES["rpm"]),
    }
    return RecordSchema("message_id", rules, optional={}, carried=["published_at"])


def with_validation_errors(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Add ``errors``, the comma-separated names of the failing columns, and ``is_valid``.

    Raises ``ValueError`` if a required column is missing from the DataFrame.
    """
    missing_columns = [name for name in schema.columns if name not in df.columns]
    missing_required = [name for name in missing_columns if name not in schema.optional]
    if missing_required:
        raise ValueError(f"Required columns are missing: {missing_required}")
    failed_columns = (
        F.when(~rule.eqNullSafe(True), name) for name, rule in schema.rules.items()
    )
    return (
        df.withColumns(
            {name: F.lit(None).cast(schema.optional[name]) for name in missing_columns}
        )
        .withColumn("errors", F.concat_ws(",", *failed_columns))
        .withColumn("is_valid", F.col("errors") == "")
    )


def split_valid_invalid(
    validated_df: DataFrame, schema: RecordSchema
) -> tuple[DataFrame, DataFrame]:
    """Return valid records with only the schema's columns, and invalid records with all input columns and ``errors``."""
    return validated_df.filter("is_valid").select(*schema.columns), validated_df.filter(
        ~F.col("is_valid")
    ).drop("is_valid")


def verdicts(valid_df: DataFrame, quarantined_df: DataFrame, key: str) -> DataFrame:
    """Return each record's key, ``is_valid`` and ``errors`` from the two outputs of :func:`split_valid_invalid`."""
    valid_results = valid_df.select(
        key, F.lit(True).alias("is_valid"), F.lit("").alias("errors")
    )
    return valid_results.union(quarantined_df.select(key, F.lit(False), "errors"))
