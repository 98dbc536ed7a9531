"""Data quality rules for a table's columns, all evaluated in a single aggregation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from stintlake.functions.columns import column, null, record
from stintlake.functions.numbers import nan_to_null
from stintlake.functions.racing import RACE_KEY
from stintlake.functions.text import read_number


def _result_struct(
    passed: Column | bool,
    failed_rows: Column | int = 0,
    total_rows: Column | int = 0,
    **min_max: Column,
) -> Column:
    return record(
        passed=passed,
        failed_rows=F.lit(failed_rows).cast("bigint"),
        total_rows=F.lit(total_rows).cast("bigint"),
        **{"min_value": null("double"), "max_value": null("double"), **min_max},
    )


def _column_values(schema: StructType, name: str) -> Column:
    return (
        nan_to_null(name)
        if isinstance(schema[name].dataType, DoubleType | FloatType)
        else column(name)
    )


def _numeric_values(schema: StructType, name: str) -> Column:
    """Return the column's numeric values, parsing strings that are plain decimal numbers."""
    data_type = schema[name].dataType
    if isinstance(data_type, StringType):
        return read_number(name)
    return (
        _column_values(schema, name).cast("double")
        if isinstance(data_type, NumericType)
        else null("double")
    )


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for data quality rules. A failed ``critical`` rule should block downstream processing."""

    critical: bool = field(default=False, kw_only=True)

    @abstractmethod
    def outcome(self, schema: StructType) -> Column:
        """Return an aggregate struct of ``passed``, ``failed_rows``, ``total_rows`` and the observed min and max."""


@dataclass(frozen=True)
class HasColumns(Rule):
    """Check that all required columns exist."""

    names: Sequence[str]
    critical: bool = field(default=True, kw_only=True)

    def outcome(self, schema: StructType) -> Column:
        return _result_struct(set(self.names) <= set(schema.names))


@dataclass(frozen=True)
class ColumnRule(Rule):
    """Base class for single-column rules. Fails with zero row counts if the column is missing."""

    name: str

    def outcome(self, schema: StructType) -> Column:
        return (
            self.check(schema) if self.name in schema.names else _result_struct(False)
        )

    @abstractmethod
    def check(self, schema: StructType) -> Column:
        """Return the :meth:`outcome` expression for a column that exists in the schema."""


@dataclass(frozen=True)
class NotNull(ColumnRule):
    """Check that no value is null or NaN."""

    def check(self, schema: StructType) -> Column:
        failed_rows = F.count_if(_column_values(schema, self.name).isNull())
        return _result_struct(failed_rows == 0, failed_rows, F.count("*"))


@dataclass(frozen=True)
class InRange(ColumnRule):
    """Check that all numeric values are between ``low`` and ``high``, inclusive. Fails if there are none."""

    low: float
    high: float

    def check(self, schema: StructType) -> Column:
        value = _numeric_values(schema, self.name)
        failed_rows = F.count_if(~value.between(self.low, self.high))
        total_rows = F.count(value)
        return _result_struct(
            (failed_rows == 0) & (total_rows > 0),
            failed_rows,
            total_rows,
            min_value=F.min(value),
            max_value=F.max(value),
        )


@dataclass(frozen=True)
class OneOf(ColumnRule):
    """Check that every non-null value exactly matches an allowed value."""

    allowed: Sequence[str]

    def check(self, schema: StructType) -> Column:
        value = _column_values(schema, self.name).cast("string")
        failed_rows = F.count_if(~value.isin(*self.allowed))
        return _result_struct(failed_rows == 0, failed_rows, F.count(value))


@dataclass(frozen=True)
class Positive(ColumnRule):
    """Check that every numeric value is greater than zero."""

    def check(self, schema: StructType) -> Column:
        value = _numeric_values(schema, self.name)
        failed_rows = F.count_if(value <= 0)
        return _result_struct(failed_rows == 0, failed_rows, F.count(value))


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` against ``df`` and return one result row per rule, with a 1-based ``rule_no``."""
    if not rules:
        raise ValueError("There are no rules to check")
    outcomes = (
        record(critical=rule.critical, outcome=rule.outcome(df.schema))
        for rule in rules
    )
    rule_results = df.agg(F.array(*outcomes).alias("rules")).select(
        F.posexplode("rules").alias("place", "rule")
    )
    return rule_results.select(
        (F.col("place") + 1).cast("bigint").alias("rule_no"),
        "rule.outcome.passed",
        "rule.critical",
        *(
            f"rule.outcome.{name}"
            for name in ("failed_rows", "total_rows", "min_value", "max_value")
        ),
    )


def find_duplicate_positions(results: DataFrame) -> DataFrame:
    """Return finishing positions duplicated within a race, with the number of extra rows in ``surplus``."""
    by_position = results.filter(F.col("position").isNotNull()).groupBy(
        *RACE_KEY, "position"
    )
    return by_position.agg((F.count("*") - 1).alias("surplus")).filter(
        F.col("surplus") > 0
    )
