"""Encodings that are fitted once, on training rows, and then applied unchanged to any other rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.columns import column, indicator
from stintlake.functions.numbers import scale_of
from stintlake.operators.ordering import with_row_numbers
from stintlake.sources.workspace import (
    collect_if_small,
    materialize,
    create_small_dataframe,
)

UNKNOWN_CODE = -1
MAX_LABELS_IN_MEMORY = 20_000


def fit_label_codes(
    rows: DataFrame, names: Sequence[str], max_in_memory: int = MAX_LABELS_IN_MEMORY
) -> DataFrame:
    """A dictionary of ``column_name``, ``label`` and ``code``: each text label's zero-based sorted place.

    A dictionary that proves to be short is numbered on the spot; a longer one is numbered on the cluster
    and stored. Either way the planner knows its true size.
    """
    labels = rows.select(*names).unpivot([], list(names), "column_name", "label")
    known = labels.filter(F.col("label").isNotNull()).distinct()
    few = collect_if_small(known, max_in_memory)
    if few is None:
        numbered = with_row_numbers(known, "place", ["label"], ["column_name"])
        return materialize(
            numbered.select("column_name", "label", (F.col("place") - 1).alias("code"))
        )
    entries = (
        {**row.asDict(), "code": code}
        for _, own in groupby(sorted(few), key=lambda row: row.column_name)
        for code, row in enumerate(own)
    )
    return create_small_dataframe(
        rows.sparkSession, entries, "column_name string, label string, code bigint"
    )


def with_label_code(
    rows: DataFrame, codes: DataFrame, name: str, encoded_name: str
) -> DataFrame:
    """Add the code of column ``name`` as ``encoded_name``; null and unseen labels get -1.

    The dictionary is broadcast only while its size allows. Beyond that, adaptive execution splits the
    frequent labels of the shuffle join.
    """
    own = codes.filter(F.col("column_name") == name).select(
        F.col("label").alias(name), F.col("code").alias(encoded_name)
    )
    encoded = F.coalesce(encoded_name, F.lit(UNKNOWN_CODE)).alias(encoded_name)
    return rows.join(own, name, "left").select(*rows.columns, encoded)


def one_hot_encode(rows: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    """Add a 0-or-1 column ``<name>_<value>`` for each value."""
    return rows.select(
        "*",
        *(
            indicator(column(name) == value).alias(f"{name}_{value}")
            for value in values
        ),
    )


@dataclass(frozen=True)
class Scaler:
    """Means and deviations that turn columns into z-scores."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, names: Sequence[str]) -> Scaler:
        """Fit on non-null values. An undefined mean counts as 0, a zero or undefined deviation as 1."""
        values = [F.col(name) if name in rows.columns else F.lit(0) for name in names]
        means, deviations = rows.agg(
            F.array(*(F.coalesce(F.avg(value), F.lit(0.0)) for value in values)),
            F.array(*map(scale_of, values)),
        ).first()
        return cls(dict(zip(names, means)), dict(zip(names, deviations)))

    def scores(self, rows: DataFrame, prefix: str = "z_") -> dict[str, Column]:
        """Each fitted column's z-score by prefixed name. Null values and absent columns score 0."""

        def score(name: str) -> Column:
            if name not in rows.columns:
                return F.lit(0.0)
            return F.coalesce(
                (F.col(name) - self.means[name]) / self.deviations[name], F.lit(0.0)
            )

        return {prefix + name: score(name) for name in self.means}
