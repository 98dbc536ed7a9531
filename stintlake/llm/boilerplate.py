"""Removal of boilerplate lines shared by many sites, such as menus, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.llm.frames import (
    document_key,
    salted_join,
    materialize,
    temp_column_name,
    join_annotations,
)

# A HyperLogLog estimate is trusted only if it is this many standard errors away from the threshold.
HLL_MARGIN_STD_ERRORS = 6


def _lines() -> Column:
    return F.split("text", "\n")


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line, with columns ``document``, ``position``, ``line_hash`` and ``site``."""
    lines = docs.select(
        document_key().alias("document"), F.col(site_col).alias("site"), "text"
    )
    lines = lines.select(
        "document", "site", F.posexplode(_lines()).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(" \t\r"))
    return lines.filter(trimmed != "").select(
        "document", "position", F.unhex(F.md5(trimmed)).alias("line_hash"), "site"
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Find the lines from :func:`hash_lines` that occur on at least ``min_sites`` distinct sites.

    Returns ``line_hash``, ``count``, ``n_sites`` and ``is_exact``. Each task builds one HyperLogLog sketch of
    ``2 ** precision`` registers per hash and the aggregation merges them, so a line on millions of sites needs only
    a few kilobytes. An exact distinct count is computed only when the estimate is too close to the threshold.
    """
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(site_hash, precision))
    margin = 1 + min_sites * HLL_MARGIN_STD_ERRORS * 1.04 / 2 ** (precision / 2)
    approx_counts = lines.groupBy("line_hash").agg(
        F.count("*").alias("count"), estimate.alias("n_sites")
    )
    candidates = materialize(
        approx_counts.filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline = candidates.filter(~is_above_margin).select("line_hash", "count")
    borderline_lines = salted_join(
        lines, borderline, "line_hash", "document", counts=borderline
    )
    exact_counts = borderline_lines.groupBy("line_hash", "count").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(is_above_margin).withColumn("is_exact", F.lit(False))
    )


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 10, site_col: str = "source", precision: int = 12
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct sites.

    Adds ``n_lines`` and ``n_removed``. Lines are split on line feeds and trimmed before comparison. Blank lines are
    kept, as are lines repeated only within one site. Every row is returned, including duplicates and rows with no
    id. Null text stays null, and both null and empty text have zero lines. A null site does not count towards
    ``min_sites``, but its documents are still cleaned.
    """
    lines = materialize(hash_lines(docs, site_col))
    boilerplate = materialize(find_boilerplate_lines(lines, min_sites, precision))
    matched_lines = salted_join(
        lines,
        boilerplate.select("line_hash"),
        "line_hash",
        "document",
        counts=boilerplate,
    )
    key_col = temp_column_name()
    removed_col = temp_column_name()
    lines_col = temp_column_name()
    removals = matched_lines.groupBy(F.col("document").alias(key_col)).agg(
        F.collect_set("position").alias(removed_col)
    )
    annotated = join_annotations(
        docs.withColumn(key_col, document_key()), removals, key_col
    ).withColumn(lines_col, _lines())
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    cleaned_text = F.array_join(
        F.transform(remaining_positions, lambda position: F.col(lines_col)[position]),
        "\n",
    )
    output_columns = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.when(F.col("text") != "", F.size(lines_col))
        .otherwise(0)
        .cast("long"),
        "n_removed": F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
    }
    return annotated.withColumns(output_columns).drop(key_col, removed_col, lines_col)
