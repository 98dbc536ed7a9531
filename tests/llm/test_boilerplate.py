"""Tests for removing boilerplate lines that appear on many sites."""

from pyspark.sql import functions as F

from stintlake.llm.boilerplate import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    collect_sorted_rows,
)


def test_removes_only_lines_on_at_least_min_distinct_sites():
    rows = [
        (1, "menu\nfirst\n\nfooter\nmenu", None, "a"),
        (2, " menu\r\nsecond\n\nfooter", None, "b"),
        (3, "menu\n\n", None, ""),
        (4, "footer\nmenu", None, None),
        (4, "footer\nmenu", None, None),
        (4, "menu\nsame id", None, None),
        (None, "menu", None, "a"),
        *((5, "local\nlocal", None, "a") for _ in range(3)),
    ]
    cleaned_df = remove_boilerplate(documents(rows), min_sites=3)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed"
    ) == [
        (None, "", 1, 1),
        (1, "first\n\nfooter", 5, 2),
        (2, "second\n\nfooter", 4, 1),
        (3, "\n", 3, 1),
        (4, "footer", 2, 1),
        (4, "footer", 2, 1),
        (4, "same id", 2, 1),
        *[(5, "local\nlocal", 2, 0)] * 3,
    ]


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    site_counts = [1, 20, *range(190, 211), 3000]
    site_lines = F.filter(
        F.lit(site_counts), lambda site_count: site_count > F.col("id") % 3000
    )
    docs_df = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.array_join(site_lines, "\n").alias("text"),
        (F.col("id") % 3000).alias("source"),
    )
    actual = collect_sorted_rows(
        find_boilerplate_lines(hash_lines(docs_df), 200, precision=7),
        "count",
        "is_exact",
    )
    assert actual == [
        *((2 * site_count, True) for site_count in range(200, 211)),
        (6000, False),
    ]


def test_preserves_edge_case_texts_and_handles_empty_input():
    assert collect_sorted_rows(
        remove_boilerplate(documents(make_edge_case_rows()), 2), "doc_id", "text"
    ) == in_order(make_edge_case_rows())
    assert remove_boilerplate(documents()).isEmpty()
