"""Schema drift detection between consecutive landed files of each CSV feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.columns import record
from stintlake.operators.ordering import with_row_numbers
from stintlake.sources import exports, sessions
from stintlake.sources.landing import LANDING_COLUMNS, Landing


def get_feed_headers(landing: Landing) -> DataFrame:
    """Return the ``feed`` and ``header`` of every landed session or export file, including superseded versions."""
    session_feed = F.concat_ws("/", F.lit("sessions"), "session_type", "dataset")
    session_headers = sessions.with_session_columns(
        landing.csv_headers(sessions.SESSION_FILE_PATTERN)
    ).withColumn("feed", session_feed)
    export_headers = exports.with_table_name(
        landing.csv_headers(exports.file_pattern_for_tables())
    )
    export_headers = export_headers.withColumn(
        "feed", F.concat(F.lit("export/"), "table_name")
    )
    columns = ["feed", *LANDING_COLUMNS, "header"]
    return session_headers.select(*columns).union(export_headers.select(*columns))


def column_changes(headers: DataFrame) -> DataFrame:
    """Return one row per landed file and column that was ``added`` or ``removed`` since the feed's previous file.

    Files with empty headers are skipped. Row numbering is distributed across tasks, so a feed can be of any size.
    """
    non_empty_headers = headers.withColumn(
        "header", F.array_remove("header", "")
    ).filter(F.size("header") > 0)
    numbered = with_row_numbers(
        non_empty_headers, "place", ["landed_at", "file_id"], ["feed"]
    )
    previous = numbered.select(
        "feed",
        (F.col("place") + 1).alias("place"),
        F.col("file_id").alias("previous_file_id"),
        F.col("header").alias("before"),
    )

    def diff_headers(left: str, right: str, change_type: str) -> Column:
        return F.transform(
            F.array_except(left, right),
            lambda name: record(column_name=name, change=change_type),
        )

    changes = F.concat(
        diff_headers("header", "before", "added"),
        diff_headers("before", "header", "removed"),
    )
    return numbered.join(previous, ["feed", "place"]).select(
        "feed", *LANDING_COLUMNS, "previous_file_id", F.inline(changes)
    )
