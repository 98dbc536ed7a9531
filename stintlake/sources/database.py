"""JDBC reader for training store tables kept in a SQL database instead of the lake."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintlake.sources.schemas import TABLE_SCHEMAS


def read_store_table(
    spark: SparkSession,
    url: str,
    table_name: str,
    connections: int = 32,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``races``, ``lap_features`` or ``prediction_log`` over JDBC in parallel, partitioned by ``race_id`` range.

    ``options`` are passed to Spark's JDBC source unchanged. The result is cast to the table's declared schema.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    properties = {"fetchsize": "10000", "preferTimestampNTZ": "true", **(options or {})}
    bounds_query = f"(SELECT MIN(race_id) AS lowest, MAX(race_id) AS highest FROM {table_name}) extent"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    df = spark.read.jdbc(
        url,
        table_name,
        "race_id",
        min_id or 0,
        (max_id or 0) + 1,
        connections,
        properties=properties,
    )
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
