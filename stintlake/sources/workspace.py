"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintlake.sources import files

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stintlake-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path on shared storage for the tables, reports or models of a run with no output directory."""
    path = f"{get_shared_root(spark).rstrip('/')}/stintlake-{label}-{uuid.uuid4().hex}"
    log.info("Writing %s to %s", label, path)
    return path


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. The path must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` to a temporary Parquet table and return that table.

    This durably truncates the lineage, enables column pruning downstream, and gives the planner accurate
    size statistics. The table lasts for the lifetime of the application.
    """
    temp_dir = files.create_temp_folder(
        rows.sparkSession, get_shared_root(rows.sparkSession), "stintlake-stage"
    )
    return write_parquet(rows, f"{temp_dir}/rows", *partition_by)


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``rows`` to the driver, or return None if there are more than ``max_rows``."""
    collected_rows = rows.limit(max_rows + 1).collect()
    return collected_rows if len(collected_rows) <= max_rows else None


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
