"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintlake.llm.arrays import bounded_slices
from stintlake.operators.joins import join_salted
from stintlake.session import changed_settings
from stintlake.sources import files
from stintlake.sources.workspace import get_shared_root

Columns = Mapping[str, Sequence]

# Bytes of text passed to a Python function per call. Peak memory is a small multiple of this, or of the longest text.
SLICE_BYTES = 2 << 20
# Rows often contain full document texts, so the threshold for salting a skewed key is low.
ROWS_PER_SALT = 100
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all of them off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Writers and readers buffer a full row group and page. By default a page holds at least 100 rows, regardless of size.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a null-safe join key of id and text hash, which distinguishes different texts with the same id."""
    # Make the hash nullable to match its materialized schema. Otherwise a join would cast the key and shuffle again.
    return F.struct(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory using small buffers, clean up its shuffle files, and read it back."""
    with changed_settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary table on shared storage.

    The table survives executor loss and lasts for the lifetime of the application.
    """
    spark = df.sparkSession
    return write_table(
        df,
        f"{files.create_temp_folder(spark, get_shared_root(spark), 'stintlake-corpus')}/rows",
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join to a ``lookup`` with one row per ``key``, salting skewed keys by ``row_id`` to spread them across tasks."""
    return join_salted(df, lookup, [key], row_id, how, ROWS_PER_SALT, counts)


def join_annotations(docs: DataFrame, annotations_df: DataFrame, key: str) -> DataFrame:
    """Left join ``annotations_df`` to the documents on ``key``.

    Annotations grow with the corpus, and their array columns are far smaller on disk than in memory, so this forces
    a sort-merge join to prevent a broadcast.
    """
    return docs.join(materialize(annotations_df).hint("merge"), key, "left")


def _text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def add_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the ``inputs`` as Arrow arrays.

    The first input must be a non-null text column; ``func`` receives about :data:`SLICE_BYTES` of it per call.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in _text_slices(columns[0], SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic, or Spark inlines it into any filter on its result and evaluates it twice.
    batch_udf = F.arrow_udf(process_batch, struct_type).asNondeterministic()
    result_col = temp_column_name()
    fields = {name: F.col(result_col)[name] for name in struct_type.names}
    return (
        df.withColumn(result_col, batch_udf(*inputs))
        .withColumns(fields)
        .drop(result_col)
    )


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`add_arrow_columns` on all columns of ``df``, but ``func`` yields batches of any number of new rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _text_slices(batch.column(0), slice_bytes):
                for columns in func(*batch[chunk].columns):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)
