"""Read tables by name from a data lake directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stintlake.functions.columns import column
from stintlake.functions.text import (
    SCIENTIFIC,
    read_flag,
    read_number,
    read_whole_number,
)
from stintlake.sources import files
from stintlake.sources.schemas import (
    COLUMN_ALIASES,
    COLUMN_DEFAULTS,
    KEY_COLUMNS,
    TABLE_ALIASES,
    TABLE_SCHEMAS,
)
from stintlake.sources.tables import Table
from stintlake.sources.workspace import create_small_dataframe

STREAM_BATCH_BYTES = 8 << 30


def _cast_to_declared_type(
    source_field: StructField, target_field: StructField
) -> Column:
    """Cast a stored column to its declared type. Values that are invalid for that type become null."""
    value = column(source_field.name)
    source_type = source_field.dataType.simpleString()
    target_type = target_field.dataType.simpleString()
    if source_type == target_type:
        return value
    if (source_type, target_type) == ("double", "bigint"):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    if target_type == "boolean":
        return read_flag(value.cast("string"))
    if source_type == "string" and target_type in ("bigint", "double"):
        return (
            read_whole_number(value)
            if target_type == "bigint"
            else read_number(value, SCIENTIFIC)
        )
    return value.try_cast(target_field.dataType)


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select a table's declared columns, cast to their declared types, followed by any extra columns in ``df``.

    Columns are matched by exact name, by alias, or ignoring case and underscores (``driverId`` for ``driver_id``).
    A missing column is filled with its default or null; a missing key column raises ``ValueError``.
    """
    unmatched_fields = {field.name: field for field in df.schema}
    conformed_columns = []
    for target_field in StructType.fromDDL(TABLE_SCHEMAS[table_name]):
        name_variants = (
            name
            for name in unmatched_fields
            if name.replace("_", "").lower() == target_field.name.replace("_", "")
        )
        candidate_names = (
            target_field.name,
            *COLUMN_ALIASES.get((table_name, target_field.name), ()),
            *name_variants,
        )
        source_field = next(
            (
                unmatched_fields.pop(name)
                for name in candidate_names
                if name in unmatched_fields
            ),
            None,
        )
        if source_field is None and target_field.name in KEY_COLUMNS.get(
            table_name, ()
        ):
            raise ValueError(
                f"Table {table_name} has no column for {target_field.name}, only {df.columns}"
            )
        value = (
            _cast_to_declared_type(source_field, target_field)
            if source_field
            else F.lit(None).cast(target_field.dataType)
        )
        if default := COLUMN_DEFAULTS.get((table_name, target_field.name)):
            value = F.coalesce(value, F.lit(default))
        conformed_columns.append(value.alias(target_field.name))
    return df.select(*conformed_columns, *map(column, unmatched_fields))


@dataclass(frozen=True)
class Lake:
    """A directory of tables.

    A table name resolves to the table that one of this library's jobs wrote to ``<table_name>``, falling back
    to a plain Parquet file or directory at ``<table_name>.parquet``. The output of ingestion or export
    conversion can therefore be read as a lake.
    """

    spark: SparkSession
    folder: str

    def has(self, table_name: str) -> bool:
        """Return whether the table exists."""
        return (
            files.exists(self.spark, self._parquet(table_name))
            or self._written(table_name) is not None
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared column names and types; see :func:`conform_to_schema`."""
        return conform_to_schema(self.read_as_stored(table_name), table_name)

    def read_or_empty(self, table_name: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return (
            self.read(table_name)
            if self.has(table_name)
            else create_small_dataframe(self.spark, [], TABLE_SCHEMAS[table_name])
        )

    def read_as_stored(self, table_name: str) -> DataFrame:
        """Read a table with its stored schema, for schema validation."""
        if table := self._written(table_name):
            return table.read()
        path = self._parquet(table_name)
        if files.is_directory(self.spark, path) and not files.has_entries(
            self.spark, path
        ):
            return create_small_dataframe(self.spark, [], TABLE_SCHEMAS[table_name])
        return self.spark.read.parquet(path)

    def read_stream(
        self, table_name: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream, in micro-batches of bounded size.

        When a job overwrites some rows of a table, the entire partition that contains them is redelivered.
        """
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        if table := self._written(table_name):
            schema = table.read().schema
            stream_df = (
                reader.schema(schema)
                .option("ignoreMissingFiles", True)
                .parquet(table.path)
            )
            return conform_to_schema(
                stream_df.select(*map(column, schema.names)), table_name
            )
        path = self._parquet(table_name)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"There is no feed at {path}")
        # The streaming file source requires a directory or a glob, so match a single file with a glob.
        source_path = (
            path
            if files.is_directory(self.spark, path)
            else f"{self.folder}/{{{table_name}}}.parquet"
        )
        return reader.schema(TABLE_SCHEMAS[table_name]).parquet(source_path)

    def _parquet(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _written(self, table_name: str) -> Table | None:
        candidates = (
            Table(self.spark, f"{self.folder}/{name}")
            for name in (*TABLE_ALIASES.get(table_name, ()), table_name)
        )
        return next(filter(Table.exists, candidates), None)
