"""Small hand-made tables for tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintlake.sources.schemas import TABLE_SCHEMAS
from stintlake.sources.workspace import create_small_dataframe

NOON = datetime(2024, 3, 10, 12)
DEFAULT_RACE = {"season": 2024, "round": 1, "session_type": "R"}


def records(columns: str, rows: Iterable[tuple], **constants: object) -> list[dict]:
    """Dicts from tuples of the space-separated ``columns``, all in one race unless they say otherwise."""
    return [
        {**DEFAULT_RACE, **constants, **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]


def table(
    name: str, columns: str = "", rows: Iterable[tuple] = (), **constants: object
) -> DataFrame:
    """An input table with its declared schema, in which the columns not given are null."""
    return create_small_dataframe(
        SparkSession.active(), records(columns, rows, **constants), TABLE_SCHEMAS[name]
    )


def make_dataframe(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """A DataFrame of tuples."""
    names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        SparkSession.active(),
        (dict(zip(names, row, strict=True)) for row in rows),
        schema,
    )


def write_table(
    folder: Path, name: str, rows: Iterable[Mapping], part: int | None = None
) -> str:
    """Write an input table as one file, or as one numbered ``part`` of a folder. Returns the lake's path."""
    path = (
        folder / f"{name}.parquet"
        if part is None
        else folder / f"{name}.parquet" / f"{part}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        ),
        path,
    )
    return str(folder)


def landings(files: Iterable[tuple[str, str | None]]) -> list[dict]:
    """Rows of the landing log for paths and contents that land one minute apart."""
    return [
        {
            "file_id": number,
            "file_path": path,
            "landed_at": NOON + timedelta(minutes=number),
            "content": content,
        }
        for number, (path, content) in enumerate(files)
    ]


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write a landing folder tree and return its path."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())
    return str(folder)


def values(rows: DataFrame, *columns: str, by: str = "") -> list:
    """Some columns in the order of ``by``, or their own: tuples, or plain values for a single column."""
    found = rows.orderBy(*(by.split() or columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in found]
