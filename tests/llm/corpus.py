"""Small corpora for tests. All words are made up."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "vé", "sha", "po", "ni", "dor", "ül", "be")
# Names that the operators use for their results or along the way.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "count",
        "row",
        "document",
        "digest",
        "variant",
        "start",
        "origin",
        "block",
        "weight",
        "node",
        "other",
    ),
    *(
        "_salt",
        "_key",
        "_metadata",
        "site",
        "line",
        "score",
        "kept",
        "held_out",
        "n_tokens",
        "n_removed",
        "n_hit",
    ),
    *(
        "N_BYTES",
        "lang_pred",
        "secrets",
        "contaminated",
        "item_ids",
        "term",
        "part",
        "ids",
        "odd.name",
    ),
)

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def words(
    random: Random, count: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def generate_text(
    random: Random, count: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    return " ".join(words(random, count, syllables))


def make_edge_case_rows() -> list[tuple]:
    """Null, empty, blank, tiny, periodic and very long texts, under ids from 9000."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "\x00",
        "😀 İK é",
        "ha" * 9000,
        generate_text(Random(0), 60_000),
    ]
    return list(enumerate(texts, start=9000))


def _table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )


def documents(rows: Iterable[tuple] = (), partitions: int = 3) -> DataFrame:
    """Documents from tuples of id, text, language and source, the last of which may be left out.

    They always have extra columns with clashing names.
    """
    docs = SparkSession.active().createDataFrame(_table(rows)).repartition(partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def write_documents(path: Path, rows: Iterable[tuple]) -> str:
    """Write the same as one Parquet file."""
    table = _table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def collect_sorted_rows(result: DataFrame, *names: str) -> list[tuple]:
    """Some columns as tuples, in the order of :func:`in_order`."""
    return in_order(tuple(row) for row in result.select(*names).collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """By the first value, with nulls first, and then by all."""
    return sorted(rows, key=lambda row: (row[0] is not None, row[0], repr(row)))
