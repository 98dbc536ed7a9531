"""Write and read compressed files of token ids for training.

A folder in this format contains:

- ``blocks``: Parquet files with one row per block of whole documents. Each block has a Huffman-coded ``payload``,
  ``checkpoints`` into it, a ``crc32`` of the payload, and its documents' ``doc_ids`` and ``lengths``. Blocks are
  ordered by ``part`` and then ``first_id``, the block's token offset within that partition.
- ``codebook.json``, written last: the code length of each token id, the checkpoint stride and the partition sizes.

Given the codebook, each block can be decoded independently, as can each document within a block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.llm.arrays import bounded_slices, lengths_to_offsets
from stintlake.llm.frames import (
    Columns,
    add_arrow_columns,
    flat_map,
    materialize,
    text_bytes,
    write_table,
)
from stintlake.llm.huffman import Codebook, code_lengths
from stintlake.llm.tokenizing import Encoder
from stintlake.sources import files

# Target bytes of text per partition. Each partition is tokenized by one task.
PART_BYTES = 64 << 20
BLOCK_IDS = 1 << 18
CHECKPOINT_STRIDE = 256
# Each slice costs one pass over the encoder's word cache.
TOKENIZED_SLICE_BYTES = 4 << 20

_UNCOMPRESSED_BLOCK_SCHEMA = "first_id bigint, doc_ids array<bigint>, lengths array<bigint>, id_type string, ids binary"


def _build_uncompressed_blocks(
    docs: DataFrame, encoder: Encoder, end_id: int, block_ids: int, part_bytes: int
) -> DataFrame:
    """Sort and tokenize the documents into uncompressed blocks."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for rows in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), TOKENIZED_SLICE_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], end_id)
                ids = ids.astype(np.min_scalar_type(ids.max()))
                lengths = np.diff(offsets).astype(np.int64) + 1
                offsets = lengths_to_offsets(lengths)
                for block in bounded_slices(lengths, block_ids):
                    columns = {
                        "first_id": [tokens_written + offsets[block.start]],
                        "doc_ids": pa.array(
                            [batch["doc_id"][rows][block].to_pylist()],
                            pa.list_(pa.int64()),
                        ),
                        "lengths": [lengths[block]],
                        "id_type": [ids.dtype.str],
                        "ids": [
                            ids[offsets[block.start] : offsets[block.stop]].tobytes()
                        ],
                    }
                    yield pa.record_batch(columns)
                tokens_written += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sort_keys = "doc_id", F.xxhash64("text")
    num_partitions = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // part_bytes + 1
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_texts.mapInArrow(tokenize, _UNCOMPRESSED_BLOCK_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )


def _unpack_ids(ids: pa.Array, id_types: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(block, id_type)
        for block, id_type in zip(ids.to_pylist(), id_types.to_pylist())
    ]


def _count_token_ids(blocks: DataFrame) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. The result is bounded by the vocabulary size."""

    def count_ids(ids: pa.Array, id_types: pa.Array) -> Iterator[Columns]:
        counts = np.bincount(np.concatenate(_unpack_ids(ids, id_types)))
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = flat_map(
        blocks.select("ids", "id_type"),
        count_ids,
        "id int, count bigint",
        TOKENIZED_SLICE_BYTES,
    )
    ids, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("count").toArrow().columns
    )
    return np.bincount(ids, counts).astype(np.int64)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = BLOCK_IDS,
    part_bytes: int = PART_BYTES,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new ``folder`` in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Every row is written, including duplicates. Rows with a null
    ``doc_id`` sort first, and ties are broken by a hash of the text. A document with more than ``block_ids`` tokens
    produces an oversized block.
    """
    spark = docs.sparkSession
    uncompressed = materialize(
        _build_uncompressed_blocks(docs, encoder, end_id, block_ids, part_bytes)
    )
    codebook = Codebook(
        code_lengths(_count_token_ids(uncompressed), max_code_bits), CHECKPOINT_STRIDE
    )

    def compress(ids: pa.Array, id_types: pa.Array) -> Columns:
        payloads, checkpoints = zip(*map(codebook.encode, _unpack_ids(ids, id_types)))
        return {
            "payload": payloads,
            "checkpoints": checkpoints,
            "crc32": [zlib.crc32(payload) for payload in payloads],
        }

    blocks = add_arrow_columns(
        uncompressed,
        compress,
        "payload binary, checkpoints array<bigint>, crc32 bigint",
        "ids",
        "id_type",
    )
    blocks = write_table(blocks.drop("ids", "id_type"), f"{folder}/blocks")
    part_sizes = dict(
        blocks.select("part", F.explode("lengths").alias("length"))
        .groupBy("part")
        .sum("length")
        .collect()
    )
    metadata = {
        "code_lengths": codebook.lengths.tobytes().hex(),
        "checkpoint_stride": codebook.stride,
        "part_sizes": [
            part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)
        ],
    }
    files.publish_json(spark, f"{folder}/codebook.json", metadata)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``. A corrupt
    block raises an error. No shuffle is needed.
    """
    metadata = files.read_json(spark, f"{folder}/codebook.json")
    lengths = np.frombuffer(bytes.fromhex(metadata["code_lengths"]), np.uint8)
    codebook = Codebook(lengths, metadata["checkpoint_stride"])
    part_offsets = lengths_to_offsets(metadata["part_sizes"])

    def decompress(*columns: pa.Array) -> Iterator[Columns]:
        for payload, crc32, checkpoints, part, first_id, doc_ids, doc_lengths in zip(
            *columns
        ):
            if zlib.crc32(payload.as_py()) != crc32.as_py():
                raise ValueError(
                    f"The block at id {first_id} of part {part} in {folder} is damaged"
                )
            offsets = lengths_to_offsets(doc_lengths.values.to_numpy())
            ids = codebook.decode(
                payload.as_py(), checkpoints.values.to_numpy(), 0, int(offsets[-1])
            ).astype("<u4")
            yield {
                "doc_id": doc_ids.values,
                "start": part_offsets[part.as_py()] + first_id.as_py() + offsets[:-1],
                "n_tokens": doc_lengths.values,
                "ids": [
                    doc_tokens.tobytes() for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }

    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks = blocks.select(
        "payload", "crc32", "checkpoints", "part", "first_id", "doc_ids", "lengths"
    )
    return flat_map(
        blocks, decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
