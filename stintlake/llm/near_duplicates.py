"""Near-duplicate clustering with MinHash LSH candidates, verified using odd sketches.

Texts with identical words are deduplicated first. The rest are assigned to one LSH *bucket* per band key, and a pair
in a bucket is linked if it passes the sketch filter and then the exact Jaccard check. To avoid enumerating all pairs
in a bucket:

1. Each member is compared with the bucket's *leader*, its smallest id. This is linear and connects most of any group.
2. Only buckets whose members still span multiple groups are processed further. They are split into blocks of
   bounded size, and each task takes a pair of blocks (a *tile*) and returns the few edges that merge groups.
   Members of the bucket's largest group are not compared with each other.

Bucket sizes are not capped, so the result is the same as comparing all pairs in every bucket.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from stintlake.llm.frames import (
    Columns,
    add_arrow_columns,
    document_key,
    salted_join,
    materialize,
    text_bytes,
    temp_column_name,
)
from stintlake.llm.odd_sketch import SKETCH_SCHEMA, Similarity, hamming_distances

BLOCK_BYTES = 1 << 20
# Fixed overhead added to each text's size, which also bounds the number of short texts per block.
MEMBER_BYTES = 4096

_TILE_KEY = ["bucket", "left", "right"]
_TILE_MEMBER_COLUMNS = [*_TILE_KEY, "block", "group", "doc_id"]


def _get_bucket_members(distinct_docs: DataFrame) -> DataFrame:
    """Return the members of each non-singleton bucket, with its smallest id (``leader``) and size (``count``)."""
    doc_buckets = distinct_docs.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("count")
    )
    shared_buckets = materialize(buckets.filter(F.col("count") > 1))
    return materialize(
        salted_join(
            doc_buckets, shared_buckets, "bucket", "doc_id", counts=shared_buckets
        )
    )


def _link_to_bucket_leaders(
    members: DataFrame, candidates: DataFrame, config: Similarity
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        leaders = candidates.select(
            F.col("doc_id").alias("leader"), F.col(column).alias("of_leader")
        )
        return salted_join(pairs, leaders, "leader", "doc_id").join(
            candidates.select("doc_id", column), "doc_id"
        )

    def verify_pairs(texts: pa.Array, leader_texts: pa.Array) -> Columns:
        get_shingles = cache(config.shingles)
        text_pairs = zip(texts.to_pylist(), leader_texts.to_pylist())
        return {
            "linked": [
                config.holds(get_shingles(text), get_shingles(leader))
                for text, leader in text_pairs
            ]
        }

    pairs = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .select("doc_id", "leader")
        .distinct()
    )
    xor_bit_counts = F.zip_with(
        "sketch", "of_leader", lambda left, right: F.bit_count(left.bitwiseXOR(right))
    )
    distance = F.aggregate(xor_bit_counts, F.lit(0), lambda acc, bits: acc + bits)
    close_pairs = materialize(
        join_pair_values(pairs, "sketch")
        .filter(distance <= config.max_distance)
        .select(*pairs.columns)
    )
    checked = add_arrow_columns(
        join_pair_values(close_pairs, "text"),
        verify_pairs,
        "linked boolean",
        "text",
        "of_leader",
    )
    return materialize(
        checked.filter("linked").select(
            F.col("doc_id").alias("node"), F.col("leader").alias("other")
        )
    )


def _assign_tiles(
    members: DataFrame, groups: DataFrame, candidates: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign members of unresolved buckets to tiles, so any two from different groups share exactly one tile."""
    group_lookup = groups.select(F.col("node").alias("doc_id"), "other")
    weight = (F.col("n_bytes") + MEMBER_BYTES).alias("weight")
    doc_groups = candidates.join(group_lookup, "doc_id", "left")
    doc_groups = doc_groups.select(
        "doc_id", F.coalesce("other", "doc_id").alias("group"), weight
    )
    pending = members.filter(
        (F.col("count") > 2) & (F.col("doc_id") != F.col("leader"))
    ).select("bucket", "doc_id")
    member_groups = materialize(pending.join(doc_groups, "doc_id"))

    weights = member_groups.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    layout = weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "group"))["group"].alias("main"),
        F.ceil(F.max("weight") / block_bytes).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("stray_blocks"),
        F.sum("count").alias("count"),
    )
    unresolved = materialize(layout.filter(F.col("stray_blocks") > 0))
    assigned = salted_join(
        member_groups, unresolved, "bucket", "doc_id", counts=unresolved
    )

    # Blocks of the smaller groups are numbered first and pair with every block. Main blocks pair only with those.
    doc_hash = F.xxhash64("doc_id")
    other_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    is_main = F.col("group") == F.col("main")
    block = F.when(is_main, other_blocks + F.pmod(doc_hash, main_blocks)).otherwise(
        F.pmod(doc_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    assigned = assigned.join(
        candidates.select("doc_id", "bands", "sketch"), "doc_id"
    ).withColumn("block", block)
    tiles = assigned.withColumn("partner", F.explode(paired_blocks))
    tiles = tiles.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
    return tiles.select(*_TILE_MEMBER_COLUMNS, "bands", "sketch")


def _find_candidate_pairs(
    tile: pa.Table, config: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of cross-group pairs that pass the sketch filter, most similar first.

    A pair that shares several buckets is returned only for the first of them.
    """
    bucket, left_block, right_block = (tile[name][0].as_py() for name in _TILE_KEY)
    block = tile["block"].to_numpy()
    group = tile["group"].to_numpy()
    bands, sketch = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        for name in ("bands", "sketch")
    )
    first, second = np.nonzero(
        (group[:, None] < group)
        & ((block[:, None] != block) | (left_block == right_block))
    )
    distance = hamming_distances(sketch[first], sketch[second])
    matches = np.flatnonzero(distance <= config.max_distance)
    earlier_bands = bands[:, : np.argmax(bands[0] == bucket)]
    matches = matches[
        ~(earlier_bands[first[matches]] == earlier_bands[second[matches]]).any(axis=1)
    ]
    matches = matches[np.argsort(-config.estimate(distance[matches]))]
    return first[matches], second[matches]


def _find_edges_in_tiles(
    tiles: DataFrame, candidates: DataFrame, config: Similarity
) -> DataFrame:
    """Prefilter each tile using sketches, then join in the text to verify only the members of candidate pairs."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        return tile.select(_TILE_MEMBER_COLUMNS).take(
            np.union1d(*_find_candidate_pairs(tile, config))
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        union_find = UnionFind()
        group = tile["group"].to_pylist()
        get_shingles = cache(lambda row: config.shingles(tile["text"][row].as_py()))
        for left, right in zip(
            *(rows.tolist() for rows in _find_candidate_pairs(tile, config))
        ):
            is_disjoint = union_find.root(group[left]) != union_find.root(group[right])
            if is_disjoint and config.holds(get_shingles(left), get_shingles(right)):
                union_find.join(group[left], group[right])
        return pa.table(union_find.links())

    filtered = materialize(
        tiles.groupBy(*_TILE_KEY).applyInArrow(
            prefilter_tile, tiles.select(*_TILE_MEMBER_COLUMNS).schema
        )
    )
    tile_members = filtered.withColumn("tile", F.xxhash64(*_TILE_KEY))
    return materialize(
        salted_join(tile_members, candidates, "doc_id", "tile")
        .groupBy(*_TILE_KEY)
        .applyInArrow(verify_tile, EDGE_SCHEMA)
    )


def _cluster_documents(
    docs: DataFrame, config: Similarity, block_bytes: int
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    sketches = add_arrow_columns(texts, config.sketch, SKETCH_SCHEMA, "text")
    sketches = sketches.withColumns(
        {"doc_id": F.col("key.doc_id").cast("long"), "n_bytes": F.octet_length("text")}
    )
    sketches = materialize(sketches.drop("text"))
    eligible_docs = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )

    canonical_doc = F.min(F.struct("doc_id", "key", "n_bytes", "bands", "sketch"))
    distinct_docs = eligible_docs.groupBy("digest").agg(
        canonical_doc.alias("first"), F.count("*").alias("count")
    )
    distinct_docs = materialize(distinct_docs.select("digest", "count", "first.*"))
    duplicate_digests = distinct_docs.filter(F.col("count") > 1).select(
        "digest", "count", F.col("doc_id").alias("other")
    )
    exact_edges = eligible_docs.select("digest", F.col("doc_id").alias("node"))
    exact_edges = materialize(
        salted_join(
            exact_edges, duplicate_digests, "digest", "node", counts=duplicate_digests
        ).select("node", "other")
    )

    members = _get_bucket_members(distinct_docs)
    candidate_sketches = distinct_docs.join(
        members.select("doc_id").distinct(), "doc_id"
    )
    candidates = texts.dropDuplicates(["key"]).join(candidate_sketches, "key")
    candidates = materialize(
        candidates.select("doc_id", "n_bytes", "bands", "sketch", "text")
    )
    groups = find_connected_components(
        _link_to_bucket_leaders(members, candidates, config)
    )
    tile_edges = _find_edges_in_tiles(
        _assign_tiles(members, groups, candidates, block_bytes), candidates, config
    )
    components = find_connected_components(
        groups.unionByName(tile_edges).unionByName(exact_edges)
    )

    clustered = sketches.join(components, F.col("doc_id") == F.col("node"), "left")
    component_id = F.coalesce("other", "doc_id").alias("component_id")
    return clustered.select(
        "key",
        "doc_id",
        "n_shingles",
        component_id,
        F.col("other").isNull().alias("kept"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: Similarity = Similarity(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's
    own id. Texts that are null or have no words never match. Neither do rows with a null id, which are kept with a
    null component. Rows that share an id are treated as one document, which can match on any of its texts.
    """
    return _cluster_documents(docs, config, block_bytes).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicate_groups`, deduplicated by id and text."""
    key_col = temp_column_name()
    duplicate_keys = (
        _cluster_documents(docs, config, BLOCK_BYTES)
        .filter(~F.col("kept"))
        .select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "anti")
        .drop(key_col)
    )
