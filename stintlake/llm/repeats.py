"""Exact substring deduplication: remove text that occurs earlier in the corpus, using bounded-size suffix arrays.

A *window* is a substring of the minimum repeat length. A single suffix array would be many times the size of the
corpus, so windows are first sharded such that identical windows are always compared:

1. A window's *minimizer* (the ``anchor`` column) is the smallest hash among its substrings of a third of its length.
   Identical windows share a minimizer, and so do most adjacent windows, so a text reduces to a few *runs* of windows.
2. Windows whose minimizer is unique in the corpus cannot repeat and are filtered out. Every other minimizer gets one
   partition key (the ``route`` column). Most minimizers of a passage get the same key, so the passage is shuffled as
   one *segment*, together with all its copies.
3. Identical segments are deduplicated to the earliest, so even a passage in a third of all documents is indexed once.
4. Each shard of routes is indexed by :mod:`stintlake.llm.burrows_wheeler`, which finds the repeats.
5. A phrase that appears in many different contexts makes its route too large for one shard. Such a skewed route is
   salted across shards, and only the first occurrence of each window per shard is then compared across them.

Hashes are only used for partitioning. Repeats are detected by comparing bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_8byte_windows,
    get_bytes_and_offsets,
    concat_ranges,
    merge_spans,
    mix_hash64,
    run_start_mask,
)
from stintlake.llm.burrows_wheeler import find_repeat_positions
from stintlake.llm.frames import (
    SPANS_TYPE,
    Columns,
    add_arrow_columns,
    flat_map,
    salted_join,
    materialize,
    text_bytes,
    temp_column_name,
    join_annotations,
)

SHARD_BYTES = 1 << 18
MAX_ROUTE_BYTES = 3 << 19
# Maximum number of windows per segment, and the size of the text ranges that route keys are derived from.
SEGMENT_BYTES = 1 << 13
# A minimizer that occurs more often gets its own route, which spreads a heavily duplicated passage over many shards.
MAX_FOLLOWERS = 32
# Number of windows hashed per chunk. A position within a chunk fits in the low bits of a hash.
CHUNK_WINDOWS = 1 << 15
POSITION_MASK = np.uint64((1 << 20) - 1)

_DOCUMENT_KEY = ["doc_id", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
# A run or segment covers the windows that begin in the half-open range ``[start, stop)``.
_RUN_KEY = [*_POSITION_KEY, "stop"]
_RUN_SCHEMA = "doc_id bigint, variant int, start int, stop int"


def _text_variant() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return F.hash("text")


def _compute_minimizers(
    chunk: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position, and the position of each window's leftmost minimum hash."""
    seed_bytes = 8 * max(window_bytes // 24, 1)
    block_hashes = mix_hash64(sliding_8byte_windows(chunk))
    hashes = np.zeros(len(chunk) - seed_bytes + 1, np.uint64)
    for offset in range(0, seed_bytes, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += block_hashes[offset : offset + len(hashes)]
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    target_width = window_bytes - seed_bytes + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return hashes.view(np.int64), (minima & POSITION_MASK).view(np.int64)


def _find_minimizer_runs(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return each run of windows with its minimizer (``anchor``) and its occurrence count in the run (``places``)."""

    def find_runs(
        batch: pa.Array, doc_ids: pa.Array, variants: pa.Array
    ) -> Iterator[Columns]:
        data, offsets = get_bytes_and_offsets(batch)
        stops = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
        boundaries = np.union1d(offsets, stops)
        chunk_runs = []
        for base in range(0, len(data) - window_bytes + 1, CHUNK_WINDOWS):
            hashes, argmins = _compute_minimizers(
                data[base : base + CHUNK_WINDOWS + window_bytes - 1], window_bytes
            )
            is_split = run_start_mask(argmins)
            is_split[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(argmins)]))
                ]
                - base
            ] = True
            splits = np.flatnonzero(is_split)
            chunk_runs.append(
                (
                    base + splits,
                    base + np.append(splits[1:], len(argmins)),
                    hashes[argmins[splits]],
                )
            )
        if not chunk_runs:
            return
        starts, ends, minimizers = map(np.concatenate, zip(*chunk_runs))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts < stops[rows]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        minimizers = minimizers[in_bounds]
        rows = rows[in_bounds]
        run_indices = np.flatnonzero(run_start_mask(rows, minimizers))
        counts = np.diff(run_indices, append=len(rows))
        doc_indices = rows[run_indices]
        yield {
            "doc_id": doc_ids.take(doc_indices),
            "variant": variants.take(doc_indices),
            "start": starts[run_indices] - offsets[doc_indices],
            "stop": ends[run_indices + counts - 1] - offsets[doc_indices],
            "anchor": minimizers[run_indices],
            "places": counts,
        }

    return flat_map(texts, find_runs, f"{_RUN_SCHEMA}, anchor bigint, places int")


def _route_candidate_runs(runs: DataFrame) -> DataFrame:
    """Assign a route to each run whose minimizer occurs more than once, and collect these ``runs`` per document."""
    range_key = F.xxhash64(*_DOCUMENT_KEY, F.floor(F.col("start") / SEGMENT_BYTES))
    minimizers = runs.groupBy("anchor").agg(
        F.sum("places").alias("count"), F.min(range_key).alias("stretch")
    )
    route = F.when(F.col("count") > MAX_FOLLOWERS, F.col("anchor")).otherwise(
        F.col("stretch")
    )
    routes = materialize(
        minimizers.filter(F.col("count") > 1).select(
            "anchor", "count", route.alias("route")
        )
    )
    routed = salted_join(
        runs.drop("places"), routes.drop("count"), "anchor", "doc_id", counts=routes
    )
    return routed.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "stop", "route"))).alias("runs")
    )


def _extract_segments(
    texts: DataFrame, routed_runs: DataFrame, window_bytes: int
) -> DataFrame:
    """Merge adjacent runs with the same route into segments, and extract the ``content`` their windows cover."""

    def extract(
        batch: pa.Array, doc_ids: pa.Array, variants: pa.Array, runs: pa.Array
    ) -> Iterator[Columns]:
        rows = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        starts, stops, routes = (field.to_numpy() for field in runs.flatten().flatten())
        data, offsets = get_bytes_and_offsets(batch)
        max_stops = np.maximum.accumulate(offsets[rows] + stops)
        is_group_start = run_start_mask(rows, routes)
        is_group_start[1:] |= (offsets[rows] + starts)[1:] > max_stops[:-1]
        group_starts = np.flatnonzero(is_group_start)
        ends = np.maximum.reduceat(stops, group_starts)
        segment_counts = -((starts[group_starts] - ends) // SEGMENT_BYTES)
        run_indices = np.repeat(group_starts, segment_counts)
        start = starts[run_indices] + SEGMENT_BYTES * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        stop = np.minimum(start + SEGMENT_BYTES, np.repeat(ends, segment_counts))
        doc_indices = rows[run_indices]
        bounds = zip(
            (offsets[doc_indices] + start).tolist(),
            (offsets[doc_indices] + stop + window_bytes - 1).tolist(),
        )
        yield {
            "doc_id": doc_ids.take(doc_indices),
            "variant": variants.take(doc_indices),
            "start": start,
            "stop": stop,
            "route": routes[run_indices],
            "content": [data[low:high].tobytes() for low, high in bounds],
        }

    candidates = texts.join(routed_runs, _DOCUMENT_KEY).select(
        "text", *_DOCUMENT_KEY, "runs"
    )
    return flat_map(candidates, extract, f"{_RUN_SCHEMA}, route bigint, content binary")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest of each set of identical segments. Map-side aggregation reduces them before the shuffle."""
    first = F.min(F.struct(*_RUN_KEY)).alias("first")
    return (
        segments.groupBy("route", "content")
        .agg(first)
        .select("first.*", "route", "content")
    )


def _get_duplicate_segments(
    segments: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    return segments.select(*_RUN_KEY).join(
        distinct_segments.select(*_POSITION_KEY), _POSITION_KEY, "anti"
    )


def _find_repeats_within_shards(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Return runs that repeat within their ``shard``, plus the other runs of ``is_split`` routes with ``content``."""

    def search_shard(shard: pa.Table) -> pa.Table:
        # Sort into corpus order, so that an earlier position in the shard is an earlier occurrence.
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_KEY])
        data, offsets = get_bytes_and_offsets(shard["content"].combine_chunks())
        eligible = np.zeros(len(data), bool)
        eligible[concat_ranges(offsets[:-1], np.diff(offsets) - window_bytes + 1)] = (
            True
        )
        repeats = find_repeat_positions(data, eligible, window_bytes)
        unresolved = eligible & np.repeat(
            shard["is_split"].to_numpy(), np.diff(offsets)
        )
        unresolved[repeats] = False

        def to_runs(positions: np.ndarray, with_content: bool) -> pa.Table:
            run_indices = np.flatnonzero(
                run_start_mask(positions - np.arange(len(positions)))
            )
            lows = positions[run_indices]
            counts = np.diff(run_indices, append=len(positions))
            rows = np.searchsorted(offsets, lows, side="right") - 1
            start = (shard["start"].to_numpy()[rows] + lows - offsets[rows]).astype(
                np.int32
            )
            contents = (
                data[low:high].tobytes()
                for low, high in zip(lows, lows + counts + window_bytes - 1)
            )
            content = (
                pa.array(contents, pa.binary())
                if with_content
                else pa.nulls(len(lows), pa.binary())
            )
            doc_keys = {name: shard[name].take(rows) for name in _DOCUMENT_KEY}
            return pa.table(
                {
                    **doc_keys,
                    "start": start,
                    "stop": start + counts.astype(np.int32),
                    "content": content,
                }
            )

        return pa.concat_tables(
            [to_runs(repeats, False), to_runs(np.flatnonzero(unresolved), True)]
        )

    shards = segments.select("shard", *_POSITION_KEY, "is_split", "content").groupBy(
        "shard"
    )
    return shards.applyInArrow(search_shard, f"{_RUN_SCHEMA}, content binary")


def _find_repeats_across_shards(runs: DataFrame, window_bytes: int) -> DataFrame:
    """Return the windows of split routes that are the first occurrence in their shard but not globally.

    Individual windows partition evenly and can only repeat as exact duplicates.
    """
    windows = runs.withColumn("at", F.explode(F.sequence("start", F.col("stop") - 1)))
    content = F.substring("content", F.col("at") - F.col("start") + 1, window_bytes)
    windows = windows.withColumns(
        {"content": content, "start": F.col("at"), "stop": F.col("at") + 1}
    )
    windows = windows.withColumn("route", F.xxhash64("content"))
    return _get_duplicate_segments(windows, _deduplicate_segments(windows))


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, max_route_bytes: int = MAX_ROUTE_BYTES
) -> DataFrame:
    """Return possibly overlapping byte spans of repeated windows: ``doc_id``, ``variant``, ``start`` and ``end``."""
    if not 8 <= min_bytes <= CHUNK_WINDOWS:
        raise ValueError(f"A repeat must be from 8 to {CHUNK_WINDOWS} bytes long")
    texts = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    )
    texts = texts.select(
        text_bytes().alias("text"),
        F.col("doc_id").cast("long"),
        _text_variant().alias("variant"),
    )
    routed_runs = materialize(
        _route_candidate_runs(materialize(_find_minimizer_runs(texts, min_bytes)))
    )
    segments = materialize(_extract_segments(texts, routed_runs, min_bytes))
    distinct_segments = materialize(_deduplicate_segments(segments))

    route_sizes = distinct_segments.groupBy("route").agg(
        F.sum(F.octet_length("content")).alias("bytes"), F.count("*").alias("count")
    )
    route_sizes = materialize(route_sizes)
    num_shards = (route_sizes.agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES + 1
    skewed_routes = route_sizes.filter(F.col("bytes") > max_route_bytes)
    flagged = salted_join(
        distinct_segments,
        skewed_routes,
        "route",
        "doc_id",
        "left",
        counts=skewed_routes,
    )
    salt = F.pmod(F.xxhash64(*_POSITION_KEY), F.ceil(F.col("bytes") / SHARD_BYTES))
    shard = F.pmod(F.xxhash64("route", salt), F.lit(num_shards))
    shard_runs = materialize(
        _find_repeats_within_shards(
            flagged.withColumns({"shard": shard, "is_split": salt.isNotNull()}),
            min_bytes,
        )
    )
    within_shards = shard_runs.filter(F.col("content").isNull()).select(*_RUN_KEY)
    across_shards = _find_repeats_across_shards(
        shard_runs.filter(F.col("content").isNotNull()), min_bytes
    )
    repeats = (
        _get_duplicate_segments(segments, distinct_segments)
        .unionByName(within_shards)
        .unionByName(across_shards)
    )
    return repeats.select(*_POSITION_KEY, (F.col("stop") + min_bytes - 1).alias("end"))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_route_bytes: int = MAX_ROUTE_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the input.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document. Substrings never cross
    document boundaries. Adds ``n_bytes``, ``removed_spans`` (merged, in byte offsets) and ``kept_bytes``. ``text`` is
    replaced by the kept bytes, with U+FFFD substituted for any partially removed character.

    Every row is returned. A null text stays null and has zero bytes. Rows with a null id cannot be ordered, so they
    are left unchanged and excluded from matching. Rows with the same id and text are treated as one document and get
    the same result; different texts with the same id are ordered by hash.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        removed_spans = [
            merge_spans((span["start"], span["end"]) for span in row or ())
            for row in spans.to_pylist()
        ]
        kept_bytes = []
        for text, doc_spans in zip(texts.to_pylist(), removed_spans):
            bounds = [0, *(bound for span in doc_spans for bound in span), len(text)]
            kept_bytes.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        return {"removed_spans": removed_spans, "kept_bytes": kept_bytes}

    key_col = temp_column_name()
    spans_col = temp_column_name()
    spans = find_repeated_spans(docs, min_bytes, max_route_bytes).groupBy(
        F.struct(*_DOCUMENT_KEY).alias(key_col)
    )
    spans = spans.agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_variant().alias("variant")
    )
    annotated = join_annotations(
        docs.withColumn(key_col, join_key), spans, key_col
    ).withColumn("n_bytes", F.length(text_bytes()))
    cleaned = add_arrow_columns(
        annotated,
        remove_spans,
        f"removed_spans {SPANS_TYPE}, kept_bytes binary",
        text_bytes(),
        spans_col,
    )
    text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return cleaned.withColumns(
        {"text": text, "n_bytes": F.col("n_bytes").cast("long")}
    ).drop(key_col, spans_col)
