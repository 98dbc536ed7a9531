"""Count the terms of a corpus and select the most frequent ones to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.llm.frames import Columns, flat_map, text_bytes

# Splits texts into a flat array of terms and each text's offsets into it.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Longer words are never broadcast, so limiting the word count also bounds the broadcast size.
MAX_BROADCAST_WORD_BYTES = 48
# Larger slices contain more repeated terms, so they emit fewer partial counts.
TERM_SLICE_BYTES = 4 << 20


def count_terms_per_slice(
    docs: DataFrame, split: Splitter, term_type: str
) -> DataFrame:
    """Return partial counts (``term``, ``count``) for each slice of ``docs``. The caller must sum them by term."""

    def count_terms(texts: pa.Array) -> Iterator[Columns]:
        terms, counts = split(texts)[0].value_counts().flatten()
        yield {"term": terms, "count": counts}

    return flat_map(
        docs.select(text_bytes()),
        count_terms,
        f"term {term_type}, count bigint",
        TERM_SLICE_BYTES,
    )


def get_most_frequent_terms(terms: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count`` from a materialized table.

    The threshold comes from a histogram of at most a thousand bins, which avoids sorting the terms.
    """
    bucket = F.floor(16 * F.log2("count"))
    running_total = 0
    for threshold, bucket_size in sorted(
        terms.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        running_total += bucket_size
        if running_total > limit:
            return terms.filter(bucket > threshold)
    return terms
