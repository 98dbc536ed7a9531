"""Tests for the exact duplicate index: incremental batches, crash recovery and hash collisions."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stintlake.llm.exact_duplicates import DuplicateRegister, sha256
from tests.llm.corpus import (
    in_order,
    make_edge_case_rows,
    collect_sorted_rows,
    write_documents,
)


def compute_expected_dedup_decisions(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    sorted_groups = (
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        for ids in ids_by_text.values()
    )
    return in_order(
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids, start=1)
    )


def length_only(content):
    return F.length(content).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, length_only])
def test_deduplicates_across_batches_despite_crash_and_hash_collisions(
    spark, tmp_path, monkeypatch, digest
):
    rng = Random(1)
    texts = ["Same", "same", "SAME", "same ", "sane", "É", "é", "", None]
    rows = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(400), 400)]
    rows += [
        *make_edge_case_rows(),
        (None, "same"),
        (None, "only null"),
        (500, "twice"),
        (500, "twice"),
        (500, "other"),
    ]
    rng.shuffle(rows)
    index = DuplicateRegister(
        spark, str(tmp_path / "the feed"), str(tmp_path / "register"), digest
    )
    original_record = DuplicateRegister._record

    def record_then_crash(self, updates_df, batch_id):
        original_record(self, updates_df, batch_id)
        raise RuntimeError("stopped")

    write_documents(tmp_path / "the feed/b.parquet", rows[::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DuplicateRegister, "_record", record_then_crash)
        index.catch_up()
    write_documents(tmp_path / "the feed/a.parquet", rows[1::2])
    index.catch_up()
    assert collect_sorted_rows(
        index.decisions(), "doc_id", "keep_id", "group_size", "kept"
    ) == compute_expected_dedup_decisions(rows)
    assert "RocksDB" in (tmp_path / "register/checkpoints/state/offsets/0").read_text()


def test_empty_source_returns_no_rows_and_missing_source_raises(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    for i, source in enumerate(
        [write_documents(tmp_path / "file.parquet", []), str(tmp_path / "folder")]
    ):
        index = DuplicateRegister(spark, source, str(tmp_path / f"register-{i}"))
        index.catch_up()
        assert index.decisions().isEmpty()
    with pytest.raises(FileNotFoundError):
        DuplicateRegister(
            spark, str(tmp_path / "absent"), str(tmp_path / "register")
        ).catch_up()
