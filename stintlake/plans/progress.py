"""Checkpoint the stages of a multi-stage job so that an interrupted run can resume."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import SparkSession

from stintlake.sources import files

Outcome = TypeVar("Outcome")


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class RunCheckpoint:
    """Tracks the completed stages of a run, with one JSON checkpoint file per stage in ``folder``."""

    spark: SparkSession
    folder: str

    def once(self, stage: str, run_stage: Callable[[], Outcome]) -> Outcome:
        """Return the checkpointed result of ``stage``, calling ``run_stage`` and saving it as JSON if there is none."""
        checkpoint_path = f"{self.folder}/{stage}.json"
        if not files.exists(self.spark, checkpoint_path):
            files.publish_json(self.spark, checkpoint_path, run_stage())
        return files.read_json(self.spark, checkpoint_path)
