"""File-based output tables that are safe to update on a rerun and need no special reader.

A table is a plain directory of Parquet or JSON files. Overwriting it in place would delete the old files before the new
ones are complete, so each write is staged in a sibling ``_writes`` directory and committed with a small marker file.
Only then are the staged files moved in and the replaced files moved out; nothing is ever deleted. If a job fails before
the commit, the table is unchanged. If it fails afterwards, the next access to the table completes the move.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stintlake.functions.columns import column
from stintlake.functions.racing import RACE_KEY
from stintlake.sources import files
from stintlake.sources.workspace import create_small_dataframe

ROUNDS_PER_PARTITION = 1000
# Spark's partition directory name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Commit:
    """Commit marker for one write: the table layout, the staging directory and the files it replaces."""

    key: list[str]
    file_format: str
    folders: dict[str, str]
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    version: int = 0
    stage: str = ""
    replaced: list[str] = field(default_factory=list)


def partition_by_day(timestamp_col: str) -> dict[str, str]:
    """Return the ``folders`` spec for daily partitions, with values such as 20240310."""
    return {
        "day": f"year({timestamp_col}) * 10000 + month({timestamp_col}) * 100 + day({timestamp_col})"
    }


class Table:
    """A file-based table whose rows :meth:`replace` upserts by ``key``.

    ``folders`` maps each partition column to an integer SQL expression over the key. A write can store metadata
    such as input offsets as ``notes`` in its commit marker, so that data and progress are committed together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        folders: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        parent, separator, name = self.path.rpartition("/")
        self._writes = f"{parent}{separator}_writes/{name}"
        self._blank = _Commit(list(key), file_format, dict(folders or {}))

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._latest().version

    @property
    def notes(self) -> dict:
        """The commit metadata accumulated since the last overwrite."""
        return self._latest().notes

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed."""
        return self.notes.get("batch", -1) >= batch_id

    def read(self) -> DataFrame:
        """Read the current rows. The result is stale after a write and must be read again."""
        return self._rows(self._latest(), self.path)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read all rows of the partitions that ``keys`` map to."""
        commit = self._latest()
        return self._rows(commit, self.path, self._folders_of(commit, keys))

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists():
            self._commit(self._next(self._blank, schema))

    def overwrite(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **notes: object,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result.

        ``check`` validates the staged rows before they are visible to readers, and can raise to abort the write.
        """
        commit = self._next(
            replace(self._blank, version=self.version), rows.schema, **notes
        )
        self._stage(commit, rows)
        if check:
            check(self._rows(commit, self._part(commit, "new")))
        self._commit(commit, replacing=[""])
        return self.read()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append one micro-batch idempotently. A batch replayed after a restart is skipped."""
        if not self.has_batch(batch_id):
            commit = self._next(self._latest(), rows.schema, batch=batch_id)
            self._stage(commit, rows)
            self._commit(commit)

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, **notes: object
    ) -> int:
        """Upsert ``rows`` by key, rewriting only the affected partitions, and return the new version.

        All stored rows with a key in ``rows`` are replaced. Pass a superset as ``keys`` to also delete keys
        that no longer have any rows.
        """
        commit = self._next(self._latest(), rows.schema, **notes)
        affected_partitions = []
        if not commit.key:
            raise ValueError(f"{self.path} has no key to replace rows by")
        self._stage(commit, rows)
        if files.has_entries(self.spark, self.path):
            keys = (
                self._rows(commit, self._part(commit, "new")) if keys is None else keys
            ).select(*commit.key)
            affected_partitions = self._folders_of(commit, keys)
        if affected_partitions:
            existing_df = self._rows(commit, self.path, affected_partitions)
            replaced_keys_df = keys.select(F.struct("*").alias("_key"))
            self._stage(
                commit,
                existing_df.join(
                    replaced_keys_df.distinct(),
                    F.struct(*commit.key) == F.col("_key"),
                    "left_anti",
                ),
            )
        self._commit(commit, replacing=affected_partitions)
        return commit.version

    def rewrite(self, rows: DataFrame) -> None:
        """Like :meth:`overwrite`, but keep the stored layout and metadata. Pass the table's own rows to compact it."""
        commit = self._latest()
        Table(
            self.spark, self.path, commit.key, commit.file_format, commit.folders
        ).overwrite(rows, **commit.notes)

    def unused_folders(self) -> list[str]:
        """List the directories holding replaced files and failed writes. Cleanup is left to the operator."""
        latest = self._latest()
        stale_stages = (
            name
            for name in files.list_entries(self.spark, self._writes)
            if name not in ("commits", latest.stage)
        )
        candidates = [
            *(f"{self._writes}/{name}" for name in stale_stages),
            self._part(latest, "replaced"),
        ]
        return [folder for folder in candidates if files.exists(self.spark, folder)]

    def _part(self, commit: _Commit, name: str) -> str:
        return f"{self._writes}/{commit.stage}/{name}"

    def _latest(self) -> _Commit:
        commit_json = files.read_latest_json(self.spark, f"{self._writes}/commits")
        commit = _Commit(**commit_json) if commit_json else self._blank
        if commit_json and not files.exists(self.spark, self._part(commit, "moved")):
            self._move_files(commit)
        return commit

    def _next(self, previous: _Commit, schema: StructType, **notes: object) -> _Commit:
        """Build the commit that follows ``previous``. Columns may be added or omitted, but cannot change type."""
        fields = {
            struct_field.name.lower(): struct_field
            for struct_field in (
                StructType.fromJson(previous.schema) if previous.schema else ()
            )
        }
        for struct_field in schema:
            if (
                fields.setdefault(
                    struct_field.name.lower(), struct_field
                ).dataType.simpleString()
                != struct_field.dataType.simpleString()
            ):
                raise ValueError(
                    f"New rows don't fit {self.path}: {struct_field.name} has another type"
                )
        if not previous.version and files.has_entries(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds files that were not written as a table"
            )
        changes = {
            "schema": StructType(list(fields.values())).jsonValue(),
            "notes": previous.notes | notes,
        }
        return replace(
            previous, version=previous.version + 1, stage=uuid.uuid4().hex, **changes
        )

    def _stage(self, commit: _Commit, rows: DataFrame) -> None:
        """Stage rows in the table's layout. Rebalancing coalesces small partitions and splits large ones."""
        if commit.folders:
            partitioned_df = rows.withColumns(
                {
                    name: F.expr(expr).cast("long")
                    for name, expr in commit.folders.items()
                }
            )
            rows = partitioned_df.hint(
                "rebalance", *commit.folders
            ).sortWithinPartitions(*commit.folders, *commit.key)
        rows.write.save(
            self._part(commit, "new"),
            commit.file_format,
            "append",
            list(commit.folders),
        )

    def _commit(self, commit: _Commit, replacing: Iterable[str] = ()) -> None:
        replaced_files = [
            folder + name
            for folder in replacing
            for name in files.list_files_recursively(
                self.spark, f"{self.path}/{folder}"
            )
        ]
        commit = replace(commit, replaced=replaced_files)
        files.publish_json(
            self.spark, f"{self._writes}/commits/{commit.version}.json", asdict(commit)
        )
        self._move_files(commit)

    def _move_files(self, commit: _Commit) -> None:
        """Move replaced files out and staged files in. File names are unique, so this is safe to retry at any point."""
        for name in commit.replaced:
            files.move(
                self.spark,
                f"{self.path}/{name}",
                self._part(commit, f"replaced/{name}"),
            )
        files.move(self.spark, self._part(commit, "new"), self.path)
        files.write_json(self.spark, self._part(commit, "moved"), True)

    def _folders_of(self, commit: _Commit, keys: DataFrame) -> list[str]:
        """Return the existing partition paths for ``keys``, each ending in a slash, or ``""`` if unpartitioned."""
        partitions = (
            keys.selectExpr(*commit.folders.values()).distinct().collect()
            if commit.folders
            else [()]
        )
        partition_paths = (
            "".join(
                f"{name}={NULL_PARTITION if value is None else value}/"
                for name, value in zip(commit.folders, partition)
            )
            for partition in partitions
        )
        return [
            folder
            for folder in partition_paths
            if files.exists(self.spark, f"{self.path}/{folder}")
        ]

    def _rows(
        self, commit: _Commit, root: str, folders: Sequence[str] = ("",)
    ) -> DataFrame:
        if not commit.schema:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType.fromJson(commit.schema)
        if not folders or not files.exists(self.spark, root):
            return create_small_dataframe(self.spark, [], schema)
        partition_fields = (
            StructField(name, LongType())
            for name in commit.folders
            if name not in schema.names
        )
        paths = [f"{root}/{folder}" for folder in folders]
        df = self.spark.read.load(
            paths,
            commit.file_format,
            StructType([*schema, *partition_fields]),
            basePath=root,
        )
        return df.select(*map(column, schema.names))


class RaceTable(Table):
    """A table partitioned by season and round range, and upserted by race.

    Each season has one partition per ``rounds_per_folder`` consecutive rounds, with files sorted by round.
    This keeps each race in a single partition while avoiding small files. Use 1 for one partition per race.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = RACE_KEY,
        rounds_per_folder: int = ROUNDS_PER_PARTITION,
    ) -> None:
        partition_exprs = {
            "season": "season",
            "rounds_from": f"round - pmod(round, {rounds_per_folder})",
        }
        super().__init__(spark, path, key, folders=partition_exprs)

    def read_seasons(self, seasons: Iterable[int]) -> DataFrame:
        """Read the given seasons, scanning only their partitions."""
        return self.read().filter(F.col("season").isin(list(seasons)))

    def read_race(self, season: int, round_number: int) -> DataFrame:
        """Read one race, scanning only its partition."""
        race_key_df = create_small_dataframe(
            self.spark,
            [{"season": season, "round": round_number}],
            "season bigint, round bigint",
        )
        return self.read_near(race_key_df).filter(F.col("round") == round_number)
