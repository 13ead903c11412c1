"""Output targets: folders of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before it writes the new one, and cannot swap two tables
atomically. Instead, jobs write new rows to new folders, then commit a small, versioned JSON
manifest that lists the folders of every table. Readers use the highest version. A job that stops
early commits nothing, and if two jobs race to commit the same version, only one succeeds.

Committed data is immutable, and a job never deletes data written by another job; see
``Target.unused_folders``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfledger.operators.partitioning import cluster_by
from shelfledger.operators.rows import union_all
from shelfledger.sources.files import FileSystem
from shelfledger.sources.scratch import create_scratch_folder

_WRITE, _PARTITION = "write", "part"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the target."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job is writing to the target or has committed since this one started."""


class Version:
    """A consistent snapshot of all tables in a target, plus the job state stored with them."""

    def __init__(self, target: Target, version: int, manifest: dict[str, Any]) -> None:
        self.number = version
        self.state: dict[str, Any] = manifest["state"]
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self._target = target

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def read(
        self,
        name: str,
        partitions: Collection[int] | None = None,
        *,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions.

        If ``like`` is given and the table is missing, return an empty DataFrame with its schema.
        """
        if like is not None and name not in self._tables:
            return like.sparkSession.createDataFrame([], like.schema).limit(0)
        folders = self._folders(name)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _get_partition(name, folder) in partitions
            ]
        return self._scan(name, folders)

    def read_last_partition(self, name: str) -> DataFrame:
        """Read only a table's highest partition, such as its latest month."""
        partitions = sorted(
            _get_partition(name, folder) for folder in self._folders(name)
        )
        return self.read(name, partitions[-1:])

    def read_marking_new(self, name: str, since: int) -> DataFrame:
        """Read a table, adding an ``is_new`` flag for rows written after version ``since``."""
        folders = self._folders(name)
        return union_all(
            self._scan(
                name, [f for f in folders if (f["version"] > since) == is_new]
            ).withColumn("is_new", lit(is_new))
            for is_new in (False, True)
        )

    def row_counts(self, *names: str) -> dict[str, int]:
        """Count the rows of each table in a single query. Missing tables count as 0."""
        labelled_dfs = [
            self.read(n).select(lit(n).alias("table"))
            for n in names
            if n in self._tables
        ]
        counts = (
            union_all(labelled_dfs).groupBy("table").count().collect()
            if labelled_dfs
            else []
        )
        return dict.fromkeys(names, 0) | dict(counts)

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name for ``spark.sql``.

        A partitioned table has an extra ``part`` column, such as the month as yyyyMM. Filtering
        on it enables partition pruning.
        """
        for name in self._tables:
            df = self._scan(
                name, self._folders(name), basePath=f"{self._target.root}/{name}"
            )
            df.drop(_WRITE).createOrReplaceTempView(name)

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet folder and file paths, for external readers."""
        return [
            f"{self._target.root}/{folder['path']}" for folder in self._folders(name)
        ]

    def _folders(self, name: str) -> list[dict[str, Any]]:
        if name not in self._tables:
            raise MissingTableError(f"{self._target.root} has no table {name}")
        return self._tables[name]["folders"]

    def _scan(
        self, name: str, folders: list[dict[str, Any]], **options: str
    ) -> DataFrame:
        spark = self._target.spark
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        paths = (f"{self._target.root}/{folder['path']}" for folder in folders)
        return spark.read.schema(schema).options(**options).parquet(*paths)


class Draft(Version):
    """The next, uncommitted version. Its writes are visible only through this draft.

    ``partition_by`` is a non-null integer expression, such as a month. Partitioned rows are first
    shuffled to produce evenly sized files, unless the caller marks them as already ``clustered``.
    Both ``replace`` and ``append`` return the written rows, read back from storage.
    """

    def __init__(self, target: Target, version: int, manifest: dict[str, Any]) -> None:
        super().__init__(target, version, manifest)
        self.made: list[str] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None = None,
        *,
        only: Collection[int] | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite a table, or overwrite the partitions in ``only`` and append to any others."""
        retained_folders = []
        if only is not None and name in self._tables:
            retained_folders = [
                f for f in self._folders(name) if _get_partition(name, f) not in only
            ]
        return self._write(name, df, partition_by, clustered, retained_folders)

    def append(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if it does not exist."""
        retained_folders = self._folders(name) if name in self._tables else []
        return self._write(name, df, partition_by, False, retained_folders)

    def retire(self, name: str, file_paths: Collection[str]) -> None:
        """Remove files from a table's manifest entry without deleting them from storage."""
        removed_paths = {
            file[file.rindex(f"{name}/{_WRITE}=") :] for file in file_paths
        }
        affected_folders = {file.rpartition("/")[0] for file in removed_paths}
        retained_entries = []
        for folder in self._folders(name):
            paths = [folder["path"]]
            if folder["path"] in affected_folders:
                paths = self._target.children(folder["path"])
            retained_entries += [
                folder | {"path": path} for path in paths if path not in removed_paths
            ]
        self._tables[name]["folders"] = retained_entries

    def listing(self) -> str:
        return json.dumps({"state": self.state, "tables": self._tables})

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None,
        clustered: bool,
        retained_folders: list[dict[str, Any]],
    ) -> DataFrame:
        schema = df.schema.toNullable()
        if retained_folders:
            stored_schema = StructType.fromJson(
                self._tables[name]["schema"]
            ).simpleString()
            if stored_schema != schema.simpleString():
                raise ValueError(
                    f"{name} holds {stored_schema}, not {schema.simpleString()}"
                )

        path = f"{name}/{_WRITE}={self.number}-{uuid4().hex}"
        location = f"{self._target.root}/{path}"
        self.made.append(location)
        if partition_by is None:
            df.write.parquet(location)
            partition_values = {path: None}
        else:
            df = df if clustered else cluster_by(df, partition_by)
            with_partition = df.withColumn(_PARTITION, partition_by)
            with_partition.write.partitionBy(_PARTITION).parquet(location)
            partition_values = {
                f"{path}/{child}": int(child.removeprefix(f"{_PARTITION}="))
                for child in self._target.files.names(location)
                if child.startswith(f"{_PARTITION}=")
            }
        new_folders = [
            {"path": p, "partition": v, "version": self.number}
            for p, v in partition_values.items()
        ]
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        return self._scan(name, new_folders)


class Target:
    """A set of versioned tables under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or create_scratch_folder(spark)).rstrip("/")
        self.files = FileSystem(spark, self.root)
        # Pre-commit checks; the commit is aborted if any of them raises.
        self.guards: list[Callable[[], None]] = []
        self._newest_seen = 0
        self._own_writes: list[str] = []

    def latest(self) -> Version:
        """Return the latest committed version. Later commits are not visible through it."""
        return Version(self, *self._latest_listing())

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Overwrite a single table and return it as stored."""
        with self.change() as draft:
            return draft.replace(name, df, partition_by)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Open a transaction that commits atomically on exit, or rolls back if the block raises."""
        version, manifest = self._latest_listing()
        draft = Draft(self, version + 1, manifest)
        initial_manifest = draft.listing()
        try:
            yield draft
            for guard in self.guards:
                guard()
        except BaseException:
            self._discard(draft)
            raise
        self._own_writes += draft.made
        if draft.listing() == initial_manifest:
            return
        try:
            self.files.create_text(self._listing_path(draft.number), draft.listing())
        except FileExistsError as error:
            self._discard(draft)
            raise ConcurrentWriteError(
                f"{self.root} changed while this job ran"
            ) from error

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders and files for a retention policy to delete."""
        latest = self.latest()
        live_paths = {
            p.removeprefix(f"{self.root}/")
            for t in latest.tables
            for p in latest.paths(t)
        }
        live_ancestors = {
            path.rsplit("/", levels)[0] for path in live_paths for levels in (1, 2)
        }

        def find_unused(path: str) -> list[str]:
            if path in live_ancestors:
                return [
                    unused_path
                    for child in self.children(path)
                    for unused_path in find_unused(child)
                ]
            return [] if path in live_paths else [f"{self.root}/{path}"]

        # A write newer than the latest version may belong to a job that is still running.
        write_paths = (
            write_path
            for name in self.files.names(self.root)
            for write_path in self.children(name)
        )
        matches = (
            re.fullmatch(rf".*/{_WRITE}=(\d+)-\w+", write_path)
            for write_path in write_paths
        )
        return [
            path
            for m in matches
            if m and int(m[1]) <= latest.number
            for path in find_unused(m[0])
        ]

    def free_own_unused(self) -> None:
        """Delete only the ``unused_folders`` that this instance wrote."""
        owned_prefixes = tuple(f"{folder}/" for folder in self._own_writes)
        for path in self.unused_folders():
            if f"{path}/".startswith(owned_prefixes):
                self.files.remove(path)

    def children(self, folder: str) -> list[str]:
        """List a folder's data files and subfolders. All paths are relative to the root."""
        names = self.files.names(f"{self.root}/{folder}")
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]

    def _discard(self, draft: Draft) -> None:
        for folder in draft.made:
            self.files.remove(folder)

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest_listing(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its manifest.

        Once a version has been seen, probe for its successors instead of listing all manifests.
        """
        version = self._newest_seen
        if not version:
            names = self.files.names(f"{self.root}/_versions")
            version = max(
                (int(n[:-5]) for n in names if re.fullmatch(r"\d+\.json", n)), default=0
            )
        while self.files.exists(self._listing_path(version + 1)):
            version += 1
        self._newest_seen = version
        if not version:
            return 0, {"state": {}, "tables": {}}
        return version, json.loads(self.files.read_text(self._listing_path(version)))


def _get_partition(table: str, folder: dict[str, Any]) -> int:
    if folder["partition"] is None:
        raise ValueError(f"{table} was not written in partitions")
    return folder["partition"]
