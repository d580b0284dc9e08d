"""Versioned outputs with atomic commits, so that a rerun can safely replace them.

Overwriting a folder in place destroys the old result before the new one is complete. Instead, each
write goes to its own hidden folder and is committed by an empty marker file, written last. A batch
job's latest result is then moved to `current`, where any reader can find it.
This module never deletes data: `superseded` lists the folders that a retention job can remove.

    totals/current/                         version 2
    totals/_versions/00000001-5f2c9a1e/     superseded
    totals/_versions/00000003-9e41c0aa/     uncommitted, ignored
    totals/_published/00000001/00000001-5f2c9a1e
    totals/_published/00000002/00000002-b07d33c4
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsift.errors import InputError
from tillsift.sources import storage

logger = logging.getLogger(__name__)

CURRENT = "current"
VERSIONS_DIR = "_versions"
MARKERS_DIR = "_published"


class Versions:
    """The numbered versions of one output: a table, a model or a whole job's folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def numbers(self) -> list[int]:
        """Return all committed version numbers, oldest first. This lists every commit marker."""
        return sorted(
            map(int, storage.list_names(self.spark, f"{self.path}/{MARKERS_DIR}"))
        )

    def next_number(self) -> int:
        """Return the next version number."""
        return max(self.numbers(), default=0) + 1

    def folder_of(self, version: int) -> str | None:
        """Return a committed version's folder, or None. Repeated commits resolve to one folder."""
        version_dir = self._hidden_folder(version)
        if version_dir is None or storage.exists(self.spark, version_dir):
            return version_dir
        return f"{self.path}/{CURRENT}" if version == self.newest() else None

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest committed version number, limited to those below `before` if given."""
        candidates = reversed(self.numbers() if before is None else range(before))
        return next(
            (version for version in candidates if self._hidden_folder(version)), None
        )

    def published(self) -> dict[int, str]:
        """Map each committed version number to its folder, oldest first."""
        return {
            version: folder
            for version in self.numbers()
            if (folder := self.folder_of(version))
        }

    def current(self, before: int | None = None) -> str | None:
        """Return the latest committed version's folder, or None if there is none."""
        version = self.newest(before)
        return None if version is None else self.folder_of(version)

    def require_current(self) -> str:
        """Return the latest committed version's folder, or raise `InputError` if there is none."""
        folder = self.current()
        if folder is None:
            raise InputError("absent", f"nothing has been published at {self.path}")
        return folder

    def in_use(self) -> list[str]:
        """Return the folders required to read the output."""
        return list(filter(None, [self.current()]))

    def superseded(self) -> list[str]:
        """Return the folders that can be expired: older than the current version and not in use."""
        latest_version = self.newest() or 0
        active_dirs = set(self.in_use())
        dir_names = storage.list_names(self.spark, f"{self.path}/{VERSIONS_DIR}")
        older_dirs = (
            f"{self.path}/{VERSIONS_DIR}/{name}"
            for name in dir_names
            if int(name.partition("-")[0]) < latest_version
        )
        return [folder for folder in older_dirs if folder not in active_dirs]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder path and commit it as a version if the block exits without an error.

        If `version` is omitted, the folder is then moved to `current`. Streams pass their batch ID
        to make replays idempotent; these versions are never moved, so readers aren't interrupted.
        """
        target_version = self.next_number() if version is None else version
        dir_name = f"{target_version:08d}-{uuid.uuid4().hex[:8]}"
        version_dir = f"{self.path}/{VERSIONS_DIR}/{dir_name}"
        current_dir = f"{self.path}/{CURRENT}"
        yield version_dir
        if version is None and self.current() == current_dir:
            storage.rename(self.spark, current_dir, self._hidden_folder(self.newest()))
        storage.write_text(
            self.spark, f"{self.path}/{MARKERS_DIR}/{target_version:08d}/{dir_name}", ""
        )
        if version is None:
            storage.rename(self.spark, version_dir, current_dir)
        logger.info("published %s", current_dir if version is None else version_dir)

    def _hidden_folder(self, version: int) -> str | None:
        markers = storage.list_names(
            self.spark, f"{self.path}/{MARKERS_DIR}/{version:08d}"
        )
        return f"{self.path}/{VERSIONS_DIR}/{markers[-1]}" if markers else None


class VersionedTable(Versions):
    """A Parquet table where each write replaces the previous version."""

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish the rows and return them as read back from storage."""
        with self.publish(version) as folder:
            df.write.parquet(folder)
        return self.read_as(df.schema, None if version is None else version + 1)

    def read(self) -> DataFrame:
        """Read the current version, or raise `InputError` if there is none."""
        return self.spark.read.parquet(self.require_current())

    def read_as(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Read the current version with `schema`, or return an empty DataFrame if there is none."""
        folder = self.current(before)
        return read_parquet(self.spark, schema, *([folder] if folder else []))


class AppendOnlyOutput(Versions):
    """An output where each write atomically appends a new part."""

    def in_use(self) -> list[str]:
        """Return the folders of all committed parts."""
        return list(self.published().values())

    def publish(self, version: int | None = None) -> AbstractContextManager[str]:
        """Yield the folder for a new part, which is committed in place and never moved."""
        return super().publish(self.next_number() if version is None else version)


class AppendOnlyTable(AppendOnlyOutput):
    """An append-only Parquet table with one part per write."""

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish the rows as a new part and return them as read back from storage."""
        with self.publish(version) as folder:
            return write_parquet(df, folder)

    def read(self) -> DataFrame:
        """Read all committed parts, or raise `InputError` if there are none."""
        self.require_current()
        return self.spark.read.parquet(*self.in_use())


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new folder and return them as read back from it."""
    df.write.parquet(folder)
    return read_parquet(df.sparkSession, df.schema, folder)


def read_parquet(spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
    """Read the folders with `schema`, or return an empty DataFrame if none are given."""
    if not folders:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_columns)
    return spark.read.schema(schema).parquet(*folders)
