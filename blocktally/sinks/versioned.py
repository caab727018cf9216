"""Versioned Parquet tables with atomic commits, so interrupted jobs leave them consistent."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from posixpath import basename
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blocktally.filesystem import FileSystem
from blocktally.workspace import small_tasks

APPENDS_PER_COMPACTION = 64


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty table before the first commit."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)

    def read(self, reader: DataFrameReader, path: str) -> DataFrame:
        """Read this version of the table at `path`."""
        paths = [f"{path}/{folder}" for folder in self.folders]
        return reader.option("basePath", path).parquet(*paths).drop("write")


def get_current_version(fs: FileSystem) -> Version:
    """Return the latest version under a table root, or version 0 if there are no commits.

    Version numbers are contiguous, so exponential search finds the latest in O(log n) file checks.
    """

    def is_missing(number: int) -> bool:
        return not fs.exists(_get_version_path(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    first_missing = bisect_left(
        range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
    )
    return _load_version(fs, first_missing - 1)


class VersionedTable:
    """A table that commits data and the writer's progress atomically.

    Each commit writes its rows to a new folder, then adds a manifest to `_versions` listing the
    folders in the new snapshot. Until then readers see the previous snapshot, which the write itself
    can also read from. The manifest records `progress`, such as the last batch merged, so a
    restarted job knows exactly what has been committed.

    Supports one writer at a time. Files are never deleted; see `unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema).toNullable()
        self._files = FileSystem(spark, self.path)

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return get_current_version(self._files).number

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot or an earlier `version`; empty before the first commit."""
        fs = self._files
        snapshot = (
            get_current_version(fs) if version is None else _load_version(fs, version)
        )
        return self._read_folders(snapshot.folders)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in `df`."""
        if not get_current_version(self._files).folders:
            return self.read()
        values = [
            value for (value,) in df.select(self.partition_by).distinct().collect()
        ]
        partition_col = F.col(self.partition_by)
        return self.read().filter(
            partition_col.isin(values) | (partition_col.isNull() & (None in values))
        )

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata passed as keyword arguments to the latest commit."""
        return get_current_version(self._files).progress

    def overwrite(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(get_current_version(self._files), self._write(df), progress)

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append `df` to the table."""
        snapshot = get_current_version(self._files)
        self._commit(snapshot, snapshot.folders + self._write(df), progress)

    def accrue(self, df: DataFrame, **progress: Any) -> None:
        """Append with tiered compaction to keep the folder count low for long-running streams.

        Every `APPENDS_PER_COMPACTION` writes in one tier are compacted into one write in the next.
        The number of active writes and the rewrites per row both grow logarithmically with the
        number of appends. The first write, often a backlog, is never rewritten.
        """
        snapshot = get_current_version(self._files)
        write_dirs = list(dict.fromkeys(map(_get_write_dir, snapshot.folders)))
        retained_writes = set(
            write_dirs[: _digit_sum(snapshot.number, APPENDS_PER_COMPACTION)]
        )
        retained = [
            folder
            for folder in snapshot.folders
            if _get_write_dir(folder) in retained_writes
        ]
        if to_compact := snapshot.folders[len(retained) :]:
            df = self._read_folders(to_compact).unionByName(
                df.select(*self.schema.names)
            )
        self._commit(snapshot, retained + self._write(df), progress)

    def log(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        keep_from: Any = "",
        **progress: Any,
    ) -> None:
        """Append to a merge-on-read table whose readers apply `merge_fn`, e.g. latest row per key.

        Once `APPENDS_PER_COMPACTION` writes accumulate, the table is overwritten with the merged
        result instead. Each append drops partitions that sort lexicographically before `keep_from`.
        """
        snapshot = get_current_version(self._files)
        retained = [
            name
            for name in snapshot.folders
            if name.rpartition("=")[2] >= str(keep_from)
        ]
        if len(set(map(_get_write_dir, retained))) < APPENDS_PER_COMPACTION:
            self._commit(snapshot, retained + self._write(df), progress)
        else:
            combined = self.read().unionByName(df.select(*self.schema.names))
            self.overwrite(merge_fn(combined), **progress)

    def replace_partitions(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        snapshot = get_current_version(self._files)
        written = self._write(df)
        replaced = set(map(basename, written))
        retained = [
            folder for folder in snapshot.folders if basename(folder) not in replaced
        ]
        self._commit(snapshot, retained + written, progress)

    def compact(self) -> None:
        """Rewrite the table in a single write to compact the files left by small appends."""
        self.overwrite(self.read(), **self.progress())

    def unused_folders(self) -> list[str]:
        """List folders with only replaced or uncommitted rows, for cleanup by a retention policy."""
        used = set(map(_get_write_dir, get_current_version(self._files).folders))
        return [
            f"{self.path}/{name}"
            for name in self._files.names("write=*")
            if name not in used
        ]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).limit(0).select().to(self.schema)
        df = Version(folders=folders).read(
            self.spark.read.schema(self.schema), self.path
        )
        return df.selectExpr(*self.schema.names)

    def _write(self, df: DataFrame) -> list[str]:
        """Write `df` to a new folder and return the relative paths of its data folders."""
        folder = f"write=w{uuid.uuid4().hex}"
        df = df.selectExpr(*self.schema.names).to(self.schema)
        with small_tasks(df):
            if not self.partition_by:
                df.write.parquet(f"{self.path}/{folder}")
                return [folder]
            # Rebalance to write few files per partition while still splitting skewed partitions.
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
            writer.parquet(f"{self.path}/{folder}")
        return [
            f"{folder}/{name}"
            for name in self._files.names(f"{folder}/{self.partition_by}=*")
        ]

    def _commit(
        self, base_version: Version, folders: list[str], progress: dict[str, Any]
    ) -> None:
        version = Version(base_version.number + 1, folders, progress)
        self._files.create_text(
            _get_version_path(version.number), json.dumps(asdict(version))
        )


def _get_write_dir(folder: str) -> str:
    return folder.split("/")[0]


def _digit_sum(number: int, base: int) -> int:
    return number % base + _digit_sum(number // base, base) if number else 0


def _load_version(fs: FileSystem, number: int) -> Version:
    return (
        Version(**json.loads(fs.read_text(_get_version_path(number))))
        if number
        else Version()
    )


def _get_version_path(number: int) -> str:
    return f"_versions/{number:012}.json"
