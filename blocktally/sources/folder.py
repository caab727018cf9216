"""Parquet source for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from blocktally.filesystem import FileSystem
from blocktally.sinks.versioned import get_current_version
from blocktally.sources.base import Source, cast_to_schema
from blocktally.sources.schemas import get_column_types


class Folder(Source):
    """Reads each input table from `<table>.parquet` in a directory.

    A table can be a Parquet file, a Parquet directory, or a `VersionedTable` written by another job.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = str(path).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def stream(self, table: str, **options: str) -> DataFrame:
        """Read a table as a file stream, with reader options such as `maxFilesPerTrigger`."""
        reader = self.spark.readStream.schema(self._stored_schema(table)).options(
            **options
        )
        path = f"{self.path}/{table}.parquet"
        fs = FileSystem(self.spark, path)
        if get_current_version(fs).number:
            raise ValueError(
                f"{path} is a versioned table; a stream would read all its versions"
            )
        if fs.is_file():
            # The streaming file source rejects a single-file path but accepts a matching glob.
            path = f"{self.path}/{{{table}.parquet}}"
        return cast_to_schema(reader.parquet(path), table, get_column_types(table))

    def _scan(self, table: str, column_types: Mapping[str, str]) -> DataFrame:
        return self._read(self.spark.read.schema(self._stored_schema(table)), table)

    def _stored_schema(self, table: str) -> StructType:
        """Return the file schema, with NTZ timestamps read as UTC to allow predicate pushdown."""
        if table not in self._schemas:
            file_schema = self._read(self.spark.read, table).schema
            self._schemas[table] = StructType(
                [_with_timezone(field) for field in file_schema]
            )
        return self._schemas[table]

    def _read(self, reader: DataFrameReader, table: str) -> DataFrame:
        path = f"{self.path}/{table}.parquet"
        version = get_current_version(FileSystem(self.spark, path))
        return version.read(reader, path) if version.number else reader.parquet(path)


def _with_timezone(field: StructField) -> StructField:
    if isinstance(field.dataType, TimestampNTZType):
        return StructField(field.name, TimestampType())
    return field
