"""Storage location types for sources. Each supports batch, streaming and SQL reads."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pitchledger.functions.quoting import quote_identifier
from pitchledger.sources.folders import Folder, create_file_stream_reader, glob_escape
from pitchledger.sources.ledger import Ledger
from pitchledger.sources.snapshots import (
    read_snapshots,
    build_snapshots_sql,
    stream_snapshots,
)


class CatalogTable(NamedTuple):
    """A table in the session catalog."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.read.table(self.name)

    def stream(self, files_per_batch: int) -> DataFrame:
        return create_file_stream_reader(self.spark, files_per_batch).table(self.name)

    def sql(self) -> str:
        return self.name


class ParquetPath(NamedTuple):
    """A Parquet file or directory."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, files_per_batch: int) -> DataFrame:
        path = self.path
        if Folder(self.spark, path).is_file():
            # The file stream source only accepts a single file as a glob pattern.
            parent_dir, _, filename = path.rpartition("/")
            path = f"{glob_escape(parent_dir)}/{{{filename}}}"
        return (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(self.schema)
            .parquet(path)
        )

    def sql(self) -> str:
        return f"parquet.{quote_identifier(Folder(self.spark, self.path).qualified())}"


class LedgerPath(ParquetPath):
    """The directory of a ``Ledger``."""

    def read(self) -> DataFrame:
        return Ledger(self.spark, self.path).read(self.schema)

    def stream(self, files_per_batch: int) -> DataFrame:
        Ledger(self.spark, self.path).create()
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            self.schema
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def sql(self) -> str:
        Ledger(self.spark, self.path).declare(self.schema)
        return f"{super().sql()} WITH ('recursiveFileLookup' = 'true')"


class SnapshotFolders(NamedTuple):
    """Folders of JSON snapshot files under a root directory."""

    spark: SparkSession
    root: str
    folders: Sequence[str]

    def read(self) -> DataFrame:
        return read_snapshots(*self)

    def stream(self, files_per_batch: int) -> DataFrame:
        return stream_snapshots(*self, files_per_batch)

    def sql(self) -> str:
        return f"({build_snapshots_sql(*self)})"


Location = CatalogTable | ParquetPath | SnapshotFolders
