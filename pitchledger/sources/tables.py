"""Output tables with atomic, retry-safe writes.

Spark's overwrite mode deletes the old files before the new ones are committed. Instead, each
write here goes to a new Parquet folder and becomes visible only once committed to the journal.
Files are never deleted; ``superseded_folders`` lists what a retention job may remove.
A table supports a single writer and any number of concurrent readers.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from pitchledger.operators.joins import join_dimension, union_all
from pitchledger.sources.folders import Folder
from pitchledger.sources.journal import Journal
from pitchledger.sources.ledger import create_empty_df

# Session config for the target bucket size, i.e. how much of a large table one key lookup scans.
BUCKET_BYTES_CONF_KEY = "spark.pitchledger.bucketBytes"
_DEFAULT_BUCKET_BYTES = 32 << 20
_MAX_BUCKETS = 1 << 14

# A part is compacted with later parts only if it is at most this multiple of their total size.
_MERGE_RATIO = 4


class _Part(NamedTuple):
    version: int
    folder: str
    size: int
    buckets: int


class Table:
    """A versioned Parquet table that supports full overwrites and appends.

    If a ``schema`` is given, a table that was never written reads as empty instead of raising.
    After ``compact_after`` appends, small parts are compacted and much larger ones are skipped.
    Large parts are bucketed by the ``cluster_by`` columns so that ``read_matching`` can prune them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        compact_after: int = 24,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._compact_after = compact_after
        self._cluster_by = list(cluster_by)
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts())

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.version for part in self._parts()), default=-1)

    def note(self) -> Any:
        """Return the metadata stored with the latest commit, if any."""
        return (self._journal.last() or {}).get("note")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows or, to replay the last write, the rows ``before`` its version."""
        return self._combine(self._parts(before))

    def read_matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but semi-joined to ``keys_df`` on all of that DataFrame's columns.

        Those columns must include ``cluster_by``. Buckets with no requested key are pruned.
        """
        return self._combine(self._parts(before), keys_df)

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), note: Any = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        version = self.version() + 1
        part = self._write(self._marked(rows, version), version, partition_by)
        self._journal.add({"parts": [part], "note": note})
        return self._combine([part])

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored. The latest ``version`` may be rewritten."""
        version = self.version() + 1 if version is None else version
        previous_parts = self._tidied(self._parts(before=version))
        part = self._write(self._marked(rows, version), version)
        self._journal.add({"parts": [*previous_parts, part]})
        return self._combine([part])

    def current_folders(self) -> list[str]:
        """Return the folders that make up the current version."""
        return [f"{self.path}/{part.folder}" for part in self._parts()]

    def superseded_folders(self) -> list[str]:
        """Return unreferenced folders, which are safe to delete if no write is in progress."""
        referenced = {"_journal", *(part.folder for part in self._parts())}
        names = Folder(self.spark, self.path).children()
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def _parts(self, before: int | None = None) -> list[_Part]:
        parts = (_Part(*part) for part in (self._journal.last() or {}).get("parts", ()))
        return [part for part in parts if before is None or part.version < before]

    def _tidied(self, parts: list[_Part]) -> list[_Part]:
        """Compact ``parts`` if there are too many or the last one needs more buckets."""
        if not parts:
            return parts
        needs_buckets = parts[-1].buckets < self._buckets_for(parts[-1].size)
        if len(parts) <= self._compact_after and not needs_buckets:
            return parts
        sizes = [part.size for part in parts]
        candidates = (
            i
            for i, size in enumerate(sizes)
            if size <= _MERGE_RATIO * sum(sizes[i + 1 :])
        )
        start = next(candidates, len(parts) - 1)
        rows = self._merged(parts[start:], is_everything=start == 0)
        buckets = self._buckets_for(sum(sizes[start:]))
        return [*parts[:start], self._write(rows, parts[-1].version, buckets=buckets)]

    def _buckets_for(self, size_bytes: int) -> int:
        full_buckets = size_bytes // int(
            self.spark.conf.get(BUCKET_BYTES_CONF_KEY, str(_DEFAULT_BUCKET_BYTES))
        )
        return (
            min(1 << full_buckets.bit_length(), _MAX_BUCKETS) if self._cluster_by else 1
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._cluster_by), buckets).alias("_bucket")

    def _write(
        self,
        rows: DataFrame,
        version: int,
        partition_by: Sequence[str] = (),
        buckets: int = 1,
    ) -> _Part:
        self._schema = rows.schema
        if buckets > 1:
            rows = rows.select("*", self._bucket(buckets)).hint("rebalance", "_bucket")
            partition_by = ["_bucket"]
        folder = f"{version:010d}-{uuid4().hex}"
        rows.write.parquet(
            f"{self.path}/{folder}", partitionBy=list(partition_by) or None
        )
        return _Part(
            version, folder, Folder(self.spark, f"{self.path}/{folder}").size(), buckets
        )

    def _scan(
        self, parts: Sequence[_Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            if self._schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            return create_empty_df(self.spark, self._schema)

        def read_parts(*selected_parts: _Part) -> DataFrame:
            reader = (
                self.spark.read.schema(self._schema)
                if self._schema
                else self.spark.read
            )
            return reader.parquet(
                *(f"{self.path}/{part.folder}" for part in selected_parts)
            )

        def read_bucketed_part(part: _Part) -> DataFrame:
            if keys_df is None:
                return read_parts(part).drop("_bucket")
            bucket_ids = keys_df.agg(collect_set(self._bucket(part.buckets))).first()[0]
            return (
                read_parts(part).filter(col("_bucket").isin(bucket_ids)).drop("_bucket")
            )

        unbucketed_parts = [part for part in parts if part.buckets == 1]
        scans = [read_bucketed_part(part) for part in parts if part.buckets > 1]
        rows = union_all(
            [*scans, read_parts(*unbucketed_parts)] if unbucketed_parts else scans
        )
        return (
            rows
            if keys_df is None
            else join_dimension(rows, keys_df, keys_df.columns, "left_semi")
        )

    def _marked(self, rows: DataFrame, version: int) -> DataFrame:
        return rows

    def _merged(self, parts: Sequence[_Part], is_everything: bool) -> DataFrame:
        return self._scan(parts)

    def _combine(
        self, parts: Sequence[_Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        return self._scan(parts, keys_df)


class KeyedTable(Table):
    """A merge-on-read table in which a write replaces all stored rows for the keys it contains.

    A key may identify a single row or a group of rows, such as a league season. An upsert writes
    only the changed keys. ``cluster_by`` must be the key or a subset of its columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        compact_after: int = 24,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, compact_after, cluster_by)
        self.key = list(key)
        if self._schema:
            metadata_fields = [
                StructField("_removed", BooleanType()),
                StructField("_version", LongType()),
            ]
            self._schema = StructType([*self._schema, *metadata_fields])

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by key and return them as stored.

        Keys in ``remove`` are deleted in the same commit.
        """
        if remove is not None:
            tombstones_df = remove.select(*self.key, lit(True).alias("_removed"))
            rows = union_all([rows.withColumn("_removed", lit(False)), tombstones_df])
        return self.append(rows, version)

    def _marked(self, rows: DataFrame, version: int) -> DataFrame:
        if "_removed" not in rows.columns:
            rows = rows.withColumn("_removed", lit(False))
        return rows.withColumn("_version", lit(version).cast("bigint"))

    def _latest(
        self, parts: Sequence[_Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        rows = self._scan(parts, keys_df)
        if len(parts) < 2:
            return rows
        key = struct(*self.key)
        changes_df = self._scan(parts[1:], keys_df)
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_last")
        )
        is_superseded = (key == col("_key")) & (col("_version") < col("_last"))
        return rows.join(
            latest_versions_df.select(key.alias("_key"), "_last"),
            is_superseded,
            "left_anti",
        )

    def _merged(self, parts: Sequence[_Part], is_everything: bool) -> DataFrame:
        """Merge ``parts``, keeping tombstones while an older part may still contain their keys."""
        return self._latest(parts).filter("not _removed" if is_everything else "true")

    def _combine(
        self, parts: Sequence[_Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._latest(parts, keys_df)
            .filter("not _removed")
            .drop("_removed", "_version")
        )
