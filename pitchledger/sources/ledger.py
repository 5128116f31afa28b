"""Append-only source tables."""

from io import BytesIO
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchledger.sources.folders import Folder

_DRAFTS_DIR = "_drafts"
_SCHEMA_FILE = "columns.parquet"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Ledger:
    """A Parquet directory to which named batches are appended atomically and idempotently.

    Each batch is written to a hidden path and then renamed, so plain SQL and file streams can
    read the directory directly and never see a partial batch. Like Spark's own streaming
    checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the directory is a ledger, even one with no batches."""
        return self._folder.holds(_DRAFTS_DIR)

    def create(self) -> None:
        """Initialize the directory as a ledger if it is not one already."""
        Folder(self.spark, f"{self.path}/{_DRAFTS_DIR}").create()

    def declare(self, schema: str) -> None:
        """Write an empty Parquet file so that SQL can infer the schema before the first batch."""
        if not self._folder.holds(_SCHEMA_FILE):
            buffer = BytesIO()
            pq.write_table(
                to_arrow_schema(StructType.fromDDL(schema)).empty_table(), buffer
            )
            self._folder.write_bytes(_SCHEMA_FILE, buffer.getvalue())

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.holds(f"batch={batch_id}")

    def add(self, df: DataFrame, batch_id: int | str) -> None:
        """Append ``df`` as a batch, unless ``batch_id`` has already been committed."""
        if not self.has(batch_id):
            temp_dir = f"{_DRAFTS_DIR}/{uuid4().hex}"
            df.write.parquet(f"{self.path}/{temp_dir}")
            self._folder.rename(temp_dir, f"batch={batch_id}")

    def read(self, schema: str, batch_id: int | str | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        path = self.path if batch_id is None else f"{self.path}/batch={batch_id}"
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
