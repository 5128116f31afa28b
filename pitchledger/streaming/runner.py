"""Run streaming queries that write to tables through ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchledger.sources.tables import KeyedTable, Table


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query, storing its checkpoint and tables under ``folder``.

    Without an ``interval``, it processes the available data and returns, which suits scheduled
    jobs. With a trigger interval such as ``"1 minute"``, it runs until stopped.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(
        self, name: str, schema: StructType | str, cluster_by: Sequence[str] = ()
    ) -> Table:
        """Return a table that this stream's batches append to and look up by ``cluster_by``."""
        return Table(self.spark, f"{self.folder}/{name}", schema, cluster_by=cluster_by)

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        schema: StructType | str,
        cluster_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a table that this stream's batches upsert into by ``key``."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", key, schema, cluster_by=cluster_by
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch id."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def mirror(
        self, aggregate_df: DataFrame, name: str, key: Sequence[str]
    ) -> DataFrame:
        """Upsert the streaming ``aggregate_df`` into the table ``name`` and return its rows."""
        table = self.keyed_table(name, key, aggregate_df.schema)
        self.run(aggregate_df, table.upsert)
        return table.read()
