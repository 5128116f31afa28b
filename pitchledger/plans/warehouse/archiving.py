"""Append rows parsed from raw documents to the typed archive, exactly once per load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id

from pitchledger.functions import envelope
from pitchledger.plans.warehouse.build import Warehouse
from pitchledger.plans.warehouse.staging import StagingModel
from pitchledger.sources.catalog import Source
from pitchledger.sources.ledger import create_empty_df
from pitchledger.sources.workspace import materialize


def archive_new_loads(
    warehouse: Warehouse, raw_source: Source, model: StagingModel, archive: Source
) -> DataFrame:
    """Archive the accepted documents not processed by an earlier run and return the appended rows.

    Each batch of loads is recorded in a write-ahead log before its rows are written. If a run fails
    between the two steps, the next run completes the batch, so no load is lost or archived twice.
    """
    spark = warehouse.spark
    raw_df = warehouse.read(raw_source)
    batch_log = warehouse.table(f"{archive.name}_loads", "load_id bigint, batch bigint")
    ledger = archive.ledger(spark, warehouse.folder)

    def write_batch(batch_id: int) -> DataFrame:
        loads = batch_log.read().filter(col("batch") == batch_id)
        in_id_range = col("load_id").between(
            *loads.agg(F.min("load_id"), F.max("load_id")).first()
        )
        documents = raw_df.filter(in_id_range).join(loads, "load_id", "left_semi")
        ledger.add(
            archive_rows(model, documents, archive.next_id(spark, warehouse.folder)),
            batch_id,
        )
        return ledger.read(archive.schema, batch_id)

    last_batch_id = batch_log.version()
    recovered_df = (
        write_batch(last_batch_id)
        if last_batch_id >= 0 and not ledger.has(last_batch_id)
        else create_empty_df(spark, archive.schema)
    )
    new_loads = raw_df.select("load_id").join(batch_log.read(), "load_id", "left_anti")
    if new_loads.isEmpty():
        return recovered_df
    batch_log.append(
        new_loads.withColumn("batch", lit(last_batch_id + 1).cast("bigint"))
    )
    return recovered_df.union(write_batch(last_batch_id + 1))


def archive_rows(model: StagingModel, raw_df: DataFrame, first_id: int) -> DataFrame:
    """Flatten the accepted documents in ``raw_df`` into the archive schema.

    Downstream analyses break ``snapshot_at`` ties by the highest ``row_id``. IDs therefore increase
    from ``first_id`` in load order, and within a load the first listed row gets the highest ID.
    """
    parsed_df = raw_df.select("*", envelope.parse_document("raw_data"))
    staged_df = materialize(
        model.flatten_parsed(parsed_df.filter(envelope.verdict() == envelope.ACCEPTED))
    )
    return staged_df.orderBy("load_id", desc("position")).select(
        (monotonically_increasing_id() + first_id).alias("row_id"),
        col("landed_at").alias("snapshot_at"),
        "loaded_at",
        *model.columns,
    )
