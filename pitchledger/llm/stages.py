"""Run a corpus pipeline with per-stage checkpoints so that an interrupted run can resume.

Each stage attempt writes a Parquet table under a unique name. A commit marker, written last,
points to the successful attempt, so partial output is never read and no table is overwritten.
"""

import json
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pitchledger.llm.queries import read_table
from pitchledger.sources.folders import Folder, glob_escape
from pitchledger.sources.workspace import scratch_space

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
) -> DataFrame:
    """Run the named ``stages`` on the ``documents`` in ``data_dir`` and return the final output.

    A completed stage has a commit marker ``NUMBER-NAME.json`` in ``out_dir`` recording its
    ``input``, output ``table`` and number of ``rows``, and is skipped on reruns. A marker for a
    different input raises ``ValueError``. Inputs are compared by name only, so use a new ``out_dir``
    after changing the documents or a stage. A stage's intermediate tables are deleted when it ends.
    """
    checkpoint_dir = Folder(spark, out_dir)
    docs = read_table(spark, data_dir, "documents")
    source = data_dir.rstrip("/")
    for stage_number, (name, stage) in enumerate(stages, start=1):
        marker_name = f"{stage_number}-{name}.json"
        if not checkpoint_dir.holds(marker_name):
            table_name = f"{stage_number}-{name}-{uuid4().hex}"
            with scratch_space(spark):
                stage(spark, docs, data_dir).write.parquet(f"{out_dir}/{table_name}")
            row_count = _read_stage_output(spark, out_dir, table_name).count()
            marker = {"input": source, "table": table_name, "rows": row_count}
            checkpoint_dir.write_bytes(marker_name, json.dumps(marker).encode())
        marker = json.loads(checkpoint_dir.read_bytes(marker_name))
        if marker["input"] != source:
            raise ValueError(
                f"Stage {name} in {out_dir} was made from {marker['input']}."
            )
        _log.info("Stage %s left %d rows.", name, marker["rows"])
        docs = _read_stage_output(spark, out_dir, marker["table"])
        source = marker["table"]
    return docs


def _read_stage_output(spark: SparkSession, out_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(glob_escape(f"{out_dir}/{table_name}"))
