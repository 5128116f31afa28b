"""Helpers for inspecting Spark query plans and task metrics."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import SEEK_END, StringIO
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pitchledger.session import temporary_settings


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final plan chosen by adaptive query execution (AQE)."""
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        df.collect()
        with redirect_stdout(StringIO()) as explain_output:
            df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the names of shuffled columns, once for each shuffle that a column passes through."""
    with redirect_stdout(StringIO()) as explain_output:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_output.getvalue()
    )
    return re.findall(r"(\w+)#\d+", " ".join(exchange_inputs))


class Task(NamedTuple):
    """Metrics for one Spark task: rows read, bytes written and bytes returned to the driver."""

    rows: int
    written: int
    returned: int


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[list[Task]]]:
    """Yield a list that is filled on exit with the block's task metrics from the event log, by stage."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    [log_path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    stages, tasks_by_stage = [], defaultdict(list)
    with log_path.open("rb") as event_log:
        listener_bus.waitUntilEmpty(60_000)
        event_log.seek(0, SEEK_END)
        yield stages
        listener_bus.waitUntilEmpty(60_000)
        task_end_lines = (
            line
            for line in event_log
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        )
        for event in map(json.loads, task_end_lines):
            if metrics := event.get("Task Metrics"):
                tasks_by_stage[event["Stage ID"]].append(
                    Task(
                        metrics["Input Metrics"]["Records Read"]
                        + metrics["Shuffle Read Metrics"]["Total Records Read"],
                        metrics["Output Metrics"]["Bytes Written"]
                        + metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                        metrics["Result Size"],
                    )
                )
    stages.extend(tasks_by_stage.values())
