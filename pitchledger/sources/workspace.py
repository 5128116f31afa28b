"""Manage the shared directory for checkpoints and for output without an explicit location."""

import tempfile
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchledger.sources.folders import Folder

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_SCRATCH_SPACE: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchledger-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark).rstrip('/')}/pitchledger-{uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, under the active ``scratch_space`` if any."""
    scratch_root = _SCRATCH_SPACE.get()
    return (
        f"{scratch_root}/{uuid4().hex}"
        if scratch_root
        else resolve_output_dir(spark, None)
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread wrote inside the ``with`` block.

    DataFrames created in the block may depend on those tables, so write them out before exiting.
    """
    with Folder(spark, get_shared_dir(spark)).temporary_child(
        "pitchledger-"
    ) as scratch_root:
        token = _SCRATCH_SPACE.set(scratch_root)
        try:
            yield
        finally:
            _SCRATCH_SPACE.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``checkpoint`` for loop state.

    A checkpoint keeps the plan's size estimate, which every join multiplies. After about twenty
    iterations the estimate has millions of digits and stalls the planner. A Parquet table reports
    its actual size.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Collection[T]
) -> list[R]:
    """Run independent jobs concurrently so that a waiting job does not leave the cluster idle."""
    with ThreadPoolExecutor(len(inputs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        return [future.result() for future in futures]
