"""Connected components.

Follows the alternating large-star and small-star method of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Before each iteration, every task also contracts the edges in its
partition, which usually leaves little data to shuffle.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode

from pitchledger.operators.joins import join_dimension
from pitchledger.sources.workspace import checkpoint, materialize

# Number of Arrow batches (10,000 edges each by default) that a task contracts at a time.
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per connected ``node``, labelled with the smallest id in its ``component``.

    ``src_col`` and ``dst_col`` name bigint columns. Self-loops and edges with a null endpoint are
    ignored.
    """
    edges = edges_df.select(greatest(src_col, dst_col), least(src_col, dst_col)).toDF(
        "node", "parent"
    )
    edges = checkpoint(edges.filter("node != parent").distinct())
    # Local contraction is more effective on larger partitions, so coalesce to as few as will fit.
    edges = checkpoint(
        _contract_local_components(edges.coalesce(edges.count() // _EDGES_PER_TASK + 1))
    )
    while not _is_star_forest(edges):
        edges = materialize(_contract_local_components(_small_star(_large_star(edges))))
    roots = (
        edges.select("parent").distinct().select(col("parent").alias("node"), "parent")
    )
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    joined = join_dimension(edges, _get_min_parents(edges), {"parent": "node"})
    return joined.selectExpr("node", "coalesce(lowest, parent) as parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = join_dimension(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) as node", "lowest as parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter("is_child = 1 and links > 1").isEmpty()


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Replace each bounded chunk of edges with star graphs that have the same connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.chunked_array(
                [*table["node"].chunks, *table["parent"].chunks]
            )
            ids = np.sort(endpoints.unique().to_numpy())
            src_idx, dst_idx = (
                pc.index_in(endpoints, pa.array(ids)).to_numpy().reshape(2, -1)
            )
            root = np.arange(len(ids), dtype=src_idx.dtype)
            while (root[src_idx] != root[dst_idx]).any():
                root_pairs = np.sort([root[src_idx], root[dst_idx]], axis=0)
                np.minimum.at(root, root_pairs[1], root_pairs[0])
                while (root[root] != root).any():
                    root = root[root]
            is_child = ids != ids[root]
            yield pa.record_batch(
                {"node": ids[is_child], "parent": ids[root][is_child]}
            )

    return edges.mapInArrow(contract_partition, "node bigint, parent bigint")
