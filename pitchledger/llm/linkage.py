"""Exact connected components of a similarity graph, without enumerating all similar pairs.

A similarity join assigns each node to buckets so that similar nodes share at least one bucket.
Comparing all pairs in a bucket is quadratic for a large cluster of near duplicates, but an edge
within an existing component is redundant. Each bucket therefore first compares one pivot with its
members, which connects most of such a cluster in linear time. After that, only pairs that are
still in different components are compared. No edge between components is missed.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pitchledger.llm.frames import store
from pitchledger.operators.graph import connected_components
from pitchledger.operators.joins import join_dimension

# Pivot rounds repeat while many pairs per posting remain and the last round eliminated enough.
_PAIRS_PER_POSTING_THRESHOLD = 32
_SHRINK_RATIO_THRESHOLD = 0.75
_STRIP_POSTINGS = 1000


def find_linked_components(
    postings: DataFrame,
    prefilter: Column,
    verify: Callable[[DataFrame], DataFrame],
    first_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by its smallest node.

    ``postings`` has the columns ``bucket``, ``node``, ``size``, ``reach`` (the maximum size of a
    match in this bucket) and ``signature``. ``prefilter`` is a cheap, symmetric condition on two
    postings ``a`` and ``b`` that every true match satisfies. ``verify`` receives the distinct node
    pairs that pass it, as columns ``one`` and ``other``, and returns the true matches. Callers with
    better candidates can pass ``first_pairs`` to replace the initial pivot pairs.
    """
    components = postings.selectExpr("node", "node as component").limit(0)
    pairs, remaining = first_pairs, postings
    if first_pairs is None:
        pairs, remaining = _pivot_pairs(
            postings.withColumn("component", col("node")), prefilter
        )
    prev_pair_count = math.inf
    while True:
        components = _merge_components(components, verify(pairs))
        unresolved = store(
            _filter_mixed_buckets(remaining.select(postings.columns), components)
        )
        if unresolved.isEmpty():
            return components
        size_groups = _summarise_size_groups(unresolved)
        probes = store(_build_probes(unresolved, size_groups))
        pair_count = probes.agg(F.sum(col("partners").cast("double"))).first()[0]
        if not pair_count:
            return components
        has_few_pairs = pair_count <= _PAIRS_PER_POSTING_THRESHOLD * unresolved.count()
        if has_few_pairs or pair_count > _SHRINK_RATIO_THRESHOLD * prev_pair_count:
            return _merge_components(
                components,
                verify(_size_group_pairs(probes, unresolved, size_groups, prefilter)),
            )
        prev_pair_count = pair_count
        pairs, remaining = _pivot_pairs(unresolved, prefilter)


def find_candidate_pairs(postings: DataFrame, prefilter: Column) -> DataFrame:
    """Return all pairs that pass the filters, for callers that need edges rather than components.

    Large buckets are salted to spread their comparisons across tasks.
    """
    bucket_counts = postings.groupBy("bucket").agg(count("*").alias("partners"))
    counted_postings = join_dimension(
        postings, bucket_counts, ["bucket"], "inner"
    ).withColumn("component", col("node"))
    return _salted_join_pairs(
        counted_postings, counted_postings, expr("a.node < b.node") & prefilter
    )


def _size_group_pairs(
    probes: DataFrame, postings: DataFrame, size_groups: DataFrame, prefilter: Column
) -> DataFrame:
    """Pair each probe with the postings in its target size group."""
    grouped_postings = join_dimension(
        postings, size_groups, {"bucket": "bucket", "size": "shelf"}, "inner"
    )
    return _salted_join_pairs(
        probes, grouped_postings, expr("a.shelf = b.size") & prefilter
    )


def _salted_join_pairs(
    probes: DataFrame, postings: DataFrame, condition: Column
) -> DataFrame:
    """Run ``_join_pairs`` with a salt that limits each key to about ``_STRIP_POSTINGS`` postings.

    Both sides must have their group's posting count in ``partners``. Each posting is hashed to one
    salt value (``strip``), and each probe is replicated across all salt values of its group.
    """
    num_salts = ceil(col("partners") / _STRIP_POSTINGS)
    replicated_probes = probes.withColumn(
        "strip", explode(sequence(lit(0), num_salts - 1))
    )
    salted_postings = postings.withColumn("strip", pmod(xxhash64("node"), num_salts))
    # Force a sort-merge join: Spark's size estimate ignores the replication and could trigger a broadcast.
    return _join_pairs(
        replicated_probes.hint("merge"),
        salted_postings,
        expr("a.strip = b.strip") & condition,
    )


def _pivot_pairs(postings: DataFrame, prefilter: Column) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs for each bucket's pivot, and the non-pivot postings.

    The pivot is the posting with the highest ``reach / size`` ratio. It admits the most matches
    and tends to be the original.
    """
    priority = struct(col("reach") / col("size"), xxhash64("bucket", "node"))
    pivots = postings.groupBy("bucket").agg(
        max_by(struct("*"), priority).alias("pivot")
    )
    pivots = store(pivots.select("pivot.*"))
    remaining = postings.join(pivots, ["bucket", "node"], "left_anti")
    return _join_pairs(pivots, postings, prefilter), remaining


def _join_pairs(probes: DataFrame, postings: DataFrame, condition: Column) -> DataFrame:
    compatible = expr(
        "a.bucket = b.bucket and a.component != b.component"
        " and a.size <= b.reach and b.size <= a.reach"
    )
    joined = probes.alias("a").join(postings.alias("b"), compatible & condition)
    pairs = joined.selectExpr(
        "least(a.node, b.node) as one", "greatest(a.node, b.node) as other"
    )
    return pairs.distinct()


def _merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    edges = new_edges.select("one", "other").union(components)
    return store(connected_components(edges, "one", "other"))


def _filter_mixed_buckets(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Keep postings in multi-component buckets, adding the bucket's largest component as ``main``."""
    labelled = postings.join(components, "node", "left")
    labelled = store(labelled.withColumn("component", coalesce("component", "node")))
    component_counts = labelled.groupBy("bucket", "component").count()
    buckets = component_counts.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("main"),
        count("*").alias("components"),
    )
    return join_dimension(
        labelled,
        buckets.filter("components > 1").drop("components"),
        ["bucket"],
        "inner",
    )


def _summarise_size_groups(postings: DataFrame) -> DataFrame:
    """Aggregate postings by bucket and size. The ``shelf`` column holds the group's size key."""
    return postings.groupBy("bucket", col("size").alias("shelf")).agg(
        count("*").alias("partners"),
        F.max("reach").alias("shelf_reach"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )


def _build_probes(postings: DataFrame, size_groups: DataFrame) -> DataFrame:
    """Join each posting outside its bucket's main component to the size groups it must search.

    Pruning whole size groups avoids comparing an outlier with every member of a large cluster.
    """
    return join_dimension(
        postings.filter("component != main"), size_groups, ["bucket"], "inner"
    ).filter(
        "shelf <= reach and size <= shelf_reach and (component != lowest or component != highest)"
    )
